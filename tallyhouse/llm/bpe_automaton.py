"""A deterministic automaton that accepts exactly the token sequences that BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts with one state that accepts any bytes. Each merge (u, v) adds a transition on
uv for every path of u then v, and redirects the transitions on u to a new state with no transition
on v. All transitions with the same label share a target state, so the automaton is stored as one
target per token plus a bitmap of each state's removed transitions.
"""

from collections import defaultdict
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.arrays import from_binary, row_indices, run_offsets
from tallyhouse.llm.byte_level import Encoded, TokenizerFile
from tallyhouse.llm.texts import TextBatch

_START_STATE = 0
_NO_TOKEN = -1

# Token ids of a merge: (left, right, merged).
Merge = tuple[int, int, int]


class LabelTrie(NamedTuple):
    """Trie of transition labels. Nodes 0-255 are single bytes; deeper ones are 256 + edge index."""

    edges: pd.Index
    tokens: np.ndarray

    @classmethod
    def of(cls, label_to_id: dict[bytes, int]) -> Self:
        """Build a trie from a mapping of labels to token ids."""
        nodes = {bytes([byte]): byte for byte in range(256)}
        edges = []
        for label in label_to_id:
            for length in range(2, len(label) + 1):
                if label[:length] not in nodes:
                    nodes[label[:length]] = len(nodes)
                    edges.append(nodes[label[: length - 1]] << 8 | label[length - 1])
        tokens = np.array(
            [label_to_id.get(prefix, _NO_TOKEN) for prefix in nodes], np.int32
        )
        return cls(pd.Index(edges, np.int64), tokens)

    def matches(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and token id of every label match with ``end <= limits[start]``."""
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        matches_by_length = []
        while len(starts):
            ends = starts + len(matches_by_length) + 1
            tokens = self.tokens[nodes]
            terminal = np.flatnonzero(tokens != _NO_TOKEN)
            matches_by_length.append(
                (starts[terminal], ends[terminal], tokens[terminal])
            )
            active = np.flatnonzero(ends < limits[starts])
            edges = self.edges.get_indexer(nodes[active] << 8 | data[ends[active]])
            starts = starts[active[edges >= 0]]
            nodes = edges[edges >= 0] + 256
        return [np.concatenate(column) for column in zip(*matches_by_length)]


class Automaton(NamedTuple):
    """BPE tokenization DFA. Bit ``columns[token]`` of ``lost[state]`` marks a removed transition."""

    targets: np.ndarray
    columns: np.ndarray
    lost: np.ndarray
    trie: LabelTrie
    labels: pa.Array
    added_ids: dict[bytes, int]

    @classmethod
    def compile(cls, tokenizer: TokenizerFile) -> Self:
        """Build the automaton. Every merge must create a new token from existing tokens."""
        byte_ids = [tokenizer.ids[bytes([byte])] for byte in range(256)]
        merges = [
            tuple(tokenizer.ids[token] for token in (u, v, u + v))
            for u, v in tokenizer.merges
        ]
        id_to_label = {
            token: label
            for label, token in (tokenizer.ids | tokenizer.added_ids).items()
        }
        vocab_size = max(id_to_label) + 1
        columns, removed_ranges = _assign_token_columns(byte_ids, merges, vocab_size)

        # Represent each state as a bitmask of its removed columns to deduplicate equal states.
        target_masks = dict.fromkeys(byte_ids, 0)
        for (left, right, merged), (start, end) in zip(merges, removed_ranges):
            if (
                left in target_masks
                and right in target_masks
                and not target_masks[left] >> start & 1
            ):
                target_masks[merged] = target_masks[right]
                target_masks[left] |= (1 << end) - (1 << start)

        state_ids = {0: _START_STATE}
        targets = np.zeros(vocab_size, np.int32)
        for token, mask in target_masks.items():
            targets[token] = state_ids.setdefault(mask, len(state_ids))
        row_bytes = int(columns.max()) // 8 + 1
        removed_bitmap = np.frombuffer(
            b"".join(mask.to_bytes(row_bytes, "little") for mask in state_ids), np.uint8
        )
        trie = LabelTrie.of({id_to_label[token]: token for token in target_masks})
        labels = pa.array(
            [id_to_label.get(token, b"") for token in range(vocab_size + 1)],
            pa.binary(),
        )
        return cls(
            targets,
            columns,
            removed_bitmap.reshape(-1, row_bytes),
            trie,
            labels,
            tokenizer.added_ids,
        )

    def encode(self, words: TextBatch) -> Encoded:
        """Encode each word as the token ids along its unique DFA path. Words must be non-empty.

        Every prefix also has a unique path, so all words are processed in parallel, byte by byte:
        of the tokens ending at a byte, exactly one has a transition from the state preceding it.
        """
        if not len(words.data):
            return np.empty(0, np.int32), words.offsets
        word_indices = row_indices(words.offsets)
        starts, ends, tokens = self.trie.matches(
            words.data, words.offsets[word_indices + 1]
        )
        depths = (np.arange(len(word_indices)) - words.offsets[word_indices])[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        depth_offsets = run_offsets(depths[order]).tolist()
        starts = starts[order]
        ends = ends[order]
        tokens = tokens[order]
        byte_indices = self.columns[tokens] >> 3
        bit_masks = 1 << (self.columns[tokens] & 7)

        backpointers = np.zeros(len(word_indices) + 1, np.int64)
        backpointers[ends[: depth_offsets[1]]] = np.arange(depth_offsets[1])
        next_states = self.targets[tokens]
        for start, stop in zip(depth_offsets[1:], depth_offsets[2:]):
            states = next_states[backpointers[starts[start:stop]]]
            has_transition = (
                self.lost[states, byte_indices[start:stop]] & bit_masks[start:stop] == 0
            )
            transitions = start + has_transition.nonzero()[0]
            backpointers[ends[transitions]] = transitions

        on_path = np.zeros(len(word_indices) + 1, bool)
        on_path[words.offsets] = True
        positions = words.offsets[1:]
        while len(positions):
            positions = starts[backpointers[positions]]
            positions = positions[~on_path[positions]]
            on_path[positions] = True
        token_ends = np.flatnonzero(on_path)
        return tokens[backpointers[token_ends[1:]]], np.searchsorted(
            token_ends, words.offsets
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> TextBatch:
        """Concatenate the bytes of each row's tokens. Unknown ids decode to empty bytes."""
        unknown_id = len(self.labels) - 1
        token_bytes = self.labels.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        data, label_offsets = from_binary(token_bytes, np.uint8)
        return TextBatch(data, label_offsets[offsets])


def _assign_token_columns(
    byte_ids: list[int], merges: list[Merge], vocab_size: int
) -> tuple[np.ndarray, list]:
    """Return each token's bitmap column and the range of columns that each merge removes.

    Removing the transition on v also removes the tokens that later merges form by appending to v.
    Ordering tokens depth-first under their left parts, latest merge first, makes these a contiguous
    range. Tokens that no range separates share a column.
    """
    known_tokens = set(byte_ids)
    children = defaultdict(list)
    for left, right, merged in merges:
        if merged in known_tokens or not known_tokens.issuperset((left, right)):
            raise ValueError(
                "Every merge must make a new token out of tokens that exist."
            )
        known_tokens.add(merged)
        children[left].append(merged)
    dfs_ranks = np.zeros(vocab_size, np.int64)
    stack = list(byte_ids)
    for rank in range(len(known_tokens)):
        token = stack.pop()
        dfs_ranks[token] = rank
        stack.extend(children[token])

    subtree_sizes, spans = [1] * vocab_size, []
    for left, right, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
        spans.append((dfs_ranks[right], dfs_ranks[right] + subtree_sizes[right]))
    bounds = np.unique(spans)
    removed_ranges = np.searchsorted(bounds, spans[::-1], side="right").tolist()
    return (
        np.searchsorted(bounds, dfs_ranks, side="right").astype(np.int32),
        removed_ranges,
    )

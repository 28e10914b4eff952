"""Suffix tree branches, which grow with the corpus and so are never collected or broadcast.

A token's stem is its longest context in the trunk. The stem plus the preceding word is the key of
its branch, which holds all of its longer contexts. Each branch is stored in a single bucket. Hot
contexts belong to the trunk, so no branch causes skew. Blocks shuffle their n-grams to the buckets
by branch key, first for counting and later for lookup. N-grams are larger than the source text, so
the shuffle runs in passes that each cover a subset of the buckets.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import follower_counts
from tallyhouse.llm.arrays import row_sums, run_offsets
from tallyhouse.llm.blocks import BLOCK, Blocks, block_id_column
from tallyhouse.llm.contexts import ROOT, WEIGHTS, Contexts
from tallyhouse.llm.follower_counts import MESSAGES_SCHEMA, PAIR_FIELDS, FollowerCounts
from tallyhouse.llm.packing import (
    group_by_bucket,
    from_planes,
    from_records,
    iter_row_tables,
    hash_to_buckets,
    to_planes,
    to_records,
)

PASS = "pass"
_MAX_PASSES = 2
_BLOCKS_PER_PASS = 16
_MULTIPLIER = 0x5851F42D4C957F2D
# Each row holds one bucket's contexts and their next-word counts. A ``choice`` is an index into
# ``WEIGHTS``, where 0 marks a context that was not selected as a state.
_GROWN_BRANCHES_SCHEMA = pa.schema(
    {BLOCK: pa.int64(), "keys": pa.binary()} | PAIR_FIELDS
)
_STATES_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "size": pa.int64(),
        "keys": pa.binary(),
        "choices": pa.binary(),
    }
    | PAIR_FIELDS
)


class BranchPartitioner(NamedTuple):
    """Partitions the branches of a trunk into ``passes`` of ``width`` buckets each."""

    trunk: Contexts
    passes: int
    width: int
    max_total: int

    @classmethod
    def of(cls, trunk: Contexts, blocks: int, trunk_share: float) -> Self:
        """Create a partitioner with about one bucket per block of text."""
        num_passes = min(-(-blocks // _BLOCKS_PER_PASS), _MAX_PASSES)
        max_total = int(min(trunk_share, 1) * trunk.vocabulary.total) + 1
        return cls(trunk, num_passes, -(-blocks // num_passes), max_total)

    def grow(self, blocks: DataFrame, pass_index: int, min_count: int) -> DataFrame:
        """Count next words for one pass's contexts that occur at least ``min_count`` times.

        Branch context ids continue from the trunk's ids.
        """

        def count_bucket(bucket: pa.Table) -> pa.Table:
            frequent_keys = []

            def assign_context_ids(keys: np.ndarray) -> np.ndarray:
                codes, unique_keys = pd.factorize(keys)
                frequent = np.flatnonzero(np.bincount(codes) >= min_count)
                ids = np.full(len(unique_keys), -1)
                ids[frequent] = sum(map(len, frequent_keys)) + np.arange(len(frequent))
                frequent_keys.append(unique_keys[frequent])
                return ids[codes]

            words, histories, _ = self._received(bucket)
            pairs = FollowerCounts.counted(
                self.trunk.pair(context_ids, words[positions])
                for positions, context_ids in self._descend(
                    histories, assign_context_ids
                )
            )
            columns = [
                bucket["bucket"][:1],
                to_planes(np.concatenate(frequent_keys)),
                *pairs.packed(),
            ]
            return pa.table(columns, schema=_GROWN_BRANCHES_SCHEMA)

        buckets = self._messages(blocks, pass_index, distinct=False).groupBy("bucket")
        return buckets.applyInArrow(
            count_bucket, from_arrow_schema(_GROWN_BRANCHES_SCHEMA)
        )

    def states(
        self,
        candidates: DataFrame,
        followers: DataFrame,
        trunk_totals: np.ndarray,
        trunk_choices: np.ndarray,
        min_divergence: float,
    ) -> DataFrame:
        """Select as states the contexts that diverge from their suffix, in a branch or the trunk.

        ``trunk_choices`` indexes the weight at which each trunk context best predicts its
        ``followers``.
        """
        trunk = self.trunk
        trunk_size = len(self.trunk.parents)

        def unpack_bucket(row: pa.Table) -> tuple:
            pairs, (parents, _) = FollowerCounts.unpacked(row), trunk.split(
                from_planes(row["keys"])
            )
            contexts, words = trunk.split(pairs.keys)
            suffixes = parents[contexts]
            stem_indices = np.flatnonzero((suffixes > ROOT) & (suffixes < trunk_size))
            key_codes, lookup_keys = pd.factorize(
                trunk.pair(suffixes[stem_indices], words[stem_indices])
            )
            return pairs, parents, stem_indices, key_codes, lookup_keys

        def select_states(row: pa.Table, responses: pa.Table) -> pa.Table:
            pairs, parents, stem_indices, key_codes, lookup_keys = unpack_bucket(row)
            contexts, words = trunk.split(pairs.keys)
            suffixes = parents[contexts]
            runs = run_offsets(contexts)
            branch_indices = np.flatnonzero(suffixes >= trunk_size)
            suffix_counts = trunk.vocabulary.count_of(words)
            log_likelihoods = trunk.left_out(pairs.counts, suffix_counts)
            suffix_counts[stem_indices] = follower_counts.answered(
                trunk, lookup_keys, responses
            )[key_codes]
            suffix_counts[branch_indices] = pairs.count_of(
                trunk.pair(suffixes[branch_indices] - trunk_size, words[branch_indices])
            )
            totals = np.append(trunk_totals, row_sums(pairs.counts, runs))

            terms_by_weight = log_likelihoods(
                pairs.counts, totals[trunk_size:][contexts], WEIGHTS
            )
            scores = np.column_stack(
                [row_sums(terms, runs) for terms in terms_by_weight]
            )
            best_choices = scores.argmax(axis=1)
            suffix_weights = np.take(WEIGHTS, np.append(trunk_choices, best_choices))[
                suffixes
            ]
            (suffix_terms,) = log_likelihoods(
                suffix_counts, totals[suffixes], [suffix_weights]
            )
            gain = scores.max(axis=1) - row_sums(suffix_terms, runs)
            choices = best_choices * (gain >= min_divergence * totals[trunk_size:])

            is_state = (choices > 0)[contexts]
            state_pairs = FollowerCounts(pairs.keys[is_state], pairs.counts[is_state])
            columns = [
                row[BLOCK],
                [np.count_nonzero(choices)],
                row["keys"],
                to_planes(choices),
            ]
            return pa.table([*columns, *state_pairs.packed()], schema=_STATES_SCHEMA)

        responses = follower_counts.look_up(
            trunk, followers, candidates, lambda row: unpack_bucket(row)[-1]
        )
        buckets = Blocks(candidates, self.passes * self.width)
        states = buckets.meet(
            responses, select_states, from_arrow_schema(_STATES_SCHEMA)
        )
        return states.withColumn(PASS, F.expr(f"bucket DIV {self.width}"))

    def look_up(
        self, states: DataFrame, blocks: DataFrame, pass_index: int
    ) -> DataFrame:
        """Look up the longest matching state for each block's n-grams in one pass.

        Decode the responses with ``answered``.
        """

        def look_up_bucket(bucket_states: pa.Table, requests: pa.Table) -> pa.Table:
            words, histories, offsets = self._received(requests)
            key_index = pd.Index(from_planes(bucket_states["keys"]))
            choices = from_planes(bucket_states["choices"])
            longest_match = np.full(len(words), -1)
            for positions, context_ids in self._descend(
                histories, key_index.get_indexer
            ):
                matched = np.flatnonzero((choices > 0)[context_ids])
                longest_match[positions[matched]] = context_ids[matched]
            pairs = FollowerCounts.unpacked(bucket_states)
            positions = np.flatnonzero(longest_match >= 0)
            totals = row_sums(
                pairs.counts, np.searchsorted(pairs.keys, self._firsts(len(key_index)))
            )
            counts = np.zeros_like(longest_match)
            counts[positions] = pairs.count_of(
                self.trunk.pair(longest_match[positions], words[positions])
            )
            fields = (
                np.append(choices, 0)[longest_match],
                counts,
                np.append(totals, 0)[longest_match],
            )
            records = to_records(fields, self._answer_bits, offsets)
            return pa.table(
                [requests[BLOCK], requests["bucket"], records], schema=MESSAGES_SCHEMA
            )

        states_by_bucket = states.where(F.col(PASS) == pass_index).groupBy("bucket")
        cogrouped = states_by_bucket.cogroup(
            self._messages(blocks, pass_index, distinct=True).groupBy("bucket")
        )
        return cogrouped.applyInArrow(
            look_up_bucket, from_arrow_schema(MESSAGES_SCHEMA)
        )

    def answered(
        self,
        tokens: np.ndarray,
        histories: np.ndarray,
        stems: np.ndarray,
        preceding_words: np.ndarray,
        responses: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode responses into matched positions, state weights and conditional frequencies."""
        records = responses.sort_by("bucket")["records"]
        (choices, counts, totals), _ = from_records(records, self._answer_bits)
        positions, buckets = self._routes(histories, stems, preceding_words)
        positions, _, runs = self._equal_runs(tokens, histories, positions, buckets)
        record_indices = np.repeat(np.arange(len(choices)), np.diff(runs))
        matched = np.flatnonzero((choices > 0)[record_indices])
        positions = positions[matched]
        record_indices = record_indices[matched]
        return (
            positions,
            np.take(WEIGHTS, choices[record_indices]),
            counts[record_indices] / totals[record_indices],
        )

    @property
    def _gram_bits(self) -> list[int]:
        return [
            self.trunk.vocabulary.bits,
            *[self.trunk.rare.bit_length()] * self.trunk.max_depth,
        ]

    @property
    def _answer_bits(self) -> list[int]:
        return [len(WEIGHTS).bit_length(), *[self.max_total.bit_length()] * 2]

    def _firsts(self, num_contexts: int) -> np.ndarray:
        """Return each context's lowest possible pair key, followed by an exclusive upper bound."""
        return self.trunk.pair(np.arange(num_contexts + 1), 0)

    def _routes(
        self, histories: np.ndarray, stems: np.ndarray, preceding_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions whose branch may contain a state, and their bucket ids."""
        positions = np.flatnonzero(preceding_words < self.trunk.rare)
        buckets = hash_to_buckets(self.trunk.pair(stems, preceding_words), self.width)
        buckets += self._pass_of(histories) * self.width
        return positions, buckets[positions]

    def _pass_of(self, histories: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a constant is many times faster than modulo.
        return histories[0] - histories[0] // self.passes * self.passes

    def _equal_runs(
        self,
        tokens: np.ndarray,
        histories: np.ndarray,
        positions: np.ndarray,
        buckets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted positions and buckets, and the run offsets of identical n-grams.

        The sort key is (bucket, hash, position), so the order within a bucket does not depend on
        which other buckets are present.
        """
        columns = [tokens, *histories[:-1]]
        hashes = np.zeros(len(tokens), np.int64)
        for column in columns:
            hashes += column
            hashes *= _MULTIPLIER
        num_slots = (1 << 32) // (self.passes * self.width)
        sort_keys = (
            buckets * num_slots + hash_to_buckets(hashes[positions], num_slots)
        ) << 31 | positions
        sort_keys.sort()
        positions = sort_keys & (1 << 31) - 1
        return (
            positions,
            (sort_keys >> 31) // num_slots,
            run_offsets(*(column[positions] for column in columns)),
        )

    def _messages(
        self, blocks: DataFrame, pass_index: int, distinct: bool
    ) -> DataFrame:
        """Pack one pass's n-grams by bucket, deduplicating within each block if ``distinct``.

        The trunk bounds an n-gram's frequency only in the training texts; others may be skewed.
        """

        def pack_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_row_tables(batches):
                tokens, offsets = self.trunk.vocabulary.read(block)
                histories = self.trunk.histories(tokens, offsets)
                pass_positions = np.flatnonzero(self._pass_of(histories) == pass_index)
                tokens, histories = tokens[pass_positions], histories.take(
                    pass_positions, axis=1
                )
                positions, buckets = self._routes(
                    histories, *self.trunk.stems(histories)
                )
                if distinct:
                    positions, buckets, runs = self._equal_runs(
                        tokens, histories, positions, buckets
                    )
                    positions, buckets = positions[runs[:-1]], buckets[runs[:-1]]
                order, buckets, bucket_offsets = group_by_bucket(buckets)
                positions = positions[order]
                ngrams = [column[positions] for column in (tokens, *histories[:-1])]
                records = to_records(ngrams, self._gram_bits, bucket_offsets)
                columns = [block_id_column(block, len(buckets)), buckets, records]
                yield pa.record_batch(columns, schema=MESSAGES_SCHEMA)

        return blocks.mapInArrow(pack_ngrams, from_arrow_schema(MESSAGES_SCHEMA))

    def _received(
        self, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack messages into each n-gram's last word and history, plus the message offsets."""
        (words, *histories), offsets = from_records(
            messages["records"], self._gram_bits
        )
        sentinel_row = np.full(len(words), self.trunk.rare, self.trunk.vocabulary.dtype)
        return words, np.array([*histories, sentinel_row], sentinel_row.dtype), offsets

    def _descend(
        self, histories: np.ndarray, get_context_ids: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Extend the stems one word at a time, yielding matched positions and their context ids.

        ``get_context_ids`` maps keys to context ids within the bucket, or -1 for missing keys.
        """
        trunk = self.trunk
        stems, preceding_words = trunk.stems(histories)
        positions = np.arange(len(stems))
        depths = trunk.depths[stems]
        keys = trunk.pair(stems, preceding_words)
        while len(positions):
            context_ids = get_context_ids(keys)
            active = np.flatnonzero(context_ids >= 0)
            positions = positions[active]
            depths = depths[active] + 1
            context_ids = context_ids[active]
            yield positions, context_ids
            preceding_words = histories[depths, positions]
            active = np.flatnonzero(preceding_words < trunk.rare)
            positions = positions[active]
            depths = depths[active]
            keys = trunk.pair(
                len(trunk.parents) + context_ids[active], preceding_words[active]
            )

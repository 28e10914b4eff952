"""Load byte-level BPE tokenizer files and pre-tokenize texts into independently encoded pieces.

Pre-tokenization follows the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
?[^\\s\\p{L}\\p{N}]+| \\s+(?!\\S)|\\s+``, vectorized over a whole batch. Pieces repeat often, so
they are deduplicated before encoding.
"""

import codecs
import json
import os
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import from_binary, concat_ranges, to_binary
from tallyhouse.llm.texts import TextBatch

DEFAULT_FILE = "byte_bpe_50k.json"
# Larger batches benefit more from deduplicating pieces.
BATCH_BYTES = 4 << 20

# Tokenizer files map printable bytes to themselves and the rest, in order, to U+0100 onward.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_ALPHABET = "".join(
    chr(0x100 + _NON_PRINTABLE.index(b) if b in _NON_PRINTABLE else b)
    for b in range(256)
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)

# Flat token ids and the offsets of each text or piece.
Encoded = tuple[np.ndarray, np.ndarray]


class TokenizerFile(NamedTuple):
    """A parsed ``tokenizers`` library file. Tasks use these contents instead of reading a path."""

    content: str
    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    added_ids: dict[bytes, int]

    @classmethod
    def read(cls, path: str | None = None) -> Self:
        """Load a plain byte-level BPE tokenizer, by default ``DEFAULT_FILE`` in $TOKENIZER_DIR."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        encoding_map = codecs.charmap_build(_ALPHABET)

        def token_to_bytes(token: str) -> bytes:
            return codecs.charmap_encode(token, "strict", encoding_map)[0]

        model = config["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            content,
            {
                token_to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
            },
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in pairs],
            {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            },
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in options),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        ),
    ]
    return (pre_tokenizer.get("type"), model.get("type")) == (
        "ByteLevel",
        "BPE",
    ) and not any(unsupported)


def bytes_to_token_string(piece: bytes) -> str:
    """Convert bytes to the string representation used in tokenizer files."""
    return codecs.charmap_decode(piece, "strict", _ALPHABET)[0]


def encode_by_piece(
    texts: TextBatch,
    added_ids: dict[bytes, int],
    encode_pieces: Callable[[TextBatch], Encoded],
) -> Encoded:
    """Pre-tokenize the texts, encode each distinct piece once, and reassemble the ids per text.

    Each occurrence of an added token, such as end-of-text, becomes a separate piece.
    """
    boundaries = piece_offsets(texts, list(added_ids))
    pieces = to_binary(texts.data, boundaries).dictionary_encode()
    ids, offsets = encode_pieces(TextBatch.of(pieces.dictionary))
    ids, offsets = from_binary(to_binary(ids, offsets).take(pieces.indices), ids.dtype)
    return ids, offsets[np.searchsorted(boundaries, texts.offsets)]


def piece_offsets(texts: TextBatch, added_tokens: list[bytes]) -> np.ndarray:
    """Return the byte offset of each piece in the batch, followed by the end of the last piece."""
    data = texts.data
    added_starts, added_ends = _find_token_matches(texts, added_tokens)
    is_boundary = np.zeros(len(data) + 3, bool)
    is_boundary[np.concatenate([texts.offsets, added_starts, added_ends])] = True

    char_classes = _classify_bytes(data)
    is_space = char_classes == _SPACE
    precedes_word = is_space[:-1] & ~is_space[1:] & ~is_boundary[1 : len(data)]
    is_start = is_boundary[: len(data) + 1].copy()
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~(
        precedes_word & (data[:-1] == ord(" "))
    )
    last_spaces = np.flatnonzero(precedes_word)
    while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
        last_spaces -= is_continuation_byte
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i in range(1, len(contraction)):
            matches = matches[~is_boundary[matches + i]]
            matches = matches[data[matches + i] == contraction[i]]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True
    is_start[concat_ranges(added_starts + 1, added_ends - added_starts - 1)] = False
    return np.flatnonzero(is_start)


def _find_token_matches(texts: TextBatch, tokens: list[bytes]) -> np.ndarray:
    """Return the start and end offsets of the leftmost-longest token matches within each text."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True))) or b"(?!)"
    )
    data = texts.data.tobytes()
    bounds = texts.offsets.tolist()
    spans = [
        match.span()
        for text_span in zip(bounds, bounds[1:])
        for match in pattern.finditer(data, *text_span)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte: letter, number, whitespace or other."""
    char_classes = np.frombuffer(
        bytearray(data).translate(_classify_code_points(range(128)).tobytes() * 2),
        np.uint8,
    )
    non_ascii = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    encoded = pa.array(code_points).dictionary_encode()
    utf8_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    char_classes[non_ascii] = np.repeat(
        _classify_code_points(encoded.dictionary.to_pylist())[encoded.indices],
        utf8_lengths,
    )
    return char_classes


def _classify_code_points(code_points) -> np.ndarray:
    """Classify code points by probing ``tokenizers``, whose Unicode version may not be Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}

    def classify(char: str) -> int:
        matches = (
            char_class
            for char_class, probe in probes.items()
            if len(pre_tokenize(probe + char)) == 1
        )
        return next(matches, _SPACE)

    return np.array([classify(chr(code_point)) for code_point in code_points], np.uint8)

"""Encode and decode documents with a tokenization automaton, without a shuffle."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import byte_level
from tallyhouse.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    slices_by_weight,
    to_binary,
    to_lists,
)
from tallyhouse.llm.bpe_automaton import Automaton
from tallyhouse.llm.byte_level import Encoded, TokenizerFile, encode_by_piece
from tallyhouse.llm.corpus import (
    passthrough_columns,
    extended_schema,
    map_texts,
    read_table,
)
from tallyhouse.llm.texts import TextBatch

# Approximate number of bytes of distinct pieces that the automaton encodes per call.
_ENCODE_BATCH_BYTES = 128 << 10
_TOKEN_ID_FIELDS = {"token_ids": pa.list_(pa.int32())}
_DECODED_FIELDS = {"decoded": pa.string()}


def load_automaton(tokenizer_path: str | None = None) -> Automaton:
    """Compile a tokenizer file. The size of the task payload depends only on its vocabulary."""
    return Automaton.compile(TokenizerFile.read(tokenizer_path))


def encode(
    documents: DataFrame,
    automaton: Automaton,
    keep: Sequence[str] = ("doc_id",),
    and_decode: bool = False,
) -> DataFrame:
    """Encode each full text as ``token_ids``, one row per input row regardless of doc_id.

    Null or empty texts produce no ids. Special tokens are never inserted, but any that appear in
    the text are encoded. ``and_decode`` also decodes the ids into ``decoded`` in the same pass.
    """

    def encode_batch(texts: TextBatch) -> Iterator[pa.Array]:
        ids, offsets = encode_by_piece(texts, automaton.added_ids, encode_pieces)
        yield to_lists(ids, offsets)
        if and_decode:
            yield _decode_utf8(automaton.decode(ids, offsets))

    def encode_pieces(pieces: TextBatch) -> Encoded:
        piece_bytes = to_binary(*pieces)
        batch_slices = slices_by_weight(np.diff(pieces.offsets), _ENCODE_BATCH_BYTES)
        encoded = [
            to_binary(*automaton.encode(TextBatch.of(piece_bytes[rows])))
            for rows in batch_slices
        ]
        encoded = pa.chunked_array(encoded, pa.binary())
        for token, token_id in automaton.added_ids.items():
            encoded = pc.if_else(
                pc.equal(piece_bytes, token), np.int32(token_id).tobytes(), encoded
            )
        return from_binary(encoded, np.int32)

    computed_schema = pa.schema(
        _TOKEN_ID_FIELDS | _DECODED_FIELDS if and_decode else _TOKEN_ID_FIELDS
    )
    return map_texts(
        documents, encode_batch, computed_schema, keep, byte_level.BATCH_BYTES
    )


def decode(
    encoded: DataFrame, automaton: Automaton, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, one row per input row.

    A null array decodes to an empty string, and null or unknown ids are skipped. Invalid UTF-8,
    such as a sequence truncated mid-character, is replaced with U+FFFD.
    """
    keep = passthrough_columns(keep, list(_DECODED_FIELDS))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            for rows in slices_by_weight(lengths, byte_level.BATCH_BYTES // 4):
                ids = batch["token_ids"][rows].flatten().fill_null(-1).to_numpy()
                texts = _decode_utf8(
                    automaton.decode(ids, lengths_to_offsets(lengths[rows]))
                )
                yield batch[rows].select(keep).append_column("decoded", texts)

    projected = encoded.select(
        *passthrough_columns(keep, list(_TOKEN_ID_FIELDS)), "token_ids"
    )
    return projected.mapInArrow(
        decode_batches, extended_schema(projected, keep, pa.schema(_DECODED_FIELDS))
    )


def round_trip_digests(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token_ids, token count, and digests of its ids and decoded text."""
    round_tripped = encode(documents, load_automaton(tokenizer_path), and_decode=True)
    ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return round_tripped.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _decode_utf8(texts: TextBatch) -> pa.Array:
    decoded = [text.decode(errors="replace") for text in to_binary(*texts).to_pylist()]
    return pa.array(decoded, pa.string())


def automaton_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents, returning digests to verify both steps."""
    return round_trip_digests(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )

"""Find and remove repeated passages using a bucketed suffix array.

Suffixes with a common prefix of ``min_bytes`` have the same anchor, so bucketing by anchor never
splits an LCP interval of that depth or more. Suffixes are shuffled as the chunks produced by
``anchors``, and only if their anchor occurs at least twice. Each bucket sorts its suffixes and
scans the intervals for maximal repeats. A repeat that extends beyond its chunk is found in parts,
which ``find_repeat_groups`` merges.

An anchor with more than ``crowd`` occurrences is hot and would overload a single bucket. For
removal, its equal strings are grouped within each block of documents, then the first occurrences
from all blocks are grouped again, so only the globally first one is never marked as a duplicate.
``find_repeat_groups`` instead compares sliding windows over the distinct hot chunks and joins the
matches back to every occurrence of those chunks.

Texts are treated as UTF-8 bytes, with null as empty, and matches never cross row boundaries. Rows
are ordered by doc_id, with null treated as the largest id. Rows that share an id are concatenated
in text order.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.anchors import MIN_WINDOW, split_at_anchors
from tallyhouse.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    slices_by_weight,
    to_binary,
    to_lists,
)
from tallyhouse.llm.blocks import (
    BLOCK,
    MAX_DOC_ID,
    Blocks,
    CorpusCounts,
    block_for_doc_id,
    with_corpus_counts,
)
from tallyhouse.llm.corpus import passthrough_columns, extended_schema, read_table
from tallyhouse.llm.suffix_array import EnhancedSuffixArray
from tallyhouse.llm.texts import TextBatch
from tallyhouse.operators.lookups import KEY_ROWS, join_lookup, key_rows
from tallyhouse.operators.sequences import preceding_rows_window
from tallyhouse.storage.scratch import stage

MIN_BYTES = 100
HOT_ANCHOR_THRESHOLD = 4096
_BLOCK_BYTES = 2 << 20
_ARRAYS_PER_BLOCK = 4
_BLOCKS_PER_COUNT_BUCKET = 8
_LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4")])
_CHUNKS_SCHEMA = pa.schema(
    {"route": pa.int64(), "piece": pa.binary(), "places": pa.binary()}
)
_OCCURRENCES_SCHEMA = pa.schema(
    {
        "first_doc_id": pa.int64(),
        "first_start": pa.int32(),
        "length": pa.int32(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
    }
)
_HOT_CHUNKS_SCHEMA = pa.schema(
    {"piece": pa.binary(), "doc_id": pa.int64(), "start": pa.int32()}
)
_DUPLICATE_SPANS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "length": pa.int32()}
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_DEDUPLICATED_SCHEMA = pa.schema(
    {
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def find_repeat_groups(
    documents: DataFrame, min_bytes: int = MIN_BYTES, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat, located by ``doc_id`` and ``start``.

    A group is keyed by its ``length`` and its earliest occurrence, which is also returned. A repeat
    containing a long passage that has additional occurrences is reported as the groups on either
    side of that passage. Otherwise, a large cluster of near-duplicates would produce a group for
    every pair of differences.
    """
    blocks = Blocks.of(documents, size=_BLOCK_BYTES, by_id=True)
    parts = _bucket_chunks(blocks, min_bytes, crowd, with_crowds=False).applyInArrow(
        lambda bucket: _find_repeat_occurrences(bucket, min_bytes),
        from_arrow_schema(_OCCURRENCES_SCHEMA),
    )
    return _merge_repeat_parts(
        parts.unionByName(_find_hot_anchor_repeats(blocks, min_bytes, crowd))
    )


def _find_hot_anchor_repeats(blocks: Blocks, min_bytes: int, crowd: int) -> DataFrame:
    """Return all corpus occurrences of the repeats within the chunks of hot anchors."""

    def extract_hot_chunks(block: pa.Table, get_counts: CorpusCounts) -> pa.Table:
        _, doc_ids, texts = _sort_block(block)
        starts, lengths, anchors = split_at_anchors(texts, min_bytes)
        is_hot = get_counts(anchors) > crowd
        starts, lengths = starts[is_hot], lengths[is_hot]
        chunk_doc_ids = doc_ids[
            np.searchsorted(texts.offsets, starts, side="right") - 1
        ]
        starts_in_doc = starts - texts.offsets[np.searchsorted(doc_ids, chunk_doc_ids)]
        slices = slices_by_weight(lengths, _BLOCK_BYTES)
        strings = [_substrings(texts, starts[part], lengths[part]) for part in slices]
        columns = [pa.chunked_array(strings, pa.binary()), chunk_doc_ids, starts_in_doc]
        return pa.table(columns, schema=_HOT_CHUNKS_SCHEMA)

    chunks = stage(
        _with_anchor_counts(blocks, min_bytes, extract_hot_chunks, _HOT_CHUNKS_SCHEMA)
    )
    first_location = F.min(F.struct("doc_id", "start")).alias("first")
    distinct_chunks = stage(
        chunks.groupBy("piece").agg(F.count("*").alias("copies"), first_location)
    )
    window_offset = F.explode(F.sequence(F.lit(0), F.octet_length("piece") - min_bytes))
    windows = (
        distinct_chunks.select(
            "piece", "copies", "first.*", window_offset.alias("skipped")
        )
        .withColumn("start", F.col("start") + F.col("skipped"))
        .withColumn("window", F.substring("piece", F.col("skipped") + 1, min_bytes))
    )
    window_stats = windows.groupBy("window").agg(
        key_rows(), first_location, F.sum("copies").alias("in_all")
    )
    parts = join_lookup(
        windows, window_stats, ["window"], where=F.col("in_all") > 1
    ).select(
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.start").alias("first_start"),
        F.lit(min_bytes).alias("length"),
        *windows.drop("window").columns,
    )
    chunk_repeats = _merge_repeat_parts(parts, within=["piece"]).drop("doc_id", "start")
    occurrences = join_lookup(
        chunks, chunk_repeats.withColumnRenamed("copies", KEY_ROWS), ["piece"]
    )
    return occurrences.withColumn("start", F.col("start") + F.col("skipped")).select(
        _OCCURRENCES_SCHEMA.names
    )


def _merge_repeat_parts(parts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Merge overlapping parts into full repeats, provided their ``within`` columns match."""
    parts = stage(parts)
    group_keys = ["first_doc_id", "first_start", "length"]
    # Parts belong to one repeat if they overlap and their occurrences have equal relative offsets.
    offsets_hash = F.bit_xor(
        F.xxhash64("doc_id", F.col("start") - F.col("first_start"), *within)
    )
    partition_keys = ["first_doc_id", "distances"]
    end = F.col("first_start") + F.col("length")
    prev_max_end = F.max(end).over(preceding_rows_window(partition_keys, group_keys))
    running_window = Window.partitionBy(*partition_keys).orderBy(*group_keys)
    repeats = (
        parts.groupBy(*group_keys)
        .agg(key_rows(), offsets_hash.alias("distances"))
        .withColumn(
            "opens", F.coalesce(prev_max_end < F.col("first_start"), F.lit(True))
        )
        .withColumn("repeat", F.count_if("opens").over(running_window))
        .withColumn(
            "end", F.max(end).over(Window.partitionBy(*partition_keys, "repeat"))
        )
    )
    merged = join_lookup(parts, repeats, group_keys, where=F.col("opens"))
    return merged.withColumn("length", F.col("end") - F.col("first_start")).select(
        *parts.columns
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    keep: Sequence[str] = ("doc_id",),
    whole_characters: bool = False,
) -> DataFrame:
    """Remove substrings that also occur earlier, returning each row's remaining bytes as ``kept``.

    Substrings are ``min_bytes`` long, may overlap their earlier occurrence, and are matched against
    the original input. ``spans`` holds the maximal removed ranges; ``n_bytes`` and ``n_removed``
    count the input and removed bytes. With ``whole_characters``, a character that would lose some
    of its bytes is removed entirely.
    """
    keep = passthrough_columns(keep, _DEDUPLICATED_SCHEMA.names)

    def remove_spans(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        block, doc_ids, texts = _sort_block(block)
        starts = (
            texts.offsets[np.searchsorted(doc_ids, duplicates["doc_id"])]
            + duplicates["start"].to_numpy()
        )
        ends = starts + duplicates["length"].to_numpy()
        if whole_characters:
            is_continuation = np.append(texts.data & np.uint8(0xC0) == 0x80, False)
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        is_removed = _coverage_mask(starts, ends, len(texts.data))
        runs = texts.runs(is_removed)
        text_starts = texts.offsets[row_indices(runs.offsets)]
        spans = pa.StructArray.from_arrays(
            [runs.starts - text_starts, runs.ends - text_starts],
            fields=list(_SPAN_TYPE),
        )
        n_bytes = np.diff(texts.offsets)
        n_removed = row_sums(runs.ends - runs.starts, runs.offsets)
        remaining_text = to_binary(
            texts.data[~is_removed], lengths_to_offsets(n_bytes - n_removed)
        )
        results = [n_bytes, n_removed, to_lists(spans, runs.offsets), remaining_text]
        return pa.table(
            [*block.select(keep).columns, *results],
            names=[*keep, *_DEDUPLICATED_SCHEMA.names],
        )

    blocks = Blocks.of(documents, keep, _BLOCK_BYTES, by_id=True)
    duplicates = _bucket_chunks(blocks, min_bytes, crowd).applyInArrow(
        lambda bucket: _duplicate_spans(_find_repeat_occurrences(bucket, min_bytes)),
        from_arrow_schema(_DUPLICATE_SPANS_SCHEMA),
    )
    duplicates = duplicates.withColumn(BLOCK, block_for_doc_id(blocks.count))
    return blocks.meet(
        duplicates,
        remove_spans,
        extended_schema(blocks.rows, keep, _DEDUPLICATED_SCHEMA),
    )


def drop_repeated_passages(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, preserving all document columns.

    Documents whose text is removed entirely are dropped. Those with null or empty input text are
    returned unchanged.
    """
    row_without_text = F.struct("*").withField(
        "text", F.left(F.col("text").cast("string"), F.lit(0))
    )
    wrapped = documents.select("doc_id", "text", row_without_text.alias("row"))
    deduplicated = remove_repeats(
        wrapped, min_bytes, keep=["row"], whole_characters=True
    )
    text = F.concat("row.text", F.col("kept").cast("string"))
    retained = deduplicated.where("n_removed < n_bytes OR n_bytes = 0")
    return retained.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_anchor_counts(
    blocks: Blocks,
    min_bytes: int,
    process_block: Callable[..., pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    num_buckets = -(-blocks.count // _BLOCKS_PER_COUNT_BUCKET)
    return with_corpus_counts(
        blocks,
        lambda texts: split_at_anchors(texts, min_bytes).anchors,
        process_block,
        schema,
        num_buckets,
    )


def _bucket_chunks(
    blocks: Blocks, min_bytes: int, crowd: int, with_crowds: bool = True
) -> GroupedData:
    """Bucket the chunks that may contain a repeat by the upper 32 bits of their routing key."""
    if min_bytes < MIN_WINDOW:
        raise ValueError(f"Repeats must have at least {MIN_WINDOW} bytes.")

    def extract_candidates(block: pa.Table, get_counts: CorpusCounts) -> pa.Table:
        batches = _candidate_chunks(block, get_counts, min_bytes, crowd, with_crowds)
        return pa.Table.from_batches(batches, _CHUNKS_SCHEMA)

    chunks = _with_anchor_counts(blocks, min_bytes, extract_candidates, _CHUNKS_SCHEMA)
    bucket = F.shiftrightunsigned("route", 32) % (blocks.count * _ARRAYS_PER_BLOCK)
    return chunks.withColumn("bucket", bucket).groupBy("bucket")


def _sort_block(block: pa.Table) -> tuple[pa.Table, np.ndarray, TextBatch]:
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return (
        block,
        block["doc_id"].fill_null(MAX_DOC_ID).to_numpy(),
        TextBatch.of(block["text"]),
    )


def _candidate_chunks(
    block: pa.Table,
    get_counts: CorpusCounts,
    min_bytes: int,
    crowd: int,
    with_crowds: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield a block's distinct candidate chunks with their routing keys and locations."""
    _, doc_ids, texts = _sort_block(block)
    doc_starts = texts.offsets[np.searchsorted(doc_ids, doc_ids)]

    def build_batch(
        routing_keys: np.ndarray,
        strings: pa.Array,
        starts: np.ndarray,
        offsets: np.ndarray,
    ):
        row_ids = np.searchsorted(texts.offsets, starts, side="right") - 1
        locations = np.empty(len(starts), _LOCATION_DTYPE)
        locations["doc_id"], locations["start"] = (
            doc_ids[row_ids],
            starts - doc_starts[row_ids],
        )
        return pa.record_batch(
            [routing_keys.view(np.int64), strings, to_binary(locations, offsets)],
            schema=_CHUNKS_SCHEMA,
        )

    def group_local_duplicates(
        starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the ranges' duplicated strings and each distinct string's first range index."""
        strings, order, offsets = _group_equal_substrings(texts, starts, lengths)
        first_indices = order[offsets[:-1]]
        routing_keys = block[BLOCK][0].as_py() << 32 | starts[first_indices]
        return (
            build_batch(routing_keys, strings, starts[order], offsets).filter(
                np.diff(offsets) > 1
            ),
            first_indices,
        )

    starts, lengths, anchors = split_at_anchors(texts, min_bytes)
    counts = get_counts(anchors)
    regular_indices = np.flatnonzero((counts > 1) & (counts <= crowd))
    for indices in (
        regular_indices[part]
        for part in slices_by_weight(lengths[regular_indices], _BLOCK_BYTES)
    ):
        strings, order, offsets = _group_equal_substrings(
            texts, starts[indices], lengths[indices]
        )
        yield build_batch(
            anchors[indices[order[offsets[:-1]]]],
            strings,
            starts[indices[order]],
            offsets,
        )

    if not with_crowds:
        return
    hot_indices = np.flatnonzero(counts > crowd)
    for indices in (
        hot_indices[part]
        for part in slices_by_weight(lengths[hot_indices], _BLOCK_BYTES)
    ):
        groups, first_indices = group_local_duplicates(
            starts[indices], lengths[indices]
        )
        yield groups
        window_starts = concat_ranges(
            starts[indices[first_indices]],
            lengths[indices[first_indices]] - min_bytes + 1,
        )
        widths = np.full(len(window_starts), min_bytes)
        for part in slices_by_weight(widths, _BLOCK_BYTES):
            groups, first_indices = group_local_duplicates(
                window_starts[part], widths[part]
            )
            yield groups
            first_starts = window_starts[part][first_indices]
            strings = _substrings(texts, first_starts, widths[: len(first_starts)])
            yield build_batch(
                texts.fingerprints(first_starts, first_starts + min_bytes),
                strings,
                first_starts,
                np.arange(len(first_starts) + 1),
            )


def _substrings(texts: TextBatch, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return to_binary(
        texts.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def _group_equal_substrings(
    texts: TextBatch, starts: np.ndarray, lengths: np.ndarray
) -> tuple:
    return _group_equal_strings(_substrings(texts, starts, lengths))


def _group_equal_strings(strings: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct strings, the ascending row indices of each, and the group offsets."""
    encoded = strings.dictionary_encode()
    codes = encoded.indices.to_numpy()
    return (
        encoded.dictionary,
        np.argsort(codes, kind="stable"),
        lengths_to_offsets(np.bincount(codes)),
    )


def _find_repeat_occurrences(bucket: pa.Table, min_bytes: int) -> pa.Table:
    """Return all occurrences of the maximal repeats among a bucket's chunks."""
    distinct_chunks, order, row_offsets = _group_equal_strings(
        bucket["piece"].combine_chunks()
    )
    locations, location_offsets = from_binary(
        bucket["places"].take(order), _LOCATION_DTYPE
    )
    chunks = TextBatch.of(distinct_chunks)
    location_offsets = location_offsets[row_offsets]

    # A chunk with a unique routing key can only repeat as a whole. A chunk that does repeat as a
    # whole is added to the suffix array twice, regardless of how many copies it has.
    shares_key = pd.Index(
        bucket["route"].to_numpy()[order[row_offsets[:-1]]]
    ).duplicated(keep=False)
    suffix_counts = np.where(shares_key, np.diff(chunks.offsets) - min_bytes + 1, 1)
    duplicate_ids = np.flatnonzero(np.diff(location_offsets) > 1)
    chunk_ids = np.concatenate(
        [row_indices(lengths_to_offsets(suffix_counts)), duplicate_ids]
    )
    suffix_offsets = np.concatenate(
        [
            concat_ranges(np.zeros_like(suffix_counts), suffix_counts),
            np.zeros_like(duplicate_ids),
        ]
    )
    suffix_array = EnhancedSuffixArray.of(chunks, chunk_ids, suffix_offsets)
    lengths, interval_starts, interval_ends = suffix_array.maximal_repeats(min_bytes)

    suffix_ids = suffix_array.order[
        concat_ranges(interval_starts, interval_ends - interval_starts)
    ]
    copy_counts = np.diff(location_offsets)[chunk_ids[suffix_ids]] * (
        suffix_ids < suffix_counts.sum()
    )
    matches = locations[
        concat_ranges(location_offsets[chunk_ids[suffix_ids]], copy_counts)
    ]
    doc_ids = matches["doc_id"]
    starts = matches["start"] + np.repeat(suffix_offsets[suffix_ids], copy_counts)
    group_offsets = lengths_to_offsets(copy_counts)[
        lengths_to_offsets(interval_ends - interval_starts)
    ]
    group_ids = row_indices(group_offsets)
    first_doc_ids = np.minimum.reduceat(doc_ids, group_offsets[:-1])[group_ids]
    first_starts = np.minimum.reduceat(
        np.where(doc_ids == first_doc_ids, starts, MAX_DOC_ID), group_offsets[:-1]
    )
    columns = [
        first_doc_ids,
        first_starts[group_ids],
        lengths[group_ids],
        doc_ids.copy(),
        starts,
    ]
    return pa.table(columns, schema=_OCCURRENCES_SCHEMA)


def _duplicate_spans(occurrences: pa.Table) -> pa.Table:
    """Merge the spans of all but each group's first occurrence. Nested repeats mostly overlap."""
    first_doc_ids, first_starts, lengths, doc_ids, starts = (
        column.to_numpy() for column in occurrences.columns
    )
    duplicate_indices = np.flatnonzero(
        (doc_ids != first_doc_ids) | (starts != first_starts)
    )
    doc_codes, distinct_ids = pd.factorize(doc_ids[duplicate_indices])
    packed_starts = doc_codes << 32 | starts[duplicate_indices]
    packed_starts, packed_ends = _merge_ranges(
        packed_starts, packed_starts + lengths[duplicate_indices]
    )
    return pa.table(
        [
            distinct_ids[packed_starts >> 32],
            packed_starts & 0xFFFFFFFF,
            packed_ends - packed_starts,
        ],
        schema=_DUPLICATE_SPANS_SCHEMA,
    )


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges. Sorting the bounds separately preserves their union."""
    starts, ends = np.sort(starts), np.sort(ends)
    merge_indices = np.flatnonzero(ends[:-1] >= starts[1:])
    return np.delete(starts, merge_indices + 1), np.delete(ends, merge_indices)


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    bounds = np.concatenate(
        [[0], np.column_stack(_merge_ranges(starts, ends)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100 bytes or more and return per-document counts and an output digest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

"""An exact Jaccard self-join on word shingles, using R-trees of count vectors.

A corpus does not fit in one tree, so the sets are first partitioned without losing any matches:

1. Count shingles across the corpus. A set with too many shingles found nowhere else cannot match.
2. Group identical sets into equivalence classes, each represented by its smallest doc_id.
3. Apply prefix filtering: similar sets share one of their rarest shingles. The first set with such
   a shingle is its pivot, and sets with the same pivot form a canopy, so every matching pair falls
   within a canopy.
4. Split each canopy into size-bounded tiles. A task builds the tree for one tile, queries it for
   candidates, and verifies them against their shingles.

Shingles are identified by 64-bit fingerprints.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    to_binary,
    to_lists,
)
from tallyhouse.llm.blocks import Blocks, CorpusCounts, with_corpus_counts
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.count_tree import CountTree, count_vectors
from tallyhouse.llm.texts import TextBatch
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookups import KEY_ROWS, join_lookup, key_rows
from tallyhouse.storage.scratch import releasing_shuffles, stage

_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "may_link": pa.bool_(),
        "digest": pa.binary(),
        "shared": pa.binary(),
        "rarest": pa.list_(pa.int64()),
    }
)
_MERGED_LABELS_SCHEMA = pa.schema({"label": pa.int64(), "lowest": pa.int64()})
_LINKS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "partner_id": pa.int64(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search tuning. Only ``shingle_words`` and ``percent`` affect the result.

    A document's shingle set is its distinct n-grams of ``shingle_words`` words, with ASCII letters
    lowercased. A shorter document has a single shingle. Two sets match when their Jaccard
    similarity is at least ``percent``. Count vectors have ``groups`` dimensions, and a tile holds
    about ``tile_shingles`` shingles.
    """

    shingle_words: int = 5
    percent: int = 75
    groups: int = 256
    tile_shingles: int = 1 << 16

    def __post_init__(self):
        sizes = (self.shingle_words, self.groups, self.tile_shingles)
        if not 0 < self.percent <= 100 or min(sizes) < 1:
            raise ValueError(
                "The percentage must be from 1 to 100, and all sizes positive."
            )


class _Tile:
    """Build-side sets indexed in an R-tree, and the probe-side sets that query it."""

    def __init__(self, build: pa.Table, probe: pa.Table, similarity: SimilarityConfig):
        combined = pa.concat_tables([build, probe], promote_options="default")
        elements, offsets = from_binary(combined["shared"], np.uint64)
        self._percent = similarity.percent
        self._visitors = range(len(build), len(combined))
        self._labels = np.array(combined["label"])
        self._sizes = np.array(combined["n_shingles"])
        self._sets = np.split(elements, offsets[1:-1])
        self._points = count_vectors(elements, offsets, similarity.groups)
        self._tree = CountTree(self._points[: len(build)], self._sizes[: len(build)])

    def all_links(self) -> pa.Table:
        """Return every match between a probe-side label and a higher build-side label."""
        labels = self._labels
        links = self._links(lambda i, candidates: labels[candidates] > labels[i])
        rows = [(labels[i], labels[j], similarity) for i, j, similarity in links]
        return (
            pa.table(list(zip(*rows)), schema=_LINKS_SCHEMA)
            if rows
            else _LINKS_SCHEMA.empty_table()
        )

    def joined_labels(self) -> pa.Table:
        """Map each label to the lowest in its component, skipping already connected pairs."""
        min_labels = self._labels.copy()
        for i, j, _ in self._links(
            lambda i, candidates: min_labels[candidates] != min_labels[i]
        ):
            low, high = sorted(min_labels[[i, j]])
            min_labels[min_labels == high] = low
        labels, first_indices = np.unique(self._labels, return_index=True)
        return pa.table(
            [labels, min_labels[first_indices]], schema=_MERGED_LABELS_SCHEMA
        )

    def _links(
        self, should_verify: Callable[[int, np.ndarray], np.ndarray]
    ) -> Iterator[tuple]:
        for i in self._visitors:
            candidates = self._tree.candidates(
                self._points[i], self._sizes[i], self._percent
            )
            while len(candidates := candidates[should_verify(i, candidates)]):
                j, candidates = candidates[0], candidates[1:]
                intersection = np.intersect1d(
                    self._sets[i], self._sets[j], assume_unique=True
                )
                union_size = self._sizes[i] + self._sizes[j] - len(intersection)
                if 100 * len(intersection) >= self._percent * union_size:
                    yield i, j, len(intersection) / union_size


def similarity_components(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, ``n_shingles`` and ``component_id`` (the smallest connected id) for each row.

    Already connected candidates skip verification, so cost is linear in the size of a
    near-duplicate cluster. Null or wordless texts match nothing. Rows with the same doc_id are
    treated as one document with all their matches. A null doc_id has no matches and no component.
    """
    with releasing_shuffles(documents.sparkSession):
        sets = _shingle_sets(documents, similarity)
        classes = _group_identical_sets(sets)
        members = stage(
            _with_tile_counts(_assign_canopies(classes, similarity), similarity)
        )

        # Replicate the pivot to every tile of its canopy to connect clusters that span tiles.
        hash_tile = F.array(_tile_id())
        tiles = F.when(
            F.col("doc_id") == F.col("pivot"), _all_tile_ids("tiles")
        ).otherwise(hash_tile)
        assignments = members.select("pivot", F.explode(tiles).alias("tile"), "doc_id")
        intra_tile = _with_shingle_sets(
            assignments.withColumn("label", F.col("doc_id")), classes
        )
        intra_tile = intra_tile.groupBy("pivot", "tile").applyInArrow(
            lambda tile: _Tile(tile, tile, similarity).joined_labels(),
            from_arrow_schema(_MERGED_LABELS_SCHEMA),
        )
        components = connected_components(
            _class_membership(sets, classes).union(intra_tile)
        )

        # Any edge still missing has an endpoint outside its canopy's largest component.
        multi_tile = stage(
            _with_component_labels(
                members.where("tiles > 1").drop("tiles"), components, "label"
            )
        )
        remaining = stage(_exclude_largest_component(multi_tile))
        if not remaining.isEmpty():
            cross_tile = _search_tile_pairs(
                multi_tile,
                remaining,
                classes,
                similarity,
                _Tile.joined_labels,
                _MERGED_LABELS_SCHEMA,
            )
            components = connected_components(components.union(cross_tile))
    return _with_component_labels(
        sets.select("doc_id", "n_shingles"), components, "component_id"
    )


def similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matches between class representatives, and every other member's ``class_id``.

    Each match has doc_id, the larger ``partner_id`` and their ``similarity``. The output is
    quadratic in the size of a near-duplicate cluster. ``similarity_components`` avoids this, and
    documents how nulls, wordless texts and duplicate ids are handled.
    """
    with releasing_shuffles(documents.sparkSession):
        sets = _shingle_sets(documents, similarity)
        classes = _group_identical_sets(sets)
        members = _assign_canopies(classes, similarity).withColumn(
            "label", F.col("doc_id")
        )
        links = _search_tile_pairs(
            members, members, classes, similarity, _Tile.all_links, _LINKS_SCHEMA
        ).distinct()
        return links, _class_membership(sets, classes).where("doc_id != class_id")


def link_counts(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each doc_id's ``class_id`` and ``n_links``, the number of other documents it matches.

    Counts are derived from class sizes, so exact duplicates are never expanded into pairs. A null
    or wordless text forms a singleton class with no matches. Rows are deduplicated by doc_id, using
    the text hash as a tiebreaker. Rows with a null doc_id are dropped.
    """
    by_id = documents.where("doc_id IS NOT NULL").groupBy("doc_id")
    texts = stage(by_id.agg(F.min_by("text", F.xxhash64("text")).alias("text")))
    links, duplicates = similar_pairs(texts, similarity)
    members = texts.select("doc_id").join(duplicates, "doc_id", "left")
    members = stage(members.withColumn("class_id", F.coalesce("class_id", "doc_id")))
    classes = members.groupBy("class_id").agg(key_rows(), F.count("*").alias("size"))

    symmetrize_expr = (
        "stack(2, doc_id, partner_id, partner_id, doc_id) AS (linked_id, class_id)"
    )
    edges = stage(links.selectExpr(symmetrize_expr))
    sizes = (
        edges.groupBy("class_id")
        .agg(key_rows())
        .join(classes.drop(KEY_ROWS), "class_id")
    )
    adjacent = join_lookup(edges, sizes, ["class_id"]).groupBy(
        F.col("linked_id").alias("class_id")
    )
    totals = classes.join(
        adjacent.agg(F.sum("size").alias("beyond")), "class_id", "left"
    )
    degrees = totals.selectExpr(
        "class_id", KEY_ROWS, "size - 1 + zeroifnull(beyond) AS n_links"
    )
    return join_lookup(members, degrees, ["class_id"])


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the document with the smallest doc_id in each component, with all its columns.

    Rows sharing that id are deduplicated, using the text hash as a tiebreaker. Rows with a null
    doc_id are kept.
    """
    components = similarity_components(documents, similarity).where(
        "doc_id IS NOT NULL"
    )
    components = components.groupBy("doc_id", "component_id").count()
    duplicates = components.where("doc_id != component_id OR count > 1")
    keep_flags = stage(
        duplicates.selectExpr("doc_id", "doc_id = component_id AS stays_once")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    tied_rows = rows.join(stage(keep_flags.where("stays_once")), "doc_id", "left_semi")
    deduped = tied_rows.groupBy("doc_id").agg(
        F.min_by("row", F.xxhash64("row.text")).alias("row")
    )
    return (
        rows.join(keep_flags, "doc_id", "left_anti")
        .unionByName(deduped)
        .select("row.*")
    )


def _shingle_sets(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Summarize each row's shingle set. Shared shingles are stored only for sets that may match."""
    length = similarity.shingle_words
    percent = similarity.percent

    def summarize_sets(block: pa.Table, corpus_counts: CorpusCounts) -> pa.Table:
        hashes, offsets = TextBatch.of(block["text"]).shingles(length)
        sizes = np.diff(offsets)
        frequencies = corpus_counts(hashes)
        digests = np.column_stack(
            [row_sums(hashes, offsets), row_sums(mix64(hashes), offsets)]
        )
        num_shared = row_sums(frequencies > 1, offsets)
        # A match lacks fewer than prefix_len shared shingles, so it has one of the prefix_len rarest.
        prefix_len = np.maximum(num_shared - (percent * sizes + 99) // 100 + 1, 0) * (
            sizes > 0
        )
        may_link = prefix_len > 0

        shared = np.flatnonzero((frequencies > 1) & np.repeat(may_link, sizes))
        bounds = lengths_to_offsets(num_shared * may_link)
        by_freq = shared[
            np.argsort(row_indices(bounds) << 32 | frequencies[shared], kind="stable")
        ]
        columns = [
            block["doc_id"],
            sizes,
            may_link,
            to_binary(digests.ravel(), 2 * np.arange(len(offsets))),
            to_binary(hashes[shared], bounds),
            to_lists(
                hashes[by_freq[concat_ranges(bounds[:-1], prefix_len)]].view(np.int64),
                lengths_to_offsets(prefix_len),
            ),
        ]
        return pa.table(columns, schema=_SETS_SCHEMA)

    def hash_shingles(texts: TextBatch) -> np.ndarray:
        return texts.shingles(length)[0]

    blocks = Blocks.of(documents)
    return stage(
        with_corpus_counts(
            blocks, hash_shingles, summarize_sets, _SETS_SCHEMA, blocks.count
        )
    )


def _filter_linkable(sets: DataFrame) -> DataFrame:
    return sets.where("may_link AND doc_id IS NOT NULL")


def _group_identical_sets(sets: DataFrame) -> DataFrame:
    first_exprs = [
        F.first(name).alias(name) for name in ("n_shingles", "shared", "rarest")
    ]
    classes = _filter_linkable(sets).groupBy("digest")
    return stage(classes.agg(key_rows(), F.min("doc_id").alias("doc_id"), *first_exprs))


def _class_membership(sets: DataFrame, classes: DataFrame) -> DataFrame:
    class_ids = classes.select("digest", KEY_ROWS, F.col("doc_id").alias("class_id"))
    df = _filter_linkable(sets).select("doc_id", "digest")
    is_duplicate = F.col(KEY_ROWS) > 1
    return join_lookup(
        df, class_ids, ["digest"], where=is_duplicate, is_staged=True
    ).drop("digest")


def _assign_canopies(classes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per class and canopy ``pivot``, with the class's weight for tile sizing."""
    weight = (F.col("n_shingles") + similarity.groups).alias("weight")
    postings = classes.select("doc_id", weight, F.explode("rarest").alias("shingle"))
    pivots = postings.groupBy("shingle").agg(key_rows(), F.min("doc_id").alias("pivot"))
    assignments = join_lookup(postings, pivots, ["shingle"], where=F.col(KEY_ROWS) > 1)
    return stage(assignments.select("pivot", "doc_id", "weight").distinct())


def _tile_counts(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    tiles = F.least(
        F.ceil(F.sum("weight") / similarity.tile_shingles), F.ceil(F.count("*") / 2)
    )
    return members.groupBy("pivot").agg(key_rows(), tiles.alias("tiles"))


def _with_tile_counts(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return join_lookup(members, _tile_counts(members, similarity), ["pivot"])


def _tile_id() -> Column:
    return F.pmod(F.xxhash64("pivot", "doc_id"), F.col("tiles"))


def _all_tile_ids(tile_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(tile_count_col) - 1)


def _with_shingle_sets(df: DataFrame, classes: DataFrame) -> DataFrame:
    return df.join(classes.select("doc_id", "n_shingles", "shared"), "doc_id")


def _with_component_labels(
    df: DataFrame, components: DataFrame, output_col: str
) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn(output_col, F.coalesce("component", "doc_id")).drop(
        "component"
    )


def _exclude_largest_component(members: DataFrame) -> DataFrame:
    component_sizes = members.groupBy("pivot", "label").count()
    largest = F.max(F.struct("count", "label"))["label"].alias("largest")
    canopies = component_sizes.groupBy("pivot").agg(
        F.sum("count").alias(KEY_ROWS), largest
    )
    return (
        join_lookup(members, canopies, ["pivot"])
        .where("label != largest")
        .drop("largest")
    )


def _search_tile_pairs(
    build_df: DataFrame,
    probe_df: DataFrame,
    classes: DataFrame,
    similarity: SimilarityConfig,
    search_fn: Callable[[_Tile], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``search_fn`` to every pair of build-side and probe-side tiles within each canopy."""

    def group_by_tile_pair(
        members: DataFrame, other_df: DataFrame, tile_col: str, other_col: str
    ):
        other_tiles = _tile_counts(other_df, similarity).selectExpr(
            "pivot", "tiles AS other_tiles"
        )
        df = join_lookup(
            members,
            _tile_counts(members, similarity).join(other_tiles, "pivot"),
            ["pivot"],
        )
        df = _with_shingle_sets(df, classes).withColumn(tile_col, _tile_id())
        df = df.withColumn(other_col, F.explode(_all_tile_ids("other_tiles")))
        # Re-alias the columns to avoid ambiguous references, since both sides share a lineage.
        columns = ["pivot", "home", "party", "doc_id", "label", "n_shingles", "shared"]
        return df.select(*columns).toDF(*columns).groupBy("pivot", "home", "party")

    def search_pair(build: pa.Table, probe: pa.Table) -> pa.Table:
        has_both = len(build) and len(probe)
        return (
            search_fn(_Tile(build, probe, similarity))
            if has_both
            else schema.empty_table()
        )

    build_groups = group_by_tile_pair(build_df, probe_df, "home", "party")
    probe_groups = group_by_tile_pair(probe_df, build_df, "party", "home")
    return build_groups.cogroup(probe_groups).applyInArrow(
        search_pair, from_arrow_schema(schema)
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by at least 75% Jaccard similarity on five-word shingles."""
    return similarity_components(read_table(spark, data_dir, "documents"))

"""Approximate nearest neighbour search by Euclidean distance, using random-projection forests.

Vectors are hash-partitioned by id into segments of bounded size, so duplicate vectors do not cause
skew. Each segment is indexed by a forest and searched by blocks of queries. Candidates from the
visited leaves are ranked by exact distance, and the top results are merged across segments.

The number of leaves to visit depends on the data, so each task calibrates it: it runs a brute-force
search for a sample of its queries and finds the leaf budget that reaches the target recall on them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.projection_forest import Forest
from tallyhouse.operators.sequences import top_per_group
from tallyhouse.storage.scratch import stage

_MIN_SEGMENTS = 8
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    """Forest parameters, target ``recall`` on ``probes`` sample queries, and per-task sizes."""

    trees: int = 16
    leaf_size: int = 32
    recall: float = 0.95
    probes: int = 32
    segment_rows: int = 50_000
    block_queries: int = 5_000
    seed: int = 0


class _Vectors:
    """Vectors of the same dimension, sorted by id."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        self.matrix = (
            rows["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
        )

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        return zip(self.ids, self.matrix)

    def nearest(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple:
        """Return the ``k`` nearest of ``rows`` and their distances, excluding the query's own id.

        ``rows`` must hold row indices in ascending order.
        """
        rows = rows[self.ids[rows] != query_id]
        diffs = self.matrix[rows] - query
        distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        top_k = np.argsort(distances, kind="stable")[:k]
        return rows[top_k], distances[top_k]


# Takes a segment and a block of queries, and yields the candidate row indices for each query.
_CandidateGenerator = Callable[[_Vectors, _Vectors], Iterator[np.ndarray]]


def nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest items for each query.

    Both inputs have vec_id and embedding columns. The result has query_id, a 1-based ``rank``,
    vec_id and the distance as ``score``. A query is compared only with vectors of the same
    dimension, excluding its own id; if there are fewer than ``k``, all are returned. Ties go to the
    smaller vec_id. Rows with a null id are dropped, as are vectors that are null, empty or all
    zeros, or contain a null or non-finite value. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """

    def generate_candidates(segment: _Vectors, block: _Vectors) -> Iterator[np.ndarray]:
        forest = Forest(segment.matrix, search.trees, search.leaf_size, search.seed)
        leaf_budget = _leaves_needed(forest, segment, block, k, search)
        for _, query in block:
            leaves = forest.leaves(query)
            is_candidate = np.zeros(len(segment.ids), bool)
            is_candidate[np.concatenate(list(islice(leaves, leaf_budget)))] = True
            while np.count_nonzero(is_candidate) < min(k + 1, len(is_candidate)):
                is_candidate[next(leaves)] = True
            yield np.flatnonzero(is_candidate)

    return _rank_neighbours(queries, items, k, search, generate_candidates)


def measure_recall(
    results: DataFrame, queries: DataFrame, items: DataFrame, k: int = 10
) -> float:
    """Return the recall@k of ``results`` against brute force, or 1 if no true neighbours exist."""

    def generate_all_candidates(
        segment: _Vectors, block: _Vectors
    ) -> Iterator[np.ndarray]:
        return repeat(np.arange(len(segment.ids)))

    exact_df = _rank_neighbours(
        queries, items, k, SearchConfig(), generate_all_candidates
    ).select("query_id", "vec_id")
    joined_df = exact_df.join(
        results.select("query_id", "vec_id", "rank"), ["query_id", "vec_id"], "left"
    )
    return joined_df.agg(
        F.coalesce(F.try_divide(F.count("rank"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _leaves_needed(
    forest: Forest, segment: _Vectors, block: _Vectors, k: int, search: SearchConfig
) -> int:
    """Estimate from sample queries how many leaves to visit to reach the target recall."""
    hit_ranks = []
    for query_id, query in islice(
        block, 0, None, math.ceil(len(block.ids) / search.probes)
    ):
        missing = set(
            segment.nearest(query_id, query, np.arange(len(segment.ids)), k)[0].tolist()
        )
        for leaf_rank, leaf in enumerate(forest.leaves(query), start=1):
            if not missing:
                break
            hits = missing.intersection(leaf.tolist())
            hit_ranks += [leaf_rank] * len(hits)
            missing -= hits
    return max(
        int(np.quantile(hit_ranks or [0], search.recall, method="higher")), search.trees
    )


def _rank_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    search: SearchConfig,
    candidate_fn: _CandidateGenerator,
) -> DataFrame:
    def search_segment(item_table: pa.Table, query_table: pa.Table) -> pa.Table:
        if not (len(item_table) and len(query_table)):
            return _NEIGHBOURS_SCHEMA.empty_table()
        segment = _Vectors(item_table)
        block = _Vectors(query_table)
        results = []
        for (query_id, query), rows in zip(block, candidate_fn(segment, block)):
            rows, distances = segment.nearest(query_id, query, rows, k)
            results.append((np.full(len(rows), query_id), segment.ids[rows], distances))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            schema=_NEIGHBOURS_SCHEMA,
        )

    queries = _clean_vectors(queries)
    items = _clean_vectors(items)
    num_partitions = {
        "segment": max(math.ceil(items.count() / search.segment_rows), _MIN_SEGMENTS),
        "block": max(math.ceil(queries.count() / search.block_queries), 1),
    }

    def partition_and_replicate(
        df: DataFrame, hash_col: str, replica_col: str
    ) -> GroupedData:
        df = df.withColumn(
            hash_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions[hash_col])).cast("int"),
        )
        df = df.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_partitions[replica_col] - 1))),
        )
        return df.withColumn("dimensions", F.size("embedding")).groupBy(
            *num_partitions, "dimensions"
        )

    cogrouped = partition_and_replicate(items, "segment", "block").cogroup(
        partition_and_replicate(queries, "block", "segment")
    )
    segment_results = cogrouped.applyInArrow(
        search_segment, from_arrow_schema(_NEIGHBOURS_SCHEMA)
    )
    top_k = top_per_group(
        segment_results, k, keys=["query_id"], order=["score", "vec_id"]
    )
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    df = df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return stage(df.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each embedding with an id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.where("vec_id % 100 = 0"), embeddings)

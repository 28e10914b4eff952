import math
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.neighbours import (
    SearchConfig,
    forest_neighbours,
    measure_recall,
    nearest_neighbours,
)
from tallyhouse.llm.projection_forest import Forest
from tests.builders import make_df


def create_embeddings_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["rank", "score", "segment", "block", "query_id"], F.lit("x")
    )
    return make_df(
        spark, "vec_id long, embedding array<double>", list(rows)
    ).withColumns(conflicting_columns)


def compute_exact_neighbour_pairs(matrix, query_ids):
    distances_by_query = {
        query_id: np.linalg.norm(matrix - matrix[query_id], axis=1)
        for query_id in query_ids
    }
    return {
        (query_id, neighbour_id)
        for query_id, distances in distances_by_query.items()
        for neighbour_id in [
            i for i in np.argsort(distances, kind="stable") if i != query_id
        ][:10]
    }


def test_top_leaves_contain_exact_neighbours_of_clustered_vectors():
    rng = np.random.default_rng(13)
    matrix = rng.normal(size=(100, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.1, (5000, 32)
    )
    forest = Forest(matrix, trees=8, leaf_size=32, seed=0)
    assert sum(map(len, forest.leaves(matrix[0]))) == 8 * 5000
    for query_id, neighbour_id in compute_exact_neighbour_pairs(
        matrix, range(0, 5000, 500)
    ):
        assert neighbour_id in np.concatenate(
            list(islice(forest.leaves(matrix[query_id]), 24))
        )


def test_recall_on_random_vectors_with_many_duplicates(spark):
    matrix = np.random.default_rng(14).normal(size=(9000, 24))
    matrix[::3] = matrix[0]
    embeddings_df = create_embeddings_df(spark, enumerate(matrix.tolist()))
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    neighbours_df = nearest_neighbours(
        queries_df, embeddings_df, search=SearchConfig(block_queries=300)
    )
    rows = sorted(neighbours_df.collect())
    exact_pairs = compute_exact_neighbour_pairs(matrix, range(0, 9000, 20))
    recall = len(exact_pairs & {(row.query_id, row.vec_id) for row in rows}) / len(
        exact_pairs
    )
    assert len(rows) == len(exact_pairs) and recall >= 0.95
    assert measure_recall(neighbours_df, queries_df, embeddings_df) == pytest.approx(
        recall
    )
    assert rows == sorted(rows, key=lambda row: (row.query_id, row.score, row.vec_id))
    assert [row.vec_id for row in rows[:10]] == list(range(3, 31, 3))
    for row in rows:
        assert row.score == pytest.approx(
            math.dist(matrix[row.query_id], matrix[row.vec_id])
        )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (1, [1.0, -2.0]),
        (3, [2.0, 0.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    )
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10"), embeddings_df
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 3, 1.0),
        (0, 2, 1, 2.0),
        (0, 3, 2, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert (
        nearest_neighbours(
            create_embeddings_df(spark, rows), create_embeddings_df(spark, rows)
        ).count()
        == 0
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(read_table(spark, sample_dir, "embeddings").collect())
    exact_pairs = compute_exact_neighbour_pairs(
        np.array([row.embedding for row in rows]), range(0, len(rows), 100)
    )
    actual_pairs = {
        (row.query_id, row.vec_id)
        for row in forest_neighbours(spark, sample_dir).collect()
    }
    assert len(actual_pairs) == len(exact_pairs) and len(
        actual_pairs & exact_pairs
    ) >= 0.9 * len(exact_pairs)

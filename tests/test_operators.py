import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators import lookups
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.histograms import weighted_mode, with_middle_values
from tallyhouse.operators.lookups import join_lookup, key_rows
from tallyhouse.operators.sequences import (
    top_per_group,
    with_row_number,
    with_previous_value,
)
from tallyhouse.operators.stacking import full_outer_join_all
from tallyhouse.storage.scratch import stage
from tests.builders import Stop, make_df, stop
from tests.comparing import collect_sorted


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaabc"), ts, rng.choice([None, None, None, ts]))
        for ts in range(300)
    ]
    return make_df(spark, "key string, at int, value int", rng.sample(rows, 200))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, hot_keys, how):
    keys = [None] * 30 + [key for key in range(12) for _ in range(key)]
    df = make_df(spark, "key int", [[key] for key in keys])
    lookup_df = df.groupBy("key").agg(key_rows(), F.count("*").alias("size"))
    predicate = F.col("size") % 2 == 0
    right_df = lookup_df.filter(predicate).selectExpr("key AS other", "size")
    expected_df = df.join(right_df, F.expr("key <=> other"), how).drop("other")
    assert collect_sorted(
        join_lookup(df, lookup_df, ["key"], how, where=predicate)
    ) == collect_sorted(expected_df)


def test_staged_lookup_is_not_written_again(spark, hot_keys, monkeypatch):
    df = make_df(spark, "key int", [[None]] * 9 + [[1]] * 4 + [[2]])
    lookup_df = stage(df.groupBy("key").agg(key_rows(), F.count("*").alias("size")))
    expected_df = make_df(
        spark, "key int, size long", [(None, 9)] * 9 + [(1, 4)] * 4 + [(2, 1)]
    )
    monkeypatch.setattr(lookups, "stage", stop)
    assert collect_sorted(
        join_lookup(df, lookup_df, ["key"], is_staged=True)
    ) == collect_sorted(expected_df)


def test_lookup_join_keeps_hot_key_distributed_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(0, 30_000, 1, 30).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )
    joined_df = join_lookup(
        skewed_df, skewed_df.groupBy("key").agg(key_rows(), F.count("*")), ["key"]
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.isnull("key")).alias("hot")
    )
    assert max(row.hot for row in partition_counts_df.collect()) <= 10_000 / 3


def test_previous_value_is_carried_across_buckets(events):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = events.withColumn(
        "previous", F.last("value", ignorenulls=True).over(preceding_window)
    )
    bucket = F.floor(F.col("at") / 10)
    bucketed_df = with_previous_value(
        events, "previous", "value", keys=["key"], order=["at"], bucket=bucket
    )
    assert collect_sorted(bucketed_df.select(*expected_df.columns)) == collect_sorted(
        expected_df
    )


def test_row_numbers_continue_across_buckets(events):
    expected_df = events.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("at"))
    )
    bucketed_df = with_row_number(
        events, "n", keys=["key"], order=["at"], bucket=F.expr("at div 10")
    )
    assert collect_sorted(bucketed_df.select(*expected_df.columns)) == collect_sorted(
        expected_df
    )


def test_returns_top_n_rows_per_group(spark):
    df = make_df(spark, "key string, x int", [("a", 1), ("a", 3), ("a", 2), (None, 9)])
    top_df = top_per_group(df, 2, keys=["key"], order=[F.desc("x")])
    assert set(collect_sorted(top_df)) == {("a", 3, 1), ("a", 2, 2), (None, 9, 1)}


def test_computes_low_and_high_medians_from_histogram(spark):
    rng = random.Random(4)
    bins = [
        (rng.randrange(30), rng.randrange(9), rng.randint(1, 3)) for _ in range(100)
    ]
    histogram_df = make_df(spark, "key int, x int, n int", bins)
    actual = with_middle_values(histogram_df, ["key"], F.col("x"), F.col("n")).collect()
    for row in actual:
        values = [x for key, x, n in bins if key == row.key for _ in range(n)]
        assert row.lower_middle == statistics.median_low(values)
        assert row.upper_middle == statistics.median_high(values)


def test_weighted_mode_ignores_nulls_and_breaks_ties_by_value(spark):
    counts_df = make_df(
        spark, "x string, n int", [(None, 9), ("b", 2), ("a", 2), ("A", 1)]
    )
    assert counts_df.agg(weighted_mode(F.col("x"), "n")).first()[0] == "a"


def test_full_outer_join_preserves_all_keys(spark):
    left_df = make_df(spark, "key int, a int", [(None, 1), (1, 2)])
    right_df = make_df(spark, "key int, b int", [(None, 3), (2, 4)])
    joined_df = full_outer_join_all(left_df, right_df, on=["key"])
    assert set(collect_sorted(joined_df)) == {(None, 1, 3), (1, 2, None), (2, None, 4)}


def test_connected_components_of_chain_star_and_random_graphs(spark, hot_keys):
    rng = random.Random(5)
    chain = rng.sample(range(100), 100)
    edges = list(zip(chain, chain[1:])) + [(150, node) for node in range(100, 200)]
    edges += [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)
    ] * 2
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    actual = connected_components(make_df(spark, "a int, b int", edges)).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in labels.items() if node != root
    )


def test_concurrent_actions_return_results_or_propagate_error(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(Stop):
        run_concurrently(spark, spark.range(3).count, stop)

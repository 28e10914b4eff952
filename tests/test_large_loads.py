"""Tests for the shuffle volume and memory usage of large loads. All rows are synthetic."""

from itertools import takewhile

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cleaning.duplicates import duplicate_order_keys
from tallyhouse.cleaning.orders import fact_orders
from tallyhouse.operators import sieves
from tallyhouse.plans import audit_log, merges
from tallyhouse.plans.load import rebuild
from tallyhouse.reporting.dashboard import headline_cube
from tallyhouse.statements import load_statement
from tallyhouse.storage.scratch import stage, writing_unsorted
from tallyhouse.warehouse.layout import Warehouse
from tests.builders import (
    make_fact_df,
    make_files_df,
    make_df,
    order,
    make_raw_df,
    raw_row,
    sales_file,
)
from tests.comparing import assert_matches_sql, collect_sorted

ROW_COUNT = 12_000
# Total size of the product IDs in ROW_COUNT rows. They are digests, so a shuffle cannot compress them.
PAYLOAD_BYTES = ROW_COUNT * 512


def create_wide_df(spark, prefix: str, *extra_rows: dict, day: int = 1) -> DataFrame:
    """Stage and return ``ROW_COUNT`` wide raw rows with unique order IDs, plus ``extra_rows``."""
    digests = [F.sha2(F.concat("id", F.lit(salt)), 512) for salt in "abcd"]
    overrides = {
        "order_id": F.concat(F.lit(prefix), "id"),
        "product_id": F.concat(*digests),
        "row_number_in_file": F.col("id") + 100,
    }
    wide_df = (
        spark.range(ROW_COUNT)
        .crossJoin(make_raw_df(spark, raw_row(None, day)))
        .withColumns(overrides)
    )
    return stage(
        wide_df.drop("id").unionByName(make_raw_df(spark, *extra_rows)).coalesce(1)
    )


def get_stage_metrics(spark, action) -> list:
    """Run ``action`` and return Spark's metrics for each of its stages."""

    def iter_stages():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        newest_first = context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return (newest_first.apply(index) for index in range(newest_first.size()))

    previous_stage_id = next(iter_stages()).stageId()
    action()
    return list(
        takewhile(lambda metrics: metrics.stageId() > previous_stage_id, iter_stages())
    )


def get_shuffle_write_bytes(spark, action) -> int:
    return sum(
        metrics.shuffleWriteBytes() for metrics in get_stage_metrics(spark, action)
    )


@pytest.fixture(autouse=True)
def too_large_to_broadcast(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", words)
    duplicate_keys = [(None,), *((key,) for key in range(20))]
    df = make_df(
        spark,
        "key long",
        [*duplicate_keys, *duplicate_keys, *((key,) for key in range(20, 500))],
    )
    keys_df = make_df(spark, "key int", duplicate_keys)
    for candidates_df, unmatched_df in (
        sieves.split_duplicate_candidates(df, "key"),
        sieves.split_by_keys(df, keys_df, "key"),
    ):
        assert collect_sorted(candidates_df.union(unmatched_df)) == collect_sorted(df)
        assert not set(duplicate_keys) & set(collect_sorted(unmatched_df))
        assert words == 1 or unmatched_df.count() == 480


def test_overlapping_writes_restore_session_config(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context = writing_unsorted(spark)
    first_context.__enter__()
    with writing_unsorted(spark):
        first_context.__exit__(None, None, None)
        assert int(spark.conf.get(conf_key)) > 1
    assert spark.conf.get(conf_key, None) is None


def test_rebuild_shuffles_only_rows_with_duplicate_ids(spark, tmp_path):
    extra_rows = [
        raw_row("n1", qty="2"),
        raw_row("n2", qty="0"),
        raw_row("bad", qty="0"),
    ]
    raw_df = create_wide_df(spark, "n", *extra_rows, raw_row(None))
    files_df = make_files_df(spark, sales_file())
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        get_shuffle_write_bytes(spark, lambda: rebuild(raw_df, files_df, warehouse))
        < PAYLOAD_BYTES / 4
    )
    assert collect_sorted(warehouse.edition.fact.read()) == collect_sorted(
        fact_orders(raw_df)
    )
    assert warehouse.edition.raw.read().count() == ROW_COUNT + 4


def test_rebuild_compacts_input_partitions_into_one_file(spark, tmp_path):
    raw_df = create_wide_df(spark, "n")
    warehouse = Warehouse(spark, str(tmp_path))
    rebuild(raw_df.repartition(8), make_files_df(spark, sales_file()), warehouse)
    for table in (warehouse.edition.raw, warehouse.edition.fact):
        assert len(table.read().inputFiles()) == 1


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory):
    """Write stored orders and a raw batch that duplicates a few stored and in-batch order IDs."""
    folder = tmp_path_factory.mktemp("wide")
    resent_rows = [
        raw_row("old1", 4, "late_arrivals", qty="2"),
        raw_row("old2", 4, qty="3"),
    ]
    raw_df = create_wide_df(
        spark, "new", *resent_rows, raw_row("new1", 5, "a"), raw_row(None, 4), day=4
    )
    raw_df.write.parquet(f"{folder}/raw_orders.parquet")
    stored_df = fact_orders(create_wide_df(spark, "old"))
    stored_df.coalesce(1).write.parquet(f"{folder}/stored_orders.parquet")
    return str(folder)


def assert_shuffles_few_rows(spark, job, statement_name: str, data_dir: str) -> None:
    def run() -> None:
        assert_matches_sql(
            job(spark, data_dir), load_statement(statement_name), data_dir
        )

    assert get_shuffle_write_bytes(spark, run) < PAYLOAD_BYTES / 2


def test_upsert_shuffles_only_orders_with_matching_ids(spark, wide_dir):
    job = merges.fact_upsert_late_corrections
    assert_shuffles_few_rows(spark, job, "upserted_orders", wide_dir)


def test_audit_log_shuffles_only_rows_with_duplicate_ids(spark, wide_dir):
    assert_shuffles_few_rows(
        spark, audit_log.order_audit_log, "order_versions", wide_dir
    )


def test_listing_duplicate_ids_does_not_sort_unique_rows(spark, wide_dir):
    assert_shuffles_few_rows(spark, duplicate_order_keys, "repeated_orders", wide_dir)


def test_merge_shuffles_only_orders_with_matching_ids(spark, wide_dir):
    assert_shuffles_few_rows(
        spark, merges.fact_merge_new_orders, "merged_orders", wide_dir
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (merges.fact_merge_new_orders, "merged_orders"),
        (merges.fact_upsert_late_corrections, "upserted_orders"),
        (audit_log.order_audit_log, "order_versions"),
        (duplicate_order_keys, "repeated_orders"),
    ],
)
def test_saturated_bloom_filter_does_not_change_results(
    spark, awkward_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", 1)
    assert_matches_sql(job(spark, awkward_dir), load_statement(sql), awkward_dir)


def test_weekly_merges_shuffle_only_orders_with_matching_ids(spark, wide_dir):
    assert_shuffles_few_rows(
        spark, merges.daily_mart_refresh, "refreshed_daily_mart", wide_dir
    )


def test_distinct_customer_count_parallelism_scales_with_order_count(spark):
    order_count = 80_000 * max(spark.sparkContext.defaultParallelism, 8)
    orders_df = spark.range(order_count).crossJoin(
        F.broadcast(make_fact_df(spark, order("a")))
    )
    cube_df = headline_cube(
        orders_df.withColumn("customer_id", F.col("id").cast("string"))
    )
    rows = []
    stage_metrics = get_stage_metrics(spark, lambda: rows.extend(cube_df.collect()))
    count_stage = next(
        metrics
        for metrics in stage_metrics
        if metrics.shuffleReadRecords() >= order_count
    )
    assert order_count / count_stage.numTasks() <= 50_000
    assert [(row.total_orders, row.unique_customers) for row in rows] == [
        (order_count, order_count)
    ] * 8

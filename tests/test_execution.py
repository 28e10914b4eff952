"""Tests for job execution: scans, shuffles, and resilience to data skew and task failures."""

import re
from collections.abc import Iterator
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.cleaning import audit
from tallyhouse.cleaning.orders import fact_orders
from tallyhouse.plans import merges
from tallyhouse.plans.load import (
    summarise_tables,
    load_folder,
    rebuild,
    replace_raw_rows,
)
from tallyhouse.quality import checks, nulls
from tallyhouse.reporting import dashboard, investigation
from tallyhouse.sources import tables
from tallyhouse.sources.discovery import discover_files
from tallyhouse.sources.ingest import read_files
from tallyhouse.statements import load_statement
from tallyhouse.storage.tables import DatePartitionedTable
from tallyhouse.streaming.monitors import resent_rows
from tallyhouse.warehouse import marts
from tallyhouse.warehouse.layout import Warehouse
from tests.builders import csv_text, make_raw_df, raw_row, write_files
from tests.comparing import assert_matches_sql


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_plan_operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def get_shuffle_row_counts(spark, action) -> list[int]:
    """Run ``action`` and return the number of shuffle records written by each of its stages."""

    def iter_stages() -> Iterator:
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_desc = sc.statusStore().stageList(None, False, False, no_quantiles, None)
        return (stages_desc.apply(i) for i in range(stages_desc.size()))

    last_stage_id = next(iter_stages()).stageId()
    action()
    new_stages = takewhile(lambda stage: stage.stageId() > last_stage_id, iter_stages())
    return [stage.shuffleWriteRecords() for stage in new_stages]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (marts.mart_region_revenue, "region net_revenue"),
        (checks.date_mismatch_check, "order_timestamp source_file business_date"),
        (nulls.null_rate_trend, " ".join([*schemas.BUSINESS_COLUMNS, "business_date"])),
        (
            checks.business_rule_check,
            "order_id order_timestamp product_id qty unit_price discount_pct source_file "
            "business_date",
        ),
        (
            audit.transform_stats,
            "order_id order_timestamp customer_id product_id qty unit_price discount_pct "
            "row_number_in_file source_path",
        ),
    ],
)
def test_job_uses_single_scan_with_column_pruning(spark, sample_dir, job, columns):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(job(spark, sample_dir))
    )
    assert re.findall(r"(\w+):", read_schema) == columns.split()


def test_dashboard_filters_are_pushed_down(spark, sample_dir):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*",
        get_physical_plan(dashboard.filtered_kpis(spark, sample_dir)),
    )
    for predicate in ("GreaterThanOrEqual(business_date", "In(region", "In(category"):
        assert predicate in pushed_filters


def test_cleaning_deduplicates_map_side_before_single_shuffle(
    spark, sample_dir, set_conf
):
    set_conf("spark.sql.adaptive.enabled", False)
    fact_df = fact_orders(tables.raw_orders(spark, sample_dir))
    operators = [
        op
        for op in get_plan_operators(fact_df)
        if re.search("Scan|Aggregate|Exchange|Python", op)
    ]
    assert operators == ["Scan", "SortAggregate", "Exchange", "SortAggregate"]
    # Operators that use whole-stage codegen are prefixed with an asterisk.
    assert not re.search(r"(^|- )Project", get_physical_plan(fact_df), re.MULTILINE)


def test_top_orders_applies_group_limit_before_shuffle(spark, sample_dir):
    operators = get_plan_operators(
        investigation.top_orders_formula_check(spark, sample_dir)
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize("broadcast_bytes", [10**7, -1])
def test_large_file_is_split_across_partitions(
    spark, tmp_path, set_conf, split_csv_every, broadcast_bytes
):
    split_csv_every(2_000)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rows = [raw_row(str(i), product_name='"two\nlines"') for i in range(1000)]
    folder = write_files(tmp_path, {"sales_2025-03-01.csv": csv_text(*rows)})
    counts = count_rows_per_partition(
        read_files(discover_files(spark, folder), folder).rows()
    )
    assert sum(counts) == 1000
    assert max(counts) < 333


def test_load_shuffles_once_by_id_and_once_by_date(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [raw_row(str(i)) for i in range(3000)]
    folder = write_files(tmp_path / "drop", {"sales_2025-03-01.csv": csv_text(*rows)})
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    files_df = discover_files(spark, folder)
    assert (
        max(
            get_shuffle_row_counts(
                spark, lambda: replace_raw_rows(files_df, folder, warehouse.edition)
            )
        )
        == 1
    )
    shuffle_counts = get_shuffle_row_counts(
        spark, lambda: load_folder(folder, warehouse)
    )
    assert [count for count in shuffle_counts if count > 100] == [3000, 3000]


def test_date_investigation_shuffles_order_ids_once(spark, sample_dir):
    id_count = (
        tables.raw_orders(spark, sample_dir).select("order_id").distinct().count()
    )
    shuffle_counts = get_shuffle_row_counts(
        spark, lambda: investigation.date_investigation(spark, sample_dir).collect()
    )
    assert len([count for count in shuffle_counts if count >= id_count]) == 1


@pytest.mark.parametrize(
    "merge",
    [
        lambda fact_table, raw_df: merges.insert_new_orders(
            fact_table, fact_orders(raw_df)
        ),
        lambda fact_table, raw_df: merges.upsert_late_orders(
            fact_table, fact_orders(raw_df)
        ),
        merges.replace_redelivered_dates,
        lambda fact_table, raw_df: resent_rows(raw_df, fact_table.read()).collect(),
    ],
)
def test_small_load_does_not_shuffle_existing_orders(
    spark, sample_dir, tmp_path, set_conf, merge
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", 5000)
    date_expr = F.expr("date_add(DATE '2025-03-01', pmod(hash(order_id), 2))")
    fact_table = DatePartitionedTable(spark, str(tmp_path), schemas.FACT)
    fact_table.replace(
        tables.stored_orders(spark, sample_dir).withColumn("business_date", date_expr)
    )
    raw_df = make_raw_df(
        spark, raw_row("new"), raw_row(fact_table.read().first().order_id)
    )
    assert (
        fact_table.read().count() > 5000
        and max(get_shuffle_row_counts(spark, lambda: merge(fact_table, raw_df))) <= 4
    )


def test_small_files_from_many_shops_are_coalesced(spark, tmp_path):
    files = {
        f"shop-{n}/sales_2025-03-01.csv": csv_text(raw_row(str(n))) for n in range(40)
    }
    folder = write_files(tmp_path / "drop", files)
    edition = Warehouse(spark, str(tmp_path)).edition
    replace_raw_rows(discover_files(spark, folder), folder, edition)
    assert (edition.raw.read().count(), len(edition.raw.read().inputFiles())) == (40, 1)


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, sample_dir, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", 100_000)
    skew_expr = "if(hash(order_id) % 3 = 0, DATE '2025-03-01', business_date)"
    orders_df = tables.stored_orders(spark, sample_dir).withColumn(
        "business_date", F.expr(skew_expr)
    )
    orders_df.repartition(8).write.parquet(str(tmp_path / "orders"))
    fact_table = DatePartitionedTable(spark, str(tmp_path / "fact"), schemas.FACT)
    fact_table.replace(spark.read.parquet(str(tmp_path / "orders")))
    partition_dirs = [Path(path).parent.name for path in fact_table.read().inputFiles()]
    assert partition_dirs.count("business_date=2025-03-01") >= 4


def test_rebuild_recovers_from_mid_task_failures(spark, awkward_dir, tmp_path):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("This failure is made up for the test.")

    raw_df = tables.raw_orders(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    files_df = tables.raw_files(spark, awkward_dir)
    rebuild(raw_df.mapInArrow(fail_first_attempt, raw_df.schema), files_df, warehouse)
    assert_matches_sql(
        summarise_tables(warehouse), load_statement("warehouse_inventory"), awkward_dir
    )

"""Jobs that modify a stored table must be idempotent, including when retried after a failure."""

import os
from datetime import date, datetime

import pytest

from tallyhouse import schemas
from tallyhouse.plans import merges
from tallyhouse.plans.backfill import load_months, monthly_fact_table
from tallyhouse.plans.incremental import ingest_pending
from tallyhouse.plans.issue_history import IssueHistory
from tallyhouse.plans.release import publish_released_dates
from tallyhouse.quality.checks import check_freshness
from tallyhouse.settings import Run
from tallyhouse.storage.tables import DatePartitionedTable, Table
from tallyhouse.warehouse.marts import daily_revenue
from tests.builders import (
    Stop,
    csv_text,
    make_fact_df,
    make_files_df,
    make_df,
    march_date,
    order,
    make_raw_df,
    raw_row,
    sales_file,
    stop,
    write_files,
)
from tests.comparing import collect_sorted


def collect_order_days(table) -> list[tuple[str, int]]:
    return sorted(
        (row.order_id, row.business_date.day) for row in table.read().collect()
    )


def get_partition_files(table, partition_date: date) -> set[str]:
    return set(table.read_dates([partition_date]).inputFiles())


@pytest.fixture
def fact(spark, tmp_path):
    fact = DatePartitionedTable(spark, str(tmp_path / "fact"), schemas.FACT)
    late_order = order("late", 3, is_late_arrival=True)
    fact.replace(
        make_fact_df(spark, order("a", 1), order("b", 2), order("c", 2), late_order)
    )
    return fact


def test_full_insert_after_partial_insert_creates_no_duplicates(spark, fact):
    orders_df = make_fact_df(spark, order("a", 9), order("x", 1), order("y", 9))
    merges.insert_new_orders(fact, orders_df.filter("order_id = 'x'"))
    merges.insert_new_orders(fact, orders_df)
    assert collect_order_days(fact) == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
        ("late", 3),
        ("x", 1),
        ("y", 9),
    ]


@pytest.mark.parametrize("stopped_in", ["overwrite_dates", "append"])
def test_upsert_only_replaces_on_time_orders_with_late_arrivals(
    spark, fact, monkeypatch, stopped_in
):
    late_orders = [
        order(order_id, 9, is_late_arrival=True) for order_id in ("a", "b", "late")
    ]
    orders_df = make_fact_df(spark, *late_orders, order("c", 9))
    unaffected_files = get_partition_files(fact, march_date(3))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(fact, stopped_in, stop)
        merges.upsert_late_orders(fact, orders_df)
    merges.upsert_late_orders(fact, orders_df)
    assert merges.upsert_late_orders(fact, orders_df).count() == 0
    assert collect_order_days(fact) == [("a", 9), ("b", 9), ("c", 2), ("late", 3)]
    assert get_partition_files(fact, march_date(3)) == unaffected_files


def test_redelivered_partitions_are_fully_overwritten(spark, fact):
    redelivered_rows = [
        raw_row("a", 1, qty="0"),
        raw_row("b", 2),
        raw_row("late", 2),
        raw_row("new", 2),
    ]
    raw_df = make_raw_df(spark, *redelivered_rows, raw_row("other date", 9))
    unaffected_files = get_partition_files(fact, march_date(3))
    assert merges.replace_redelivered_dates(fact, raw_df) == [
        march_date(1),
        march_date(2),
    ]
    merges.replace_redelivered_dates(fact, raw_df)
    assert collect_order_days(fact) == [("b", 2), ("late", 3), ("new", 2)]
    assert get_partition_files(fact, march_date(3)) == unaffected_files


def test_mart_merge_recovers_from_failure_and_preserves_other_partitions(
    spark, fact, tmp_path, monkeypatch
):
    mart = merges.DailyMart(fact, str(tmp_path / "mart"))
    mart.rebuild()
    unaffected_files = get_partition_files(mart.table, march_date(1))
    batch_df = make_fact_df(
        spark, order("x", 2), order("y", 9, customer_id="bob"), order("a", 8)
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(mart.table, "overwrite_dates", stop)
        mart.merge(batch_df)
    mart.merge(batch_df)
    assert fact.read().count() == 6
    assert collect_sorted(mart.table.read()) == collect_sorted(
        daily_revenue(fact.read())
    )
    assert get_partition_files(mart.table, march_date(1)) == unaffected_files


def test_reloading_a_month_replaces_only_that_month(spark, tmp_path):
    monthly_table = monthly_fact_table(spark, str(tmp_path))
    files_df = make_files_df(spark, sales_file(0), sales_file(5), sales_file(33))
    load_months(
        make_raw_df(spark, *[raw_row("a", day) for day in (0, 5, 33)]),
        files_df,
        monthly_table,
    )
    assert collect_order_days(monthly_table) == [("a", 2), ("a", 5), ("a", 28)]

    redelivered_df = make_raw_df(spark, raw_row("b", 0), raw_row("b", 6))
    report_df = load_months(
        redelivered_df, files_df, monthly_table, [march_date(20), march_date(40)]
    )
    assert collect_order_days(monthly_table) == [("a", 28), ("b", 6)]
    assert collect_sorted(report_df.select("missing_dates", "clean_rows")) == [
        (29, 0),
        (30, 1),
    ]


def test_retried_run_is_deduplicated_across_run_dates(spark, tmp_path):
    history = IssueHistory(spark, str(tmp_path / "history"))
    issues_df = check_freshness(make_files_df(spark))
    for run_id, day in [("first", 1), ("second", 1), ("second", 2)]:
        history.record(issues_df, Run(run_id, datetime(2025, 4, day)), "shop")
    daily_counts_df = history.by_day().select("run_date", "runs", "issue_rows")
    assert collect_sorted(daily_counts_df) == [
        (date(2025, 4, 1), 1, 31),
        (date(2025, 4, 2), 1, 31),
    ]


def test_date_on_hold_is_removed_from_published_table(spark, tmp_path):
    for day_two_decision in ("release", "hold"):
        rows = [
            (march_date(1), 1.0, "release"),
            (march_date(2), 2.0, day_two_decision),
            (march_date(3), 3.0, "unreliable"),
        ]
        decisions_df = make_df(
            spark, "business_date date, net_revenue double, decision string", rows
        )
        publish_released_dates(decisions_df, str(tmp_path))
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == [(march_date(1), 1.0)]


def test_incremental_ingest_loads_new_changed_and_interrupted_files(
    spark, tmp_path, monkeypatch
):
    raw_table = DatePartitionedTable(
        spark, str(tmp_path / "raw"), schemas.INGESTED_ROWS
    )
    ledger = Table(spark, str(tmp_path / "ledger"), schemas.LEDGER)
    file_name = "sales_2025-03-01.csv"

    def ingest(**csv_by_shop: str) -> dict:
        landing_dir = write_files(
            tmp_path / "drop",
            {f"{shop}/{file_name}": text for shop, text in csv_by_shop.items()},
        )
        report_rows = ingest_pending(landing_dir, raw_table, ledger).collect()
        return {row.file_path.split("/")[0]: row[1:] for row in report_rows}

    def fail_before_commit(entries_df):
        if entries_df.first().load_state == "committed":
            raise Stop
        Table.append(ledger, entries_df)

    first_report = ingest(
        steady=csv_text(raw_row("a")), amended=csv_text(raw_row("old")), broken=""
    )
    assert (first_report["steady"], first_report["broken"]) == (
        ("new", "loaded", 1),
        ("new", "failed", 0),
    )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(ledger, "append", fail_before_commit)
        ingest(
            amended=csv_text(raw_row("b"), raw_row("c")), added=csv_text(raw_row("d"))
        )
    os.utime(tmp_path / "drop/amended" / file_name, (0, 0))
    assert ingest() == {
        "amended": ("changed", "loaded", 2),
        "added": ("interrupted", "loaded", 1),
        "broken": ("interrupted", "failed", 0),
    }
    assert list(ingest()) == ["broken"]
    assert collect_order_days(raw_table) == [(order_id, 1) for order_id in "abcd"]

"""Any finite quantity is valid. A huge one may dominate a total, but must not nullify or corrupt it."""

import math
from datetime import datetime

import pytest

from tallyhouse import schemas
from tallyhouse.cleaning.audit import row_outcomes, transform_stats
from tallyhouse.plans.backfill import monthly_load_backfill
from tallyhouse.plans.release import revenue_release_gate
from tallyhouse.reporting import investigation, reconciliation, trends
from tallyhouse.reporting.revisions import revenue_revisions
from tallyhouse.sources.streams import stream_table
from tallyhouse.storage.tables import Table
from tallyhouse.streaming.revenue import StreamingDailyRevenue
from tests import awkward
from tests.builders import (
    make_fact_df,
    march_date,
    add_row_numbers,
    order,
    make_raw_df,
    raw_row,
    sales_file,
)
from tests.comparing import collect_sorted


def make_five_dollar_row(order_id: str, folder: str = "", **overrides) -> dict:
    return (
        raw_row(order_id, 1, folder, qty="1", unit_price="5", discount_pct="0")
        | overrides
    )


def make_correction_row(order_id: str, day: int = 5) -> dict:
    return make_five_dollar_row(
        order_id, "late_arrivals", ingested_at=datetime(2025, 3, day)
    )


@pytest.fixture(scope="module")
def swamped_dir(tmp_path_factory):
    rows = add_row_numbers(
        [
            make_five_dollar_row("a"),
            make_five_dollar_row("b"),
            make_five_dollar_row("c", qty="1e40"),
        ]
    )
    rows_by_table = {"raw_orders": rows, "raw_files": [sales_file(1, "")]}
    return awkward.write_tables(tmp_path_factory.mktemp("swamped"), rows_by_table)


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (transform_stats, "total_net_revenue"),
        (investigation.date_investigation, "net_revenue"),
        (investigation.source_file_revenue_trace, "net_revenue"),
        (reconciliation.revenue_method_comparison, "agreed_net"),
        (reconciliation.misdated_revenue, "booked_net"),
        (reconciliation.rerun_revenue_diff, "net_after"),
        (monthly_load_backfill, "total_net_revenue"),
    ],
)
def test_huge_total_is_reported_accurately(spark, swamped_dir, job, column):
    assert job(spark, swamped_dir).first()[column] == pytest.approx(5e40)


def test_release_gate_releases_date_with_huge_total(spark, swamped_dir):
    first_day = (
        revenue_release_gate(spark, swamped_dir).orderBy("business_date").first()
    )
    assert (first_day.decision, first_day.net_revenue) == (
        "release",
        pytest.approx(5e40),
    )


def test_huge_weekly_change_needs_review(spark):
    weekly_df = trends.weekly_changes(
        make_fact_df(spark, order("a", 3, 5.0), order("b", 10, 1e40))
    )
    (flagged,) = weekly_df.filter("all_regions AND needs_review").collect()
    assert flagged.week_start == march_date(10)


@pytest.mark.parametrize("qty", ["1e17", "1e40"])
def test_correcting_huge_quantity_preserves_precision(spark, qty):
    initial_rows = [
        make_five_dollar_row("a"),
        make_five_dollar_row("b"),
        make_five_dollar_row("c", qty=qty),
    ]
    latest_df = revenue_revisions(
        make_raw_df(spark, *initial_rows, make_correction_row("c"))
    ).filter("revision = 2")
    assert latest_df.first().net_revenue == 15
    outcomes_df = row_outcomes(
        make_raw_df(spark, *initial_rows, make_five_dollar_row("a"))
    )
    assert outcomes_df.filter("outcome = 'duplicate'").first().face_value == 5


def test_stream_recovers_after_successive_corrections_of_huge_quantities(
    spark, tmp_path
):
    source_table = Table(spark, str(tmp_path / "arrivals"), schemas.RAW_ORDERS)
    job = StreamingDailyRevenue(spark, str(tmp_path / "job"))
    huge_rows = [
        make_five_dollar_row(order_id, qty=qty)
        for order_id, qty in zip("abc", ["1e17", "1e40", "3.3e31"])
    ]
    for batch in (
        huge_rows,
        [make_correction_row("a"), make_correction_row("b")],
        [make_correction_row("c", day=6)],
    ):
        source_table.append(make_raw_df(spark, *batch))
        daily_df = job.catch_up(stream_table(source_table))
    assert collect_sorted(daily_df) == [(march_date(1), 3, 15, 0, 15)]


@pytest.mark.parametrize("quantities", [["5e18", "5e18"], ["1e19", "1"]])
def test_units_sold_is_null_on_bigint_overflow(spark, quantities):
    rows = [
        make_five_dollar_row(order_id, qty=qty)
        for order_id, qty in zip("ab", quantities)
    ]
    file_trace = investigation.trace_files(make_raw_df(spark, *rows)).first()
    assert (file_trace.clean_orders, file_trace.units_sold, file_trace.net_revenue) == (
        2,
        None,
        5e19,
    )


def test_amount_is_nan_not_zero_on_double_overflow(spark):
    raw_df = make_raw_df(
        spark, make_five_dollar_row("a", qty="1e200", unit_price="1e200")
    )
    assert math.isnan(reconciliation.compare_methods(raw_df).first().agreed_net)

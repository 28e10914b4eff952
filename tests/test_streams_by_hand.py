"""Test streaming monitors on small micro-batches against manually computed results."""

from datetime import datetime

import pytest

from tallyhouse.streaming import monitors, revenue
from tests import awkward
from tests.builders import (
    logged_issue,
    march_date,
    add_row_numbers,
    order,
    raw_row,
    run_time,
)
from tests.comparing import assert_same_rows

FILE_NAME = "sales_2025-03-01.csv"


@pytest.fixture
def run(spark, tmp_path, set_conf):
    set_conf("spark.sql.shuffle.partitions", 2)
    return lambda job, **content: job(
        spark, awkward.write_tables(tmp_path, content)
    ).collect()


def test_file_monitor_flags_null_rate_above_20_percent(run):
    def file(dataset: str, row_count: int, **overrides) -> list[dict]:
        return [raw_row("a", 1, dataset) | overrides] + [
            raw_row("a", 1, dataset, qty="x")
        ] * (row_count - 1)

    rows = file("a", 5, region=None) + file("b", 4, region=None, customer_id=None)
    rows += file("c", 6, order_id=None, product_id=None, qty="0", unit_price="-1")
    assert_same_rows(
        run(monitors.stream_file_quality_monitor, raw_orders=add_row_numbers(rows)),
        [
            (f"a/{FILE_NAME}", 5, 0, 0, "", "pass"),
            (f"b/{FILE_NAME}", 4, 0, 0, "customer_id, region", "warning"),
            (f"c/{FILE_NAME}", 6, 1, 1, "", "critical"),
        ],
    )


def test_resent_order_is_amended_when_difference_exceeds_half_a_cent(run):
    prices = ["30.005", "30.005001", "$30"]
    rows = [
        raw_row("old", qty="1", unit_price=price, discount_pct="?") for price in prices
    ]
    raw = add_row_numbers([*rows, raw_row("OLD"), raw_row(None)])
    common_fields = ("old", march_date(1), march_date(-5), 30.0)
    assert_same_rows(
        run(
            monitors.stream_resent_order_watch,
            raw_orders=raw,
            stored_orders=[order("old", -5)],
        ),
        [
            (f"shop/{FILE_NAME}", 1, *common_fields, 30.005, "resent"),
            (f"shop/{FILE_NAME}", 2, *common_fields, 30.005001, "amended"),
            (f"shop/{FILE_NAME}", 3, *common_fields, None, "unpriced"),
        ],
    )


def test_hourly_window_start_is_inclusive_even_in_dst_gap(run):
    two_am = datetime(2025, 3, 9, 2)
    three_am = datetime(2025, 3, 9, 3)
    orders = [
        order("a", order_timestamp=three_am),
        order("b", order_timestamp=two_am, region=None),
        order("c", order_timestamp=two_am),
        order(
            "d",
            1,
            0.005,
            order_timestamp=two_am.replace(minute=59, second=59),
            is_late_arrival=True,
        ),
    ]
    assert_same_rows(
        run(revenue.stream_hourly_region_revenue, stored_orders=orders),
        [
            (two_am, None, 1, 0, 30.0),
            (two_am, "East", 2, 1, 30.01),
            (three_am, "East", 1, 0, 30.0),
        ],
    )


def test_emits_one_alert_per_run_with_open_critical_issues(run):
    critical_issues = [
        logged_issue("r1", 1, severity="critical", source_file=name) for name in "bab"
    ]
    other_issues = [
        logged_issue("r2", 1, severity="critical", status="warn", source_file=""),
        logged_issue("r3", 2, severity="critical", status="pass"),
        logged_issue("r3", 2, severity="Critical"),
    ]
    assert_same_rows(
        run(monitors.stream_critical_alerts, issue_log=critical_issues + other_issues),
        [
            ("shop", run_time(1), "r1", 3, 3, "a, b"),
            ("shop", run_time(1), "r2", 1, 1, ""),
        ],
    )

"""Test feed quality reports against hand-computed expected rows."""

from datetime import datetime, timedelta

from tallyhouse.quality import breaches, conformance, deliveries, nulls
from tallyhouse.schemas import BUSINESS_COLUMNS
from tallyhouse.settings import Period
from tests.builders import make_files_df, march_date, make_raw_df, raw_row, sales_file
from tests.comparing import assert_same_rows

DUE_AT = datetime(2025, 3, 2, 2)
ONE_MICROSECOND = timedelta(microseconds=1)


def header_without(*excluded: str) -> list[str]:
    return [name for name in BUSINESS_COLUMNS if name not in excluded]


def make_file_rows(
    row_count: int, null_qty_count: int, day: int, shop: str = "shop"
) -> list[dict]:
    return [
        raw_row("a", day, shop, qty=None if n < null_qty_count else " ")
        for n in range(row_count)
    ]


def test_header_drift(spark):
    files_df = make_files_df(
        spark,
        sales_file(1, header_columns=[*BUSINESS_COLUMNS[::-1], None, "qty"]),
        sales_file(2, header_columns=None),
        sales_file(3, header_columns=[*header_without("region"), "Region"]),
        sales_file(3, "shop/z", header_columns=[*BUSINESS_COLUMNS, "b", "a"]),
        sales_file(9, "other", header_columns=header_without("qty", "category")),
    )
    renamed = ("region", "Region")
    assert_same_rows(
        conformance.header_drift(files_df).collect(),
        [
            ("shop/sales_2025-03-01.csv", "", "", None, None, "info", False),
            ("shop/sales_2025-03-03.csv", *renamed, *renamed[::-1], "critical", False),
            (
                "shop/z/sales_2025-03-03.csv",
                "",
                "a, b",
                "a, b, region",
                "Region",
                "warning",
                False,
            ),
            (
                "other/sales_2025-03-09.csv",
                "category, qty",
                "",
                None,
                None,
                "critical",
                True,
            ),
        ],
    )


def test_conformance_counts_only_first_violation_per_value(spark):
    values = [
        ("2.0", "\N{NO-BREAK SPACE}nORTH"),
        ("-0.5", ""),
        ("0", None),
        (None, "East"),
    ]
    raw_df = make_raw_df(
        spark, *(raw_row("a", qty=q, region=r, category=None) for q, r in values)
    )
    actual_df = conformance.column_conformance(raw_df).filter(
        "column_name IN ('qty', 'region', 'category')"
    )
    assert_same_rows(
        actual_df.collect(),
        [
            ("shop", "qty", 4, 1, 1, 1, 0.25),
            ("shop", "region", 4, 1, 0, 1, 0.5),
            ("shop", "category", 4, 0, 0, 0, 1.0),
        ],
    )


def test_unparseable_numbers_are_grouped_by_file_name(spark):
    raw_df = make_raw_df(
        spark,
        raw_row("a", 1, "one", qty="nan", unit_price=" 5 ", discount_pct="5%"),
        raw_row("a", 1, "two", qty="1e400", unit_price=None, discount_pct="5%"),
        raw_row("a", 1, "two", qty=".5", discount_pct="$1"),
    )
    assert_same_rows(
        conformance.unreadable_numbers(raw_df).collect(),
        [
            ("sales_2025-03-01.csv", "qty", 2, 2, "1e400", "row_dropped"),
            ("sales_2025-03-01.csv", "discount_pct", 3, 2, "5%", "set_to_zero"),
        ],
    )


def test_null_spike_must_exceed_20_percent_and_three_times_median(spark):
    steady_files = [
        make_file_rows(30, null_count, day)
        for day, null_count in enumerate([1, 1, 1, 3, 4], 1)
    ]
    clean_files = [
        make_file_rows(5, null_count, day, "clean")
        for day, null_count in enumerate([0, 0, 0, 1, 2], 1)
    ]
    assert_same_rows(
        nulls.spikes_within_shops(
            make_raw_df(spark, *sum(steady_files + clean_files, []))
        ).collect(),
        [
            ("shop/sales_2025-03-05.csv", "qty", 30, 4, 4 / 30, 1 / 30),
            ("clean/sales_2025-03-05.csv", "qty", 5, 2, 0.4, 0.0),
        ],
    )


def test_null_rate_trend_uses_strict_increases_and_seven_day_lookback(spark):
    file_specs = [(2, 0, 1), (3, 1, 2), (6, 2, 3), (2, 1, 9), (1, 1, 17)]
    raw_df = make_raw_df(
        spark, *(row for spec in file_specs for row in make_file_rows(*spec))
    )
    assert_same_rows(
        nulls.daily_null_rates(raw_df).filter("column_name = 'qty'").collect(),
        [
            (march_date(1), "qty", 2, 0, 0.0, None, 0),
            (march_date(2), "qty", 3, 1, 1 / 3, 0.0, 1),
            (march_date(3), "qty", 6, 2, 1 / 3, 0.2, 0),
            (march_date(9), "qty", 2, 1, 0.5, 1 / 3, 1),
            (march_date(17), "qty", 1, 1, 1.0, None, 2),
        ],
    )


def test_delivery_is_overdue_after_2am_and_escalated_after_48_hours(spark):
    escalation_cutoff = DUE_AT + timedelta(hours=48)
    past_cutoff = escalation_cutoff + ONE_MICROSECOND
    arrivals = {
        "a": DUE_AT,
        "a/late_arrivals": escalation_cutoff,
        "b/y": DUE_AT + ONE_MICROSECOND,
        "b/x": DUE_AT + ONE_MICROSECOND,
    }
    arrivals |= {"c": escalation_cutoff, "d/late_arrivals": past_cutoff}
    files_df = make_files_df(
        spark,
        *(
            sales_file(1, folder, delivered_at=time)
            for folder, time in arrivals.items()
        ),
    )
    name = "sales_2025-03-01.csv"
    epsilon_hours = 1 / 3.6e9
    assert_same_rows(
        deliveries.overdue_deliveries(files_df).collect(),
        [
            (
                "b",
                march_date(1),
                f"b/x/{name}",
                DUE_AT,
                DUE_AT + ONE_MICROSECOND,
                False,
                epsilon_hours,
                False,
            ),
            (
                "c",
                march_date(1),
                f"c/{name}",
                DUE_AT,
                escalation_cutoff,
                False,
                48.0,
                False,
            ),
            (
                "d",
                march_date(1),
                f"d/late_arrivals/{name}",
                DUE_AT,
                past_cutoff,
                True,
                48 + epsilon_hours,
                True,
            ),
        ],
    )


def test_delivery_gaps_are_clipped_to_period_bounds(spark):
    delivered = [
        sales_file(2, header_columns=None),
        sales_file(3, "shop/late_arrivals"),
        sales_file(3),
    ]
    files_df = make_files_df(
        spark, *delivered, sales_file(30), sales_file(32), sales_file(0, "gone")
    )
    assert_same_rows(
        deliveries.delivery_gaps(files_df).collect(),
        [
            ("shop", march_date(1), march_date(1), 1),
            ("shop", march_date(4), march_date(29), 26),
            ("shop", march_date(31), march_date(31), 1),
            ("gone", march_date(1), march_date(31), 31),
        ],
    )


def test_breach_notices(spark):
    files_df = make_files_df(
        spark,
        sales_file(1, delivered_at=DUE_AT + timedelta(hours=48), header_columns=None),
        sales_file(
            2,
            delivered_at=DUE_AT + timedelta(hours=72.5),
            header_columns=header_without("qty"),
        ),
    )
    assert_same_rows(
        breaches.breach_notices(
            files_df, Period(march_date(1), march_date(4))
        ).collect(),
        [
            (
                "shop",
                march_date(1),
                "unreadable_file",
                "shop/sales_2025-03-01.csv",
                "send it again",
            ),
            (
                "shop",
                march_date(2),
                "missing_columns",
                "shop/sales_2025-03-02.csv",
                "qty",
            ),
            (
                "shop",
                march_date(2),
                "overdue",
                "shop/sales_2025-03-02.csv",
                "48 hours late",
            ),
            ("shop", march_date(3), "missing_files", None, "no file up to 2025-03-04"),
        ],
    )

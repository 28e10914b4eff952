"""Test revenue reports against hand-calculated results. A default raw row has $30 net revenue."""

from datetime import datetime

from tallyhouse.cleaning.orders import deduplicate_orders
from tallyhouse.reporting import dashboard, investigation, reconciliation, trends
from tallyhouse.reporting.outliers import volume_outliers
from tests.builders import make_fact_df, march_date, order, make_raw_df, raw_row
from tests.comparing import assert_same_rows

LATE_ARRIVALS_FOLDER = "shop/late_arrivals"


def test_filter_options_distinguish_null_from_empty_string(spark):
    fact_df = make_fact_df(
        spark, *(order("a", region=region) for region in (None, "east", "", "West"))
    )
    assert dashboard.filter_choices(fact_df).collect() == [
        ("business_date", 1, "2025-03-01"),
        ("category", 1, "Kitchen"),
        ("region", 1, ""),
        ("region", 2, "West"),
        ("region", 3, "east"),
        ("region", 4, None),
    ]


def test_cube_rounds_and_counts_each_group_independently(spark):
    fact_df = make_fact_df(
        spark, order("a", 1, 1.004, region=None), order("b", 1, 1.004, region="")
    )
    cube_rows = dashboard.headline_cube(fact_df).collect()
    assert len(cube_rows) == 12
    assert_same_rows(
        [row for row in cube_rows if row.all_dates and row.all_categories],
        [
            (True, False, True, None, None, None, 1, 1, 1.0, 0.0, 1.0),
            (True, False, True, None, "", None, 1, 1, 1.0, 0.0, 1.0),
            (True, True, True, None, None, None, 2, 1, 2.01, 0.0, 2.01),
        ],
    )


def test_each_order_is_traced_to_one_source_file(spark):
    raw_df = make_raw_df(
        spark,
        raw_row("a"),
        raw_row("a", 1, LATE_ARRIVALS_FOLDER, qty="2.5"),
        raw_row("b", 1, LATE_ARRIVALS_FOLDER, qty=".5"),
    )
    assert_same_rows(
        investigation.trace_files(raw_df).collect(),
        [
            (
                march_date(1),
                "shop/sales_2025-03-01.csv",
                "on_time",
                1,
                0,
                0,
                0.0,
                0.0,
                0.0,
            ),
            (
                march_date(1),
                f"{LATE_ARRIVALS_FOLDER}/sales_2025-03-01.csv",
                "late",
                2,
                2,
                2,
                24.0,
                6.0,
                18.0,
            ),
        ],
    )


def test_formula_check_allows_half_cent_tolerance(spark):
    fact_df = make_fact_df(
        spark,
        order("close", net_revenue=30.005),
        order("off", net_revenue=30.005001),
        order("cut", unit_price=20.0),
        order("free", 1, 0.0, discount_amount=1.0),
    )
    assert_same_rows(
        investigation.formula_breaks(fact_df).collect(),
        [
            ("off", march_date(1), "net_revenue", 1, 1.0, 30.005001, 30.0),
            ("cut", march_date(1), "gross_revenue, net_revenue", 1, 1.5, 30.0, 20.0),
            ("free", march_date(1), "discount_amount", 1, None, 0.0, 0.0),
        ],
    )


def test_late_revenue_depends_only_on_late_arrival_flag(spark):
    fact_df = make_fact_df(
        spark,
        order(
            "a", 1, 10.0, is_late_arrival=True, ingested_at=datetime(2025, 3, 4, 23, 59)
        ),
        order("b", 1, 30.0, ingested_at=datetime(2025, 3, 20)),
        order("c", 2, 0.0, is_late_arrival=True),
        order("d", 3),
    )
    assert_same_rows(
        investigation.late_revenue(fact_df).collect(),
        [
            (march_date(1), 1, 10.0, 1, 30.0, 0.25, 3),
            (march_date(2), 1, 0.0, 0, 0.0, None, 1),
        ],
    )


def test_compares_canonical_revenue_with_three_incorrect_methods(spark):
    rows = [
        raw_row("a", channel="web"),
        raw_row("b", channel="Web"),
        raw_row("b"),
        raw_row("a", 2),
    ]
    assert_same_rows(
        reconciliation.compare_methods(
            make_raw_df(spark, *rows, raw_row(None, 3))
        ).collect(),
        [
            (march_date(1), 60.0, 90.0, 30.0, -120.0),
            (march_date(2), 0.0, 30.0, 0.0, 0.0),
        ],
    )


def test_restates_revenue_by_local_order_date(spark):
    raw_df = make_raw_df(
        spark,
        raw_row("a", 2),
        raw_row("b", 2, order_timestamp="2025-03-01T23:59-08:00"),
    )
    orders_df = deduplicate_orders(raw_df, "business_date", "order_timestamp")
    assert_same_rows(
        reconciliation.restate_by_order_date(orders_df).collect(),
        [
            (march_date(1), 0, 0.0, 1, 30.0, 0, 1),
            (march_date(2), 2, 60.0, 1, 30.0, 1, 0),
        ],
    )


def test_rerun_classifies_late_file_impact_as_volume_discount_or_unchanged(spark):
    late_rows = [
        raw_row("a", 1, LATE_ARRIVALS_FOLDER),
        raw_row("b", 2, LATE_ARRIVALS_FOLDER, discount_pct=".5"),
        raw_row("c", 4, LATE_ARRIVALS_FOLDER),
    ]
    raw_df = make_raw_df(
        spark, raw_row("a", 1), raw_row("b", 2), raw_row("c", 3), *late_rows
    )
    assert_same_rows(
        reconciliation.compare_rerun(raw_df).collect(),
        [
            (march_date(1), 1, 1, 40.0, 40.0, 30.0, 30.0, 0.0, "unchanged"),
            (march_date(2), 1, 1, 40.0, 40.0, 30.0, 20.0, -10.0, "discount"),
            (march_date(3), 1, 0, 40.0, 0.0, 30.0, 0.0, -30.0, "volume"),
            (march_date(4), 0, 1, 0.0, 40.0, 0.0, 30.0, 30.0, "volume"),
        ],
    )


def test_three_percent_change_threshold_is_inclusive(spark):
    def make_sale_row(day: int, folder: str, price: str) -> dict:
        return raw_row(
            f"{folder} {day}", day, folder, qty="1", unit_price=price, discount_pct=None
        )

    next_week_prices = {"a": "103", "b": "102.99", "c/late_arrivals": "97", "d": "-1"}
    rows = [make_sale_row(1, shop, "100") for shop in "abcd"] + [
        make_sale_row(8, *change) for change in next_week_prices.items()
    ]
    assert_same_rows(
        reconciliation.classify_changes(make_raw_df(spark, *rows)).collect(),
        [
            ("a", march_date(8), 100.0, 103.0, 0.03, 0, "real_movement"),
            ("c", march_date(8), 100.0, 97.0, -0.03, 0, "data_correction"),
            ("d", march_date(8), 100.0, 0.0, -1.0, 1, "needs_review"),
        ],
    )


def test_revenue_share_distinguishes_null_and_empty_categories(spark):
    orders = [
        order("a", 1, 10.0, category=None),
        order("b", 31, category=""),
        order("c", 32, 0.0),
    ]
    assert_same_rows(
        trends.category_mix(make_fact_df(spark, *orders)).collect(),
        [
            (march_date(1), None, 1, 1, 10.0, 0.25),
            (march_date(1), "", 1, 1, 30.0, 0.75),
            (march_date(32), "Kitchen", 1, 1, 0.0, None),
        ],
    )


def test_top_movers_include_new_and_dropped_products_across_week_boundary(spark):
    sales = [
        ("gone", 2, 5.0),
        ("New", 3, 5.0),
        ("flat", 2, 1.001),
        ("flat", 3, 1.004),
        ("up", 9, 6.0),
    ]
    fact_df = make_fact_df(
        spark,
        *(
            order("a", day, net, product_id=product_id)
            for product_id, day, net in sales
        ),
    )
    assert_same_rows(
        trends.top_movers(fact_df).collect(),
        [
            (march_date(3), 1, "up", 0.0, 6.0, 6.0),
            (march_date(3), 2, "New", 0.0, 5.0, 5.0),
            (march_date(3), 3, "gone", 5.0, 0.0, -5.0),
        ],
    )


def test_revenue_bridge_reconciles_to_the_cent(spark, sample_dir):
    for _, difference, *effects in trends.weekly_revenue_bridge(
        spark, sample_dir
    ).collect():
        assert round(100 * difference) == sum(round(100 * effect) for effect in effects)


def test_volume_outliers_zero_fill_multi_decade_date_gap(spark):
    daily_rows = volume_outliers(
        make_fact_df(spark, order("a", -19_998), order("b"), order("c"))
    ).collect()
    assert len(daily_rows) == 20_000 and {row.usual_orders for row in daily_rows} == {0}
    assert {(row.orders_count, row.removed_in_round) for row in daily_rows} == {
        (0, None),
        (1, 1),
        (2, 1),
    }

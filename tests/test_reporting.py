from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import count

import pytest

from tallyhouse.reporting import dashboard
from tallyhouse.reporting.dashboard import OrderFilter
from tallyhouse.reporting.drilldown import DIMENSIONS, drill_down
from tallyhouse.reporting.outliers import volume_outliers
from tallyhouse.reporting.revisions import revenue_revisions
from tallyhouse.reporting.trends import weekly_changes, weekly_effects
from tallyhouse.settings import Period
from tallyhouse.sources import tables
from tallyhouse.warehouse import marts
from tests.builders import make_fact_df, march_date, order, make_raw_df, raw_row
from tests.comparing import assert_same_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def stored(spark, request):
    return tables.stored_orders(spark, request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def fact(spark):
    return make_fact_df(
        spark,
        order("a", 3, 5.0, region=None, product_name=None),
        order("b", 1, 5.0, region="West", product_name="Mug", category="Kids' Toys"),
        order("c", 2, 7.0),
    )


@pytest.mark.parametrize(
    ("choice", "passing"),
    [
        (OrderFilter(), "abc"),
        (OrderFilter(dates=Period(march_date(2), march_date(3))), "ac"),
        (OrderFilter(regions=["East", "West"]), "bc"),
        (
            OrderFilter(regions=["east", "West"], categories=["Kids' Toys", "Kitchen"]),
            "b",
        ),
        (OrderFilter(categories=[]), ""),
    ],
)
def test_filters(fact, choice, passing):
    assert (
        "".join(sorted(row.order_id for row in choice.apply(fact).collect())) == passing
    )


def test_reports_use_documented_sort_order(fact):
    assert [row.business_date.day for row in marts.daily_revenue(fact).collect()] == [
        1,
        2,
        3,
    ]
    assert [row.net_revenue for row in marts.product_revenue(fact).collect()] == [
        7,
        5,
        5,
    ]
    assert [row.net_revenue for row in marts.region_revenue(fact).collect()] == [
        7,
        5,
        5,
    ]
    assert [row[0] for row in dashboard.top_products(fact, 2).collect()] == [
        "Kettle",
        "Mug",
    ]


def test_change_of_exactly_three_percent_needs_review(spark):
    revenue_by_day = {3: 1.0, 10: 1.03, 17: 1.0, 31: 1.0}
    fact_df = make_fact_df(
        spark, *[order(str(day), day, net) for day, net in revenue_by_day.items()]
    )
    weekly_totals = (
        weekly_changes(fact_df).filter("all_regions").orderBy("week_start").collect()
    )
    assert [week.needs_review for week in weekly_totals] == [
        False,
        True,
        False,
        True,
        False,
    ]
    assert [week.net_change for week in weekly_totals[3:]] == [-1, None]


def test_weekly_change_decomposes_into_additive_effects(spark):
    previous_orders = [
        order("a", 3, 100.0, qty=10),
        order("b", 3, 7.0, product_id="gone"),
    ]
    # Double the quantity, raise the unit price from $10 to $11, and apply a 10% discount.
    current_order = order("c", 10, 220.0, qty=20, net_revenue=198.0)
    assert weekly_effects(
        make_fact_df(spark, *previous_orders, current_order)
    ).collect() == [(march_date(10), 91, 100, 20, -22, -7)]


def test_late_duplicate_revises_both_new_and_original_dates(spark):
    rows = [raw_row("a", 1), raw_row("b", 1), raw_row("b", 2)]
    rows.append(raw_row("a", 3, "shop/late_arrivals", qty="1"))
    assert sorted(revenue_revisions(make_raw_df(spark, *rows)).collect()) == [
        (march_date(1), 1, march_date(2), 2, 60, 60),
        (march_date(1), 2, march_date(4), 1, 30, -30),
        (march_date(3), 1, march_date(4), 1, 6, 6),
    ]


def test_large_spike_does_not_mask_smaller_spike_or_outage(spark):
    volumes = dict.fromkeys(range(1, 31), 4) | {5: 400, 10: 40, 15: 0}
    orders = [
        order(f"{day}-{n}", day)
        for day, volume in volumes.items()
        for n in range(volume)
    ]
    days = volume_outliers(make_fact_df(spark, *orders)).collect()
    removal_rounds = {
        day.business_date.day: day.removed_in_round
        for day in days
        if day.removed_in_round
    }
    assert removal_rounds == {5: 1, 10: 2, 15: 3}
    assert {day.usual_orders for day in days} == {4}


def test_volume_outliers_match_reference_implementation(stored):
    volumes = Counter(stored.select("category", "business_date").collect())
    dates = {day for _, day in volumes}
    expected = []
    for category in {category for category, _ in volumes}:
        days = [
            min(dates) + timedelta(n) for n in range((max(dates) - min(dates)).days + 1)
        ]
        removal_rounds = {}
        for round_number in count(1):
            remaining = {
                day: volumes[category, day] for day in days if day not in removal_rounds
            }
            mean = Fraction(sum(remaining.values()), len(remaining))
            variance = sum((x - mean) ** 2 for x in remaining.values()) / len(remaining)
            outliers = {
                day: round_number
                for day, x in remaining.items()
                if (x - mean) ** 2 > 9 * variance
            }
            if not outliers:
                break
            removal_rounds |= outliers
        expected += [
            (category, d, volumes[category, d], removal_rounds.get(d), float(mean))
            for d in days
        ]
    assert_same_rows(volume_outliers(stored).collect(), expected)


def compute_week_over_week_change(week, orders: list[dict]) -> Decimal:
    def sum_net_revenue(week_start) -> Decimal:
        amounts = (
            Decimal(f"{o['net_revenue']:.6f}")
            for o in orders
            if o["week"] == week_start
        )
        return sum(amounts, Decimal(0)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    return sum_net_revenue(week) - sum_net_revenue(week - timedelta(7))


def compute_reference_drill_down(week, orders: list[dict]):
    total_change = compute_week_over_week_change(week, orders)
    remaining_dimensions = list(DIMENSIONS)
    yield week, 0, None, None, float(total_change)
    for depth in range(1, len(DIMENSIONS) + 1):
        slices = defaultdict(list)
        for dimension in remaining_dimensions:
            for row in sorted(
                orders, key=lambda row: (row[dimension] is None, row[dimension])
            ):
                slices[dimension, row[dimension]].append(row)
        best_key = max(
            slices,
            key=lambda key: compute_week_over_week_change(week, slices[key])
            * total_change,
            default=None,
        )
        if (
            best_key is None
            or compute_week_over_week_change(week, slices[best_key]) * total_change <= 0
        ):
            return
        orders = slices[best_key]
        remaining_dimensions.remove(best_key[0])
        yield week, depth, *best_key, float(compute_week_over_week_change(week, orders))


def test_drill_down_matches_reference_implementation(stored):
    orders = [row.asDict() for row in stored.collect()]
    for row in orders:
        row["week"] = row["business_date"] - timedelta(row["business_date"].weekday())
    weeks = sorted({row["week"] for row in orders})
    expected = []
    for offset in range(7, (weeks[-1] - weeks[0]).days + 1 if weeks else 0, 7):
        week = weeks[0] + timedelta(offset)
        two_week_orders = [row for row in orders if (week - row["week"]).days in (0, 7)]
        expected += compute_reference_drill_down(week, two_week_orders)
    assert_same_rows(drill_down(stored).collect(), expected)

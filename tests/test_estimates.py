"""Validate sketches against exact counts and models against holdout data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyhouse.estimates import similar_files, sketches
from tallyhouse.estimates.categories import suggest_categories
from tallyhouse.estimates.forecast import forecast_revenue
from tallyhouse.estimates.prices import suggest_prices
from tallyhouse.estimates.sampling import sample_orders
from tallyhouse.estimates.screening import OrderIdBloomFilter
from tallyhouse.estimates.unusual_files import score_files
from tallyhouse.reporting.dashboard import OrderFilter, headline_metrics
from tallyhouse.settings import Period
from tallyhouse.sources import tables
from tests.builders import (
    make_fact_df,
    make_files_df,
    make_df,
    march_date,
    order,
    make_raw_df,
    raw_row,
    sales_file,
)
from tests.comparing import collect_sorted


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_rows_by(rows, key) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_rolling_distinct_customers_are_within_five_percent(spark, data_dir):
    orders_df = tables.stored_orders(spark, data_dir).select(
        "region", "business_date", "customer_id"
    )
    groups = group_rows_by(orders_df.collect(), lambda row: row[:2])
    actual = sketches.approx_unique_customers(spark, data_dir).collect()
    assert {(row.region, row.business_date) for row in actual} == set(groups)
    for day, region, orders_count, estimate in actual:
        window_keys = [
            key for key in groups if key[0] == region and 0 <= (day - key[1]).days < 30
        ]
        customers = [row[2] for key in window_keys for row in groups[key]]
        assert orders_count == len(customers)
        assert estimate == pytest.approx(len(set(customers)), rel=0.05)


@pytest.mark.parametrize("regions", [["North", "West"], None, []])
def test_sketches_estimate_distinct_customers_for_filter(spark, sample_dir, regions):
    fact_df = tables.stored_orders(spark, sample_dir)
    order_filter = OrderFilter(Period(march_date(-80), march_date(-20)), regions)
    exact = headline_metrics(order_filter.apply(fact_df)).first()
    actual = sketches.estimate_distinct_customers(
        sketches.customer_sketches(fact_df), order_filter
    ).first()
    assert actual.orders_count == exact.total_orders
    assert actual.customers_estimate == pytest.approx(exact.unique_customers, rel=0.05)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    fact_df = tables.stored_orders(spark, data_dir)
    groups = group_rows_by(
        fact_df.collect(), lambda row: (row.business_date.replace(day=1), row.category)
    )
    actual = sketches.order_value_quantiles(fact_df).collect()
    assert {row[:2] for row in actual} == set(groups)
    for row in actual:
        values = [order.net_revenue for order in groups[row[:2]]]
        assert (row.orders_count, row.max_net) == (len(values), max(values))
        for quantile, estimate in [
            (0.5, row.p50_net),
            (0.9, row.p90_net),
            (0.99, row.p99_net),
        ]:
            assert estimate in values
            assert sum(x < estimate for x in values) <= (quantile + 0.005) * len(values)
            assert sum(x <= estimate for x in values) >= (quantile - 0.005) * len(
                values
            )


@pytest.mark.parametrize("per_merge", [3, 1000])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(
    spark, monkeypatch, per_merge
):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", per_merge)
    order_id_expr = """CASE WHEN id < 100000 THEN '' WHEN id < 130000 THEN 'just' || id % 100
        WHEN id < 144900 THEN 'too rare' || id % 100 WHEN id < 300000 THEN string(id) END"""
    raw_df = (
        spark.range(330_000)
        .repartition(8, "id")
        .selectExpr(f"{order_id_expr} AS order_id")
    )
    actual = sketches.dominant_ids(raw_df, ["order_id"]).collect()
    expected = {"": 100_000} | {f"just{i}": 300 for i in range(100)}
    assert {row.non_null_rows for row in actual} == {300_000}
    assert {row.id_value: row.rows_estimate for row in actual} == pytest.approx(
        expected, abs=150
    )


def test_finds_heavy_hitters_in_each_id_column(spark, awkward_dir):
    raw_df = tables.raw_orders(spark, awkward_dir)
    expected = []
    for column in ("order_id", "customer_id", "product_id"):
        counts = Counter(value for (value,) in raw_df.select(column).dropna().collect())
        expected += [
            (column, x, counts.total(), n)
            for x, n in counts.items()
            if n * 50 >= counts.total()
        ]
    assert sorted(sketches.dominant_ids(raw_df, one_in=50).collect()) == sorted(
        expected
    )


def test_bloom_filter_is_small_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    ids_df = spark.range(100_000).selectExpr(
        "format_string('order-%012d', id) AS order_id"
    )
    first_new_id = "order-000000050000"
    OrderIdBloomFilter(spark, str(tmp_path)).rebuild(
        ids_df.filter(F.col("order_id") < first_new_id)
    )
    screened_df = OrderIdBloomFilter(spark, str(tmp_path)).screen(ids_df)
    positives = screened_df.groupBy(F.col("order_id") < first_new_id).agg(
        F.count_if("maybe_loaded")
    )
    positives = dict(positives.collect())
    assert positives[True] == 50_000
    assert positives[False] < 250
    assert sum(path.stat().st_size for path in tmp_path.glob("*.parquet")) < 2 * 50_000


def test_empty_bloom_filter_matches_nothing(spark, tmp_path):
    raw_df = make_df(spark, "order_id string", [["a"], ["a"], [""], [None]])
    bloom_filter = OrderIdBloomFilter(spark, str(tmp_path))
    bloom_filter.rebuild(raw_df.limit(0))
    assert collect_sorted(bloom_filter.screen(raw_df)) == [
        ("", 1, False),
        ("a", 2, False),
    ]


def test_audit_sample_is_uniform_and_deterministic(spark, sample_dir):
    fact_df = tables.stored_orders(spark, sample_dir)
    by_date = group_rows_by(fact_df.collect(), lambda row: row.business_date)
    sample = sample_orders(fact_df).collect()
    assert Counter(r.business_date for r in sample) == {
        d: min(5, len(o)) for d, o in by_date.items()
    }
    for column in ("order_id", "net_revenue", "order_timestamp"):
        ranks = {
            order.order_id: rank
            for orders in by_date.values()
            for rank, order in enumerate(
                sorted(orders, key=lambda o: (o[column], o.order_id))
            )
        }
        mean_percent_rank = statistics.mean(
            (ranks[r.order_id] + 0.5) / r.date_orders for r in sample
        )
        assert mean_percent_rank == pytest.approx(0.5, abs=2 / math.sqrt(len(sample)))
    assert set(sample_orders(fact_df.repartition(5)).collect()) == set(sample)
    assert set(sample_orders(fact_df, seed=1).collect()) != set(sample)


def assert_similar_pairs_match_all_pairs(raw_df) -> None:
    rows = raw_df.select("source_path", "order_id").dropna().collect()
    ids = {
        path: {row[1] for row in file_rows}
        for path, file_rows in group_rows_by(rows, lambda r: r[0]).items()
    }
    pairs = similar_files.similar_files(raw_df).collect()
    actual = {row[:2]: row for row in pairs}
    assert len(actual) == len(pairs) > 0
    for a, b in combinations(sorted(ids), 2):
        intersection_size = len(ids[a] & ids[b])
        jaccard = intersection_size / (len(ids[a]) + len(ids[b]) - intersection_size)
        if pair := actual.pop((a, b), None):
            assert jaccard >= 0.5
            assert (pair.ids_a, pair.ids_b) == (len(ids[a]), len(ids[b]))
            assert abs(pair.similarity_estimate - jaccard) <= (
                0 if jaccard == 1 else 0.05
            )
        else:
            assert jaccard < 0.8
    assert not actual


def test_similar_files_on_sample_data(spark, sample_dir):
    assert_similar_pairs_match_all_pairs(tables.raw_orders(spark, sample_dir))


def test_similar_files_handles_duplicates_large_files_and_hot_keys(
    spark, hot_keys, monkeypatch
):
    monkeypatch.setattr(similar_files, "_TILE_FILES", 3)
    files = {f"copy{i}": ["", "x", "x", None] for i in range(10)}
    files |= {f"tiny{i}": ["test", f"own{i}"] for i in range(30)}
    files |= {f"{prefix} five{i}": "abcde" for prefix in "az" for i in range(4)}
    files |= {
        "four": "abcd",
        "five": "abcde",
        "no ids": [None],
        "no ids either": [None],
    }
    start_ids = {"large": 0, "large again": 0, "overlapping": 1000, "half": 6000}
    files |= {
        name: map(str, range(start, start + 12_000))
        for name, start in start_ids.items()
    }
    rows = [(path, order_id) for path, ids in files.items() for order_id in ids]
    assert_similar_pairs_match_all_pairs(
        make_df(spark, "source_path string, order_id string", rows)
    )


def test_suggested_prices_beat_median_baseline_without_holdout_leakage(
    spark, sample_dir
):
    raw_df = tables.raw_orders(spark, sample_dir)
    predictions = suggest_prices(raw_df).collect()
    holdout = [row for row in predictions if row.row_role == "holdout"]
    median_price = statistics.median(row.actual_price for row in holdout)
    error = sum(abs(row.predicted_price - row.actual_price) for row in holdout)
    assert error < sum(abs(median_price - row.actual_price) for row in holdout) / 4

    reprice_expr = "if(row_number_in_file % 5 = 0 AND unit_price RLIKE '^[0-9.]+$', '999', unit_price)"
    new_predictions = suggest_prices(
        raw_df.withColumn("unit_price", F.expr(reprice_expr))
    ).collect()
    assert {r[:3]: r.predicted_price for r in new_predictions} == {
        r[:3]: r[4] for r in predictions
    }


def test_price_falls_back_from_product_to_name_to_category_to_global(spark):
    def make_row(row_number: int, product_id, name, category, price=None) -> dict:
        product = {"product_id": product_id, "product_name": name, "category": category}
        return raw_row("a", unit_price=price, row_number_in_file=row_number, **product)

    known_prices = [
        ("mug", "Mug", "Kitchen", "1"),
        *[("mug2", "Mug", "Kitchen", "2")] * 2,
    ]
    known_prices += [("pan", "Pan", "Kitchen", "3")] * 4 + [
        ("tv", "TV", "Gadgets", "4")
    ] * 8
    training = [
        make_row(5 * index + 101, *values) for index, values in enumerate(known_prices)
    ]
    to_impute = [
        make_row(1, "mug", "TV", None),
        make_row(2, "new", " MUG", "Gadgets", "-1"),
    ]
    to_impute += [
        make_row(3, None, "Whisk", "kitchen", "tbd"),
        make_row(4, None, None, None),
    ]
    actual = suggest_prices(make_raw_df(spark, *training, *to_impute)).collect()
    assert {r.row_number_in_file: r.predicted_price for r in actual} == {
        1: 1,
        2: 2,
        3: 3,
        4: 4,
    }
    assert suggest_prices(make_raw_df(spark, to_impute[0])).first().predicted_price == 0


def test_suggested_categories_meet_accuracy_threshold(spark, sample_dir):
    raw_df = tables.raw_orders(spark, sample_dir)
    holdout_df = suggest_categories(raw_df).filter("row_role = 'holdout'")
    is_correct = [
        row.predicted_category == row.known_category for row in holdout_df.collect()
    ]
    assert statistics.mean(is_correct) >= 0.85


def test_suggested_categories_use_only_names_without_holdout_leakage(spark):
    products = {"1": ("red pan", "Kitchen"), "2": ("big pot", "kitchen")}
    products |= {"3": ("red tv", "Gadgets")}
    products |= {
        "10": ("old TV", "Toys"),
        "15": ("old tv", "Toys"),
        "4": ("OLD TV", " "),
    }
    products |= {"6": ("???", None), "7": (None, "Toys"), None: ("tv", "Toys")}
    rows = [
        raw_row("a", product_id=product_id, product_name=name, category=category)
        for product_id, (name, category) in products.items()
    ]
    actual = {
        row[0]: row[2:]
        for row in suggest_categories(make_raw_df(spark, *rows)).collect()
    }
    assert actual == {
        "10": ("holdout", "Toys", "Gadgets"),
        "15": ("holdout", "Toys", "Gadgets"),
        "4": ("missing", None, "Gadgets"),
        "6": ("missing", None, "Kitchen"),
    }


def test_forecast_fits_weekly_seasonality_and_trend_ignoring_outliers_and_holdout(
    spark,
):
    def baseline(day: int) -> float:
        return (100 + day / 4) * (2 if day % 7 == 0 else 1)

    outliers = {20: 5000.0, 41: 0.0, 75: 9000.0}
    fact_df = make_fact_df(
        spark, *[order(str(d), d, outliers.get(d, baseline(d))) for d in range(1, 85)]
    )
    by_region = group_rows_by(
        sorted(forecast_revenue(fact_df).collect()), lambda row: row.region
    )
    expected = [baseline(day) for day in range(71, 85)]
    assert [row.forecast_net for row in by_region["East"]] == pytest.approx(
        expected, rel=0.02
    )
    assert [row[2:] for row in by_region["West"]] == [(0, 0)] * 14


def test_forecast_beats_daily_mean_baseline(spark, sample_dir):
    fact_df = tables.stored_orders(spark, sample_dir)
    forecasts = forecast_revenue(fact_df).collect()
    holdout_start = min(row.business_date for row in forecasts)
    train_df = fact_df.filter(F.col("business_date") < holdout_start)
    train_days = (holdout_start - fact_df.agg(F.min("business_date")).first()[0]).days
    daily_mean = dict(
        train_df.groupBy("region").agg(F.sum("net_revenue") / train_days).collect()
    )
    error = sum(abs(row.forecast_net - row.actual_net) for row in forecasts)
    assert error < sum(
        abs(daily_mean[row.region] - row.actual_net) for row in forecasts
    )


def test_injected_anomalies_rank_highest_per_shop_unless_covered_by_check(spark):
    rng = random.Random(2)
    anomalies = {
        3: {"unit_price": "2500"},
        6: {"discount_pct": "0.7"},
        9: {"category": None},
    }
    anomalies |= {15: {"product_name": None}, 16: {"qty": None}}
    rows = [
        raw_row("a", day, unit_price=str(rng.randint(20, 30))) | anomalies.get(day, {})
        for day in range(1, 21)
        for _ in range(0 if day == 12 else rng.randint(55, 65))
    ]
    # Add one non-null value per file so the column is not treated as missing.
    rows += [raw_row("a", day) for day in (9, 16)]
    rows += [raw_row("a", day, "luxury", unit_price="2500") for day in range(1, 4)]
    files = [sales_file(day) for day in range(1, 20)] + [
        sales_file(d, "luxury") for d in (1, 2, 3)
    ]
    files.append(sales_file(20, delivered_at=datetime(2025, 3, 29)))
    files.append(
        sales_file(17, "shop/late_arrivals", delivered_at=datetime(2025, 3, 29))
    )
    scored = score_files(
        make_raw_df(spark, *rows), make_files_df(spark, *files)
    ).collect()
    flagged = [row for row in scored if row.is_unusual]
    assert len(scored) == len(files)
    assert sorted(row.shop_rank for row in flagged) == [1, 2, 3, 4, 5]
    assert {
        row.business_date.day: (row.oddest_trait, row.direction) for row in flagged
    } == {
        3: ("prices", "high"),
        6: ("discounts", "high"),
        9: ("nulls", "high"),
        12: ("volume", "low"),
        20: ("delay", "high"),
    }
    known_issues = {
        row.business_date.day: row.known_issues for row in scored if row.known_issues
    }
    assert known_issues == {15: "missing_column", 16: "null_spike", 17: "late_folder"}

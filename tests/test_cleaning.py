from datetime import datetime

import pytest

from tallyhouse import schemas
from tallyhouse.cleaning.audit import (
    cleaning_stats,
    correction_stats,
    row_outcomes,
    write_quarantine,
)
from tallyhouse.cleaning.duplicates import (
    duplicate_causes,
    file_groups,
    redelivered_files,
    repeated_orders,
)
from tallyhouse.cleaning.orders import fact_orders, order_outcomes
from tallyhouse.cleaning.repairs import filled_product_names, unpriced_revenue
from tests.builders import march_date, make_raw_df, raw_row


def booked(spark, *rows) -> dict:
    return {
        row.order_id: row for row in fact_orders(make_raw_df(spark, *rows)).collect()
    }


def test_fact_rows_match_schema_and_have_normalised_labels(spark):
    row = raw_row("a", region="  south ", category="HOME & GARDEN", product_name=None)
    fact_df = fact_orders(make_raw_df(spark, row))
    assert fact_df.schema.simpleString() == schemas.FACT.simpleString()
    order = fact_df.first()
    assert (order.region, order.category, order.product_name) == (
        "South",
        "Home & Garden",
        None,
    )
    assert order.order_timestamp == datetime(2025, 3, 1, 9, 30)


def test_missing_columns_are_treated_as_null(spark):
    raw_df = make_raw_df(spark, raw_row("a"))
    order = fact_orders(raw_df.drop("region", "discount_pct")).first()
    assert (order.region, order.net_revenue) == (None, 40)
    assert fact_orders(raw_df.drop("qty")).count() == 0


def test_revenue_formula(spark):
    discounts = {
        "some": "0.25",
        "none": "0",
        "free": "1",
        "missing": None,
        "unreadable": "10%",
    }
    orders = booked(
        spark,
        *[raw_row(name, discount_pct=discount) for name, discount in discounts.items()],
    )
    amounts = {
        name: tuple(order[c] for c in schemas.AMOUNT_COLUMNS)
        for name, order in orders.items()
    }
    undiscounted = dict.fromkeys(["none", "missing", "unreadable"], (40, 0, 40))
    assert amounts == {"some": (40, 10, 30), "free": (40, 40, 0), **undiscounted}


def test_qty_is_truncated_after_revenue_is_computed(spark):
    orders = booked(spark, *[raw_row(qty, qty=qty) for qty in ("2.75", "0.5", "3e9")])
    actual = {qty: (order.qty, order.gross_revenue) for qty, order in orders.items()}
    assert actual == {"2.75": (2, 22), "0.5": (0, 4), "3e9": (None, 24e9)}


def test_invalid_rows_are_dropped(spark):
    violations = [{column: None} for column in schemas.REQUIRED_COLUMNS]
    violations += [{"qty": "0"}, {"qty": "-2"}, {"qty": "nan"}, {"unit_price": "-0.01"}]
    violations += [
        {"discount_pct": "1.01"},
        {"discount_pct": "-0.1"},
        {"order_timestamp": "soon"},
    ]
    invalid_rows = [
        raw_row(f"bad{i}") | violation for i, violation in enumerate(violations)
    ]
    valid_rows = [
        raw_row("gift", unit_price="0"),
        raw_row("nowhere", region=None, category=None),
    ]
    assert set(booked(spark, *invalid_rows, *valid_rows)) == {"gift", "nowhere"}


def test_deduplication_keeps_first_valid_row_in_load_order(spark):
    orders = booked(
        spark,
        raw_row("repeated", unit_price="1"),
        raw_row("repeated"),
        raw_row("mended", qty="0"),
        raw_row("mended", unit_price="1"),
        raw_row("late", day=1, folder=""),
        raw_row("late", day=2, folder="late_arrivals", unit_price="1"),
        raw_row("by name", folder="eu-2"),
        raw_row("by name", folder="eu", unit_price="1"),
        raw_row("Repeated ", unit_price="1"),
    )
    assert [order.unit_price for order in orders.values()] == [1] * 5


@pytest.fixture(scope="module")
def messy(spark):
    rows = [raw_row("a"), raw_row("a"), raw_row("a", qty="0"), raw_row("b", qty="1")]
    return make_raw_df(spark, *rows, raw_row("c", unit_price="x"), *[raw_row(None)] * 3)


def test_cleaning_stats_count_invalid_duplicates_as_invalid(messy):
    assert cleaning_stats(order_outcomes(messy)).first().asDict() == {
        "raw_rows": 8,
        "after_invalid_removal": 3,
        "invalid_rows_dropped": 5,
        "duplicate_rows_removed": 1,
        "clean_rows": 2,
        "total_net_revenue": 36.0,
    }


def test_row_outcomes_count_each_row_once_and_sum_computable_revenue(messy):
    assert {row.outcome: row[2:] for row in row_outcomes(messy).collect()} == {
        "booked": (2, 2, 36),
        "duplicate": (1, 1, 30),
        "order_id": (3, 3, 90),
        "qty": (1, 0, 0),
        "unit_price": (1, 0, 0),
    }


def test_duplicates_are_classified_by_source_of_first_occurrence(spark):
    sources = [(1, "a/resend"), (1, "a/resend"), (1, "a"), (2, "a"), (3, "a"), (1, "b")]
    raw_df = make_raw_df(
        spark,
        *[raw_row(order_id, *source) for source in sources for order_id in ("x", None)],
    )
    assert set(duplicate_causes(raw_df).collect()) == {
        ("a", "within_file", 1, 1),
        ("a", "resent_date", 1, 1),
        ("a", "other_date", 2, 2),
        ("b", "other_shop", 1, 1),
    }


def test_correction_stats_count_all_later_occurrences_as_duplicates(messy):
    stats = correction_stats(order_outcomes(messy)).first()
    assert (stats.removed_rows, stats.dup_rows_removed, stats.invalid_dropped) == (
        6,
        4,
        2,
    )
    assert (stats.dup_count, stats.dup_order_count, stats.dup_revenue_saved) == (
        5,
        1,
        30.0,
    )


def test_quarantine_preserves_raw_values_and_is_overwritten_each_run(
    spark, messy, tmp_path
):
    write_quarantine(make_raw_df(spark, raw_row("earlier", qty="0")), str(tmp_path))
    quarantined = {
        row.row_number_in_file: row
        for row in write_quarantine(messy, str(tmp_path)).collect()
    }
    assert sorted(quarantined) == [2, 3, 5, 6, 7, 8]
    assert (quarantined[2].reason, quarantined[2].kept_row_number) == ("duplicate", 1)
    assert (quarantined[3].reason, quarantined[3].kept_row_number) == ("qty", None)
    assert (quarantined[5].reason, quarantined[5].unit_price) == ("unit_price", "x")


def test_distinguishes_amount_changes_from_formatting_changes(spark):
    changes = {"verbatim": "5", "respelt": "5.0", "amended": "6"}
    rows = [
        raw_row(name, qty=qty)
        for name, new_qty in changes.items()
        for qty in ("5", new_qty)
    ]
    duplicates = repeated_orders(make_raw_df(spark, *rows, raw_row("single"))).collect()
    actual = {row.order_id: (row.versions, row.amounts_differ) for row in duplicates}
    assert actual == {
        "verbatim": (1, False),
        "respelt": (2, False),
        "amended": (2, True),
    }


@pytest.fixture(scope="module")
def overlapping(spark):
    ids_by_day = {1: "abcd", 2: "abcd", 3: "abx", 4: "ay", 5: "yz", 6: "q"}
    rows = [
        raw_row(order_id, day)
        for day, ids in ids_by_day.items()
        for order_id in [*ids, None]
    ]
    return make_raw_df(spark, *rows)


def test_redelivery_requires_majority_id_overlap_with_single_file(overlapping):
    actual = {
        row.source_path[-5]: row[2:] for row in redelivered_files(overlapping).collect()
    }
    assert actual == {"2": (4, 4, 1.0, True, True), "3": (3, 2, 2 / 3, False, True)}


def test_files_are_grouped_transitively_by_shared_non_null_ids(overlapping):
    actual = {
        row.source_path[-5]: row.group_files
        for row in file_groups(overlapping).collect()
    }
    assert actual == dict.fromkeys("12345", 5) | {"6": 1}


def test_missing_product_names_are_filled_from_renamed_column_or_other_orders(spark):
    raw_df = make_raw_df(
        spark,
        *[
            raw_row(name, product_name=name)
            for name in ("tea pot", "TEA POT", "Kettle", "", " ")
        ],
        raw_row("renamed", product_name=None, item_name=" tin mug"),
        raw_row("voted", product_name=None),
        raw_row("alone", product_name=None, product_id="new"),
    )
    assert {
        row.order_id: row[3:] for row in filled_product_names(raw_df).collect()
    } == {
        "renamed": ("Tin Mug", "item_name"),
        "voted": ("Tea Pot", "other_orders"),
        "alone": (None, "none"),
    }


def test_unpriced_orders_use_latest_price_as_of_order_time(spark):
    prices = {
        "too early": (1, None),
        "a": (2, "4"),
        "b": (2, "12"),
        "same time": (2, None),
    }
    prices |= {
        "days later": (20, "tbd"),
        "afterwards": (21, "100"),
        "negative": (22, "-1"),
    }
    rows = [
        raw_row(name, day, unit_price=price) for name, (day, price) in prices.items()
    ]
    actual = unpriced_revenue(
        make_raw_df(spark, *rows, raw_row("a", 3, unit_price=None))
    ).collect()
    assert sorted(actual) == [
        (march_date(1), 1, 0, 0),
        (march_date(2), 1, 1, 45),
        (march_date(20), 1, 1, 45),
    ]

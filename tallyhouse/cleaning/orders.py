"""Parse, validate and deduplicate raw rows, and compute their revenue.

Validation runs before deduplication: the first *valid* row per order id in load order is kept,
so an invalid first delivery does not mask a valid redelivery.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import clean_label
from tallyhouse.functions.money import revenue_columns
from tallyhouse.functions.parsing import parse_number, parse_timestamp
from tallyhouse.functions.paths import first_in_load_order
from tallyhouse.operators.sieves import union_split_parts, split_duplicate_candidates
from tallyhouse.schemas import (
    AMOUNT_COLUMNS,
    BUSINESS_COLUMNS,
    FACT,
    LABEL_COLUMNS,
    NUMBER_COLUMNS,
    ROW_ID_COLUMNS,
)
from tallyhouse.sources import tables

# Per-column validation rules that a parsed row must pass to be booked.
ROW_RULES = {
    "order_id": "order_id IS NOT NULL",
    "order_timestamp": "order_timestamp IS NOT NULL",
    "customer_id": "customer_id IS NOT NULL",
    "product_id": "product_id IS NOT NULL",
    "qty": "qty > 0",
    "unit_price": "unit_price >= 0",
    "discount_pct": "discount_pct >= 0 AND discount_pct <= 1",
}
TYPED_COLUMNS = ("order_timestamp", *NUMBER_COLUMNS)
# Fact columns carried over from the retained row, excluding its id, numeric inputs and amounts.
FACT_DETAILS = tuple(
    name
    for name in FACT.names
    if name not in ("order_id", *NUMBER_COLUMNS, *AMOUNT_COLUMNS)
)


def typed_values() -> dict[str, Column]:
    """Return the parsing expression for each typed column. A missing discount defaults to zero."""
    return {
        "order_timestamp": parse_timestamp("order_timestamp"),
        "qty": parse_number("qty"),
        "unit_price": parse_number("unit_price"),
        "discount_pct": F.coalesce(parse_number("discount_pct"), F.lit(0.0)),
    }


def parse_raw_rows(raw: DataFrame) -> DataFrame:
    """Parse the typed columns, preserving their original text under ``raw_column_name``.

    Business columns missing from the input are added as nulls.
    """
    if missing_columns := [
        name for name in BUSINESS_COLUMNS if name not in raw.columns
    ]:
        raw = raw.withColumns(
            dict.fromkeys(missing_columns, F.lit(None).cast("string"))
        )
    raw_columns = {raw_column_name(name): F.col(name) for name in TYPED_COLUMNS}
    return raw.withColumns({**raw_columns, **typed_values()})


def raw_column_name(column: str) -> str:
    """Return the name of the column that holds the original text of ``column`` after parsing."""
    return f"{column}_text" if column in TYPED_COLUMNS else column


def is_valid() -> Column:
    """Return a predicate for parsed rows that pass all validation rules.

    Prefer using it as a condition inside an aggregate. As a filter, Spark would push it below
    the parsing projection and parse every value twice.
    """
    return F.expr(f"({' AND '.join(ROW_RULES.values())}) IS TRUE")


def first_invalid_column() -> Column:
    """Return the name of the first column of a parsed row that fails validation, or null."""
    return F.coalesce(
        *[F.expr(f"if({rule}, NULL, '{name}')") for name, rule in ROW_RULES.items()]
    )


def order_outcomes(
    raw: DataFrame,
    *columns: str,
    within: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate to one row per order id, including null, with one scan and one shuffle.

    Each row has ``copies`` and ``valid_copies``, plus the retained row's row number, numeric
    columns, amounts and requested ``columns``, which are null if no copy is valid. Other columns
    are not shuffled. ``within`` adds grouping columns so that loads are deduplicated
    independently, and ``also`` adds extra aggregates per order id.
    """
    return (
        parse_raw_rows(raw)
        .groupBy(*within, "order_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(is_valid()).alias("valid_copies"),
            first_in_load_order(*NUMBER_COLUMNS, *columns, where=is_valid()).alias(
                "kept"
            ),
            *also,
        )
        .select("*", "kept.*")
        .drop("kept", "path_key")
        .withColumns(revenue_columns())
    )


def unique_order_outcomes(raw: DataFrame) -> DataFrame:
    """Compute ``order_outcomes`` without a shuffle, assuming order ids are unique.

    Each row keeps all its columns, whether it is valid or not.
    """
    counts = {"copies": F.lit(1).cast("long"), "valid_copies": is_valid().cast("long")}
    return parse_raw_rows(raw).withColumns(counts | revenue_columns())


def has_valid_order() -> Column:
    """Return a predicate for ``order_outcomes`` rows with at least one valid copy."""
    return F.col("valid_copies") > 0


def deduplicate_orders(
    raw: DataFrame, *columns: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first valid row per order, with its columns from ``order_outcomes``."""
    outcomes = order_outcomes(raw, *columns, within=within)
    return outcomes.filter(has_valid_order()).drop("copies", "valid_copies")


def normalize_fact_columns(orders: DataFrame) -> DataFrame:
    """Normalize the labels of priced orders and truncate qty to an int, or null on overflow."""
    labels = {column: clean_label(column) for column in LABEL_COLUMNS}
    return orders.withColumns({**labels, "qty": F.col("qty").try_cast("int")})


def fact_orders(
    raw: DataFrame, within: Sequence[str] = (), is_stored: bool = False
) -> DataFrame:
    """Build a load's fact table, with one parsed, normalized and priced row per order.

    Set ``is_stored`` if ``raw`` is materialized and cheap to rescan. Duplicate ids are then found
    eagerly and only their rows are shuffled; all other orders keep their input partitioning.
    """
    if is_stored:
        duplicate_candidates, unique_rows = split_duplicate_candidates(raw, "order_id")
        deduplicated = deduplicate_orders(
            duplicate_candidates, *FACT_DETAILS, within=within
        )
        orders = union_split_parts(
            deduplicated, unique_order_outcomes(unique_rows).filter(has_valid_order())
        )
    else:
        orders = deduplicate_orders(raw, *FACT_DETAILS, within=within)
    return normalize_fact_columns(orders).select(*FACT.names, *within)


def order_type_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed timestamp and numeric columns of every raw row."""
    typed = typed_values()
    return (
        tables.raw_orders(spark, data_dir)
        .withColumns(typed)
        .select(*ROW_ID_COLUMNS, *typed)
    )

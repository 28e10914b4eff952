"""The revenue formula and the canonical aggregates for monetary amounts.

Row amounts are rounded to six decimals, summed exactly and rounded half up to cents, so a total
does not depend on how the rows were partitioned. The aggregates take a column name or a SQL
expression, and are also available as SQL strings for building the warehouse views.

Any finite quantity is valid, so a row amount may overflow a decimal. Amounts of 10**18 dollars or
more are therefore summed separately as doubles. They make a total very large but never null, and
once they are retracted the total of the remaining rows is still exact to the cent.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.ratios import rounded_ratio_sql

# Amounts that differ by no more than this many dollars are considered equal.
_TOLERANCE = 0.005
_LARGE_AMOUNT_THRESHOLD = "1e18"
# The type of an ``exact_total``. Its checksum is 0 when all large amounts have been retracted.
EXACT_TOTAL_TYPE = "struct<ordinary: decimal(38,6), huge: double, checksum: bigint>"


def revenue_columns() -> dict[str, Column]:
    """Return gross, discount and net expressions over numeric qty, unit_price and discount_pct."""
    gross = F.col("qty") * F.col("unit_price")
    discount = gross * F.col("discount_pct")
    return {
        "gross_revenue": gross,
        "discount_amount": discount,
        "net_revenue": gross - discount,
    }


def total_sql(amount: str) -> str:
    """Return the SQL expression for ``total``."""
    return f"(CAST(round({_decimal_sum_sql(amount)}, 2) AS DOUBLE) + {_large_amount_sum_sql(amount, amount)})"


def average_sql(amount: str) -> str:
    """Return the SQL expression for ``average``."""
    decimal_avg = rounded_ratio_sql(_decimal_sum_sql(amount), f"count({amount})", 2)
    return f"(double({decimal_avg}) + try_divide({_large_amount_sum_sql(amount, amount)}, count({amount})))"


def _decimal_sum_sql(amount: str) -> str:
    """Return SQL for the exact decimal sum of amounts below the large-amount threshold.

    Billions, dollars and millionths are summed separately as integers, which is much cheaper than
    casting every row to a decimal.
    """
    magnitude = f"abs({amount})"
    dollars = f"bigint(rint({amount}))"
    micros = f"bigint(signum({amount})) * floor({magnitude} * 1e6 - rint({magnitude}) * 1e6 + 0.5d)"
    billions, units, millionths = (
        f"coalesce(sum(if({magnitude} < {_LARGE_AMOUNT_THRESHOLD}, {part}, 0)), 0)"
        for part in (f"{dollars} div {10**9}", f"{dollars} % {10**9}", micros)
    )
    return f"(CAST({billions} AS DECIMAL(19,0)) * {10**9} + {units} + {millionths} * 0.000001)"


def _large_amount_sum_sql(amount: str, value_sql: str) -> str:
    return f"coalesce(sum(if(abs({amount}) >= {_LARGE_AMOUNT_THRESHOLD}, {value_sql}, 0)), 0)"


def exact_total(amount: str) -> Column:
    """Return the unrounded total for ``sum_exact_totals``. Retract a row by adding its negation."""
    checksum = f"if(({amount}) < 0, -1L, 1L) * (hash(abs({amount})) | 1)"
    return F.struct(
        F.expr(_decimal_sum_sql(amount)).alias("ordinary"),
        F.expr(_large_amount_sum_sql(amount, amount)).alias("huge"),
        F.expr(_large_amount_sum_sql(amount, checksum)).alias("checksum"),
    )


def sum_exact_totals(exact_sum: str, over: WindowSpec | None = None) -> Column:
    """Merge ``exact_total`` structs into one, as an aggregate or over a window."""
    sums = {
        field: F.sum(F.expr(exact_sum)[field])
        for field in ("ordinary", "huge", "checksum")
    }
    sums = {field: agg.over(over) if over else agg for field, agg in sums.items()}
    return F.struct(
        *(F.coalesce(agg, F.lit(0)).alias(field) for field, agg in sums.items())
    )


def exact_to_dollars(exact_sum: Column) -> Column:
    """Convert an ``exact_total`` to dollars, rounded to cents for reporting."""
    return F.round(exact_sum["ordinary"], 2).cast("double") + _net_large_amount(
        exact_sum
    )


def exact_to_cents(exact_sum: Column) -> Column:
    """Convert an ``exact_total`` to whole cents, like ``total_cents``."""
    return (F.round(exact_sum["ordinary"], 2) * 100).cast("double") + _net_large_amount(
        exact_sum
    ) * 100


def _net_large_amount(exact_sum: Column) -> Column:
    return F.when(exact_sum["checksum"] == 0, 0.0).otherwise(exact_sum["huge"])


def total_cents(amount: str) -> Column:
    """Return the rounded total in whole cents, for subtracting or comparing totals.

    The result is a double, so both operations are exact up to ninety trillion dollars.
    """
    return exact_to_cents(exact_total(amount))


def from_cents(cents: Column | str) -> Column:
    """Convert whole cents to dollars for reporting."""
    return F.try_divide(cents, F.lit(100))


def total(amount: str) -> Column:
    """Return the total in dollars, rounded to cents, or 0 for empty input."""
    return F.expr(total_sql(amount))


def totals(*amounts: str) -> list[Column]:
    """Return the total of each column, aliased to the column's name."""
    return [total(amount).alias(amount) for amount in amounts]


def average(amount: str) -> Column:
    """Return the mean from the unrounded total, rounded to cents, or null for empty input."""
    return F.expr(average_sql(amount))


def format_currency(amount: str) -> Column:
    """Format an amount as a currency string, such as ``$1,234.50``."""
    return F.regexp_replace(F.format_number(F.round(amount, 2), 2), "^-?", r"$0\$")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts, returning null where ``denominator`` is 0."""
    return F.try_divide(numerator, denominator)


def changed_by_at_least(current: Column, previous: Column, percent: int) -> Column:
    """Check whether an amount in cents changed by at least ``percent`` from a non-zero value."""
    has_changed = (previous != 0) & (
        F.abs(current - previous) * 100 >= F.abs(previous) * percent
    )
    return F.coalesce(has_changed, F.lit(False))


def amounts_differ(left: Column, right: Column) -> Column:
    """Check whether two row amounts differ by more than half a cent, at six decimal places."""
    abs_diff = F.abs(left - right)
    # The first comparison short-circuits the expensive rounding for nearly all rows.
    return (abs_diff > _TOLERANCE) & (F.round(abs_diff, 6) > _TOLERANCE)

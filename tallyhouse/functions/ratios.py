"""Ratios of counts, compared and rounded without floating-point error."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to a 38-digit decimal so that products of counts cannot overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(38,0)")


def ratio_exceeds(
    count: Column | str, total: Column | str, threshold: Fraction
) -> Column:
    """Check whether ``count / total`` is strictly above the threshold."""
    return (
        to_wide_decimal(count) * threshold.denominator
        > to_wide_decimal(total) * threshold.numerator
    )


def rounded_ratio_sql(dividend: str, divisor: str, scale: int) -> str:
    """Return SQL dividing a decimal by a count, rounded half up, or null where the count is 0.

    Decimal division itself rounds, so the quotient is first truncated to one extra decimal place
    to avoid double rounding.
    """
    factor = 10 ** (scale + 1)
    scaled = f"try_multiply({dividend}, {factor})"
    truncated = f"try_divide({scaled} - try_mod({scaled}, {divisor}), {divisor})"
    return f"round({truncated} / {factor}, {scale})"


def format_percent(count: str, total: str, scale: int) -> Column:
    """Format ``count / total`` as a percentage string, such as ``12.5%``."""
    percent = rounded_ratio_sql(f"CAST({count} AS DECIMAL(38,0)) * 100", total, scale)
    return F.expr(f"concat(CAST({percent} AS STRING), '%')")

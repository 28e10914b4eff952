"""Strict parsing of untrusted strings. Malformed input becomes null and never fails a job.

The functions take a column name or a SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts alone are too lenient: they accept "nan" and "5d" as numbers and "2025" as a date.
_NUMBER = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# Fast path: nearly all numbers match this pattern and need no finiteness check.
_SIMPLE_NUMBER = r"^\d{1,15}+(?:\.\d+)?\z"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)?"
_TIMESTAMP = rf"^\s*+({_DATE}(?:{_TIME}|(?=\s*+\z))){_ZONE}\s*+\z"


def parse_number(text: str) -> Column:
    """Parse a finite number with optional sign, decimal point, exponent and outer whitespace."""
    number = f"try_cast({text} AS DOUBLE)"
    is_finite_number = (
        f"{text} RLIKE r'{_NUMBER}' AND abs({number}) < double('Infinity')"
    )
    return F.expr(
        f"if({text} RLIKE r'{_SIMPLE_NUMBER}' OR {is_finite_number}, {number}, NULL)"
    )


def parse_timestamp(text: str) -> Column:
    """Parse an ISO 8601 date with optional time, ignoring any offset to keep wall-clock time."""
    return _cast_match(text, _TIMESTAMP, "TIMESTAMP_NTZ")


def parse_date(text: str) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format."""
    return _cast_match(text, rf"^({_DATE})\z", "DATE")


def _cast_match(text: str, pattern: str, data_type: str) -> Column:
    """Cast the first capture group. Non-matches become null first, as failed casts are slow."""
    return F.expr(
        f"try_cast(nullif(regexp_extract({text}, r'{pattern}', 1), '') AS {data_type})"
    )

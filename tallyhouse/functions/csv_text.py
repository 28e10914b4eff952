"""Column expressions for parsing CSV records.

Fields are comma-separated and may be enclosed in double quotes, with embedded quotes escaped by
doubling. A quote only opens a field at the field's start; elsewhere, as in 12" pan, it is literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'


def split_fields(record: Column) -> Column:
    """Split a record into fields, dropping a trailing carriage return and preserving quotes."""
    text = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    return F.when(record.contains('"'), _split_quoted_fields(text)).otherwise(
        F.split(text, ",")
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field, keeping any text after the closing quote."""
    pattern = rf'(?s)^"({_QUOTED_TEXT})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    value = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), value).otherwise(field)


def _split_quoted_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1)

"""Normalise the free-text labels that reports group by."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that have Unicode's White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The cased letters, plus the only combining mark whose uppercase form is a letter.
_CASED = r"\p{LC}\N{COMBINING GREEK YPOGEGRAMMENI}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def clean_label(text: Column | str) -> Column:
    """Strip and title-case a label, preserving nulls."""
    return title_case(strip(text))


def title_case(text: Column) -> Column:
    """Lower-case each letter that follows a cased letter and capitalise the others.

    Unlike ``initcap`` alone, this starts a word after any non-letter, so "x-ray 3d" gives
    "X-Ray 3D". Full Unicode case mapping applies, so a string may grow: "ßa" gives "Ssa".
    """
    # initcap only starts words after a space, so temporarily append "| " to each run of other
    # non-letters. The marker is unambiguous: pipes in the input are part of such a run themselves.
    delimited = F.regexp_replace(text, f"[^{_CASED} ]+", "$0| ")
    return F.replace(F.initcap(delimited), F.lit("| "))


def null_if_empty(text: Column | str) -> Column:
    """Convert an empty string to null, since both mean a missing label."""
    return F.nullif(text, F.lit(""))


def join_sorted(values: Column | str, separator: str = ", ") -> Column:
    """Sort an array of strings by code point and join it with the separator."""
    return F.array_join(F.sort_array(values), separator)

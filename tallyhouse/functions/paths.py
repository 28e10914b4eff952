"""Expressions that derive file metadata and load order from file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_date

# The daily sales file name pattern, and the case-insensitive folder names that mark a late arrival.
SALES_FILE_NAME = r"^sales_(\d{4}-\d{2}-\d{2})\.csv\z"
LATE_FOLDERS = ("late_arrivals", "late-arrival", "late arrivals")


def extract_shop(path: Column | str) -> Column:
    """Extract the shop, which is the path's top-level folder."""
    return F.substring_index(path, "/", 1)


def extract_file_name(path: Column | str) -> Column:
    """Extract the file name from a path."""
    return F.substring_index(path, "/", -1)


def extract_business_date(file_name: str) -> Column:
    """Extract the date from a sales file name; null for other names and invalid dates."""
    return parse_date(f"regexp_extract({file_name}, r'{SALES_FILE_NAME}', 1)")


def in_late_folder(path: Column | str) -> Column:
    """Check whether any folder name in the path equals one of ``LATE_FOLDERS``, ignoring case."""
    return F.regexp_like(path, F.lit(f"(?i)(^|/)({'|'.join(LATE_FOLDERS)})/"))


def load_order_key(*columns: Column | str) -> Column:
    """Build a struct of a raw row's columns that sorts in load order.

    Load order compares paths segment by segment, then row numbers. Replacing slashes with NUL, the
    smallest character, lets a plain string comparison do this: ``a/x`` sorts before ``a-2/x``.
    """
    path_key = F.replace("source_path", F.lit("/"), F.lit("\0")).alias("path_key")
    return F.struct(path_key, "row_number_in_file", *columns)


def first_in_load_order(*columns: Column | str, where: Column | None = None) -> Column:
    """Return the given columns of the group's first row in load order that matches ``where``.

    Using an aggregate rather than a window collapses duplicate ids before the shuffle.
    """
    sort_key = load_order_key(*columns)
    return F.min(sort_key if where is None else F.when(where, sort_key))

"""Ingest sales files as raw string rows with lineage columns, using each file's own header."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import split_fields, unquote
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.schemas import BUSINESS_COLUMNS, OPTIONAL_COLUMNS
from tallyhouse.settings import utc_now
from tallyhouse.sources.csv_records import CsvRecords
from tallyhouse.storage.scratch import checkpoint_result

logger = logging.getLogger(__name__)

# Field values treated as null (exact match).
NULL_TOKENS = ("", "NULL", "null", "N/A", "n/a", "NA", "NaN")
_KNOWN_COLUMNS = BUSINESS_COLUMNS + OPTIONAL_COLUMNS


@dataclass(frozen=True)
class IngestResult:
    """The result of reading a set of files. Failed files are listed but produce no rows.

    ``files`` has the columns of ``READ_FILES``. Its read_status is ``ok`` or ``header_only``, or,
    for a failed file, ``empty``, ``too_wide`` (a record has more fields than the header),
    ``unclosed_quote``, ``not_utf8``, ``gone`` (removed before it could be read) or
    ``unreadable`` (a storage error occurred, or the file changed during the read).
    """

    files: DataFrame
    records: CsvRecords
    ingested_at: datetime

    def rows(self) -> DataFrame:
        """Return the raw rows of the readable files, with the ``INGESTED_ROWS`` schema.

        Each task covers only a few dates, so a write partitioned by date needs no shuffle.
        """
        records_df = self.records.rows(
            _get_column_positions(self.files), "business_date"
        ).filter("record_number > 0")
        other_columns_sql = (
            "map_from_arrays(other_names, transform(others_at, at -> get(values, at)))"
        )
        return records_df.withColumn(
            "values", F.transform(split_fields(F.col("text")), _nullify_tokens)
        ).select(
            *[F.expr(f"get(values, {name}_at) AS {name}") for name in _KNOWN_COLUMNS],
            F.col("file_name").alias("source_file"),
            "business_date",
            timestamp_ntz_literal(self.ingested_at).alias("ingested_at"),
            "is_late_arrival",
            F.col("record_number").alias("row_number_in_file"),
            F.col("file_path").alias("source_path"),
            F.expr(
                f"if(size(other_names) > 0, {other_columns_sql}, NULL) AS other_columns"
            ),
        )


def read_files(files_df: DataFrame, folder: str) -> IngestResult:
    """Read only the files listed in ``files_df`` from the drop folder."""
    logger.info("Reading sales files from %s", folder)
    records = CsvRecords.survey(files_df, folder)
    return IngestResult(
        checkpoint_result(_with_read_status(files_df, records.splits)),
        records,
        utc_now(),
    )


def _with_read_status(files_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    # Records are counted by width (field count) because splits do not know the header's width.
    file_stats_df = splits_df.groupBy("file_path").agg(
        F.transform(split_fields(F.max("header")), unquote).alias("header"),
        F.max("defect").alias("defect"),
        F.flatten(F.collect_list("widths")).alias("widths"),
    )

    def count_records(width_condition: str) -> Column:
        counts_sql = f"filter(widths, entry -> entry.width {width_condition}).count"
        return F.zeroifnull(
            F.expr(f"aggregate({counts_sql}, 0L, (total, n) -> total + n)")
        )

    count_columns = {
        "records": F.greatest(count_records("> 0") - 1, F.lit(0)),
        "short_records": count_records("< header_fields"),
        "wide_records": count_records("> header_fields"),
    }
    read_status = (
        F.when(F.col("defect").isNotNull(), F.col("defect"))
        .when(F.col("header").isNull(), "empty")
        .when(F.col("wide_records") > 0, "too_wide")
        .when(F.col("records") == 0, "header_only")
        .otherwise("ok")
    )
    return (
        files_df.join(file_stats_df, "file_path", "left")
        .withColumn("header_fields", F.zeroifnull(F.array_size("header")))
        .withColumns(count_columns)
        .withColumn("read_status", read_status)
        .withColumn("failed", ~F.col("read_status").isin("ok", "header_only"))
        .withColumn("header_columns", F.when(~F.col("failed"), F.col("header")))
        .drop("header", "defect", "widths")
    )


def _get_column_positions(files_df: DataFrame) -> DataFrame:
    """Return each column's index per readable file, using the first of any duplicate names."""

    def build_index_sql(name_sql: str) -> str:
        return f"int(array_position(header_columns, {name_sql})) - 1"

    other_names = F.array_except("header_columns", F.lit(list(_KNOWN_COLUMNS)))
    return (
        files_df.filter(~F.col("failed"))
        .withColumn("other_names", other_names)
        .selectExpr(
            "file_path",
            "file_name",
            "business_date",
            "is_late_arrival",
            *[f"{build_index_sql(repr(name))} AS {name}_at" for name in _KNOWN_COLUMNS],
            "other_names",
            f"transform(other_names, name -> {build_index_sql('name')}) AS others_at",
        )
    )


def _nullify_tokens(field: Column) -> Column:
    """Return the unquoted field value, or null if it is a quoted or unquoted null token."""
    null_tokens = [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]
    is_short = F.octet_length(field) <= max(map(len, null_tokens))
    return F.when(is_short & field.isin(null_tokens), None).otherwise(unquote(field))

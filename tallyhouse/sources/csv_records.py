"""Read CSV files as numbered records, with multiple tasks per file and no shuffle of record text.

Spark's CSV source is unsuitable for this feed. It applies one file's header to all files, does not
expose per-record field counts, needs a single task per file to support multiline quoted fields,
takes its paths as one list, and fails on the first unreadable file.

This reader takes a DataFrame of files, which tasks divide into splits (see ``csv_splits``). A first
pass scans the splits, so each file's read status is known before any of its rows are written. Only
split metadata is joined or shuffled; record text stays in the task that reads it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.sequences import preceding_rows_window
from tallyhouse.sources.csv_splits import (
    SplitReader,
    SplitStep,
    annotate_splits,
    read_blocks,
)
from tallyhouse.sources.discovery import resolve_folder
from tallyhouse.storage.scratch import stage

_RANGE_SCHEMA = "size bigint, version bigint, start bigint, end bigint, defect string"
_QUOTE_STATE_SCHEMA = "opens boolean, stays_open boolean"
_SPLIT_STATS_SCHEMA = (
    "first_record string, records bigint, widths array<struct<width int, count bigint>>"
)
_SPLIT_READ_COLUMNS = (
    "size",
    "version",
    "start",
    "end",
    "starts_open",
    "records_before",
)
# Approximate limit on the number of files opened per task, however small they are.
_FILES_PER_TASK = 512


@dataclass(frozen=True)
class CsvRecords:
    """Metadata for a set of scanned CSV files, with one row per split in ``splits``.

    Each split has a file_path, a ``records`` count, field counts in ``widths``, the ``header`` if
    the split contains it, and an optional ``defect``: gone, unreadable, not_utf8 or unclosed_quote.
    """

    folder: str
    split_bytes: int
    splits: DataFrame
    tasks: int = 1

    @classmethod
    def survey(cls, files: DataFrame, folder: str) -> CsvRecords:
        """Scan ``files`` to collect split metadata. Each file_path is relative to ``folder``."""
        spark = files.sparkSession
        parallelism = spark.sparkContext.defaultParallelism
        paths = files.select("file_path").repartition(parallelism, "file_path")
        records = cls(resolve_folder(spark, folder), _split_bytes(spark), paths)

        splits = stage(records._described(paths, SplitReader.cut, _RANGE_SCHEMA))
        num_splits, total_cost = splits.agg(
            F.count("*"), F.zeroifnull(F.sum(records._work()))
        ).first()
        num_tasks = max(math.ceil(total_cost), min(num_splits, parallelism), 1)
        repartitioned = splits.repartition(num_tasks, "file_path", "start")
        resolved = _resolve_quote_states(
            records._described(
                repartitioned, SplitReader.follow_quotes, _QUOTE_STATE_SCHEMA
            )
        )
        repartitioned = resolved.repartition(num_tasks, "file_path", "start")
        split_stats = _with_record_offsets(
            records._described(repartitioned, SplitReader.survey, _SPLIT_STATS_SCHEMA)
        )
        return replace(records, splits=stage(split_stats), tasks=num_tasks)

    def rows(self, files: DataFrame, partition_column: str) -> DataFrame:
        """Read each record's ``text`` and ``record_number``, along with its file's columns.

        The header is record 0. Each task reads files for only a few values of ``partition_column``,
        which must have bounded cardinality, such as a date. The files must have no ``defect``, and
        reading fails if a file has changed since the scan.
        """
        splits = self.splits.select("file_path", *_SPLIT_READ_COLUMNS).join(
            files, "file_path"
        )
        bucket_counts = splits.groupBy(partition_column).agg(
            F.ceil(F.sum(self._work())).alias("shares")
        )
        salt = F.pmod(F.xxhash64("file_path", "start"), F.col("shares"))
        assigned_splits = splits.join(F.broadcast(bucket_counts), partition_column)
        assigned_splits = assigned_splits.repartition(
            self.tasks, partition_column, salt
        )

        folder = self.folder
        split_bytes = self.split_bytes
        blocks = assigned_splits.mapInArrow(
            lambda batches: read_blocks(batches, SplitReader(folder, split_bytes)),
            _extend_schema(assigned_splits, "first_number bigint, texts array<string>"),
        )
        records = blocks.selectExpr(
            *files.columns, "first_number", "posexplode(texts) AS (n, text)"
        )
        return records.selectExpr(
            *files.columns, "first_number + n AS record_number", "text"
        )

    def _described(self, splits: DataFrame, step: SplitStep, fields: str) -> DataFrame:
        folder = self.folder
        split_bytes = self.split_bytes
        schema = _extend_schema(splits, fields)
        arrow_schema = to_arrow_schema(schema)
        return splits.mapInArrow(
            lambda batches: annotate_splits(
                batches, SplitReader(folder, split_bytes), step, arrow_schema
            ),
            schema,
        )

    def _work(self) -> Column:
        """Estimate a split's read cost as a fraction of one task's capacity."""
        return F.greatest(
            F.expr("`end` - start") / self.split_bytes, F.lit(1 / _FILES_PER_TASK)
        )


def _split_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _extend_schema(rows: DataFrame, fields: str) -> StructType:
    return StructType([*rows.schema.toNullable(), *StructType.fromDDL(fields)])


def _resolve_quote_states(splits: DataFrame) -> DataFrame:
    """Flag splits that start inside a quoted field, and reject files with an unclosed quote."""
    preceding_splits = preceding_rows_window(["file_path"], ["start"])
    # Like a line, a split preserves the quote state, toggles it, or sets it unconditionally.
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flipped = F.count_if(opens & ~stays_open).over(preceding_splits) % 2 == 1
    last_reset = F.last(
        F.when(opens == stays_open, opens != F.col("flipped")), True
    ).over(preceding_splits)
    ends_open = F.when(F.col("starts_open"), stays_open).otherwise(opens)
    file_ends_open = F.max_by(ends_open, "start").over(Window.partitionBy("file_path"))
    return (
        splits.withColumn("flipped", flipped)
        .withColumn(
            "starts_open", F.coalesce(last_reset, F.lit(False)) != F.col("flipped")
        )
        .withColumn(
            "defect", F.coalesce("defect", F.when(file_ends_open, "unclosed_quote"))
        )
        .drop("opens", "stays_open", "flipped")
    )


def _with_record_offsets(splits: DataFrame) -> DataFrame:
    offset = F.zeroifnull(
        F.sum("records").over(preceding_rows_window(["file_path"], ["start"]))
    )
    header = F.when(F.col("records_before") == 0, F.col("first_record"))
    with_offsets = splits.withColumn("records_before", offset)
    return with_offsets.withColumn("header", header).drop("first_record")

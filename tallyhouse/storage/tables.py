"""Plain Parquet tables that batch jobs overwrite, append to, or rewrite by date partition.

A table has one writer at a time. Every operation can be rerun after an interruption.
"""

from __future__ import annotations

import json
import logging
import random
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.sieves import union_split_parts, split_by_keys
from tallyhouse.storage.filesystem import FileSystem, literal_path
from tallyhouse.storage.scratch import scratch_scope, writing_unsorted

logger = logging.getLogger(__name__)

# Write option that creates the _SUCCESS marker file. Some clusters disable it.
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# A shuffle by date is worthwhile if it saves at least one file per this many rows.
MIN_FILE_ROWS = 5000

FilesByDate = Mapping[date, int]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def would_write_small_files(
    rows: DataFrame, date_column: str = "business_date"
) -> bool:
    """Return whether writing without a shuffle would produce small files. Scans the date column.

    Every date partition needs at least one file, so extra dates alone do not affect the result.
    """
    task_dates = rows.select(F.spark_partition_id().alias("task"), date_column)
    adjusted_file_count = F.count("*") - F.count_distinct(date_column) + 1
    avg_rows = (
        task_dates.groupBy(*task_dates.columns)
        .count()
        .agg(F.sum("count") / adjusted_file_count)
        .first()[0]
    )
    return (avg_rows or 0) < MIN_FILE_ROWS


class Table:
    """A Parquet directory with a declared schema. It reads as empty until it is first written."""

    partition_columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.files = FileSystem(spark, path)
        self.path = self.files.qualify(path)
        self.schema = schema

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self.files.exists(self.path)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._read([self.path] if self.exists() else [])

    def replace(self, rows: DataFrame, **layout_options: bool) -> None:
        """Overwrite the whole table with ``rows``, which must not be read from this table.

        Raises ``FileExistsError`` if the directory has unrelated files, as the path is likely wrong.
        """
        allowed_prefixes = (
            "part-",
            "_",
            ".",
            *(f"{column}=" for column in self.partition_columns),
        )
        for name in self.files.names(self.path):
            if not name.startswith(allowed_prefixes):
                raise FileExistsError(
                    f"{self.path} is not replaced, as it holds {name}."
                )
        logger.info("Replacing %s", self.path)
        writer = self._writer(rows, **layout_options)
        self._save(writer.option("partitionOverwriteMode", "static"), "overwrite")

    def append(self, rows: DataFrame, **layout_options: bool) -> None:
        """Append ``rows`` to the table."""
        # With Hadoop's default attempt ID, this write would also commit leftover task output
        # from a killed append, duplicating those rows.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = self._writer(rows, **layout_options)
        self._save(
            writer.option("mapreduce.job.application.attempt.id", attempt_id), "append"
        )

    def _save(self, writer: DataFrameWriter, mode: str) -> None:
        with writing_unsorted(self.spark):
            writer.parquet(self.path, mode=mode)

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.partition_columns:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(literal_path, paths)).select(*self.schema.names)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.select(*self.schema.names).write


class DatePartitionedTable(Table):
    """A table partitioned by date, so that each date can be read or rewritten independently.

    Spark overwrites partitions one at a time, so an interruption could lose rows that exist
    nowhere else. ``rewrite_dates`` therefore stages the new data under ``_pending`` first, and
    ``recover`` uses it to complete any interrupted rewrite.

    Rows are rebalanced by date before writing. Set ``gather=False``, per table or per write, to
    skip that shuffle when tasks already hold many rows per date; see ``would_write_small_files``.
    ``within`` adds partition columns above the date column. Such a table can only be overwritten
    or read as a whole.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str = "business_date",
        gather: bool = True,
        within: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.date_column = date_column
        self.partition_columns = (*within, date_column)
        self.gather = gather

    def dates_in(self, rows: DataFrame) -> list[date]:
        """Return the sorted distinct dates in ``rows``. Dates are few enough to collect safely."""
        return sorted(
            day for (day,) in rows.select(self.date_column).distinct().collect()
        )

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the given date partitions without listing the others."""
        return self._read(
            [path for path in map(self._folder, dates) if self.files.exists(path)]
        )

    def file_counts(self) -> DataFrame:
        """Return the number of non-empty ``files`` and their total ``bytes`` for each ``date``."""
        if not self.exists():
            return create_local_df(
                self.spark, [], StructType.fromDDL("date date, files long, bytes long")
            )
        rows = self.spark.read.schema(self.schema).parquet(literal_path(self.path))
        file_metadata = rows.selectExpr(
            f"{self.date_column} date", "_metadata.file_path", "_metadata.file_size"
        )
        aggregations = F.count("*").alias("files"), F.sum("file_size").alias("bytes")
        return file_metadata.distinct().groupBy("date").agg(*aggregations)

    def overwrite_dates(
        self,
        rows: DataFrame,
        emptied: Collection[date] = (),
        max_files: FilesByDate | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the date partitions present in ``rows`` and truncate those in ``emptied``.

        Use this only if a rerun can recompute the rows from another source; otherwise use
        ``rewrite_dates``. ``max_files`` limits the number of output files for each date.
        """
        writer = (
            self._writer_of_few(rows, max_files)
            if max_files
            else self._writer(rows, gather)
        )
        self._save(writer.option("partitionOverwriteMode", "dynamic"), "overwrite")
        for day in emptied:
            self._read([]).drop(self.date_column).write.parquet(
                self._folder(day), mode="overwrite"
            )

    def rewrite_dates(
        self,
        rows: DataFrame,
        dates: Collection[date],
        max_files: FilesByDate | None = None,
    ) -> None:
        """Overwrite the given date partitions with ``rows``, which may be read from this table."""
        if not dates:
            return
        logger.info("Rewriting %d dates of %s", len(dates), self.path)
        staging_dir = f"{self.path}/_pending/{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.parquet(f"{staging_dir}/rows")
        self.files.write_text(
            f"{staging_dir}/draft", json.dumps([day.isoformat() for day in dates])
        )
        self.files.rename(f"{staging_dir}/draft", f"{staging_dir}/ready")
        self._publish(staging_dir, max_files)
        self.files.remove(staging_dir)

    def delete(self, delete_keys: DataFrame, key: str) -> None:
        """Delete rows that match ``delete_keys`` on date and key, rewriting only those partitions.

        ``delete_keys`` is read several times, so stage it if it is expensive to compute.
        """
        if dates := self.dates_in(delete_keys):
            with scratch_scope(self.spark):
                candidates, unaffected = split_by_keys(
                    self.read_dates(dates), delete_keys, key
                )
                retained = candidates.join(
                    delete_keys, [self.date_column, key], "left_anti"
                )
                self.rewrite_dates(
                    union_split_parts(retained, unaffected, self.date_column), dates
                )

    def recover(self) -> None:
        """Complete any interrupted rewrite. Call this before a read-modify-write of the table."""
        for name in self.files.names(f"{self.path}/_pending"):
            staging_dir = f"{self.path}/_pending/{name}"
            if self.files.exists(f"{staging_dir}/ready"):
                logger.warning(
                    "Finishing a stopped rewrite. %s can be deleted afterwards",
                    staging_dir,
                )
                self._publish(staging_dir)

    def _publish(self, staging_dir: str, max_files: FilesByDate | None = None) -> None:
        dates = map(
            date.fromisoformat, json.loads(self.files.read_text(f"{staging_dir}/ready"))
        )
        rows = self.spark.read.schema(self.schema).parquet(
            literal_path(f"{staging_dir}/rows")
        )
        rebalance = not max_files and would_write_small_files(rows, self.date_column)
        self.overwrite_dates(
            rows, set(dates) - set(self.dates_in(rows)), max_files, rebalance
        )
        self.files.rename(f"{staging_dir}/ready", f"{staging_dir}/published")

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.date_column}={day.isoformat()}"

    def _writer(self, rows: DataFrame, gather: bool = True) -> DataFrameWriter:
        rows = rows.select(*self.schema.names)
        if self.gather and gather:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            rows = rows.hint("rebalance", self.date_column)
        return rows.write.partitionBy(*self.partition_columns)

    def _writer_of_few(
        self, rows: DataFrame, max_files: FilesByDate
    ) -> DataFrameWriter:
        bucket_counts = F.map_from_arrays(
            F.lit(list(max_files)), F.lit(list(max_files.values()))
        )
        hashable_columns = [
            name for name, dtype in rows.dtypes if not dtype.startswith("map")
        ]
        bucket = F.pmod(
            F.xxhash64(*hashable_columns), bucket_counts[F.col(self.date_column)]
        )
        repartitioned = rows.repartition(
            sum(max_files.values()), self.date_column, bucket
        )
        writer = repartitioned.select(*self.schema.names).write.option(
            "maxRecordsPerFile", 0
        )
        return writer.partitionBy(self.date_column)

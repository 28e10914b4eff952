"""Compact the small files left by merges and late-arriving data, without changing any rows."""

from datetime import date

from pyspark.sql import functions as F

from tallyhouse.storage.tables import DatePartitionedTable

TARGET_BYTES = 128 * 2**20


def compact(
    table: DatePartitionedTable, target_bytes: int = TARGET_BYTES
) -> list[date]:
    """Rewrite the partitions that have too many files for their size, and return their dates.

    A partition under the target size becomes one file. A larger one is compacted if it has more
    than twice its target file count. The rewritten rows are saved before any file is replaced, so
    the next run completes an interrupted compaction.
    """
    table.recover()
    target_files = F.ceil(F.col("bytes") / target_bytes)
    needs_compaction = F.col("files") > F.when(target_files == 1, 1).otherwise(
        2 * target_files
    )
    compacted_dates: set[date] = set()
    # Compacted files compress better, so a partition may need even fewer files after a rewrite.
    while files_per_date := dict(
        table.file_counts()
        .filter(needs_compaction)
        .select("date", target_files)
        .collect()
    ):
        table.rewrite_dates(
            table.read_dates(files_per_date), files_per_date.keys(), files_per_date
        )
        compacted_dates.update(files_per_date)
    return sorted(compacted_dates)

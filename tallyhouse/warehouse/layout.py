"""The warehouse: raw, fact and issue tables in one directory, and the mart views over them.

Plain Parquet has no multi-table transactions, so a load writes all tables to an unpublished snapshot
(an *edition*) and then commits it with one small log file. Three directories are used in rotation:
one holds the current edition, one holds the previous edition, and the next load overwrites the third.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.concurrency import run_concurrently
from tallyhouse.quality.reports import QualityReports
from tallyhouse.storage.catalog import Database
from tallyhouse.storage.filesystem import FileSystem
from tallyhouse.storage.tables import DatePartitionedTable, Table
from tallyhouse.warehouse.marts import MART_VIEWS

logger = logging.getLogger(__name__)

RAW_TABLE = "raw_sales_orders"
FACT_TABLE = "fact_sales_orders"
ISSUE_TABLE = "dq_issues"
TABLES = (RAW_TABLE, FACT_TABLE, ISSUE_TABLE)
FILE_LIST_TABLE = "loaded_files"
LEDGER_TABLE = "load_ledger"
REPORT_FOLDER = "dq_reports"
IS_BOOKED = "is_booked"
_EDITIONS = ("edition_a", "edition_b", "edition_c")


class NoEarlierLoadError(RuntimeError):
    """Raised when there is no previous complete load to roll back to."""


class Edition:
    """A snapshot of the tables written by one load. Raw and fact rows are partitioned by date."""

    def __init__(self, spark: SparkSession, location: str, name: str):
        edition_dir = f"{location}/{name}"
        self.name = name
        self._order_ids = f"{edition_dir}/order_ids"
        self.raw = DatePartitionedTable(
            spark, f"{edition_dir}/{RAW_TABLE}", schemas.INGESTED_ROWS
        )
        self.fact = DatePartitionedTable(
            spark, f"{self._order_ids}/{IS_BOOKED}=true", schemas.FACT
        )
        self.issues = Table(spark, f"{edition_dir}/{ISSUE_TABLE}", schemas.ISSUES)
        self.files = Table(
            spark, f"{edition_dir}/{FILE_LIST_TABLE}", schemas.READ_FILES
        )

    def tables(self) -> dict[str, Table]:
        """Return the tables to publish, keyed by name."""
        return {RAW_TABLE: self.raw, FACT_TABLE: self.fact, ISSUE_TABLE: self.issues}

    def replace_raw(self, raw_df: DataFrame, gather: bool = True) -> None:
        """Overwrite the raw table, preserving any extra input columns."""
        self.raw = DatePartitionedTable(
            raw_df.sparkSession, self.raw.path, raw_df.schema, gather=gather
        )
        self.raw.replace(raw_df)

    def replace_order_ids(
        self, order_ids_df: DataFrame, gather: bool = True
    ) -> DataFrame:
        """Write one row per order id and read them back. The ``is_booked`` rows form the fact table."""
        table = DatePartitionedTable(
            self.fact.spark, self._order_ids, order_ids_df.schema, within=[IS_BOOKED]
        )
        table.replace(order_ids_df, gather=gather)
        return table.read()


class Warehouse(Database):
    """A warehouse that is fully refreshed by each batch load."""

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        super().__init__(spark, location, name)
        self.ledger = Table(spark, f"{self.location}/{LEDGER_TABLE}", schemas.LEDGER)
        self.reports = QualityReports(spark, f"{self.location}/{REPORT_FOLDER}")
        self._storage = FileSystem(spark, self.location)
        self._log = f"{self.location}/_published"

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, name: str | None = None
    ) -> Warehouse:
        """Open the latest complete load for reading, without modifying files or dropping tables."""
        warehouse = cls(spark, location, name)
        if not warehouse._complete_editions():
            raise FileNotFoundError(
                f"No warehouse at {location} is complete. Run the load first."
            )
        warehouse._point_at(warehouse._defined(warehouse.edition))
        return warehouse

    @property
    def edition(self) -> Edition:
        """The edition of the latest complete load. If there is none, its tables are empty until written."""
        return Edition(
            self.spark, self.location, (self._complete_editions() or _EDITIONS)[0]
        )

    @property
    def files(self) -> Table:
        """The files discovered by the latest complete load, with their read status."""
        return self.edition.files

    @contextmanager
    def loading(self) -> Iterator[Edition]:
        """Yield an edition whose tables must all be overwritten, and publish it if the block succeeds."""
        committed = self._complete_editions()
        target_name = next(name for name in _EDITIONS if name not in committed)
        yield (edition := Edition(self.spark, self.location, target_name))
        for table in edition.tables().values():
            self._storage.make_folder(table.path)
        self._publish(self._defined(edition, anew=True), committed[:1])

    def revert(self) -> None:
        """Roll back the latest load by republishing the previous complete edition."""
        if not (previous := self._complete_editions()[1:]):
            raise NoEarlierLoadError(
                f"{self.location} has no earlier complete load to revert to."
            )
        self._publish(
            self._defined(Edition(self.spark, self.location, previous[0])), previous[1:]
        )

    def _defined(self, edition: Edition, anew: bool = False) -> Edition:
        """Register the edition's tables in the catalog, prefixed with its name, and return the edition."""
        for name, table in edition.tables().items():
            self.publish_table(f"{edition.name}_{name}", table, anew)
        return edition

    def _publish(self, edition: Edition, previous: list[str]) -> None:
        # The commit log is append-only, so a crash leaves either the old or the new entry as the latest.
        self._storage.write_text(
            f"{self._log}/draft", json.dumps([edition.name, *previous])
        )
        self._storage.rename(
            f"{self._log}/draft", f"{self._log}/{self._last_entry() + 1}"
        )
        logger.info(
            "%s of %s is published as database %s",
            edition.name,
            self.location,
            self.name,
        )
        run_concurrently(
            self.spark,
            lambda: self._point_at(edition),
            lambda: self.reports.replace(edition.issues.read()),
        )

    def _point_at(self, edition: Edition) -> None:
        """Point the public table names at an edition. They are views, so they exist throughout the swap."""
        for name in TABLES:
            self.publish_view(
                name, f"SELECT * FROM {self.full_name(f'{edition.name}_{name}')}"
            )
        publish_marts(self)

    def _complete_editions(self) -> list[str]:
        """Return the name of the published edition, followed by the rollback target, if any."""
        version = self._last_entry()
        return (
            json.loads(self._storage.read_text(f"{self._log}/{version}"))
            if version
            else []
        )

    def _last_entry(self) -> int:
        """Find the latest commit log version by exponential search. Versions are contiguous from 1."""
        version, step = 0, 1
        while step:
            exists = self._storage.exists(f"{self._log}/{version + step}")
            version, step = (
                (version + step, step * 2) if exists else (version, step // 2)
            )
        return version


def publish_marts(database: Database) -> None:
    """Create or replace the mart views over a database's fact and issue tables."""
    sources = {
        "fact": database.full_name(FACT_TABLE),
        "issues": database.full_name(ISSUE_TABLE),
    }
    for name, query in MART_VIEWS.items():
        database.publish_view(name, query.format(**sources))

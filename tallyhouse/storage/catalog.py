"""Register stored tables in the Spark SQL catalog."""

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.filesystem import FileSystem, literal_path
from tallyhouse.storage.tables import Table

# Table property that marks a table as registered by this library and records its folder.
_FOLDER_PROPERTY = "'tallyhouse.folder'"


class Database:
    """A folder of tables and the catalog database that exposes them to SQL.

    The catalog holds only metadata, which can be recreated from the files at any time.
    If ``name`` is omitted, it is derived from a hash of the location.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.location = FileSystem(spark, location).qualify(location)
        self.name = (
            name or f"sales_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )

    def table(self, name: str) -> DataFrame:
        """Return a registered table or view as a DataFrame."""
        return self.spark.table(self.full_name(name))

    def has(self, name: str) -> bool:
        """Return whether the named table or view exists in this database."""
        return self.spark.catalog.tableExists(self.full_name(name))

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"

    def publish_table(self, name: str, table: Table, recreate: bool = False) -> None:
        """Register an external table, or refresh an existing one to pick up new files.

        An existing definition is dropped only if ``recreate`` is set, which is required after a
        schema change. Data files are never modified.
        """
        database = _quote_identifier(self.name)
        full_name = self.full_name(name)
        sql = self.spark.sql
        if table_exists := self.has(name):
            # Dropping a managed table would delete files that this library does not own.
            if (
                sql(f"SHOW TBLPROPERTIES {full_name} ({_FOLDER_PROPERTY})")
                .first()
                .value
                != table.path
            ):
                raise ValueError(
                    f"{full_name} is already in use. Choose another database."
                )
            if recreate:
                sql(f"DROP TABLE {full_name}")
        partitioning = ", ".join(table.partition_columns)
        if recreate or not table_exists:
            # Spark treats the location of an unpartitioned table as a glob pattern.
            location = table.path if partitioning else literal_path(table.path)
            sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal(self.location)}"
            )
            sql(f"""
                CREATE TABLE {full_name} ({table.schema.toNullable().toDDL()}) USING parquet
                {partitioning and f"PARTITIONED BY ({partitioning})"} LOCATION {_quote_literal(location)}
                TBLPROPERTIES ({_FOLDER_PROPERTY} = {_quote_literal(table.path)})""")
        if partitioning:
            sql(f"REPAIR TABLE {full_name} SYNC PARTITIONS")
        else:
            sql(f"REFRESH TABLE {full_name}")

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view. Raise ``ValueError`` if a table already has the name."""
        try:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")
        except AnalysisException as error:
            if "EXPECT_VIEW_NOT_TABLE" not in (error.getCondition() or ""):
                raise
            raise ValueError(
                f"{name} is already in use. Choose another database."
            ) from error


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

"""Builders for small test rows and files. All data is synthetic."""

from datetime import date, datetime, time, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.storage.tables import create_local_df

HEADER = ",".join(schemas.BUSINESS_COLUMNS)


class Stop(Exception):
    """Simulates a job being killed."""


def stop(*_, **__):
    raise Stop


def march_date(day: int) -> date:
    return date(2025, 3, 1) + timedelta(days=day - 1)


def make_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(ddl))


def table(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def sales_file(day: int = 1, folder: str = "shop", **overrides) -> dict:
    name = f"sales_{march_date(day)}.csv"
    return {
        "file_path": f"{folder}/{name}".lstrip("/"),
        "file_name": name,
        "business_date": march_date(day),
        "is_late_arrival": folder.endswith("late_arrivals"),
        "delivered_at": datetime.combine(march_date(day + 1), time(1)),
        "header_columns": list(schemas.BUSINESS_COLUMNS),
    } | overrides


def raw_row(
    order_id: str | None, day: int = 1, folder: str = "shop", **overrides
) -> dict:
    """Build a raw row that by default is valid and worth 40 dollars gross and 30 net."""
    file = sales_file(day, folder)
    return {
        "order_id": order_id,
        "order_timestamp": f"{march_date(day)}T09:30:00",
        "customer_id": "ann",
        "product_id": "kettle",
        "product_name": "Kettle",
        "category": "Kitchen",
        "qty": "5",
        "unit_price": "8",
        "discount_pct": "0.25",
        "region": "East",
        "source_file": file["file_name"],
        "business_date": march_date(day),
        "ingested_at": file["delivered_at"],
        "is_late_arrival": file["is_late_arrival"],
        "source_path": file["file_path"],
    } | overrides


def add_row_numbers(rows: list[dict]) -> list[dict]:
    return [
        {"row_number_in_file": row_number} | row
        for row_number, row in enumerate(rows, 1)
    ]


def make_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a raw orders DataFrame, numbering the rows in the order given."""
    return table(spark, schemas.RAW_ORDERS, add_row_numbers(rows))


def make_files_df(spark: SparkSession, *files: dict) -> DataFrame:
    return table(spark, schemas.RAW_FILES, files)


def order(order_id: str, day: int = 1, net: float = 30.0, **overrides) -> dict:
    """Build a fact row for a booked order of one unit with no discount."""
    return (
        raw_row(order_id, day)
        | {"order_timestamp": datetime.combine(march_date(day), time(9, 30)), "qty": 1}
        | dict.fromkeys(["unit_price", "gross_revenue", "net_revenue"], net)
        | dict.fromkeys(["discount_pct", "discount_amount"], 0.0)
        | overrides
    )


def make_fact_df(spark: SparkSession, *orders: dict) -> DataFrame:
    return table(spark, schemas.FACT, orders)


def run_time(day: int) -> datetime:
    return datetime.combine(march_date(day), time(6))


def logged_issue(run_id: str, day: int, **overrides) -> dict:
    """Build an issue log record that by default reports one duplicate row."""
    return {
        "dataset_path": "shop",
        "run_id": run_id,
        "run_timestamp": run_time(day),
        "check_name": "duplicate_check",
        "severity": "warning",
        "status": "fail",
        "source_file": "x.csv",
        "business_date": "2025-03-01",
        "affected_column": "",
        "affected_rows": 1,
        "message": "",
    } | overrides


def csv_text(*rows: dict) -> str:
    lines = [
        ",".join(row[name] or "" for name in schemas.BUSINESS_COLUMNS) for row in rows
    ]
    return "\n".join([HEADER, *lines, ""])


def write_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)

"""Random tables sampled from small value pools, so that ties, duplicates and edge cases often coincide.

All values, including the malformed ones, are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import schemas
from tests.builders import march_date, add_row_numbers, order, raw_row, sales_file

_SCHEMAS = {
    "raw_orders": schemas.RAW_ORDERS,
    "raw_files": schemas.RAW_FILES,
    "stored_orders": schemas.FACT,
    "issue_log": schemas.ISSUE_LOG,
}
_FOLDERS = [
    "a",
    "a-2",
    "a/late_arrivals",
    "a/resend",
    "a/resend-2",
    "b c",
    "é/late_arrivals",
    "",
]
_DAYS = [-9, 0, 1, 2, 8, 9, 10, 16, 31, 32]
_PRODUCTS = ["p1", "p1", "p1", "P1", "p2", "p3", "p5", "p10", ""]
_NAMES = [
    None,
    None,
    "",
    " ",
    "o'neil's 3d\nprint",
    "O'NEIL'S 3D\nPRINT",
    "\u00a0зима 🌿",
    "a| b",
]
_CATEGORIES = [
    None,
    "",
    "Gadgets",
    "Gadgets",
    "gadgets\t",
    "Kitchen",
    "Kids' Toys",
    "🌿",
    "\uffee",
]
_REGIONS = [
    None,
    "",
    "North",
    "North",
    "East",
    "West",
    "South",
    "\u3000NORTH ",
    "north-east",
]
_BAD_NUMBERS = [
    None,
    "",
    "nan",
    "inf",
    "5d",
    "1e400",
    "$5",
    "5,50",
    "２",
    "-1",
    "0",
    "0x1p3",
]
_BAD_TIMES = [
    None,
    "",
    "2025",
    "10:00:00",
    "2025-02-30T10:00",
    "2025-03-01T24:00",
    "0000-01-01",
]
_TIME_SUFFIXES = [
    "",
    "T02:30",
    " 02:30:00",
    "T02:30:00.1234567Z",
    "T23:59:59-08:00",
    "T11:00:00\n",
]


def make_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    files = [
        _random_file(rng, d, folder)
        for folder in _FOLDERS
        for d in _DAYS
        if rng.random() < 0.6
    ]
    return {
        "raw_files": files,
        "raw_orders": _shuffle_rows(
            rng, [row for file in files for row in _random_raw_rows(rng, file)]
        ),
        "stored_orders": [_order(rng, f"o{i}") for i in range(0, 900, 2)],
        "issue_log": _shuffle_rows(
            rng, [row for dataset in "abc" for row in _random_issues(rng, dataset)]
        ),
    }


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write the tables to a data directory as Parquet. Omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def _shuffle_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rng.sample(rows, len(rows))


def _random_file(rng: random.Random, day: int, folder: str) -> dict:
    columns = list(schemas.BUSINESS_COLUMNS)
    headers = [
        columns,
        columns[::-1],
        None,
        [],
        columns[1:],
        [*columns, "Region", None, "x", "x"],
    ]
    file = sales_file(day, folder, header_columns=rng.choice(headers))
    file["delivered_at"] += timedelta(hours=rng.choice([0, 1, 1.001, 49, 49.5, 300]))
    return file


def _random_raw_rows(rng: random.Random, file: dict) -> list[dict]:
    def sample_value(valid: list, invalid: list):
        return rng.choice(invalid if rng.random() < error_rate else valid)

    error_rate = rng.choice([0, 0.05, 0.1, 0.2])
    day = (file["business_date"] - march_date(0)).days
    rows = [
        raw_row(
            sample_value(
                [f"o{rng.randrange(num_ids)}" for num_ids in (2000, 300)],
                [None, "", "test", "O1"],
            ),
            day,
            order_timestamp=sample_value(
                [
                    f"{march_date(day - rng.choice([0, 0, 0, 1, 40]))}{rng.choice(_TIME_SUFFIXES)}"
                ],
                _BAD_TIMES,
            ),
            customer_id=sample_value(
                ["guest", "guest", "Guest", "", f"c{rng.randrange(40)}"], [None]
            ),
            product_id=sample_value(_PRODUCTS, [None, f"rare{rng.randrange(30)}"]),
            product_name=rng.choice(_NAMES),
            item_name=rng.choice([None, None, " ", "x-ray TV"]),
            category=rng.choice(_CATEGORIES),
            qty=sample_value(
                ["1", "2", "2.0", " 3 ", "2.7", ".5", "+4."],
                [*_BAD_NUMBERS, "4294967296"],
            ),
            unit_price=sample_value(
                ["0", "1.005", "19.99", "5e1", "2.675", None], _BAD_NUMBERS
            ),
            discount_pct=sample_value(
                ["0", "0.1", "5e-2", "1", ".5", None], [*_BAD_NUMBERS, "15"]
            ),
            region=rng.choice(_REGIONS),
            channel=rng.choice([None, "web", "Web", "app"]),
            source_path=file["file_path"],
            is_late_arrival=file["is_late_arrival"],
            ingested_at=file["delivered_at"],
        )
        for _ in range(rng.choice([0, 1, 2, 5, 10, 15, 40]))
    ]
    for row in rows:
        if row["qty"] == "4294967296":
            # This quantity overflows an int. Round factors keep its amounts exact as doubles.
            row.update(unit_price="2", discount_pct=".5")
    return add_row_numbers(rows + rows[:1] * rng.choice([0, 0, 2]))


def _order(rng: random.Random, order_id: str) -> dict:
    qty = rng.choice([1, 2, 2, 2.7, 0.5])
    price = rng.choice([0.0, 1.005, 10.0, 10.0, 10.3])
    discount = rng.choice([0.0, 0.0, 0.15, 1.0])
    gross = qty * price
    return order(
        order_id,
        rng.choice([-91, -90, -89, -88, -83, -82, -76, -55, -54, -28, -27, -26, -9, 0]),
        order_timestamp=datetime(2025, 3, 9) + timedelta(minutes=30 * rng.randrange(8)),
        customer_id=rng.choice(["guest", "guest", "", f"c{rng.randrange(40)}"]),
        product_id=rng.choice([*_PRODUCTS, f"rare{rng.randrange(30)}"]),
        product_name=rng.choice(_NAMES),
        category=rng.choice(_CATEGORIES),
        region=rng.choice(_REGIONS),
        qty=int(qty),
        unit_price=price,
        discount_pct=discount,
        gross_revenue=gross,
        discount_amount=gross * discount,
        net_revenue=gross - gross * discount,
        is_late_arrival=rng.random() < 0.1,
    )


def _random_issues(rng: random.Random, dataset: str) -> list[dict]:
    runs = [
        (f"run{i}", datetime(2025, 3, 8) + timedelta(hours=13 * rng.randrange(5)))
        for i in range(12)
    ]
    return [
        {
            "dataset_path": dataset,
            "run_id": run_id,
            "run_timestamp": started_at,
            "check_name": rng.choice(
                ["duplicate_check", "duplicate_check", "schema_check"]
            ),
            "severity": rng.choice(
                ["critical", "warning", "warning", "info", "Critical"]
            ),
            "status": rng.choice(["fail", "fail", "fail", "warn", "pass", "FAIL"]),
            "source_file": rng.choice(["", "x.csv", "x.csv", "é.csv"]),
            "business_date": rng.choice(
                ["2025-02-01"] * 5 + ["", "2025-02-30", "2025-2-1"]
            ),
            "affected_column": rng.choice(["", "", "qty", "qty, region"]),
            "affected_rows": rng.randrange(4),
            "message": 'says "this", twice',
        }
        for run_id, started_at in [*runs, ("march-close", datetime(2025, 3, 1))]
        for _ in range(rng.choice([1, 3, 60, 60]))
    ]

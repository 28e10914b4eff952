"""Columns and schemas of the sales feed and of the tables built from it."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()

# Columns expected in every sales file, in the order defined by the data contract.
BUSINESS_COLUMNS = (
    "order_id",
    "order_timestamp",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "qty",
    "unit_price",
    "discount_pct",
    "region",
)
# Rows missing any of these values are rejected.
REQUIRED_COLUMNS = (
    "order_id",
    "order_timestamp",
    "customer_id",
    "product_id",
    "qty",
    "unit_price",
)
# Columns outside the data contract that some shops are known to send.
OPTIONAL_COLUMNS = ("channel", "item_name")
LABEL_COLUMNS = ("product_name", "category", "region")
NUMBER_COLUMNS = ("qty", "unit_price", "discount_pct")
AMOUNT_COLUMNS = ("gross_revenue", "discount_amount", "net_revenue")
# Composite key that identifies a raw row.
ROW_ID_COLUMNS = ("source_path", "row_number_in_file")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


FILE_LISTING = _build_schema(file_path=_STRING, modified_at=_TIMESTAMP)

RAW_FILES = _build_schema(
    file_path=_STRING,
    file_name=_STRING,
    business_date=_DATE,
    is_late_arrival=_BOOLEAN,
    delivered_at=_TIMESTAMP,
    header_columns=ArrayType(_STRING),
)

# Read results for each sales file. header_columns is null if the read failed.
READ_FILES = _build_schema(
    file_path=_STRING,
    modified_at=_TIMESTAMP,
    file_name=_STRING,
    business_date=_DATE,
    is_late_arrival=_BOOLEAN,
    header_columns=ArrayType(_STRING),
    read_status=_STRING,
    failed=_BOOLEAN,
    header_fields=_INT,
    records=_LONG,
    short_records=_LONG,
    wide_records=_LONG,
)

RAW_ORDERS = _build_schema(
    **dict.fromkeys(BUSINESS_COLUMNS + OPTIONAL_COLUMNS, _STRING),
    source_file=_STRING,
    business_date=_DATE,
    ingested_at=_TIMESTAMP,
    is_late_arrival=_BOOLEAN,
    row_number_in_file=_LONG,
    source_path=_STRING,
)

# Unknown CSV columns are captured in a map, so upstream schema drift never changes this schema.
INGESTED_ROWS = StructType(
    [*RAW_ORDERS, StructField("other_columns", MapType(_STRING, _STRING))]
)

FACT = _build_schema(
    order_id=_STRING,
    order_timestamp=_TIMESTAMP,
    customer_id=_STRING,
    product_id=_STRING,
    product_name=_STRING,
    category=_STRING,
    qty=_INT,
    unit_price=_DOUBLE,
    discount_pct=_DOUBLE,
    region=_STRING,
    gross_revenue=_DOUBLE,
    discount_amount=_DOUBLE,
    net_revenue=_DOUBLE,
    source_file=_STRING,
    business_date=_DATE,
    ingested_at=_TIMESTAMP,
    is_late_arrival=_BOOLEAN,
)

ISSUES = _build_schema(
    run_id=_STRING,
    run_timestamp=_TIMESTAMP,
    check_name=_STRING,
    severity=_STRING,
    status=_STRING,
    source_file=_STRING,
    business_date=_STRING,
    affected_column=_STRING,
    affected_rows=_LONG,
    message=_STRING,
)

ISSUE_LOG = StructType([*ISSUES, StructField("dataset_path", _STRING)])

LEDGER = _build_schema(
    run_id=_STRING,
    file_path=_STRING,
    file_modified_at=_TIMESTAMP,
    load_state=_STRING,
    logged_at=_TIMESTAMP,
)

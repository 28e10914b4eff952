from datetime import datetime

from pyspark.sql import functions as F

from tallyhouse.cleaning.orders import fact_orders
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.plans.audit_log import AuditLog, order_versions
from tallyhouse.sources import tables
from tests.builders import make_raw_df, raw_row
from tests.comparing import collect_sorted


def make_timestamp(hour: int, minute: int = 0) -> datetime:
    return datetime(2025, 3, 9, hour, minute)


def test_each_superseding_row_creates_new_version(spark):
    raw_df = make_raw_df(
        spark,
        raw_row("a", 1, "z", ingested_at=make_timestamp(1)),
        raw_row("a", 1, "y", ingested_at=make_timestamp(1)),
        raw_row("a", 1, "a", ingested_at=make_timestamp(1, 10), qty="0"),
        raw_row("a", 1, "x", ingested_at=make_timestamp(1, 30), region="West"),
        raw_row("a", 1, "xx", ingested_at=make_timestamp(2, 30), qty="9"),
        raw_row("a", 1, "w", ingested_at=make_timestamp(4), qty="1"),
        raw_row("a", 2, "v", ingested_at=make_timestamp(4, 5), qty="2"),
    )
    columns = [
        "version",
        "valid_from",
        "valid_to",
        "row_number_in_file",
        "net_revenue",
        "change_kind",
    ]
    assert collect_sorted(order_versions(raw_df).select(columns)) == [
        (1, make_timestamp(1), make_timestamp(1, 30), 2, 30, "new"),
        (2, make_timestamp(1, 30), make_timestamp(4), 4, 30, "resent"),
        (3, make_timestamp(4), make_timestamp(4, 5), 6, 6, "repriced"),
        (4, make_timestamp(4, 5), None, 7, 12, "moved"),
    ]


def test_audit_log_reconstructs_point_in_time_fact_table(spark, awkward_dir, tmp_path):
    raw_df = tables.raw_orders(spark, awkward_dir)
    audit_log = AuditLog(spark, str(tmp_path))
    for _ in range(2):
        audit_log.rebuild(raw_df)
    change_times = sorted(
        {row.valid_to for row in audit_log.table.read().collect()} - {None}
    )
    for as_of in (
        datetime(2000, 1, 1),
        change_times[len(change_times) // 2],
        datetime(2100, 1, 1),
    ):
        ingested_df = raw_df.filter(
            F.col("ingested_at") <= timestamp_ntz_literal(as_of)
        )
        assert collect_sorted(audit_log.fact_as_of(as_of)) == collect_sorted(
            fact_orders(ingested_df)
        )

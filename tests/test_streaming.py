"""Streaming output must match batch output regardless of batching, arrival order or restarts."""

from contextlib import contextmanager
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.plans.load import summarise_tables, load_folder
from tallyhouse.settings import Period
from tallyhouse.sources import tables
from tallyhouse.sources.streams import ArrivalLog, BatchSize, replay_table, stream_table
from tallyhouse.statements import load_statement
from tallyhouse.storage.tables import Table
from tallyhouse.streaming.load import (
    StreamingIngest,
    StreamingLoad,
    StreamingWarehouse,
    file_control_totals,
)
from tallyhouse.streaming.monitors import (
    CriticalAlerts,
    FreshnessMonitor,
)
from tallyhouse.streaming.revenue import StreamingDailyRevenue
from tallyhouse.warehouse.layout import TABLES, Warehouse
from tallyhouse.warehouse.marts import MART_VIEWS
from tests.builders import (
    Stop,
    csv_text,
    make_files_df,
    march_date,
    make_raw_df,
    raw_row,
    sales_file,
    stop,
    table,
    write_files,
)
from tests.comparing import assert_matches_sql, collect_sorted


def replay_in_batches(df, folder: str, batches: int):
    source_table = Table(df.sparkSession, f"{folder}/rows", df.schema)
    source_table.replace(df)
    return replay_table(source_table, folder, BatchSize(min_batches=batches))


@contextmanager
def killed(job, last_batch: int):
    """Fail the job after it writes `last_batch` but before it commits to the checkpoint."""
    original_write_batch = job.write_batch

    def write_and_fail(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        if batch_id == last_batch:
            raise Stop

    job.write_batch = write_and_fail
    with pytest.raises(StreamingQueryException, match="Stop"):
        yield job


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_resumes_without_double_counting(spark, awkward_dir, tmp_path, files):
    data_dir = str(tmp_path / "tables")
    job_dir = tmp_path / "job"
    issue_log_df = tables.issue_log(spark, awkward_dir)
    issue_log_df.repartition(files).write.parquet(
        tables.location(data_dir, "issue_log")
    )
    with killed(CriticalAlerts(spark, str(job_dir)), last_batch=1) as job:
        job.backfill(data_dir, "issue_log")
    for _ in range(2):
        alerts_df = CriticalAlerts(spark, str(job_dir)).backfill(data_dir, "issue_log")
        assert_matches_sql(alerts_df, load_statement("critical_alerts"), awkward_dir)


@pytest.mark.parametrize("name", ["plain", "pattern [1]"])
def test_replay_emits_each_row_once_within_batch_size_limit(spark, tmp_path, name):
    source_table = Table(spark, str(tmp_path / name / "rows"), spark.range(0).schema)
    batch_sizes = []
    source_table.replace(spark.range(0, 600, 1, 2))
    stream_df = replay_table(
        source_table, str(tmp_path / name), BatchSize(files=3, rows_per_file=50)
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/log"
    )
    writer.start().awaitTermination()
    assert sum(batch_sizes) == 600 and max(batch_sizes) <= 150


def test_backfill_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table at"):
        CriticalAlerts(spark, str(tmp_path / "job")).backfill(
            str(tmp_path), "issue_log"
        )


def test_late_correction_moves_order_revenue_to_new_date(spark, tmp_path):
    arrivals = Table(spark, str(tmp_path / "arrivals"), schemas.RAW_ORDERS)
    job = StreamingDailyRevenue(spark, str(tmp_path / "job"))

    def append_and_get_revenue(row: dict) -> list:
        arrivals.append(make_raw_df(spark, row))
        return collect_sorted(
            job.catch_up(stream_table(arrivals)).select("business_date", "net_revenue")
        )

    correction = raw_row("a", 2, "late_arrivals", qty="1")
    assert append_and_get_revenue(raw_row("a", 1, "")) == [(march_date(1), 30)]
    assert append_and_get_revenue(correction) == [(march_date(2), 6)]
    assert append_and_get_revenue(correction) == [(march_date(2), 6)]


def test_delivery_state_transitions_from_pending_to_missing_to_late(spark, tmp_path):
    arrivals = Table(spark, str(tmp_path / "arrivals"), schemas.RAW_FILES)
    job = FreshnessMonitor(
        spark, str(tmp_path / "job"), Period(march_date(1), march_date(1))
    )

    def deliver_and_get_state(day: int, shop: str, hour: int) -> str:
        file = sales_file(day, shop, delivered_at=datetime(2025, 3, 2, hour))
        arrivals.append(make_files_df(spark, file))
        return (
            job.catch_up(stream_table(arrivals))
            .filter("shop = 'slow'")
            .first()
            .delivery_state
        )

    assert deliver_and_get_state(0, "slow", hour=2) == "pending"
    assert deliver_and_get_state(1, "other", hour=3) == "missing"
    assert deliver_and_get_state(1, "slow", hour=4) == "late"


def test_ingest_deduplicates_file_notifications(spark, tmp_path):
    files = {
        "sales_2025-03-01.csv": csv_text(raw_row(None), raw_row("z")),
        "stray.csv": "x\n1",
    }
    job = StreamingIngest(
        spark, str(tmp_path / "job"), write_files(tmp_path / "drop", files)
    )
    notifications_df = table(
        spark, schemas.FILE_LISTING, [{"file_path": path} for path in [*files] * 4]
    )
    stream_df = replay_in_batches(
        notifications_df.coalesce(1), str(tmp_path / "notices"), batches=2
    )
    control_totals_df = file_control_totals(job.catch_up(stream_df))
    assert collect_sorted(control_totals_df) == [
        ("sales_2025-03-01.csv", march_date(1), False, 2, 1, None, "z")
    ]


def test_missing_file_does_not_fail_stream(spark, tmp_path):
    existing_file = "sales_2025-03-01.csv"
    missing_file = "sales_2025-03-02.csv"
    landing_dir = write_files(
        tmp_path / "drop", {existing_file: csv_text(raw_row("a"))}
    )
    notifications_df = table(
        spark,
        schemas.FILE_LISTING,
        [{"file_path": existing_file}, {"file_path": missing_file}],
    )
    job = StreamingIngest(spark, str(tmp_path / "job"), landing_dir)
    assert (
        job.catch_up(
            replay_in_batches(notifications_df, str(tmp_path / "notices"), batches=1)
        ).count()
        == 1
    )
    statuses_df = job.warehouse.files.read().select(
        "file_path", "read_status", "failed"
    )
    assert collect_sorted(statuses_df) == [
        (existing_file, "ok", False),
        (missing_file, "gone", True),
    ]


def test_streaming_warehouse_matches_full_reload_after_each_batch(spark, tmp_path):
    period = Period(march_date(1), march_date(3))
    on_time_files = {
        "sales_2025-03-01.csv": csv_text(
            raw_row("a"), raw_row("b", qty="0"), raw_row(None)
        ),
        "sales_2025-03-02.csv": "",
    }
    late_rows = [raw_row("a", 3, qty="1"), raw_row("b", 3), raw_row(None, 3)]
    late_files = {"late_arrivals/sales_2025-03-03.csv": csv_text(*late_rows)}
    arrivals = ArrivalLog(spark, str(tmp_path / "drop"), str(tmp_path / "arrivals"))
    batch_warehouse = Warehouse(spark, str(tmp_path / "reloaded"))

    def make_job():
        return StreamingLoad(spark, str(tmp_path / "live"), arrivals.folder, period)

    for batch_id, files in enumerate([on_time_files, late_files]):
        write_files(tmp_path / "drop", files)
        arrivals.poll()
        if files is late_files:
            failing_job = make_job()
            summary_before = collect_sorted(summarise_tables(batch_warehouse))
            failing_job.warehouse.issues.write = stop
            with pytest.raises(StreamingQueryException, match="Stop"):
                failing_job.catch_up(arrivals.stream())
            assert (
                collect_sorted(
                    summarise_tables(
                        StreamingWarehouse.open(spark, failing_job.location)
                    )
                )
                == summary_before
            )
            with killed(make_job(), last_batch=batch_id) as job:
                job.catch_up(arrivals.stream())
        job = make_job()
        summary_df = job.catch_up(arrivals.stream())
        assert collect_sorted(summary_df) == collect_sorted(
            load_folder(arrivals.folder, batch_warehouse, period)
        )
        assert collect_sorted(job.warehouse.reports.issues()) == collect_sorted(
            job.warehouse.table("dq_issues")
        )
        for table_name in [*TABLES, *MART_VIEWS]:
            expected_df = batch_warehouse.table(table_name).drop(
                "run_id", "run_timestamp", "ingested_at"
            )
            assert collect_sorted(
                job.warehouse.table(table_name).select(*expected_df.columns)
            ) == collect_sorted(expected_df)

import csv
import json

import pytest

from tallyhouse import schemas
from tallyhouse.cleaning.orders import fact_orders
from tallyhouse.plans.load import (
    summarise_tables,
    load_folder,
    find_load_gaps,
    run_summary,
)
from tallyhouse.quality.checks import run_checks
from tallyhouse.quality.profile import aggregate_check_counts
from tallyhouse.quality.reports import QualityReports
from tallyhouse.reporting.dashboard import (
    OrderFilter,
    dashboard_figures,
    dashboard_panels,
)
from tallyhouse.reporting.investigation import get_date_detail
from tallyhouse.settings import REPORTING_PERIOD, Period
from tallyhouse.sources import tables
from tallyhouse.statements import load_statement
from tallyhouse.warehouse.layout import Edition, NoEarlierLoadError, Warehouse
from tests.builders import (
    HEADER,
    Stop,
    csv_text,
    march_date,
    raw_row,
    stop,
    table,
    write_files,
)
from tests.comparing import assert_matches_sql, collect_sorted

PERIOD = Period(march_date(1), march_date(4))
ON_TIME_FILES = {
    "sales_2025-03-01.csv": csv_text(
        raw_row("a"), raw_row("b"), raw_row("b"), raw_row(None)
    ),
    "sales_2025-03-02.csv": csv_text(raw_row("c", 2, region="west")),
    "sales_2025-03-03.csv": "",
}
LATE_FILES = {"late_arrivals/sales_2025-03-02.csv": csv_text(raw_row("a", 2, qty="10"))}


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("load") / "finance's [data]"


@pytest.fixture(scope="module")
def warehouse(spark, home):
    return Warehouse(spark, str(home / "warehouse"), "finance")


@pytest.fixture(scope="module")
def summary(home, warehouse):
    return load_folder(
        write_files(home / "drop", ON_TIME_FILES | LATE_FILES), warehouse, PERIOD
    ).first()


def test_summary_accounts_for_every_file_and_row(summary):
    assert summary.asDict() == {
        "files_discovered": 4,
        "late_files": 1,
        "missing_dates": 1,
        "failed_files": 1,
        "raw_rows": 6,
        "invalid_rows_dropped": 1,
        "duplicate_rows_removed": 2,
        "clean_rows": 3,
        "critical_issues": 1,
        "warning_issues": 3,
        "overall_status": "critical",
        "total_net_revenue": 120.0,
    }


def test_summary_matches_reference_sql_on_edge_cases(spark, awkward_dir):
    raw_df = tables.raw_orders(spark, awkward_dir)
    files_df = tables.raw_files(spark, awkward_dir)
    outputs = (
        aggregate_check_counts(raw_df),
        fact_orders(raw_df),
        run_checks(raw_df, files_df),
    )
    summary_df = run_summary(files_df, *outputs, REPORTING_PERIOD)
    assert_matches_sql(summary_df, load_statement("run_summary"), awkward_dir)


def test_tables_and_marts_are_queryable_with_sql(spark, warehouse, summary):
    daily_df = spark.sql(
        "SELECT business_date, net_revenue FROM finance.mart_daily_revenue"
    )
    assert daily_df.collect() == [(march_date(1), 30), (march_date(2), 90)]
    assert warehouse.table("mart_dq_summary").first().severity == "critical"
    assert {row.net_revenue for row in summarise_tables(warehouse).collect()} == {
        None,
        120,
    }


def test_failed_files_are_listed(warehouse, summary):
    failed_df = (
        warehouse.files.read().filter("failed").select("file_path", "read_status")
    )
    assert collect_sorted(failed_df) == [("sales_2025-03-03.csv", "empty")]


def test_load_gaps_include_missing_dates_and_failed_files(warehouse, summary):
    assert find_load_gaps(
        warehouse.files.read(), Period(march_date(0), march_date(4))
    ).collect() == [
        ("missing_date", march_date(0), None, None),
        ("missing_date", march_date(4), None, None),
        ("failed_file", march_date(3), "sales_2025-03-03.csv", "sales_2025-03-03.csv"),
    ]


def test_dashboard_lists_open_issues_per_check(warehouse, summary):
    issue_rows = dashboard_panels(warehouse).issue_rows.collect()
    assert [(*row[:4], row.severity) for row in issue_rows] == [
        (2, "Duplicate Orders", "warning", 1, "warning"),
        (4, "Null Spike", "warning", 1, "warning"),
        (5, "Missing / Late Files", "warning", 2, "warning"),
        (5, "Missing / Late Files", "warning", 2, "info"),
        (6, "Business Rule Violation", "critical", 1, "critical"),
    ]


def test_opening_warehouse_does_not_drop_tables(spark, warehouse, summary, monkeypatch):
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or original_sql(query)
    )
    Warehouse.open(spark, warehouse.location, "finance")
    assert statements and not [query for query in statements if "DROP" in query]


def test_reports_are_plain_json_and_csv_with_same_run_id(home, warehouse, summary):
    reports_dir = home / "warehouse/dq_reports"
    report = json.loads(
        "".join(p.read_text() for p in reports_dir.glob("latest_dq_report/*.json"))
    )
    parts = [
        part.read_text().splitlines()
        for part in reports_dir.glob("latest_dq_issues/*.csv")
    ]
    issue_rows = [row for lines in parts for row in csv.DictReader(lines)]
    assert (report["overall_status"], report["total_checks"]) == (
        "critical",
        len(issue_rows),
    )
    assert list(issue_rows[0]) == schemas.ISSUES.names
    assert {row["run_id"] for row in issue_rows} == {report["run_id"]}


def test_report_strings_round_trip(spark, tmp_path):
    issue = {name: "" for name in schemas.ISSUES.names if name != "run_timestamp"}
    issue |= {"affected_rows": 2, "message": ' a "b", c\\\nd '}
    issues_df = table(spark, schemas.ISSUES, [issue, issue])
    reports = QualityReports(spark, str(tmp_path / "new/reports"))
    reports.replace(issues_df)
    assert collect_sorted(reports.issues()) == collect_sorted(issues_df)


def test_date_detail_reports_totals_files_issues_and_orders(warehouse, summary):
    detail = get_date_detail(warehouse, march_date(1))
    totals = detail.totals.first()
    assert (totals.raw_rows, totals.rows_removed, totals.open_issues) == (4, 3, 3)
    assert detail.revenue_by_file.first()[1:] == (
        "sales_2025-03-01.csv",
        1,
        5,
        40,
        10,
        30,
    )
    severities = [issue.severity for issue in detail.open_issues.collect()]
    assert severities == ["critical", "warning", "warning"]
    assert collect_sorted(
        detail.largest_orders.select("order_id", "formula_matches")
    ) == [("b", True)]


def test_dashboard_filter_applies_to_revenue_but_not_audit(warehouse, summary):
    metrics = dashboard_figures(warehouse, OrderFilter(regions=["West"])).collect()
    values = {(row.panel, row.label): row.value for row in metrics}
    assert (values["kpi", "total_orders"], values["audit", "clean_rows"]) == (1, 3)
    assert values["badge", "CRITICAL"] is None


def test_warehouse_opens_from_files_without_modifying_them(
    spark, home, warehouse, summary
):
    mtimes_before = {path: path.stat().st_mtime_ns for path in home.rglob("*")}
    opened = Warehouse.open(spark, warehouse.location, "another_catalog")
    assert opened.table("mart_region_revenue").collect() == [
        ("East", 2, 90),
        ("West", 1, 30),
    ]
    assert {path: path.stat().st_mtime_ns for path in home.rglob("*")} == mtimes_before


def test_missing_warehouse_raises_clear_error(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="No warehouse at .* Run the load first"
    ):
        Warehouse.open(spark, str(tmp_path))


def test_missing_drop_folder_leaves_warehouse_readable(
    spark, tmp_path, warehouse, summary
):
    with pytest.raises(FileNotFoundError, match="drop folder"):
        load_folder(str(tmp_path / "nowhere"), warehouse)
    assert (
        Warehouse.open(spark, warehouse.location, "finance").edition.fact.read().count()
        == 3
    )


def test_managed_table_with_same_name_is_not_dropped(spark, warehouse, summary):
    spark.sql("CREATE DATABASE taken")
    spark.range(2).write.saveAsTable("taken.raw_sales_orders")
    with pytest.raises(ValueError, match="already in use"):
        Warehouse.open(spark, warehouse.location, "taken")
    assert spark.table("taken.raw_sales_orders").count() == 2


def test_readers_see_only_complete_loads(
    spark, tmp_path, monkeypatch, warehouse, summary
):
    reloaded = Warehouse(spark, str(tmp_path / "warehouse"))
    load_folder(write_files(tmp_path / "drop", ON_TIME_FILES), reloaded, PERIOD)
    assert reloaded.table("mart_daily_revenue").first().net_revenue == 60
    folder = write_files(tmp_path / "drop", LATE_FILES)
    initial_stats = collect_sorted(summarise_tables(reloaded))

    def run_interrupted_load():
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(Edition, "replace_order_ids", stop)
            load_folder(folder, reloaded, PERIOD)

    run_interrupted_load()
    assert spark.sql(f"FROM {reloaded.name}.raw_sales_orders SELECT *").count() == 5
    assert (
        collect_sorted(
            summarise_tables(Warehouse.open(spark, reloaded.location, "meanwhile"))
        )
        == initial_stats
    )
    with pytest.raises(NoEarlierLoadError):
        reloaded.revert()

    assert load_folder(folder, reloaded, PERIOD).first() == summary
    reopened = Warehouse.open(spark, reloaded.location)
    assert collect_sorted(summarise_tables(reopened)) == collect_sorted(
        summarise_tables(warehouse)
    )
    outputs = [
        reloaded.table("dq_issues"),
        reloaded.reports.issues(),
        reloaded.reports.summary(),
    ]
    assert len({row.run_id for output in outputs for row in output.collect()}) == 1

    run_interrupted_load()
    reloaded.revert()
    assert collect_sorted(summarise_tables(reloaded)) == initial_stats
    assert collect_sorted(reloaded.reports.issues()) == collect_sorted(
        reloaded.table("dq_issues")
    )
    with pytest.raises(NoEarlierLoadError):
        reloaded.revert()


def test_tables_are_empty_when_all_files_are_unreadable(spark, tmp_path):
    unreadable_files = {
        "sales_2025-03-01.csv": "",
        "sales_2025-03-02.csv": f"qty\n{HEADER}\n",
    }
    empty_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    summary = load_folder(
        write_files(tmp_path / "drop", unreadable_files), empty_warehouse, PERIOD
    ).first()
    assert summary == (2, 0, 2, 2, 0, 0, 0, 0, 0, 2, "warning", 0)
    assert (
        empty_warehouse.table("raw_sales_orders").count()
        == empty_warehouse.table("fact_sales_orders").count()
        == 0
    )

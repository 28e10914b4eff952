import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tallyhouse.catalogue import REPORTS
from tallyhouse.cli import main
from tallyhouse.plans.issue_history import IssueHistory
from tallyhouse.warehouse.layout import Warehouse
from tests.builders import (
    csv_text,
    make_fact_df,
    march_date,
    order,
    raw_row,
    write_files,
)
from tests.comparing import collect_sorted

FILES = {
    "sales_2025-03-01.csv": csv_text(
        raw_row("a"), raw_row("b", region="west", qty="1")
    ),
    "sales_2025-03-02.csv": csv_text(raw_row("c", 2), raw_row(None, 2)),
    "sales_2025-03-03.csv": "",
}


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("cli")


@pytest.fixture(scope="module")
def run(spark):
    """Run a CLI command, assert its exit code, and return its stdout with spaces removed."""

    def run_cli(*args, exit_code: int = 0) -> str:
        with redirect_stdout(StringIO()) as stdout:
            assert main([str(arg) for arg in args], spark) == exit_code
        return stdout.getvalue().replace(" ", "")

    return run_cli


@pytest.fixture(scope="module")
def loaded(run, home):
    folder = write_files(home / "drop", FILES)
    return run("load", folder, home / "warehouse", "--keep-history")


def test_load_succeeds_and_reports_critical_issues(loaded):
    assert "overall_status|critical" in loaded
    assert "total_net_revenue|$66.00" in loaded
    assert "Failedfile:sales_2025-03-03.csv(empty)" in loaded
    assert re.findall("Missingdate:(.*)", loaded) == [
        str(march_date(day)) for day in range(4, 32)
    ]


def test_load_appends_issues_to_history(spark, home, loaded):
    issues_df = Warehouse(spark, str(home / "warehouse")).edition.issues.read()
    history_df = IssueHistory(spark, str(home / "warehouse/issue_history")).read()
    assert collect_sorted(history_df.select(*issues_df.columns)) == collect_sorted(
        issues_df
    )


def test_dashboard_applies_filters(run, home, loaded):
    filter_args = ["--region", "West", "--dates", "2025-03-01", "2025-03-02"]
    assert "total_net|$6.00" in run("dashboard", home / "warehouse", *filter_args)


def test_dashboard_reports_critical_issues_and_truncation(spark, run, home, loaded):
    stdout = run("dashboard", home / "warehouse")
    assert "|Date|Orders|Gross($)|Discount($)|Net($)|" in stdout
    assert (
        "|BusinessRuleViolation|critical|1|" in stdout
        and "Allcheckspassed" not in stdout
    )
    stdout = run(
        "dashboard", home / "warehouse", "--rows", "3", "--output", home / "panels"
    )
    assert "Openissues(thefirst3of30rows)" in stdout
    assert spark.read.parquet(str(home / "panels/open_issues")).count() == 30


def test_investigate_reports_details_for_date(run, home, loaded):
    stdout = run("investigate", home / "warehouse", "2025-03-02")
    assert "rows_removed|1" in stdout
    assert "|SourceFile|Orders|UnitsSold|Gross($)|Discount($)|Net($)|" in stdout
    assert "|business_rule_check|critical|" in stdout


def test_sql_resolves_unqualified_mart_names(spark, run, home, loaded):
    assert "|East|2|60.0|" in run(
        "sql", home / "warehouse", "FROM mart_region_revenue SELECT *"
    )
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_loaded_warehouse(run, home, loaded, name):
    assert "+--" in run("report", home / "warehouse", name)


def test_report_writes_output_for_selected_month(spark, run, home, loaded):
    output_path = str(home / "gaps")
    run(
        "report",
        home / "warehouse",
        "delivery-gaps",
        "--month",
        "2025-02",
        "--output",
        output_path,
    )
    assert {gap.gap_days for gap in spark.read.parquet(output_path).collect()} == {28}


def test_release_publishes_only_released_dates(spark, run, home, loaded):
    assert "|hold|" in run(
        "release", home / "warehouse", home / "shared", "--month", "2025-03"
    )
    assert collect_sorted(spark.read.parquet(str(home / "shared"))) == [
        (march_date(1), 36.0)
    ]


def test_verify_fails_on_duplicate_order_id(spark, run, home, loaded, tmp_path):
    run("verify", home / "warehouse")
    original = Warehouse(spark, str(home / "warehouse"))
    modified = Warehouse(spark, str(tmp_path))
    with modified.loading() as edition:
        edition.raw.replace(original.edition.raw.read())
        edition.issues.replace(original.edition.issues.read().filter("status = 'pass'"))
        edition.fact.replace(make_fact_df(spark, order("a", 1)))
        edition.fact.append(make_fact_df(spark, order("a", 2), order("b", 1)))
    assert "of1dates" in run("compact", tmp_path)
    assert "|unique_order_id|1|a|" in run("verify", tmp_path, exit_code=1)
    assert "Allcheckspassed." in run("dashboard", tmp_path)


def test_dashboard_reads_live_warehouse_after_catch_up(run, tmp_path):
    folder = write_files(tmp_path / "drop", FILES)
    stdout = run("catch-up", folder, tmp_path / "live", "--month", "2025-02")
    assert "missing_dates|28" in stdout
    assert "total_net|$66.00" in run("dashboard", tmp_path / "live", "--live")


@pytest.mark.parametrize(
    "command", [["load", "nowhere"], ["dashboard"], ["verify", "--live"], ["revert"]]
)
def test_missing_input_exits_with_error_message(run, tmp_path, capsys, command):
    run(*command, tmp_path, exit_code=1)
    assert capsys.readouterr().err.startswith("tallyhouse: ")

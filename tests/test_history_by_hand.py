"""Test issue log queries against hand-computed expected rows."""

import pytest

from tallyhouse import schemas
from tallyhouse.quality import history
from tests.builders import logged_issue, run_time, table
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def log(spark):
    """Build an issue log in which a finding stays open for two runs, is resolved, then recurs.

    Runs r3 and r4 have the same start time.
    """
    rows = [
        logged_issue("r1", 1, affected_rows=5),
        logged_issue("r2", 2, affected_rows=2),
        logged_issue("r2", 2, affected_rows=3),
        logged_issue("r3", 3, status="pass", severity="info"),
        logged_issue("r4", 3, affected_rows=7),
        logged_issue(
            "r4",
            3,
            check_name="schema_check",
            status="warn",
            affected_column="qty, region",
        ),
        logged_issue(
            "r4", 3, check_name="schema_check", status="warn", affected_column="Z"
        ),
        logged_issue(
            "r4", 3, check_name="schema_check", status="FAIL", severity="critical"
        ),
        logged_issue(
            "r4",
            3,
            status="warn",
            severity="critical",
            source_file="",
            business_date="",
        ),
        logged_issue("m1", 1, dataset_path="mended", affected_rows=9),
        logged_issue("m2", 2, dataset_path="mended", status="pass"),
    ]
    return table(spark, schemas.ISSUE_LOG, rows)


def test_open_issues_include_only_latest_run(log):
    actual_df = history.open_issues_by_check(
        history.current_issues(log), by=("dataset_path",)
    )
    assert_same_rows(
        actual_df.collect(),
        [
            ("shop", "duplicate_check", 2, 8, 1, "critical"),
            ("shop", "schema_check", 2, 2, 1, "warning"),
        ],
    )


def test_open_issues_by_date_excludes_undated_issues(log):
    day = run_time(1).date()
    assert history.open_issues_by_date(history.current_issues(log)).collect() == [
        (day, "duplicate_check", "warning", 1, 1, 7, ""),
        (day, "schema_check", "warning", 2, 1, 2, "Z; qty, region"),
    ]


def test_duplicate_trend_breaks_ties_by_run_id(log):
    assert_same_rows(
        history.duplicate_trend(log).collect(),
        [
            ("shop", run_time(1), "r1", 5, None, None, "first"),
            ("shop", run_time(2), "r2", 5, 5, 0, "flat"),
            ("shop", run_time(3), "r3", 0, 5, -5, "down"),
            ("shop", run_time(3), "r4", 7, 0, 7, "up"),
            ("mended", run_time(1), "m1", 9, None, None, "first"),
            ("mended", run_time(2), "m2", 0, 9, -9, "down"),
        ],
    )


def test_recurring_finding_starts_new_episode(log):
    finding_key = ("duplicate_check", "warning", "x.csv", "2025-03-01", "")
    assert_same_rows(
        history.finding_spells(log).collect(),
        [
            ("shop", *finding_key, 1, run_time(1), run_time(2), 2, 5, run_time(3)),
            ("shop", *finding_key, 2, run_time(3), run_time(3), 1, 7, None),
            ("mended", *finding_key, 1, run_time(1), run_time(1), 1, 9, run_time(2)),
        ],
    )

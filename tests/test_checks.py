from fractions import Fraction

from tallyhouse.quality import checks
from tallyhouse.quality.issues import rank_issues, with_run_metadata, summarise_issues
from tallyhouse.schemas import BUSINESS_COLUMNS
from tallyhouse.settings import Period, Run, SpikeThresholds
from tests.builders import make_files_df, march_date, make_raw_df, raw_row, sales_file

ONE_DAY = Period(march_date(1), march_date(1))


def collect_messages(issues_df) -> list[str]:
    return sorted(issue.message for issue in issues_df.collect())


def create_null_prices_df(spark, *null_rates: tuple[int, int]):
    """Build raw orders with one source file per (null price count, row count) pair."""
    return make_raw_df(
        spark,
        *[
            raw_row("a", day, unit_price=None if i < null_count else "1")
            for day, (null_count, row_count) in enumerate(null_rates, 1)
            for i in range(row_count)
        ],
    )


def test_clean_data_passes_all_six_checks(spark):
    raw_df = make_raw_df(spark, raw_row("a"), raw_row("b"))
    files_df = make_files_df(spark, sales_file())
    issues_df = checks.run_checks(raw_df, files_df, ONE_DAY)
    rows = issues_df.collect()
    assert len({issue.check_name for issue in rows}) == 6
    assert [issue[1:-1] for issue in rows] == [("info", "pass", "", "", "", 0)] * 6
    assert tuple(summarise_issues(issues_df).first()) == (6, 0, 0, 6, 6, "pass", "PASS")


def test_all_null_column_in_file_is_reported_as_missing(spark):
    incomplete_row = raw_row("c", 2, region=None, category=None)
    raw_df = make_raw_df(spark, raw_row("a"), raw_row("b", region=None), incomplete_row)
    (issue,) = checks.check_schema(raw_df, make_files_df(spark, sales_file())).collect()
    assert issue[1:5] == ("critical", "fail", "sales_2025-03-02.csv", "2025-03-02")
    assert issue.affected_column == "category, region"
    assert issue.message == "Missing required columns: ['category', 'region']"


def test_extra_column_triggers_warning_for_every_file(spark):
    drifted_file = sales_file(
        2, header_columns=[*BUSINESS_COLUMNS, "coupon", None, "Qty"]
    )
    raw_df = make_raw_df(spark, raw_row("a", 1), raw_row("b", 2))
    issues_df = checks.check_schema(
        raw_df, make_files_df(spark, sales_file(1), drifted_file)
    )
    assert (
        collect_messages(issues_df.filter("severity = 'warning'"))
        == ["Unexpected extra columns: ['Qty', 'coupon']"] * 2
    )


def test_duplicates_are_attributed_to_later_file_and_null_ids_compare_equal(spark):
    ids_by_day = {1: ["a", "a", None], 2: ["a", None, "A"], 3: ["b"]}
    rows = [
        raw_row(order_id, day) for day, ids in ids_by_day.items() for order_id in ids
    ]
    assert collect_messages(
        checks.check_duplicates(make_raw_df(spark, *rows[::-1]))
    ) == [
        "1 duplicate order_id rows in sales_2025-03-01.csv (overall dup rate: 42.86%)",
        "2 duplicate order_id rows in sales_2025-03-02.csv (overall dup rate: 42.86%)",
    ]


def test_date_without_file_triggers_warning(spark):
    files_df = make_files_df(spark, sales_file(1, header_columns=None), sales_file(3))
    issues_df = checks.check_freshness(files_df, Period(march_date(1), march_date(3)))
    assert collect_messages(issues_df) == [
        "No sales file found for expected date 2025-03-02."
    ]


def test_late_files_alone_set_warning_status_but_keep_pass_badge(spark):
    files_df = make_files_df(
        spark, sales_file(1, "a/late_arrivals"), sales_file(1, "b/late_arrivals")
    )
    summary = summarise_issues(checks.check_freshness(files_df, ONE_DAY)).first()
    assert (summary.total_checks, summary.overall_status, summary.badge) == (
        3,
        "warning",
        "PASS",
    )


def test_null_spike_requires_rate_above_20_percent(spark):
    raw_df = create_null_prices_df(spark, (0, 1), (0, 1), (0, 1), (1, 5), (1, 4))
    issues_df = checks.check_null_spikes(raw_df)
    assert collect_messages(issues_df) == [
        "Null spike in 'unit_price' for sales_2025-03-05.csv: 25.0% null (global median: 0.0%)"
    ]


def test_null_spike_requires_rate_above_three_times_exact_median(spark):
    # The median is (1/30 + 1/15) / 2 = 1/20, so 3/20 equals the threshold and is not a spike.
    null_rates = [(0, 9), (0, 9), (1, 30), (1, 15), (3, 20), (3, 19)]
    assert collect_messages(
        checks.check_null_spikes(create_null_prices_df(spark, *null_rates))
    ) == [
        "Null spike in 'unit_price' for sales_2025-03-06.csv: 15.8% null (global median: 5.0%)"
    ]


def test_spike_thresholds_are_configurable(spark):
    issues_df = checks.check_null_spikes(
        create_null_prices_df(spark, (1, 2)), SpikeThresholds(Fraction(1, 2))
    )
    assert collect_messages(issues_df) == ["No null spikes detected."]


def test_single_row_can_violate_every_business_rule(spark):
    invalid_values = {
        "qty": "0",
        "unit_price": "-3",
        "discount_pct": "15",
        "order_timestamp": "today",
    }
    issues_df = checks.check_business_rules(
        make_raw_df(spark, raw_row(None, product_id=None, **invalid_values))
    )
    severities = {
        issue.affected_column: issue.severity for issue in issues_df.collect()
    }
    critical = {"order_id": "critical", "product_id": "critical"}
    assert severities == critical | dict.fromkeys(invalid_values, "warning")


def test_nulls_and_unparseable_numbers_pass_business_rules(spark):
    row = raw_row(
        "a", qty="many", unit_price=None, discount_pct="inf", order_timestamp=None
    )
    assert checks.check_business_rules(make_raw_df(spark, row)).first().status == "pass"


def test_order_dates_are_compared_in_local_time(spark):
    timestamps = [
        "2025-03-05T23:30-08:00",
        "2025-03-04",
        "2025-03-04 08:00",
        "2025-02-01",
        "?",
        None,
    ]
    rows = [raw_row("a", 5, order_timestamp=timestamp) for timestamp in timestamps]
    (issue,) = checks.check_order_dates(make_raw_df(spark, *rows)).collect()
    assert issue.affected_rows == 3
    assert "contains orders dated ['2025-02-01', '2025-03-04']." in issue.message


def test_issues_are_ranked_by_severity_and_can_be_filtered(spark):
    raw_df = make_raw_df(spark, raw_row("a", 1, qty="0"), raw_row(None, 2))
    issues_df = with_run_metadata(checks.check_business_rules(raw_df), Run.start())
    assert [issue.severity for issue in rank_issues(issues_df).collect()] == [
        "critical",
        "warning",
    ]
    filtered_df = rank_issues(
        issues_df, check_name=checks.BUSINESS_RULE_CHECK, business_date="2025-03-01"
    )
    assert collect_messages(filtered_df) == [
        "1 rows with qty <= 0 in sales_2025-03-01.csv"
    ]

"""Validate every job that has a SQL equivalent against its reference query, run in DuckDB."""

import pytest

from tallyhouse.cleaning import audit, duplicates, orders, repairs
from tallyhouse.plans import audit_log, backfill, issue_history, load, merges, release
from tallyhouse.quality import breaches, checks, conformance, deliveries, history, nulls
from tallyhouse.reporting import (
    dashboard,
    investigation,
    reconciliation,
    revisions,
    trends,
)
from tallyhouse.statements import load_statement
from tallyhouse.streaming import monitors, revenue
from tallyhouse.warehouse import integrity, marts
from tests.comparing import assert_matches_sql

STATEMENTS = {
    load.quality_check_run: "all_issues",
    load.quality_report_export: "report_figures",
    load.fact_orders_build: "fact_orders",
    load.warehouse_rebuild: "warehouse_inventory",
    load.dashboard_refresh: "dashboard_figures",
    load.dashboard_issue_panels: "issue_panels",
    audit_log.order_audit_log: "order_versions",
    merges.fact_merge_new_orders: "merged_orders",
    merges.fact_upsert_late_corrections: "upserted_orders",
    merges.corrected_day_replace: "replaced_dates",
    merges.daily_mart_refresh: "refreshed_daily_mart",
    backfill.monthly_load_backfill: "monthly_loads",
    issue_history.issue_history_append: "history_by_day",
    release.revenue_release_gate: "release_decisions",
    checks.schema_drift_check: "schema_issues",
    checks.duplicate_order_check: "duplicate_issues",
    checks.freshness_check: "freshness_issues",
    checks.null_spike_check: "null_spike_issues",
    checks.business_rule_check: "rule_issues",
    checks.date_mismatch_check: "order_date_issues",
    conformance.non_numeric_value_check: "unreadable_numbers",
    conformance.header_drift_by_file: "header_drift",
    conformance.feed_contract_conformance: "column_conformance",
    nulls.null_spikes_by_shop: "spikes_within_shops",
    nulls.null_rate_trend: "daily_null_rates",
    deliveries.delivery_sla_breaches: "overdue_deliveries",
    deliveries.missing_dates_by_shop: "delivery_gaps",
    breaches.feed_breach_notices: "breach_notices",
    history.mart_dq_summary: "current_issues",
    history.quality_status_badge: "run_statuses",
    history.issues_by_check: "open_issues_by_check",
    history.date_quality_issues: "open_issues_by_date",
    history.duplicate_trend_by_run: "duplicate_trend",
    history.issue_lifetimes: "finding_spells",
    orders.order_type_coercion: "typed_values",
    audit.removed_row_quarantine: "removed_rows",
    audit.transform_stats: "cleaning_stats",
    audit.correction_audit: "corrections",
    audit.revenue_by_row_outcome: "row_outcomes",
    duplicates.duplicate_order_keys: "repeated_orders",
    duplicates.duplicate_causes_by_shop: "duplicate_causes",
    duplicates.redelivered_file_pairs: "redelivered_files",
    duplicates.linked_file_groups: "file_groups",
    repairs.label_normalization: "label_spellings",
    repairs.product_name_backfill: "filled_product_names",
    repairs.unpriced_revenue_estimate: "unpriced_revenue",
    integrity.fact_integrity_audit: "constraint_violations",
    marts.mart_daily_revenue: "daily_revenue",
    marts.mart_top_products: "product_revenue",
    marts.mart_region_revenue: "region_revenue",
    dashboard.filter_options: "filter_choices",
    dashboard.filtered_kpis: "chosen_headline_figures",
    dashboard.filtered_daily_revenue: "chosen_daily_trend",
    dashboard.filtered_top_products: "chosen_best_sellers",
    dashboard.filtered_region_revenue: "chosen_region_revenue",
    dashboard.kpis_for_all_filters: "headline_cube",
    investigation.date_investigation: "date_totals",
    investigation.open_issues_of_load: "open_issue_list",
    investigation.source_file_revenue_trace: "traced_files",
    investigation.booked_revenue_by_file: "revenue_by_file",
    investigation.top_orders_formula_check: "largest_orders",
    investigation.revenue_formula_audit: "formula_breaks",
    investigation.late_arrival_revenue: "late_revenue",
    reconciliation.revenue_method_comparison: "revenue_methods",
    reconciliation.misdated_revenue: "restated_revenue",
    reconciliation.rerun_revenue_diff: "rerun_differences",
    reconciliation.revenue_change_classification: "classified_changes",
    revisions.revenue_revision_history: "revenue_revisions",
    trends.category_revenue_share: "category_mix",
    trends.weekly_revenue_change: "weekly_changes",
    trends.weekly_revenue_bridge: "weekly_effects",
    trends.product_revenue_movers: "top_movers",
    revenue.stream_fact_upsert: "fact_orders",
    revenue.stream_daily_revenue: "kept_daily_revenue",
    revenue.stream_hourly_region_revenue: "hourly_revenue",
    monitors.stream_file_quality_monitor: "file_statuses",
    monitors.stream_resent_order_watch: "resent_rows",
    monitors.stream_freshness_monitor: "delivery_board",
    monitors.stream_critical_alerts: "critical_alerts",
}
# Jobs that still return rows for empty input, or that must write empty output tables.
EMPTY_INPUT_JOBS = [
    audit.transform_stats,
    audit.correction_audit,
    dashboard.filtered_kpis,
    load.dashboard_refresh,
    load.quality_check_run,
    load.warehouse_rebuild,
    merges.fact_upsert_late_corrections,
    revenue.stream_fact_upsert,
]


def job_name(job) -> str:
    return job.__name__


@pytest.mark.parametrize("job", EMPTY_INPUT_JOBS, ids=job_name)
def test_job_matches_reference_sql_on_empty_input(spark, empty_dir, job):
    assert_matches_sql(
        job(spark, empty_dir), load_statement(STATEMENTS[job]), empty_dir
    )

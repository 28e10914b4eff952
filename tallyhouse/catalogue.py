"""Registry of named reports that can be run against a warehouse."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.cleaning import audit, duplicates, repairs
from tallyhouse.estimates import (
    categories,
    forecast,
    prices,
    sampling,
    similar_files,
    sketches,
    unusual_files,
)
from tallyhouse.plans import audit_log
from tallyhouse.quality import breaches, conformance, deliveries, history, nulls
from tallyhouse.reporting import (
    dashboard,
    drilldown,
    investigation,
    outliers,
    reconciliation,
    revisions,
    trends,
)

# Report inputs: raw rows, source file metadata, the order fact table and the issue history.
RAW = "raw"
FILES = "files"
FACT = "fact"
HISTORY = "history"


class Report(NamedTuple):
    """A report function and its input tables."""

    compute: Callable[..., DataFrame]
    inputs: list[str]

    @property
    def purpose(self) -> str:
        """The summary line of the report function's docstring."""
        return inspect.getdoc(self.compute).partition("\n")[0].replace("``", "")


REPORTS = {
    # Feed health and data quality
    "breach-notices": Report(breaches.breach_notices, [FILES]),
    "delivery-gaps": Report(deliveries.delivery_gaps, [FILES]),
    "overdue-deliveries": Report(deliveries.overdue_deliveries, [FILES]),
    "header-drift": Report(conformance.header_drift, [FILES]),
    "column-conformance": Report(conformance.column_conformance, [RAW]),
    "unreadable-numbers": Report(conformance.unreadable_numbers, [RAW]),
    "null-spikes": Report(nulls.spikes_within_shops, [RAW]),
    "null-rates": Report(nulls.daily_null_rates, [RAW]),
    "unusual-files": Report(unusual_files.score_files, [RAW, FILES]),
    "duplicate-trend": Report(history.duplicate_trend, [HISTORY]),
    "issue-lifetimes": Report(history.finding_spells, [HISTORY]),
    # Rejected rows, duplicates and missing values
    "row-outcomes": Report(audit.row_outcomes, [RAW]),
    "removed-rows": Report(audit.removed_rows, [RAW]),
    "repeated-orders": Report(duplicates.repeated_orders, [RAW]),
    "duplicate-causes": Report(duplicates.duplicate_causes, [RAW]),
    "redelivered-files": Report(duplicates.redelivered_files, [RAW]),
    "similar-files": Report(similar_files.similar_files, [RAW]),
    "file-groups": Report(duplicates.file_groups, [RAW]),
    "dominant-ids": Report(sketches.dominant_ids, [RAW]),
    "label-spellings": Report(repairs.label_spellings, [RAW]),
    "lost-names": Report(repairs.filled_product_names, [RAW]),
    "lost-prices": Report(prices.suggest_prices, [RAW]),
    "lost-categories": Report(categories.suggest_categories, [RAW]),
    "unpriced-revenue": Report(repairs.unpriced_revenue, [RAW]),
    # Reconciliation
    "file-trace": Report(investigation.trace_files, [RAW]),
    "revenue-methods": Report(reconciliation.compare_methods, [RAW]),
    "late-file-effect": Report(reconciliation.compare_rerun, [RAW]),
    "revisions": Report(revisions.revenue_revisions, [RAW]),
    "order-versions": Report(audit_log.order_versions, [RAW]),
    "by-order-date": Report(reconciliation.restate_by_order_date, [FACT]),
    "late-revenue": Report(investigation.late_revenue, [FACT]),
    "formula-breaks": Report(investigation.formula_breaks, [FACT]),
    "audit-sample": Report(sampling.sample_orders, [FACT]),
    # Revenue trends and drivers
    "weekly-changes": Report(trends.weekly_changes, [FACT]),
    "weekly-effects": Report(trends.weekly_effects, [FACT]),
    "shop-changes": Report(reconciliation.classify_changes, [RAW]),
    "top-movers": Report(trends.top_movers, [FACT]),
    "drill-down": Report(drilldown.drill_down, [FACT]),
    "category-mix": Report(trends.category_mix, [FACT]),
    "headline-cube": Report(dashboard.headline_cube, [FACT]),
    "order-values": Report(sketches.order_value_quantiles, [FACT]),
    "volume-outliers": Report(outliers.volume_outliers, [FACT]),
    "forecast": Report(forecast.forecast_revenue, [FACT]),
}

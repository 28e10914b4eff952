"""Command-line interface for loading a drop folder into a warehouse and querying it."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import catalogue
from tallyhouse.functions import money
from tallyhouse.plans.compaction import TARGET_BYTES, compact
from tallyhouse.plans.issue_history import IssueHistory
from tallyhouse.plans.load import summarise_tables, load_folder, find_load_gaps
from tallyhouse.plans.release import release_decisions, publish_released_dates
from tallyhouse.reporting.dashboard import OrderFilter, dashboard_panels
from tallyhouse.reporting.investigation import get_date_detail
from tallyhouse.session import build_session
from tallyhouse.settings import REPORTING_PERIOD, Period, Run
from tallyhouse.sources.streams import ArrivalLog
from tallyhouse.storage.scratch import checkpoint_result
from tallyhouse.streaming.load import StreamingLoad, StreamingWarehouse
from tallyhouse.warehouse.integrity import constraint_violations
from tallyhouse.warehouse.layout import (
    FACT_TABLE,
    ISSUE_TABLE,
    RAW_TABLE,
    NoEarlierLoadError,
    Warehouse,
)

Command = Callable[[SparkSession, Namespace], int | None]

# Column display names for finance-facing tables.
_TITLES = {
    "business_date": "Date",
    "source_file": "Source File",
    "product_name": "Product",
    "category": "Category",
    "region": "Region",
    "orders_count": "Orders",
    "clean_orders": "Orders",
    "units_sold": "Units Sold",
    "gross_revenue": "Gross ($)",
    "discount_amount": "Discount ($)",
    "discount_applied": "Discount ($)",
    "net_revenue": "Net ($)",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code. Data quality issues never fail a load."""
    options = _build_parser().parse_args(argv)
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("tallyhouse").setLevel(logging.INFO)
        spark = build_session(options.master)
        spark.sparkContext.setLogLevel("ERROR")
    try:
        return options.command(spark, options) or 0
    except (FileExistsError, FileNotFoundError, NoEarlierLoadError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1


def _run_full_load(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the warehouse and quality reports from all files in the drop folder."""
    warehouse = Warehouse(spark, options.warehouse, options.database)
    run = Run.start()
    summary = load_folder(options.drop_folder, warehouse, options.month, run=run)
    if options.keep_history:
        issues = warehouse.table(ISSUE_TABLE).drop("run_id", "run_timestamp")
        _open_issue_history(spark, options).record(issues, run, options.drop_folder)
    _show_run_summary(options, summary, warehouse.files.read())


def _run_incremental_load(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load newly arrived files into a streaming warehouse."""
    drop_folder = options.drop_folder
    location = options.warehouse
    arrivals = ArrivalLog(spark, drop_folder, f"{location}/arrivals")
    arrivals.poll()
    job = StreamingLoad(
        spark, location, drop_folder, options.month, database=options.database
    )
    _show_run_summary(
        options, job.catch_up(arrivals.stream()), job.warehouse.files.read()
    )


def _revert(spark: SparkSession, options: Namespace) -> None:
    """Roll back the latest load and republish the previous complete load."""
    warehouse = Warehouse(spark, options.warehouse, options.database)
    warehouse.revert()
    _show_report(options, "Tables and views", summarise_tables(warehouse))


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files left in the fact table by merges."""
    fact = Warehouse.open(spark, options.warehouse, options.database).edition.fact
    print(f"Joined the files of {len(compact(fact, options.target_mb * 2**20))} dates.")


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Show the finance dashboard metrics."""
    period = Period(*options.dates) if options.dates else None
    order_filter = OrderFilter(period, options.region, options.category)
    panels = dashboard_panels(_open_warehouse(spark, options), order_filter)
    _show_report(options, "What was corrected", panels.audit, vertical=True)
    _show_report(options, "Headline figures", panels.headline, vertical=True)
    _show_report(options, "Daily revenue", panels.daily, titled=True)
    _show_report(options, "Best sellers", panels.products, titled=True)
    _show_report(options, "Regions", panels.regions, titled=True)
    _show_report(options, "Quality", panels.quality, vertical=True)
    _show_report(options, "Open issues by check", panels.open_issues)
    if not _show_report(options, "Open issues", panels.issue_rows):
        print("All checks passed.")


def _investigate(spark: SparkSession, options: Namespace) -> None:
    """Show one date's totals, source files, open issues and largest orders."""
    detail = get_date_detail(_open_warehouse(spark, options), options.date)
    _show_report(options, "Totals", detail.totals, vertical=True)
    _show_report(options, "Revenue by file", detail.revenue_by_file, titled=True)
    _show_report(options, "Open issues", detail.open_issues)
    _show_report(options, "Largest orders", detail.largest_orders)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a named report and print it, or write the full result as Parquet."""
    warehouse = _open_warehouse(spark, options)
    report = catalogue.REPORTS[options.name]
    readers = {
        catalogue.RAW: lambda: warehouse.table(RAW_TABLE),
        catalogue.FACT: lambda: warehouse.table(FACT_TABLE),
        catalogue.FILES: lambda: warehouse.files.read().selectExpr(
            "*", "modified_at delivered_at"
        ),
        catalogue.HISTORY: lambda: _open_issue_history(spark, options).read(),
    }
    accepts_period = "period" in inspect.signature(report.compute).parameters
    kwargs = {"period": options.month} if accepts_period else {}
    result = report.compute(*[readers[table]() for table in report.inputs], **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        _print_table(options, report.purpose, checkpoint_result(result))


def _release(spark: SparkSession, options: Namespace) -> None:
    """Publish revenue for dates with no blocking data quality issues."""
    input_tables = map(
        _open_warehouse(spark, options).table, (RAW_TABLE, FACT_TABLE, ISSUE_TABLE)
    )
    decisions = checkpoint_result(release_decisions(*input_tables, options.month))
    publish_released_dates(decisions, options.shared_table)
    _show_report(options, "Decisions", decisions.orderBy("business_date"))


def _verify(spark: SparkSession, options: Namespace) -> int:
    """Reconcile tables and marts; fail if the fact table violates a constraint."""
    warehouse = _open_warehouse(spark, options)
    violations = checkpoint_result(constraint_violations(warehouse.table(FACT_TABLE)))
    _show_report(options, "Tables and views", summarise_tables(warehouse))
    _show_report(options, "Constraints", violations)
    return 0 if violations.filter("violating_rows > 0").isEmpty() else 1


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query on the warehouse's tables and marts."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(_open_warehouse(spark, options).name)
    try:
        _print_table(options, "Result", checkpoint_result(spark.sql(options.query)))
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def _open_warehouse(
    spark: SparkSession, options: Namespace
) -> Warehouse | StreamingWarehouse:
    warehouse_cls = StreamingWarehouse if options.live else Warehouse
    return warehouse_cls.open(spark, options.warehouse, options.database)


def _open_issue_history(spark: SparkSession, options: Namespace) -> IssueHistory:
    return IssueHistory(spark, f"{options.warehouse}/issue_history")


def _show_run_summary(options: Namespace, summary: DataFrame, files: DataFrame) -> None:
    _show_report(options, "Run summary", summary, vertical=True)
    statuses = files.select("file_path", "read_status")
    gaps = find_load_gaps(files, options.month).join(statuses, "file_path", "left")
    for gap in gaps.orderBy(
        gaps.gap.desc(), "business_date", "file_path"
    ).toLocalIterator():
        if gap.file_path is None:
            print(f"Missing date: {gap.business_date}")
        else:
            print(f"Failed file: {gap.file_path} ({gap.read_status})")


def _show_report(
    options: Namespace,
    title: str,
    df: DataFrame,
    vertical: bool = False,
    titled: bool = False,
) -> int:
    """Print a table with dollar formatting, optionally save it, and return its row count."""
    df = checkpoint_result(df)
    if options.output:
        df.write.parquet(f"{options.output}/{title.lower().replace(' ', '_')}")
    amount_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "double" and name != "discount_pct"
    ]
    df = df.withColumns({name: money.format_currency(name) for name in amount_columns})
    return _print_table(
        options, title, df.withColumnsRenamed(_TITLES if titled else {}), vertical
    )


def _print_table(
    options: Namespace, title: str, df: DataFrame, vertical: bool = False
) -> int:
    count = df.count()
    print(
        title
        if count <= options.rows
        else f"{title} (the first {options.rows} of {count} rows)"
    )
    df.show(options.rows, truncate=False, vertical=vertical)
    return count


def _parse_month(text: str) -> Period:
    month_start = datetime.strptime(text, "%Y-%m")
    return Period.month(month_start.year, month_start.month)


def _build_parser() -> ArgumentParser:
    common_args = ArgumentParser(add_help=False)
    common_args.add_argument(
        "--master", help="Spark master, unless spark-submit names one"
    )
    common_args.add_argument(
        "--database", help="catalog database in which to publish the warehouse"
    )
    common_args.add_argument(
        "--rows", type=int, default=200, help="most rows of a table to print"
    )

    load_args = ArgumentParser(add_help=False, parents=[common_args])
    load_args.add_argument("drop_folder", help="folder with the daily sales files")
    load_args.add_argument("warehouse", help="folder of the warehouse")

    warehouse_args = ArgumentParser(add_help=False, parents=[common_args])
    warehouse_args.add_argument("warehouse", help="folder of the warehouse")

    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", metavar="FOLDER", help="a new folder to write all rows to"
    )

    read_args = ArgumentParser(add_help=False, parents=[warehouse_args])
    read_args.add_argument(
        "--live", action="store_true", help="the warehouse is kept by catch-up"
    )

    month_args = ArgumentParser(add_help=False)
    month_args.add_argument(
        "--month",
        type=_parse_month,
        default=REPORTING_PERIOD,
        metavar="YYYY-MM",
        help=f"month in which every date needs a file (default: {REPORTING_PERIOD.label})",
    )

    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command, output=None)
        return subparser

    load_parser = add_command("load", _run_full_load, load_args, month_args)
    load_parser.add_argument(
        "--keep-history", action="store_true", help="add the issues to a history"
    )
    add_command("catch-up", _run_incremental_load, load_args, month_args)
    add_command("revert", _revert, warehouse_args)
    compact_parser = add_command("compact", _compact, warehouse_args)
    compact_parser.add_argument(
        "--target-mb", type=int, default=TARGET_BYTES // 2**20, help="file size"
    )
    dashboard_parser = add_command("dashboard", _dashboard, read_args, output_args)
    dashboard_parser.add_argument(
        "--dates", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    dashboard_parser.add_argument(
        "--region", action="append", help="may be given several times"
    )
    dashboard_parser.add_argument(
        "--category", action="append", help="may be given several times"
    )
    add_command("investigate", _investigate, read_args, output_args).add_argument(
        "date", type=date.fromisoformat
    )
    report_parser = add_command("report", _report, read_args, month_args, output_args)
    report_parser.add_argument("name", choices=catalogue.REPORTS, metavar="name")
    report_parser.formatter_class = RawDescriptionHelpFormatter
    report_parser.epilog = "\n".join(
        f"{name:20}{r.purpose}" for name, r in catalogue.REPORTS.items()
    )
    release_parser = add_command("release", _release, read_args, month_args)
    release_parser.add_argument(
        "shared_table", help="folder of the table that finance reads"
    )
    add_command("verify", _verify, read_args)
    add_command("sql", _sql, read_args).add_argument("query")
    return parser

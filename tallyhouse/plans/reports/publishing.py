"""Build the ordered request bodies that a sender posts to publish each report to its sheet."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.loads.orders import ORDERS
from tallyhouse.plans.loads.search import SEARCH_INSIGHTS
from tallyhouse.plans.reports import daily, directories, pages, spend
from tallyhouse.plans.workspace import Workspace
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.settings import SAMPLE_SETTINGS
from tallyhouse.sinks.outbound import Sheet, write_numbered_requests
from tallyhouse.sources.feeds import SETUP_SHEETS, WORK_SHEETS
from tallyhouse.sources.sheets import filter_sheet_pulls

_REPORT_TABLES = (
    *daily.TEAM_TABLES,
    *directories.CATALOG_TABLES,
    *pages.UNDECLARED_TABLES,
    *pages.UNLINKED_TABLES,
    *pages.RESIGNED_TABLES,
)


def _replacing_reports(
    workspace: Workspace, zone_hours: int
) -> list[tuple[Sheet, Callable]]:
    """Return a (sheet, report builder) pair for each sheet that is fully refreshed."""
    regional_spend = materialize(daily.get_regional_spend(workspace))
    settings = workspace.settings

    def bind_tables(
        report_fn: Callable[..., DataFrame], tables: tuple, *args: int
    ) -> Callable:
        return lambda: report_fn(*map(workspace.golden, tables), settings, *args)

    return [
        *(
            (s, partial(daily.daily_report, workspace, s, regional_spend))
            for s in daily.DAILY_SHEETS
        ),
        (
            spend.FUNDING_SHEET,
            bind_tables(spend.lookback_spend, spend.FUNDING_TABLES, zone_hours),
        ),
        (pages.FINDINGS_SHEET, partial(pages.findings_in, workspace)),
        (directories.CATALOG_SHEET, partial(directories.catalog_in, workspace)),
        (pages.UNLINKED_SHEET, partial(pages.unlinked_in, workspace)),
        (
            pages.RESIGNED_SHEET,
            bind_tables(pages.assignments_of_resigned, pages.RESIGNED_TABLES),
        ),
    ]


def publish_sheets(
    spark: SparkSession, landing: str, zone_hours: int = 0, **options
) -> DataFrame:
    """Write the request bodies for all ten sheets, numbered per sheet in send order.

    Eight sheets are fully refreshed: existing rows are deleted, then the report rows are created.
    The page queue is append-only, and the account sheet receives creates and updates. Funding
    period dates are midnight at a UTC offset of `zone_hours`. If a report fails, its sheet's
    previous request files are left in place.
    """
    workspace = Workspace(spark, landing, **options)
    # Only the daily reports read these two fact tables; the warnings need all social-ad history.
    start_date = workspace.settings.days_ago(workspace.settings.report_days)
    workspace.prepared(
        _REPORT_TABLES, dict.fromkeys((ORDERS, SEARCH_INSIGHTS), start_date)
    )
    pulls = workspace.landed(SETUP_SHEETS).union(workspace.landed(WORK_SHEETS))

    def write_requests(sheet: Sheet, *items: DataFrame) -> DataFrame:
        all_items = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), items
        )
        return write_numbered_requests(
            all_items, sheet, workspace.path("requests", sheet.name)
        )

    def refresh_sheet(sheet: Sheet, report_fn: Callable[[], DataFrame]) -> DataFrame:
        existing_ids = (
            filter_sheet_pulls(pulls, sheet.name).select("record_id").distinct()
        )
        return write_requests(
            sheet,
            sheet.items(existing_ids, "delete"),
            sheet.items(report_fn(), "create"),
        )

    def append_to_queue() -> DataFrame:
        queue = pages.QUEUE_SHEET
        return write_requests(
            queue, queue.items(pages.get_unknown_pages(workspace), "create")
        )

    def sync_accounts() -> DataFrame:
        creates, updates = directories.get_account_changes(workspace)
        return write_requests(
            Sheet(directories.ACCOUNT_SHEET, {}),
            directories.ACCOUNT_CREATES_SHEET.items(creates, "create"),
            directories.ACCOUNT_UPDATES_SHEET.items(updates, "update"),
        )

    refresh_tasks = (
        partial(refresh_sheet, *pair)
        for pair in _replacing_reports(workspace, zone_hours)
    )
    results = run_concurrently(spark, [*refresh_tasks, append_to_queue, sync_accounts])
    return reduce(DataFrame.union, results)


def publish_sheets_in_local_time(
    spark: SparkSession, landing: str, **options
) -> DataFrame:
    """Publish all sheets, with funding periods starting at midnight in the company's time zone."""
    settings = options.get("settings") or SAMPLE_SETTINGS
    return publish_sheets(spark, landing, settings.utc_offset_hours, **options)

"""Daily management reports: sales, close rate, ad spend and ad-cost ratio at three grains."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import cost_ratio
from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import epoch_ms
from tallyhouse.operators.frames import aggregate, passthrough_columns, extend, project
from tallyhouse.plans.loads.sheets import TEAM_REGIONS
from tallyhouse.plans.reports.sales import (
    ATTRIBUTION_TABLES,
    SALES_TABLES,
    get_order_sales,
    get_team_sales,
)
from tallyhouse.plans.reports.spend import SOCIAL, SPEND_TABLES, compute_network_spend
from tallyhouse.plans.workspace import Load, Workspace
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sinks.outbound import Sheet, build_replace_changes
from tallyhouse.sources.feeds import SETUP_SHEETS
from tallyhouse.sources.sheets import filter_sheet_pulls

DAILY_TABLES = tuple(dict.fromkeys([*SALES_TABLES, *SPEND_TABLES, TEAM_REGIONS]))
TEAM_TABLES = (*DAILY_TABLES, *ATTRIBUTION_TABLES)

# The keys are the column headers of the three sheets.
_REGION_FIELD = {"Thị trường": "region"}
_DATE_FIELD = {"Ngày": epoch_ms("date")}
_METRIC_FIELDS = {
    "Doanh số": "total_sales",
    "Tỉ lệ chốt": "closed_rate",
    "Chi tiêu Ads": "ad_spend",
    "%Ads": "ad_cost_ratio",
}
OVERVIEW_SHEET = Sheet("report_overview", {**_DATE_FIELD, **_METRIC_FIELDS})
MARKET_SHEET = Sheet(
    "report_market", {**_REGION_FIELD, **_DATE_FIELD, **_METRIC_FIELDS}
)
TEAM_SHEET = Sheet(
    "report_team",
    {**_REGION_FIELD, **_DATE_FIELD, "Team": "team", **_METRIC_FIELDS},
    sorted_by=["date", "team"],
    descending=["date"],
)
DAILY_SHEETS = (OVERVIEW_SHEET, MARKET_SHEET, TEAM_SHEET)

_IS_SOCIAL = f"network = {literal(SOCIAL)}"


def build_overview_report(valued: DataFrame, spend: DataFrame) -> DataFrame:
    """Return one row per day with social-ad spend, deduplicating identical orders across shops."""
    orders = valued.selectExpr("order_id", "sales", "date", "closed").distinct()
    return _join_spend_and_sales(orders, spend, ["date"])


def build_market_report(valued: DataFrame, spend: DataFrame) -> DataFrame:
    """Return one row per region and day with social-ad spend.

    Rows with a null region report only social-ad spend.
    """
    orders = valued.selectExpr(
        "order_id", "sales", "date", "closed", "marketer_id", "region"
    )
    market_spend = spend.filter(f"region IS NOT NULL OR {_IS_SOCIAL}")
    return _join_spend_and_sales(orders.distinct(), market_spend, ["region", "date"])


def by_team(attributed: DataFrame, spend: DataFrame) -> DataFrame:
    """Return one row per region, day and team with a closed order, even without ad spend."""
    grain = ["region", "date", "team"]
    team_sales = _aggregate_sales_metrics(attributed, grain, "weight").filter(
        "closed_rate > 0"
    )
    costs = aggregate(spend, grain, ad_spend="sum(spend)")
    metrics = extend(team_sales, total_sales="coalesce(total_sales, 0)").join(
        costs, grain, "left"
    )
    return _with_ad_cost_ratio(metrics, grain)


def _aggregate_sales_metrics(
    orders: DataFrame, grain: Sequence[str], weight: str = "1"
) -> DataFrame:
    return aggregate(
        orders,
        grain,
        total_sales=f"sum(sales * closed * {weight})",
        closed_rate=f"sum(closed * {weight}) / sum({weight})",
    )


def _join_spend_and_sales(
    orders: DataFrame, spend: DataFrame, grain: list[str]
) -> DataFrame:
    costs = aggregate(
        spend, grain, ad_spend="sum(spend)", has_social=f"bool_or({_IS_SOCIAL})"
    )
    metrics = costs.filter("has_social").join(
        _aggregate_sales_metrics(orders, grain), grain, "left"
    )
    return _with_ad_cost_ratio(metrics, grain)


def _with_ad_cost_ratio(metrics: DataFrame, grain: Sequence[str]) -> DataFrame:
    spend_expr = "coalesce(ad_spend, 0)"
    cost_columns = {
        "ad_spend": spend_expr,
        "ad_cost_ratio": cost_ratio(spend_expr, "total_sales"),
    }
    return project(metrics, *grain, "total_sales", "closed_rate", **cost_columns)


def _filter_report_window(workspace: Workspace, rows: DataFrame) -> DataFrame:
    settings = workspace.settings
    return rows.filter(f"date >= {literal(settings.days_ago(settings.report_days))}")


def get_regional_spend(workspace: Workspace) -> DataFrame:
    """Join recent spend to team regions. A team's spend counts in full in each of its regions."""
    spend = _filter_report_window(
        workspace, compute_network_spend(*map(workspace.golden, SPEND_TABLES))
    )
    return spend.join(
        workspace.golden(TEAM_REGIONS).selectExpr("team", "region"), "team", "left"
    )


def daily_report(workspace: Workspace, sheet: Sheet, spend: DataFrame) -> DataFrame:
    """Build the report rows for the overview, market or team sheet."""
    if sheet is TEAM_SHEET:
        return by_team(
            _filter_report_window(workspace, get_team_sales(workspace)), spend
        )
    sales = _filter_report_window(workspace, get_order_sales(workspace))
    if sheet is MARKET_SHEET:
        return build_market_report(sales, spend)
    dedupe_spend = workspace.settings.overview_counts_spend_once
    return build_overview_report(
        sales, spend.drop("region").distinct() if dedupe_spend else spend
    )


def _prepare_report_workspace(
    spark: SparkSession, landing: str, tables: Sequence[Load], **options
) -> Workspace:
    workspace = Workspace(spark, landing, **options)
    return workspace.prepared(
        tables, workspace.settings.days_ago(workspace.settings.report_days)
    )


def _publish_daily_report(workspace: Workspace, sheet: Sheet) -> DataFrame:
    return workspace.publish(
        daily_report(workspace, sheet, get_regional_spend(workspace)), sheet
    )


def daily_overview(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Publish company-wide sales, close rate, ad spend and ad-cost ratio for the report window."""
    return _publish_daily_report(
        _prepare_report_workspace(spark, landing, DAILY_TABLES, **options),
        OVERVIEW_SHEET,
    )


def daily_by_market(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Publish daily metrics per market region."""
    return _publish_daily_report(
        _prepare_report_workspace(spark, landing, DAILY_TABLES, **options), MARKET_SHEET
    )


def daily_by_team(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Publish daily metrics per market region and attributed team, sorted by date descending."""
    return _publish_daily_report(
        _prepare_report_workspace(spark, landing, TEAM_TABLES, **options), TEAM_SHEET
    )


def leader_reports_publish(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Write the change sets that replace all rows in the three daily report sheets.

    Each sheet has its own output, so a failed report leaves its previous change set in place.
    """
    workspace = _prepare_report_workspace(spark, landing, TEAM_TABLES, **options)
    spend = materialize(get_regional_spend(workspace))

    def write_changes(sheet: Sheet) -> DataFrame:
        existing_ids = filter_sheet_pulls(
            workspace.landed(SETUP_SHEETS), sheet.name
        ).selectExpr("record_id")
        table = workspace.table("outbound", f"{sheet.name}_changes")
        sheet.write(
            table,
            build_replace_changes(
                existing_ids, daily_report(workspace, sheet, spend), sheet
            ),
            "step",
        )
        return project(table.read(), "* EXCEPT (fields)", sheet=literal(sheet.name))

    changes = run_concurrently(
        spark, [partial(write_changes, sheet) for sheet in DAILY_SHEETS]
    )
    return project(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            changes,
        ),
        *("sheet", "action", "record_id", "region", "team"),
        date_ms=epoch_ms("date"),
        **passthrough_columns(*_METRIC_FIELDS.values()),
    )

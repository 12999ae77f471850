"""Audits of data that the daily reports and order polls silently omit or resolve."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import number
from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import hours_between, parse_iso_date, iso_time
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.operators.merge import get_latest_rows
from tallyhouse.plans.incremental import BACKFILL_LOOKBACK, POLL_LOOKBACK
from tallyhouse.plans.loads.orders import ORDER_KEY, ORDERS
from tallyhouse.plans.loads.sheets import RATES
from tallyhouse.plans.loads.social import SOCIAL_ACCOUNTS, SOCIAL_INSIGHTS
from tallyhouse.plans.reports.sales import get_order_sales, get_team_sales
from tallyhouse.plans.reports.spend import convert_social_spend_to_vnd
from tallyhouse.plans.workspace import Workspace

_UNCONVERTED_REASON_SQL = """CASE WHEN currency IS NULL THEN 'no currency'
    WHEN rate IS NULL THEN 'no rate' ELSE 'missing amount' END"""


def find_ad_days_without_spend(records: DataFrame) -> DataFrame:
    """Find ad days with no parseable spend in any landed record; the golden table omits these."""
    dated = project(records, "*", date=parse_iso_date("date_start")).filter(
        "date IS NOT NULL"
    )
    ad_days = aggregate(
        dated,
        ["ad_id", "date"],
        account_id="max_by(account_id, seq)",
        spend=f"max({number('spend')})",
    )
    return ad_days.filter("spend IS NULL")


def find_unconverted_amounts(
    order_sales: DataFrame, ad_days: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Summarize closed orders and ad days that no matching exchange rate converts to VND.

    `order_sales` must include `cod` and `transfer_money`. `row_count` counts distinct orders for
    kind `sales` and distinct ad days for `spend`. `amount` sums the available unconverted amounts.
    """
    common_cols = ("date", "currency", "rate")
    orders = get_latest_rows(
        order_sales.filter("closed = 1"), ORDER_KEY, _completeness_sort_key("sales")
    )
    unconverted_sales = project(
        orders.filter("sales IS NULL"),
        *common_cols,
        kind="'sales'",
        row_count="1L",
        amount="coalesce(cod + transfer_money, cod, transfer_money)",
    )
    grain = ["account_id", "date", "has_amount"]
    flagged = extend(ad_days, has_amount="spend IS NOT NULL")
    totals = aggregate(
        flagged, grain, row_count="count(*)", amount="sum(spend)", spend="sum(spend)"
    )
    spend = get_latest_rows(
        convert_social_spend_to_vnd(totals, accounts, rates),
        grain,
        _completeness_sort_key("spend"),
    )
    unconverted_spend = extend(spend.filter("spend IS NULL"), kind="'spend'").select(
        *unconverted_sales.columns
    )
    return aggregate(
        unconverted_sales.union(unconverted_spend),
        ["kind", "date", "currency", f"{_UNCONVERTED_REASON_SQL} AS reason"],
        row_count="sum(row_count)",
        amount="sum(amount)",
    )


def _completeness_sort_key(amount_col: str) -> str:
    """Build the sort key for deduplicating rows fanned out by multiple rates or shop entries."""
    return f"struct({amount_col} IS NOT NULL, rate IS NOT NULL, currency)"


def compute_version_lateness(records: DataFrame) -> DataFrame:
    """Count each shop's order versions by the lookback window (poll or backfill) that covers them.

    A version is an order at one `updated_at`. Its delay is measured to the first fetch with it.
    """
    poll_hours, backfill_hours = (
        literal(lookback / timedelta(hours=1))
        for lookback in (POLL_LOOKBACK, BACKFILL_LOOKBACK)
    )
    delay = hours_between(iso_time("updated_at"), "fetched_at")
    versions = aggregate(
        records, ["shop_id", "id", "updated_at"], fetched_at="min(fetched_at)"
    )
    return aggregate(
        project(versions, "shop_id", hours=delay),
        ["shop_id"],
        versions="count(*)",
        in_time_for_poll=f"count_if(hours <= {poll_hours})",
        in_time_for_backfill=f"count_if(hours > {poll_hours} AND hours <= {backfill_hours})",
        too_late=f"count_if(hours > {backfill_hours})",
        undated="count_if(hours IS NULL)",
        max_delay_hours="max(hours)",
    )


def find_attribution_conflicts(team_sales: DataFrame) -> DataFrame:
    """Summarize closed sales attributed to one team where a lower-priority route matched another.

    Each order counts once per conflicting team and route, at its maximum value, regardless of how
    many sheet rows match.
    """
    conflict_key = ["team", "route", "rival_team", "rival_route"]
    candidates = team_sales.filter("closed = 1").selectExpr(
        "*",
        "stack(2, owner_team, 'owner', marketer_team, 'marketer') AS (rival_team, rival_route)",
    )
    orders = aggregate(
        candidates.filter("rival_team != team"),
        [*conflict_key, "order_id", "date", "region"],
        sales="max(sales)",
    )
    return aggregate(orders, conflict_key, order_count="count(*)", sales="sum(sales)")


def unconverted_money(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Summarize unconverted sales and spend missing from reports, by day, currency and reason."""
    workspace = Workspace(spark, landing, **options)
    missing_spend = find_ad_days_without_spend(workspace.landed(SOCIAL_INSIGHTS.feed))
    return find_unconverted_amounts(
        get_order_sales(workspace, ["cod", "transfer_money"]),
        workspace.golden(SOCIAL_INSIGHTS)
        .select(*missing_spend.columns)
        .union(missing_spend),
        workspace.golden(SOCIAL_ACCOUNTS),
        workspace.golden(RATES),
    )


def order_version_lateness(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Count order versions that arrive outside the poll or backfill lookback window."""
    return compute_version_lateness(
        Workspace(spark, landing, **options).landed(ORDERS.feed)
    )


def attribution_disputes(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Sum the sales whose link, source owner and marketer map to different teams."""
    return find_attribution_conflicts(
        get_team_sales(Workspace(spark, landing, **options))
    )

"""Ad spend per team and day, and per funding period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import (
    epoch_ms,
    funding_period_days,
    funding_period_start,
)
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.loads.search import SEARCH_ACCOUNTS, SEARCH_INSIGHTS
from tallyhouse.plans.loads.sheets import MANUAL_SPEND, RATES
from tallyhouse.plans.loads.social import SOCIAL_ACCOUNTS, SOCIAL_INSIGHTS
from tallyhouse.plans.reports.sales import with_exchange_rate
from tallyhouse.plans.workspace import Workspace
from tallyhouse.settings import Settings
from tallyhouse.sinks.outbound import Sheet

SOCIAL = "facebook"
SEARCH = "google"
MANUAL = "tiktok"
SPEND_TABLES = (
    SOCIAL_INSIGHTS,
    SOCIAL_ACCOUNTS,
    RATES,
    SEARCH_INSIGHTS,
    SEARCH_ACCOUNTS,
)
FUNDING_TABLES = (SOCIAL_INSIGHTS, SOCIAL_ACCOUNTS)

# The labels are the column names of the sheet.
FUNDING_SHEET = Sheet(
    "funding_periods",
    {
        "Team": "team",
        "TKQC": "account_name",
        "Kênh": "channel",
        "Kỳ nạp": "period_start_ms",
        "Ngày bắt đầu tính chi tiêu": "spend_start_ms",
        "Ngày kết thúc tính chi tiêu": "spend_end_ms",
        "Tổng chi tiêu 3 ngày gần nhất": "spend",
        "Số ngày của kỳ": "period_days",
    },
    sorted_by=["team", "period_start_ms"],
)


def convert_social_spend_to_vnd(
    spend: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert `spend` per `account_id` and `date` to VND, and add the account's `team`.

    Spend is counted once per valid rate: twice where rates overlap, and not at all if none applies.
    """
    account_spend = lookup(
        spend, project(accounts, "team", "currency", account_id="id"), "account_id"
    )
    return extend(
        with_exchange_rate(account_spend, rates), spend="spend * rate * entries"
    )


def sum_spend_by_account_day(insights: DataFrame) -> DataFrame:
    return aggregate(insights, ["account_id", "date"], spend="sum(spend)")


def _sum_spend_by_team_day(spend: DataFrame, network: str) -> DataFrame:
    totals = aggregate(spend, ["team", "date"], spend="sum(spend)")
    return totals.selectExpr(f"{literal(network)} AS network", "*")


def compute_network_spend(
    social_insights: DataFrame,
    social_accounts: DataFrame,
    rates: DataFrame,
    search_insights: DataFrame,
    search_accounts: DataFrame,
) -> DataFrame:
    """Compute spend in VND per network, team and day. Search-ad spend is assumed to be in VND.

    Both fact tables are pre-aggregated by account and day so that a high-volume account does not
    skew the joins.
    """
    social = convert_social_spend_to_vnd(
        sum_spend_by_account_day(social_insights), social_accounts, rates
    )
    search_teams = project(search_accounts, "team", account_id="string(id)")
    search = sum_spend_by_account_day(search_insights).join(
        search_teams, "account_id", "left"
    )
    return _sum_spend_by_team_day(social, SOCIAL).union(
        _sum_spend_by_team_day(search, SEARCH)
    )


def get_all_network_spend(workspace: Workspace) -> DataFrame:
    """Union `compute_network_spend` with the manually entered spend of the third network."""
    manual_spend = extend(workspace.golden(MANUAL_SPEND), date="date(date)").filter(
        "date IS NOT NULL"
    )
    return compute_network_spend(*map(workspace.golden, SPEND_TABLES)).union(
        _sum_spend_by_team_day(manual_spend, MANUAL)
    )


def lookback_spend(
    insights: DataFrame, accounts: DataFrame, settings: Settings, zone_hours: int = 0
) -> DataFrame:
    """Sum spend over the lookback window before each period in which an account name has spend.

    Each day is exploded to its own period and to the periods whose lookback window includes it, so
    a single aggregation replaces a range self-join. Dates are the epoch milliseconds of midnight
    at a UTC offset of `zone_hours`.
    """
    lookback_days = settings.lookback_days
    recent_insights = insights.filter(
        f"date >= {literal(settings.days_ago(settings.funding_report_days))}"
    )
    account_names = project(
        accounts, "team", account_id="id", account_name="name"
    ).dropna()
    upcoming_period_starts = f"""filter(sequence(date + 1, date + {lookback_days}),
                              day -> day = {funding_period_start("day")})"""
    exploded_spend = extend(
        sum_spend_by_account_day(recent_insights).join(account_names, "account_id"),
        start=f"explode(array_append({upcoming_period_starts}, {funding_period_start('date')}))",
    )
    period_totals = aggregate(
        exploded_spend,
        ["team", "account_name", "start"],
        is_spending="bool_or(date >= start)",
        spend="sum(if(date < start, spend, NULL))",
    )
    return project(
        period_totals.filter("is_spending AND spend IS NOT NULL"),
        "team",
        "account_name",
        channel="'Facebook'",
        period_start_ms=epoch_ms("start", zone_hours),
        spend_start_ms=epoch_ms(f"start - {lookback_days}", zone_hours),
        spend_end_ms=epoch_ms("start - 1", zone_hours),
        spend="spend",
        period_days=funding_period_days("start"),
    )


def ad_spend_daily(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Combine the three ad networks into daily spend per team in VND."""
    return get_all_network_spend(Workspace(spark, landing, **options))


def spend_by_funding_period(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Publish each ad account's spend before each funding period, to size its next top-up."""
    workspace = Workspace(spark, landing, **options)
    settings = workspace.settings
    workspace.prepared(FUNDING_TABLES, settings.days_ago(settings.funding_report_days))
    report = lookback_spend(*map(workspace.golden, FUNDING_TABLES), settings)
    return workspace.publish(report, FUNDING_SHEET)

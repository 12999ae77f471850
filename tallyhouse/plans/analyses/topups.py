"""Reconciliation of ad account top-ups with ad spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.names import normalize_name
from tallyhouse.functions.times import funding_period_start, to_local_date
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.loads.sheets import TOPUP_APPROVALS
from tallyhouse.plans.loads.social import SOCIAL_ACCOUNTS, SOCIAL_INSIGHTS
from tallyhouse.plans.workspace import Workspace
from tallyhouse.settings import Settings


def with_matched_account(topups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the count of accounts matching by name and, for a unique match, its id and currency.

    Accounts are aggregated by normalized name before the join, so duplicate names do not fan out.
    """
    keyed_accounts = accounts.selectExpr("id", "name", "currency").withColumn(
        "loose", normalize_name("name")
    )
    matches = aggregate(
        keyed_accounts,
        ["loose"],
        match_count="int(count(*))",
        account_id="if(count(*) = 1, max(id), NULL)",
        account_currency="if(count(*) = 1, max(currency), NULL)",
    )
    keyed_topups = topups.withColumn("loose", normalize_name("account_name"))
    return (
        lookup(keyed_topups, matches, "loose").fillna(0, ["match_count"]).drop("loose")
    )


def compute_funding_balance(
    topups: DataFrame, accounts: DataFrame, insights: DataFrame, settings: Settings
) -> DataFrame:
    """Sum approved top-ups and spend per account and funding period, with running totals."""
    approved = topups.filter("status = 'Approved'").dropna(
        subset=["request_no", "date", "amount"]
    )
    matched = with_matched_account(approved, accounts)
    valid_topups = project(
        matched.filter("account_id IS NOT NULL AND currency = account_currency"),
        "account_id",
        date=to_local_date("date", settings.utc_offset_hours),
        topup="amount",
        spend="0d",
    )
    period_totals = aggregate(
        valid_topups.unionByName(
            project(insights, "account_id", "date", "spend", topup="0d")
        ),
        ["account_id", f"{funding_period_start('date')} AS period_start"],
        topup="sum(topup)",
        spend="sum(spend)",
    )
    window = "OVER (PARTITION BY account_id ORDER BY period_start)"
    return extend(
        period_totals,
        topup_to_date=f"sum(topup) {window}",
        spend_to_date=f"sum(spend) {window}",
    )


def topup_account_match(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Match the manually entered account name on each top-up request to the ad accounts."""
    workspace = Workspace(spark, landing, **options)
    accounts = workspace.golden(SOCIAL_ACCOUNTS)
    exact_names = project(accounts, account_name="name", is_exact="true").distinct()
    matched = with_matched_account(workspace.golden(TOPUP_APPROVALS), accounts)
    return project(
        lookup(matched, exact_names, "account_name"),
        *("request_no", "account_name", "account_id", "match_count"),
        is_exact="is_exact IS NOT NULL",
    )


def topup_vs_spend(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Reconcile approved top-ups with actual spend per ad account and funding period."""
    workspace = Workspace(spark, landing, **options)
    tables = map(workspace.golden, (TOPUP_APPROVALS, SOCIAL_ACCOUNTS, SOCIAL_INSIGHTS))
    return compute_funding_balance(*tables, workspace.settings)

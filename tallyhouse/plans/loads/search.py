"""Load accounts and daily ad metrics from the search ad network's nested report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import from_millionths, whole_number
from tallyhouse.functions.times import parse_iso_date
from tallyhouse.functions.urls import extract_query_param
from tallyhouse.operators.frames import (
    stringify_columns,
    convert_columns,
    passthrough_columns,
    extend,
    project,
)
from tallyhouse.operators.merge import SEQ
from tallyhouse.plans.loads.listings import deduplicate_listings
from tallyhouse.plans.workspace import Load, Workspace, quarantine_where
from tallyhouse.settings import Settings
from tallyhouse.sinks.upsert import MergeRule
from tallyhouse.sources.feeds import SEARCH_ACCOUNT_RECORDS, SEARCH_INSIGHT_RECORDS
from tallyhouse.sources.report_rows import flatten

# The path of each column in the network's report rows.
ACCOUNT_PATHS = {
    "id": "customer_client.id",
    "name": "customer_client.descriptive_name",
    "currency": "customer_client.currency_code",
    "time_zone": "customer_client.time_zone",
    "is_manager": "customer_client.manager",
    "is_test_account": "customer_client.test_account",
    "status": "customer_client.status",
    "level": "customer_client.level",
    "client_customer": "customer_client.client_customer",
    "team": "team",
    "mcc_id": "mcc_id",
}
INSIGHT_PATHS = {
    "ad_id": "ad_group_ad.ad.id",
    "date": "segments.date",
    "account_id": "account_id",
    "campaign_id": "campaign.id",
    "campaign_name": "campaign.name",
    "adset_id": "ad_group.id",
    "adset_name": "ad_group.name",
    "ad_name": "ad_group_ad.ad.name",
    "ad_type": "ad_group_ad.ad.type",
    "final_urls": "ad_group_ad.ad.final_urls",
    "cost_micros": "metrics.cost_micros",
    "clicks": "metrics.clicks",
    "conversions": "metrics.conversions",
    "average_cpm": "metrics.average_cpm",
    "average_cpe": "metrics.average_cpe",
    "average_cpc": "metrics.average_cpc",
    "average_time_on_site": "metrics.average_time_on_site",
}
_IS_KEY_MISSING = f"({INSIGHT_PATHS['ad_id']} IS NULL OR {parse_iso_date(INSIGHT_PATHS['date'])} IS NULL)"


def _flatten_accounts(records: DataFrame, flags_as_numbers: bool = False) -> DataFrame:
    paths = {**passthrough_columns("seq", "fetched_at"), **ACCOUNT_PATHS}
    return flatten(records, paths, flags_as_numbers).filter("id IS NOT NULL")


def typed_accounts(records: DataFrame, settings: Settings) -> DataFrame:
    deduplicated_df = deduplicate_listings(
        _flatten_accounts(records, flags_as_numbers=True), "id"
    ).drop("fetched_at")
    return extend(
        deduplicated_df.withColumnRenamed("seq", SEQ),
        mcc_id=whole_number("replace(mcc_id, '-')"),
    )


def raw_accounts(records: DataFrame, settings: Settings) -> DataFrame:
    return stringify_columns(
        _flatten_accounts(records).withColumnRenamed("seq", SEQ), keep=[SEQ]
    )


def _flatten_insights(records: DataFrame) -> DataFrame:
    valid_df = records.filter(f"NOT {_IS_KEY_MISSING}")
    return extend(
        flatten(valid_df, {**INSIGHT_PATHS, SEQ: "seq"}), day=parse_iso_date("date")
    )


def typed_insights(records: DataFrame, settings: Settings) -> DataFrame:
    first_url = "get(final_urls, 0)"
    return project(
        _flatten_insights(records),
        SEQ,
        "ad_id",
        date="day",
        **passthrough_columns(
            "account_id", "campaign_id", "campaign_name", "adset_id", "adset_name"
        ),
        **passthrough_columns("ad_name", "ad_type"),
        final_urls=first_url,
        utm_source=extract_query_param(first_url, "utm_source"),
        spend=from_millionths("cost_micros"),
        **passthrough_columns("clicks", "conversions"),
        **convert_columns(from_millionths, "average_cpm", "average_cpe", "average_cpc"),
        average_time_on_site="average_time_on_site",
    )


SEARCH_ACCOUNTS = Load(
    name="gg_ad_accounts",
    feed=SEARCH_ACCOUNT_RECORDS,
    typed=typed_accounts,
    golden=MergeRule(["id"]),
    as_delivered=raw_accounts,
    raw=MergeRule(["id", "team"]),
    unusable=quarantine_where(f"{ACCOUNT_PATHS['id']} IS NULL"),
)
SEARCH_INSIGHTS = Load(
    name="gg_ad_insights",
    feed=SEARCH_INSIGHT_RECORDS,
    typed=typed_insights,
    golden=MergeRule(["ad_id", "date"], partition_by="date"),
    as_delivered=lambda records, _: stringify_columns(
        _flatten_insights(records), keep=[SEQ, "day"]
    ),
    raw=MergeRule(["ad_id", "date", "day"], partition_by="day"),
    unusable=quarantine_where(_IS_KEY_MISSING),
    reported=["ad_id", "date", "account_id", "spend"],
    dated_by=INSIGHT_PATHS["date"],
)


def gg_accounts_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load search-ad accounts, assigning each to the first team that lists it."""
    return Workspace(spark, landing, **options).run_load(SEARCH_ACCOUNTS)


def gg_insights_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load daily search-ad metrics, converting costs from micros and extracting the UTM source."""
    return Workspace(spark, landing, **options).run_load(SEARCH_INSIGHTS)

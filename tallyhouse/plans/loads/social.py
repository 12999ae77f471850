"""Loads for the social ad network: accounts, daily ad metrics and the pages teams can access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.nested import action_value, json_at
from tallyhouse.functions.numbers import number
from tallyhouse.functions.sql import code_to_label
from tallyhouse.functions.times import parse_iso_date
from tallyhouse.operators.frames import (
    stringify_columns,
    convert_columns,
    passthrough_columns,
    extend,
    project,
)
from tallyhouse.operators.merge import SEQ
from tallyhouse.plans.loads.listings import (
    LISTED_AT,
    deduplicate_listings,
    build_listing_merge_rule,
)
from tallyhouse.plans.workspace import Load, Workspace, quarantine_where
from tallyhouse.settings import Settings
from tallyhouse.sinks.upsert import MergeRule
from tallyhouse.sources.feeds import (
    PAGE_RESPONSES,
    SOCIAL_ACCOUNT_RECORDS,
    SOCIAL_INSIGHT_RECORDS,
)
from tallyhouse.sources.responses import (
    DATA_LIST_OR_SINGLE_RECORD,
    failed_responses,
    record_text_columns,
    extract_records,
)

# The network's account status codes.
ACCOUNT_STATUS_NAMES = {
    1: "ACTIVE",
    2: "DISABLED",
    3: "UNSETTLED",
    7: "PENDING_RISK_REVIEW",
    8: "PENDING_SETTLEMENT",
    9: "IN_GRACE_PERIOD",
    100: "PENDING_CLOSURE",
    101: "CLOSED",
    201: "ANY_ACTIVE",
    202: "ANY_CLOSED",
}
ACTIVE_ACCOUNT_STATUSES = (1, 3)
UNLISTED_ACCOUNT_STATUS = -1

# Maps each golden column to the network's action type.
ACTION_TYPES = {
    "page_engagement": "page_engagement",
    "landing_page_view": "landing_page_view",
    "page_like": "like",
    "post_reaction": "post_reaction",
    "link_click": "link_click",
    "post_share": "post",
    "post_comment": "comment",
    "messaging_first_reply": "onsite_conversion.messaging_first_reply",
    "total_messaging_connection": "onsite_conversion.total_messaging_connection",
    "fb_pixel_complete_registration": "offsite_conversion.fb_pixel_complete_registration",
}
VIDEO_METRICS = (
    "video_play",
    "video_avg_time_watched",
    *(f"video_p{percent}_watched" for percent in (25, 50, 75, 95, 100)),
)


def typed_insights(records: DataFrame, settings: Settings) -> DataFrame:
    """Keep records with a valid date and positive spend; flatten actions into numeric columns."""
    action_metrics = {
        **{
            name: action_value("actions", action)
            for name, action in ACTION_TYPES.items()
        },
        "website_ctr": action_value("website_ctr", "link_click"),
        **{
            name: action_value(f"{name}_actions", "video_view")
            for name in VIDEO_METRICS
        },
    }
    filtered = records.filter(
        f"{number('spend')} > 0 AND {parse_iso_date('date_start')} IS NOT NULL"
    )
    return project(
        extend(filtered, **action_metrics),
        "ad_id",
        date=parse_iso_date("date_start"),
        **passthrough_columns(
            "account_id",
            "team",
            "campaign_id",
            "campaign_name",
            "adset_id",
            "adset_name",
        ),
        **passthrough_columns("ad_name", "objective", "optimization_goal"),
        **convert_columns(
            number, "spend", "reach", "clicks", "impressions", "unique_clicks"
        ),
        **convert_columns(number, "frequency", *action_metrics),
        **{SEQ: "seq"},
    )


def raw_insights(records: DataFrame, settings: Settings) -> DataFrame:
    dated = extend(records, day=parse_iso_date("date_start")).filter("day IS NOT NULL")
    return stringify_columns(dated.withColumnRenamed("seq", SEQ), keep=[SEQ, "day"])


def typed_accounts(records: DataFrame, settings: Settings) -> DataFrame:
    return project(
        deduplicate_listings(records, "id"),
        **passthrough_columns(
            "id", "team", "name", "currency", "balance", "disable_reason"
        ),
        timezone="timezone_offset_hours_utc",
        user_tasks="user_tasks",
        listed_status="account_status",
        **{LISTED_AT: "fetched_at", SEQ: "seq"},
    )


def mark_lost_accounts(merged: DataFrame) -> DataFrame:
    """Set `UNLISTED_ACCOUNT_STATUS` on accounts that are no longer listed, and add status names.

    The source status is preserved in `listed_status`, so it is restored if the account reappears.
    """
    status_expr = f"if(is_listed, listed_status, {UNLISTED_ACCOUNT_STATUS})"
    leading_columns = ("id", "team", "name", "currency", "balance")
    return merged.drop("account_status", "status_name").selectExpr(
        *leading_columns,
        f"{status_expr} AS account_status",
        f"{code_to_label(status_expr, ACCOUNT_STATUS_NAMES)} AS status_name",
        f"* EXCEPT (is_listed, {', '.join(leading_columns)})",
    )


def _parse_page_records(responses: DataFrame) -> DataFrame:
    """Parse page records, dropping the access token so that it is never written to a table."""
    return project(
        extract_records(responses, DATA_LIST_OR_SINGLE_RECORD),
        "team",
        SEQ,
        **record_text_columns(["id", "name", "category"]),
        tasks=json_at("record", "tasks"),
        has_access_token="members['access_token'] IS NOT NULL",
    )


def typed_pages(responses: DataFrame, settings: Settings) -> DataFrame:
    renames = {"id": "page_id", "name": "page_name", "tasks": "user_tasks"}
    return _parse_page_records(responses).withColumnsRenamed(renames)


SOCIAL_INSIGHTS = Load(
    name="fb_ad_insights",
    feed=SOCIAL_INSIGHT_RECORDS,
    typed=typed_insights,
    golden=MergeRule(["ad_id", "date"], partition_by="date"),
    as_delivered=raw_insights,
    raw=MergeRule(["ad_id", "date_start", "day"], partition_by="day"),
    unusable=quarantine_where(
        f"ad_id IS NULL OR {parse_iso_date('date_start')} IS NULL"
    ),
    reported=[
        "ad_id",
        "date",
        "account_id",
        "spend",
        "campaign_name",
        "adset_name",
        "ad_name",
    ],
    dated_by="date_start",
)
SOCIAL_ACCOUNTS = Load(
    name="fb_ad_accounts",
    feed=SOCIAL_ACCOUNT_RECORDS,
    typed=typed_accounts,
    golden=build_listing_merge_rule(
        ["id"], mark_lost_accounts, helpers=["listed_status"]
    ),
    as_delivered=lambda records, _: stringify_columns(
        records.withColumnRenamed("seq", SEQ), keep=[SEQ]
    ),
    raw=MergeRule(["id", "team"]),
    unusable=quarantine_where("id IS NULL"),
)
PAGES = Load(
    name="fb_pages",
    feed=PAGE_RESPONSES,
    typed=typed_pages,
    golden=MergeRule(["team", "page_id"], greatest=["has_access_token"]),
    as_delivered=lambda responses, _: stringify_columns(
        _parse_page_records(responses), keep=[SEQ]
    ),
    raw=MergeRule(["id", "team"]),
    unusable=failed_responses,
)


def fb_insights_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load daily social-ad metrics. Restated values overwrite earlier ones and are never summed."""
    return Workspace(spark, landing, **options).run_load(SOCIAL_INSIGHTS)


def fb_accounts_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load social-ad accounts with their owning team, and flag those no team can still access."""
    return Workspace(spark, landing, **options).run_load(SOCIAL_ACCOUNTS)


def fb_pages_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load the pages each team can access, replacing the access token with a presence flag."""
    return Workspace(spark, landing, **options).run_load(PAGES)

"""Landed feeds and their declared schemas.

The landing directory has one Parquet file or directory, `<feed>.parquet`, per feed. Every row has
`seq`, its landing order (identical for duplicate deliveries), and `fetched_at`, the UTC start time
of the run that fetched it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Feed:
    name: str
    columns: str

    @property
    def schema(self) -> str:
        return f"seq bigint, fetched_at timestamp_ntz, {self.columns}"

    def path(self, landing: str) -> str:
        return f"{landing}/{self.name}.parquet"

    def pattern(self, landing: str) -> str:
        """Return the path as a glob, so streaming reads accept either a file or a directory."""
        return f"{landing}/{{{self.name}}}.parquet"

    def read(self, spark: SparkSession, landing: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(landing))

    def faults(self, spark: SparkSession, landing: str) -> list[str]:
        """Return schema validation errors for the landed files. Extra columns are allowed."""
        try:
            actual_types = dict(spark.read.parquet(self.path(landing)).dtypes)
        except AnalysisException:
            return [f"{self.name}: no Parquet data at {self.path(landing)}"]
        expected_types = {
            c.name: c.dataType.simpleString() for c in StructType.fromDDL(self.schema)
        }
        return [
            f"{self.name}.{name}: expected {data_type}, found {actual_types.get(name, 'nothing')}"
            for name, data_type in expected_types.items()
            if actual_types.get(name) != data_type
        ]


def get_feed_by_name(name: str, feeds: Iterable[Feed]) -> Feed:
    feeds_by_name = {feed.name: feed for feed in feeds}
    if name not in feeds_by_name:
        raise ValueError(
            f"no feed {name!r} here; choose from {', '.join(feeds_by_name)}"
        )
    return feeds_by_name[name]


def validate_landing(spark: SparkSession, landing: str, feeds: Iterable[Feed]) -> None:
    """Raise a single error listing all missing feeds and schema mismatches, if there are any."""
    if errors := [error for feed in feeds for error in feed.faults(spark, landing)]:
        raise ValueError("the landing folder is not as declared:\n" + "\n".join(errors))


_ACTIONS_TYPE = "array<struct<action_type: string, value: string>>"
_SHEET_PULL_SCHEMA = "sheet string, record_id string, fields string"

ORDER_RECORDS = Feed(
    "pos_order_records",
    """shop_id string, id string, status int, sub_status string, status_name string,
    order_currency string, account string, order_sources string, order_sources_name string,
    p_utm_source string, pke_mkter string, note string, returned_reason_name string,
    bill_full_name string, bill_phone_number string, warehouse_id string,
    assigning_seller_id string, assigning_care_id string, partner_account string,
    partner_name string, items_length int, total_quantity int,
    cod string, transfer_money string, fee_marketplace string, total_price string,
    total_price_after_sub_discount string, total_discount string, partner_fee string,
    money_to_collect string, prepaid string, customer_pay_fee string,
    inserted_at string, updated_at string, time_assign_care string, time_assign_seller string,
    time_send_partner string, first_delivery_at string,
    partner struct<extend_code: string, partner_name: string, first_delivery_at: string>,
    warehouse_info struct<name: string>,
    shipping_address struct<province_id: string, full_address: string>,
    marketer struct<fb_id: string, email: string, name: string>,
    tags array<struct<id: bigint>>,
    histories array<struct<status: struct<old: int, new: int>, updated_at: string>>,
    creator string, customer string, items string, status_history string,
    assigning_seller string, assigning_care string""",
)
SOURCE_RECORDS = Feed(
    "pos_source_records",
    """shop_id string, id string, name string, custom_id string, link_source_id string,
    parent_id string, project_id string, inserted_at string, updated_at string""",
)
TAG_RESPONSES = Feed("pos_tag_responses", "shop_id string, body string")

SOCIAL_INSIGHT_RECORDS = Feed(
    "fb_insight_records",
    f"""team string, account_id string, campaign_id string, campaign_name string,
    adset_id string, adset_name string, ad_id string, ad_name string, objective string,
    optimization_goal string, date_start string, date_stop string, spend string, reach string,
    clicks string, impressions string, unique_clicks string, frequency string,
    actions {_ACTIONS_TYPE}, website_ctr {_ACTIONS_TYPE},
    video_play_actions {_ACTIONS_TYPE}, video_avg_time_watched_actions {_ACTIONS_TYPE},
    video_p25_watched_actions {_ACTIONS_TYPE}, video_p50_watched_actions {_ACTIONS_TYPE},
    video_p75_watched_actions {_ACTIONS_TYPE}, video_p95_watched_actions {_ACTIONS_TYPE},
    video_p100_watched_actions {_ACTIONS_TYPE}""",
)
SOCIAL_ACCOUNT_RECORDS = Feed(
    "fb_account_records",
    """team string, id string, name string, currency string, balance string, account_status int,
    disable_reason int, timezone_offset_hours_utc double, user_tasks array<string>""",
)
LOOKUP_RESPONSES = Feed("fb_lookup_responses", "team string, kind string, body string")
PAGE_RESPONSES = Feed("fb_page_responses", "team string, body string")
POST_RECORDS = Feed(
    "fb_post_records",
    "id string, message string, call_to_action struct<value: struct<link: string>>",
)

SEARCH_ACCOUNT_RECORDS = Feed(
    "gg_account_records",
    """team string, mcc_id string,
    customer_client struct<id: bigint, descriptive_name: string, currency_code: string,
        time_zone: string, manager: boolean, test_account: boolean, status: string, level: int,
        client_customer: string>""",
)
SEARCH_INSIGHT_RECORDS = Feed(
    "gg_insight_records",
    """account_id string,
    campaign struct<id: bigint, name: string>,
    ad_group struct<id: bigint, name: string>,
    ad_group_ad struct<
        ad: struct<id: bigint, name: string, type: string, final_urls: array<string>>>,
    segments struct<date: string>,
    metrics struct<cost_micros: bigint, clicks: bigint, conversions: double, average_cpm: double,
        average_cpe: double, average_cpc: double, average_time_on_site: double>""",
)

SETUP_SHEETS = Feed("setup_sheets", _SHEET_PULL_SCHEMA)
WORK_SHEETS = Feed("work_sheets", _SHEET_PULL_SCHEMA)

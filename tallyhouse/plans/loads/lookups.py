"""Load social-ad objects that are looked up by ID: campaigns, ad sets, ads and creatives."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.nested import json_at, text_at, valid_json
from tallyhouse.functions.numbers import number
from tallyhouse.functions.sql import literal
from tallyhouse.functions.text import ensure_prefix
from tallyhouse.functions.times import iso_time
from tallyhouse.functions.urls import extract_utm_params
from tallyhouse.operators.frames import convert_columns, extend, project
from tallyhouse.operators.merge import SEQ
from tallyhouse.plans.workspace import Load, Workspace
from tallyhouse.settings import Settings
from tallyhouse.sinks.upsert import MergeRule
from tallyhouse.sources.feeds import LOOKUP_RESPONSES
from tallyhouse.sources.responses import (
    RECORDS_KEYED_BY_ID,
    failed_responses,
    record_text_columns,
    extract_records,
)

BUDGET_FIELDS = ("daily_budget", "lifetime_budget", "budget_remaining")
TIMESTAMP_FIELDS = ("created_time", "updated_time")


def _build_lookup_load(
    name: str,
    kind: str,
    fields: Sequence[str],
    transform: Callable[[DataFrame, str], DataFrame],
) -> Load:
    """Build a load that stores raw `fields` as strings and derives golden rows with `transform`."""

    def to_raw(responses: DataFrame, settings: Settings) -> DataFrame:
        records = extract_records(
            responses.filter(f"kind = {literal(kind)}"), RECORDS_KEYED_BY_ID
        )
        id_name_columns = {
            f"{kind}_id": "members['id']",
            f"{kind}_name": "members['name']",
        }
        return project(
            records, SEQ, **id_name_columns, team="team", **record_text_columns(fields)
        )

    def to_typed(responses: DataFrame, settings: Settings) -> DataFrame:
        objects = to_raw(responses, settings)
        return transform(
            extend(objects, account_id=ensure_prefix("account_id", "act_")), kind
        )

    def get_failed_responses(responses: DataFrame) -> DataFrame:
        return failed_responses(responses.filter(f"kind = {literal(kind)}"))

    rule = MergeRule([f"{kind}_id"])
    return Load(
        name, LOOKUP_RESPONSES, to_typed, rule, to_raw, rule, get_failed_responses
    )


def _with_utc_times(objects: DataFrame, kind: str) -> DataFrame:
    renames = {
        "created_time": "created_time_utc",
        "updated_time": f"{kind}_last_updated_time_utc",
    }
    return extend(
        objects, **convert_columns(iso_time, *TIMESTAMP_FIELDS)
    ).withColumnsRenamed(renames)


def _with_budgets(objects: DataFrame, kind: str) -> DataFrame:
    return _with_utc_times(
        extend(objects, **convert_columns(number, *BUDGET_FIELDS)), kind
    )


def _with_creative_id(ads: DataFrame, kind: str) -> DataFrame:
    flattened_df = extend(ads, creative=text_at("creative", "id"))
    return _with_utc_times(
        flattened_df.withColumnRenamed("creative", "creative_id"), kind
    )


def _with_landing_link(creatives: DataFrame, kind: str) -> DataFrame:
    """Add the story's call-to-action link, falling back to the first link in the asset feed."""

    def extract_cta_link(field: str) -> str:
        return text_at("story", field, "call_to_action", "value", "link")

    specs_df = project(
        creatives,
        "* EXCEPT (object_story_spec, asset_feed_spec)",
        story=valid_json("object_story_spec"),
        feed_links=json_at(valid_json("asset_feed_spec"), "link_urls"),
    )
    has_link_data = f"size(json_object_keys({json_at('story', 'link_data')})) > 0"
    story_link = f"if({has_link_data}, {extract_cta_link('link_data')}, {extract_cta_link('video_data')})"
    linked_df = project(
        extend(specs_df, story_link=story_link),
        "* EXCEPT (story, story_link, feed_links)",
        link=f"if(story_link != '', story_link, {text_at('feed_links', 0, 'website_url')})",
        object_type="""CASE WHEN story_link != '' THEN 'object_story_spec'
                            WHEN json_array_length(feed_links) > 0 THEN 'asset_feed_spec' END""",
    )
    return extend(linked_df, **extract_utm_params("link"))


CAMPAIGNS = _build_lookup_load(
    "fb_ad_campaigns",
    "campaign",
    ["account_id", "objective", "status", *BUDGET_FIELDS, *TIMESTAMP_FIELDS],
    _with_budgets,
)
ADSETS = _build_lookup_load(
    "fb_ad_adsets",
    "adset",
    [
        "account_id",
        "campaign_id",
        "optimization_goal",
        "status",
        *BUDGET_FIELDS,
        *TIMESTAMP_FIELDS,
    ],
    _with_budgets,
)
ADS = _build_lookup_load(
    "fb_ad_ads",
    "ad",
    ["status", "account_id", "campaign_id", "adset_id", "creative", *TIMESTAMP_FIELDS],
    _with_creative_id,
)
CREATIVES = _build_lookup_load(
    "fb_ad_creatives",
    "creative",
    [
        "account_id",
        "status",
        "actor_id",
        "call_to_action_type",
        "object_story_id",
        "object_story_spec",
        "asset_feed_spec",
    ],
    _with_landing_link,
)


def fb_campaigns_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load campaigns, with numeric budgets and UTC timestamps."""
    return Workspace(spark, landing, **options).run_load(CAMPAIGNS)


def fb_adsets_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load ad sets, with numeric budgets and UTC timestamps."""
    return Workspace(spark, landing, **options).run_load(ADSETS)


def fb_ads_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load ads, with their account, campaign, ad set and creative IDs."""
    return Workspace(spark, landing, **options).run_load(ADS)


def fb_creatives_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load creatives, with their landing link and its four UTM parameters."""
    return Workspace(spark, landing, **options).run_load(CREATIVES)

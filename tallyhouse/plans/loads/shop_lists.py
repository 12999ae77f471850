"""Loads for each shop's point-of-sale (POS) reference data: order sources and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.nested import objects_at, text_at
from tallyhouse.functions.numbers import whole_number
from tallyhouse.functions.text import null_if, stripped, without_fraction
from tallyhouse.functions.times import iso_time
from tallyhouse.operators.frames import (
    stringify_columns,
    create_literal_df,
    convert_columns,
    extend,
    project,
)
from tallyhouse.operators.merge import SEQ, WAS_STORED
from tallyhouse.plans.loads.listings import LISTED_AT, build_listing_merge_rule
from tallyhouse.plans.workspace import Load, Workspace
from tallyhouse.settings import Settings
from tallyhouse.sinks.upsert import MergeRule
from tallyhouse.sources.feeds import SOURCE_RECORDS, TAG_RESPONSES
from tallyhouse.sources.responses import (
    DATA_LIST,
    failed_responses,
    record_text_columns,
    extract_records,
)

LIVE, REMOVED = 0, -1

# Placeholder sources shared by all shops. Staff select them for an order without a source, a
# tracking link without a source, or an advertised page that is not linked to the POS.
PLACEHOLDER_SHOP = "*"
PLACEHOLDER_SOURCES = {
    "-403": "Đơn hàng không có nguồn đơn",
    "-404": "Đã có dòng trên bảng UTM nhưng chưa chọn nguồn đơn",
    "-405": "Page chạy quảng cáo chưa được link vào POS",
}
SOURCE_KEY = {"shop_id": stripped("shop_id"), "id": stripped(without_fraction("id"))}


def typed_sources(records: DataFrame, settings: Settings) -> DataFrame:
    normalized = extend(
        records, **convert_columns(without_fraction, "link_source_id", "parent_id")
    )
    return project(
        normalized,
        **SOURCE_KEY,
        **convert_columns(
            stripped, "name", "custom_id", "link_source_id", "parent_id", "project_id"
        ),
        **convert_columns(
            lambda expr: iso_time(stripped(expr)), "inserted_at", "updated_at"
        ),
        **{LISTED_AT: "fetched_at", SEQ: "seq"},
    )


def flag_removed_sources(merged: DataFrame) -> DataFrame:
    """Flag sources that are no longer listed, and add the placeholders on the initial load."""
    # Only placeholders have a null sequence, since they have no source record.
    flag_expr = f"if(is_listed OR {SEQ} IS NULL, {LIVE}, {REMOVED})"
    flagged = extend(merged, updated_flag=flag_expr).drop("is_listed")
    if WAS_STORED in merged.columns:
        return flagged
    placeholders = [
        {
            "shop_id": PLACEHOLDER_SHOP,
            "id": source_id,
            "name": name,
            "updated_flag": LIVE,
        }
        for source_id, name in PLACEHOLDER_SOURCES.items()
    ]
    return flagged.unionByName(
        create_literal_df(merged.sparkSession, placeholders), allowMissingColumns=True
    )


def typed_tags(responses: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per tag and group; a tag without groups gets one row with a null group."""
    tags = extract_records(responses, DATA_LIST, need_id=False)
    exploded = tags.selectExpr(
        "*",
        f"posexplode_outer({objects_at('record', 'groups')}) AS (group_position, tag_group)",
    )
    return project(
        exploded,
        "shop_id",
        tag_id=whole_number("members['id']"),
        group_id=whole_number(text_at("tag_group", "id")),
        tag_name=null_if("members['name']", "nan"),
        group_name=null_if(text_at("tag_group", "name"), "nan"),
        **{SEQ: f"struct({SEQ}.*, group_position)"},
    )


def raw_tags(responses: DataFrame, settings: Settings) -> DataFrame:
    tags = extract_records(responses, DATA_LIST, need_id=False)
    return project(
        tags, "shop_id", SEQ, **record_text_columns(["id", "name", "groups"])
    )


SOURCES = Load(
    name="pos_order_sources",
    feed=SOURCE_RECORDS,
    typed=typed_sources,
    golden=build_listing_merge_rule(["shop_id", "id"], flag_removed_sources),
    as_delivered=lambda records, _: stringify_columns(
        records.withColumnRenamed("seq", SEQ), keep=[SEQ]
    ),
    raw=MergeRule(["id", "shop_id"]),
)
TAGS = Load(
    name="pos_tags",
    feed=TAG_RESPONSES,
    typed=typed_tags,
    golden=MergeRule(["shop_id", "tag_id", "group_id"]),
    as_delivered=raw_tags,
    raw=MergeRule(["id", "shop_id"]),
    unusable=failed_responses,
)


def pos_sources_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load order sources with normalized ids. Soft-delete removed ones, as old orders use them."""
    return Workspace(spark, landing, **options).run_load(SOURCES)


def pos_tags_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load order tags: one row per shop, tag and tag group."""
    return Workspace(spark, landing, **options).run_load(TAGS)

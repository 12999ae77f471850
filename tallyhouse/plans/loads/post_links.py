"""Backfill landing links for creatives that lack one because they promote an existing page post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.urls import UTM_NAMES, extract_last_url, extract_utm_params
from tallyhouse.operators.frames import project
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import SEQ, get_latest_rows
from tallyhouse.plans.loads.lookups import CREATIVES
from tallyhouse.plans.worklists import POST_LINK_TABLES, find_creatives_without_link
from tallyhouse.plans.workspace import Workspace
from tallyhouse.session import materialize
from tallyhouse.sinks.upsert import upsert
from tallyhouse.sources.feeds import POST_RECORDS

_MAX_POSITION = 2**31 - 1


def build_post_link_records(creatives: DataFrame, posts: DataFrame) -> DataFrame:
    """Build the six link columns for each creative with a fetched post, using the latest fetch.

    The records are sequenced immediately after the creative's latest lookup, so reloading that
    lookup does not overwrite them, but a later lookup can.
    """
    link = f"coalesce(nullif(call_to_action.value.link, ''), {extract_last_url('message')})"
    post_links_df = project(posts, "seq", object_story_id="id", link=link)
    latest_links_df = get_latest_rows(post_links_df, ["object_story_id"], "seq")
    creative_keys_df = creatives.selectExpr("creative_id", "object_story_id", SEQ)
    return project(
        lookup(creative_keys_df, latest_links_df, "object_story_id", "inner"),
        "creative_id",
        "link",
        object_type="'page_post'",
        **extract_utm_params("link"),
        **{SEQ: f"struct({SEQ}.seq, {_MAX_POSITION} AS position)"},
    )


def _get_pending_links(workspace: Workspace) -> DataFrame:
    unlinked_creatives_df = find_creatives_without_link(
        *map(workspace.golden, POST_LINK_TABLES)
    )
    return build_post_link_records(
        unlinked_creatives_df, workspace.landed(POST_RECORDS)
    )


def get_linked_creatives(workspace: Workspace) -> DataFrame:
    """Return golden creatives with post links; a trial run merges the links without saving them."""
    creatives = workspace.golden(CREATIVES)
    if not workspace.is_trial:
        return creatives
    return CREATIVES.golden.apply(_get_pending_links(workspace), creatives)


def fb_post_links_fill(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Fill missing landing links and UTM parameters of golden creatives from their page posts."""
    workspace = Workspace(spark, landing, **options)
    if workspace.is_trial:
        workspace.load_golden(CREATIVES, workspace.landed(CREATIVES.feed))
    links_df = materialize(_get_pending_links(workspace))
    upsert(workspace.golden_table(CREATIVES), links_df, CREATIVES.golden)
    return workspace.golden(CREATIVES).selectExpr(
        "creative_id", "creative_name", "actor_id", "link", "object_type", *UTM_NAMES
    )

"""Feeds that arrive as full listings: all rows that share a `fetched_at` are one listing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.merge import first_rows
from tallyhouse.sinks.upsert import MergeRule

LISTED_AT = "listed_at"
REMOVED_AT = "removed_at"

RemovalMarker = Callable[[DataFrame], DataFrame]
"""Converts the `is_listed` column of merged rows to a table-specific soft-delete marker."""


def deduplicate_listings(records: DataFrame, key: str) -> DataFrame:
    """Keep the first record per key in each listing, so the first team to list a key owns it."""
    return first_rows(records, ["fetched_at", key], "seq")


def with_is_listed(merged_df: DataFrame) -> DataFrame:
    """Add `is_listed`, which indicates whether the row is present in the latest listing."""
    latest_listed_at = merged_df.selectExpr(f"max({LISTED_AT})").scalar()
    return merged_df.withColumn("is_listed", merged_df[LISTED_AT] == latest_listed_at)


def build_listing_merge_rule(
    key: Sequence[str], mark_removed: RemovalMarker, helpers: Sequence[str] = ()
) -> MergeRule:
    """Build a merge rule that soft-deletes rows missing from the latest listing."""
    return MergeRule(
        key,
        greatest=[LISTED_AT],
        helpers=[LISTED_AT, REMOVED_AT, *helpers],
        finish=lambda merged_df: mark_removed(
            with_is_listed(merged_df.drop(REMOVED_AT))
        ),
        whole=True,
    )

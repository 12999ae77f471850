"""Maintain a golden table from a stream, merging its records in Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import nullify_placeholders
from tallyhouse.operators.merge import fold
from tallyhouse.plans.refresh import get_load_by_table
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources.feeds import (
    SEARCH_ACCOUNT_RECORDS,
    SOCIAL_ACCOUNT_RECORDS,
    SOURCE_RECORDS,
)
from tallyhouse.streaming.follow import Pace, stream_feed

_SNAPSHOT_FEEDS = (SOURCE_RECORDS, SOCIAL_ACCOUNT_RECORDS, SEARCH_ACCOUNT_RECORDS)


def stream_golden_table(
    spark: SparkSession,
    landing: str,
    table: str = "source_owners",
    pace: Pace = Pace(),
    **options,
) -> DataFrame:
    """Incrementally update one golden table from its feed, and return it.

    The state holds each key's latest non-null values. A batch emits the merged rows for its keys
    without rereading earlier records, even for late data. The audit timestamp of a sheet row
    advances only when a value changes. Snapshot feeds are rejected because each snapshot must be
    loaded in full.
    """
    workspace = Workspace(spark, landing, **options)
    load = get_load_by_table(table)
    if load.feed in _SNAPSHOT_FEEDS:
        raise ValueError(
            f"{table} comes from full listings, which a stream could cut in two"
        )
    rule = load.golden

    def merge_records(records: DataFrame) -> DataFrame:
        typed_df = nullify_placeholders(load.typed(records, workspace.settings))
        return fold(typed_df, rule.key, rule.greatest)

    def process_batch(batch: DataFrame) -> None:
        workspace.upsert(workspace.golden_table(load), batch, rule)

    stream_feed(
        workspace, f"golden_{table}", load.feed, process_batch, pace, merge_records
    )
    return load.visible(workspace.golden(load))

"""Incrementally ingest a folder of JSON page files, parsing each file only once.

Spark's file source tracks processed files in its checkpoint. Files must appear atomically, for
example by a rename, and a refetched page needs a new file name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import quoted
from tallyhouse.operators.frames import aggregate, create_literal_df, create_empty_df
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.deliveries import select_feeds, name_broken_files
from tallyhouse.plans.workspace import Workspace
from tallyhouse.session import freeing_steps, materialize, run_concurrently
from tallyhouse.sinks.folders import Folder
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.page_files import (
    PageScan,
    find_empty_files,
    read_page_text,
    parse_pages,
)
from tallyhouse.streaming.follow import Pace, run_stream

_MAX_FILE_AGE = "36500d"
"""By default, a file stream ignores files more than a week older than the newest one."""
_FEW_REPEATS = 1_000_000
"""The maximum number of duplicate `seq` values to broadcast."""
_SUMMARY_SCHEMA = """source_table string, new_records bigint, value_count bigint, last_seq bigint,
    broken_files bigint, stored_records bigint"""


def stream_page_files(
    workspace: Workspace,
    name: str,
    feed: Feed,
    process_scan: Callable[[PageScan], None],
    multiline: bool = False,
    with_pages: bool = False,
) -> int:
    """Parse the feed's files not yet processed by stream `name` and pass them to `process_scan`.

    Record broken files in the quarantine and return how many of them are new.
    """
    spark = workspace.spark
    folder = f"{workspace.landing}/{feed.name}"
    if not any(Folder(spark, folder).entries()):
        return 0
    broken_counts = []

    def process_batch(lines: DataFrame) -> None:
        scan = parse_pages(
            lines, feed, required=["seq", "fetched_at"], with_pages=with_pages
        )
        process_scan(scan)
        broken_counts.append(
            name_broken_files(workspace, feed, scan.broken_files).taken
        )

    trigger_config = Pace()
    reader = spark.readStream.options(
        maxBytesPerTrigger=trigger_config.bytes_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    lines = read_page_text(reader, feed, folder, multiline)
    run_stream(workspace, f"{name}_{feed.name}", lines, process_batch, trigger_config)
    with freeing_steps():
        empty_files = materialize(find_empty_files(spark, feed, folder))
        return (
            sum(broken_counts)
            + name_broken_files(workspace, feed, empty_files).inserted
        )


def take_new_files(
    spark: SparkSession,
    landing: str,
    feeds: Sequence[str] = (),
    multiline: bool = False,
    **options,
) -> DataFrame:
    """Ingest unprocessed page files, store their deduplicated records, and return counts per feed.

    `landing` has one folder per feed; all are ingested unless `feeds` is given. Records are written
    to the warehouse's `landed` folder, which the loads use as their landing folder. An interrupted
    run is safe to retry: files are marked as processed only after their records are stored, and
    records whose `seq` already exists are skipped.
    """
    workspace = Workspace(spark, landing, **options)
    tasks = (
        partial(_ingest_feed, workspace, f, multiline)
        for f in select_feeds(spark, landing, feeds)
    )
    return create_literal_df(spark, run_concurrently(spark, tasks)).to(
        create_empty_df(spark, _SUMMARY_SCHEMA).schema
    )


def deduplicate_new_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one record for each `seq` that is not already in `stored`.

    Duplicates are detected by `seq` alone. If their keys are few enough to broadcast, only the
    records with those keys are shuffled.
    """
    stored_keys = stored.select("seq")

    def deduplicate(df: DataFrame) -> DataFrame:
        return lookup(df.dropDuplicates(["seq"]), stored_keys, "seq", "anti")

    key_counts = aggregate(
        records.select("seq").union(stored_keys), ["seq"], copies="count(*)"
    )
    duplicate_keys = materialize(key_counts.filter("copies > 1").select("seq"))
    if duplicate_keys.count() > _FEW_REPEATS:
        return deduplicate(records)
    duplicate_keys = duplicate_keys.hint("broadcast")
    unique_df, duplicates_df = (
        lookup(records, duplicate_keys, "seq", how) for how in ("anti", "semi")
    )
    return unique_df.unionByName(deduplicate(duplicates_df))


def _ingest_feed(
    workspace: Workspace, feed: Feed, multiline: bool
) -> dict[str, str | int | None]:
    spark = workspace.spark
    landed_path = f"{workspace.warehouse}/landed"
    if not any(Folder(spark, feed.path(landed_path)).entries()):
        create_empty_df(spark, feed.schema).write.parquet(
            feed.path(landed_path), "append"
        )
    batch_stats = []

    def append_records(scan: PageScan) -> None:
        non_null_count = " + ".join(
            f"int({quoted(name)} IS NOT NULL)" for name in scan.records.columns
        )
        counts_by_seq = aggregate(
            scan.records, ["seq"], values=f"max({non_null_count})"
        )
        stats = aggregate(
            counts_by_seq,
            [],
            records="count(*)",
            values="sum(values)",
            low="min(seq)",
            high="max(seq)",
        ).first()
        if stats.records:
            stored = feed.read(spark, landed_path).filter(
                f"seq >= {stats.low} AND seq <= {stats.high}"
            )
            deduplicate_new_records(scan.records, stored).write.parquet(
                feed.path(landed_path), "append"
            )
            batch_stats.append(stats)

    broken_count = stream_page_files(
        workspace, "intake", feed, append_records, multiline=multiline
    )
    return {
        "source_table": feed.name,
        "new_records": sum(stats.records for stats in batch_stats),
        "value_count": sum(stats["values"] for stats in batch_stats),
        "last_seq": max((stats.high for stats in batch_stats), default=None),
        "broken_files": broken_count,
        "stored_records": feed.read(spark, landed_path).count(),
    }

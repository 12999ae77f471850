"""Jobs that preview, land and load deliveries of JSON page files.

Each job records every file that it skips in the table `quarantine/<feed>_files`.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal, quoted
from tallyhouse.operators.frames import extend, project
from tallyhouse.operators.merge import SEQ
from tallyhouse.plans.loads.lookups import CREATIVES
from tallyhouse.plans.refresh import LINK_STEP, LOAD_JOBS, Job
from tallyhouse.plans.workspace import Load, Workspace
from tallyhouse.session import freeing_steps, run_concurrently, temporary_folder
from tallyhouse.sinks.folders import Folder
from tallyhouse.sinks.upsert import Counts, MergeRule
from tallyhouse.sources import feeds
from tallyhouse.sources.feeds import Feed, get_feed_by_name
from tallyhouse.sources.page_files import PAGE_FORMATS, PageScan, read_pages
from tallyhouse.sources.sheets import Cell, with_cells

log = logging.getLogger(__name__)

_KEY_COLUMNS = ("key_1", "key_2", "key_3")
_JSON_OPTIONS = "map('ignoreNullFields', 'false', 'timestampNTZFormat', \"yyyy-MM-dd'T'HH:mm:ss.SSSSSS\")"


def select_feeds(
    spark: SparkSession,
    landing: str,
    names: Sequence[str],
    choices: Collection[Feed] = PAGE_FORMATS,
) -> list[Feed]:
    """Return the named feeds, defaulting to all `choices` that have a folder in `landing`."""
    if names:
        return [get_feed_by_name(name, choices) for name in dict.fromkeys(names)]
    available = [
        get_feed_by_name(name, PAGE_FORMATS) for name in Folder(spark, landing).names()
    ]
    if not set(available) & set(choices):
        raise FileNotFoundError(f"no feed has a folder in {landing}")
    return [feed for feed in available if feed in choices]


def name_broken_files(workspace: Workspace, feed: Feed, files: DataFrame) -> Counts:
    """Upsert unreadable files into the feed's quarantine table, one row per file."""
    rule = MergeRule(["file"])
    quarantine = workspace.keyed("quarantine", f"{feed.name}_files", rule)
    counts = workspace.upsert(quarantine, extend(files, **{SEQ: "0"}), rule)
    if counts.inserted:
        log.warning(
            "left out %d unreadable files; see %s",
            counts.inserted,
            quarantine.folder.path,
        )
    return counts


def scan_files(
    workspace: Workspace, feed: Feed, folder: str, **read_options
) -> PageScan:
    scan = read_pages(workspace.spark, feed, folder, **read_options)
    name_broken_files(workspace, feed, scan.broken_files)
    return scan


def outline_order_pages(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Summarize each record in a folder of order pages, to check a delivery before loading it."""
    passthrough = ("seq", "shop_id", "id", "status", "cod", "note")
    columns = [*passthrough, "marketer", "tags", "histories"]
    workspace = Workspace(spark, landing, **options)
    return project(
        scan_files(workspace, feeds.ORDER_RECORDS, landing, columns=columns).records,
        *passthrough,
        marketer_id="marketer.fb_id",
        tag_count="array_size(tags)",
        history_count="array_size(histories)",
    )


def outline_insight_pages(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Summarize each record in a folder of social-ad insight pages."""
    passthrough = (
        "seq",
        "team",
        "account_id",
        "ad_id",
        "ad_name",
        "date_start",
        "spend",
    )
    workspace = Workspace(spark, landing, **options)
    columns = [*passthrough, "actions"]
    scan = scan_files(workspace, feeds.SOCIAL_INSIGHT_RECORDS, landing, columns=columns)
    return project(scan.records, *passthrough, action_count="array_size(actions)")


def outline_sheet_pages(spark: SparkSession, landing: str, **options) -> DataFrame:
    """List each row's field names and team in a folder of sheet pages, to help write a mapping."""
    scan = scan_files(Workspace(spark, landing, **options), feeds.WORK_SHEETS, landing)
    return project(
        with_cells(scan.records),
        *("seq", "sheet", "record_id"),
        field_names="sort_array(array_distinct(map_keys(cells)))",
        team=Cell("Team").value,
    )


def _land(workspace: Workspace, feed: Feed, folder: str, multiline: bool) -> DataFrame:
    scan = scan_files(workspace, feed, folder, multiline=multiline)
    if not scan.records.filter("seq IS NULL OR fetched_at IS NULL").isEmpty():
        raise ValueError(
            f"records in {folder} lack the seq or fetched_at that the fetcher adds"
        )
    scan.records.write.mode("append").parquet(feed.path(workspace.landing))
    return scan.broken_files


def land_page_files(
    spark: SparkSession,
    landing: str,
    feed: str,
    folder: str,
    multiline: bool = False,
    **options,
) -> DataFrame:
    """Append the records in JSON page files to a landed feed, and return the skipped files.

    Landing the same files twice is safe, as records with the same `seq` are counted once.
    """
    workspace = Workspace(spark, landing, **options)
    return _land(workspace, get_feed_by_name(feed, PAGE_FORMATS), folder, multiline)


def ingest_page_files(
    spark: SparkSession,
    landing: str,
    feeds: Sequence[str] = (),
    multiline: bool = False,
    **options,
) -> DataFrame:
    """Load page files directly into the raw and golden tables, and summarize the golden rows.

    `landing` has one folder per feed; all are loaded unless `feeds` is given. Creative links are
    populated from posts. The summary is for reconciliation with another system: each row has its
    `job`, its key as strings, its non-null value count and the full row as JSON.
    """
    selected_feeds = select_feeds(spark, landing, feeds)
    # Responses can contain access tokens, so the staged records are deleted when the job ends.
    with temporary_folder(spark, "landing") as staging_dir, freeing_steps():
        workspace = Workspace(spark, staging_dir, **options)
        ingest_tasks = (
            partial(_land, workspace, f, f"{landing}/{f.name}", multiline)
            for f in selected_feeds
        )
        run_concurrently(spark, ingest_tasks)

        def run_load(load: Load, job: Job) -> tuple[Load, DataFrame]:
            return load, _summarize_loaded_rows(
                job, load, job(spark, staging_dir, **workspace.options)
            )

        load_tasks = (
            partial(run_load, load, job)
            for load, job in LOAD_JOBS.items()
            if load.feed in selected_feeds
        )
        summaries = dict(run_concurrently(spark, load_tasks))
        if set(LINK_STEP.feeds) <= set(selected_feeds):
            summaries.update([run_load(CREATIVES, LINK_STEP.job)])
    return reduce(DataFrame.union, summaries.values())


def _summarize_loaded_rows(job: Job, load: Load, df: DataFrame) -> DataFrame:
    keys = [*map(quoted, load.golden.key), *["NULL"] * len(_KEY_COLUMNS)]
    return project(
        df,
        job=literal(job.__name__),
        **{name: f"string({key})" for name, key in zip(_KEY_COLUMNS, keys)},
        value_count=" + ".join(
            f"int({quoted(name)} IS NOT NULL)" for name in df.columns
        ),
        row_json=f"to_json(struct(*), {_JSON_OPTIONS})",
    )

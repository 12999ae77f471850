"""Completeness checks and safe soft deletes for paginated listings.

A regular load treats a row missing from the latest listing as deleted, so one missing page would
remove active order sources or ad accounts. These jobs report missing pages, and soft-delete a row
only when complete listings confirm its removal.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal
from tallyhouse.functions.text import null_if
from tallyhouse.operators.frames import aggregate, extend, create_empty_df, project
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import SEQ
from tallyhouse.operators.page_gaps import LISTING_KEY, detect_page_gaps
from tallyhouse.plans.deliveries import select_feeds, scan_files
from tallyhouse.plans.loads.listings import LISTED_AT, REMOVED_AT, RemovalMarker
from tallyhouse.plans.loads.shop_lists import SOURCE_KEY, SOURCES, flag_removed_sources
from tallyhouse.plans.loads.social import SOCIAL_ACCOUNTS, mark_lost_accounts
from tallyhouse.plans.workspace import Load, Workspace
from tallyhouse.session import freeing_steps, materialize, run_concurrently
from tallyhouse.sinks.upsert import MergeRule
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.page_files import PAGE_FORMATS, PageScan, parse_pages
from tallyhouse.streaming.files import stream_page_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ListedTable:
    load: Load
    key: Mapping[str, str]
    """Maps each golden key column to the SQL expression that derives it from a landing record."""
    mark: RemovalMarker
    mark_column: str

    @property
    def tenant(self) -> str:
        return PAGE_FORMATS[self.load.feed].tenant


LISTED_TABLES = {
    table.load.feed: table
    for table in (
        ListedTable(SOURCES, SOURCE_KEY, flag_removed_sources, "updated_flag"),
        ListedTable(
            SOCIAL_ACCOUNTS, {"id": "id"}, mark_lost_accounts, "account_status"
        ),
    )
}


def listing_page_gaps(
    spark: SparkSession,
    landing: str,
    feeds: Sequence[str] = (),
    multiline: bool = False,
    **options,
) -> DataFrame:
    """Check that every paginated listing is complete, and report missing pages.

    `landing` has one directory of page files per feed. Each gap is written as a row in
    `quarantine/<feed>_gaps`, with the page number or token from which to refetch.
    """
    workspace = Workspace(spark, landing, **options)
    paged_feeds = [
        feed for feed, page_format in PAGE_FORMATS.items() if page_format.paging
    ]

    def check_feed(feed: Feed) -> DataFrame:
        columns = ["fetched_at", PAGE_FORMATS[feed].tenant]
        read_options = {"multiline": multiline, "columns": columns, "with_pages": True}
        scan = scan_files(workspace, feed, f"{landing}/{feed.name}", **read_options)
        listings = _report_page_gaps(workspace, feed, scan.pages)
        return listings.selectExpr(
            f"{literal(feed.name)} AS source_table", "* EXCEPT (gaps)"
        )

    tasks = (
        partial(check_feed, feed)
        for feed in select_feeds(spark, landing, feeds, paged_feeds)
    )
    return reduce(DataFrame.union, run_concurrently(spark, tasks))


def _report_page_gaps(workspace: Workspace, feed: Feed, pages: DataFrame) -> DataFrame:
    """Check the listings in `pages` for missing pages, and overwrite the feed's gaps table."""
    listings = materialize(detect_page_gaps(pages))
    gaps = workspace.table("quarantine", f"{feed.name}_gaps")
    gaps.overwrite(listings.selectExpr(*LISTING_KEY, "inline(gaps)"))
    if incomplete_count := listings.filter("NOT is_whole").count():
        log.warning(
            "%d listings lack pages; %s names them", incomplete_count, gaps.folder.path
        )
    return listings


def guarded_removals(
    spark: SparkSession,
    landing: str,
    feeds: Sequence[str] = (),
    multiline: bool = False,
    **options,
) -> DataFrame:
    """Incrementally load order sources and ad accounts, soft-deleting only confirmed removals.

    A row is marked removed at the first fetch time after it was last seen at which every tenant
    that ever listed it has a complete listing. An incomplete or missing listing therefore removes
    nothing, and a row that reappears is restored. Page files may arrive out of order, more than
    once, or in a different run from the rest of their listing. Each run writes the listings that
    are still incomplete to `quarantine/<feed>_gaps`.
    """
    workspace = Workspace(spark, landing, **options)

    def sync_table(table: ListedTable) -> DataFrame:
        feed = table.load.feed
        load_batch = partial(_load_page_batch, workspace, table)
        stream_page_files(
            workspace,
            "listings",
            feed,
            load_batch,
            multiline=multiline,
            with_pages=True,
        )
        golden = workspace.golden_table(table.load)
        if not golden.exists or REMOVED_AT not in golden.layout.columns:
            empty_df = create_empty_df(
                spark, f"value string, {table.tenant} string, file string"
            )
            with freeing_steps():
                load_batch(parse_pages(empty_df, feed, with_pages=True))
        return project(
            golden.read().filter(f"{SEQ} IS NOT NULL"),
            source_table=literal(feed.name),
            shop_id="shop_id" if "shop_id" in table.key else "string(NULL)",
            id="id",
            name="name",
            last_seen=LISTED_AT,
            removed_at=REMOVED_AT,
            mark=table.mark_column,
        )

    selected = select_feeds(spark, landing, feeds, LISTED_TABLES)
    results = run_concurrently(
        spark, [partial(sync_table, LISTED_TABLES[feed]) for feed in selected]
    )
    return reduce(DataFrame.union, results)


def _load_page_batch(workspace: Workspace, table: ListedTable, scan: PageScan) -> None:
    """Load a batch of pages. Every step is idempotent because an interrupted batch is replayed."""
    load, key = table.load, list(table.key)
    pages = workspace.table("state", f"{load.name}_pages")
    history = workspace.table("state", f"{load.name}_records")
    tenant_rule = MergeRule([*key, "tenant"], verbatim=True)
    tenant_table = workspace.keyed("state", f"{load.name}_tenants", tenant_rule)
    key_sql = ", ".join(
        f"{null_if(expr, 'None')} AS {name}" for name, expr in table.key.items()
    )
    batch = extend(scan.records, _key=f"struct({key_sql})")
    batch_tenants = project(batch, "_key.*", tenant=table.tenant, **{SEQ: "seq"})
    run_concurrently(
        workspace.spark,
        [
            partial(pages.append, scan.pages),
            partial(history.append, batch),
            partial(workspace.upsert, tenant_table, batch_tenants, tenant_rule),
            partial(workspace.load_raw, load, scan.records),
        ],
    )
    complete_listings = (
        _report_page_gaps(workspace, load.feed, pages.read())
        .filter("is_whole")
        .select(*LISTING_KEY)
    )

    def apply_soft_deletes(merged: DataFrame) -> DataFrame:
        key_tenants = aggregate(
            tenant_table.read(), key, tenants="sort_array(collect_set(tenant))"
        )
        # A row written by a regular load has no tenant history, so fall back to its own tenant.
        tenants = f"coalesce(tenants, array({table.tenant}))"
        df = materialize(
            extend(lookup(merged, key_tenants, key, nulls_match=True), tenants=tenants)
        )
        with_removals = with_removal_time(df.drop(REMOVED_AT), complete_listings).drop(
            "tenants"
        )
        return table.mark(extend(with_removals, is_listed=f"{REMOVED_AT} IS NULL"))

    golden = workspace.golden_table(load)
    existing = None
    if golden.exists:
        duplicates = materialize(_find_cross_batch_duplicates(batch, history.read()))
        existing = lookup(
            golden.read(), duplicates.select("_key.*"), key, "anti", nulls_match=True
        )
        if not duplicates.isEmpty():
            batch = batch.unionByName(
                lookup(history.read(), duplicates, "_key", "semi")
            )
    records = load.typed(batch.drop("_key"), workspace.settings)
    result = replace(load.golden, finish=apply_soft_deletes).apply(records, existing)
    golden.replace(result, workspace.sizing.buckets(tenant_table.read().count()))


def _find_cross_batch_duplicates(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return the keys that also appear in an earlier batch with the same fetch time.

    These keys must be rebuilt from history: only the first such record may count, and an
    incremental merge cannot undo a duplicate that was already applied.
    """
    start, end = map(
        literal, batch.selectExpr("min(fetched_at)", "max(fetched_at)").first()
    )
    in_range = history.filter(f"fetched_at >= {start} AND fetched_at <= {end}")
    prior = lookup(
        in_range.select("seq", "fetched_at", "_key"), batch.select("seq"), "seq", "anti"
    )
    duplicates = lookup(
        prior, batch.select("fetched_at", "_key"), ["fetched_at", "_key"], "semi"
    )
    return duplicates.select("_key").distinct()


def with_removal_time(df: DataFrame, complete_listings: DataFrame) -> DataFrame:
    """Add `REMOVED_AT`: the first time after `LISTED_AT` when all `tenants` have complete listings.

    There are few distinct (`tenants`, `LISTED_AT`) pairs, so only those are joined to the listings.
    """
    join_key = ["tenants", LISTED_AT]
    exploded = extend(df.select(*join_key).distinct(), tenant="explode(tenants)")
    later_listings = lookup(
        exploded,
        complete_listings,
        "tenant",
        "inner",
        where=f"fetched_at > {LISTED_AT}",
    )
    tenant_counts = aggregate(
        later_listings, [*join_key, "fetched_at"], found="count(*)"
    )
    confirmed = tenant_counts.filter("found = size(tenants)")
    return lookup(
        df, aggregate(confirmed, join_key, **{REMOVED_AT: "min(fetched_at)"}), join_key
    )

"""Scheduled incremental loads that update existing tables from a window of landed records.

Windows overlap on purpose. The upsert deduplicates records and rewrites only the affected parts.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import iso_date_between, iso_time_between
from tallyhouse.operators.changes import count_changes
from tallyhouse.operators.frames import project, nullify_placeholders
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import CHANGED_AT, SEQ, SET_AT
from tallyhouse.plans.loads.orders import ORDER_COLUMNS, ORDER_KEY, ORDERS
from tallyhouse.plans.loads.search import (
    INSIGHT_PATHS,
    SEARCH_ACCOUNTS,
    SEARCH_INSIGHTS,
)
from tallyhouse.plans.loads.social import SOCIAL_ACCOUNTS, SOCIAL_INSIGHTS
from tallyhouse.plans.worklists import (
    get_active_search_accounts,
    get_active_social_accounts,
)
from tallyhouse.plans.workspace import Load, Workspace
from tallyhouse.session import freeing_steps, materialize
from tallyhouse.sinks.folders import Folder
from tallyhouse.sinks.history import update_history_and_add_previous
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.sinks.upsert import MergeRule, replace_unless_empty, utc_now

POLL_OVERLAP = timedelta(minutes=5)
POLL_LOOKBACK = timedelta(minutes=20) + POLL_OVERLAP
BACKFILL_LOOKBACK = timedelta(days=3) + POLL_OVERLAP
TRACKED_ORDER_COLUMNS = ("status", "cod", "note", "tags_id")
_CURSOR_FILE = "cursor.json"

RecordSelector = Callable[[Workspace], DataFrame]
"""Selects the landed records that one scheduled run processes."""


def read_order_cursor(workspace: Workspace) -> datetime | None:
    """Return the end time of the last completed order run, if any."""
    cursor = _get_poll_state_folder(workspace).read_note(_CURSOR_FILE)
    return cursor and datetime.fromisoformat(cursor["end"])


def write_order_cursor(workspace: Workspace, end: datetime) -> None:
    _get_poll_state_folder(workspace).write_note(_CURSOR_FILE, {"end": end.isoformat()})


def _get_poll_state_folder(workspace: Workspace) -> Folder:
    return Folder(workspace.spark, workspace.path("state", "order_polls"))


def load_increment(
    workspace: Workspace, load: Load, records: DataFrame, **audit_columns: str
) -> DataFrame:
    """Materialize `records` to scan their feed once, upsert them and return the golden table."""
    with freeing_steps():
        workspace.load(load, materialize(records), **audit_columns)
    return workspace.golden(load).drop(SEQ, SET_AT)


def _upsert_orders(
    workspace: Workspace, records: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Upsert order versions updated in a range; advance the cursor once both tables are written."""
    batch = records.filter(iso_time_between("updated_at", start, end))
    orders = load_increment(workspace, ORDERS, batch, last_run=literal(end))
    write_order_cursor(workspace, end)
    return orders


def poll_orders(
    spark: SparkSession,
    landing: str,
    start: datetime | None = None,
    end: datetime | None = None,
    **options,
) -> DataFrame:
    """Upsert the orders updated since the last run, and return the golden order table.

    `start` defaults to the cursor minus the overlap, and `end` to now. Both are in UTC.
    """
    workspace = Workspace(spark, landing, **options)
    end = end or utc_now()
    if start is None:
        cursor = read_order_cursor(workspace)
        start = cursor - POLL_OVERLAP if cursor else end - POLL_LOOKBACK
    records = workspace.landed(ORDERS.feed).filter(f"fetched_at <= {literal(end)}")
    return _upsert_orders(workspace, records, start, end)


def backfill_orders(
    spark: SparkSession, landing: str, end: datetime | None = None, **options
) -> DataFrame:
    """Reprocess recently updated orders to pick up late-arriving versions that polling missed."""
    workspace = Workspace(spark, landing, **options)
    end = end or utc_now()
    return _upsert_orders(
        workspace, workspace.landed(ORDERS.feed), end - BACKFILL_LOOKBACK, end
    )


def read_social_insights(
    workspace: Workspace, first_day: date, last_day: date
) -> DataFrame:
    """Read the landed social-ad records in a date range for the currently active accounts."""
    in_range = iso_date_between("date_start", first_day, last_day)
    active_accounts = get_active_social_accounts(workspace.golden(SOCIAL_ACCOUNTS))
    return lookup(
        workspace.landed(SOCIAL_INSIGHTS.feed).filter(in_range),
        active_accounts,
        "account_id",
        "semi",
    )


def social_insights_of_today(workspace: Workspace) -> DataFrame:
    return read_social_insights(
        workspace, workspace.settings.today, workspace.settings.today
    )


def social_insights_to_restate(workspace: Workspace) -> DataFrame:
    settings = workspace.settings
    first_day = settings.days_ago(settings.restatement_days)
    return read_social_insights(workspace, first_day, settings.days_ago(1))


def search_insights_of_today(workspace: Workspace) -> DataFrame:
    today = workspace.settings.today
    is_today = iso_date_between(INSIGHT_PATHS["date"], today, today)
    records = workspace.landed(SEARCH_INSIGHTS.feed).filter(is_today)
    active_accounts = get_active_search_accounts(
        workspace.golden(SEARCH_ACCOUNTS), workspace.settings
    )
    return lookup(records, active_accounts, "account_id", "semi")


def _refresh_load(
    workspace: Workspace, load: Load, selector: RecordSelector
) -> DataFrame:
    return load_increment(workspace, load, workspace.fetched_since(selector(workspace)))


def refresh_social_insights(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Upsert today's social-ad metrics for the active accounts."""
    workspace = Workspace(spark, landing, **options)
    return _refresh_load(workspace, SOCIAL_INSIGHTS, social_insights_of_today)


def restate_social_insights(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Upsert social-ad metrics for the days before today, which the ad network keeps restating."""
    workspace = Workspace(spark, landing, **options)
    return _refresh_load(workspace, SOCIAL_INSIGHTS, social_insights_to_restate)


def refresh_search_insights(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Upsert today's search-ad metrics for the enabled client accounts."""
    workspace = Workspace(spark, landing, **options)
    return _refresh_load(workspace, SEARCH_INSIGHTS, search_insights_of_today)


def track_order_changes(workspace: Workspace, records: DataFrame) -> KeyedTable:
    """Upsert the tracked order columns with a count of value changes and the last change time.

    Counts continue from each order's stored row; only late-arriving versions need the history.
    """
    rule = MergeRule(ORDER_KEY)
    table = workspace.keyed("golden", "pos_order_changes", rule)
    versions = workspace.table("state", "watched_order_versions")
    columns = {
        name: ORDER_COLUMNS[name] for name in (*ORDER_KEY, *TRACKED_ORDER_COLUMNS)
    }
    audit_columns = {SEQ: "seq", CHANGED_AT: "fetched_at"}
    with freeing_steps():
        batch = materialize(
            nullify_placeholders(project(records, **columns, **audit_columns))
        )
        changes = count_changes(
            update_history_and_add_previous(batch, table, versions), ORDER_KEY
        )
        workspace.upsert(table, materialize(changes), rule)
    return table


def snapshot_accounts(workspace: Workspace, listing: DataFrame) -> KeyedTable:
    """Overwrite the snapshot of team access to social-ad accounts with one full listing."""
    rule = MergeRule(["id", "team"], whole=True)
    table = workspace.keyed("golden", "fb_account_snapshot", rule)
    columns = (
        "id",
        "team",
        "name",
        "currency",
        "balance",
        "account_status",
        "fetched_at",
    )
    replace_unless_empty(table, project(listing, *columns, **{SEQ: "seq"}), rule)
    return table

"""Replay scheduled runs without modifying the warehouse.

Each replay rebuilds a table in temporary storage as of an earlier time, runs the scheduled job on
it and returns the result. Use them to see which records a schedule ingests and which it misses.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal, is_in, quoted
from tallyhouse.functions.times import iso_time
from tallyhouse.operators.frames import extend, project, nullify_placeholders
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import SEQ, SET_AT
from tallyhouse.plans import incremental
from tallyhouse.plans.ad_details import LOOKUP_LOADS, refresh_ad_details
from tallyhouse.plans.daily_runs import daily_run
from tallyhouse.plans.load_runs import run_loads
from tallyhouse.plans.loads.declared import TOPUP_DECLARATIONS, sheet_mapping_table
from tallyhouse.plans.loads.orders import ORDER_KEY, ORDERS
from tallyhouse.plans.loads.search import SEARCH_ACCOUNTS, SEARCH_INSIGHTS
from tallyhouse.plans.loads.social import SOCIAL_ACCOUNTS, SOCIAL_INSIGHTS
from tallyhouse.plans.workspace import Load, Workspace
from tallyhouse.session import materialize, run_concurrently, temporary_folder
from tallyhouse.settings import SAMPLE_SETTINGS, Settings
from tallyhouse.sinks.folders import Folder
from tallyhouse.sources.feeds import LOOKUP_RESPONSES

NOON, EVENING = 12, 22
_POLLED_COLUMNS = ("status", "updated_at", "cod", "marketer_id")
_SOCIAL_COLUMNS = (
    *(
        "ad_id",
        "date",
        "account_id",
        "spend",
        "impressions",
        "clicks",
        "reach",
        "link_click",
    ),
    *("previous_spend", "outcome"),
)


def replay_daily_runs(
    spark: SparkSession,
    landing: str,
    days: int = 3,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Replay the last `days` daily runs from an empty warehouse to show metric restatements."""
    warehouse = Workspace(spark, landing).warehouse
    for offset in reversed(range(days)):
        run_settings = replace(settings, today=settings.days_ago(offset))
        history = daily_run(
            spark, landing, offset == 0, warehouse=warehouse, settings=run_settings
        )
    return history


def replay_load_runs(
    spark: SparkSession, landing: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Run all loads on records fetched before midnight, then on the rest; return counts per run."""
    options = Workspace(spark, landing, settings=settings).options
    midnight = settings.utc_time(settings.today)
    first_run = run_loads(spark, landing, end=midnight, **options)
    second_run = run_loads(spark, landing, **options | {"since": midnight})
    return first_run.selectExpr("1 AS run_no", "*").union(
        second_run.selectExpr("2", "*")
    )


def replay_ad_details(
    spark: SparkSession, landing: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Rebuild the ad details as of midnight, then refresh them from the responses fetched since."""
    midnight = settings.utc_time(settings.today)
    workspace = Workspace(spark, landing, settings=settings, since=midnight)
    prior_responses = workspace.landed(LOOKUP_RESPONSES).filter(
        f"fetched_at < {literal(midnight)}"
    )
    full_loads = (SOCIAL_INSIGHTS, SOCIAL_ACCOUNTS)
    run_concurrently(
        spark,
        [
            *(
                partial(workspace.load_golden, load, workspace.landed(load.feed))
                for load in full_loads
            ),
            *(
                partial(workspace.load, load, prior_responses)
                for load in LOOKUP_LOADS.values()
            ),
        ],
    )
    return refresh_ad_details(spark, landing, **workspace.options)


def replay_declarations(
    spark: SparkSession,
    landing: str,
    changes: Sequence[Mapping[str, Any]] = TOPUP_DECLARATIONS,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Apply successive changes to a table declaration and return a snapshot for each `version`.

    Each item in `changes` overrides earlier arguments to `sheet_mapping_table`;
    its `mapping` lists only new and changed columns.
    """
    options = Workspace(spark, landing, settings=settings).options
    arguments: dict[str, Any] = {"mapping": {}}
    snapshots = []
    for version, change in enumerate(changes, start=1):
        arguments |= {
            **change,
            "mapping": arguments["mapping"] | change.get("mapping", {}),
        }
        snapshot = sheet_mapping_table(spark, landing, **arguments, **options)
        snapshots.append(materialize(extend(snapshot, version=str(version))))
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), snapshots
    )
    return combined.select("version", *map(quoted, snapshot.columns))


def replay_order_polls(
    spark: SparkSession,
    landing: str,
    days: int = 3,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Replay the last `days` evening polls; `last_run` is the last poll that ingested an order."""
    workspace = Workspace(spark, landing, settings=settings)
    start, *ends = (
        settings.utc_time(settings.days_ago(n), EVENING) for n in range(days, -1, -1)
    )
    workspace.load(
        ORDERS, workspace.landed(ORDERS.feed).filter(f"fetched_at <= {literal(start)}")
    )
    incremental.write_order_cursor(workspace, start)
    for end in ends:
        incremental.poll_orders(spark, landing, end=end, **workspace.options)
    columns = (
        *_POLLED_COLUMNS,
        "p_utm_source",
        "sent_time",
        "receive_time",
        "tags_id",
        "last_run",
    )
    return workspace.golden(ORDERS).selectExpr(*ORDER_KEY, *columns)


def replay_order_backfill(
    spark: SparkSession, landing: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Load on-time orders, then backfill; `outcome` is inserted, changed or unchanged."""
    workspace = Workspace(spark, landing, settings=settings)
    lookback_seconds = incremental.POLL_LOOKBACK.seconds
    is_on_time = (
        f"fetched_at <= {iso_time('updated_at')} + INTERVAL {lookback_seconds} SECONDS"
    )
    workspace.load(ORDERS, workspace.landed(ORDERS.feed).filter(is_on_time))
    columns = (*_POLLED_COLUMNS, "tags_id")
    values_struct = f"struct({', '.join(columns)})"
    before = materialize(
        project(workspace.golden(ORDERS), *ORDER_KEY, stored=values_struct)
    )
    end = settings.utc_time(settings.today, EVENING)
    after = incremental.backfill_orders(spark, landing, end, **workspace.options)
    return project(
        lookup(after, before, ORDER_KEY, nulls_match=True),
        *ORDER_KEY,
        *columns,
        outcome=f"""CASE WHEN stored IS NULL THEN 'inserted'
                         WHEN stored = {values_struct} THEN 'unchanged' ELSE 'changed' END""",
    )


def _replay_insights(
    workspace: Workspace,
    load: Load,
    accounts_load: Load,
    selector: incremental.RecordSelector,
    cutoff: datetime,
) -> DataFrame:
    """Load records fetched before `cutoff`, then upsert the later ones returned by `selector`."""
    is_before_cutoff = f"fetched_at < {literal(cutoff)}"
    run_concurrently(
        workspace.spark,
        [
            lambda: workspace.load(
                load, workspace.landed(load.feed).filter(is_before_cutoff)
            ),
            lambda: workspace.prepared([accounts_load]),
        ],
    )
    batch = materialize(selector(workspace).filter(f"NOT {is_before_cutoff}"))
    key = load.golden.key
    batch_keys = nullify_placeholders(
        load.typed(batch, workspace.settings).selectExpr(*key)
    ).distinct()
    batch_dates = [day for (day,) in batch_keys.selectExpr("date").distinct().collect()]
    is_batch_date = is_in("date", batch_dates)
    before = workspace.golden(load).filter(is_batch_date)
    baseline = materialize(
        project(before, *key, previous_spend="spend", was_stored="true")
    )
    workspace.load(load, batch)
    after = workspace.golden(load)

    compared = (
        after.filter(is_batch_date)
        .transform(lookup, baseline, key, nulls_match=True)
        .transform(lookup, extend(batch_keys, is_taken="true"), key, nulls_match=True)
    )
    outcome = "if(was_stored, if(is_taken, 'matched', 'kept'), 'inserted')"
    unaffected = extend(
        after.filter(f"NOT {is_batch_date}"), previous_spend="spend", outcome="'kept'"
    )
    return unaffected.unionByName(
        project(compared, "* EXCEPT (was_stored, is_taken)", outcome=outcome)
    )


def replay_social_refresh(
    spark: SparkSession, landing: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Refresh today's social-ad metrics, starting from the table as of noon."""
    return _replay_insights(
        Workspace(spark, landing, settings=settings),
        SOCIAL_INSIGHTS,
        SOCIAL_ACCOUNTS,
        incremental.social_insights_of_today,
        settings.utc_time(settings.today, NOON),
    ).selectExpr(*_SOCIAL_COLUMNS)


def replay_social_restatement(
    spark: SparkSession, landing: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Restate recent days' social-ad metrics, starting from the table as of midnight."""
    return _replay_insights(
        Workspace(spark, landing, settings=settings),
        SOCIAL_INSIGHTS,
        SOCIAL_ACCOUNTS,
        incremental.social_insights_to_restate,
        settings.utc_time(settings.today),
    ).selectExpr(*_SOCIAL_COLUMNS)


def replay_search_refresh(
    spark: SparkSession, landing: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Refresh today's search-ad metrics, starting from the table as of noon."""
    return _replay_insights(
        Workspace(spark, landing, settings=settings),
        SEARCH_INSIGHTS,
        SEARCH_ACCOUNTS,
        incremental.search_insights_of_today,
        settings.utc_time(settings.today, NOON),
    ).selectExpr(
        "ad_id",
        "date",
        "account_id",
        "utm_source",
        "spend",
        "clicks",
        "conversions",
        "outcome",
    )


def _split_at_midnight(records: DataFrame, settings: Settings) -> Sequence[DataFrame]:
    """Split records, in landing order, at the first one that was fetched today."""
    fetched_today = records.filter(
        f"fetched_at >= {literal(settings.utc_time(settings.today))}"
    )
    first_seq = fetched_today.selectExpr("min(seq)").first()[0]
    is_second_batch = "false" if first_seq is None else f"seq >= {first_seq}"
    return records.filter(f"NOT {is_second_batch}"), records.filter(is_second_batch)


def replay_raw_orders(
    spark: SparkSession, landing: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Upsert the raw order table before and after midnight, preserving source values."""
    workspace = Workspace(spark, landing, settings=settings)
    for batch in _split_at_midnight(workspace.landed(ORDERS.feed), settings):
        workspace.load_raw(ORDERS, batch)
    raw_orders = workspace.raw_table(ORDERS).read()
    return raw_orders.selectExpr(
        *("shop_id", "id", "status", "cod", "inserted_at", "note", "bill_full_name"),
        *("partner", "marketer", "tags", "histories"),
    )


def replay_order_changes(
    spark: SparkSession, landing: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Track each order's change count and last change time over two batches split at midnight."""
    workspace = Workspace(spark, landing, settings=settings)
    first_batch, second_batch = _split_at_midnight(
        workspace.landed(ORDERS.feed), settings
    )
    incremental.track_order_changes(workspace, first_batch)
    return (
        incremental.track_order_changes(workspace, second_batch)
        .read()
        .drop(SEQ, SET_AT)
    )


def replay_account_snapshots(
    spark: SparkSession, landing: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Overwrite the account snapshot with each listing in order, then with an empty listing."""
    workspace = Workspace(spark, landing, settings=settings)
    records = workspace.landed(SOCIAL_ACCOUNTS.feed)
    listings = extend(
        records, listing="date_format(fetched_at, 'yyyyMMddHHmmssSSSSSS')"
    )
    with temporary_folder(spark, "listings") as folder:
        listings.hint("rebalance", "listing").write.parquet(folder, "append", "listing")
        for partition_dir in Folder(spark, folder).names():
            listing = spark.read.schema(records.schema).parquet(
                f"{folder}/{partition_dir}"
            )
            incremental.snapshot_accounts(workspace, listing)
    snapshot = incremental.snapshot_accounts(workspace, records.filter("false"))
    return snapshot.read().drop(SEQ, SET_AT)

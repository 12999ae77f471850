"""Streaming jobs that maintain ad spend and account statuses from the social ad network's feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import is_in
from tallyhouse.operators.changes import with_previous_values
from tallyhouse.operators.frames import aggregate, passthrough_columns, project
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import SEQ
from tallyhouse.plans.loads.social import (
    ACTIVE_ACCOUNT_STATUSES,
    SOCIAL_ACCOUNTS,
    SOCIAL_INSIGHTS,
)
from tallyhouse.plans.workspace import Workspace
from tallyhouse.session import materialize
from tallyhouse.sinks.history import update_history_and_add_previous
from tallyhouse.sinks.tables import Table
from tallyhouse.sinks.upsert import MergeRule
from tallyhouse.streaming.follow import Pace, stream_feed
from tallyhouse.streaming.totals import upsert_with_totals

_ACCOUNT_TEAM_KEY = ["account_id", "team"]
_LAST_STATUS_RULE = MergeRule(_ACCOUNT_TEAM_KEY, verbatim=True)


def account_day_totals(insights: DataFrame) -> DataFrame:
    sums = {name: f"sum({name})" for name in ("spend", "impressions", "clicks")}
    return aggregate(insights, ["account_id", "date"], ad_count="count(*)", **sums)


def status_sightings(records: DataFrame) -> DataFrame:
    records_with_status = records.filter("account_status IS NOT NULL")
    return project(
        records_with_status,
        "fetched_at",
        "team",
        account_id="id",
        status="account_status",
        **{SEQ: "seq"},
    )


def with_previous_status(observations: DataFrame) -> DataFrame:
    """Add the previous status to each observation and project to the change log schema."""
    return project(
        with_previous_values(observations, _ACCOUNT_TEAM_KEY, [SEQ], ["status"]),
        seq=SEQ,
        **passthrough_columns(*_ACCOUNT_TEAM_KEY),
        changed_at="fetched_at",
        old_status="previous_status",
        new_status="status",
        is_active=is_in("status", ACTIVE_ACCOUNT_STATUSES),
        day="date(fetched_at)",
    )


def _update_status_log(change_log: Table, transitions: DataFrame) -> None:
    """Upsert `transitions` that change status and delete the rest, rewriting only their partitions."""
    changes = transitions.filter("old_status != new_status")
    if not change_log.exists:
        change_log.overwrite(changes)
    elif days := {
        day for (day,) in transitions.selectExpr("string(day)").distinct().collect()
    }:
        unaffected_df = lookup(
            change_log.read(days), transitions.select("seq"), "seq", "anti"
        )
        change_log.overwrite(changes.unionByName(unaffected_df), days)


def stream_account_spend(
    spark: SparkSession, landing: str, pace: Pace = Pace(), **options
) -> DataFrame:
    """Maintain daily spend per ad account; restated metrics for an ad and day replace earlier ones."""
    workspace = Workspace(spark, landing, **options)
    totals = workspace.table("summaries", "account_spend", "date")
    insights = workspace.golden_table(SOCIAL_INSIGHTS)

    def process_batch(batch: DataFrame) -> None:
        records = SOCIAL_INSIGHTS.typed(batch, workspace.settings)
        rule = SOCIAL_INSIGHTS.golden
        upsert_with_totals(
            insights, records, rule, totals, account_day_totals, workspace.sizing
        )

    stream_feed(workspace, "account_spend", SOCIAL_INSIGHTS.feed, process_batch, pace)
    return totals.read().selectExpr("account_id", "date", "* EXCEPT (account_id, date)")


def stream_status_changes(
    spark: SparkSession, landing: str, pace: Pace = Pace(), **options
) -> DataFrame:
    """Log every status change per ad account and team.

    Each batch is compared with the latest stored statuses and rewrites only the affected day
    partitions of the log. A late snapshot can fall between two logged ones, in which case the
    changes for its accounts are recomputed from that point on.
    """
    workspace = Workspace(spark, landing, **options)
    status_history = workspace.table("state", "account_sightings")
    latest_statuses = workspace.keyed("state", "account_statuses", _LAST_STATUS_RULE)
    change_log = workspace.table("summaries", "account_status_changes", "day")

    def process_batch(batch: DataFrame) -> None:
        transitions = with_previous_status(
            update_history_and_add_previous(batch, latest_statuses, status_history)
        )
        first_seqs = aggregate(batch, _ACCOUNT_TEAM_KEY, first_seq=f"min({SEQ})")
        affected_df = lookup(
            transitions,
            first_seqs,
            _ACCOUNT_TEAM_KEY,
            "semi",
            True,
            where="seq >= first_seq",
        )
        _update_status_log(change_log, materialize(affected_df))
        workspace.upsert(latest_statuses, batch, _LAST_STATUS_RULE)

    stream_feed(
        workspace,
        "account_status_changes",
        SOCIAL_ACCOUNTS.feed,
        process_batch,
        pace,
        status_sightings,
    )
    return change_log.read().drop("day")

"""Daily warehouse run: load new records, publish reports and snapshot their metrics."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal
from tallyhouse.operators.frames import passthrough_columns, extend, project
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.reports import daily
from tallyhouse.plans.workspace import Workspace
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.folders import Folder
from tallyhouse.sinks.tables import Table

Watermark = dict[str, int | str]
"""A feed's high-water mark: the maximum `seq` and `fetched_at` that a run has read."""

REPORTS = (daily.daily_overview, daily.daily_by_market, daily.daily_by_team)
_ROW_KEY = ("report", "region", "team", "date")
_METRIC_COLUMNS = ("total_sales", "closed_rate", "ad_spend", "ad_cost_ratio")
_CURSOR_FILE = "cursor.json"


def daily_run(
    spark: SparkSession, landing: str, open_ended: bool = False, **options
) -> DataFrame:
    """Load newly landed records, publish the daily reports and return the metrics of all runs.

    A run reads records fetched before the end of its local day, or all landed records if
    `open_ended`. Its metrics are stored alongside the previous run's to show restatements. The
    latest day can be rerun, including after an interruption; earlier days cannot, because later
    records have already been merged.
    """
    workspace = Workspace(spark, landing, **options)
    settings = workspace.settings
    today = workspace.settings.today.isoformat()
    state = Folder(spark, workspace.path("state", "daily_runs"))
    cursor = state.read_note(_CURSOR_FILE) or {"days": [], "feeds": {}}
    if any(day > today for day in cursor["days"]):
        raise ValueError(
            f"the warehouse has already been run for {max(cursor['days'])}"
        )

    day_end = literal(settings.utc_time(settings.days_ago(-1)))
    records_by_feed = {
        feed.name: workspace.landed(feed).filter(
            "true" if open_ended else f"fetched_at < {day_end}"
        )
        for feed in {load.feed for load in daily.TEAM_TABLES}
    }
    watermarks = dict(
        zip(
            records_by_feed,
            run_concurrently(
                spark, [partial(_reach, df) for df in records_by_feed.values()]
            ),
        )
    )
    batches = {
        name: records.filter(_after_watermark_filter(cursor["feeds"].get(name)))
        for name, records in records_by_feed.items()
    }
    loads = (
        partial(workspace.load, load, batches[load.feed.name])
        for load in daily.TEAM_TABLES
    )
    run_concurrently(spark, loads)

    jobs = (partial(job, spark, landing, **workspace.options) for job in REPORTS)
    reports = zip(REPORTS, run_concurrently(spark, jobs))
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (extend(df, report=literal(job.__name__)) for job, df in reports),
    )
    previous_days = [day for day in cursor["days"] if day < today][-1:]
    history = workspace.table("summaries", "report_history", "run_day")
    _record(history, metrics, settings.today, previous_days)
    state.write_note(
        _CURSOR_FILE, {"days": [*previous_days, today], "feeds": watermarks}
    )
    return history.read().selectExpr("run_day", "* EXCEPT (run_day)")


def _reach(records: DataFrame) -> Watermark | None:
    seq, fetched_at = records.selectExpr("max(seq)", "max(fetched_at)").first()
    return None if seq is None else {"seq": seq, "fetched_at": fetched_at.isoformat()}


def _after_watermark_filter(watermark: Watermark | None) -> str:
    """Build a filter for records past the watermark, including late arrivals from slow fetches."""
    if watermark is None:
        return "true"
    fetched_at = literal(datetime.fromisoformat(watermark["fetched_at"]))
    return f"seq > {watermark['seq']:d} OR fetched_at > {fetched_at}"


def _record(
    history: Table, metrics: DataFrame, run_day: date, previous_days: list[str]
) -> None:
    """Overwrite the run's history partition, adding the previous run's sales and spend, if any."""
    previous_run = (
        history.read(previous_days) if previous_days else metrics.filter("false")
    )
    previous_metrics = project(
        previous_run, *_ROW_KEY, previous_sales="total_sales", previous_spend="ad_spend"
    )
    snapshot = project(
        metrics,
        run_day=literal(run_day),
        **passthrough_columns(*_ROW_KEY, *_METRIC_COLUMNS),
    )
    history.overwrite(
        lookup(snapshot, previous_metrics, _ROW_KEY, nulls_match=True), [str(run_day)]
    )

"""Command-line interface: `tallyhouse JOB --landing FOLDER [--warehouse FOLDER] [options]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.models import return_risk, spend_forecast
from tallyhouse.plans import (
    ad_details,
    ad_hoc,
    daily_runs,
    database_sync,
    deliveries,
    incremental,
    load_runs,
    paged_listings,
    refresh,
    replays,
    worklists,
)
from tallyhouse.plans.analyses import (
    advertising,
    blind_spots,
    buyers,
    channels,
    expenses,
    fulfilment,
    ledger,
    products,
    quality,
    references,
    targets,
    topups,
)
from tallyhouse.plans.loads import declared
from tallyhouse.plans.reports import daily, directories, publishing, sales, spend
from tallyhouse.session import build_session
from tallyhouse.settings import Settings
from tallyhouse.streaming import ads, files, orders, sheets, tables
from tallyhouse.streaming.follow import Pace

JOBS: Sequence[Callable[..., DataFrame]] = (
    refresh.warehouse_refresh,
    daily_runs.daily_run,
    load_runs.run_loads,
    *(step.job for step in refresh.STEPS),
    declared.sheet_mapping_table,
    declared.keyed_sheet_tables,
    incremental.poll_orders,
    incremental.backfill_orders,
    incremental.refresh_social_insights,
    incremental.restate_social_insights,
    incremental.refresh_search_insights,
    ad_details.refresh_ad_details,
    tables.stream_golden_table,
    orders.stream_orders,
    orders.stream_daily_sales,
    ads.stream_account_spend,
    ads.stream_status_changes,
    sheets.stream_sheet_cells,
    publishing.publish_sheets,
    publishing.publish_sheets_in_local_time,
    daily.leader_reports_publish,
    directories.sheet_request_bodies,
    worklists.worklist_accounts,
    worklists.worklist_ads,
    worklists.worklist_creatives,
    worklists.worklist_spending_today,
    worklists.worklist_posts,
    worklists.lookup_request_batches,
    sales.order_sales_vnd,
    sales.order_source_resolution,
    sales.order_team_attribution,
    spend.ad_spend_daily,
    targets.team_target_vs_actual,
    targets.employee_target_vs_actual,
    topups.topup_account_match,
    topups.topup_vs_spend,
    advertising.utm_link_return,
    advertising.campaign_metrics_rollup,
    advertising.adset_budget_pacing,
    fulfilment.delivery_funnel,
    fulfilment.approx_delivery_quantiles,
    fulfilment.top_return_reasons,
    fulfilment.order_status_transitions,
    fulfilment.order_tag_summary,
    channels.source_tree_roots,
    ledger.source_owner_ledger,
    buyers.buyer_identity_groups,
    buyers.buyer_cohort_retention,
    buyers.approx_distinct_buyers,
    products.product_demand_weekly,
    expenses.expense_by_team,
    references.broken_references,
    quality.response_validation,
    quality.order_value_audit,
    quality.validity_conflicts,
    quality.insight_restatement_drift,
    blind_spots.unconverted_money,
    blind_spots.order_version_lateness,
    blind_spots.attribution_disputes,
    return_risk.return_risk_model,
    spend_forecast.funding_spend_forecast,
    ad_hoc.run_sql,
    ad_hoc.orders_by_region,
    database_sync.database_sync,
    deliveries.outline_order_pages,
    deliveries.outline_insight_pages,
    deliveries.outline_sheet_pages,
    deliveries.land_page_files,
    deliveries.ingest_page_files,
    files.take_new_files,
    paged_listings.listing_page_gaps,
    paged_listings.guarded_removals,
    replays.replay_daily_runs,
    replays.replay_load_runs,
    replays.replay_ad_details,
    replays.replay_declarations,
    replays.replay_order_polls,
    replays.replay_order_backfill,
    replays.replay_social_refresh,
    replays.replay_social_restatement,
    replays.replay_search_refresh,
    replays.replay_raw_orders,
    replays.replay_order_changes,
    replays.replay_account_snapshots,
)


def json_file(path: str) -> Any:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def comma_list(text: str) -> list[str]:
    return text.split(",")


def utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


# Parser and metavar for job-specific parameters; all others are strings or boolean flags.
OPTION_TYPES: dict[str, tuple[Callable[[str], Any], str]] = {
    **dict.fromkeys(("start", "end"), (utc_time, "TIME")),
    **dict.fromkeys(
        ("days", "scored_days", "top", "zone_hours", "key_length"), (int, "N")
    ),
    **dict.fromkeys(("jobs", "columns", "key", "feeds"), (comma_list, "A,B")),
    **dict.fromkeys(
        ("mapping", "tables", "changes", "properties"), (json_file, "JSON_FILE")
    ),
    "period_start": (date.fromisoformat, "DAY"),
    "parameters": (json.loads, "JSON"),
    "pace": (lambda interval: Pace(every=interval), "INTERVAL"),
}


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Expose each parameter of the job function as a CLI option of the same name."""
    parameters = inspect.signature(job).parameters
    parser.add_argument(
        "--landing", required=True, help="the folder of the landed feeds"
    )
    if "options" in parameters:
        parser.add_argument(
            "--warehouse", help="the tables' folder; without it the run is a trial"
        )
        parser.add_argument(
            "--since", type=utc_time, help="loads skip records fetched earlier"
        )
    if {"options", "settings"} & set(parameters):
        parser.add_argument(
            "--settings", type=json_file, default={}, metavar="JSON_FILE"
        )
        parser.add_argument(
            "--day", type=date.fromisoformat, help="default: the local day now"
        )
    for name, parameter in parameters.items():
        flag = "--" + name.replace("_", "-")
        if parameter.default is False:
            parser.add_argument(flag, action="store_true")
        elif name not in ("spark", "landing", "options", "settings"):
            arg_type, metavar = OPTION_TYPES.get(name, (str, name.upper()))
            required = parameter.default is parameter.empty
            parser.add_argument(flag, type=arg_type, metavar=metavar, required=required)
    parser.add_argument(
        "--output", help="also write the result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=40, metavar="N", help="rows to print"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run one warehouse job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        job_parser.set_defaults(job=job)
        _add_job_options(job_parser, job)
    return parser


def _build_settings(overrides: dict[str, Any], run_date: date | None) -> Settings:
    local_tz = timezone(
        timedelta(hours=overrides.get("utc_offset_hours", Settings.utc_offset_hours))
    )
    return Settings(today=run_date or datetime.now(local_tz).date(), **overrides)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output", None)
    rows_to_show = options.pop("show")
    if "settings" in options:
        options["settings"] = _build_settings(
            options["settings"], options.pop("day", None)
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)

    spark = build_session()
    result_df = job(spark, **options)
    if output:
        result_df.write.parquet(output)
        result_df = spark.read.parquet(output)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=60)

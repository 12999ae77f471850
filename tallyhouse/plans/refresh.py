"""Resumable full refresh: run every load, then every job that reads golden tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import create_literal_df, extend
from tallyhouse.plans.loads import (
    lookups,
    orders,
    post_links,
    search,
    sheets,
    shop_lists,
    social,
)
from tallyhouse.plans.reports import daily, directories, pages, spend
from tallyhouse.plans.workspace import Load, Workspace
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.folders import Folder
from tallyhouse.sources.feeds import (
    POST_RECORDS,
    SETUP_SHEETS,
    WORK_SHEETS,
    Feed,
    validate_landing,
)

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

LOAD_JOBS: dict[Load, Job] = {
    orders.ORDERS: orders.pos_orders_load,
    shop_lists.SOURCES: shop_lists.pos_sources_load,
    shop_lists.TAGS: shop_lists.pos_tags_load,
    social.SOCIAL_INSIGHTS: social.fb_insights_load,
    social.SOCIAL_ACCOUNTS: social.fb_accounts_load,
    social.PAGES: social.fb_pages_load,
    search.SEARCH_INSIGHTS: search.gg_insights_load,
    search.SEARCH_ACCOUNTS: search.gg_accounts_load,
    lookups.CAMPAIGNS: lookups.fb_campaigns_load,
    lookups.ADSETS: lookups.fb_adsets_load,
    lookups.ADS: lookups.fb_ads_load,
    lookups.CREATIVES: lookups.fb_creatives_load,
    sheets.RATES: sheets.exchange_rates_load,
    sheets.SHOPS: sheets.shops_load,
    sheets.TEAM_REGIONS: sheets.team_regions_load,
    sheets.DEPARTMENTS: sheets.departments_load,
    sheets.TEAM_TARGETS: sheets.team_targets_load,
    sheets.EMPLOYEE_TARGETS: sheets.employee_targets_load,
    sheets.SELF_TARGETS: sheets.self_targets_load,
    sheets.MARKETERS: sheets.marketers_load,
    sheets.SOURCE_OWNERS: sheets.source_owners_load,
    sheets.UTM_LINKS: sheets.utm_links_load,
    sheets.USERS: sheets.users_load,
    sheets.EXPENSE_APPROVALS: sheets.expense_approvals_load,
    sheets.TOPUP_APPROVALS: sheets.topup_approvals_load,
    sheets.MANUAL_SPEND: sheets.manual_spend_load,
}


def get_load_by_table(table: str) -> Load:
    """Return the load spec that writes the given golden table."""
    loads = {load.name: load for load in LOAD_JOBS}
    if table not in loads:
        raise ValueError(f"no golden table {table!r}; choose from {', '.join(loads)}")
    return loads[table]


@dataclass(frozen=True)
class Step:
    """A job and its dependencies: the golden tables and landing feeds that it reads."""

    job: Job
    tables: Sequence[Load] = ()
    feeds: Sequence[Feed] = ()
    appends: bool = False
    """Whether the job appends rows. If so, it receives the run id to make retries idempotent."""

    @property
    def name(self) -> str:
        return self.job.__name__


_SHEET_FEEDS = [SETUP_SHEETS, WORK_SHEETS]
LOAD_STEPS = [Step(job, feeds=[load.feed]) for load, job in LOAD_JOBS.items()]
LINK_STEP = Step(
    post_links.fb_post_links_fill, post_links.POST_LINK_TABLES, [POST_RECORDS]
)
REPORT_STEPS = [
    Step(daily.daily_overview, daily.DAILY_TABLES),
    Step(daily.daily_by_market, daily.DAILY_TABLES),
    Step(daily.daily_by_team, daily.TEAM_TABLES),
    Step(spend.spend_by_funding_period, spend.FUNDING_TABLES),
    Step(
        directories.account_status_sync, directories.ACCOUNT_SYNC_TABLES, _SHEET_FEEDS
    ),
    Step(directories.order_source_catalog, directories.CATALOG_TABLES),
    Step(pages.undeclared_page_ads, pages.UNDECLARED_TABLES, [WORK_SHEETS]),
    Step(
        pages.undeclared_page_queue,
        pages.UNDECLARED_TABLES,
        [WORK_SHEETS],
        appends=True,
    ),
    Step(pages.unlinked_pages, pages.UNLINKED_TABLES),
    Step(pages.resigned_owner_sources, pages.RESIGNED_TABLES),
]
STAGES = [LOAD_STEPS, [LINK_STEP], REPORT_STEPS]
"""Steps within a stage run concurrently, so none may write a table that another reads."""
STEPS = [step for stage in STAGES for step in stage]


class RefreshFailed(RuntimeError):
    """Raised when jobs fail. Their downstream jobs were skipped; all other jobs completed."""

    def __init__(self, failed: Sequence[str], blocked: Sequence[str]) -> None:
        super().__init__(
            f"failed: {', '.join(failed)}; not run: {', '.join(blocked) or 'none'}"
        )
        self.failed, self.blocked = failed, blocked


def warehouse_refresh(
    spark: SparkSession,
    landing: str,
    jobs: Sequence[str] = (),
    run_id: str | None = None,
    **options,
) -> DataFrame:
    """Run all loads and reports, or only `jobs`, and return each job's stored row count.

    Completed jobs are recorded under `run_id`, which defaults to today's date, and are skipped when
    that run is restarted. A second refresh on the same day needs a different `run_id`.
    """
    stages = _select_stages(jobs)
    steps = [step for stage in stages for step in stage]
    validate_landing(
        spark, landing, dict.fromkeys(feed for step in steps for feed in step.feeds)
    )
    workspace = Workspace(spark, landing, **options)
    run_step = partial(
        _run_once, workspace, run_id or workspace.settings.today.isoformat()
    )

    row_counts: dict[str, int | None] = {}
    failed: list[str] = []
    for stage in stages:
        failed_loads = {
            load for load, job in LOAD_JOBS.items() if job.__name__ in failed
        }
        runnable_steps = [
            step for step in stage if failed_loads.isdisjoint(step.tables)
        ]
        results = run_concurrently(
            spark, [partial(run_step, step) for step in runnable_steps]
        )
        row_counts.update(
            (step.name, count) for step, count in zip(runnable_steps, results)
        )
        failed = [name for name, count in row_counts.items() if count is None]
    if failed:
        raise RefreshFailed(
            failed, [step.name for step in steps if step.name not in row_counts]
        )

    summary = [
        {"job": name, "row_count": count, "run_order": position}
        for position, (name, count) in enumerate(row_counts.items(), start=1)
    ]
    return extend(create_literal_df(spark, summary), row_count="bigint(row_count)")


def _select_stages(jobs: Sequence[str]) -> list[list[Step]]:
    if unknown := set(jobs) - {step.name for step in STEPS}:
        raise ValueError(f"not part of the refresh: {', '.join(sorted(unknown))}")
    return [
        [step for step in stage if not jobs or step.name in jobs] for stage in STAGES
    ]


def _run_once(workspace: Workspace, run_id: str, step: Step) -> int | None:
    """Run the step unless this run already completed it. Return its row count (None on failure)."""
    state_dir = Folder(workspace.spark, workspace.path("state", f"refresh/{run_id}"))
    marker_file = f"{step.name}.json"
    if not state_dir.has(marker_file):
        options = (
            {**workspace.options, "run_id": run_id}
            if step.appends
            else workspace.options
        )
        try:
            result = step.job(workspace.spark, workspace.landing, **options)
            state_dir.write_note(marker_file, {"row_count": result.count()})
        except Exception:
            log.exception("%s failed", step.name)
            return None
    return state_dir.read_note(marker_file)["row_count"]

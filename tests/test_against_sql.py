"""Compare every job that has an exact SQL equivalent with its reference query in DuckDB."""

from datetime import date

import pytest

from tallyhouse.functions.duckdb_sql import TODAY
from tallyhouse.plans import ad_hoc, daily_runs, refresh, replays, worklists
from tallyhouse.plans import expected_sql as plans_sql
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
from tallyhouse.plans.analyses import expected_sql as analyses_sql
from tallyhouse.plans.loads import (
    declared,
    lookups,
    orders,
    post_links,
    search,
    sheets,
    shop_lists,
    social,
)
from tallyhouse.plans.loads import expected_sql as loads_sql
from tallyhouse.plans.reports import daily, directories, pages, sales, spend
from tallyhouse.plans.reports import expected_sql as reports_sql
from tallyhouse.plans.workspace import Workspace
from tests.support import (
    assert_matches_sql,
    assert_same_records,
    connect_duckdb,
    job_options,
    rows,
)

STORED_TABLES = {
    orders.ORDERS: loads_sql.ORDERS,
    shop_lists.SOURCES: loads_sql.SOURCES,
    shop_lists.TAGS: loads_sql.TAGS,
    search.SEARCH_ACCOUNTS: loads_sql.SEARCH_ACCOUNTS,
    search.SEARCH_INSIGHTS: loads_sql.SEARCH_INSIGHTS,
    social.SOCIAL_INSIGHTS: loads_sql.SOCIAL_INSIGHTS,
    social.SOCIAL_ACCOUNTS: loads_sql.SOCIAL_ACCOUNTS,
    social.PAGES: loads_sql.PAGES,
    lookups.CAMPAIGNS: loads_sql.CAMPAIGNS,
    lookups.ADSETS: loads_sql.ADSETS,
    lookups.ADS: loads_sql.ADS,
    sheets.RATES: loads_sql.RATES,
    sheets.SHOPS: loads_sql.SHOPS,
    sheets.TEAM_REGIONS: loads_sql.TEAM_REGIONS,
    sheets.DEPARTMENTS: loads_sql.DEPARTMENTS,
    sheets.TEAM_TARGETS: loads_sql.TEAM_TARGETS,
    sheets.EMPLOYEE_TARGETS: loads_sql.EMPLOYEE_TARGETS,
    sheets.SELF_TARGETS: loads_sql.SELF_TARGETS,
    sheets.MARKETERS: loads_sql.MARKETERS,
    sheets.SOURCE_OWNERS: loads_sql.SOURCE_OWNERS,
    sheets.UTM_LINKS: loads_sql.UTM_LINKS,
    sheets.USERS: loads_sql.USERS,
    sheets.EXPENSE_APPROVALS: loads_sql.EXPENSE_APPROVALS,
    sheets.TOPUP_APPROVALS: loads_sql.TOPUP_APPROVALS,
    sheets.MANUAL_SPEND: loads_sql.MANUAL_SPEND,
}

WAREHOUSE_JOBS = {
    ledger.source_owner_ledger: analyses_sql.OWNER_LEDGER,
    post_links.fb_post_links_fill: loads_sql.LINKED_CREATIVES,
    daily.daily_overview: reports_sql.OVERVIEW,
    daily.daily_by_market: reports_sql.BY_MARKET,
    daily.daily_by_team: reports_sql.BY_TEAM,
    daily.leader_reports_publish: reports_sql.REPORT_CHANGES,
    sales.order_sales_vnd: reports_sql.ORDER_SALES,
    sales.order_source_resolution: reports_sql.ORDER_SOURCES,
    sales.order_team_attribution: reports_sql.ORDER_TEAMS,
    spend.ad_spend_daily: reports_sql.DAILY_SPEND,
    spend.spend_by_funding_period: reports_sql.FUNDING_PERIODS,
    directories.account_status_sync: reports_sql.ACCOUNT_CHANGES,
    directories.order_source_catalog: reports_sql.SOURCE_CATALOG,
    pages.undeclared_page_ads: reports_sql.UNDECLARED_ADS,
    pages.undeclared_page_queue: reports_sql.QUEUED_PAGES,
    pages.unlinked_pages: reports_sql.UNLINKED_PAGES,
    pages.resigned_owner_sources: reports_sql.RESIGNED_OWNERS,
    worklists.worklist_accounts: plans_sql.ACTIVE_ACCOUNTS,
    worklists.worklist_ads: plans_sql.ADS_TO_FETCH,
    worklists.worklist_creatives: plans_sql.CREATIVES_TO_FETCH,
    worklists.worklist_spending_today: plans_sql.SPENDING_TODAY,
    ad_hoc.orders_by_region: plans_sql.ORDERS_BY_REGION,
    quality.response_validation: analyses_sql.RESPONSE_OUTCOMES,
    quality.order_value_audit: analyses_sql.UNPARSEABLE_ORDER_VALUES,
    quality.validity_conflicts: analyses_sql.PERIOD_CONFLICTS,
    quality.insight_restatement_drift: analyses_sql.RESTATEMENT_DRIFT,
    blind_spots.unconverted_money: analyses_sql.UNCONVERTED_AMOUNTS,
    blind_spots.order_version_lateness: analyses_sql.VERSION_LATENESS,
    blind_spots.attribution_disputes: analyses_sql.ATTRIBUTION_CONFLICTS,
    topups.topup_account_match: analyses_sql.TOPUP_MATCHES,
    topups.topup_vs_spend: analyses_sql.FUNDING_BALANCE,
    targets.team_target_vs_actual: analyses_sql.TEAM_ATTAINMENT,
    targets.employee_target_vs_actual: analyses_sql.EMPLOYEE_ATTAINMENT,
    advertising.utm_link_return: analyses_sql.LINK_PERFORMANCE,
    advertising.campaign_metrics_rollup: analyses_sql.CAMPAIGN_TOTALS,
    advertising.adset_budget_pacing: analyses_sql.BUDGET_PACING,
    fulfilment.delivery_funnel: analyses_sql.CARRIER_FUNNEL,
    fulfilment.top_return_reasons: analyses_sql.RETURN_REASONS,
    fulfilment.order_status_transitions: analyses_sql.STATUS_TRANSITIONS,
    fulfilment.order_tag_summary: analyses_sql.TAG_GROUPS,
    channels.source_tree_roots: analyses_sql.ROOT_CHANNELS,
    buyers.buyer_identity_groups: analyses_sql.BUYER_GROUPS,
    buyers.buyer_cohort_retention: analyses_sql.COHORT_RETENTION,
    products.product_demand_weekly: analyses_sql.WEEKLY_DEMAND,
    expenses.expense_by_team: analyses_sql.MONTHLY_EXPENSES,
    references.broken_references: analyses_sql.UNMATCHED_VALUES,
}

DRY_RUN_JOBS = {
    # In the warehouse, these two already reflect the links that the refresh extracted from posts.
    lookups.fb_creatives_load: loads_sql.CREATIVES,
    worklists.worklist_posts: loads_sql.POSTS_TO_FETCH,
    declared.sheet_mapping_table: loads_sql.SPEND_ENTRIES,
    declared.keyed_sheet_tables: loads_sql.GOALS_AND_TOPUPS,
    daily.daily_by_team: reports_sql.BY_TEAM,
    pages.undeclared_page_ads: reports_sql.UNDECLARED_ADS,
    advertising.utm_link_return: analyses_sql.LINK_PERFORMANCE,
    replays.replay_order_polls: plans_sql.POLLED_ORDERS,
    replays.replay_order_backfill: plans_sql.BACKFILLED_ORDERS,
    replays.replay_search_refresh: plans_sql.REFRESHED_SEARCH,
    replays.replay_social_refresh: plans_sql.REFRESHED_SOCIAL,
    replays.replay_social_restatement: plans_sql.RESTATED_SOCIAL,
    replays.replay_raw_orders: plans_sql.RAW_ORDERS,
    replays.replay_order_changes: plans_sql.ORDER_CHANGES,
    replays.replay_account_snapshots: plans_sql.ACCOUNT_SNAPSHOT,
    replays.replay_load_runs: plans_sql.LOAD_COUNTS,
    replays.replay_ad_details: plans_sql.REFRESHED_DETAILS,
    replays.replay_declarations: loads_sql.TOPUP_VERSIONS,
    ledger.source_owner_ledger: analyses_sql.OWNER_LEDGER,
}


@pytest.mark.parametrize("load", STORED_TABLES, ids=lambda load: load.name)
def test_golden_table_matches_sql(spark, sample, refreshed, load):
    stored_df = Workspace(spark, sample, **job_options(refreshed)).golden(load)
    assert_matches_sql(load.visible(stored_df), STORED_TABLES[load], sample)


@pytest.mark.parametrize("job", WAREHOUSE_JOBS)
def test_warehouse_job_matches_sql(spark, sample, refreshed, job):
    assert_matches_sql(
        job(spark, sample, **job_options(refreshed)), WAREHOUSE_JOBS[job], sample
    )


@pytest.mark.parametrize("job", DRY_RUN_JOBS)
def test_dry_run_job_matches_sql(spark, sample, job):
    assert_matches_sql(job(spark, sample), DRY_RUN_JOBS[job], sample)


def test_refresh_reports_row_count_for_every_job(spark, sample, refreshed):
    sql_by_job = {refresh.LOAD_JOBS[load]: sql for load, sql in STORED_TABLES.items()}
    sql_by_job |= WAREHOUSE_JOBS | DRY_RUN_JOBS
    connection = connect_duckdb(sample)
    expected = [
        (run_order, step.name, len(connection.sql(sql_by_job[step.job]).fetchall()))
        for run_order, step in enumerate(refresh.STEPS, start=1)
    ]
    summary = refresh.warehouse_refresh(spark, sample, **job_options(refreshed))
    assert rows(summary, "run_order", "job", "row_count") == expected


def test_daily_runs_report_on_records_available_at_run_time(spark, sample):
    expected, previous_metrics = [], {}
    for day in (17, 18, 19):
        run_date, metrics = date(2025, 3, day), {}
        connection = connect_duckdb(
            sample, f"fetched_at < '{run_date} 17:00:00' OR {day} = 19"
        )
        for job in daily_runs.REPORTS:
            report = connection.sql(
                WAREHOUSE_JOBS[job].replace(TODAY, f"DATE '{run_date}'")
            )
            for values in report.fetchall():
                row = {
                    "run_day": run_date,
                    "report": job.__name__,
                    "region": None,
                    "team": None,
                }
                row |= zip(report.columns, values)
                key = row["report"], row["region"], row["team"], row["date"]
                metrics[key] = row["total_sales"], row["ad_spend"]
                row |= zip(
                    ("previous_sales", "previous_spend"),
                    previous_metrics.get(key, (None, None)),
                )
                expected.append(row)
        previous_metrics = metrics
    assert_same_records(
        replays.replay_daily_runs(spark, sample).toArrow().to_pylist(), expected
    )

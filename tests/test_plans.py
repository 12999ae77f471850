"""Tests for the query plan properties that jobs need to run at scale."""

import re
from datetime import date, timedelta

import pytest

from tallyhouse.plans import incremental, worklists
from tallyhouse.plans.analyses import advertising, fulfilment, quality, targets
from tallyhouse.plans.loads.orders import ORDERS
from tallyhouse.plans.reports import daily, directories, publishing, sales, spend
from tallyhouse.plans.workspace import Workspace
from tests.support import FETCHED_AT, data_files, job_options, explain_plan, rows

FORBIDDEN_OPERATORS = re.compile(
    r"Cartesian|NestedLoop|BroadcastExchange|EvalPython|InPandas"
)


@pytest.fixture(scope="module")
def nothing_is_small(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def catalog(spark, landing, **options):
    workspace = Workspace(spark, landing, **options)
    tables = map(workspace.golden, directories.CATALOG_TABLES)
    return directories.source_catalog(*tables, workspace.settings)


def team_report(spark, landing, **options):
    workspace = Workspace(spark, landing, **options)
    return daily.daily_report(
        workspace, daily.TEAM_SHEET, daily.get_regional_spend(workspace)
    )


def find_table_scans(df, table_name):
    plan_nodes = explain_plan(df, "formatted").split("\n\n")
    return [
        node for node in plan_nodes if "Location:" in node and f"/{table_name}" in node
    ]


@pytest.mark.parametrize(
    "job",
    [
        team_report,
        catalog,
        spend.ad_spend_daily,
        targets.employee_target_vs_actual,
        advertising.utm_link_return,
        fulfilment.order_tag_summary,
        fulfilment.order_status_transitions,
        quality.order_value_audit,
        worklists.worklist_creatives,
        worklists.worklist_posts,
    ],
)
def test_plan_has_no_broadcast_nested_loop_or_python_udf(
    nothing_is_small, sample, refreshed, job
):
    assert not FORBIDDEN_OPERATORS.search(
        explain_plan(job(nothing_is_small, sample, **job_options(refreshed)))
    )


def test_daily_report_prunes_fact_table_partitions_and_columns(
    spark, sample, refreshed
):
    report_df = team_report(spark, sample, **job_options(refreshed))
    for fact_table in ("pos_orders", "fb_ad_insights", "gg_ad_insights"):
        assert find_table_scans(report_df, fact_table)
        for scan in find_table_scans(report_df, fact_table):
            assert re.search(r"PartitionFilters: .*date#\d+ >= 2025-03-12", scan)
            assert "_set_at" not in scan and "note" not in scan and "clicks" not in scan


@pytest.mark.parametrize(
    "job, first_day",
    [(daily.daily_by_market, "03-12"), (spend.spend_by_funding_period, "03-05")],
)
def test_dry_run_writes_and_reads_only_report_window(
    spark, sample, monkeypatch, job, first_day
):
    monkeypatch.setattr(Workspace, "publish", lambda workspace, df, _: (workspace, df))
    workspace, report_df = job(spark, sample)
    partition_dates = re.findall(r"date=([^/]+)", str(data_files(workspace.warehouse)))
    assert min(partition_dates) == f"2025-{first_day}"
    assert find_table_scans(report_df, "fb_ad_insights")
    for scan in find_table_scans(report_df, "fb_ad_insights") + find_table_scans(
        report_df, "pos_orders"
    ):
        assert re.search(rf"PartitionFilters: .*date#\d+ >= 2025-{first_day}", scan)


def test_publish_sheets_writes_only_order_partitions_in_report_window(
    spark, sample, monkeypatch
):
    def abort_with_file_list(workspace, _):
        raise InterruptedError(data_files(workspace.warehouse))

    monkeypatch.setattr(publishing, "_replacing_reports", abort_with_file_list)
    with pytest.raises(InterruptedError) as exc_info:
        publishing.publish_sheets(spark, sample)
    assert min(re.findall(r"order_date=([^/]+)", str(exc_info.value))) == "2025-03-12"


def test_poll_lists_files_only_in_required_partitions(spark, landing, warehouse):
    def make_order_version(order_id, updated_at):
        order_date = date(2024, 1, 1) + timedelta(weeks=order_id)
        return {
            "id": str(order_id),
            "inserted_at": f"{order_date}T00:00:00",
            "updated_at": updated_at,
        }

    landing.add(
        ORDERS.feed, [make_order_version(n, None) for n in range(40)], shop_id="1"
    )
    Workspace(spark, landing.path, **job_options(warehouse)).run_load(ORDERS)
    landing.add(
        ORDERS.feed, [make_order_version(39, "2025-03-19T02:50:00")], shop_id="1"
    )
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    metrics.reset()
    incremental.poll_orders(
        spark, landing.path, end=FETCHED_AT, **job_options(warehouse)
    )
    assert (
        len(data_files(warehouse)) == 80
        and metrics.METRIC_FILES_DISCOVERED().getCount() < 12
    )


def test_dry_run_handles_orders_moving_into_and_out_of_date_range(spark, landing):
    def make_order_version(order_id, day, **values):
        return {
            "id": order_id,
            "inserted_at": day and f"2025-03-{day}T17:00:00",
            **values,
        }

    versions = [
        make_order_version("enters", "01", cod="5"),
        make_order_version("enters", "11"),
        make_order_version("old", "10"),
    ]
    versions += [make_order_version("leaves", "15"), make_order_version("leaves", "01")]
    landing.add(
        ORDERS.feed,
        [*versions, make_order_version("enters", None, status=3)],
        shop_id="1",
    )
    workspace = Workspace(spark, landing.path)
    records_df = workspace.landed(ORDERS.feed)
    recent_df = ORDERS.golden_from(date(2025, 3, 12), records_df, workspace.settings)
    assert rows(recent_df, "order_id", "cod", "status") == [("enters", 5.0, 3)]
    assert "GreaterThanOrEqual(inserted_at,2025-03-10)" in explain_plan(
        recent_df, "formatted"
    )


def test_dry_run_prunes_landing_columns_and_pushes_down_sheet_filters(spark, sample):
    sales_df = sales.order_sales_vnd(spark, sample)
    (orders_scan,) = find_table_scans(sales_df, "pos_order_records")
    assert "marketer:struct<fb_id:string>" in orders_scan
    assert "histories" not in orders_scan and "note" not in orders_scan
    sheet_scans = find_table_scans(sales_df, "setup_sheets")
    assert len(sheet_scans) == 2 and all(
        "EqualTo(sheet," in scan for scan in sheet_scans
    )


def test_scheduled_run_pushes_date_filter_down_to_landing_scan(spark, sample):
    insights_df = incremental.social_insights_to_restate(Workspace(spark, sample))
    (scan,) = find_table_scans(insights_df, "fb_insight_records")
    assert "GreaterThanOrEqual(date_start,2025-03-16)" in scan


def test_top_return_reasons_applies_window_group_limit_before_shuffle(
    spark, sample, refreshed
):
    plan = explain_plan(
        fulfilment.top_return_reasons(spark, sample, **job_options(refreshed))
    )
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)

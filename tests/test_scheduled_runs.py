"""Tests for polling, restatements, full refresh and failure recovery. All records are synthetic."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import daily_runs, incremental, refresh, replays
from tallyhouse.plans.loads.orders import ORDERS
from tallyhouse.plans.loads.search import SEARCH_ACCOUNTS
from tallyhouse.plans.loads.sheets import USERS
from tallyhouse.plans.loads.social import SOCIAL_ACCOUNTS, SOCIAL_INSIGHTS
from tallyhouse.plans.workspace import Workspace
from tallyhouse.settings import SAMPLE_SETTINGS
from tallyhouse.sinks.tables import Table
from tallyhouse.sources import feeds
from tests.support import data_files, utc_ms, job_options, rows


def today_at(hour, minute=0):
    return datetime(2025, 3, 19, hour, minute)


def land_orders(landing, **timestamps_by_order):
    versions = [
        {"id": order_id, "updated_at": updated_at.isoformat(), "fetched_at": fetched_at}
        for order_id, (updated_at, fetched_at) in timestamps_by_order.items()
    ]
    landing.add(feeds.ORDER_RECORDS, versions, shop_id="1")


def inject_raw_write_failure(monkeypatch, failing_load):
    original_load_raw = Workspace.load_raw

    def load_raw_or_fail(workspace, load, records):
        if load is failing_load:
            raise OSError("disk full")
        original_load_raw(workspace, load, records)

    monkeypatch.setattr(Workspace, "load_raw", load_raw_or_fail)


def test_polls_overlap_resume_after_failure_and_defer_late_data_to_backfill(
    spark, landing, warehouse, monkeypatch
):
    land_orders(
        landing,
        too_old=(today_at(9, 34), today_at(9, 40)),
        first=(today_at(9, 35), today_at(9, 40)),
        overlap=(today_at(9, 55), today_at(10, 10)),
        late=(today_at(9, 54), today_at(10, 10)),
    )
    workspace = Workspace(spark, landing.path, **job_options(warehouse))

    def run_job(job, hour):
        orders_df = job(
            spark, landing.path, end=today_at(hour), **job_options(warehouse)
        )
        return dict(rows(orders_df, "order_id", "hour(last_run)"))

    assert run_job(incremental.poll_orders, 10) == {"first": 10}
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_raw_write_failure(patch, ORDERS)
        run_job(incremental.poll_orders, 11)
    assert incremental.read_order_cursor(workspace) == today_at(10)
    assert run_job(incremental.poll_orders, 11) == {"first": 10, "overlap": 11}
    assert rows(workspace.raw_table(ORDERS).read(), "id") == [("first",), ("overlap",)]

    polled_rows = rows(ORDERS.visible(workspace.golden(ORDERS)))
    assert set(run_job(incremental.backfill_orders, 12)) == {
        "too_old",
        "first",
        "overlap",
        "late",
    }
    backfilled_df = ORDERS.visible(workspace.golden(ORDERS))
    assert rows(backfilled_df.filter("order_id IN ('first', 'overlap')")) == polled_rows
    assert incremental.read_order_cursor(workspace) == today_at(12)


def test_social_runs_update_only_active_accounts_in_target_partitions(
    spark, landing, warehouse
):
    accounts = [{"id": "on", "account_status": 3}, {"id": "off", "account_status": 2}]
    landing.add(feeds.SOCIAL_ACCOUNT_RECORDS, accounts)
    insights = [
        {"ad_id": account_id, "account_id": account_id, "date_start": f"2025-03-{day}"}
        for account_id in ("on", "off")
        for day in (15, 16, 19)
    ]
    landing.add(feeds.SOCIAL_INSIGHT_RECORDS, insights, spend="5")
    workspace = Workspace(spark, landing.path, **job_options(warehouse))
    for load in (SOCIAL_ACCOUNTS, SOCIAL_INSIGHTS):
        workspace.run_load(load)
    table_path = workspace.path("golden", SOCIAL_INSIGHTS.name)
    files_before = data_files(table_path)
    landing.add(feeds.SOCIAL_INSIGHT_RECORDS, insights, spend="3")

    def run_and_get_restated(job):
        result_df = job(spark, landing.path, **job_options(warehouse))
        return rows(result_df.filter("spend != 5"), "ad_id", "day(date)", "spend")

    assert run_and_get_restated(incremental.refresh_social_insights) == [
        ("on", 19, 3.0)
    ]
    assert run_and_get_restated(incremental.restate_social_insights) == [
        ("on", 16, 3.0),
        ("on", 19, 3.0),
    ]
    assert [name[:15] for name in files_before & data_files(table_path)] == [
        "date=2025-03-15"
    ]


def test_search_refresh_skips_manager_accounts_and_excluded_or_null_teams(
    spark, landing
):
    accounts = {
        1: ("A", False),
        2: ("A", True),
        3: ("Team M0", False),
        4: (None, False),
    }
    for account_id, (team, is_manager) in accounts.items():
        client = {"id": account_id, "manager": is_manager, "status": "ENABLED"}
        landing.add(SEARCH_ACCOUNTS.feed, [{"team": team, "customer_client": client}])
        insights = [{"segments": {"date": f"2025-03-{day}"}} for day in (18, 19)]
        ad = {"ad": {"id": account_id}}
        landing.add(
            feeds.SEARCH_INSIGHT_RECORDS,
            insights,
            account_id=str(account_id),
            ad_group_ad=ad,
        )
    result_df = incremental.refresh_search_insights(spark, landing.path)
    assert rows(result_df, "ad_id", "day(date)") == [(1, 19)]


def test_failed_job_blocks_only_downstream_jobs_and_restart_skips_completed_jobs(
    spark, landing, warehouse, monkeypatch
):
    jobs = ["users_load", "source_owners_load", "resigned_owner_sources"]
    jobs += ["fb_accounts_load", "account_status_sync"]
    landing.add(feeds.SOCIAL_ACCOUNT_RECORDS, [{"id": "a", "team": "A"}])
    with monkeypatch.context() as patch, pytest.raises(
        refresh.RefreshFailed
    ) as exc_info:
        inject_raw_write_failure(patch, USERS)
        refresh.warehouse_refresh(spark, landing.path, jobs, **job_options(warehouse))
    assert (exc_info.value.failed, exc_info.value.blocked) == (
        ["users_load"],
        [jobs[2]],
    )

    completed_paths = [
        f"{warehouse}/golden/source_owners",
        f"{warehouse}/outbound/account_status_creates",
    ]
    files_before = list(map(data_files, completed_paths))
    summary_df = refresh.warehouse_refresh(
        spark, landing.path, jobs, **job_options(warehouse)
    )
    assert dict(rows(summary_df, "job", "row_count")) == dict(
        zip(jobs, [0, 0, 0, 1, 1])
    )
    assert all(files_before) and list(map(data_files, completed_paths)) == files_before


def test_invalid_landing_data_fails_validation_before_any_write(
    spark, tmp_path, warehouse
):
    pq.write_table(pa.table({"seq": ["1"]}), feeds.WORK_SHEETS.path(str(tmp_path)))
    with pytest.raises(ValueError) as exc_info:
        refresh.warehouse_refresh(spark, str(tmp_path), **job_options(warehouse))
    assert "pos_order_records: no Parquet data" in str(exc_info.value)
    assert "work_sheets.seq: expected bigint, found string" in str(exc_info.value)
    assert not Path(warehouse).exists()


def test_raises_on_unknown_job_or_missing_golden_table(spark, landing, warehouse):
    with pytest.raises(ValueError, match="no_such_job"):
        refresh.warehouse_refresh(spark, landing.path, ["no_such_job"])
    with pytest.raises(FileNotFoundError, match="fb_ad_accounts"):
        incremental.refresh_social_insights(
            spark, landing.path, **job_options(warehouse)
        )


def test_warehouse_requires_settings_and_valid_table_names(spark, landing, warehouse):
    with pytest.raises(ValueError, match="settings"):
        incremental.poll_orders(spark, landing.path, warehouse=warehouse)
    for name in ("", "..", "a/b"):
        with pytest.raises(ValueError, match="name"):
            Workspace(spark, landing.path, **job_options(warehouse)).table(
                "golden", name
            )


def test_account_snapshots_are_replayed_in_fetch_order(spark, landing, monkeypatch):
    for hour in (11, 9, 10):
        landing.add(
            SOCIAL_ACCOUNTS.feed,
            [{"id": str(hour), "team": "A"}],
            fetched_at=today_at(hour),
        )
    original_snapshot = incremental.snapshot_accounts
    applied_ids = []

    def snapshot_spy(workspace, listing_df):
        applied_ids.append(rows(listing_df, "id"))
        return original_snapshot(workspace, listing_df)

    monkeypatch.setattr(incremental, "snapshot_accounts", snapshot_spy)
    assert rows(replays.replay_account_snapshots(spark, landing.path), "id") == [
        ("11",)
    ]
    assert applied_ids == [[("9",)], [("10",)], [("11",)], []]


def test_change_count_includes_out_of_order_versions(spark, landing):
    versions = [
        {"seq": seq, "status": status} for seq, status in ((1, 0), (2, 1), (3, 0))
    ]
    landing.add(
        ORDERS.feed, [*versions, {"seq": 4, "id": "other"}], shop_id="1", id="7"
    )
    workspace = Workspace(spark, landing.path)

    def apply_batch(predicate):
        batch_df = workspace.landed(ORDERS.feed).filter(predicate)
        table = incremental.track_order_changes(workspace, batch_df)
        return rows(table.read(), "order_id", "status", "change_count")

    assert apply_batch("seq != 2") == [("7", 0, 0), ("other", None, 0)]
    assert apply_batch("seq IN (2, 3)") == [("7", 0, 2), ("other", None, 0)]


def test_in_order_versions_update_change_count_without_reading_history(
    spark, landing, monkeypatch
):
    landing.add(
        ORDERS.feed,
        [{"status": status} for status in (0, 1, 1, 0)],
        shop_id="1",
        id="7",
    )
    workspace = Workspace(spark, landing.path)
    for predicate, expected_count in (
        ("seq <= 20", 1),
        ("seq = 30", 1),
        ("seq = 40", 2),
    ):
        batch_df = workspace.landed(ORDERS.feed).filter(predicate)
        table = incremental.track_order_changes(workspace, batch_df)
        assert rows(table.read(), "change_count") == [(expected_count,)]
        monkeypatch.setattr(Table, "read", lambda *_: 1 / 0)


def test_daily_runs_load_incrementally_and_recover_from_failure(
    spark, landing, warehouse, monkeypatch
):
    rate = {
        "Tiền tệ": "VND",
        "Tỉ giá VND": 1,
        "Từ ngày": 0,
        "Đến ngày": utc_ms(2099, 1, 1),
    }
    landing.add_sheet(feeds.SETUP_SHEETS, "exchange_rates", r=rate)
    landing.add(SOCIAL_ACCOUNTS.feed, [{"id": "a", "team": "A", "currency": "VND"}])
    versions = [
        {"spend": "5", "fetched_at": today_at(16, 59)},
        {"spend": "3", "fetched_at": today_at(17)},
    ]
    landing.add(
        SOCIAL_INSIGHTS.feed,
        versions,
        ad_id="1",
        account_id="a",
        date_start="2025-03-19",
    )

    def run_for_day(day):
        settings = replace(SAMPLE_SETTINGS, today=date(2025, 3, day))
        history_df = daily_runs.daily_run(
            spark, landing.path, warehouse=warehouse, settings=settings
        )
        overview_df = history_df.filter("report = 'daily_overview'")
        return rows(overview_df, "day(run_day)", "ad_spend", "previous_spend")

    original_load, loaded_tables = Workspace.load, []

    def load_spy(workspace, table, records):
        loaded_tables.append(table)
        original_load(workspace, table, records)

    monkeypatch.setattr(Workspace, "load", load_spy)
    assert run_for_day(19) == [(19, 5.0, None)]
    assert len(loaded_tables) == len(set(loaded_tables)) == 12
    account_files = data_files(f"{warehouse}/golden/{SOCIAL_ACCOUNTS.name}")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_raw_write_failure(patch, SOCIAL_INSIGHTS)
        run_for_day(20)
    assert run_for_day(20) == [(19, 5.0, None), (20, 3.0, 5.0)]
    assert rows(
        spark.read.parquet(f"{warehouse}/raw/{SOCIAL_INSIGHTS.name}"), "spend"
    ) == [("3",)]
    assert data_files(f"{warehouse}/golden/{SOCIAL_ACCOUNTS.name}") == account_files
    with pytest.raises(ValueError, match="already"):
        run_for_day(19)

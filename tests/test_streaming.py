"""Tests for streaming jobs, which resume from their checkpoint on each run. All data is synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.loads.orders import ORDERS
from tallyhouse.plans.loads.sheets import MARKETERS, RATES, SHOPS
from tallyhouse.plans.workspace import Workspace
from tallyhouse.session import CLUSTER_SQL_DEFAULTS
from tallyhouse.sinks.tables import Table
from tallyhouse.sinks.upsert import PendingWrite
from tallyhouse.sources import feeds
from tallyhouse.streaming import ads, orders, sheets, tables
from tallyhouse.streaming.follow import Pace
from tests.support import data_files, utc_ms, job_options, rows

ONE_FILE_PER_BATCH = Pace(bytes_per_batch=1)


def test_late_order_version_only_updates_fields_without_newer_values(
    spark, landing, warehouse
):
    def ingest(*versions):
        landing.add(feeds.ORDER_RECORDS, versions, shop_id="1", id="7")
        orders_df = orders.stream_orders(
            spark, landing.path, ONE_FILE_PER_BATCH, True, **job_options(warehouse)
        )
        return rows(orders_df, "status", "cod", "last_seq")

    assert ingest({"seq": 1, "cod": "1"}, {"seq": 3, "status": 3}) == [(3, 1.0, 3)]
    assert ingest({"seq": 2, "status": 2, "cod": "2"}, {"seq": 1, "cod": "1"}) == [
        (3, 2.0, 3)
    ]
    workspace = Workspace(spark, landing.path, **job_options(warehouse))
    assert rows(workspace.raw_table(ORDERS).read(), "status", "cod") == [("3", "2")]
    files_before = data_files(warehouse)
    orders.stream_orders(spark, landing.path, **job_options(warehouse))
    assert data_files(warehouse) == files_before


def test_daily_sales_retracts_stale_totals_after_crash_between_writes(
    spark, landing, warehouse, monkeypatch
):
    rate = {
        "Tiền tệ": "VND",
        "Tỉ giá VND": 1,
        "Từ ngày": 0,
        "Đến ngày": utc_ms(2099, 1, 1),
    }
    landing.add_sheet(feeds.SETUP_SHEETS, "exchange_rates", r=rate)
    landing.add_sheet(feeds.SETUP_SHEETS, "shops", s={"Shop id": "1", "Tiền tệ": "VND"})
    for load in (RATES, SHOPS):
        Workspace(spark, landing.path, **job_options(warehouse)).run_load(load)

    def ingest(*versions):
        landing.add(feeds.ORDER_RECORDS, versions, shop_id="1")
        totals_df = orders.stream_daily_sales(
            spark, landing.path, **job_options(warehouse)
        )
        return rows(
            totals_df, "day(date)", "order_count", "closed_orders", "total_sales"
        )

    def make_order(order_id, day):
        amounts = {"cod": "10", "transfer_money": "0", "fee_marketplace": "0"}
        return {"id": order_id, "inserted_at": f"2025-03-0{day}T00:00:00", **amounts}

    initial_orders = [
        make_order("moved", 1),
        make_order("cancelled", 2),
        make_order("tagged", 3),
        make_order("kept", 4),
    ]
    assert ingest(*initial_orders) == [(day, 1, 1, 10.0) for day in (1, 2, 3, 4)]
    corrections = [
        {"id": "cancelled", "status": 6},
        {"id": "tagged", "tags": [{"id": 64}]},
    ]
    files_before = data_files(warehouse)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PendingWrite, "write", lambda _: 1 / 0)
        ingest(make_order("moved", 2), *corrections)
    assert ingest() == [(2, 2, 1, 10.0), (4, 1, 1, 10.0)]
    unchanged_files = [
        name for name in files_before & data_files(warehouse) if "date=" in name
    ]
    assert len(unchanged_files) == 2 and all(
        "date=2025-03-04" in name for name in unchanged_files
    )


def test_restated_daily_ad_spend_updates_account_totals(spark, landing, warehouse):
    def ingest(*records):
        landing.add(
            feeds.SOCIAL_INSIGHT_RECORDS,
            records,
            date_start="2025-03-01",
            account_id="a",
        )
        totals_df = ads.stream_account_spend(
            spark, landing.path, **job_options(warehouse)
        )
        return rows(totals_df, "account_id", "ad_count", "spend")

    assert ingest({"ad_id": "1", "spend": "5"}, {"ad_id": "2", "spend": "7"}) == [
        ("a", 2, 12.0)
    ]
    reduced = {"ad_id": "1", "spend": "4"}
    reassigned = {"ad_id": "2", "spend": "7", "account_id": "b"}
    stale = {"ad_id": "1", "spend": "9", "seq": 1}
    assert ingest(reduced, reassigned, stale) == [("a", 1, 4.0), ("b", 1, 7.0)]


def test_late_snapshot_recomputes_adjacent_status_changes(spark, landing, warehouse):
    def ingest(*snapshots):
        records = [{"seq": seq, "account_status": status} for seq, status in snapshots]
        landing.add(feeds.SOCIAL_ACCOUNT_RECORDS, records, id="a", team="A")
        changes_df = ads.stream_status_changes(
            spark, landing.path, **job_options(warehouse)
        )
        return rows(changes_df, "seq", "old_status", "new_status", "is_active")

    assert ingest((9, None)) == []
    assert ingest((1, 3), (2, 1), (2, 1), (6, 2)) == [(2, 3, 1, True), (6, 1, 2, False)]
    assert ingest((4, 2), (6, 2)) == [(2, 3, 1, True), (4, 1, 2, False)]


def test_streams_single_file_feed(spark, sample):
    assert ads.stream_status_changes(spark, sample).count() > 0


def test_in_order_snapshots_skip_history_and_rewrite_only_their_partition(
    spark, landing, warehouse, monkeypatch
):
    read_paths, original_read = [], Table.read
    monkeypatch.setattr(
        Table,
        "read",
        lambda *args: read_paths.append(args[0].folder.path) or original_read(*args),
    )

    def ingest(day, status, **common_fields):
        read_paths.clear()
        records = [
            {"id": str(account_id), "account_status": status, **common_fields}
            for account_id in range(5)
        ]
        landing.add(
            feeds.SOCIAL_ACCOUNT_RECORDS, records, fetched_at=datetime(2025, 3, day)
        )
        return ads.stream_status_changes(
            spark, landing.path, **job_options(warehouse)
        ).count()

    assert (ingest(1, 1), ingest(2, 2)) == (0, 5)
    files_before = data_files(f"{warehouse}/summaries")
    assert ingest(3, 1) == 10 and files_before < data_files(f"{warehouse}/summaries")
    assert not any(path.endswith("sightings") for path in read_paths)


def test_batch_emits_only_affected_cells_and_late_data_does_not_overwrite_state(
    spark, landing, warehouse, monkeypatch
):
    emitted, original_upsert = [], Workspace.upsert

    def spy_upsert(workspace, table, cells_df, rule):
        emitted.append(rows(cells_df, "record_id", "field_name", "value.json"))
        return original_upsert(workspace, table, cells_df, rule)

    monkeypatch.setattr(Workspace, "upsert", spy_upsert)
    landing.add_sheet(
        feeds.WORK_SHEETS, "any", **{f"r{n}": {"a": 1, "b": 1} for n in range(40)}
    )
    sheets.stream_sheet_cells(spark, landing.path, **job_options(warehouse))
    late_record = {"seq": 1, "record_id": "r7", "fields": json.dumps({"a": 0, "c": 0})}
    landing.add(feeds.WORK_SHEETS, [late_record], sheet="any")
    assert (
        sheets.stream_sheet_cells(spark, landing.path, **job_options(warehouse)).count()
        == 81
    )
    assert emitted[1:] == [[("r7", "a", "1"), ("r7", "c", "0")]]


def test_streamed_sheet_matches_batch_load_and_updates_timestamp_only_on_change(
    spark, landing, warehouse
):
    session = spark.newSession()
    for setting in CLUSTER_SQL_DEFAULTS.items():
        session.conf.set(*setting)

    def ingest(*versions):
        records = [
            {"seq": seq, "record_id": record_id, "fields": json.dumps(fields)}
            for seq, record_id, fields in versions
        ]
        landing.add(feeds.WORK_SHEETS, records, sheet="marketers")
        streamed_df = tables.stream_golden_table(
            session, landing.path, "marketers", **job_options(warehouse)
        )
        batch_df = Workspace(spark, landing.path).golden(MARKETERS)
        assert rows(streamed_df) == rows(MARKETERS.visible(batch_df))
        stored_df = spark.read.parquet(f"{warehouse}/golden/marketers")
        return dict(rows(stored_df, "record_id", "etl_timestamp"))

    record_ids = ("repeated", "outdated", "filled", "changed", "spared")
    timestamps_before = ingest(
        *((10 + n, record_id, {"Team": "A"}) for n, record_id in enumerate(record_ids))
    )
    updates = [(20, {"Team": "A"}), (1, {"Team": "B"}), (2, {"marketer_id": "7"})]
    updates.append((21, {"Team": "B"}))
    timestamps_after = ingest(
        *(
            (seq, record_id, fields)
            for record_id, (seq, fields) in zip(record_ids, updates)
        )
    )
    assert [
        key for key in record_ids if timestamps_after[key] != timestamps_before[key]
    ] == ["filled", "changed"]
    with pytest.raises(ValueError, match="full listings"):
        tables.stream_golden_table(spark, landing.path, "fb_ad_accounts")


def test_cells_preserve_latest_non_null_value_and_json_type(spark, landing, warehouse):
    landing.add_sheet(feeds.WORK_SHEETS, "any", other={"untouched": 1})

    def ingest(fields):
        landing.add_sheet(feeds.WORK_SHEETS, "any", row=fields)
        cells = sheets.stream_sheet_cells(
            spark, landing.path, **job_options(warehouse)
        ).collect()
        return {
            cell.field_name: (cell.value_text, json.loads(cell.value_json))
            for cell in cells
        }

    ingest(
        {
            "a.b?": "old",
            "cleared": 'say "x"\n',
            "word": "null",
            "blank": None,
            "flag": False,
        }
    )
    ingest('{"a.b?": "cut off')
    assert ingest(
        {"a.b?": "12", "A.B?": 12, "cleared": "None", "list": [{"id": None}]}
    ) == {
        "a.b?": ("12", "12"),
        "A.B?": (None, 12),
        "cleared": ('say "x"\n', 'say "x"\n'),
        "word": ("null", "null"),
        "flag": (None, False),
        "untouched": (None, 1),
        "list": (None, [{"id": None}]),
    }

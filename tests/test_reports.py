"""Tests for reports and publishing, using small hand-calculated cases. All rows are synthetic."""

import json
import unicodedata
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import AnalysisException

from tallyhouse.plans import ad_hoc, worklists
from tallyhouse.plans import expected_sql as plans_sql
from tallyhouse.plans.analyses import quality, topups
from tallyhouse.plans.loads import declared
from tallyhouse.plans.reports import daily, directories, pages, publishing, sales, spend
from tallyhouse.plans.workspace import Workspace
from tallyhouse.settings import SAMPLE_SETTINGS
from tallyhouse.sinks import outbound as sending
from tallyhouse.sinks.tables import Table
from tallyhouse.sources import feeds
from tests.support import (
    assert_matches_sql,
    assert_same_records,
    connect_duckdb,
    utc_ms,
    job_options,
    rows,
)

ALWAYS_VALID = {"Từ ngày": 0, "Đến ngày": utc_ms(2099, 1, 1)}
RECENTLY_MODIFIED = {"Last Modified Date": utc_ms(2025, 3, 19)}
TODAY_START_MS = utc_ms(2025, 3, 18, 17)


def get_outbound_table(spark, warehouse, name):
    return Table(spark, f"{warehouse}/outbound/{name}")


def read_in_file_order(table, columns):
    return duckdb.sql(
        f"SELECT {columns} FROM '{table.folder.path}/*/*.parquet'"
    ).fetchall()


def test_daily_overview_matches_hand_calculated_totals(spark, landing):
    north_shop = {
        "Shop id": 1,
        "Region": "North",
        "Tiền tệ": "USD",
        "Các Team phụ trách": ["A"],
    }
    south_shop = {**north_shop, "Shop id": 2, "Region": "South"}
    landing.add_sheet(feeds.SETUP_SHEETS, "shops", s1=north_shop, s2=south_shop)
    rate = {"Tiền tệ": "USD", "Tỉ giá VND": 25_000, **ALWAYS_VALID}
    landing.add_sheet(feeds.SETUP_SHEETS, "exchange_rates", r=rate)
    orders = [{"id": "1"}, {"id": "1", "shop_id": "2"}, {"id": "2", "status": 6}]
    orders.append({"id": "3", "tags": [None, {"id": 64}]})
    amounts = {"cod": "1000", "transfer_money": "500", "fee_marketplace": "10"}
    local_midnight = "2025-03-18T17:00:00"
    landing.add(
        feeds.ORDER_RECORDS, orders, shop_id="1", inserted_at=local_midnight, **amounts
    )
    landing.add(
        feeds.SOCIAL_ACCOUNT_RECORDS, [{"id": "a", "team": "A", "currency": "USD"}]
    )
    insights = [{"date_start": f"2025-03-{day}"} for day in (11, 12, 19)]
    landing.add(
        feeds.SOCIAL_INSIGHT_RECORDS, insights, ad_id="ad", account_id="a", spend="2"
    )
    landing.add(
        feeds.SEARCH_ACCOUNT_RECORDS, [{"team": "A", "customer_client": {"id": 5}}]
    )
    search_ad = {
        "ad_group_ad": {"ad": {"id": 1}},
        "metrics": {"cost_micros": 25_002_000_000},
    }
    insights = [{"segments": {"date": f"2025-03-{day}"}} for day in (18, 19)]
    landing.add(feeds.SEARCH_INSIGHT_RECORDS, insights, account_id="5", **search_ad)
    # The order duplicated across shops counts once; team spend counts in both of its regions.
    assert rows(daily.daily_overview(spark, landing.path)) == [
        (date(2025, 3, 12), None, None, 100_000.0, 1.0),
        (date(2025, 3, 19), 375_010.0, 0.5, 150_004.0, 0.4),
    ]
    spend_once_settings = replace(SAMPLE_SETTINGS, overview_counts_spend_once=True)
    report_df = daily.daily_overview(spark, landing.path, settings=spend_once_settings)
    assert rows(report_df, "ad_spend", "ad_cost_ratio") == [
        (50_000.0, 1.0),
        (75_002.0, 0.2),
    ]


def test_market_report_includes_only_social_spend_for_null_region(spark):
    sales_df = spark.sql(
        """SELECT 1 date, 'm' marketer_id, * FROM VALUES ('a', 'N', 100d, 1),
        ('b', 'N', 70d, 0), ('c', NULL, 50d, 1), ('d', 'S', 9d, 1)
        t(order_id, region, sales, closed)"""
    )
    spend_df = spark.sql(
        """SELECT 1 date, * FROM VALUES ('N', 'facebook', 10d), ('N', 'google', 15d),
        (NULL, 'facebook', 3d), (NULL, 'google', 4d), ('S', 'google', 1d)
        t(region, network, spend)"""
    )
    assert rows(daily.build_market_report(sales_df, spend_df)) == [
        (None, 1, None, None, 3.0, 1.0),
        ("N", 1, 100.0, 0.5, 25.0, 0.25),
    ]


def test_team_report_includes_only_groups_with_closed_orders(spark):
    attributed_df = spark.sql(
        """SELECT 'N' region, 1 date, * FROM VALUES ('A', 100d, 1, 2),
        ('A', 30d, 0, 2), ('no spend', NULL, 1, 1), ('none closed', 5d, 0, 1), (NULL, 8d, 1, 1)
        t(team, sales, closed, weight)"""
    )
    spend_df = spark.sql(
        """SELECT 1 date, * FROM VALUES ('N', 'A', 20d), ('N', 'A', 30d),
        ('S', 'A', 7d), ('N', 'none closed', 9d), ('N', NULL, 6d), (NULL, 'no spend', 4d)
        t(region, team, spend)"""
    )
    assert rows(daily.by_team(attributed_df, spend_df)) == [
        ("N", 1, None, 8.0, 1.0, 0.0, 0.0),
        ("N", 1, "A", 200.0, 0.5, 50.0, 0.25),
        ("N", 1, "no spend", 0.0, 1.0, 0.0, 1.0),
    ]


def test_worklists_include_ids_never_loaded_or_with_spend_today(spark):
    insights_df = spark.sql("""SELECT 'a' account_id, 'fetcher' team, 1d spend, ad_id,
        DATE'2025-03-19' - ago date FROM VALUES ('new', 5), ('idle', 1), ('live', 0), ('bare', 0)
        t(ad_id, ago)""")
    ads_df = spark.sql("""FROM VALUES ('a', 'idle', 'missing'), ('a', 'live', 'loaded'),
        ('unknown', 'bare', NULL) t(account_id, ad_id, creative_id)""")
    accounts_df = spark.sql("SELECT 'a' id, 'owner' team")
    creatives_df = ads_df.filter("ad_id = 'live'")
    assert rows(
        worklists.get_ads_to_fetch(insights_df, ads_df, accounts_df, SAMPLE_SETTINGS)
    ) == [
        ("fetcher", "bare"),
        ("fetcher", "live"),
        ("owner", "new"),
    ]
    to_fetch_df = worklists.get_creatives_to_fetch(
        insights_df, ads_df, creatives_df, accounts_df, SAMPLE_SETTINGS
    )
    assert rows(to_fetch_df) == [
        (None, None),
        ("fetcher", "loaded"),
        ("owner", "missing"),
    ]


def test_page_is_unlinked_only_if_no_team_has_access(spark, landing):
    ads = [
        {"ad_id": name, "spend": "1"} for name in ("reached", "lost", "never looked up")
    ]
    landing.add(
        feeds.SOCIAL_INSIGHT_RECORDS, ads, account_id="a", date_start="2025-01-01"
    )
    landing.add_lookup(
        "ad", *({"id": n, "creative": {"id": n}} for n in ("reached", "lost"))
    )
    landing.add_lookup(
        "creative", *({"id": n, "actor_id": n} for n in ("reached", "lost"))
    )
    landing.add(feeds.SOCIAL_ACCOUNT_RECORDS, [{"id": "a", "team": "A"}])
    landing.add_bodies(feeds.PAGE_RESPONSES, [{"id": "reached"}], team="B")
    assert rows(pages.unlinked_pages(spark, landing.path)) == [
        ("A", None),
        ("A", "lost"),
    ]


def test_attribution_prefers_utm_link_then_owner_on_order_date_then_marketer(
    spark, landing
):
    owner = {
        "ID Nguồn đơn hàng": "s",
        "Team": "B",
        **ALWAYS_VALID,
        "Đến ngày": TODAY_START_MS,
    }
    landing.add_sheet(
        feeds.WORK_SHEETS, "utm_links", link={"Team": "A", **RECENTLY_MODIFIED}
    )
    landing.add_sheet(
        feeds.WORK_SHEETS, "source_owners", o={**owner, **RECENTLY_MODIFIED}
    )
    landing.add_sheet(feeds.WORK_SHEETS, "marketers", m={"marketer_id": 7, "Team": "C"})
    landing.add(
        feeds.SOURCE_RECORDS, [{"shop_id": "1", "id": "s", "custom_id": "custom"}]
    )
    orders = [
        {"id": "1", "p_utm_source": "link"},
        {"id": "2"},
        {"id": "3", "inserted_at": "2025-03-18T17:00:00"},
        {"id": "4", "shop_id": "2", "marketer": None},
    ]
    defaults = {"shop_id": "1", "account": "custom", "marketer": {"fb_id": "7"}}
    landing.add(
        feeds.ORDER_RECORDS, orders, inserted_at="2025-03-18T16:59:59", **defaults
    )
    attributed_df = sales.order_team_attribution(spark, landing.path)
    assert rows(attributed_df, "order_id", "source_id", "team", "route") == [
        ("1", "s", "A", "utm"),
        ("2", "s", "B", "owner"),
        ("3", "s", "C", "marketer"),
        ("4", "custom", None, None),
    ]


def test_duplicate_sheet_rows_increase_order_weight_without_join_fanout(spark, landing):
    owner = {"ID Nguồn đơn hàng": "s", "Team": "B", **ALWAYS_VALID, **RECENTLY_MODIFIED}
    for sheet, fields in (
        ("source_owners", owner),
        ("marketers", {"marketer_id": "7"}),
    ):
        landing.add_sheet(
            feeds.WORK_SHEETS, sheet, **{f"r{n}": fields for n in range(300)}
        )
    order = {"shop_id": "1", "id": "1", "account": "s", "marketer": {"fb_id": "7"}}
    landing.add(feeds.ORDER_RECORDS, [order], inserted_at="2025-03-18T00:00:00")
    attributed_df = sales.get_team_sales(Workspace(spark, landing.path))
    assert rows(attributed_df, "team", "weight") == [("B", 90_000)]


def test_duplicate_exchange_rate_doubles_spend_and_missing_rate_yields_null(spark):
    spend_df = spark.sql(
        """SELECT 'a' account_id, 2d spend, DATE'2025-01-01' + int(id) date
        FROM range(2)"""
    )
    accounts_df = spark.sql("SELECT 'a' id, 'A' team, 'USD' currency")
    rates_df = spark.sql(
        """SELECT 'USD' currency, 10d exchange_rate_to_vnd,
        TIMESTAMP_NTZ'2025-01-01' from_at, TIMESTAMP_NTZ'2025-01-02' until_at FROM range(2)"""
    )
    converted_df = spend.convert_social_spend_to_vnd(spend_df, accounts_df, rates_df)
    assert rows(converted_df, "day(date)", "spend") == [(1, 40.0), (2, None)]


def test_funding_period_requires_spend_in_period_and_lookback_window(spark):
    daily_spend = [
        ("a", date(2024, 1, day), amount)
        for day, amount in [(1, 10.0), (2, 20.0), (3, 40.0)]
    ]
    insights_df = spark.createDataFrame(
        daily_spend, "account_id string, date date, spend double"
    )
    accounts_df = spark.sql("SELECT 'a' id, 'A' team, 'Main' name")
    settings = replace(SAMPLE_SETTINGS, today=date(2024, 1, 3))
    report_df = spend.lookback_spend(insights_df, accounts_df, settings)
    timestamps_ms = (utc_ms(2024, 1, 3), utc_ms(2023, 12, 31), utc_ms(2024, 1, 2))
    assert rows(report_df) == [("A", "Main", "Facebook", *timestamps_ms, 30.0, 2)]


def test_assignment_ending_at_midnight_still_declares_page_on_end_date(spark):
    ads_df = spark.sql(
        "FROM VALUES 'ended', 'ends', 'gone', 'exempt', NULL AS t(page_id)"
    )
    sources_df = spark.sql(
        "FROM VALUES ('ended', 0), ('ends', 0), ('gone', -1) t(id, updated_flag)"
    )
    end_times = {
        "ended": datetime(2025, 3, 18, 16, 59),
        "ends": datetime(2025, 3, 18, 17),
    }
    owners_df = spark.createDataFrame(
        [
            (page_id, datetime(2025, 1, 1), end_time)
            for page_id, end_time in end_times.items()
        ],
        "order_source_id string, from_at timestamp_ntz, until_at timestamp_ntz",
    )
    settings = replace(SAMPLE_SETTINGS, exempt_pages=["exempt"])
    undeclared_df = pages.find_undeclared_ads(ads_df, sources_df, owners_df, settings)
    assert rows(undeclared_df) == [
        ("ended", pages.REASON_NO_OWNER),
        ("gone", pages.REASON_NOT_A_SOURCE),
    ]


def test_account_status_changes_only_once_when_access_is_lost(spark, landing):
    access_lost = directories.ACCESS_LOST
    statuses = {"disabled": 2, "same": 1, "new": 1}
    listing = [
        {"id": name, "account_status": status} for name, status in statuses.items()
    ]
    landing.add(feeds.SOCIAL_ACCOUNT_RECORDS, listing, team="A")
    sheet_statuses = {
        "disabled": "ACTIVE",
        "same": "ACTIVE",
        "just_lost": "ACTIVE",
        "was_lost": access_lost,
    }
    sheet_records = {
        k: {"ID TKQC": k, "Team": "A", "Trạng thái TKQC": v}
        for k, v in sheet_statuses.items()
    }
    landing.add_sheet(feeds.WORK_SHEETS, "account_status", **sheet_records)
    landing.add_sheet(feeds.WORK_SHEETS, "account_status", same='{"cut off')
    leaders = {
        name: {"Team": "A", "Leader": [{"id": name}]} for name in ("first", "another")
    }
    landing.add_sheet(feeds.SETUP_SHEETS, "team_leaders", **leaders)
    changes_df = directories.account_status_sync(spark, landing.path)
    assert rows(changes_df, "account_id", "action", "new_status", "status_changed") == [
        ("disabled", "update", "DISABLED", True),
        ("just_lost", "update", access_lost, True),
        ("new", "create", None, None),
        ("same", "update", "ACTIVE", False),
        ("was_lost", "update", None, False),
    ]
    assert set(rows(changes_df, "leader_id")) == {("first",)}


@pytest.mark.parametrize("other_id, extra_pages", [("'2'", [("page",)]), ("NULL", [])])
def test_catalog_lists_unknown_pages_only_if_no_source_id_is_null(
    spark, other_id, extra_pages
):
    sources_df = spark.sql(
        f"""SELECT 's' shop_id, explode(array('1', {other_id})) id, 'n' name,
        '1' parent_id, '' link_source_id, 0 updated_flag"""
    )
    creatives_df = spark.sql(
        "SELECT explode(array('1', 'page', 'page', NULL)) actor_id"
    )
    catalog_df = directories.source_catalog(sources_df, creatives_df, SAMPLE_SETTINGS)
    assert rows(catalog_df.filter("shop_id != 's'"), "source_id") == extra_pages


def test_account_name_matching_ignores_only_case_accents_and_trailing_spaces(spark):
    accounts_df = spark.sql(
        """FROM VALUES ('1', 'Đông Á', 'VND'), ('2', 'Twin', 'VND'),
        ('3', 'TWIN', 'VND'), ('4', '한국', 'KRW'), ('5', NULL, 'VND') t(id, name, currency)"""
    )
    expected = {"đong a  ": ("1", 1), "twin": (None, 2), None: (None, 0)}
    expected |= {unicodedata.normalize("NFD", "ĐÔNG Á"): ("1", 1)}
    expected |= {unicodedata.normalize("NFD", "한국"): ("4", 1)}
    expected |= dict.fromkeys(["dong a", " đong a", "đong  a"], (None, 0))
    names_df = spark.createDataFrame(
        [(name,) for name in expected], "account_name string"
    )
    matches = topups.with_matched_account(names_df, accounts_df).collect()
    assert {
        row.account_name: (row.account_id, row.match_count) for row in matches
    } == expected


def test_invalid_responses_are_quarantined_without_access_tokens(
    spark, landing, warehouse
):
    token = "made-up-token"
    truncated = '{"data":[{"id":"1","access_token":"' + token
    error = {"error": {"message": f"bad token {token}", "code": 190}}
    landing.add_bodies(
        feeds.PAGE_RESPONSES, [truncated, error, {"data": [{}]}, {"id": 1}], team="A"
    )
    with_trailing_data = [
        '{"id":1},"b":2',
        '{"id":1},{}',
        '{"id":1}]',
        '{"id":1},"complete":true}',
    ]
    landing.add_bodies(feeds.TAG_RESPONSES, with_trailing_data, shop_id="1")
    validation_df = quality.response_validation(
        spark, landing.path, **job_options(warehouse)
    )
    assert rows(validation_df, "seq", "verdict", "record_count") == [
        (10, "unreadable", 0),
        (20, "error", 0),
        (30, "empty", 0),
        (40, "ok", 1),
        *((seq, "unreadable", 0) for seq in (50, 60, 70, 80)),
    ]
    quarantined_df = (
        Table(spark, f"{warehouse}/quarantine/responses").read().filter("tenant = 'A'")
    )
    assert rows(quarantined_df, "seq", "tenant", "error_code") == [
        (10, "A", None),
        (20, "A", 190),
    ]
    assert token not in str(quarantined_df.collect())


def test_team_report_is_published_sorted_with_labels_and_epoch_dates(spark, refreshed):
    table = get_outbound_table(spark, refreshed, "report_team")
    published = read_in_file_order(table, 'fields."Ngày", fields."Team", date')
    assert len(published) > 20
    assert published == sorted(published, key=lambda r: (-r[0], r[1] is not None, r[1]))
    assert all(
        day_ms == utc_ms(day.year, day.month, day.day) for day_ms, _, day in published
    )


def test_user_fields_are_published_as_single_id_lists(spark, refreshed):
    for name, label, column in [
        ("resigned_owners", "Nhân sự phụ trách hiện tại", "owner_id"),
        ("account_status_updates", "Leader", "leader_id"),
    ]:
        published = read_in_file_order(
            get_outbound_table(spark, refreshed, name), f'fields."{label}", {column}'
        )
        assert published and all(
            cell == (user_id and [{"id": user_id}]) for cell, user_id in published
        )


def test_empty_report_clears_outbound_table(spark, landing, warehouse):
    workspace = Workspace(spark, landing.path, **job_options(warehouse))
    report_df = spark.sql("SELECT 'A' team, 'p' page_id")
    assert workspace.publish(report_df, pages.UNLINKED_SHEET).count() == 1
    assert (
        workspace.publish(report_df.filter("false"), pages.UNLINKED_SHEET).count() == 0
    )


def test_page_queue_preserves_previous_runs_and_is_idempotent(spark, sample, refreshed):
    initial_count = get_outbound_table(spark, refreshed, "page_queue").read().count()
    for _ in range(2):
        added_count = pages.undeclared_page_queue(
            spark, sample, "again", **job_options(refreshed)
        ).count()
    assert added_count > 0
    assert (
        get_outbound_table(spark, refreshed, "page_queue").read().count()
        == initial_count + added_count
    )


def test_publish_sheets_builds_ordered_requests_for_all_sheets(
    spark, sample, refreshed, monkeypatch
):
    monkeypatch.setattr(sending, "ITEMS_PER_REQUEST", 7)
    batches_by_sheet = {}
    for sheet, batch_index, action, item_count, body in rows(
        publishing.publish_sheets_in_local_time(spark, sample, **job_options(refreshed))
    ):
        records, batches = json.loads(body)["records"], batches_by_sheet.setdefault(
            sheet, []
        )
        assert (batch_index, item_count) == (
            len(batches),
            len(records),
        ) and 0 < item_count <= 7
        assert not batches or batches[-1][0] != action or len(batches[-1][1]) == 7
        batches.append((action, records))
    assert len(batches_by_sheet) == 10

    def get_items(sheet, target_action):
        return [
            item
            for action, records in batches_by_sheet[sheet]
            if action == target_action
            for item in records
        ]

    def read_published_fields(name):
        outbound_df = get_outbound_table(spark, refreshed, name).read()
        current_run_df = (
            outbound_df.filter("run_id = '2025-03-19'")
            if name == "page_queue"
            else outbound_df
        )
        return current_run_df.select("fields.*").toArrow().to_pylist()

    existing_sql = "SELECT DISTINCT sheet, record_id FROM (FROM setup_sheets UNION ALL FROM work_sheets)"
    existing_records = connect_duckdb(sample).sql(existing_sql).fetchall()
    for sheet, batches in batches_by_sheet.items():
        actions = [action for action, _ in batches]
        assert actions == sorted(actions, key=sending.ACTIONS.index)
        is_replaced = sheet not in ("page_queue", "account_status")
        old_ids = [
            record_id
            for name, record_id in existing_records
            if name == sheet and is_replaced
        ]
        assert sorted(get_items(sheet, "delete")) == sorted(old_ids)
        created = [item["fields"] for item in get_items(sheet, "create")]
        for fields in created if sheet == "funding_periods" else []:
            for label, column in spend.FUNDING_SHEET.fields.items():
                if column.endswith("_ms"):
                    fields[label] += 7 * 3_600_000
        assert_same_records(
            created, read_published_fields(sheet.replace("_status", "_status_creates"))
        )
    updates = [
        item["fields"]
        for item in get_items("account_status", "update")
        if item["record_id"]
    ]
    assert_same_records(updates, read_published_fields("account_status_updates"))
    team_records = [item["fields"] for item in get_items("report_team", "create")]
    sort_keys = [(-fields["Ngày"], fields["Team"] or "") for fields in team_records]
    assert len(sort_keys) > 20 and sort_keys == sorted(sort_keys)

    def read_request_lines(sheet):
        return rows(
            spark.read.text(f"{refreshed}/requests/{sheet}"), "request", "value"
        )

    lines_before = read_request_lines("report_team")
    monkeypatch.setattr(daily, "by_team", lambda *_: 1 / 0)
    next_year_settings = replace(SAMPLE_SETTINGS, today=date(2026, 3, 19))
    with pytest.raises(ZeroDivisionError):
        publishing.publish_sheets(
            spark, sample, warehouse=refreshed, settings=next_year_settings
        )
    assert read_request_lines("report_team") == lines_before
    assert {request for request, _ in read_request_lines("report_overview")} == {
        "1.delete"
    }
    assert len(read_request_lines("source_catalog")) == len(
        batches_by_sheet["source_catalog"]
    )


def test_change_sets_list_deletes_first_and_are_preserved_on_failure(
    spark, sample, refreshed, monkeypatch
):
    def read_actions(sheet):
        changes_table = get_outbound_table(spark, refreshed, f"{sheet}_changes")
        return [action for (action,) in read_in_file_order(changes_table, "action")]

    daily.leader_reports_publish(spark, sample, **job_options(refreshed))
    actions_before = read_actions("report_team")
    assert actions_before == sorted(actions_before, reverse=True) and set(
        actions_before
    ) == {"delete", "create"}

    monkeypatch.setattr(daily, "by_team", lambda *_: 1 / 0)
    next_year_settings = replace(SAMPLE_SETTINGS, today=date(2026, 3, 19))
    with pytest.raises(ZeroDivisionError):
        daily.leader_reports_publish(
            spark, sample, warehouse=refreshed, settings=next_year_settings
        )
    assert read_actions("report_team") == actions_before
    assert set(read_actions("report_overview")) == {"delete"}


def test_request_bodies_contain_each_change_once_in_ordered_partitions(
    spark, sample, refreshed
):
    requests = directories.sheet_request_bodies(
        spark, sample, **job_options(refreshed)
    ).collect()
    items = {}
    for request in requests:
        records = json.loads(request.body)["records"]
        assert len(records) == request.item_count <= 500
        items.setdefault((request.sheet, request.action), []).extend(records)

    existing_sql = "SELECT DISTINCT record_id FROM work_sheets WHERE sheet = 'source_catalog' ORDER BY 1"
    deleted = [(record_id,) for record_id in sorted(items["source_catalog", "delete"])]
    assert deleted == connect_duckdb(sample).sql(existing_sql).fetchall()
    catalog_df = (
        get_outbound_table(spark, refreshed, "source_catalog").read().drop("fields")
    )
    created = [item["fields"] for item in items["source_catalog", "create"]]
    assert_same_records(created, catalog_df.toArrow().to_pylist())
    updates_df = (
        get_outbound_table(spark, refreshed, "account_status_updates")
        .read()
        .drop("fields")
    )
    updated = [
        {"record_id": i["record_id"], **i["fields"]}
        for i in items["account_status", "update"]
    ]
    assert_same_records(
        updated, updates_df.drop("action", "account_name").toArrow().to_pylist()
    )

    partition_dirs = sorted(
        Path(refreshed, "outbound/sheet_requests").glob("request=*")
    )
    assert [path.name.removeprefix("request=") for path in partition_dirs] == [
        "account_status.2.create",
        "account_status.3.update",
        "source_catalog.1.delete",
        "source_catalog.2.create",
    ]
    contents = "".join(
        file.read_text("utf-8")
        for path in partition_dirs
        for file in path.glob("*.txt")
    )
    assert sorted(contents.split("\n")[:-1]) == sorted(
        request.body for request in requests
    )


def test_lookup_batches_contain_each_required_id_once(
    spark, sample, refreshed, monkeypatch
):
    monkeypatch.setattr(worklists, "IDS_PER_LOOKUP", 4)
    requests_df = worklists.lookup_request_batches(
        spark, sample, **job_options(refreshed)
    )
    expected_ids_sql = f"""FROM (FROM ({plans_sql.SPENDING_TODAY})
        UNION ALL SELECT 'ad', * FROM ({plans_sql.ADS_TO_FETCH})
        UNION ALL SELECT 'creative', * FROM ({plans_sql.CREATIVES_TO_FETCH}))
        WHERE COLUMNS(*) IS NOT NULL"""
    ids_df = requests_df.selectExpr(
        "kind", "team", "explode(split(ids, ',')) AS object_id"
    )
    assert_matches_sql(ids_df, expected_ids_sql, sample)
    batch_sizes_sql = f"""SELECT kind, team, n // 4 AS batch_no, count(*) AS id_count FROM (
        SELECT *, row_number() OVER (PARTITION BY kind, team) - 1 AS n
        FROM ({expected_ids_sql})) GROUP BY ALL"""
    assert_matches_sql(requests_df.drop("ids"), batch_sizes_sql, sample)


def test_run_sql_binds_parameters_and_raises_on_invalid_query(spark, sample, refreshed):
    statement = "SELECT order_id, cod FROM pos_orders WHERE shop_id = :shop"

    def run_query(query, **parameters):
        return ad_hoc.run_sql(
            spark, sample, query, parameters, **job_options(refreshed)
        )

    assert run_query(statement, shop="7100001").count() > 0
    empty_df = run_query(statement, shop="x' OR 'a' = 'a")
    assert (empty_df.count(), empty_df.dtypes) == (
        0,
        [("order_id", "string"), ("cod", "double")],
    )
    with pytest.raises(AnalysisException):
        run_query("SELECT no_such_column FROM shops")


def test_run_sql_resolves_tables_only_from_given_warehouse(
    spark, sample, refreshed, warehouse
):
    def count_rows(table, warehouse_path):
        return ad_hoc.run_sql(
            spark,
            sample,
            f"SELECT count(*) FROM {table}",
            **job_options(warehouse_path),
        )

    shop_count_df = count_rows("shops", refreshed)
    with pytest.raises(AnalysisException, match="shops"):
        count_rows("shops", warehouse)
    assert rows(shop_count_df) == [(40,)] and not spark.catalog.tableExists("shops")
    custom_df = declared.sheet_mapping_table(
        spark, sample, table="Mine", **job_options(warehouse)
    )
    assert rows(count_rows("mine", warehouse)) == [(custom_df.count(),)]

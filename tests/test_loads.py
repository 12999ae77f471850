"""Tests for the loads, using small inputs and hand-computed results. All records are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import duckdb
import pytest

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
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources import feeds
from tallyhouse.sources.report_rows import flatten
from tallyhouse.sources.sheets import Cell, validate_mapping, build_mapping_schema
from tests.support import utc_ms, job_options, rows


def golden(spark, landing, load):
    return Workspace(spark, landing.path).golden(load)


def make_status_change(old, new, hour):
    return {
        "status": {"old": old, "new": new},
        "updated_at": f"2025-03-01T{hour:02d}:00:00",
    }


def test_orders_derive_milestones_in_history_order_and_retain_valid_values(
    spark, landing, warehouse
):
    history = [
        None,
        {"updated_at": "2025-03-01T01:00:00"},
        make_status_change(1, 2, 10),
        make_status_change(0, 2, 9),
    ]
    initial_order = {
        "cod": "100",
        "note": "call",
        "tags": [{"id": 64}],
        "returned_reason_name": "a/b/c",
    }
    updated_order = {
        "cod": "1.0.0",
        "note": "None",
        "histories": [*history, make_status_change(1, 3, 11)],
    }
    landing.add(
        feeds.ORDER_RECORDS, [initial_order, updated_order], shop_id="1", id="7"
    )
    loaded_df = orders.pos_orders_load(spark, landing.path, **job_options(warehouse))
    assert rows(
        loaded_df, "cod", "note", "tags_id", "returned_reason", "returned_reason_detail"
    ) == [(100.0, "call", [], "a", "b")]
    assert rows(loaded_df, "sent_time", "receive_time") == [
        (datetime(2025, 3, 1, 10), None)
    ]
    raw_df = (
        Workspace(spark, landing.path, **job_options(warehouse))
        .raw_table(orders.ORDERS)
        .read()
    )
    assert rows(raw_df, "cod", "tags") == [("1.0.0", '[{"id":64}]')]


def test_order_with_max_timestamp_can_be_updated(spark, landing, warehouse):
    for version in ({"inserted_at": "9999-12-31T23:59:59"}, {"status": 3}):
        landing.add(feeds.ORDER_RECORDS, [version], shop_id="1", id="7")
        loaded_df = orders.pos_orders_load(
            spark, landing.path, **job_options(warehouse)
        )
    assert rows(loaded_df, "year(inserted_at)", "status") == [(9999, 3)]


def test_sources_are_flagged_while_missing_from_snapshot(spark, landing, warehouse):
    def load_snapshot(day, *source_ids):
        records = [{"id": source_id} for source_id in source_ids]
        landing.add(
            feeds.SOURCE_RECORDS,
            records,
            shop_id="1",
            fetched_at=datetime(2025, 3, day),
        )
        workspace = Workspace(spark, landing.path, **job_options(warehouse))
        snapshot_df = workspace.landed(feeds.SOURCE_RECORDS).filter(
            f"day(fetched_at) = {day}"
        )
        return rows(
            workspace.run_load(shop_lists.SOURCES, snapshot_df), "id", "updated_flag"
        )

    placeholders = [("-403", 0), ("-404", 0), ("-405", 0)]
    load_snapshot(1, "1.0", "\t2 ")
    assert load_snapshot(2, "2", "3") == [*placeholders, ("1", -1), ("2", 0), ("3", 0)]
    assert load_snapshot(3) == [*placeholders, ("1", -1), ("2", 0), ("3", 0)]
    assert load_snapshot(4, "1") == [*placeholders, ("1", 0), ("2", -1), ("3", -1)]


def test_account_is_assigned_to_first_team_and_flagged_when_missing(
    spark, landing, warehouse
):
    def load_snapshot(day, *records):
        landing.add(
            feeds.SOCIAL_ACCOUNT_RECORDS, records, fetched_at=datetime(2025, 3, day)
        )
        loaded_df = social.fb_accounts_load(
            spark, landing.path, **job_options(warehouse)
        )
        return rows(
            loaded_df.filter("id = 'a'"), "team", "account_status", "status_name"
        )

    shared_account_records = [
        {"id": "a", "team": team, "account_status": 1} for team in "BA"
    ]
    assert load_snapshot(1, *shared_account_records) == [("B", 1, "ACTIVE")]
    assert load_snapshot(2, {"id": "other", "team": "A"}) == [("B", -1, None)]
    assert load_snapshot(3, {"id": "a", "team": "A"}) == [("A", 1, "ACTIVE")]


def test_load_skips_records_fetched_before_since(spark, landing):
    for day in (1, 2):
        record = {"record_id": f"r{day}", "fetched_at": datetime(2025, 3, day)}
        landing.add(feeds.SETUP_SHEETS, [record], sheet="departments")
    loaded_df = sheets.departments_load(spark, landing.path, since=datetime(2025, 3, 2))
    assert rows(loaded_df, "record_id") == [("r2",)]


def test_insights_use_last_action_and_quarantine_invalid_dates(
    spark, landing, warehouse
):
    likes = [{"action_type": "like", "value": value} for value in "12"]
    records = [
        {"date_start": "2025-03-01", "spend": "5", "actions": likes},
        {"date_start": "2025-03-01", "spend": "4"},
        {"date_start": "2025-03-01", "spend": "0"},
        {"date_start": "0000-00-00", "spend": "9"},
    ]
    landing.add(
        feeds.SOCIAL_INSIGHT_RECORDS, records, ad_id="ad", account_id="a", team="A"
    )
    for _ in range(2):
        loaded_df = social.fb_insights_load(
            spark, landing.path, **job_options(warehouse)
        )
    assert rows(loaded_df, "date", "spend", "page_like", "post_comment") == [
        (date(2025, 3, 1), 4.0, 2.0, None)
    ]
    quarantine_table = Workspace(spark, landing.path, **job_options(warehouse)).table(
        "quarantine", "fb_ad_insights"
    )
    assert rows(quarantine_table.read(), "record.spend") == [("9",)]


def test_search_insights_convert_micros_and_require_ad_and_date(spark, landing):
    ad = {
        "ad": {
            "id": 1,
            "final_urls": ["https://a.test?utm_source=x+y", "https://b.test"],
        }
    }
    records = [
        {"ad_group_ad": ad, "metrics": {"cost_micros": 1_500_000}},
        {"ad_group_ad": None},
    ]
    landing.add(feeds.SEARCH_INSIGHT_RECORDS, records, segments={"date": "2025-03-01"})
    loaded_df = golden(spark, landing, search.SEARCH_INSIGHTS)
    assert rows(loaded_df, "spend", "utm_source", "campaign_id") == [(1.5, "x y", None)]


def test_report_rows_are_flattened_by_field_path(spark):
    nested_df = spark.sql(
        "FROM VALUES (1, struct(true AS on, 'PAUSED' AS state)), (2, NULL) t(n, ad)"
    )
    flat_df = flatten(
        nested_df, ["ad.on", "ad.state"], True, {"ad_state": {"PAUSED": 3}}
    )
    assert (flat_df.columns, rows(flat_df)) == (
        ["ad_on", "ad_state"],
        [(None, None), (1, 3)],
    )


def test_tags_explode_by_group_and_keep_last_duplicate_in_response(spark, landing):
    tags = [
        {
            "id": "1",
            "name": "old",
            "groups": [{"id": 8, "name": "nan"}, {"id": "9", "name": "g"}],
        },
        {"id": 1.0, "name": "new", "groups": [{"id": 8}]},
        {"id": "x", "name": "None", "groups": []},
        "not a tag",
    ]
    landing.add_bodies(
        feeds.TAG_RESPONSES, [{"data": tags}, "<html>", None, {}], shop_id="1"
    )
    assert rows(
        golden(spark, landing, shop_lists.TAGS), "tag_id", "group_id", "tag_name"
    ) == [
        (None, None, None),
        (1, 8, "new"),
        (1, 9, "old"),
    ]


def make_story_spec(section, link):
    return {section: {"call_to_action": {"value": {"link": link}}}}


def test_creative_link_comes_from_selected_story_section_or_asset_feed(spark, landing):
    video_spec = make_story_spec("video_data", "https://v.test?utm_term={{ad.name}}")
    landing.add_lookup(
        "creative",
        {
            "id": "1",
            "object_story_spec": json.dumps({"link_data": {}, **video_spec}),
            "account_id": 5,
        },
        {
            "id": "2",
            "object_story_spec": {"link_data": {"name": "no link"}, **video_spec},
        },
        {
            "id": "3",
            "asset_feed_spec": {
                "link_urls": [{}, {"website_url": "https://second.test"}]
            },
        },
        {"id": "4", "object_story_spec": '{"link_data":', "account_id": "act_6"},
    )
    landing.add_bodies(
        feeds.LOOKUP_RESPONSES, [{"error": {"id": "9"}}], kind="creative", team="A"
    )
    loaded_df = golden(spark, landing, lookups.CREATIVES)
    assert rows(loaded_df, "creative_id", "account_id", "object_type", "utm_term") == [
        ("1", "act_5", "object_story_spec", "{{ad.name}}"),
        ("2", None, None, None),
        ("3", None, "asset_feed_spec", None),
        ("4", "act_6", None, None),
    ]


def test_access_tokens_are_not_persisted_in_any_table(spark, landing, warehouse):
    token = "made-up-token"
    paginated_body = {
        "data": [
            {"id": "1", "access_token": token, "tasks": []},
            {"id": "2", "tasks": None},
        ]
    }
    landing.add_bodies(
        feeds.PAGE_RESPONSES, [paginated_body, {"id": "1", "name": "bare"}], team="A"
    )
    loaded_df = social.fb_pages_load(spark, landing.path, **job_options(warehouse))
    assert rows(
        loaded_df, "page_id", "page_name", "user_tasks", "has_access_token"
    ) == [
        ("1", "bare", "[]", True),
        ("2", None, None, False),
    ]
    files = list(Path(warehouse).rglob("*.parquet"))
    assert len(files) >= 2
    assert token not in str(
        [duckdb.read_parquet(str(file)).fetchall() for file in files]
    )


def test_post_links_are_preserved_when_creatives_are_reloaded(
    spark, landing, warehouse
):
    fields_without_link = {"actor_id": "page", "asset_feed_spec": {"link_urls": [{}]}}
    landing.add_lookup(
        "creative",
        *({"id": n, "object_story_id": "post", **fields_without_link} for n in "12"),
    )
    landing.add_lookup("ad", {"id": "ad", "creative": {"id": "1"}})
    landing.add(
        feeds.SOCIAL_INSIGHT_RECORDS,
        [{"date_start": "2025-03-01"}],
        ad_id="ad",
        spend="1",
    )
    landing.add_bodies(
        feeds.PAGE_RESPONSES, [{"id": "page", "access_token": "made-up"}], team="A"
    )
    post_versions = [
        {"seq": n, "message": f"http://a.test https://b.test?utm_source={n}"}
        for n in (1, 2)
    ]
    landing.add(
        feeds.POST_RECORDS,
        post_versions,
        id="post",
        call_to_action={"value": {"link": ""}},
    )
    workspace = Workspace(spark, landing.path, **job_options(warehouse))
    for load in post_links.POST_LINK_TABLES:
        workspace.load_golden(load, workspace.landed(load.feed))

    expected = [("1", "page", "page_post", "2"), ("2", "page", "asset_feed_spec", None)]
    for job in (post_links.fb_post_links_fill, lookups.fb_creatives_load):
        creatives_df = job(spark, landing.path, **job_options(warehouse))
        assert (
            rows(creatives_df, "creative_id", "actor_id", "object_type", "utm_source")
            == expected
        )


def test_expenses_explode_by_assignee_with_full_amount_except_in_raw_table(
    spark, landing
):
    def make_request(request_no, *emails):
        assignees = [{"email": email} for email in emails]
        cells = {"Số tiền": "100", "Chi phí cho team nào?": ["M1"]}
        return {
            "Request No.": {"text": request_no},
            "Chi phí tính cho (những) ai?": assignees,
            **cells,
        }

    requests = {
        "r1": make_request("1", "a", "b"),
        "r2": make_request("2"),
        "r3": '{"cut',
    }
    landing.add_sheet(feeds.WORK_SHEETS, "expense_approvals", **requests)
    workspace = Workspace(spark, landing.path)
    loaded_df = workspace.run_load(sheets.EXPENSE_APPROVALS)
    assert rows(loaded_df, "request_no", "assignee", "amount", "team") == [
        (None, None, None, None),
        ("1", "a", 100.0, "Team M1"),
        ("1", "b", 100.0, "Team M1"),
        ("2", None, 100.0, "Team M1"),
    ]
    raw_df = (
        workspace.raw_table(sheets.EXPENSE_APPROVALS).read().filter("record_id = 'r1'")
    )
    assert rows(raw_df, "assignee") == [('[{"email":"a"},{"email":"b"}]',)]


def test_only_rows_modified_within_seven_day_lookback_are_loaded(spark, landing):
    cutoff_ms = utc_ms(2025, 3, 11, 17)
    records = {
        "old": {"Last Modified Date": cutoff_ms},
        "new": {"Last Modified Date": cutoff_ms + 1},
    }
    landing.add_sheet(feeds.WORK_SHEETS, "utm_links", **records, undated={})
    assert rows(golden(spark, landing, sheets.UTM_LINKS), "utm_source") == [("new",)]


def test_any_sheet_can_be_loaded_through_a_mapping(spark, landing):
    mapping = {
        "dotted": {"path": "a.b[1].c", "kind": "whole"},
        "also dotted": {"path": "a.b.[0]"},
        "listed": {"path": ["No. [?]", 'say "hi"']},
        "people": {"path": "a.missing", "kind": "as_person"},
        "blank": {"path": None, "kind": "ms_time"},
    }
    fields = {"a": {"b": [7, {"c": "2.5"}]}, "No. [?]": {'say "hi"': "hi"}}
    landing.add_sheet(feeds.WORK_SHEETS, "mine", r1=fields)
    loaded_df = declared.sheet_mapping_table(
        spark, landing.path, "mine", mapping, "mine"
    )
    assert rows(loaded_df) == [("r1", 3, "7", "hi", [(None,)], None)]
    assert dict(loaded_df.dtypes)["blank"] == "timestamp_ntz"


def test_cells_avoid_scientific_notation_and_are_null_for_json_with_trailing_data(
    spark, landing
):
    numeric_fields = {
        "Shop id": 71000010.0,
        "Tên Shop": 12345678.5,
        "Region": "1.5E7",
        "Tiền tệ": 0.00012,
    }
    landing.add_sheet(
        feeds.SETUP_SHEETS, "shops", r1=numeric_fields, r2='{"Shop id":1},"b":2'
    )
    shops_df = golden(spark, landing, sheets.SHOPS)
    assert rows(
        shops_df, "record_id", "shop_id", "shop_name", "region", "currency"
    ) == [
        ("r1", "71000010.0", "12345678.5", "1.5E7", "0.00012"),
        ("r2", None, None, None, None),
    ]
    nested_df = spark.sql(
        """SELECT '{"a":[12345678.5,{"b":-71000010.25}]}' AS fields"""
    )
    actual = rows(nested_df, Cell("a[0]").value, Cell("a[1].b").value)
    assert actual == [("12345678.5", "-71000010.25")]


def test_declared_key_supports_exact_or_normalized_matching_and_keeps_first_spelling(
    spark, landing, warehouse
):
    def load_record(seq, name, amount, normalize_key=True):
        fields = json.dumps({"N": name, "A": amount})
        record = {
            "seq": seq,
            "record_id": f"r{seq}",
            "fetched_at": datetime(2025, 3, 20 - seq),
        }
        landing.add(feeds.SETUP_SHEETS, [record], sheet="mine", fields=fields)
        mapping = {"my name": Cell("N"), "amount": Cell("A", "whole")}
        table_options = {
            "feed": "setup_sheets",
            "key": ["my name"],
            "loose": normalize_key,
            "table": f"t{normalize_key}",
        }
        since = record["fetched_at"] if normalize_key else None
        loaded_df = declared.sheet_mapping_table(
            spark,
            landing.path,
            "mine",
            mapping,
            **table_options,
            since=since,
            **job_options(warehouse),
        )
        return rows(loaded_df, "`my name`", "amount")

    assert load_record(9, "ĐÔNG  ", 2) == [("ĐÔNG  ", 2)]
    assert load_record(5, "Đông", 1) == [("Đông", 2)]
    assert load_record(4, "dong", 3) == [("dong", 3), ("Đông", 2)]
    assert load_record(3, "None", 4, normalize_key=False) == [
        (None, 4),
        ("dong", 3),
        ("ĐÔNG  ", 2),
        ("Đông", 1),
    ]
    for invalid_options in ({"key": ["missing"]}, {"feed": "pos_order_records"}):
        with pytest.raises(ValueError):
            declared.sheet_mapping_table(spark, landing.path, **invalid_options)


def test_mapping_produces_typed_and_string_schemas():
    mapping = {"n": Cell("N", "number")}
    assert build_mapping_schema(mapping) == "`n` double, record_id string"
    assert build_mapping_schema(mapping, typed=False) == "`n` string, record_id string"


@pytest.mark.parametrize(
    "mapping",
    [
        {},
        ["a"],
        {"a": "A"},
        {"a": {"kind": "text"}},
        {"a": {"path": "A", "kind": "colour"}},
        {"a": {"path": "A", "typo": 1}},
        *(
            {"a": {"path": path}}
            for path in ["", "a..b", "a[x]", "[0]", [], [0], ["a", -1], 5]
        ),
        {"record_id": {"path": "A"}},
        {"a": {"path": "A"}, "A": {"path": "B"}},
    ],
    ids=str,
)
def test_malformed_mapping_is_rejected(mapping):
    with pytest.raises(ValueError):
        validate_mapping(mapping)

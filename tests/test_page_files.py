"""Tests for reading JSON page files. All pages, including the malformed ones, are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import deliveries
from tallyhouse.plans.deliveries import land_page_files
from tallyhouse.plans.loads.orders import ORDERS
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources import feeds, page_files
from tallyhouse.sources.sheets import Cell
from tests.support import job_options, explain_plan, rows


def write(folder, name, *pages):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized_pages = (
        page if isinstance(page, str) else json.dumps(page) for page in pages
    )
    path.write_text("\n".join(serialized_pages), encoding="utf-8")


def test_truncated_file_is_reported_and_all_its_pages_are_skipped(spark, tmp_path):
    note = 'hai "dòng"\n😀'
    write(
        tmp_path,
        "shop_id=007/a.json",
        {"data": [{"id": "1", "note": note}]},
        "",
        {"page": 2},
    )
    write(
        tmp_path,
        "shop_id=8/cut.json",
        {"data": [{"id": "2"}]},
        '{"data":[{"id":"3"},{"id',
    )
    scan = page_files.read_pages(spark, ORDERS.feed, str(tmp_path))
    assert rows(scan.records, "shop_id", "id", "note") == [("007", "1", note)]
    assert rows(scan.broken_files, "shop_id", "right(file, 8)") == [("8", "cut.json")]


def test_empty_files_are_reported_and_blank_lines_are_ignored(spark, tmp_path):
    write(tmp_path, "shop_id=1/a.json", {"data": [{"id": "1"}]}, "\t", " \r")
    write(tmp_path, "shop_id=2/empty.json")
    write(tmp_path, "shop_id=3/blank.json", "\t")
    scan = page_files.read_pages(spark, ORDERS.feed, str(tmp_path))
    assert rows(scan.records, "shop_id", "id") == [("1", "1")]
    reported_files = rows(scan.broken_files, "shop_id", "right(file, 10)")
    assert reported_files == [("2", "empty.json"), ("3", "blank.json")]


def test_every_corrupt_file_is_listed_in_quarantine(spark, tmp_path, warehouse):
    for index in range(25):
        write(tmp_path, f"pages/shop_id=1/{index}.json", '{"data":[{"id')
    assert deliveries.outline_order_pages(
        spark, f"{tmp_path}/pages", **job_options(warehouse)
    ).isEmpty()
    quarantine_df = spark.read.parquet(
        f"{warehouse}/quarantine/pos_order_records_files"
    )
    assert {Path(file).stem for (file,) in rows(quarantine_df, "file")} == set(
        map(str, range(25))
    )


def test_corrupt_files_are_detected_without_sorting_records(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_materialize = page_files.materialize
    monkeypatch.setattr(
        page_files,
        "materialize",
        lambda df: plans.append(explain_plan(df)) or original_materialize(df),
    )
    write(
        tmp_path,
        "shop_id=8/cut.json",
        {"data": [{"id": "1"}, {"id": "2"}]},
        '{"data":[{"id',
    )
    scan = page_files.read_pages(spark, ORDERS.feed, str(tmp_path))
    assert rows(scan.broken_files, "shop_id", "right(file, 8)") == [("8", "cut.json")]
    (validation_plan,) = (
        plan for plan in plans if "is_broken" in plan and "Exchange" in plan
    )
    assert "Sort" not in validation_plan.rpartition("Exchange")[2]


def test_type_mismatch_does_not_drop_enclosing_record_or_array(spark, tmp_path):
    history = [{"status": 2, "updated_at": "first"}, "odd", [1], {"status": {"new": 3}}]
    mistyped_record = {
        "status": "high",
        "marketer": [7],
        "tags": {"id": 1},
        "histories": history,
        "id": "2",
    }
    write(
        tmp_path,
        "shop_id=1/a.json",
        {"data": [{"id": "1"}, mistyped_record, 5, None]},
        {"data": "none"},
    )
    write(tmp_path, "shop_id=1/b.json", {"data": [{"id": "3", "status": 1}]})
    scan = page_files.read_pages(spark, ORDERS.feed, str(tmp_path))
    assert rows(
        scan.records, "id", "status", "histories.updated_at", "histories.status.new"
    ) == [
        ("1", None, None, None),
        ("2", None, ["first", None, None, None], [None, None, None, 3]),
        ("3", 1, None, None),
    ]
    assert scan.broken_files.isEmpty()


def test_only_irregular_pages_fall_back_to_per_record_parsing(
    spark, tmp_path, monkeypatch
):
    fallback_ids = []
    original_with_json_object = page_files.with_json_object

    def spy_with_json_object(pages_df, json_expr, output_column):
        record_lists = (
            json.loads(page)["data"] for (page,) in rows(pages_df, json_expr)
        )
        fallback_ids.extend(
            record["id"] for records in record_lists for record in records if record
        )
        return original_with_json_object(pages_df, json_expr, output_column)

    valid_records = [
        {"id": "1", "note": '{"data":[1.5]}', "tags": [{"id": 4}, None]},
        None,
        {"id": "2"},
    ]
    mistyped_page = {"data": [{"id": "3", "status": "high"}]}
    large_number_page = '{"data":[{"id":"4","note":120210000000000123.0}]}'
    write(
        tmp_path,
        "shop_id=1/a.json",
        {"data": valid_records, "page_number": 1},
        mistyped_page,
        large_number_page,
    )
    monkeypatch.setattr(page_files, "with_json_object", spy_with_json_object)
    scan = page_files.read_pages(spark, ORDERS.feed, str(tmp_path))
    assert sorted(fallback_ids) == ["3", "4"]
    assert rows(scan.records, "id", "note", "tags.id AS tag_ids") == [
        ("1", '{"data":[1.5]}', [4, None]),
        ("2", None, None),
        ("3", None, None),
        ("4", "120210000000000123.0", None),
    ]


@pytest.mark.parametrize(
    "feed", [ORDERS.feed, feeds.SOCIAL_INSIGHT_RECORDS], ids=lambda f: f.name
)
def test_whole_page_parsing_matches_per_record_parsing(
    spark, tmp_path, monkeypatch, feed
):
    values = [
        "null",
        '""',
        '"đ\\n😀"',
        '"\\ud800"',
        '"\ufdd01.5"',
        "true",
        "-0",
        "9" * 30,
    ]
    values += ["1.10", "1e3", "NaN", "'a'"]
    values += ["{}", "[]", '{"fb_id": [7]}', '[null, {}, {"id": 1}]', '["{}"]']
    column_names = (
        "seq",
        "fetched_at",
        "shop_id",
        "note",
        "marketer",
        "tags",
        "spend",
        "actions",
    )
    records = [
        f'{{"seq":1,"{name}":{value}}}' for name in column_names for value in values
    ]
    valid_page = '{"data":[{"seq":1,"tags":[{"id":2}]}],"page":1}'
    suffixes = (" ", "x", "]}", ",{}", ',"page":2', '],"pages":[{}', valid_page)
    pages = [
        *(f'{{"data":[{{"seq":0}},{record}]}}' for record in [*records, *values]),
        *(f'{{"seq":3,"data":{value}}}' for value in values),
        *(valid_page[:length] for length in range(1, len(valid_page))),
        *(valid_page + suffix for suffix in suffixes),
        *(
            f"[{valid_page}]",
            '{"data":[{"seq":1}],"data":[{"seq":2}]}',
            f'{{"seq":2,"body":{valid_page}}}',
        ),
    ]
    lines_df = spark.createDataFrame(
        [(page, "1", str(index)) for index, page in enumerate(pages)],
        ["value", page_files.PAGE_FORMATS[feed].tenant, "file"],
    )

    def parse():
        scan = page_files.parse_pages(
            lines_df, feed, columns=column_names, required=["seq"]
        )
        return rows(scan.records, "to_json(struct(*))"), rows(scan.broken_files)

    parsed_records, corrupt_files = parse()
    monkeypatch.setattr(
        page_files, "_typed_records", lambda data_type: f"cast(NULL AS {data_type})"
    )
    assert (
        parsed_records and corrupt_files and (parsed_records, corrupt_files) == parse()
    )


def test_file_ingestion_into_golden_tables_is_idempotent(spark, tmp_path, warehouse):
    fetch_metadata = {"seq": 1, "fetched_at": "2025-03-19T03:00:00"}
    token = "made-up-token"
    page = {**fetch_metadata, "body": json.dumps({"id": "p", "access_token": token})}
    write(tmp_path, "in/fb_page_responses/team=A/a.json", page)
    write(tmp_path, "in/fb_page_responses/team=A/cut.json", json.dumps(page)[:-3])
    tags = {**fetch_metadata, "body": '{"data":[{"id":5,"name":"t"}]}'}
    write(tmp_path, "in/pos_tag_responses/shop_id=01/a.json", tags)
    account = {
        **fetch_metadata,
        "id": "act_1",
        "account_status": 1,
        "user_tasks": "odd",
    }
    write(tmp_path, "in/fb_account_records/team=A/a.json", {"data": [account]})

    def ingest(*feed_names):
        return rows(
            deliveries.ingest_page_files(
                spark, f"{tmp_path}/in", feed_names, **job_options(warehouse)
            )
        )

    ingested_rows = ingest()
    assert [row[:5] for row in ingested_rows] == [
        ("fb_accounts_load", "act_1", None, None, 4),
        ("fb_pages_load", "A", "p", None, 3),
        ("pos_tags_load", "01", "5", None, 3),
    ]
    expected_tag = {
        "shop_id": "01",
        "tag_id": 5,
        "group_id": None,
        "tag_name": "t",
        "group_name": None,
    }
    assert json.loads(ingested_rows[2][5]) == expected_tag
    assert ingest("fb_page_responses") == [ingested_rows[1]]
    warehouse_dump = str(
        [
            pq.ParquetFile(f).read().to_pylist()
            for f in Path(warehouse).rglob("*.parquet")
        ]
    )
    assert warehouse_dump.count("cut.json") == 1 and token not in warehouse_dump


def test_insight_bodies_parse_as_page_or_single_record_and_errors_are_skipped(
    spark, tmp_path
):
    bodies = [
        {"data": [{"ad_id": "1"}]},
        {"ad_id": "2"},
        {"data": []},
        {"error": {"code": 1}},
    ]
    for index, body in enumerate(bodies):
        write(tmp_path, f"team=Team A/{index}.json", json.dumps(body, indent=2))
    scan = page_files.read_pages(
        spark, feeds.SOCIAL_INSIGHT_RECORDS, str(tmp_path), multiline=True
    )
    assert rows(scan.records, "team", "ad_id") == [("Team A", "1"), ("Team A", "2")]
    assert scan.broken_files.isEmpty()


def test_sheet_reader_supports_ids_only_field_selection_and_filtering(spark, tmp_path):
    items = [
        {
            "seq": 1,
            "record_id": "r1",
            "fields": {"Team": "A", "No. nào?": [1], "Other": 2},
        },
        {"seq": 2, "record_id": "r2", "fields": {}},
    ]
    write(
        tmp_path,
        "sheet=s/a.json",
        {"data": {"items": items}},
        {"data": {"items": None}},
    )

    def read(**options):
        return page_files.read_sheet_pages(spark, str(tmp_path), **options).records

    assert rows(read(ids_only=True, where=f"{Cell('Team').value} = 'A'")) == [
        ("s", "r1")
    ]
    assert rows(read(field_names=["No. nào?"]), "fields") == [
        ('{"No. nào?":[1]}',),
        ("{}",),
    ]
    assert rows(deliveries.outline_sheet_pages(spark, str(tmp_path))) == [
        (1, "s", "r1", ["No. nào?", "Other", "Team"], "A"),
        (2, "s", "r2", [], None),
    ]


def test_landed_page_files_can_be_loaded(spark, tmp_path, landing):
    record = {"seq": 1, "fetched_at": "2025-03-19T03:00:00", "id": "1", "cod": "5"}
    write(tmp_path, "stamped/shop_id=1/a.json", {"data": [record]})
    land_page_files(spark, landing.path, ORDERS.feed.name, str(tmp_path / "stamped"))
    write(tmp_path, "bare/shop_id=1/a.json", {"data": [{"id": "2"}]})
    with pytest.raises(ValueError, match="seq"):
        land_page_files(spark, landing.path, ORDERS.feed.name, str(tmp_path / "bare"))
    loaded_df = Workspace(spark, landing.path).golden(ORDERS)
    assert rows(loaded_df, "shop_id", "order_id", "cod") == [("1", "1", 5.0)]

"""Tests for streaming ingestion of page files. All pages, valid or malformed, are synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.loads.orders import pos_orders_load
from tallyhouse.plans.loads.sheets import shops_load
from tallyhouse.streaming import files
from tests.support import job_options, explain_plan, rows
from tests.test_page_files import write

FETCH_METADATA = {"fetched_at": "2025-03-19T03:00:00"}
COUNT_COLUMNS = (
    "new_records",
    "value_count",
    "last_seq",
    "broken_files",
    "stored_records",
)


def make_orders_page(*seqs):
    return {
        "data": [
            {"seq": seq, **FETCH_METADATA, "id": str(seq), "note": ""} for seq in seqs
        ]
    }


def test_each_run_parses_only_new_files_and_quarantines_malformed_files_once(
    spark, tmp_path, warehouse, monkeypatch
):
    shop_dir = tmp_path / "pages/pos_order_records/shop_id=a b+c"
    parsed = []
    parse = files.parse_pages

    def parse_spy(lines, *args, **kwargs):
        parsed.extend(
            Path(file).stem for (file,) in rows(lines.select("file").distinct())
        )
        return parse(lines, *args, **kwargs)

    def run():
        parsed.clear()
        return rows(
            files.take_new_files(spark, f"{tmp_path}/pages", **job_options(warehouse)),
            *COUNT_COLUMNS,
        )

    monkeypatch.setattr(files, "parse_pages", parse_spy)
    write(shop_dir, "first.json", make_orders_page(1, 2, 2), "\t", make_orders_page(3))
    write(shop_dir, "empty.json")
    write(shop_dir, "blank.json", " ", "\t")
    write(shop_dir, "cut.json", make_orders_page(4), '{"data":[{"seq":5,"i')
    assert run() == [(3, 15, 3, 3, 3)]

    write(shop_dir, "old.json", make_orders_page(3, 6))
    os.utime(shop_dir / "old.json", (10**9, 10**9))
    write(shop_dir, "unnumbered.json", {"data": [{"id": "7"}]})
    assert (run(), parsed) == ([(2, 10, 6, 1, 4)], ["old", "unnumbered"])
    assert (run(), parsed) == ([(0, 0, None, 0, 4)], [])

    quarantined = spark.read.parquet(f"{warehouse}/quarantine/pos_order_records_files")
    assert [
        (Path(file).stem, tenant)
        for file, tenant in rows(quarantined, "file", "shop_id")
    ] == [(name, "a b+c") for name in ("blank", "cut", "empty", "unnumbered")]
    loaded = pos_orders_load(spark, f"{warehouse}/landed", **job_options(warehouse))
    assert rows(loaded, "shop_id", "order_id") == [
        ("a b+c", order_id) for order_id in "1236"
    ]


def test_retry_after_post_write_failure_does_not_duplicate_records(
    spark, tmp_path, warehouse, monkeypatch
):
    write(tmp_path, "pages/pos_order_records/shop_id=1/a.json", make_orders_page(1, 2))
    write(tmp_path, "pages/pos_order_records/shop_id=1/cut.json", "{")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "name_broken_files", lambda *_: 1 / 0)
        files.take_new_files(spark, f"{tmp_path}/pages", **job_options(warehouse))
    retry_summary = files.take_new_files(
        spark, f"{tmp_path}/pages", **job_options(warehouse)
    )
    assert rows(retry_summary, *COUNT_COLUMNS) == [(2, 10, 2, 1, 2)]


def test_ingests_only_selected_feeds_and_preserves_numeric_precision(
    spark, tmp_path, warehouse
):
    item = '{"seq":1,"fetched_at":"2025-03-19T03:00:00","record_id":"r","fields":{"Shop id":%s}}'
    page = '{"data":{"items":[%s]}}' % (item % "120210000000000123.0")
    write(tmp_path, "pages/setup_sheets/sheet=shops/a.json", page)
    write(tmp_path, "pages/pos_order_records/shop_id=1/a.json", make_orders_page(1))
    selected = ["setup_sheets", "fb_post_records"]
    summary = files.take_new_files(
        spark, f"{tmp_path}/pages", selected, **job_options(warehouse)
    )
    assert rows(summary, "source_table", "stored_records") == [
        (selected[1], 0),
        (selected[0], 1),
    ]
    assert rows(shops_load(spark, f"{warehouse}/landed"), "shop_id") == [
        ("120210000000000123.0",)
    ]


@pytest.mark.parametrize("few_repeats", [3, 2])
def test_deduplication_shuffles_only_duplicates_within_threshold(
    spark, monkeypatch, few_repeats
):
    def make_df(*seqs):
        return spark.sql(
            f"SELECT seq, string(seq) AS id FROM explode(array{seqs}) AS t(seq)"
        )

    monkeypatch.setattr(files, "_FEW_REPEATS", few_repeats)
    new_df = files.deduplicate_new_records(
        make_df(1, 2, 2, 3, 4, 4, 6), stored=make_df(3, 4, 5)
    )
    plan = explain_plan(new_df)
    assert ("Exchange" in plan[: plan.index("Generate")]) == (few_repeats < 3)
    assert rows(new_df) == [(1, "1"), (2, "2"), (6, "6")]

import random
import re
from datetime import date, datetime

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyhouse.operators import batch_keys
from tallyhouse.sinks import placement
from tallyhouse.sinks.folders import Folder
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.sinks.placement import SizingConfig
from tallyhouse.sinks.tables import Table
from tallyhouse.sinks.upsert import (
    Counts,
    LayoutMismatchError,
    MergeRule,
    replace_unless_empty,
    upsert,
    plan_upsert,
)
from tests.support import data_files, explain_plan, rows, max_partition_rows

MON, TUE, WED = (date(2025, 3, day) for day in (17, 18, 19))
DEFAULT_RULE = MergeRule(["k"])
WHOLE_ROW_RULE = MergeRule(["k"], whole=True)
AUDITED_RULE = MergeRule(["k"], audited=True)
DAY_PARTITIONED_RULE = MergeRule(["k"], partition_by="day")
TINY_SIZING = SizingConfig(file_rows=3, cohort_rows=4)
LARGE_BATCH_OVERRIDES = {
    "operators.batch_keys.MAX_BROADCAST_BYTES": 0,
    "sinks.upsert._FEW_RECORDS": 0,
}


def make_keyed_table(spark, path, rule=DEFAULT_RULE):
    return KeyedTable(spark, path, rule.key, rule.partition_by)


def make_range_records(spark, first, end, key="string(id)", day="NULL", seq="id"):
    columns = (f"{seq} AS _seq", f"{key} AS k", "int(id) AS a", f"date({day}) AS day")
    return spark.range(first, end).selectExpr(*columns)


def count_parquet_rows(folder, files):
    return sum(pq.read_metadata(f"{folder}/{name}").num_rows for name in files)


def records(spark, *values):
    return spark.createDataFrame(list(values), "_seq long, k string, a int, day date")


def test_null_and_older_records_never_overwrite(spark, warehouse):
    table = make_keyed_table(spark, warehouse)
    upsert(table, records(spark, (5, "k", 1, None), (10, "k", None, TUE)), DEFAULT_RULE)
    upsert(table, records(spark, (7, "k", 2, MON)), DEFAULT_RULE)
    upsert(table, records(spark, (6, "k", 3, WED)), DEFAULT_RULE)
    assert rows(table.read(), "k", "a", "day", "_seq") == [("k", 2, TUE, 10)]


@pytest.mark.parametrize(
    "rule, limits",
    [
        (WHOLE_ROW_RULE, {}),
        (MergeRule(["k", "day"], partition_by="day"), {}),
        (DEFAULT_RULE, {}),
        (DAY_PARTITIONED_RULE, {}),
        (DAY_PARTITIONED_RULE, LARGE_BATCH_OVERRIDES),
    ],
    ids=["whole table", "day in the key", "cohorts", "rows move", "large batches"],
)
def test_any_split_and_order_of_records_gives_the_same_table(
    spark, warehouse, monkeypatch, rule, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(f"tallyhouse.{name}", value)
    draw = random.Random(2)
    keys = [None, "None", "", *"abcdefghijkl"]
    days = [None, None, MON, TUE, WED]
    landed = [
        (n, draw.choice(keys), draw.choice([None, n]), draw.choice(days))
        for n in range(50)
    ]
    expected = {}
    for _, k, a, day in landed:
        record = {"k": None if k == "None" else k, "a": a, "day": day}
        row = expected.setdefault(
            tuple(record[name] for name in rule.key), dict(record)
        )
        row.update({name: value for name, value in record.items() if value is not None})

    delivered = draw.sample(landed + landed[:10], k=60)
    table = make_keyed_table(spark, warehouse, rule)
    for batch in (delivered[:35], delivered[35:55], delivered[55:]):
        upsert(table, records(spark, *batch), rule, sizing=TINY_SIZING)
    stored = rows(spark.read.parquet(warehouse), "k", "a", "day")
    assert len(stored) == len(expected)
    assert set(stored) == {tuple(row.values()) for row in expected.values()}


def test_the_keys_of_a_batch_are_broadcast_only_while_they_are_small(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    stored, batch = (make_range_records(session, 0, count) for count in (2000, 10))
    for limit, is_small in ((10_000, True), (100, False)):
        monkeypatch.setattr(batch_keys, "MAX_BROADCAST_BYTES", limit)
        touched = batch_keys.BatchKeys(batch, ["k"]).touched(stored)
        assert (touched.count(), "BroadcastHashJoin" in explain_plan(touched)) == (
            10,
            is_small,
        )


def test_the_key_range_of_a_batch_reaches_the_scan(spark, warehouse):
    table = make_keyed_table(spark, warehouse)
    upsert(table, records(spark, (1, "a", 1, MON)), DEFAULT_RULE)
    keys = batch_keys.BatchKeys(
        records(spark, (2, "m", 1, MON), (3, "p", 1, MON)), ["k"]
    )
    plan = explain_plan(keys.touched(table.read()), "formatted")
    assert "GreaterThanOrEqual(k,m),LessThanOrEqual(k,p)" in plan


def test_stored_rows_are_scanned_once_in_their_buckets_and_never_shuffled(
    spark, warehouse
):
    daily = "date'2025-01-01' + int(id div 100)"
    stored = make_range_records(spark, 0, 900, day=daily)
    upsert(
        make_keyed_table(spark, warehouse, DAY_PARTITIONED_RULE),
        stored,
        DAY_PARTITIONED_RULE,
        sizing=SizingConfig(25),
    )
    reopened = make_keyed_table(spark.newSession(), warehouse, DAY_PARTITIONED_RULE)
    revision = plan_upsert(
        reopened,
        make_range_records(reopened.spark, 790, 810, day=daily),
        DAY_PARTITIONED_RULE,
    )
    plan = explain_plan(revision.rows)
    (scan,) = re.findall("FileScan.*", plan)
    assert "Bucketed: true" in scan and "InMemoryFileIndex(2 paths)" in scan
    assert "SelectedBucketsCount: 4 out of 4" in scan
    assert (
        "FullOuter" in plan[: plan.index(scan)]
        and "Exchange" not in plan[: plan.index(scan)]
    )
    assert revision.write() == Counts(taken=20)
    for name in data_files(warehouse):
        keys = pq.read_table(f"{warehouse}/{name}", columns=["k"])["k"].to_pylist()
        assert keys == sorted(keys)


def test_rows_are_looked_for_only_in_weeks_that_can_hold_their_ids(
    spark, warehouse, monkeypatch
):
    searched, find = [], placement.matches_by_part
    monkeypatch.setattr(
        placement, "matches_by_part", lambda *a: searched.append(a[2]) or find(*a)
    )
    table = make_keyed_table(spark, warehouse, DAY_PARTITIONED_RULE)
    weekly = "date'2025-01-06' + 7 * int(id div 40)"
    upsert(table, make_range_records(spark, 0, 400, day=weekly), DAY_PARTITIONED_RULE)
    moving = records(spark, (500, "99", 0, WED), (501, "100", 0, None))
    assert upsert(table, moving, DAY_PARTITIONED_RULE) == Counts(changed=2, taken=2)
    upsert(table, records(spark, (502, "99", 7, None)), DAY_PARTITIONED_RULE)
    table.folder.write_note("_id_ranges.json", {})
    upsert(table, records(spark, (503, "5", 7, MON)), DAY_PARTITIONED_RULE)
    assert searched[0] == {"2025-01-20"} and searched[1] == {"2025-01-20", str(WED)}
    assert len(searched[2]) == 11
    assert rows(table.read().filter("k IN ('5', '99')"), "a", "day") == [
        (7, MON),
        (7, WED),
    ]


@pytest.mark.parametrize(
    "key", ["string(id)", "md5(string(id))"], ids=["rising", "random"]
)
def test_recent_keys_rewrite_a_small_share_of_a_large_table(spark, warehouse, key):
    table = make_keyed_table(spark, warehouse)
    upsert(
        table,
        make_range_records(spark, 0, 200_000, key, seq="1000003 * id"),
        DEFAULT_RULE,
    )
    before = data_files(warehouse)
    recent = make_range_records(spark, 199_600, 200_100, key, seq="2000000 * id")
    recent = recent.selectExpr("* EXCEPT (a)", "-1 a")
    assert upsert(table, recent, DEFAULT_RULE) == Counts(
        inserted=100, changed=400, taken=500
    )
    assert count_parquet_rows(warehouse, data_files(warehouse) - before) < 14_000
    plain = duckdb.sql(
        f"SELECT count(*), count(DISTINCT k) FROM '{warehouse}/*/*.parquet'"
    )
    assert plain.fetchall() == [(200_100, 200_100)]
    assert pq.read_table(warehouse, columns=["k"]).num_rows == 200_100


def test_a_table_that_outgrows_its_buckets_gets_more(spark, warehouse):
    table = make_keyed_table(spark, warehouse, WHOLE_ROW_RULE)
    sizing = SizingConfig(file_rows=10)
    found = []
    for first, end in ((0, 5), (5, 50), (50, 90), (0, 800)):
        upsert(
            table, make_range_records(spark, first, end), WHOLE_ROW_RULE, sizing=sizing
        )
        found.append(make_keyed_table(spark, warehouse).layout.buckets)
        assert rows(table.read(), "count(*)", "count(DISTINCT k)") == [(end, end)]
    assert found[:3] == [1, 1, 9] and found[3] >= 72


def test_another_key_or_type_is_refused_before_any_file_changes(spark, warehouse):
    batch = records(spark, (1, "k", 1, MON))
    upsert(make_keyed_table(spark, warehouse), batch, DEFAULT_RULE)
    before = data_files(warehouse)
    other = MergeRule(["k", "a"])
    with pytest.raises(LayoutMismatchError, match="its key is"):
        upsert(make_keyed_table(spark, warehouse, other), batch, other)
    with pytest.raises(LayoutMismatchError, match="a is int, not double"):
        upsert(
            make_keyed_table(spark, warehouse),
            batch.selectExpr("_seq", "k", "1.5D a"),
            DEFAULT_RULE,
        )
    assert data_files(warehouse) == before


def test_a_failed_upsert_gives_no_counts_and_leaves_the_table_as_it_was(
    spark, tmp_path
):
    table = make_keyed_table(spark, str(tmp_path / "it's a földer 100%"))
    upsert(table, make_range_records(spark, 0, 3), DEFAULT_RULE)
    failing = make_range_records(spark, 0, 9).selectExpr(
        "_seq", "k", "int(raise_error('disk full')) a"
    )
    with pytest.raises(Exception, match="disk full"):
        upsert(table, failing, DEFAULT_RULE)
    assert upsert(table, make_range_records(spark, 2, 4), DEFAULT_RULE) == Counts(
        inserted=1, taken=2
    )
    assert rows(make_keyed_table(spark, table.folder.path).read(), "a") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_a_note_is_missing_then_written_then_updated(spark, warehouse):
    folder = Folder(spark, warehouse)
    assert folder.read_note("n.json") is None
    for number in (1, 2):
        folder.write_note("n.json", {"n": number})
    assert (folder.names(), folder.read_note("n.json")) == (["n.json"], {"n": 2})


def test_the_audit_time_moves_only_when_a_value_changes(spark, warehouse):
    first = datetime(2025, 1, 1)
    second = datetime(2025, 1, 2)
    table = make_keyed_table(spark, warehouse)
    stored = [(5, k, 1, None) for k in ("same", "blank", "late", "changed", "filled")]
    upsert(table, records(spark, *stored), AUDITED_RULE, first)
    batch = [(6, "same", 1, None), (6, "blank", None, None), (4, "late", 2, None)]
    batch += [(6, "changed", 2, None), (4, "filled", None, MON), (6, "new", None, None)]
    assert upsert(table, records(spark, *batch), AUDITED_RULE, second) == Counts(
        1, 2, 6
    )
    assert dict(rows(table.read(), "k", "etl_timestamp")) == {
        **dict.fromkeys(["same", "blank", "late"], first),
        **dict.fromkeys(["changed", "filled", "new"], second),
    }
    before = rows(table.read())
    assert upsert(table, records(spark, *stored, *batch), AUDITED_RULE) == Counts(
        taken=6
    )
    assert rows(table.read()) == before


def test_columns_may_be_missing_from_a_batch_or_new_in_it(spark, warehouse):
    table = make_keyed_table(spark, warehouse)
    upsert(table, spark.sql("SELECT 1L _seq, 'k' k, 'kept' a"), DEFAULT_RULE)
    upsert(table, spark.sql("SELECT 2L _seq, 'k' k, 'added' `b c`"), DEFAULT_RULE)
    assert rows(table.read(), "a", "`b c`") == [("kept", "added")]


def test_a_new_column_reaches_every_file(spark, warehouse):
    table = make_keyed_table(spark, warehouse, DAY_PARTITIONED_RULE)
    upsert(
        table,
        records(spark, (1, "old", 1, MON), (1, "new", 1, TUE)),
        DAY_PARTITIONED_RULE,
    )
    upsert(
        table,
        records(spark, (2, "new", 2, TUE)).selectExpr("*", "'added' AS b"),
        DAY_PARTITIONED_RULE,
    )
    assert rows(spark.read.parquet(warehouse), "k", "b") == [
        ("new", "added"),
        ("old", None),
    ]


def test_only_touched_days_are_rewritten_and_a_row_leaves_its_old_day(spark, warehouse):
    table = make_keyed_table(spark, warehouse, DAY_PARTITIONED_RULE)
    upsert(
        table,
        records(spark, (1, "stays", 1, MON), (1, "moves", 1, TUE)),
        DAY_PARTITIONED_RULE,
    )
    before = data_files(warehouse)
    for _ in range(2):
        upsert(table, records(spark, (2, "moves", None, WED)), DAY_PARTITIONED_RULE)
        stored = rows(spark.read.parquet(warehouse), "k", "a", "day")
        assert stored == [("moves", 1, WED), ("stays", 1, MON)]
    assert [name.split("/")[0] for name in before & data_files(warehouse)] == [
        f"day={MON}"
    ]


def test_only_touched_cohorts_are_rewritten_and_the_buckets_stay(spark, warehouse):
    upsert(
        make_keyed_table(spark, warehouse),
        make_range_records(spark, 0, 400),
        DEFAULT_RULE,
        sizing=SizingConfig(50, 100),
    )
    before = data_files(warehouse)
    upsert(
        make_keyed_table(spark, warehouse),
        records(spark, (999, "7", -1, None)),
        DEFAULT_RULE,
    )
    after = data_files(warehouse)
    assert len(after) == len(before) >= 8 and len(before - after) == 4
    assert rows(spark.read.parquet(warehouse), "count(*)", "min(a)") == [(400, -1)]


def test_a_row_that_a_stop_left_on_two_days_is_merged_by_the_repeated_batch(
    spark, warehouse
):
    table = make_keyed_table(spark, warehouse, DAY_PARTITIONED_RULE)
    first = records(spark, (1, "k", 1, MON))
    move = records(spark, (2, "k", None, TUE))
    upsert(table, first, DAY_PARTITIONED_RULE)
    table.revise(plan_upsert(table, move, DAY_PARTITIONED_RULE).rows, [str(TUE)])
    upsert(table, move, DAY_PARTITIONED_RULE)
    assert rows(table.read(), "k", "a", "day") == [("k", 1, TUE)]


@pytest.mark.parametrize(
    "rule", [DEFAULT_RULE, DAY_PARTITIONED_RULE], ids=["plain", "partitioned"]
)
def test_an_empty_batch_only_creates_a_missing_table(spark, warehouse, rule):
    table = make_keyed_table(spark, warehouse, rule)
    upsert(table, records(spark), rule)
    created = data_files(warehouse)
    upsert(table, records(spark), rule)
    assert (data_files(warehouse), table.read().count()) == (created, 0)
    assert {("a", "int"), ("day", "date")} < set(table.read().dtypes)
    for seq in (1, 2):
        upsert(
            make_keyed_table(spark, warehouse, rule),
            records(spark, (seq, "k", seq, None)),
            rule,
        )
    assert rows(spark.read.parquet(warehouse), "k", "a") == [("k", 2)]


def test_a_listing_replaces_everything_unless_it_is_empty(spark, warehouse):
    table = make_keyed_table(spark, warehouse)
    for listing in ([(1, "gone", 1, MON), (2, "k", 1, MON)], [(3, "k", None, TUE)], []):
        replace_unless_empty(table, records(spark, *listing), DEFAULT_RULE)
    assert rows(table.read(), "k", "a", "day") == [("k", None, TUE)]


def test_a_failed_write_raises_and_leaves_the_table_as_it_was(spark, warehouse):
    Table(spark, warehouse).overwrite(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        failing = spark.range(9).selectExpr(
            "if(id = 8, raise_error('disk full'), id) AS id"
        )
        Table(spark, warehouse).overwrite(failing)
    table = Table(spark, warehouse)
    assert rows(table.read()) == [(0,), (1,)]
    table.append(spark.range(7, 8))
    assert rows(table.read()) == [(0,), (1,), (7,)]


def test_a_folder_with_other_content_is_not_written_to(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError, match="notes.txt"):
        Table(spark, str(tmp_path)).overwrite(spark.range(1))
    with pytest.raises(FileExistsError, match="notes.txt"):
        upsert(
            make_keyed_table(spark, str(tmp_path)),
            make_range_records(spark, 0, 1),
            DEFAULT_RULE,
        )


@pytest.mark.parametrize("kind", [Table, KeyedTable])
def test_reading_a_missing_table_says_so(spark, warehouse, kind):
    with pytest.raises(FileNotFoundError, match="no table"):
        kind(spark, warehouse).read()


def test_buckets_follow_the_whole_table_and_not_only_its_largest_day(spark, warehouse):
    table = make_keyed_table(spark, warehouse, DAY_PARTITIONED_RULE)
    sizing = SizingConfig(task_values=120_000)
    daily = "date'2025-01-06' + int(id % 3)"
    upsert(
        table,
        make_range_records(spark, 0, 45_000, day=daily),
        DAY_PARTITIONED_RULE,
        sizing=sizing,
    )
    revision = plan_upsert(
        table,
        make_range_records(spark, 0, 3, day=daily),
        DAY_PARTITIONED_RULE,
        sizing=sizing,
    )
    plan = explain_plan(revision.rows)
    assert table.layout.buckets == 9 and max_partition_rows(revision.rows) < 5_500
    assert "Exchange" not in plan[: plan.index("FileScan")]
    assert revision.write() == Counts(taken=3) and table.read().count() == 45_000


def test_a_batch_that_reaches_into_many_small_days_is_merged_by_many_tasks(
    spark, warehouse
):
    table = make_keyed_table(spark, warehouse, DAY_PARTITIONED_RULE)
    sizing = SizingConfig(task_values=6_000)
    daily = "date'2025-01-06' + int(id % 20)"
    upsert(
        table,
        make_range_records(spark, 0, 4_000, day=daily),
        DAY_PARTITIONED_RULE,
        sizing=sizing,
    )
    moved = make_range_records(spark, 0, 20, day=f"{daily} + 1", seq="id + 4000")
    revision = plan_upsert(table, moved, DAY_PARTITIONED_RULE, sizing=sizing)
    assert table.layout.buckets == 1 and max_partition_rows(revision.rows) < 600
    assert revision.write() == Counts(changed=20, taken=20)
    assert len(data_files(warehouse)) == 21
    assert upsert(table, moved, DAY_PARTITIONED_RULE) == Counts(taken=20)
    assert rows(table.read(), "count(*)", "count(DISTINCT k)") == [(4_000, 4_000)]


def test_a_batch_far_larger_than_the_stored_rows_is_merged_by_many_tasks(
    spark, warehouse
):
    table = make_keyed_table(spark, warehouse, DAY_PARTITIONED_RULE)
    sizing = SizingConfig(task_values=6_000)
    daily = "date'2025-01-06' + int(id % 5)"
    upsert(
        table,
        make_range_records(spark, 0, 10, day=daily),
        DAY_PARTITIONED_RULE,
        sizing=sizing,
    )
    revision = plan_upsert(
        table,
        make_range_records(spark, 5, 3_990, day=daily),
        DAY_PARTITIONED_RULE,
        sizing=sizing,
    )
    assert max_partition_rows(revision.rows) < 600
    assert revision.write() == Counts(inserted=3_980, taken=3_985)
    assert rows(table.read(), "count(*)", "count(DISTINCT k)") == [(3_990, 3_990)]


@pytest.mark.parametrize(
    "rule",
    [DEFAULT_RULE, WHOLE_ROW_RULE, DAY_PARTITIONED_RULE],
    ids=["cohorts", "whole table", "days"],
)
def test_a_large_first_batch_is_shuffled_only_once(spark, warehouse, monkeypatch, rule):
    plans, insert = [], KeyedTable._insert
    monkeypatch.setattr(
        KeyedTable, "_insert", lambda *a: plans.append(explain_plan(a[1])) or insert(*a)
    )
    table = make_keyed_table(spark, warehouse, rule)
    key = "nullif(string(id % 4000), '0')"
    day = f"if(id < 4000, date'{MON}', NULL)"
    versions = make_range_records(spark, 0, 12_000, key, day)
    assert (
        upsert(table, versions, rule, sizing=SizingConfig(task_values=48_000)).inserted
        == 4_000
    )
    assert plans[0].count("Exchange") == 1 and len(data_files(warehouse)) == 3
    assert upsert(table, versions, rule) == Counts(taken=4_000)
    assert rows(table.read(), "a", "day") == [(a, MON) for a in range(8_000, 12_000)]


def test_a_batch_with_one_record_per_key_is_not_grouped_again(spark, warehouse):
    table = make_keyed_table(spark, warehouse)
    stored = records(spark, (5, "late", 1, None), (5, "newer", 1, MON))
    batch = records(
        spark, (4, "late", 2, TUE), (6, "newer", 2, None), (7, None, None, WED)
    )
    upsert(table, stored, DEFAULT_RULE)
    revision = plan_upsert(table, batch, DEFAULT_RULE)
    assert "Aggregate" not in explain_plan(revision.rows)
    assert revision.write() == Counts(inserted=1, changed=2, taken=3)
    assert rows(table.read()) == rows(DEFAULT_RULE.apply(stored.union(batch)))

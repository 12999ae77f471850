import random
from collections import defaultdict
from datetime import datetime
from functools import partial
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyhouse.operators import joins
from tallyhouse.operators.changes import count_changes
from tallyhouse.operators.graphs import connected_components, find_tree_roots
from tallyhouse.operators.joins import lookup, point_in_time_join
from tallyhouse.operators.merge import first_rows, fold, fold_few, get_latest_rows
from tallyhouse.operators.ordered import (
    batch_by_key,
    with_preceding_max,
    with_row_index,
)
from tallyhouse.session import (
    apply_defaults,
    freeing_steps,
    materialize,
    run_concurrently,
    create_scratch_folder,
    temporary_folder,
)
from tests.support import explain_plan, rows


def test_first_and_latest_rows_are_selected_without_filling_nulls(spark):
    df = spark.sql(
        "FROM VALUES ('k', 1, NULL), ('k', 2, 'x'), ('k', 3, NULL) t(k, n, v)"
    )
    assert rows(first_rows(df, ["k"], "n")) == [("k", 1, None)]
    assert rows(get_latest_rows(df, ["k"], "n")) == [("k", 3, None)]


def test_null_join_keys_match_only_in_null_safe_lookup(spark):
    left_df = spark.sql("FROM VALUES (1, NULL), (2, 'a') t(n, k)")
    right_df = spark.sql("FROM VALUES (NULL, 'for null'), ('a', 'for a') t(k, v)")
    assert rows(lookup(left_df, right_df, "k")) == [(1, None, None), (2, "a", "for a")]
    assert rows(lookup(left_df, right_df, "k", nulls_match=True))[0] == (
        1,
        None,
        "for null",
    )


def test_point_in_time_join_handles_half_open_periods_with_gaps_and_overlaps(spark):
    facts_df = spark.sql("SELECT 'k' k, explode(array(1, 3, 5, 6)) t")
    periods_df = spark.sql(
        """FROM VALUES ('k', 1, 3, 'a'), ('k', 5, 9, 'b'), ('k', 6, 7, 'c'),
        ('k', 1, NULL, 'endless'), ('other', 0, 9, 'd') t(k, from_at, until_at, v)"""
    )
    actual = rows(point_in_time_join(facts_df, periods_df, "k", "t"), "t", "v")
    assert actual == [(1, "a"), (3, None), (5, "b"), (6, "b"), (6, "c")]


def test_lookup_uses_skew_join_even_after_grouping_by_join_key(spark):
    session = spark.newSession()
    apply_defaults(session)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = session.range(0, 100_000, 1, 8).selectExpr(
        "xxhash64(id) v", "if(id % 10 > 0, 0, id) k"
    )
    counts_df = facts_df.groupBy("k").count()

    def uses_skew_join(joined_df):
        aggregated_df = joined_df.groupBy("k").max("v", "count")
        aggregated_df.collect()
        return "skew=true" in explain_plan(aggregated_df)

    assert uses_skew_join(lookup(facts_df, counts_df, "k"))
    assert not uses_skew_join(facts_df.join(counts_df, "k", "left"))


@pytest.fixture
def many_slices(spark):
    """Return a session with AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("session", ["spark", "many_slices"])
def test_preceding_max_matches_python_reference_and_deduplicates_rows(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None, "a", "b"]
    values = [
        (rng.choice(keys), n, rng.choice([None, rng.randint(0, n)])) for n in range(400)
    ]
    expected, seen = [], defaultdict(list)
    for k, n, v in values:
        expected.append((n, max(seen[k], default=None)))
        seen[k] += [] if v is None else [v]
    df = spark.createDataFrame(values + values[::7], "k string, n int, v int")
    result_df = with_preceding_max(df, ["k"], ["n"], {"best": "v"})
    assert rows(result_df, "n", "best") == expected
    assert result_df.columns == ["k", "n", "v", "best"]


def test_batches_are_full_consecutively_numbered_and_contain_each_item_once(spark):
    items_df = spark.sql(
        """SELECT 'big' k, id FROM range(1001)
        UNION ALL SELECT NULL, id FROM range(500) UNION ALL SELECT 'copies', 7 FROM range(3)"""
    )
    batches_df = batch_by_key(items_df, ["k"], "id", 500)
    expected_sizes = [
        (None, 0, 500),
        ("big", 0, 500),
        ("big", 1, 500),
        ("big", 2, 1),
        ("copies", 0, 3),
    ]
    assert rows(batches_df, "k", "batch_no", "size(items)") == expected_sizes
    assert rows(batches_df, "k", "explode(items)") == rows(items_df)


def test_ordered_batches_preserve_order_across_partitions(many_slices):
    items_df = many_slices.range(300).selectExpr("'k' k", "id % 7 AS day", "id AS item")
    batches = rows(
        batch_by_key(items_df, ["k"], "item", 40, ["day"], ["day"]), "batch_no", "items"
    )
    sorted_items = sorted(range(300), key=lambda item: (-(item % 7), item))
    assert batches == [(n, sorted_items[40 * n : 40 * n + 40]) for n in range(8)]


def test_connected_components_match_python_reference(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(120)] + [(200, 200 + n) for n in range(1, 150)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(110)]
    edges += [(0, 1), (1, 0), (700, 700), (None, 5)]
    expected_by_node = {}
    for a, b in edges:
        if a is not None and a != b:
            merged = expected_by_node.get(a, {a}) | expected_by_node.get(b, {b})
            expected_by_node.update(dict.fromkeys(merged, merged))
    actual = defaultdict(list)
    for node, component in rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(
        map(sorted, set(map(frozenset, expected_by_node.values())))
    )


def test_graph_with_only_self_loops_has_no_components(spark):
    assert rows(connected_components(spark.sql("SELECT 1 a, 1 b"))) == []


def test_tree_roots_resolve_at_any_depth_and_are_null_for_cycles(spark):
    chain = [("s", n, n - 1) for n in range(35)]
    edge_cases = [
        ("s", 100, 100),
        ("s", 101, 102),
        ("s", 102, 101),
        ("s", 103, 101),
        ("s", None, 4),
    ]
    nodes_df = spark.createDataFrame(
        chain + edge_cases + [("t", 5, 4)], "shop string, id int, parent_id int"
    )
    roots_df = find_tree_roots(
        nodes_df.selectExpr("*", "struct(id) AS label"), ["shop"]
    )
    assert rows(roots_df, "shop", "id", "root.id", "depth") == [
        ("s", None, 0, 5),
        *(("s", n, 0, n) for n in range(35)),
        *(("s", n, None, None) for n in range(100, 104)),
        ("t", 5, 5, 0),
    ]


def test_change_count_includes_reverts_but_not_duplicates_or_replays(spark):
    def make_batch(*values):
        records = [("k", seq, datetime(2025, 1, seq), value) for seq, value in values]
        schema = "k string, _seq long, etl_timestamp timestamp_ntz, v string"
        return spark.createDataFrame(records, schema)

    initial_df = make_batch((1, "a"), (1, "a"), (2, "b"), (2, "b"), (3, None))
    combined_df = initial_df.union(
        make_batch((1, "a"), (2, "b"), (4, "b"), (5, "a"), (6, "a"))
    )
    select_exprs = ("v", "change_count", "day(etl_timestamp)")
    assert rows(count_changes(initial_df, ["k"]), *select_exprs) == [("b", 1, 2)]
    assert rows(count_changes(combined_df, ["k"]), *select_exprs) == [("a", 2, 5)]


def to_local_path(uri):
    return Path(urlparse(uri).path)


def test_scratch_folder_is_created_in_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert to_local_path(create_scratch_folder(spark, "test")).parent == to_local_path(
        checkpoint_dir
    )
    stub_session = SimpleNamespace(conf={"spark.checkpoint.dir": str(tmp_path)})
    stub_session._jvm, stub_session._jsc = spark._jvm, spark._jsc
    assert to_local_path(create_scratch_folder(stub_session, "test")).parent == tmp_path


def test_temporary_folder_is_deleted_on_exit_without_affecting_other_folders(spark):
    scratch_path = to_local_path(create_scratch_folder(spark, "test"))
    with temporary_folder(spark, "test") as folder:
        (to_local_path(folder) / "file").touch()
    assert scratch_path.exists() and not to_local_path(folder).exists()


def test_files_materialized_in_scope_are_deleted_on_exit_across_threads(spark):
    def materialize_step():
        return to_local_path(materialize(spark.range(1)).inputFiles()[0])

    outer_path = materialize_step()
    with freeing_steps():
        scoped_paths = [
            materialize_step(),
            *run_concurrently(spark, [materialize_step]),
        ]
    assert (
        outer_path.exists()
        and materialize_step().exists()
        and not any(map(Path.exists, scoped_paths))
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_all_concurrent_tasks_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_row_index_is_consecutive_across_partitions(spark):
    indexed_df = with_row_index(
        spark.range(0, 3000, 3, 5).selectExpr("-id AS n"), ["n"], "place"
    )
    assert rows(indexed_df, "place", "n") == list(enumerate(range(-2997, 1, 3)))


@pytest.mark.parametrize("count", [10, 5000])
def test_binned_point_in_time_join_matches_naive_range_join(spark, count):
    rng, periods = random.Random(count), []
    for period_id in range(count):
        start = 24 * period_id + rng.choice([0, 0, 17, -30])
        periods.append(
            ("many", start, start + rng.choice([24] * 6 + [5, 90, 0, -24]), period_id)
        )
    periods += [("many", -(10**7), 50, -1), ("many", 24 * count - 99, 6 * 10**7, -2)]
    periods += [("many", None, 99, -3), ("many", 0, None, -4)]
    periods += [("few", 0, 99, -5), (None, 0, 99, -6)]
    hours_to_timestamp = (
        "TIMESTAMP_NTZ'2012-01-01' + make_dt_interval(0, {0}) AS {0}".format
    )
    periods = spark.createDataFrame(
        periods, "k string, from_at int, until_at int, period int"
    )
    periods = periods.selectExpr(
        "k", "period", hours_to_timestamp("from_at"), hours_to_timestamp("until_at")
    )
    key_expr = "explode(array('many', 'few', 'none', NULL)) AS k"
    facts_df = spark.range(-2000, 24 * count + 2000, 11).selectExpr(
        key_expr, hours_to_timestamp("id")
    )
    range_condition = "from_at <= id AND id < until_at"
    expected_df = lookup(facts_df, periods, "k", where=range_condition).drop(
        "from_at", "until_at"
    )
    assert rows(point_in_time_join(facts_df, periods, "k", "id")) == rows(expected_df)


def test_bin_size_is_bounded_for_key_with_many_periods(spark, monkeypatch):
    lookup_dfs, original_lookup = [], joins.lookup
    monkeypatch.setattr(
        joins,
        "lookup",
        lambda *args, **kwargs: lookup_dfs.append(args[1])
        or original_lookup(*args, **kwargs),
    )
    day_expr = "DATE'2012-01-01' + int(id)"
    bound_exprs = (
        f"{day_expr} AS from_at",
        f"if(id = 4999, DATE'9999-12-31', {day_expr} + 1) AS until_at",
    )
    periods_df = spark.range(5000).selectExpr("'VND' AS k", *bound_exprs)
    point_in_time_join(
        spark.range(1).selectExpr("'VND' AS k", f"{day_expr} AS day"),
        periods_df,
        "k",
        "day",
    )
    ((max_bin_size, total_rows),) = rows(
        lookup_dfs[-1].groupBy("_bin").count(), "max(count)", "sum(count)"
    )
    assert max_bin_size <= 33 and total_rows < 6000


def test_concurrent_jobs_have_isolated_local_properties(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def job(name):
        context.setLocalProperty("job.owner", name)
        barrier.wait()
        return context.getLocalProperty("job.owner")

    assert run_concurrently(spark, [partial(job, name) for name in "ab"]) == ["a", "b"]


@pytest.mark.parametrize("seq", ["id", "struct(id div 2 AS seq, id % 2 AS position)"])
def test_fold_few_collects_prebuilt_structs_and_matches_fold(spark, seq):
    sparse_exprs = (
        f"if(pmod(hash(id, {n}), {n}) = 0, string(id), NULL) AS v{n}" for n in (1, 2, 9)
    )
    records_df = spark.range(300).selectExpr(
        f"{seq} _seq", "nullif(id % 90, 0) k", "-id top", *sparse_exprs
    )
    actual_df, expected_df = (
        fold_fn(records_df, ["k"], ["top"]) for fold_fn in (fold_few, fold)
    )
    assert "collect_list(struct" not in explain_plan(actual_df)
    assert (actual_df.dtypes, rows(actual_df)) == (
        expected_df.dtypes,
        rows(expected_df),
    )

"""Tests for order loads that are too large for a single task. All orders are synthetic."""

import re
from dataclasses import replace

import pytest

from tallyhouse.plans.incremental import poll_orders
from tallyhouse.plans.loads.orders import ORDERS
from tallyhouse.plans.workspace import Workspace
from tallyhouse.settings import SAMPLE_SETTINGS
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.sinks.upsert import PendingWrite
from tests.support import FETCHED_AT, explain_plan, rows, max_partition_rows


@pytest.fixture
def workspace(spark, landing, warehouse):
    orders = [{"id": str(order_id)} for order_id in range(3_000)]
    landing.add(
        ORDERS.feed, orders, shop_id="1", status=0, inserted_at="2025-03-18T00:00:00"
    )
    return Workspace(
        spark, landing.path, warehouse, replace(SAMPLE_SETTINGS, task_values=120_000)
    )


def test_poll_upserts_both_tables_within_configured_task_size(
    workspace, landing, monkeypatch
):
    max_partition_sizes = []
    original_write = PendingWrite.write

    def spy_write(pending_write):
        max_partition_sizes.append(max_partition_rows(pending_write.rows))
        return original_write(pending_write)

    workspace.run_load(ORDERS)
    updated_order = {"id": "7", "status": 2, "updated_at": "2025-03-19T02:50:00"}
    landing.add(ORDERS.feed, [updated_order], shop_id="1")
    monkeypatch.setattr(PendingWrite, "write", spy_write)
    polled_df = poll_orders(
        workspace.spark, landing.path, end=FETCHED_AT, **workspace.options
    )
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) < 1_200
    assert rows(polled_df.groupBy("status").count()) == [(0, 2_999), (2, 1)]


def test_order_casting_runs_no_generated_method_above_jit_size_limit(workspace):
    typed_df = ORDERS.golden.cleaned(
        ORDERS.typed(workspace.landed(ORDERS.feed), workspace.settings)
    )
    method_sizes = list(
        map(
            int,
            re.findall(r"maxMethodCodeSize:(\d+)", explain_plan(typed_df, "codegen")),
        )
    )
    huge_method_limit = int(
        workspace.spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    )
    assert method_sizes and not [
        size for size in method_sizes if 8_000 < size <= huge_method_limit
    ]


def test_initial_load_shuffles_orders_once_per_table(workspace, monkeypatch):
    inserted_dfs = []
    original_insert = KeyedTable._insert
    monkeypatch.setattr(
        KeyedTable,
        "_insert",
        lambda *args: inserted_dfs.append(args[1]) or original_insert(*args),
    )
    assert (
        workspace.run_load(ORDERS).count()
        == workspace.raw_table(ORDERS).read().count()
        == 3_000
    )
    assert [explain_plan(df).count("Exchange") for df in inserted_dfs] == [1, 1]


def test_initial_load_shuffles_compressed_column_blocks_instead_of_rows(
    workspace, monkeypatch
):
    inserted_dfs = []
    original_insert = KeyedTable._insert
    monkeypatch.setattr(
        KeyedTable,
        "_insert",
        lambda *args: inserted_dfs.append(args[1]) or original_insert(*args),
    )
    loaded_rows = rows(workspace.run_load(ORDERS))
    for df in inserted_dfs:
        (exchange_input,) = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", explain_plan(df, "formatted")
        )
        assert re.findall(r"(\w+)#", exchange_input) == ["task", "size", "block"]
    assert len(inserted_dfs) == 2 and len(loaded_rows) == 3_000
    assert workspace.load(ORDERS, workspace.landed(ORDERS.feed)) == (0, 0, 0)
    assert rows(ORDERS.visible(workspace.golden(ORDERS))) == loaded_rows

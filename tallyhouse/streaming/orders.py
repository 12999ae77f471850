"""Streaming jobs that maintain orders and daily sales from the feed of order versions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import project
from tallyhouse.operators.merge import SEQ
from tallyhouse.plans.loads.orders import ORDER_KEY, ORDERS, SALES_COLUMNS
from tallyhouse.plans.loads.sheets import RATES, SHOPS
from tallyhouse.plans.reports.sales import aggregate_order_totals, compute_order_sales
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sinks.upsert import MergeRule
from tallyhouse.streaming.follow import Pace, stream_feed
from tallyhouse.streaming.totals import upsert_with_totals

_SALES_STATE_RULE = MergeRule(ORDER_KEY, "order_date")


def stream_orders(
    spark: SparkSession, landing: str, pace: Pace = Pace(), raw: bool = False, **options
) -> DataFrame:
    """Upsert newly landed order versions into the golden order table, and return it.

    With `raw`, the raw table is also updated.
    """
    workspace = Workspace(spark, landing, **options)
    load = workspace.load if raw else workspace.load_golden
    stream_feed(workspace, "orders", ORDERS.feed, partial(load, ORDERS), pace)
    return ORDERS.visible(project(workspace.golden(ORDERS), "*", last_seq=SEQ))


def stream_daily_sales(
    spark: SparkSession, landing: str, pace: Pace = Pace(), **options
) -> DataFrame:
    """Maintain sales and close rate per shop and day as orders change or are excluded by tag.

    Uses the shops and rates stored when the job starts. The job keeps its own narrow state table
    of orders, so it can run concurrently with jobs that write the golden order table.
    """
    workspace = Workspace(spark, landing, **options).prepared([SHOPS, RATES])
    settings = workspace.settings
    shops = workspace.golden(SHOPS)
    rates = workspace.golden(RATES)
    orders = workspace.keyed("state", "sales_orders", _SALES_STATE_RULE)
    totals = workspace.table("summaries", "daily_sales", "date")

    def compute_totals(affected_orders: DataFrame) -> DataFrame:
        return project(
            aggregate_order_totals(
                compute_order_sales(affected_orders, shops, rates, settings),
                ["shop_id", "date"],
            ),
            "* EXCEPT (sales)",
            closed_rate="closed_orders / order_count",
            total_sales="sales",
        )

    def select_sales_columns(records: DataFrame) -> DataFrame:
        return ORDERS.typed(records, settings).selectExpr(
            *ORDER_KEY, SEQ, *SALES_COLUMNS
        )

    def process_batch(batch: DataFrame) -> None:
        upsert_with_totals(
            orders, batch, _SALES_STATE_RULE, totals, compute_totals, workspace.sizing
        )

    stream_feed(
        workspace, "daily_sales", ORDERS.feed, process_batch, pace, select_sales_columns
    )
    return totals.read().selectExpr("shop_id", "date", "* EXCEPT (shop_id, date)")

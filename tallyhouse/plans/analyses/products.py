"""Product demand analysis based on order line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.nested import json_to_map, objects_at, valid_json
from tallyhouse.functions.numbers import whole_number
from tallyhouse.functions.times import week_start
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.loads.orders import ORDER_KEY, ORDERS
from tallyhouse.plans.reports.sales import closed_flag, is_reportable
from tallyhouse.plans.workspace import Workspace
from tallyhouse.session import materialize
from tallyhouse.settings import Settings

_SHOP_WEEK_KEY = ["shop_id", "week_start"]


def explode_order_lines(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per JSON object in the item list of each dated, reportable order."""
    order_lines = project(
        orders.filter(f"order_date IS NOT NULL AND {is_reportable(settings)}"),
        *ORDER_KEY,
        week_start=week_start("order_date"),
        closed=closed_flag(settings),
        is_returned="coalesce(returned_time, partial_return_time) IS NOT NULL",
        line=f"explode_outer({objects_at(valid_json('product'))})",
    )
    return project(
        extend(order_lines.filter("line IS NOT NULL"), line=json_to_map("line")),
        "* EXCEPT (line)",
        sku="line['sku']",
        name="line['name']",
        quantity=whole_number("line['quantity']"),
    )


def compute_weekly_demand(order_lines: DataFrame) -> DataFrame:
    """Aggregate orders per shop, week and product, ranking products by units in closed orders.

    Ranks are computed over distinct unit counts, so no window partition has to hold a shop's
    entire product catalogue.
    """
    product_week_key = [*_SHOP_WEEK_KEY, "sku"]
    per_order = aggregate(
        order_lines,
        [*product_week_key, "order_id", "closed", "is_returned"],
        name="min(name)",
        units="sum(quantity * closed)",
    )
    totals = materialize(
        aggregate(
            per_order,
            product_week_key,
            product_name="min(name)",
            order_count="count(*)",
            closed_orders="sum(closed)",
            returned_orders="count_if(is_returned)",
            units_sold="coalesce(sum(units), 0)",
        )
    )
    rank_key = [*_SHOP_WEEK_KEY, "units_sold"]
    rank_window = (
        f"OVER (PARTITION BY {', '.join(_SHOP_WEEK_KEY)} ORDER BY units_sold DESC)"
    )
    tie_counts = aggregate(totals, rank_key, products="count(*)")
    ranks = project(
        tie_counts,
        *rank_key,
        units_rank=f"int(sum(products) {rank_window} - products + 1)",
    )
    return lookup(totals, ranks, rank_key, nulls_match=True)


def product_demand_weekly(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Rank each shop's products by weekly units sold, with order and return counts."""
    workspace = Workspace(spark, landing, **options)
    return compute_weekly_demand(
        explode_order_lines(workspace.golden(ORDERS), workspace.settings)
    )

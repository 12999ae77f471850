"""Order fulfilment analyses: status transitions, deliveries, returns and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import is_in
from tallyhouse.functions.times import (
    hours_between,
    iso_time,
    to_local_date,
    week_start,
)
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.loads.orders import ORDER_KEY, ORDERS, RETURN_STATUSES
from tallyhouse.plans.loads.shop_lists import TAGS
from tallyhouse.plans.reports.sales import closed_flag, is_reportable
from tallyhouse.plans.workspace import Workspace
from tallyhouse.settings import Settings

DELIVERY_HOURS = hours_between("sent_time", "receive_time")
DELIVERY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
QUANTILE_ACCURACY = 2000
"""Accuracy for `percentile_approx`; the relative rank error is at most 1 / accuracy."""


def compute_carrier_funnel(orders: DataFrame, settings: Settings) -> DataFrame:
    week = week_start(to_local_date("sent_time", settings.utc_offset_hours))
    return aggregate(
        orders.filter(f"sent_time IS NOT NULL AND {is_reportable(settings)}"),
        ["partner_name", f"{week} AS week_start"],
        sent="count(*)",
        received="count(receive_time)",
        returned="count(returned_time)",
        partly_returned="count(partial_return_time)",
        collected="count(collect_money_time)",
        return_rate="count(coalesce(returned_time, partial_return_time)) / count(*)",
        mean_delivery_hours=f"avg(if(receive_time >= sent_time, {DELIVERY_HOURS}, NULL))",
    )


def compute_delivery_quantiles(orders: DataFrame) -> DataFrame:
    """Compute approximate delivery time quantiles per carrier and province.

    Uses bounded-size sketches to avoid sorting a high-volume carrier's orders in a single task.
    """
    probabilities = ", ".join(map(str, DELIVERY_QUANTILES.values()))
    quantiles = aggregate(
        orders.filter("receive_time >= sent_time"),
        ["partner_name", "province_id"],
        order_count="count(*)",
        hours=f"percentile_approx({DELIVERY_HOURS}, array({probabilities}), {QUANTILE_ACCURACY})",
    )
    columns = {name: f"hours[{index}]" for index, name in enumerate(DELIVERY_QUANTILES)}
    return project(quantiles, "* EXCEPT (hours)", **columns)


def get_top_return_reasons(
    orders: DataFrame, settings: Settings, top: int
) -> DataFrame:
    """Return the `top` most frequent return reasons per shop.

    Spark applies the per-shop limit before the shuffle for the ranking window.
    """
    reason_columns = ["returned_reason", "returned_reason_detail"]
    returned = orders.filter(
        f"{is_in('status', RETURN_STATUSES)} AND {is_reportable(settings)}"
    )
    counts = aggregate(returned, ["shop_id", *reason_columns], order_count="count(*)")
    rank_window = (
        f"PARTITION BY shop_id ORDER BY order_count DESC, {', '.join(reason_columns)}"
    )
    ranked = extend(counts, reason_rank=f"row_number() OVER ({rank_window})")
    totals = aggregate(counts, ["shop_id"], shop_returns="sum(order_count)")
    return project(
        lookup(
            ranked.filter(f"reason_rank <= {top:d}"),
            totals,
            "shop_id",
            nulls_match=True,
        ),
        *("shop_id", "reason_rank", *reason_columns, "order_count"),
        share="order_count / shop_returns",
    )


def count_status_transitions(records: DataFrame) -> DataFrame:
    """Count the status transitions in each order's latest history and aggregate their wait times.

    Each history array is sorted and compared within its row, which avoids a window function.
    """
    latest_histories = aggregate(
        records.filter("histories IS NOT NULL"),
        ["shop_id", "id"],
        history="max_by(histories, seq)",
    )
    events_expr = f"""transform(history, (entry, position) -> struct(
        {iso_time("entry.updated_at")} AS time, position,
        entry.status.old AS old, entry.status.new AS new))"""
    sorted_histories = extend(
        latest_histories,
        steps=f"sort_array(filter({events_expr}, e -> e.time IS NOT NULL AND e.new IS NOT NULL))",
    )
    wait_hours = hours_between("get(steps, n - 1).time", "step.time")
    transitions = sorted_histories.selectExpr(
        "shop_id",
        "id",
        f"""inline_outer(transform(steps, (step, n) ->
            struct(step.old AS old_status, step.new AS new_status, {wait_hours} AS wait)))""",
    )
    return aggregate(
        transitions.filter("new_status IS NOT NULL"),
        ["shop_id", "old_status", "new_status"],
        transition_count="count(*)",
        order_count="count(DISTINCT id)",
        mean_wait_hours="avg(wait)",
        max_wait_hours="max(wait)",
    )


def summarize_tag_groups(
    orders: DataFrame, tags: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate distinct orders per shop and tag group; unknown tags form the null group."""
    order_tags = project(
        orders, *ORDER_KEY, closed=closed_flag(settings), tag_id="explode(tags_id)"
    )
    tag_groups = tags.selectExpr("shop_id", "tag_id", "group_id")
    order_count_expr = "count(DISTINCT struct(order_id))"
    return aggregate(
        lookup(order_tags, tag_groups, ["shop_id", "tag_id"]),
        ["shop_id", "group_id"],
        order_count=order_count_expr,
        tag_count="count(DISTINCT tag_id)",
        closed_rate=f"{order_count_expr} FILTER (WHERE closed = 1) / {order_count_expr}",
    )


def delivery_funnel(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Compute weekly delivery, return and collection counts and mean delivery time per carrier."""
    workspace = Workspace(spark, landing, **options)
    return compute_carrier_funnel(workspace.golden(ORDERS), workspace.settings)


def approx_delivery_quantiles(
    spark: SparkSession, landing: str, **options
) -> DataFrame:
    """Estimate median and tail delivery times per carrier and province."""
    return compute_delivery_quantiles(
        Workspace(spark, landing, **options).golden(ORDERS)
    )


def top_return_reasons(
    spark: SparkSession, landing: str, top: int = 3, **options
) -> DataFrame:
    """Rank each shop's most frequent return reasons, with their share of its returns."""
    workspace = Workspace(spark, landing, **options)
    return get_top_return_reasons(workspace.golden(ORDERS), workspace.settings, top)


def order_status_transitions(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Count each status transition per shop, with the time spent in the previous status."""
    return count_status_transitions(
        Workspace(spark, landing, **options).landed(ORDERS.feed)
    )


def order_tag_summary(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Compute the order count and close rate per shop and tag group."""
    workspace = Workspace(spark, landing, **options)
    return summarize_tag_groups(
        workspace.golden(ORDERS), workspace.golden(TAGS), workspace.settings
    )

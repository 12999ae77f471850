"""Buyer identity resolution and metrics. Orders identify buyers only by phone and customer id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.nested import text_at, valid_json
from tallyhouse.functions.text import null_if, phone_digits
from tallyhouse.functions.times import week_start
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.loads.orders import ORDER_KEY, ORDERS
from tallyhouse.plans.reports.sales import get_order_sales
from tallyhouse.plans.workspace import Workspace
from tallyhouse.session import materialize

HLL_LG_CONFIG_K = 14
"""A sketch takes at most 16 KB and has a standard error of 0.8 percent."""


def extract_order_identities(records: DataFrame) -> DataFrame:
    """Return each order's first `seq` and latest `phone` and `customer`, or null if missing."""

    def latest_value_sql(column: str) -> str:
        return f"max_by({column}, if({column} != 'None', seq, NULL))"

    orders = aggregate(
        records,
        ["shop_id", "id AS order_id"],
        first_seq="min(seq)",
        phone=latest_value_sql("bill_phone_number"),
        customer=latest_value_sql("customer"),
    )
    customer_id = null_if(text_at(valid_json("customer"), "id"), "")
    return extend(orders, phone=phone_digits("phone"), customer=customer_id)


def resolve_buyer_groups(identities: DataFrame) -> DataFrame:
    """Group orders that are transitively connected by shared phone numbers or customer ids.

    Graph nodes are phones rather than orders: each customer id links its phones to its lowest one.
    A phone on a million orders is a single node, and customers with one phone add no edges.
    """
    orders = materialize(extend(identities, customer="'customer ' || customer"))
    pairs = orders.selectExpr("phone", "customer").dropna()
    anchors = aggregate(pairs, ["customer"], anchor="min(phone)")
    edges = project(
        lookup(pairs.distinct(), anchors, "customer"), a="phone", b="anchor"
    )
    phone_components = connected_components(edges)
    customer_components = project(
        lookup(anchors, phone_components.withColumnRenamed("node", "anchor"), "anchor"),
        node="customer",
        component="coalesce(component, anchor)",
    )

    nodes = extend(orders, node="coalesce(phone, customer, 'order ' || first_seq)")
    order_buyers = project(
        lookup(nodes, materialize(phone_components.union(customer_components)), "node"),
        *ORDER_KEY,
        "first_seq",
        buyer="coalesce(component, node)",
    )
    buyers = aggregate(
        order_buyers, ["buyer"], buyer_seq="min(first_seq)", buyer_orders="count(*)"
    )
    return project(
        lookup(order_buyers, buyers, "buyer"),
        *ORDER_KEY,
        "buyer_seq",
        "buyer_orders",
        is_repeat="first_seq != buyer_seq",
    )


def compute_cohort_retention(order_sales: DataFrame, buyers: DataFrame) -> DataFrame:
    """Compute weekly retention and cumulative sales per buyer, by week of first purchase.

    Each closed order counts once, at its maximum value. Purchases are pre-aggregated by buyer and
    week, so both windows hold one row per week regardless of a buyer's order volume.
    """
    purchases = aggregate(
        order_sales.filter("closed = 1"),
        [*ORDER_KEY, f"{week_start('date')} AS week"],
        sales="coalesce(max(sales), 0)",
    )
    weekly_totals = aggregate(
        lookup(purchases, buyers, ORDER_KEY, "inner", nulls_match=True),
        ["buyer_seq", "week"],
        order_count="count(*)",
        sales="sum(sales)",
    )
    cohorts = aggregate(
        extend(weekly_totals, cohort_week="min(week) OVER (PARTITION BY buyer_seq)"),
        ["cohort_week", "int(datediff(week, cohort_week) div 7) AS week_no"],
        active_buyers="count(*)",
        order_count="sum(order_count)",
        sales="sum(sales)",
    )
    cohort_window = "OVER (PARTITION BY cohort_week ORDER BY week_no)"
    cohort_size = f"first_value(active_buyers) {cohort_window}"
    return project(
        cohorts,
        *("cohort_week", "week_no", f"{cohort_size} AS cohort_buyers"),
        *("active_buyers", "order_count", "sales"),
        retention=f"active_buyers / {cohort_size}",
        sales_per_buyer_to_date=f"sum(sales) {cohort_window} / {cohort_size}",
    )


def build_weekly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Count orders with a phone and build a HyperLogLog sketch of the phones, per shop and week."""
    week = week_start("order_date")
    phones = project(
        orders, "shop_id", week_start=week, phone=phone_digits("bill_phone_number")
    )
    return aggregate(
        phones.dropna(subset=["week_start", "phone"]),
        ["shop_id", "week_start"],
        order_count="count(*)",
        sketch=f"hll_sketch_agg(phone, {HLL_LG_CONFIG_K})",
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per shop and week, per shop and overall without rereading orders."""
    levels = sketches.selectExpr(
        """stack(3, 'shop_week', shop_id, week_start, 'shop', shop_id, NULL, 'all', NULL, NULL)
           AS (level, shop_id, week_start)""",
        "order_count",
        "sketch",
    )
    return aggregate(
        levels,
        ["level", "shop_id", "week_start"],
        order_count="sum(order_count)",
        buyers="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def buyer_identity_groups(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Group orders by buyer across shops to distinguish first purchases from repeat purchases."""
    return resolve_buyer_groups(
        extract_order_identities(
            Workspace(spark, landing, **options).landed(ORDERS.feed)
        )
    )


def buyer_cohort_retention(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Measure buyer retention for cohorts defined by week of first purchase."""
    workspace = Workspace(spark, landing, **options)
    buyers = resolve_buyer_groups(
        extract_order_identities(workspace.landed(ORDERS.feed))
    )
    return compute_cohort_retention(get_order_sales(workspace), buyers)


def approx_distinct_buyers(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Write mergeable buyer sketches per shop and week, and estimate distinct buyers."""
    workspace = Workspace(spark, landing, **options)
    sketch_table = workspace.table("summaries", "weekly_buyers")
    sketch_table.overwrite(build_weekly_buyer_sketches(workspace.golden(ORDERS)))
    return estimate_distinct_buyers(sketch_table.read())

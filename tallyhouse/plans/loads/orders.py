"""Load point-of-sale (POS) orders. Each poll lands the version of an order current at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.nested import extract_ids, json_text, status_change_time
from tallyhouse.functions.numbers import number
from tallyhouse.functions.text import split_part
from tallyhouse.functions.times import iso_time, to_local_date
from tallyhouse.operators.frames import (
    stringify_columns,
    convert_columns,
    passthrough_columns,
    extend,
    project,
)
from tallyhouse.operators.merge import SEQ
from tallyhouse.plans.workspace import Load, Workspace
from tallyhouse.settings import Settings
from tallyhouse.sinks.upsert import MergeRule
from tallyhouse.sources.feeds import ORDER_RECORDS

ORDER_KEY = ["shop_id", "order_id"]
SALES_COLUMNS = [
    *("order_date", "status", "tags_id", "marketer_id"),
    *("order_currency", "cod", "transfer_money", "fee_marketplace"),
]
ORIGIN_COLUMNS = ["account", "order_sources", "order_sources_name", "p_utm_source"]

# POS order status codes.
SENT = 2
RECEIVED = 3
RETURNING = 4
RETURNED = 5
PARTLY_RETURNED = 15
MONEY_COLLECTED = 16
DELIVERED_STATUSES = (RECEIVED, MONEY_COLLECTED)
RETURN_STATUSES = (RETURNING, RETURNED, PARTLY_RETURNED)

# The (old, new) status transition that marks each delivery milestone.
MILESTONE_TRANSITIONS = {
    "sent_time": (None, SENT),
    "receive_time": (SENT, RECEIVED),
    "returned_time": (RETURNING, RETURNED),
    "partial_return_time": (RETURNING, PARTLY_RETURNED),
    "collect_money_time": (RECEIVED, MONEY_COLLECTED),
}

# SQL expression for each golden column. Milestones are extracted as strings, then parsed here.
ORDER_COLUMNS = {
    "shop_id": "shop_id",
    "order_id": "id",
    "status": "status",
    "delivery_status": "status_name",
    "product": "items",
    **passthrough_columns(
        "order_currency", "account", "order_sources", "order_sources_name"
    ),
    **passthrough_columns(
        "p_utm_source", "pke_mkter", "note", "bill_full_name", "bill_phone_number"
    ),
    **passthrough_columns(
        "warehouse_id", "assigning_seller_id", "assigning_care_id", "partner_account"
    ),
    **convert_columns(json_text, "partner", "tags"),
    "status_history": "status_history",
    **convert_columns(
        iso_time, "inserted_at", "updated_at", "time_assign_seller", "time_assign_care"
    ),
    **convert_columns(
        number, "cod", "transfer_money", "fee_marketplace", "total_price"
    ),
    **convert_columns(number, "total_price_after_sub_discount", "total_discount"),
    **convert_columns(number, "partner_fee", "money_to_collect"),
    "extend_code": "partner.extend_code",
    "partner_name": "partner.partner_name",
    "first_delivery_at": iso_time("partner.first_delivery_at"),
    "warehouse_name": "warehouse_info.name",
    "province_id": "shipping_address.province_id",
    "shipping_address": "shipping_address.full_address",
    **convert_columns(iso_time, *MILESTONE_TRANSITIONS),
    "tags_id": extract_ids("tags"),
    "returned_reason": split_part("returned_reason_name", "/", 0),
    "returned_reason_detail": split_part("returned_reason_name", "/", 1),
    "marketer_id": "marketer.fb_id",
    "marketer_email": "marketer.email",
    "marketer_name": "marketer.name",
}


def typed_orders(records: DataFrame, settings: Settings) -> DataFrame:
    """Flatten each order version and cast its columns.

    `order_date` is the order's local date; `last_run` is set by the poll that ingests the version.
    """
    milestone_times = {
        name: status_change_time("histories", *transition)
        for name, transition in MILESTONE_TRANSITIONS.items()
    }
    return extend(
        project(extend(records, **milestone_times), **ORDER_COLUMNS, **{SEQ: "seq"}),
        order_date=to_local_date("inserted_at", settings.utc_offset_hours),
        last_run="cast(NULL AS timestamp_ntz)",
    )


def raw_orders(records: DataFrame, settings: Settings) -> DataFrame:
    order_date = to_local_date(iso_time("inserted_at"), settings.utc_offset_hours)
    orders_df = extend(records, order_date=order_date).withColumnRenamed("seq", SEQ)
    return stringify_columns(orders_df, keep=[SEQ, "order_date"])


ORDERS = Load(
    name="pos_orders",
    feed=ORDER_RECORDS,
    typed=typed_orders,
    golden=MergeRule(
        ORDER_KEY,
        "order_date",
        greatest=["last_run"],
        helpers=["order_date", "last_run"],
    ),
    as_delivered=raw_orders,
    raw=MergeRule(["shop_id", "id"], "order_date"),
    reported=[*ORDER_KEY, *SALES_COLUMNS, *ORIGIN_COLUMNS],
    dated_by="inserted_at",
)


def pos_orders_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load one row per order, with carrier, address, marketer, milestones and tags flattened."""
    return Workspace(spark, landing, **options).run_load(ORDERS)

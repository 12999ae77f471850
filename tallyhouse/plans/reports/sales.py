"""Order sales in VND, order source resolution and team attribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import code_to_label, is_in
from tallyhouse.functions.times import to_local_date, start_of_day
from tallyhouse.operators.frames import aggregate, passthrough_columns, extend, project
from tallyhouse.operators.joins import lookup, point_in_time_join
from tallyhouse.plans.loads.orders import ORDER_KEY, ORDERS, ORIGIN_COLUMNS
from tallyhouse.plans.loads.sheets import (
    MARKETERS,
    RATES,
    SHOPS,
    SOURCE_OWNERS,
    UTM_LINKS,
)
from tallyhouse.plans.loads.shop_lists import SOURCES
from tallyhouse.plans.workspace import Workspace
from tallyhouse.settings import Settings

SALES_TABLES = (ORDERS, SHOPS, RATES)
ATTRIBUTION_TABLES = (SOURCES, UTM_LINKS, SOURCE_OWNERS, MARKETERS)


def is_reportable(settings: Settings) -> str:
    return f"NOT array_contains(tags_id, {settings.excluded_tag:d})"


def closed_flag(settings: Settings) -> str:
    """Return a SQL expression: 1 if the order counts toward sales (a null status does), else 0."""
    return f"if({is_in('status', settings.unclosed_statuses)}, 0, 1)"


def _deduplicate_with_count(df: DataFrame, count_column: str) -> DataFrame:
    """Deduplicate sheet rows to avoid join fan-out, keeping their count in `count_column`."""
    return aggregate(df, df.columns, **{count_column: "count(*)"})


def with_exchange_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each `rate` to VND that is valid for a row's `currency` at the start of its `date`.

    Duplicate rates are joined once, with their count in `entries`.
    """
    periods = project(
        rates, "currency", "from_at", "until_at", rate="exchange_rate_to_vnd"
    )
    return point_in_time_join(
        df,
        _deduplicate_with_count(periods, "entries"),
        "currency",
        start_of_day("date"),
    )


def compute_order_sales(
    orders: DataFrame,
    shops: DataFrame,
    rates: DataFrame,
    settings: Settings,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return dated, reportable orders with their region, rate, `sales` and `closed` flag.

    `sales` is null if an amount or rate is missing. Duplicate shop keys and overlapping rates can
    produce multiple rows per order; callers deduplicate at their own grain, which saves a shuffle.
    `extra_columns` lists additional order columns to pass through.
    """
    reportable_orders = orders.filter(
        f"order_date IS NOT NULL AND {is_reportable(settings)}"
    )
    shop_markets = project(
        shops, "shop_id", "region", shop_currency="currency"
    ).distinct()
    orders_with_currency = extend(
        lookup(reportable_orders, shop_markets, "shop_id"),
        date="order_date",
        currency="coalesce(order_currency, shop_currency)",
    )
    unit_divisor = f"if({is_in('currency', settings.minor_unit_currencies)}, 100, 1)"
    return project(
        with_exchange_rate(orders_with_currency, rates),
        *ORDER_KEY,
        *("date", "region", "marketer_id", "currency", "rate", *extra_columns),
        sales=f"(cod + transfer_money) * rate / {unit_divisor} + fee_marketplace",
        closed=closed_flag(settings),
    )


def aggregate_order_totals(order_sales: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return distinct order count, closed order count and total sales of closed rows per group."""
    order_grain = list(dict.fromkeys([*ORDER_KEY, *grain, "closed"]))
    return aggregate(
        aggregate(order_sales.distinct(), order_grain, sales="sum(sales * closed)"),
        grain,
        order_count="count(*)",
        closed_orders="sum(closed)",
        sales="sum(sales)",
    )


def with_source(orders: DataFrame, sources: DataFrame, settings: Settings) -> DataFrame:
    """Add `source_id` and the `route` that resolved it; a shared custom id yields multiple rows."""
    aliases = settings.source_aliases
    sources_by_custom_id = project(
        sources.filter(f"id IS NOT NULL AND NOT {is_in('custom_id', aliases)}"),
        "shop_id",
        account="custom_id",
        matched_id="id",
    )
    alias_expr = code_to_label("account", aliases)
    return extend(
        lookup(orders, sources_by_custom_id, ["shop_id", "account"]),
        source_id=f"coalesce({alias_expr}, matched_id, account, order_sources)",
        route=f"""CASE WHEN account IS NULL THEN 'order_sources'
                       WHEN {alias_expr} IS NOT NULL THEN 'alias'
                       WHEN matched_id IS NOT NULL THEN 'custom_id'
                       ELSE 'account' END""",
    ).drop("matched_id")


def attribute_orders_to_teams(
    order_sales: DataFrame,
    sources: DataFrame,
    utm_links: DataFrame,
    owners: DataFrame,
    marketers: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Attribute orders to a team by UTM link, falling back to source owner, then marketer.

    `order_sales` must include `ORIGIN_COLUMNS`. An order imported into two shops is deduplicated,
    and orders with a null key are dropped. Otherwise an order counts once per pair of matching
    owner and marketer rows; `weight` (`owners` * `marketers`) is the number of pairs that an
    output row represents.
    """
    orders = with_source(
        order_sales.dropna(subset=ORDER_KEY), sources, settings
    ).selectExpr(
        *("order_id", "date", "region", "marketer_id", "sales", "closed", "source_id"),
        *("order_sources", "order_sources_name", "p_utm_source"),
    )
    utc_offset = settings.utc_offset_hours
    ownership = project(
        owners,
        source_id="order_source_id",
        owner_team="team",
        from_at=to_local_date("from_at", utc_offset),
        until_at=to_local_date("until_at", utc_offset),
    )
    link_teams = project(utm_links, p_utm_source="utm_source", link_team="team")
    marketer_teams = project(marketers, "marketer_id", marketer_team="team")
    periods = _deduplicate_with_count(ownership, "owners")
    candidates = (
        point_in_time_join(
            orders.distinct(), periods, "source_id", "date", settings.today
        )
        .transform(lookup, link_teams, "p_utm_source")
        .transform(
            lookup, _deduplicate_with_count(marketer_teams, "marketers"), "marketer_id"
        )
    )
    return project(
        candidates,
        *("order_id", "date", "region", "source_id"),
        team="coalesce(link_team, owner_team, marketer_team)",
        route="""CASE WHEN link_team IS NOT NULL THEN 'utm'
                      WHEN owner_team IS NOT NULL THEN 'owner'
                      WHEN marketer_team IS NOT NULL THEN 'marketer' END""",
        **passthrough_columns("sales", "closed", "owner_team", "marketer_team"),
        owners="coalesce(owners, 1)",
        marketers="coalesce(marketers, 1)",
        weight="coalesce(owners, 1) * coalesce(marketers, 1)",
    )


def get_order_sales(
    workspace: Workspace, extra_columns: Sequence[str] = ()
) -> DataFrame:
    return compute_order_sales(
        *map(workspace.golden, SALES_TABLES), workspace.settings, extra_columns
    )


def get_team_sales(workspace: Workspace) -> DataFrame:
    tables = map(workspace.golden, ATTRIBUTION_TABLES)
    return attribute_orders_to_teams(
        get_order_sales(workspace, ORIGIN_COLUMNS), *tables, workspace.settings
    )


def order_sales_vnd(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Compute each reportable order's sales in VND at the exchange rate for its local date."""
    return get_order_sales(Workspace(spark, landing, **options)).distinct()


def order_source_resolution(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Resolve each order's account, which may be an alias or a custom id, to its order source."""
    workspace = Workspace(spark, landing, **options)
    resolved = with_source(
        workspace.golden(ORDERS), workspace.golden(SOURCES), workspace.settings
    )
    return resolved.selectExpr(*ORDER_KEY, "source_id", "route")


def order_team_attribution(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Attribute each order to a marketing team and record the attribution route."""
    attributed = get_team_sales(Workspace(spark, landing, **options))
    for count_column in ("owners", "marketers"):
        attributed = extend(
            attributed, **{count_column: f"explode(sequence(1, {count_column}))"}
        )
    return attributed.drop(
        "owner_team", "marketer_team", "owners", "marketers", "weight"
    )

"""Daily sales and ad spend per order source, with the assigned owner and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import to_local_date
from tallyhouse.operators.frames import aggregate, passthrough_columns, project
from tallyhouse.operators.joins import lookup, point_in_time_join
from tallyhouse.plans.loads.lookups import ADS, CREATIVES
from tallyhouse.plans.loads.orders import ORDER_KEY, ORIGIN_COLUMNS
from tallyhouse.plans.loads.post_links import get_linked_creatives
from tallyhouse.plans.loads.search import SEARCH_INSIGHTS
from tallyhouse.plans.loads.sheets import RATES, SOURCE_OWNERS, UTM_LINKS
from tallyhouse.plans.loads.shop_lists import PLACEHOLDER_SOURCES, SOURCES
from tallyhouse.plans.loads.social import SOCIAL_ACCOUNTS, SOCIAL_INSIGHTS
from tallyhouse.plans.reports.sales import get_order_sales, with_source
from tallyhouse.plans.reports.spend import convert_social_spend_to_vnd
from tallyhouse.plans.workspace import Workspace
from tallyhouse.settings import Settings

NO_SOURCE, LINK_WITHOUT_SOURCE, UNKNOWN_PAGE = PLACEHOLDER_SOURCES
_LEDGER_KEY = ["source_id", "date"]


def attribute_orders_to_sources(
    order_sales: DataFrame, links: DataFrame, sources: DataFrame, settings: Settings
) -> DataFrame:
    """Attribute each closed order to its UTM link's source, falling back to the order's source.

    Orders are deduplicated, keeping the maximum sales amount.
    """
    deduplicated_orders = aggregate(
        with_source(order_sales.filter("closed = 1"), sources, settings),
        [*ORDER_KEY, "date", "p_utm_source AS utm_source"],
        sales="max(sales)",
        own_source="min(source_id)",
    )
    return project(
        lookup(deduplicated_orders, links, "utm_source"),
        *("date", "sales"),
        source_id=f"coalesce(link_source, own_source, '{NO_SOURCE}')",
        closed_orders="1L",
    )


def resolve_ad_sources(
    ads: DataFrame, creatives: DataFrame, links: DataFrame, sources: DataFrame
) -> DataFrame:
    """Resolve each social ad's source from its creative's link, or else its advertised page."""
    known_pages = project(sources, actor_id="id", is_known="true").distinct()
    creative_links = lookup(
        creatives.select("creative_id", "utm_source", "actor_id"), links, "utm_source"
    )
    page_source = f"if(is_known OR actor_id IS NULL, actor_id, '{UNKNOWN_PAGE}')"
    creative_sources = project(
        lookup(creative_links, known_pages, "actor_id"),
        "creative_id",
        source_id=f"coalesce(link_source, {page_source})",
    )
    return lookup(ads.select("ad_id", "creative_id"), creative_sources, "creative_id")


def with_owner(
    daily_totals: DataFrame, owners: DataFrame, settings: Settings
) -> DataFrame:
    """Add the `owner` of each source and day, resolving overlapping assignments by latest start."""
    periods = project(
        owners,
        source_id="order_source_id",
        owner="struct(from_at, record_id, mkt_employee, product)",
        **{
            bound: to_local_date(bound, settings.utc_offset_hours)
            for bound in ("from_at", "until_at")
        },
    )
    joined = point_in_time_join(
        daily_totals, periods, "source_id", "date", settings.today
    )
    return aggregate(joined, daily_totals.columns, owner="max(owner)")


def source_owner_ledger(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Attribute all closed sales and ad spend to an order source and day, with owner and product.

    Unattributed amounts go to one of the three placeholder sources, and spend with neither a link
    nor a page gets a null source, so the ledger reconciles with the company's totals.
    """
    reused_loads = (
        SOCIAL_INSIGHTS,
        ADS,
        CREATIVES,
        RATES,
        SOURCES,
        UTM_LINKS,
        SOURCE_OWNERS,
    )
    workspace = Workspace(spark, landing, **options).prepared(reused_loads)
    golden = workspace.golden
    settings = workspace.settings
    link_source = f"coalesce(order_source_id, '{LINK_WITHOUT_SOURCE}')"
    links = project(golden(UTM_LINKS), "utm_source", link_source=link_source)

    orders = attribute_orders_to_sources(
        get_order_sales(workspace, ORIGIN_COLUMNS), links, golden(SOURCES), settings
    )
    ad_sources = resolve_ad_sources(
        golden(ADS), get_linked_creatives(workspace), links, golden(SOURCES)
    )
    daily_ad_spend = golden(SOCIAL_INSIGHTS).select(
        "ad_id", "date", "account_id", "spend"
    )
    spend_by_account = aggregate(
        lookup(daily_ad_spend, ad_sources, "ad_id"),
        [*_LEDGER_KEY, "account_id"],
        spend="sum(spend)",
    )
    social_spend = convert_social_spend_to_vnd(
        spend_by_account, golden(SOCIAL_ACCOUNTS), golden(RATES)
    )
    search_spend = lookup(golden(SEARCH_INSIGHTS), links, "utm_source")
    spend = social_spend.select(*_LEDGER_KEY, "spend").union(
        search_spend.select("link_source", "date", "spend")
    )

    daily_totals = aggregate(
        orders.unionByName(spend, allowMissingColumns=True),
        _LEDGER_KEY,
        closed_orders="count(closed_orders)",
        sales="coalesce(sum(sales), 0)",
        ad_spend="coalesce(sum(spend), 0)",
    )
    return project(
        with_owner(daily_totals, golden(SOURCE_OWNERS), settings),
        *(*_LEDGER_KEY, "owner.mkt_employee", "owner.product"),
        **passthrough_columns("closed_orders", "sales", "ad_spend"),
    )

"""Ad performance: campaign hierarchy rollups, budget pacing and return per tracking link."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import cost_ratio
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.loads.lookups import ADS, ADSETS, CREATIVES
from tallyhouse.plans.loads.post_links import get_linked_creatives
from tallyhouse.plans.loads.search import SEARCH_INSIGHTS
from tallyhouse.plans.loads.sheets import RATES, UTM_LINKS
from tallyhouse.plans.loads.social import SOCIAL_ACCOUNTS, SOCIAL_INSIGHTS
from tallyhouse.plans.reports.sales import aggregate_order_totals, get_order_sales
from tallyhouse.plans.reports.spend import convert_social_spend_to_vnd
from tallyhouse.plans.workspace import Workspace

_REPORTED_METRICS = ("spend", "impressions", "clicks", "messaging_first_reply")


def compute_campaign_totals(insights: DataFrame) -> DataFrame:
    """Compute totals and ratios per ad set, campaign and account, in the account's currency."""
    sum_exprs = {
        name: f"sum({name})"
        for name in (*_REPORTED_METRICS, "video_p100_watched", "video_play")
    }
    ad_totals = aggregate(
        insights, ["account_id", "campaign_id", "adset_id", "ad_id"], **sum_exprs
    )
    levels = ad_totals.selectExpr(
        "* EXCEPT (campaign_id, adset_id)",
        """stack(3, 'adset', campaign_id, adset_id, 'campaign', campaign_id, NULL,
                    'account', NULL, NULL) AS (level, campaign_id, adset_id)""",
    )
    grain = ["level", "account_id", "campaign_id", "adset_id"]
    return project(
        aggregate(levels, grain, ad_count="count(DISTINCT ad_id)", **sum_exprs),
        *grain,
        "ad_count",
        *_REPORTED_METRICS,
        ctr="try_divide(clicks, impressions)",
        cost_per_reply="try_divide(spend, messaging_first_reply)",
        video_completion="try_divide(video_p100_watched, video_play)",
    )


def compute_budget_pacing(insights: DataFrame, adsets: DataFrame) -> DataFrame:
    adset_insights = insights.filter("adset_id IS NOT NULL")
    daily_spend = aggregate(adset_insights, ["adset_id", "date"], spend="sum(spend)")
    cumulative_spend = extend(
        daily_spend,
        spend_to_date="sum(spend) OVER (PARTITION BY adset_id ORDER BY date)",
    )
    budgets = adsets.selectExpr("adset_id", "daily_budget", "lifetime_budget")
    return extend(
        cumulative_spend.join(budgets, "adset_id", "left"),
        daily_use="if(daily_budget > 0, spend / daily_budget, NULL)",
        lifetime_use="if(lifetime_budget > 0, spend_to_date / lifetime_budget, NULL)",
    )


def sum_social_spend_by_link(
    insights: DataFrame,
    ads: DataFrame,
    creatives: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    utm_sources = creatives.selectExpr("creative_id", "utm_source").dropna()
    ad_links = lookup(
        ads.selectExpr("ad_id", "creative_id"), utm_sources, "creative_id", "inner"
    )
    daily_spend = aggregate(
        insights.join(ad_links, "ad_id"),
        ["utm_source", "account_id", "date"],
        spend="sum(spend)",
    )
    spend_vnd = convert_social_spend_to_vnd(daily_spend, accounts, rates)
    return aggregate(spend_vnd, ["utm_source"], fb_spend="sum(spend)")


def compute_link_performance(
    links: DataFrame,
    social_spend: DataFrame,
    search_insights: DataFrame,
    order_sales: DataFrame,
) -> DataFrame:
    """Join each link to its spend and order totals. `order_sales` must include `p_utm_source`."""
    orders = aggregate_order_totals(
        order_sales.withColumnRenamed("p_utm_source", "utm_source"), ["utm_source"]
    )
    search_spend = aggregate(search_insights, ["utm_source"], gg_spend="sum(spend)")
    totals = (
        links.selectExpr("utm_source", "team")
        .join(social_spend, "utm_source", "left")
        .join(search_spend, "utm_source", "left")
        .join(orders, "utm_source", "left")
    )
    return extend(
        totals.fillna(0), ad_cost_ratio=cost_ratio("fb_spend + gg_spend", "sales")
    )


def campaign_metrics_rollup(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Roll up social ad spend, clicks, conversations and video completion at three levels."""
    return compute_campaign_totals(
        Workspace(spark, landing, **options).golden(SOCIAL_INSIGHTS)
    )


def adset_budget_pacing(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Track each ad set's daily and cumulative spend against its daily and lifetime budgets."""
    workspace = Workspace(spark, landing, **options)
    return compute_budget_pacing(
        workspace.golden(SOCIAL_INSIGHTS), workspace.golden(ADSETS)
    )


def utm_link_return(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Compare each tracking link's ad spend with its attributed orders and sales."""
    reused_loads = (SOCIAL_INSIGHTS, ADS, CREATIVES, RATES)
    workspace = Workspace(spark, landing, **options).prepared(reused_loads)
    golden = workspace.golden
    social_spend = sum_social_spend_by_link(
        golden(SOCIAL_INSIGHTS),
        golden(ADS),
        get_linked_creatives(workspace),
        golden(SOCIAL_ACCOUNTS),
        golden(RATES),
    )
    order_sales = get_order_sales(workspace, ["p_utm_source"])
    return compute_link_performance(
        golden(UTM_LINKS), social_spend, golden(SEARCH_INSIGHTS), order_sales
    )

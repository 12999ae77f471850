"""Work lists of the objects that the fetchers should request from the ad networks next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal, is_in
from tallyhouse.operators.frames import project
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import batch_by_key
from tallyhouse.plans.loads.lookups import ADS, CREATIVES
from tallyhouse.plans.loads.search import SEARCH_ACCOUNTS
from tallyhouse.plans.loads.social import (
    ACTIVE_ACCOUNT_STATUSES,
    PAGES,
    SOCIAL_ACCOUNTS,
    SOCIAL_INSIGHTS,
)
from tallyhouse.plans.workspace import Workspace
from tallyhouse.session import materialize
from tallyhouse.settings import Settings
from tallyhouse.sinks.tables import Table

IDS_PER_LOOKUP = 50
LOOKUP_KINDS = ("campaign", "adset", "ad", "creative")
POST_LINK_TABLES = (CREATIVES, ADS, SOCIAL_INSIGHTS, PAGES)


def get_active_social_accounts(accounts: DataFrame) -> DataFrame:
    active = accounts.filter(is_in("account_status", ACTIVE_ACCOUNT_STATUSES))
    return project(active, account_id="id", team="team")


def get_active_search_accounts(accounts: DataFrame, settings: Settings) -> DataFrame:
    """Return enabled, non-manager accounts whose team is not excluded from fetching."""
    is_excluded = is_in("team", settings.excluded_search_teams)
    active = accounts.filter(
        f"status = 'ENABLED' AND is_manager = 0 AND NOT {is_excluded}"
    )
    return project(active, account_id="string(id)", team="team", mcc_id="mcc_id")


def with_account_team(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the `team` that owns each row's social-ad account; null for an unknown account."""
    return lookup(rows, project(accounts, "team", account_id="id"), "account_id")


def _filter_spending_today(insights: DataFrame, settings: Settings) -> DataFrame:
    return insights.filter(f"date >= {literal(settings.today)} AND spend > 0")


def get_ads_to_fetch(
    insights: DataFrame, ads: DataFrame, accounts: DataFrame, settings: Settings
) -> DataFrame:
    referenced_ads = insights.selectExpr("account_id", "ad_id").distinct()
    missing_ads = with_account_team(
        lookup(referenced_ads, ads, "ad_id", "anti"), accounts
    )
    spending_today = _filter_spending_today(insights, settings)
    columns = ("team", "ad_id")
    return (
        missing_ads.selectExpr(*columns)
        .union(spending_today.selectExpr(*columns))
        .distinct()
    )


def get_creatives_to_fetch(
    insights: DataFrame,
    ads: DataFrame,
    creatives: DataFrame,
    accounts: DataFrame,
    settings: Settings,
) -> DataFrame:
    referenced_creatives = ads.selectExpr("account_id", "creative_id")
    missing_creatives = with_account_team(
        lookup(referenced_creatives, creatives, "creative_id", "anti"), accounts
    )
    spending_today = _filter_spending_today(insights, settings).join(
        ads.selectExpr("ad_id", "creative_id").filter("creative_id IS NOT NULL"),
        "ad_id",
    )
    columns = ("team", "creative_id")
    return (
        missing_creatives.selectExpr(*columns)
        .union(spending_today.selectExpr(*columns))
        .distinct()
    )


def get_adsets_and_campaigns_to_fetch(
    insights: DataFrame, settings: Settings
) -> DataFrame:
    """Return the ad sets and campaigns with spend today."""
    unpivoted = _filter_spending_today(insights, settings).selectExpr(
        "team",
        "stack(2, 'adset', adset_id, 'campaign', campaign_id) AS (kind, object_id)",
    )
    return unpivoted.selectExpr("kind", "team", "object_id").distinct()


def find_creatives_without_link(
    creatives: DataFrame, ads: DataFrame, insights: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return creatives with spend but no link, whose post is on a page with an access token."""
    ads_with_spend = insights.filter("spend > 0").selectExpr("ad_id").distinct()
    creatives_with_spend = (
        ads.join(ads_with_spend, "ad_id", "semi").selectExpr("creative_id").distinct()
    )
    accessible_pages = project(
        pages.filter("has_access_token"), actor_id="page_id"
    ).distinct()
    return (
        creatives.filter("object_story_id IS NOT NULL AND link IS NULL")
        .join(creatives_with_spend, "creative_id", "semi")
        .transform(lookup, accessible_pages, "actor_id", "semi")
    )


def worklist_accounts(spark: SparkSession, landing: str, **options) -> DataFrame:
    """List the active accounts on both ad networks to fetch metrics for."""
    workspace = Workspace(spark, landing, **options)
    social = get_active_social_accounts(workspace.golden(SOCIAL_ACCOUNTS))
    search = get_active_search_accounts(
        workspace.golden(SEARCH_ACCOUNTS), workspace.settings
    )
    return social.selectExpr("'facebook' AS network", "*").unionByName(
        search.selectExpr("'google' AS network", "*"), allowMissingColumns=True
    )


def worklist_ads(spark: SparkSession, landing: str, **options) -> DataFrame:
    """List the ads to fetch: those not yet loaded and those with spend today."""
    workspace = Workspace(spark, landing, **options)
    tables = map(workspace.golden, (SOCIAL_INSIGHTS, ADS, SOCIAL_ACCOUNTS))
    return get_ads_to_fetch(*tables, workspace.settings)


def worklist_creatives(spark: SparkSession, landing: str, **options) -> DataFrame:
    """List the creatives to fetch: those not yet loaded and those with spend today."""
    workspace = Workspace(spark, landing, **options)
    tables = map(workspace.golden, (SOCIAL_INSIGHTS, ADS, CREATIVES, SOCIAL_ACCOUNTS))
    return get_creatives_to_fetch(*tables, workspace.settings)


def worklist_spending_today(spark: SparkSession, landing: str, **options) -> DataFrame:
    """List the ad sets and campaigns to refresh because they have spend today."""
    workspace = Workspace(spark, landing, **options)
    return get_adsets_and_campaigns_to_fetch(
        workspace.golden(SOCIAL_INSIGHTS), workspace.settings
    )


def worklist_posts(spark: SparkSession, landing: str, **options) -> DataFrame:
    """List the page posts to fetch to fill in their creatives' missing landing links."""
    workspace = Workspace(spark, landing, **options)
    creatives = find_creatives_without_link(*map(workspace.golden, POST_LINK_TABLES))
    return project(creatives, "creative_id", "object_story_id", page_id="actor_id")


def get_lookup_objects(
    workspace: Workspace, kinds: Sequence[str] = LOOKUP_KINDS
) -> DataFrame:
    """Return the `kind`, `team` and `object_id` of each fetchable work list item in `kinds`."""
    settings = workspace.settings
    insights, ads, creatives, accounts = map(
        workspace.golden, (SOCIAL_INSIGHTS, ADS, CREATIVES, SOCIAL_ACCOUNTS)
    )
    ad_ids = get_ads_to_fetch(insights, ads, accounts, settings)
    creative_ids = get_creatives_to_fetch(insights, ads, creatives, accounts, settings)
    return (
        get_adsets_and_campaigns_to_fetch(insights, settings)
        .union(ad_ids.selectExpr("'ad'", "team", "ad_id"))
        .union(creative_ids.selectExpr("'creative'", "team", "creative_id"))
        .filter(
            f"team IS NOT NULL AND object_id IS NOT NULL AND {is_in('kind', kinds)}"
        )
    )


def write_lookup_requests(
    workspace: Workspace, wanted: DataFrame, kinds: Sequence[str] = LOOKUP_KINDS
) -> Table:
    """Overwrite the partitions for `kinds` with batched requests for the objects in `wanted`."""
    batches = batch_by_key(wanted, ["kind", "team"], "object_id", IDS_PER_LOOKUP)
    id_columns = {"id_count": "size(items)", "ids": "array_join(items, ',')"}
    requests = workspace.table(
        "outbound", "lookup_requests", "kind", partition_type="string"
    )
    requests.overwrite(project(batches, "* EXCEPT (items)", **id_columns), kinds)
    return requests


def lookup_request_batches(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Batch each team's work lists into lookup requests and write them partitioned by kind."""
    workspace = Workspace(spark, landing, **options)
    requests = write_lookup_requests(
        workspace, materialize(get_lookup_objects(workspace))
    )
    return requests.read().selectExpr("kind", "* EXCEPT (kind)")

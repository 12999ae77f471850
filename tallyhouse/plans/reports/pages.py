"""Alerts for advertised pages and order sources whose sales cannot be attributed correctly.

A social page's id is also its order source id in the point-of-sale (POS) system.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal, is_in
from tallyhouse.operators.frames import passthrough_columns, project
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.loads.lookups import ADS, CREATIVES
from tallyhouse.plans.loads.sheets import SOURCE_OWNERS, USERS
from tallyhouse.plans.loads.shop_lists import LIVE, SOURCES
from tallyhouse.plans.loads.social import PAGES, SOCIAL_ACCOUNTS, SOCIAL_INSIGHTS
from tallyhouse.plans.workspace import Workspace
from tallyhouse.settings import Settings
from tallyhouse.sinks.outbound import Sheet
from tallyhouse.sinks.upsert import utc_now
from tallyhouse.sources.feeds import WORK_SHEETS
from tallyhouse.sources.sheets import Cell, as_person, get_current_rows

AD_PAGE_TABLES = (SOCIAL_INSIGHTS, ADS, CREATIVES, SOCIAL_ACCOUNTS)
UNDECLARED_TABLES = (*AD_PAGE_TABLES, SOURCES, SOURCE_OWNERS)
UNLINKED_TABLES = (*AD_PAGE_TABLES, PAGES)
RESIGNED_TABLES = (SOURCE_OWNERS, USERS)

# Reasons, status labels and column headers displayed on the sheets.
REASON_NOT_A_SOURCE = "Page chưa tích hợp vào POS"
REASON_NO_OWNER = "Page chưa khai báo nhân sự phụ trách"
STATUS_PENDING = "Chờ xử lý"
STATUS_HANDLED = "Đã xử lý"
_AD_NAMES = ("campaign_name", "adset_name", "ad_name")
FINDINGS_SHEET = Sheet(
    "ad_findings",
    passthrough_columns("team", "ad_account", *_AD_NAMES, "ad_id", "page_id", "reason"),
)
QUEUE_SHEET = Sheet(
    "page_queue",
    {**passthrough_columns("team", "page_id", "reason"), "Trạng thái": "status"},
)
UNLINKED_SHEET = Sheet(
    "unlinked_pages", {"Team": "team", "Page ID": "page_id"}, sorted_by=["team"]
)
RESIGNED_SHEET = Sheet(
    "resigned_owners",
    {
        "ID": "source_id",
        "Tên nguồn đơn hàng": "source_name",
        "Team": "team",
        "Nhân sự phụ trách hiện tại": as_person("owner_id"),
    },
    sorted_by=["team"],
)


def get_advertised_pages(
    insights: DataFrame,
    ads: DataFrame,
    creatives: DataFrame,
    accounts: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return all ads with spend and their `page_id`, `team` and `ad_account` (null if unknown)."""
    account_teams = project(accounts, "team", account_id="id", ad_account="name")
    return (
        insights.selectExpr("account_id", "ad_id", *extra_columns)
        .distinct()
        .transform(lookup, ads.selectExpr("ad_id", "creative_id"), "ad_id")
        .transform(
            lookup, project(creatives, "creative_id", page_id="actor_id"), "creative_id"
        )
        .transform(lookup, account_teams, "account_id")
    )


def find_undeclared_ads(
    ad_pages: DataFrame, sources: DataFrame, owners: DataFrame, settings: Settings
) -> DataFrame:
    """Return ads whose page is not a live order source or has no owner today, with the `reason`."""
    day_start = literal(settings.utc_time(settings.today))
    live_pages = project(
        sources.filter(f"updated_flag = {LIVE}"), page_id="id", is_live="true"
    )
    owned_pages = project(
        owners.filter(f"{day_start} BETWEEN from_at AND until_at"),
        page_id="order_source_id",
        is_owned="true",
    )
    ads_with_flags = (
        ad_pages.filter(f"NOT {is_in('page_id', settings.exempt_pages)}")
        .transform(lookup, live_pages.distinct(), "page_id")
        .transform(lookup, owned_pages.distinct(), "page_id")
    )
    return project(
        ads_with_flags.filter("is_live IS NULL OR is_owned IS NULL"),
        "* EXCEPT (is_live, is_owned)",
        reason=f"if(is_live, {literal(REASON_NO_OWNER)}, {literal(REASON_NOT_A_SOURCE)})",
    )


def get_ids_handled_today(
    pulls: DataFrame, sheet: Sheet, column: str, settings: Settings
) -> DataFrame:
    """Return the ids in `column` for sheet rows created today and marked as handled."""
    handled_rows = get_current_rows(pulls, sheet.name).filter(
        f"{Cell('Trạng thái').value} = {literal(STATUS_HANDLED)}"
        f" AND {Cell('Ngày tạo', 'ms_time').value} >= {literal(settings.utc_time(settings.today))}"
    )
    return project(handled_rows, **{column: Cell(column).value})


def assignments_of_resigned(
    owners: DataFrame, users: DataFrame, settings: Settings
) -> DataFrame:
    """Return current and future source assignments whose owner has resigned."""
    resigned_users = project(
        users.filter("status = 'Resigned'"), mkt_employee_id="user_id"
    )
    day_start = literal(settings.utc_time(settings.today))
    unexpired_assignments = owners.filter(
        f"from_at < until_at AND until_at >= {day_start}"
    )
    return project(
        lookup(unexpired_assignments, resigned_users, "mkt_employee_id", "semi"),
        source_id="order_source_id",
        source_name="order_source_name",
        team="team",
        owner_id="mkt_employee_id",
    )


def _get_undeclared_ads(
    workspace: Workspace, extra_columns: Sequence[str] = ()
) -> DataFrame:
    ad_pages = get_advertised_pages(
        *map(workspace.golden, AD_PAGE_TABLES), extra_columns
    )
    sources = workspace.golden(SOURCES)
    owners = workspace.golden(SOURCE_OWNERS)
    return find_undeclared_ads(ad_pages, sources, owners, workspace.settings)


def findings_in(workspace: Workspace) -> DataFrame:
    pulls = workspace.landed(WORK_SHEETS)
    handled_ids = get_ids_handled_today(
        pulls, FINDINGS_SHEET, "ad_id", workspace.settings
    )
    findings = lookup(
        _get_undeclared_ads(workspace, _AD_NAMES),
        handled_ids.distinct(),
        "ad_id",
        "anti",
    )
    return findings.selectExpr(*FINDINGS_SHEET.fields).distinct()


def get_unknown_pages(workspace: Workspace) -> DataFrame:
    known_ids = (
        get_ids_handled_today(
            workspace.landed(WORK_SHEETS), QUEUE_SHEET, "page_id", workspace.settings
        )
        .union(workspace.golden(SOURCES).selectExpr("id"))
        .union(workspace.golden(SOURCE_OWNERS).selectExpr("order_source_id"))
    )
    pages = (
        _get_undeclared_ads(workspace)
        .selectExpr("team", "page_id", "reason")
        .distinct()
    )
    unknown_pages = pages.join(known_ids.distinct(), "page_id", "anti")
    return project(unknown_pages, *pages.columns, status=literal(STATUS_PENDING))


def unlinked_in(workspace: Workspace) -> DataFrame:
    ad_pages = get_advertised_pages(*map(workspace.golden, AD_PAGE_TABLES))
    pages = ad_pages.selectExpr("team", "page_id").distinct()
    return pages.join(workspace.golden(PAGES), "page_id", "anti").selectExpr(
        "team", "page_id"
    )


def undeclared_page_ads(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Publish ads whose page is not a live order source or has no owner, unless handled today."""
    workspace = Workspace(spark, landing, **options).prepared(UNDECLARED_TABLES)
    return workspace.publish(findings_in(workspace), FINDINGS_SHEET)


def undeclared_page_queue(
    spark: SparkSession, landing: str, run_id: str | None = None, **options
) -> DataFrame:
    """Queue advertised pages missing from both shop sources and the owner sheet for staff review.

    Append this run's rows to the queue and return them. The append is idempotent per `run_id`.
    """
    workspace = Workspace(spark, landing, **options).prepared(UNDECLARED_TABLES)
    run_id_sql = literal(run_id or utc_now().isoformat())
    queue = workspace.table("outbound", QUEUE_SHEET.name)
    if not queue.exists or queue.read().filter(f"run_id = {run_id_sql}").isEmpty():
        queue.append(
            QUEUE_SHEET.labelled(
                project(get_unknown_pages(workspace), "*", run_id=run_id_sql)
            )
        )
    return queue.read().filter(f"run_id = {run_id_sql}").drop("run_id", "fields")


def unlinked_pages(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Publish advertised pages that no team's login can access; `page_id` is null if unknown."""
    workspace = Workspace(spark, landing, **options).prepared(UNLINKED_TABLES)
    return workspace.publish(unlinked_in(workspace), UNLINKED_SHEET)


def resigned_owner_sources(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Publish the order sources that are still assigned to an employee who has resigned."""
    workspace = Workspace(spark, landing, **options).prepared(RESIGNED_TABLES)
    report = assignments_of_resigned(
        *map(workspace.golden, RESIGNED_TABLES), workspace.settings
    )
    return workspace.publish(report, RESIGNED_SHEET)

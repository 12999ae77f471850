"""Order source and ad account directories, published to sheets for staff reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import code_to_label, literal
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.loads.lookups import CREATIVES
from tallyhouse.plans.loads.shop_lists import LIVE, SOURCES
from tallyhouse.plans.loads.social import SOCIAL_ACCOUNTS
from tallyhouse.plans.workspace import Workspace
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.settings import Settings
from tallyhouse.sinks.outbound import (
    Sheet,
    build_request_bodies,
    build_request_items,
    write_request_files,
)
from tallyhouse.sources.feeds import SETUP_SHEETS, WORK_SHEETS
from tallyhouse.sources.sheets import (
    Cell,
    as_person,
    get_current_rows,
    filter_sheet_pulls,
)

CATALOG_TABLES = (SOURCES, CREATIVES)
ACCOUNT_SYNC_TABLES = (SOCIAL_ACCOUNTS,)

# Parent channel of social pages in the point-of-sale (POS) system.
SOCIAL_CHANNEL_ID = "-1"
SOCIAL_CHANNEL_NAME = "Facebook"

# Status labels and column headers displayed on the sheets.
SOURCE_LIVE = "Bình thường"
SOURCE_REMOVED = "Đã gỡ khởi POS"
PAGE_NOT_A_SOURCE = "Page đã tiêu tiền nhưng chưa link vào POS"
ACCESS_LOST = "Mất quyền truy cập"
CATALOG_SHEET = Sheet(
    "source_catalog",
    {
        "Shop ID": "shop_id",
        "Tên nguồn chuyển đổi": "display_name",
        "ID nguồn": "source_id",
        "parent_id": "parent_id",
        "link_source_id": "link_source_id",
        "Loại nguồn": "source_type",
        "Trạng thái": "status",
    },
)
ACCOUNT_SHEET = "account_status"
_ACCOUNT_BASE_FIELDS = {
    "ID TKQC": "account_id",
    "Team": "team",
    "Trạng thái TKQC": "status",
}
_ACCOUNT_FIELDS = {
    **_ACCOUNT_BASE_FIELDS,
    "Quyền của Via với TKQC": "user_tasks",
    "Dư nợ": "balance",
    "Leader": f"if(leader_id IS NULL, NULL, {as_person('leader_id')})",
}
ACCOUNT_CREATES_SHEET = Sheet(
    f"{ACCOUNT_SHEET}_creates", {**_ACCOUNT_FIELDS, "Tên TKQC": "account_name"}
)
ACCOUNT_UPDATES_SHEET = Sheet(
    f"{ACCOUNT_SHEET}_updates",
    {
        **_ACCOUNT_FIELDS,
        "Trạng thái mới": "new_status",
        "Thay đổi trạng thái": "status_changed",
    },
)

_SYNC_COLUMNS = (
    *(
        "action",
        "record_id",
        "account_id",
        "team",
        "account_name",
        "status",
        "new_status",
    ),
    *("status_changed", "user_tasks", "balance", "leader_id"),
)


def source_catalog(
    sources: DataFrame, creatives: DataFrame, settings: Settings
) -> DataFrame:
    """List every source as "parent - name", plus advertised pages not linked to any shop.

    If any source has a null id, it could match any page, so the unmatched pages are omitted.
    """
    parents = project(sources, "shop_id", parent_id="id", source_type="name")
    source_name = (
        f"coalesce({code_to_label('id', settings.source_display_names)}, name)"
    )
    source_rows = project(
        lookup(sources, parents, ["shop_id", "parent_id"]),
        "shop_id",
        display_name=f"concat_ws(' - ', source_type, {source_name})",
        source_id="id",
        parent_id="parent_id",
        link_source_id="link_source_id",
        source_type="source_type",
        status=f"if(updated_flag = {LIVE}, {literal(SOURCE_LIVE)}, {literal(SOURCE_REMOVED)})",
    )
    # Use an anti join and a null check: the equivalent NOT IN would broadcast all source ids.
    source_ids = project(sources, source_id="id").distinct()
    pages = project(creatives, source_id="actor_id").dropna().distinct()
    unmatched_pages = pages.join(source_ids, "source_id", "anti").filter(
        sources.selectExpr("count_if(id IS NULL) = 0").scalar()
    )
    page_rows = extend(
        unmatched_pages,
        shop_id=literal(settings.main_shop_id),
        parent_id=literal(SOCIAL_CHANNEL_ID),
        source_type=literal(SOCIAL_CHANNEL_NAME),
        status=literal(PAGE_NOT_A_SOURCE),
    )
    return source_rows.unionByName(page_rows, allowMissingColumns=True)


def compute_account_changes(
    accounts: DataFrame, sheet_rows: DataFrame, leaders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to create and update, given the current account and leader sheet rows.

    A sheet row with no matching account gets the access-lost status. This counts as a status
    change only if the row does not already have that status.
    """
    access_lost = literal(ACCESS_LOST)
    join_keys = ["account_id", "team"]
    current_accounts = project(
        accounts,
        *("team", "name", "user_tasks", "balance"),
        account_id="id",
        label=f"coalesce(status_name, {access_lost})",
    )
    cell_exprs = {
        column: Cell(label).value for label, column in _ACCOUNT_BASE_FIELDS.items()
    }
    existing_rows = project(sheet_rows, "record_id", **cell_exprs)
    creates = extend(
        lookup(
            current_accounts,
            existing_rows.selectExpr(*join_keys).distinct(),
            join_keys,
            "anti",
            nulls_match=True,
        ),
        action="'create'",
        record_id="string(NULL)",
        account_name="name",
        status="label",
        new_status="string(NULL)",
        status_changed="boolean(NULL)",
    )
    updates = extend(
        lookup(existing_rows, current_accounts, join_keys, nulls_match=True),
        action="'update'",
        account_name="string(NULL)",
        new_status=f"coalesce(label, nullif({access_lost}, status))",
        status_changed=f"NOT status <=> coalesce(label, {access_lost})",
    )
    first_leaders = aggregate(
        leaders,
        [f"{Cell('Team').value} AS team"],
        leader_id=f"min_by({Cell('Leader', 'person_id').value}, seq)",
    )

    def with_leader(changes: DataFrame) -> DataFrame:
        return changes.join(first_leaders, "team", "left").selectExpr(*_SYNC_COLUMNS)

    return with_leader(creates), with_leader(updates)


def catalog_in(workspace: Workspace) -> DataFrame:
    return source_catalog(*map(workspace.golden, CATALOG_TABLES), workspace.settings)


def get_account_changes(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    sheet_rows = get_current_rows(workspace.landed(WORK_SHEETS), ACCOUNT_SHEET)
    leaders = get_current_rows(workspace.landed(SETUP_SHEETS), "team_leaders")
    return compute_account_changes(
        workspace.golden(SOCIAL_ACCOUNTS), sheet_rows, leaders
    )


def order_source_catalog(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Publish the order source catalog, including advertised pages not linked to any shop."""
    workspace = Workspace(spark, landing, **options).prepared(CATALOG_TABLES)
    return workspace.publish(catalog_in(workspace), CATALOG_SHEET)


def account_status_sync(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Publish the creates and updates needed to sync the ad account sheet."""
    workspace = Workspace(spark, landing, **options).prepared(ACCOUNT_SYNC_TABLES)
    creates, updates = get_account_changes(workspace)
    created, updated = run_concurrently(
        spark,
        [
            lambda: workspace.publish(creates, ACCOUNT_CREATES_SHEET),
            lambda: workspace.publish(updates, ACCOUNT_UPDATES_SHEET),
        ],
    )
    return created.union(updated)


def sheet_request_bodies(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Batch the changes to both directories into request bodies and write them as text files."""
    workspace = Workspace(spark, landing, **options)
    existing_ids = filter_sheet_pulls(
        workspace.landed(WORK_SHEETS), CATALOG_SHEET.name
    ).selectExpr("record_id")
    creates, updates = get_account_changes(workspace)
    items = (
        build_request_items(existing_ids.distinct(), CATALOG_SHEET.name, "delete")
        .union(build_request_items(catalog_in(workspace), CATALOG_SHEET.name, "create"))
        .union(build_request_items(creates, ACCOUNT_SHEET, "create"))
        .union(
            build_request_items(updates.drop("account_name"), ACCOUNT_SHEET, "update")
        )
    )
    bodies = materialize(build_request_bodies(materialize(items)))
    write_request_files(bodies, workspace.path("outbound", "sheet_requests"))
    return bodies

"""Loads for manually maintained sheets, each defined by a mapping of columns to sheet fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.text import ensure_prefix
from tallyhouse.functions.times import to_local_time
from tallyhouse.operators.frames import extend, project
from tallyhouse.operators.merge import SEQ
from tallyhouse.plans.workspace import Converter, Load, Workspace
from tallyhouse.settings import Settings
from tallyhouse.sinks.upsert import MergeRule
from tallyhouse.sources.feeds import SETUP_SHEETS, WORK_SHEETS, Feed
from tallyhouse.sources.sheets import (
    Cell,
    validate_mapping,
    build_mapping_schema,
    filter_sheet_pulls,
    is_recently_modified,
    with_cells,
)


def build_sheet_load(
    feed: Feed,
    sheet: str,
    mapping: Mapping[str, Any],
    *,
    name: str | None = None,
    key: Sequence[str] | None = None,
    id_column: str = "record_id",
    recent_only: bool = False,
    keep_raw: bool = True,
    adjust: Converter = lambda rows, settings: rows,
) -> Load:
    """Build the spec that loads a sheet into table `name`, which defaults to the sheet name.

    The mapping defines the schema of the raw and golden tables, both created on the first run. The
    record id is renamed to `id_column` and is the merge key of the raw table and, unless `key` is
    given, of the golden table. `adjust` transforms the typed records before the merge.
    """
    cells = validate_mapping(mapping)

    def apply_mapping(pulls: DataFrame, settings: Settings, typed: bool) -> DataFrame:
        rows = with_cells(filter_sheet_pulls(pulls, sheet))
        if recent_only:
            rows = rows.filter(is_recently_modified(settings))
        columns = {
            column: cell.value if typed else cell.text for column, cell in cells.items()
        }
        schema = StructType.fromDDL(
            f"{build_mapping_schema(cells, typed)}, {SEQ} bigint"
        )
        records = project(rows, "record_id", **columns, **{SEQ: "seq"}).to(schema)
        return records.withColumnRenamed("record_id", id_column)

    return Load(
        name=name or sheet,
        feed=feed,
        typed=lambda pulls, settings: adjust(
            apply_mapping(pulls, settings, typed=True), settings
        ),
        golden=MergeRule(key or [id_column], audited=True),
        as_delivered=lambda pulls, settings: apply_mapping(
            pulls, settings, typed=False
        ),
        raw=MergeRule([id_column], audited=True) if keep_raw else None,
    )


def _normalize_team_name(rows: DataFrame, settings: Settings) -> DataFrame:
    return extend(rows, team=ensure_prefix("team", "Team", " "))


def _explode_teams(rows: DataFrame, settings: Settings) -> DataFrame:
    return extend(rows, team="explode_outer(team)")


def _explode_assignees(rows: DataFrame, settings: Settings) -> DataFrame:
    return extend(
        _normalize_team_name(rows, settings), assignee="explode_outer(assignee)"
    )


def _with_large_avatar_url(rows: DataFrame, settings: Settings) -> DataFrame:
    resized_url = (
        "regexp_replace(avatar_url, 'image_size=[0-9]+x[0-9]+', 'image_size=500x500')"
    )
    return extend(rows, avatar_url=resized_url)


def _drop_null_sales_targets(rows: DataFrame, settings: Settings) -> DataFrame:
    return rows.filter("kpi_sales IS NOT NULL")


def _convert_date_to_local_time(rows: DataFrame, settings: Settings) -> DataFrame:
    return extend(rows, date=to_local_time("date", settings.utc_offset_hours))


_DATE_CELL = Cell("Ngày", "ms_time")
_TEAM_CELL = Cell("Team")
_REQUEST_NO_CELL = Cell(["Request No.", "text"])
_PERIOD_MAPPING = {
    "from_at": Cell("Từ ngày", "ms_time"),
    "until_at": Cell("Đến ngày", "ms_time"),
}
_TARGET_MAPPING = {
    "team": _TEAM_CELL,
    "date": _DATE_CELL,
    "kpi_sales": Cell("KPI Doanh số", "whole"),
    "kpi_expense": Cell("KPI Ngân sách Ads", "whole"),
}

RATES = build_sheet_load(
    SETUP_SHEETS,
    "exchange_rates",
    {
        "currency": Cell("Tiền tệ"),
        "exchange_rate_to_vnd": Cell("Tỉ giá VND", "number"),
        **_PERIOD_MAPPING,
    },
)
SHOPS = build_sheet_load(
    SETUP_SHEETS,
    "shops",
    {
        "shop_id": Cell("Shop id"),
        "shop_name": Cell("Tên Shop"),
        "region": Cell("Region"),
        "currency": Cell("Tiền tệ"),
        "timezone": Cell("Múi giờ", "whole"),
    },
)
TEAM_REGIONS = build_sheet_load(
    SETUP_SHEETS,
    "shops",
    {"region": Cell("Region"), "team": Cell("Các Team phụ trách", "texts")},
    name="team_regions",
    key=["region", "team"],
    keep_raw=False,
    adjust=_explode_teams,
)
DEPARTMENTS = build_sheet_load(
    SETUP_SHEETS,
    "departments",
    {
        "department_name": Cell("department_name"),
        "leader": Cell("leader_email", "formula"),
    },
)
TEAM_TARGETS = build_sheet_load(
    SETUP_SHEETS,
    "team_targets",
    _TARGET_MAPPING,
    key=["team", "date"],
    recent_only=True,
)
EMPLOYEE_TARGETS = build_sheet_load(
    WORK_SHEETS,
    "employee_targets",
    {"employee": Cell("Nhân sự", "person_email"), **_TARGET_MAPPING},
    key=["employee", "date"],
    recent_only=True,
)
SELF_TARGETS = build_sheet_load(
    WORK_SHEETS,
    "self_targets",
    {
        "date": _DATE_CELL,
        "employee_name": Cell("Nhân sự[0].name"),
        "email": Cell("enterprise_email", "formula"),
        "kpi_sales": Cell("KPI Ngày", "number"),
        "team": _TEAM_CELL,
    },
    adjust=_drop_null_sales_targets,
)
MARKETERS = build_sheet_load(
    WORK_SHEETS,
    "marketers",
    {
        "marketer_id": Cell("marketer_id"),
        "employee_name": Cell("Nhân viên[0].name"),
        "team": _TEAM_CELL,
        "email": Cell("email", "formula"),
    },
)
SOURCE_OWNERS = build_sheet_load(
    WORK_SHEETS,
    "source_owners",
    {
        "order_source_id": Cell("ID Nguồn đơn hàng"),
        "order_source_name": Cell("Tên nguồn đơn hàng (*)", "formula"),
        "mkt_employee": Cell("employee_email", "formula"),
        "mkt_employee_id": Cell("Nhân sự Marketing", "person_id"),
        **_PERIOD_MAPPING,
        "team": _TEAM_CELL,
        "product": Cell("Sản phẩm"),
    },
    recent_only=True,
)
UTM_LINKS = build_sheet_load(
    WORK_SHEETS,
    "utm_links",
    {
        "form_subinfo": Cell("Nhóm quảng cáo"),
        "form": Cell("Form Content"),
        "channel": Cell("Kênh"),
        "ldp_url": Cell("Landing Page URL.link"),
        "order_source_name": Cell("Nguồn đơn hàng", "formula"),
        "order_source_id": Cell("ID Nguồn đơn hàng", "formula"),
        "mkt_employee_id": Cell("Người tạo.id"),
        "product": Cell("Sản phẩm"),
        "team": _TEAM_CELL,
    },
    id_column="utm_source",
    recent_only=True,
)
USERS = build_sheet_load(
    WORK_SHEETS,
    "users",
    {
        **{
            name: Cell(name)
            for name in ("user_id", "employee_name", "enterprise_email")
        },
        "department": Cell("department", "formula"),
        **{name: Cell(name) for name in ("status", "mobile", "job_title", "gender")},
        "avatar_url": Cell("user[0].avatar_url"),
    },
    key=["user_id"],
    adjust=_with_large_avatar_url,
)
EXPENSE_APPROVALS = build_sheet_load(
    WORK_SHEETS,
    "expense_approvals",
    {
        "request_no": _REQUEST_NO_CELL,
        "assignee": Cell("Chi phí tính cho (những) ai?", "emails"),
        "date": Cell("Submitted at", "ms_time"),
        "status": Cell("Status"),
        "team": Cell("Chi phí cho team nào?[0]"),
        "requester": Cell("Người đề nghị", "person_email"),
        "amount": Cell("Số tiền", "number"),
        "currency": Cell("Số tiền-Currency"),
        "expense_group_1": Cell("Loại chi phí"),
        "expense_group_2": Cell("Chi phí cụ thể"),
        "description": Cell("Nội dung đề nghị thanh toán"),
    },
    key=["request_no", "assignee"],
    adjust=_explode_assignees,
)
TOPUP_APPROVALS = build_sheet_load(
    WORK_SHEETS,
    "topup_approvals",
    {
        "request_no": _REQUEST_NO_CELL,
        "status": Cell("Status"),
        "approval_process": Cell("Approval steps"),
        "team": Cell("Team Marketing"),
        "channel": Cell("Kênh chạy"),
        "currency": Cell("Loại tiền tệ"),
        "date": Cell("Ngày nạp", "ms_time"),
        "requester": Cell("Requester", "person_email"),
        "account_name": Cell("Tên TK chạy Ads"),
        "amount": Cell("Số tiền thực nạp", "number"),
    },
    key=["request_no"],
    adjust=_normalize_team_name,
)
MANUAL_SPEND = build_sheet_load(
    WORK_SHEETS,
    "manual_spend",
    {
        "date": _DATE_CELL,
        "team": _TEAM_CELL,
        "spend": Cell("Chi phí", "number"),
        "employee_id": Cell("Nhân sự", "person_id"),
        "employee_email": Cell("Nhân sự", "person_email"),
        "creator_id": Cell("Người tạo.id"),
        "creator_email": Cell("Người tạo.email"),
    },
    adjust=_convert_date_to_local_time,
)


def exchange_rates_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load exchange rates to VND with their validity periods."""
    return Workspace(spark, landing, **options).run_load(RATES)


def shops_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load each shop's market region, currency and time zone."""
    return Workspace(spark, landing, **options).run_load(SHOPS)


def team_regions_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load the mapping of teams to market regions from the shops sheet."""
    return Workspace(spark, landing, **options).run_load(TEAM_REGIONS)


def departments_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load the departments and their leaders."""
    return Workspace(spark, landing, **options).run_load(DEPARTMENTS)


def team_targets_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load recently changed daily sales and ad-budget targets per team."""
    return Workspace(spark, landing, **options).run_load(TEAM_TARGETS)


def employee_targets_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load recently changed daily sales and ad-budget targets per employee."""
    return Workspace(spark, landing, **options).run_load(EMPLOYEE_TARGETS)


def self_targets_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load the daily targets that employees set themselves, dropping rows with a null target."""
    return Workspace(spark, landing, **options).run_load(SELF_TARGETS)


def marketers_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load the mapping from the marketer ids on orders to employees and teams."""
    return Workspace(spark, landing, **options).run_load(MARKETERS)


def source_owners_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load recently changed assignments of order sources to an owner, team and product."""
    return Workspace(spark, landing, **options).run_load(SOURCE_OWNERS)


def utm_links_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load recently changed tracking links; a link's record id is its UTM source."""
    return Workspace(spark, landing, **options).run_load(UTM_LINKS)


def users_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load the employee directory, with employment status and 500x500 avatar URLs."""
    return Workspace(spark, landing, **options).run_load(USERS)


def expense_approvals_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load expense requests: one row per request and assignee, each with the full amount."""
    return Workspace(spark, landing, **options).run_load(EXPENSE_APPROVALS)


def topup_approvals_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load ad account top-up requests."""
    return Workspace(spark, landing, **options).run_load(TOPUP_APPROVALS)


def manual_spend_load(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Load manually entered spend for the ad network without a feed, with dates in local time."""
    return Workspace(spark, landing, **options).run_load(MANUAL_SPEND)

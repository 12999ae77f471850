"""Daily team and employee targets compared with actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import to_local_date
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.plans.loads.sheets import (
    EMPLOYEE_TARGETS,
    MARKETERS,
    SELF_TARGETS,
    TEAM_TARGETS,
)
from tallyhouse.plans.reports.sales import (
    aggregate_order_totals,
    get_order_sales,
    get_team_sales,
)
from tallyhouse.plans.reports.spend import get_all_network_spend
from tallyhouse.plans.workspace import Workspace
from tallyhouse.settings import Settings


def _sum_targets_by_local_day(
    targets: DataFrame, group_column: str, settings: Settings, *metrics: str
) -> DataFrame:
    return aggregate(
        targets.dropna(subset=[group_column, "date"]),
        [group_column, f"{to_local_date('date', settings.utc_offset_hours)} AS date"],
        **{metric: f"sum({metric})" for metric in metrics},
    )


def compute_team_attainment(
    targets: DataFrame, team_sales: DataFrame, spend: DataFrame, settings: Settings
) -> DataFrame:
    grain = ["team", "date"]
    joined = (
        _sum_targets_by_local_day(targets, "team", settings, "kpi_sales", "kpi_expense")
        .join(
            aggregate(team_sales, grain, sales="sum(sales * closed * weight)"),
            grain,
            "left",
        )
        .join(aggregate(spend, grain, ad_spend="sum(spend)"), grain, "left")
    )
    month_window = "PARTITION BY team, trunc(date, 'month') ORDER BY date"
    return extend(
        joined.fillna(0, ["sales", "ad_spend"]),
        sales_attainment="try_divide(sales, kpi_sales)",
        budget_use="try_divide(ad_spend, kpi_expense)",
        month_to_date_sales=f"sum(sales) OVER ({month_window})",
    )


def compute_employee_attainment(
    assigned_targets: DataFrame,
    self_targets: DataFrame,
    marketers: DataFrame,
    order_sales: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute daily sales attainment per employee.

    An order counts toward each distinct email mapped to its marketer id in the marketer sheet.
    """
    grain = ["employee", "date"]
    targets = assigned_targets.selectExpr(*grain, "kpi_sales").unionByName(
        project(self_targets, "date", employee="email", self_kpi_sales="kpi_sales"),
        allowMissingColumns=True,
    )
    emails = project(marketers, "marketer_id", employee="email").distinct()
    actuals = aggregate(
        aggregate_order_totals(order_sales, ["marketer_id", "date"]).join(
            emails, "marketer_id"
        ),
        grain,
        closed_orders="sum(closed_orders)",
        sales="sum(sales)",
    )
    daily_targets = _sum_targets_by_local_day(
        targets, "employee", settings, "kpi_sales", "self_kpi_sales"
    )
    joined = daily_targets.join(actuals, grain, "left").fillna(
        0, ["closed_orders", "sales"]
    )
    return extend(joined, attainment="try_divide(sales, kpi_sales)")


def team_target_vs_actual(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Compare each team's daily targets with its attributed sales and its spend on all networks."""
    workspace = Workspace(spark, landing, **options)
    actuals = get_team_sales(workspace), get_all_network_spend(workspace)
    return compute_team_attainment(
        workspace.golden(TEAM_TARGETS), *actuals, workspace.settings
    )


def employee_target_vs_actual(
    spark: SparkSession, landing: str, **options
) -> DataFrame:
    """Compare each marketer's assigned and self-set daily targets with their closed orders."""
    workspace = Workspace(spark, landing, **options)
    tables = map(workspace.golden, (EMPLOYEE_TARGETS, SELF_TARGETS, MARKETERS))
    return compute_employee_attainment(
        *tables, get_order_sales(workspace), workspace.settings
    )

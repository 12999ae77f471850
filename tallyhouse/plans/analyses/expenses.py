"""Approved marketing expenses other than ad spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import to_local_date
from tallyhouse.operators.frames import aggregate, extend
from tallyhouse.operators.merge import first_rows, get_latest_rows
from tallyhouse.plans.loads.sheets import EXPENSE_APPROVALS
from tallyhouse.plans.workspace import Workspace
from tallyhouse.settings import Settings


def deduplicate_approved_requests(approvals: DataFrame) -> DataFrame:
    """Return one row per approved request; the golden table repeats its amount for every assignee.

    Keeps the row with the latest date, breaking ties by highest record id, then lowest assignee.
    Rows without a request number are deduplicated by record id instead.
    """
    approved = approvals.filter("status = 'Approved'").selectExpr(
        "request_no", "record_id", "assignee", "date", "team", "currency", "amount"
    )
    assignee_sort_key = "struct(assignee IS NULL, assignee)"
    versions = first_rows(
        approved, ["request_no", "record_id", "date"], assignee_sort_key
    )
    requests = extend(versions, unnumbered="if(request_no IS NULL, record_id, NULL)")
    return get_latest_rows(
        requests, ["request_no", "unnumbered"], "struct(date, record_id)"
    )


def compute_monthly_expenses(approvals: DataFrame, settings: Settings) -> DataFrame:
    month = f"trunc({to_local_date('date', settings.utc_offset_hours)}, 'MONTH')"
    return aggregate(
        deduplicate_approved_requests(approvals),
        ["team", f"{month} AS month", "currency"],
        request_count="count(*)",
        without_amount="count_if(amount IS NULL)",
        amount="sum(amount)",
    )


def expense_by_team(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Sum approved expenses per team, local month and currency, counting each request once."""
    workspace = Workspace(spark, landing, **options)
    return compute_monthly_expenses(
        workspace.golden(EXPENSE_APPROVALS), workspace.settings
    )

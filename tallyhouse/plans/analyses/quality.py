"""Data quality audits for issues that permissive loading would otherwise hide."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import number
from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import parse_iso_date, iso_time, to_local_date
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.operators.ordered import with_preceding_max
from tallyhouse.plans.loads.sheets import RATES, SOURCE_OWNERS
from tallyhouse.plans.workspace import Workspace
from tallyhouse.session import materialize
from tallyhouse.settings import Settings
from tallyhouse.sources import feeds, responses

log = logging.getLogger(__name__)

# Each feed of response bodies, with its tenant column and the expression that extracts its records.
RESPONSE_FEEDS = (
    (feeds.TAG_RESPONSES, "shop_id", responses.DATA_LIST),
    (feeds.LOOKUP_RESPONSES, "team", responses.RECORDS_KEYED_BY_ID),
    (feeds.PAGE_RESPONSES, "team", responses.DATA_LIST_OR_SINGLE_RECORD),
)
AUDITED_ORDER_FIELDS = {
    **dict.fromkeys(
        ("cod", "transfer_money", "fee_marketplace", "total_price"), number
    ),
    **dict.fromkeys(("total_discount", "partner_fee", "money_to_collect"), number),
    **dict.fromkeys(("inserted_at", "updated_at"), iso_time),
}


def classify_responses(
    raw_responses: DataFrame, tenant_column: str, records_expr: str
) -> DataFrame:
    """Classify each response as ok, empty, error or unreadable.

    The body may contain access tokens, so only its length and error code are kept.
    """
    record_count_expr = (
        f"array_size(filter({records_expr}, record -> {responses.HAS_ID}))"
    )
    parsed_responses = project(
        responses.with_envelope(extend(raw_responses, body_length="length(body)")),
        *("seq", "fetched_at", "body_length"),
        tenant=tenant_column,
        error_code=responses.ERROR_CODE,
        fault=responses.FAILURE_REASON,
        found=f"coalesce({record_count_expr}, 0)",
    )
    return project(
        parsed_responses,
        "* EXCEPT (fault, found)",
        verdict="coalesce(fault, if(found = 0, 'empty', 'ok'))",
        record_count="if(fault IS NULL, found, 0)",
    )


def count_unparseable_order_values(records: DataFrame) -> DataFrame:
    """Count null and unparseable values per shop and audited field."""
    checks = {}
    measures = {"record_count": "count(*)"}
    stack_rows = []
    for name, parse in AUDITED_ORDER_FIELDS.items():
        checks[f"{name}_is_null"] = f"{name} IS NULL"
        checks[f"{name}_bad"] = f"if({parse(name)} IS NULL, {name}, NULL)"
        measures[f"{name}_nulls"] = f"count_if({name}_is_null)"
        measures[f"{name}_count"] = f"count({name}_bad)"
        measures[f"{name}_first"] = (
            f"min_by({name}_bad, if({name}_bad IS NULL, NULL, seq))"
        )
        stack_rows.append(
            f"{literal(name)}, record_count, {name}_nulls, {name}_count, {name}_first"
        )
    deduplicated = project(records, "seq", "shop_id", **checks).distinct()
    return aggregate(deduplicated, ["shop_id"], **measures).selectExpr(
        "shop_id",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
        " AS (field_name, record_count, null_count, unreadable_count, first_unreadable)",
    )


def find_period_conflicts(periods: DataFrame) -> DataFrame:
    """Find invalid periods, overlaps and gaps for each dimension and subject."""
    id_columns = ("dimension", "record_id", "subject")
    is_valid = "coalesce(subject IS NOT NULL AND from_at < until_at, false)"
    invalid_periods = project(
        periods.filter(f"NOT {is_valid}"),
        *id_columns,
        issue="'invalid'",
        issue_from="from_at",
        issue_until="until_at",
    )
    valid_periods = with_preceding_max(
        periods.filter(is_valid),
        key=["dimension", "subject"],
        order=["from_at", "until_at", "record_id"],
        columns={"covered_until": "until_at"},
    )
    is_overlap = "from_at < covered_until"
    conflicts = project(
        valid_periods.filter("from_at != covered_until"),
        *id_columns,
        issue=f"if({is_overlap}, 'overlap', 'gap')",
        issue_from=f"if({is_overlap}, from_at, covered_until)",
        issue_until=f"if({is_overlap}, least(covered_until, until_at), from_at)",
    )
    return invalid_periods.union(conflicts)


def compute_restatement_drift(records: DataFrame, settings: Settings) -> DataFrame:
    """Compare the first and last daily ad spend reported after each day ended, per account."""
    report_date = parse_iso_date("date_start")
    reports = project(
        records,
        *("seq", "ad_id", "account_id"),
        date=report_date,
        spend=number("spend"),
        lag_days=f"datediff({to_local_date('fetched_at', settings.utc_offset_hours)}, {report_date})",
    )
    daily_ad_spend = aggregate(
        reports.filter("spend > 0 AND lag_days > 0"),
        ["ad_id", "date"],
        account_id="max_by(account_id, seq)",
        lag_days="max_by(lag_days, seq)",
        first_spend="min_by(spend, seq)",
        last_spend="max_by(spend, seq)",
    )
    return aggregate(
        daily_ad_spend,
        ["account_id"],
        ad_days="count(*)",
        restated_ad_days="count_if(first_spend != last_spend)",
        first_spend="sum(first_spend)",
        last_spend="sum(last_spend)",
        max_lag_days="max(if(first_spend != last_spend, lag_days, NULL))",
    )


def response_validation(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Validate every landed response body and record the failures in the quarantine table."""
    workspace = Workspace(spark, landing, **options)
    feed_outcomes = (
        classify_responses(
            workspace.landed(feed), tenant_column, records_expr
        ).selectExpr(f"{literal(feed.name)} AS source_table", "*")
        for feed, tenant_column, records_expr in RESPONSE_FEEDS
    )
    outcomes = materialize(reduce(DataFrame.union, feed_outcomes))
    failures = outcomes.filter("verdict IN ('unreadable', 'error')").drop(
        "record_count"
    )
    counts = sorted(outcomes.groupBy("source_table", "verdict").count().collect())
    quarantine = workspace.table("quarantine", "responses")
    quarantine.overwrite(failures)
    quarantine.folder.write_note("_counts.json", counts)
    for row in counts:
        log.info("%s: %s: %d responses", *row)
    return outcomes.selectExpr("source_table", "seq", "verdict", "record_count")


def order_value_audit(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Count the order amounts and timestamps coerced to null on load, per shop and field."""
    return count_unparseable_order_values(
        Workspace(spark, landing, **options).landed(feeds.ORDER_RECORDS)
    )


def validity_conflicts(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Find validity period conflicts in exchange rates and source owner assignments.

    These conflicts cause the reports to double-count or drop amounts.
    """
    workspace = Workspace(spark, landing, **options)
    columns = ("record_id", "from_at", "until_at")
    rates = workspace.golden(RATES)
    owners = workspace.golden(SOURCE_OWNERS)
    periods = project(rates, *columns, dimension="'rate'", subject="currency").union(
        project(owners, *columns, dimension="'owner'", subject="order_source_id")
    )
    return find_period_conflicts(materialize(periods))


def insight_restatement_drift(
    spark: SparkSession, landing: str, **options
) -> DataFrame:
    """Measure the size and lag of spend restatements, to validate the restatement window."""
    workspace = Workspace(spark, landing, **options)
    return compute_restatement_drift(
        workspace.landed(feeds.SOCIAL_INSIGHT_RECORDS), workspace.settings
    )

"""Referential integrity checks for the ids and manually entered names used as report join keys."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.names import normalize_name
from tallyhouse.functions.sql import literal
from tallyhouse.operators.frames import aggregate, project
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.loads import sheets
from tallyhouse.plans.loads.orders import ORDERS
from tallyhouse.plans.loads.search import SEARCH_ACCOUNTS, SEARCH_INSIGHTS
from tallyhouse.plans.loads.social import SOCIAL_ACCOUNTS, SOCIAL_INSIGHTS
from tallyhouse.plans.refresh import LOAD_JOBS
from tallyhouse.plans.workspace import Load, Workspace
from tallyhouse.session import materialize

# The referenced table and column for each kind of key.
REFERENCED_COLUMNS = {
    "shop": (sheets.SHOPS, "shop_id"),
    "currency": (sheets.RATES, "currency"),
    "marketer": (sheets.MARKETERS, "marketer_id"),
    "link": (sheets.UTM_LINKS, "utm_source"),
    "social account": (SOCIAL_ACCOUNTS, "id"),
    "search account": (SEARCH_ACCOUNTS, "string(id)"),
    "team": (sheets.TEAM_REGIONS, "team"),
}
# Each table's foreign key columns, mapped to the kind of key they reference.
FOREIGN_KEYS = {
    ORDERS: {
        "shop_id": "shop",
        "order_currency": "currency",
        "marketer_id": "marketer",
        "p_utm_source": "link",
    },
    SOCIAL_INSIGHTS: {"account_id": "social account"},
    SEARCH_INSIGHTS: {"account_id": "search account"},
    SOCIAL_ACCOUNTS: {"currency": "currency", "team": "team"},
    SEARCH_ACCOUNTS: {"team": "team"},
    sheets.SHOPS: {"currency": "currency"},
    sheets.MARKETERS: {"team": "team"},
    sheets.SOURCE_OWNERS: {"team": "team"},
    sheets.UTM_LINKS: {"team": "team"},
}


def find_unmatched_values(
    key_values: DataFrame, reference_values: DataFrame
) -> DataFrame:
    """Find foreign key values with no reference value of the same `kind`, per job and column.

    Each result includes its `row_count` and, as `loose_match`, the lowest reference value that
    differs only in case, accents or trailing spaces. Values are counted first, so only distinct
    ones are joined and normalized.
    """
    grain = ["job", "column_name", "kind", "value"]
    value_counts = aggregate(
        key_values.filter("value IS NOT NULL"), grain, row_count="count(*)"
    )
    reference_values = materialize(
        reference_values.dropna()
        .distinct()
        .withColumn("loose", normalize_name("value"))
    )
    unmatched = lookup(value_counts, reference_values, ["kind", "value"], "anti")
    suggestions = aggregate(
        reference_values, ["kind", "loose"], loose_match="min(value)"
    )
    joined = lookup(
        unmatched.withColumn("loose", normalize_name("value")),
        suggestions,
        ["kind", "loose"],
    )
    return joined.drop("kind", "loose")


def broken_references(spark: SparkSession, landing: str, **options) -> DataFrame:
    """List the ids and names that have no match in the reports' joins, with suggested spellings."""
    workspace = Workspace(spark, landing, **options)

    def unpivot_keys(load: Load, foreign_keys: dict[str, str]) -> DataFrame:
        stack_rows = (
            f"{literal(name)}, {literal(kind)}, {name}"
            for name, kind in foreign_keys.items()
        )
        return workspace.golden(load).selectExpr(
            f"{literal(LOAD_JOBS[load].__name__)} AS job",
            f"stack({len(foreign_keys)}, {', '.join(stack_rows)}) AS (column_name, kind, value)",
        )

    reference_dfs = (
        project(workspace.golden(load), kind=literal(kind), value=column)
        for kind, (load, column) in REFERENCED_COLUMNS.items()
    )
    return find_unmatched_values(
        _union_all(unpivot_keys(*pair) for pair in FOREIGN_KEYS.items()),
        _union_all(reference_dfs),
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)

"""Keep daily totals in sync with a table whose rows are updated, moved between days or retracted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.sinks.placement import SizingConfig
from tallyhouse.sinks.tables import Table
from tallyhouse.sinks.upsert import MergeRule, plan_upsert


def upsert_with_totals(
    table: KeyedTable,
    records: DataFrame,
    rule: MergeRule,
    totals: Table,
    compute_totals: Callable[[DataFrame], DataFrame],
    sizing: SizingConfig = SizingConfig(),
) -> None:
    """Upsert into a date-partitioned table and recompute the affected partitions of `totals`.

    Totals are written first so that, if the job fails between the two writes, a retry can still
    find the partition that a row moved out of.
    """
    if table.exists and not totals.exists:
        totals.overwrite(compute_totals(table.read()))
    if upsert_plan := plan_upsert(table, records, rule, sizing=sizing):
        upsert_plan = upsert_plan.materialized()
        totals.overwrite(compute_totals(upsert_plan.rows), upsert_plan.parts)
        upsert_plan.write()

"""Change detection by replaying records in ingestion order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import aggregate, extend
from tallyhouse.operators.merge import CHANGED_AT, SEQ
from tallyhouse.operators.ordered import with_preceding_max


def with_previous_values(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous_<column>`: the last non-null value among the key's earlier rows."""
    order_sql = ", ".join(order_by)
    struct_exprs = {
        f"previous_{name}": f"if({name} IS NULL, NULL, struct({order_sql}, {name} AS value))"
        for name in columns
    }
    preceding_df = with_preceding_max(df, key, order_by, struct_exprs)
    return extend(preceding_df, **{name: f"{name}.value" for name in struct_exprs})


def count_changes(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replay each key's records in order and count those that change a value.

    Records contain the key, `SEQ`, a `CHANGED_AT` timestamp and value columns. Duplicates count
    once. Returns one row per key with its final values, `change_count` and the time of the last
    change, or of the insert if unchanged. An output row can be passed back in place of the records
    it summarizes.
    """
    value_cols = [
        c for c in records.columns if c not in (*key, SEQ, CHANGED_AT, "change_count")
    ]
    prior_count = (
        "coalesce(max(change_count), 0)" if "change_count" in records.columns else "0"
    )
    is_first = f"previous_{SEQ} IS NULL"
    has_changed = " OR ".join(
        f"{c} IS NOT NULL AND NOT {c} <=> previous_{c}" for c in value_cols
    )
    return aggregate(
        with_previous_values(records, key, [SEQ], [*value_cols, SEQ]),
        key,
        **{
            name: f"max_by({name}, if({name} IS NULL, NULL, {SEQ}))"
            for name in value_cols
        },
        change_count=f"{prior_count} + count_if(NOT {is_first} AND ({has_changed}))",
        **{
            CHANGED_AT: f"max_by({CHANGED_AT}, if({is_first} OR {has_changed}, {SEQ}, NULL))"
        },
        **{SEQ: f"max({SEQ})"},
    )

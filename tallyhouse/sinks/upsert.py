"""Upsert batches of records into a keyed table.

An upsert profiles the batch in one narrow scan and reads each affected partition once. Only the
batch is shuffled: it is reduced to one row per key and repartitioned to match the table's buckets.
Each task merges its bucket with the stored rows and writes it back, collecting counts as it writes.

A task sorts its bucket across all affected partitions, so the bucket count scales with table size.
If there are still too few buckets, as in a backfill over a long history, the stored rows are also
repartitioned to the required number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import literal, quoted
from tallyhouse.operators.batch_keys import BatchKeys
from tallyhouse.operators.frames import (
    get_column_types,
    extend,
    project,
    nullify_placeholders,
)
from tallyhouse.operators.key_lists import KEY_TYPES
from tallyhouse.operators.merge import (
    BEFORE,
    CHANGED_AT,
    KEY_HASH,
    IS_TAKEN,
    SEQ,
    SET_AT,
    WAS_STORED,
    fold,
    fold_few,
    fold_single,
    fold_columnar,
    merge_into,
    with_key_hash,
)
from tallyhouse.session import materialize
from tallyhouse.sinks import placement
from tallyhouse.sinks.keyed import COHORT, KeyedTable
from tallyhouse.sinks.placement import SizingConfig
from tallyhouse.sinks.tables import PartitionValue

_IS_CHANGED = "_is_changed"
_FLAG_COLUMNS = (WAS_STORED, IS_TAKEN, _IS_CHANGED)
_REBUCKET_FACTOR = 8
"""Rebucket with a full rewrite once the target bucket count is this many times the current one."""
_FEW_RECORDS = 2_000
"""If a key may have more records than this, pre-aggregate before the shuffle to reduce skew."""
_WIDE_TABLE_COLUMNS = 24
"""Column count at which the bytes saved by a columnar shuffle outweigh the Arrow conversion."""


class LayoutMismatchError(ValueError):
    """The records do not match the table's key or column types. The table is left unchanged."""


class Counts(NamedTuple):
    """Number of keys inserted, changed and present in the batch (`taken`) for one upsert."""

    inserted: int = 0
    changed: int = 0
    taken: int = 0


@dataclass(frozen=True)
class MergeRule:
    """Defines how records are merged into a table's rows."""

    key: Sequence[str]
    partition_by: str | None = None
    """Date partition column. If unset, partition by cohorts of keys that arrived together."""
    greatest: Sequence[str] = ()
    """Columns that keep their maximum value instead of the latest."""
    helpers: Sequence[str] = ()
    """Internal metadata columns, excluded from change detection."""
    audited: bool = False
    """Whether each row stores the timestamp of its last change."""
    finish: Callable[[DataFrame], DataFrame] = lambda df: df
    """Post-merge transform that adds derived columns."""
    whole: bool = False
    """Whether `finish` needs the full table, which prevents partitioning."""
    verbatim: bool = False
    """Whether to keep the string `None` as is, instead of treating it as null."""

    def cleaned(self, records_df: DataFrame) -> DataFrame:
        return records_df if self.verbatim else nullify_placeholders(records_df)

    def apply(
        self,
        records_df: DataFrame,
        stored_df: DataFrame | None = None,
        now: datetime | None = None,
    ) -> DataFrame:
        """Merge `records_df` into `stored_df`, using `now` as the audit timestamp."""
        batch_df = fold(self.cleaned(records_df), self.key, self.greatest)
        if stored_df is not None:
            return self.merged(stored_df, batch_df, now).drop(KEY_HASH, *_FLAG_COLUMNS)
        return self.first_rows(batch_df, now)

    def first_rows(self, batch_df: DataFrame, now: datetime | None) -> DataFrame:
        """Build a new table's initial rows from a batch reduced to one row per key."""
        df = self.finish(batch_df)
        return (
            extend(df, **{CHANGED_AT: literal(now or utc_now())})
            if self.audited
            else df
        )

    def merged(
        self, stored_df: DataFrame, batch_df: DataFrame, now: datetime | None
    ) -> DataFrame:
        """Merge a reduced batch into the stored rows, flagging each row with its merge outcome."""
        keep_cols = [COHORT] * (COHORT in stored_df.columns) + [
            CHANGED_AT
        ] * self.audited
        ignore_cols = {*self.helpers, *keep_cols, SEQ, SET_AT, KEY_HASH}
        compare_cols = [
            c
            for c in dict.fromkeys(stored_df.columns + batch_df.columns)
            if c not in ignore_cols
        ]
        df = self.finish(
            merge_into(
                stored_df, batch_df, self.key, self.greatest, keep_cols, compare_cols
            )
        )
        may_change = WAS_STORED if self.whole else f"{WAS_STORED} AND {IS_TAKEN}"
        is_changed = f"{may_change} AND {BEFORE} != struct({', '.join(map(quoted, compare_cols))})"
        df = project(df, f"* EXCEPT ({BEFORE})", **{_IS_CHANGED: is_changed})
        if not self.audited:
            return df
        changed_at = f"if({WAS_STORED} AND NOT {_IS_CHANGED}, {CHANGED_AT}, {literal(now or utc_now())})"
        return extend(df, **{CHANGED_AT: changed_at})


@dataclass(frozen=True)
class PendingWrite:
    """A planned overwrite of the partitions `parts`, or of the full table into `buckets` buckets."""

    table: KeyedTable
    rows: DataFrame
    parts: set[PartitionValue] | None
    buckets: int
    batch_keys: int
    sizing: SizingConfig
    is_dealt: bool = False
    """Whether `rows` is already partitioned into one task per bucket, so no shuffle is needed."""

    def materialized(self) -> PendingWrite:
        """Return a copy with materialized rows, which can be read before they are written."""
        df = materialize(self.rows)
        if IS_TAKEN in df.columns and df.filter(IS_TAKEN).count() > self.batch_keys:
            df = self._once_per_key(df)
        return replace(self, rows=df, is_dealt=False)

    def write(self) -> Counts:
        table, num_buckets = self.table, self.buckets
        if WAS_STORED not in self.rows.columns:
            stats = table.replace(
                self.rows, num_buckets, is_dealt=self.is_dealt, total="count(*)"
            )
            num_inserted = stats["total"] or 0
            return Counts(inserted=num_inserted, taken=num_inserted)
        flags = {
            "inserted": f"NOT {WAS_STORED}",
            "changed": _IS_CHANGED,
            "taken": IS_TAKEN,
        }
        metrics = {
            name: f"count_if({flag})"
            for name, flag in (flags | {"total": "true"}).items()
        }
        if self.parts is None:
            stats = table.replace(self.rows, num_buckets, _FLAG_COLUMNS, **metrics)
        else:
            df = self.rows if self.is_dealt else table.spread(self.rows, num_buckets)
            stats = table.revise(df, self.parts, **metrics)

        partitions = self.parts or table.parts
        if stats["taken"] > self.batch_keys:
            table.revise(self._once_per_key(table.in_buckets(partitions)), partitions)
        if (
            target_buckets := self.sizing.buckets(stats["total"] / len(partitions))
        ) >= _REBUCKET_FACTOR * num_buckets:
            table.replace(table.in_buckets(), target_buckets)
        return Counts(stats["inserted"], stats["changed"], self.batch_keys)

    def _once_per_key(self, df: DataFrame) -> DataFrame:
        """Keep the latest row per key; a crash while a row changes partition can duplicate it."""
        key_cols = ", ".join([KEY_HASH, *map(quoted, self.table.key)])
        row_number = f"row_number() OVER (PARTITION BY {key_cols} ORDER BY {SEQ} DESC)"
        return project(df, "*", _copy=row_number).filter("_copy = 1").drop("_copy")


def upsert(
    table: KeyedTable,
    records_df: DataFrame,
    rule: MergeRule,
    now: datetime | None = None,
    sizing: SizingConfig = SizingConfig(),
) -> Counts:
    """Merge `records_df` into `table`, creating the table if it does not exist.

    Nulls and older records never overwrite a value. Empty and replayed batches change nothing.
    `now` is the audit timestamp for changed rows. New columns are added to all rows; a different
    key or column type raises `LayoutMismatchError`.
    """
    pending_write = plan_upsert(table, records_df, rule, now, sizing)
    return pending_write.write() if pending_write else Counts()


def plan_upsert(
    table: KeyedTable,
    records_df: DataFrame,
    rule: MergeRule,
    now: datetime | None = None,
    sizing: SizingConfig = SizingConfig(),
) -> PendingWrite | None:
    """Return the write that `upsert` would perform, or None if there is nothing to write."""
    cleaned_df = rule.cleaned(records_df)
    keys = BatchKeys(cleaned_df, rule.key, rule.partition_by)
    has_new_columns = table.exists and _check_schema_evolution(table, records_df, rule)
    if table.exists and not keys.count and not has_new_columns:
        return None
    if table.is_blank:
        return _plan_initial_write(table, records_df, keys, rule, now, sizing)

    partitions, cohort_expr = _find_target_partitions(table, keys, rule, sizing)
    num_buckets = table.layout.buckets
    target_buckets = _choose_bucket_count(records_df, keys, rule, sizing)
    if has_new_columns or target_buckets >= _REBUCKET_FACTOR * num_buckets:
        partitions = None
        num_buckets = max(num_buckets, target_buckets)
    stored_df = table.in_buckets(partitions)
    num_tasks = max(
        num_buckets,
        sizing.tasks(stored_df.count() + keys.records, len(stored_df.columns)),
    )
    if num_tasks != table.layout.buckets:
        stored_df = stored_df.repartition(num_tasks, KEY_HASH)
    df = rule.merged(stored_df, _reduce_by_key(cleaned_df, keys, rule, num_tasks), now)
    if cohort_expr:
        df = extend(df, **{COHORT: f"coalesce({COHORT}, {cohort_expr})"})
    if rule.whole and set(df.columns) - {COHORT, *_FLAG_COLUMNS} != set(
        table.layout.columns
    ):
        partitions = None
    placement.update_id_ranges(table, keys)
    return PendingWrite(
        table,
        df,
        partitions,
        num_buckets,
        keys.count,
        sizing,
        is_dealt=num_tasks == num_buckets,
    )


def _plan_initial_write(
    table: KeyedTable,
    records_df: DataFrame,
    keys: BatchKeys,
    rule: MergeRule,
    now: datetime | None,
    sizing: SizingConfig,
) -> PendingWrite:
    """Plan the initial load, reducing a large batch in its output buckets if there are enough."""
    num_buckets = _choose_bucket_count(records_df, keys, rule, sizing)
    num_tasks = sizing.tasks(keys.records, len(records_df.columns))
    if num_tasks > 1:
        batch_df = _reduce_initial_batch(
            rule.cleaned(records_df), keys, rule, max(num_tasks, num_buckets)
        )
        df = rule.first_rows(batch_df.drop(KEY_HASH), now)
    elif keys.most_records <= _FEW_RECORDS:
        partitioned_df = rule.cleaned(records_df).repartition(*map(quoted, rule.key))
        df = rule.first_rows(fold_few(partitioned_df, rule.key, rule.greatest), now)
    else:
        df = rule.apply(records_df, now=now)
    if not (rule.partition_by or rule.whole):
        df = extend(df, **{COHORT: placement.build_cohort_expr(keys, sizing)})
    placement.update_id_ranges(table, keys)
    return PendingWrite(
        table,
        df,
        None,
        num_buckets,
        keys.count,
        sizing,
        is_dealt=1 < num_tasks <= num_buckets,
    )


def _reduce_initial_batch(
    cleaned_df: DataFrame, keys: BatchKeys, rule: MergeRule, num_tasks: int
) -> DataFrame:
    """Like `_reduce_by_key`, for when no downstream join needs Spark to know the partitioning."""
    dtypes = dict(cleaned_df.dtypes)
    supports_columnar = (
        keys.most_records <= _FEW_RECORDS and {dtypes[c] for c in rule.key} <= KEY_TYPES
    )
    if (
        supports_columnar
        and len(dtypes) >= _WIDE_TABLE_COLUMNS
        and SET_AT not in dtypes
    ):
        return fold_columnar(cleaned_df, rule.key, rule.greatest, num_tasks)
    return _reduce_by_key(cleaned_df, keys, rule, num_tasks)


def _reduce_by_key(
    cleaned_df: DataFrame, keys: BatchKeys, rule: MergeRule, num_tasks: int
) -> DataFrame:
    """Reduce to one row per key, hash-partitioned on `KEY_HASH` to match the table's bucketing."""
    if keys.most_records > _FEW_RECORDS:
        reduced_df = with_key_hash(fold(cleaned_df, rule.key, rule.greatest), rule.key)
        return reduced_df.repartition(num_tasks, KEY_HASH)
    partitioned_df = with_key_hash(cleaned_df, rule.key).repartition(
        num_tasks, KEY_HASH
    )
    reduce_fn = fold_few if keys.most_records > 1 else fold_single
    return reduce_fn(partitioned_df, [KEY_HASH, *rule.key], rule.greatest)


def _choose_bucket_count(
    records_df: DataFrame, keys: BatchKeys, rule: MergeRule, sizing: SizingConfig
) -> int:
    """Choose the bucket count for a table containing only this batch.

    A bucket of the batch, or of a table twice the size, fits one task unless files would be tiny.
    """
    num_keys, min_buckets = keys.count, 1
    if rule.partition_by:
        # A task merges its bucket across many dates, so even small partitions need a few buckets.
        partition_rows = keys.rows_of_busiest_day
        min_buckets = min(num_keys // 10_000, 4)
    else:
        partition_rows = (
            num_keys if rule.whole else min(num_keys, sizing.cohort_size(num_keys))
        )
    num_tasks = sizing.tasks(max(keys.records, 2 * num_keys), len(records_df.columns))
    max_buckets = min(
        int(partition_rows // placement.MIN_FILE_ROWS), placement.MAX_BUCKETS
    )
    return max(sizing.buckets(partition_rows), min_buckets, min(num_tasks, max_buckets))


def _check_schema_evolution(
    table: KeyedTable, records_df: DataFrame, rule: MergeRule
) -> bool:
    """Return whether the records add new columns. Raise on a key or column type mismatch."""
    stored_types = table.layout.columns
    incoming_types = get_column_types(records_df, [SET_AT, rule.partition_by])
    errors = [
        f"{name} is {stored_types[name]}, not {dtype}"
        for name, dtype in incoming_types.items()
        if stored_types.get(name, dtype) != dtype
    ]
    if table.layout.key != list(rule.key):
        errors.append(f"its key is {table.layout.key}, not {list(rule.key)}")
    if errors:
        raise LayoutMismatchError(
            f"the records do not fit {table.folder.path}: {'; '.join(errors)}"
        )
    return not incoming_types.keys() <= stored_types.keys()


def _find_target_partitions(
    table: KeyedTable, keys: BatchKeys, rule: MergeRule, sizing: SizingConfig
) -> tuple[set[PartitionValue], str | None]:
    """Return the partitions affected by the batch, and the cohort expression for new keys."""
    if rule.partition_by:
        return placement.find_affected_days(table, keys), None
    cohorts = table.parts - {None}
    if rule.whole:
        return cohorts, "0L"
    latest = max(cohorts, key=int)
    match_counts = placement.matches_by_part(table, keys, cohorts)
    latest_size = table.read([latest]).count()
    num_matched = sum(match_counts.values())
    return {latest, *match_counts}, placement.build_cohort_expr(
        keys, sizing, int(latest), latest_size, num_matched
    )


def rebuild_table(
    table: KeyedTable,
    records_df: DataFrame,
    rule: MergeRule,
    sizing: SizingConfig = SizingConfig(),
) -> Counts:
    """Overwrite the table with an initial load of `records_df`, ignoring its current layout."""
    keys = BatchKeys(rule.cleaned(records_df), rule.key, rule.partition_by)
    return _plan_initial_write(table, records_df, keys, rule, None, sizing).write()


def replace_unless_empty(
    table: KeyedTable, snapshot_df: DataFrame, rule: MergeRule
) -> None:
    """Replace the table with a full snapshot. An empty one means a failed fetch and is ignored."""
    if not (table.exists and snapshot_df.isEmpty()):
        rebuild_table(table, snapshot_df, rule)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)

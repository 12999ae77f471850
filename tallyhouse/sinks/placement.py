"""Partition pruning for keyed tables, and partition assignment for new keys.

Most updates affect recent rows, so both partitioning schemes co-locate them:

- Date-partitioned tables have one partition per day. If the date is not in the key, a record may
  omit or change it, so the existing row must be looked up. IDs increase over time, so an index of
  weekly ID ranges prunes the partitions to scan. The index is only a hint: weeks missing from it
  are always scanned.
- Other tables have one partition per cohort of keys that arrived together. A cohort is closed once
  it reaches a fixed fraction of the table, so the partition count is logarithmic in table size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta

from tallyhouse.operators.batch_keys import BatchKeys
from tallyhouse.settings import Settings
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.sinks.tables import PartitionValue

MAX_BUCKETS = 2**14
MIN_FILE_ROWS = 1_000
"""Smaller files cost more than the shuffle needed to compact them."""
_MIN_COLUMNS = 12
"""Minimum effective row width, accounting for key and metadata overhead."""
_COHORT_SHARE = 32
_ID_RANGES_FILE = "_id_ranges.json"


@dataclass(frozen=True)
class SizingConfig:
    """Target sizes for files, cohorts and tasks; see the matching fields of `Settings`."""

    file_rows: int = Settings.file_rows
    cohort_rows: int = Settings.cohort_rows
    task_values: int = Settings.task_values

    def buckets(self, part_rows: float) -> int:
        return min(max(math.ceil(part_rows / self.file_rows), 1), MAX_BUCKETS)

    def tasks(self, rows: int, columns: int) -> int:
        return max(math.ceil(rows * max(columns, _MIN_COLUMNS) / self.task_values), 1)

    def cohort_size(self, table_rows: int) -> int:
        return max(self.cohort_rows, table_rows // _COHORT_SHARE)


def matches_by_part(
    table: KeyedTable, keys: BatchKeys, parts: set[PartitionValue]
) -> dict[PartitionValue, int]:
    """Count the rows matching a batch key in each given partition, reading only key columns."""
    if not parts:
        return {}
    matched_df = keys.touched(table.in_buckets(parts)).selectExpr(
        f"string({table.partition_by}) part"
    )
    return dict(matched_df.groupBy("part").count().collect())


def find_affected_days(table: KeyedTable, keys: BatchKeys) -> set[PartitionValue]:
    """Return the date partitions that appear in the batch or already contain its keys."""
    if not table.has_moving_rows:
        return keys.days
    ranges_by_week = table.folder.read_note(_ID_RANGES_FILE) or {}
    batch_ranges = keys.id_ranges()

    def may_contain_keys(day: PartitionValue) -> bool:
        ranges = ranges_by_week.get(_get_week_start(day))
        return ranges is None or any(
            low <= batch_ranges[group][1] and batch_ranges[group][0] <= high
            for group, (low, high) in ranges.items()
            if group in batch_ranges
        )

    candidate_days = set(filter(may_contain_keys, table.parts - keys.days))
    return keys.days.union(matches_by_part(table, keys, candidate_days))


def update_id_ranges(table: KeyedTable, keys: BatchKeys) -> None:
    """Widen the indexed ID ranges for a batch. Call before writing so they are never too narrow."""
    if not table.has_moving_rows:
        return
    ranges_by_week = table.folder.read_note(_ID_RANGES_FILE) or {}
    unindexed_weeks = set(map(_get_week_start, table.parts)) - set(ranges_by_week)
    for week in set(map(_get_week_start, keys.days)) - unindexed_weeks:
        ranges_by_week[week] = keys.id_ranges(
            lambda day: _get_week_start(day) == week, ranges_by_week.get(week)
        )
    table.folder.write_note(_ID_RANGES_FILE, ranges_by_week)


def _get_week_start(day: PartitionValue) -> str:
    """Return the Monday of the week of `day`, or "odd" if it is null or outside Python's range."""
    try:
        parsed = date.fromisoformat(day or "")
    except ValueError:
        return "odd"
    return str(parsed - timedelta(days=parsed.weekday()))


def build_cohort_expr(
    keys: BatchKeys,
    sizing: SizingConfig,
    latest_cohort: int = 0,
    latest_size: int = 0,
    known: int = 0,
) -> str:
    """Build the SQL expression for a new row's cohort, given `latest_size` rows in `latest_cohort`.

    New keys fill cohorts in landing order. `known` is the number of batch keys already stored.
    """
    num_new_keys = max(keys.count - known, 0)
    cases = []
    cohort = latest_cohort
    for i, seq in enumerate(keys.seq_quantiles):
        row_offset = (
            latest_cohort + latest_size + num_new_keys * i // len(keys.seq_quantiles)
        )
        if row_offset - cohort >= sizing.cohort_size(row_offset):
            cases.append(f"WHEN {keys.seq} < {seq} THEN {cohort}L")
            cohort = row_offset
    return f"CASE {' '.join(cases)} ELSE {cohort}L END" if cases else f"{cohort}L"

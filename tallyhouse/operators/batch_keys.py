"""Key statistics for a batch, collected before the merge in a single pass over a few columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import quoted
from tallyhouse.functions.times import week_start
from tallyhouse.operators.frames import aggregate
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import SEQ

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_HASHED_ROW = 64
_MAX_TENANT_GROUPS = 1024
_ID_DIGITS = 20
_QUANTILE_PROBABILITIES = ", ".join(f"{step / 128}D" for step in range(128))

IdRanges = dict[str, list[str]]
"""Minimum and maximum ID per tenant group."""


class BatchKeys:
    """The keys of a batch and their statistics. Keys are broadcast only if they are small enough.

    The last key column is the ID, and any preceding columns, such as the shop, identify the tenant.
    With a `day` column, statistics have one row per week and tenant group, otherwise a single row.
    Key comparisons are null-safe.
    """

    def __init__(
        self, records: DataFrame, key: Sequence[str], day: str | None = None
    ) -> None:
        dtypes = dict(records.dtypes)
        self.seq = f"{SEQ}.seq" if dtypes[SEQ].startswith("struct") else SEQ
        self._records, self._key = records, key
        self._texts = [quoted(name) for name in key if dtypes[name] == "string"]
        *tenant_exprs, id_expr = key_exprs = [f"string({quoted(name)})" for name in key]
        concat_key = f"concat_ws(' ', {', '.join(key_exprs)})"
        bounds_sql = ", ".join(
            f"array(hex(min({column})), hex(max({column})))" for column in self._texts
        )
        agg_exprs = {
            "keys": "count(*)",
            "records": "sum(_records)",
            "most": "max(_records)",
            "size": f"sum((octet_length({concat_key}) + {_BYTES_PER_HASHED_ROW}) * _records)",
            "ends": f"array({bounds_sql})",
        }
        group_exprs = []
        if day:
            group_exprs.append(f"{week_start(day)} AS week")
            agg_exprs["days"] = f"collect_set(coalesce(string({day}), ''))"
        else:
            agg_exprs["seqs"] = (
                f"percentile_approx(_newest, array({_QUANTILE_PROBABILITIES}), 1000)"
            )
        if day and day not in key:
            group_exprs.append(
                f"pmod(xxhash64({', '.join(tenant_exprs) or 0}), {_MAX_TENANT_GROUPS}) AS owners"
            )
            # Zero-pad so that IDs of different lengths sort numerically.
            padded_id = (
                f"lpad(coalesce(make_valid_utf8({id_expr}), ''), {_ID_DIGITS}, '0')"
            )
            agg_exprs["ids"] = f"array(min({padded_id}), max({padded_id}))"
        per_key_aggs = {"_records": "count(*)", "_newest": f"max({self.seq})"}
        if day and day not in key:
            # Emit each key for every day it appears on, but count it only on the earliest.
            days_sql = f"sort_array(collect_set(struct({day})))"
            per_key_df = aggregate(
                records, list(map(quoted, key)), **per_key_aggs, _days=days_sql
            )
            per_key_df = per_key_df.selectExpr(
                "*", "posexplode(_days) AS (_again, _named)"
            )
            per_key_df, agg_exprs["keys"] = (
                per_key_df.select("*", "_named.*"),
                "count_if(_again = 0)",
            )
            agg_exprs["records"] = "sum(if(_again = 0, _records, 0))"
        else:
            per_key_df = aggregate(records, list(map(quoted, key)), **per_key_aggs)
        self._found = [
            row
            for row in aggregate(per_key_df, group_exprs, **agg_exprs).collect()
            if row.most
        ]

    @property
    def count(self) -> int:
        """Number of distinct keys."""
        return sum(row["keys"] for row in self._found)

    @property
    def records(self) -> int:
        """Total number of records across all keys."""
        return sum(row.records for row in self._found)

    @property
    def most_records(self) -> int:
        """Maximum number of records for a single key."""
        return max((row.most for row in self._found), default=0)

    @property
    def seq_quantiles(self) -> list[int]:
        """Ingestion sequence quantiles, starting at the minimum. Only available without `day`."""
        return [seq for row in self._found for seq in row.seqs]

    @property
    def days(self) -> set[str | None]:
        return {day or None for row in self._found for day in row.days}

    @property
    def rows_of_busiest_day(self) -> float:
        """Estimated peak daily row count, assuming each week's keys are uniform across its days."""
        rows_per_day: Counter[str] = Counter()
        for row in self._found:
            rows_per_day.update(dict.fromkeys(row.days, row["keys"] / len(row.days)))
        return max(rows_per_day.values(), default=0)

    def id_ranges(
        self,
        day_filter: Callable[[str | None], bool] = lambda day: True,
        existing_ranges: IdRanges | None = None,
    ) -> IdRanges:
        """Return ID ranges for weeks with a day matching `day_filter`, merged with existing ones."""
        ranges = dict(existing_ranges or {})
        for row in self._found:
            if any(day_filter(day or None) for day in row.days):
                bounds = row.ids + ranges.get(str(row.owners), [])
                ranges[str(row.owners)] = [min(bounds), max(bounds)]
        return ranges

    def touched(self, stored: DataFrame) -> DataFrame:
        """Semi-join `stored` to the batch keys, with string key range filters for file skipping."""
        for index, column in enumerate(self._texts):
            bounds = [
                bound
                for row in self._found
                for bound in row.ends[index]
                if bound is not None
            ]
            low, high = (
                f"string(X'{agg_fn(bounds, default='')}')" for agg_fn in (min, max)
            )
            stored = stored.filter(
                f"{column} IS NULL OR {column} >= {low} AND {column} <= {high}"
            )
        keys_df = self._records.selectExpr(*map(quoted, self._key))
        can_broadcast = sum(row.size for row in self._found) <= MAX_BROADCAST_BYTES
        keys_df = keys_df.hint("broadcast") if can_broadcast else keys_df.distinct()
        return lookup(stored, keys_df, self._key, "semi", nulls_match=True)

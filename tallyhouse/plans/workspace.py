"""The runtime context of a job: its landing folder, warehouse and settings."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal, quoted
from tallyhouse.functions.times import on_or_after_pushdown_filter
from tallyhouse.operators.frames import extend, project, nullify_placeholders
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import CHANGED_AT, SEQ, SET_AT
from tallyhouse.session import apply_defaults, run_concurrently, create_scratch_folder
from tallyhouse.settings import SAMPLE_SETTINGS, Settings
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.sinks.outbound import Sheet
from tallyhouse.sinks.placement import SizingConfig
from tallyhouse.sinks.tables import Table
from tallyhouse.sinks.upsert import Counts, MergeRule, upsert, utc_now
from tallyhouse.sources.feeds import Feed

log = logging.getLogger(__name__)

Converter = Callable[[DataFrame, Settings], DataFrame]

QUARANTINE_RULE = MergeRule(["seq"])


class LoadCounts(NamedTuple):
    """Per-batch counts of golden rows inserted or changed, and input records quarantined."""

    inserted: int
    changed: int
    quarantined: int


@dataclass(frozen=True, eq=False)
class Load:
    """Defines how a feed loads into a typed golden table and an optional all-string raw table."""

    name: str
    feed: Feed
    typed: Converter
    golden: MergeRule
    as_delivered: Converter | None = None
    raw: MergeRule | None = None
    unusable: Callable[[DataFrame], DataFrame] | None = None
    """Selects the invalid input records to quarantine, keyed by `seq`."""
    declaration: Any = None
    """The definition of a user-declared table, stored alongside its data."""
    reported: Sequence[str] = ("*",)
    """The golden columns that published reports read."""
    dated_by: str | None = None
    """The source date or timestamp string from which the golden partition date is derived."""

    def visible(self, df: DataFrame) -> DataFrame:
        """Drop the merge metadata and helper columns from golden rows."""
        return df.drop(SEQ, SET_AT, CHANGED_AT, *self.golden.helpers)

    def golden_from(
        self, start_date: date, records: DataFrame, settings: Settings
    ) -> DataFrame:
        """Build the golden rows on or after `start_date`, merging only the records they need."""
        rule = self.golden
        is_recent = f"{rule.partition_by} >= {literal(start_date)}"
        candidates = records.filter(
            on_or_after_pushdown_filter(self.dated_by, start_date)
        )
        recent_df = self.typed(candidates, settings).filter(is_recent)
        if rule.partition_by in rule.key:
            return rule.apply(recent_df)
        # A row's partition date can change, so merge all versions of any key with a recent version.
        recent_keys = nullify_placeholders(recent_df.selectExpr(*rule.key)).distinct()
        all_versions = nullify_placeholders(self.typed(records, settings))
        matched_versions = lookup(
            all_versions, recent_keys, rule.key, "semi", nulls_match=True
        )
        return rule.apply(matched_versions).filter(is_recent)


def quarantine_where(condition: str) -> Callable[[DataFrame], DataFrame]:
    """Build a quarantine filter that keeps whole records; use only for feeds without secrets."""
    return lambda records: project(records.filter(condition), "seq", record="struct(*)")


class Workspace:
    """The storage locations and settings for one run.

    With a `warehouse`, jobs read the golden tables that loads have written there, and `settings`
    is required. Without one, the run is a trial that uses only the landed data: it works in a new
    scratch folder and builds the golden tables it needs.

    With `since`, a UTC timestamp, load jobs process only records fetched at or after that time.
    This keeps incremental loads from scanning the feed's full history, and never splits a listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        warehouse: str | None = None,
        settings: Settings | None = None,
        since: datetime | None = None,
    ) -> None:
        if warehouse is not None and settings is None:
            raise ValueError("a job on a warehouse needs the company's settings")
        apply_defaults(spark)
        self.spark = spark
        self.landing = landing
        self.settings = settings or SAMPLE_SETTINGS
        self.since = since
        self.is_trial = warehouse is None
        self.warehouse = warehouse or create_scratch_folder(spark, "warehouse")
        self.sizing = SizingConfig(
            self.settings.file_rows,
            self.settings.cohort_rows,
            self.settings.task_values,
        )
        self._tables: dict[str, Table] = {}
        self._keyed: dict[str, KeyedTable] = {}

    @property
    def options(self) -> dict[str, Any]:
        """The options for running another job against the same warehouse."""
        return {
            "warehouse": self.warehouse,
            "settings": self.settings,
            "since": self.since,
        }

    def landed(self, feed: Feed) -> DataFrame:
        return feed.read(self.spark, self.landing)

    def path(self, layer: str, name: str) -> str:
        return f"{self.warehouse}/{layer}/{name}"

    def new_path(self, layer: str, name: str) -> str:
        """Return a timestamped path for a new version of an artifact, such as a model."""
        return f"{self.path(layer, name)}/{utc_now():%Y%m%dT%H%M%S.%f}"

    def table(
        self, layer: str, name: str, partition_by: str | None = None, **options: str
    ) -> Table:
        path = self._table_path(layer, name)
        return self._tables.setdefault(
            path, Table(self.spark, path, partition_by, **options)
        )

    def keyed(
        self, layer: str, name: str, rule: MergeRule, declaration: Any = None
    ) -> KeyedTable:
        path = self._table_path(layer, name)
        if path not in self._keyed:
            table = KeyedTable(
                self.spark, path, rule.key, rule.partition_by, declaration
            )
            self._keyed.setdefault(path, table)
        return self._keyed[path]

    def _table_path(self, layer: str, name: str) -> str:
        if not re.fullmatch(r"\w+", name):
            raise ValueError(
                f"a table's name is letters, digits and underscores, not {name!r}"
            )
        return self.path(layer, name)

    def raw_table(self, spec: Load) -> KeyedTable:
        return self.keyed("raw", spec.name, spec.raw)

    def golden_table(self, spec: Load) -> KeyedTable:
        return self.keyed("golden", spec.name, spec.golden, spec.declaration)

    def upsert(self, table: KeyedTable, records: DataFrame, rule: MergeRule) -> Counts:
        return upsert(table, records, rule, sizing=self.sizing)

    def golden(self, spec: Load) -> DataFrame:
        """Read a golden table. A trial run derives it from the feed if it does not exist yet."""
        table = self.golden_table(spec)
        if self.is_trial and not table.exists:
            return spec.golden.apply(spec.typed(self.landed(spec.feed), self.settings))
        key_columns = ", ".join(map(quoted, spec.golden.key))
        return table.read().selectExpr(
            *map(quoted, spec.golden.key), f"* EXCEPT ({key_columns})"
        )

    def load(self, spec: Load, records: DataFrame, **overrides: str) -> LoadCounts:
        """Upsert landed records into the golden, raw and quarantine tables concurrently."""
        golden_counts, _, quarantined_count = run_concurrently(
            self.spark,
            [
                partial(self.load_golden, spec, records, **overrides),
                partial(self.load_raw, spec, records),
                partial(self._set_aside, spec, records),
            ],
        )
        counts = LoadCounts(
            golden_counts.inserted, golden_counts.changed, quarantined_count
        )
        log.info("%s: %d inserted, %d changed, %d quarantined", spec.name, *counts)
        return counts

    def load_golden(self, spec: Load, records: DataFrame, **overrides: str) -> Counts:
        """Upsert only the golden table; `overrides` sets columns to the given SQL expressions."""
        typed_df = spec.typed(records, self.settings)
        source_df = extend(typed_df, **overrides) if overrides else typed_df
        return self.upsert(self.golden_table(spec), source_df, spec.golden)

    def load_raw(self, spec: Load, records: DataFrame) -> None:
        if spec.raw:
            self.upsert(
                self.raw_table(spec),
                spec.as_delivered(records, self.settings),
                spec.raw,
            )

    def _set_aside(self, spec: Load, records: DataFrame) -> int:
        if not spec.unusable:
            return 0
        table = self.keyed("quarantine", spec.name, QUARANTINE_RULE)
        return self.upsert(
            table, extend(spec.unusable(records), **{SEQ: "seq"}), QUARANTINE_RULE
        ).taken

    def fetched_since(self, records: DataFrame) -> DataFrame:
        return (
            records.filter(f"fetched_at >= {literal(self.since)}")
            if self.since
            else records
        )

    def run_load(self, spec: Load, records: DataFrame | None = None) -> DataFrame:
        """Load `records` (the landed feed by default) and return the stored golden table."""
        records = self.landed(spec.feed) if records is None else records
        self.load(spec, self.fetched_since(records))
        return spec.visible(self.golden(spec))

    def prepared(
        self,
        specs: Iterable[Load],
        start_date: date | Mapping[Load, date] | None = None,
    ) -> Workspace:
        """In a trial run, materialize the golden tables that a report will read.

        These tables receive no upserts, so they keep only the reported columns. Date-partitioned
        tables keep only rows on or after `start_date`, which may be given per load spec.
        """

        def write_golden(spec: Load) -> None:
            cutoff = (
                start_date.get(spec) if isinstance(start_date, Mapping) else start_date
            )
            if cutoff and spec.dated_by:
                df = spec.golden_from(cutoff, self.landed(spec.feed), self.settings)
            else:
                df = self.golden(spec)
            self.golden_table(spec).replace(df.selectExpr(*spec.reported))

        if self.is_trial:
            run_concurrently(
                self.spark,
                [partial(write_golden, spec) for spec in dict.fromkeys(specs)],
            )
        return self

    def publish(self, df: DataFrame, sheet: Sheet) -> DataFrame:
        """Overwrite a sheet's outbound table, even if `df` is empty, and return the stored rows."""
        table = self.table("outbound", sheet.name)
        sheet.write(table, sheet.labelled(df))
        return table.read().drop("fields")

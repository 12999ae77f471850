"""Tables with one row per key, stored as native partitioned, bucketed and sorted Spark tables.

On disk, each table is a plain Parquet directory that any reader can read. A job that opens it
registers the table and its partitions in the session catalog from one listing of the root. Spark
then lists only the partitions that a query needs, and joins them on `KEY_HASH` without a shuffle.

The bucket count, key and optional declaration are stored in the `KEY_HASH` column comment. This is
written to every file footer, so the metadata changes together with the data and no persistent
catalog is needed.

Writes use dynamic partition overwrite, so a failed job leaves the table unchanged. The final
directory swap is not atomic, and concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from hashlib import sha256
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal, is_in, quoted
from tallyhouse.operators.frames import (
    get_column_types,
    extend,
    create_empty_df,
    observe_metrics,
)
from tallyhouse.operators.merge import KEY_HASH, with_key_hash
from tallyhouse.sinks.folders import Folder
from tallyhouse.sinks.tables import (
    NULL_PARTITION,
    PartitionValue,
    validate_partition_layout,
    list_partitions,
)

COHORT = "key_cohort"
"""Default partition column: the table's approximate row count when the cohort was created."""

_EMPTY_MARKER_FILE = "_blank.json"
_PARQUET_STATISTICS_OPTION = "parquet.column.statistics.enabled"
_catalog_lock = Lock()


class TableLayout(NamedTuple):
    columns: dict[str, str]
    """Data type of each column in the files, excluding the partition column."""
    key: list[str]
    buckets: int
    declaration: Any

    @property
    def comment(self) -> str:
        return json.dumps({name: getattr(self, name) for name in self._fields[1:]})

    @property
    def schema(self) -> str:
        column_defs = self.columns | {
            KEY_HASH: f"bigint COMMENT {literal(self.comment)}"
        }
        return ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in column_defs.items()
        )


class KeyedTable:
    """A keyed table at `path`, partitioned by the date column `partition_by`, or else by `COHORT`.

    `declaration` is any JSON value describing how the rows are derived. Full overwrites persist it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
        declaration: Any = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.key = list(key)
        self.declaration = declaration
        self.partition_by = partition_by or COHORT
        self._layout: TableLayout | None = None
        self._parts: set[PartitionValue] = set()
        self._name: str | None = None

    @property
    def parts(self) -> set[PartitionValue]:
        """The table's partition values, cached after the first non-empty directory listing."""
        self._parts = self._parts or list_partitions(self.folder, self.partition_by)
        return self._parts

    @property
    def exists(self) -> bool:
        return bool(self.parts)

    @property
    def has_moving_rows(self) -> bool:
        """Whether an update can move a row to another partition."""
        return self.partition_by not in (COHORT, *self.key)

    @property
    def is_blank(self) -> bool:
        """Whether the table is missing or has only the empty file that preserves its schema."""
        has_empty_marker = self.folder.has(
            f"{self._folder_of(None)}/{_EMPTY_MARKER_FILE}"
        )
        return not self.exists or has_empty_marker and self.read().isEmpty()

    @property
    def layout(self) -> TableLayout:
        if not self.exists:
            raise FileNotFoundError(
                f"no table at {self.folder.path}; run its job first"
            )
        self._layout = self._layout or self._stored_layout()
        return self._layout

    def read(self, parts: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. The result is valid until the next write."""
        return self.in_buckets(parts).drop(KEY_HASH, COHORT)

    def in_buckets(self, parts: Collection[PartitionValue] | None = None) -> DataFrame:
        """Like `read`, but include the internal bucketing and partitioning columns."""
        self._name = self._name or self._register(self.layout, self.parts)
        self.spark.catalog.refreshTable(self._name)
        df = self.spark.table(self._name)
        if parts is None:
            return df
        return df.filter(
            is_in(
                self._part_name,
                sorted(partition or NULL_PARTITION for partition in parts),
            )
        )

    def replace(
        self,
        rows: DataFrame,
        num_buckets: int = 1,
        exclude_cols: Sequence[str] = (),
        is_dealt: bool = False,
        **metrics: str,
    ) -> dict[str, Any]:
        """Overwrite the data and layout, and return `metrics`, which may reference `exclude_cols`.

        Set `is_dealt` to skip the shuffle if `rows` is already partitioned into one task per bucket.
        """
        rows = with_key_hash(rows, self.key)
        has_partition_col = self.partition_by in rows.columns
        rows = rows if has_partition_col else extend(rows, **{COHORT: "0L"})
        column_types = get_column_types(
            rows, without=[self.partition_by, *exclude_cols]
        )
        layout = TableLayout(column_types, self.key, num_buckets, self.declaration)
        if (has_partition_col or num_buckets > 1) and not is_dealt:
            rows = self.spread(rows, num_buckets)
        return self._insert(rows, layout, self.parts, metrics)

    def revise(
        self, rows: DataFrame, parts: Collection[PartitionValue], **metrics: str
    ) -> dict[str, Any]:
        """Overwrite the partitions `parts` with `rows`, which must belong to them or to new ones.

        `rows` has the `in_buckets` schema and is not shuffled, so tasks should hold whole buckets.
        Extra columns are not written, but the aggregates in `metrics` may reference them.
        """
        return self._insert(rows, self.layout, parts, metrics)

    def spread(self, rows: DataFrame, num_buckets: int) -> DataFrame:
        """Rebalance so that small partitions get few files and large ones get many tasks."""
        bucketed_df = extend(rows, _bucket=f"pmod(hash({KEY_HASH}), {num_buckets})")
        return bucketed_df.hint("rebalance", self.partition_by, "_bucket").drop(
            "_bucket"
        )

    @property
    def _part_name(self) -> str:
        return f"coalesce(string({self.partition_by}), {literal(NULL_PARTITION)})"

    def _folder_of(self, partition: PartitionValue) -> str:
        return f"{self.partition_by}={partition or NULL_PARTITION}"

    def _insert(
        self,
        rows: DataFrame,
        layout: TableLayout,
        to_replace: Collection[PartitionValue],
        metrics: dict[str, str],
    ) -> dict[str, Any]:
        existing = self.parts
        if not existing:
            validate_partition_layout(self.folder, self.partition_by)
        is_registered = self._name and layout.schema == self._layout.schema
        table_name = self._name if is_registered else self._register(layout, existing)
        columns = list(map(quoted, layout.columns))
        observed_df, get_metrics = observe_metrics(
            rows, parts=f"collect_set({self._part_name})", **metrics
        )
        observed_df.selectExpr(*columns, self.partition_by).write.insertInto(
            table_name, overwrite=True
        )

        stats = get_metrics()
        written = {
            None if value == NULL_PARTITION else value
            for value in stats.pop("parts") or ()
        }
        self._name, self._layout, self._parts = table_name, layout, existing | written
        # Dynamic overwrite skips partitions that receive no rows. An empty partitioned write
        # truncates them without leaving a file that has no bucket ID.
        for partition in existing.intersection(to_replace) - written:
            writer = self._no_rows(layout).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(
                f"{self.folder.path}/{self._folder_of(partition)}",
                "overwrite",
                KEY_HASH,
            )
        if not written and existing <= set(to_replace):
            folder = Folder(self.spark, f"{self.folder.path}/{self._folder_of(None)}")
            self._no_rows(layout).write.parquet(folder.path, "overwrite")
            folder.write_note(_EMPTY_MARKER_FILE, True)
            self._parts = existing | {None}
        return stats

    def _no_rows(self, layout: TableLayout) -> DataFrame:
        hash_col = F.col(KEY_HASH).alias(KEY_HASH, metadata={"comment": layout.comment})
        return create_empty_df(self.spark, layout.schema).withColumn(KEY_HASH, hash_col)

    def _stored_layout(self) -> TableLayout:
        folders = map(self._folder_of, self.parts)
        files = (
            f"{folder}/{name}"
            for folder in folders
            for name in self.folder.entries(folder)
        )
        sample_df = self.spark.read.parquet(f"{self.folder.path}/{next(files)}")
        if KEY_HASH not in sample_df.columns:
            raise ValueError(
                f"{self.folder.path} holds no keyed table; load it into a new folder"
            )
        return TableLayout(
            get_column_types(sample_df),
            **json.loads(sample_df.schema[KEY_HASH].metadata["comment"]),
        )

    def _register(self, layout: TableLayout, parts: Collection[PartitionValue]) -> str:
        """Register the table under a hash of its DDL, so it never has to be redefined or dropped."""
        partition_type = "bigint" if self.partition_by == COHORT else "date"
        sort_cols = ", ".join(
            quoted(name) for name in layout.key if name != self.partition_by
        )
        # Min/max statistics on unsorted string columns are expensive to compute and prune nothing.
        string_cols = {
            name for name, dtype in layout.columns.items() if dtype == "string"
        }
        option_keys = (
            literal(f"{_PARQUET_STATISTICS_OPTION}#{name}")
            for name in sorted(string_cols - {*layout.key})
        )
        options = "".join(f", {option_key} false" for option_key in option_keys)
        definition = f"""({layout.schema}, {self.partition_by} {partition_type})
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic'{options})
            PARTITIONED BY ({self.partition_by})
            CLUSTERED BY ({KEY_HASH}) SORTED BY ({sort_cols or KEY_HASH}) INTO {layout.buckets} BUCKETS
            LOCATION {literal(self.folder.qualified)}"""
        table_name = (
            f"default.tallyhouse_{sha256(definition.encode()).hexdigest()[:32]}"
        )
        partition_specs = " ".join(
            f"PARTITION ({self.partition_by} = {literal(value)})" for value in parts
        )
        with _catalog_lock:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {definition}")
            if parts:
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}"
                )
        return table_name

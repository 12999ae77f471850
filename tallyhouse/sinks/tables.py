"""Output tables stored as plain partitioned directories that any reader can read.

Overwrites use Spark's dynamic partition overwrite, which stages new files and commits them only
when the whole job succeeds. A failed job therefore leaves the table unchanged, and a job may read
the table that it overwrites. Unpartitioned tables get the same guarantees from a single partition,
`bucket_of_1=0`. The commit is not atomic, and concurrent writers are not supported.

See `keyed` for tables that support upserts.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import extend
from tallyhouse.sinks.folders import Folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SINGLE_PARTITION = "bucket_of_1"

PartitionValue = str | None
"""A partition value as formatted by Spark. Dirty data can have years outside the `date` range."""


def list_partitions(folder: Folder, column: str) -> set[PartitionValue]:
    entries = (name.partition("=") for name in folder.entries())
    return {
        None if value == NULL_PARTITION else value
        for key, _, value in entries
        if key == column
    }


def validate_partition_layout(folder: Folder, column: str) -> None:
    """Raise `FileExistsError` if `folder` contains anything other than partitions of `column`."""
    if unexpected := [
        name for name in folder.names() if not name.startswith(f"{column}=")
    ]:
        raise FileExistsError(
            f"{folder.path} holds {unexpected[0]}, no part of this table"
        )


class Table:
    """A table at `path`, optionally partitioned by `partition_by`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        partition_type: str = "date",
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self._partition_type = partition_type
        self._format = file_format
        self._level = partition_by or _SINGLE_PARTITION
        self._schema: StructType | None = None

    @property
    def exists(self) -> bool:
        return any("=" in name for name in self.folder.entries())

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the table, or list and read only `partitions`. Valid until the next write."""
        if not self.exists:
            raise FileNotFoundError(
                f"no table at {self.folder.path}; run its job first"
            )
        paths = [self.folder.path]
        if partitions is not None:
            existing = list_partitions(self.folder, self._level)
            if existing.isdisjoint(partitions):
                return self.read([existing.pop()]).filter("false")
            paths = [
                f"{self.folder.path}/{self._folder_of(p)}"
                for p in existing.intersection(partitions)
            ]
        df = self.spark.read.load(
            paths, self._format, self._schema, basePath=self.folder.path
        )
        if self.partition_by:
            cast_expr = f"cast({self.partition_by} AS {self._partition_type})"
            df = extend(df, **{self.partition_by: cast_expr})
        df = df.drop(_SINGLE_PARTITION)
        # Cache the schema so the next read skips the schema inference job.
        self._schema = df.schema
        return df

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValue] | None = None,
        order: Sequence[Column | str] = (),
    ) -> None:
        """Overwrite the table, or only `partitions`, in which case all rows must belong to them.

        Each file is sorted by `order`.
        """
        validate_partition_layout(self.folder, self._level)
        partitions = (
            list_partitions(self.folder, self._level)
            if partitions is None
            else partitions
        )
        folders = map(self._folder_of, partitions)
        old_file_by_folder = {
            f: name for f in folders for name in islice(self.folder.entries(f), 1)
        }
        writer = self._writer(df, order).option("partitionOverwriteMode", "dynamic")
        writer.save(self.folder.path, mode="overwrite")
        self._schema = df.schema

        # Spark skips partitions with no new rows; truncate them to an empty file with the schema.
        stale_folders = [
            f
            for f, name in old_file_by_folder.items()
            if self.folder.has(f"{f}/{name}")
        ]
        default_folder = self._folder_of(None if self.partition_by else "0")
        for folder in (
            stale_folders if old_file_by_folder or self.exists else [default_folder]
        ):
            empty_df = df.filter("false").drop(self._level)
            empty_df.write.save(
                f"{self.folder.path}/{folder}", self._format, "overwrite"
            )

    def append(self, df: DataFrame, order: Sequence[Column | str] = ()) -> None:
        if self.exists:
            self._writer(df, order).save(self.folder.path, mode="append")
        else:
            self.overwrite(df, order=order)

    def _writer(self, df: DataFrame, order: Sequence[Column | str]) -> DataFrameWriter:
        if self.partition_by:
            # Rebalance so that small partitions get few files and large ones get many tasks.
            df = df.hint("rebalance", self.partition_by)
        else:
            df = extend(df, **{_SINGLE_PARTITION: "int(0)"})
        sorted_df = df.sortWithinPartitions(self._level, *order)
        return sorted_df.write.format(self._format).partitionBy(self._level)

    def _folder_of(self, partition: PartitionValue) -> str:
        return f"{self._level}={partition or NULL_PARTITION}"

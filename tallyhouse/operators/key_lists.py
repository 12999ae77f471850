"""Collect rows into lists by key, using a compressed columnar shuffle.

Spark's shuffle format uses eight bytes per value plus padded strings, and is compressed in row
order, so a wide table shuffles at several times its Parquet size. Here each task shuffles
compressed Arrow batches instead, which store the similar values of a column contiguously.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from tallyhouse.functions.sql import quoted
from tallyhouse.operators.frames import project

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY_TYPES = {"string", "bigint", "int", "boolean", "date", "timestamp_ntz"}
"""Key types with identical grouping semantics in Arrow and Spark."""
_MAX_BUFFER_BYTES = 64 * 2**20

Batches = Iterator[pa.RecordBatch]


def collect_lists_by_key(
    df: DataFrame,
    key: Sequence[str],
    num_partitions: int,
    held_bytes: int = _MAX_BUFFER_BYTES,
) -> DataFrame:
    """Return one row per key, collecting each non-key column into a list that includes nulls.

    Key columns must have types in `KEY_TYPES` and are compared null-safely. The first must be a
    64-bit hash of the others; it assigns keys to `num_partitions` partitions as `repartition`
    would. Each task processes about `held_bytes` of uncompressed rows at a time.
    """
    value_fields = [field for field in df.schema if field.name not in key]
    list_fields = [
        StructField(field.name, ArrayType(field.dataType)) for field in value_fields
    ]
    schema = StructType([*(df.schema[name] for name in key), *list_fields])
    partition_sql = f"pmod(hash({quoted(key[0])}), {num_partitions})"
    blocks = project(df, *map(quoted, schema.names), _task=partition_sql).mapInArrow(
        partial(_build_shuffle_blocks, held_bytes),
        "task int, size bigint, block binary",
    )
    shuffled = blocks.repartitionById(num_partitions, "task")
    return shuffled.mapInArrow(
        partial(_aggregate_shuffle_blocks, len(key), held_bytes), schema
    )


def _build_shuffle_blocks(held_bytes: int, batches: Batches) -> Batches:
    for batch in _coalesce_batches(batches, held_bytes):
        partition_ids = batch["_task"].to_numpy()
        payload = batch.drop_columns(["_task"])
        order = np.argsort(partition_ids, kind="stable")
        for indices in np.split(
            order, np.flatnonzero(np.diff(partition_ids[order])) + 1
        ):
            chunk = payload.take(indices)
            partition_id = partition_ids[indices[:1]]
            yield pa.record_batch(
                {
                    "task": partition_id,
                    "size": [chunk.nbytes],
                    "block": [_serialize_batch(chunk)],
                }
            )


def _coalesce_batches(batches: Batches, min_bytes: int) -> Batches:
    """Combine Spark's batches, which are too small to compress well once split by partition."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        with pa.ipc.new_stream(stream, batch.schema) as writer:
            writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(block: pa.Buffer) -> pa.RecordBatch:
    stream = pa.CompressedInputStream(pa.BufferReader(block), "zstd")
    return pa.ipc.open_stream(stream).read_next_batch()


def _aggregate_shuffle_blocks(
    key_length: int, held_bytes: int, batches: Batches
) -> Batches:
    """Group one hash bucket at a time, rereading the compressed blocks to limit memory use."""
    blocks, total_bytes = [], 0
    for batch in batches:
        blocks += [block.as_buffer() for block in batch["block"]]
        total_bytes += sum(batch["size"].to_pylist())
    num_buckets = math.ceil(total_bytes / held_bytes)
    for bucket in range(num_buckets):
        bucket_batch = pa.concat_batches(
            [
                chunk.filter(chunk[0].to_numpy() % num_buckets == bucket)
                for chunk in map(_deserialize_batch, blocks)
            ]
        )
        if bucket_batch.num_rows:
            yield from _group_by_key(bucket_batch, key_length)


def _group_by_key(batch: pa.RecordBatch, key_length: int) -> Batches:
    key = list(map(str, range(key_length)))
    indexed = pa.table(dict(zip(key, batch.columns), place=np.arange(batch.num_rows)))
    groups = indexed.group_by(key, use_threads=False).aggregate([("place", "list")])
    for chunk in groups.to_batches(max_chunksize=2_000):
        indices = chunk["place_list"]
        offsets = indices.offsets.to_numpy()
        list_arrays = (
            pa.ListArray.from_arrays(
                offsets - offsets[0], column.take(indices.flatten())
            )
            for column in batch.columns[key_length:]
        )
        yield pa.record_batch(
            [*(chunk[name] for name in key), *list_arrays], batch.schema.names
        )

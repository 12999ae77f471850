"""Shared Spark helpers for operators: column expressions, group sizing, sampling and staging."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql import quoted
from tallyhouse.llm.texts import iter_slices, release_memory
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.operators.joins import lookup
from tallyhouse.session import apply_defaults, materialize

TEXT = "coalesce(make_valid_utf8(text), '')"
TEXT_BYTES = "binary(coalesce(text, ''))"
ROW_BYTES = "(octet_length(text) + 64)"
"""Estimated row size in a task, with a fixed overhead so that empty texts also count."""
MB = 2**20
BATCH_BYTES = 8 * MB

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_writers: dict[SparkSession, tuple[int, str]] = {}
_writers_lock = Lock()


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    apply_defaults(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(BATCH_BYTES))


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that processes each row only once.

    The UDF is marked nondeterministic so that Spark does not inline it at every use of its result.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        result = func(*columns)
        release_memory()
        return result

    return F.arrow_udf(process_batch, return_type).asNondeterministic()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_bytes: int = MB
) -> Callable[..., Column]:
    """Like `make_batch_udf`, for one text column processed in slices of about `slice_bytes`."""

    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_slices(texts, slice_bytes)]
        )

    return make_batch_udf(process_slices, return_type)


def compute_num_groups(df: DataFrame, size_expr: str, target_size: int) -> int:
    """Return the number of groups needed for `size_expr` to sum to about `target_size` in each."""
    total_size = df.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0]
    return max(1, math.ceil(total_size / target_size))


def collapse_duplicate_rows(
    texts: DataFrame, group_bytes: int
) -> tuple[DataFrame, int]:
    """Add `row`, a partitioning hash of `doc_id` and `text`; return the rows and the group count.

    Identical rows share a hash, so heavy duplication would skew a group. Duplicates whose total
    size exceeds `group_bytes` collapse into one row with their count in `copies`. All other rows
    have `copies` = 1.
    """
    hashed = extend(texts, row="xxhash64(doc_id, text)")
    key_stats = aggregate(hashed, ["row"], copies="count(*)", size=f"sum({ROW_BYTES})")
    skewed_key_expr = f"if(copies > 1 AND size > {group_bytes}, row, NULL) AS row"
    sizes = materialize(aggregate(key_stats, [skewed_key_expr], size="sum(size)"))
    skewed_keys = sizes.select("row").filter("row IS NOT NULL")
    non_skewed = extend(lookup(hashed, skewed_keys, "row", "anti"), copies="1L")
    collapsed = aggregate(
        lookup(hashed, skewed_keys, "row", "semi"), hashed.columns, copies="count(*)"
    )
    return non_skewed.union(collapsed), compute_num_groups(sizes, "size", group_bytes)


def stored(df: DataFrame, scratch_folder: str) -> DataFrame:
    """Write `df` as Parquet to a shared scratch folder, free its shuffle files and read it back."""
    spark = df.sparkSession
    path = f"{scratch_folder}/{uuid.uuid4().hex}"
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    The setting is shared across threads, so the last one to exit restores the original value.
    """
    with _writers_lock:
        ref_count, original_value = _writers.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        )
        _writers[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writers_lock:
            if (ref_count := _writers.pop(spark)[0]) > 1:
                _writers[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash, returning `doc_id`, `text` and `labels`.

    `labels` is a boolean array of the `label_columns` values. Documents with a missing label are
    excluded. Duplicate ids are resolved by taking the maximum text and the maximum of each label.
    """
    label_exprs = ", ".join(f"max(boolean({quoted(name)}))" for name in label_columns)
    doc_labels = aggregate(labels, ["doc_id"], labels=f"array({label_exprs})")
    sampled_labels = (
        doc_labels.filter("forall(labels, label -> label IS NOT NULL)")
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = aggregate(sampled_docs, ["doc_id", "labels"], text="max(text)")
    return project(deduplicated, "doc_id", "labels", text=TEXT)

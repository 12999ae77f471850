"""Running aggregates and batch numbering that stay parallel on skewed keys.

A window function processes a whole group in one task. Here rows are partitioned into slices, each
with its own window. A second window over per-slice totals supplies the aggregate of earlier slices.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialize

# SQL templates that combine the aggregate of earlier slices with the running value within a slice.
_COMBINE_TEMPLATES = {
    "max": "greatest({}, {})",
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
}


def with_preceding_max(
    df: DataFrame, key: Sequence[str], order: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Deduplicate rows and add `columns`, each expression's maximum over the key's preceding rows.

    Duplicates are dropped because range partitioning cannot spread many copies of the same row.
    """
    partitioned = _range_partition(df.distinct(), [*key, *order])
    return _with_running_aggregates(partitioned, key, order, "max", columns)


def with_row_index(df: DataFrame, order: Sequence[str], index_col: str) -> DataFrame:
    """Add `index_col`, a global zero-based row index sorted by the columns in `order`."""
    partitioned = extend(_range_partition(df, order), _all="0")
    return _with_running_aggregates(
        partitioned, ["_all"], order, "sum", {index_col: "1"}
    ).drop("_all")


def batch_by_key(
    df: DataFrame,
    key: Sequence[str],
    item_col: str,
    batch_size: int,
    order: Sequence[str] = (),
    descending: Collection[str] = (),
) -> DataFrame:
    """Batch each key's `item_col` values into arrays of `batch_size`; only the last may be shorter.

    Returns the key, `batch_no` (consecutive from 0) and `items`. Items are sorted by `order` within
    and across batches. If `order` is empty, rows are hash partitioned to avoid a sort.
    """
    if order:
        partitioned = _range_partition(df, [*key, *order, item_col], descending)
    else:
        partitioned = extend(
            df, _slice=f"pmod(xxhash64({item_col}), {_get_shuffle_partitions(df)})"
        )
    sort_exprs = [
        f"{name} DESC" if name in descending else name for name in (*order, item_col)
    ]
    return aggregate(
        _with_running_aggregates(
            partitioned, key, sort_exprs, "sum", {"_position": "1"}
        ),
        [*key, f"int(_position div {batch_size}) AS batch_no"],
        items=f"sort_array(collect_list(struct(_position, {item_col}))).{item_col}",
    )


def _range_partition(
    df: DataFrame, order: Sequence[str], descending: Collection[str] = ()
) -> DataFrame:
    """Range partition the rows and add the partition id as `_slice`.

    The result is materialized because it is read twice and sampled range bounds could differ.
    """
    columns = [F.desc(name) if name in descending else F.asc(name) for name in order]
    partitioned = df.repartitionByRange(*columns)
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))


def _with_running_aggregates(
    partitioned: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: str,
    columns: Mapping[str, str],
) -> DataFrame:
    slice_key = [*key, "_slice"]
    totals = aggregate(
        partitioned,
        slice_key,
        **{name: f"{agg_func}({expr})" for name, expr in columns.items()},
    )
    slice_window = _preceding_rows_window(key, ["_slice"])
    row_window = _preceding_rows_window(slice_key, order)
    prefix_aggs = {
        f"_carried_{name}": f"{agg_func}({name}) {slice_window}" for name in columns
    }
    joined = lookup(
        partitioned,
        project(totals, *slice_key, **prefix_aggs),
        slice_key,
        nulls_match=True,
    )
    running_aggs = {
        name: _COMBINE_TEMPLATES[agg_func].format(
            f"_carried_{name}", f"{agg_func}({expr}) {row_window}"
        )
        for name, expr in columns.items()
    }
    return extend(joined, **running_aggs).drop("_slice", *prefix_aggs)


def _preceding_rows_window(key: Sequence[str], order: Sequence[str]) -> str:
    return (
        f"OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

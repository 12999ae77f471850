"""Mix data sources according to target weights, with exact word counts.

Each source's documents are ordered pseudo-randomly by hash. A source whose budget exceeds its size
is repeated for whole epochs; the remainder is sampled in hash order until the prefix sum of document
sizes reaches it. The hash is uniform, so equal-width hash ranges are balanced for any source size.
Prefix sums are computed independently per range, then offset by the totals of the preceding ranges.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import TEXT, configure_arrow_batch_size, stored
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.operators.joins import lookup
from tallyhouse.session import create_scratch_folder

WORD_COUNT = rf"regexp_count({TEXT}, r'[^\x20\x09-\x0D]+')"

_SPACE_PREFIXED_WORDS_EXPR = (
    r"regexp_extract_all(text, r'\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++', 0)"
)
_DOCUMENT_KEY = ["doc_id", "source", "key"]
_RANGE_KEY = ["source", "range"]
_RANGES_PER_PARTITION = 8
_FAN_OUT = 64
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_COPIES_PER_BATCH = 2**16


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    size_expr: str = WORD_COUNT,
    range_rows: int = 100_000,
) -> DataFrame:
    """Compute how much of each document to sample so that each `source` matches its `weight`.

    The total budget is `size_ratio` times the corpus size. Each source is capped at `max_epochs`
    epochs, and its unfilled budget is redistributed to the other sources by weight. `size_expr` is
    the SQL expression that counts a document's words or tokens.

    Returns one row per row of `docs`: `doc_id`, `source`, the hash `key`, `size`, `source_size`,
    the source's `target` and `taken`, the number of words sampled including repeats. Per source,
    `taken` sums to the rounded target, with at most one document truncated. The result depends only
    on the rows and the `seed`; ties on the hash key are broken by id.

    Null text is treated as empty, and a null source as a regular source. Multiple weights for a
    source are summed, and sources without a positive weight are not sampled. Duplicate rows count
    as separate documents. Text of any length is only counted, never shuffled. Empty input returns
    no rows, and other columns are ignored.
    """
    if not (size_ratio >= 0 and max_epochs >= 1):
        raise ValueError("a mix needs a share of at least 0 and at least one epoch")
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    scratch_folder = create_scratch_folder(spark, "mix")
    doc_sizes = project(
        docs,
        "doc_id",
        "source",
        key=_key(seed),
        size=f"bigint(coalesce({size_expr}, 0))",
    )
    distinct_docs = stored(
        aggregate(doc_sizes, doc_sizes.columns, copies="count(*)"), scratch_folder
    )
    source_totals = aggregate(
        distinct_docs, ["source"], source_size="sum(size * copies)", count="count(*)"
    )
    source_weights = aggregate(weights, ["source"], weight="double(sum(weight))")
    weighted_sources = extend(
        lookup(source_totals, source_weights, "source", nulls_match=True),
        weight="greatest(nanvl(weight, 0), 0)",
        limit=f"source_size * {max_epochs:d}",
    )
    sources = stored(weighted_sources, scratch_folder)

    total_size, num_docs, max_source_docs = sources.selectExpr(
        "sum(source_size)", "sum(count)", "max(count)"
    ).first()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs_per_range = min(
        range_rows, math.ceil((num_docs or 1) / num_partitions / _RANGES_PER_PARTITION)
    )
    budgets = project(
        sources,
        *("source", "source_size"),
        target=_target_size_expr(sources, size_ratio * (total_size or 0)),
        ranges=f"ceil(count / {docs_per_range})",
    )
    bucketed_docs = extend(
        lookup(distinct_docs, budgets, "source", nulls_match=True),
        range=f"floor((key / {2.0**64!r}D + 0.5D) * ranges)",
    )
    return _allocate_budget(
        _with_preceding_size(
            bucketed_docs,
            math.ceil((max_source_docs or 0) / docs_per_range),
            scratch_folder,
        )
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Build the mix: one row per document and `epoch`, with its `text` and a random `order` key.

    `plan` must come from `plan_mix` with the same documents and seed, and with sizes in words. The
    document that exhausts a budget is truncated after its last sampled word, and documents that
    contribute no words are dropped. Sort by `order` to interleave the sources.
    """
    texts = project(docs, "doc_id", "source", key=_key(seed), text=TEXT).distinct()
    sampled_docs = lookup(
        plan.filter("taken > 0"), texts, _DOCUMENT_KEY, "inner", nulls_match=True
    )
    remaining_words = "(taken - epoch * size)"
    truncated_text = f"array_join(slice({_SPACE_PREFIXED_WORDS_EXPR}, 1, int({remaining_words})), '')"
    return project(
        extend(sampled_docs, epoch="explode(sequence(0, int((taken - 1) div size)))"),
        *("doc_id", "source", "epoch"),
        text=f"if({remaining_words} < size, {truncated_text}, text)",
        order="xxhash64(key, epoch)",
    )


def _key(seed: int) -> str:
    return f"xxhash64({seed:d}L, doc_id, {TEXT})"


def _target_size_expr(sources: DataFrame, budget: float) -> str:
    """Build the SQL for a source's target size, iteratively redistributing capped sources' excess."""
    is_capped, prev_num_capped = "weight = 0", -1
    while True:
        num_capped, capped_size, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"coalesce(sum(limit) FILTER (WHERE weight > 0 AND ({is_capped})), 0)",
            # Sum as decimals because a sum of doubles depends on row order.
            f"double(sum(cast(weight AS decimal(38, 18))) FILTER (WHERE NOT ({is_capped})))",
        ).first()
        if not uncapped_weight:
            return "double(if(weight > 0, limit, 0))"
        fair_share = f"{float(budget - capped_size)!r}D * weight / {uncapped_weight!r}D"
        if num_capped <= prev_num_capped:
            return f"least(double(limit), {fair_share})"
        is_capped = f"weight = 0 OR {fair_share} > limit"
        prev_num_capped = num_capped


def _with_preceding_size(
    bucketed_docs: DataFrame, num_ranges: int, scratch_folder: str
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of document sizes per source, in hash order."""
    range_totals = stored(
        aggregate(bucketed_docs, _RANGE_KEY, total="sum(size * copies)"), scratch_folder
    )
    window_spec = (
        f"PARTITION BY source, range ORDER BY key, doc_id, size {_PRECEDING_ROWS_FRAME}"
    )
    return extend(
        lookup(
            bucketed_docs,
            _compute_range_offsets(range_totals, num_ranges),
            _RANGE_KEY,
            nulls_match=True,
        ),
        before=f"start + coalesce(sum(size * copies) OVER ({window_spec}), 0)",
    )


def _compute_range_offsets(range_totals: DataFrame, num_ranges: int) -> DataFrame:
    """Compute prefix sums of the range totals hierarchically to keep window partitions small."""
    parent = f"range div {_FAN_OUT}"
    sibling_prefix_sum = f"sum(total) OVER (PARTITION BY source, {parent} ORDER BY range {_PRECEDING_ROWS_FRAME})"
    local_offsets = project(
        range_totals,
        *_RANGE_KEY,
        parent=parent,
        start=f"coalesce({sibling_prefix_sum}, 0)",
    )
    if num_ranges < _FAN_OUT:
        return local_offsets.drop("parent")
    parent_totals = aggregate(
        extend(range_totals, range=parent), _RANGE_KEY, total="sum(total)"
    )
    parent_offsets = _compute_range_offsets(parent_totals, num_ranges // _FAN_OUT).toDF(
        "source", "parent", "offset"
    )
    joined_offsets = lookup(
        local_offsets, parent_offsets, ["source", "parent"], nulls_match=True
    )
    return project(joined_offsets, *_RANGE_KEY, start="offset + start")


def _allocate_budget(docs_with_offsets: DataFrame) -> DataFrame:
    """Explode to one row per copy and allocate its full epochs plus its part of the remainder."""
    batch_starts = extend(
        docs_with_offsets,
        copy=f"explode(sequence(0L, copies - 1, {_COPIES_PER_BATCH}L))",
    )
    batch_end = f"least(copy + {_COPIES_PER_BATCH}, copies) - 1"
    budget = "bigint(round(target))"
    epoch_size = "greatest(source_size, 1)"
    remaining_budget = f"{budget} % {epoch_size} - before - copy * size"
    return project(
        extend(batch_starts, copy=f"explode(sequence(copy, {batch_end}))"),
        *(*_DOCUMENT_KEY, "size", "source_size", "target"),
        taken=f"({budget} div {epoch_size}) * size + least(greatest({remaining_budget}, 0), size)",
    )

"""Exact nearest-neighbour search by inner product, implemented as a block matrix join.

Queries and corpus are hash-partitioned into blocks and quantised to 8 bits. The product of two
blocks' codes, a *tile*, estimates every score within a known error bound. Only pairs that survive
pruning are rescored on the original vectors, and a per-query heap merges the top k across tiles.
The bounds always hold, so no true neighbour is pruned.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tallyhouse.llm.corpus import compute_num_groups, configure_arrow_batch_size
from tallyhouse.llm.texts import whole
from tallyhouse.operators.frames import aggregate, extend, project

_VALID_VECTOR_FILTER = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""
_BLOCK_SCHEMA = """dimensions int, block long, ids binary, codes binary, scales binary, norms binary,
    errors binary, vectors binary"""
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
_INT8_MAX = 127
_PAIRS_PER_PRODUCT = 2**19
_ROUNDING_TOLERANCE = 1e-9
"""Safety margin that widens each error bound to cover floating-point rounding."""


def nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 20, block_values: int = 2**22
) -> DataFrame:
    """Find the top `k` rows of `corpus` by inner product for each query, or all rows if fewer.

    Both inputs have `vec_id` and `embedding`. Returns `query_id`, a 1-based `rank`, `vec_id` and
    `score`, summed from left to right in double precision. Ties go to the smaller `vec_id`, and the
    row with the query's own id is excluded.

    A block holds up to about `block_values` components and is replicated for every block on the
    other side, so doubling it halves the shuffle and doubles task memory. Results are unaffected.

    Rows are dropped if the id or vector is null, or if the vector is all zeros or has a null or
    non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated by
    id, keeping the greatest vector. Other columns are ignored; either input empty gives no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    configure_arrow_batch_size(corpus.sparkSession)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = compute_num_groups(
        queries, "array_size(embedding)", block_values
    )
    num_corpus_blocks = max(
        compute_num_groups(corpus, "array_size(embedding)", block_values), parallelism
    )
    query_blocks = _build_blocks(queries, num_query_blocks)
    corpus_blocks = _build_blocks(corpus, num_corpus_blocks)

    def replicate_blocks(
        blocks: DataFrame, block_col: str, other_block_col: str, count: int
    ) -> GroupedData:
        block_exprs = {
            block_col: "block",
            other_block_col: f"explode(sequence(0L, {count - 1}L))",
        }
        return project(blocks, "*", **block_exprs).groupBy(
            "dimensions", "query_block", "corpus_block"
        )

    def search(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, corpus_table, k)

    tile_results = (
        replicate_blocks(query_blocks, "query_block", "corpus_block", num_corpus_blocks)
        .cogroup(
            replicate_blocks(
                corpus_blocks, "corpus_block", "query_block", num_query_blocks
            )
        )
        .applyInArrow(search, "query_id long, ids array<long>, scores array<double>")
    )
    results_by_query = tile_results.repartition("query_id").sortWithinPartitions(
        "query_id"
    )
    return results_by_query.mapInArrow(
        lambda batches: _merge_top_k(batches, k),
        "query_id long, rank int, vec_id long, score double",
    )


def quantise(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Return int8 `codes`, their `scales`, and upper bounds on each vector's norm and error norm."""
    max_abs = np.abs(vectors).max(axis=1).astype(np.float64)
    scaled = vectors / max_abs[:, None] * _INT8_MAX
    codes = np.rint(scaled)
    scales = max_abs / _INT8_MAX
    norms = np.linalg.norm(scaled, axis=1)
    errors = np.linalg.norm(scaled - codes, axis=1)
    return {
        "codes": codes.astype(np.int8),
        "scales": scales,
        "norms": scales * (norms + errors),
        "errors": scales * (errors + _ROUNDING_TOLERANCE * norms),
    }


def _build_blocks(rows: DataFrame, count: int) -> DataFrame:
    """Hash-partition the valid vectors of each length into `count` quantised blocks, one row each."""
    element_type = (
        "float" if dict(rows.dtypes)["embedding"] == "array<float>" else "double"
    )
    typed_rows = project(
        rows,
        vec_id="bigint(vec_id)",
        embedding=f"cast(embedding AS array<{element_type}>)",
    )
    vectors = extend(
        aggregate(
            typed_rows.filter(_VALID_VECTOR_FILTER),
            ["vec_id"],
            embedding="max(embedding)",
        ),
        dimensions="size(embedding)",
        block=f"pmod(xxhash64(vec_id), {count})",
    )
    return vectors.groupBy("dimensions", "block").applyInArrow(
        _quantise_block, _BLOCK_SCHEMA
    )


def _quantise_block(rows: pa.Table) -> pa.Table:
    vectors = whole(rows["embedding"]).flatten().to_numpy().reshape(len(rows), -1)
    arrays = {"ids": rows["vec_id"].to_numpy(), **quantise(vectors), "vectors": vectors}
    binary_columns = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table(
        {
            "dimensions": rows["dimensions"][:1],
            "block": rows["block"][:1],
            **binary_columns,
        }
    )


class _QuantisedBlock:
    def __init__(self, row: dict) -> None:
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.scales, self.norms, self.errors = (
            np.frombuffer(row[name]) for name in ("scales", "norms", "errors")
        )
        shape = (len(self.ids), -1)
        itemsize = len(row["vectors"]) // len(row["codes"])
        self.vectors = np.frombuffer(row["vectors"], f"f{itemsize}").reshape(shape)
        # NumPy has no fast integer matmul; float32 sums are exact as long as they stay below 2^24.
        exact_dtype = (
            np.float32 if row["dimensions"] * _INT8_MAX**2 < 2**24 else np.float64
        )
        self.codes = (
            np.frombuffer(row["codes"], np.int8).reshape(shape).astype(exact_dtype)
        )


def _prune_candidates(
    queries: _QuantisedBlock, corpus: _QuantisedBlock, k: int
) -> Iterator[np.ndarray]:
    """Yield, per query, the corpus indices whose upper bound reaches the k-th largest lower bound."""
    kth_index = max(len(corpus.ids) - k, 0)
    batch_size = _PAIRS_PER_PRODUCT // len(corpus.ids) + 1
    for batch_start in range(0, len(queries.ids), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        estimates = queries.codes[batch] @ corpus.codes.T * corpus.scales
        estimates *= queries.scales[batch, None]
        # By Cauchy-Schwarz, each side contributes at most its error norm times the other's norm.
        error_bounds = queries.errors[batch, None] * corpus.norms
        error_bounds += queries.norms[batch, None] * corpus.errors
        is_self_match = queries.ids[batch, None] == corpus.ids
        lower_bounds = np.where(is_self_match, -np.inf, estimates - error_bounds)
        thresholds = np.partition(lower_bounds, kth_index, axis=1)[:, kth_index, None]
        yield from map(
            np.flatnonzero, ~(is_self_match | (estimates + error_bounds < thresholds))
        )


def _search_tile(query_table: pa.Table, corpus_table: pa.Table, k: int) -> pa.Table:
    query_ids, ids, scores = [], [], []
    if len(query_table) and len(corpus_table):
        queries = _QuantisedBlock(*query_table.to_pylist())
        corpus = _QuantisedBlock(*corpus_table.to_pylist())
        query_ids = queries.ids
        for query, candidates in zip(
            queries.vectors.astype(np.float64), _prune_candidates(queries, corpus, k)
        ):
            # Unlike matmul, cumsum guarantees identical scores for identical vectors.
            exact_scores = np.cumsum(corpus.vectors[candidates] * query, axis=1)[:, -1]
            top_k = np.lexsort((corpus.ids[candidates], -exact_scores))[:k]
            ids.append(corpus.ids[candidates[top_k]])
            scores.append(exact_scores[top_k])
    return pa.table(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "ids": pa.array(ids, pa.list_(pa.int64())),
            "scores": pa.array(scores, pa.list_(pa.float64())),
        }
    )


def _merge_top_k(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge the per-tile results using a heap of size `k`. Input must be grouped by query."""

    def iter_ranked_rows() -> Iterator[tuple[int, int, int, float]]:
        tile_results = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for query_id, query_results in groupby(tile_results, itemgetter(0)):
            entries = (
                (-score, vec_id)
                for _, ids, scores in query_results
                for vec_id, score in zip(ids, scores)
            )
            for rank, (negated_score, vec_id) in enumerate(
                heapq.nsmallest(k, entries), start=1
            ):
                yield query_id, rank, vec_id, -negated_score

    for rows in batched(iter_ranked_rows(), 10_000):
        yield pa.record_batch(list(zip(*rows)), schema=_RESULT_SCHEMA)

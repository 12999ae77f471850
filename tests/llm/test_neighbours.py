"""Test the block-wise nearest-neighbour search against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tallyhouse.llm import expected_sql, neighbours, queries
from tallyhouse.llm.neighbours import nearest_neighbours, quantise
from tests.llm.support import (
    assert_matches_sql,
    make_documents,
    with_conflicting_columns,
)
from tests.support import rows


def brute_force_neighbours(vectors, k):
    results = []
    for query_id, query in sorted(vectors.items()):
        ranked = sorted(
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in vectors.items()
            if query_id % 5 == 0 and vec_id != query_id and len(vector) == len(query)
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return results


@pytest.mark.parametrize("kind, block_values", [("float", 300), ("double", 10**6)])
def test_matches_brute_force_with_ties_mixed_scales_and_invalid_rows(
    spark, kind, block_values
):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(300, 12)) * 10.0 ** rng.integers(-3, 3, (300, 1))
    matrix[100:150] = matrix[7] * 1e4
    matrix[150:200] = matrix[8] * 1e4 + rng.normal(size=(50, 12)) * 1e-3
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    vectors |= {500: [1.0, 2.0], 501: [-1.0, 0.0], 505: [3.0]}
    invalid_vectors = [
        None,
        [],
        [0.0] * 12,
        *([1.0] * 11 + [x] for x in (None, math.nan, -math.inf)),
    ]
    input_rows = [*vectors.items(), (5, vectors[5]), (None, vectors[5])]
    input_rows += [(600 + 5 * n, vector) for n, vector in enumerate(invalid_vectors)]
    embeddings_df = with_conflicting_columns(
        make_documents(spark, input_rows, f"vec_id long, embedding array<{kind}>")
    )
    result_df = nearest_neighbours(
        embeddings_df.filter("vec_id % 5 = 0"), embeddings_df, 7, block_values
    )
    assert rows(result_df) == brute_force_neighbours(vectors, 7)


def test_bounds_prune_most_candidate_pairs():
    vectors = np.random.default_rng(4).normal(size=(2000, 64)).astype(np.float32)
    arrays = {"ids": np.arange(2000), "vectors": vectors, **quantise(vectors)}
    block = neighbours._QuantisedBlock(
        {"dimensions": 64} | {name: array.tobytes() for name, array in arrays.items()}
    )
    assert (
        20
        <= np.mean(
            [
                len(candidates)
                for candidates in neighbours._prune_candidates(block, block, 20)
            ]
        )
        < 60
    )


def test_empty_queries_or_corpus_return_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    non_empty_df = make_documents(spark, [(1, [1.0])], schema)
    empty_df = make_documents(spark, [], schema)
    assert (
        rows(nearest_neighbours(non_empty_df, empty_df))
        == rows(nearest_neighbours(empty_df, non_empty_df))
        == []
    )


def test_embedding_neighbours_query_has_full_recall(spark, sample):
    result_df = queries.embedding_neighbours(spark, sample)
    assert_matches_sql(result_df, expected_sql.EMBEDDING_NEIGHBOURS, sample)

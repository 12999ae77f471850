import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import expected_sql, queries
from tallyhouse.llm.lexical_search import InvertedIndex, TaskLimits, build_index, search
from tallyhouse.llm.postings import BM25Scorer, Shard, shard_lists
from tests.llm.support import (
    assert_matches_sql,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def terms(text):
    return [
        term.lower()
        for term in re.findall(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode())
    ]


def reference_search(corpus, items, count):
    docs = [
        (n, Counter(terms(text))) for n, text in corpus if n is not None and terms(text)
    ]
    total_length = sum(term_freq.total() for _, term_freq in docs)
    doc_freq = Counter(term for _, term_freq in docs for term in term_freq)
    results = Counter()
    for item_id, text in items:
        scored_docs, query_terms = [], Counter(terms(text))
        for doc_id, term_freq in docs:
            length_norm = 75 + 25 * term_freq.total() * len(docs) // total_length
            score = sum(
                query_terms[term]
                * math.floor(
                    1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))
                )
                * (
                    10**9
                    * term_freq[term]
                    // (1000 * term_freq[term] + 12 * length_norm)
                )
                for term in query_terms.keys() & term_freq.keys()
            )
            scored_docs += [(-score, doc_id)] * (score > 0)
        top_k = enumerate(sorted(scored_docs)[:count], 1)
        results.update(
            (item_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k
        )
    return results


def make_edge_case_corpus():
    rng = random.Random(6)
    corpus = [(3 * n - 50, generate_text(n, rng.randint(1, 120))) for n in range(300)]
    corpus += [(2**60 - n, "Kato MIRA; sen_lo") for n in range(40)]
    corpus += [
        (1000, None),
        (1001, ""),
        (1002, "?! --"),
        (1003, "Éa éa ÉA 😀x a\x00b 42"),
    ]
    corpus += [
        (None, "kato kato"),
        (1004, generate_text(1, 150_000)),
        corpus[5],
        corpus[5],
    ]
    return rng.sample(corpus, len(corpus))


def make_edge_case_items():
    items = [(n, generate_text(500 + n, 1 + n)) for n in range(30)]
    items += [
        (30, None),
        (31, ""),
        (32, "unheard"),
        (33, "kato mira mira mira SEN"),
        (34, "Éa 42"),
    ]
    return items + [
        (None, "😀x b"),
        (35, generate_text(2, 3000)),
        items[9],
        (9, "lo"),
        (36, generate_text(5, 9)),
    ]


@pytest.mark.parametrize(
    "sizes, count",
    [(TaskLimits(), 20), (TaskLimits(4000, 60_000, 900), 3)],
    ids=["default", "tiny"],
)
def test_ranking_matches_exhaustive_search_on_edge_cases(spark, sizes, count):
    corpus = make_edge_case_corpus()
    items = make_edge_case_items()
    items_df = with_conflicting_columns(make_documents(spark, items, ITEM_SCHEMA))
    index = build_index(
        with_conflicting_columns(make_documents(spark, corpus)), items_df, sizes=sizes
    )
    actual = search(index, items_df, count, sizes).collect()
    assert Counter(map(tuple, actual)) == reference_search(corpus, items, count)
    assert index.pairs.filter("joint[2] > 0").count() > 100


def test_saved_index_handles_queries_missing_from_query_log(spark, tmp_path):
    corpus = [(n, generate_text(n, 50)) for n in range(80)]
    items = make_edge_case_items()[:12]
    build_index(
        make_documents(spark, corpus),
        make_documents(spark, [], ITEM_SCHEMA),
        str(tmp_path),
    )
    result_df = search(
        InvertedIndex(spark, str(tmp_path)),
        make_documents(spark, items, ITEM_SCHEMA),
        5,
    )
    assert Counter(map(tuple, result_df.collect())) == reference_search(
        corpus, items, 5
    )


@pytest.mark.parametrize(
    "corpus", [[], [(1, "..."), (2, None)]], ids=["no rows", "no terms"]
)
def test_empty_index_returns_no_matches(spark, corpus):
    items_df = make_documents(spark, [(1, "a b")], ITEM_SCHEMA)
    assert (
        search(build_index(make_documents(spark, corpus), items_df), items_df).count()
        == 0
    )


def make_list_table(texts):
    total_length = sum(len(terms(text)) for text in texts)
    columns = shard_lists(
        np.arange(len(texts)), pa.array(texts), len(texts), total_length, BM25Scorer()
    )
    return pa.table(columns)


def test_joint_maxima_use_only_documents_with_both_terms():
    posting_lists = make_list_table(
        ["a a a a", "a a b c", "a b b b", "b c c c", "d d d d"]
    )
    tf1_score, tf2_score, tf3_score = (
        10**9 * tf // (1000 * tf + 1200) for tf in (1, 2, 3)
    )
    assert Shard(posting_lists).joint_maxima(
        [("a", "b"), ("b", "c"), ("a", "d"), ("a", "z")]
    ) == {
        ("a", "b"): (tf2_score, tf3_score, tf1_score + tf3_score),
        ("b", "c"): (tf1_score, tf3_score, tf1_score + tf3_score),
        ("a", "d"): (0, 0, 0),
    }


def test_pair_bounds_prune_more_than_single_term_bounds():
    posting_lists = make_list_table(["a x", "b x", "c x", "d x"] * 25 + ["a c"])
    pair_bounds = Shard(posting_lists).joint_maxima(
        [("a", "b"), ("b", "c"), ("c", "d")]
    )
    assert Shard(posting_lists, pair_bounds).best("abcd", [1] * 4, 1, floor=900_000)[
        0
    ].tolist() == [100]
    # Three terms would reach this score threshold, but the pair bounds show no document has three.
    baseline_shard = Shard(posting_lists)
    pair_shard = Shard(posting_lists, pair_bounds)
    for shard in (baseline_shard, pair_shard):
        assert shard.best("abcd", [1] * 4, 1, floor=1_000_000)[0].tolist() == []
    assert pair_shard.postings_read == 0 and baseline_shard.postings_read > 100


def test_benchmark_query_matches_reference_sql(spark, sample):
    result_df = queries.benchmark_matches(spark, sample)
    assert_matches_sql(result_df, expected_sql.BENCHMARK_MATCHES, sample)

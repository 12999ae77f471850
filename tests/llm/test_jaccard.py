"""Test the similarity join against a brute-force all-pairs comparison. Inline data is synthetic."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from tallyhouse.llm import queries
from tallyhouse.llm.jaccard import (
    Banding,
    band_hashes,
    find_core_members,
    drop_near_duplicates,
    similarity_classes,
    with_group_totals,
)
from tallyhouse.llm.rare_members import compute_blocking_keys
from tests.llm.support import make_documents, generate_text, with_conflicting_columns
from tests.support import rows


def brute_force_clusters(docs):
    shingles = {}
    for doc_id, text in docs:
        words = tuple((text or "").encode().split())
        shingles[doc_id] = {
            words[n : n + 5] for n in range(max(len(words) - 4, 1)) if words
        }
    degrees = dict.fromkeys(shingles, 0)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        if set_a and 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b)):
            if 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b)):
                degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingles
    )


def make_numbered_words(start, count):
    return " ".join(f"w{n}" for n in range(start, start + count))


@pytest.mark.parametrize("block_texts", [1024, 7], ids=["whole groups", "split groups"])
def test_each_similar_pair_is_counted_once(spark, block_texts):
    rng = random.Random(2)
    base_words = generate_text("base", 110).split()
    texts = [None, None, "", "", " \n", "one two", "one\ttwo", "one two three", "one"]
    texts += [
        generate_text("long", 40_000),
        generate_text("long", 39_000),
        *[generate_text("copy", 30)] * 25,
    ]
    # Pairs with Jaccard similarity exactly 0.8 and just below, then a chain with disjoint ends.
    texts += [
        make_numbered_words(0, 12),
        make_numbered_words(0, 14),
        make_numbered_words(100, 83),
        make_numbered_words(100, 103),
    ]
    texts += [make_numbered_words(1000 + 5 * n, 60) for n in range(15)]
    for _ in range(60):
        edit_positions = {
            rng.randrange(len(base_words)) for _ in range(rng.randint(0, 2))
        }
        texts.append(
            " ".join(
                "edit" if n in edit_positions else word
                for n, word in enumerate(base_words)
            )
        )
    docs = list(zip(rng.sample(range(-9, 900), len(texts)), texts))
    docs_df = with_conflicting_columns(
        make_documents(spark, docs + docs[-3:] + [(None, texts[-1])])
    )
    assert rows(
        similarity_classes(docs_df, block_texts=block_texts)
    ) == brute_force_clusters(docs)


def make_near_duplicates(count, num_words, max_edits, seed=0):
    """Yield copies of one text, each with at least one word replaced by a copy-specific token."""
    rng = random.Random(seed)
    for copy_id in range(count):
        edit_positions = rng.sample(range(num_words), rng.randint(1, max_edits))
        yield " ".join(
            f"edit{copy_id}" if n in edit_positions else f"w{n}"
            for n in range(num_words)
        )


def get_core_nodes(texts):
    node_ids = [*range(len(texts)), *range(7)]
    columns = {
        "node": node_ids,
        "leader": [0] * len(node_ids),
        "copies": [1] * len(node_ids),
        "votes": [i >= len(texts) for i in range(len(node_ids))],
        "text": [texts[node] for node in node_ids],
    }
    return find_core_members(pa.table(columns), 5, 0.8)["node"].to_pylist()


def test_core_includes_all_members_of_highly_similar_group():
    assert get_core_nodes(list(make_near_duplicates(300, 200, 1))) == list(range(300))


@pytest.mark.parametrize("words", [60, 94, 150, 300])
def test_core_members_are_pairwise_similar(words):
    texts = list(make_near_duplicates(150, words, 4, seed=words))
    core_nodes = get_core_nodes(texts)
    assert len(core_nodes) < len(texts)
    assert all(
        degree == len(core_nodes) - 1
        for *_, degree in brute_force_clusters((n, texts[n]) for n in core_nodes)
    )


def test_core_and_non_core_pairs_are_counted_once(spark):
    texts = list(make_near_duplicates(160, 200, 4))
    assert 20 < len(get_core_nodes(texts)) < 140
    docs = list(enumerate(texts + texts[:30] + texts[:5]))
    docs_df = make_documents(spark, docs + docs[:10])
    assert rows(similarity_classes(docs_df, block_texts=32)) == brute_force_clusters(
        docs
    )


def test_group_totals_spread_skewed_key_across_partitions(spark):
    # Disable broadcast joins and AQE so that only the join keys can distribute the skewed group.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    nodes_df = session.range(40_000).selectExpr(
        "id AS node", "if(id < 30000, 0, id div 2) AS leader"
    )
    totals_df = with_group_totals(
        nodes_df, "leader", texts="count(*)", root="min(node)"
    )
    actual = rows(totals_df, "node", "texts", "root", "spark_partition_id()")
    expected = [
        (n, 30_000, 0) if n < 30_000 else (n, 2, n - n % 2) for n in range(40_000)
    ]
    assert [row[:3] for row in actual] == expected
    partition_sizes = np.bincount([row[3] for row in actual])
    assert (
        len(partition_sizes) > 1
        and partition_sizes.max() < 1.5 * partition_sizes.mean()
    )


@pytest.fixture
def seen(spark, monkeypatch):
    """Return an accumulator counting the rows passed to the core and tile `applyInArrow` UDFs."""
    row_count = spark.sparkContext.accumulator(0)
    original_apply = GroupedData.applyInArrow

    def apply_with_row_count(grouped_data, func, schema):
        def count_and_call(group):
            row_count.add(len(group))
            return func(group)

        return original_apply(grouped_data, count_and_call, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_with_row_count)
    return row_count


def test_rows_are_deduplicated_before_tile_comparison(spark, seen):
    docs = [(1, make_numbered_words(0, 50))] * 500 + [(2, make_numbered_words(0, 51))]
    assert rows(similarity_classes(make_documents(spark, docs))) == [
        (1, 1, 1),
        (2, 1, 1),
    ]
    assert seen.value == 2


def test_texts_that_only_share_a_template_are_not_compared(spark, seen):
    pages = [
        f"{make_numbered_words(0, 100)} {generate_text(n, 35)}" for n in range(400)
    ]
    docs = list(enumerate(pages + [f"{page} end" for page in pages[:20]]))
    assert rows(
        similarity_classes(make_documents(spark, docs), block_texts=8)
    ) == brute_force_clusters(docs)
    assert seen.value < 2 * len(docs)


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)], ids=str
)
def test_similar_sets_always_share_a_blocking_key(spark, threshold):
    rng = random.Random(6)
    weights = [0.7**n for n in range(30)]
    sets = [
        set(rng.choices(range(30), weights, k=rng.randint(1, 40))) for _ in range(200)
    ]
    sets += (
        [members | {100 + n} for n, members in enumerate(sets[:50])]
        + sets[50:90]
        + [{998, 999}]
    )
    sets_df = make_documents(
        spark, enumerate(map(list, sets)), "node long, members array<long>"
    )
    keys_by_node = {
        row.node: row for row in compute_blocking_keys(sets_df, threshold, 40).collect()
    }
    assert len(sets) - 1 not in keys_by_node
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        if len(set_a & set_b) >= threshold * len(set_a | set_b):
            both_frequent = (
                keys_by_node[a].mostly_frequent and keys_by_node[b].mostly_frequent
            )
            assert both_frequent or set(keys_by_node[a].rare) & set(
                keys_by_node[b].rare
            )


def test_near_duplicate_query_matches_brute_force(spark, sample):
    docs = rows(queries.read_table(spark, sample), "doc_id", "text")
    assert rows(queries.near_duplicate_classes(spark, sample)) == brute_force_clusters(
        docs
    )


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    docs = [
        (3, make_numbered_words(0, 50)),
        (2, make_numbered_words(0, 51)),
        (2, make_numbered_words(0, 51)),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*docs, (5, "a"), (5, "b"), (None, "c")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text", "row") == [
        (2, make_numbered_words(0, 51), "mine"),
        (4, None, "mine"),
        (5, "b", "mine"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert rows(similarity_classes(make_documents(spark, []))) == []


def test_banding_uses_longest_bands_that_meet_target_recall():
    assert Banding.for_recall(0.8, 0.9999) == Banding(bands=40, rows=7)
    assert Banding.for_recall(1, 0.99).bands == 1
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.001, 0.9999)


def test_band_collision_rate_at_threshold_matches_theory():
    banding = Banding(bands=40, rows=7)
    texts = [
        make_numbered_words(200 * pair, num_words)
        for pair in range(1000)
        for num_words in (84, 104)
    ]
    bands = np.array(band_hashes(pa.array(texts), 5, banding).to_pylist())
    collisions = bands[::2] == bands[1::2]
    assert collisions.mean() == pytest.approx(0.8**7, abs=0.01)
    assert collisions[:, :5].any(axis=1).mean() == pytest.approx(
        Banding(5, 7).recall(0.8), abs=0.05
    )
    assert collisions.any(axis=1).mean() >= 0.998

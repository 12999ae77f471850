import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tallyhouse.llm.mixing import apply_mix_plan, plan_mix
from tallyhouse.llm.queries import read_table, source_mix
from tests.llm.support import make_documents, generate_text, with_conflicting_columns
from tests.support import rows

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def count_words(text):
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def make_weights_df(spark, weights):
    return make_documents(spark, weights.items(), "source string, weight double")


def reference_targets(sizes, weights, share=1, epochs=3):
    targets = dict.fromkeys(sizes, 0)
    remaining_budget, active_sources = Fraction(share) * sum(sizes.values()), {
        s for s in sizes if weights.get(s)
    }
    while active_sources:
        total_weight = sum(Fraction(weights[source]) for source in active_sources)
        targets |= {
            source: remaining_budget * Fraction(weights[source]) / total_weight
            for source in active_sources
        }
        capped = {
            s: epochs * sizes[s]
            for s in active_sources
            if targets[s] > epochs * sizes[s]
        }
        if not capped:
            break
        targets, remaining_budget, active_sources = (
            targets | capped,
            remaining_budget - sum(capped.values()),
            active_sources - set(capped),
        )
    return targets


def assert_matches_sequential_sampling(plan, targets):
    """Assert that the plan matches cycling through each source in key order up to its budget."""
    for source, target in targets.items():
        source_rows = sorted(
            (r for r in plan if r.source == source), key=lambda r: (r.key, -r.taken)
        )
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows), rel=1e-12
        )
        remaining_budget = int(target + Fraction(1, 2))
        expected_counts = [0] * len(source_rows)
        while remaining_budget:
            for i, row in enumerate(source_rows):
                expected_counts[i] += (num_words := min(remaining_budget, row.size))
                remaining_budget -= num_words
        assert [row.taken for row in source_rows] == expected_counts


def make_edge_case_corpus():
    rng = random.Random(5)
    sources = ["hot"] * 20 + ["web"] * 6 + [None, None, "", "unweighed"]
    docs = [
        (n, generate_text(n, rng.randint(0, 40)), rng.choice(sources))
        for n in range(400)
    ]
    docs += [(400, None, "web"), (401, " \t\n", "blank"), (402, "one word two", "tiny")]
    docs += [
        (None, "no id here", "web"),
        (7, "a second text", "hot"),
        (403, "x " * 20_000, "hot"),
    ]
    return docs + [(404, "the  same\trow again ", "copies")] * 3000


@pytest.mark.parametrize("share, epochs", [(1, 3), (0.25, 1), (9, 2)])
def test_each_source_is_sampled_to_exact_budget(spark, share, epochs):
    corpus, sizes = make_edge_case_corpus(), Counter()
    for _, text, source in corpus:
        sizes[source] += count_words(text)
    weights = {
        "hot": 1.0,
        "web": 0.5,
        None: 0.2,
        "": 2.0,
        "blank": 1.0,
        "tiny": 3.0,
        "copies": 0.7,
    }
    docs_df = with_conflicting_columns(
        make_documents(spark, corpus, SOURCE_DOCUMENT_SCHEMA)
    )
    plan = plan_mix(
        docs_df, make_weights_df(spark, weights | {"absent": 5.0}), share, epochs
    ).collect()
    actual = Counter((row.doc_id, row.size, row.source_size) for row in plan)
    assert actual == Counter(
        (n, count_words(text), sizes[source]) for n, text, source in corpus
    )
    assert_matches_sequential_sampling(
        plan, reference_targets(sizes, weights, share, epochs)
    )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents(spark, make_edge_case_corpus(), SOURCE_DOCUMENT_SCHEMA)
    weights_df = make_weights_df(spark, {"hot": 1.0, "web": 1.0})
    baseline = rows(plan_mix(docs_df, weights_df, 0.2), "doc_id", "taken")
    repartitioned_plan_df = plan_mix(
        docs_df.repartition(5), weights_df, 0.2, range_rows=2
    )
    assert rows(repartitioned_plan_df, "doc_id", "taken") == baseline
    assert (
        rows(plan_mix(docs_df, weights_df, 0.2, seed=1), "doc_id", "taken") != baseline
    )


def test_mixed_output_matches_planned_word_counts(spark):
    corpus = make_edge_case_corpus()
    docs_df = with_conflicting_columns(
        make_documents(spark, corpus, SOURCE_DOCUMENT_SCHEMA)
    )
    plan_df = plan_mix(
        docs_df,
        make_weights_df(spark, {"hot": 1.0, "web": 0.2, None: 1.0, "copies": 0.9}),
    )
    mixed_rows = apply_mix_plan(docs_df, plan_df).collect()
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += count_words(row.text)
    budgets_df = plan_df.filter("target > 0").selectExpr(
        "source", "bigint(round(target))"
    )
    assert word_counts == dict(budgets_df.distinct().collect())
    truncated_docs = {(row.doc_id, row.text, row.source) for row in mixed_rows} - set(
        corpus
    )
    assert 1 <= len(truncated_docs) == len({source for _, _, source in truncated_docs})
    for doc_id, prefix, _ in truncated_docs:
        assert any(n == doc_id and text.startswith(prefix) for n, text, _ in corpus)
    assert {row.epoch for row in mixed_rows} == {0, 1, 2}


def test_very_long_text_is_counted_and_truncated(spark):
    docs_df = make_documents(
        spark, [(1, "word " * 400_000, "a")], SOURCE_DOCUMENT_SCHEMA
    )
    plan_df = plan_mix(docs_df, make_weights_df(spark, {"a": 1.0}), 1.5)
    assert rows(apply_mix_plan(docs_df, plan_df), "epoch", "length(text)") == [
        (0, 2e6),
        (1, 1e6 - 1),
    ]


def test_handles_empty_documents_and_weights(spark):
    empty_weights_df = make_weights_df(spark, {})
    assert (
        plan_mix(
            make_documents(spark, [], SOURCE_DOCUMENT_SCHEMA), empty_weights_df
        ).count()
        == 0
    )
    assert rows(
        plan_mix(
            make_documents(spark, [(1, "a", "s")], SOURCE_DOCUMENT_SCHEMA),
            empty_weights_df,
        ),
        "taken",
    ) == [(0,)]


def test_source_mix_meets_targets_on_sample_corpus(spark, sample):
    docs = read_table(spark, sample).collect()
    sizes = Counter()
    sampled_words = Counter()
    for doc in docs:
        sizes[doc.source] += count_words(doc.text)
    targets = reference_targets(
        sizes, {s: i % 3 + 1 for i, s in enumerate(sorted(sizes))}
    )
    plan_by_doc_id = {row.doc_id: row for row in source_mix(spark, sample).collect()}
    for doc in docs:
        row = plan_by_doc_id.pop(doc.doc_id)
        assert row.target == pytest.approx(float(targets[doc.source]))
        assert row.taken <= 3 * row.size == 3 * count_words(doc.text)
        sampled_words[doc.source] += row.taken
    assert not plan_by_doc_id and all(
        abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes
    )

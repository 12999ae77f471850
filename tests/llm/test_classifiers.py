"""Test the quality, toxicity and language classifiers on unseen text. Inline data is synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import sample_labelled_docs
from tallyhouse.llm.languages import identify_languages, train_language_dictionaries
from tallyhouse.llm.logistic import LinearModel, fit_logistic, sigmoid
from tallyhouse.llm.quality import (
    Condition,
    RuleEnsemble,
    score_quality,
    train_quality_rules,
)
from tallyhouse.llm.text_statistics import text_statistics
from tallyhouse.llm.toxicity import (
    SEED_WORDS,
    ClassifierChain,
    fit_classifier_chain,
    score_toxicity,
    train_toxicity_chain,
)
from tests.llm.support import make_documents, generate_text, with_conflicting_columns
from tests.support import explain_plan, rows

EDGE_CASE_ROWS = [
    (1000, None),
    (1001, ""),
    (1002, " \n"),
    (None, "no id"),
    (1003, "a"),
    (1003, "a"),
]
OTHER_SYLLABLES = ("sch", "ung", "ber", "zu", "heit", "ä", "pf", "ich")


def collect_holdout_labels(spark, dataset_dir, scores_df, label_col):
    labelled_df = scores_df.filter("held_out").join(
        queries.read_table(spark, dataset_dir, "labels"), "doc_id"
    )
    return np.array(rows(labelled_df, label_col, "predicted")).T


def test_lasso_fit_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 40)) < 0.3
    labels = (
        rng.random(2000) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    ) * 1.0
    model = fit_logistic(features, labels, lasso=30)
    gradient = (model.probabilities(features) - labels) @ features
    assert np.flatnonzero(model.weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-30, 30], abs=0.1)
        and abs(gradient[2:]).max() <= 30
    )


def test_sample_respects_limit_and_skips_missing_labels_or_documents(spark):
    docs_df = make_documents(
        spark, [(n, str(n)) for n in range(20)] + [(0, None), (None, "x")]
    )
    label_rows = [(n, 1) for n in range(2, 60)] + [(0, 0), (0, 1), (1, None), (None, 1)]
    labels_df = make_documents(spark, label_rows, "doc_id long, good int")
    assert sample_labelled_docs(docs_df, labels_df, ["good"], 5).count() == 5
    full_sample_df = sample_labelled_docs(docs_df, labels_df, ["good"], 100)
    assert rows(full_sample_df) == [(n, [True], str(n)) for n in range(20) if n != 1]


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = make_documents(spark, [(1, "Éa b b\n\n1 #.\nÉa b b\n"), (2, "")])
    stats_df = docs_df.select("doc_id", text_statistics(F.col("text")))
    (_, stats), (_, empty_stats) = sorted(stats_df.collect())
    char_ratios = [count / 20 for count in (6, 2, 1, 9, 1, 1)]
    word_stats = [8, 13 / 8, 1, 4 / 8, 4 / 8, 2 / 8, 1 / 8]
    assert list(stats) == pytest.approx([*char_ratios, *word_stats, 8 / 3, 1 / 3])
    assert set(empty_stats) == {0}


def test_rules_compile_to_weighted_sum(spark):
    is_long = Condition("word_count", True, 2.0)
    is_mostly_upper = Condition("capital_share", True, 0.5)
    model = RuleEnsemble(-1.0, [((is_long,), 3.0), ((is_long, is_mostly_upper), -4.0)])
    scored_df = score_quality(
        make_documents(spark, enumerate(["a b", "a b c", "AA BB CC"])), model
    )
    _, scores, predicted = zip(*rows(scored_df, "doc_id", "score", "predicted"))
    assert scores == pytest.approx(sigmoid(np.array([-1, 2, -2]))) and predicted == (
        0,
        1,
        0,
    )


def test_small_rule_ensemble_classifies_quality_and_handles_edge_cases(spark):
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " ### ")]
    docs = [(n, transforms[n % 4](generate_text(n, 30 + n))) for n in range(200)]
    docs += [*EDGE_CASE_ROWS, (2000, generate_text("long", 200_000).upper())]
    labels_df = make_documents(
        spark, [(n, n % 4 < 2) for n in range(150)], "doc_id long, quality boolean"
    )
    docs_df = with_conflicting_columns(make_documents(spark, docs))
    model = train_quality_rules(docs_df, labels_df)
    assert 1 <= len(model.rules) <= 15
    assert model == train_quality_rules(docs_df.repartition(3), labels_df)
    scored_rows = rows(score_quality(docs_df, model), "doc_id", "score", "predicted")
    assert len(scored_rows) == len(docs) and all(
        0 <= score <= 1 for _, score, _ in scored_rows
    )
    predicted = {doc_id: label for doc_id, _, label in scored_rows}
    assert (
        all(predicted[n] == (n % 4 < 2) for n in range(150, 200))
        and not predicted[2000]
    )


def test_quality_on_held_out_documents(spark, sample):
    scores_df = queries.quality_scores(spark, sample)
    labels, predicted = collect_holdout_labels(spark, sample, scores_df, "quality")
    assert (
        predicted[labels == 1].mean() >= 0.97 and predicted[labels == 0].mean() <= 0.1
    )


def test_chain_passes_probabilities_to_downstream_classifiers(spark):
    first_model = LinearModel(-1.0, np.array([2, 0.5]))
    second_model = LinearModel(-2.0, np.array([0, 1, 3.0]))
    chain = ClassifierChain(
        ["rude", "blarg*"], {"first one": first_model, "second": second_model}
    )
    docs_df = make_documents(spark, [(1, "RUDE, rude: blargs blarged"), (2, None)])
    scored_df = score_toxicity(with_conflicting_columns(docs_df), chain)
    first_probs = sigmoid(np.array([2.0, -1.0]))
    second_probs = sigmoid(np.array([0.0, -2.0]) + 3 * first_probs)
    actual = rows(
        scored_df, "doc_id", "probabilities.`first one`", "score", "predicted"
    )
    assert np.array(actual) == pytest.approx(
        np.array([[1, 2], first_probs, second_probs, [1, 0]]).T
    )
    assert "Python" not in explain_plan(scored_df)


def test_overfitted_classifier_does_not_leak_labels_downstream():
    random_labels = (np.random.default_rng(1).random(90) < 0.5) * 1.0
    first_model, second_model = fit_classifier_chain(
        np.eye(90, dtype=np.float32), np.column_stack([random_labels, random_labels]), 3
    )
    assert ((first_model.probabilities(np.eye(90)) > 0.5) == random_labels).all()
    assert second_model.weights[-1] < 0.5


def test_labelled_categories_are_learned_and_detected_at_any_position(spark):
    # Placeholder words represent the two toxicity categories.
    rng = random.Random(5)
    label_rows = [(n, rng.random() < 0.25, rng.random() < 0.25) for n in range(300)]
    docs = [
        (n, f"{generate_text(n, 25)} {'Zorg ' * is_insult}{'blatt' * is_threat}")
        for n, is_insult, is_threat in label_rows
    ]
    docs += [*EDGE_CASE_ROWS, (2000, generate_text("long", 100_000) + " blatt")]
    docs_df = with_conflicting_columns(make_documents(spark, docs))
    labels_df = make_documents(
        spark, label_rows[:240], "doc_id long, insult boolean, threat boolean"
    )
    scored_df = score_toxicity(
        docs_df, train_toxicity_chain(docs_df, labels_df, ["insult", "threat"])
    )
    actual = rows(scored_df, "doc_id", "probabilities.insult > 0.5", "predicted = 1")
    assert len(actual) == len(docs)
    assert {*label_rows[240:], (2000, False, True), (1000, False, False)} <= set(actual)


def test_training_deduplicates_long_toxic_text(spark):
    # All texts are synthetic; placeholder words represent toxic terms.
    docs = [
        (n, generate_text(n, 25) + f" zx{n // 8 % 10}" * (n % 8 == 0))
        for n in range(1200)
    ]
    base_labels = [(n, n % 8 == 0) for n in range(1000)]
    long_text = generate_text("long", 1500) + " zx0"

    def train_with_copies(copies):
        docs_df = make_documents(spark, docs + list(enumerate(copies, 2000)))
        # One copy is mislabelled; the majority vote overrides its label.
        label_rows = base_labels + [(2000 + n, n != 7) for n in range(len(copies))]
        return train_toxicity_chain(
            docs_df, make_documents(spark, label_rows, "doc_id long, toxic boolean")
        )

    chain = train_with_copies([long_text] * 100 + [f" {long_text.upper()}!"] * 20)
    scored_df = score_toxicity(make_documents(spark, docs[1000:]), chain)
    assert rows(scored_df.filter("predicted = 1"), "doc_id") == [
        (n,) for n in range(1000, 1200, 8)
    ]
    single_copy_chain = train_with_copies([long_text])
    assert chain.terms == single_copy_chain.terms
    assert np.array_equal(
        np.append(*chain.links["toxic"]), np.append(*single_copy_chain.links["toxic"])
    )


def test_all_predictive_terms_are_selected_and_scored(spark):
    # Each of the 700 placeholder toxic words appears in eight toxic texts, with one other word.
    toxic_words = [f"é{n}" for n in range(700)]
    toxic_texts = [f"{word} a{n}" for word in toxic_words for n in range(8)]
    texts = [*toxic_texts, *(f"{n:x} a{n % 8}" for n in range(10_000))]
    docs_df = make_documents(spark, enumerate(texts))
    labels_df = docs_df.selectExpr("doc_id", f"doc_id < {len(toxic_texts)} AS toxic")
    chain = train_toxicity_chain(docs_df, labels_df)
    assert set(toxic_words) <= set(chain.terms)
    scored_df = score_toxicity(
        make_documents(spark, enumerate([*toxic_words, "a1 harmless"])), chain
    )
    assert rows(scored_df.filter("predicted = 0"), "text") == [("a1 harmless",)]


def test_toxicity_on_held_out_documents(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    scores_df = queries.toxicity_scores(spark, dataset_dir)
    labels, predicted = collect_holdout_labels(spark, dataset_dir, scores_df, "toxic")
    assert (
        predicted[labels == 1].mean() >= 0.8 and predicted[labels == 0].mean() <= 0.01
    )


def test_toxicity_is_detected_when_padded_with_clean_text(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    docs_df, labels_df = (
        queries.read_table(spark, dataset_dir, name) for name in ("documents", "labels")
    )
    chain = train_toxicity_chain(
        docs_df, labels_df.filter("doc_id % 4 != 1"), seed_words=SEED_WORDS
    )
    holdout_rows = rows(
        docs_df.join(labels_df.filter("doc_id % 4 = 1"), "doc_id"), "toxic", "text"
    )
    clean_texts = [text for toxic, text in holdout_rows if not toxic]
    rng = random.Random(8)
    eval_rows = [row for row in holdout_rows if row[0]] + [
        (0, text) for text in rng.sample(clean_texts, 300)
    ]
    padded_rows = [
        (num_added, toxic, "\n".join([text, *rng.sample(clean_texts, num_added)]))
        for num_added in (0, 5, 20)
        for toxic, text in eval_rows
    ]
    padded_df = spark.createDataFrame(padded_rows, "added int, toxic int, text string")
    scored_df = score_toxicity(padded_df, chain)
    positive_rates = {
        row[:2]: row[2]
        for row in rows(scored_df.groupBy("added", "toxic").avg("predicted"))
    }
    for num_added in (0, 5, 20):
        assert positive_rates[num_added, 1] >= positive_rates[0, 1] - 0.05 >= 0.8
        assert positive_rates[num_added, 0] / (num_added + 1) <= 0.01


def test_toxicity_scores_match_per_passage_reference(spark):
    rng = np.random.default_rng(3)
    texts = [generate_text(n, 70 * n) for n in range(8)]
    terms = ["ka", "to", "mira", "senlo", "senlo*", "katom*", "vé"]
    models = {
        name: LinearModel(-1.0, rng.normal(size=7 + n)) for n, name in enumerate("abc")
    }
    expected = np.zeros((len(texts), 3))
    for max_probs, text in zip(expected, texts):
        words = [word.strip(".,") for word in text.split()]
        for start in range(0, len(words) or 1, 128):
            passage_words = set(words[start : start + 128])
            passage_terms = [
                *passage_words,
                *(word[:5] + "*" for word in passage_words if len(word) >= 5),
            ]
            features = list(map(passage_terms.count, terms))
            for bias, weights in models.values():
                features.append(1 / (1 + np.exp(-bias - weights @ features)))
            max_probs[:] = np.maximum(max_probs, features[-3:])
    scored_df = score_toxicity(
        make_documents(spark, enumerate(texts)), ClassifierChain(terms, models)
    )
    assert np.array(rows(scored_df, "doc_id", "probabilities.*"))[
        :, 1:
    ] == pytest.approx(expected)


def test_identifies_languages_and_rejects_low_confidence_texts(spark):
    train_rows = [(generate_text(n, 60), "aa") for n in range(40)] + [
        (None, "cc"),
        ("123", "cc"),
        ("x", None),
    ]
    train_rows += [(generate_text(n, 60, OTHER_SYLLABLES), "bb") for n in range(40)]
    dictionaries = train_language_dictionaries(
        make_documents(spark, train_rows, "text string, lang string")
    )
    assert list(dictionaries) == ["aa", "bb"]

    mostly_bb_text = generate_text("start", 300) + generate_text(
        "rest", 100_000, OTHER_SYLLABLES
    )
    texts = [
        generate_text("new", 30).upper(),
        mostly_bb_text,
        None,
        "",
        "12 … 😀",
        "язык неизвестен " * 9,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*enumerate(texts), (0, texts[0])])
    )
    result_df = identify_languages(docs_df, dictionaries)
    assert rows(
        result_df, "doc_id", "lang_pred", "rejected", "score BETWEEN 0.05 AND 1"
    ) == [
        *[(0, "aa", False, True)] * 2,
        (1, "bb", False, True),
        *((n, "und", True, False) for n in (2, 3, 4)),
        (5, "aa", True, False),
    ]
    tied_df = identify_languages(docs_df, dict.fromkeys(["y", "x"], dictionaries["aa"]))
    assert rows(tied_df.filter("doc_id = 0"), "lang_pred", "score", "rejected")[0] == (
        "x",
        0,
        True,
    )


def test_dictionaries_keep_whole_texts_up_to_size_limit(spark):
    texts = [f"start {generate_text(n, 200)} finish" for n in range(30)]
    train_rows = [
        *((text, "aa") for text in texts * 2),
        ("x" * 50_000, "aa"),
        ("y" * 50_000, "bb"),
    ]
    dictionaries = train_language_dictionaries(
        make_documents(spark, train_rows, "text string, lang string"), 48_000
    )
    assert (
        dictionaries["aa"].count(b"start")
        == dictionaries["aa"].count(b"finish")
        in (29, 30)
    )
    assert dictionaries["bb"].strip() == b"y" * 48_000


def test_language_on_held_out_documents(spark, sample):
    predictions_df = queries.predicted_languages(spark, sample).filter("held_out")
    labelled_df = predictions_df.join(queries.read_table(spark, sample), "doc_id")
    ((accuracy, rejection_rate),) = rows(
        labelled_df, "avg(int(lang = lang_pred))", "avg(int(rejected))"
    )
    assert accuracy >= 0.98 and rejection_rate <= 0.02


def test_empty_training_data_gives_neutral_scores(spark):
    empty_df = make_documents(
        spark, [], "doc_id long, text string, lang string, quality int, toxic int"
    )
    scorers = [
        (score_quality, train_quality_rules(empty_df, empty_df), 0.5),
        (
            score_toxicity,
            train_toxicity_chain(empty_df, empty_df, seed_words={"rude": ["x"]}),
            0.5,
        ),
        (identify_languages, train_language_dictionaries(empty_df), 0.0),
    ]
    for score_fn, model, neutral_score in scorers:
        assert rows(
            score_fn(make_documents(spark, [(1, "some text")]), model), "score"
        ) == [(neutral_score,)]
        assert score_fn(empty_df, model).collect() == []

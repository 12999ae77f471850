"""Compare operators with Python reference implementations. All small texts are synthetic."""

import math
import random
import re
import string
from hashlib import sha256

import pytest
import zstandard
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.languages import identify_languages
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.packing import HarmonicPacker
from tallyhouse.llm.quality import RuleEnsemble, score_quality, train_quality_rules
from tallyhouse.llm.text_statistics import text_statistics
from tests.llm.support import make_documents, generate_text
from tests.support import rows


def test_quality_score_is_sigmoid_of_matching_rule_weights(spark, sample):
    docs = queries.read_table(spark, sample)
    model = train_quality_rules(docs, queries.read_table(spark, sample, "labels"))
    scored_df = score_quality(docs, model).select(
        "score", "predicted", text_statistics(F.col("text"))
    )
    for score, predicted, features in scored_df.collect():
        margin = model.bias + sum(
            weight
            for rule, weight in model.rules
            if all(
                (features[name] > threshold) == is_above
                for name, is_above, threshold in rule
            )
        )
        assert score == pytest.approx(1 / (1 + math.exp(-margin))) and predicted == (
            score >= 0.7
        )


def test_quality_threshold_is_inclusive(spark):
    doc = make_documents(spark, [(1, "a")])
    bias = math.log(7 / 3) - 6e-16
    predictions = set()
    for step in range(5):
        scored_df = score_quality(doc, RuleEnsemble(bias + 3e-16 * step, []))
        predictions.update(rows(scored_df, "score", "predicted"))
    assert (0.7, 1) in predictions and min(predictions)[1] == 0


def test_predicts_language_with_smallest_compressed_size(spark):
    syllables = {
        "aa": ("ka", "to", "mi"),
        "bb": ("sch", "ung", "zu"),
        "cc": ("ka", "zu", "é"),
    }
    dictionaries = {
        lang: generate_text(lang, 3000, vocab).encode()
        for lang, vocab in syllables.items()
    }
    texts = [
        generate_text(n, 80 + 10 * n, vocab)
        for n, vocab in enumerate([*syllables.values()] * 3)
    ]

    def compressed_size(text, lang):
        normalized = re.sub(f"[{re.escape(string.punctuation)}]", "", text).replace(
            "\n", " "
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionaries[lang], zstandard.DICT_TYPE_RAWCONTENT
        )
        return len(zstandard.ZstdCompressor(6, zstd_dict).compress(normalized.encode()))

    result_df = identify_languages(
        make_documents(spark, enumerate(texts)), dictionaries
    )
    expected = [
        min(dictionaries, key=lambda lang: compressed_size(text, lang))
        for text in texts
    ]
    assert rows(result_df, "doc_id", "lang_pred") == list(enumerate(expected))
    assert expected == [*syllables] * 3


def test_packing_without_splits_matches_reference_harmonic_algorithm():
    lengths = random.Random(7).choices(range(86, 1025), k=2000)
    open_bins, closed_bins = {}, []
    for doc, length in enumerate(lengths):
        k = next(k for k in range(1, 12) if 1024 / (k + 1) < length <= 1024 / k)
        open_bins.setdefault(k, []).append((doc, 0, length))
        if len(open_bins[k]) == k:
            closed_bins.append(tuple(open_bins.pop(k)))
    actual = list(HarmonicPacker(max_padding=1).sequences(lengths))
    assert sorted(actual[: len(closed_bins)]) == sorted(closed_bins)


def test_passage_digests_match_brute_force_search(spark, sample):
    seen, expected = set(), []
    for doc_id, text in rows(queries.read_table(spark, sample), "doc_id", "text"):
        words = (text or "").encode().split()
        windows = [b" ".join(words[n : n + 50]) for n in range(len(words) - 49)]
        removed_indices = {
            n + i
            for n, window in enumerate(windows)
            if window in seen
            for i in range(50)
        }
        kept_text = b" ".join(
            word for n, word in enumerate(words) if n not in removed_indices
        )
        expected.append(
            (doc_id, len(words), len(removed_indices), sha256(kept_text).hexdigest())
        )
        seen.update(windows)
    assert rows(queries.repeated_passages(spark, sample)) == expected


def test_nearest_neighbours_uses_max_vector_for_duplicate_id(spark):
    vectors = [(1, [1.0, 1.0]), (2, [0.0, 9.0]), (2, [2.0, 0.0]), (3, [1.5, 1.5])]
    vectors_df = make_documents(spark, vectors, "vec_id long, embedding array<double>")
    result_df = nearest_neighbours(vectors_df.filter("vec_id = 1"), vectors_df)
    assert rows(result_df) == [(1, 1, 3, 3.0), (1, 2, 2, 2.0)]

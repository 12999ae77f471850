"""Multi-label toxicity classification with a classifier chain of linear models.

Each classifier's features are a passage's predictive terms and the probabilities of all earlier
categories (Read et al., "Classifier chains for multi-label classification", 2011). Training uses
out-of-fold probabilities, so earlier classifiers are weighted by how well they generalize. A
document takes the maximum score of its passages, so surrounding benign text cannot dilute abuse.
Scoring runs as a single Spark expression.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal, named_struct
from tallyhouse.llm.corpus import (
    TEXT,
    sample_labelled_docs,
    configure_arrow_batch_size,
    stored,
)
from tallyhouse.llm.logistic import LinearModel, sigmoid
from tallyhouse.llm.sparse_logistic import SparseMatrix, fit_sparse_logistic
from tallyhouse.llm.texts import whole
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.session import temporary_folder

_STEM_LENGTH = 5
_PASSAGE_WORDS = 128
_WORDS_EXPR = rf"array_remove(split(lower({TEXT}), r'[^\p{{L}}\p{{M}}\p{{N}}]+'), '')"
_TERMS_EXPR = f"""flatten(transform(array_distinct(slice(words, first, {_PASSAGE_WORDS})), word -> if(
    length(word) < {_STEM_LENGTH}, array(word), array(word, left(word, {_STEM_LENGTH}) || '*')
)))"""
"""Each distinct word and its stem. Stems generalize to word forms not seen in training."""
_PASSAGE_TERMS_SQL = f"""transform(array({_WORDS_EXPR}), words ->
    transform(sequence(1, greatest(size(words), 1), {_PASSAGE_WORDS}), first -> {_TERMS_EXPR}))[0]"""
"""The terms in each passage of a document. Empty text yields one passage with no terms."""

# Common abusive English words by category. Only used to categorize texts already labelled toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "worthless",
    ),
}


@dataclass(frozen=True)
class ClassifierChain:
    terms: Sequence[str]
    links: Mapping[str, LinearModel]
    """Models by category, in chain order. Weights cover the terms, then earlier models' outputs."""

    @property
    def expression(self) -> str:
        """Spark SQL that computes a struct of category probabilities from the `text` column."""
        models_sql = _json_literal(
            [
                {"bias": model.bias, "weights": model.weights.tolist()}
                for model in self.links.values()
            ],
            "array<struct<bias: double, weights: array<double>>>",
        )
        term_margin = (
            "aggregate(found, link.bias, (total, term) -> total + link.weights[term])"
        )
        chain_contributions = (
            f"transform(earlier, (p, n) -> p * link.weights[{len(self.terms)} + n])"
        )
        margin = f"aggregate({chain_contributions}, {term_margin}, (total, part) -> total + part)"
        passage_probs = f"""aggregate(
            {models_sql},
            cast(array() AS array<double>),
            (earlier, link) -> concat(earlier, array(1 / (1 + exp(-{margin})))))"""
        return f"""aggregate(
            {_term_indices_sql(_PASSAGE_TERMS_SQL, self.terms)},
            array_repeat(0D, {len(self.links)}),
            (worst, found) -> zip_with(worst, {passage_probs}, (one, other) -> greatest(one, other)),
            worst -> {named_struct({name: f"worst[{i}]" for i, name in enumerate(self.links)})})"""


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, Sequence[str]] | None = None,
    max_rows: int = 20_000,
    num_folds: int = 3,
) -> ClassifierChain:
    """Train a classifier chain on the binary `categories` columns of `labels`, in that order.

    If the labels do not distinguish types of abuse, `seed_words` prepends weakly labelled
    categories: an example is positive if it has any label and one of the category's seed words.

    Spark selects the words and stems that predict any category from at most `max_rows` documents
    (see `sample_labelled_docs`), and only their counts are collected for fitting. Texts with the
    same words are deduplicated into one example, keeping the labels that at least half of them
    have. With no training examples, every probability is 0.5.
    """
    seed_words = seed_words or {}
    all_categories = [*seed_words, *categories]
    if (
        len(set(all_categories)) < len(all_categories)
        or not categories
        or num_folds < 2
    ):
        raise ValueError(
            "a chain needs labelled, distinct categories and at least two folds"
        )
    configure_arrow_batch_size(docs.sparkSession)
    sample = sample_labelled_docs(docs, labels, categories, max_rows)
    seed_labels_sql = ", ".join(
        f"array_contains(labels, true) AND arrays_overlap(terms, {_string_array_literal(seeds)})"
        for seeds in seed_words.values()
    )
    examples = _deduplicate_examples(sample, len(categories))
    with temporary_folder(docs.sparkSession, "toxicity") as folder:
        examples = stored(
            extend(examples, labels=f"concat(array({seed_labels_sql}), labels)"), folder
        )
        terms = _select_predictive_terms(examples, len(all_categories))
        indices_sql = _term_indices_sql(_PASSAGE_TERMS_SQL, terms)
        train_table = (
            project(examples, "doc_id", "labels", found=indices_sql)
            .toArrow()
            .sort_by("doc_id")
        )

    passages = whole(train_table["found"])
    doc_idx = np.repeat(
        np.arange(len(train_table)), passages.value_lengths().to_numpy()
    )
    features = _build_term_count_matrix(passages.flatten(), len(terms))
    targets = np.array(train_table["labels"].to_pylist(), dtype=np.float64).reshape(
        -1, len(all_categories)
    )
    return ClassifierChain(
        terms,
        dict(
            zip(
                all_categories,
                fit_classifier_chain(features, targets[doc_idx], num_folds, doc_idx),
            )
        ),
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add `probabilities` (a struct by category), `score` (its last field) and `predicted`.

    `predicted` is 1 if the score exceeds `threshold`, otherwise 0. Scoring uses only the text and
    is case-insensitive. Text is never truncated: it is scored in 128-word passages, and each
    category takes its maximum probability. Empty or null text has no terms and scores like any
    other benign text. All rows are preserved, including duplicates, and empty input gives empty
    output. Existing columns are kept unless an output column has the same name.
    """
    score = F.col("probabilities")[list(chain.links)[-1]]
    scored_df = extend(docs, probabilities=chain.expression)
    return scored_df.withColumns(
        {"score": score, "predicted": (score > threshold).cast("int")}
    )


def fit_classifier_chain(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    num_folds: int,
    doc_idx: np.ndarray | None = None,
) -> list[LinearModel]:
    """Fit one model per target column, adding earlier models' out-of-fold predictions as features.

    Each row is a passage with its document's labels. `doc_idx` maps rows to documents and defaults
    to one document per row.
    """
    features = SparseMatrix.of(features)
    doc_idx = np.arange(len(targets)) if doc_idx is None else doc_idx
    models = []
    for labels in targets.T:
        models.append(_fit_binary_classifier(features, labels, doc_idx))
        if len(models) < targets.shape[1]:
            oof_probs = np.zeros(len(labels))
            for train_mask in (
                doc_idx % num_folds != fold for fold in range(num_folds)
            ):
                bias, weights = _fit_binary_classifier(
                    features.take_rows(train_mask),
                    labels[train_mask],
                    doc_idx[train_mask],
                )
                oof_probs[~train_mask] = sigmoid(
                    bias + features.take_rows(~train_mask) @ weights
                )
            features = features.with_column(oof_probs)
    return models


def _fit_binary_classifier(
    features: SparseMatrix, labels: np.ndarray, doc_idx: np.ndarray
) -> LinearModel:
    """Fit on all passages, then refit on the negatives and each toxic document's top-scoring ones.

    The refit is needed because toxic documents may contain benign passages. The ridge penalty
    spreads weight across co-occurring terms, so each is also predictive on its own.
    """
    fit = partial(fit_sparse_logistic, lasso=0.02, ridge=0.5)
    margins = features @ fit(features, labels).weights
    max_margins = np.full(doc_idx.max(initial=0) + 1, -np.inf)
    np.maximum.at(max_margins, doc_idx, margins)
    refit_mask = (labels == 0) | (margins == max_margins[doc_idx])
    return fit(features.take_rows(refit_mask), labels[refit_mask])


def _deduplicate_examples(sample: DataFrame, num_categories: int) -> DataFrame:
    """Keep one text per set of `terms`, so duplicates don't make all its words look predictive."""
    votes = ", ".join(
        f"2 * count_if(labels[{c}]) >= count(*)" for c in range(num_categories)
    )
    return aggregate(
        extend(
            sample, terms=f"sort_array(array_distinct(flatten({_PASSAGE_TERMS_SQL})))"
        ),
        ["terms"],
        doc_id="min(doc_id)",
        text="min_by(text, doc_id)",
        labels=f"array({votes})",
    )


def _select_predictive_terms(examples: DataFrame, num_categories: int) -> list[str]:
    """Select terms that occur in at least two examples and are over-represented in any category.

    A term must double the category's odds, which excludes common words, and pass a likelihood-ratio
    test, which is more reliable for rare terms than a normal approximation.
    """
    count_exprs = {"total": "count(*)"} | {
        f"n{c}": f"count_if(labels[{c}])" for c in range(num_categories)
    }
    total, *positive_counts = aggregate(examples, [], **count_exprs).first()
    conditions = []
    for category, count in enumerate(positive_counts):
        base_rate = (count + 0.5) / (total + 1)
        outcomes = (
            (f"n{category}", base_rate),
            (f"(total - n{category})", 1 - base_rate),
        )
        log_ratio = " + ".join(
            f"{n} * ln(greatest({n}, 1) / (total * {p!r}D))" for n, p in outcomes
        )
        conditions.append(
            f"n{category} > total * {2 * base_rate / (1 + base_rate)!r}D AND 2 * ({log_ratio}) > 9"
        )
    exploded_df = project(examples, "labels", term="explode(terms)")
    predictive_df = aggregate(exploded_df, ["term"], **count_exprs).filter(
        f"total > 1 AND ({' OR '.join(conditions)})"
    )
    return sorted(row.term for row in predictive_df.select("term").collect())


def _build_term_count_matrix(term_indices: pa.Array, num_terms: int) -> SparseMatrix:
    """Build a sparse term-count matrix with one row per list in `term_indices`."""
    row_idx = np.repeat(
        np.arange(len(term_indices)), term_indices.value_lengths().to_numpy()
    )
    flat_indices, counts = np.unique(
        row_idx * num_terms + term_indices.flatten().to_numpy(), return_counts=True
    )
    return SparseMatrix.of_entries(
        *np.divmod(flat_indices, num_terms), counts, len(term_indices), num_terms
    )


def _string_array_literal(values: Sequence[str]) -> str:
    return f"cast(array({', '.join(map(literal, values))}) AS array<string>)"


def _json_literal(value: list, data_type: str) -> str:
    """Encode a large value as one JSON literal, which parses much faster than one per element."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"


def _term_indices_sql(passages_sql: str, terms: Sequence[str]) -> str:
    """Build SQL that maps each passage's terms to indices in `terms`, dropping unknown terms.

    Map lookups in Spark are linear scans, so the terms are hash-bucketed into many small maps.
    """
    buckets = [{} for _ in range(len(terms) // 2 + 1)]
    for index, term in enumerate(terms):
        buckets[crc32(term.encode()) % len(buckets)][term] = index
    lookup_sql = f"transform(own, term -> buckets[int(crc32(binary(term)) % {len(buckets)})][term])"
    buckets_sql = _json_literal(buckets, "array<map<string, int>>")
    indices_sql = (
        f"transform({passages_sql}, own -> filter({lookup_sql}, n -> n IS NOT NULL))"
    )
    return f"transform(array({buckets_sql}), buckets -> {indices_sql})[0]"

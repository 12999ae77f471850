"""A rule-based quality classifier over text statistics, trained with RuleFit.

Gradient-boosted trees generate candidate rules, one per root-to-node path. L1-regularised logistic
regression selects a sparse subset (Friedman and Popescu, "Predictive learning via rule ensembles",
2008). The selected rules compile to a single human-readable Spark SQL expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import TEXT, sample_labelled_docs, configure_arrow_batch_size
from tallyhouse.llm.logistic import fit_logistic, sigmoid
from tallyhouse.llm.text_statistics import STATISTICS, text_statistics
from tallyhouse.operators.frames import extend

_MAX_DEPTH = 3
_MIN_LEAF_ROWS = 3
_STATISTICS_PER_TREE = 6
_SUBSAMPLE_RATE = 0.7


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    limit: float

    def __str__(self) -> str:
        return f"statistics.{self.statistic} {'>' if self.is_above else '<='} {self.limit!r}D"


Rule = tuple[Condition, ...]
"""A conjunction of conditions: the rule matches when all of them are true."""


@dataclass(frozen=True)
class RuleEnsemble:
    bias: float
    rules: Sequence[tuple[Rule, float]]
    """(rule, weight) pairs. A matching rule adds its weight to the log odds of good quality."""

    @property
    def expression(self) -> str:
        """The Spark SQL expression that computes the score from the `statistics` struct column."""
        terms = (
            f"if({' AND '.join(map(str, rule))}, {coef!r}D, 0D)"
            for rule, coef in self.rules
        )
        return f"1 / (1 + exp(-{_balanced_sum([f'{self.bias!r}D', *terms])}))"


def train_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
    num_trees: int = 60,
    lasso: float = 0.5,
) -> RuleEnsemble:
    """Train a rule ensemble on documents whose `label_col` in `labels` is 1 (good) or 0 (bad).

    Collects statistics for at most `max_rows` documents to the driver; see `sample_labelled_docs`.
    A larger `lasso` penalty selects fewer rules. With no training data, every text scores 0.5.
    """
    configure_arrow_batch_size(docs.sparkSession)
    sample_df = sample_labelled_docs(docs, labels, [label_col], max_rows)
    stats_df = sample_df.withColumn("statistics", text_statistics(F.col("text")))
    table = stats_df.selectExpr(
        "doc_id", "double(labels[0]) AS label", "statistics.*"
    ).toArrow()
    table = table.sort_by("doc_id")
    features = np.stack([table[name].to_numpy() for name in STATISTICS])
    return fit_rules(features, table["label"].to_numpy(), num_trees, lasso)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Add the columns `statistics`, `score` (0 to 1) and `predicted` (1 if `score >= threshold`).

    The score depends only on the text, which is never truncated. Empty or null text is scored with
    all statistics set to 0. All rows are preserved, including duplicates, and empty input gives
    empty output. Existing columns are preserved unless an added column has the same name.
    """
    configure_arrow_batch_size(docs.sparkSession)
    stats_df = docs.withColumn("statistics", text_statistics(F.expr(TEXT)))
    scored_df = extend(stats_df, score=model.expression)
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_rules(
    features: np.ndarray, labels: np.ndarray, num_trees: int, lasso: float
) -> RuleEnsemble:
    """Fit a rule ensemble to `features`, which has shape (num_statistics, num_samples)."""
    rules = sorted(_generate_boosted_rules(features, labels, num_trees), key=len)
    rule_matrix = np.zeros((len(labels), len(rules)), dtype=bool)
    for column, rule in enumerate(rules):
        rule_matrix[:, column] = _evaluate_rule(rule, features)
    bias, weights = fit_logistic(rule_matrix, labels, lasso)
    selected = np.argsort(-np.abs(weights), kind="stable")[: np.count_nonzero(weights)]
    return RuleEnsemble(
        bias, [(rules[index], float(weights[index])) for index in selected]
    )


def _evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    masks = [
        (features[STATISTICS.index(name)] > limit) == above
        for name, above, limit in rule
    ]
    return np.logical_and.reduce(masks)


def _generate_boosted_rules(
    features: np.ndarray, labels: np.ndarray, num_trees: int
) -> list[Rule]:
    """Extract candidate rules from gradient-boosted trees with row and feature subsampling."""
    rng = np.random.default_rng(0)
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    margins = np.full(len(labels), np.log(prior / (1 - prior)))
    rules: dict[Rule, None] = {}
    for _ in range(num_trees):
        residuals = labels - sigmoid(margins)
        sample_idx = np.flatnonzero(rng.random(len(labels)) < _SUBSAMPLE_RATE)
        feature_idx = rng.choice(len(STATISTICS), _STATISTICS_PER_TREE, replace=False)
        updates = np.zeros(len(labels))
        for rule, node_sample_idx in _grow_tree(
            features, residuals, feature_idx, (), sample_idx
        ):
            rules[tuple(sorted(rule))] = None
            # Nodes are visited in pre-order, so leaf values overwrite those of their ancestors.
            updates[_evaluate_rule(rule, features)] = residuals[node_sample_idx].mean()
        margins += updates
    return list(rules)


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    feature_idx: np.ndarray,
    path: Rule,
    sample_idx: np.ndarray,
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Grow a regression tree below `path`, yielding each node's path and sample indices."""
    if len(path) == _MAX_DEPTH or len(sample_idx) < 2 * _MIN_LEAF_ROWS:
        return
    splits = (
        (*_find_best_split(features[i, sample_idx], residuals[sample_idx]), i)
        for i in feature_idx
    )
    gain, threshold, best_feature = max(splits, key=lambda split: split[0])
    if gain > 1e-9:
        for is_above in (False, True):
            child_path = (
                *path,
                Condition(STATISTICS[best_feature], is_above, threshold),
            )
            child_sample_idx = sample_idx[
                (features[best_feature, sample_idx] > threshold) == is_above
            ]
            yield child_path, child_sample_idx
            yield from _grow_tree(
                features, residuals, feature_idx, child_path, child_sample_idx
            )


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the best split's squared-error reduction and its midpoint threshold."""
    order = np.argsort(values)
    values, n_left = values[order], np.arange(1, len(values))
    n_right = len(values) - n_left
    centred_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
    is_valid = (values[:-1] < values[1:]) & (
        np.minimum(n_left, n_right) >= _MIN_LEAF_ROWS
    )
    gains = is_valid * centred_sums**2 * len(values) / (n_left * n_right)
    best = gains.argmax()
    return float(gains[best]), float(values[best] + values[best + 1]) / 2


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced binary tree to keep the expression depth low."""
    if len(terms) == 1:
        return f"({terms[0]})"
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"

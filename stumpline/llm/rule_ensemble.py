"""An interpretable quality classifier based on RuleFit (Friedman and Popescu, 2008).

Shallow gradient-boosted trees are trained on text statistics. The path to each node
is a candidate rule, and a lasso logistic regression selects a sparse subset of them.
The result is one Spark expression, so scoring needs no shuffle and no model file.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, exp, lit, xxhash64

from stumpline.llm import frames
from stumpline.llm.text_statistics import STATISTICS, text_statistics
from stumpline.operators.stages import spread

_MAX_DEPTH = 3
_MIN_ROWS_PER_LEAF = 2
_LEARNING_RATE = 0.3
_NEWTON_STEPS = 30
_COORDINATE_STEPS = 500
_MIN_CURVATURE = 1e-3


class Condition(NamedTuple):
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def narrowed(self, condition: Condition) -> Rule:
        """Return a copy with ``condition``, replacing a looser one on the same statistic and direction."""
        return Rule(
            tuple(
                sorted(
                    [
                        condition,
                        *(
                            cond
                            for cond in self.conditions
                            if cond[:2] != condition[:2]
                        ),
                    ]
                )
            )
        )

    def holds(self, statistics):
        """Evaluate the rule on a struct column or a mapping of statistic names to arrays."""
        predicates = (
            statistics[name] > threshold if above else statistics[name] <= threshold
            for name, above, threshold in self.conditions
        )
        return reduce(operator.and_, predicates)

    def __str__(self) -> str:
        return " and ".join(
            f"{name} {'>' if above else '<='} {threshold:.4g}"
            for name, above, threshold in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as an expression over a struct of statistics."""
        terms = [lit(self.intercept)]
        terms += [
            rule.holds(statistics).cast("double") * w
            for rule, w in self.weights.items()
        ]
        # Sum pairwise to keep the expression tree shallow when there are many rules.
        while len(terms) > 1:
            terms = [
                reduce(operator.add, terms[i : i + 2]) for i in range(0, len(terms), 2)
            ]
        return 1 / (1 + exp(-terms[0]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column between 0 and 1, replacing any existing column of that name.

        The score depends only on the full ``text``, so identical texts get the same score.
        Null text is treated as empty. An empty input returns an empty result.
        """
        return frames.restore_input_columns(self._scored(docs), score=col("score"))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return frames.restore_input_columns(
            self._scored(docs).where(col("score") >= threshold)
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        with_statistics = frames.nest_input_columns(
            spread(docs), text_statistics("text").alias("statistics")
        )
        return with_statistics.withColumn("score", self.probability(col("statistics")))


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    trees: int = 40,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Train on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    ``docs`` requires ``doc_id`` and ``text``; ``labels`` requires ``doc_id`` and
    ``label_col`` with values 0 or 1. Other label values, null ids and other columns are
    ignored, and duplicate rows count once. With no examples every text scores 0.5, and
    with a single class all scores are biased towards that class.
    """

    def sample(df: DataFrame) -> DataFrame:
        return (
            df.distinct().orderBy(xxhash64("doc_id"), *df.columns).limit(max_examples)
        )

    valid_labels = labels.where(col(label_col).isin(0, 1) & col("doc_id").isNotNull())
    sampled_labels = sample(
        valid_labels.select("doc_id", col(label_col).cast("double").alias("label"))
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    with_statistics = labelled_docs.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    )
    examples = sample(
        with_statistics.select("doc_id", "label", "statistics.*")
    ).toArrow()
    statistics = {name: examples[name].to_numpy() for name in STATISTICS}
    return fit_rules(statistics, examples["label"].to_numpy(), trees, penalty)


def fit_rules(
    statistics: dict[str, np.ndarray], labels: np.ndarray, trees: int, penalty: float
) -> RuleEnsemble:
    """Generate candidate rules and fit their weights.

    Rules that match the same training rows are indistinguishable. The shortest of them
    split one weight equally, so their votes are averaged on texts where they disagree.
    """
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    rules_by_mask = defaultdict(list)
    for rule in _generate_boosted_rules(statistics, labels, prior, trees):
        rules_by_mask[rule.holds(statistics).tobytes()].append(rule)
    if not rules_by_mask:
        return RuleEnsemble(prior, {})
    design = np.column_stack([np.frombuffer(mask, bool) for mask in rules_by_mask])
    intercept, weights = fit_lasso_logistic(design, labels, penalty)
    selected = [
        (_select_shortest_rules(rules), w)
        for rules, w in zip(rules_by_mask.values(), weights.tolist())
        if w
    ]
    return RuleEnsemble(
        intercept, {rule: w / len(rules) for rules, w in selected for rule in rules}
    )


def _select_shortest_rules(rules: list[Rule]) -> list[Rule]:
    """Return the rules with the fewest conditions, one per combination of statistics."""
    by_statistics = {
        tuple(cond.statistic for cond in rule.conditions): rule for rule in rules
    }
    min_length = min(map(len, by_statistics))
    return [rule for names, rule in by_statistics.items() if len(names) == min_length]


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights minimising mean log loss plus an L1 ``penalty`` on the weights.

    Each Newton step is solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010).
    """
    packed_rows = np.packbits(np.column_stack([design, labels > 0]), axis=1)
    _, unique_idx, counts = np.unique(
        packed_rows, axis=0, return_index=True, return_counts=True
    )
    design = design[unique_idx].astype(float)
    labels = labels[unique_idx]
    sample_weights = counts / counts.sum()

    intercept = 0.0
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(intercept + design @ weights)
        residuals = sample_weights * (labels - probs)
        curvatures = sample_weights * np.maximum(probs * (1 - probs), _MIN_CURVATURE)
        # Centring on the weighted means decouples the rule weights from the intercept.
        means = curvatures @ design / curvatures.sum()
        centred = design - means
        new_weights = _coordinate_descent(
            centred.T * curvatures @ centred, residuals @ centred, weights, penalty
        )
        intercept += residuals.sum() / curvatures.sum() - means @ (
            new_weights - weights
        )
        weights = new_weights
    return float(intercept), weights


def _coordinate_descent(
    gram: np.ndarray,
    neg_gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by greedy coordinate descent."""
    weights = initial_weights.copy()
    diagonal = np.maximum(gram.diagonal(), 1e-12)
    for _ in range(_COORDINATE_STEPS):
        unpenalised = weights + neg_gradient / diagonal
        deltas = (
            np.sign(unpenalised)
            * np.maximum(np.abs(unpenalised) - penalty / diagonal, 0)
            - weights
        )
        gains = diagonal * deltas**2
        if gains[best := gains.argmax()] < 1e-14:
            break
        weights[best] += deltas[best]
        neg_gradient = neg_gradient - deltas[best] * gram[best]
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_boosted_rules(
    statistics: dict[str, np.ndarray], labels: np.ndarray, prior: float, trees: int
) -> Iterator[Rule]:
    """Yield the decision paths of gradient-boosted trees, using row and feature subsampling."""
    rng = np.random.default_rng(0)
    names = list(statistics)
    log_odds = np.full(len(labels), prior)
    for _ in range(trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        stack = [(Rule(), np.flatnonzero(rng.random(len(labels)) < 0.6), 0)]
        while stack:
            rule, rows, depth = stack.pop()
            sampled_names = rng.permutation(names)[: (len(names) + 1) // 2].tolist()
            split = (
                _find_best_split(statistics, sampled_names, rows, residuals)
                if depth < _MAX_DEPTH
                else None
            )
            if split:
                name, threshold = split
                for above in (False, True):
                    child = rule.narrowed(Condition(name, above, threshold))
                    child_rows = rows[(statistics[name][rows] > threshold) == above]
                    stack.append((child, child_rows, depth + 1))
                    yield child
            elif depth:
                leaf_value = residuals[rows].sum() / (
                    1 + (probs * (1 - probs))[rows].sum()
                )
                log_odds += _LEARNING_RATE * leaf_value * rule.holds(statistics)


def _find_best_split(
    statistics: dict[str, np.ndarray],
    names: Sequence[str],
    rows: np.ndarray,
    residuals: np.ndarray,
) -> tuple[str, float] | None:
    """Return the statistic and threshold that most reduce squared error, or None if no split does."""
    if len(rows) < 2 * _MIN_ROWS_PER_LEAF:
        return None
    centred = residuals[rows] - residuals[rows].mean()
    left_sizes = np.arange(1, len(rows))
    meets_min_size = np.minimum(left_sizes, left_sizes[::-1]) >= _MIN_ROWS_PER_LEAF
    best_split, best_gain = None, 1e-12
    for name in names:
        order = np.argsort(statistics[name][rows])
        values = statistics[name][rows[order]]
        gains = (
            np.cumsum(centred[order])[:-1] ** 2
            * len(rows)
            / (left_sizes * left_sizes[::-1])
        )
        gains *= meets_min_size & (values[:-1] < values[1:])
        if gains[idx := gains.argmax()] > best_gain:
            best_split = (name, float(values[idx] + values[idx + 1]) / 2)
            best_gain = gains[idx]
    return best_split

"""Test the quality rule ensemble: held-out accuracy, sparsity and the compiled expression."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import expr, struct

from stumpline.llm import queries
from stumpline.llm.rule_ensemble import fit_quality_rules, fit_rules
from stumpline.llm.text_statistics import text_statistics
from tests.llm.corpus import documents, edge_case_rows, random_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, archive):
    labels = queries.read_table(spark, archive, "labels")
    predictions_df = (
        queries.quality_scores(spark, archive).where("held_out").join(labels, "doc_id")
    )
    by_class = (
        predictions_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(by_class) == 2 and all(accuracy >= 0.95 for _, accuracy in by_class)


def test_sparse_rules_recover_noisy_conjunction_and_compile_to_same_scores(spark):
    rng = np.random.default_rng(6)
    points = rng.random((3000, 3))
    true_labels = (points[:, 0] > 0.4) & (points[:, 1] <= 0.7)
    noisy_labels = (true_labels ^ (rng.random(3000) < 0.05)).astype(float)
    model = fit_rules(
        dict(zip("xyz", points[:2000].T)), noisy_labels[:2000], trees=40, penalty=5e-3
    )
    assert len(model.weights) <= 15
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {condition.statistic for condition in top_rule.conditions} == {"x", "y"}

    test_features = dict(zip("xyz", points[2000:].T))
    log_odds = model.intercept + sum(
        w * rule.holds(test_features) for rule, w in model.weights.items()
    )
    assert np.mean((log_odds > 0) == true_labels[2000:]) > 0.98
    df = spark.createDataFrame(points[2000:].tolist(), list("xyz"))
    compiled_scores = [
        row[0] for row in df.select(model.probability(struct(*"xyz"))).collect()
    ]
    assert compiled_scores == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_edge_case_documents_and_labels_produce_valid_scores(spark):
    rows = [
        (n, random_text(n, 80) if n % 2 else "$$$ " * (n + 9)) for n in range(40)
    ] + edge_case_rows()
    label_rows = [(n, n % 2) for n in range(40)] * 2 + [
        (None, 1),
        (9000, None),
        (9001, 7),
        (123, 1),
    ]
    docs = documents(spark, rows, "label", "statistics", "score")
    model = fit_quality_rules(
        docs, spark.createDataFrame(label_rows, LABELS_SCHEMA), max_examples=30
    )
    scored = model.score(docs).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not row.text}) == 1

    filtered = model.keep_good(docs).where("doc_id < 40").collect()
    assert sorted(row.doc_id for row in filtered) == list(range(1, 40, 2))
    assert {row[2:] for row in filtered} == {("mine",) * 3}


@pytest.mark.parametrize(
    "marks, score", [([], 0.5), ([(1, 1)], 0.75), ([(1, 0)], 0.25)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, score):
    docs = documents(spark, [(1, "a"), (2, None)])
    model = fit_quality_rules(docs, spark.createDataFrame(marks, LABELS_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [score] * 2
    )
    assert model.score(documents(spark, [])).count() == 0


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(spark, [(1, "Go on.\nGo on.\n## 12"), (2, None)])
    stats, null_stats = (
        row[0] for row in docs.select(text_statistics("text")).collect()
    )
    assert (stats.words, stats.words_per_line, stats.longest_word_bytes) == (6, 2, 3)
    assert (stats.upper_share, stats.symbol_share, stats.digit_share) == (2 / 19,) * 3
    assert (
        stats.distinct_word_share,
        stats.distinct_line_share,
        stats.ended_line_share,
    ) == (2 / 3,) * 3
    assert (stats.top_word_share, stats.letterless_word_share) == (1 / 3, 1 / 6)
    assert set(null_stats) == {0}

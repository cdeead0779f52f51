"""Test the suffix tree model: exact counts, normalised distributions and held-out likelihood."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stumpline.llm import arrays, suffix_tree_model
from stumpline.llm.suffix_tree_model import (
    Entries,
    SuffixTree,
    tokenize,
    train_suffix_tree,
)
from stumpline.operators.stages import union_all
from tests.llm.corpus import documents, edge_case_rows, random_text, split_words

# Synthetic phrases in which the word after "m n" depends on the word before "m n".
PHRASES = ["A m n x", "b m n y"]


def random_phrases(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(PHRASES)} r{rng.randrange(2000)}" for _ in range(30))


TRAINING_DOCS = [(n, random_phrases(n)) for n in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    return train_suffix_tree(documents(spark, TRAINING_DOCS))


@pytest.fixture(scope="module")
def tree(model):
    table = union_all(model.levels).toArrow()
    entries = Entries(*(column.to_numpy() for column in table.columns))
    return SuffixTree(entries, len(model.levels) - 1, model.root_total)


def reference_scores(train_texts: list[str], texts: list[str]) -> list[float]:
    def ngrams(text):
        tokens = (None, *split_words(text, lower=True), None)
        return [tokens[max(0, i - 3) : i + 1] for i in range(1, len(tokens))]

    train_ngrams = [ngram for text in train_texts for ngram in ngrams(text)]
    counts = Counter(ngram[i:] for ngram in train_ngrams for i in range(len(ngram)))
    root_total = len(train_ngrams) + 0.1 * (
        sum(len(ngram) == 1 for ngram in counts) + 1
    )
    ngrams_by_context = defaultdict(list)
    states = set()
    for ngram, count in counts.items():
        if len(ngram) > 1 and count >= 5:
            ngrams_by_context[ngram[:-1]].append(ngram)

    def relative_freq(ngram):
        return (
            counts[ngram] / counts[ngram[:-1]]
            if ngram[1:]
            else (counts[ngram] + 0.1) / root_total
        )

    def probability(ngram):
        if ngram[:-1] not in states:
            return probability(ngram[1:]) if ngram[1:] else relative_freq(ngram)
        if ngram in (context_ngrams := ngrams_by_context[ngram[:-1]]):
            return (counts[ngram] - 0.75 + 50 * probability(ngram[1:])) / (
                counts[ngram[:-1]] + 50
            )
        lower_order_mass = sum(probability(other[1:]) for other in context_ngrams)
        return (
            probability(ngram[1:])
            * (1 - sum(map(probability, context_ngrams)))
            / (1 - lower_order_mass)
        )

    for context, context_ngrams in ngrams_by_context.items():
        pairs = [
            (relative_freq(ngram), relative_freq(ngram[1:])) for ngram in context_ngrams
        ]
        pairs.append([max(1 - sum(freqs), 1e-15) for freqs in zip(*pairs)])
        divergence = sum(
            observed * math.log(observed / expected) for observed, expected in pairs
        )
        if (
            counts[context] * divergence
            >= len(context_ngrams) * math.log(len(train_ngrams) + 1) / 2
        ):
            states.update(context[i:] for i in range(len(context)))
    return [
        math.fsum(math.log10(probability(ngram)) for ngram in ngrams(text))
        for text in texts
    ]


def test_base_score_matches_smoothed_unigram_score_for_edge_cases(spark):
    train_rows = [*TRAINING_DOCS, *edge_case_rows()[:6]]
    rows = [*edge_case_rows(), (1, random_phrases(99))]
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text, True), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [
            counts[token] for token in [*split_words(text, lower=True), None]
        ]
        base_score = math.fsum(
            math.log10((count + 0.1) / total) for count in token_counts
        )
        expected.append(
            (doc_id or -1, len(token_counts), sum(map(bool, token_counts)), base_score)
        )

    trained = train_suffix_tree(documents(spark, train_rows, "key", "count"))
    scored = trained.score(documents(spark, rows, "score", "serial", "rare")).collect()
    actual = sorted(
        (row.doc_id or -1, row.n_tokens, row.n_known, row.base_score) for row in scored
    )
    assert trained.train_tokens == counts.total()
    assert np.allclose(actual, sorted(expected), rtol=1e-10)
    assert all(-math.inf < row.score < 0 for row in scored)


@pytest.mark.parametrize(
    "context", ["", "a", "a m", "a m n", "b m n", "unseen m n", "x unseen"]
)
def test_next_token_probabilities_sum_to_one(tree, context):
    counts = Counter(
        word for _, text in TRAINING_DOCS for word in split_words(text, lower=True)
    )
    next_words = [*counts, "unseen"]
    tokens, offsets = tokenize(
        pa.array([context, *(f"{context} {word}" for word in next_words)])
    )
    _, _, log_probs = tree.log_chances(tokens, offsets)
    positions = offsets[:-1] + len(context.split())
    assert np.sum(10 ** log_probs[positions]) == pytest.approx(1)


def test_keeps_only_longer_contexts_that_improve_held_out_score(spark, model):
    held_out_df = documents(spark, [(1, random_phrases(1000))])
    shallow = (
        train_suffix_tree(documents(spark, TRAINING_DOCS), max_context=1)
        .score(held_out_df)
        .first()
    )
    deep = model.score(held_out_df).first()
    assert deep.base_score + 50 < shallow.score < deep.score - 30 * math.log10(1.8)
    assert model.levels[2].where("backoff != 0").count() == len(PHRASES)


def test_batched_scores_match_reference(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(suffix_tree_model, "_TEXT_BYTES_PER_TURN", 25_000)
    train_texts = [text for _, text in TRAINING_DOCS] + [
        random_text(n, 200, vocabulary=12) for n in range(20)
    ]
    train_texts += (
        [random_text(50, 80, vocabulary=30)] * 5
        + [random_text(51, 80, vocabulary=30)] * 4
        + [""] * 5
    )
    texts = [
        *train_texts,
        random_phrases(99),
        random_text(52, 300, vocabulary=14),
        "unseen m n x",
        None,
    ]
    trained = train_suffix_tree(documents(spark, list(enumerate(train_texts))))
    scored = sorted(trained.score(documents(spark, list(enumerate(texts)))).collect())
    assert [row.score for row in scored] == pytest.approx(
        reference_scores(train_texts, texts), rel=1e-10
    )


def test_min_ngram_count_is_five_in_large_corpus(spark):
    texts = ["z " * 100_000] * 60 + ["p q r s"] * 5 + ["t u v w"] * 4
    trained = train_suffix_tree(documents(spark, list(enumerate(texts))))
    test_df = documents(spark, [(1, "p q r s"), (2, "t u v w"), (3, "w v u t")])
    scored = sorted(trained.score(test_df).collect())
    frequent_gain, rare_gain, unseen_gain = (
        row.score - row.base_score for row in scored
    )
    assert trained.train_tokens > 6_000_000
    assert frequent_gain > unseen_gain + 10 and rare_gain == pytest.approx(unseen_gain)


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    untrained = train_suffix_tree(documents(spark, []))
    assert untrained.score(documents(spark, [])).count() == 0
    assert tuple(untrained.score(documents(spark, [(1, "a b")])).first()) == (
        1,
        3,
        0,
        0,
        0,
    )


def test_counts_hashes_without_argsort(monkeypatch):
    samples = np.random.default_rng(3).integers(0, 500, 5000, np.uint64)
    keys = arrays.mix64(samples).view(np.int64)
    monkeypatch.delattr(np, "argsort")
    indices, counts = suffix_tree_model._sum_by_key(keys, np.ones(len(keys), np.int32))
    assert sorted(zip(keys[indices].tolist(), counts.tolist())) == sorted(
        Counter(keys.tolist()).items()
    )


@pytest.mark.parametrize(
    "hashes", [[], [7], [3, 1, 3, -2, 1, -1, 2**63 - 1, -(2**63), 0, 2]]
)
def test_sorts_hashes_that_differ_only_in_low_bits(hashes):
    order, sorted_hashes = arrays.argsort_hashes(np.array(hashes, np.int64))
    assert order.tolist() == sorted(range(len(hashes)), key=hashes.__getitem__)
    assert sorted_hashes.tolist() == sorted(hashes)

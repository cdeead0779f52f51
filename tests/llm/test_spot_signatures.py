"""Test spot signatures against a plain Python reference implementation."""

from __future__ import annotations

import random
import re

import pytest

from stumpline.llm import spot_signatures
from stumpline.llm.spot_signatures import ANCHORS, STOP_WORDS, SpotSigner
from tests.llm.corpus import documents, edge_case_rows, random_text


def reference_signatures(text: str | None, distance: int = 1) -> frozenset:
    words = [
        word.decode()
        for word in re.findall(rb"[a-z0-9\x80-\xff]+", _lowercase_bytes(text))
    ]
    if not words:
        return frozenset([text] if text else [])
    has_anchor = not set(ANCHORS).isdisjoint(words)
    skip_words = {*ANCHORS, *STOP_WORDS}
    content_words = [word for word in words if word not in skip_words]
    signatures = set()
    offset = 0
    for word in words:
        offset += word not in skip_words
        if word in ANCHORS or not has_anchor:
            signatures.add(
                (
                    word,
                    *content_words[
                        offset + distance - 1 : offset + 3 * distance : distance
                    ],
                )
            )
    return frozenset(signatures)


def _lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


def jaccard(left: frozenset, right: frozenset) -> float:
    overlap = len(left & right)
    return overlap / (len(left) + len(right) - overlap) if left or right else 1.0


def articles() -> list:
    rng = random.Random(5)
    words = [
        rng.choice(["The", "of", "is", word, word, word])
        for word in random_text(1, 600).split()
    ]
    texts = [
        " ".join(words[rng.randrange(80) : rng.randrange(300, 600)]) for _ in range(25)
    ]
    texts += [
        texts[0],
        f"Home | News | Sport\n{texts[1]}",
        "The",
        "?!",
        "!?",
        "the end, THE END.",
    ]
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize("distance", [1, 2])
def test_signature_overlap_matches_reference(spark, distance):
    docs = documents(spark, articles(), "signatures", "stowed")
    rows = SpotSigner(distance=distance).fingerprint(docs).collect()
    assert len(rows) == len(articles()) and rows[0].stowed == "mine"
    pairs = [
        (frozenset(row.signatures), reference_signatures(row.text, distance))
        for row in rows
    ]
    for actual, expected in pairs:
        assert [len(actual & other) for other, _ in pairs] == [
            len(expected & other) for _, other in pairs
        ]


@pytest.mark.parametrize("threshold", [0.75, 1.0])
def test_lookup_returns_all_matches(spark, threshold):
    rows, ids_by_signatures = articles()[:31], {}
    for doc_id, text in rows:
        ids_by_signatures.setdefault(reference_signatures(text), []).append(doc_id)
    corpus = SpotSigner().fingerprint(documents(spark, [*rows, (99, None), (100, "")]))
    matches_df = spot_signatures.find_matches(
        corpus.where("doc_id < 9"), corpus, threshold
    )
    assert sorted(map(tuple, matches_df.collect())) == sorted(
        (query_ids[0], candidate_ids[0], len(candidate_ids), jaccard(query, candidate))
        for query, query_ids in ids_by_signatures.items()
        for candidate, candidate_ids in ids_by_signatures.items()
        if query_ids[0] < 9 and jaccard(query, candidate) >= threshold
    )


def test_similarity_prunes_only_pairs_that_fail_the_size_filter(spark):
    pairs = [([], []), ([], [1]), ([1], [1, 2, 3]), ([1, 2, 3], [1, 2, 3, 4])]
    pairs_df = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    similarity_df = pairs_df.select(
        *(spot_signatures.likeness("a", "b", threshold) for threshold in (0.0, 0.75))
    )
    assert [tuple(row) for row in similarity_df.collect()] == [
        (1, 1),
        (0, 0),
        (1 / 3, 0),
        (0.75, 0.75),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = SpotSigner().fingerprint(documents(spark, []))
    assert spot_signatures.find_matches(empty_df, empty_df).count() == 0

"""Test repeated passage and byte removal against brute-force window counts in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stumpline.llm import arrays
from stumpline.llm.lempel_ziv import duplicate_spans, remove_repeated_passages
from stumpline.llm.suffix_arrays import (
    permuted_lcp_array,
    remove_repeated_bytes,
    repeated_strings,
    build_suffix_array,
)
from tests.llm.corpus import documents, edge_case_rows, random_text, split_words

CONFLICTING_COLUMNS = ("route", "covered", "spans", "stowed", "id_key", "cut")


def repeated_token_masks(sequences: list, window: int) -> list[list[bool]]:
    def ngrams(sequence):
        return (
            sequence[start : start + window]
            for start in range(len(sequence) - window + 1)
        )

    counts = Counter(ngram for sequence in sequences for ngram in ngrams(sequence))
    masks = [[False] * len(sequence) for sequence in sequences]
    for sequence, mask in zip(sequences, masks):
        for start, ngram in enumerate(ngrams(sequence)):
            if counts[ngram] > 1:
                mask[start : start + window] = [True] * window
    return masks


def expected(rows: list, sequences: list, window: int) -> Counter:
    result = Counter()
    for (doc_id, _), sequence, mask in zip(
        rows, sequences, repeated_token_masks(sequences, window)
    ):
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(mask)), mask.__getitem__)
            if is_repeated
        ]
        kept_tokens = tuple(
            token for token, is_repeated in zip(sequence, mask) if not is_repeated
        )
        spans = tuple((run[0], len(run)) for run in runs)
        result[doc_id, len(sequence), sum(mask), spans, kept_tokens] += 1
    return result


def corpus_with_repeats() -> list:
    rng = random.Random(1)
    passage = random_text(1, 110).split()
    line = random_text(2, 25)
    texts = [random_text(3, 300)] * 3 + [
        "ab " * 200,
        "é" * 201,
        f"{random_text(4, 90)}\n\n{random_text(4, 90)}",
    ]
    for seed in range(100, 160):
        excerpt = passage[rng.randrange(30) : len(passage) - rng.randrange(30)]
        texts.append(
            f"{random_text(seed, 40)} {' '.join(excerpt)}\n{random_text(-seed - 1000, 50)} {line}"
        )
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize("crowd", [1024, 3])
def test_removes_repeated_passages_for_any_skew_threshold(spark, crowd):
    rows = corpus_with_repeats()
    result = remove_repeated_passages(
        documents(spark, rows, *CONFLICTING_COLUMNS), crowd=crowd
    ).collect()
    actual = Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            tuple(map(tuple, r.spans)),
            tuple(split_words(r.kept_text)),
        )
        for r in result
    )
    assert actual == expected(rows, [tuple(split_words(text)) for _, text in rows], 35)
    assert all(row.kept_text == row.text for row in result if not row.n_removed)
    assert {(row.route, row.stowed, row.cut) for row in result} == {("mine",) * 3}


@pytest.mark.parametrize("crowd", [1024, 3])
def test_removes_repeated_bytes_for_any_skew_threshold(spark, crowd):
    rows = corpus_with_repeats()
    result = remove_repeated_bytes(
        documents(spark, rows, *CONFLICTING_COLUMNS), crowd=crowd
    ).collect()
    actual = Counter(
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            tuple(map(tuple, r.spans)),
            tuple(r.kept_bytes),
        )
        for r in result
    )
    assert actual == expected(rows, [(text or "").encode() for _, text in rows], 400)


def test_whitespace_is_ignored_in_matching_and_preserved_in_output(spark):
    rows = [(1, " A\tb c d e\n\nF  g"), (2, "b  c\nd e"), (3, "B c d e")]
    result_df = remove_repeated_passages(documents(spark, rows), window=4).orderBy(
        "doc_id"
    )
    assert [row.kept_text for row in result_df.collect()] == [" A\tF  g", "", "B c d e"]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).count() == 0


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=80))
def test_induced_sorting_matches_naive_suffix_sort(values):
    symbols = [*values, 0]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == suffix_array

    plcp = permuted_lcp_array(np.array(symbols), np.array(suffix_array))
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        matches = [a == b for a, b in zip(symbols[prev_start:], symbols[start:])]
        assert plcp[start] == matches.index(False)


@pytest.mark.parametrize("search", [duplicate_spans, repeated_strings])
@settings(deadline=None, max_examples=300)
@given(
    pieces=st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=30), min_size=1, max_size=5
    ),
    window=st.integers(1, 7),
)
def test_block_search_covers_exactly_the_repeated_windows(search, pieces, window):
    symbols = np.concatenate(pieces).astype(np.uint8)
    starts, ends = search(
        symbols, arrays.offsets_from_sizes([len(piece) for piece in pieces]), window
    )
    mask = np.zeros(len(symbols), bool)
    mask[arrays.concat_ranges(starts, ends - starts)] = True
    assert mask.tolist() == sum(
        repeated_token_masks(list(map(tuple, pieces)), window), []
    )

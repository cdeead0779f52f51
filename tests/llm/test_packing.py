"""Test that tokenization and packing preserve token IDs and that plans minimise padding."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stumpline.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack,
    plan_sequences,
)
from stumpline.llm.tokens import ChunkEncoder, token_pieces
from tests.llm.corpus import documents, edge_case_rows, random_text

FRAGMENTS = [*"aZ7 \n\t.'é  　\u0085\x1c漢🙂", "'s", "'ll", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return ChunkEncoder(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_chunked_encoding_matches_whole_text_encoding(encoder, texts):
    ((_, ids, offsets),) = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_packed_sequences_preserve_all_token_ids(spark, encoder):
    rows = [
        *((n, random_text(n, n % 90)) for n in range(300)),
        *edge_case_rows(),
        (500, "a " * 127 + "a"),
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)):
            piece_ids = np.array(ids[max(end - 128, 0) : end], "<u4")
            expected[
                doc_id, piece, end - len(piece_ids), len(piece_ids), piece_ids.tobytes()
            ] += 1

    pieces_df = token_pieces(documents(spark, rows, "ids", "length"), capacity=128)
    packed_df = pack(
        pieces_df.withColumns({"serial": lit("mine"), "offset": lit("")}), capacity=128
    )
    packed_rows = packed_df.collect()
    sequences = defaultdict(bytes)
    assert Counter((*row[:4], bytes(row.ids)) for row in packed_rows) == expected
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (
            4 * row.offset == len(sequences[row.sequence_id]) and row.serial == "mine"
        )
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) == 4 * 128
    assert len(sequences) <= 1.01 * sum(row.length for row in packed_rows) / 128
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_empty_input_returns_no_pieces(spark):
    assert pack(token_pieces(documents(spark, []))).count() == 0


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30) | st.just(10**12)))
def test_plan_assigns_each_piece_once_within_capacity(counts):
    assigned_counts = Counter()
    for lengths, num_sequences in plan_sequences(counts, 40):
        assert 0 < sum(lengths) <= 40 and num_sequences > 0
        for length in lengths:
            assigned_counts[length] += num_sequences
    assert assigned_counts == counts


def test_exact_fits_use_fewer_sequences_than_best_fit_decreasing():
    counts = {40: 600, 30: 1200}
    assert plan_sequences(counts, 100) == [((40, 30, 30), 600)]
    assert sum(count for _, count in best_fit_decreasing(counts, 100)) == 700


def test_plan_is_near_optimal_for_typical_lengths():
    rng = random.Random(8)
    lengths = [int(rng.lognormvariate(6.3, 0.8)) % 2048 + 1 for _ in range(20_000)]
    num_sequences = sum(count for _, count in plan_sequences(Counter(lengths), 2048))
    assert num_sequences <= math.ceil(1.001 * sum(lengths) / 2048)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_sequences({length: 1}, 8)

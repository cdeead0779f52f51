"""Test the corpus queries on the sample tables with their production parameters."""

from __future__ import annotations

import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stumpline.definitions import load_sql_definitions
from stumpline.llm import queries
from tests.comparing import assert_same_rows, run_sql
from tests.llm.test_neighbour_search import brute_force_neighbours
from tests.llm.test_repeats import expected as without_repeats


def column_by_id(
    corpus_dir: str | Path, table: str, key_col: str, value_col: str
) -> dict:
    rows = pq.read_table(f"{corpus_dir}/{table}.parquet", columns=[key_col, value_col])
    return dict(zip(rows[key_col].to_pylist(), rows[value_col].to_pylist()))


@pytest.mark.parametrize(
    "query", [queries.repeated_passage_removal, queries.near_duplicate_components]
)
def test_result_matches_sql_definition(spark, archive, query):
    assert_same_rows(
        query(spark, archive), run_sql(load_sql_definitions()[query.__name__], archive)
    )


def test_repeated_byte_removal_matches_brute_force(spark, sample_data):
    texts = column_by_id(sample_data / "sf0.001", "documents", "doc_id", "text")
    expected = without_repeats(
        [*texts.items()], [text.encode() for text in texts.values()], 400
    )
    actual = queries.repeated_byte_removal(
        spark, str(sample_data / "sf0.001")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(bytes(kept_bytes)).hexdigest(),
        )
        for doc_id, n_bytes, n_removed, spans, kept_bytes in expected
    )


def test_neighbour_search_reaches_90_percent_recall(spark, archive):
    vectors = column_by_id(archive, "embeddings", "vec_id", "embedding")
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = queries.nearest_embeddings(spark, archive).drop("rank").collect()
    true_positives = set(map(tuple, actual)) & {
        (query_id, *rest) for query_id, _, *rest in expected
    }
    assert len(actual) == len(expected) and len(true_positives) >= 0.9 * len(expected)


def test_suffix_tree_beats_unigram_baseline_on_held_out_documents(spark, archive):
    held_out_df = queries.language_model_scores(spark, archive).where("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.1
    )


def test_packing_preserves_token_ids_and_minimises_sequence_count(spark, archive):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in column_by_id(archive, "documents", "doc_id", "text").items()
    }
    pieces = queries.sequence_packing(spark, archive).collect()
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) < total_tokens / 2048 + 2
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )

"""Test Arrow batch sizing, which must never affect results."""

from __future__ import annotations

import pyarrow as pa
import pytest

from stumpline.llm import frames
from stumpline.llm.jaccard_join import near_duplicate_groups
from stumpline.llm.tokens import token_pieces
from tests.llm.corpus import documents, edge_case_rows, random_text


@pytest.fixture
def unset_batch_size(spark):
    spark.conf.unset(frames.BATCH_BYTES_SETTING)
    yield
    spark.conf.unset(frames.BATCH_BYTES_SETTING)


def test_coalesces_batches_in_order_up_to_size_limit():
    chunks = [[1, 2], [3], [4, 5, 6, 7, 8], [], [9], [10]]
    batches = [pa.record_batch({"n": pa.array(chunk, pa.int64())}) for chunk in chunks]
    coalesced = [
        batch["n"].to_pylist() for batch in frames.coalesce_batches(batches, 4 * 8)
    ]
    assert coalesced == [[1, 2, 3], [4, 5, 6, 7, 8], [9, 10]]
    assert not list(frames.coalesce_batches([], 1))


def test_preserves_batch_size_already_set_in_session(spark, unset_batch_size):
    frames.use_small_batches(spark, 1000)
    frames.use_small_batches(spark)
    assert spark.conf.get(frames.BATCH_BYTES_SETTING) == "1000"


@pytest.mark.parametrize("operator", [token_pieces, near_duplicate_groups])
def test_single_row_batches_do_not_change_result(spark, unset_batch_size, operator):
    rows = [
        *((n, f"{random_text(n % 4, 120)} copy {n}") for n in range(24)),
        *edge_case_rows(),
    ]
    expected = sorted(map(repr, operator(documents(spark, rows)).collect()))
    frames.use_small_batches(spark, 1)
    assert sorted(map(repr, operator(documents(spark, rows)).collect())) == expected

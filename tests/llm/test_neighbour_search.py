"""Test nearest-neighbour search over learned partitions against brute-force inner products."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql.functions import lit

from stumpline.llm.neighbour_search import build_index
from stumpline.llm.partition_router import partition_graph, fit_router

SCHEMA = "vec_id long, embedding array<float>"


def clustered_vectors(count: int, dimension: int = 16) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(25, dimension))
    points = centres[rng.integers(25, size=count)] + 0.4 * rng.normal(
        size=(count, dimension)
    )
    return (points * rng.uniform(0.8, 1.2, (count, 1))).astype(np.float32)


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> set[tuple]:
    neighbours = set()
    for query_id in query_ids:
        products = np.cumsum(np.array([*vectors.values()]) * vectors[query_id], axis=1)[
            :, -1
        ]
        ranked = sorted(
            (-p, vec_id) for p, vec_id in zip(products, vectors) if vec_id != query_id
        )
        neighbours |= {
            (query_id, rank, vec_id, -p)
            for rank, (p, vec_id) in enumerate(ranked[:k], 1)
        }
    return neighbours


def test_few_probes_reach_90_percent_recall(spark):
    vectors = dict(enumerate(clustered_vectors(3000).tolist()))
    df = spark.createDataFrame(vectors.items(), SCHEMA)
    index = build_index(df, sample_size=2000)
    queries = df.where("vec_id % 20 = 0")
    assert sum(index.sizes.values()) == 3000
    assert index.router.probes <= index.router.partitions / 4

    actual = {(row.query_id, row.vec_id) for row in index.search(queries).collect()}
    expected = {
        (row[0], row[2])
        for row in brute_force_neighbours(vectors, range(0, 3000, 20), 20)
    }
    recall = len(actual & expected) / len(expected)
    assert recall >= 0.9
    assert math.isclose(index.recall(queries), recall)


def test_probing_all_partitions_is_exact_with_ties_invalid_rows_and_small_blocks(spark):
    vectors = dict(enumerate(clustered_vectors(200, 4).tolist()))
    vectors |= {vec_id: [9.0, 1.5, -2.0, 0.25] for vec_id in range(200, 300)}
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [math.inf] * 4,
        [9.0],
    ]
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (None, [9.0] * 4),
        *enumerate(invalid_vectors, 300),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("partition", lit("mine"))
    index = build_index(df)
    actual_df = index.search(
        df.where("vec_id % 3 = 0"), 5, index.router.partitions, block_rows=40
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        brute_force_neighbours(vectors, range(0, 300, 3), 5)
    )


def test_tiny_and_empty_tables_return_all_candidates(spark):
    for rows, expected_count in (
        ([(0, [1.0]), (1, [-2.0])], 2),
        ([(0, [1.0])], 0),
        ([], 0),
    ):
        df = spark.createDataFrame(rows, SCHEMA)
        assert build_index(df).search(df).count() == expected_count


def test_ring_of_cliques_is_split_into_one_partition_per_clique():
    graph = np.array(
        [[n // 8 * 8 + m for m in range(8)] + [(n + 1) % 32] for n in range(32)]
    )
    partitions = partition_graph(graph, 4).reshape(4, 8)
    assert sorted(map(tuple, partitions.tolist())) == [
        (partition,) * 8 for partition in range(4)
    ]


def test_router_handles_identical_vectors():
    router = fit_router(np.ones((500, 3)), partitions=8, k=20, recall=0.95)
    assert np.isfinite(router.weights).all() and router.probes == 1

"""Approximate maximum inner product search over learned partitions.

Each vector is stored in the partition that the router (see ``partition_router``)
finds most probable. A query probes several of its most probable partitions, and the
candidates found there are ranked by exact inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    get,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from stumpline.llm import arrays, frames
from stumpline.llm.frames import checkpoint_and_release
from stumpline.llm.partition_router import Router, fit_router

_MAX_PRODUCTS_PER_BATCH = 1 << 21


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one ``embedding`` per ``vec_id``, keeping the maximum if they differ.

    Null ids are dropped, as are vectors that are null, empty, all zeros, or contain
    a null or non-finite component.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    grouped_by_id = df.where(is_valid).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return grouped_by_id.agg(F.max("embedding").alias("embedding"))


@dataclass(frozen=True)
class PartitionIndex:
    """An index of all valid ``vectors`` with their ``partition``, and each partition's size."""

    router: Router
    vectors: DataFrame
    sizes: dict[int, int]

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        probes: int | None = None,
        block_rows: int = 16_384,
    ) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries are validated as in ``build_index`` and never match their own id.
        The score is the inner product in double precision; ties go to the smaller
        id. ``probes`` overrides the router's probe count, and probing all partitions
        is exact. A task compares about ``block_rows`` vectors with as many
        queries, regardless of partition skew. Empty input returns an empty result.
        """
        routed_queries = checkpoint_and_release(
            _route_vectors(
                get_valid_vectors(queries), self.router, probes or self.router.probes
            )
        )
        probes_df = routed_queries.withColumn("partition", explode("partitions")).drop(
            "partitions"
        )
        query_counts = dict(probes_df.groupBy("partition").count().collect())
        num_shards, num_blocks = (
            self._cuts(sizes, block_rows) for sizes in (self.sizes, query_counts)
        )

        def salt_and_group(
            df: DataFrame,
            salt_col: str,
            num_salts: Column,
            replica_col: str,
            num_replicas: Column,
        ):
            grid_cols = {
                salt_col: pmod(F.hash("vec_id"), num_salts),
                replica_col: sequence(lit(0), num_replicas - 1),
            }
            return (
                df.where((num_salts > 0) & (num_replicas > 0))
                .withColumns(grid_cols)
                .withColumn(replica_col, explode(replica_col))
                .repartition(
                    frames.shuffle_partitions(df), "partition", "shard", "block"
                )
                .groupBy("partition", "shard", "block")
            )

        candidates_df = (
            salt_and_group(probes_df, "block", num_blocks, "shard", num_shards)
            .cogroup(
                salt_and_group(self.vectors, "shard", num_shards, "block", num_blocks)
            )
            .applyInArrow(
                lambda query_block, shard: _rerank(query_block, shard, k),
                "query_id long, nearest array<struct<vec_id: long, score: double>>",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            candidates_df.repartition("query_id")
            .select("query_id", inline("nearest"))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(col("rank") <= k)
        )

    def recall(self, queries: DataFrame, k: int = 20) -> float:
        """Return recall@k against a brute-force search, or 1 if there are no true neighbours."""
        join_keys = ["query_id", "vec_id"]
        retrieved_df = self.search(queries, k).select(
            *join_keys, lit(1.0).alias("found")
        )
        ground_truth_df = self.search(queries, k, self.router.partitions).join(
            retrieved_df, join_keys, "left"
        )
        return ground_truth_df.selectExpr(
            "coalesce(avg(coalesce(found, 0)), 1D)"
        ).first()[0]

    def _cuts(self, sizes: dict[int, int], block_rows: int) -> Column:
        """Return the number of blocks that a row's partition is split into."""
        block_counts = (
            math.ceil(sizes.get(n, 0) / block_rows)
            for n in range(self.router.partitions)
        )
        return get(expr(f"array({', '.join(map(str, block_counts))})"), "partition")


def build_index(
    df: DataFrame,
    partitions: int = 128,
    sample_size: int = 8192,
    k: int = 20,
    recall: float = 0.96,
) -> PartitionIndex:
    """Index the output of ``get_valid_vectors``, fitting a router on up to ``sample_size`` rows.

    The router probes enough partitions to reach ``recall`` for the ``k`` nearest neighbours
    in the sample, which is selected by a hash of the ids. For a large table, use more
    partitions and about sixty sampled rows per partition. Vectors whose dimension differs
    from the sample's most common one are dropped. Other columns are ignored.
    """
    vectors = checkpoint_and_release(get_valid_vectors(df))
    sample_table = (
        vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
    )
    lengths = np.diff(
        arrays.from_list_array(sample_table["embedding"].combine_chunks())[1]
    )
    dimension = int(np.bincount(lengths).argmax()) if len(lengths) else 1
    sample = _to_matrix(sample_table.filter(lengths == dimension), dimension)
    router = fit_router(sample, min(partitions, len(sample) // (2 * k)), k, recall)

    indexed_df = _route_vectors(vectors, router, 1).withColumn(
        "partition", get("partitions", 0)
    )
    indexed_df = checkpoint_and_release(indexed_df.drop("partitions"))
    return PartitionIndex(
        router, indexed_df, dict(indexed_df.groupBy("partition").count().collect())
    )


def _route_vectors(vectors: DataFrame, router: Router, num_probes: int) -> DataFrame:
    """Return the vectors of the router's dimension, with their top ``num_probes`` ``partitions``."""

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_partitions = router.likeliest(
                _to_matrix(pa.table(batch), router.dimension), num_probes
            )
            bounds = np.arange(len(batch) + 1) * top_partitions.shape[1]
            partitions = arrays.to_list_array(
                top_partitions.astype(np.int32).ravel(), bounds
            )
            yield batch.append_column("partitions", partitions)

    valid_df = vectors.where(size("embedding") == router.dimension)
    output_schema = valid_df.withColumn(
        "partitions", lit(None).cast("array<int>")
    ).schema
    return valid_df.mapInArrow(route_batches, output_schema)


def _to_matrix(table: pa.Table, dimension: int) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(-1, dimension)


def _rerank(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest neighbours in one shard for each query in a block."""
    query_ids = queries["vec_id"].to_numpy()
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(shard):
        dimension = len(shard["embedding"][0])
        candidate_ids, candidates = _drop_excess_duplicates(
            shard.sort_by("vec_id"), dimension, k + 1
        )
        query_matrix = _to_matrix(queries, dimension)
        batch_size = max(1, _MAX_PRODUCTS_PER_BATCH // len(candidate_ids))
        for start in range(0, len(query_matrix), batch_size):
            batch_slice = slice(start, start + batch_size)
            query_idx, candidate_idx, score = _find_top_k(
                query_matrix[batch_slice],
                candidates,
                query_ids[batch_slice, None] != candidate_ids,
                k,
            )
            results.append((start + query_idx, candidate_ids[candidate_idx], score))
    query_idx, vec_id, score = map(np.concatenate, zip(*results))
    bounds = np.searchsorted(query_idx, np.arange(len(queries) + 1))
    nearest = arrays.to_list_array(arrays.to_struct(vec_id=vec_id, score=score), bounds)
    return pa.table({"query_id": query_ids, "nearest": nearest})


def _drop_excess_duplicates(
    shard: pa.Table, dimension: int, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors. Duplicates tie, so only the first ``max_copies`` of each are needed."""
    vectors = _to_matrix(shard, dimension)
    group_ids = np.unique(
        vectors.view(f"V{8 * dimension}").ravel(), return_inverse=True
    )[1]
    order = np.argsort(group_ids, kind="stable")
    keep_idx = np.sort(
        order[arrays.concat_ranges(0, np.bincount(group_ids)) < max_copies]
    )
    return shard["vec_id"].to_numpy()[keep_idx], vectors[keep_idx]


def _find_top_k(
    queries: np.ndarray, candidates: np.ndarray, is_allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and inner products, best first within each query.

    Matrix multiplication can round identical pairs differently, so it is only used to build
    a shortlist, with an error tolerance. The shortlist is rescored component by component.
    """
    approx_scores = np.where(is_allowed, queries @ candidates.T, -np.inf)
    kth = -min(k, len(candidates))
    tolerance = (
        1e-15 * queries.shape[1] * np.abs(queries) @ np.abs(candidates).max(axis=0)
    )
    below_cutoff = (
        approx_scores
        < (np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance)[:, None]
    )
    query_idx, candidate_idx = np.nonzero(is_allowed & ~below_cutoff)

    score = np.zeros(len(query_idx))
    for query_component, candidate_component in zip(queries.T, candidates.T):
        score += query_component[query_idx] * candidate_component[candidate_idx]
    order = np.lexsort((-score, query_idx))
    top_k = order[arrays.concat_ranges(0, np.bincount(query_idx)) < k]
    return query_idx[top_k], candidate_idx[top_k], score[top_k]

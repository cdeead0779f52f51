"""Graph algorithms implemented with joins and aggregations.

Neighbours are only aggregated with ``min`` or ``sum``, which Spark combines
map-side, so a high-degree node's neighbours are never collected into one row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from stumpline.operators.stages import checkpoint, union_all

_STEPS_PER_JOB = 4
_STEPS_PER_CYCLE = 4 * _STEPS_PER_JOB
_MAX_CYCLES = 100


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node in the single-column ``nodes`` with a representative node as its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node
    merges into the neighbour with the lowest hash, which shrinks any graph by a
    constant fraction per iteration. Even long chains need only O(log n) iterations.
    """
    mappings: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
        )
        representative = F.min(struct(xxhash64("near", lit(len(mappings))), "near"))[
            "near"
        ]
        mapping = neighbours.groupBy("node").agg(representative.alias("component"))
        mappings.append(mapping)
        relabelled_edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = _normalize_edges(relabelled_edges.select("new_a", "new_b"))

    (node_col,) = nodes.columns
    mappings.insert(
        0, nodes.selectExpr(f"`{node_col}` AS node", f"`{node_col}` AS component")
    )
    # Compose the mappings in reverse, so each join is only as large as that iteration's graph.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        composed = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = composed.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels.toDF(node_col, "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least(*edges.columns).alias("a"), greatest(*edges.columns).alias("b")
    return checkpoint(edges.select(*endpoints).where(col("a") != col("b")).distinct())


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each ``node`` with its ``incoming`` and ``outgoing`` weight and PageRank ``score``.

    ``edges`` has ``source``, ``target`` and ``weight`` columns. Dangling nodes
    distribute their score uniformly. That only scales the result, so it is
    enough to solve ``x = 1 + damping * P x`` and normalize by the sum.

    Power iteration needs over a hundred shuffles. Applying reduced rank
    extrapolation after each cycle of steps roughly halves that, by combining the
    cycle's iterates to minimize the residual. Iteration stops when the residual's
    root mean square is below ``tolerance``; every ``x`` is at least 1.
    """
    edges = checkpoint(edges)
    endpoints_expr = (
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, inward, outward)"
    )
    degrees = (
        edges.selectExpr(endpoints_expr)
        .groupBy("node")
        .agg(F.sum("inward").alias("incoming"), F.sum("outward").alias("outgoing"))
    )
    if edges.isEmpty():
        return degrees.withColumn("score", lit(0.0))
    transition_weight = (damping * col("weight") / col("outgoing")).alias("share")
    transitions = checkpoint(
        edges.join(degrees, col("source") == col("node")).select(
            "node", "target", transition_weight
        )
    )

    state = degrees.selectExpr("node", "0D AS x", "1D AS residual")
    for _ in range(_MAX_CYCLES):
        state, rms_residual = _extrapolate(_run_residual_cycle(state, transitions))
        if rms_residual < tolerance:
            total = state.agg(F.sum("x")).first()[0]
            return degrees.join(
                state.select("node", (col("x") / total).alias("score")), "node"
            )
    raise RuntimeError(
        f"PageRank is still off by {rms_residual} after {_MAX_CYCLES} cycles"
    )


def _propagate_residuals(residuals: DataFrame, transitions: DataFrame) -> DataFrame:
    """Propagate residuals one step along the edges and sum them per target node."""
    return (
        transitions.join(residuals.hint("merge"), "node")
        .groupBy(expr("target AS node"))
        .agg(expr("sum(share * residual) AS residual"))
        # The next join infers this filter. Adding it here lets both consumers reuse one shuffle.
        .where("node IS NOT NULL")
    )


def _run_residual_cycle(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one cycle and return each node's ``x`` and per-step residuals ``r0``, ``r1``, ..."""
    residuals = state.selectExpr("node", "residual", "0 AS step")
    cycle_dfs = [state.withColumn("step", lit(0))]
    for first_step in range(1, _STEPS_PER_CYCLE, _STEPS_PER_JOB):
        step_dfs = []
        for step in range(first_step, first_step + _STEPS_PER_JOB):
            residuals = _propagate_residuals(residuals, transitions)
            step_dfs.append(residuals.selectExpr("*", f"{step} AS step"))
        cycle_dfs.append(checkpoint(union_all(step_dfs)))
        residuals = cycle_dfs[-1].where(f"step = {step}")
    pivot_exprs = (
        f"sum(if(step = {n}, residual, 0)) AS r{n}" for n in range(_STEPS_PER_CYCLE + 1)
    )
    aggs = map(expr, ["sum(x) AS x", *pivot_exprs])
    return checkpoint(union_all(cycle_dfs).groupBy("node").agg(*aggs))


def _extrapolate(cycle_df: DataFrame) -> tuple[DataFrame, float]:
    """Return the minimum-residual combination of a cycle's iterates, and its RMS residual.

    Only the Gram matrix of the cycle's residuals is collected to the driver.
    """
    num_residuals = _STEPS_PER_CYCLE + 1
    residual_cols = [f"r{step}" for step in range(num_residuals)]
    inner_products = (
        cycle_df.select(
            posexplode(array(residual_cols)).alias("step", "own"), *residual_cols
        )
        .groupBy("step")
        .agg(*(expr(f"avg(own * {col_name})") for col_name in residual_cols))
    )
    gram = np.array(sorted(inner_products.collect()))[:, 1:]

    coeffs = np.eye(num_residuals)[-1]
    if gram.diagonal().all():
        scale = np.sqrt(gram.diagonal())
        # Later residuals are tiny and nearly collinear, so scale and regularise the system.
        cosines = gram / np.outer(scale, scale) + 1e-13 * np.eye(num_residuals)
        coeffs = np.linalg.solve(cosines, 1 / scale) / scale
        coeffs /= coeffs.sum()

    def build_weighted_sum(weights: np.ndarray) -> str:
        return " + ".join(
            f"{weight!r}D * r{step}" for step, weight in enumerate(weights.tolist())
        )

    # Each iterate is ``x`` plus the residuals of all preceding steps.
    update_expr = build_weighted_sum(1 - coeffs.cumsum())
    state = cycle_df.selectExpr(
        "node", f"x + {update_expr} AS x", f"{build_weighted_sum(coeffs)} AS residual"
    )
    rounding_error = 1e-15 * (coeffs**2 @ gram.diagonal())
    return state, float(np.sqrt(abs(coeffs @ gram @ coeffs) + rounding_error))

"""Mix sources to target sizes by entropy balancing (Hainmueller, 2012).

Chooses per-document sampling rates that meet each source's target while minimizing
relative entropy to a uniform rate of 1. The dual problem is convex, with one
multiplier per source, and gives each document the rate
``min(max_copies, exp(tilt * size))``. Rates are then rounded to integer copy counts.

Per-source state stays in DataFrames, so any number of sources is supported.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    octet_length,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from stumpline.llm import frames, text
from stumpline.llm.frames import checkpoint_and_release
from stumpline.operators.lookups import join_null_safe
from stumpline.operators.sequences import number_rows, running_totals

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_MAX_NEWTON_STEPS = 100
_ROWS_PER_TASK = 200_000
_MAX_BROADCAST_SOURCES = 10_000
_MAX_BROADCAST_NAME_LENGTH = 1000


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df, _ = number_rows(
            sources_df, [asc_nulls_last("source")], "place", after=-1
        )
        weight_array = lit([float(weight) for weight in weights])
        index = (col("place") % len(weights)).cast("int")
        return numbered_df.withColumn("weight", get(weight_array, index)).drop("place")

    return add_weights


def lookup_weights(weights_df: DataFrame) -> WeightFunction:
    """Join weights from a table with one ``weight`` per ``source``. Unlisted sources count as 0."""
    lookup_df = weights_df.select("source", "weight")
    return lambda sources_df: join_null_safe(sources_df, lookup_df, ["source"], "left")


def plan_mix(
    docs: DataFrame, weight_fn: WeightFunction, scale: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """Compute how many ``copies`` of each document to include, up to ``max_copies``.

    ``docs`` requires ``doc_id``, ``text`` and ``source``. A budget of ``scale`` times
    the total word count is allocated to sources by weight. Each ``target`` is capped
    at ``max_copies`` times the ``source_size``, and the excess is redistributed.
    Every row is returned with those three columns, its ``size`` in words and its
    unrounded ``rate``, overwriting any input columns with the same names. Each source
    ends up within half a document of its target, and the result is deterministic.

    Null is treated as its own source. Null or empty text has size 0 and uses no
    budget, so it keeps one copy unless its source's target is 0. Rows with the same
    source, id (including null) and size are rounded together as one document. Long
    texts are counted without truncation. Empty input produces empty output.
    """
    size = text.word_count("text").alias("size")
    sizes_df = checkpoint_and_release(docs.select("doc_id", "source", size))
    histogram_df = _materialize_summary(
        sizes_df.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    sources_df = _materialize_summary(
        histogram_df.groupBy("source").agg(F.sum("words").alias("source_size"))
    )
    num_sources, max_name_length = sources_df.agg(
        count("*"), F.max(octet_length("source"))
    ).first()
    use_broadcast = (
        num_sources <= _MAX_BROADCAST_SOURCES
        and (max_name_length or 0) <= _MAX_BROADCAST_NAME_LENGTH
    )

    def join_on_source(df: DataFrame, per_source_df: DataFrame) -> DataFrame:
        right_df = broadcast(per_source_df) if use_broadcast else per_source_df
        return join_null_safe(df, right_df, ["source"], "left")

    tilts_df = _solve_tilts(
        histogram_df,
        _allocate_targets(weight_fn(sources_df), scale, max_copies),
        max_copies,
        join_on_source,
    )
    cutoffs_df = _compute_priority_cutoffs(
        join_on_source(sizes_df, tilts_df).withColumn(
            "rate", _sampling_rate(max_copies)
        ),
        join_on_source,
    )

    nested_df = frames.nest_input_columns(docs, "doc_id", "source", size)
    rates_df = join_on_source(
        nested_df, join_on_source(tilts_df, cutoffs_df)
    ).withColumn("rate", _sampling_rate(max_copies))
    should_round_up = coalesce(_sampling_priority() <= col("cutoff"), lit(False))
    return frames.restore_input_columns(
        rates_df,
        **{name: col(name) for name in ("size", "source_size", "target", "rate")},
        copies=floor("rate") + should_round_up.cast("long"),
    )


def mix_sources(
    docs: DataFrame, weight_fn: WeightFunction, scale: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated by its copy count from ``plan_mix``."""
    plan_df = plan_mix(
        frames.nest_input_columns(docs, "doc_id", "text", "source"),
        weight_fn,
        scale,
        max_copies,
    )
    repeated_rows = array_repeat("stowed", col("copies").cast("int"))
    return plan_df.select(inline(repeated_rows))


def _materialize_summary(df: DataFrame) -> DataFrame:
    """Checkpoint a frequently read summary and coalesce its partitions based on row count."""
    checkpointed_df = checkpoint_and_release(df)
    return checkpointed_df.coalesce(1 + checkpointed_df.count() // _ROWS_PER_TASK)


def _allocate_targets(
    sources_df: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling until no more sources reach their cap."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources_df = _materialize_summary(sources_df.withColumn("weight", weight))
    max_target = col("source_size") * float(max_copies)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight >= max_target
        num_capped, remaining_words, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum("source_size") * scale
            - F.sum(when(is_capped, max_target).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = least(col("weight") * words_per_weight, max_target)
            return sources_df.select("source", "source_size", target.alias("target"))
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("target") == 0, 0.0).otherwise(capped_rate)


def _solve_tilts(
    histogram_df: DataFrame,
    targets_df: DataFrame,
    max_copies: int,
    join_on_source: Callable[..., DataFrame],
) -> DataFrame:
    """Solve for each source's ``tilt``, with one aggregation per step for gradients and curvatures.

    Applies Newton's method to the log of the expected word count, which is nearly linear
    in the tilt. Falls back to bisection if a step would leave the bracket around the root.
    """
    # Initial bracket: even a one-word document is capped at ``high`` and undersampled at ``low``.
    high = lit(math.log(max_copies) + 1)
    low = least(log(try_divide("target", "source_size")), lit(0.0)) - 1
    initial_tilt = when(
        col("target") >= col("source_size") * max_copies, high
    ).otherwise(0.0)
    state_df = targets_df.withColumns({"low": low, "high": high, "tilt": initial_tilt})

    expected_words = col("words") * _sampling_rate(max_copies)
    slope = when(
        col("tilt") * col("size") <= math.log(max_copies), expected_words * col("size")
    )
    gradient = col("taken") - col("target")
    converged = F.abs(gradient) <= greatest(col("target") * 1e-12, lit(0.01))
    bracket = {
        "low": when(gradient < 0, col("tilt")).otherwise(col("low")),
        "high": when(gradient > 0, col("tilt")).otherwise(col("high")),
    }
    newton_tilt = expr(
        "tilt - ln(try_divide(taken, target)) * try_divide(taken, curvature)"
    )
    next_tilt = (
        when(converged, col("tilt"))
        .when((newton_tilt > col("low")) & (newton_tilt < col("high")), newton_tilt)
        .otherwise((col("low") + col("high")) / 2)
    )

    state_columns = state_df.columns
    num_partitions = max(1, histogram_df.rdd.getNumPartitions())
    for _ in range(_MAX_NEWTON_STEPS):
        state_df = checkpoint_and_release(
            join_on_source(histogram_df, state_df.select(*state_columns))
            .groupBy(*state_columns)
            .agg(F.sum(expected_words).alias("taken"), F.sum(slope).alias("curvature"))
            .withColumns(bracket)
            .withColumn("tilt", next_tilt)
            .coalesce(num_partitions)
        )
        if state_df.where(~converged).isEmpty():
            return state_df.select("source", "source_size", "target", "tilt")
    raise RuntimeError(f"the rates did not converge in {_MAX_NEWTON_STEPS} steps")


def _sampling_priority() -> Column:
    """Return the Pareto sampling priority. Rates with larger fractional parts round up sooner."""
    uniform = (shiftrightunsigned(xxhash64("doc_id", "size"), 12) + 0.5) / 2.0**52
    fraction = col("rate") % 1
    return uniform / (1 - uniform) * try_divide(1 - fraction, fraction)


def _compute_priority_cutoffs(
    rates_df: DataFrame, join_on_source: Callable[..., DataFrame]
) -> DataFrame:
    """Find the per-source priority cutoff at which rounding up offsets words lost to flooring."""
    priorities_df = checkpoint_and_release(
        rates_df.groupBy("source", _sampling_priority().alias("priority"))
        .agg(
            F.sum("size").alias("words"),
            F.sum(col("rate") % 1 * col("size")).alias("owed"),
        )
        .where("priority IS NOT NULL")
    )
    shortfall_df = checkpoint_and_release(
        priorities_df.groupBy("source").agg(F.sum("owed").alias("owed"))
    )
    cumulative_df = running_totals(
        priorities_df.drop("owed"), ["source"], ["priority"], {"added": col("words")}
    )
    return _materialize_summary(
        join_on_source(cumulative_df, shortfall_df)
        .where("added - words / 2 <= owed")
        .groupBy("source")
        .agg(F.max("priority").alias("cutoff"))
    )

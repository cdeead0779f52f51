"""Bin-pack document pieces into few training sequences, using exact complements.

Pieces of equal length are interchangeable, so planning needs only a histogram of
lengths. The plan's size depends on the capacity rather than the corpus, and one
global plan covers all pieces, so no partition is left with a half-empty sequence.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from stumpline.llm import frames

# The piece lengths in a sequence, and the number of sequences with that layout.
Pattern = tuple[tuple[int, ...], int]

_MAX_COMPLEMENTS = 3
_MAX_BROADCAST_RUNS = 500_000
_SLOT_COLUMNS = ("slot_length", "first_rank", "times", "first_sequence", "offset")


class PieceInventory:
    """The remaining pieces, with an index of the sums reachable with one, two or three lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        # ``ways[n, total]`` is the number of ordered choices of n available lengths with that sum.
        self.ways = np.zeros((_MAX_COMPLEMENTS + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length in np.flatnonzero(self.counts).tolist():
            self._index(length, 1)

    def _index(self, length: int, sign: int) -> None:
        """Add a length to the index (``sign`` 1) or remove it (-1), using binomial expansion."""
        for n in range(_MAX_COMPLEMENTS, 0, -1):
            coefficient = 1
            for uses in range(1, n + 1):
                coefficient = coefficient * sign * (n - uses + 1) // uses
                self.ways[n, uses * length :] += (
                    coefficient * self.ways[n - uses, : -uses * length]
                )

    def times(self, lengths: tuple[int, ...]) -> int:
        """Return how many sequences with these lengths the remaining pieces can fill."""
        return min(
            int(self.counts[length]) // uses
            for length, uses in Counter(lengths).items()
        )

    def take(self, lengths: tuple[int, ...]) -> Pattern:
        """Consume pieces to fill as many sequences with these lengths as possible."""
        num_sequences = self.times(lengths)
        for length, uses in Counter(lengths).items():
            self.counts[length] -= uses * num_sequences
            if not self.counts[length]:
                self._index(length, -1)
        return lengths, num_sequences

    def longest(self, chosen: tuple[int, ...], max_length: int) -> int | None:
        """Return the longest length up to ``max_length`` still available after ``chosen``."""
        available = map(int, np.flatnonzero(self.counts[: max_length + 1])[::-1])
        return next(
            (length for length in available if self.times((*chosen, length))), None
        )

    def completed(self, chosen: tuple[int, ...], gap: int) -> tuple[int, ...] | None:
        """Extend ``chosen`` with the fewest lengths that fill the gap exactly, or return None."""
        completions_by_size = (
            self._completions(chosen, gap, n) for n in range(_MAX_COMPLEMENTS + 1)
        )
        return next(
            (
                completion
                for completions in completions_by_size
                for completion in completions
            ),
            None,
        )

    def _completions(
        self, chosen: tuple[int, ...], gap: int, n: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield exact fits with ``n`` more pieces, even splits first to save short ones for small gaps."""
        if not self.ways[n, gap] or not self.times(chosen):
            return
        if n == 0:
            yield chosen
            return
        shortest_lengths = np.arange(gap // n, 0, -1)
        is_feasible = (
            self.ways[1, shortest_lengths] * self.ways[n - 1, gap - shortest_lengths]
            > 0
        )
        for length in shortest_lengths[is_feasible].tolist():
            yield from self._completions((*chosen, length), gap - length, n - 1)


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns that use all ``counts[length]`` pieces of each length.

    Each sequence starts with the longest remaining piece. If it cannot be filled exactly
    with up to three more pieces, the longest that fits is added and the search repeats.
    Pieces that lead to no exact fit are then packed with best-fit decreasing.
    """
    if not all(length and 1 <= length <= capacity for length in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    inventory = PieceInventory(counts, capacity)
    exact_patterns = []
    residual_patterns = []
    while first_length := inventory.longest((), capacity):
        chosen = (first_length,)
        while not (exact_fit := inventory.completed(chosen, capacity - sum(chosen))):
            if not (next_length := inventory.longest(chosen, capacity - sum(chosen))):
                break
            chosen = (*chosen, next_length)
        (exact_patterns if exact_fit else residual_patterns).append(
            inventory.take(exact_fit or chosen)
        )

    residual_counts = Counter()
    for lengths, num_sequences in residual_patterns:
        for length in lengths:
            residual_counts[length] += num_sequences
    return exact_patterns + best_fit_decreasing(residual_counts, capacity)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Place each piece, longest first, in the tightest gap, filling identical sequences in bulk."""
    bins_by_gap: list[tuple[int, tuple[int, ...], int]] = [
        (capacity, (), sum(counts.values()))
    ]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, lengths, num_sequences = bins_by_gap.pop(
                bisect_left(bins_by_gap, (length,))
            )
            per_sequence = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                bins_by_gap,
                (
                    gap - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if num_sequences > num_filled:
                insort(bins_by_gap, (gap, lengths, num_sequences - num_filled))
            remaining -= per_sequence * num_filled
    return [
        (lengths, num_sequences) for _, lengths, num_sequences in bins_by_gap if lengths
    ]


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``pieces`` must have a ``length`` from 1 to ``capacity``, as ``token_pieces`` produces
    for any text; any other length raises an error. Other columns pass through unchanged,
    except that the two output columns are overwritten. Each row is placed once, including
    duplicates. Pieces of equal length are assigned to slots in input order.
    Empty input returns an empty result.
    """
    numbered_df = frames.checkpoint_and_release(
        frames.nest_input_columns(pieces, "length")
        .sortWithinPartitions("length")
        .withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    # A piece's rank within its length is derived from one count per length and partition.
    runs = frames.checkpoint_and_release(
        numbered_df.groupBy("length", "part").agg(
            F.count("*").alias("n"), F.min("serial").alias("at")
        )
    )
    histogram = runs.groupBy("length").agg(F.sum("n"), F.count("*")).collect()
    cumulative_count = F.sum("n").over(Window.partitionBy("length").orderBy("part"))
    rank_offsets = runs.select(
        "length", "part", (cumulative_count - col("n") - col("at")).alias("shift")
    )
    if sum(run_count for _, _, run_count in histogram) <= _MAX_BROADCAST_RUNS:
        rank_offsets = broadcast(rank_offsets)

    plan = plan_sequences({length: count for length, count, _ in histogram}, capacity)
    slots = broadcast(pieces.sparkSession.createDataFrame(_build_slot_table(plan)))
    rank_in_slot = col("serial") + col("shift") - col("first_rank")
    assigned_df = numbered_df.join(rank_offsets, ["length", "part"]).join(
        slots,
        [
            col("length") == col("slot_length"),
            rank_in_slot >= 0,
            rank_in_slot < col("times"),
        ],
    )
    return frames.restore_input_columns(
        assigned_df,
        sequence_id=col("first_sequence") + rank_in_slot,
        offset=col("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            concatenated_ids.alias("ids"),
        )
    )


def _build_slot_table(plan: list[Pattern]) -> pa.Table:
    """Build one row per slot in each pattern, with the rank range of the pieces that fill it."""
    rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for lengths, num_sequences in plan:
        offset = 0
        for length in lengths:
            rows.append(
                (length, next_rank[length], num_sequences, next_sequence_id, offset)
            )
            next_rank[length] += num_sequences
            offset += length
        next_sequence_id += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))

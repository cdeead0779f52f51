"""Remove duplicate byte substrings using suffix arrays built by induced sorting (SA-IS).

The corpus is sharded by content (see ``repeats``), so all occurrences of a substring
land in the same shard. For each shard, we build the suffix array in linear time (Nong,
Zhang and Chan, 2009) and the permuted longest common prefix (PLCP) array (Karkkainen,
Manzini and Puglisi, 2009). A substring is a duplicate if it is a common prefix of two
adjacent suffixes in the suffix array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from stumpline.llm import arrays, frames, repeats, text

_ANCHOR_BYTES = 64
_SENTINEL, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_PENDING = -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    All symbols must be positive except the last, which must be the sentinel 0.
    """
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(symbols, is_s_type)

    partially_sorted = buckets.induce(lms_positions)
    lms_order = (np.cumsum(is_lms) - 1)[partially_sorted[is_lms[partially_sorted]]]
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    if ranks.max() + 1 < len(ranks):
        lms_order = build_suffix_array(ranks)
    return buckets.induce(lms_positions[lms_order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, i.e. those smaller than the next suffix.

    All positions in a run of equal symbols have the same type.
    """
    run_offsets = arrays.run_offsets(symbols)
    run_symbols = symbols[run_offsets[:-1]]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(run_offsets)
    )


class _Buckets:
    """Suffix array buckets, one per first symbol, with L-type suffixes before S-type ones."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray) -> None:
        self.symbols = symbols
        sizes = np.bincount(
            2 * symbols + is_s_type, minlength=2 * int(symbols.max()) + 2
        )
        self.bounds = arrays.offsets_from_sizes(sizes)[::2]
        self.for_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # The symbol preceding each suffix if it starts an L-type (larger) or
        # S-type (smaller) suffix respectively, otherwise 0.
        self.larger_before = np.roll(symbols * ~is_s_type, 1)
        self.smaller_before = np.roll(symbols * is_s_type, 1)

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the leftmost S-type (LMS) ones in two scans."""
        lms_suffixes = lms_suffixes[
            np.argsort(self.symbols[lms_suffixes], kind="stable")
        ]
        counts = np.bincount(self.symbols[lms_suffixes], minlength=len(self.bounds) - 1)
        suffix_array = np.where(self.for_smaller, 0, _PENDING)
        suffix_array[arrays.concat_ranges(self.bounds[1:] - counts, counts)] = (
            lms_suffixes
        )
        _induce_sort(suffix_array, self.bounds.copy(), self.larger_before)

        suffix_array[1:][self.for_smaller[1:]] = _PENDING
        _induce_sort(
            suffix_array[::-1], len(suffix_array) - self.bounds[1:], self.smaller_before
        )
        return suffix_array


def _induce_sort(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan left to right, writing each suffix's predecessor to the next free slot of its bucket.

    The scan depends on its own earlier writes. All slots before the first pending
    one are final, so each iteration processes them as one vectorized batch.
    """
    position = batch_size = 0
    while position < len(suffix_array):
        batch = suffix_array[position : position + 2 * batch_size + 256]
        if batch[min_index := batch.argmin()] == _PENDING:
            batch = batch[:min_index]
        position = position + len(batch)
        batch_size = len(batch)

        symbols = prev_symbols[batch]
        order = np.flatnonzero(symbols)
        order = order[np.argsort(symbols[order], kind="stable")]
        run_offsets = arrays.run_offsets(symbols[order])
        buckets = symbols[order[run_offsets[:-1]]]
        sizes = run_offsets[1:] - run_offsets[:-1]
        slots = np.repeat(bucket_heads[buckets] - run_offsets[:-1], sizes) + np.arange(
            len(order)
        )
        suffix_array[slots] = batch[order] - 1
        bucket_heads[buckets] += sizes


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, given their sort order."""
    starts = lms_positions[order]
    sizes = np.append(np.diff(lms_positions) + 1, 1)[order]
    same_size = np.flatnonzero(sizes[1:] == sizes[:-1])
    left, right = (
        symbols[arrays.concat_ranges(starts[same_size + n], sizes[same_size])]
        for n in (0, 1)
    )
    is_new = np.ones(len(order), bool)
    is_new[same_size + 1] = arrays.reduce_rows(
        np.maximum, left != right, arrays.offsets_from_sizes(sizes[same_size])
    )
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def permuted_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with its predecessor in the suffix array.

    If both suffixes are preceded by the same symbol, the value is the previous one
    minus one. Only the remaining (irreducible) values require symbol comparisons.
    """
    positions = np.arange(len(symbols))
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    irreducible = np.flatnonzero(symbols[positions - 1] != symbols[predecessors - 1])

    # Match end positions are non-decreasing in text order.
    match_ends = positions.copy()
    cursor = irreducible
    prev_cursor = predecessors[irreducible]
    while len(irreducible):
        equal = symbols[cursor] == symbols[prev_cursor]
        irreducible = irreducible[equal]
        cursor = cursor[equal] + 1
        prev_cursor = prev_cursor[equal] + 1
        match_ends[irreducible] = cursor
    return np.maximum.accumulate(match_ends) - positions


def repeated_strings(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of all duplicate ``length``-byte substrings in a shard."""
    separated = np.insert(data.astype(np.uint16) + _FIRST_BYTE, bounds[1:], _SEPARATOR)
    symbols = np.append(separated, np.uint16(_SENTINEL))
    suffix_array = build_suffix_array(symbols)
    matches_previous = (permuted_lcp_array(symbols, suffix_array) >= length)[
        suffix_array
    ]

    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[suffix_array[matches_previous | np.roll(matches_previous, -1)]] = True
    starts = np.flatnonzero(is_repeated[symbols >= _FIRST_BYTE])
    starts = starts[starts + length <= bounds[np.searchsorted(bounds, starts, "right")]]
    return starts, starts + length


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, crowd: int = 1024
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    ``docs`` must have ``doc_id`` and ``text`` columns. Every row is returned with
    ``n_bytes``, ``spans`` (the maximal removed spans), ``n_removed`` and
    ``kept_bytes``, overwriting any existing columns with those names. ``kept_bytes``
    is binary because a span boundary may split a character. All occurrences are
    removed, including overlapping ones within a document, and matches never cross
    document boundaries. ``crowd`` limits the shard size per task and does not affect
    the result.

    Null text is treated as empty. Texts shorter than ``length`` are unchanged, and
    long texts are not truncated. IDs may be null or duplicated: each row is a separate
    document, so duplicate rows match each other. Empty input yields empty output.
    """
    anchor_length = min(_ANCHOR_BYTES, (length + 1) // 2)
    search = repeats.RepeatSearch(
        arrays.from_binary,
        np.uint8,
        repeated_strings,
        length,
        anchor_length,
        crowd,
        block_pieces=1024,
    )
    remove_udf = text.make_text_udf(
        _remove_covered_bytes,
        f"n_bytes long, spans {repeats.SPANS_SCHEMA}, kept binary",
    )
    return frames.restore_input_columns(
        search.mark(docs).withColumn("cut", remove_udf("stowed.text", "covered")),
        n_bytes=col("cut.n_bytes"),
        spans=col("cut.spans"),
        n_removed=col("cut.n_bytes") - octet_length("cut.kept"),
        kept_bytes=col("cut.kept"),
    )


def _remove_covered_bytes(texts: pa.Array, covered: pa.Array) -> pa.Array:
    data, bounds = arrays.from_binary(texts)
    starts, ends, spans = repeats.merge_spans(covered, bounds)
    remaining_bytes = repeats.remove_intervals(data, bounds, starts, ends)
    return arrays.to_struct(n_bytes=np.diff(bounds), spans=spans, kept=remaining_bytes)

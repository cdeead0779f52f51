"""Remove repeated passages of words using relative Lempel-Ziv parsing.

The reference is the corpus itself, split into content-defined blocks (see
``repeats``). Each document segment is factorised greedily against the only block
that can contain a long match for it (Kuruppu, Puglisi and Zobel, 2010). Long factors
are duplicate spans. A greedy parse may split a repeat, so the windows crossing
each factor boundary are also looked up, which makes the result exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from stumpline.llm import arrays, frames, repeats, text

_ANCHOR_WORDS = 8


class ReferenceBlock:
    """A suffix array over text segments, used to find each position's longest match elsewhere.

    Positions include a separator after each segment. Every separator is unique, so
    no match extends past the end of a segment.
    """

    def __init__(self, words: np.ndarray, bounds: np.ndarray) -> None:
        separators = len(words) + np.arange(len(bounds) - 1)
        keys = np.insert(
            np.unique(words, return_inverse=True)[1], bounds[1:], separators
        )
        # Prefix doubling: level ``n`` ranks the positions by their next ``2 ** n`` words.
        self.levels: list[np.ndarray] = []
        while True:
            distinct, ranks = np.unique(keys, return_inverse=True)
            if len(distinct) == len(keys):
                break
            step = 1 << len(self.levels)
            self.levels.append(ranks)
            keys = ranks * len(distinct)
            keys[:-step] += ranks[step:]
        self.ranks = ranks
        self.suffixes = np.argsort(ranks)

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match at any other position."""
        longest = np.zeros(len(positions), np.int64)
        for direction in (-1, 1):
            neighbours = self.suffixes.take(
                self.ranks[positions] + direction, mode="wrap"
            )
            length = np.zeros(len(positions), np.int64)
            for level, ranks in reversed(list(enumerate(self.levels))):
                length += (ranks[positions + length] == ranks[neighbours + length]) * (
                    1 << level
                )
            np.maximum(longest, length, out=longest)
        return longest

    def factorise(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and lengths of all greedy factors, in order. Literals have length 0."""
        positions, lengths = [], []
        while len(starts):
            positions.append(starts)
            lengths.append(self.longest_match(starts))
            starts = starts + np.maximum(lengths[-1], 1)
            starts, ends = starts[starts < ends], ends[starts < ends]
        positions = np.concatenate(positions)
        lengths = np.concatenate(lengths)
        order = np.argsort(positions)
        return positions[order], lengths[order]


def duplicate_spans(
    words: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of a block's long factors and of repeats crossing their boundaries."""
    block = ReferenceBlock(words, bounds)
    segment_bounds = bounds + np.arange(len(bounds))
    positions, lengths = block.factorise(segment_bounds[:-1], segment_bounds[1:] - 1)

    # A suffix of a repeat is also a match, so the factor after the boundary reaches its end.
    boundaries = positions[1:]
    factor_ends = (positions + lengths)[1:]
    first_start = np.maximum(positions[:-1], boundaries - window) + 1
    last_start = np.minimum(boundaries - 1, factor_ends - window)
    crossing_starts = arrays.concat_ranges(
        first_start, np.maximum(last_start - first_start + 1, 0)
    )

    positions = np.concatenate([positions, crossing_starts])
    lengths = np.concatenate([lengths, block.longest_match(crossing_starts)])
    positions = positions[lengths >= window]
    lengths = lengths[lengths >= window]
    starts = positions - (np.searchsorted(segment_bounds, positions, "right") - 1)
    return starts, starts + lengths


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, crowd: int = 1024
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    ``docs`` must have ``doc_id`` and ``text``. Every row is returned with ``n_words``,
    the maximal removed ``spans`` in words, ``n_removed`` and ``kept_text``, which
    replace columns of the same name. All occurrences are removed, even within one document.
    Whitespace following a span is removed with it; other whitespace is preserved.
    Words are compared by 64-bit hashes, without normalization. ``crowd`` limits the
    block size per task and does not affect the result.

    A null text stays null and has no words. A text shorter than the window is
    unchanged, and long texts are not truncated. Ids may be null or duplicated: each row
    is a document, so a repeated row counts as a duplicate. Empty input returns an empty result.
    """
    anchor_words = min(_ANCHOR_WORDS, window)
    search = repeats.RepeatSearch(
        _word_hashes, np.uint64, duplicate_spans, window, anchor_words, crowd
    )
    remove_spans_udf = text.make_text_udf(
        _remove_covered_words,
        f"n_words long, spans {repeats.SPANS_SCHEMA}, kept string",
    )
    return frames.restore_input_columns(
        search.mark(docs).withColumn("cut", remove_spans_udf("stowed.text", "covered")),
        n_words=col("cut.n_words"),
        spans=col("cut.spans"),
        n_removed=expr(
            "aggregate(cut.spans, 0L, (total, span) -> total + span.length)"
        ),
        kept_text=when(col("stowed.text").isNotNull(), col("cut.kept")),
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = text.split_words(texts)
    return words.hashes(), words.bounds


def _remove_covered_words(texts: pa.Array, covered: pa.Array) -> pa.Array:
    words = text.split_words(texts)
    span_starts, span_ends, spans = repeats.merge_spans(covered, words.bounds)
    text_ends = words.byte_bounds[np.searchsorted(words.bounds, span_starts, "right")]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], text_ends
    )
    kept_text = repeats.remove_intervals(
        words.data, words.byte_bounds, words.starts[span_starts], byte_ends
    )
    return arrays.to_struct(
        n_words=np.diff(words.bounds), spans=spans, kept=kept_text.view(pa.string())
    )

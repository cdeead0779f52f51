"""Language-agnostic document statistics for text quality filtering."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from stumpline.llm import arrays, text

# Unlisted bytes count as symbols. Non-ASCII bytes count as lowercase letters.
_BYTE_CLASSES = {
    "symbol_share": b"",
    "lower_share": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
}
STATISTICS = (
    *_BYTE_CLASSES,
    "words",
    "mean_word_bytes",
    "longest_word_bytes",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "words_per_line",
    "distinct_line_share",
    "ended_line_share",
)


def text_statistics(column: Column | str) -> Column:
    """Return a struct of all ``STATISTICS``. Fields are never null; null or empty text yields 0."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return text.make_text_udf(_compute_statistics, schema)(column)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = text.split_words(texts)
    lines = text.split_words(
        texts, in_word=lambda data: (data != 0x0A) & (data != 0x0D)
    )
    hashes = words.hashes()
    sizes = words.ends - words.starts
    word_counts = np.diff(words.bounds)
    has_alnum_edge = text.is_alphanumeric(
        words.data[[words.starts, words.ends - 1]]
    ).any(axis=0)

    sorted_hashes = arrays.sort_within_rows(hashes, words.bounds)
    run_offsets = arrays.run_offsets(sorted_hashes, arrays.row_indices(words.bounds))
    text_run_bounds = np.searchsorted(run_offsets[:-1], words.bounds)
    top_word_counts = arrays.reduce_rows(
        np.maximum, np.diff(run_offsets), text_run_bounds
    )
    trigram_counts = np.maximum(word_counts - 2, 0)
    trigrams = arrays.ngram_hashes(hashes, 3)[
        arrays.concat_ranges(words.bounds[:-1], trigram_counts)
    ]

    stats = {
        **_byte_shares(words.data, words.byte_bounds),
        "words": word_counts,
        "mean_word_bytes": _row_mean(sizes, words.bounds),
        "longest_word_bytes": arrays.reduce_rows(np.maximum, sizes, words.bounds),
        "short_word_share": _row_mean(sizes <= 3, words.bounds),
        "letterless_word_share": _row_mean(~has_alnum_edge, words.bounds),
        "distinct_word_share": _safe_ratio(np.diff(text_run_bounds), word_counts),
        "top_word_share": _safe_ratio(top_word_counts, word_counts),
        "distinct_trigram_share": _distinct_share(
            trigrams, arrays.offsets_from_sizes(trigram_counts)
        ),
        "words_per_line": _safe_ratio(word_counts, np.diff(lines.bounds)),
        "distinct_line_share": _distinct_share(lines.hashes(), lines.bounds),
        "ended_line_share": _row_mean(
            np.isin(lines.data[lines.ends - 1], list(b'.!?"')), lines.bounds
        ),
    }
    return arrays.to_struct(
        **{name: stats[name].astype(np.float64) for name in STATISTICS}
    )


def _byte_shares(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    num_classes = len(_BYTE_CLASSES)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    bin_indices = np.repeat(
        np.arange(len(bounds) - 1) * num_classes, np.diff(bounds)
    ) + byte_to_class.take(data)
    counts = np.bincount(
        bin_indices, minlength=(len(bounds) - 1) * num_classes
    ).reshape(-1, num_classes)
    return dict(zip(_BYTE_CLASSES, _safe_ratio(counts.T, np.diff(bounds))))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _row_mean(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return _safe_ratio(
        arrays.reduce_rows(np.add, values.astype(np.int64), bounds), np.diff(bounds)
    )


def _distinct_share(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return _safe_ratio(
        np.diff(arrays.unique_per_row(values, bounds)[1]), np.diff(bounds)
    )

"""Vectorized word splitting and hashing that avoids creating a Python object per word.

Unless an operator documents otherwise, words are delimited by ASCII whitespace
and null text is treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stumpline.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 19
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space or 0x09-0x0D)."""
    return (data != 0x20) & (data - 0x09 > 4)


def is_upper(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII uppercase letters."""
    return data - ord("A") < 26


def is_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII digits."""
    return data - ord("0") < 10


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII letters, digits or part of a non-ASCII character."""
    return ((data | 0x20) - ord("a") < 26) | is_digit(data) | (data >= 0x80)


@dataclass(frozen=True)
class Words:
    """Word start and end offsets into the UTF-8 ``data``, grouped into texts by ``bounds``."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        sizes = self.ends - self.starts
        hashes = arrays.mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        )

        long_words = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        block_offsets = 8 * arrays.concat_ranges(1, extra_blocks)
        blocks = uint64_view[self.starts[word_indices] + block_offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - block_offsets, 8)]
        block_hashes = arrays.mix64(
            blocks + block_offsets.view(np.uint64) * arrays.GOLDEN_RATIO_64
        )
        hashes[long_words] += arrays.reduce_rows(
            np.add, block_hashes, arrays.offsets_from_sizes(extra_blocks)
        )
        return hashes + sizes.view(np.uint64) * arrays.GOLDEN_RATIO_64


def split_words(
    texts: pa.Array,
    lower: bool = False,
    in_word: Callable[[np.ndarray], np.ndarray] = is_not_space,
) -> Words:
    """Split each text into maximal runs of ``in_word`` bytes. ``lower`` affects ASCII only."""
    data, byte_bounds = arrays.from_binary(texts)
    if lower:
        data = data | is_upper(data).view(np.uint8) * np.uint8(0x20)
    word_mask = np.concatenate([[False], in_word(data), [False]])
    continues_word = word_mask[:-1] & word_mask[1:]
    continues_word[byte_bounds] = False
    starts = np.flatnonzero(word_mask[1:] ^ continues_word)
    ends = np.flatnonzero(word_mask[:-1] ^ continues_word)
    return Words(data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds))


def iter_slices(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of roughly ``target_bytes`` bytes."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = arrays.run_offsets(ends // target_bytes).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any other columns."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        parts = list(iter_slices(columns[0])) or [slice(0, 0)]
        return pa.concat_arrays(
            [func(*(column[part] for column in columns)) for part in parts]
        )

    # Mark as nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()


def word_count(text: Column | str) -> Column:
    """Count the words in a text column. Several times faster than a regular expression."""
    return make_text_udf(
        lambda texts: pa.array(np.diff(split_words(texts).bounds)), "long"
    )(text)

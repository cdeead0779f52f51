"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from stumpline.llm import arrays, frames, text
from stumpline.operators.stages import spread

_DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Chunks are deduplicated per dictionary, so a larger size means less repeated tokenization.
_BYTES_PER_DICTIONARY = 32 << 20


def token_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    vocabulary: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``
    (packed little-endian uint32). Every piece except a document's first has exactly
    ``capacity`` tokens. ``vocabulary`` is the path to a byte-level BPE tokenizer's
    JSON file, which defaults to one in ``TOKENIZER_DIR`` and is broadcast to the
    executors. Special token strings in the input are encoded as ordinary text.

    Null or empty text yields one piece containing only ``end_id``. Each row is a
    separate document, even if its ID is null or duplicated. Other columns are ignored.
    """
    path = vocabulary or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        _load_byte_level_definition(Path(path))
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in frames.coalesce_batches(batches, _BYTES_PER_DICTIONARY):
            encoder = encoder or ChunkEncoder(tokenizer_broadcast.value)
            for part in map(
                batch.__getitem__,
                text.iter_slices(batch["text"], _BYTES_PER_DICTIONARY),
            ):
                for rows, ids, bounds in encoder.encode(part["text"]):
                    ids_with_eos = np.insert(ids, bounds[1:], end_id)
                    yield _pieces(
                        part["doc_id"][rows],
                        ids_with_eos,
                        np.diff(bounds) + 1,
                        capacity,
                    )
        del encoder
        arrays.release_memory()

    texts = spread(docs.select(col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(
        encode_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class ChunkEncoder:
    """Tokenizer wrapper that produces identical IDs but encodes each distinct word once per batch."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        # Byte-level token strings use one character per byte.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, token IDs and per-text offsets for each slice of ``texts``."""
        data, byte_bounds = arrays.from_binary(texts)
        parts = list(text.iter_slices(texts))
        starts = [
            _chunk_starts(texts[part]) + int(byte_bounds[part.start]) for part in parts
        ]
        chunk_offsets = np.concatenate([*starts, [len(data)]], dtype=np.int32)
        chunks = (
            arrays.to_binary(data, chunk_offsets).view(pa.string()).dictionary_encode()
        )
        ids, id_bounds = self._encode_distinct(chunks.dictionary)

        dict_indices = chunks.indices.to_numpy()
        chunk_bounds = np.searchsorted(chunk_offsets, byte_bounds)
        for part in parts:
            part_bounds = chunk_bounds[part.start : part.stop + 1]
            part_indices = dict_indices[part_bounds[0] : part_bounds[-1]]
            sizes = id_bounds[part_indices + 1] - id_bounds[part_indices]
            bounds = arrays.offsets_from_sizes(sizes)[part_bounds - part_bounds[0]]
            yield part, ids[
                arrays.concat_ranges(id_bounds[part_indices], sizes)
            ], bounds

    def _encode_distinct(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        def encode_block(start: int) -> list[int]:
            words = [chunks[start : start + 256].to_pylist()]
            options = {"is_pretokenized": True, "add_special_tokens": False}
            return self.tokenizer.encode_batch_fast(words, **options)[0].ids

        ids = np.fromiter(
            chain.from_iterable(map(encode_block, range(0, len(chunks), 256))), "<u4"
        )
        token_starts = arrays.offsets_from_sizes(self.token_bytes[ids])
        return ids, np.searchsorted(token_starts, arrays.from_binary(chunks)[1])


def _chunk_starts(texts: pa.Array) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer always splits, regardless of context."""
    data, bounds = arrays.from_binary(texts)
    # Any other UTF-8 lead byte could start a whitespace character.
    starts_non_space = (data - 0x21 < 0x5E) | (data - 0xC3 < 0x1E) | (data >= 0xE4)
    starts_non_space[bounds[bounds < len(data)]] = False
    in_word = text.is_alphanumeric(data)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & starts_non_space[1:]
    is_boundary[1:-1] |= in_word[:-1] & (data[:-1] < 0x80) & ~in_word[1:]
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary[:-1]).astype(np.int32)


def _load_byte_level_definition(path: Path) -> str:
    tokenizer_json = path.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_supported_options = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not has_supported_options
        or config["normalizer"]
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return tokenizer_json


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = (sizes - 1) // capacity + 1
    row = np.repeat(np.arange(len(sizes)), piece_counts)
    piece = arrays.concat_ranges(0, piece_counts)
    end = sizes[row] - (piece_counts[row] - 1 - piece) * capacity
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row),
            "piece": piece.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": arrays.to_binary(ids, arrays.offsets_from_sizes(length)),
        }
    )

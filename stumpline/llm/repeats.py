"""Find duplicate windows across a corpus by co-locating them in small blocks.

A corpus-wide index does not fit in a single task, and comparing all pairs of blocks
is quadratic. Blocks are therefore partitioned by content rather than by position:

1. A window's *anchor* is its minimizer, the n-gram with the smallest hash. Equal
   windows have equal anchors. Consecutive windows sharing an anchor form a *piece*.
2. Only hashes are shuffled to find the anchors that occur more than once. Identical
   pieces are counted and deduplicated, so a passage is processed once regardless of
   how many copies it has.
3. The distinct pieces of an anchor are fetched into the same block, which is searched
   with the caller's index.
4. Skewed anchors, those with too many distinct pieces, are repartitioned by the longer
   context that equal windows must share, down to single windows if necessary.

No step misses a duplicate window. Pieces are treated as identical if two 64-bit hashes match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, first, lit, struct
from xxhash import xxh3_64_intdigest

from stumpline.llm import arrays, frames, text
from stumpline.llm.frames import ROW_KEY, checkpoint_and_release
from stumpline.operators.stages import spread, union_all

SPANS_SCHEMA = "array<struct<start: long, length: long>>"

# ``also`` holds the packed ``_LOCATION_COLUMNS`` of each duplicate occurrence seen by the same task.
_LOCATION_COLUMNS = [*ROW_KEY, "start"]
_SPAN_SCHEMA = "id_key long, text_key long, start long, also binary, length long"
# ``lead`` is the number of symbols before the anchor; ``route`` is the partition key for blocks.
_OCCURRENCE_SCHEMA = f"{_SPAN_SCHEMA}, lead long, route long, content long"
_PIECE_SCHEMA = f"{_OCCURRENCE_SCHEMA}, symbols binary"
_PIECE_KEY = ["route", "content"]
_WINDOWS_PER_BATCH = 1 << 16
_FAN_OUT = 8
_SPANS_PER_BUCKET = 1_000_000

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class RepeatSearch:
    """A search for all windows of ``window`` symbols that occur at two or more positions.

    ``read`` converts texts to a ragged array of ``dtype`` symbols. ``search`` takes
    a block as a ragged array and the window size, and returns the starts and ends of
    intervals that cover exactly the block's repeated windows. An anchor has
    ``anchor`` symbols and is split if it has more than ``crowd`` distinct pieces;
    a block holds about ``block_pieces`` pieces. These three settings do not affect the result.
    """

    read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    dtype: type
    search: Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]
    window: int
    anchor: int
    crowd: int
    block_pieces: int = 256

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "a window needs at least one symbol, and no fewer than its anchor"
            )

    def mark(self, docs: DataFrame) -> DataFrame:
        """Nest the input columns and add each document's ``covered`` spans, or null if it has none."""
        covered = self._covered(spread(docs.select(*frames.row_key(), "text")))
        return frames.nest_input_columns(docs, *frames.row_key()).join(
            covered, ROW_KEY, "left"
        )

    def _covered(self, texts: DataFrame) -> DataFrame:
        anchors = texts.select("text").mapInArrow(self._anchors, "route long")
        repeated_anchors = checkpoint_and_release(
            anchors.groupBy("route").count().where("count > 1")
        )
        occurrences = checkpoint_and_release(
            texts.mapInArrow(self._places, _OCCURRENCE_SCHEMA).join(
                repeated_anchors, "route", "semi"
            )
        )

        duplicate_spans = []
        blocks = []
        width = self._choices
        while True:
            distinct_pieces = checkpoint_and_release(_deduplicate_pieces(occurrences))
            duplicates = occurrences.drop("symbols").join(
                distinct_pieces.where("copies > 1"), _PIECE_KEY, "semi"
            )
            duplicate_spans.append(
                duplicates.select(*_LOCATION_COLUMNS, "also", "length")
            )

            pieces = _find_unresolved_pieces(distinct_pieces)
            pieces = checkpoint_and_release(
                pieces if blocks else self._fetched(pieces, texts)
            )
            blocks.append(pieces.where(col("variants") <= self.crowd))
            skewed_pieces = pieces.where(col("variants") > self.crowd)
            if skewed_pieces.isEmpty():
                break
            width = math.ceil(width / _FAN_OUT)
            occurrences = skewed_pieces.withColumn("width", lit(width)).mapInArrow(
                self._split, _PIECE_SCHEMA
            )

        matched_spans = (
            union_all(blocks)
            .select(*_LOCATION_COLUMNS, "route", "symbols")
            .repartition(frames.shuffle_partitions(texts), "route")
            .sortWithinPartitions("route")
            .mapInArrow(self._search_blocks, _SPAN_SCHEMA)
        )
        estimated_spans = repeated_anchors.agg(F.sum("count")).first()[0] or 0
        num_buckets = max(
            frames.shuffle_partitions(texts), estimated_spans // _SPANS_PER_BUCKET
        )
        return checkpoint_and_release(
            _group_spans_by_document(
                union_all([checkpoint_and_release(matched_spans), *duplicate_spans]),
                num_buckets,
            )
        )

    @property
    def _choices(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.window - self.anchor + 1

    def _pieces(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row index, start, length, lead and anchor hash of all pieces, chunk by chunk."""
        for chunk_start in range(0, len(symbols) - self.window + 1, _WINDOWS_PER_BATCH):
            chunk = symbols[
                chunk_start : chunk_start + _WINDOWS_PER_BATCH + self.window - 1
            ]
            hashes = arrays.ngram_hashes(chunk, self.anchor)
            minimizer_pos = _sliding_argmin(hashes, self._choices)
            runs = arrays.run_offsets(minimizer_pos)
            anchor_pos = chunk_start + minimizer_pos[runs[:-1]].astype(np.int64)

            row_idx = np.searchsorted(offsets, anchor_pos, "right") - 1
            start = np.maximum(chunk_start + runs[:-1], offsets[row_idx])
            end = np.minimum(
                chunk_start + runs[1:] + self.window - 1, offsets[row_idx + 1]
            )
            columns = (
                row_idx,
                start,
                end - start,
                anchor_pos - start,
                hashes[anchor_pos - chunk_start].view(np.int64),
            )
            yield tuple(column[end - start >= self.window] for column in columns)

    def _anchors(self, batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in text.iter_slices(batch["text"]):
                routes = [
                    piece[-1]
                    for piece in self._pieces(*self.read(batch["text"][row_slice]))
                ]
                if routes:
                    yield pa.record_batch({"route": np.concatenate(routes)})

    def _places(self, batches: Batches) -> Batches:
        for batch in batches:
            for docs in map(batch.__getitem__, text.iter_slices(batch["text"])):
                symbols, offsets = self.read(docs["text"])
                if chunks := list(self._pieces(symbols, offsets)):
                    row_idx, start, length, lead, route = map(
                        np.concatenate, zip(*chunks)
                    )
                    columns = {
                        "start": start - offsets[row_idx],
                        "length": length,
                        "lead": lead,
                    }
                    content_hash = _hash_substrings(symbols, start, length)
                    yield _deduplicate_batch(
                        _build_occurrence_batch(
                            docs, row_idx, **columns, route=route, content=content_hash
                        )
                    )

    def _fetched(self, occurrences: DataFrame, texts: DataFrame) -> DataFrame:
        """Add the ``symbols`` of each occurrence, reading each document only once."""
        fields = ["start", "length", "lead", *_PIECE_KEY, "variants"]

        def extract_symbols(batches: Batches) -> Batches:
            for batch in batches:
                for docs in map(batch.__getitem__, text.iter_slices(batch["text"])):
                    symbols, offsets = self.read(docs["text"])
                    pieces, piece_offsets = arrays.from_list_array(docs["wanted"])
                    row_idx = arrays.row_indices(piece_offsets)
                    columns = {name: pieces.field(name).to_numpy() for name in fields}
                    substrings = _extract_substrings(
                        symbols, offsets[row_idx] + columns["start"], columns["length"]
                    )
                    yield _build_occurrence_batch(
                        docs, row_idx, **columns, symbols=substrings
                    )

        pieces_by_doc = occurrences.groupBy(*ROW_KEY).agg(
            collect_list(struct(*fields)).alias("wanted")
        )
        output_schema = f"{_OCCURRENCE_SCHEMA}, variants long, symbols binary"
        return (
            texts.join(pieces_by_doc, ROW_KEY)
            .mapInArrow(extract_symbols, output_schema)
            .dropDuplicates(_PIECE_KEY)
        )

    def _split(self, batches: Batches) -> Batches:
        """Split pieces into bins of ``width`` leads, keyed by the context shared by a bin's windows."""
        for pieces in filter(len, batches):
            symbols, offsets = self._symbols(pieces)
            width = pieces["width"][0].as_py()
            max_lead = pieces["lead"].to_numpy()
            min_lead = max_lead - (np.diff(offsets) - self.window)
            bin_counts = max_lead // width - min_lead // width + 1
            row_idx = np.repeat(np.arange(len(pieces)), bin_counts)
            bin_low = width * arrays.concat_ranges(min_lead // width, bin_counts)
            bin_high = np.minimum(bin_low + width, self._choices) - 1

            anchor_pos = offsets[row_idx] + max_lead[row_idx]
            context_hash = _hash_substrings(
                symbols, anchor_pos - bin_low, self.window - (bin_high - bin_low)
            )
            route = arrays.mix64(
                (pieces["route"].to_numpy()[row_idx] + bin_low).view(np.uint64)
            )
            lead = np.minimum(bin_high, max_lead[row_idx])
            length = self.window + lead - np.maximum(bin_low, min_lead[row_idx])
            split_pieces = _build_occurrence_batch(
                pieces,
                row_idx,
                start=pieces["start"].to_numpy()[row_idx] + max_lead[row_idx] - lead,
                length=length,
                lead=lead,
                route=route.view(np.int64) ^ context_hash,
                content=_hash_substrings(symbols, anchor_pos - lead, length),
                symbols=_extract_substrings(symbols, anchor_pos - lead, length),
            )
            yield _deduplicate_batch(split_pieces)

    def _search_blocks(self, batches: Batches) -> Batches:
        for block in frames.rebatch_by_key(batches, "route", self.block_pieces):
            symbols, offsets = self._symbols(block)
            starts, ends = self.search(symbols, offsets, self.window)
            row_idx, starts, ends = _merge_within_rows(starts, ends, offsets)
            start = block["start"].to_numpy()[row_idx] + starts - offsets[row_idx]
            yield _build_occurrence_batch(
                block, row_idx, start=start, length=ends - starts
            )

    def _symbols(self, pieces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, byte_offsets = arrays.from_binary(pieces["symbols"])
        return data.view(self.dtype), byte_offsets // np.dtype(self.dtype).itemsize


def merge_spans(
    covered: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Merge each row's ``covered`` spans, returning flat starts, flat ends and a ``SPANS_SCHEMA`` column."""
    spans, span_offsets = arrays.from_list_array(covered)
    starts = offsets[arrays.row_indices(span_offsets)] + spans.field("start").to_numpy()
    ends = starts + spans.field("length").to_numpy()
    row_idx, starts, ends = _merge_within_rows(starts, ends, offsets)
    merged = arrays.to_struct(start=starts - offsets[row_idx], length=ends - starts)
    return (
        starts,
        ends,
        arrays.to_list_array(merged, np.searchsorted(row_idx, np.arange(len(offsets)))),
    )


def remove_intervals(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint intervals and return each row's remaining bytes as a binary column."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = arrays.offsets_from_sizes(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    return arrays.to_binary(data[keep_mask], offsets - removed_before)


def _deduplicate_batch(occurrences: pa.RecordBatch) -> pa.RecordBatch:
    """Keep one row per distinct piece in a batch, packing the duplicates' locations into ``also``."""
    route, content_hash = (occurrences[name].to_numpy() for name in _PIECE_KEY)
    order = np.argsort(content_hash)
    runs = arrays.run_offsets(route[order], content_hash[order])
    duplicate_locations = _stack_locations(occurrences)[np.delete(order, runs[:-1])]
    packed = arrays.to_binary(
        duplicate_locations.ravel(),
        len(_LOCATION_COLUMNS) * (runs - np.arange(len(runs))),
    )
    deduplicated = occurrences.take(order[runs[:-1]])
    return deduplicated.set_column(
        deduplicated.schema.get_field_index("also"), "also", packed
    )


def _deduplicate_pieces(occurrences: DataFrame) -> DataFrame:
    """Return an arbitrary occurrence of each piece, with its number of ``copies``."""
    copies = expr(f"sum(1 + length(also) div {8 * len(_LOCATION_COLUMNS)}) AS copies")
    first_values = (
        first(name).alias(name)
        for name in occurrences.drop("also", *_PIECE_KEY).columns
    )
    return occurrences.groupBy(*_PIECE_KEY).agg(copies, *first_values)


def _group_spans_by_document(spans: DataFrame, num_buckets: int) -> DataFrame:
    """Return each document's merged ``covered`` spans, shuffling occurrences in packed buckets."""

    def bucket_by_document(batches: Batches) -> Batches:
        for batch in batches:
            packed, offsets = arrays.from_binary(batch["also"])
            duplicate_locations = packed.view(np.int64).reshape(
                -1, len(_LOCATION_COLUMNS)
            )
            columns = dict(
                zip(
                    _LOCATION_COLUMNS,
                    np.concatenate([_stack_locations(batch), duplicate_locations]).T,
                )
            )
            length = batch["length"].to_numpy()
            length = np.append(
                length, length.repeat(np.diff(offsets) // (8 * len(_LOCATION_COLUMNS)))
            )
            doc_hash = arrays.mix64(
                (columns["id_key"] ^ columns["text_key"]).view(np.uint64)
            )
            yield frames.pack_into_buckets(
                doc_hash, num_buckets, **columns, length=length
            )

    output_schema = (
        "bucket int, id_key binary, text_key binary, start binary, length binary"
    )
    bucketed = spans.mapInArrow(bucket_by_document, output_schema)
    return frames.reduce_buckets(
        bucketed,
        _merge_bucket_spans,
        f"id_key long, text_key long, covered {SPANS_SCHEMA}",
    )


def _merge_bucket_spans(cells: pa.Table) -> pa.Table:
    columns = [
        frames.unpack(cells, name, np.int64) for name in (*_LOCATION_COLUMNS, "length")
    ]
    order = np.lexsort(columns[:2])
    id_key, text_key, start, length = (column[order] for column in columns)
    doc_offsets = arrays.run_offsets(id_key, text_key)
    spans = arrays.to_list_array(
        arrays.to_struct(start=start, length=length), doc_offsets
    )
    symbol_offsets = arrays.offsets_from_sizes(
        arrays.reduce_rows(np.maximum, start + length, doc_offsets)
    )
    first_idx = doc_offsets[:-1]
    covered = merge_spans(spans, symbol_offsets)[2]
    return pa.table(
        {
            "id_key": id_key[first_idx],
            "text_key": text_key[first_idx],
            "covered": covered,
        }
    )


def _find_unresolved_pieces(distinct_pieces: DataFrame) -> DataFrame:
    """Return pieces whose route has multiple ``variants``, unless all are already known duplicates."""
    route_stats = distinct_pieces.groupBy("route").agg(
        count("*").alias("variants"), F.min("copies").alias("fewest")
    )
    unresolved_routes = checkpoint_and_release(
        route_stats.where("variants > 1 AND fewest = 1").drop("fewest")
    )
    return distinct_pieces.join(unresolved_routes, "route")


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, by their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)


def _merge_within_rows(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Shift each row by its index so that intervals from adjacent rows are never merged.
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    starts, ends = arrays.merge_intervals(starts + row_idx, ends + row_idx)
    row_idx = np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
    return row_idx, starts - row_idx, ends - row_idx


def _hash_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    slices = map(slice, starts.tolist(), (starts + lengths).tolist())
    digests = map(xxh3_64_intdigest, map(memoryview(symbols).__getitem__, slices))
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)


def _extract_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return arrays.to_binary(
        symbols[arrays.concat_ranges(starts, lengths)],
        arrays.offsets_from_sizes(lengths),
    )


def _stack_locations(occurrences: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([occurrences[name].to_numpy() for name in _LOCATION_COLUMNS])


def _build_occurrence_batch(
    source: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a batch of single occurrences, taking document keys from ``source`` at ``row_idx``."""
    keys = {name: source[name].take(row_idx) for name in ROW_KEY}
    return pa.record_batch(
        {**keys, "start": start, "also": pa.repeat(b"", len(row_idx)), **columns}
    )

"""Split JSON files into records and fields, preserving the raw source text.

Spark's parsers do not expose source offsets. They would re-serialize each field,
which rounds its numbers, and they limit the size of a whole file. Instead, the
standard library's decoder validates each file and finds the offsets in one pass.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stumpline.operators.stages import use_small_batches

BAD_JSON = "bad_json"
TOO_LARGE = "too_large"

_BYTES_PER_BATCH = 8 * 1024 * 1024
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")


class _JsonScanner:
    """Scan the outer levels of a JSON document, raising ``ValueError`` on malformed input."""

    def __init__(self, text: str):
        self._text = text
        self._at = _WHITESPACE_PATTERN.match(text).end()
        # Nested values are only validated, so the ``len`` hooks avoid materializing them. ``int``
        # rejects NaN and Infinity, which Python would otherwise accept as valid JSON.
        self._skip = json.JSONDecoder(
            object_pairs_hook=len, parse_int=len, parse_float=len, parse_constant=int
        ).raw_decode

    def records(self) -> list[dict[str, str] | None]:
        """Return each record as a dict of field name to raw JSON, or ``None`` if not an object."""
        records = (
            self._listed(self._record, "]") if self._take("[") else [self._record()]
        )
        if self._at < len(self._text):
            raise ValueError("text follows the value")
        return records

    def _record(self) -> dict[str, str] | None:
        if self._take("{"):
            return dict(self._listed(self._member, "}"))
        self._value()
        return None

    def _member(self) -> tuple[str, str]:
        name = self._value()
        if not name.startswith('"') or not self._take(":"):
            raise ValueError("a member has no name")
        return json.loads(name), self._value()

    def _listed(self, parse_item: Callable, closing_token: str) -> list:
        items = []
        while not self._take(closing_token):
            if items and not self._take(","):
                raise ValueError("a comma is missing")
            items.append(parse_item())
        return items

    def _value(self) -> str:
        start = self._at
        end = self._skip(self._text, self._at)[1]
        self._at = _WHITESPACE_PATTERN.match(self._text, end).end()
        return self._text[start:end]

    def _take(self, token: str) -> bool:
        matched = self._text.startswith(token, self._at)
        if matched:
            self._at = _WHITESPACE_PATTERN.match(self._text, self._at + 1).end()
        return matched


def _parse_records(content: bytes, fields: Sequence[str]) -> list[dict]:
    try:
        records = _JsonScanner(content.decode()).records()
    except ValueError:
        return [{"file_fault": BAD_JSON}]
    except RecursionError:
        return [{"file_fault": TOO_LARGE}]
    return [
        {"record_number": record_number, "is_object": record is not None}
        | {name: record[name] for name in fields if name in (record or ())}
        for record_number, record in enumerate(records, start=1)
    ] or [{}]


def split_records(
    files: DataFrame,
    fields: Sequence[str],
    reader: Callable | None = None,
    digest: str = "",
) -> DataFrame:
    """Explode ``file_text`` into one row per record: the whole file, or each top-level array element.

    Adds ``record_number`` (1-based), ``is_object`` and the raw JSON of each of
    ``fields`` (null if absent). A file with no records yields one row with a null
    ``record_number``. Its ``file_fault`` is null for an empty array, ``bad_json`` if it
    is malformed, and ``too_large`` if it is nested thousands of levels deep.
    ``digest`` names an optional column for the MD5 checksum of the source file.

    If given, ``reader`` adds ``file_text`` to the Arrow batches and ``files`` is only a listing.
    The same Python worker then reads and splits each file, so Spark sends it no file content.
    """
    use_small_batches(files.sparkSession)
    passthrough_cols = [name for name in files.columns if name != "file_text"]
    string_cols = [*fields, digest] if digest else fields
    record_schema = pa.schema(
        {
            "file_fault": pa.string(),
            "record_number": pa.int64(),
            "is_object": pa.bool_(),
        }
        | dict.fromkeys(string_cols, pa.string())
    )

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in reader(batches) if reader else batches:
            file_indices, rows, buffered_size = [], [], 0
            for file_index, text in enumerate(batch["file_text"]):
                content, file_metadata = text.as_py() or b"", {}
                if digest and text.is_valid:
                    file_metadata[digest] = hashlib.md5(
                        content, usedforsecurity=False
                    ).hexdigest()
                for row in _parse_records(content, fields):
                    if buffered_size >= _BYTES_PER_BATCH:
                        yield build_output_batch(batch, file_indices, rows)
                        file_indices, rows, buffered_size = [], [], 0
                    file_indices.append(file_index)
                    rows.append(row | file_metadata)
                    buffered_size += sum(len(row.get(name, "")) for name in fields)
            if rows:
                yield build_output_batch(batch, file_indices, rows)

    def build_output_batch(
        batch: pa.RecordBatch, file_indices: list[int], rows: list[dict]
    ) -> pa.RecordBatch:
        passthrough = batch.select(passthrough_cols).take(file_indices)
        parsed = pa.RecordBatch.from_pylist(rows, record_schema)
        return pa.record_batch(
            passthrough.columns + parsed.columns,
            names=passthrough_cols + record_schema.names,
        )

    output_schema = files.select(passthrough_cols).schema[:]
    output_schema.add("file_fault", "string").add("record_number", "long").add(
        "is_object", "boolean"
    )
    for name in string_cols:
        output_schema.add(name, "string")
    if not reader:
        files = files.withColumn("file_text", col("file_text").cast("binary"))
    return files.mapInArrow(split_batches, output_schema)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

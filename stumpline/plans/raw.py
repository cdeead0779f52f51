"""Raw layer ingestion: one row per record, with its three fields unparsed and lineage columns."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    try_parse_json,
)

from stumpline.functions.json_values import kind_of
from stumpline.functions.labels import first_matching_label
from stumpline.operators.json_records import TOO_LARGE, split_records
from stumpline.operators.stages import checkpoint, union_all
from stumpline.sources.landing import (
    file_reader,
    is_unfinished,
    list_files,
    repartition_by_size,
)
from stumpline.sources.tables import Load, StaleTableError, Table
from stumpline.warehouse import Warehouse

log = logging.getLogger(__name__)

# An empty array is not an error, but it is recorded as a reject so the file is not read again.
NO_RECORDS = "no_records"

RECORD_FIELDS = ("meta", "info", "innings")

# Spark's JSON parsers handle any input below this size; larger input may hit their limits.
_SAFE_PARSE_BYTES = 16_000_000


def _is_too_large(json_text: Column) -> Column:
    return (octet_length(json_text) > _SAFE_PARSE_BYTES) & try_parse_json(
        json_text
    ).isNull()


def parse_raw_records(files: DataFrame, reader: Callable | None = None) -> DataFrame:
    """Split files into raw rows, setting a rejection ``reason`` on those that cannot be loaded.

    A file with no records yields one rejected row with a null record number. A valid
    record too big for the curated layer to parse is rejected as ``too_large``.
    If ``reader`` is given, the ``file_text`` column is not required; see ``split_records``.
    """
    files = files.select("file_name", "modified_ts", *([] if reader else ["file_text"]))
    meta, info, innings = map(col, RECORD_FIELDS)
    reason = first_matching_label(
        {
            NO_RECORDS: col("record_number").isNull(),
            "not_object": ~col("is_object"),
            "bad_meta": kind_of(meta) != "object",
            "bad_info": kind_of(info).isin("missing", "null"),
            "bad_innings": kind_of(innings) != "array",
            TOO_LARGE: _is_too_large(info) | _is_too_large(innings),
        }
    )
    return split_records(
        files, RECORD_FIELDS, reader, digest="stg_file_hashkey"
    ).select(
        col("file_name").alias("stg_file_name"),
        "stg_file_hashkey",
        col("modified_ts").alias("stg_modified_ts"),
        col("record_number").alias("stg_file_row_number"),
        *RECORD_FIELDS,
        coalesce("file_fault", reason).alias("reason"),
    )


def update_seen_files(warehouse: Warehouse) -> None:
    """Update ``seen_files`` incrementally, reading only the raw loads it has not processed."""
    raw_table = warehouse.match_raw
    seen_files = warehouse.seen_files
    try:
        loads, overwrite = seen_files.pending_from(raw_table), False
    except StaleTableError:
        loads, overwrite = raw_table.loads(), True
    if loads:
        file_name_expr = "stg_file_name AS file_name"
        loaded = raw_table.read(loads).selectExpr(file_name_expr)
        rejected = raw_table.rejects.read(loads).selectExpr(
            file_name_expr, "stg_modified_ts AS rejected_ts"
        )
        seen_files.write(
            union_all([loaded, rejected]).distinct(), Load(loads[-1], overwrite)
        )


def filter_new_files(files: DataFrame, seen_files: DataFrame) -> DataFrame:
    """Return the listed files that no previous load has processed.

    A file name with rows in the raw table is never reloaded, even if its contents
    change. A fully rejected file is retried once it is modified.
    """
    is_processed = expr(
        "file_name = seen_name AND nvl(rejected_ts = modified_ts, true)"
    )
    return files.join(
        seen_files.withColumnRenamed("file_name", "seen_name"),
        is_processed,
        "left_anti",
    )


def ingest_files(
    raw_table: Table, listing: DataFrame, landing_dir: str, load: Load
) -> None:
    """Write the files' valid and rejected records as one load, and verify the row count."""
    observation = Observation()
    records = parse_raw_records(
        repartition_by_size(listing), file_reader(raw_table.spark, landing_dir)
    ).observe(
        observation,
        count_if(col("reason").isNull()).alias("accepted"),
        count("reason").alias("rejected"),
        count_if(col("reason") == TOO_LARGE).alias(TOO_LARGE),
    )
    raw_table.write_checked(records.withColumn("load", lit(load.number)), [load])
    counts = observation.get
    written_count = raw_table.read([load.number]).count()
    if written_count != counts["accepted"]:
        raise RuntimeError(
            f"raw load {load.number} has {written_count} of {counts['accepted']} rows"
        )
    log.info(
        "raw load %d: %d loaded, %d rejected",
        load.number,
        written_count,
        counts["rejected"],
    )
    if counts[TOO_LARGE]:
        log.warning(
            "%d records are too large; see %s",
            counts[TOO_LARGE],
            raw_table.rejects.folder.path,
        )


def load_all_files(
    warehouse: Warehouse, landing_dir: str, prefix: str = "", unfinished: str = ""
) -> None:
    """Create or replace the raw table from every file under ``prefix`` in the landing directory.

    Files whose names contain a match for the regex ``unfinished`` are left for a later load.
    """
    raw_table = warehouse.match_raw
    listing = list_files(warehouse.spark, landing_dir, prefix).where(
        ~is_unfinished(unfinished)
    )
    # Load numbers keep increasing so that downstream tables can detect that they are stale.
    ingest_files(raw_table, listing, landing_dir, raw_table.next_load(replaces=True))
    update_seen_files(warehouse)


def load_new_files(
    warehouse: Warehouse, landing_dir: str, prefix: str = "", unfinished: str = ""
) -> Load | None:
    """Append new files to the raw table without opening those already processed.

    Returns the load that was written, or ``None`` if there were no new files.
    Files are matched by name against ``seen_files``, not by content or against the raw table.
    """
    update_seen_files(warehouse)
    listing = list_files(warehouse.spark, landing_dir, prefix).where(
        ~is_unfinished(unfinished)
    )
    listing = checkpoint(filter_new_files(listing, warehouse.seen_files.rows()))
    if listing.isEmpty():
        return None
    load = warehouse.match_raw.next_load()
    ingest_files(warehouse.match_raw, listing, landing_dir, load)
    update_seen_files(warehouse)
    return load

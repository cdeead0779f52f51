"""Inspect the landing folder and the raw table without loading anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    md5,
    nullif,
    struct,
    when,
)

from stumpline.functions.json_values import kind_of
from stumpline.functions.labels import first_matching_label
from stumpline.functions.scoring import null_to_zero
from stumpline.operators.documents import RECORD_KEY
from stumpline.operators.json_records import split_records
from stumpline.operators.stages import spread, union_all
from stumpline.plans.raw import RECORD_FIELDS, NO_RECORDS, parse_raw_records
from stumpline.schemas import LANDED_FILES, MATCH_RAW
from stumpline.sources.landing import (
    file_reader,
    is_unfinished,
    list_files,
    read_files,
    repartition_by_size,
)
from stumpline.sources.tables import read_table


def build_manifest(landing: str, raw: DataFrame, unfinished: str = "") -> DataFrame:
    """Classify each landed or loaded file as ``new``, ``loaded``, ``changed`` or ``removed``.

    Changed files need attention because loads never reread a file name that is already loaded.
    Files skipped by the ``unfinished`` pattern get the status ``unfinished`` and no content key.
    """
    listing = list_files(raw.sparkSession, landing)
    is_skipped = is_unfinished(unfinished)
    hashed_files = read_files(listing.where(~is_skipped), landing).select(
        "file_name", "size_bytes", md5("file_text").alias("content_key"), "modified_ts"
    )
    landed_files = union_all([hashed_files, listing.where(is_skipped)])
    loaded_files = raw.groupBy(
        col("stg_file_name").alias("file_name"), "stg_file_hashkey"
    ).count()
    same_content = bool_or(col("content_key") == col("stg_file_hashkey"))
    status_rules = {
        "unfinished": is_skipped & col("size_bytes").isNotNull(),
        "new": F.sum("count").isNull(),
        "removed": col("content_key").isNull(),
        "loaded": same_content,
        "changed": ~same_content,
    }
    return (
        landed_files.join(loaded_files, "file_name", "full")
        .groupBy(*landed_files.columns)
        .agg(
            null_to_zero(F.sum("count")).alias("raw_rows"),
            first_matching_label(status_rules).alias("status"),
        )
    )


def inspect_records(spark: SparkSession, landing: str, prefix: str = "") -> DataFrame:
    """Return the JSON field types and full ``info`` of each landed record, whether valid or not.

    ``prefix`` selects one file or subfolder; by default the whole folder is read.
    """
    listing = repartition_by_size(list_files(spark, landing, prefix))
    records = split_records(listing, RECORD_FIELDS, file_reader(spark, landing))
    field_types = (kind_of(col(name)).alias(f"{name}_kind") for name in RECORD_FIELDS)
    info = nullif(col("info"), lit("null"))
    return records.where(col("record_number").isNotNull()).select(
        "file_name",
        "record_number",
        "modified_ts",
        *field_types,
        info.alias("info_json"),
    )


def load_report(records: DataFrame) -> DataFrame:
    """Summarize each file's load status, record counts and first failed record."""
    row_number = col("stg_file_row_number")
    reason = col("reason")
    file_stats = records.groupBy(col("stg_file_name").alias("file_name")).agg(
        count(row_number).alias("records_seen"),
        count_if(reason.isNull()).alias("records_loaded"),
        F.min(when(reason != NO_RECORDS, struct(row_number, reason))).alias("error"),
    )
    status = (
        when(col("error").isNull(), "loaded")
        .when(col("records_loaded") > 0, "partly_loaded")
        .otherwise("failed")
    )
    return file_stats.select(
        "file_name",
        status.alias("status"),
        "records_seen",
        "records_loaded",
        col("error.reason").alias("first_error"),
        col("error.stg_file_row_number").alias("first_error_record"),
    )


def raw_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the raw load on the ``landed_files`` table and return the load report."""
    files = spread(read_table(spark, data_dir, LANDED_FILES))
    return load_report(parse_raw_records(files))


def raw_table_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return up to ``rows`` arbitrary raw rows, each with the table's total row count."""
    raw = read_table(spark, data_dir, MATCH_RAW)
    table_rows = lit(raw.count()).cast("bigint").alias("table_rows")
    return raw.select(*RECORD_KEY, "meta", "info", table_rows).limit(rows)

"""Deduplicate to one document per match.

A match may be resent in another file, and a file may be loaded any number of
times. Deduplication uses an aggregation with a map-side combine, so even a
heavily skewed match id shuffles only one header per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from stumpline.operators.lookups import (
    can_broadcast,
    shuffle_hash_if_small,
    split_by_key_bitmap,
)

RECORD_KEY = ("stg_file_name", "stg_file_row_number")
DOCUMENT_KEY = ("match_id", *RECORD_KEY)
VERSION_ORDER = ("stg_modified_ts", *RECORD_KEY)


def with_match_id(df: DataFrame) -> DataFrame:
    """Rename ``match_type_number`` to ``match_id``, its name downstream of the curated layer."""
    return df.withColumnRenamed("match_type_number", "match_id")


def filter_with_match_id(headers: DataFrame) -> DataFrame:
    """Return the headers with a non-null ``match_id``."""
    return with_match_id(headers).where(col("match_id").isNotNull())


def first_headers(
    headers: DataFrame, *columns: str, order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the ``order`` columns and ``columns`` of the first document for each match id."""
    first_header = F.min(struct(*order, *columns)).alias("header")
    return (
        filter_with_match_id(headers)
        .groupBy("match_id")
        .agg(first_header)
        .select("match_id", "header.*")
    )


def get_latest_headers(headers: DataFrame, *columns: str) -> DataFrame:
    """Return the lineage columns and ``columns`` of the latest document for each match id."""
    latest_header = F.max(struct(*VERSION_ORDER, *columns)).alias("header")
    return (
        filter_with_match_id(headers)
        .groupBy("match_id")
        .agg(latest_header)
        .select("match_id", "header.*")
    )


def has_duplicates(headers: DataFrame) -> bool:
    """Check whether any document key occurs more than once in ``headers``."""
    return (
        not filter_with_match_id(headers)
        .groupBy(*DOCUMENT_KEY)
        .count()
        .where("count > 1")
        .isEmpty()
    )


def join_by_document(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner join ``df`` to ``headers`` on the document key, leaving each document in one partition.

    Downstream aggregations and windows whose keys include the document key need no shuffle.
    ``df`` must already be deduplicated, so that no document is larger than its source file.
    """
    headers = shuffle_hash_if_small(headers.drop("stg_modified_ts"))
    return with_match_id(df).join(headers, list(DOCUMENT_KEY))


def prefilter_by_headers(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Prune rows of matches not in ``headers`` during the scan, using a best-effort broadcast filter.

    This is only an optimization. The caller must still join with the headers.
    """
    df = with_match_id(df)
    match_ids = headers.select("match_id")
    if can_broadcast(match_ids):
        return df.join(broadcast(match_ids), "match_id", "left_semi")
    return split_by_key_bitmap(df, match_ids)[0]

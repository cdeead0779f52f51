"""Current-state tables that hold the latest revision of each match.

The star schema always keeps a match's first document. For consumers that need the
latest version, these two tables upsert the entire match when a newer document arrives.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, struct, when

from stumpline.functions.dates import is_before
from stumpline.functions.scoring import ball_score, is_ball
from stumpline.operators.balls import over_offset, tally_wide_rows, unpack
from stumpline.operators.documents import (
    DOCUMENT_KEY,
    RECORD_KEY,
    VERSION_ORDER,
    get_latest_headers,
    prefilter_by_headers,
    with_match_id,
)
from stumpline.operators.lookups import broadcast_if_small, anti_join
from stumpline.operators.stages import checkpoint
from stumpline.plans.backfill import MIDPOINT
from stumpline.schemas import DELIVERIES, MATCH_DETAILS, POSITION_COLUMNS, TableSpec
from stumpline.sources.tables import read_table
from stumpline.sources.upserts import RangePartitionedTable
from stumpline.warehouse import Warehouse

_MATCH_KEY = "match_type_number"
_DATE_PARTS = ("event_year", "event_month", "event_day")
_HEADER_COLUMNS = {
    name: dtype
    for name, dtype in MATCH_DETAILS.columns.items()
    if name not in _DATE_PARTS
}

CURRENT_HEADERS = TableSpec(
    "current", "match_details", {**_HEADER_COLUMNS, "revisions": "int"}
)
CURRENT_DELIVERIES = replace(DELIVERIES, layer="current")


@dataclass(frozen=True)
class CurrentMatches:
    """One header and one set of delivery rows per match id."""

    headers: RangePartitionedTable
    deliveries: RangePartitionedTable

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        matches_per_folder: int = 100_000,
        num_folders: int = 16,
    ) -> CurrentMatches:
        """Open both tables. Use a higher ``num_folders`` for large archives; never change it."""
        tables = map(warehouse.table, (CURRENT_HEADERS, CURRENT_DELIVERIES))
        return cls(
            *(
                RangePartitionedTable(
                    table, _MATCH_KEY, matches_per_folder, num_folders
                )
                for table in tables
            )
        )

    def merge(self, headers: DataFrame, deliveries: DataFrame) -> None:
        """Upsert matches that are new or have a newer document in ``headers``.

        Versions are compared against the stored header, which is written last.
        Rerunning therefore redoes an interrupted merge in full and is a no-op
        after a successful one.
        """
        self.deliveries.finish()
        self.headers.finish()
        changed_headers = checkpoint(self._newer(headers))
        affected_ranges = changed_headers.agg(
            collect_set(self.headers.range_of("match_id"))
        ).first()[0]
        if not affected_ranges:
            return

        key_columns = (_MATCH_KEY, *RECORD_KEY, *POSITION_COLUMNS, "over_no")
        value_columns = [name for name in DELIVERIES.columns if name not in key_columns]
        packed = tally_wide_rows(
            prefilter_by_headers(deliveries, changed_headers),
            over_offset(),
            *value_columns,
        )
        packed = packed.join(
            changed_headers, list(DOCUMENT_KEY), "left_semi"
        ).withColumnRenamed("match_id", _MATCH_KEY)
        changed_headers = changed_headers.withColumnRenamed("match_id", _MATCH_KEY)
        changed_keys = broadcast_if_small(changed_headers.select(_MATCH_KEY))
        for table, incoming_rows in (
            (
                self.deliveries,
                unpack(
                    self.deliveries.cluster(packed).sortWithinPartitions(_MATCH_KEY)
                ),
            ),
            (self.headers, self.headers.cluster(changed_headers)),
        ):
            unchanged_rows = anti_join(table.read(affected_ranges), changed_keys)
            table.replace_ranges(
                unchanged_rows.unionByName(incoming_rows), affected_ranges
            )

    def _newer(self, headers: DataFrame) -> DataFrame:
        value_columns = [
            name for name in _HEADER_COLUMNS if name not in (_MATCH_KEY, *VERSION_ORDER)
        ]
        version = struct(*VERSION_ORDER)
        stored_versions = with_match_id(self.headers.read()).select(
            "match_id", "revisions", version.alias("stored")
        )
        return (
            get_latest_headers(headers, *value_columns)
            .join(stored_versions, "match_id", "left")
            .where(col("stored").isNull() | (version > col("stored")))
            .withColumn("revisions", coalesce(col("revisions") + 1, lit(0)))
            .drop("stored")
        )


def match_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    merge_from: str = MIDPOINT,
) -> DataFrame:
    """Load documents modified before ``merge_from``, upsert the rest, and summarize each match."""
    current = CurrentMatches.of(Warehouse(spark, root))
    headers = read_table(spark, data_dir, MATCH_DETAILS)
    deliveries = read_table(spark, data_dir, DELIVERIES)
    is_initial_load = is_before("stg_modified_ts", merge_from)
    current.merge(headers.where(is_initial_load), deliveries)
    current.merge(headers.where(~is_initial_load), deliveries)

    balls_by_match = current.deliveries.read().where(is_ball()).groupBy(_MATCH_KEY)
    scores = balls_by_match.agg(
        count("*").alias("balls"), F.sum(ball_score()).alias("score")
    )
    action = (
        when(col("revisions") > 0, "updated")
        .when(is_initial_load, "kept")
        .otherwise("inserted")
    )
    return (
        with_match_id(current.headers.read().join(scores, _MATCH_KEY, "left"))
        .select(
            "match_id", *RECORD_KEY, "venue", action.alias("action"), "balls", "score"
        )
        .fillna(0, ["balls", "score"])
    )

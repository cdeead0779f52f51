"""A reporting view of the curated tables, deduplicated to one document per match."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from stumpline.operators import balls, documents
from stumpline.operators.stages import task_count_for_files
from stumpline.schemas import DELIVERIES, MATCH_DETAILS, MATCH_PLAYERS
from stumpline.sources.tables import read_table


@dataclass(frozen=True)
class Matches:
    """The first document for each match id, with its player and delivery rows.

    Every returned row includes the requested header columns.
    """

    data_dir: str
    headers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, *header_columns: str) -> Matches:
        headers_df = read_table(spark, data_dir, MATCH_DETAILS)
        return cls(data_dir, documents.first_headers(headers_df, *header_columns))

    def where(self, condition: Column) -> Matches:
        """Filter matches by a condition on their header."""
        return Matches(self.data_dir, self.headers.where(condition))

    def having(self, *header_columns: str) -> Matches:
        """Drop matches with a null in any of the given header columns."""
        return Matches(self.data_dir, self.headers.dropna(subset=header_columns))

    def joined(self, per_match_df: DataFrame) -> Matches:
        """Left join extra header columns from a DataFrame with one row per ``match_id``."""
        return Matches(
            self.data_dir, self.headers.join(per_match_df, "match_id", "left")
        )

    def team_sheets(self) -> DataFrame:
        """Return one row per match, ``team`` and listed ``player_name``."""
        roster_df = read_table(self.headers.sparkSession, self.data_dir, MATCH_PLAYERS)
        players_df = documents.with_match_id(roster_df).selectExpr(
            *documents.DOCUMENT_KEY, "country AS team", "player_name"
        )
        return documents.join_by_document(players_df.distinct(), self.headers)

    def tally(
        self,
        *group_by: Column | str,
        where: Column | None = None,
        extremes: Sequence[Column] = (),
    ) -> DataFrame:
        """Return delivery row counts as ``n``, partitioned by document; see ``balls.tally``."""
        counts_df = balls.tally(self._deliveries(where), *group_by, extremes=extremes)
        num_partitions = task_count_for_files(counts_df)
        if num_partitions > counts_df.sparkSession.sparkContext.defaultParallelism:
            # AQE would size partitions by the packed rows, not by the deliveries they expand to.
            counts_df = counts_df.repartition(num_partitions, *documents.DOCUMENT_KEY)
        return documents.join_by_document(counts_df, self.headers)

    def delivery_rows(
        self, *columns: Column | str, where: Column | None = None
    ) -> DataFrame:
        """Return deduplicated delivery rows with their positions and ``columns``."""
        return balls.unpack(self.tally(*columns, where=where))

    def _deliveries(self, condition: Column | None) -> DataFrame:
        df = read_table(self.headers.sparkSession, self.data_dir, DELIVERIES)
        return df if condition is None else df.where(condition)

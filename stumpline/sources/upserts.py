"""Two strategies for upserting into a Parquet table by key without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by, struct

from stumpline.sources.folders import Folder
from stumpline.sources.tables import Load, Table, partitioned_writer


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table for small, frequent upserts: loads append changes, and reads deduplicate by key."""

    table: Table
    key: tuple[str, ...]
    compact_after: int = 100

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self.latest(self.table.read())

    def latest(self, versions_df: DataFrame) -> DataFrame:
        """Return the row with the highest ``load`` for each key."""
        value_cols = [name for name in self.table.spec.columns if name not in self.key]
        latest_row = max_by(struct(*value_cols), "load").alias("newest")
        return (
            versions_df.groupBy(*self.key).agg(latest_row).select(*self.key, "newest.*")
        )

    def upsert(self, changes_df: DataFrame, load: Load) -> None:
        """Upsert ``changes_df``, which must have one row per key.

        Once ``compact_after`` loads exist, the new load is written as a full snapshot. That
        makes the previous loads redundant, so a crash while archiving them loses no data.
        """
        previous_loads = self.table.loads()
        if len(previous_loads) < self.compact_after:
            self.table.write(changes_df, load)
            return
        incoming_df = changes_df.selectExpr(
            *self.table.spec.casts, f"{load.number} AS load"
        )
        self.table.write(self.latest(self.table.read().unionByName(incoming_df)), load)
        for number in previous_loads:
            self.table.set_aside(self.table.load_folder(number))


@dataclass(frozen=True)
class RangePartitionedTable:
    """A copy-on-write table partitioned by integer key range, so updates leave no stale rows.

    Only affected ranges are rewritten. The feed numbers matches in the order they are
    played, so new and corrected matches fall into few ranges. Ranges are assigned
    round-robin to a fixed number of partitions (``folders``), however sparse the keys are.
    """

    table: Table
    key: str
    keys_per_range: int = 100_000
    folders: int = 16

    def range_of(self, key: str) -> Column:
        return expr(
            f"pmod(`{key}` div {self.keys_per_range}, {self.folders}) AS key_range"
        )

    def read(self, ranges: Sequence[int] | None = None) -> DataFrame:
        """Read all rows, or only the given key ranges."""
        if not self.table.folder.exists():
            return self.table.rows()
        reader = self.table.spark.read.schema(
            f"{self.table.spec.ddl}, key_range bigint"
        )
        df = reader.parquet(self.table.folder.path)
        if ranges is not None:
            df = df.where(col("key_range").isin(list(ranges)))
        return df.drop("key_range")

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance new rows by key range, to avoid every task writing a file to every partition.

        AQE splits a large range across as many tasks as needed.
        """
        with_range_df = df.select("*", self.range_of(self.key))
        return with_range_df.hint("rebalance", "key_range").drop("key_range")

    def replace_ranges(self, df: DataFrame, ranges: Sequence[int]) -> None:
        """Overwrite the partitions in ``ranges`` with ``df``, including any that end up empty.

        The rows are not shuffled, so they should come from ``read`` or ``cluster``.
        """
        with_range_df = df.selectExpr(*self.table.spec.casts).select(
            "*", self.range_of(self.key)
        )
        with self.table.layer.staging(self.table.spec.name) as staging_dir:
            partitioned_writer(with_range_df, "key_range").parquet(staging_dir.path)
            for key_range in ranges:
                (staging_dir / f"key_range={key_range}").create()
            staging_dir.move_to(self._ready)
        self.finish()

    def finish(self) -> None:
        """Swap in the fully written partitions. Call this first when recovering from a crash."""
        for name in self._ready.names():
            if name.startswith("key_range="):
                self.table.set_aside(self.table.folder / name)
                (self._ready / name).move_to(self.table.folder / name)
        self.table.set_aside(self._ready)

    @property
    def _ready(self) -> Folder:
        return self.table.layer / "_ready" / self.table.spec.name

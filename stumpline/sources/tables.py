"""Parquet tables that are written atomically, one load at a time.

A table is a plain Parquet folder partitioned by ``load``. Spark writes each load
to a staging folder, and a single rename commits it to the table. Readers
therefore never see a partial load, and the highest load number tells a restarted
job where to resume. This requires a single writer per table and a file
system with atomic folder renames.

Finalized loads can be compacted into one folder, and a folder can be rewritten to
remove rows, each also with a single rename (see ``parts``). Rows keep their load numbers.

Stored rows are never physically deleted. Replaced data is archived under
``_replaced`` next to the table, where an operator can restore or expire it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, collect_set, regexp_extract

from stumpline.operators.lookups import can_broadcast, anti_join
from stumpline.operators.stages import (
    checkpoint,
    use_small_tasks_if_large,
    set_default_conf,
    task_count_for_rows,
)
from stumpline.schemas import TableSpec
from stumpline.session import RECOMMENDED_SETTINGS
from stumpline.sources.folders import Folder
from stumpline.sources.parts import Part, resolve_parts

# The default ``maxFileAge`` of seven days would silently skip files with older timestamps.
UNLIMITED_FILE_AGE = "365000d"

_LOAD_PREFIX = "load="
_ACCEPTED = "accepted"
# Column that preserves each row's original load number in a rewritten part.
_MERGED_LOAD_COLUMN = "merged_load"
_BYTES_PER_FILE = 256 * 1024 * 1024
_MAX_WRITERS_CONFIG = "spark.sql.maxConcurrentOutputFileWriters"


class StaleTableError(RuntimeError):
    """Raised when a table cannot be loaded incrementally because its source was replaced."""


@dataclass(frozen=True)
class Load:
    """A single write to a table: its sequence number and whether it overwrites the table."""

    number: int
    replaces: bool = False


FULL_LOAD = Load(1, replaces=True)


@dataclass(frozen=True)
class Table:
    """A Parquet table defined by a ``TableSpec`` and stored under the warehouse root."""

    root: Folder
    spec: TableSpec
    subfolders: tuple[str, ...] = ()

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def layer(self) -> Folder:
        return self.root / self.spec.layer

    @property
    def folder(self) -> Folder:
        return self.layer / self.spec.name

    @property
    def rejects(self) -> Table:
        """The quarantine table that stores rejected rows with their ``reason``."""
        columns = {**self.spec.columns, "reason": "string"}
        spec = TableSpec(self.spec.layer, f"{self.spec.name}_rejects", columns)
        return Table(self.root, spec, subfolders=("reason",))

    def parts(self) -> list[Part]:
        """Return the table's current parts in load order."""
        return resolve_parts(self.folder.names())[0]

    def loads(self, after: int = 0) -> list[int]:
        """Return the committed load numbers greater than ``after``, in ascending order."""
        return [
            number for part in self.parts() for number in part.loads if number > after
        ]

    def last_load(self) -> int:
        """Return the latest load number, or 0 if the table has never been written."""
        return max((part.last for part in self.parts()), default=0)

    def next_load(self, replaces: bool = False) -> Load:
        return Load(self.last_load() + 1, replaces)

    def pending_from(self, source: Table) -> list[int]:
        """Return the loads of ``source`` that this table has not processed yet."""
        last_processed = self.last_load()
        source_loads = source.loads()
        if last_processed and last_processed not in source_loads:
            raise StaleTableError(
                f"{source.spec.name} was replaced; rebuild {self.spec.name}"
            )
        return [number for number in source_loads if number > last_processed]

    def read(self, loads: Sequence[int] | None = None) -> DataFrame:
        """Read all rows, or only the given loads, with a ``load`` column.

        Parts that contain none of the requested loads are pruned before file listing.
        """
        if loads is None:
            return self._read_parts(self.parts())
        requested = set(loads)
        all_parts = self.parts() if requested else []
        parts = [part for part in all_parts if not requested.isdisjoint(part.loads)]
        df = self._read_parts(parts)
        fully_covered = all(requested.issuperset(part.loads) for part in parts)
        return df if fully_covered else df.where(col("load").isin(list(loads)))

    def rows(self) -> DataFrame:
        """Read all rows, selecting only the declared columns."""
        return self.read().select(*self.spec.columns)

    def kept_by(self, load: Load) -> DataFrame:
        """Return the existing rows that remain after writing ``load``."""
        return self.read([] if load.replaces else None)

    @contextmanager
    def excerpt(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize a subset of this table for repeated reads within a ``with`` block.

        Unlike a checkpoint, this uses Parquet, which is compact and gives readers size statistics.
        """
        with self.layer.staging(self.spec.name) as staging_dir:
            df.write.options(**self.spec.options).parquet(staging_dir.path)
            yield self.spark.read.schema(df.schema).parquet(staging_dir.path)

    def read_stream(self) -> DataFrame:
        """Read the table as a stream. Each micro-batch contains only complete loads.

        Rows are re-emitted with the same ``load`` when their loads are compacted or rewritten.
        """
        self.folder.create()
        storage_spec = replace(
            self.spec, columns={**self.spec.columns, _MERGED_LOAD_COLUMN: "int"}
        )
        df = read_table_stream(self.spark, self.folder.path, storage_spec)
        # Parse the load number from the path, because a stream that starts on an
        # empty table would never discover ``load`` as a partition column.
        path_load = regexp_extract(
            "_metadata.file_path", f"/{_LOAD_PREFIX}([0-9]+)/[^/]+$", 1
        )
        return df.withColumn("load", _load_number(path_load)).drop(_MERGED_LOAD_COLUMN)

    def write(
        self, df: DataFrame, load: Load, not_before: Future | None = None
    ) -> None:
        """Write ``df`` as one load. Columns are resolved by name and cast to their declared types.

        If ``not_before`` is given, the load is published only after that future succeeds.
        """
        writer = df.selectExpr(*self.spec.casts).write
        with self.layer.staging(self.spec.name) as staging_dir:
            writer.options(**self.spec.options).parquet(staging_dir.path)
            if not_before:
                not_before.result()
            self.publish(staging_dir, load)

    def write_checked(self, df: DataFrame, loads: Sequence[Load]) -> None:
        """Write rows with a null ``reason`` to this table and the rest to ``rejects``, in one pass.

        Each row's ``load`` column determines which of ``loads`` it is written to.
        """
        reason_expr = f"nvl(reason, '{_ACCEPTED}') AS reason"
        output_df = df.selectExpr(*self.spec.casts, "load", reason_expr)
        writer = partitioned_writer(output_df, "load", "reason")
        with self.layer.staging(self.spec.name) as staging_dir:
            writer.options(**self.spec.options).parquet(staging_dir.path)
            for load in loads:
                self._publish_checked(staging_dir, load)

    def publish(self, staging_dir: Folder, load: Load) -> None:
        """Commit a fully written staging folder as a load of this table."""
        if load.replaces:
            self.set_aside(self.folder)
        staging_dir.move_to(self.load_folder(load.number))

    def mark(self, load: Load) -> None:
        """Mark a load as complete, even if it produced no rows for this table."""
        self.load_folder(load.number).create()

    def compact(self, through: int) -> None:
        """Compact the loads up to ``through`` into a single part with few files.

        A large, previously compacted part is skipped until the later loads reach
        half its size, so the part count and the rewrites per row both grow only
        logarithmically. Nothing is written if there is nothing to compact.
        Each file is written by one task, so files are limited by row count as well as size.
        """
        selected, total_bytes = [], 0
        for part in reversed([part for part in self.parts() if part.last <= through]):
            part_bytes = (self.folder / part.name).size()
            if part.first < part.last and part_bytes > max(
                2 * total_bytes, _BYTES_PER_FILE
            ):
                break
            selected.insert(0, part)
            total_bytes += part_bytes
        if len(selected) > 1 or (selected and not selected[0].revision):
            df = self._read_parts(selected).withColumnRenamed(
                "load", _MERGED_LOAD_COLUMN
            )
            num_files = max(
                task_count_for_rows(df.count()),
                math.ceil(total_bytes / _BYTES_PER_FILE),
            )
            writer = partitioned_writer(df.coalesce(num_files), *self.subfolders)
            with self.layer.staging(self.spec.name) as staging_dir:
                writer.options(**self.spec.options).parquet(staging_dir.path)
                staging_dir.move_to(
                    self.folder / Part(selected[0].first, selected[-1].last, 1).name
                )
        self._retire_superseded()

    def replace_rows(self, keys_df: DataFrame, added: DataFrame | None = None) -> None:
        """Delete the rows that match ``keys_df`` and insert ``added`` into the latest load.

        Only affected parts are rewritten, and each one is committed atomically.
        """
        parts, insert_parts = self.parts(), []
        if added is not None:
            added = checkpoint(added.selectExpr(*self.spec.casts))
        if added is not None and not added.isEmpty():
            last_part = (
                parts.pop() if parts else Part(FULL_LOAD.number, FULL_LOAD.number)
            )
            (self.folder / last_part.name).create()
            insert_parts = [last_part]
            partition_exprs = (
                f"{last_part.last} AS load",
                f"'{last_part.label}' AS part",
            )
            added = added.selectExpr(*self.spec.casts, *partition_exprs)
        else:
            added = self._read_parts([], labelled=True)

        # A full load or compaction leaves most rows in the first part, so scan it separately.
        if (
            affected := self._holding(parts[:1], keys_df)
            + self._holding(parts[1:], keys_df)
            + insert_parts
        ):
            retained_df = anti_join(self._read_parts(affected, labelled=True), keys_df)
            df = retained_df.unionByName(added).withColumnRenamed(
                "load", _MERGED_LOAD_COLUMN
            )
            writer = partitioned_writer(df, "part", *self.subfolders).options(
                **self.spec.options
            )
            with self.layer.staging(self.spec.name) as staging_dir:
                writer.parquet(staging_dir.path)
                for part in affected:
                    (staging_dir / f"part={part.label}").create()
                    (staging_dir / f"part={part.label}").move_to(
                        self.folder / part.revised().name
                    )
        self._retire_superseded()

    def set_aside(self, part: Folder) -> None:
        """Archive the table folder, or one of its parts, under ``_replaced`` if it exists."""
        if part.exists():
            part.move_to((self.layer / "_replaced").new_name(self.spec.name))

    def load_folder(self, number: int) -> Folder:
        return self.folder / f"{_LOAD_PREFIX}{number}"

    def _read_parts(self, parts: Sequence[Part], labelled: bool = False) -> DataFrame:
        """Read the given parts with a ``load`` column and, if ``labelled``, a ``part`` column."""
        if not parts:
            schema = f"{self.spec.ddl}, load int" + (
                ", part string" if labelled else ""
            )
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.option("basePath", self.folder.path)
        paths = [(self.folder / part.name).path for part in parts]
        if not labelled and not any(part.revision for part in parts):
            return use_small_tasks_if_large(
                reader.schema(f"{self.spec.ddl}, load int").parquet(*paths)
            )
        reader = reader.schema(
            f"{self.spec.ddl}, {_MERGED_LOAD_COLUMN} int, load string"
        )
        df = use_small_tasks_if_large(reader.parquet(*paths))
        label_cols = [col("load").alias("part")] if labelled else []
        return df.select(
            *self.spec.columns, _load_number(col("load")).alias("load"), *label_cols
        )

    def _holding(self, parts: list[Part], keys_df: DataFrame) -> list[Part]:
        """Return the parts that contain at least one row matching ``keys_df``.

        With a single part and keys small enough to broadcast, the scan stops at the first match.
        """
        if not parts:
            return []
        existing_df = self._read_parts(parts, labelled=True).select(
            *keys_df.columns, "part"
        )
        if len(parts) == 1 and can_broadcast(keys_df):
            matched_df = existing_df.join(
                broadcast(keys_df), keys_df.columns, "left_semi"
            )
            return parts if matched_df.take(1) else []
        labels = (
            existing_df.distinct()
            .join(keys_df, keys_df.columns)
            .agg(collect_set("part"))
            .first()[0]
        )
        return [part for part in parts if part.label in labels]

    def _retire_superseded(self) -> None:
        archive_dir = (self.layer / "_replaced").new_name(self.spec.name)
        for part in resolve_parts(self.folder.names())[1]:
            (self.folder / part.name).move_to(archive_dir / part.name)

    def _publish_checked(self, staging_dir: Folder, load: Load) -> None:
        """Publish the rejects first, so any load committed to this table is complete in both."""
        target = self.load_folder(load.number)
        rejects = self.rejects
        if load.replaces:
            rejects.set_aside(rejects.folder)
        elif target.exists():
            raise FileExistsError(target.path)
        else:
            rejects.set_aside(rejects.load_folder(load.number))

        rejected_dir = staging_dir / f"{_LOAD_PREFIX}{load.number}"
        accepted_dir = staging_dir / f"{_ACCEPTED}-{load.number}"
        accepted_partition = rejected_dir / f"reason={_ACCEPTED}"
        accepted_partition.create()
        accepted_partition.move_to(accepted_dir)
        if rejected_dir.names():
            rejected_dir.move_to(rejects.load_folder(load.number))
        self.publish(accepted_dir, load)


def _load_number(folder_label: Column) -> Column:
    return coalesce(_MERGED_LOAD_COLUMN, folder_label.try_cast("int"))


def partitioned_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer partitioned by ``columns`` that uses concurrent output file writers.

    By default each task would buffer and sort all its rows first. The recommended
    writer limit is set on the session unless one is already configured.
    """
    set_default_conf(
        df.sparkSession, _MAX_WRITERS_CONFIG, RECOMMENDED_SETTINGS[_MAX_WRITERS_CONFIG]
    )
    return df.write.partitionBy(*columns)


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a declared table from a folder of ``NAME.parquet`` tables, or from a warehouse."""
    root = Folder(spark, data_dir)
    standalone_path = root / f"{spec.name}.parquet"
    table = Table(root, spec)
    if standalone_path.exists():
        return use_small_tasks_if_large(
            spark.read.schema(spec.ddl).parquet(standalone_path.path)
        )
    if table.folder.exists():
        return table.rows()
    raise FileNotFoundError(
        f"neither {standalone_path.path} nor {table.folder.path} exists"
    )


def read_table_stream(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the declared schema.

    Missing files are ignored, since compaction may remove a file before it is read.
    """
    reader = spark.readStream.schema(spec.ddl).option("ignoreMissingFiles", True)
    return reader.options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(folder)

"""Engine-agnostic Parquet tables partitioned by UTC hour or day."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from datetime import timedelta
from enum import Enum

import numpy as np
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat_ws, floor, lit, lpad, pmod, unix_seconds

from tallygate.filesystem import (
    TempDirectory,
    list_directory,
    move_files,
    read_marker,
    write_marker,
)
from tallygate.functions.nulls import all_not_null
from tallygate.functions.times import DAY, HOUR, to_micros, utc_date
from tallygate.model.tables import TableSchema
from tallygate.operators.joins import anti_join
from tallygate.operators.time_spans import TimeSpans
from tallygate.sinks.table import Table

_STAGING = "_staging"
_SEALED = "_SEALED"
_PUBLISHED = "_PUBLISHED"


class Partitioning(Enum):
    """Time partition granularity. Replacing a row rewrites its entire partition."""

    DAILY = ("utc_day", DAY)
    HOURLY = ("utc_hour", HOUR)

    def __init__(self, column: str, length: timedelta) -> None:
        self.column, self.length = column, length

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Partitioning | None:
        """Detect the partitioning at `path`. Return None if missing or not time-partitioned."""
        columns = {name.partition("=")[0] for name in list_directory(spark, path)}
        return next((member for member in cls if member.column in columns), None)

    def label(self, time_col: str) -> Column:
        """Return the partition value for a timestamp, such as 2025-03-10 or 2025-03-10T07."""
        if self is Partitioning.DAILY:
            return utc_date(time_col)
        hour = pmod(floor(unix_seconds(time_col) / HOUR.total_seconds()), lit(24))
        return concat_ws("T", utc_date(time_col), lpad(hour.cast("string"), 2, "0"))

    def bounds(self, partition: str) -> tuple[int, int]:
        """Return the inclusive bounds of a partition in epoch microseconds."""
        start = int(np.datetime64(partition, "us").astype(np.int64))
        return start, start + to_micros(self.length) - 1


class ParquetTable(Table):
    """A time-partitioned table at `path`. A table that doesn't exist yet reads as empty.

    Partitioning defaults to that of the existing table, or hourly for a new table.

    Replacing rows first stages the new contents of partitions with deletes, along with the inserts
    for all other partitions. A `_SEALED` marker then commits the change before it is applied to
    the table. If the job fails while publishing a committed change, `read` serves it from the
    staged files and the next write finishes publishing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        partitioning: Partitioning | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = schema
        self.partitioning = (
            partitioning or Partitioning.at(spark, self.path) or Partitioning.HOURLY
        )
        self._settled: set[str] = set()

    def read(self, spans: TimeSpans | None = None) -> DataFrame:
        if spans is None:
            return self._read_partitions(lambda partition: True)
        df = self._read_partitions(lambda partition: self._touches(partition, spans))
        return df.filter(spans.may_contain(self.layout.time))

    def create(self, df: DataFrame, shuffle: bool = True) -> ParquetTable:
        """Create the table from `df`. Fails if the path already exists.

        Input read from time-ordered files produces large output files even without `shuffle`.
        """
        self._writer(self._clustered(df) if shuffle else self._labelled(df)).parquet(
            self.path
        )
        return self

    def append(self, df: DataFrame) -> None:
        if self._unpublished():
            self._stage_and_publish(self._clustered(df), rewritten=set())
        else:
            self._writer(self._clustered(df)).mode("append").parquet(self.path)

    def replace_rows(self, deletes: DataFrame, inserts: DataFrame) -> None:
        if rewritten := self._labels_of(deletes):
            existing_df = self._read_partitions(
                lambda partition: partition in rewritten
            )
            retained_df = anti_join(existing_df, deletes, self.layout.key)
            merged_df = retained_df.unionByName(inserts.select(*self.layout.columns))
            self._stage_and_publish(self._clustered(merged_df), rewritten)
        else:
            self.append(inserts)

    def stored_columns(self) -> list[str]:
        return self.layout.columns

    def add_columns(self, column_types: Mapping[str, str]) -> None:
        """No-op: columns missing from older files are read as null."""

    def compact(self, spans: TimeSpans) -> None:
        """Compact the partitions with rows in `spans` into a few files, each sorted by time."""
        if rewritten := self._labels_of(self.read(spans)):
            df = self._clustered(
                self._read_partitions(lambda partition: partition in rewritten)
            )
            sorted_df = df.sortWithinPartitions(
                self.partitioning.column, self.layout.time
            )
            self._stage_and_publish(sorted_df, rewritten)

    def _stage_and_publish(self, df: DataFrame, rewritten: set[str]) -> None:
        staging_dir = TempDirectory(self.spark, f"{self.path}/{_STAGING}", "change")
        with ExitStack() as rollback:
            rollback.callback(staging_dir.remove)
            self._writer(df).parquet(staging_dir.path)
            # `df` may read an earlier run's staged files, so publish those only after writing it.
            for pending_path, partitions in self._unpublished().items():
                self._publish(pending_path, partitions)
            write_marker(
                self.spark, f"{staging_dir.path}/{_SEALED}", " ".join(sorted(rewritten))
            )
            rollback.pop_all()
        self._publish(staging_dir.path, rewritten)
        staging_dir.remove()

    def _publish(self, staging_path: str, rewritten: set[str]) -> None:
        """Apply a committed change to the table. Safe to interrupt and retry at any point."""
        staged = self._labels_in(staging_path)
        if to_overwrite := rewritten & staged:
            writer = self._writer(
                self._labelled(self._scan(self._folders(staging_path, to_overwrite)))
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite"
            )
        # Dynamic partition overwrite skips partitions with no rows left, so clear them explicitly.
        for partition_path in self._folders(self.path, rewritten - staged):
            self._scan([]).write.parquet(partition_path, mode="overwrite")
        for partition in staged - rewritten:
            move_files(
                self.spark,
                self._folder(staging_path, partition),
                self._folder(self.path, partition),
            )
        write_marker(self.spark, f"{staging_path}/{_PUBLISHED}")

    def _unpublished(self) -> dict[str, set[str]]:
        """Map each committed but not fully published staging path to the partitions it rewrites."""
        pending = {}
        for name in (
            set(list_directory(self.spark, f"{self.path}/{_STAGING}")) - self._settled
        ):
            staging_path = f"{self.path}/{_STAGING}/{name}"
            markers = list_directory(self.spark, staging_path)
            if _PUBLISHED in markers:
                self._settled.add(name)
            elif _SEALED in markers:
                pending[staging_path] = set(
                    read_marker(self.spark, f"{staging_path}/{_SEALED}").split()
                )
        return pending

    def _read_partitions(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read matching partitions by explicit path to avoid listing files in other partitions."""
        current = self._labels_in(self.path)
        staged_paths = []
        for staging_path, rewritten in self._unpublished().items():
            current -= rewritten
            staged_paths += self._folders(
                staging_path, filter(predicate, self._labels_in(staging_path))
            )
        return self._scan(
            self._folders(self.path, filter(predicate, current)) + staged_paths
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.layout.empty(self.spark)
        return self.spark.read.schema(self.layout.ddl).parquet(*paths)

    def _touches(self, partition: str, spans: TimeSpans) -> bool:
        return spans.overlaps(*self.partitioning.bounds(partition))

    def _labels_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that contain the stored rows in `df`."""
        time_col = self.layout.time
        roots = [self.path, *self._unpublished()]
        spans = TimeSpans.of(df.filter(all_not_null(time_col)), time_col)
        partitions = (
            partition for root in roots for partition in self._labels_in(root)
        )
        return {
            partition for partition in partitions if self._touches(partition, spans)
        }

    def _labels_in(self, root: str) -> set[str]:
        specs = [
            name.split("=", 1)
            for name in list_directory(self.spark, root)
            if "=" in name
        ]
        if any(column != self.partitioning.column for column, _ in specs):
            raise ValueError(f"{root} is not partitioned by {self.partitioning.column}")
        return {partition for _, partition in specs}

    def _folder(self, root: str, partition: str) -> str:
        return f"{root}/{self.partitioning.column}={partition}"

    def _folders(self, root: str, partitions: Iterable[str]) -> list[str]:
        return [self._folder(root, partition) for partition in sorted(partitions)]

    def _labelled(self, df: DataFrame) -> DataFrame:
        partition_value = self.partitioning.label(self.layout.time)
        return df.select(
            *self.layout.columns, partition_value.alias(self.partitioning.column)
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition column, splitting large partitions and coalescing small ones."""
        return self._labelled(df).hint("rebalance", self.partitioning.column)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # A job commits all task output under its attempt ID, which defaults to 0. A unique ID
        # prevents this write from committing orphaned files left by a failed write.
        attempt_id = secrets.randbelow(2**31)
        writer = df.write.option("mapreduce.job.application.attempt.id", attempt_id)
        return writer.partitionBy(self.partitioning.column)

"""Read message archives and stored tables from a directory by their default names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallygate.model.tables import (
    ACTIVITY_EVENTS,
    CATALOGUE,
    RESPONSES,
    TOOL_CALLS,
    TableSchema,
)
from tallygate.sinks.parquet import ParquetTable, Partitioning
from tallygate.sources.archive import ArchiveSource


@dataclass(frozen=True)
class Dataset:
    """Reads `<folder>/<name>.parquet`, a file or a directory, with a fixed schema.

    Columns missing from older tables are read as null. For tables written by the jobs, an
    interrupted change is either fully visible or not visible at all.
    """

    spark: SparkSession
    folder: str

    @property
    def gateway_archive(self) -> ArchiveSource:
        return ArchiveSource(self._path("gateway_messages"))

    @property
    def activity_archive(self) -> ArchiveSource:
        return ArchiveSource(self._path("activity_messages"))

    def gateway_messages(self) -> DataFrame:
        return self.gateway_archive.read(self.spark)

    def activity_messages(self) -> DataFrame:
        return self.activity_archive.read(self.spark)

    def responses(self) -> DataFrame:
        return self._read("stored_responses", RESPONSES)

    def legacy_responses(self) -> DataFrame:
        return self._read("legacy_responses", RESPONSES)

    def tool_calls(self) -> DataFrame:
        return self._read("stored_tool_calls", TOOL_CALLS)

    def catalogue(self) -> DataFrame:
        return self._read("stored_catalogue", CATALOGUE)

    def activity(self) -> DataFrame:
        return self._read("stored_activity", ACTIVITY_EVENTS)

    def _read(self, name: str, schema: TableSchema) -> DataFrame:
        path = self._path(name)
        if partitioning := Partitioning.at(self.spark, path):
            return ParquetTable(self.spark, path, schema, partitioning).read()
        return self.spark.read.schema(schema.ddl).parquet(path)

    def _path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

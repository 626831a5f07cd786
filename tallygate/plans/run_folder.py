"""The working directory for the tables, checkpoints and models of a single plan run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.model.tables import QUARANTINE, TableSchema
from tallygate.sinks.parquet import ParquetTable, Partitioning
from tallygate.sinks.target import Target
from tallygate.workspace import create_scratch_folder


class RunFolder:
    """A new folder on shared storage, kept after the run because the result is read from it.

    Its tables are partitioned by day, since they load a full archive at once, not in micro-batches.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.path = create_scratch_folder(spark, label).path

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/checkpoint"

    @property
    def target(self) -> Target:
        return Target(self.spark, self.path, Partitioning.DAILY)

    def table(self, name: str, schema: TableSchema) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.path}/{name}", schema, Partitioning.DAILY
        )

    def copy_of(self, df: DataFrame, schema: TableSchema) -> ParquetTable:
        """Create a working copy of a stored table for this run."""
        return self.table("copy", schema).create(df, shuffle=False)

    def quarantine(self) -> ParquetTable:
        return self.table("quarantine", QUARANTINE)

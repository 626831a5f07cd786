"""Resolve a job's output tables from a single target address."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tallygate.model.tables import ACTIVITY_EVENTS, STORED_TABLES, TableSchema
from tallygate.sinks.catalog import CatalogTable
from tallygate.sinks.jdbc import Database, JdbcTable
from tallygate.sinks.parquet import ParquetTable, Partitioning
from tallygate.sinks.table import Table

# JDBC batch sizes, in rows per round trip. Activity rows are the narrowest, so more fit in a batch.
_ACTIVITY_BATCH_ROWS, _BATCH_ROWS = 1000, 500


@dataclass(frozen=True)
class Target:
    """A `jdbc:` database, a `catalog:` namespace, or a directory of Parquet tables.

    `partitioning` applies only to Parquet, and connection `properties` only to JDBC. `names`
    optionally maps logical table names to physical ones.
    """

    spark: SparkSession
    address: str = field(repr=False)
    partitioning: Partitioning | None = None
    names: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table(self, name: str, schema: TableSchema) -> Table:
        name = self.names.get(name, name)
        scheme, _, namespace = self.address.partition(":")
        if scheme == "jdbc":
            batch_size = (
                _ACTIVITY_BATCH_ROWS if schema == ACTIVITY_EVENTS else _BATCH_ROWS
            )
            database = Database(self.address, self.properties, batch_size)
            return JdbcTable(self.spark, database, name, schema)
        if scheme == "catalog":
            return CatalogTable(self.spark, f"{namespace}.{name}", schema)
        return ParquetTable(
            self.spark, f"{self.address}/{name}.parquet", schema, self.partitioning
        )

    def stored(self, name: str) -> Table:
        """Return one of the four ingestion tables by name."""
        return self.table(name, STORED_TABLES[name])

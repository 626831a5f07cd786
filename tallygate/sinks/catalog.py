"""Spark catalog tables, for formats with row-level updates such as Delta Lake and Iceberg."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallygate.model.tables import TableSchema
from tallygate.operators.evolution import align_to_layout
from tallygate.operators.joins import union_by_name, anti_join
from tallygate.operators.time_spans import TimeSpans
from tallygate.sinks.table import Table
from tallygate.workspace import materialized


class CatalogTable(Table):
    """A sink for the existing table `name`, which should be partitioned or clustered by time.

    Appends work on any format. Replacing rows runs one `MERGE INTO`, which the format must support.
    """

    def __init__(self, spark: SparkSession, name: str, schema: TableSchema) -> None:
        self.spark = spark
        self.name = name
        self.layout = schema

    def read(self, spans: TimeSpans | None = None) -> DataFrame:
        df = align_to_layout(self._current(), self.layout)
        return df if spans is None else df.filter(spans.may_contain(self.layout.time))

    def append(self, df: DataFrame) -> None:
        insert_sql = f"INSERT INTO {self.name} BY NAME SELECT * FROM {{rows}}"
        df.sparkSession.catalog.refreshTable(self.name)
        df.sparkSession.sql(insert_sql, rows=df.select(*self.stored_columns()))

    def replace_rows(self, deletes: DataFrame, inserts: DataFrame) -> None:
        schema = self.layout.narrowed_to(*self.stored_columns())
        with materialized(build_changeset(deletes, inserts, schema)) as changeset:
            if spans := TimeSpans.of(changeset, schema.time):
                changeset.sparkSession.sql(
                    build_merge_statement(self.name, schema, spans), edits=changeset
                )

    def stored_columns(self) -> list[str]:
        existing_columns = set(self._current().columns)
        return [name for name in self.layout.columns if name in existing_columns]

    def add_columns(self, types: Mapping[str, str]) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMNS ({TableSchema(types, ()).ddl})"
        )

    def _current(self) -> DataFrame:
        # Streams and migrations use separate sessions, so this session's metadata may be stale.
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return df.toDF(*map(str.lower, df.columns))


def build_changeset(
    deletes: DataFrame, inserts: DataFrame, schema: TableSchema
) -> DataFrame:
    """Return one row per changed key: the row to upsert, or only the key with `is_delete` set."""
    deleted_keys = anti_join(deletes.select(*schema.key), inserts, schema.key)
    return union_by_name(
        inserts.select(*schema.columns, lit(False).alias("is_delete")),
        deleted_keys.withColumn("is_delete", lit(True)),
    )


def build_merge_statement(table: str, schema: TableSchema, spans: TimeSpans) -> str:
    """Build the MERGE that applies the `{edits}` changeset, using its `spans` for file pruning."""
    key_conditions = (
        f"stored.{name} IS NOT DISTINCT FROM edit.{name}" for name in schema.key
    )
    return f"""
        MERGE INTO {table} AS stored USING {{edits}} AS edit
        ON {spans.as_sql(f"stored.{schema.time}")} AND {" AND ".join(key_conditions)}
        WHEN MATCHED AND edit.is_delete THEN DELETE
        WHEN MATCHED THEN UPDATE SET {", ".join(f"{name} = edit.{name}" for name in schema.values)}
        WHEN NOT MATCHED AND NOT edit.is_delete THEN INSERT ({", ".join(schema.columns)})
            VALUES ({", ".join(f"edit.{name}" for name in schema.columns)})
    """

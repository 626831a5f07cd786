"""JDBC table sinks, loaded through staging tables.

Executors bulk-write a batch to a staging table in parallel, and one transaction moves it into the
target. Deduplication and merging run in Spark; the database only executes standard SQL.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlsplit

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    reflect,
    rtrim,
    sha2,
    struct,
    to_json,
    unix_micros,
)

from tallygate.functions.times import FIRST_INSTANT, LAST_INSTANT, epoch_micros
from tallygate.model.tables import ARRIVAL_ORDER, TableSchema
from tallygate.operators.dedupe import SortOrder, deduplicate_by_key
from tallygate.operators.evolution import align_to_layout
from tallygate.operators.time_spans import TimeSpans
from tallygate.sinks.table import Table

# SQLSTATE codes that common databases return for a missing table or schema.
_TABLE_NOT_FOUND_SQLSTATES = ("42P01", "42S02", "42X05", "42Y07", "42704", "S0002")

# Constants from `java.sql.Types`.
_OTHER, _ARRAY, _CLOB = 1111, 2003, 2005

_ROW_KEY = "row_key"


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection `properties` (such as user and password) and write limits."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 1000
    max_connections: int = 16

    def transact(self, spark: SparkSession, *statements: str) -> None:
        """Run statements in one transaction."""
        with self.connect(spark) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    @contextmanager
    def connect(self, spark: SparkSession):
        """Connect through Spark's connection factory, so drivers from `--packages` are found."""
        scala_properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        jvm_sql = spark._jvm.org.apache.spark.sql
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_properties
        )
        connection = (
            jvm_sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


@dataclass(frozen=True)
class _StoredColumn:
    quoted_name: str
    jdbc_type: int
    type_name: str
    nullable: bool


class JdbcTable(Table):
    """A sink for the database table `name`.

    An existing table is used as is, and only its existing columns are written. Rows are matched on
    the schema's key, using null-safe equality and the database's collation.

    A missing table is created, with arrays stored as JSON text. Databases differ in how they treat
    trailing spaces, case and nulls in keys, so the unique index uses `row_key`, a SHA-256 hash of
    the key. The index also includes the time column, which databases require to partition by it.
    """

    def __init__(
        self, spark: SparkSession, database: Database, name: str, schema: TableSchema
    ) -> None:
        self.spark = spark
        self.database = database
        self.name = name
        self.layout = schema
        if not self._describe(name):
            self._write(
                self._encode(schema.empty(spark), schema.columns),
                name,
                "row_key CHAR(64)",
            )
            index_prefix = name.replace(".", "_")
            self._transact(
                f'CREATE UNIQUE INDEX {index_prefix}_key ON {name} ("row_key", "{schema.time}")',
                f'CREATE INDEX {index_prefix}_time ON {name} ("{schema.time}")',
            )

    def read(self, spans: TimeSpans | None = None) -> DataFrame:
        url = self.database.url
        properties = dict(self.database.properties)
        predicates = self._time_ranges(spans)
        df = self.spark.read.jdbc(
            url, self.name, predicates=predicates, properties=properties
        )
        types = self.layout.types
        stored_types = ((name.lower(), dtype) for name, dtype in df.dtypes)
        decoded = (
            _decode_column(name, dtype, types[name])
            for name, dtype in stored_types
            if name in types
        )
        df = align_to_layout(df.select(*decoded), self.layout)
        return df if spans is None else df.filter(spans.may_contain(self.layout.time))

    def append(self, df: DataFrame) -> None:
        with self._staged(df, self.stored_columns()) as staging:
            self._transact(self._insert_unseen(staging))

    def append_new(
        self,
        df: DataFrame,
        order: SortOrder = ARRIVAL_ORDER,
        spans: TimeSpans | None = None,
    ) -> None:
        """Deduplicate and append. The insert skips stored keys by index, so they aren't read back."""
        if spans or not df.isEmpty():
            self.append(deduplicate_by_key(df, self.layout.key, order))

    def replace_rows(self, deletes: DataFrame, inserts: DataFrame) -> None:
        with (
            self._staged(deletes, self.layout.key) as staged_deletes,
            self._staged(inserts, self.stored_columns()) as staged_inserts,
        ):
            self._transact(
                self._delete_staged(staged_deletes), self._insert_unseen(staged_inserts)
            )

    def stored_columns(self) -> list[str]:
        existing_columns = self._describe(self.name)
        return [name for name in self.layout.columns if name in existing_columns]

    def add_columns(self, types: Mapping[str, str]) -> None:
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        dialect = jvm_sql.jdbc.JdbcDialects.get(self.database.url)
        # Match the case of the existing columns so that new ones also work without quotes.
        is_uppercase = self._describe(self.name)[self.layout.time].quoted_name.isupper()

        def build_alter_statement(name: str, dtype: str) -> str:
            spark_type = jvm_sql.types.DataType.fromDDL(dtype)
            jdbc_type = jvm_sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
                spark_type, dialect
            )
            column_ddl = f'"{name.upper() if is_uppercase else name}" {jdbc_type.databaseTypeDefinition()}'
            return f"ALTER TABLE {self.name} ADD COLUMN {column_ddl}"

        self._transact(*(build_alter_statement(*column) for column in types.items()))

    def _insert_unseen(self, staging: str) -> str:
        target_columns = self._describe(self.name)
        columns = {
            name: target_columns[name]
            for name in self._describe(staging)
            if name in target_columns
        }
        # Database-specific types, such as uuid and jsonb, require an explicit cast from text.
        values = (
            (
                f'CAST(s."{name}" AS {column.type_name})'
                if column.jdbc_type == _OTHER
                else f's."{name}"'
            )
            for name, column in columns.items()
        )
        return f"""
            INSERT INTO {self.name} ({", ".join(column.quoted_name for column in columns.values())})
            SELECT {", ".join(values)} FROM {staging} s
            WHERE NOT EXISTS (SELECT 1 FROM {self.name} WHERE {self._same_key(staging)})
              AND NOT EXISTS (SELECT 1 FROM {staging} o
                              WHERE o."row_key" = s."row_key" AND o."copy_id" < s."copy_id")
        """

    def _delete_staged(self, staging: str) -> str:
        time_column = self.layout.time
        return f"""
            DELETE FROM {self.name}
            WHERE {self._describe(self.name)[time_column].quoted_name} IN (SELECT "{time_column}" FROM {staging})
              AND EXISTS (SELECT 1 FROM {staging} s WHERE {self._same_key(staging)})
        """

    def _same_key(self, staging: str) -> str:
        """Build the SQL condition that matches a target row to the staged row `s` by key."""
        target_columns = self._describe(self.name)
        staging_columns = self._describe(staging)

        def build_condition(name: str) -> str:
            target = f"{self.name}.{target_columns[name].quoted_name}"
            source = f's."{name}"'
            both_null = (
                f" OR {target} IS NULL AND {source} IS NULL"
                * target_columns[name].nullable
            )
            if staging_columns[name].jdbc_type == _CLOB:
                source = f"CAST({source} AS VARCHAR(32672))"
            return f"({target} = {source}{both_null})"

        return " AND ".join(
            map(
                build_condition,
                [_ROW_KEY] if _ROW_KEY in target_columns else self.layout.key,
            )
        )

    def _encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Convert `columns` to the table's storage types and add a hash of the key as `row_key`."""
        target_columns, (time_column, *other_keys) = (
            self._describe(self.name),
            self.layout.key,
        )
        ignores_padding_sql = (
            f"SELECT COUNT(*) FROM {self.name} WHERE 1 = 0 HAVING 'a' = 'a '"
        )
        if (
            target_columns
            and _ROW_KEY not in target_columns
            and self._first_row(ignores_padding_sql)
        ):
            other_keys = [rtrim(name).alias(name) for name in other_keys]
        key_json = to_json(
            struct(unix_micros(time_column).alias(time_column), *other_keys)
        )

        def encode_column(name: str) -> Column:
            is_native_array = (
                name in target_columns and target_columns[name].jdbc_type == _ARRAY
            )
            as_json = (
                self.layout.types[name].startswith("array") and not is_native_array
            )
            return to_json(name).alias(name) if as_json else col(name)

        return df.select(
            sha2(key_json, 256).alias(_ROW_KEY), *map(encode_column, columns)
        )

    def _time_ranges(self, spans: TimeSpans | None) -> list[str]:
        """Build JDBC partition predicates that cover all rows, split evenly over `spans`."""
        time_column = self._describe(self.name)[self.layout.time].quoted_name
        if spans:
            supported_range = map(epoch_micros, (FIRST_INSTANT, LAST_INSTANT))
            bounds = spans.ranges.flat[[0, -1]].clip(*supported_range)
        else:
            min_max = self._first_row(
                f"SELECT MIN({time_column}), MAX({time_column}) FROM {self.name}"
            )
            bounds = np.array(
                [(text or "1970")[:19] for text in min_max], "M8[us]"
            ).astype(np.int64)
        split_points = np.linspace(
            *bounds, self.database.max_connections + 1, dtype=np.int64
        )[1:-1]
        timestamps = (
            str(point).replace("T", " ")
            for point in np.unique(split_points // 10**6).astype("M8[s]")
        )
        upper_bounds = [
            "1 = 0",
            *(f"{time_column} < {{ts '{timestamp}'}}" for timestamp in timestamps),
            "1 = 1",
        ]
        return [f"NOT ({start}) AND {end}" for start, end in pairwise(upper_bounds)]

    @contextmanager
    def _staged(self, df: DataFrame, columns: Sequence[str]) -> Iterator[str]:
        """Write `df` to a new staging table, yield its name and drop it on exit."""
        staging = f"{self.name}_stage_{uuid.uuid4().hex[:12]}"
        # A task retried after its commit writes duplicate rows. Spark's `uuid` would repeat on the
        # retry; the JVM's doesn't, which gives the insert a tiebreaker for deduplication.
        copy_id = reflect(lit("java.util.UUID"), lit("randomUUID"))
        try:
            encoded = self._encode(df, columns).withColumn("copy_id", copy_id)
            self._write(encoded, staging, "row_key CHAR(64), copy_id CHAR(36)")
            index_prefix = staging.replace(".", "_")
            self._transact(
                f'CREATE INDEX {index_prefix}_key ON {staging} ("row_key", "copy_id")',
                f'CREATE INDEX {index_prefix}_time ON {staging} ("{self.layout.time}")',
            )
            yield staging
        finally:
            if self._describe(staging):
                self._transact(f"DROP TABLE {staging}")

    def _write(self, df: DataFrame, table: str, fixed_width_columns: str) -> None:
        df.write.options(
            batchsize=self.database.batch_size,
            numPartitions=self.database.max_connections,
            createTableColumnTypes=fixed_width_columns,
        ).jdbc(self.database.url, table, properties=dict(self.database.properties))

    def _describe(self, table: str) -> dict[str, _StoredColumn]:
        """Return column metadata by lowercase name, or an empty dict if the table doesn't exist."""
        with self.database.connect(self.spark) as connection:
            try:
                result_set = connection.createStatement().executeQuery(
                    f"SELECT * FROM {table} WHERE 1=0"
                )
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                    return {}
                raise
            metadata = result_set.getMetaData()
            names = {
                i: metadata.getColumnName(i)
                for i in range(1, metadata.getColumnCount() + 1)
            }
            return {
                name.lower(): _StoredColumn(
                    quoted_name=f'"{name}"',
                    jdbc_type=metadata.getColumnType(i),
                    type_name=metadata.getColumnTypeName(i),
                    nullable=bool(metadata.isNullable(i)),
                )
                for i, name in names.items()
            }

    def _first_row(self, query: str) -> list[str | None]:
        with self.database.connect(self.spark) as connection:
            result_set = connection.createStatement().executeQuery(query)
            column_count = (
                result_set.getMetaData().getColumnCount() if result_set.next() else 0
            )
            return [result_set.getString(i + 1) for i in range(column_count)]

    def _transact(self, *statements: str) -> None:
        self.database.transact(self.spark, *statements)


def _decode_column(name: str, stored_type: str, target_type: str) -> Column:
    """Convert a stored column to the type declared in the table schema."""
    if target_type.startswith("array") and stored_type == "string":
        return from_json(name, target_type).alias(name)
    # The no-op concat blocks predicate pushdown, so comparisons don't use the database's collation.
    return (
        concat(name, lit(""))
        if target_type == "string"
        else col(name).cast(target_type)
    ).alias(name)


def embedded_database(spark: SparkSession, directory: str) -> Database:
    """Return an embedded Apache Derby database in `directory` that runs inside Spark's JVM.

    No other process can open it, so it only works when the executors share that JVM (local mode).
    """
    location = urlsplit(directory)
    if location.scheme not in ("", "file"):
        raise ValueError(
            f"an embedded database needs a mounted folder, not {directory}"
        )
    # Derby would otherwise log to the working directory. Its errors are still raised as exceptions.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(f"jdbc:derby:{location.path};create=true")

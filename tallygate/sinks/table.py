"""Storage-independent interface for target tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallygate.model.tables import ARRIVAL_ORDER, TableSchema
from tallygate.operators.dedupe import SortOrder, get_new_records
from tallygate.operators.time_spans import TimeSpans
from tallygate.workspace import materialized


class Table(ABC):
    """A table whose unique key starts with a time column. Assumes one writer at a time."""

    layout: TableSchema

    @abstractmethod
    def read(self, spans: TimeSpans | None = None) -> DataFrame:
        """Read the table, optionally pruned to `spans`.

        Rows between spans may also be returned. Missing columns are read as null.
        """

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append `df`. Its keys must be unique and not already in the table."""

    @abstractmethod
    def replace_rows(self, deletes: DataFrame, inserts: DataFrame) -> None:
        """Delete the keys in `deletes` and add `inserts`. Deletes never commit without the inserts.

        Each inserted key must be new or present in `deletes`. Both inputs may read this table.
        """

    @abstractmethod
    def stored_columns(self) -> list[str]:
        """Return the schema columns that exist in the table. Writes omit all other columns."""

    @abstractmethod
    def add_columns(self, column_types: Mapping[str, str]) -> None:
        """Add columns in place, with null values for existing rows."""

    def update_rows(self, existing_df: DataFrame, updated_df: DataFrame) -> None:
        """Replace the stored rows in `existing_df` with `updated_df`, writing only changed rows."""
        columns = self.layout.columns
        weighted_df = updated_df.select(*columns, lit(1).alias("_gain"))
        combined_df = weighted_df.union(existing_df.select(*columns, lit(-1)))
        net_counts = combined_df.groupBy(*columns).agg(F.sum("_gain").alias("_gain"))
        with materialized(net_counts.filter("_gain <> 0")) as changes:
            self.replace_rows(changes.filter("_gain < 0"), changes.filter("_gain > 0"))

    def append_new(
        self,
        df: DataFrame,
        order: SortOrder = ARRIVAL_ORDER,
        spans: TimeSpans | None = None,
    ) -> None:
        """Append the first row by `order` for each key not already in the table. Idempotent.

        `df` is scanned several times, so callers should cache it. Passing its time `spans` saves
        one scan.
        """
        if spans is None:
            spans = TimeSpans.of(df, self.layout.time)
        if spans:
            self.append(self.unseen(df, spans, order))

    def unseen(
        self, df: DataFrame, spans: TimeSpans, order: SortOrder = ARRIVAL_ORDER
    ) -> DataFrame:
        """Return the rows `append_new` would insert. `spans` must cover every timestamp in `df`."""
        new_records = get_new_records(df, self.read(spans), self.layout.key, order)
        return new_records.select(*self.layout.columns)

"""Read messages from a Parquet archive of broker records, for replay, backfill and tests."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygate.filesystem import file_size
from tallygate.model.tables import MESSAGES
from tallygate.sources.subscription import Subscription


@dataclass(frozen=True)
class ArchiveSource:
    """A source backed by a Parquet file, or a directory that may receive new files while streaming.

    `since` is the starting timestamp: messages that arrived before it are skipped.
    """

    path: str
    since: datetime | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._from_start(spark.read.schema(MESSAGES.ddl).parquet(self.path))

    def stream(
        self, spark: SparkSession, subscription: Subscription | None = None
    ) -> DataFrame:
        reader = spark.readStream.schema(MESSAGES.ddl)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file stream source rejects a single file path, but accepts a glob matching that file.
        parent_dir, separator, name = self.path.rpartition("/")
        location = (
            f"{parent_dir}{separator}{{{name}}}"
            if file_size(spark, self.path)
            else self.path
        )
        messages = self._from_start(reader.parquet(location))
        return (
            messages.filter(subscription.covers(col("topic")))
            if subscription
            else messages
        )

    def _from_start(self, messages: DataFrame) -> DataFrame:
        return (
            messages.filter(col("msg_time") >= self.since) if self.since else messages
        )

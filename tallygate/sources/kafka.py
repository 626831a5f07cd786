"""Stream messages from Kafka. Requires the `spark-sql-kafka-0-10` package on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from tallygate.sources.subscription import Subscription

KAFKA_RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

# Number of low bits in a message ID that hold the partition number. The high bits hold the offset.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class KafkaSource:
    """A message source backed by a Kafka cluster.

    `starting_offsets` applies only to a consumer without a checkpoint. `options` are passed through
    to the reader, for security settings or a rate limit such as `maxOffsetsPerTrigger`.
    """

    servers: str
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, subscription: Subscription) -> dict[str, str]:
        """Build the Kafka reader options. Offsets removed by retention are skipped without failing."""
        if subscription.topics:
            topic_options = {"subscribe": ",".join(subscription.topic_names)}
        else:
            topic_options = {"subscribePattern": subscription.pattern}
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.group.id": subscription.group,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "false",
            **topic_options,
            **self.options,
        }

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.reader_options(subscription)
        )
        return to_messages(reader.load())


@dataclass(frozen=True)
class KafkaDump:
    """A Parquet directory of raw Kafka records, for replay without a broker."""

    path: str

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        records = spark.readStream.schema(KAFKA_RECORD).parquet(self.path)
        return to_messages(records.filter(subscription.covers(col("topic"))))


def to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, adding an ID that is unique within each topic."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("msg_value"),
    )

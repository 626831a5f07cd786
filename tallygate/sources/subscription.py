"""Topic subscriptions, independent of the message source."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession


@dataclass(frozen=True)
class Subscription:
    """A consumer group and its topics.

    `topics` is a comma-separated list of exact names. If unset, the consumer reads every topic
    whose name fully matches `pattern`, including topics created later.
    """

    group: str
    topics: str | None = None
    pattern: str = ".*"

    @property
    def topic_names(self) -> list[str]:
        return [name.strip() for name in (self.topics or "").split(",") if name.strip()]

    def covers(self, topic: Column) -> Column:
        """Return whether `topic` matches this subscription, using Kafka's matching rules."""
        if self.topics:
            return topic.isin(self.topic_names)
        return topic.rlike(rf"\A(?:{self.pattern})\z")

    def for_consumer(self, name: str) -> Subscription:
        """Return a copy with a separate consumer group, so its offsets advance independently."""
        return replace(self, group=f"{self.group}-{name}")


ACTIVITY_TOPICS = Subscription(
    "tallygate-activity", pattern=r"app\.(activity|compliance)\..*"
)
GATEWAY_TOPIC = Subscription("tallygate-gateway", topics="gateway.events.v1")

# The gateway job reads its topic once per table, so the two jobs have four consumers in total.
GATEWAY_CONSUMERS = ("responses", "tool_calls", "catalogue")
JOB_SUBSCRIPTIONS = (
    ACTIVITY_TOPICS,
    *map(GATEWAY_TOPIC.for_consumer, GATEWAY_CONSUMERS),
)


class MessageSource(Protocol):
    """Interface for sources that stream rows in the message schema."""

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame: ...

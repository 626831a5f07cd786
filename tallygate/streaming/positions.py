"""Monitor the jobs' subscriptions for consumed partitions, offsets and data loss."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallygate.model.tables import TableSchema
from tallygate.operators.joins import semi_join
from tallygate.reports.delivery import TOPIC_PARTITION_KEY, partition_positions
from tallygate.sinks.target import Target
from tallygate.sources.subscription import MessageSource, Subscription
from tallygate.streaming.runner import PERIODIC, Trigger
from tallygate.streaming.views import LiveView

_STATE_PARTITIONS = 2


class ConsumerPositions(LiveView):
    """Consumer offsets and counts of received and lost records per topic partition.

    Every delivery is counted and there is one group per topic partition, so no ledger is needed:
    this is a standard streaming aggregation whose state is checkpointed by Spark.
    """

    result_layout = TableSchema.of(
        ("last_arrival", *TOPIC_PARTITION_KEY),
        topic="string",
        partition_no="bigint",
        first_offset="bigint",
        next_offset="bigint",
        records="bigint",
        lost_records="bigint",
        last_arrival="timestamp",
    )

    def extract(self, messages: DataFrame) -> DataFrame:
        return partition_positions(messages)

    def update(self, batch_df: DataFrame) -> None:
        self.result.replace_rows(
            semi_join(self.result.read(), batch_df, TOPIC_PARTITION_KEY), batch_df
        )


def monitor_subscription(
    source: MessageSource,
    subscription: Subscription,
    target: Target,
    checkpoint_root: str,
    trigger: Trigger = PERIODIC,
) -> StreamingQuery:
    """Consume a subscription with a dedicated checkpoint and write its positions to `target`."""
    # Use a separate session with few shuffle partitions to avoid spreading the small state
    # across the whole cluster.
    session = target.spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", _STATE_PARTITIONS)
    messages = source.stream(session, subscription)
    checkpoint = f"{checkpoint_root}/{subscription.group}"
    return _positions_view(target, subscription).start(messages, checkpoint, trigger)


def read_consumer_positions(target: Target, subscription: Subscription) -> DataFrame:
    """Return the positions recorded by `monitor_subscription` for each topic partition."""
    positions = _positions_view(target, subscription).result.read()
    return positions.select(lit(subscription.group).alias("consumer_group"), "*")


def _positions_view(target: Target, subscription: Subscription) -> ConsumerPositions:
    return ConsumerPositions(
        target, re.sub(r"\W", "_", f"{subscription.group}_positions")
    )

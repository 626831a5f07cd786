"""Request concurrency per model vendor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
)

from tallygate.functions.times import utc_hour
from tallygate.operators.ordered import with_running_aggregate, time_bucket


def hourly_peak_concurrency(responses: DataFrame) -> DataFrame:
    """Compute peak concurrent requests per vendor for each hour in which a request starts.

    Uses a sweep line over start and end times to avoid an interval overlap join. Intervals are
    half-open, so a request that ends exactly when another starts does not overlap it.
    """
    end = col("event_time")
    start = timestamp_micros(
        unix_micros(end) - col("end_to_end_ms").cast("bigint") * 1000
    )
    deltas = (
        responses.filter(col("end_to_end_ms") > 0)
        .select("vendor", inline(array(_sweep_event(start, 1), _sweep_event(end, -1))))
        .groupBy("vendor", "instant")
        .agg(
            F.sum("step").alias("in_flight"), count_if(col("step") > 0).alias("started")
        )
    )
    concurrency = with_running_aggregate(
        deltas, ["vendor"], ["instant"], time_bucket("instant"), "in_flight"
    )
    hour = utc_hour("instant").alias("hour_start")
    by_hour = concurrency.filter(col("started") > 0).groupBy("vendor", hour)
    return by_hour.agg(
        F.sum("started").alias("started"),
        F.max("in_flight").alias("peak_in_flight"),
        min_by("instant", struct(-col("in_flight"), "instant")).alias("peak_at"),
    )


def _sweep_event(timestamp: Column, delta: int) -> Column:
    return struct(timestamp.alias("instant"), lit(delta).alias("step"))

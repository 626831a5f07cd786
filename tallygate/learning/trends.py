"""Per-group least-squares regressions, solved in closed form from aggregated sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from tallygate.functions.measures import USD_TOLERANCE
from tallygate.functions.nulls import all_not_null, null_to_zero
from tallygate.functions.times import utc_date
from tallygate.reports.spend import daily_spend

# Below this relative determinant, prompt and completion tokens are too collinear to fit two prices.
_COLLINEARITY_TOLERANCE = 1e-6


def estimate_token_prices(responses: DataFrame) -> DataFrame:
    """Estimate input and output token prices from costs, per vendor, model and pricing version."""
    numeric_cols = ("prompt_tokens", "completion_tokens", "total_cost_usd")
    prompt, completion, cost = (col(name).cast("double") for name in numeric_cols)
    xx = F.sum(prompt * prompt)
    yy = F.sum(completion * completion)
    xy = F.sum(prompt * completion)
    xc = F.sum(prompt * cost)
    yc = F.sum(completion * cost)
    determinant = xx * yy - xy * xy
    per_million = when(
        determinant > _COLLINEARITY_TOLERANCE * xx * yy, 1e6 / determinant
    )
    priced_responses = responses.filter(
        all_not_null("model_pricing_version", *numeric_cols)
    )
    return priced_responses.groupBy("vendor", "model", "model_pricing_version").agg(
        count("*").alias("requests"),
        ((xc * yy - yc * xy) * per_million).alias("input_usd_per_million"),
        ((yc * xx - xc * xy) * per_million).alias("output_usd_per_million"),
    )


def forecast_spend(responses: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Forecast each tenant's daily spend beyond the table's latest date using a linear trend.

    A tenant's history runs from its first date to the table's latest date. Days without traffic
    count as 0; they don't affect the sums, so no rows are generated for them.
    """
    last_day = responses.agg(utc_date(F.max("event_time"))).scalar()
    daily = daily_spend(responses).withColumn("last_day", last_day)
    day_offset = datediff("event_date", "last_day")
    history = daily.groupBy("tenant_id", "last_day").agg(
        (1 - F.min(day_offset)).alias("history_days"),
        F.sum("billed_usd").alias("total"),
        F.sum(day_offset * col("billed_usd")).alias("moment"),
    )
    days = col("history_days").cast("double")
    total = col("total")
    mean_offset = (1 - days) / 2
    slope = null_to_zero(
        try_divide(col("moment") - mean_offset * total, days * (days * days - 1) / 12)
    )
    trend = total / days + slope * (col("ahead") - mean_offset)
    return history.withColumn(
        "ahead", explode(sequence(lit(1), lit(horizon_days)))
    ).select(
        "tenant_id",
        date_add("last_day", "ahead").alias("forecast_date"),
        "history_days",
        when(trend < USD_TOLERANCE, 0.0).otherwise(trend).alias("forecast_usd"),
    )

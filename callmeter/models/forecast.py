"""Next-day request forecasts per model and hour, for capacity planning."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.functions.measures import zero_if_null
from callmeter.functions.utc import (
    DAY,
    HOUR,
    floor_time,
    timestamp_literal,
    period_number,
    period_start,
)

HOURS_PER_DAY = DAY // HOUR

# Exponential decay half-lives in days. A model's volume changes faster than its daily seasonality.
VOLUME_HALF_LIFE = 1
SEASONALITY_HALF_LIFE = 7

# Traffic is bursty, so each hourly count is smoothed across the previous and next hour.
SMOOTHING_KERNEL = (0.25, 0.5, 0.25)

# The event count at which a model's own seasonality and the pooled seasonality get equal weight.
SEASONALITY_PRIOR_EVENTS = 20_000


def forecast_traffic(history: DataFrame, start: datetime) -> DataFrame:
    """Compute `forecast_events` per model for each of the 24 hours from an hour-aligned `start`.

    The forecast is a model's recent daily volume, distributed according to its daily seasonality.
    Low-volume models are shrunk toward the pooled seasonality of all models. After one scan,
    everything runs on a few rows per model and hour.
    """
    start_hour = period_number(timestamp_literal(start), HOUR)
    slot_counts = _compute_weighted_counts(history, start_hour)
    slot_counts = slot_counts.withColumn(
        "pooled", F.sum("usual").over(Window.partitionBy("slot"))
    )

    def sum_per_model(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("model"))

    # Days before a model's first event say nothing about its volume, so they get no weight.
    decay = 0.5 ** (1 / VOLUME_HALF_LIFE)
    history_days = F.max("days_known").over(Window.partitionBy("model"))
    volume = sum_per_model("recent") * (1 - decay) / (1 - F.pow(decay, history_days))
    prior_events = SEASONALITY_PRIOR_EVENTS * F.try_divide(
        "pooled", sum_per_model("pooled")
    )
    hourly_share = (F.col("usual") + prior_events) / (
        sum_per_model("usual") + SEASONALITY_PRIOR_EVENTS
    )
    return slot_counts.select(
        "model",
        period_start(start_hour + F.col("slot"), HOUR).alias("event_hour"),
        zero_if_null(volume * hourly_share).alias("forecast_events"),
    )


def _compute_weighted_counts(history: DataFrame, start_hour: Column) -> DataFrame:
    """Compute time-decayed event counts for volume and seasonality, per model and hourly `slot`."""
    hours_ago = start_hour - period_number("event_timestamp", HOUR)
    past_hours_ago = F.when(hours_ago >= 1, hours_ago).alias("hours_ago")
    hourly_counts = history.groupBy("model", past_hours_ago).agg(
        F.count("*").alias("events")
    )

    days_ago = F.floor((F.col("hours_ago") - 1) / HOURS_PER_DAY)
    kernel_idx = F.pmod(
        F.col("slot") + F.col("hours_ago") + 1, F.lit(HOURS_PER_DAY)
    ).cast("int")
    smoothed = F.col("events") * F.get(F.lit(list(SMOOTHING_KERNEL)), kernel_idx)
    return (
        hourly_counts.withColumn(
            "slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
        )
        .groupBy("model", "slot")
        .agg(
            zero_if_null(
                F.sum(smoothed * F.pow(0.5, days_ago / VOLUME_HALF_LIFE))
            ).alias("recent"),
            zero_if_null(
                F.sum(smoothed * F.pow(0.5, days_ago / SEASONALITY_HALF_LIFE))
            ).alias("usual"),
            F.max(days_ago + 1).alias("days_known"),
        )
    )


def backtest(history: DataFrame, start: datetime) -> DataFrame:
    """Forecast from the data committed before `start`, and join each hour's `actual_events`."""
    forecast = forecast_traffic(
        history.filter(F.col("committed_at") < timestamp_literal(start)), start
    )
    event_time = F.col("event_timestamp")
    actuals = (
        history.filter(
            (event_time >= timestamp_literal(start))
            & (event_time < timestamp_literal(start + DAY))
        )
        .groupBy("model", floor_time(event_time, HOUR).alias("event_hour"))
        .agg(F.count("*").alias("events"))
    )
    return forecast.join(actuals, ["model", "event_hour"], "left").select(
        "model",
        "event_hour",
        zero_if_null("events").alias("actual_events"),
        "forecast_events",
    )

"""Forecast next week's hourly event volume for capacity planning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    floor,
    lit,
    pmod,
    try_divide,
)

from playtally.functions import times
from playtally.operators.history import union_events, drop_nulls
from playtally.schemas import EVENT_TYPES
from playtally.storage.scratch import materialize

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 168

# Weight of each week relative to the next. Volume changes quickly, while seasonality is stable.
_LEVEL_DECAY = 0.35
_SHAPE_DECAY = 0.85


def forecast_hourly_load(
    inits: DataFrame, matches: DataFrame, purchases: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return ``forecast`` and ``actual`` counts per event type for the 168 hours from the cutoff.

    The forecast multiplies recent weekly volume by day-of-week and hour-of-day shares, each an
    exponentially weighted mean. Modelling the two seasonalities separately takes 31 parameters
    instead of 168, so even low-volume event types get a smooth curve.
    """
    hour = col("hour")
    hour_offset = times.period_index(cutoff, col("event_time"), times.HOUR)
    hourly_counts = materialize(
        drop_nulls(union_events(inits, matches, purchases), "event_time")
        .groupBy("event_type", hour_offset.alias("hour"))
        .agg(count_distinct("record_id").alias("actual"))
    )
    history = hourly_counts.filter(hour < 0).withColumn(
        "age", floor((-hour - 1) / _HOURS_PER_WEEK)
    )

    def decayed_sum(decay: float) -> Column:
        return F.sum(col("actual") * F.pow(decay, "age"))

    level_weight_sum = (1 - F.pow(_LEVEL_DECAY, F.max("age") + 1)) / (1 - _LEVEL_DECAY)
    level = (decayed_sum(_LEVEL_DECAY) / level_weight_sum).alias("forecast")
    forecast = (
        inits.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1)
        .select(
            col("id").alias("hour"), explode(lit(list(EVENT_TYPES))).alias("event_type")
        )
        .join(hourly_counts, ["event_type", "hour"], "left")
        .join(history.groupBy("event_type").agg(level), "event_type", "left")
    )

    weight = decayed_sum(_SHAPE_DECAY)
    total_weight = F.sum(weight).over(Window.partitionBy("event_type"))
    share = try_divide(weight, total_weight).alias("share")
    weekday = floor(pmod(hour, _HOURS_PER_WEEK) / _HOURS_PER_DAY)
    for season in (weekday, pmod(hour, _HOURS_PER_DAY)):
        shares = history.groupBy("event_type", season.alias("season")).agg(share)
        forecast = (
            forecast.withColumn("season", season)
            .join(shares, ["event_type", "season"], "left")
            .withColumn("forecast", col("forecast") * col("share"))
            .drop("season", "share")
        )
    hour_start = times.add_seconds(
        times.timestamp_literal(cutoff), hour * times.HOUR
    ).alias("hour_start")
    return forecast.select("event_type", hour_start, "actual", "forecast").fillna(0)

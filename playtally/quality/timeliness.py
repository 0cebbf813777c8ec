"""Timeliness checks: arrival lag, late events dropped by watermarks, and event rate anomalies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from playtally.functions import times
from playtally.operators.decode import (
    decode_events,
    decode_events_of_type,
    has_valid_event_time,
    with_event_time,
)
from playtally.operators.history import union_events, drop_nulls
from playtally.schemas import EVENT_TYPE, EVENT_TYPES, PURCHASE, TIME
from playtally.storage.scratch import materialize

DELAY_SECONDS = (60, 300, 900, 3600)
_LAG_PERCENTILES = (50, 95, 99)
_PERCENTILE_ACCURACY = 10_000


def arrival_lag_percentiles(
    inits: DataFrame, matches: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compute percentiles of event-to-broker lag in seconds, per event type and arrival date.

    The percentiles are approximated from mergeable sketches, with a rank error of about 0.01%.
    """
    lag = times.seconds_between(col("event_time"), col("arrived_at")).cast("double")
    quantiles = [percent / 100 for percent in _LAG_PERCENTILES]
    percentiles = percentile_approx("lag", quantiles, _PERCENTILE_ACCURACY)
    return (
        drop_nulls(union_events(inits, matches, purchases), "event_time")
        .withColumn("lag", lag)
        .groupBy("event_type", times.day_of(col("arrived_at")).alias("arrival_date"))
        .agg(
            F.count("*").alias("event_count"),
            count_if(col("lag") > times.MINUTE).alias("over_minute"),
            *(
                percentiles[i].alias(f"p{percent}_lag")
                for i, percent in enumerate(_LAG_PERCENTILES)
            ),
        )
    )


def watermark_losses(
    records: DataFrame, delays: Sequence[int] = DELAY_SECONDS
) -> DataFrame:
    """Count the late events that per-minute KPIs would drop under each watermark delay.

    Assumes a one-minute trigger. In the ``guarded`` rows, future-dated events do not advance the
    watermark, matching this package's streaming jobs.
    """
    event_seconds = col("time_seconds")
    events = with_event_time(decode_events(records, (EVENT_TYPE, TIME))).filter(
        has_valid_event_time() & col("event_type").isin(*EVENT_TYPES)
    )
    is_future_dated = times.is_future_dated(col("event_time"), col("arrived_at"))
    window_stats = materialize(
        events.groupBy(
            "event_type",
            times.minute_start(col("arrived_at")).alias("trigger"),
            (event_seconds - event_seconds % times.MINUTE + times.MINUTE).alias(
                "window_end"
            ),
        ).agg(
            F.count("*").alias("events"),
            F.max(event_seconds).alias("latest"),
            F.max(when(~is_future_dated, event_seconds)).alias("latest_trusted"),
        )
    )

    # This window processes only one row per event type and arrival minute.
    prior_triggers = Window.partitionBy("event_type").orderBy("trigger")
    prior_triggers = prior_triggers.rowsBetween(Window.unboundedPreceding, -1)
    max_times_by_trigger = window_stats.groupBy("event_type", "trigger").agg(
        F.max(F.max("latest")).over(prior_triggers).alias("clock"),
        F.max(F.max("latest_trusted")).over(prior_triggers).alias("guarded_clock"),
    )
    max_event_time = when(col("guarded"), col("guarded_clock")).otherwise(col("clock"))
    is_late = col("window_end") <= max_event_time - col("delay_seconds")
    return (
        window_stats.join(max_times_by_trigger, ["event_type", "trigger"])
        .withColumn("delay_seconds", explode(lit(list(delays))))
        .withColumn("guarded", explode(lit([False, True])))
        .groupBy("event_type", "delay_seconds", "guarded")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum(when(is_late, col("events")).otherwise(0)).alias("lost_count"),
        )
    )


def purchase_rate_anomalies(
    records: DataFrame, baseline_minutes: int = 30, z_threshold: int = 3
) -> DataFrame:
    """Label each minute's purchase count as spike, drop or normal against a trailing baseline."""
    bounds = (
        _epoch_minute(times.unix_seconds(agg_fn("arrived_at")))
        for agg_fn in (F.min, F.max)
    )
    first_minute, last_minute = records.agg(*map(zeroifnull, bounds)).first()
    minute_spine = records.sparkSession.range(
        first_minute + baseline_minutes, last_minute + 1
    ).toDF("minute")

    purchase_counts = (
        decode_events_of_type(records, PURCHASE, (EVENT_TYPE, TIME))
        .filter(has_valid_event_time())
        .groupBy(_epoch_minute(col("time_seconds")).alias("bought_in"))
        .agg(F.count("*").cast("decimal(15,0)").alias("count"))
    )
    # Explode each count to the minutes whose baseline includes it, avoiding a global sort.
    count, offset = col("count"), col("offset")
    rolling_sums = (
        purchase_counts.withColumn(
            "offset", explode(sequence(lit(0), lit(baseline_minutes)))
        )
        .groupBy((col("bought_in") + offset).alias("minute"))
        .agg(
            F.sum(when(offset == 0, count)).alias("own"),
            F.sum(when(offset > 0, count)).alias("total"),
            F.sum(when(offset > 0, count * count)).alias("squares"),
        )
    )

    # Scaling by the baseline length keeps deviation and variance integral, so they compare exactly.
    current_count, baseline_sum, sum_of_squares = (
        zeroifnull(name) for name in ("own", "total", "squares")
    )
    deviation = current_count * baseline_minutes - baseline_sum
    variance = sum_of_squares * baseline_minutes - baseline_sum * baseline_sum
    is_normal = deviation * deviation <= variance * z_threshold**2
    return minute_spine.join(rolling_sums, "minute", "left").select(
        times.from_unix_seconds(col("minute") * times.MINUTE).alias("window_start"),
        current_count.cast("bigint").alias("purchases"),
        (baseline_sum.cast("double") / baseline_minutes).alias("baseline_mean"),
        (sqrt(variance) / baseline_minutes).alias("baseline_stddev"),
        when(is_normal, "normal")
        .when(deviation > 0, "spike")
        .otherwise("drop")
        .alias("status"),
    )


def _epoch_minute(seconds: Column) -> Column:
    return floor(seconds / times.MINUTE)

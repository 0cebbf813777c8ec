"""Health checks for a message log: arrival gaps and reject rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from playtally.functions import times
from playtally.operators.enrich import REJECT_REASONS, with_reject_reason
from playtally.operators.ordered import SkewAwareWindow, next_value
from playtally.storage.scratch import materialize

_MIN_GAP_SECONDS = 2 * times.MINUTE
_BASELINE_MINUTES = 60


def broker_silences(records: DataFrame, stall_threshold: float = 15.0) -> DataFrame:
    """Find gaps of at least two minutes in which no record arrived.

    ``expected_records`` is estimated from the arrival rate in the hour before and the hour after
    the gap, clipped to the log's time range. It distinguishes stalls from low traffic: with 15
    independent arrivals expected, the probability of seeing none is about one in three million.
    """
    arrived_at = col("arrived_at")
    minute_stats = materialize(
        records.groupBy(times.minute_start(arrived_at).alias("minute")).agg(
            count("*").alias("records"),
            F.min(arrived_at).alias("first_arrival"),
            F.max(arrived_at).alias("silent_from"),
        )
    )
    window = SkewAwareWindow.of(minute_stats, [], ["minute"])
    with_next_arrival = window.scan(
        minute_stats, resumed_at=next_value(col("first_arrival"))
    )
    gap_start = col("silent_from")
    gap_end = col("resumed_at")
    gap_seconds = times.seconds_between(gap_start, gap_end).cast("double")
    gaps = with_next_arrival.select(gap_start, gap_end).filter(
        gap_seconds >= _MIN_GAP_SECONDS
    )

    def shift_minute(timestamp: Column, offset: Column | int) -> Column:
        return times.add_seconds(times.minute_start(timestamp), offset * times.MINUTE)

    offset = col("offset")
    baseline_buckets = array(
        shift_minute(gap_start, -offset), shift_minute(gap_end, offset)
    )
    baseline_counts = (
        gaps.withColumn("offset", explode(sequence(lit(0), lit(_BASELINE_MINUTES))))
        .withColumn("minute", explode(baseline_buckets))
        .join(minute_stats.select("minute", "records"), "minute")
        .groupBy(gap_start, gap_end)
        .agg(F.sum("records").alias("records"))
    )
    log_start, log_end = minute_stats.agg(
        F.min("first_arrival"), F.max(gap_start)
    ).first()
    baseline_start = greatest(
        shift_minute(gap_start, -_BASELINE_MINUTES),
        times.timestamp_literal(log_start or times.EPOCH),
    )
    baseline_end = least(
        shift_minute(gap_end, _BASELINE_MINUTES + 1),
        times.timestamp_literal(log_end or times.EPOCH),
    )
    baseline_seconds = (
        times.seconds_between(baseline_start, baseline_end).cast("double") - gap_seconds
    )
    expected_records = (
        gap_seconds * col("records") / greatest(baseline_seconds, lit(times.MINUTE))
    )
    return baseline_counts.select(
        gap_start,
        gap_end,
        gap_seconds.alias("silent_seconds"),
        expected_records.alias("expected_records"),
        (expected_records >= stall_threshold).alias("is_stall"),
    )


def reject_rates(records: DataFrame) -> DataFrame:
    """Return the record count, enrichment rejects by reason and reject rate per arrival hour.

    A faulty client release shows up as a spike in one of the reject reasons.
    """
    reason = col("reason")
    return (
        with_reject_reason(records)
        .groupBy(times.hour_start(col("arrived_at")).alias("hour_start"))
        .agg(
            count("*").alias("records"),
            *(count_if(reason == name).alias(name) for name in REJECT_REASONS),
            (count(reason) / count("*")).alias("rejected_share"),
        )
    )

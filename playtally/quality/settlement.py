"""Reconcile the live revenue KPI against the full raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    min_by,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from playtally.functions import money, times
from playtally.operators.decode import (
    decode_events_of_type,
    has_valid_event_time,
    with_event_time,
)
from playtally.operators.enrich import with_reject_reason
from playtally.operators.joins import salted_join
from playtally.schemas import EVENT_TYPE, PURCHASE, PURCHASE_VALUE, TIME
from playtally.storage.scratch import materialize_iteration


def reconcile_revenue(
    raw_records: DataFrame, lateness_seconds: int = times.MINUTE
) -> DataFrame:
    """Return the purchase count and revenue per event-time hour for four categories.

    - ``live``: counted by a stream with a one-minute trigger, so neither rejected by enrichment
      nor late. Includes duplicates.
    - ``settled``: deduplicated by payload, keeping the first arrival.
    - ``missed``: settled but not live.
    - ``doubled``: live but not settled.
    """
    event_seconds = col("time_seconds")
    copies = col("copies")
    events = decode_events_of_type(
        raw_records, PURCHASE, (EVENT_TYPE, TIME, PURCHASE_VALUE)
    )
    purchases = with_reject_reason(
        with_event_time(events.filter(has_valid_event_time()))
    )
    is_future_dated = times.is_future_dated(col("event_time"), col("arrived_at"))
    is_accepted = col("reason").isNull()
    deliveries = materialize_iteration(
        purchases.groupBy(
            unhex(sha2("payload", 256)).alias("digest"),
            event_seconds,
            money.purchase_amount().alias("amount"),
            is_accepted.alias("is_accepted"),
            times.minute_start(col("arrived_at")).alias("trigger"),
        ).agg(
            F.count("*").alias("copies"),
            bool_or(is_accepted & ~is_future_dated).alias("is_trusted"),
        )
    )

    # This unpartitioned window processes only one row per arrival minute.
    prior_triggers = Window.orderBy("trigger").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_event_time = F.max(F.max(when(col("is_trusted"), event_seconds))).over(
        prior_triggers
    )
    watermarks = deliveries.groupBy("trigger").agg(
        (max_event_time - lateness_seconds).alias("watermark")
    )
    is_late = event_seconds - event_seconds % times.MINUTE + times.MINUTE <= col(
        "watermark"
    )
    live_flag = when(is_late | ~col("is_accepted"), 0).otherwise(1)
    unique_payloads = (
        salted_join(deliveries, watermarks, "trigger")
        .groupBy("digest", event_seconds, "amount")
        .agg(
            F.sum(live_flag * copies).alias("live"),
            min_by(live_flag, "trigger").alias("first_is_live"),
        )
    )

    counts_by_category = {
        "live": col("live"),
        "missed": 1 - col("first_is_live"),
        "doubled": col("live") - col("first_is_live"),
        "settled": lit(1),
    }
    agg_exprs = (
        agg_expr
        for category, count in counts_by_category.items()
        for agg_expr in (
            F.sum(count).alias(f"{category}_count"),
            zeroifnull(F.sum(count * col("amount"))).alias(f"{category}_revenue"),
        )
    )
    hour_start = times.hour_start(times.from_unix_seconds(event_seconds)).alias(
        "hour_start"
    )
    return unique_payloads.groupBy(hour_start).agg(*agg_exprs)

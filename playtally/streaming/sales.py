"""Streaming views of in-app purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nanvl

from playtally.functions import money, times
from playtally.operators.decode import decode_events_of_type
from playtally.operators.history import drop_nulls
from playtally.schemas import PURCHASE, PURCHASE_SCHEMA
from playtally.streaming.event_time import (
    Timing,
    with_guarded_watermark,
    with_window_bounds,
)
from playtally.streaming.sinks import ChangeFeed


def product_sales(
    records: DataFrame,
    path: str,
    config: Timing = Timing(window="15 minutes"),
    slide: str = "5 minutes",
) -> ChangeFeed:
    """Aggregate purchases and revenue per product over sliding windows to monitor offer uptake."""
    purchases = config.stamp(decode_events_of_type(records, PURCHASE, PURCHASE_SCHEMA))
    by_product = purchases.groupBy(
        F.window("event_time", config.window, slide), "product_id"
    )
    totals = count("*").alias("purchases"), money.revenue().alias("revenue")
    sales_df = with_window_bounds(by_product.agg(*totals))
    return ChangeFeed("Product Sales", sales_df, ["window_start", "product_id"], path)


def purchase_bursts(
    purchases: DataFrame,
    path: str,
    min_purchases: int = 5,
    window: str = "2 minutes",
    slide: str = "1 minute",
    lateness: str | None = None,
) -> ChangeFeed:
    """Flag accounts with many purchases in one window, a sign of payment fraud or a client bug.

    Expects typed purchases and deduplicates them by user, time, product and amount, so resends do
    not trigger alerts. Set ``lateness`` on an unbounded stream so that old state is evicted.
    """
    event_time = col("event_time")
    value = col("purchase_value")
    normalized = drop_nulls(purchases, "user_id", "event_time").select(
        "user_id",
        "product_id",
        # The state store compares keys as bytes, so normalize NaN and negative zero.
        nanvl(value + 0.0, lit(float("nan"))).alias("purchase_value"),
        times.to_instant(event_time).alias("event_time"),
        times.is_future_dated(event_time, col("arrived_at")).alias("is_ahead"),
    )
    window_totals = (
        with_guarded_watermark(normalized, col("is_ahead"), lateness)
        .drop("is_ahead")
        .dropDuplicates()
        .groupBy(F.window(event_time, window, slide), "user_id")
        .agg(count("*").alias("purchases"), money.revenue_or_zero().alias("amount"))
    )
    alerts = with_window_bounds(window_totals.filter(col("purchases") >= min_purchases))
    output_df = alerts.select(
        "user_id", "window_start", "window_end", "purchases", "amount"
    )
    return ChangeFeed("Purchase Bursts", output_df, ["user_id", "window_start"], path)

"""Event time and watermarks for decoded events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from playtally.functions import times
from playtally.operators.decode import has_valid_event_time


@dataclass(frozen=True)
class Timing:
    """Tumbling window and watermark settings.

    ``lateness`` is the watermark delay; None keeps all windows open. Future-dated events, whose
    timestamp is well after their arrival, are included unless ``drop_clocks_ahead`` is set, but
    never advance the watermark. Otherwise one device with its clock set to next year would close
    all windows and cause events to be dropped as late until then.
    """

    window: str = "1 minute"
    lateness: str | None = "1 minute"
    drop_clocks_ahead: bool = False

    def stamp(self, events: DataFrame) -> DataFrame:
        """Filter to events with a valid timestamp and add it as the watermarked ``event_time``."""
        seconds = col("time_seconds")
        is_future_dated = times.is_future_dated(
            times.from_unix_seconds(seconds), col("arrived_at")
        )
        is_valid = (
            has_valid_event_time() & ~is_future_dated
            if self.drop_clocks_ahead
            else has_valid_event_time()
        )
        event_time = timestamp_seconds(when(has_valid_event_time(), seconds))
        valid_events = events.filter(is_valid).withColumn("event_time", event_time)
        return with_guarded_watermark(valid_events, is_future_dated, self.lateness)

    def tumble(self) -> Column:
        return F.window("event_time", self.window)


def with_guarded_watermark(
    events: DataFrame, is_future_dated: Column, lateness: str | None
) -> DataFrame:
    """Add a watermark on the ``event_time`` timestamp that future-dated rows cannot advance."""
    if lateness is None:
        return events
    watermark_time = when(is_future_dated, timestamp_seconds(lit(0))).otherwise(
        col("event_time")
    )
    watermarked = events.withColumn("_clock", watermark_time).withWatermark(
        "_clock", lateness
    )
    # Spark identifies the watermark column by its metadata.
    return watermarked.withMetadata(
        "event_time", watermarked.schema["_clock"].metadata
    ).drop("_clock")


def with_window_bounds(windowed: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with the UTC timestamps ``window_start`` and ``window_end``."""
    bounds = (
        times.from_instant(col("window")[bound]).alias(f"window_{bound}")
        for bound in ("start", "end")
    )
    return windowed.select(
        *bounds, *(name for name in windowed.columns if name != "window")
    )

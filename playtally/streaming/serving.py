"""A serving table of per-minute, per-country KPIs, maintained by streaming upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from playtally.functions import money, times
from playtally.operators.decode import unified_events
from playtally.schemas import MATCH, PURCHASE
from playtally.storage.versioned import VersionedTable
from playtally.streaming.event_time import Timing, with_window_bounds
from playtally.streaming.runner import Flow

_SERVING_SCHEMA = (
    "window_start timestamp_ntz, country string, total_purchases bigint, revenue double,"
    " total_matches bigint, hour bigint"
)


class ServingTable:
    """A KPI table partitioned by hour, so each batch rewrites only the partitions it updates."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SERVING_SCHEMA, split_by="hour")

    def flow(self, enriched: DataFrame, lateness: str | None = None) -> Flow:
        """Build the upsert flow. Without ``lateness``, late data can update any minute.

        State then holds one row per minute and country, so it grows with time, not event volume.
        """
        config = Timing(lateness=lateness)
        is_purchase, is_match = (
            col("event_type") == event_type for event_type in (PURCHASE, MATCH)
        )
        events = config.stamp(unified_events(enriched, PURCHASE, MATCH))
        minute_totals = events.groupBy(config.tumble(), "country").agg(
            count_if(is_purchase).alias("total_purchases"),
            F.sum(when(is_purchase, money.purchase_amount())).alias("revenue"),
            count_if(is_match).alias("total_matches"),
        )
        hour = times.period_index(times.EPOCH, col("window_start"), times.HOUR)
        kpi_df = with_window_bounds(minute_totals).withColumn("hour", hour)
        return Flow("KPI Serving", kpi_df.drop("window_end"), self._upsert, "update")

    def read(self) -> DataFrame:
        return self._table.read().drop("hour")

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, ["window_start", "country"], batch_id)

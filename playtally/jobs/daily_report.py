"""Daily user report jobs: print the report from the full log or refresh it incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from playtally.analytics.daily_users import (
    PAGE_SIZE,
    REPORT_KEYS,
    daily_unique_users,
    extract_visits,
)
from playtally.functions import times
from playtally.sources.logs import Log
from playtally.storage.batches import BATCH, BatchTable
from playtally.storage.versioned import VersionedTable
from playtally.streaming.runner import Flow

_REPORT_SCHEMA = (
    "date date, country string, platform string, distinct_users bigint,"
    " first_load date, last_change date"
)
_VISITOR_KEYS = (*REPORT_KEYS, "user_id")


def print_daily_report(
    spark: SparkSession, raw_log: Log, num_rows: int = PAGE_SIZE
) -> None:
    """Read the raw log from its earliest record and print the report's first rows untruncated."""
    daily_unique_users(raw_log.read(spark)).show(num_rows, truncate=False)


class StoredDailyReport:
    """Daily report stored under ``path`` and refreshed incrementally from new raw records.

    Each load is a micro-batch, with progress tracked by the stream's checkpoint. Distinct counts are
    not additive, so the users seen on each date are stored alongside the report, and a late event
    is deduplicated against only that date's users. ``first_load`` is the arrival date that created
    a row; ``last_change`` is the latest arrival date that increased its count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._visitors = BatchTable(f"{path}/visitors", split_by="date")
        self._report = VersionedTable(
            spark, f"{path}/report", _REPORT_SCHEMA, split_by="date"
        )

    def flow(self, raw_df: DataFrame) -> Flow:
        return Flow("Daily Report", extract_visits(raw_df), self._load)

    def read(self) -> DataFrame:
        return self._report.read()

    def _load(self, new_visits_df: DataFrame, batch_id: int) -> None:
        first_arrival_day = times.day_of(F.min("arrived_at")).alias("arrival_day")
        visitors_df = new_visits_df.groupBy(*_VISITOR_KEYS).agg(first_arrival_day)
        affected_dates = self._visitors.append(
            visitors_df.hint("rebalance", "date"), batch_id
        )
        arrival_day = col("arrival_day")
        increments_df = (
            self._visitors.read(
                visitors_df.sparkSession, visitors_df.schema, affected_dates
            )
            .groupBy(*_VISITOR_KEYS)
            .agg(F.min(BATCH).alias(BATCH), F.min(arrival_day).alias("arrival_day"))
            .filter(col(BATCH) == batch_id)
            .groupBy(*REPORT_KEYS)
            .agg(
                count("user_id").alias("distinct_users"),
                F.min(arrival_day).alias("first_load"),
                F.max(when(col("user_id").isNotNull(), arrival_day)).alias(
                    "last_change"
                ),
            )
        )
        self._report.merge(increments_df, _merge_increments, batch_id)


def _merge_increments(existing_df: DataFrame, increments_df: DataFrame) -> DataFrame:
    grouped = existing_df.unionByName(increments_df).groupBy(*REPORT_KEYS)
    return grouped.agg(
        F.sum("distinct_users").alias("distinct_users"),
        F.min("first_load").alias("first_load"),
        coalesce(F.max("last_change"), F.min("first_load")).alias("last_change"),
    )

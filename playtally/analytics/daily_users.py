"""Daily report of distinct users who opened the game, by date, country and platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_distinct, row_number

from playtally.functions import times
from playtally.operators.decode import typed_inits

REPORT_KEYS = ("date", "country", "platform")
PAGE_SIZE = 50


def extract_visits(raw_records: DataFrame) -> DataFrame:
    """Extract each init's report keys, user and arrival time, without normalizing client values."""
    inits_with_date = typed_inits(raw_records).withColumn(
        "date", times.day_of(col("event_time"))
    )
    return inits_with_date.select(*REPORT_KEYS, "user_id", "arrived_at")


def daily_unique_users(raw_records: DataFrame) -> DataFrame:
    """Count exact distinct users per UTC day, country and platform, sorted by those keys.

    A null date, country or platform forms its own group, so that broken clients stay visible.
    """
    distinct_users = count_distinct("user_id").alias("distinct_users")
    return (
        extract_visits(raw_records)
        .groupBy(*REPORT_KEYS)
        .agg(distinct_users)
        .orderBy(*REPORT_KEYS)
    )


def get_first_page(report: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the first ``page_size`` rows of the report, numbered from 1 in ``row_no``."""
    page = report.orderBy(*REPORT_KEYS).limit(page_size)
    return page.select(
        row_number().over(Window.orderBy(*REPORT_KEYS)).alias("row_no"), "*"
    )

"""Purchase and match KPIs rebuilt from typed history, by minute, hour and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from playtally.functions import money, times
from playtally.operators.enrich import join_country_names
from playtally.operators.history import deduplicate_records, union_by_name
from playtally.storage.versioned import VersionedTable

_GRAINS = {
    "minute": times.minute_start,
    "hour": times.hour_start,
    "day": times.day_start,
}
_KPI_SCHEMA = (
    "grain string, period_start timestamp_ntz, country string, total_purchases bigint,"
    " revenue double, total_matches bigint, date date"
)


def aggregate_kpis_by_grain(
    purchases_df: DataFrame, matches_df: DataFrame, country_names_df: DataFrame
) -> DataFrame:
    """Aggregate purchases, revenue and matches by grain, period and country name.

    Events are pre-aggregated by minute before the country name join and the rollup to coarser grains.
    """
    minute = times.minute_start(col("event_time")).alias("minute")
    events_df = union_by_name(
        deduplicate_records(
            purchases_df, minute, "country", "purchase_value"
        ).withColumn("is_match", lit(False)),
        deduplicate_records(matches_df, minute, "country").withColumn(
            "is_match", lit(True)
        ),
    )
    measures = {
        "total_purchases": count_if(~col("is_match")),
        "revenue": money.revenue(),
        "total_matches": count_if("is_match"),
    }
    minute_kpis_df = (
        events_df.filter(col("minute").isNotNull())
        .groupBy("minute", "country")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    periods = [
        struct(lit(grain).alias("grain"), truncate(col("minute")).alias("period_start"))
        for grain, truncate in _GRAINS.items()
    ]
    return (
        join_country_names(minute_kpis_df, country_names_df)
        .select(inline(array(*periods)), "country", *measures)
        .groupBy("grain", "period_start", "country")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


class KpiHistory:
    """Historical KPI table, partitioned by date."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _KPI_SCHEMA, split_by="date")

    def read(self) -> DataFrame:
        return self._table.read().drop("date")

    def backfill(
        self,
        purchases_df: DataFrame,
        matches_df: DataFrame,
        country_names_df: DataFrame,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> None:
        """Overwrite only partitions in the inclusive date range, clearing any now without events."""
        date_filter = times.in_date_range(col("event_time"), first_day, last_day)
        kpis_df = aggregate_kpis_by_grain(
            purchases_df.filter(date_filter),
            matches_df.filter(date_filter),
            country_names_df,
        )
        start = (first_day or date.min).isoformat()
        end = (last_day or date.max).isoformat()
        self._table.replace_partitions(
            kpis_df.withColumn("date", times.day_of(col("period_start"))),
            clear=lambda day: start <= day <= end,
        )

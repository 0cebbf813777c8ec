"""Queries for user counts, retention and player profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.analytics import audience, daily_users, sketches
from playtally.jobs.daily_report import StoredDailyReport
from playtally.jobs.profiles import PlayerProfiles
from playtally.operators.history import union_events
from playtally.sources.tables import Tables
from playtally.storage.scratch import new_workspace_path, materialize_to_parquet
from playtally.streaming.replay import LogReplay


def daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of distinct users who opened the game, by day, country and platform."""
    return daily_users.daily_unique_users(Tables(spark, data_dir).raw_log.read(spark))


def daily_unique_users_first50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows of the daily report."""
    return daily_users.get_first_page(daily_unique_users(spark, data_dir))


def daily_users_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored daily report incrementally, one arrival date at a time."""
    workspace = new_workspace_path(spark, "daily-report")
    replay = LogReplay.daily(
        Tables(spark, data_dir).raw_log.read(spark), f"{workspace}/replay"
    )
    report = StoredDailyReport(spark, f"{workspace}/table")
    replay.play(report.flow(replay.log.read_stream(spark)))
    return report.read()


def player_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert player profiles in two loads, split at the midpoint of the arrival time range."""
    tables = Tables(spark, data_dir)
    events = tables.inits, tables.matches, tables.purchases
    first_arrival, last_arrival = (
        union_events(*events).agg(F.min("arrived_at"), F.max("arrived_at")).first()
    )
    profiles = PlayerProfiles(spark, new_workspace_path(spark, "profiles"))
    if last_arrival is not None:
        profiles.load(
            *events, through=first_arrival + (last_arrival - first_arrival) / 2
        )
        profiles.load(*events, through=last_arrival)
    return profiles.read()


def player_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each player's country and platform history as validity intervals (SCD Type 2)."""
    history = audience.build_attribute_history(Tables(spark, data_dir).inits)
    return materialize_to_parquet(
        history, new_workspace_path(spark, "attribute-history")
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for each day."""
    return audience.rolling_active_users(Tables(spark, data_dir).inits)


def active_users_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users by enriched country and platform, with exact subtotals."""
    tables = Tables(spark, data_dir)
    return audience.active_users_cube(tables.inits, tables.country_names)


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    return audience.weekly_growth_accounting(Tables(spark, data_dir).inits)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day 1, 3, 7, 14 and 30 retention for each daily cohort."""
    return audience.cohort_retention(Tables(spark, data_dir).inits)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new players who play a match and then make a purchase within a week."""
    tables = Tables(spark, data_dir)
    return audience.conversion_funnel(tables.inits, tables.matches, tables.purchases)


def user_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and roll them up into weekly, monthly and all-time estimates."""
    daily = sketches.build_daily_user_sketches(Tables(spark, data_dir).inits)
    return sketches.roll_up_user_sketches(
        materialize_to_parquet(daily, new_workspace_path(spark, "user-sketches"))
    )


def platform_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of players shared by each pair of major platforms."""
    return sketches.platform_audience_overlap(Tables(spark, data_dir).inits)

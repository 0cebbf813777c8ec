"""Queries for gameplay metrics, fair play and player ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import fair_play, gameplay, ratings
from playtally.jobs.match_history import MatchHistory
from playtally.operators.decode import typed_matches
from playtally.sources.tables import Tables
from playtally.storage.scratch import materialize, new_workspace_path
from playtally.streaming.runner import run_available


def weekly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by wins for each week and tier."""
    return gameplay.weekly_leaderboard(Tables(spark, data_dir).matches)


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's win-loss record, longest streaks and current streak."""
    return gameplay.win_streaks(Tables(spark, data_dir).matches)


def tier_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match counts, player counts and exact match duration percentiles per tier."""
    return gameplay.tier_match_stats(Tables(spark, data_dir).matches)


def matchmaking_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure matchmaking imbalance in each tier."""
    return gameplay.matchmaking_balance(Tables(spark, data_dir).matches)


def cross_platform_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match counts and win rates for each pair of platforms."""
    return gameplay.cross_platform_matchups(Tables(spark, data_dir).matches)


def coin_economy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals of coins gained, lost and in circulation."""
    return gameplay.coin_economy_daily(Tables(spark, data_dir).matches)


def level_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players who reach each level milestone and measure the effort required."""
    return gameplay.level_progression(Tables(spark, data_dir).matches)


def peak_concurrent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak and mean concurrent matches per hour."""
    return gameplay.peak_concurrent_matches(Tables(spark, data_dir).matches)


def fresh_match_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak and mean concurrent matches per hour from the raw log."""
    raw = Tables(spark, data_dir).raw_log.read(spark)
    # The report reads the matches twice, so materialize them to decode payloads only once.
    matches = materialize(
        typed_matches(raw).select("record_id", "event_time", "duration")
    )
    return gameplay.peak_concurrent_matches(matches)


def extend_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw log's matches to the stored history, and write the combined hourly concurrency."""
    tables = Tables(spark, data_dir)
    workspace = new_workspace_path(spark, "match-history")
    history = MatchHistory(spark, f"{workspace}/matches")
    history.start_from(tables.matches)
    run_available(
        [history.flow(tables.raw_log.read_stream(spark))], f"{workspace}/checkpoints"
    )
    gameplay.peak_concurrent_matches(history.for_reports()).write.parquet(
        f"{workspace}/load"
    )
    return history.read()


def overlapping_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that play multiple matches at the same time."""
    return fair_play.overlapping_matches(Tables(spark, data_dir).matches)


def win_trading_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of frequent opponents where one player nearly always wins."""
    return fair_play.win_trading_pairs(Tables(spark, data_dir).matches)


def repeat_opponent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of players connected through repeated matches."""
    return fair_play.repeat_opponent_groups(Tables(spark, data_dir).matches)


def dense_opponent_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core of the repeat-opponent graph."""
    return fair_play.dense_opponent_core(Tables(spark, data_dir).matches)


def skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's Glicko rating and rating deviation."""
    return ratings.skill_ratings(Tables(spark, data_dir).matches)


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by PageRank over all-time wins, so beating strong players counts for more."""
    return ratings.win_graph_rank(Tables(spark, data_dir).matches)

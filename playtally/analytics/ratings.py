"""Player skill ratings computed from match results."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    least,
    lit,
    sqrt,
    zeroifnull,
)

from playtally.functions import times
from playtally.functions.constants import empty_table
from playtally.operators.graph import page_rank
from playtally.operators.history import (
    filter_decided_matches,
    deduplicate_records,
    explode_match_results,
)
from playtally.operators.joins import SkewedKeys
from playtally.storage.folder import Folder
from playtally.storage.scratch import (
    materialize,
    new_workspace_path,
    materialize_iteration,
)

# Constants of the Glicko system (Glickman, 1999).
INITIAL_RATING = 1500.0
INITIAL_DEVIATION = 350.0
WEEKLY_VARIANCE = 35.0**2
_GLICKO_Q = math.log(10) / 400

_RATINGS_SCHEMA = "user_id string, rating double, deviation double, match_count bigint, last_week date"


def skill_ratings(matches: DataFrame) -> DataFrame:
    """Compute each player's Glicko ``rating`` and ``deviation``, updated once per arrival week.

    Match results are first written partitioned by week, so each iteration reads one partition.
    """
    spark = matches.sparkSession
    week = times.week_start(col("arrived_at")).alias("week")
    decided_matches = deduplicate_records(
        filter_decided_matches(matches), week, "winner", "loser"
    )
    win_counts = decided_matches.groupBy("week", "winner", "loser").count()
    staging_dir = Folder(spark, new_workspace_path(spark, "weekly-results"))
    win_counts.write.partitionBy("week").parquet(staging_dir.path)
    match_results = explode_match_results(
        spark.read.schema(win_counts.schema).parquet(staging_dir.path)
    )
    skewed_keys = SkewedKeys.of(match_results, "user_id")

    ratings = empty_table(spark, _RATINGS_SCHEMA)
    for partition_name in staging_dir.names():
        week_start = date.fromisoformat(partition_name.removeprefix("week="))
        ratings = materialize_iteration(
            _update_weekly_ratings(
                ratings, match_results.filter(col("week") == week_start), skewed_keys
            )
        )
    return ratings.drop("last_week")


def win_graph_rank(matches: DataFrame, iterations: int = 20) -> DataFrame:
    """Run PageRank on loser-to-winner edges, so wins against strong players carry more weight."""
    edges = deduplicate_records(
        filter_decided_matches(matches),
        col("loser").alias("src"),
        col("winner").alias("dst"),
    )
    weighted_edges = materialize(
        edges.groupBy("src", "dst").agg(count("*").alias("weight"))
    )
    return page_rank(weighted_edges, iterations).toDF(
        "user_id", "score", "wins", "losses"
    )


def _update_weekly_ratings(
    ratings: DataFrame, match_results: DataFrame, skewed_keys: SkewedKeys
) -> DataFrame:
    """Apply one week's Glicko update to its active players, using start-of-week ratings."""
    idle_weeks = datediff("week", "last_week") / 7
    inflated_variance = col("deviation") ** 2 + WEEKLY_VARIANCE * idle_weeks
    # Rating and variance both default to their initial values for unrated players.
    rating = coalesce("rating", lit(INITIAL_RATING))
    variance = least(inflated_variance, lit(INITIAL_DEVIATION**2))

    match_count = col("count")
    with_opponent_ratings = skewed_keys.join(
        match_results,
        ratings.withColumnRenamed("user_id", "opponent"),
        "opponent",
        "left",
    )
    weight = 1 / sqrt(1 + 3 * _GLICKO_Q**2 * variance / math.pi**2)
    with_opponent_ratings = with_opponent_ratings.select(
        "user_id",
        "week",
        "won",
        match_count,
        rating.alias("against"),
        weight.alias("g"),
    )

    g = col("g")
    expected_score = 1 / (1 + F.pow(10.0, -g * (rating - col("against")) / 400))
    weekly_stats = (
        skewed_keys.join(with_opponent_ratings, ratings, "user_id", "left")
        .groupBy("user_id", "week")
        .agg(
            F.sum(match_count * g * g * expected_score * (1 - expected_score)).alias(
                "information"
            ),
            F.sum(match_count * g * (col("won").cast("int") - expected_score)).alias(
                "surprise"
            ),
            F.sum(match_count).alias("played"),
        )
    )

    weekly_match_count = col("played")
    new_variance = 1 / (1 / variance + _GLICKO_Q**2 * col("information"))
    return ratings.join(weekly_stats, "user_id", "full").select(
        "user_id",
        coalesce(rating + _GLICKO_Q * new_variance * col("surprise"), rating).alias(
            "rating"
        ),
        coalesce(sqrt(new_variance), "deviation").alias("deviation"),
        (zeroifnull("match_count") + zeroifnull(weekly_match_count)).alias(
            "match_count"
        ),
        coalesce("week", "last_week").alias("last_week"),
    )

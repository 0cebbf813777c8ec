"""Model queries. Those with a training cutoff return actual values alongside the predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtally.models import (
    activity,
    load_forecast,
    match_outcome,
    recommend,
    segments,
    suspicion,
)
from playtally.sources.tables import Tables

# Events at or after these cutoffs are held out from training.
HOLDOUT_START = datetime(2025, 3, 3)
FORECAST_START = datetime(2025, 3, 10)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the two-week churn probability of each recently active player."""
    tables = Tables(spark, data_dir)
    return activity.predict_churn(
        tables.inits, tables.matches, tables.purchases, HOLDOUT_START
    )


def spend_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently active player's spend over the next two weeks."""
    tables = Tables(spark, data_dir)
    return activity.predict_spend(
        tables.inits, tables.matches, tables.purchases, HOLDOUT_START
    )


def match_outcome_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict player A's win probability for each match in the holdout set."""
    return match_outcome.predict_match_outcomes(
        Tables(spark, data_dir).matches, HOLDOUT_START
    )


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into five segments by init, match and purchase activity."""
    tables = Tables(spark, data_dir)
    return segments.player_segments(tables.inits, tables.matches, tables.purchases)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products that each buyer has not yet purchased."""
    return recommend.recommend_products(
        Tables(spark, data_dir).purchases, HOLDOUT_START
    )


def hourly_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly init, match and purchase counts for one week."""
    tables = Tables(spark, data_dir)
    return load_forecast.forecast_hourly_load(
        tables.inits, tables.matches, tables.purchases, FORECAST_START
    )


def suspicious_player_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each player for anomalies in gameplay, coins and purchases."""
    tables = Tables(spark, data_dir)
    return suspicion.score_suspicious_players(
        tables.inits, tables.matches, tables.purchases
    )

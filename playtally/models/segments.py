"""Segment players by their init, match and purchase counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, lit, log1p, stddev_pop

from playtally.operators.history import (
    explode_player_ids,
    drop_nulls,
    deduplicate_records,
    union_by_name,
)
from playtally.storage.scratch import materialize, materialize_with_metric

_COUNTS = ("init_count", "match_count", "purchase_count")


def activity_counts(
    inits: DataFrame, matches: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Count deduplicated init, match and purchase records per player."""
    tables = (
        deduplicate_records(inits, "user_id"),
        deduplicate_records(matches, "user_a", "user_b").select(
            explode_player_ids("user_a", "user_b")
        ),
        deduplicate_records(purchases, "user_id"),
    )
    events = union_by_name(
        *(df.select("user_id", lit(1).alias(name)) for df, name in zip(tables, _COUNTS))
    )
    by_player = drop_nulls(events, "user_id").groupBy("user_id")
    return by_player.agg(*(count(name).alias(name) for name in _COUNTS))


def player_segments(
    inits: DataFrame,
    matches: DataFrame,
    purchases: DataFrame,
    num_segments: int = 5,
    num_runs: int = 3,
) -> DataFrame:
    """Add a k-means ``segment`` to the activity counts, using standardised log counts as features.

    Many players have identical counts, so the model is fitted on distinct points weighted by
    player count. Of ``num_runs`` random initialisations, the one with the lowest cost is kept.
    """
    stddevs = array(*(stddev_pop(log1p(name)) for name in _COUNTS))
    players, scales = materialize_with_metric(
        activity_counts(inits, matches, purchases), stddevs
    )
    scaled = (log1p(name) / (scale or 1.0) for name, scale in zip(_COUNTS, scales))
    features = array_to_vector(array(*scaled)).alias("features")
    points = materialize(players.groupBy(*_COUNTS).count().select(features, "count"))
    if points.isEmpty():
        return players.withColumn("segment", lit(0))

    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=0.005,
    )
    models = (kmeans.setSeed(seed).fit(points) for seed in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(players.select("*", features)).drop("features")

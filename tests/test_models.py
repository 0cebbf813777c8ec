"""Tests for model accuracy on holdout data and for data leakage from after the cutoff."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from playtally.plans import predictions
from playtally.plans.predictions import FORECAST_START, HOLDOUT_START
from tests import by_hand
from tests.compare import assert_same_rows, run_sql
from tests.made_up import read_table, write_test_tables

EVENT_TABLES = {
    "init": "init_events",
    "match": "match_events",
    "in-app-purchase": "purchase_events",
}

RECENT_USERS_SQL = """
    SELECT user_id,
           (epoch_us(TIMESTAMP '2025-03-03')
               - epoch_us(max(event_time) FILTER (event_time < '2025-03-03'))) // 1000000,
           count(*) FILTER (event_time >= '2025-03-03' AND event_time < '2025-03-17') = 0
    FROM init_events
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING count(*) FILTER (event_time >= '2025-02-17' AND event_time < '2025-03-03') > 0
"""
RECENT_SPEND_SQL = f"""
    SELECT user_id,
           coalesce(sum(purchase_value) FILTER (event_time < '2025-03-03'), 0),
           coalesce(sum(purchase_value) FILTER (event_time >= '2025-03-03'), 0)
    FROM ({RECENT_USERS_SQL})
    LEFT JOIN (
        SELECT DISTINCT * FROM purchase_events
        WHERE isfinite(purchase_value) AND purchase_value > 0
          AND event_time >= '2025-02-17' AND event_time < '2025-03-17'
    ) USING (user_id)
    GROUP BY user_id
"""


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def copy_history_before(cutoff, data_dir, output_dir) -> str:
    """Copy the typed event tables, keeping only events before the cutoff."""
    tables = {
        name: [
            row
            for row in read_table(data_dir, name)
            if (row["event_time"] or cutoff) < cutoff
        ]
        for name in EVENT_TABLES.values()
    }
    return write_test_tables(output_dir, **tables)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_model_beats_constant_baseline_and_is_comparable_to_idle_time(
    spark, medium_data
):
    users = to_pandas(predictions.churn_prediction(spark, medium_data))
    churned = users.churned
    assert users.churn_score.between(0, 1).all()
    assert ((users.churn_score - churned) ** 2).mean() < 0.9 * churned.var(ddof=0)
    assert compute_roc_auc(users.churn_score, churned) > (
        compute_roc_auc(users.idle_seconds, churned) - 0.05
    )


def test_spend_model_beats_constant_baseline(spark, medium_data):
    users = to_pandas(predictions.spend_prediction(spark, medium_data))
    actual = np.log1p(users.actual_spend)
    predicted = np.log1p(users.predicted_spend)
    assert (predicted >= 0).all()
    assert np.sqrt(((predicted - actual) ** 2).mean()) <= 0.9 * actual.std(ddof=0)


@pytest.mark.parametrize(
    "query, estimate, facts",
    [
        (predictions.churn_prediction, "churn_score", RECENT_USERS_SQL),
        (predictions.spend_prediction, "predicted_spend", RECENT_SPEND_SQL),
    ],
    ids=["churn", "spend"],
)
def test_user_models_report_correct_actuals_without_data_leakage(
    spark, awkward_data, tmp_path, query, estimate, facts
):
    result_df = query(spark, awkward_data)
    assert_same_rows(result_df.drop(estimate), run_sql(awkward_data, facts)[1])
    history_only_df = query(
        spark, copy_history_before(HOLDOUT_START, awkward_data, tmp_path)
    )
    estimates = dict(result_df.select("user_id", estimate).collect())
    assert dict(history_only_df.select("user_id", estimate).collect()) == pytest.approx(
        estimates, rel=1e-6
    )


def test_match_outcome_model_beats_constant_baseline_without_label_leakage(
    spark, medium_data, tmp_path
):
    rows = read_table(medium_data, "match_events")
    result_df = predictions.match_outcome_prediction(spark, medium_data)
    holdout_rows = [
        row
        for row in by_hand.decided_matches(rows)
        if row["event_time"] and row["event_time"] >= HOLDOUT_START
    ]
    outcomes = [
        (row["record_id"], row["winner"] == row["user_a"]) for row in holdout_rows
    ]
    assert_same_rows(result_df.drop("p_a_wins"), outcomes)
    matches = to_pandas(result_df)
    assert matches.p_a_wins.between(0, 1).all()
    assert ((matches.p_a_wins - matches.a_won) ** 2).mean() <= 0.95 * matches.a_won.var(
        ddof=0
    )

    losers = {row["record_id"]: row["loser"] for row in holdout_rows}
    flipped_rows = [
        {**row, "winner": losers.get(row["record_id"], row["winner"])} for row in rows
    ]
    flipped_dir = write_test_tables(tmp_path, match_events=flipped_rows)
    flipped_result_df = predictions.match_outcome_prediction(spark, flipped_dir)
    assert_same_rows(flipped_result_df.drop("a_won"), result_df.drop("a_won"))


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_segmentation_converges_to_compact_clusters(spark, request, data):
    data_dir = request.getfixturevalue(data)
    record_ids_by_user = defaultdict(lambda: defaultdict(set))
    for table in EVENT_TABLES.values():
        for row in read_table(data_dir, table):
            for user in {
                row.get(column) for column in ("user_id", "user_a", "user_b")
            } - {None}:
                record_ids_by_user[user][table].add(row["record_id"])
    tables = EVENT_TABLES.values()
    expected_counts = [
        (user, *(len(ids_by_table[table]) for table in tables))
        for user, ids_by_table in record_ids_by_user.items()
    ]
    result_df = predictions.player_segments(spark, data_dir)
    assert_same_rows(result_df.drop("segment"), expected_counts)

    players = to_pandas(result_df)
    features = np.log1p(players[["init_count", "match_count", "purchase_count"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(players.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == players.segment).mean() >= 0.95
    assert (
        squared_distances[players.index, players.segment].sum()
        <= 0.35 * (features.values**2).sum()
    )


def load_purchase_baskets(data_dir) -> tuple[dict, dict]:
    train_baskets = defaultdict(set)
    holdout_baskets = defaultdict(set)
    for row in read_table(data_dir, "purchase_events"):
        if None not in (row["user_id"], row["product_id"], row["event_time"]):
            baskets = (
                train_baskets if row["event_time"] < HOLDOUT_START else holdout_baskets
            )
            baskets[row["user_id"]].add(row["product_id"])
    return train_baskets, holdout_baskets


def collect_validated_recommendations(spark, data_dir) -> dict[str, list[str]]:
    """Return each buyer's recommendations, asserting they are complete, unique and not yet owned."""
    train_baskets, _ = load_purchase_baskets(data_dir)
    catalogue = set().union(*train_baskets.values())
    recommendations = {user: [] for user in train_baskets}
    for row in (
        predictions.product_recommendations(spark, data_dir).orderBy("place").collect()
    ):
        recommendations[row.user_id].append(row.product_id)
        assert row.place == len(recommendations[row.user_id])
    for user, products in recommendations.items():
        candidates = catalogue - train_baskets[user]
        assert (
            len(products) == len(set(products) & candidates) == min(5, len(candidates))
        )
    return recommendations


def test_recommendations_beat_popularity_baseline_regardless_of_partitioning(
    spark, medium_data, request
):
    train_baskets, holdout_baskets = load_purchase_baskets(medium_data)
    buyer_counts = Counter(
        product for basket in train_baskets.values() for product in basket
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        user: [
            product for product in best_sellers if product not in train_baskets[user]
        ][:5]
        for user in train_baskets
    }

    def count_hits(recommendations: dict) -> int:
        return sum(
            bool(holdout_baskets[user].intersection(products))
            for user, products in recommendations.items()
        )

    recommendations = collect_validated_recommendations(spark, medium_data)
    assert count_hits(recommendations) >= 1.2 * count_hits(baseline) > 0
    request.getfixturevalue("as_if_large")
    assert collect_validated_recommendations(spark, medium_data) == recommendations


def test_recommendations_with_few_candidate_products(spark, awkward_data, as_if_large):
    assert {
        len(products)
        for products in collect_validated_recommendations(spark, awkward_data).values()
    } >= {0, 5}


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, medium_data, tmp_path
):
    result_df = predictions.hourly_load_forecast(spark, medium_data)
    forecast_hours = [FORECAST_START + timedelta(hours=offset) for offset in range(168)]
    for event_type, table in EVENT_TABLES.items():
        event_times = {
            row["record_id"]: row["event_time"]
            for row in read_table(medium_data, table)
        }
        counts = Counter(
            time.replace(minute=0, second=0) for time in event_times.values() if time
        )
        rows = result_df.where(result_df.event_type == event_type).collect()
        actual = sorted((row.hour_start, row.actual) for row in rows)
        assert actual == [(hour, counts[hour]) for hour in forecast_hours]
        baseline_error = sum(
            abs(counts[hour] - counts[hour - timedelta(weeks=1)])
            for hour in forecast_hours
        )
        assert (
            sum(abs(row.actual - row.forecast) for row in rows) <= 0.95 * baseline_error
        )
    history_dir = copy_history_before(FORECAST_START, medium_data, tmp_path)
    history_only_df = predictions.hourly_load_forecast(spark, history_dir)
    assert_same_rows(history_only_df.drop("actual"), result_df.drop("actual"))


def test_injected_bot_has_highest_anomaly_score(spark, medium_data, tmp_path):
    tables = {name: read_table(medium_data, name) for name in EVENT_TABLES.values()}
    # Add a synthetic account that has no init events and wins a ten-second match every 15 seconds.
    tables["match_events"] += [
        {
            "record_id": -i,
            "arrived_at": HOLDOUT_START,
            "event_time": HOLDOUT_START + timedelta(seconds=15 * i),
            "user_a": "bot",
            "user_b": "0",
            "winner": "bot",
            "duration": 10,
        }
        for i in range(200)
    ]
    players = to_pandas(
        predictions.suspicious_player_scores(
            spark, write_test_tables(tmp_path, **tables)
        )
    )
    assert players.user_id.is_unique and np.isfinite(players.score).all()
    assert players.user_id[players.score.idxmax()] == "bot"
    assert players.score.median() < 2

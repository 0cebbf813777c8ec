"""Queries that eagerly compute statistics, train models or iterate must handle empty input."""

import pytest

from playtally.plans import catalog

EMPTY_INPUT_ROW_COUNTS = {
    "broker_silences": 0,
    "churn_prediction": 0,
    "compact_raw_archive": 0,
    "daily_users_incremental_merge": 0,
    "dense_opponent_core": 0,
    "enrichment_restart_ledger": 0,
    "heavy_hitter_players_stream": 0,
    "hourly_load_forecast": 504,
    "late_data_updates_stream": 0,
    "level_progression": 5,
    "match_outcome_prediction": 0,
    "platform_audience_overlap": 0,
    "player_profile_upsert": 0,
    "player_segments": 0,
    "product_affinity": 0,
    "product_recommendations": 0,
    "purchase_rate_anomalies": 0,
    "repeat_opponent_groups": 0,
    "skill_ratings": 0,
    "spend_prediction": 0,
    "suspicious_player_scores": 0,
    "win_graph_rank": 0,
}


@pytest.mark.parametrize("name", EMPTY_INPUT_ROW_COUNTS)
def test_query_handles_empty_tables(spark, empty_data, name):
    assert (
        len(catalog()[name](spark, empty_data).collect())
        == EMPTY_INPUT_ROW_COUNTS[name]
    )

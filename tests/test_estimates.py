"""Test that approximate results are within their stated error bounds of the exact values."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from playtally.analytics import sketches
from playtally.functions import times
from playtally.plans import audience, live, quality
from tests import by_hand
from tests.made_up import make_init_event, make_log_rows, read_table, write_test_tables


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_user_sketch_rollup(spark, data_dir):
    users_by_group = defaultdict(list)
    for row in read_table(data_dir, "init_events"):
        if row["user_id"] is not None and row["event_time"] is not None:
            day = row["event_time"].date()
            week_start = day - timedelta(day.weekday())
            period_starts = {
                "week": week_start,
                "month": day.replace(day=1),
                "all": None,
            }
            for period in period_starts.items():
                users_by_group[(*period, row["country"])].append(row["user_id"])
    rows = audience.user_sketch_rollup(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(users_by_group.keys())
    for row in rows:
        users = users_by_group[row[:3]]
        assert row.init_count == len(users)
        assert row.approx_users == pytest.approx(len(set(users)), rel=0.05)


def test_platform_audience_overlap(spark, data_dir):
    users_by_platform = defaultdict(list)
    for row in read_table(data_dir, "init_events"):
        if row["user_id"] is not None and row["platform"] is not None:
            users_by_platform[row["platform"].upper()].append(row["user_id"])
    total_inits = sum(map(len, users_by_platform.values()))
    major_platform_users = {
        name: set(users)
        for name, users in users_by_platform.items()
        if len(users) * 100 >= total_inits
    }
    rows = audience.platform_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(major_platform_users), 2)
    )
    for platform_a, platform_b, union_estimate, intersection_estimate in rows:
        users_a = major_platform_users[platform_a]
        users_b = major_platform_users[platform_b]
        assert union_estimate == pytest.approx(len(users_a | users_b), rel=0.05)
        assert intersection_estimate == pytest.approx(
            len(users_a & users_b), abs=0.02 * len(users_a | users_b)
        )


def test_sketch_accuracy_at_high_cardinality(spark):
    row_id = col("id")
    inits_df = spark.range(600_000).select(
        when(row_id < 300_000, row_id)
        .otherwise(row_id - 100_000)
        .cast("string")
        .alias("user_id"),
        when(row_id < 300_000, "ios").otherwise("web").alias("platform"),
        lit("US").alias("country"),
        times.add_seconds(times.timestamp_literal(datetime(2025, 1, 6)), row_id).alias(
            "event_time"
        ),
    )
    overlap = sketches.platform_audience_overlap(inits_df).first()
    assert overlap.users_either == pytest.approx(500_000, rel=0.02)
    assert overlap.users_both == pytest.approx(100_000, abs=5_000)
    rollup_rows = sketches.roll_up_user_sketches(
        sketches.build_daily_user_sketches(inits_df)
    ).collect()
    assert [row.approx_users for row in rollup_rows] == pytest.approx(
        [500_000] * 3, rel=0.03
    )


def test_arrival_lag_percentiles(spark, data_dir):
    tables = {
        "init": "init_events",
        "match": "match_events",
        "in-app-purchase": "purchase_events",
    }
    lags_by_group = defaultdict(list)
    for event_type, table in tables.items():
        for row in read_table(data_dir, table):
            if row["event_time"] is not None:
                lag = row["arrived_at"] - row["event_time"]
                lags_by_group[event_type, row["arrived_at"].date()].append(
                    lag.total_seconds()
                )
    rows = quality.arrival_lag_percentiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(lags_by_group.keys())
    for row in rows:
        lags = sorted(lags_by_group[row[:2]])
        assert (row.event_count, row.over_minute) == (
            len(lags),
            sum(lag > 60 for lag in lags),
        )
        for quantile, estimate in (
            (0.5, row.p50_lag),
            (0.95, row.p95_lag),
            (0.99, row.p99_lag),
        ):
            min_rank = max(math.floor((quantile - 0.001) * len(lags)), 1)
            max_rank = min(math.ceil((quantile + 0.001) * len(lags)), len(lags))
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


def check_heavy_hitters(spark, data_dir):
    counts_by_sender = Counter()
    for row in read_table(data_dir, "raw_log"):
        event = by_hand.event(row["payload"]) or {}
        candidate_ids = [by_hand.text(event.get(key)) for key in ("user-id", "user-a")]
        counts_by_sender.update(
            [sender for sender in candidate_ids if sender is not None][:1]
        )
    total = counts_by_sender.total()
    rows = live.heavy_hitter_players_stream(spark, data_dir).collect()
    assert {row.user_id for row in rows} >= {
        sender for sender, count in counts_by_sender.items() if count >= total / 500
    }
    for row in rows:
        assert row.total_events == total
        assert counts_by_sender[row.user_id] >= total / 1000
        assert abs(row.approx_events - counts_by_sender[row.user_id]) <= total / 1000


def test_heavy_hitters(spark, data_dir):
    check_heavy_hitters(spark, data_dir)


def test_heavy_hitters_when_senders_exceed_sketch_capacity(spark, tmp_path):
    def make_sender_id(n: int) -> str:
        return (
            "just-in" if n % 500 == 0 else "just-out" if n % 1002 == 1 else f"once-{n}"
        )

    events = [make_init_event(0, make_sender_id(index)) for index in range(150_000)]
    check_heavy_hitters(
        spark, write_test_tables(tmp_path, raw_log=make_log_rows(events))
    )

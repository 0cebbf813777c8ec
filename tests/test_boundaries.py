"""Boundary tests for reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date

import pytest

from playtally.plans import catalog
from tests.compare import assert_same_rows
from tests.made_up import (
    NAN,
    timestamp_at,
    make_init_event,
    make_log_rows,
    purchase,
    write_test_tables,
)

DAY, WEEK = 86400, 7 * 86400
MONDAY = date(2025, 3, 17)
TUESDAY = date(2025, 3, 18)


def opened(seconds, user, platform=None) -> dict:
    return {"event_time": timestamp_at(seconds), "user_id": user, "platform": platform}


def make_purchase_event(seconds, user, value=1.0, product=None) -> dict:
    return {**opened(seconds, user), "purchase_value": value, "product_id": product}


def make_match_event(seconds, user_a, user_b=None, **overrides) -> dict:
    return {
        "event_time": timestamp_at(seconds),
        "user_a": user_a,
        "user_b": user_b,
        **overrides,
    }


def make_postmatch_info(field: str, value_a, value_b) -> dict:
    return {"user_a_info": {field: value_a}, "user_b_info": {field: value_b}}


def with_country(country, *rows: dict) -> list[dict]:
    return [{**row, "country": country} for row in rows]


def with_ingestion_metadata(rows) -> list[dict]:
    return [
        {"record_id": n, "arrived_at": row["event_time"], **row}
        for n, row in enumerate(rows)
    ]


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner. Typed events are loaded twice, with arrival time defaulting to event time."""

    def run_query(name: str, inits=(), matches=(), purchases=(), log=()):
        typed_events = {
            "init_events": inits,
            "match_events": matches,
            "purchase_events": purchases,
        }
        tables = {
            table: with_ingestion_metadata(rows) * 2
            for table, rows in typed_events.items()
        }
        tables["country_names"] = [{"country_code": "BR", "country_name": "Brazil"}]
        log_rows = [
            make_log_rows([payload], timestamp_at(arrival), n)[0]
            for n, (arrival, payload) in enumerate(log)
        ]
        data_dir = write_test_tables(
            tmp_path, raw_log=log_rows, enriched_log=log_rows, **tables
        )
        return catalog()[name](spark, data_dir)

    return run_query


def test_funnel_excludes_seven_day_boundary_and_requires_match_before_purchase(report):
    inits = [opened(0, user, "ios") for user in "abcd"] + [opened(0, "a", "web")]
    matches = [
        make_match_event(0, "a"),
        make_match_event(WEEK, "b"),
        make_match_event(-1, "b"),
        make_match_event(10, "c", "d"),
    ]
    purchases = [
        make_purchase_event(0, "a"),
        make_purchase_event(9, "c"),
        make_purchase_event(WEEK, "c"),
        make_purchase_event(WEEK - 1, "d"),
    ]
    funnel_df = report("conversion_funnel", inits, matches, purchases)
    assert_same_rows(funnel_df, [(MONDAY, "IOS", 4, 3, 2, (WEEK - 1) / 2)])


def test_retention_uses_exact_calendar_days_and_omits_future_offsets(report):
    inits = [
        opened(0, "a"),
        opened(0, "b"),
        opened(DAY // 2, "a"),
        opened(DAY // 2 - 1, "b"),
    ]
    retention_df = report(
        "cohort_retention", [*inits, opened(2 * DAY, "a"), opened(6 * DAY, "b")]
    )
    assert_same_rows(retention_df, [(MONDAY, 1, 2, 1, 0.5), (MONDAY, 3, 2, 0, 0.0)])


def test_rolling_windows_span_seven_and_thirty_days(report):
    inits = [opened(day * DAY, str(day)) for day in (0, 6, 7, 29, 30)]
    active_users_df = (
        report("rolling_active_users", inits)
        .orderBy("date")
        .select("dau", "wau", "mau")
    )
    assert active_users_df.collect() == [
        (1, 1, 1),
        (1, 2, 2),
        (1, 2, 3),
        (1, 1, 4),
        (1, 2, 4),
    ]


def test_growth_accounting_includes_weeks_without_active_users(report):
    inits = [opened(0, "a"), opened(0, "b"), opened(WEEK, "a"), opened(3 * WEEK, "b")]
    growth_df = (
        report("weekly_growth_accounting", inits)
        .orderBy("week_start")
        .drop("week_start")
    )
    churn_only_week = (0, 0, 0, 0, 1)
    assert growth_df.collect() == [
        (2, 2, 0, 0, 0),
        (1, 0, 1, 0, 1),
        churn_only_week,
        (1, 0, 0, 1, 0),
        churn_only_week,
    ]


def test_milestones_use_lower_median_and_ignore_later_level_drops(report):
    levels_by_user = {"a": [4, 5, 1], "b": [1, 2, 3, 10], "c": [5, 9]}
    matches = [
        make_match_event(10 * index, user, user_a_info={"level_after_match": level})
        for user, levels in levels_by_user.items()
        for index, level in enumerate(levels)
    ]
    unreached = [(milestone, 3, 0, None, None) for milestone in (20, 30, 50)]
    progression_df = report("level_progression", matches=matches)
    assert_same_rows(progression_df, [(5, 2, 2, 1, 10), (10, 3, 1, 3, 30), *unreached])


def test_coins_of_inactive_players_stay_in_circulation(report):
    balance_field = "coin_balance_after_match"
    matches = [
        make_match_event(0, "a", "b", **make_postmatch_info(balance_field, 100, -5))
    ]
    matches += [
        make_match_event(DAY, "a", "a", **make_postmatch_info(balance_field, 130, 90))
    ]
    economy_df = report("coin_economy_daily", matches=matches)
    assert_same_rows(
        economy_df, [(MONDAY, 2, 0, 0, 95, 95), (TUESDAY, 1, 30, 40, 0, 85)]
    )


def test_purchase_is_attributed_to_latest_result_within_five_minutes(report):
    matches = [
        make_match_event(0, "a", "b", winner=winner, game_tier=1)
        for winner in ("a", "b", "draw")
    ]
    purchases = [
        make_purchase_event(0, "a", 1.0),
        make_purchase_event(300, "a", NAN),
        make_purchase_event(301, "b"),
        make_purchase_event(-1, "b"),
    ]
    attributed_df = report(
        "purchases_after_match", matches=matches, purchases=purchases
    )
    assert_same_rows(
        attributed_df, [(1, "loss", 2, 1, 2, 1.0), (1, "win", 2, 0, 0, 0.0)]
    )


def test_purchase_uses_platform_of_init_with_same_timestamp(report):
    inits = [opened(10, "a", "ios"), opened(10, "a", "web"), opened(20, "a")]
    purchases = [
        make_purchase_event(9, "a", 1.0),
        make_purchase_event(10, "a", 2.0),
        make_purchase_event(20, "a", 4.0),
        make_purchase_event(20, None),
    ]
    assert_same_rows(
        report("revenue_by_platform", inits, purchases=purchases).drop("date"),
        [(False, None, 2, 2.0), (True, "WEB", 1, 2.0), (True, None, 1, 4.0)],
    )


def test_ltv_horizon_end_is_exclusive(report):
    purchases = [
        make_purchase_event(-1, "a"),
        make_purchase_event(0, "a", 2.0),
        make_purchase_event(DAY, "b", 4.0),
        make_purchase_event(0, "stranger"),
    ]
    ltv_df = report(
        "cohort_lifetime_value", [opened(0, "a"), opened(0, "b")], purchases=purchases
    )
    longer_horizons = [(MONDAY, days, 2, 2, 6.0, 3.0) for days in (7, 14, 30, 60)]
    assert_same_rows(ltv_df, [(MONDAY, 1, 2, 1, 2.0, 1.0), *longer_horizons])


def test_draw_does_not_break_streak(report):
    matches = [
        make_match_event(0, "a", "b", winner=winner)
        for winner in ("a", "draw", "a", "b")
    ]
    streaks_df = report("win_streaks", matches=matches)
    assert_same_rows(streaks_df, [("a", 2, 1, 2, 1, -1), ("b", 1, 2, 1, 2, 1)])


def test_adjacent_matches_do_not_overlap(report):
    end_times_by_user = {"a": [60, 120], "b": [60, 119, 3630]}
    matches = [
        make_match_event(end, user, duration=60)
        for user, end_times in end_times_by_user.items()
        for end in end_times
    ]
    assert_same_rows(report("overlapping_matches", matches=matches), [("b", 3, 2, 2)])
    assert_same_rows(
        report("peak_concurrent_matches", matches=matches),
        [(timestamp_at(0), 5, 3, 270 / 3600), (timestamp_at(3600), 0, 1, 30 / 3600)],
    )


def test_win_trading_threshold_is_nine_wins_in_ten(report):
    wins = {("a", "b"): 9, ("b", "a"): 1, ("c", "b"): 9, ("d", "e"): 17, ("e", "d"): 2}
    matches = [
        make_match_event(0, *pair, winner=pair[0])
        for pair, n in wins.items()
        for _ in range(n)
    ]
    pairs_df = report("win_trading_pairs", matches=matches)
    assert_same_rows(pairs_df, [("a", "b", 10, 9, None, 10 / 19)])


def test_event_is_dropped_once_watermark_reaches_window_end(report):
    log = [(60, purchase(120)), (60, purchase(400)), (119, purchase(0))]
    audit_df = report(
        "watermark_loss_audit", log=[*log, (120, purchase(59)), (120, purchase(60))]
    )
    losses_df = audit_df.filter("lost_count > 0").drop("event_type")
    assert_same_rows(
        losses_df, [(60, True, 5, 1), (60, False, 5, 2), (300, False, 5, 1)]
    )


def test_settled_revenue_equals_live_plus_missed_minus_duplicates(report):
    resent = purchase(120, 1.0)
    late = purchase(59, 2.0)
    rejected = purchase(999, 4.0, country=[])
    log = [
        (120, resent),
        (121, resent),
        (180, late),
        (181, late),
        (999, rejected),
        (1100, resent),
    ]
    reconciliation_df = report("live_revenue_reconciliation", log=log)
    assert_same_rows(
        reconciliation_df, [(timestamp_at(0), 3, 3.0, 2, 6.0, 2, 2.0, 3, 7.0)]
    )


def test_overflowing_amounts_are_ranked_correctly(report):
    amounts = {
        "vast": 1.7e308,
        "huge": 1e30,
        "half": 0.125,
        "nothing": NAN,
        "refund": -1e30,
    }
    purchases = [
        make_purchase_event(0, name, value, name) for name, value in amounts.items()
    ] * 2
    assert_same_rows(
        report("top_products_by_country", purchases=purchases).drop(
            "week_start", "country"
        ),
        [
            (1, "vast", None, 2, 1),
            (2, "huge", None, 2, 1),
            (3, "half", 26, 2, 1),
            (4, "nothing", 0, 2, 1),
            (5, "refund", None, 2, 1),
        ],
    )
    assert_same_rows(
        report("spender_concentration", purchases=purchases),
        [(34, 1, None, None, 1.0), (67, 1, None, None, 1.0), (100, 1, 26, 26, 1.0)],
    )


def test_cube_distinguishes_null_groups_from_subtotals(report):
    inits = with_country("BR", opened(0, "a", "ios")) + with_country(
        "Brazil", opened(0, "a", "IOS")
    )
    cube_df = report(
        "active_users_cube", [*inits, opened(0, "a"), opened(0, "b")]
    ).drop("date")
    detail_rows = [(False, False, "Brazil", "IOS", 1), (False, False, None, None, 2)]
    country_subtotals = [(False, True, "Brazil", None, 1), (False, True, None, None, 2)]
    platform_subtotals = [(True, False, None, "IOS", 1), (True, False, None, None, 2)]
    assert_same_rows(
        cube_df,
        [
            *detail_rows,
            *country_subtotals,
            *platform_subtotals,
            (True, True, None, None, 2),
        ],
    )


def test_ratios_are_null_when_denominator_is_zero(report):
    inits = with_country("A", opened(0, "a"), opened(0, "b")) + with_country(
        "B", opened(0, "a")
    )
    purchases = [
        *with_country(
            "A", make_purchase_event(0, "a", NAN), make_purchase_event(0, None, 4.0)
        ),
        make_purchase_event(0, None, -1.0),
    ]
    assert_same_rows(
        report("daily_monetization", inits, purchases=purchases).drop("date"),
        [
            ("A", 2, 1, 2, 4.0, 2.0, 4.0, 0.5),
            ("B", 1, 0, 0, 0.0, 0.0, None, 0.0),
            (None, 0, 0, 1, -1.0, None, None, None),
        ],
    )


def test_product_affinity_requires_three_common_buyers(report):
    buyers_by_product = {"x": "abcd", "Y": "abcc", "z": "abe"}
    purchases = [
        make_purchase_event(0, user, product=product)
        for product, users in buyers_by_product.items()
        for user in users
    ]
    assert_same_rows(
        report("product_affinity", purchases=purchases), [("Y", "x", 3, 4, 3, 1.25)]
    )


def test_leaderboard_breaks_ties_by_fewest_matches_then_user_id(report):
    pairs = [(winner, "loser") for winner in "abcdefghij"] + [("k", "a")]
    matches = [
        make_match_event(0, *pair, winner=pair[0], game_tier=1) for pair in pairs
    ]
    leaderboard_df = report("weekly_leaderboard", matches=matches).select(
        "place", "user_id"
    )
    assert_same_rows(leaderboard_df, enumerate("bcdefghijk", start=1))


def test_duration_percentiles_are_not_interpolated(report):
    matches = [
        make_match_event(0, "a", "b", duration=duration, game_tier=1)
        for duration in (0, 10, 20, 30, 100)
    ]
    stats_df = report(
        "tier_match_stats", matches=[*matches, make_match_event(0, None, duration=-1)]
    )
    assert_same_rows(
        stats_df, [(1, 10, 2, 8, 40.0, 20, 100, 100), (None, 2, 0, 0, *[None] * 4)]
    )


def test_level_gap_bucket_lower_bound_is_inclusive(report):
    level_pairs = [(0, 0), (2, 0), (0, 3), (5, 0), (-1, 0), (None, 0)]
    matches = [
        make_match_event(
            0, "a", "b", winner="a", **make_postmatch_info("level_after_match", *pair)
        )
        for pair in level_pairs
    ]
    balance_df = report("matchmaking_balance", matches=matches).drop("game_tier")
    assert_same_rows(
        balance_df, [(0, 2, 0.25, None), (1, 2, 0.25, 1.0), (3, 4, 0.5, 0.5)]
    )


def test_matchups_ignore_player_order_and_platform_case(report):
    platform_pairs = [("ios", "web"), ("WEB", "Ios"), ("ß", "ss"), ("ios", None)]
    matches = [
        make_match_event(
            0, "a", "b", winner="a", **make_postmatch_info("platform", *pair)
        )
        for pair in platform_pairs
    ]
    matchups_df = report("cross_platform_matchups", matches=matches)
    assert_same_rows(matchups_df, [("IOS", "WEB", 4, 0.5), ("SS", "SS", 2, None)])


def test_country_lookup_requires_exact_code_and_suggests_near_matches(report):
    inits = with_country("BR", opened(0, "a")) + with_country(" br ", opened(5, "a"))
    unmapped_df = report(
        "unmapped_countries",
        inits,
        with_country("", make_match_event(0, "a")),
        [make_purchase_event(0, "a")],
    )
    assert_same_rows(
        unmapped_df,
        [
            (" br ", 2, 0, 0, 0.0, timestamp_at(5), "Brazil"),
            ("", 0, 2, 0, 0.0, timestamp_at(0), None),
            (None, 0, 0, 2, 2.0, timestamp_at(0), None),
        ],
    )


def test_match_enrichment_preserves_null_struct(report):
    matches = with_country(
        "BR", make_match_event(0, "a", user_a_info={"platform": " groß"})
    )
    enriched_df = report("enrich_match_events", matches=matches)
    actual_df = enriched_df.select("country", "user_a_info.platform", "user_b_info")
    assert_same_rows(actual_df, [("Brazil", " GROSS", None)] * 2)


def test_audit_flags_clock_skew_over_one_minute_and_next_day_resends(report):
    matches = [
        make_match_event(60, "a", "a", winner="a", arrived_at=timestamp_at(0)),
        make_match_event(61, "a", None, winner="b", arrived_at=timestamp_at(0)),
        make_match_event(0, "a", "stranger"),
        make_match_event(0, "a", "stranger", arrived_at=timestamp_at(DAY)),
    ]
    audit_df = report("match_integrity_audit", [opened(0, "a")], matches)
    assert_same_rows(
        audit_df, [(MONDAY, 6, 3, 1, 1, 1, 1, 0), (TUESDAY, 2, 1, 0, 0, 0, 1, 1)]
    )


def test_reverting_to_earlier_attributes_creates_new_version(report):
    platforms = [(0, "web"), (0, "ios"), (1, "IOS"), (2, None), (3, None), (4, "ios")]
    history_df = report(
        "player_attribute_history",
        [opened(seconds, "a", platform) for seconds, platform in platforms],
    )
    assert_same_rows(
        history_df.drop("user_id", "country"),
        [
            (1, "IOS", timestamp_at(0), timestamp_at(2)),
            (2, None, timestamp_at(2), timestamp_at(4)),
            (3, "IOS", timestamp_at(4), None),
        ],
    )


def test_country_code_and_name_aggregate_together_at_every_grain(report):
    matches = with_country("BR", make_match_event(60, "a"))
    purchases = with_country("Brazil", make_purchase_event(59, "a"))
    assert_same_rows(
        report("kpi_history_backfill", matches=matches, purchases=purchases),
        [
            ("minute", timestamp_at(0), "Brazil", 1, 1.0, 0),
            ("minute", timestamp_at(60), "Brazil", 0, None, 1),
            ("hour", timestamp_at(0), "Brazil", 1, 1.0, 1),
            ("day", timestamp_at(-DAY // 2), "Brazil", 1, 1.0, 1),
        ],
    )


def test_schema_drift_flattens_one_level_and_uses_last_duplicate_key(report):
    log = [(0, '{"a":1,"a":{"b":{"c":1}}}'), (5, '{"A":NaN,"a":[{"b":1}]}'), (9, "[]")]
    drift_df = report("payload_schema_drift", log=log).select(
        "field", "json_type", "share"
    )
    field_types = [("a", "object"), ("a.b", "object"), ("a", "array"), ("A", "number")]
    assert_same_rows(drift_df, [(*field_type, 0.5) for field_type in field_types])


@pytest.mark.parametrize("count, status", [(4, "normal"), (5, "spike")])
def test_spike_must_exceed_three_standard_deviations(report, count, status):
    minutes = [*range(0, 30, 2)] * 2 + [30] * count
    log = [(60 * minute, purchase(60 * minute)) for minute in minutes]
    classified_df = report("purchase_rate_anomalies", log=log)
    assert_same_rows(classified_df, [(timestamp_at(1800), count, 1.0, 1.0, status)])


def test_opponent_edge_requires_three_matches_in_either_player_order(report):
    pairs = ["ab", "ba", "ab", "bC", "bC", "bC", "Cd", "Cd", "ee", "ee", "ee"]
    groups_df = report(
        "repeat_opponent_groups", matches=[make_match_event(0, *pair) for pair in pairs]
    )
    assert_same_rows(groups_df, [("a", "C", 3, 1), ("b", "C", 3, 2), ("C", "C", 3, 1)])


def test_purchase_is_counted_in_three_sliding_windows(report):
    log = [(300, purchase(299, 1.0)), (300, purchase(300, NAN))]
    sales_df = report("product_sales_sliding_stream", log=log)
    assert_same_rows(
        sales_df.select("window_start", "purchases", "revenue"),
        [
            (timestamp_at(-600), 1, 1.0),
            (timestamp_at(-300), 2, 1.0),
            (timestamp_at(0), 2, 1.0),
            (timestamp_at(300), 1, None),
        ],
    )


def test_batch_drops_events_in_windows_closed_by_watermark(report):
    first_batch = [(120, purchase(120)), (120, purchase(181))]
    second_batch = [(3600, purchase(59)), (3600, purchase(60)), (3600, purchase(179))]
    updates_df = report(
        "late_data_updates_stream", log=first_batch + second_batch
    ).drop("total_revenue")
    assert_same_rows(
        updates_df,
        [
            (timestamp_at(0), timestamp_at(120), 1),
            (timestamp_at(3600), timestamp_at(60), 1),
            (timestamp_at(3600), timestamp_at(120), 2),
        ],
    )


def test_numeric_and_string_ids_count_as_one_user_and_null_date_sorts_first(report):
    events = [
        make_init_event(0, 7),
        make_init_event(0, "7"),
        make_init_event(0, " 7"),
        make_init_event(0, None) | {"time": 1.0},
    ]
    daily_users_df = report("daily_unique_users_first50", log=enumerate(events))
    assert_same_rows(
        daily_users_df, [(1, None, "US", "ios", 0), (2, MONDAY, "US", "ios", 2)]
    )


def test_rejects_are_counted_by_first_failure_reason(report):
    log = [
        (0, None),
        (0, "[]"),
        (0, {"user-a-postmatch-info": 1, "country": []}),
        (3599, {}),
    ]
    assert_same_rows(
        report("reject_rates_per_hour", log=log),
        [(timestamp_at(0), 4, 1, 1, 1, 0, 0.75)],
    )

"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest

from playtally.plans import catalog


@pytest.fixture
def plan_of(spark, small_data, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(name: str) -> str:
        catalog()[name](spark, small_data).explain()
        return capsys.readouterr().out

    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_daily_report_reads_only_payload_and_avoids_json_parsing_in_filters(plan_of):
    plan = plan_of("daily_unique_users")
    assert "ReadSchema: struct<payload:binary>" in plan
    assert not any(
        "Filter" in line and "from_json" in line for line in plan.splitlines()
    )
    assert "Python" not in plan


def test_enriched_log_parses_top_level_and_nested_fields_in_one_pass(plan_of):
    plan = plan_of("enrich_events_stream")
    assert plan.count("FileScan") == 1
    assert plan.count("user-a-postmatch-info,StructType(StructField( platform") == 1


def test_first_page_avoids_global_sort(plan_of):
    plan = plan_of("daily_unique_users_first50")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_leaderboard_applies_window_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("weekly_leaderboard")


def test_unused_nested_fields_are_pruned(plan_of):
    read_schema = plan_of("cross_platform_matchups").partition("ReadSchema")[2]
    assert (
        "user_a_info:struct<platform:string>" in read_schema
        and "device" not in read_schema
    )


def test_null_filters_are_pushed_down(plan_of):
    plan = plan_of("rolling_active_users")
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(event_time)" in plan


def test_validation_avoids_shuffle(plan_of):
    plan = plan_of("contract_violations")
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 2


def test_history_without_skewed_keys_uses_single_window(plan_of):
    plan = plan_of("win_streaks")
    assert plan.count("Window [") == 1 and "Join" not in plan


def test_history_with_skewed_keys_is_partitioned_by_slice(plan_of, as_if_large):
    assert re.search(r"hashpartitioning\(user_id#\d+, _slice#", plan_of("win_streaks"))

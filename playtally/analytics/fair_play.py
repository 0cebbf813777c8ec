"""Detect signs of bots, account sharing, boosting and collusion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    when,
)

from playtally.analytics.gameplay import get_match_intervals
from playtally.operators.graph import symmetrize_edges, connected_components, k_core
from playtally.operators.history import (
    filter_decided_matches,
    explode_player_ids,
    deduplicate_records,
)
from playtally.operators.joins import salted_join
from playtally.operators.ordered import SkewAwareWindow, next_value, sum_before
from playtally.storage.scratch import materialize

MIN_PAIR_MATCHES = 3


def overlapping_matches(matches: DataFrame) -> DataFrame:
    """Find accounts that played multiple matches concurrently.

    Uses a sweep line over each player's start and end events to avoid pairwise comparisons.
    Resent matches (a new record with the same players and times) are deduplicated.
    """
    intervals = get_match_intervals(matches).select("user_a", "user_b", "start", "end")
    delta = col("change")

    def to_sweep_events(df: DataFrame) -> DataFrame:
        player_intervals = df.select(
            "*", F.hash("*").alias("span"), explode_player_ids("user_a", "user_b")
        )
        endpoints = stack(lit(2), "start", lit(1), "end", lit(-1)).alias("at", "change")
        return player_intervals.select("user_id", "span", endpoints)

    # Ends sort before starts at the same timestamp. The order of remaining ties does not matter.
    sweep_window = SkewAwareWindow.of(
        to_sweep_events(intervals),
        ["user_id"],
        ["at", "change", "span"],
        sample_by=["span"],
    )
    running_counts = sweep_window.scan(
        to_sweep_events(intervals.distinct()),
        before=sum_before(delta),
        then=next_value(delta),
    )
    # A match has no overlap if no other match is running at its start and the next event is its end.
    is_start = delta == 1
    is_isolated = (col("before") == 0) & (col("then") == -1)
    player_stats = running_counts.groupBy("user_id").agg(
        count_if(is_start).alias("match_count"),
        count_if(is_start & ~is_isolated).alias("overlapping_count"),
        F.max(col("before") + delta).alias("peak_running"),
    )
    return player_stats.filter(col("peak_running") > 1)


def win_trading_pairs(
    matches: DataFrame, min_matches: int = 10, min_win_percent: int = 90
) -> DataFrame:
    """Find pairs of frequent opponents where one player nearly always wins.

    ``loser_share`` is the fraction of the loser's decided matches played against this winner.
    """
    decided_matches = deduplicate_records(
        filter_decided_matches(matches), "winner", "loser", "duration"
    )
    pair_stats = materialize(
        decided_matches.groupBy(
            least("winner", "loser").alias("src"),
            greatest("winner", "loser").alias("dst"),
        ).agg(
            count("*").alias("match_count"),
            count_if(col("winner") < col("loser")).alias("src_wins"),
            avg(when(col("duration") > 0, col("duration"))).alias("mean_duration"),
        )
    )
    match_count = col("match_count")
    src_wins = col("src_wins")
    wins = greatest(src_wins, match_count - src_wins)
    suspicious_pairs = pair_stats.filter(
        (match_count >= min_matches) & (wins * 100 >= match_count * min_win_percent)
    ).select(
        when(wins == src_wins, col("src")).otherwise(col("dst")).alias("winner_id"),
        when(wins == src_wins, col("dst")).otherwise(col("src")).alias("loser_id"),
        match_count,
        wins.alias("wins"),
        "mean_duration",
    )
    totals = _count_matches_per_player(pair_stats).withColumnRenamed(
        "user_id", "loser_id"
    )
    loser_share = (match_count / col("all_matches")).alias("loser_share")
    return salted_join(suspicious_pairs, totals, "loser_id").select(
        *suspicious_pairs.columns, loser_share
    )


def repeat_opponent_groups(
    matches: DataFrame, min_matches: int = MIN_PAIR_MATCHES
) -> DataFrame:
    """Find connected components of repeat opponents, each identified by its smallest user id."""
    edges = materialize(
        _count_matches_per_pair(matches).filter(col("match_count") >= min_matches)
    )
    components = connected_components(edges).withColumnRenamed("id", "user_id")
    groups = components.groupBy("component").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    degrees = symmetrize_edges(edges).groupBy(col("src").alias("user_id")).count()
    members = salted_join(components, groups, "component").join(degrees, "user_id")
    return members.select(
        "user_id", "group_id", "group_size", col("count").alias("link_count")
    )


def dense_opponent_core(
    matches: DataFrame, min_matches: int = MIN_PAIR_MATCHES, min_degree: int = 3
) -> DataFrame:
    """Find players in the k-core of the repeat-opponent graph, where k is ``min_degree``.

    A ``core_share`` near 1 indicates a ring whose members rarely play anyone else.
    """
    pair_counts = materialize(_count_matches_per_pair(matches))
    core_edges = k_core(
        pair_counts.filter(col("match_count") >= min_matches), min_degree
    )
    members = (
        symmetrize_edges(core_edges)
        .groupBy(col("src").alias("user_id"))
        .agg(count("*").alias("core_links"), F.sum("match_count").alias("core_matches"))
    )
    core_share = (col("core_matches") / col("all_matches")).alias("core_share")
    with_totals = members.join(_count_matches_per_player(pair_counts), "user_id")
    return with_totals.select(*members.columns, core_share)


def _count_matches_per_pair(matches: DataFrame) -> DataFrame:
    """Count deduplicated match records per unordered pair of distinct players."""
    pair_cols = least("user_a", "user_b").alias("src"), greatest(
        "user_a", "user_b"
    ).alias("dst")
    deduped_matches = deduplicate_records(
        matches.filter(col("user_a") != col("user_b")), *pair_cols
    )
    return deduped_matches.groupBy("src", "dst").agg(count("*").alias("match_count"))


def _count_matches_per_player(pair_counts: DataFrame) -> DataFrame:
    by_player = symmetrize_edges(pair_counts).groupBy(col("src").alias("user_id"))
    return by_player.agg(F.sum("match_count").alias("all_matches"))

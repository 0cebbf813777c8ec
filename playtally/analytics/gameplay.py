"""Gameplay metrics: leaderboards, balance, progression, the coin economy and server load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from playtally.functions import times
from playtally.functions.names import upper_case
from playtally.operators.history import (
    filter_decided_matches,
    explode_player_ids,
    drop_nulls,
    deduplicate_records,
    extract_postmatch_readings,
    explode_match_results,
)
from playtally.operators.joins import null_safe_join
from playtally.operators.ordered import (
    SkewAwareWindow,
    MergeableWindowFunction,
    last_before,
    sum_before,
)
from playtally.operators.ranking import exact_percentiles, top_n_per_group
from playtally.storage.scratch import materialize

LEVEL_MILESTONES = (5, 10, 20, 30, 50)
LEVEL_GAP_BANDS = (0, 1, 3, 6, 11, 21)


def weekly_leaderboard(matches: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top players by wins per week and tier, breaking ties by fewest matches played."""
    week = times.week_start(col("event_time")).alias("week_start")
    decided_matches = filter_decided_matches(
        drop_nulls(matches, "event_time", "game_tier")
    )
    winners = (
        explode_match_results(
            deduplicate_records(decided_matches, week, "game_tier", "winner", "loser")
        )
        .groupBy("week_start", "game_tier", "user_id")
        .agg(count_if("won").alias("wins"), count("*").alias("match_count"))
        .filter(col("wins") > 0)
    )
    order_by = [desc("wins"), "match_count", "user_id"]
    top_players = top_n_per_group(winners, ["week_start", "game_tier"], order_by, top_n)
    return top_players.select(
        "week_start", "game_tier", "place", "user_id", "wins", "match_count"
    )


def win_streaks(matches: DataFrame) -> DataFrame:
    """Compute wins, losses and streaks per player; a losing ``current_streak`` is negative."""
    won, streak_length = col("won"), col("length")
    decided_matches = deduplicate_records(
        filter_decided_matches(drop_nulls(matches, "event_time")),
        "event_time",
        "winner",
        "loser",
    )
    outcomes = explode_match_results(decided_matches).drop("opponent")
    running_counts = SkewAwareWindow.of(
        outcomes, ["user_id"], ["event_time", "record_id"]
    ).scan(
        outcomes,
        wins_before=sum_before(won.cast("int")),
        losses_before=sum_before((~won).cast("int")),
    )
    # Gaps and islands: all wins in a streak have the same number of prior losses, and vice versa.
    streak_id = when(won, col("losses_before")).otherwise(col("wins_before"))
    streaks = running_counts.groupBy("user_id", "won", streak_id).agg(
        count("*").alias("length"),
        F.max(col("wins_before") + col("losses_before")).alias("position"),
    )
    win_streak = when(won, streak_length).otherwise(0)
    loss_streak = when(~won, streak_length).otherwise(0)
    return streaks.groupBy("user_id").agg(
        F.sum(win_streak).alias("wins"),
        F.sum(loss_streak).alias("losses"),
        F.max(win_streak).alias("longest_win_streak"),
        F.max(loss_streak).alias("longest_loss_streak"),
        max_by(win_streak - loss_streak, "position").alias("current_streak"),
    )


def tier_match_stats(matches: DataFrame) -> DataFrame:
    """Compute row counts, distinct players and exact percentiles of positive durations per tier."""
    cleaned_matches = matches.withColumn(
        "duration", when(col("duration") > 0, col("duration"))
    )
    tier_stats = cleaned_matches.groupBy("game_tier").agg(
        count("*").alias("match_count"),
        count("duration").alias("timed_count"),
        avg("duration").alias("mean_duration"),
    )
    player_counts = (
        cleaned_matches.select("game_tier", explode_player_ids("user_a", "user_b"))
        .groupBy("game_tier")
        .agg(count_distinct("user_id").alias("players"))
    )
    percentiles = {f"p{percentile}_duration": percentile for percentile in (50, 90, 99)}
    for metrics in (
        player_counts,
        exact_percentiles(cleaned_matches, ["game_tier"], "duration", percentiles),
    ):
        tier_stats = null_safe_join(tier_stats, metrics, ["game_tier"], "left")
    players = zeroifnull("players").alias("players")
    duration_cols = "timed_count", "mean_duration", *percentiles
    return tier_stats.select("game_tier", "match_count", players, *duration_cols)


def matchmaking_balance(
    matches: DataFrame, bands: Sequence[int] = LEVEL_GAP_BANDS
) -> DataFrame:
    """Count decided matches by tier and level-gap band, with the higher-level player's win rate."""
    level_a, level_b = (col(f"user_{side}_info.level_after_match") for side in "ab")
    level_gap = F.abs(level_a - level_b)
    band_lower_bound = array_max(
        array(*(when(level_gap >= band, band) for band in bands))
    )
    higher_level_won = (level_a > level_b) == col("a_won")
    band_stats = (
        filter_decided_matches(matches)
        .filter((level_a >= 0) & (level_b >= 0))
        .groupBy("game_tier", band_lower_bound.alias("gap_from"))
        .agg(
            count("*").alias("match_count"),
            avg(when(level_gap > 0, higher_level_won.cast("int"))).alias(
                "higher_win_rate"
            ),
        )
    )
    tier_share = col("match_count") / F.sum("match_count").over(
        Window.partitionBy("game_tier")
    )
    return band_stats.select(
        "game_tier",
        "gap_from",
        "match_count",
        tier_share.alias("tier_share"),
        "higher_win_rate",
    )


def cross_platform_matchups(matches: DataFrame) -> DataFrame:
    """Count decided matches per unordered platform pair, with the win rate of ``platform_low``."""
    platforms = filter_decided_matches(matches).select(
        "a_won",
        *(upper_case(col(f"user_{side}_info.platform")).alias(side) for side in "ab"),
    )
    platform_a, platform_b = col("a"), col("b")
    platform_low_won = (platform_a < platform_b) == col("a_won")
    return (
        drop_nulls(platforms, "a", "b")
        .groupBy(
            least(platform_a, platform_b).alias("platform_low"),
            greatest(platform_a, platform_b).alias("platform_high"),
        )
        .agg(
            count("*").alias("match_count"),
            avg(when(platform_a != platform_b, platform_low_won.cast("int"))).alias(
                "low_win_rate"
            ),
        )
    )


def coin_economy_daily(matches: DataFrame) -> DataFrame:
    """Compute daily coin gains, losses, new-player inflow and supply from post-match balances."""
    balances = _scan_player_snapshots(
        matches, "coin_balance_after_match", previous=last_before(col("reading"))
    )
    # Cheaters can have huge balances, so use decimals to avoid 64-bit overflow in deltas and sums.
    balance = col("reading").cast("decimal(20,0)")
    delta = balance - col("previous")
    flows = {
        "coins_gained": when(delta > 0, delta),
        "coins_lost": when(delta < 0, -delta),
        "coins_entered": when(delta.isNull(), balance),
    }
    daily_flows = balances.groupBy(times.day_of(col("event_time")).alias("date")).agg(
        count_distinct("user_id").alias("players"),
        *(F.sum(flow.otherwise(0)).alias(name) for name, flow in flows.items()),
    )
    # The unpartitioned window is safe because there is only one row per day.
    net_flow = col("coins_entered") + col("coins_gained") - col("coins_lost")
    with_supply = daily_flows.withColumn(
        "coins_held", F.sum(net_flow).over(Window.orderBy("date"))
    )
    return with_supply.withColumns(
        {
            col_name: col(col_name).try_cast("bigint")
            for col_name in [*flows, "coins_held"]
        }
    )


def level_progression(
    matches: DataFrame, milestones: Sequence[int] = LEVEL_MILESTONES
) -> DataFrame:
    """Count players who reach each level milestone, with the median matches and seconds taken.

    Only players first seen below the milestone are included.
    """
    level_snapshots = _scan_player_snapshots(
        matches, "level_after_match", position=sum_before(lit(1))
    )

    def build_milestone_metrics(milestone: int) -> Column:
        has_reached = col("reading") >= milestone
        reached_at = F.min(when(has_reached, col("event_time")))
        return struct(
            lit(milestone).alias("milestone"),
            F.min(when(has_reached, col("position"))).alias("matches"),
            times.whole_seconds_between(F.min("event_time"), reached_at).alias(
                "seconds"
            ),
        )

    players = level_snapshots.groupBy("user_id").agg(
        min_by("reading", "position").alias("first_level"),
        array(*map(build_milestone_metrics, milestones)).alias("efforts"),
    )
    milestone_metrics = players.select("first_level", inline("efforts"))
    candidates = materialize(
        milestone_metrics.filter(col("first_level") < col("milestone"))
    )
    counts = candidates.groupBy("milestone").agg(
        count("*").alias("candidates"), count("matches").alias("reached")
    )
    units = ["matches", "seconds"]
    unpivoted_metrics = candidates.unpivot("milestone", units, "unit", "effort")
    medians = (
        exact_percentiles(
            unpivoted_metrics, ["milestone", "unit"], "effort", {"median": 50}
        )
        .groupBy("milestone")
        .pivot("unit", units)
        .max("median")
        .withColumnsRenamed({unit: f"median_{unit}" for unit in units})
    )
    all_milestones = matches.sparkSession.tvf.explode(lit(list(milestones))).toDF(
        "milestone"
    )
    return (
        all_milestones.join(counts, "milestone", "left")
        .fillna(0)
        .join(medians, "milestone", "left")
    )


def get_match_intervals(matches: DataFrame) -> DataFrame:
    """Return matches with a plausible duration, adding the half-open interval ``[start, end)``."""
    valid_matches = drop_nulls(matches, "event_time").filter(
        col("duration").between(1, times.DAY)
    )
    end = col("event_time")
    return valid_matches.withColumns(
        {"start": times.add_seconds(end, -col("duration")), "end": end}
    )


def peak_concurrent_matches(matches: DataFrame) -> DataFrame:
    """Compute the peak and mean number of concurrent matches per hour.

    Matches are split at hour boundaries so each hour is independent. Starts and ends are
    pre-aggregated by timestamp, limiting the running total to one row per second at any load.
    """
    start = col("start")
    end = col("end")
    hour = col("hour_start")
    first_hour = times.hour_start(start)
    max_hour_offset = floor(times.whole_seconds_between(first_hour, end) / times.HOUR)
    match_hours = (
        deduplicate_records(get_match_intervals(matches), "start", "end")
        .withColumn("offset", explode(sequence(lit(0), max_hour_offset)))
        .withColumn(
            "hour_start", times.add_seconds(first_hour, col("offset") * times.HOUR)
        )
        .filter(hour < end)
    )

    def build_sweep_event(timestamp: Column, delta: int, is_start: Column) -> Column:
        return struct(
            timestamp.alias("at"),
            lit(delta).alias("change"),
            is_start.alias("is_start"),
        )

    sweep_events = array(
        build_sweep_event(greatest(start, hour), 1, start >= hour),
        build_sweep_event(
            least(end, times.add_seconds(hour, times.HOUR)), -1, lit(False)
        ),
    )
    running_counts = (
        match_hours.select(hour, inline(sweep_events))
        .groupBy(hour, "at")
        .agg(F.sum("change").alias("change"), count_if("is_start").alias("started"))
        .withColumn(
            "running", F.sum("change").over(Window.partitionBy(hour).orderBy("at"))
        )
    )
    # Total play time is the sum of end offsets minus the sum of start offsets.
    seconds_played = F.sum(-col("change") * times.seconds_between(hour, col("at")))
    return running_counts.groupBy(hour).agg(
        F.sum("started").alias("started"),
        F.max("running").alias("peak_running"),
        (seconds_played.cast("double") / times.HOUR).alias("mean_running"),
    )


def _scan_player_snapshots(
    matches: DataFrame, field: str, **window_functions: MergeableWindowFunction
) -> DataFrame:
    snapshots = extract_postmatch_readings(matches, field)
    order_by = ["event_time", "record_id", "seat"]
    return SkewAwareWindow.of(
        snapshots, ["user_id"], order_by, sample_by=["record_id"]
    ).scan(snapshots, **window_functions)

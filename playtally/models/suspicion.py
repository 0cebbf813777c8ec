"""Anomaly scores for player behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    log10,
    log1p,
    struct,
    when,
)

from playtally.functions import money, times
from playtally.operators.history import (
    explode_player_ids,
    drop_nulls,
    deduplicate_records,
    union_by_name,
)
from playtally.storage.scratch import materialize

_QUICK_MATCH_SECONDS = 30
_LEVELS_PER_UNIT = 100
# Added to rate denominators so that a single unusual event does not produce an extreme rate.
_SMOOTHING_COUNT = 10


def score_suspicious_players(
    inits: DataFrame, matches: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return each player's anomaly ``score``, its ``main_signal`` and the rarity of every signal.

    Rarity is -log10 of the fraction of players with an equal or higher signal value, so 2 means
    the top 1%. The score is the sum of the rarities, which favours accounts that are outliers on
    several signals. It prioritises accounts for review and is not proof of cheating.
    """
    signals = _signals()
    binned_signals = {
        name: floor(signal * _LEVELS_PER_UNIT) for name, signal in signals.items()
    }
    totals = _player_totals(inits, matches, purchases)
    players = materialize(
        totals.withColumns(binned_signals).select("user_id", *signals)
    )
    player_signals = players.unpivot("user_id", list(signals), "signal", "level")

    # Each signal is a rate or the logarithm of a 64-bit number, so it has fewer than 5,000 bins.
    by_signal = Window.partitionBy("signal")
    count = F.count("*")
    count_at_or_above = F.sum(count).over(by_signal.orderBy(desc("level")))
    rarities = player_signals.groupBy("signal", "level").agg(
        log10(F.sum(count).over(by_signal) / count_at_or_above).alias("rarity")
    )
    rarity = col("rarity")
    return (
        player_signals.join(broadcast(rarities), ["signal", "level"])
        .groupBy("user_id")
        .agg(
            F.sum(rarity).alias("score"),
            F.max(struct(rarity, "signal"))["signal"].alias("main_signal"),
            *(
                F.max(when(col("signal") == name, rarity)).alias(name)
                for name in signals
            ),
        )
    )


def _signals() -> dict[str, Column]:
    """Return signal expressions over player totals. High values suggest bots or cheating."""
    wins = col("wins")
    losses = col("losses")
    matches = col("matches")
    return {
        "match_pace": log1p("peak_matches"),
        "purchase_pace": log1p("peak_purchases"),
        "play_without_opening": log1p(matches / (col("inits") + 1)),
        "winning": (wins - losses) / (wins + losses + _SMOOTHING_COUNT),
        "quick_matches": col("quick") / (matches + _SMOOTHING_COUNT),
        "refunds": col("refunded") / (col("purchases") + _SMOOTHING_COUNT),
        "wealth": log1p(greatest("coins", lit(0))),
    }


def _player_totals(
    inits: DataFrame, matches: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Aggregate event counts, maximum coin balance and peak hourly counts per player."""
    hour = times.hour_start(col("event_time")).alias("hour")
    user = col("user_id")
    user_a = col("user_a")
    user_b = col("user_b")
    winner = col("winner")
    coins = (
        col(f"user_{seat}_info.coin_balance_after_match").alias(f"coins_{seat}")
        for seat in "ab"
    )
    is_quick = col("duration").between(1, _QUICK_MATCH_SECONDS).alias("quick")
    true_literal = lit(True)
    player_matches = (
        deduplicate_records(matches, hour, user_a, user_b, winner, is_quick, *coins)
        .select("*", explode_player_ids("user_a", "user_b"))
        .select(
            user,
            "hour",
            "quick",
            true_literal.alias("matches"),
            (winner == user).alias("wins"),
            ((winner != user) & winner.isin(user_a, user_b)).alias("losses"),
            when(user == user_a, col("coins_a"))
            .otherwise(col("coins_b"))
            .alias("coins"),
        )
    )
    events = union_by_name(
        player_matches,
        deduplicate_records(inits, hour, user, true_literal.alias("inits")),
        deduplicate_records(
            purchases,
            hour,
            user,
            true_literal.alias("purchases"),
            (money.purchase_amount() < 0).alias("refunded"),
        ),
    )
    count_columns = (
        "inits",
        "matches",
        "wins",
        "losses",
        "quick",
        "purchases",
        "refunded",
    )
    has_event_time = col("hour").isNotNull()
    return (
        drop_nulls(events, "user_id")
        .groupBy("user_id", "hour")
        .agg(
            *(count_if(name).alias(name) for name in count_columns),
            F.max("coins").alias("coins"),
        )
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.max("coins").alias("coins"),
            *(
                F.max(when(has_event_time, col(name)).otherwise(0)).alias(
                    f"peak_{name}"
                )
                for name in ("matches", "purchases")
            ),
        )
    )

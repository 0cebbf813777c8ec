"""Integrity audits for records that are schema-valid but semantically incorrect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, trim

from playtally.functions import money, times
from playtally.functions.names import upper_case
from playtally.operators.history import union_events, explode_player_ids, drop_nulls
from playtally.operators.joins import salted_join
from playtally.schemas import INIT, MATCH, PURCHASE


def unmapped_countries(
    inits: DataFrame, matches: DataFrame, purchases: DataFrame, country_names: DataFrame
) -> DataFrame:
    """Return country values missing from the lookup table, with their event counts and revenue.

    ``suggested_name`` is set when the value matches a country code after trimming and uppercasing.
    """
    count_aliases = {
        INIT: "init_count",
        MATCH: "match_count",
        PURCHASE: "purchase_count",
    }
    country_stats = (
        union_events(inits, matches, purchases)
        .groupBy("country")
        .agg(
            *(
                count_if(col("event_type") == event_type).alias(name)
                for event_type, name in count_aliases.items()
            ),
            money.revenue_or_zero().alias("revenue"),
            F.min("arrived_at").alias("first_arrival"),
        )
    )
    country_code = col("country_code")
    return (
        country_stats.join(country_names, country_code == col("country"), "left_anti")
        .join(country_names, country_code == upper_case(trim("country")), "left")
        .select(*country_stats.columns, col("country_name").alias("suggested_name"))
    )


def match_integrity(matches: DataFrame, inits: DataFrame) -> DataFrame:
    """Count match records that fail integrity checks, per arrival date.

    The checks cover self-matches, winners who are not participants, future timestamps, players
    with no init event, and duplicates resent under a new ``record_id``.
    """
    user_a = col("user_a")
    user_b = col("user_b")
    winner = col("winner")
    winner_is_participant = winner.eqNullSafe(user_a) | winner.eqNullSafe(user_b)
    violation_flags = {
        "self_matches": user_a == user_b,
        "foreign_winners": winner.isNotNull() & ~winner_is_participant,
        "clocks_ahead": times.is_future_dated(col("event_time"), col("arrived_at")),
    }
    dated_matches = matches.withColumn("arrival_date", times.day_of(col("arrived_at")))
    daily_counts = (
        dated_matches.withColumns(violation_flags)
        .groupBy("arrival_date", "record_id", *violation_flags)
        .count()
        .groupBy("arrival_date")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("match_count"),
            *(count_if(name).alias(name) for name in violation_flags),
        )
    )

    participants = dated_matches.select(
        "arrival_date", "record_id", explode_player_ids("user_a", "user_b")
    )
    known_players = drop_nulls(inits, "user_id").select("user_id").distinct()
    unknown_player_counts = (
        salted_join(participants, known_players, "user_id", "left_anti")
        .groupBy("arrival_date")
        .agg(count_distinct("record_id").alias("unknown_players"))
    )

    # Deduplicate by content: the earliest arrival is the original, and all others are resends.
    content_columns = matches.drop("record_id", "arrived_at").columns
    original_counts = (
        dated_matches.groupBy(*content_columns)
        .agg(F.min("arrival_date").alias("arrival_date"))
        .groupBy("arrival_date")
        .agg(count("*").alias("originals"))
    )
    return (
        daily_counts.join(unknown_player_counts, "arrival_date", "left")
        .join(original_counts, "arrival_date", "left")
        .fillna(0)
        .withColumn("resends", col("match_count") - col("originals"))
        .drop("originals")
    )

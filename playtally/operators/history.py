"""Shared transformations for the typed event history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from playtally.operators.skew import repartition_by_row_count
from playtally.schemas import INIT, MATCH, PURCHASE


def deduplicate_records(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``record_id`` and the given columns, keeping one row per record.

    Rows that share a ``record_id`` are exact duplicates, so a plain ``distinct`` is enough. Only
    the selected columns are shuffled. Each task holds all its records in memory, along with the
    groups of any downstream aggregation, so the events are counted first to size the partitions.
    Materialize them beforehand if they are expensive to compute.
    """
    return repartition_by_row_count(
        events.select("record_id", *columns), "record_id"
    ).distinct()


def drop_nulls(events: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns, using filters that can be pushed down."""
    return reduce(lambda df, name: df.filter(col(name).isNotNull()), columns, events)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_events(
    inits: DataFrame, matches: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Union the three event tables, adding an ``event_type`` column."""
    tables = {INIT: inits, MATCH: matches, PURCHASE: purchases}
    return union_by_name(
        *(df.withColumn("event_type", lit(name)) for name, df in tables.items())
    )


def filter_decided_matches(matches: DataFrame) -> DataFrame:
    """Keep matches won by one of their two distinct players, adding ``loser`` and ``a_won``."""
    user_a = col("user_a")
    user_b = col("user_b")
    winner = col("winner")
    a_won = winner == user_a
    return matches.filter(
        (user_a != user_b) & (a_won | (winner == user_b))
    ).withColumns({"a_won": a_won, "loser": when(a_won, user_b).otherwise(user_a)})


def explode_match_results(decided_matches: DataFrame) -> DataFrame:
    """Explode each match into one row per player, with ``user_id``, ``opponent`` and ``won``."""

    def result_struct(player_col: str, opponent_col: str, won: bool) -> Column:
        return struct(
            col(player_col).alias("user_id"),
            col(opponent_col).alias("opponent"),
            lit(won).alias("won"),
        )

    results = array(
        result_struct("winner", "loser", True), result_struct("loser", "winner", False)
    )
    return decided_matches.select("*", inline(results)).drop("winner", "loser")


def player_ids(*id_columns: str) -> Column:
    """Return an array of the distinct non-null ids in the given columns."""
    return array_except(array(*id_columns), array(lit(None).cast("string")))


def explode_player_ids(*id_columns: str) -> Column:
    """Explode the given columns into one ``user_id`` row per distinct non-null id."""
    return explode(player_ids(*id_columns)).alias("user_id")


def extract_postmatch_readings(matches: DataFrame, field: str) -> DataFrame:
    """Unpivot a post-match field of timestamped matches into ``user_id``, ``seat`` and ``reading``.

    Use ``event_time``, ``record_id`` and ``seat`` to order a player's readings.
    """
    deduplicated = deduplicate_records(
        drop_nulls(matches, "event_time"),
        "event_time",
        "user_a",
        "user_b",
        *(col(f"user_{seat}_info")[field].alias(f"reading_{seat}") for seat in "ab"),
    )
    seat_structs = [
        struct(
            col(f"user_{seat}").alias("user_id"),
            lit(seat_index).alias("seat"),
            col(f"reading_{seat}").alias("reading"),
        )
        for seat_index, seat in enumerate("ab")
    ]
    readings = deduplicated.select(
        "event_time", "record_id", inline(array(*seat_structs))
    )
    return drop_nulls(readings, "user_id", "reading")

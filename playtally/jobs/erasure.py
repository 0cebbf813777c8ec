"""Data retention: erase inactive players' IDs and devices from the typed history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, size, when

from playtally.functions import times
from playtally.operators.history import union_events, explode_player_ids
from playtally.operators.joins import SkewedKeys
from playtally.sources.tables import Tables
from playtally.storage.scratch import materialize_iteration

_PLAYER_ID_COLUMNS = ("user_id", "user_a", "user_b")
_ERASABLE_ID_COLUMNS = (*_PLAYER_ID_COLUMNS, "winner")


def erase_inactive_players(source: Tables, target: Tables, cutoff: datetime) -> None:
    """Copy the three event tables, redacting players with no events received since ``cutoff``.

    Their IDs are set to null in every ID column, as is the device in their own post-match info.
    All rows and other values are preserved, including the opponent's. Inactivity is based on arrival
    time so that a future-dated event cannot extend retention. The output is validated after writing.
    """
    activity_df = _events(source).select(
        explode_player_ids(*_PLAYER_ID_COLUMNS), "arrived_at"
    )
    players_df = activity_df.groupBy("user_id").agg(
        F.max("arrived_at").alias("last_arrival")
    )
    inactive_df = players_df.filter(
        col("last_arrival") < times.timestamp_literal(cutoff)
    )
    inactive_ids_df = materialize_iteration(inactive_df.select("user_id"))

    tables = {
        "init_events": source.inits,
        "match_events": source.matches,
        "purchase_events": source.purchases,
    }
    for table_name, events_df in tables.items():
        _redact_players(events_df, inactive_ids_df).write.parquet(
            target.path(table_name)
        )

    source_counts, target_counts = (
        _events(dataset).groupBy("event_type").count().collect()
        for dataset in (source, target)
    )
    if sorted(source_counts) != sorted(target_counts):
        raise RuntimeError(f"the tables in {target.folder} do not have all rows")
    remaining_ids_df = (
        _events(target).select(explode_player_ids(*_ERASABLE_ID_COLUMNS)).distinct()
    )
    if not remaining_ids_df.join(inactive_ids_df, "user_id").isEmpty():
        raise RuntimeError(f"the tables in {target.folder} still name lapsed players")


def build_erasure_report(source: Tables, target: Tables) -> DataFrame:
    """Return one row per stored record with its IDs, devices and an ``erased`` flag."""
    join_keys = ["event_type", "record_id"]
    id_count = size(array_compact(array(*_ERASABLE_ID_COLUMNS)))
    before_df = (
        _events(source).select(*join_keys, id_count.alias("names_before")).distinct()
    )
    after_df = _events(target).select(
        *join_keys,
        coalesce("user_id", "user_a").alias("user_id"),
        "user_b",
        "winner",
        *(col(f"user_{side}_info.device").alias(f"device_{side}") for side in "ab"),
        id_count.alias("names"),
    )
    joined_df = after_df.distinct().join(before_df, join_keys)
    is_erased = col("names") < col("names_before")
    return joined_df.withColumn("erased", is_erased).drop("names", "names_before")


def _events(tables: Tables) -> DataFrame:
    return union_events(tables.inits, tables.matches, tables.purchases)


def _redact_players(events_df: DataFrame, inactive_ids_df: DataFrame) -> DataFrame:
    redacted_df = events_df
    for id_column in (
        column for column in _ERASABLE_ID_COLUMNS if column in events_df.columns
    ):
        flags_df = inactive_ids_df.select("user_id", lit(True)).toDF(
            id_column, "is_lapsed"
        )
        joined_df = SkewedKeys.of(events_df, id_column).join(
            redacted_df, flags_df, id_column, "left"
        )
        is_retained = col("is_lapsed").isNull()
        updates = {id_column: when(is_retained, col(id_column))}
        if (info_column := f"{id_column}_info") in events_df.columns:
            updates[info_column] = col(info_column).withField(
                "device", when(is_retained, col(info_column)["device"])
            )
        redacted_df = joined_df.withColumns(updates).select(events_df.columns)
    return redacted_df

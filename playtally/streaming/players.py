"""Streaming views of player activity: exact distinct counts, sessions and heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode_outer,
    inline,
    lit,
    session_window,
    spark_partition_id,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
    window,
)

from playtally.functions import times
from playtally.operators.decode import decode_events
from playtally.operators.history import explode_player_ids, drop_nulls, player_ids
from playtally.schemas import EVENT_TYPE, MATCH, PURCHASE, TIME, USER_A, USER_B, USER_ID
from playtally.storage.batches import BatchTable
from playtally.storage.folder import Folder
from playtally.storage.scratch import cached
from playtally.streaming.event_time import Timing
from playtally.streaming.runner import Flow, slugify
from playtally.streaming.sinks import Archive, ChangeFeed

_SKETCH_SHARDS = 64


class ActivePlayers:
    """Exact counts per window: ``distinct_users`` by ``user-id``, ``active_players`` by any id.

    Streaming queries do not support distinct counts, and ``dropDuplicates`` would shuffle every
    event of the guest account (a hot key) to one task. Instead, a stateful aggregation deduplicates
    before the shuffle and tracks the batch in which each id first appeared in a window. Each batch
    appends its count of new ids under ``path``. The watermark evicts that state with the window.

    A window more than a day in the future would stay in state for that long. Such future-dated
    events (``is_stray``) are therefore held in state only for their arrival minute, and are stored
    by id instead of as counts.
    """

    _COUNTS = ("distinct_users", "active_players")

    def __init__(self, records: DataFrame, path: str, config: Timing = Timing()):
        events = config.stamp(decode_events(records, (TIME, USER_ID, USER_A, USER_B)))
        arrival_time = times.to_instant(col("arrived_at"))
        is_future = (
            col("time_seconds") > times.unix_seconds(col("arrived_at")) + times.DAY
        )
        event_window = window(
            timestamp_micros(unix_micros("event_time")), config.window
        )
        state_time = when(is_future, arrival_time).otherwise(col("event_time"))
        ids = explode_outer(player_ids("user_id", "user_a", "user_b"))
        player_events = events.withColumn("player", ids).select(
            state_time.alias(
                "event_time", metadata=events.schema["event_time"].metadata
            ),
            times.from_instant(event_window["start"]).alias("window_start"),
            is_future.alias("is_stray"),
            "user_id",
            "player",
        )
        # In a stream, current_timestamp() is the batch start time and is stable across retries.
        batch_time = current_timestamp()
        player = col("player")
        count_conditions = player == col("user_id"), player.isNotNull()
        is_new = (
            (F.min(when(condition, col("batch"))) == batch_time).alias(name)
            for name, condition in zip(self._COUNTS, count_conditions)
        )
        with_batch = player_events.withColumn("batch", batch_time)
        entries = with_batch.groupBy(
            config.tumble(), "window_start", "is_stray", player
        ).agg(*is_new)
        self._entries = entries.drop("window").withColumn(
            "date", to_date("window_start")
        )
        self._counts = BatchTable(f"{path}/counts")
        self._strays = BatchTable(f"{path}/strays", split_by="date")

    def flow(self) -> Flow:
        return Flow("Active Players", self._entries, self._count_newcomers, "update")

    def read(self) -> DataFrame:
        future_df = self._per_window(self._filed_strays(), count_if)
        counts = self._counts.read(future_df.sparkSession, future_df.schema).select(
            future_df.columns
        )
        return self._per_window(counts.union(future_df), F.sum)

    def _count_newcomers(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            days = (
                batch_df.select("is_stray", col("date").cast("string"))
                .distinct()
                .collect()
            )
            if any(is_future for is_future, _ in days):
                self._strays.append(batch_df.filter("is_stray"), batch_id)
            # Avoid double-counting a future-dated id once arrival time catches up with its window.
            stored_ids = self._filed_strays(
                [f"date={day}" for is_future, day in days if not is_future]
            )
            stored_ids = stored_ids.withColumnsRenamed(
                {name: f"filed_{name}" for name in self._COUNTS}
            )
            on_time = batch_df.filter("NOT is_stray").join(
                stored_ids, ["window_start", "player"], "left"
            )
            is_new = {
                c: col(c) & ~col(f"filed_{c}").eqNullSafe(True) for c in self._COUNTS
            }
            self._counts.append(
                self._per_window(on_time.withColumns(is_new), count_if), batch_id
            )

    def _filed_strays(self, partitions: Sequence[str] = ("",)) -> DataFrame:
        future_df = self._strays.read(
            self._entries.sparkSession, self._entries.schema, partitions
        )
        by_id = future_df.groupBy("window_start", "player")
        return by_id.agg(*(bool_or(name).alias(name) for name in self._COUNTS))

    def _per_window(
        self, df: DataFrame, agg_func: Callable[[str], Column]
    ) -> DataFrame:
        return df.groupBy("window_start").agg(
            *(agg_func(name).alias(name) for name in self._COUNTS)
        )


class PlaySessions:
    """Per-player sessions, split wherever inactivity exceeds ``gap``.

    Once the watermark closes a session, it is appended under ``path`` and evicted from state.
    """

    def __init__(
        self,
        records: DataFrame,
        path: str,
        gap: str = "30 minutes",
        lateness: str = "1 hour",
    ):
        events = decode_events(records, (EVENT_TYPE, TIME, USER_ID, USER_A, USER_B))
        watermarked = Timing(lateness=lateness).stamp(events)
        player = explode_player_ids("user_id", "user_a", "user_b")
        player_events = watermarked.select("event_time", "event_type", player)
        self._sessions = player_events.groupBy(
            session_window("event_time", gap), "user_id"
        ).agg(
            F.max("event_time").alias("last_event"),
            count("*").alias("event_count"),
            count_if(col("event_type") == MATCH).alias("match_count"),
            count_if(col("event_type") == PURCHASE).alias("purchase_count"),
        )
        self._closed = Archive("Play Sessions", _format_sessions(self._sessions), path)

    def flow(self) -> Flow:
        return self._closed.flow()

    def read(self) -> DataFrame:
        """Return the closed sessions."""
        return self._closed.read()

    def still_open(self, checkpoint_root: str) -> DataFrame:
        """Return the open sessions from the latest state store checkpoint."""
        spark = self._sessions.sparkSession
        checkpoint = f"{checkpoint_root}/{slugify(self._closed.name)}"
        if not Folder(spark, checkpoint).names("commits"):
            return self.read().limit(0)
        state = spark.read.format("statestore").load(checkpoint)
        # The state store preserves the aggregation's column order but not its column names.
        session_struct = col("value").cast(self._sessions.schema.simpleString())
        return _format_sessions(state.select(inline(array(session_struct))))


class HeavyHitters:
    """Reports every sender with at least ``share`` of all events, and none with under half that.

    Each task aggregates its records into the frequent-items sketch of one of a fixed number of
    shards, so neither state size nor per-task work grows with the number of players.
    """

    def __init__(self, records: DataFrame, path: str, share: float = 1 / 500):
        # The error of an m-item sketch is below 3.5 / m of all events, so below share / 4 here.
        self._tracked = lit(math.ceil(14 / share))
        self._reported_share = share * 0.75
        events = decode_events(records, (USER_ID, USER_A))
        senders = drop_nulls(
            events.select(coalesce("user_id", "user_a").alias("sender")), "sender"
        )
        sketch = call_function("approx_top_k_accumulate", col("sender"), self._tracked)
        shard_sketches = (
            senders.withColumn("lane", spark_partition_id() % _SKETCH_SHARDS)
            .groupBy("lane")
            .agg(sketch.alias("sketch"), count("*").alias("events"))
        )
        self._lanes = ChangeFeed("Heavy Hitters", shard_sketches, ["lane"], path)

    def flow(self) -> Flow:
        return self._lanes.flow()

    def read(self) -> DataFrame:
        merged_sketch = call_function(
            "approx_top_k_combine", col("sketch"), self._tracked
        )
        top_k = call_function("approx_top_k_estimate", col("sketch"), self._tracked)
        # Without a grouping key, Spark would try to merge the sketches of empty partitions and fail.
        return (
            self._lanes.read()
            .groupBy(lit("all"))
            .agg(merged_sketch.alias("sketch"), F.sum("events").alias("total_events"))
            .select(inline(top_k).alias("user_id", "approx_events"), "total_events")
            .filter(col("approx_events") >= col("total_events") * self._reported_share)
        )


def _format_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "user_id",
        times.from_instant(col("session_window.start")).alias("session_start"),
        times.from_instant(col("last_event")).alias("last_event"),
        "event_count",
        "match_count",
        "purchase_count",
    )

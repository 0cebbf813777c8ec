"""Maintain one current profile per player, merged incrementally from all three event types."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull
from pyspark.sql.types import StructType

from playtally.functions import money, times
from playtally.operators.history import (
    explode_player_ids,
    drop_nulls,
    deduplicate_records,
    union_by_name,
)
from playtally.storage.batches import MergeOnReadTable

_MICROSECOND = timedelta(microseconds=1)
_SUM_COLUMNS = ("init_count", "match_count", "purchase_count", "revenue")
_EVENT_ORDER_FIELDS = "event_time: timestamp_ntz, record_id: bigint"
_PROFILE_SCHEMA = (
    "user_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, init_count bigint,"
    " match_count bigint, purchase_count bigint, revenue double,"
    f" latest_init struct<{_EVENT_ORDER_FIELDS}, country: string, platform: string>,"
    f" latest_level struct<{_EVENT_ORDER_FIELDS}, level: bigint>"
)


class PlayerProfiles:
    """Merge-on-read profile table. Each load appends partial profiles for the players in it.

    A load's batch ID is its arrival-time cutoff, and a snapshot is taken every ``snapshot_every``
    loads. Latest values are stored with their event time, so a late-arriving event never
    overwrites a newer one, and the result does not depend on load boundaries.
    """

    def __init__(self, spark: SparkSession, path: str, snapshot_every: int = 16):
        self._spark = spark
        self._table = MergeOnReadTable(
            spark, path, StructType.fromDDL(_PROFILE_SCHEMA), _merge_profiles
        )
        self._snapshot_every = snapshot_every

    def read(self) -> DataFrame:
        return self._table.read().select(
            "user_id",
            "first_seen",
            "last_seen",
            *_SUM_COLUMNS,
            "latest_init.country",
            "latest_init.platform",
            col("latest_level.level").alias("last_level"),
        )

    def load(
        self,
        inits: DataFrame,
        matches: DataFrame,
        purchases: DataFrame,
        through: datetime,
    ) -> None:
        """Merge the rows that arrived after the previous load, up to and including ``through``."""
        batch_id = (through - times.EPOCH) // _MICROSECOND
        last_batch_id = self._last_load()
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        arrived_at = col("arrived_at")
        is_new = col("event_time").isNotNull() & (
            arrived_at <= times.timestamp_literal(through)
        )
        if last_batch_id is not None:
            is_new &= arrived_at > times.timestamp_literal(
                times.EPOCH + last_batch_id * _MICROSECOND
            )
        event_profiles = _build_event_profiles(
            inits.filter(is_new), matches.filter(is_new), purchases.filter(is_new)
        )
        self._table.changes.append(_merge_profiles(event_profiles), batch_id)
        if len(self._table.recent()) >= self._snapshot_every:
            self._table.take_snapshot()

    def _last_load(self) -> int | None:
        return max(self._table.changes.batch_ids(self._spark), default=None)


def _build_event_profiles(
    inits: DataFrame, matches: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return one partial profile per deduplicated event and player."""
    one = lit(1)
    event_time = col("event_time")
    user_id = col("user_id")
    init_profiles = deduplicate_records(
        drop_nulls(inits, "user_id"), event_time, user_id, "country", "platform"
    ).select(
        event_time,
        user_id,
        one.alias("init_count"),
        struct(event_time, "record_id", "country", "platform").alias("latest_init"),
    )
    purchase_profiles = deduplicate_records(
        drop_nulls(purchases, "user_id"), event_time, user_id, "purchase_value"
    ).select(
        event_time,
        user_id,
        one.alias("purchase_count"),
        money.purchase_amount().alias("revenue"),
    )

    levels = (
        col(f"user_{side}_info.level_after_match").alias(f"level_{side}")
        for side in "ab"
    )
    # If both sides are the same player, prefer side A's level unless it is null.
    level = coalesce(
        *(when(user_id == col(f"user_{side}"), col(f"level_{side}")) for side in "ab")
    )
    timestamped_level = when(
        level.isNotNull(), struct(event_time, "record_id", level.alias("level"))
    )
    match_profiles = (
        deduplicate_records(matches, event_time, "user_a", "user_b", *levels)
        .select("*", explode_player_ids("user_a", "user_b"))
        .select(
            event_time,
            user_id,
            one.alias("match_count"),
            timestamped_level.alias("latest_level"),
        )
    )
    return union_by_name(init_profiles, purchase_profiles, match_profiles).withColumns(
        {"first_seen": event_time, "last_seen": event_time}
    )


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(zeroifnull(F.sum(name)).alias(name) for name in _SUM_COLUMNS),
        F.max("latest_init").alias("latest_init"),
        F.max("latest_level").alias("latest_level"),
    )

"""Replay a stored log as a stream of batches to reprocess history in its original arrival order."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    max_by,
    min_by,
    pmod,
    unix_date,
    xxhash64,
)

from playtally.functions import times
from playtally.sources.logs import ParquetLog
from playtally.storage.folder import Folder
from playtally.streaming.runner import Flow, run_available

_BUCKETS_PER_PART = 100


class LogReplay:
    """Replays records into an initially empty ``log``.

    Each iteration publishes one batch (a ``delivery`` partition) and yields its key. Records are
    partitioned in a single write, so a batch has one file per write task.
    """

    def __init__(self, records: DataFrame, batch_key: Column, path: str):
        self._folder = Folder(records.sparkSession, path)
        keyed_records = records.withColumn("delivery", batch_key.cast("bigint"))
        keyed_records.write.partitionBy("delivery").parquet(self._folder / "waiting")
        self.log = ParquetLog(self._folder / "delivered")
        self.log.create(records.sparkSession)
        self.checkpoints = self._folder / "checkpoints"

    @classmethod
    def hourly(cls, records: DataFrame, path: str) -> LogReplay:
        """Create one batch per arrival hour, keyed by the start of the hour in Unix seconds."""
        return cls(
            records, times.unix_seconds(times.hour_start(col("arrived_at"))), path
        )

    @classmethod
    def daily(cls, records: DataFrame, path: str) -> LogReplay:
        """Create one batch per UTC arrival date."""
        return cls(records, unix_date(times.day_of(col("arrived_at"))), path)

    @classmethod
    def in_parts(cls, records: DataFrame, num_parts: int, path: str) -> LogReplay:
        """Create ``num_parts`` batches of similar size, at most one per distinct arrival time.

        Boundaries are sampled by hash from the actual arrival times, so no batch is empty.
        """
        arrival = col("arrived_at")
        arrival_hash = xxhash64(arrival)
        samples = array(
            min_by(arrival, arrival_hash), max_by(arrival, arrival_hash)
        ).alias("draws")
        buckets = (
            records.groupBy(pmod(arrival_hash, _BUCKETS_PER_PART * num_parts))
            .agg(samples)
            .collect()
        )
        sampled = sorted({timestamp for row in buckets for timestamp in row.draws})
        boundaries = {
            sampled[len(sampled) * i // num_parts]
            for i in range(1, num_parts)
            if sampled
        }
        boundary_flags = (
            (arrival >= times.timestamp_literal(start)).cast("int")
            for start in boundaries
        )
        return cls(records, sum(boundary_flags, lit(0)), path)

    def play(self, flow: Flow) -> None:
        """Run a flow over ``log`` once per batch, resuming from its checkpoint each time."""
        for _ in self:
            run_available([flow], self.checkpoints)

    def __iter__(self) -> Iterator[int]:
        pending = (
            int(name.removeprefix("delivery="))
            for name in self._folder.names("waiting")
        )
        for batch_key in sorted(pending):
            self._folder.publish(
                f"waiting/delivery={batch_key}", f"delivered/delivery={batch_key}"
            )
            yield batch_key

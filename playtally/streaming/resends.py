"""Deduplicate client resends in a stream of records.

A record is a resend if an identical payload last arrived at most ten minutes earlier, so a chain of
resends can be arbitrarily long. ``dropDuplicatesWithinWatermark`` measures from the first occurrence
instead, and a session window would delay every record until its chain ends. Here first occurrences
are emitted immediately, and chains that are still open carry over as state to the next batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, sha2, struct, unhex
from pyspark.sql.types import StructType

from playtally.functions import times
from playtally.operators.history import drop_nulls
from playtally.sources.logs import Log, require_ids
from playtally.storage.batches import BatchTable
from playtally.storage.scratch import cached
from playtally.streaming.runner import Flow

_CHAIN_SCHEMA = (
    StructType()
    .add("digest", "binary")
    .add(
        "first",
        StructType().add("arrived_at", "timestamp_ntz").add("record_id", "long"),
    )
    .add("last_arrival", "timestamp_ntz")
    .add("copies", "long")
)


@dataclass(frozen=True)
class ResendDeduplicator:
    """Writes the first record of each resend chain to ``kept``, with its payload unchanged.

    Chain state is stored under ``path``. Records must have ids, and batches must be in arrival order.
    """

    records: DataFrame
    path: str
    kept: Log
    gap_seconds: int = 600

    def flow(self) -> Flow:
        records = require_ids(drop_nulls(self.records, "payload"))
        return Flow("Resend Filter", records, self._keep_firsts)

    def read(self) -> DataFrame:
        """Return each retained record with the number of ``copies`` of its payload in its chain."""
        chains = BatchTable(self.path).read(self.records.sparkSession, _CHAIN_SCHEMA)
        by_first_record = chains.groupBy("first.record_id", "first.arrived_at")
        return by_first_record.agg(F.max("copies").alias("copies"))

    def _keep_firsts(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        chains = BatchTable(self.path)
        previous_chains = chains.read_batches(spark, _CHAIN_SCHEMA, [batch_id - 1])
        with cached(batch_df):
            chains.append(self._extend(previous_chains, batch_df), batch_id)
            first_ids = chains.read_batches(spark, _CHAIN_SCHEMA, [batch_id]).select(
                "first.record_id"
            )
            resends = batch_df.select("record_id").join(
                first_ids, "record_id", "left_anti"
            )
            # Caching gives Spark size statistics for the resends. They are usually small enough to
            # broadcast, which avoids shuffling the payloads.
            with cached(resends):
                deduped = (
                    batch_df.join(resends, "record_id", "left_anti")
                    if resends.count()
                    else batch_df
                )
                self.kept.append(deduped, batch_id)

    def _extend(self, previous_chains: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Merge a batch into the chain state, dropping chains that expired in earlier batches."""
        arrival = col("arrived_at")
        # Duplicates within one gap-sized time bucket always belong to the same chain. Aggregating
        # them before the shuffle leaves one row per payload and bucket, even for a hot payload.
        bucket = floor(times.unix_seconds(arrival) / self.gap_seconds)
        segments = batch_df.groupBy(
            unhex(sha2("payload", 256)).alias("digest"), bucket
        ).agg(
            F.min(struct(arrival, "record_id")).alias("first"),
            F.max(arrival).alias("last_arrival"),
            count("*").alias("copies"),
        )
        expiry = times.add_seconds(col("last_arrival"), self.gap_seconds)
        is_open = expiry >= previous_chains.agg(F.max("last_arrival")).scalar()
        segments = segments.select(_CHAIN_SCHEMA.names).union(
            previous_chains.filter(is_open)
        )

        digest_window = Window.partitionBy("digest").orderBy("first")
        previous_expiry = F.max(expiry).over(
            digest_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            segments.withColumn("is_new", col("first.arrived_at") > previous_expiry)
            .withColumn("chain", count_if("is_new").over(digest_window))
            .groupBy("digest", "chain")
            .agg(
                F.min("first").alias("first"),
                F.max("last_arrival").alias("last_arrival"),
                F.sum("copies").alias("copies"),
            )
            .drop("chain")
        )

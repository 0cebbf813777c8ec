"""Data quality service that enriches raw records and quarantines invalid ones.

Invalid records never fail the stream and are never dropped: they are quarantined with their
original payload and a rejection reason. Each batch is read and parsed once for both outputs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from playtally.functions.names import COUNTRY_NAMES
from playtally.operators.enrich import (
    enrich_payloads,
    enrich_to_columns,
    repair_payloads,
)
from playtally.operators.history import union_by_name
from playtally.schemas import UNIFIED_SCHEMA, Schema
from playtally.sources.files import read_file_stream
from playtally.sources.logs import RECORD_SCHEMA, DecodedLog, Log
from playtally.storage.batches import BATCH, BatchTable
from playtally.storage.folder import Folder
from playtally.storage.scratch import cached
from playtally.streaming.runner import Flow, Sink

RECOVERED = "recovered"

_REJECTED_SCHEMA = StructType(list(RECORD_SCHEMA.fields)).add("reason", "string")


@dataclass(frozen=True)
class Quarantine:
    """A table of rejected records and their ``reason``. It can be replayed as a ``ParquetLog``."""

    path: str

    def append(self, records: DataFrame, batch_id: int) -> None:
        """Append the records that have a non-null ``reason``."""
        rejected = records.filter(col("reason").isNotNull()).select(
            _REJECTED_SCHEMA.names
        )
        BatchTable(self.path).append(rejected, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return BatchTable(self.path).read(spark, _REJECTED_SCHEMA).drop(BATCH)

    def guarding(self, sink: Sink) -> Sink:
        """Return a sink that quarantines rejected records and forwards valid ones to ``sink``."""

        def route_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                self.append(batch_df, batch_id)
                sink(batch_df.filter(col("reason").isNull()).drop("reason"), batch_id)

        return route_batch


def enrichment_flow(
    raw: DataFrame,
    enriched_log: Log,
    quarantine: Quarantine,
    country_names: Mapping[str, str] = COUNTRY_NAMES,
) -> Flow:
    """Build a flow that writes valid events from a raw stream to the enriched log as JSON."""
    enriched_log.create(raw.sparkSession)
    records = enrich_payloads(raw, country_names, _stored_fields(enriched_log))
    return Flow("Enrichment", records, quarantine.guarding(enriched_log.append))


def replay_flow(
    spark: SparkSession,
    quarantine: Quarantine,
    enriched_log: Log,
    dead_letters: Quarantine,
    country_names: Mapping[str, str] = COUNTRY_NAMES,
) -> Flow:
    """Build a flow that repairs quarantined records and appends them to the enriched log.

    Records that ``repair_payloads`` cannot fix go to ``dead_letters`` with their reason and
    original payload. The checkpoint tracks which records were processed, so reruns are idempotent.
    """
    recovered_log = enriched_log.inlet(RECOVERED)
    recovered_log.create(spark)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_repaired = col("repaired").isNotNull()
        with cached(batch_df):
            dead_letters.append(batch_df.filter(~is_repaired), batch_id)
            repaired = batch_df.filter(is_repaired).withColumn(
                "payload", col("repaired")
            )
            recovered_log.append(
                enrich_payloads(repaired, country_names, _stored_fields(enriched_log)),
                batch_id,
            )

    Folder(spark, quarantine.path).create()
    rejected = read_file_stream(spark, quarantine.path, "parquet", _REJECTED_SCHEMA)
    return Flow("Quarantine Replay", repair_payloads(rejected), route_batch)


def _stored_fields(log: Log) -> Schema:
    return UNIFIED_SCHEMA if isinstance(log, DecodedLog) else ()


class TypedLandingTable:
    """An enriched, typed table loaded from a raw stream and partitioned by ``event_date``."""

    def __init__(
        self,
        raw: DataFrame,
        path: str,
        quarantine: Quarantine,
        country_names: Mapping[str, str] = COUNTRY_NAMES,
    ):
        self._screened = enrich_to_columns(raw, country_names)
        self._table = BatchTable(path, split_by="event_date")
        self._quarantine = quarantine

    def flow(self) -> Flow:
        # Only quarantined records need the original payload.
        payload = when(col("reason").isNotNull(), col("payload"))
        records = self._screened.withColumn("payload", payload)
        return Flow("Typed Landing", records, self._quarantine.guarding(self._land))

    def read(self) -> DataFrame:
        schema = self._screened.drop("payload", "reason").schema
        return self._table.read(self._screened.sparkSession, schema).drop(BATCH)

    def _land(self, events: DataFrame, batch_id: int) -> None:
        # Client clock skew spreads each task's events over many dates, producing a small file per
        # date. Range partitioning groups them while still splitting a large day across tasks.
        repartitioned = events.drop("payload").repartitionByRange(
            "event_time", "record_id"
        )
        self._table.append(repartitioned, batch_id)


def reconcile(raw: DataFrame, enriched: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count the input, enriched, rejected, lost and duplicated records in each log partition."""
    sources = {"records_in": raw, "enriched": enriched, "rejected": rejected}
    tagged_records = union_by_name(
        *(
            df.select("partition_no", "record_id", lit(source).alias("place"))
            for source, df in sources.items()
        )
    )
    record_counts = tagged_records.groupBy("partition_no", "record_id").agg(
        *(count_if(col("place") == source).alias(source) for source in sources)
    )
    output_count = col("enriched") + col("rejected")
    return record_counts.groupBy("partition_no").agg(
        *(F.sum(source).alias(source) for source in sources),
        count_if(output_count == 0).alias("lost"),
        count_if(output_count > 1).alias("doubled"),
    )

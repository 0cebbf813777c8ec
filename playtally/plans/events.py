"""Queries that decode, enrich, land and archive raw events, and enforce data retention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, lit

from playtally.functions import json_values as js
from playtally.functions import times
from playtally.jobs import erasure
from playtally.jobs.raw_archive import RawArchive
from playtally.operators import enrich
from playtally.operators.decode import (
    decode_events,
    decode_events_of_type,
    marked_value,
    typed_inits,
    typed_purchases,
    with_event_time,
    with_event_struct,
)
from playtally.schemas import (
    COUNTRY,
    EVENT_TYPE,
    MATCH,
    MATCH_SCHEMA,
    UNIFIED_SCHEMA,
    USER_A_INFO,
)
from playtally.sources.logs import ParquetLog
from playtally.sources.tables import Tables
from playtally.storage.scratch import new_workspace_path
from playtally.streaming.buyer_context import BuyerContext
from playtally.streaming.enrichment import (
    RECOVERED,
    Quarantine,
    TypedLandingTable,
    enrichment_flow,
    reconcile,
    replay_flow,
)
from playtally.streaming.replay import LogReplay
from playtally.streaming.resends import ResendDeduplicator
from playtally.streaming.runner import run_available, running

RETENTION_CUTOFF = datetime(2025, 2, 15)


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw records with the unified schema, adding event time and date."""
    events = decode_events(Tables(spark, data_dir).raw_log.read(spark), UNIFIED_SCHEMA)
    return with_event_time(
        events.select("record_id", *(field.column for field in UNIFIED_SCHEMA))
    )


def parse_init_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw init events with their own schema, matching the typed init history."""
    return typed_inits(Tables(spark, data_dir).raw_log.read(spark))


def parse_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw match events with the full match schema, including both post-match records."""
    event_type_field, time_field, *detail_fields = MATCH_SCHEMA
    fields = (time_field, COUNTRY, *detail_fields)
    records = Tables(spark, data_dir).raw_log.read(spark)
    matches = decode_events_of_type(records, MATCH, (event_type_field, *fields))
    return matches.select("record_id", *(field.column for field in fields))


def parse_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw purchase events with their own schema, matching the typed purchase history."""
    return typed_purchases(Tables(spark, data_dir).raw_log.read(spark))


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw records and return their reject reasons and payload sizes."""
    quarantine = Quarantine(new_workspace_path(spark, "quarantine"))
    raw = Tables(spark, data_dir).raw_log.read(spark)
    quarantine.append(enrich.with_reject_reason(raw), batch_id=0)
    payload_bytes = length("payload").cast("bigint").alias("payload_bytes")
    return quarantine.read(spark).select(
        "record_id", "arrived_at", "reason", payload_bytes
    )


def enrich_init_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase platforms and look up country names for the typed init history."""
    tables = Tables(spark, data_dir)
    return enrich.join_country_names(
        enrich.upper_case_platforms(tables.inits), tables.country_names
    )


def enrich_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase platforms and look up country names for the typed match history."""
    tables = Tables(spark, data_dir)
    return enrich.join_country_names(
        enrich.upper_case_platforms(tables.matches), tables.country_names
    )


def enrich_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log through enrichment, and return the enriched log and its changed values."""
    workspace = new_workspace_path(spark, "enrichment")
    enriched = ParquetLog(f"{workspace}/enriched")
    raw = Tables(spark, data_dir).raw_log.read_stream(spark)
    flow = enrichment_flow(raw, enriched, Quarantine(f"{workspace}/quarantine"))
    run_available([flow], f"{workspace}/checkpoints")
    return enrich.enriched_values(enriched.read(spark))


def land_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log into a typed table partitioned by day, and count the events written."""
    workspace = new_workspace_path(spark, "landing")
    raw = Tables(spark, data_dir).raw_log.in_portions(spark).read_stream(spark)
    landing = TypedLandingTable(
        raw, f"{workspace}/events", Quarantine(f"{workspace}/quarantine")
    )
    run_available([landing.flow()], f"{workspace}/checkpoints")
    groups = landing.read().groupBy("event_date", "event_type", "country", "platform")
    return groups.agg(count("*").alias("event_count"))


def enrichment_restart_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw log, restarting halfway, and reconcile the outputs with the input."""
    workspace = new_workspace_path(spark, "ledger")
    enriched = ParquetLog(f"{workspace}/enriched")
    quarantine = Quarantine(f"{workspace}/quarantine")
    raw = Tables(spark, data_dir).raw_log.read(spark)
    replay = LogReplay.in_parts(raw, 2, f"{workspace}/replay")
    replay.play(enrichment_flow(replay.log.read_stream(spark), enriched, quarantine))
    return reconcile(raw, enriched.read(spark), quarantine.read(spark))


def dedup_resent_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent raw events, restarting halfway, and count each record's copies."""
    workspace = new_workspace_path(spark, "resends")
    replay = LogReplay.in_parts(
        Tables(spark, data_dir).raw_log.read(spark), 2, f"{workspace}/replay"
    )
    deduplicated_log = ParquetLog(f"{workspace}/kept")
    deduplicator = ResendDeduplicator(
        replay.log.read_stream(spark), f"{workspace}/chains", deduplicated_log
    )
    replay.play(deduplicator.flow())
    return deduplicator.read()


def country_from_init_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw purchases with the buyer's latest init event, restarting halfway."""
    workspace = new_workspace_path(spark, "buyer-context")
    replay = LogReplay.in_parts(
        Tables(spark, data_dir).raw_log.read(spark), 2, f"{workspace}/replay"
    )
    context = BuyerContext(replay.log.read_stream(spark), f"{workspace}/context")
    replay.play(context.flow())
    return context.read()


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw log, reprocess the quarantined records, and return the outcome for each."""
    workspace = new_workspace_path(spark, "replay")
    enriched = ParquetLog(f"{workspace}/enriched")
    quarantine, unrecoverable = (
        Quarantine(f"{workspace}/{name}") for name in ("rejected", "broken")
    )
    raw = Tables(spark, data_dir).raw_log.read_stream(spark)
    checkpoints = f"{workspace}/checkpoints"
    run_available([enrichment_flow(raw, enriched, quarantine)], checkpoints)
    run_available(
        [replay_flow(spark, quarantine, enriched, unrecoverable)], checkpoints
    )

    user_a_info = js.as_fields(marked_value(USER_A_INFO), ["device"])
    recovered_records = enriched.inlet(RECOVERED).read(spark)
    recovered = with_event_struct(
        recovered_records, (EVENT_TYPE, COUNTRY, USER_A_INFO)
    ).select(
        "record_id",
        lit(True).alias("recovered"),
        col("payload").cast("string"),
        *(
            js.as_string(marked_value(field)).alias(field.column)
            for field in (EVENT_TYPE, COUNTRY)
        ),
        js.as_string(user_a_info[js.marked("device")]).alias("device_a"),
    )
    rejected = quarantine.read(spark).select("record_id", "reason")
    return rejected.join(recovered, "record_id", "left").fillna(False, ["recovered"])


def compact_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw log in six-hour batches, compact completed days, and return per-day stats."""
    workspace = new_workspace_path(spark, "raw-archive")
    arrival_period = times.period_index(times.EPOCH, col("arrived_at"), times.DAY // 4)
    replay = LogReplay(
        Tables(spark, data_dir).raw_log.read(spark),
        arrival_period,
        f"{workspace}/replay",
    )
    archive = RawArchive(spark, f"{workspace}/archive")
    flow = archive.flow(replay.log.read_stream(spark))
    with running([flow], replay.checkpoints, "10 milliseconds") as (query,):
        for _ in replay:
            query.processAllAvailable()
    before = archive.inventory().select(
        "arrival_date", col("files").alias("files_before")
    )
    archive.compact()
    after = archive.inventory().join(before, "arrival_date")
    return after.withColumn("files_after", col("files")).drop("files")


def erase_lapsed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the typed history, erasing inactive players' ids and devices, and return a report."""
    source = Tables(spark, data_dir)
    target = Tables(spark, new_workspace_path(spark, "erased"))
    erasure.erase_inactive_players(source, target, RETENTION_CUTOFF)
    return erasure.build_erasure_report(source, target)

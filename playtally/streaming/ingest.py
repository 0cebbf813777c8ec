"""Ingestion statistics covering every line in a stream of event dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from playtally.operators.decode import (
    decode_events,
    has_valid_event_time,
    with_event_time,
)
from playtally.operators.enrich import parse_failure_reason
from playtally.schemas import EVENT_TYPES, UNIFIED_SCHEMA
from playtally.storage.batches import BatchTable
from playtally.storage.scratch import cached
from playtally.streaming.enrichment import Quarantine
from playtally.streaming.runner import Flow


class LineStats:
    """Line counts and time ranges by ``kind``: a known event type, ``other`` or ``unreadable``.

    The counts and the ``quarantine`` of malformed lines are stored under ``path``.
    """

    def __init__(self, records: DataFrame, path: str):
        event_type = col("event_type")
        is_malformed = ~col("is_event")
        kind = when(is_malformed, "unreadable").when(
            event_type.isin(*EVENT_TYPES), event_type
        )
        self._lines = with_event_time(decode_events(records, UNIFIED_SCHEMA)).select(
            *records.drop("payload").columns,
            when(is_malformed, col("payload")).alias("payload"),
            kind.otherwise("other").alias("kind"),
            when(has_valid_event_time(), col("event_time")).alias("event_time"),
            when(is_malformed, parse_failure_reason()).alias("reason"),
        )
        self._batches = BatchTable(f"{path}/counts")
        self.quarantine = Quarantine(f"{path}/quarantine")

    def flow(self) -> Flow:
        def write_batch(lines: DataFrame, batch_id: int) -> None:
            with cached(lines):
                self.quarantine.append(lines, batch_id)
                self._batches.append(_aggregate_line_stats(lines), batch_id)

        return Flow("Line Tally", self._lines, write_batch)

    def read(self) -> DataFrame:
        batch_stats = self._batches.read(
            self._lines.sparkSession, _aggregate_line_stats(self._lines).schema
        )
        return batch_stats.groupBy("kind").agg(
            F.sum("line_count").alias("line_count"),
            F.sum("timed_count").alias("timed_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )


def _aggregate_line_stats(lines: DataFrame) -> DataFrame:
    return lines.groupBy("kind").agg(
        count("*").alias("line_count"),
        count("event_time").alias("timed_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )

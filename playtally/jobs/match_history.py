"""Typed match history, updated incrementally from the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from playtally.operators.decode import typed_matches
from playtally.operators.history import union_by_name
from playtally.sources.tables import TABLE_SCHEMAS
from playtally.storage.batches import BatchTable
from playtally.streaming.runner import Flow

HISTORY, RAW = "history", "raw"


class MatchHistory:
    """A snapshot of historical matches plus matches from the raw log, stored under ``path``.

    The sources assign IDs independently, so the composite key is (``source``, ``record_id``). The
    snapshot is immutable, and the stream's checkpoint makes repeated loads idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._parts = {
            source: BatchTable(f"{path}/{source}") for source in (HISTORY, RAW)
        }

    def start_from(self, matches_df: DataFrame) -> None:
        """Write the deduplicated historical snapshot unless it already exists."""
        if not self._parts[HISTORY].batch_ids(self._spark):
            self._parts[HISTORY].append(matches_df.distinct(), batch_id=0)

    def flow(self, raw_df: DataFrame) -> Flow:
        return Flow("Match History", typed_matches(raw_df), self._parts[RAW].append)

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(TABLE_SCHEMAS["match_events"])
        return union_by_name(
            *(
                table.read(self._spark, schema).select(
                    lit(source).alias("source"), *schema.names
                )
                for source, table in self._parts.items()
            )
        )

    def for_reports(self) -> DataFrame:
        """Return all matches for gameplay reports, with even IDs for history and odd IDs for raw."""
        record_id = 2 * col("record_id") + (col("source") == RAW).cast("long")
        return self.read().withColumn("record_id", record_id).drop("source")

"""Enrich streaming purchases with the country and platform from the buyer's latest init event.

The documented purchase event has neither field. Processing events one at a time in per-key state
would send all events for the guest account, a hot key, through a single task. Instead, each
micro-batch uses a time-bucketed as-of join, and state only supplies each buyer's latest init from
before that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    ifnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from playtally.operators import skew
from playtally.operators.decode import decode_events_of_type
from playtally.operators.history import drop_nulls, union_by_name
from playtally.operators.ordered import as_of_join
from playtally.schemas import INIT, INIT_SCHEMA, PURCHASE
from playtally.sources.files import read_file_stream
from playtally.sources.logs import require_ids
from playtally.storage.batches import BATCH, BatchTable
from playtally.storage.folder import Folder
from playtally.storage.scratch import cached
from playtally.streaming.runner import Flow

_LOG_ORDER = ("arrived_at", "record_id")
_ENRICHED_PURCHASE_SCHEMA = (
    StructType()
    .add("record_id", "long")
    .add("user_id", "string")
    .add("init_record_id", "long")
    .add("country", "string")
    .add("platform", "string")
)


class BuyerContext:
    """Join each purchase to the buyer's latest init, by log order rather than client timestamp.

    Each batch writes its latest init per user to a table, which the stream reads back into state.
    This round trip keeps a batch's own inits out of state until the batch completes. A trigger
    touches only the users in the current and previous batches. Records must have IDs, and batches
    must follow arrival order. The purchase and init tables are both stored under ``path``.
    """

    def __init__(self, records: DataFrame, path: str):
        events = decode_events_of_type(
            require_ids(records), (INIT, PURCHASE), INIT_SCHEMA
        )
        init = when(
            col("event_type") == INIT, struct(*_LOG_ORDER, "country", "platform")
        )
        self._events = events.select(
            *_LOG_ORDER, "event_type", "user_id", init.alias("init")
        )
        self._init_schema = self._events.select("user_id", "init").schema
        self._stamped = BatchTable(f"{path}/purchases")
        self._filed = BatchTable(f"{path}/last-inits")

    def flow(self) -> Flow:
        spark = self._events.sparkSession
        Folder(spark, self._filed.path).create()
        schema = StructType(list(self._init_schema)).add("filed_by", "long")
        stored_inits = read_file_stream(spark, self._filed.path, "parquet", schema)
        buyers = self._events.filter(col("event_type") == PURCHASE).select("user_id")

        # Also aggregate every row under a null key, whose state tracks the batches read so far.
        state_keys = explode(array("user_id", lit(None)))
        by_user = (
            union_by_name(stored_inits, buyers)
            .withColumn("user_id", state_keys)
            .groupBy("user_id")
        )
        user_state = by_user.agg(
            F.max("init").alias("init"), F.max("filed_by").alias("filed_by")
        )
        return Flow(
            "Buyer Context",
            union_by_name(self._events, user_state),
            self._take_batch,
            "update",
        )

    def read(self) -> DataFrame:
        """Read all processed purchases with ``init_record_id``, ``country`` and ``platform``."""
        return self._stamped.read(
            self._events.sparkSession, _ENRICHED_PURCHASE_SCHEMA
        ).drop(BATCH)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_init, is_purchase = (
            col("event_type") == event_type for event_type in (INIT, PURCHASE)
        )
        # Coalesce to discard the aggregation's sort order, which would otherwise prevent Spark
        # from caching a batch with no events.
        batch_df = batch_df.coalesce(skew.get_shuffle_partitions(batch_df.sparkSession))
        with cached(batch_df):
            max_state_batch = ifnull(F.max("filed_by"), lit(-1))
            summary = batch_df.agg(
                max_state_batch, count_if(is_init), count_if(is_purchase)
            )
            last_batch_in_state, init_count, purchase_count = summary.first()
            inits = drop_nulls(batch_df, "user_id", "init")
            if purchase_count:
                # A catch-up run lists its input files only once, so its state is missing the
                # inits written during the run.
                missing_batch_ids = range(last_batch_in_state + 1, batch_id)
                missing_inits = self._filed.read_batches(
                    batch_df.sparkSession, self._init_schema, missing_batch_ids
                )
                purchases = batch_df.filter(is_purchase).select("user_id", *_LOG_ORDER)
                enriched = _join_latest_init(
                    purchases, inits.select("user_id", "init").union(missing_inits)
                )
                self._stamped.append(enriched, batch_id)
            if init_count:
                latest_inits = (
                    inits.filter(is_init)
                    .groupBy("user_id")
                    .agg(F.max("init").alias("init"))
                )
                batch_id_col = lit(batch_id).cast("long")
                self._filed.append(
                    latest_inits.withColumn("filed_by", batch_id_col), batch_id
                )


def _join_latest_init(purchases: DataFrame, inits: DataFrame) -> DataFrame:
    flattened_inits = inits.select("*", "init.*")
    return as_of_join(
        purchases, flattened_inits, "user_id", "init", _LOG_ORDER, tie_break=()
    ).select(
        "record_id",
        "user_id",
        col("init.record_id").alias("init_record_id"),
        "init.country",
        "init.platform",
    )

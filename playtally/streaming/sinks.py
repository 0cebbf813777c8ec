"""Sinks for the rows that a streaming aggregation emits at each trigger."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from playtally.storage.batches import BATCH, BatchTable, MergeOnReadTable
from playtally.storage.scratch import cached
from playtally.streaming.runner import Flow, Sink

CONSOLE_ROWS = 20

_console_lock = threading.Lock()


class LiveView(Protocol):
    """A materialized view that a streaming query maintains in a directory."""

    def flow(self) -> Flow:
        """Return the flow that maintains the view."""

    def read(self) -> DataFrame:
        """Return the view as of the last completed batch."""


@dataclass(frozen=True)
class ChangeFeed:
    """A keyed streaming aggregation, stored as the rows updated by each batch.

    The cost of a trigger scales with its updates, not with the size of the history. A snapshot of
    the latest rows is written every ``snapshot_every`` batches, and readers start from it.
    """

    name: str
    rows: DataFrame
    keys: Sequence[str]
    path: str
    snapshot_every: int = 360

    def flow(self) -> Flow:
        table = self._table()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.changes.append(batch_df, batch_id)
            if (batch_id + 1) % self.snapshot_every == 0:
                table.take_snapshot()

        return Flow(self.name, self.rows, write_batch, "update")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._table().read()

    def changes(self) -> DataFrame:
        """Return every emitted row with its ``batch`` id."""
        return self._table().changes.read(self.rows.sparkSession, self.rows.schema)

    def _table(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.rows.sparkSession, self.path, self.rows.schema, self._latest
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        values = struct(*(name for name in self.rows.columns if name not in self.keys))
        latest = changes.groupBy(*self.keys).agg(max_by(values, BATCH).alias("latest"))
        return latest.select(*self.keys, "latest.*").select(self.rows.columns)


@dataclass(frozen=True)
class Archive:
    """An append-only aggregation; each row is written once the watermark closes its window."""

    name: str
    rows: DataFrame
    path: str

    def flow(self) -> Flow:
        return Flow(self.name, self.rows, BatchTable(self.path).append)

    def read(self) -> DataFrame:
        return (
            BatchTable(self.path)
            .read(self.rows.sparkSession, self.rows.schema)
            .drop(BATCH)
        )


def console_sink(
    title: str, delegate: Sink | None = None, max_rows: int = CONSOLE_ROWS
) -> Sink:
    """Return a sink that prints up to ``max_rows`` untruncated rows of each non-empty batch.

    Every batch is first passed to ``delegate``, if given.
    """

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if delegate is not None:
                delegate(batch_df, batch_id)
            row_count = batch_df.count()
            if row_count:
                with _console_lock:
                    print(f"{title}, batch {batch_id}: {row_count} changed rows")
                    batch_df.show(max_rows, truncate=False)

    return show_batch

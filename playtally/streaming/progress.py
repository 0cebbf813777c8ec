"""Log one line per completed micro-batch to monitor throughput and dropped late rows."""

from __future__ import annotations

import logging

from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

logger = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs streaming query progress. Register it with ``spark.streams.addListener``.

    Spark counts late rows after partial aggregation by window, so the logged count is a lower
    bound on the number of dropped events.
    """

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        logger.info("%s started as %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        logger.info(
            "%s, batch %d: %d records in %d ms, %d late rows dropped, %d rows of state",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            sum(state.numRowsDroppedByWatermark for state in progress.stateOperators),
            sum(state.numRowsTotal for state in progress.stateOperators),
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        logger.info("%s %s", event.id, "failed" if event.exception else "stopped")

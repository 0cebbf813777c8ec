"""Start, monitor and stop groups of streaming queries."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtally.storage.folder import Folder
from playtally.storage.scratch import is_local_mode

logger = logging.getLogger("playtally")

Sink = Callable[[DataFrame, int], None]

EVERY_MINUTE = "1 minute"

_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Store state off-heap with changelog checkpointing, and merge a hot player's partial sessions
# before the shuffle.
_COMMON_STREAM_CONF = {
    f"{_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_CONF_PREFIX}.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Update mode never waits for the watermark, so it needs no extra no-data micro-batch to apply it.
# The next batch with data applies it instead, including to its own late rows.
_UPDATE_MODE_CONF = {
    f"{_CONF_PREFIX}.noDataMicroBatches.enabled": "false",
    f"{_CONF_PREFIX}.statefulOperator.allowMultiple": "false",
}
# Local filesystem renames are already atomic; the default manager spawns shell commands for each.
_LOCAL_FS_CONF = {
    f"{_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Flow:
    """A named streaming DataFrame and its sink. The sink must be idempotent for each batch."""

    name: str
    rows: DataFrame
    sink: Sink
    output_mode: str = "append"


def slugify(name: str) -> str:
    """Convert a flow name to a directory name."""
    return name.lower().replace(" ", "-")


def run_available(flows: Sequence[Flow], checkpoint_root: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    run(flows, checkpoint_root, every=None)


def run(
    flows: Sequence[Flow],
    checkpoint_root: str,
    every: str | None = EVERY_MINUTE,
    stop: threading.Event | None = None,
) -> None:
    """Run flows concurrently until ``stop`` is set. If one fails, stop the rest and raise."""
    with running(flows, checkpoint_root, every) as active:
        while active and not (stop and stop.is_set()):
            active = [query for query in active if not query.awaitTermination(1)]


@contextmanager
def running(
    flows: Sequence[Flow], checkpoint_root: str, every: str | None
) -> Iterator[list[StreamingQuery]]:
    """Run flows for the duration of a ``with`` block, each with its own checkpoint directory."""
    with ExitStack() as stack:
        queries = []
        for flow in flows:
            queries.append(_start_query(flow, checkpoint_root, every))
            stack.callback(queries[-1].stop)
        yield queries


def _start_query(flow: Flow, checkpoint_root: str, every: str | None) -> StreamingQuery:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    spark = flow.rows.sparkSession
    settings = dict(_COMMON_STREAM_CONF)
    if flow.output_mode == "update":
        settings |= _UPDATE_MODE_CONF
    if Folder(spark, checkpoint_root).is_local():
        settings |= _LOCAL_FS_CONF
        if not is_local_mode(spark):
            logger.warning(
                "%s must be mounted on every machine, or state is lost", checkpoint_root
            )
    if is_local_mode(spark):
        # State partitions are never coalesced, and Spark's default of 200 would overload a few cores.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _temporary_conf_defaults(spark, settings):
        return (
            flow.rows.writeStream.queryName(flow.name)
            .outputMode(flow.output_mode)
            .option("checkpointLocation", f"{checkpoint_root}/{slugify(flow.name)}")
            .trigger(**trigger)
            .foreachBatch(flow.sink)
            .start()
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a query can copy them at startup."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

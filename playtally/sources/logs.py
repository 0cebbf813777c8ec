"""Message logs backed by a Kafka topic, a Parquet table or a directory of JSON Lines files.

All three read and write the same record schema, so any job can run on any backend.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    raise_error,
    struct,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from playtally.functions import times
from playtally.operators.decode import unified_events
from playtally.schemas import UNIFIED_SCHEMA, Field, Kind
from playtally.sources.files import read_file_stream
from playtally.storage.batches import BatchTable, batch_name
from playtally.storage.folder import Folder
from playtally.storage.scratch import is_local_mode

RECORD_SCHEMA = (
    StructType()
    .add("record_id", "long")
    .add("partition_no", "integer")
    .add("arrived_at", "timestamp_ntz")
    .add("payload", "binary")
)

EARLIEST, LATEST = "earliest", "latest"

_MAX_TOPIC_PARTITIONS = 1 << 16

# Micro-batch size limits, set to give each core a few minutes of work.
_BATCH_RECORDS_PER_CORE = 4_000_000
_PORTION_BYTES_PER_CORE = 256 << 20


class Log(Protocol):
    """An append-only log of ``RECORD_SCHEMA`` rows, ordered by ``(arrived_at, record_id)``."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the log, starting from the earliest."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the log as a stream. Each micro-batch contains all newly arrived records."""

    def in_portions(self, spark: SparkSession) -> Log:
        """Return a rate-limited log that streams a backlog in micro-batches small enough to cache.

        These batches do not follow arrival order. Use this only for jobs that process records
        independently and have no downstream watermark, which would drop every batch after the
        first as late data.
        """

    def append(self, records: DataFrame, batch_id: int) -> None:
        """Append a batch of records. A file-based log accepts batches from only one stream."""

    def inlet(self, name: str) -> Log:
        """Return an append target in this log for another stream with its own batch IDs."""

    def create(self, spark: SparkSession) -> None:
        """Create an empty, readable log if it does not exist."""


@dataclass(frozen=True)
class KafkaTopic:
    """A log backed by a Kafka topic. Requires Spark's Kafka connector on the classpath.

    A new stream starts at ``starting_offsets``; a restarted one resumes from its checkpoint.
    Writes are at-least-once. ``options`` are passed to the connector, e.g. security settings or
    ``minPartitions``, which splits a hot topic partition across several tasks.
    """

    servers: str
    topic: str
    starting_offsets: str = LATEST
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, starting_offsets: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": starting_offsets,
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **client_options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.reader_options(EARLIEST))
        return kafka_records(reader.load())

    def read_stream(self, spark: SparkSession) -> DataFrame:
        options = self.reader_options(self.starting_offsets)
        return kafka_records(spark.readStream.format("kafka").options(**options).load())

    def in_portions(self, spark: SparkSession) -> KafkaTopic:
        max_offsets = _BATCH_RECORDS_PER_CORE * _expected_cores(spark)
        return replace(
            self, options={"maxOffsetsPerTrigger": str(max_offsets), **self.options}
        )

    def append(self, records: DataFrame, batch_id: int) -> None:
        messages = records.select(col("payload").alias("value"))
        messages.write.format("kafka").options(**self.writer_options()).save()

    def inlet(self, name: str) -> KafkaTopic:
        return self

    def create(self, spark: SparkSession) -> None:
        """Do nothing, since topics are created on the broker."""


@dataclass(frozen=True)
class _FileLog:
    """Base class for file-based logs. Appends are idempotent per batch ID.

    Streaming reads skip records up to and including the log position ``start_after``.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    start_after: tuple[str, int] | None = None

    def starting_at(self, spark: SparkSession, offsets: str, workspace: str) -> Log:
        """Return a log that streams from the ``earliest`` record or from after the ``latest``.

        As with Kafka, ``offsets`` applies only to a job's first run. The start position is saved
        in the workspace, so records that arrive while the job is stopped are not skipped.
        """
        if offsets not in (EARLIEST, LATEST):
            raise ValueError(
                f"a log of files starts at {EARLIEST} or {LATEST}, not {offsets!r}"
            )
        positions_dir = Folder(spark, f"{workspace}/starts")
        path_hash = hashlib.sha256(
            Folder(spark, self.path).qualified_path().encode()
        ).hexdigest()
        if not positions_dir.exists(path_hash):
            skip_existing = offsets == LATEST and Folder(spark, self.path).exists()
            positions_dir.publish_text(
                path_hash,
                json.dumps(
                    _get_last_position(self.read(spark)) if skip_existing else None
                ),
            )
        position = json.loads(positions_dir.read_text(path_hash))
        return replace(self, start_after=position and tuple(position))

    def in_portions(self, spark: SparkSession) -> Log:
        if "maxFilesPerTrigger" in self.options:
            return self
        max_bytes = _PORTION_BYTES_PER_CORE * _expected_cores(spark)
        return replace(
            self, options={"maxBytesPerTrigger": str(max_bytes), **self.options}
        )

    def inlet(self, name: str) -> Log:
        return replace(self, path=f"{self.path}/{name}")

    def create(self, spark: SparkSession) -> None:
        Folder(spark, self.path).create()

    def _from_start(self, records: DataFrame) -> DataFrame:
        if self.start_after is None:
            return records
        timestamp, record_id = self.start_after
        arrived_at = col("arrived_at")
        start_time = lit(timestamp).cast("timestamp_ntz")
        is_later = (arrived_at > start_time) | (col("record_id") > record_id)
        return records.filter((arrived_at >= start_time) & is_later)


class ParquetLog(_FileLog):
    """A log stored as a Parquet file or directory."""

    _SCHEMA = RECORD_SCHEMA

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        records = read_file_stream(
            spark, self.path, "parquet", self._SCHEMA, self.options
        )
        return self._from_start(records)

    def append(self, records: DataFrame, batch_id: int) -> None:
        BatchTable(self.path).append(records.select(self._SCHEMA.names), batch_id)


def _to_struct_field(event_field: Field) -> StructField:
    spark_types = {Kind.INTEGER: LongType(), Kind.NUMBER: DoubleType()}
    return StructField(
        event_field.column, spark_types.get(event_field.kind, StringType())
    )


class DecodedLog(ParquetLog):
    """A Parquet log that stores the unified event fields as typed columns alongside the payload.

    Readers that need only those fields can skip JSON parsing. Others can read it as a
    ``ParquetLog``.
    """

    _SCHEMA = StructType(
        RECORD_SCHEMA.fields
        + [_to_struct_field(event_field) for event_field in UNIFIED_SCHEMA]
    )

    def append(self, records: DataFrame, batch_id: int) -> None:
        super().append(unified_events(records), batch_id)


class JsonLinesLog(_FileLog):
    """A log stored as text files with one payload per line.

    ``record_id`` and ``partition_no`` are null, and ``arrived_at`` is the file modification time.
    """

    def read(self, spark: SparkSession) -> DataFrame:
        return _lines_to_records(spark.read.text(self.path, recursiveFileLookup=True))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        lines = read_file_stream(spark, self.path, "text", "value string", self.options)
        return self._from_start(_lines_to_records(lines))

    def append(self, records: DataFrame, batch_id: int) -> None:
        """Write each non-empty payload byte for byte, except that line breaks become spaces."""
        line = col("payload").cast("string")
        for line_break in "\r\n":
            line = F.replace(line, lit(line_break), lit(" "))
        folder = Folder(records.sparkSession, self.path)
        folder.claim()
        with folder.draft() as staging_dir:
            records.filter(length("payload") > 0).select(line).write.text(
                folder / staging_dir
            )
            folder.publish(staging_dir, batch_name(batch_id))


def require_ids(records: DataFrame) -> DataFrame:
    """Fail on a null ``record_id``, for jobs that would be silently wrong without log order."""
    missing_id_error = raise_error(
        "this job needs record ids, which a JSON-lines log does not have"
    )
    return records.withColumn("record_id", coalesce("record_id", missing_id_error))


def kafka_records(messages: DataFrame) -> DataFrame:
    """Convert Kafka messages to log records with unique IDs that increase within each partition."""
    return messages.select(
        (col("offset") * _MAX_TOPIC_PARTITIONS + col("partition")).alias("record_id"),
        col("partition").alias("partition_no"),
        times.from_instant(col("timestamp")).alias("arrived_at"),
        col("value").alias("payload"),
    )


def _get_last_position(records: DataFrame) -> tuple[str, int] | None:
    position = records.agg(
        F.max(struct("arrived_at", zeroifnull("record_id")))
    ).first()[0]
    return position and (position[0].isoformat(), position[1])


def _expected_cores(spark: SparkSession) -> int:
    """Estimate the number of cores available to the job.

    An autoscaling cluster starts with few cores, but its shuffle partition count reflects its
    full size.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _lines_to_records(lines: DataFrame) -> DataFrame:
    return lines.select(
        lit(None).cast("long").alias("record_id"),
        lit(None).cast("integer").alias("partition_no"),
        times.from_instant(col("_metadata.file_modification_time")).alias("arrived_at"),
        col("value").cast("binary").alias("payload"),
    )

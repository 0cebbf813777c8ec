"""A byte-for-byte log archive, partitioned by arrival date and compacted once a day is over."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    crc32,
    every,
    length,
    lit,
    try_sum,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from playtally.functions import times
from playtally.sources.logs import RECORD_SCHEMA
from playtally.storage.batches import BATCH, BatchTable, batch_name
from playtally.storage.folder import Folder
from playtally.streaming.runner import Flow

_PARTITION_COLUMN = "arrival_date"
_DELIVERED, _COMPACTED = "delivered", "compacted"
_ARCHIVE_SCHEMA = StructType(list(RECORD_SCHEMA.fields)).add(_PARTITION_COLUMN, "date")


@dataclass(frozen=True)
class _DayPartition:
    """A daily partition's active batch IDs: at most one compacted, plus any delivered after it."""

    name: str
    compacted: list[int]
    delivered: list[int]

    def folders(self, stage: str) -> list[str]:
        batch_ids = self.compacted if stage == _COMPACTED else self.delivered
        return [f"{self.name}/{batch_name(batch_id)}" for batch_id in batch_ids]


class RawArchive:
    """Raw record archive. Each micro-batch appends files to its arrival-date partitions.

    Compaction rewrites a partition and commits it with a single rename, under the ID of the last
    batch it includes. Readers then skip the partition's older directories, so an interrupted
    compaction never loses or duplicates records, and late records for a compacted partition are
    still read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def flow(self, records: DataFrame) -> Flow:
        dated_records = records.select(
            *RECORD_SCHEMA.names,
            times.day_of(col("arrived_at")).alias(_PARTITION_COLUMN),
        )
        return Flow(
            "Raw Archive",
            dated_records,
            BatchTable(self._folder / _DELIVERED, _PARTITION_COLUMN).append,
        )

    def read(self) -> DataFrame:
        """Return each archived record exactly once, with its ``arrival_date``."""
        return self._read(self._days()).select(_ARCHIVE_SCHEMA.names)

    def inventory(self) -> DataFrame:
        """Return each partition's compaction status, record statistics and file count."""
        by_date = self._read(self._days()).groupBy(_PARTITION_COLUMN)
        file_count = count_distinct("file").alias("files")
        return by_date.agg(
            every(_COMPACTED).alias(_COMPACTED), *_summary_aggregates(), file_count
        )

    def compact(self, file_bytes: int = 256 << 20) -> None:
        """Compact all but the latest partition, targeting ``file_bytes`` of payload per file."""
        for partition in self._days()[:-1]:
            if partition.delivered:
                self._compact(partition, file_bytes)

    def superseded_paths(self) -> list[str]:
        """List the directories replaced by compaction. Deleting them is left to a retention job."""
        return [
            self._folder / f"{stage}/{partition.name}/{batch}"
            for partition in self._days()
            for stage in (_DELIVERED, _COMPACTED)
            for batch in self._folder.names(f"{stage}/{partition.name}")
            if f"{partition.name}/{batch}" not in partition.folders(stage)
        ]

    def _compact(self, partition: _DayPartition, file_bytes: int) -> None:
        source_df = self._read([partition]).select(RECORD_SCHEMA.names)
        validation_aggs = (
            *_summary_aggregates(),
            bit_xor(xxhash64(*RECORD_SCHEMA.names)),
        )
        expected = source_df.agg(*validation_aggs).first()
        file_count = min(
            1 + expected.payload_bytes // file_bytes, len(source_df.inputFiles())
        )
        with self._folder.draft() as staging_dir:
            source_df.coalesce(file_count).write.parquet(
                self._folder / f"{staging_dir}/day"
            )
            compacted_df = self._spark.read.schema(RECORD_SCHEMA).parquet(
                self._folder / f"{staging_dir}/day"
            )
            if compacted_df.agg(*validation_aggs).first() != expected:
                raise RuntimeError(
                    f"the compacted {partition.name} differs from its old files"
                )
            target_dir = (
                f"{_COMPACTED}/{partition.name}/{batch_name(partition.delivered[-1])}"
            )
            self._folder.publish(f"{staging_dir}/day", target_dir)

    def _days(self) -> list[_DayPartition]:
        partitions = []
        for name in sorted(
            {*self._folder.names(_DELIVERED), *self._folder.names(_COMPACTED)}
        ):
            compacted_ids, delivered_ids = (
                BatchTable(self._folder / f"{stage}/{name}").batch_ids(self._spark)
                for stage in (_COMPACTED, _DELIVERED)
            )
            uncompacted_ids = [
                batch_id
                for batch_id in delivered_ids
                if batch_id > max(compacted_ids, default=-1)
            ]
            partitions.append(_DayPartition(name, compacted_ids[-1:], uncompacted_ids))
        return partitions

    def _read(self, partitions: list[_DayPartition]) -> DataFrame:
        def read_stage(stage: str) -> DataFrame:
            folders = [
                folder
                for partition in partitions
                for folder in partition.folders(stage)
            ]
            df = (
                BatchTable(self._folder / stage)
                .read(self._spark, _ARCHIVE_SCHEMA, folders)
                .drop(BATCH)
            )
            metadata_columns = {
                "file": col("_metadata.file_path"),
                _COMPACTED: lit(stage == _COMPACTED),
            }
            return df.withColumns(metadata_columns)

        return read_stage(_COMPACTED).union(read_stage(_DELIVERED))


def _summary_aggregates() -> tuple[Column, ...]:
    return (
        count("*").alias("record_count"),
        count_if(col("payload").isNull()).alias("null_payloads"),
        zeroifnull(F.sum(length("payload"))).alias("payload_bytes"),
        # With over four billion records in a day, this sum can overflow and return null.
        try_sum(zeroifnull(crc32("payload"))).alias("checksum"),
    )

"""An append-only Parquet table with idempotent writes keyed by batch ID."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.storage.folder import Folder, read_partitions

BATCH = "batch"


def batch_name(batch_id: int) -> str:
    return f"{BATCH}={batch_id}"


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table laid out as ``path/[split_by=value/]batch=n``.

    A stream that stops between writing a batch and committing its checkpoint retries that batch.
    Each partition is staged and renamed into place only if the target does not exist, so a retry
    fills in missing partitions without duplicating rows or rewriting files. Only the first stream
    to write to the table can append to it.
    """

    path: str
    split_by: str | None = None

    def append(self, df: DataFrame, batch_id: int) -> list[str]:
        """Append a batch and return the ``split_by=value`` directories that contain its rows."""
        folder = Folder(df.sparkSession, self.path)
        folder.claim()
        with folder.draft() as staging_dir:
            if self.split_by is None:
                df.write.parquet(folder / staging_dir)
                folder.publish(staging_dir, batch_name(batch_id))
                return []
            df.write.partitionBy(self.split_by).parquet(folder / staging_dir)
            partitions = folder.names(staging_dir)
            for partition in partitions:
                folder.publish(
                    f"{staging_dir}/{partition}", f"{partition}/{batch_name(batch_id)}"
                )
            return partitions

    def read(
        self, spark: SparkSession, schema: StructType, subdirs: Sequence[str] = ("",)
    ) -> DataFrame:
        """Read the whole table or the given subdirectories, including the ``batch`` column."""
        folder = Folder(spark, self.path)
        schema_with_batch = StructType(list(schema.fields)).add(BATCH, "long")
        paths = [folder / name for name in subdirs if folder.exists(name)]
        return read_partitions(spark, schema_with_batch, folder.path, paths)

    def read_batches(
        self, spark: SparkSession, schema: StructType, batch_ids: Iterable[int]
    ) -> DataFrame:
        """Read the given batches without listing the others. Requires ``split_by`` to be unset."""
        return self.read(spark, schema, list(map(batch_name, batch_ids))).drop(BATCH)

    def batch_ids(self, spark: SparkSession) -> list[int]:
        """Return the batch IDs in ascending order. Requires ``split_by`` to be unset."""
        return sorted(
            int(name.partition("=")[2]) for name in Folder(spark, self.path).names()
        )


class MergeOnReadTable:
    """A table that merges its latest snapshot with subsequent change batches at read time.

    ``merge_fn`` takes rows with a ``batch`` column and returns rows matching ``schema``. Merging
    some of the batches first must not change the final result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._schema = schema
        self._fold = merge_fn
        self.changes = BatchTable(path)
        self._snapshots = BatchTable(f"{path}/_snapshots")

    def read(self) -> DataFrame:
        snapshot_ids = self._snapshots.batch_ids(self._spark)[-1:]
        snapshot, changes = (
            table.read(self._spark, self._schema, list(map(batch_name, batch_ids)))
            for table, batch_ids in (
                (self._snapshots, snapshot_ids),
                (self.changes, self.recent()),
            )
        )
        return self._fold(snapshot.union(changes))

    def recent(self) -> list[int]:
        """Return the IDs of the batches written since the latest snapshot."""
        snapshot_id = max(self._snapshots.batch_ids(self._spark), default=float("-inf"))
        return [
            batch_id
            for batch_id in self.changes.batch_ids(self._spark)
            if batch_id > snapshot_id
        ]

    def take_snapshot(self) -> None:
        if recent_batch_ids := self.recent():
            self._snapshots.append(self.read(), recent_batch_ids[-1])

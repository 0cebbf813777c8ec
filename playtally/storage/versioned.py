"""A partitioned Parquet table with atomic partition overwrites.

A job that overwrites its own input files loses rows if it fails midway, and cannot tell afterwards
whether the load was applied. Instead, each commit writes its partitions to a new directory and then
publishes a small manifest that maps each partition to its current directory.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.operators.joins import null_safe_join
from playtally.storage.folder import Folder, read_partitions
from playtally.storage.scratch import cached

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    progress: int | None = None
    writes: dict[str, str] = field(default_factory=dict)


class VersionedTable:
    """A single-writer table partitioned by one date or numeric column.

    For idempotent writes, pass an increasing ``progress`` value, such as a stream's batch ID. It is
    committed atomically with the data, and a write at or below the committed value is a no-op. All
    ``progress`` values must come from the same stream.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, split_by: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(columns)
        self._split_by = split_by
        self._known = _Manifest()

    @property
    def progress(self) -> int | None:
        """The last committed ``progress`` value, or None if there is none."""
        return self._current().progress

    def read(self) -> DataFrame:
        manifest = self._current()
        return self._read(manifest, manifest.writes)

    def replace_partitions(
        self,
        df: DataFrame,
        progress: int | None = None,
        clear: Callable[[str], bool] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        ``clear`` is a predicate that selects additional partitions to drop by their string value.
        """
        if progress is not None:
            self._folder.claim()
        manifest = self._current()
        if None not in (progress, manifest.progress) and progress <= manifest.progress:
            return
        write_dir = f"write=w{uuid.uuid4().hex}"
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        rebalanced = df.select(self._schema.names).hint("rebalance", self._split_by)
        rebalanced.write.partitionBy(self._split_by).parquet(
            self._folder / f"data/{write_dir}"
        )
        written_partitions = [
            name.partition("=")[2] for name in self._folder.names(f"data/{write_dir}")
        ]
        retained_writes = {
            value: old_dir
            for value, old_dir in manifest.writes.items()
            if not (clear and clear(value))
        }
        new_manifest = _Manifest(
            version=manifest.version + 1,
            progress=manifest.progress if progress is None else progress,
            writes=retained_writes | dict.fromkeys(written_partitions, write_dir),
        )
        if not self._folder.publish_text(
            _manifest_name(new_manifest.version), json.dumps(asdict(new_manifest))
        ):
            raise RuntimeError(
                f"another job changed {self._folder.path} at the same time"
            )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: int | None = None,
    ) -> None:
        """Commit ``merge_fn(existing, changes)``, reading and writing only affected partitions."""
        with cached(changes):
            # This action also runs on retries, because a stream commits its state only after the
            # batch has been consumed.
            partition_values = (
                changes.select(changes[self._split_by].cast("string"))
                .distinct()
                .collect()
            )
            affected_partitions = [
                _NULL_PARTITION if value is None else value
                for (value,) in partition_values
            ]
            existing = self._read(self._current(), affected_partitions)
            self.replace_partitions(merge_fn(existing, changes), progress)

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], progress: int | None = None
    ) -> None:
        """Insert rows, replacing existing rows with the same keys. Key matching is null-safe."""

        def apply_upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return null_safe_join(existing, updates, keys, "left_anti").unionByName(
                updates
            )

        self.merge(changes, apply_upsert, progress)

    def superseded_paths(self) -> list[str]:
        """Return the partition directories that the current manifest does not reference.

        They are never deleted here, because a reader may still be on an earlier version. A
        retention job can expire them while the writer is stopped.
        """
        current_writes = self._current().writes
        return [
            self._folder / f"data/{write_dir}/{partition_dir}"
            for write_dir in self._folder.names("data")
            for partition_dir in self._folder.names(f"data/{write_dir}")
            if current_writes.get(partition_dir.partition("=")[2]) != write_dir
        ]

    def _current(self) -> _Manifest:
        version = self._latest_version()
        if version != self._known.version:
            self._known = _Manifest(
                **json.loads(self._folder.read_text(_manifest_name(version)))
            )
        return self._known

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so no directory listing is needed.
        """
        version, step = self._known.version, 1
        while step:
            if self._folder.exists(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _read(self, manifest: _Manifest, partition_values: Iterable[str]) -> DataFrame:
        paths = [
            self._folder / f"data/{manifest.writes[value]}/{self._split_by}={value}"
            for value in partition_values
            if value in manifest.writes
        ]
        return read_partitions(self._spark, self._schema, self._folder / "data", paths)


def _manifest_name(version: int) -> str:
    return f"manifests/{version:010d}.json"

"""File-based streaming source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.storage.folder import Folder

# By default Spark ignores files over a week older than the newest, which can skip restored dumps.
_NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}


def read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a single file, or all existing and new files under a directory, recursively."""
    if Folder(spark, path).file_size() is not None:
        # Spark streams only from a directory or a glob, so wrap the file name in a glob pattern.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    reader = spark.readStream.options(
        recursiveFileLookup=True, **{**_NO_AGE_LIMIT_OPTIONS, **(options or {})}
    )
    return reader.format(file_format).schema(schema).load(path)

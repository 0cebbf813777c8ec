"""Read and write files on shared storage from inside Spark tasks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads, given a Spark-style path or URI."""
    filesystem, path = _locate(location)
    return filesystem.open_input_file(path)


@contextmanager
def publishing(directory: str, filename: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden staging file and rename it on success, so tasks are safe to retry."""
    filesystem, path = _locate(directory)
    filesystem.create_dir(path)
    staging_path = f"{path}/_draft-{uuid.uuid4().hex}"
    stream = filesystem.open_output_stream(
        staging_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(staging_path)
        raise
    filesystem.move(staging_path, f"{path}/{filename}")


def _locate(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    )

"""Write pages to WARC archives and read them back, tolerating corrupt files."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    ifnull,
    length,
    lit,
    md5,
    sha1,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.llm.batches import iter_text_slices
from playtally.llm.files import open_file, publishing
from playtally.llm.frames import save
from playtally.llm.warc_format import (
    Gap,
    Record,
    encode_record,
    compute_labelled_digest,
    salvage,
)
from playtally.operators.joins import SkewedKeys, salted_join
from playtally.storage.folder import Folder

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 8 << 20
_ENTRY_BYTES = 1 << 10


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page to a new, shared folder.

    Each non-empty partition produces one file. Returns each ``file`` and its ``records`` count.

    The payload is the full ``html`` in UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is written as a
    response and the others as revisits of it. The id is stored in the ``WARC-Page-ID`` field; a
    null id is omitted and sorts lowest. A null ``url`` is written as ``about:blank``, and control
    characters in URLs are percent-encoded. Duplicate rows produce duplicate records.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()

    payload = ifnull("html", lit("")).cast("binary")
    captures = pages.select("page_id", "url", payload.alias("payload"))
    captures = captures.withColumn("digest", sha2("payload", 256))
    captures = captures.withColumn(
        "id", md5(to_json(struct("page_id", "url", "digest")))
    )
    records = captures.drop("digest").join(
        _find_revisits(captures, min_revisit_bytes), "id", "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_file, target.qualified_path(), date, compress)
    return save(
        records.mapInArrow(write_partition, "file string, records long"), "warc-files"
    )


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the WARC files at ``path``, returning one row per valid record or corrupt range (gap).

    Each row has its ``file`` and its byte range from ``start`` to ``stop``. A record has
    ``record_type``, ``record_id``, ``url``, all header ``fields`` keyed by lowercase name, and its
    ``payload``. A gap has only ``damage``, the name of the failed check. Records and gzip members
    larger than ``max_record_bytes`` are also reported as gaps. Files are streamed, and empty files
    produce no rows.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, buffered_bytes = [], 0
        for file_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            with io.BufferedReader(open_file(file_path), 1 << 20) as file:
                for item in salvage(file, max_record_bytes):
                    entries.append(_build_entry(file_path, item))
                    buffered_bytes += _ENTRY_BYTES + len(
                        entries[-1].get("payload", b"")
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                        entries, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path")
    return files.mapInArrow(read_files, from_arrow_schema(_ENTRY_SCHEMA))


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that ``read_archives`` skipped, with the reason for each."""
    return entries.where(col("damage").isNotNull()).select(
        "file", "start", "stop", "damage"
    )


def build_capture_index(entries: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with ``payload_bytes`` and SHA-1 ``payload_digest``.

    A revisit takes both values from its original response, whose ``page_id`` is in ``refers_to``.
    All three columns are null if that response is missing.
    """
    captures = entries.where(col("record_type").isin(RESPONSE, REVISIT)).select(
        _header_field("warc-page-id").try_cast("long").alias("page_id"),
        "record_type",
        "url",
        "file",
        "start",
        coalesce(_header_field("warc-refers-to"), "record_id").alias("response_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    captures = save(captures, "warc-index")
    payload_cols = ("payload_bytes", "payload_digest")
    responses = captures.where(col("record_type") == RESPONSE)
    originals = responses.select(
        "response_id", col("page_id").alias("refers_to"), *payload_cols
    )
    revisits = captures.where(col("record_type") == REVISIT).drop(*payload_cols)
    originals = save(originals.dropDuplicates(["response_id"]), "warc-responses")
    resolved = salted_join(revisits, originals, "response_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _header_field(name: str) -> Column:
    return col("fields")[name]


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map the ``id`` of each capture with a duplicate payload to the original ``response_id``."""
    eligible = captures.where(length("payload") >= min_bytes).select(
        "id", "page_id", "digest"
    )
    eligible = save(eligible, "payload-digests")
    response_id = F.max(struct("page_id", "id"))["id"].alias("response_id")
    groups = eligible.groupBy("digest").agg(response_id, count("*").alias("count"))
    duplicates = save(groups.where(col("count") > 1), "shared-payloads")
    joined = SkewedKeys.of_counts(duplicates, "digest").join(
        eligible, duplicates, "digest"
    )
    revisits = joined.where(col("id") != col("response_id")).select("id", "response_id")
    return save(revisits.distinct(), "revisits")


def _write_file(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file, named by partition id so that a task retry overwrites the earlier attempt."""
    chunks = (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["payload"])
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    if first_page := next(pages, None):
        filename = f"pages-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
        record_count = 0
        with publishing(folder, filename) as file:
            for page in chain([first_page], pages):
                file.write(_encode_page(page, date, compress))
                record_count += 1
        yield pa.record_batch(
            {"file": [f"{folder}/{filename}"], "records": [record_count]}
        )


def _encode_page(page: dict, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    original_id = page["response_id"]
    fields = {
        "WARC-Type": REVISIT if original_id else RESPONSE,
        "WARC-Record-ID": _format_record_id(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or "about:blank",
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_id and _format_record_id(original_id),
        "WARC-Payload-Digest": compute_labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER % len(payload) + (b"" if original_id else payload)
    return encode_record(fields, block, compress)


def _format_record_id(digest: str) -> str:
    return f"<{uuid.UUID(digest, version=3).urn}>"


def _build_entry(file_path: str, item: Record | Gap) -> dict:
    location = {"file": file_path, "start": item.start, "stop": item.stop}
    if isinstance(item, Gap):
        return {**location, "damage": item.reason}
    return {
        **location,
        "record_type": item.fields["warc-type"],
        "record_id": item.fields["warc-record-id"],
        "url": item.fields.get("warc-target-uri"),
        "fields": item.fields,
        "payload": item.payload(),
    }

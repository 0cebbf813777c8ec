"""Encode and parse WARC records (ISO 28500), recovering valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import BinaryIO
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE_RE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_RE = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_RE.pattern)
_START_MARKER_BYTES = 10
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_CHUNK_BYTES = 16 << 10
_MAX_HEADER_BYTES = 16 << 20


@dataclass(frozen=True)
class Record:
    """A valid record spanning bytes ``start`` to ``stop``. Field names are lowercase."""

    start: int
    stop: int
    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block with any HTTP header removed."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


@dataclass(frozen=True)
class Gap:
    """A byte range with no valid record. ``reason`` names the first check that failed."""

    start: int
    stop: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message names the failed check."""


def compute_labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, optionally as its own gzip member. Null fields are omitted."""
    headers = {
        **fields,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {_escape_control_chars(value)}"
        for name, value in headers.items()
        if value is not None
    )
    record = (
        "\r\n".join(("WARC/1.1", *lines)).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return zlib.compress(record, level=3, wbits=_GZIP_WBITS) if compress else record


def salvage(
    file: BinaryIO, max_record_bytes: int, nested: bool = False
) -> Iterator[Record | Gap]:
    """Yield every valid record in a plain or gzipped file, and the gaps between them.

    After a validation failure, parsing resumes at the next gzip header or version line. Consecutive
    failures are merged into one gap. Items inside a gzip member report that member's byte range.
    """
    file_size = file.seek(0, io.SEEK_END)
    position, gap = 0, None
    while position < file_size:
        file.seek(position)
        is_gzip_member = not nested and file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(position)
        try:
            if is_gzip_member:
                content = _decompress_gzip_member(file, max_record_bytes)
                items = salvage(content, max_record_bytes, nested=True)
            else:
                items = [_read_record(file, file_size, max_record_bytes)]
        except _CorruptRecordError as error:
            stop = _find_next_record_offset(file, position + 1, file_size)
            gap = replace(gap, stop=stop) if gap else Gap(position, stop, str(error))
        else:
            stop = file.tell()
            if gap:
                yield gap
                gap = None
            yield from (replace(item, start=position, stop=stop) for item in items)
        position = stop
    if gap:
        yield gap


def _escape_control_chars(value: object) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), str(value))


def _decompress_gzip_member(file: BinaryIO, max_bytes: int) -> BinaryIO:
    """Decompress the gzip member at the current file position and seek to the member's end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = io.BytesIO()
    while not decompressor.eof:
        compressed = file.read(_READ_CHUNK_BYTES)
        if not compressed:
            raise _CorruptRecordError("truncated")
        try:
            content.write(decompressor.decompress(compressed))
        except zlib.error as error:
            raise _CorruptRecordError("bad_gzip_member") from error
        if content.tell() > max_bytes:
            raise _CorruptRecordError("too_large")
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return content


def _read_record(file: BinaryIO, file_size: int, max_bytes: int) -> Record:
    start = file.tell()
    if not _VERSION_LINE_RE.fullmatch(file.read(_START_MARKER_BYTES)):
        raise _CorruptRecordError("no_version_line")
    fields = _read_header_fields(file)
    length = int(fields["content-length"])
    if file.tell() + length + len(_BLANK_LINE) > file_size:
        raise _CorruptRecordError("truncated")
    if length > max_bytes:
        raise _CorruptRecordError("too_large")
    block = file.read(length)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong_length")
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong_digest")
    return Record(start, file.tell(), fields, block)


def _read_header_fields(file: BinaryIO) -> dict[str, str]:
    fields: dict[str, str] = {}
    name, remaining_bytes = None, _MAX_HEADER_BYTES
    while (line := file.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            fields[name] += " " + text.strip()
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        # A truncated header runs into the next record, which shows up as duplicate fields.
        is_duplicate = name in fields and name in _MANDATORY_FIELDS
        if is_duplicate or not colon or not text.endswith("\r\n"):
            raise _CorruptRecordError("bad_header")
        fields[name] = value.strip()
    has_mandatory_fields = all(name in fields for name in _MANDATORY_FIELDS)
    if not has_mandatory_fields or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("bad_header")
    return fields


def _digest_matches(expected: str, block: bytes) -> bool:
    """Verify a base32 or hex digest. Returns True if it is missing or its algorithm is unknown."""
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().strip("="),
    )


def _find_next_record_offset(file: BinaryIO, position: int, file_size: int) -> int:
    for offset in range(position, file_size, _READ_CHUNK_BYTES):
        file.seek(offset)
        if match := _RECORD_START_RE.search(
            file.read(_READ_CHUNK_BYTES + _START_MARKER_BYTES)
        ):
            return offset + match.start()
    return file_size

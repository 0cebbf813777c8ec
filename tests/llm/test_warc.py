import gzip
import hashlib
import io
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playtally.llm import warc
from playtally.llm.warc_format import Gap, Record, encode_record, salvage
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_query_matches_sql,
    make_text,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic blocks containing false WARC and gzip start markers. The tests corrupt them on purpose.
BLOCKS = [b"WARC/1.0\r\n\r\n\x1f\x8b\x08" + make_text(n, 30).encode() for n in range(6)]


def encode_sample_records(compress: bool) -> list[bytes]:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2025-01-01",
    }
    return [encode_record(headers, block, compress) for block in BLOCKS]


def scan(content: bytes, max_record_bytes: int = 1 << 20) -> list:
    return list(salvage(io.BytesIO(content), max_record_bytes))


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path, as_if_large):
    large = "é" * 500
    small = "x" * 999
    huge = "\r\n\r\nWARC/1.1\r\n" * 200_000
    pages = [(n, f"http://a/{n}", large) for n in range(30)] + [
        (29, "http://a/29", large)
    ]
    pages += [(30, None, small), (31, "a\r\nb", small), (32, "", None), (33, "b", "")]
    pages += [(None, "c", large), (34, "d", huge), (0, "http://a/0", large)]
    output_dir = str(tmp_path / "new folder%")
    manifest_df = warc.write_archives(
        with_conflicting_columns(table(spark, pages, PAGE_SCHEMA), "id"), output_dir
    )
    assert sum(row.records for row in manifest_df.collect()) == len(pages)

    def expected_index_row(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = html == large and page_id != 29
        url = (url or "about:blank").replace("\r\n", "%0D%0A")
        type_and_reference = ("revisit", 29) if is_revisit else ("response", None)
        return (
            page_id,
            url,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    index_df = warc.build_capture_index(warc.read_archives(spark, output_dir))
    columns = (
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert_same_rows(
        index_df.select(*columns), [expected_index_row(*page) for page in pages]
    )
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    assert archive_bytes.count(large.encode()) == 2
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, pages, PAGE_SCHEMA), output_dir)


@given(st.booleans(), st.floats(0, 1), st.integers(0, 900), st.binary(max_size=40))
def test_recovers_all_intact_records_after_corruption(
    compress, relative_offset, deleted_length, noise
):
    records = encode_sample_records(compress)
    content = b"".join(records)
    start = int(relative_offset * len(content))
    corrupted = content[:start] + noise + content[start + deleted_length :]
    entries = scan(corrupted)

    offsets = list(accumulate(map(len, records), initial=0))
    intact_blocks = {
        block
        for block, lo, hi in zip(BLOCKS, offsets, offsets[1:])
        if hi <= start or lo >= start + deleted_length
    }
    assert (
        intact_blocks
        <= {entry.block for entry in entries if isinstance(entry, Record)}
        <= set(BLOCKS)
    )
    assert [0, *(entry.stop for entry in entries)] == [
        *(entry.start for entry in entries),
        len(corrupted),
    ]


def test_gaps_report_validation_failure_reason():
    first, second, *_ = encode_sample_records(compress=False)
    corrupted_by_reason = {
        "no_version_line": b"junk" * 10_000,
        "bad_header": first.replace(b"WARC-Date:", b"Date:"),
        "wrong_length": first[:-20] + first[-10:],
        "wrong_digest": first[:-10] + b"!" + first[-9:],
    }
    for reason, corrupted in corrupted_by_reason.items():
        gap, record = scan(corrupted + second)
        assert gap == Gap(0, len(corrupted), reason) and record.block == BLOCKS[1]
    assert scan(first[:-9]) == [Gap(0, len(first) - 9, "truncated")]
    assert scan(first, max_record_bytes=9) == [Gap(0, len(first), "too_large")]
    assert [entry.block for entry in scan(gzip.compress(first + second))] == BLOCKS[:2]


def test_gaps_are_quarantined_with_file_and_byte_range(spark, tmp_path):
    first, second, third, *_ = encode_sample_records(compress=True)
    (tmp_path / "damaged.warc.gz").write_bytes(first + second[:-8] + bytes(8) + third)
    (tmp_path / "plain.warc").write_bytes(encode_sample_records(compress=False)[5])
    (tmp_path / "empty.warc").touch()
    entries_df = warc.read_archives(spark, str(tmp_path))
    assert {row.payload for row in entries_df.collect()} == {
        BLOCKS[0],
        BLOCKS[2],
        BLOCKS[5],
        None,
    }
    expected_gap = (
        f"file:{tmp_path}/damaged.warc.gz",
        len(first),
        len(first + second),
        "bad_gzip_member",
    )
    assert_same_rows(warc.get_quarantined_gaps(entries_df), [expected_gap])


def test_round_trip_with_empty_input(spark, tmp_path):
    assert warc.write_archives(
        table(spark, [], PAGE_SCHEMA), f"{tmp_path}/none"
    ).isEmpty()
    assert warc.build_capture_index(
        warc.read_archives(spark, f"{tmp_path}/none")
    ).isEmpty()


def test_round_trip_matches_sql_on_sample_data(spark, medium_data):
    assert_query_matches_sql(spark, medium_data, "warc_round_trip")

from datetime import timezone

from playtally.sources import logs
from playtally.sources.logs import (
    RECORD_SCHEMA,
    JsonLinesLog,
    KafkaTopic,
    ParquetLog,
    kafka_records,
)
from playtally.streaming.replay import LogReplay
from playtally.streaming.runner import Flow, run_available
from tests.compare import assert_same_rows
from tests.made_up import NOON, LogInputFolder, timestamp_at, records

# Synthetic payloads, two of which are invalid UTF-8.
PAYLOADS = [
    b'{"a":\r\n1}',
    b"\x1f\x8b\xff\r\xfe",
    "café".encode("latin-1"),
    b" ",
    b"",
    None,
]


def test_parquet_log_round_trip(spark, tmp_path):
    log = ParquetLog(str(tmp_path / "log"))
    input_df = records(spark, PAYLOADS)
    log.create(spark)
    assert log.read(spark).isEmpty()
    log.append(input_df, 0)
    log.append(input_df, 0)
    assert_same_rows(log.read(spark), input_df)


def test_json_lines_log_preserves_all_bytes_except_line_breaks(spark, tmp_path):
    log = JsonLinesLog(str(tmp_path))
    log.append(records(spark, PAYLOADS), 0)
    log.append(records(spark, PAYLOADS), 0)
    assert log.read(spark).dtypes == records(spark, []).dtypes
    expected_lines = [b'{"a":  1}', b"\x1f\x8b\xff \xfe", b"caf\xe9", b" "]
    assert_same_rows(
        log.read(spark).select("payload"), [(line,) for line in expected_lines]
    )


def test_backlog_is_split_into_micro_batches_only_on_request(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "_PORTION_BYTES_PER_CORE", 1)
    source = LogInputFolder(tmp_path / "inbox")
    for _ in range(3):
        source.deliver("a", "b")

    def collect_batch_sizes(log, name: str) -> list[int]:
        sizes = []
        flow = Flow(
            name,
            log.read_stream(spark),
            lambda batch_df, _: sizes.append(batch_df.count()),
        )
        run_available([flow], str(tmp_path / "checkpoints"))
        return sizes

    assert collect_batch_sizes(ParquetLog(source.path), "whole") == [6]
    assert collect_batch_sizes(
        ParquetLog(source.path).in_portions(spark), "portions"
    ) == [2, 2, 2]


def test_latest_starting_offset_applies_only_on_first_run(spark, tmp_path):
    source = LogInputFolder(tmp_path / "inbox")
    target_log = ParquetLog(str(tmp_path / "copy"))
    for payloads in (["old", "old"], ["during a stop"], ["during another"]):
        source.deliver(*payloads)
        log = ParquetLog(source.path).starting_at(spark, logs.LATEST, str(tmp_path))
        run_available(
            [Flow("Copy", log.read_stream(spark), target_log.append)],
            f"{tmp_path}/progress",
        )
    assert_same_rows(target_log.read(spark).select("record_id"), [(2,), (3,)])


def test_arrival_time_outlier_does_not_cause_empty_replay_batches(spark, tmp_path):
    source = LogInputFolder(tmp_path / "inbox")
    for seconds in (0, 0, 0.5, 86400):
        source.deliver("a", arrived_at=timestamp_at(seconds))
    replay = LogReplay.in_parts(
        ParquetLog(source.path).read(spark), 3, str(tmp_path / "replay")
    )
    assert [replay.log.read(spark).count() for _ in replay] == [2, 3, 4]


def test_kafka_options():
    options = {"minPartitions": "64", "kafka.acks": "all"}
    topic = KafkaTopic("broker:9092", "events", options=options)
    common_options = {"kafka.bootstrap.servers": "broker:9092", "kafka.acks": "all"}
    assert topic.starting_offsets == "latest"
    assert topic.writer_options() == {**common_options, "topic": "events"}
    assert topic.reader_options("earliest") == {
        **common_options,
        "subscribe": "events",
        "startingOffsets": "earliest",
        "minPartitions": "64",
    }


def test_kafka_messages_convert_to_records_with_unique_ids(spark):
    timestamp = NOON.replace(tzinfo=timezone.utc)
    messages = [
        (b"x", partition, offset, timestamp)
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    schema = "value binary, partition int, offset long, timestamp timestamp"
    records_df = kafka_records(spark.createDataFrame(messages, schema))
    assert records_df.schema.simpleString() == RECORD_SCHEMA.simpleString()
    assert records_df.select("record_id").distinct().count() == 4
    assert {(row.arrived_at, row.payload) for row in records_df.collect()} == {
        (NOON, b"x")
    }

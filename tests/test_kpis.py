"""Tests for the streaming KPIs: final results and per-trigger output with late events."""

import threading
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from playtally.jobs.system import TelemetrySystem
from playtally.plans import live
from playtally.sources import logs
from playtally.sources.logs import DecodedLog, ParquetLog
from playtally.sources.tables import Tables
from playtally.streaming import kpis
from playtally.streaming.event_time import Timing
from playtally.streaming.players import ActivePlayers
from playtally.streaming.runner import Flow, run, run_available, running
from tests import by_hand
from tests.compare import assert_same_rows
from tests.made_up import (
    LogInputFolder,
    timestamp_at,
    make_init_event,
    match,
    purchase,
    read_table,
    records,
    to_unix_seconds,
)


def assert_kpi_rows(rows, events):
    expected = by_hand.expected_kpi_rows(events)
    assert_same_rows([row[:-1] for row in rows], [row[:-1] for row in expected])
    estimated = {row[1]: row[-1] for row in rows if row[-1] is not None}
    exact = {row[1]: row[-1] for row in expected if row[-1] is not None}
    assert estimated == pytest.approx(exact, rel=0.05)


def compute_expected_enriched_events(data_dir):
    payloads = [row["payload"] for row in read_table(data_dir, "raw_log")]
    return [
        by_hand.enriched(by_hand.event(payload))
        for payload in payloads
        if not by_hand.reject_reason(payload)
    ]


def test_concurrent_kpi_streams_match_reference(spark, medium_data):
    events = [
        by_hand.event(row["payload"]) for row in read_table(medium_data, "enriched_log")
    ]
    rows = live.realtime_kpis_stream(spark, medium_data).collect()
    assert_kpi_rows(rows, [event for event in events if event])


def test_streaming_distinct_users_match_batch_result(spark, small_data):
    batch_df = kpis.distinct_users(Tables(spark, small_data).enriched_log.read(spark))
    assert_same_rows(live.distinct_users_per_minute(spark, small_data), batch_df)


def test_raw_log_to_kpis(spark, awkward_data, capsys):
    rows = live.raw_to_kpis_end_to_end(spark, awkward_data).collect()
    assert_kpi_rows(rows, compute_expected_enriched_events(awkward_data))
    daily_report = capsys.readouterr().out
    assert "|US " in daily_report and "United States" not in daily_report


def test_dashboard_prints_kpis_for_all_events_after_startup(spark, tmp_path, capsys):
    source = LogInputFolder(tmp_path / "raw_log.parquet")
    source.deliver(purchase(0, 100.0, "before the start"), arrived_at=timestamp_at(5))
    source.deliver(
        purchase(0, 2.0), make_init_event(1, "7"), "junk", arrived_at=timestamp_at(10)
    )
    source.deliver(purchase(30, 3.0), match(70), arrived_at=timestamp_at(80))
    changes = live.live_topic_dashboard(spark, str(tmp_path)).orderBy("batch").collect()
    assert [row.revenue for row in changes if row.kpi == "Financials"] == [2.0, 5.0]
    latest_by_key = {row[1:5]: row[1:] for row in changes}
    assert_kpi_rows(
        list(latest_by_key.values()),
        compute_expected_enriched_events(str(tmp_path))[1:],
    )
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in [*kpis.KPIS, "United States"])


def test_long_running_system_processes_backlog_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "_PORTION_BYTES_PER_CORE", 1)
    source = LogInputFolder(tmp_path / "raw_log.parquet")
    for file_index in range(12):
        event_seconds = range(file_index, 5 * 3600, 3600)
        source.deliver(
            *map(purchase, event_seconds),
            *map(match, event_seconds),
            arrived_at=timestamp_at(5 * 3600)
        )
    enriched_log = DecodedLog(str(tmp_path / "enriched"))
    system = TelemetrySystem(
        spark, ParquetLog(source.path), enriched_log, str(tmp_path / "work")
    )
    with running(system.flows, system.checkpoints, "100 milliseconds") as queries:
        for query in queries:
            query.processAllAvailable()
    rows = system.kpis.read().collect()
    assert [row.total for row in rows if row.total] == [12] * 10
    assert_kpi_rows(rows, compute_expected_enriched_events(str(tmp_path)))


def test_kpis_skip_json_parsing_for_decoded_log(spark, tmp_path, capsys):
    log = DecodedLog(str(tmp_path))
    log.append(records(spark, [purchase(0, 2.0), match(0), "junk"]), 0)
    assert_same_rows(
        kpis.financials(log.read(spark)), [(timestamp_at(0), timestamp_at(60), 1, 2.0)]
    )
    kpis.financials(log.read(spark)).explain("formatted")
    plan = capsys.readouterr().out
    assert "payload" not in plan and "EqualTo(event_type,in-app-purchase)" in plan


def test_change_feed_reads_from_latest_snapshot(spark, tmp_path):
    feed = kpis.kpi_feed("Financials", records(spark, []), str(tmp_path))
    feed = replace(feed, snapshot_every=3)
    for batch_id, minute in enumerate([0, 1, 0, 1]):
        changed_rows = [
            (timestamp_at(60 * minute), timestamp_at(60 * minute + 60), batch_id, 1.0)
        ]
        feed.flow().sink(
            spark.createDataFrame(changed_rows, feed.rows.schema), batch_id
        )
    assert_same_rows(
        feed.read(),
        [
            (timestamp_at(0), timestamp_at(60), 2, 1.0),
            (timestamp_at(60), timestamp_at(120), 3, 1.0),
        ],
    )
    assert {path.split("/")[-2] for path in feed.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }
    assert feed.changes().count() == 4


class MicroBatchRunner:
    """Runs the streams once per input batch and returns each one's output as (minute, *values)."""

    def __init__(self, spark, base_dir, **transforms):
        self._inbox = LogInputFolder(base_dir / "inbox")
        self._checkpoints = str(base_dir / "checkpoints")
        self._emitted = defaultdict(list)
        stream = ParquetLog(self._inbox.path).read_stream(spark)
        self._flows = [
            Flow(name, transform(stream).drop("window_end"), self._sink(name), "update")
            for name, transform in transforms.items()
        ]

    def _sink(self, name):
        def collect_batch(batch_df, batch_id):
            for window_start, *values in batch_df.collect():
                self._emitted[name].append(
                    (
                        (
                            to_unix_seconds(window_start)
                            - to_unix_seconds(timestamp_at(0))
                        )
                        // 60,
                        *values,
                    )
                )

        return collect_batch

    def __call__(self, *events) -> dict:
        self._emitted.clear()
        self._inbox.deliver(*events)
        run_available(self._flows, self._checkpoints)
        return {name: sorted(rows) for name, rows in self._emitted.items()}


def test_each_kpi_has_an_independent_watermark(spark, tmp_path):
    run_batch = MicroBatchRunner(
        spark, tmp_path, money=kpis.financials, users=kpis.distinct_users
    )
    assert run_batch(
        purchase(0, 1), purchase(30, 2), make_init_event(31, "7"), match(32)
    ) == {
        "money": [(0, 2, 3.0)],
        "users": [(0, 2)],
    }
    assert run_batch(match(600)) == {"users": [(10, 0)]}
    assert run_batch(purchase(5, 4, "8"), purchase(600, 8)) == {
        "money": [(0, 3, 7.0), (10, 1, 8.0)],
        "users": [(10, 1)],
    }
    assert run_batch(purchase(7, 16)) == {}


def test_window_closes_exactly_when_the_watermark_reaches_its_end(spark, tmp_path):
    run_batch = MicroBatchRunner(spark, tmp_path, users=kpis.distinct_users)
    assert run_batch(make_init_event(119)) == {"users": [(1, 1)]}
    assert run_batch(make_init_event(0), make_init_event(120)) == {
        "users": [(0, 1), (2, 1)]
    }
    assert run_batch(make_init_event(59, "2"), make_init_event(60), match(60)) == {
        "users": [(1, 1)]
    }


def test_active_players_are_counted_once_per_window_until_it_closes(spark, tmp_path):
    source = LogInputFolder(tmp_path / "inbox")
    players = ActivePlayers(
        ParquetLog(source.path).read_stream(spark), str(tmp_path / "counts")
    )
    steps = [
        ([make_init_event(119)], {60: (1, 1)}),
        (
            [make_init_event(0), make_init_event(120)],
            {0: (1, 1), 60: (1, 1), 120: (1, 1)},
        ),
        (
            [make_init_event(59, "2"), make_init_event(60), match(60)],
            {0: (1, 1), 60: (1, 2), 120: (1, 1)},
        ),
        (
            [make_init_event(61, "2"), make_init_event(180, None)],
            {0: (1, 1), 60: (2, 2), 120: (1, 1), 180: (0, 0)},
        ),
    ]
    for events, expected_counts in steps:
        source.deliver(*events)
        run_available([players.flow()], str(tmp_path / "checkpoints"))
        assert_same_rows(
            players.read(),
            [
                (timestamp_at(start), *counts)
                for start, counts in expected_counts.items()
            ],
        )


def test_closed_windows_are_evicted_from_state_without_extra_batches(spark, tmp_path):
    run_batch = MicroBatchRunner(spark, tmp_path, money=kpis.financials)
    run_batch(*(purchase(60 * minute) for minute in range(10)))
    run_batch(purchase(541))
    checkpoint = tmp_path / "checkpoints" / "money"
    assert spark.read.format("statestore").load(str(checkpoint)).count() == 2
    assert len(list(checkpoint.glob("commits/[0-9]*"))) == 2


def test_bad_timestamps_and_malformed_payloads_do_not_block_valid_events(
    spark, tmp_path
):
    run_batch = MicroBatchRunner(spark, tmp_path, money=kpis.financials)
    seconds_per_year = 365 * 86400
    millis_event, max_time_event = (
        {**purchase(0), "time": t}
        for t in (to_unix_seconds(timestamp_at(0)) * 1000, 2**63 - 1)
    )
    assert run_batch("not json", "{}", millis_event, max_time_event) == {}
    assert run_batch(purchase(0), purchase(seconds_per_year)) == {
        "money": [(0, 1, 1.0), (seconds_per_year // 60, 1, 1.0)]
    }
    assert run_batch(purchase(1)) == {"money": [(0, 2, 2.0)]}


def test_window_duration_is_configurable(spark):
    log_df = records(spark, [match(0), match(299), match(300)])
    windowed_df = kpis.matches_by_country(log_df, Timing(window="5 minutes"))
    assert_same_rows(
        windowed_df,
        [
            (timestamp_at(0), timestamp_at(300), "US", 2),
            (timestamp_at(300), timestamp_at(600), "US", 1),
        ],
    )


def test_queries_use_flow_names_and_leave_session_unchanged(spark, tmp_path):
    original_conf = spark.conf.getAll
    stream = ParquetLog(LogInputFolder(tmp_path / "inbox").path).read_stream(spark)
    flows = kpis.KpiDashboard(stream, str(tmp_path / "kpis")).flows()
    with running(flows, str(tmp_path / "checkpoints"), "1 minute"):
        query_names = {query.name for query in spark.streams.active}
    assert query_names == {
        "Financials",
        "Distinct Users",
        "Revenue by Country",
        "Matches by Country",
    }
    assert not spark.streams.active
    assert spark.conf.getAll == original_conf


def test_query_failure_stops_all_queries(spark, tmp_path):
    source = LogInputFolder(tmp_path / "inbox")
    source.deliver(make_init_event(0))
    stream = ParquetLog(source.path).read_stream(spark)

    def failing_sink(batch_df, batch_id):
        raise OSError("disk full")

    flows = [
        Flow("healthy", stream, lambda batch_df, batch_id: None),
        Flow("failing", stream, failing_sink),
    ]
    with pytest.raises(StreamingQueryException, match="disk full"):
        run(flows, str(tmp_path / "checkpoints"))
    assert not spark.streams.active


def test_long_running_queries_stop_on_request(spark, tmp_path):
    source = LogInputFolder(tmp_path / "inbox")
    stop_event = threading.Event()
    source.deliver(make_init_event(0))
    flow = Flow(
        "endless",
        ParquetLog(source.path).read_stream(spark),
        lambda *_: stop_event.set(),
    )
    run([flow], str(tmp_path / "checkpoints"), stop=stop_event)
    assert not spark.streams.active

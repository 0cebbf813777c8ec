"""Tests for streaming guarantees across restarts and crashes that cause a batch to be retried."""

import json
import os
from dataclasses import replace

import pytest

from playtally.plans import events
from playtally.sources.files import read_file_stream
from playtally.sources.logs import JsonLinesLog, ParquetLog
from playtally.sources.tables import TABLE_SCHEMAS
from playtally.streaming import kpis
from playtally.streaming.buyer_context import BuyerContext
from playtally.streaming.enrichment import (
    Quarantine,
    TypedLandingTable,
    enrichment_flow,
    reconcile,
    replay_flow,
)
from playtally.streaming.ingest import LineStats
from playtally.streaming.players import ActivePlayers, HeavyHitters, PlaySessions
from playtally.streaming.resends import ResendDeduplicator
from playtally.streaming.runner import Flow, run_available, slugify
from playtally.streaming.sales import purchase_bursts
from playtally.streaming.serving import ServingTable
from tests import by_hand
from tests.compare import assert_same_rows
from tests.made_up import (
    LogInputFolder,
    as_payload,
    timestamp_at,
    make_init_event,
    match,
    purchase,
    read_table,
    records,
)


@pytest.fixture
def inbox(tmp_path):
    return LogInputFolder(tmp_path / "inbox")


@pytest.fixture
def stream(spark, inbox):
    return ParquetLog(inbox.path).read_stream(spark)


@pytest.fixture
def quarantine(tmp_path):
    return Quarantine(str(tmp_path / "quarantine"))


@pytest.fixture
def run(tmp_path):
    """Return a flow runner. With ``crash``, the flow fails after writing output, then restarts."""
    checkpoint_dir = str(tmp_path / "checkpoints")

    def run_flow(flow: Flow, crash: bool = False) -> None:
        def write_then_fail(batch_df, batch_id):
            flow.sink(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        if crash:
            failing_flow = Flow(flow.name, flow.rows, write_then_fail, flow.output_mode)
            with pytest.raises(Exception, match="made-up crash"):
                run_available([failing_flow], checkpoint_dir)
        run_available([flow], checkpoint_dir)
        assert (tmp_path / "checkpoints" / slugify(flow.name)).exists()

    return run_flow


def test_enriched_log_contains_every_accepted_event(spark, medium_data):
    payloads = {
        row["record_id"]: row["payload"] for row in read_table(medium_data, "raw_log")
    }
    expected = []
    for record_id, payload in payloads.items():
        if by_hand.reject_reason(payload) is None:
            event = by_hand.enriched(by_hand.event(payload))
            objects = [event, *(event.get(key) for key in by_hand.INFO_KEYS)]
            values = [
                obj.get("platform") if isinstance(obj, dict) else None
                for obj in objects
            ]
            values = [event.get("country"), *values]
            strings = [value if isinstance(value, str) else None for value in values]
            expected.append((record_id, json.dumps(event, sort_keys=True), *strings))
    rows = events.enrich_events_stream(spark, medium_data).collect()
    actual = [
        (row[0], json.dumps(json.loads(row[1]), sort_keys=True), *row[2:])
        for row in rows
    ]
    assert_same_rows(actual, expected)


def test_enrichment_writes_records_exactly_once(
    spark, tmp_path, inbox, stream, quarantine, run
):
    enriched_log = ParquetLog(str(tmp_path / "enriched"))
    flow = enrichment_flow(stream, enriched_log, quarantine)
    inbox.deliver(make_init_event(0), b"\xff")
    run(flow)
    inbox.deliver(make_init_event(0), {"country": []})
    run(flow, crash=True)
    raw_df = ParquetLog(inbox.path).read(spark)
    reconciliation_df = reconcile(
        raw_df, enriched_log.read(spark), quarantine.read(spark)
    )
    assert_same_rows(reconciliation_df, [(0, 4, 2, 2, 0, 0)])
    assert_same_rows(
        quarantine.read(spark).select("payload", "reason"),
        [(b"\xff", "malformed_json"), (b'{"country": []}', "country_not_scalar")],
    )


@pytest.mark.parametrize("output", [ParquetLog, JsonLinesLog, ServingTable])
def test_sink_rejects_stream_with_new_checkpoint(
    spark, tmp_path, inbox, stream, output
):
    path = str(tmp_path / "output")
    if output is ServingTable:
        flow = ServingTable(spark, path).flow(stream)
    else:
        flow = Flow("Copy", stream, output(path).append)
    inbox.deliver(purchase(0))
    run_available([flow], str(tmp_path / "first"))
    with pytest.raises(Exception, match="holds the batches of stream"):
        run_available([flow], str(tmp_path / "second"))


def test_replay_appends_each_repaired_record_once(
    spark, tmp_path, inbox, stream, quarantine, run
):
    a_info, b_info = by_hand.INFO_KEYS
    # Synthetic invalid payloads, each with the expected event after repair and enrichment.
    cases = [
        (b'{"platform":"t\xe9l\xe9"}', {"platform": "TÉLÉ"}),
        (' [ {"country":["PT"],"n":NaN,"n":1} ]\n', {"country": "Portugal", "n": 1}),
        ('{"country":{"code":"XX","code":"BR"}}', {"country": "Brazil"}),
        (
            {"country": ["PT", "ES"], a_info: None, b_info: {"a": None}},
            {b_info: {"a": None}},
        ),
        ({"country": [7], a_info: "kept", b_info: ["platform"]}, {a_info: "kept"}),
        ({"country": None, a_info: 5}, {"country": None}),
        ({"country": {}}, {}),
    ]
    unrepairable = [None, b"", b'{"cut":', b"[{},{}]", b"[[{}]]", b"[]", b"7", b"\xff"]
    enriched_log = ParquetLog(f"{tmp_path}/enriched")
    dead_letters = Quarantine(f"{tmp_path}/broken")
    inbox.deliver({}, *(payload for payload, _ in cases), *unrepairable)
    run(enrichment_flow(stream, enriched_log, quarantine))
    replay = replay_flow(spark, quarantine, enriched_log, dead_letters)
    run(replay, crash=True)
    run(replay)
    rows = enriched_log.read(spark).orderBy("record_id").collect()
    assert [json.loads(row.payload) for row in rows] == [
        {},
        *(event for _, event in cases),
    ]
    rejected_df = dead_letters.read(spark).select("payload", "reason")
    assert_same_rows(
        rejected_df,
        [(payload, by_hand.reject_reason(payload)) for payload in unrepairable],
    )


def test_replay_reports_every_rejected_record(spark, tmp_path):
    event = {
        "event-type": "match",
        "country": "US",
        "user-a-postmatch-info": {"device": "d"},
    }
    LogInputFolder(tmp_path / "raw_log.parquet").deliver(
        event, json.dumps([event]), "{"
    )
    recovered, unrecovered = (
        events.replay_quarantine(spark, str(tmp_path)).orderBy("record_id").collect()
    )
    assert recovered[:3] == (1, "not_an_object", True)
    assert recovered[4:] == ("match", "United States", "d")
    assert unrecovered == (2, "malformed_json", False, None, None, None, None)


def test_reconcile_detects_missing_and_duplicate_records(spark):
    raw_df = records(spark, ["a", "b", "c"])
    first_two_df = records(spark, ["a", "b"])
    counts = reconcile(raw_df, first_two_df, first_two_df).first()
    assert (counts.lost, counts.doubled) == (1, 2)


def test_landing_writes_records_once_partitioned_by_date(
    tmp_path, inbox, stream, quarantine, run, spark
):
    landing = TypedLandingTable(stream, str(tmp_path / "events"), quarantine)
    nested_event = match(86400) | {
        "user-b-postmatch-info": {"platform": "web", "level-after-match": 4}
    }
    inbox.deliver(make_init_event(0), nested_event, {"time": "soon"})
    run(landing.flow(), crash=True)
    run(landing.flow())
    assert_same_rows(
        landing.read().select("country", "platform", "user_b_info"),
        [
            ("United States", "IOS", None),
            ("United States", None, (None, 4, None, "WEB")),
        ],
    )
    partitions = sorted(
        path.name for path in (tmp_path / "events").iterdir() if path.is_dir()
    )
    assert partitions == ["event_date=2025-03-17", "event_date=2025-03-18"]
    rejected_df = quarantine.read(spark).select("payload", "reason")
    assert_same_rows(rejected_df, [(b'{"time": "soon"}', "time_out_of_range")])


def test_ingest_reads_only_new_files(spark, tmp_path, run):
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    stats = LineStats(
        JsonLinesLog(str(dump_dir)).read_stream(spark), str(tmp_path / "tally")
    )
    (dump_dir / "first.jsonl").write_bytes(
        as_payload(make_init_event(5)) + b"\n\xff\n[]\n"
    )
    run(stats.flow())
    (dump_dir / "second.jsonl").write_bytes(as_payload(make_init_event(1)) + b"\n{}")
    # A restored dump keeps its old modification time.
    os.utime(
        dump_dir / "second.jsonl",
        (0, (dump_dir / "first.jsonl").stat().st_mtime - 8 * 86400),
    )
    run(stats.flow(), crash=True)
    null_time_rows = [("other", 1, 0, None, None), ("unreadable", 2, 0, None, None)]
    assert_same_rows(
        stats.read(),
        [("init", 2, 2, timestamp_at(1), timestamp_at(5)), *null_time_rows],
    )
    rejected_df = stats.quarantine.read(spark).select("payload", "reason")
    assert_same_rows(
        rejected_df, [(b"\xff", "malformed_json"), (b"[]", "not_an_object")]
    )


def test_serving_table_applies_late_updates(spark, tmp_path, inbox, stream, run):
    table = ServingTable(spark, str(tmp_path / "table"))
    inbox.deliver(purchase(0, 2.0, country=None), match(0), match(3000))
    run(table.flow(stream))
    inbox.deliver(purchase(1, 3.0, country=None))
    run(table.flow(stream), crash=True)
    inbox.deliver(purchase(2, 4.0, country=None))
    run(table.flow(stream))
    assert_same_rows(
        table.read(),
        [
            (timestamp_at(0), None, 3, 9.0, 0),
            (timestamp_at(0), "US", 0, None, 1),
            (timestamp_at(3000), "US", 0, None, 1),
        ],
    )


def test_update_rewrites_only_affected_hour_partition(
    spark, tmp_path, inbox, stream, run
):
    table = ServingTable(spark, str(tmp_path / "table"))
    for hours in (range(-5, 1), [0]):
        inbox.deliver(*(match(3600 * hour) for hour in hours))
        run(table.flow(stream, lateness="1 hour"))
    write_dirs = (tmp_path / "table" / "data").iterdir()
    assert sorted(len(list(write_dir.glob("hour=*"))) for write_dir in write_dirs) == [
        1,
        6,
    ]


def test_archive_writes_each_closed_window_once(tmp_path, inbox, stream, run):
    archive = kpis.match_archive(stream, str(tmp_path / "archive"))
    flow = archive.flow()
    inbox.deliver(match(0), match(60), match(120))
    run(flow)
    inbox.deliver(match(1), match(61), match(180))
    run(flow, crash=True)
    closed_windows_df = archive.read().select("window_start", "total_matches")
    assert_same_rows(closed_windows_df, [(timestamp_at(0), 1), (timestamp_at(60), 2)])


def test_deduplicates_resend_chains_across_restarts(
    spark, tmp_path, inbox, stream, run
):
    deduplicated_log = ParquetLog(str(tmp_path / "kept"))
    deduplicator = ResendDeduplicator(
        stream, str(tmp_path / "chains"), deduplicated_log
    )
    batches = [
        (0, ["a", "a", "b", None]),
        (300, ["c"]),
        (600, ["a"]),
        (1200, ["a", "b"]),
    ]
    for seconds, payloads in batches:
        inbox.deliver(*payloads, arrived_at=timestamp_at(seconds))
        run(deduplicator.flow(), crash=seconds == 600)
    expected_counts = [
        (0, timestamp_at(0), 4),
        (2, timestamp_at(0), 1),
        (4, timestamp_at(300), 1),
        (7, timestamp_at(1200), 1),
    ]
    assert_same_rows(deduplicator.read(), expected_counts)
    expected_records = [(0, b"a"), (2, b"b"), (4, b"c"), (7, b"b")]
    assert_same_rows(
        deduplicated_log.read(spark).select("record_id", "payload"), expected_records
    )


def test_deduplication_uses_broadcast_anti_join_for_few_resends(
    tmp_path, inbox, stream, run, capsys
):
    class PlanPrintingLog(ParquetLog):
        def append(self, records, batch_id):
            records.explain()

    inbox.deliver("a", "a", *map(str, range(100)))
    run(
        ResendDeduplicator(
            stream, str(tmp_path / "chains"), PlanPrintingLog("unused")
        ).flow()
    )
    final_operator = capsys.readouterr().out.splitlines()[2]
    assert "BroadcastHashJoin" in final_operator and "LeftAnti" in final_operator


def test_order_dependent_jobs_require_record_ids(spark, tmp_path, run):
    jsonl_log = JsonLinesLog(str(tmp_path / "dumps"))
    jsonl_log.append(records(spark, [purchase(0)]), batch_id=0)
    stream = jsonl_log.read_stream(spark)
    path = str(tmp_path / "view")
    deduplicated_log = ParquetLog(str(tmp_path / "kept"))
    for view in (
        ResendDeduplicator(stream, path, deduplicated_log),
        BuyerContext(stream, path),
    ):
        with pytest.raises(Exception, match="needs record ids"):
            run(view.flow())


def test_retried_batch_does_not_join_purchases_to_later_init_events(
    tmp_path, inbox, stream, run
):
    context = BuyerContext(stream, str(tmp_path / "context"))
    inbox.deliver(
        purchase(0), make_init_event(0, country="PT"), arrived_at=timestamp_at(0)
    )
    run(context.flow())
    inbox.deliver(
        purchase(0),
        make_init_event(0, country=None),
        purchase(0),
        arrived_at=timestamp_at(60),
    )
    run(context.flow(), crash=True)
    expected = [
        (0, "1", None, None, None),
        (2, "1", 1, "PT", "ios"),
        (4, "1", 3, None, "ios"),
    ]
    assert_same_rows(context.read(), expected)


@pytest.mark.parametrize("in_one_run", [False, True])
def test_init_state_persists_across_batches(spark, tmp_path, inbox, run, in_one_run):
    stream = ParquetLog(inbox.path, {"maxFilesPerTrigger": "1"}).read_stream(spark)
    context = BuyerContext(stream, str(tmp_path / "context"))
    batches = [
        [make_init_event(0, "a", country="PT"), make_init_event(0, "b", country="BR")],
        [make_init_event(0, "b", country="DE")],
        [purchase(0, user="b")],
        [purchase(0, user="a"), purchase(0, user="b")],
    ]
    for minute, payloads in enumerate(batches):
        inbox.deliver(*payloads, arrived_at=timestamp_at(60 * minute))
        if not in_one_run or minute == 3:
            run(context.flow())
    enriched_df = context.read().select("record_id", "country")
    assert_same_rows(enriched_df, [(3, "DE"), (4, "PT"), (5, "DE")])


def test_micro_batch_processes_init_events_only_for_its_buyers(
    tmp_path, inbox, stream, run
):
    context = BuyerContext(stream, str(tmp_path / "context"))
    batch_sizes = []
    flow = context.flow()

    def count_and_write(batch_df, batch_id):
        batch_sizes.append(batch_df.persist().count())
        flow.sink(batch_df, batch_id)

    for payloads in (
        [make_init_event(0, str(n)) for n in range(500)],
        [match(0)],
        [purchase(0, user="7")],
    ):
        inbox.deliver(*payloads)
        run(replace(flow, sink=count_and_write))
    assert batch_sizes[-1] == 3
    assert_same_rows(context.read(), [(501, "7", 7, "US", "ios")])


def test_future_dated_events_are_evicted_from_state_and_counted_once(
    spark, tmp_path, inbox, stream, run
):
    players = ActivePlayers(stream, str(tmp_path / "counts"))
    year_seconds = 365 * 86400
    inbox.deliver(
        *(make_init_event(year_seconds, str(n)) for n in range(100)),
        arrived_at=timestamp_at(0),
    )
    inbox.deliver(make_init_event(600), arrived_at=timestamp_at(600))
    run(players.flow())
    inbox.deliver(make_init_event(year_seconds, "7"), arrived_at=timestamp_at(610))
    run(players.flow())
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/checkpoints/active-players"
    )
    assert state_df.count() == 2
    inbox.deliver(
        make_init_event(year_seconds, "7"),
        match(year_seconds, "8", "new"),
        arrived_at=timestamp_at(year_seconds),
    )
    run(players.flow())
    assert_same_rows(
        players.read(),
        [(timestamp_at(600), 1, 1), (timestamp_at(year_seconds), 100, 101)],
    )


def test_retried_batch_counts_new_players_once(tmp_path, inbox, stream, run):
    players = ActivePlayers(stream, str(tmp_path / "counts"))
    inbox.deliver(make_init_event(0, "a"))
    run(players.flow())
    inbox.deliver(make_init_event(1, "a"), match(2, "a", "b"))
    run(players.flow(), crash=True)
    inbox.deliver(make_init_event(3, "b"))
    run(players.flow())
    assert_same_rows(players.read(), [(timestamp_at(0), 2, 2)])


def test_open_sessions_resume_after_restart(tmp_path, inbox, stream, run):
    sessions = PlaySessions(stream, str(tmp_path / "sessions"))
    checkpoint_dir = str(tmp_path / "checkpoints")
    assert sessions.still_open(checkpoint_dir).isEmpty()
    inbox.deliver(make_init_event(0), purchase(3600), arrived_at=timestamp_at(3600))
    run(sessions.flow())
    assert sessions.still_open(checkpoint_dir).count() == 2
    inbox.deliver(
        match(1800, "1", "1"), make_init_event(20000), arrived_at=timestamp_at(20000)
    )
    run(sessions.flow(), crash=True)
    assert_same_rows(
        sessions.read(), [("1", timestamp_at(0), timestamp_at(3600), 3, 1, 1)]
    )
    assert_same_rows(
        sessions.still_open(checkpoint_dir),
        [("1", timestamp_at(20000), timestamp_at(20000), 1, 0, 0)],
    )


def test_sender_counts_accumulate_across_restarts(tmp_path, inbox, stream, run):
    senders = HeavyHitters(stream, str(tmp_path / "senders"))
    inbox.deliver(make_init_event(0, "a"), make_init_event(0, ""), {})
    run(senders.flow())
    inbox.deliver(match(0, "a"))
    run(senders.flow(), crash=True)
    assert_same_rows(senders.read(), [("a", 2, 3), ("", 1, 3)])


def test_burst_spanning_restart_triggers_alert_excluding_duplicates(
    spark, tmp_path, run
):
    schema = TABLE_SCHEMAS["purchase_events"]
    input_dir = tmp_path / "purchases"
    input_dir.mkdir()
    purchases_df = read_file_stream(spark, str(input_dir), "parquet", schema)
    feed = purchase_bursts(purchases_df, str(tmp_path / "feed"), lateness="1 hour")
    for batch_seconds in ([0, 10, 20, 30], [20, 30], [70]):
        rows = [
            (second, timestamp_at(100), timestamp_at(second), "u", "US", "gems", 1.0)
            for second in batch_seconds
        ]
        assert feed.changes().isEmpty()
        spark.createDataFrame(rows, schema).write.mode("append").parquet(str(input_dir))
        run(feed.flow())
    assert_same_rows(feed.read(), [("u", timestamp_at(0), timestamp_at(120), 5, 5.0)])

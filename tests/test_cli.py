import json
import os
import subprocess
import sys
import threading
from contextlib import contextmanager
from pathlib import Path

import pytest

from playtally import cli
from playtally.jobs.daily_report import StoredDailyReport
from playtally.jobs.kpi_history import KpiHistory
from playtally.jobs.live_views import ENRICHED_VIEWS, RAW_VIEWS
from playtally.jobs.profiles import PlayerProfiles
from playtally.jobs.raw_archive import RawArchive
from playtally.sources.logs import JsonLinesLog, KafkaTopic
from playtally.streaming.serving import ServingTable
from tests.made_up import (
    LogInputFolder,
    timestamp_at,
    make_init_event,
    purchase,
    write_test_tables,
)


@pytest.fixture
def command(spark):
    def run_command(command_line: str) -> None:
        args = cli.build_parser().parse_args(command_line.split())
        args.job(spark, args)

    return run_command


@pytest.fixture
def raw(tmp_path) -> str:
    log_input = LogInputFolder(tmp_path / "raw")
    log_input.deliver(
        make_init_event(0, platform="a-platform-name-too-long-for-a-cell"),
        purchase(0),
        purchase(0),
    )
    return f"parquet:{log_input.path}"


def test_defaults_to_kafka_topics_and_one_minute_intervals(monkeypatch):
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", "broker:9092")
    args = cli.build_parser().parse_args(["dashboard", "--workspace", "anywhere"])
    assert cli.open_log(args.raw, args) == KafkaTopic(
        "broker:9092", "events-raw", "latest"
    )
    enriched_log = cli.open_log(args.enriched, args)
    assert enriched_log == KafkaTopic("broker:9092", "events-enriched", "latest")
    assert {args.every, args.window, args.lateness} == {"1 minute"}


def test_daily_report_prints_fifty_rows(command, small_data, capsys):
    command(f"daily-report --raw parquet:{small_data}/raw_log.parquet")
    header, *rows = (
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    )
    assert "distinct_users" in header and len(rows) == 50


def test_enrich_then_kpis(spark, command, raw, tmp_path, capsys):
    options = f"--raw {raw} --enriched jsonl:{tmp_path}/enriched --workspace {tmp_path}/work --once"
    command(f"enrich {options}")
    enriched_rows = JsonLinesLog(f"{tmp_path}/enriched").read(spark).collect()
    assert [json.loads(row.payload)["country"] for row in enriched_rows] == [
        "United States"
    ] * 3
    command(f"kpis {options}")
    assert "|United States|2.0 " in capsys.readouterr().out

    command(f"run-all {options}")
    stdout = capsys.readouterr().out
    assert (
        "a-platform-name-too-long-for-a-cell" in stdout and "changed rows" not in stdout
    )


def test_commands_maintain_tables_from_log(spark, command, raw, tmp_path):
    options = f"--workspace {tmp_path}/work --once"
    command(f"drop-resends --raw {raw} --kept parquet:{tmp_path}/kept {options}")
    command(f"land --raw parquet:{tmp_path}/kept --table {tmp_path}/events {options}")
    assert spark.read.parquet(f"{tmp_path}/events").count() == 2
    command(f"serve-kpis --enriched {raw} --table {tmp_path}/serving {options}")
    assert (
        ServingTable(spark, f"{tmp_path}/serving").read().first().total_purchases == 2
    )
    command(f"refresh-report --raw {raw} --table {tmp_path}/report {options}")
    assert StoredDailyReport(spark, f"{tmp_path}/report").read().count() == 1
    command(f"archive --raw {raw} --table {tmp_path}/archive {options}")
    command(f"compact --table {tmp_path}/archive")
    assert RawArchive(spark, f"{tmp_path}/archive").read().count() == 3


def test_dashboard_skips_history_on_first_run_and_catches_up_on_restart(
    command, tmp_path, capsys
):
    log_input = LogInputFolder(tmp_path / "raw")
    log_options = (
        f"--raw parquet:{log_input.path} --enriched decoded:{tmp_path}/enriched"
    )
    for country in ("PT", "BR"):
        log_input.deliver(
            *(purchase(60 * minute, country=country) for minute in range(25))
        )
        command(f"dashboard {log_options} --workspace {tmp_path}/work --once --rows 30")
    stdout = capsys.readouterr().out
    assert stdout.count("Brazil") == 25 and "Portugal" not in stdout


def test_live_views_run_together_and_can_be_shown(command, raw, tmp_path, capsys):
    expected_row_counts = {
        "active-players": 1,
        "buyer-context": 2,
        "heavy-hitters": 1,
        "line-tally": 2,
        "match-archive": 0,
        "play-sessions": 0,
        "product-sales": 3,
        "purchase-bursts": 0,
    }
    assert expected_row_counts.keys() == (RAW_VIEWS | ENRICHED_VIEWS).keys()
    options = f"--raw {raw} --enriched {raw} --workspace {tmp_path}/work"
    command(f"watch {' '.join(expected_row_counts)} {options} --once")
    for view, count in expected_row_counts.items():
        command(f"show {view} {options}")
        header, *rows = (
            line for line in capsys.readouterr().out.splitlines() if "|" in line
        )
        assert len(rows) == count, view


def test_batch_commands_process_data_directory(spark, command, tmp_path):
    row = {
        "record_id": 1,
        "arrived_at": timestamp_at(0),
        "event_time": timestamp_at(0),
        "user_id": "u",
    }
    data_dir = write_test_tables(tmp_path, purchase_events=[row])
    command(
        f"backfill --data {data_dir} --table {tmp_path}/history --first-day 2025-03-17"
    )
    assert KpiHistory(spark, f"{tmp_path}/history").read().count() == 3
    command(
        f"load-profiles --data {data_dir} --table {tmp_path}/profiles --through 2025-03-18"
    )
    assert PlayerProfiles(spark, f"{tmp_path}/profiles").read().count() == 1
    command(f"query daily_monetization --data {data_dir} --output {tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").first().payers == 1
    command(f"erase --data {data_dir} --output {tmp_path}/erased --cutoff 2025-03-18")
    assert (
        spark.read.parquet(f"{tmp_path}/erased/purchase_events.parquet").first().user_id
        is None
    )


@contextmanager
def process(command_line: str):
    """Run the CLI in a subprocess, killing it if it hangs."""
    with subprocess.Popen(
        [
            sys.executable,
            "-m",
            "playtally",
            *command_line.split(),
            "--master",
            "local[1]",
        ],
        cwd=Path(cli.__file__).parent.parent,
        env=os.environ
        | {"PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"},
        stderr=subprocess.PIPE,
        text=True,
    ) as proc:
        watchdog = threading.Timer(300, proc.kill)
        watchdog.start()
        try:
            yield proc
        finally:
            watchdog.cancel()
            proc.kill()


def test_failing_job_exits_non_zero(tmp_path):
    with process(f"daily-report --raw parquet:{tmp_path}/missing") as job:
        assert "daily-report failed" in job.stderr.read()
        assert job.wait() == 1


def test_streaming_job_logs_progress_and_stops_gracefully_on_sigterm(raw, tmp_path):
    options = f"--raw {raw} --enriched parquet:{tmp_path}/enriched --workspace {tmp_path}/work"
    with process(f"enrich {options}") as job:
        assert any("Enrichment, batch 0: 3 records" in line for line in job.stderr)
        job.terminate()
        assert "failed" not in job.stderr.read()
        assert job.wait() == 0

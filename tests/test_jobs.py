"""Tests that the jobs maintaining stored tables are idempotent and resumable."""

import zlib
from datetime import date, datetime

import pytest

from playtally.functions.times import timestamp_literal
from playtally.jobs.daily_report import StoredDailyReport
from playtally.jobs.kpi_history import KpiHistory
from playtally.jobs.profiles import PlayerProfiles
from playtally.jobs.raw_archive import RawArchive
from playtally.plans.events import compact_raw_archive
from playtally.plans.sql import load_statements
from playtally.sources.logs import ParquetLog
from playtally.sources.tables import Tables
from playtally.storage.folder import Folder
from playtally.storage.versioned import VersionedTable
from playtally.streaming.runner import run_available
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import (
    LogInputFolder,
    timestamp_at,
    make_init_event,
    records,
    write_test_tables,
)

SECONDS_PER_DAY = 86400
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (17, 18, 19))


def refresh_report(spark, base_dir) -> StoredDailyReport:
    report = StoredDailyReport(spark, str(base_dir / "report"))
    raw_stream = ParquetLog(str(base_dir / "inbox")).read_stream(spark)
    run_available([report.flow(raw_stream)], str(base_dir / "checkpoints"))
    return report


def test_daily_report_corrects_earlier_days_without_rereading_them(spark, tmp_path):
    source = LogInputFolder(tmp_path / "inbox")
    source.deliver(make_init_event(0, "a"), arrived_at=timestamp_at(0))
    refresh_report(spark, tmp_path)
    # Corrupt the first day's file so that any load that rereads it fails.
    (tmp_path / "inbox" / "0.parquet").write_bytes(b"no longer Parquet")
    source.deliver(
        make_init_event(0, "a"),
        make_init_event(0, "late"),
        make_init_event(SECONDS_PER_DAY, None),
        arrived_at=timestamp_at(SECONDS_PER_DAY),
    )
    source.deliver(
        make_init_event(0, "late"),
        make_init_event(0, None),
        arrived_at=timestamp_at(2 * SECONDS_PER_DAY),
    )
    refresh_report(spark, tmp_path)
    source.deliver("no init on this day", arrived_at=timestamp_at(3 * SECONDS_PER_DAY))
    refresh_report(spark, tmp_path)
    assert_same_rows(
        refresh_report(spark, tmp_path).read(),
        [
            (MONDAY, "US", "ios", 2, MONDAY, TUESDAY),
            (TUESDAY, "US", "ios", 0, TUESDAY, TUESDAY),
        ],
    )


@pytest.mark.parametrize(
    "merged", [False, True], ids=["before the merge", "after the merge"]
)
def test_daily_report_recovers_from_a_crash(spark, tmp_path, monkeypatch, merged):
    LogInputFolder(tmp_path / "inbox").deliver(
        make_init_event(0, "a"), make_init_event(0, "b")
    )
    original_merge = VersionedTable.merge

    def failing_merge(*args):
        if merged:
            original_merge(*args)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(VersionedTable, "merge", failing_merge)
        refresh_report(spark, tmp_path)
    assert [
        row.distinct_users for row in refresh_report(spark, tmp_path).read().collect()
    ] == [2]


def test_backfill_overwrites_only_the_requested_date_range(spark, tmp_path_factory):
    def make_input_tables(values_by_day: dict[int, float]) -> tuple:
        rows = [
            {
                "record_id": day,
                "arrived_at": timestamp_at(0),
                "event_time": timestamp_at(day * SECONDS_PER_DAY),
                "purchase_value": value,
            }
            for day, value in values_by_day.items()
        ]
        tables = Tables(
            spark,
            write_test_tables(tmp_path_factory.mktemp("data"), purchase_events=rows),
        )
        return tables.purchases, tables.matches, tables.country_names

    history = KpiHistory(spark, str(tmp_path_factory.mktemp("history")))
    history.backfill(*make_input_tables({0: 1.0, 1: 1.0, 2: 1.0}))
    history.backfill(
        *make_input_tables({0: 5.0, 1: 5.0}), first_day=TUESDAY, last_day=WEDNESDAY
    )
    minute_revenue_df = (
        history.read().filter("grain = 'minute'").select("period_start", "revenue")
    )
    assert_same_rows(
        minute_revenue_df,
        [(timestamp_at(0), 1.0), (timestamp_at(SECONDS_PER_DAY), 5.0)],
    )


def test_profile_loads_are_idempotent_and_independent_of_cutoffs(
    spark, awkward_data, tmp_path
):
    tables = Tables(spark, awkward_data)
    exact_arrival_time = datetime(2025, 2, 3, 2)
    for cutoff in (
        exact_arrival_time,
        exact_arrival_time,
        datetime(2025, 2, 20),
        timestamp_at(0),
        exact_arrival_time,
    ):
        profiles = PlayerProfiles(spark, str(tmp_path), snapshot_every=2)
        profiles.load(tables.inits, tables.matches, tables.purchases, cutoff)
    assert_matches_sql(
        profiles.read(), awkward_data, load_statements()["player_profile_upsert"]
    )


def test_incremental_load_writes_only_changed_profiles(spark, tmp_path):
    rows = [
        {
            "record_id": n,
            "arrived_at": timestamp_at(n),
            "event_time": timestamp_at(n),
            "user_id": str(n % 100),
        }
        for n in range(101)
    ]
    tables = Tables(spark, write_test_tables(tmp_path, init_events=rows))
    profiles = PlayerProfiles(spark, str(tmp_path / "profiles"))
    for cutoff in (timestamp_at(99), timestamp_at(100)):
        profiles.load(tables.inits, tables.matches, tables.purchases, cutoff)
    assert spark.read.parquet(str(tmp_path / "profiles")).count() == 101
    assert_same_rows(profiles.read().groupBy("init_count").count(), [(1, 99), (2, 1)])


def test_only_completed_days_are_compacted(spark, tmp_path):
    source = LogInputFolder(tmp_path / "raw_log.parquet")
    for hours in (0, 6, 24, 30):
        source.deliver(b"\xff!", None, arrived_at=timestamp_at(3600 * hours))
    expected_stats = (4, 2, 4, 2 * zlib.crc32(b"\xff!"))
    assert_same_rows(
        compact_raw_archive(spark, str(tmp_path)),
        [
            (MONDAY, True, *expected_stats, 2, 1),
            (TUESDAY, False, *expected_stats, 2, 2),
        ],
    )


def test_compaction_handles_crash_rerun_and_late_record(spark, tmp_path, monkeypatch):
    archive = RawArchive(spark, str(tmp_path))

    def write_batch(batch_id: int, day: date) -> None:
        flow = archive.flow(
            records(spark, [str(batch_id)]).withColumn(
                "arrived_at", timestamp_literal(day)
            )
        )
        flow.sink(flow.rows, batch_id)

    def failing_publish(*_):
        raise OSError("made-up crash")

    for batch_id, day in enumerate([MONDAY, MONDAY, TUESDAY]):
        write_batch(batch_id, day)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Folder, "publish", failing_publish)
        archive.compact()
    assert archive.read().count() == 3 and not archive.superseded_paths()

    archive.compact()
    files = sorted(tmp_path.rglob("*"))
    archive.compact()
    assert sorted(tmp_path.rglob("*")) == files and len(archive.superseded_paths()) == 2
    write_batch(3, MONDAY)
    assert archive.read().count() == 4
    archive.compact()
    assert_same_rows(
        archive.read().select("payload"), [(b"0",), (b"1",), (b"2",), (b"3",)]
    )

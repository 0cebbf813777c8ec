"""Streaming aggregations that run over all available records in their source log."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playtally.functions import times
from playtally.jobs.live_views import ViewBuilder
from playtally.jobs.system import TelemetrySystem
from playtally.sources.logs import LATEST, DecodedLog
from playtally.sources.tables import Tables
from playtally.storage.batches import BATCH
from playtally.storage.scratch import new_workspace_path
from playtally.streaming import kpis, players, sales
from playtally.streaming.event_time import Timing
from playtally.streaming.replay import LogReplay
from playtally.streaming.runner import run_available, running
from playtally.streaming.serving import ServingTable
from playtally.streaming.sinks import CONSOLE_ROWS, ChangeFeed


def financials_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase count and revenue per minute."""
    return _run_to_completion(
        partial(kpis.kpi_feed, "Financials"), _enriched(spark, data_dir)
    )


def distinct_users_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per minute."""
    return _run_to_completion(
        partial(kpis.kpi_feed, "Distinct Users"), _enriched(spark, data_dir)
    )


def revenue_by_country_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per minute and country."""
    return _run_to_completion(
        partial(kpis.kpi_feed, "Revenue by Country"), _enriched(spark, data_dir)
    )


def matches_by_country_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per minute and country."""
    return _run_to_completion(
        partial(kpis.kpi_feed, "Matches by Country"), _enriched(spark, data_dir)
    )


def realtime_kpis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four KPI streams concurrently over the enriched log."""
    workspace = new_workspace_path(spark, "kpis")
    dashboard = kpis.KpiDashboard(_enriched(spark, data_dir), f"{workspace}/kpis")
    run_available(dashboard.flows(), f"{workspace}/checkpoints")
    return dashboard.read()


def raw_to_kpis_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the daily report, enrich the raw log, and run the four KPIs over the result."""
    workspace = new_workspace_path(spark, "system")
    enriched = DecodedLog(f"{workspace}/enriched")
    system = TelemetrySystem(
        spark, Tables(spark, data_dir).raw_log, enriched, workspace
    )
    system.run_all(every=None)
    return system.kpis.read()


def live_topic_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw log into a running dashboard, and return every KPI row it emitted.

    The first third of the log is written before the dashboard starts from the latest offset, so it
    is skipped. Directories simulate the two topics and the trigger interval is short. The
    ``dashboard`` command runs the same five streams indefinitely against broker topics.
    """
    workspace = new_workspace_path(spark, "dashboard")
    replay = LogReplay.in_parts(
        Tables(spark, data_dir).raw_log.read(spark), 3, f"{workspace}/replay"
    )
    batches = iter(replay)
    next(batches, None)
    raw = replay.log.starting_at(spark, LATEST, workspace)
    enriched = DecodedLog(f"{workspace}/enriched")
    system = TelemetrySystem(spark, raw, enriched, workspace, show_rows=CONSOLE_ROWS)
    with running(system.flows, system.checkpoints, "100 milliseconds") as queries:
        for _ in batches:
            for query in queries:
                query.processAllAvailable()
    return system.kpis.changes()


def kpi_upsert_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches into the KPI serving table, restarting the stream for each."""
    workspace = new_workspace_path(spark, "serving")
    records = Tables(spark, data_dir).enriched_log.read(spark)
    replay = LogReplay.in_parts(records, 3, f"{workspace}/replay")
    table = ServingTable(spark, f"{workspace}/table")
    replay.play(table.flow(replay.log.read_stream(spark)))
    return table.read()


def late_data_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute financial KPI updates from each hourly batch, dropping late purchases."""
    workspace = new_workspace_path(spark, "updates")
    replay = LogReplay.hourly(
        Tables(spark, data_dir).enriched_log.read(spark), f"{workspace}/replay"
    )
    window_config = Timing(drop_clocks_ahead=True)
    feed = kpis.kpi_feed(
        "Financials", replay.log.read_stream(spark), f"{workspace}/feed", window_config
    )

    def with_delivery_hour(hour: int) -> ChangeFeed:
        delivery_hour = times.from_unix_seconds(lit(hour)).alias("delivery_hour")
        return replace(
            feed, rows=feed.rows.select(delivery_hour, "*").drop("window_end")
        )

    for hour in replay:
        run_available([with_delivery_hour(hour).flow()], replay.checkpoints)
    return with_delivery_hour(0).changes().drop(BATCH)


def closed_windows_append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive match counts per minute and country as the watermark closes each window."""
    workspace = new_workspace_path(spark, "archive")
    replay = LogReplay.hourly(
        Tables(spark, data_dir).enriched_log.read(spark), f"{workspace}/replay"
    )
    archive = kpis.match_archive(replay.log.read_stream(spark), f"{workspace}/archive")
    replay.play(archive.flow())
    return archive.read()


def active_players_per_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-minute counts of users and of players, which include both sides of a match."""
    return _run_to_completion(players.ActivePlayers, _enriched(spark, data_dir))


def product_sales_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales per product over a 15-minute window that slides every five minutes."""
    return _run_to_completion(sales.product_sales, _enriched(spark, data_dir))


def purchase_burst_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that make five or more purchases within two minutes."""
    return _run_to_completion(
        sales.purchase_bursts, Tables(spark, data_dir).stream("purchase_events")
    )


def player_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the raw log and return both closed and open play sessions."""
    workspace = new_workspace_path(spark, "sessions")
    raw = Tables(spark, data_dir).raw_log.read_stream(spark)
    sessions = players.PlaySessions(raw, f"{workspace}/sessions")
    run_available([sessions.flow()], f"{workspace}/checkpoints")
    return sessions.read().unionByName(sessions.still_open(f"{workspace}/checkpoints"))


def heavy_hitter_players_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that send at least one in 500 raw events, using fixed-size state."""
    return _run_to_completion(
        players.HeavyHitters, Tables(spark, data_dir).raw_log.read_stream(spark)
    )


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).enriched_log.read_stream(spark)


def _run_to_completion(build_view: ViewBuilder, stream: DataFrame) -> DataFrame:
    """Build a new live view, process all available input in one run, and return its contents."""
    workspace = new_workspace_path(stream.sparkSession, "view")
    view = build_view(stream, f"{workspace}/view")
    run_available([view.flow()], f"{workspace}/checkpoints")
    return view.read()

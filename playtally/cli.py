"""The command line: one subcommand per job.

A log is named as kafka:TOPIC, parquet:PATH, decoded:PATH or jsonl:PATH. Streams stop cleanly on
SIGINT or SIGTERM, and go on from their workspace when started again. Any failure gives exit code 1.
"""

from __future__ import annotations

import logging
import os
import signal
import threading
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import SparkSession

from playtally.analytics.daily_users import PAGE_SIZE
from playtally.jobs.daily_report import StoredDailyReport, print_daily_report
from playtally.jobs.erasure import erase_inactive_players
from playtally.jobs.kpi_history import KpiHistory
from playtally.jobs.live_views import ENRICHED_VIEWS, RAW_VIEWS
from playtally.jobs.match_history import MatchHistory
from playtally.jobs.profiles import PlayerProfiles
from playtally.jobs.raw_archive import RawArchive
from playtally.jobs.system import TelemetrySystem
from playtally.plans import catalog
from playtally.sources.logs import (
    EARLIEST,
    LATEST,
    DecodedLog,
    JsonLinesLog,
    KafkaTopic,
    Log,
    ParquetLog,
)
from playtally.sources.tables import Tables
from playtally.streaming import runner
from playtally.streaming.enrichment import (
    Quarantine,
    TypedLandingTable,
    enrichment_flow,
    replay_flow,
)
from playtally.streaming.event_time import Timing
from playtally.streaming.kpis import KpiDashboard
from playtally.streaming.progress import ProgressLogger
from playtally.streaming.resends import ResendDeduplicator
from playtally.streaming.serving import ServingTable
from playtally.streaming.sinks import CONSOLE_ROWS, LiveView

logger = logging.getLogger("playtally")

# Where events are found unless an option or the environment says otherwise.
DEFAULT_SERVERS = "kafka:29092"
DEFAULT_RAW_LOG = "kafka:events-raw"
DEFAULT_ENRICHED_LOG = "kafka:events-enriched"

_FILE_LOG_CLASSES = {
    "parquet": ParquetLog,
    "decoded": DecodedLog,
    "jsonl": JsonLinesLog,
}

_SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.showConsoleProgress": "false",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in a session of its own, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"playtally {args.command}").config(
        map=_SPARK_CONF
    )
    if args.master:
        builder = builder.master(args.master)
    try:
        with builder.getOrCreate() as spark:
            spark.streams.addListener(ProgressLogger())
            args.job(spark, args)
    except Exception:
        logger.exception("%s failed", args.command)
        return 1
    return 0


def daily_report(spark: SparkSession, args: Namespace) -> None:
    """Print distinct users by day, country and platform from the whole raw log."""
    print_daily_report(spark, open_log(args.raw, args), args.rows)


def enrich(spark: SparkSession, args: Namespace) -> None:
    """Stream the raw log into the enriched log, with a quarantine for what cannot be enriched."""
    raw = open_log(args.raw, args).read_stream(spark)
    _run_streams(
        [enrichment_flow(raw, open_log(args.enriched, args), _quarantine(args))], args
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Repair what can be saved of enrichment's quarantine, and add it to the enriched log."""
    enriched = open_log(args.enriched, args)
    beyond_repair = _quarantine(args, "beyond-repair")
    _run_streams([replay_flow(spark, _quarantine(args), enriched, beyond_repair)], args)


def kpis(spark: SparkSession, args: Namespace) -> None:
    """Run the four live KPIs over the enriched log, printing and storing their changed rows."""
    enriched = open_log(args.enriched, args).read_stream(spark)
    _run_streams(
        KpiDashboard(
            enriched, f"{args.workspace}/kpis", _build_window_config(args)
        ).flows(args.rows),
        args,
    )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Run enrichment and the four live KPIs together."""
    with _handle_stop_signals() as stop:
        _build_system(spark, args).run_dashboard(args.every, stop)


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Print the daily report, then run enrichment and the four live KPIs."""
    with _handle_stop_signals() as stop:
        _build_system(spark, args).run_all(args.every, stop)


def land(spark: SparkSession, args: Namespace) -> None:
    """Stream the raw log into an enriched, typed table split by day."""
    raw = open_log(args.raw, args).in_portions(spark).read_stream(spark)
    _run_streams(
        [
            TypedLandingTable(
                raw, args.table, _quarantine(args, "landing-quarantine")
            ).flow()
        ],
        args,
    )


def drop_resends(spark: SparkSession, args: Namespace) -> None:
    """Copy the raw log without the records that clients sent again."""
    raw = open_log(args.raw, args).read_stream(spark)
    kept = open_log(args.kept, args)
    _run_streams(
        [ResendDeduplicator(raw, f"{args.workspace}/resend-chains", kept).flow()], args
    )


def serve_kpis(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of per-minute, per-country KPIs current from the enriched log."""
    enriched = open_log(args.enriched, args).read_stream(spark)
    _run_streams([ServingTable(spark, args.table).flow(enriched, args.lateness)], args)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Keep one or more live views current in the workspace."""
    _run_streams([_build_view(spark, name, args).flow() for name in args.views], args)


def show(spark: SparkSession, args: Namespace) -> None:
    """Print a live view as it stands in the workspace."""
    _build_view(spark, args.view, args).read().show(args.rows, truncate=False)


def refresh_report(spark: SparkSession, args: Namespace) -> None:
    """Merge the raw records that the stored daily report has not seen yet."""
    raw = open_log(args.raw, args).read_stream(spark)
    _run_streams([StoredDailyReport(spark, args.table).flow(raw)], args)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Keep the raw log byte for byte in a table split by day of arrival."""
    _run_streams(
        [
            RawArchive(spark, args.table).flow(
                open_log(args.raw, args).read_stream(spark)
            )
        ],
        args,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of the archive's finished days, and print the folders now unused."""
    stored = RawArchive(spark, args.table)
    stored.compact()
    print(*stored.superseded_paths(), sep="\n")


def extend_matches(spark: SparkSession, args: Namespace) -> None:
    """Keep a copy of the typed match history up to date from the raw log."""
    history = MatchHistory(spark, args.table)
    history.start_from(Tables(spark, args.data).matches)
    _run_streams([history.flow(open_log(args.raw, args).read_stream(spark))], args)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Write the typed history anew, without the ids and devices of long-absent players."""
    erase_inactive_players(
        Tables(spark, args.data), Tables(spark, args.output), args.cutoff
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild some or all days of the stored KPI history."""
    tables = Tables(spark, args.data)
    KpiHistory(spark, args.table).backfill(
        tables.purchases,
        tables.matches,
        tables.country_names,
        args.first_day,
        args.last_day,
    )


def load_profiles(spark: SparkSession, args: Namespace) -> None:
    """Merge the newly arrived history into the stored player profiles."""
    tables = Tables(spark, args.data)
    profiles = PlayerProfiles(spark, args.table)
    profiles.load(tables.inits, tables.matches, tables.purchases, args.through)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    result = catalog()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def open_log(name: str, args: Namespace) -> Log:
    kind, _, location = name.partition(":")
    options = dict(option.split("=", 1) for option in args.source_option)
    if kind == "kafka":
        return KafkaTopic(
            args.servers, location, args.starting_offsets or LATEST, options
        )
    if kind not in _FILE_LOG_CLASSES:
        raise ValueError(
            f"a log's name starts with kafka, {', '.join(_FILE_LOG_CLASSES)}; got {name!r}"
        )
    log = _FILE_LOG_CLASSES[kind](location, options)
    if "every" not in args:
        return log
    return log.starting_at(
        SparkSession.active(), args.starting_offsets or EARLIEST, args.workspace
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="playtally", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(job: Callable, *option_sets: Callable) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        summary = job.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(job=job)
        options.add_argument(
            "--master", default=os.getenv("SPARK_MASTER"), help="Spark master URL"
        )
        for add_options in option_sets:
            add_options(options)
        return options

    command(daily_report, _log_options, _rows_option)
    for job in (enrich, replay):
        command(job, _log_options, _stream_options)
    for job in (kpis, run_all):
        command(job, _log_options, _stream_options, _kpi_options)
    options = command(dashboard, _log_options, _stream_options, _kpi_options)
    options.set_defaults(starting_offsets=LATEST)
    for job in (land, archive, refresh_report):
        command(job, _log_options, _stream_options, _table_option)
    command(compact, _table_option)
    command(extend_matches, _log_options, _stream_options, _data_option, _table_option)

    options = command(serve_kpis, _log_options, _stream_options, _table_option)
    options.add_argument(
        "--lateness", help="how long a minute can be corrected; default: for ever"
    )

    options = command(erase, _data_option)
    options.add_argument(
        "--output", required=True, metavar="PATH", help="a new data folder"
    )
    options.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        required=True,
        help="UTC time since which a player must have been heard of to stay",
    )

    options = command(drop_resends, _log_options, _stream_options)
    options.add_argument(
        "--kept", required=True, metavar="LOG", help="the log to write"
    )

    views = sorted(RAW_VIEWS | ENRICHED_VIEWS)
    command(watch, _log_options, _stream_options).add_argument(
        "views", nargs="+", choices=views
    )
    options = command(show, _log_options, _workspace_option, _rows_option)
    options.add_argument("view", choices=views)

    options = command(backfill, _data_option, _table_option)
    options.add_argument("--first-day", type=date.fromisoformat)
    options.add_argument("--last-day", type=date.fromisoformat)

    options = command(load_profiles, _data_option, _table_option)
    options.add_argument(
        "--through",
        type=datetime.fromisoformat,
        required=True,
        help="UTC time up to which all arrivals are in the tables",
    )

    options = command(query, _data_option, _rows_option)
    summaries = (
        f"  {name:33}{it.__doc__.splitlines()[0]}" for name, it in catalog().items()
    )
    options.epilog = "\n".join(["queries:", *sorted(summaries)])
    options.formatter_class = RawDescriptionHelpFormatter
    options.add_argument("name", choices=catalog(), metavar="NAME")
    options.add_argument(
        "--output", metavar="PATH", help="write a new Parquet table, do not print"
    )
    return parser


def _log_options(options: ArgumentParser) -> None:
    options.add_argument("--raw", default=DEFAULT_RAW_LOG, metavar="LOG")
    options.add_argument("--enriched", default=DEFAULT_ENRICHED_LOG, metavar="LOG")
    options.add_argument(
        "--servers", default=os.getenv("KAFKA_BOOTSTRAP_SERVERS", DEFAULT_SERVERS)
    )
    options.add_argument(
        "--starting-offsets",
        help="where a new stream starts: latest for topics and the dashboard, else earliest",
    )
    options.add_argument(
        "--source-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option for Spark's reader, such as maxFilesPerTrigger or minPartitions",
    )


def _workspace_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--workspace",
        required=True,
        metavar="PATH",
        help="shared folder for progress and state",
    )


def _rows_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--rows", type=int, default=PAGE_SIZE, help="how many rows to print"
    )


def _stream_options(options: ArgumentParser) -> None:
    _workspace_option(options)
    options.add_argument(
        "--every", default=runner.EVERY_MINUTE, help="time between triggers"
    )
    options.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="process what has arrived, then stop",
    )


def _kpi_options(options: ArgumentParser) -> None:
    options.add_argument("--window", default=Timing.window)
    options.add_argument("--lateness", default=Timing.lateness)
    options.add_argument(
        "--rows", type=int, default=CONSOLE_ROWS, help="changed rows to print"
    )


def _table_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--table", required=True, metavar="PATH", help="the table to maintain"
    )


def _data_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--data", required=True, metavar="PATH", help="a telemetry data folder"
    )


def _build_window_config(args: Namespace) -> Timing:
    return Timing(args.window, args.lateness)


def _quarantine(args: Namespace, name: str = "quarantine") -> Quarantine:
    return Quarantine(f"{args.workspace}/{name}")


def _build_view(spark: SparkSession, name: str, args: Namespace) -> LiveView:
    log, views = (
        (args.raw, RAW_VIEWS) if name in RAW_VIEWS else (args.enriched, ENRICHED_VIEWS)
    )
    return views[name](
        open_log(log, args).read_stream(spark), f"{args.workspace}/{name}"
    )


def _build_system(spark: SparkSession, args: Namespace) -> TelemetrySystem:
    raw = open_log(args.raw, args)
    enriched = open_log(args.enriched, args)
    return TelemetrySystem(
        spark, raw, enriched, args.workspace, _build_window_config(args), args.rows
    )


def _run_streams(flows: Sequence[runner.Flow], args: Namespace) -> None:
    with _handle_stop_signals() as stop:
        runner.run(flows, f"{args.workspace}/checkpoints", args.every, stop)


@contextmanager
def _handle_stop_signals() -> Iterator[threading.Event]:
    stop = threading.Event()
    numbers = (signal.SIGINT, signal.SIGTERM)
    previous = {
        number: signal.signal(number, lambda *_: stop.set()) for number in numbers
    }
    try:
        yield stop
    finally:
        for number, handler in previous.items():
            signal.signal(number, handler)

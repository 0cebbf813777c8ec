"""End-to-end pipeline from raw log to enriched log to live KPIs, plus the daily report."""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession

from playtally.jobs.daily_report import print_daily_report
from playtally.sources.logs import Log
from playtally.streaming import runner
from playtally.streaming.enrichment import Quarantine, enrichment_flow
from playtally.streaming.event_time import Timing
from playtally.streaming.kpis import KpiDashboard


class TelemetrySystem:
    """Orchestrates the jobs that use the raw and enriched logs.

    Checkpoints, quarantined records and KPI rows are stored under ``workspace``. The KPI streams
    also print up to ``show_rows`` changed rows. A backlog is processed as a single batch, so none
    of it is treated as late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: Log,
        enriched: Log,
        workspace: str,
        window_config: Timing = Timing(),
        show_rows: int = 0,
    ):
        self._spark = spark
        self._raw = raw
        self.checkpoints = f"{workspace}/checkpoints"
        self.quarantine = Quarantine(f"{workspace}/quarantine")
        enrichment = enrichment_flow(raw.read_stream(spark), enriched, self.quarantine)
        self.kpis = KpiDashboard(
            enriched.read_stream(spark), f"{workspace}/kpis", window_config
        )
        self.flows = [enrichment, *self.kpis.flows(show_rows)]

    def run_all(
        self, every: str | None, stop_event: threading.Event | None = None
    ) -> None:
        """Print the daily report from the raw log, then run the streams."""
        print_daily_report(self._spark, self._raw)
        self.run_dashboard(every, stop_event)

    def run_dashboard(
        self, every: str | None, stop_event: threading.Event | None = None
    ) -> None:
        """Run the enrichment and KPI streams until stopped, or until one of them fails.

        Without a trigger interval (``every``), they only process the backlog. Enrichment always
        catches up first, because a topic exposes partially written batches to its consumers.
        """
        enrichment, *kpi_flows = self.flows
        runner.run([enrichment], self.checkpoints, None, stop_event)
        runner.run(
            self.flows if every else kpi_flows, self.checkpoints, every, stop_event
        )

"""Streaming KPI aggregations over the enriched log.

Each KPI is a function of log records and returns the same rows in batch and streaming mode, provided
no data is late. A KPI's watermark advances only on the events that the KPI aggregates.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, hll_sketch_agg, hll_sketch_estimate, lit

from playtally.functions import money
from playtally.functions.sketch_keys import sketch_key
from playtally.operators.decode import unified_events
from playtally.operators.history import union_by_name
from playtally.schemas import MATCH, PURCHASE
from playtally.storage.batches import BATCH
from playtally.streaming.event_time import Timing, with_window_bounds
from playtally.streaming.runner import Flow, slugify
from playtally.streaming.sinks import Archive, ChangeFeed, console_sink

# 2**12 HyperLogLog registers: a standard error of 1.6% from at most 4 kB of state per window.
_USER_SKETCH_PRECISION = 12


def financials(records: DataFrame, config: Timing = Timing()) -> DataFrame:
    """Return the purchase count and revenue per window."""
    purchases = config.stamp(unified_events(records, PURCHASE))
    totals = count("*").alias("total_purchases"), money.revenue().alias("total_revenue")
    return with_window_bounds(purchases.groupBy(config.tumble()).agg(*totals))


def distinct_users(records: DataFrame, config: Timing = Timing()) -> DataFrame:
    """Return the approximate distinct count of ``user-id`` per window, across all event types.

    Match events have no ``user-id``, so a window containing only matches reports 0.
    """
    events = config.stamp(unified_events(records))
    users = hll_sketch_estimate(
        hll_sketch_agg(sketch_key("user_id"), _USER_SKETCH_PRECISION)
    )
    return with_window_bounds(
        events.groupBy(config.tumble()).agg(users.alias("distinct_users"))
    )


def revenue_by_country(records: DataFrame, config: Timing = Timing()) -> DataFrame:
    """Return the revenue per window and country."""
    purchases = config.stamp(unified_events(records, PURCHASE))
    by_country = purchases.groupBy(config.tumble(), "country")
    return with_window_bounds(by_country.agg(money.revenue().alias("country_revenue")))


def matches_by_country(records: DataFrame, config: Timing = Timing()) -> DataFrame:
    """Return the match count per window and country."""
    matches = config.stamp(unified_events(records, MATCH))
    by_country = matches.groupBy(config.tumble(), "country")
    return with_window_bounds(by_country.agg(count("*").alias("total_matches")))


KPIS = {
    "Financials": financials,
    "Distinct Users": distinct_users,
    "Revenue by Country": revenue_by_country,
    "Matches by Country": matches_by_country,
}

_KEYS = ("window_start", "window_end", "country")
_COLUMN_RENAMES = {
    "total_purchases": "total",
    "total_matches": "total",
    "total_revenue": "revenue",
    "country_revenue": "revenue",
}
_DASHBOARD_COLUMNS = ("kpi", *_KEYS, "total", "revenue", "distinct_users")


def kpi_feed(
    name: str, records: DataFrame, path: str, config: Timing = Timing()
) -> ChangeFeed:
    """Build a change feed for one of the ``KPIS``, storing the rows updated by each trigger."""
    kpi_df = KPIS[name](records, config)
    return ChangeFeed(
        name, kpi_df, [key for key in _KEYS if key in kpi_df.columns], path
    )


def match_archive(records: DataFrame, path: str) -> Archive:
    """Build an archive of match counts per minute and country, written as each window is finalized."""
    match_counts = matches_by_country(records, Timing(drop_clocks_ahead=True))
    return Archive("Match Archive", match_counts, path)


class KpiDashboard:
    """The four KPIs over one stream of records, each stored as a change feed under ``path``."""

    def __init__(self, records: DataFrame, path: str, config: Timing = Timing()):
        self._feeds = [
            kpi_feed(name, records, f"{path}/{slugify(name)}", config) for name in KPIS
        ]

    def flows(self, show_rows: int = 0) -> list[Flow]:
        """Return one flow per KPI, named after it. Each prints up to ``show_rows`` updated rows."""
        flows = [feed.flow() for feed in self._feeds]
        if show_rows:
            return [
                replace(flow, sink=console_sink(flow.name, flow.sink, show_rows))
                for flow in flows
            ]
        return flows

    def read(self) -> DataFrame:
        """Return the latest rows of all KPIs; columns that do not apply to a ``kpi`` are null."""
        kpi_dfs = (_normalize_kpi_rows(feed.read(), feed.name) for feed in self._feeds)
        return union_by_name(*kpi_dfs).select(*_DASHBOARD_COLUMNS)

    def changes(self) -> DataFrame:
        """Return the full change history of all KPIs, with the ``batch`` that emitted each row."""
        kpi_dfs = (
            _normalize_kpi_rows(feed.changes(), feed.name) for feed in self._feeds
        )
        return union_by_name(*kpi_dfs).select(BATCH, *_DASHBOARD_COLUMNS)


def _normalize_kpi_rows(df: DataFrame, name: str) -> DataFrame:
    return df.withColumnsRenamed(_COLUMN_RENAMES).withColumn("kpi", lit(name))

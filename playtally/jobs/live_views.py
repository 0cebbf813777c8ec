"""Registry of live views. Each builder takes a stream of log records and a dedicated directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from playtally.operators.decode import typed_purchases
from playtally.streaming import kpis, players, sales
from playtally.streaming.buyer_context import BuyerContext
from playtally.streaming.ingest import LineStats
from playtally.streaming.sinks import LiveView

ViewBuilder = Callable[[DataFrame, str], LiveView]

# Purchases from offline clients arrive hours late and must still count toward burst detection.
_BURST_WATERMARK_DELAY = "1 day"


def _build_purchase_bursts_view(records: DataFrame, path: str) -> LiveView:
    return sales.purchase_bursts(
        typed_purchases(records), path, lateness=_BURST_WATERMARK_DELAY
    )


RAW_VIEWS: dict[str, ViewBuilder] = {
    "buyer-context": BuyerContext,
    "heavy-hitters": players.HeavyHitters,
    "line-tally": LineStats,
    "play-sessions": players.PlaySessions,
    "purchase-bursts": _build_purchase_bursts_view,
}

ENRICHED_VIEWS: dict[str, ViewBuilder] = {
    "active-players": players.ActivePlayers,
    "match-archive": kpis.match_archive,
    "product-sales": sales.product_sales,
}

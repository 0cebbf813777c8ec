"""Read the tables in a telemetry data directory using their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.files import read_file_stream
from playtally.sources.logs import ParquetLog

_COMMON_COLUMNS_DDL = (
    "record_id bigint, arrived_at timestamp_ntz, event_time timestamp_ntz"
)
_POSTMATCH_DDL = (
    "struct<coin_balance_after_match: bigint, level_after_match: bigint,"
    " device: string, platform: string>"
)

TABLE_SCHEMAS = {
    "init_events": f"{_COMMON_COLUMNS_DDL}, user_id string, country string, platform string",
    "match_events": (
        f"{_COMMON_COLUMNS_DDL}, country string, user_a string, user_b string,"
        f" user_a_info {_POSTMATCH_DDL}, user_b_info {_POSTMATCH_DDL},"
        " winner string, game_tier bigint, duration bigint"
    ),
    "purchase_events": (
        f"{_COMMON_COLUMNS_DDL}, user_id string, country string, product_id string, purchase_value double"
    ),
    "country_names": "country_code string, country_name string",
}


@dataclass(frozen=True)
class Tables:
    """Source tables, each stored as a ``<name>.parquet`` file or directory under ``folder``.

    The two logs contain payloads. The three event tables contain typed historical events that are
    neither validated nor enriched. They are loaded at-least-once, so rows sharing a ``record_id``
    are duplicates. All columns except ``record_id`` and ``arrived_at`` are nullable.
    """

    spark: SparkSession
    folder: str

    @property
    def raw_log(self) -> ParquetLog:
        return ParquetLog(self.path("raw_log"))

    @property
    def enriched_log(self) -> ParquetLog:
        return ParquetLog(self.path("enriched_log"))

    @property
    def inits(self) -> DataFrame:
        return self._read("init_events")

    @property
    def matches(self) -> DataFrame:
        return self._read("match_events")

    @property
    def purchases(self) -> DataFrame:
        return self._read("purchase_events")

    @property
    def country_names(self) -> DataFrame:
        return self._read("country_names")

    def stream(self, table_name: str) -> DataFrame:
        """Read a typed table as a stream."""
        return read_file_stream(
            self.spark, self.path(table_name), "parquet", TABLE_SCHEMAS[table_name]
        )

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

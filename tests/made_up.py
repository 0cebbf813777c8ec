"""Test data builders. All players, events and corrupted payloads here are synthetic."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playtally.sources.logs import RECORD_SCHEMA

EPOCH = datetime(1970, 1, 1)
NOON = datetime(2025, 3, 17, 12)
NAN, INF = float("nan"), float("inf")

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_LONG = pa.int64()
_LOG_FIELDS = {
    "record_id": _LONG,
    "partition_no": pa.int32(),
    "arrived_at": _TIME,
    "payload": pa.binary(),
}
_COMMON_FIELDS = {"record_id": _LONG, "arrived_at": _TIME, "event_time": _TIME}
_POSTMATCH_TYPE = pa.struct(
    {
        "coin_balance_after_match": _LONG,
        "level_after_match": _LONG,
        "device": _TEXT,
        "platform": _TEXT,
    }
)
_SCHEMAS = {
    "raw_log": _LOG_FIELDS,
    "enriched_log": _LOG_FIELDS,
    "init_events": {
        **_COMMON_FIELDS,
        "user_id": _TEXT,
        "country": _TEXT,
        "platform": _TEXT,
    },
    "match_events": {
        **_COMMON_FIELDS,
        "country": _TEXT,
        "user_a": _TEXT,
        "user_b": _TEXT,
        "user_a_info": _POSTMATCH_TYPE,
        "user_b_info": _POSTMATCH_TYPE,
        "winner": _TEXT,
        "game_tier": _LONG,
        "duration": _LONG,
    },
    "purchase_events": {
        **_COMMON_FIELDS,
        "user_id": _TEXT,
        "country": _TEXT,
        "product_id": _TEXT,
        "purchase_value": pa.float64(),
    },
    "country_names": {"country_code": _TEXT, "country_name": _TEXT},
}


def timestamp_at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def to_unix_seconds(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(seconds=1)


def make_init_event(seconds: int, user: str = "1", **overrides) -> dict:
    return _make_event(
        "init", seconds, {"user-id": user, "platform": "ios", **overrides}
    )


def purchase(seconds: int, value: float = 1.0, user: str = "1", **overrides) -> dict:
    fields = {
        "user-id": user,
        "product-id": "gems",
        "purchase_value": value,
        **overrides,
    }
    return _make_event("in-app-purchase", seconds, fields)


def match(seconds: int, user_a: str = "1", user_b: str = "2", **overrides) -> dict:
    return _make_event(
        "match", seconds, {"user-a": user_a, "user-b": user_b, **overrides}
    )


def _make_event(event_type: str, seconds: int, fields: dict) -> dict:
    return {
        "event-type": event_type,
        "time": to_unix_seconds(timestamp_at(seconds)),
        "country": "US",
        **fields,
    }


def as_payload(value: dict | str | bytes | None) -> bytes | None:
    value = json.dumps(value) if isinstance(value, dict) else value
    return value.encode() if isinstance(value, str) else value


def make_log_rows(
    payloads, arrived_at: datetime = timestamp_at(3600), first_id: int = 0
) -> list[dict]:
    return [
        {
            "record_id": record_id,
            "partition_no": 0,
            "arrived_at": arrived_at,
            "payload": as_payload(payload),
        }
        for record_id, payload in enumerate(payloads, first_id)
    ]


def records(spark: SparkSession, payloads) -> DataFrame:
    return spark.createDataFrame(
        _table("raw_log", make_log_rows(payloads)), RECORD_SCHEMA
    )


class LogInputFolder:
    """An input directory to which tests append batches of log records as Parquet files."""

    def __init__(self, directory: Path):
        directory.mkdir()
        self.path = str(directory)
        self._count = 0

    def deliver(self, *payloads, arrived_at: datetime = timestamp_at(3600)) -> None:
        rows = make_log_rows(payloads, arrived_at, self._count)
        file_path = f"{self.path}/{self._count}.parquet"
        pq.write_table(_table("raw_log", rows), file_path)
        # The streaming file source orders files by modification time, so each must be unique.
        os.utime(file_path, (0, to_unix_seconds(NOON) + self._count))
        self._count += len(rows)


def write_test_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all test tables as Parquet and return the directory. Unspecified tables are empty."""
    for name in _SCHEMAS:
        pq.write_table(_table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(_SCHEMAS[name]))


_USERS = ["0"] * 8 + [None, "", " 7", "7", "Zoë", "zoë", "￮", "😀", *"abcdefgh"]
_COUNTRIES = ["US", "US", "BR", "Brazil", "us", " BR ", "ZZ", "", None]
_PLATFORMS = ["ios", "ios", "IOS", "web", "großbild", "télé", " web", "", None]
_PRODUCTS = ["gems", "gems", "Gems", "coins", "épée", "skin", "pass", "", None]
_AMOUNTS = [0.99, 0.99, 4.5, 0.125, -0.125, 0.0, -0.0, -20.0, 1e9, NAN, INF, None]
_GAPS = [0, 0, 1, 59, 60, 61, 120, 300, 301, 600, 601, 1800, 1801, 3600]


def generate_edge_case_tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    """Generate low-cardinality tables with many ties, boundary values, duplicates, nulls and a hot key."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_user_id() -> str | None:
        return choice(_USERS) if rng.random() < 0.8 else f"rare-{rng.randrange(60)}"

    def generate_postmatch_info() -> dict | None:
        values = {
            "coin_balance_after_match": choice([0, 50, 70, -5, 4 * 10**15, None]),
            "level_after_match": choice([0, 1, 4, 5, 9, 10, 25, 49, -1, 2**62, None]),
            "device": choice(["phone", None]),
            "platform": choice(_PLATFORMS),
        }
        return choice([values, values, values, dict.fromkeys(values), None])

    def generate_init_fields() -> dict:
        return {"user_id": generate_user_id(), "platform": choice(_PLATFORMS)}

    def generate_match_fields() -> dict:
        repeat_pair = rng.sample(["", "a", "b", "Zoë", "😀"], 2)
        user_a, user_b = choice(
            [(generate_user_id(), generate_user_id())] * 10
            + [("booster", "victim"), repeat_pair, repeat_pair]
        )
        winner = choice([user_a] * 4 + [user_b] * 4 + ["draw", None])
        return {
            "user_a": user_a,
            "user_b": user_b,
            "user_a_info": generate_postmatch_info(),
            "user_b_info": generate_postmatch_info(),
            "winner": user_a if user_a == "booster" else winner,
            "game_tier": choice([1, 1, 2, 99, None]),
            "duration": choice(
                [1, 59, 60, 300, 3600, 86400, 86401, 0, -5, 2**62, None]
            ),
        }

    def generate_purchase_fields() -> dict:
        return {
            "user_id": generate_user_id(),
            "product_id": choice(_PRODUCTS),
            "purchase_value": choice(_AMOUNTS),
        }

    return {
        "init_events": _generate_event_history(rng, size, generate_init_fields),
        "match_events": _generate_event_history(rng, size, generate_match_fields),
        "purchase_events": _generate_event_history(rng, size, generate_purchase_fields),
        "raw_log": _generate_raw_log(rng, size, days=3),
        "enriched_log": _generate_raw_log(rng, size, days=1),
        "country_names": [
            {"country_code": "US", "country_name": "United States"},
            {"country_code": "BR", "country_name": "Brazil"},
        ],
    }


def _generate_event_history(
    rng: random.Random, size: int, generate_fields
) -> list[dict]:
    rows = []
    for record_id in rng.sample(range(-size, size), size):
        day = rng.choice([0, 0, 0, 1, 3, 6, 7, 14, 20, 21, 29, 30, 34])
        base_time = datetime(2025, 2, 3, 2) + timedelta(
            days=day, seconds=rng.choice(_GAPS)
        )
        arrived_at = base_time + timedelta(
            seconds=rng.choice([0, 0.25, 60, 60.5, -60, -60.5, 90000])
        )
        invalid_times = [
            None,
            EPOCH,
            EPOCH - timedelta(seconds=1),
            datetime(2035, 1, 1),
        ]
        event_time = rng.choice(
            [base_time] * 30 + [base_time + timedelta(seconds=0.5)] + invalid_times
        )
        event = {
            "event_time": event_time,
            "country": rng.choice(_COUNTRIES),
            **generate_fields(),
        }
        if rows and rng.random() < 0.05:
            event = rng.choice(rows)
        row = {**event, "record_id": record_id, "arrived_at": arrived_at}
        rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def _generate_raw_log(rng: random.Random, size: int, days: int) -> list[dict]:
    choice, rows = rng.choice, []
    for record_id in rng.sample(range(10 * size), size):
        arrival_seconds = 86400 * rng.randrange(days) + choice(_GAPS) + choice(_GAPS)
        payload = (
            choice(rows)["payload"]
            if rows and rng.random() < 0.2
            else _generate_payload(rng, arrival_seconds)
        )
        row = make_log_rows(
            [payload], timestamp_at(arrival_seconds + choice([0, 0, 0.5])), record_id
        )[0]
        rows.append({**row, "partition_no": rng.randrange(3)})
    return rows


def _generate_payload(rng: random.Random, arrival_seconds: int) -> str | bytes | None:
    choice = rng.choice
    seconds = arrival_seconds + choice(
        [0, 0, 0, -1, -60, -120, -1800, -4000, 60, 61, 10**8]
    )
    postmatch_info = {
        "coin-balance-after-match": choice([5, -5]),
        "device": "phone",
        "platform": choice(_PLATFORMS),
    }
    event = choice(
        [
            make_init_event(seconds, choice([*_USERS, 7]), platform=choice(_PLATFORMS)),
            purchase(seconds, choice(_AMOUNTS), choice(_USERS))
            | {"product-id": choice(_PRODUCTS)},
            match(seconds, choice(_USERS), choice(_USERS))
            | {
                "user-a-postmatch-info": postmatch_info,
                "game-tier": choice([0, 1, 4, 5]),
            },
        ]
    )
    event["country"] = choice(_COUNTRIES)
    if rng.random() < 0.3:
        edge_case_values = [
            None,
            True,
            0,
            -1,
            1.0,
            10**13,
            10**30,
            NAN,
            "NaN",
            "12",
            ["platform"],
            {"a": [1]},
        ]
        event[choice([*event, "user-b-postmatch-info", "Time"])] = choice(
            edge_case_values
        )
    text = json.dumps(
        event, ensure_ascii=choice([True, False]), indent=choice([None, None, 1])
    )
    with_duplicate_keys = '{"time": 5, "country": [], ' + text[1:]
    escaped = text.replace("-type", "\\u002dtype").replace('"in', '"\\u0069n')
    malformed_payloads = [
        text[:-9],
        text + " x",
        f"[{text}]",
        "null",
        "",
        None,
        b'{"a":"\xfc"}',
    ]
    return choice(
        [text] * 8 + [with_duplicate_keys, escaped, choice(malformed_payloads)]
    )

import json

from playtally.quality.drift import schema_drift
from playtally.quality.validation import find_violations
from playtally.schemas import EMITTED_CONTRACT
from tests.compare import assert_same_rows
from tests.made_up import NAN, records

POSTMATCH_INFO = {
    "coin-balance-after-match": 0,
    "level-after-match": 3,
    "device": "pad",
    "platform": "ios",
}
INIT_EVENT = {
    "event-type": "init",
    "time": 0,
    "user-id": 7,
    "country": "US",
    "platform": "ios",
}
PURCHASE_EVENT = {
    "event-type": "in-app-purchase",
    "time": 1,
    "user-id": "u",
    "product-id": "gems",
    "purchase_value": 0,
}
MATCH_EVENT = {
    "event-type": "match",
    "time": 1,
    "user-a": "a",
    "user-b": "b",
    "user-a-postmatch-info": POSTMATCH_INFO,
    "winner": "c",
    "game-tier": 5,
    "duration": 0,
}
A_INFO = "user-a-postmatch-info"
B_INFO = "user-b-postmatch-info"

# Synthetic events, each paired with its expected violations.
VALIDATION_CASES = [
    (INIT_EVENT, []),
    (PURCHASE_EVENT, []),
    (MATCH_EVENT, []),
    ("not an event", []),
    (INIT_EVENT | {"time": 10**400, "user-id": "😀" * 50}, []),
    (PURCHASE_EVENT | {"purchase_value": NAN}, []),
    ('{"time":"x",' + json.dumps(INIT_EVENT)[1:], []),
    ({}, [("event-type", "enum")]),
    (INIT_EVENT | {"event-type": "Init", "time": -1}, [("event-type", "enum")]),
    (
        INIT_EVENT | {"time": 1.0, "country": None},
        [("time", "type"), ("country", "type")],
    ),
    (
        INIT_EVENT | {"time": -(10**400), "user-id": -1},
        [("time", "range"), ("user-id", "range")],
    ),
    (
        INIT_EVENT | {"user-id": "x" * 51, "platform": ""},
        [("user-id", "length"), ("platform", "length")],
    ),
    (INIT_EVENT | {"user-id": True, "": None}, [("user-id", "type"), ("", "extra")]),
    (INIT_EVENT | {A_INFO: {"x": 1}}, [(A_INFO, "extra")]),
    (PURCHASE_EVENT | {"purchase_value": "NaN"}, [("purchase_value", "type")]),
    (PURCHASE_EVENT | {"purchase_value": -0.01}, [("purchase_value", "range")]),
    (
        MATCH_EVENT | {"game-tier": 4, "country": "US"},
        [("game-tier", "range"), ("country", "extra")],
    ),
    (MATCH_EVENT | {"user-a": 7, B_INFO: None}, [("user-a", "type"), (B_INFO, "type")]),
    (MATCH_EVENT | {A_INFO: "{}"}, [(A_INFO, "type")]),
    (
        MATCH_EVENT | {B_INFO: {}},
        [(f"{B_INFO}.{key}", "missing") for key in POSTMATCH_INFO],
    ),
    (
        MATCH_EVENT | {B_INFO: POSTMATCH_INFO | {"platform": "cloud-stream"}},
        [(f"{B_INFO}.platform", "length")],
    ),
    (
        MATCH_EVENT | {A_INFO: POSTMATCH_INFO | {"x": 1}, f"{A_INFO}.x": 1},
        [(f"{A_INFO}.x", "extra")],
    ),
    (
        {key: MATCH_EVENT[key] for key in MATCH_EVENT if key != A_INFO},
        [(A_INFO, "missing")],
    ),
]


def test_reports_violations_of_documented_rules(spark):
    violations_df = find_violations(
        records(spark, [payload for payload, _ in VALIDATION_CASES])
    )
    expected = [
        (record_id, *violation)
        for record_id, (_, violations) in enumerate(VALIDATION_CASES)
        for violation in violations
    ]
    assert_same_rows(violations_df.select("record_id", "field", "rule"), expected)


def test_emitted_contract_allows_any_country_and_low_tiers(spark):
    events = [
        MATCH_EVENT | {"game-tier": 1, "country": []},
        PURCHASE_EVENT | {"country": None},
    ]
    violations_df = find_violations(
        records(spark, [*events, MATCH_EVENT | {"game-tier": 0}]), EMITTED_CONTRACT
    )
    assert_same_rows(violations_df, [(2, "match", "game-tier", "range")])


def test_drift_counts_each_field_once_per_event(spark):
    nested_payload = '{"a":{"b":"x","b":NaN,"c":{"deep":1}},"a.b":2}'
    events = [nested_payload, "{}", '{"a":[{"b":1}]}', '{"a":null}']
    field_stats_df = schema_drift(records(spark, events))
    field_stats_df = field_stats_df.select("field", "json_type", "event_count", "share")
    assert_same_rows(
        field_stats_df,
        [
            ("a", "object", 1, 0.25),
            ("a", "array", 1, 0.25),
            ("a", "null", 1, 0.25),
            ("a.b", "number", 1, 0.25),
            ("a.c", "object", 1, 0.25),
        ],
    )

"""Tests that decoding and enrichment match Python's json module on arbitrary payloads."""

import json
import time
from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from playtally.functions import json_values as js
from playtally.operators.decode import (
    decode_events,
    decode_events_of_type,
    with_event_time,
)
from playtally.operators.enrich import (
    enrich_payloads,
    enrich_to_columns,
    enriched_values,
)
from playtally.schemas import FULL_SCHEMA, POSTMATCH_SCHEMA, UNIFIED_SCHEMA, Kind
from tests import by_hand
from tests.compare import assert_same_rows
from tests.made_up import as_payload, records

# Synthetic payloads, many of them intentionally malformed.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "not json",
    "5",
    "null",
    "NaN",
    '"ping"',
    "[]",
    '[{"event-type":"init","time":1}]',
    "{}",
    ' \n{"event-type" : "init" ,\r\n "time" : 1}\t',
    b'{"platform":"Br\xfcn"}',
    b'\xef\xbb\xbf{"time":1}',
    b'{"platform":"\xed\xa0\x80"}',
    '{"time":1}'.encode("utf-16-le"),
    "{'time':1}",
    '{"time":1,}',
    '{"time":01}',
    '{"time":1} trailing',
    '{"time":1}{"time":2}',
    '{"time":1},{"time":2}',
    '{"time":1},{"end":""}]}',
    '{"time":1}]}',
    '{"platform":"cut\\q}',
    '{"platform":"cut\n}',
    '{"platform":"tab\there"}',
    '{"platform":{"a":tru},"time":1}',
    '{"Event-Type":"init","Time":1}',
    '{" time":1,"end":"","corrupt":"x"}',
    '{"event\\u002dtype":"\\u0069nit","time":1}',
    '{"event-type":"init","event-type":"match","time":1}',
    '{"time":1,"time":"2"}',
    '{"time":"2","time":1}',
    '{"time":1,"time":null}',
    '{"time":1,"time":{"a":{"b":1,"b":2},"platform":"inner"},"user-id":"u"}',
    '{"time":"1733800000"}',
    '{"time":1733800000.0}',
    '{"time":17338e5}',
    '{"time":-0}',
    '{"time":9223372036854775807}',
    '{"time":9223372036854775808}',
    '{"time":1' + "0" * 60 + "}",
    '{"time":true,"purchase_value":true}',
    '{"purchase_value":"9.99"}',
    '{"purchase_value":5}',
    '{"purchase_value":0.1234567890123456789012}',
    '{"purchase_value":NaN}',
    '{"purchase_value":"NaN"}',
    '{"purchase_value":-Infinity}',
    '{"purchase_value":1e999}',
    '{"x":+INF}',
    '{"x":["\\"",-INF]}',
    "+Infinity",
    '{"x":"+INF \\" -INF","y":[Infinity,1e+5],"time":1}',
    '{"user-id":"u","time":1' + "0" * 1100 + "}",
    '{"user-a-postmatch-info":{"device":"d","level-after-match":1' + "0" * 1100 + "}}",
    '{"user-id":7,"country":true,"platform":{"os": "tv", "n": [1, NaN, "NaN"]}}',
    '{"user-id":NaN,"product-id":"\\"NaN\\""}',
    '{"user-id":" padded ","product-id":""}',
    '{"user-id":"say \\"hi\\" now","product-id":"\\u0022 x \\\\u0022 \\\\\\u0022 \\\\"}',
    '{"user-id":"\\ud83c\\udfb2 \\u0000 \\/ [x]","platform":"straße ǆ ﬁ"}',
    '{"platform":"ios","country":"US"}',
    '{"country":"us"}',
    '{"country":"JP","platform":5}',
    '{"country":null,"platform":null}',
    '{"country":["US"]}',
    '{"country":{"code":"US"},"country":"PT"}',
    '{"country":"{not an object}"}',
    '{"experiment":{"platform":"web","country":"US"},"n":null}',
    '{"user-a-postmatch-info":{"platform":"web","country":"US","x":{"platform":"deep"}}}',
    '{"user-a-postmatch-info":{"platform":1,"platform":"web","level-after-match":"max"}}',
    '{"user-a-postmatch-info":{"device":"x"},"user-a-postmatch-info":"hidden"}',
    '{"user-a-postmatch-info":{}}',
    '{"user-a-postmatch-info":"{\\"device\\":\\"x\\"}"}',
    '{"user-b-postmatch-info":null,"country":[]}',
    '{"user-b-postmatch-info":7}',
    '{"user-b-postmatch-info":NaN}',
    '{"user-b-postmatch-info":false}',
    '{"user-b-postmatch-info":"my platform"}',
    '{"user-b-postmatch-info":"Platform"}',
    '{"user-b-postmatch-info":[]}',
    '{"user-b-postmatch-info":[null,"platform"]}',
    '{"user-b-postmatch-info":[null,["platform"],"my platform"]}',
]

_WORDS = st.sampled_from(
    ["init", "match", "US", "ios", "platform", "NaN", "null", "7", "\\u0022"]
)
_TEXTS = _WORDS | st.text('ab "\\{}[]:,/\nßé😀', max_size=6)
_KEYS = (
    st.sampled_from([field.key for field in FULL_SCHEMA + POSTMATCH_SCHEMA]) | _TEXTS
)
_NUMBERS = st.integers(-(10**20), 10**20) | st.sampled_from(
    [0.5, -2.25, 10.0, float("nan")]
)
_VALUES = st.recursive(
    st.none() | st.booleans() | _NUMBERS | _TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_KEYS, children, max_size=4),
    max_leaves=6,
)


@st.composite
def _random_payloads(draw) -> str:
    dump_options = {
        "ensure_ascii": draw(st.booleans()),
        "indent": draw(st.sampled_from([None, 1])),
    }
    members = draw(st.lists(st.tuples(_KEYS, _VALUES), max_size=8))
    pairs = (
        f"{json.dumps(key, **dump_options)}:{json.dumps(value, **dump_options)}"
        for key, value in members
    )
    text = "{" + ",".join(pairs) + "}"
    drop_index = draw(st.integers(0, 5 * len(text)))
    return text[:drop_index] + text[drop_index + 1 :] if "\\ud" not in text else text


@pytest.fixture(scope="module")
def payloads() -> list[bytes | None]:
    """Return edge-case and random payloads, collected up front so Spark processes them in one job."""
    generated = []

    @settings(
        max_examples=1000, derandomize=True, suppress_health_check=list(HealthCheck)
    )
    @given(_random_payloads())
    def collect_payloads(payload):
        generated.append(payload)

    collect_payloads()
    return [as_payload(payload) for payload in EDGE_CASE_PAYLOADS + generated]


def extract_typed_values(event: dict, schema) -> tuple:
    def convert(field):
        value = event.get(field.key)
        if field.kind is Kind.OBJECT:
            return (
                extract_typed_values(value, field.children)
                if isinstance(value, dict)
                else None
            )
        converters = {Kind.INTEGER: by_hand.integer, Kind.NUMBER: by_hand.number}
        return converters.get(field.kind, by_hand.text)(value)

    return tuple(map(convert, schema))


@pytest.mark.parametrize(
    "schema", [UNIFIED_SCHEMA, FULL_SCHEMA], ids=["unified", "full"]
)
def test_decoding_matches_reference(spark, payloads, schema):
    decoded_df = decode_events(records(spark, payloads), schema)
    expected = [
        (record_id, event is not None, *extract_typed_values(event or {}, schema))
        for record_id, event in enumerate(map(by_hand.event, payloads))
    ]
    assert_same_rows(decoded_df.drop("partition_no", "arrived_at", "payload"), expected)


def test_event_type_filter_matches_all_json_representations(spark, payloads):
    events = enumerate(map(by_hand.event, payloads))
    expected = [
        (record_id,)
        for record_id, event in events
        if event and event.get("event-type") == "init"
    ]
    assert_same_rows(
        decode_events_of_type(records(spark, payloads), "init").select("record_id"),
        expected,
    )


def test_enrichment_changes_only_platforms_and_country(spark, payloads):
    rows = enrich_payloads(records(spark, payloads)).orderBy("record_id").collect()
    for payload, row in zip(payloads, rows, strict=True):
        assert row.reason == by_hand.reject_reason(payload), payload
        if row.reason:
            assert row.payload == payload
        else:
            # Compare serialized JSON to distinguish 5 from 5.0 and true, and to treat NaNs as equal.
            expected_json = json.dumps(
                by_hand.enriched(by_hand.event(payload)), sort_keys=True
            )
            assert json.dumps(json.loads(row.payload), sort_keys=True) == expected_json


def test_typed_enrichment_matches_decoding_the_enriched_payload(spark, payloads):
    valid_payloads = [
        payload for payload in payloads if by_hand.reject_reason(payload) is None
    ]
    typed_df = enrich_to_columns(records(spark, valid_payloads)).select(
        [f.column for f in FULL_SCHEMA]
    )
    expected = [
        extract_typed_values(by_hand.enriched(by_hand.event(payload)), FULL_SCHEMA)
        for payload in valid_payloads
    ]
    assert_same_rows(typed_df, expected)


def test_enriched_values_handles_arbitrary_payloads(spark, payloads):
    # Generate post-match info of every JSON type, including under a duplicate key.
    edge_values = [
        None,
        "",
        "ios",
        7,
        True,
        float("nan"),
        {},
        [],
        [{"platform": "x"}],
        'a"\ud83d😀',
    ]
    serialized_infos = [
        json.dumps(info)
        for info in (*edge_values, *({"platform": value} for value in edge_values))
    ]
    events = [
        f'{{"country":"PT","{by_hand.INFO_KEYS[0]}":{first},"{key}":{second},"platform":"WEB"}}'
        for first in serialized_infos
        for second in serialized_infos
        for key in by_hand.INFO_KEYS
    ]
    all_payloads = [*payloads, *map(as_payload, events)]
    expected = []
    for record_id, payload in enumerate(all_payloads):
        event = json.loads(payload) if by_hand.event(payload) else {}
        parents = [event, *(event.get(key) for key in by_hand.INFO_KEYS)]
        platforms = [
            parent.get("platform") if isinstance(parent, dict) else None
            for parent in parents
        ]
        strings = [
            value.encode(errors="replace").decode() if isinstance(value, str) else None
            for value in (event.get("country"), *platforms)
        ]
        expected.append((record_id or None, *strings))
    log_df = records(spark, all_payloads).replace(0, None, "record_id")
    assert_same_rows(
        enriched_values(log_df.union(log_df)).drop("payload"), expected * 2
    )


def test_typical_events_are_parsed_in_a_single_pass(spark):
    events = [
        {},
        {"info": None},
        {"a": 1, "info": {"b": "x", "c": []}},
        {"info": "text"},
    ]
    parsed = js.parse_nested_fields(
        js.mark_payload(col("payload")), ["a"], {"info": ["b"]}
    )
    parse_status_df = records(spark, events).select("record_id", parsed.isNotNull())
    assert_same_rows(parse_status_df, [(0, True), (1, True), (2, True), (3, False)])


def test_enriched_payloads_have_no_duplicate_keys(spark):
    duplicate_key_payload = (
        '{"country":"ZZ","user-a-postmatch-info":{"a":1,"a":2},"country":"DE"}'
    )
    payload = enrich_payloads(records(spark, [duplicate_key_payload])).first().payload
    assert payload == b'{"user-a-postmatch-info":{"a":2},"country":"Germany"}'


def test_enrichment_preserves_unpaired_surrogates(spark):
    surrogate_strings = [
        "\ud83d",
        "\ude00 \ud83d\ud83d\ude00",
        "\\ud83d\ude00",
        '"#d83d \\\ud83d',
    ]
    events = [
        {text: [text], "platform": f"a{text}", "user-a-postmatch-info": {"x": text}}
        for text in surrogate_strings
    ]
    rows = enrich_payloads(records(spark, events)).orderBy("record_id").collect()
    expected = [by_hand.enriched(json.loads(json.dumps(event))) for event in events]
    assert [json.loads(row.payload) for row in rows] == expected


def test_duplicate_key_does_not_slow_down_wide_payload_enrichment(spark):
    def time_enrichment(payload: str) -> float:
        start = time.perf_counter()
        assert (
            json.loads(enrich_payloads(records(spark, [payload])).first().payload)
            == wide_event
        )
        return time.perf_counter() - start

    wide_event = {f"k{i}": i for i in range(40_000)}
    baseline_seconds = time_enrichment(json.dumps(wide_event))
    assert (
        time_enrichment('{"k7": null, ' + json.dumps(wide_event)[1:])
        < 3 * baseline_seconds + 5
    )


def test_enrichment_accepts_custom_country_names(spark):
    enriched_df = enrich_payloads(
        records(spark, [{"country": "JP"}, {"country": "US"}]), {"JP": "日本"}
    )
    assert [json.loads(row.payload)["country"] for row in enriched_df.collect()] == [
        "日本",
        "US",
    ]


def test_event_time_supports_years_1_to_9999(spark):
    epoch_seconds = [
        -62135596801,
        -62135596800,
        -1,
        253402300799,
        253402300800,
        2**63 - 1,
    ]
    events_df = with_event_time(
        decode_events(records(spark, [{"time": seconds} for seconds in epoch_seconds]))
    )
    assert [(row.event_time, row.event_date) for row in events_df.collect()] == [
        (None, None),
        (datetime(1, 1, 1), date(1, 1, 1)),
        (datetime(1969, 12, 31, 23, 59, 59), date(1969, 12, 31)),
        (datetime(9999, 12, 31, 23, 59, 59), date(9999, 12, 31)),
        (None, None),
        (None, None),
    ]

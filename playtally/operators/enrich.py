"""Enrich JSON payloads and typed events by upper-casing platforms and resolving country names.

Records are rejected only for errors that affect enrichment. An unknown event type, invalid
timestamp or missing field does not cause rejection.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    decode,
    get,
    map_contains_key,
    map_filter,
    map_values,
    regexp_replace,
    size,
    transform_values,
    try_validate_utf8,
    when,
)

from playtally.functions import json_values as js
from playtally.functions.binding import bind_once
from playtally.functions.names import COUNTRY_NAMES, country_name, upper_case
from playtally.operators.decode import (
    ColumnTransform,
    evaluate_once,
    has_valid_event_time,
    marked_value,
    to_columns,
    with_event_time,
    with_event_struct,
)
from playtally.schemas import (
    COUNTRY,
    FULL_SCHEMA,
    PLATFORM,
    POSTMATCH_FIELDS,
    Field,
    Schema,
)

MALFORMED_JSON = "malformed_json"
NOT_AN_OBJECT = "not_an_object"
NESTED_NOT_OBJECT = "nested_not_object"
COUNTRY_NOT_SCALAR = "country_not_scalar"
REJECT_REASONS = (MALFORMED_JSON, NOT_AN_OBJECT, NESTED_NOT_OBJECT, COUNTRY_NOT_SCALAR)

# Additional reject reason that applies only to events partitioned by date.
TIME_OUT_OF_RANGE = "time_out_of_range"

_ENRICHMENT_FIELDS: Schema = (COUNTRY, PLATFORM, *POSTMATCH_FIELDS)


def enrich_payloads(
    records: DataFrame,
    country_names: Mapping[str, str] = COUNTRY_NAMES,
    fields_to_decode: Schema = (),
) -> DataFrame:
    """Rewrite each accepted ``payload`` as enriched JSON, and add a ``reason`` to rejected records.

    All other values are preserved, including unknown keys and nulls, and ``5.0`` is not coerced to
    the integer ``5``. Rejected records keep their original bytes. The enriched values of
    ``fields_to_decode`` are added as columns without parsing again.
    """
    event, payload = col("event"), col("payload")

    def enrich_postmatch_info(info: Column) -> Column:
        rewritten = _rewrite(js.as_members(info), {PLATFORM.key: _upper_if_string})
        return coalesce(rewritten, info)

    transforms = _value_transforms(country_names) | {
        field.key: enrich_postmatch_info for field in POSTMATCH_FIELDS
    }
    enriched = _to_payload(_rewrite(event, transforms))
    rewritten = (
        _prepare_for_rewrite(records, payload)
        .withColumn("reason", _reject_reason(event))
        .withColumn(
            "payload", when(col("reason").isNull(), enriched).otherwise(payload)
        )
    )
    return to_columns(
        rewritten.drop("has_escapes"),
        fields_to_decode,
        _value_transforms(country_names),
    )


def repair_payloads(records: DataFrame) -> DataFrame:
    """Add ``repaired``: a ``payload`` that enrichment accepts, or null if it cannot be repaired.

    Invalid UTF-8 is decoded as Latin-1, and an event wrapped in an array is unwrapped. Invalid
    post-match info is dropped. A country that is an array or object is also dropped, unless its
    only value is a string, which replaces it. Truncated JSON is not repaired.
    """
    payload = col("payload")
    text = coalesce(
        try_validate_utf8(payload.cast("string")), decode(payload, "ISO-8859-1")
    )
    unwrapped = regexp_replace(text, r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z", "$1")
    parsed = _prepare_for_rewrite(
        evaluate_once(records, "repaired", unwrapped), col("repaired")
    )

    country = marked_value(COUNTRY)
    country_values = coalesce(js.as_array(country), map_values(js.as_members(country)))
    unwrapped_country = when(
        (size(country_values) == 1) & js.is_string(get(country_values, 0)),
        get(country_values, 0),
    )
    invalid_by_field = {
        field: _is_invalid_postmatch_info(field, col("event"))
        for field in POSTMATCH_FIELDS
    }
    invalid_by_field[COUNTRY] = country_values.isNotNull() & unwrapped_country.isNull()

    def is_valid_member(key: Column, _: Column) -> Column:
        drop_conditions = (
            (key == js.marked(field.key)) & is_invalid
            for field, is_invalid in invalid_by_field.items()
        )
        return ~reduce(or_, drop_conditions)

    valid_members = map_filter("event", is_valid_member)
    repaired_json = _rewrite(
        valid_members, {COUNTRY.key: lambda value: coalesce(unwrapped_country, value)}
    )
    return parsed.withColumn("repaired", _to_payload(repaired_json)).drop(
        "event", "has_escapes"
    )


def enrich_to_columns(
    records: DataFrame, country_names: Mapping[str, str] = COUNTRY_NAMES
) -> DataFrame:
    """Add ``reason``, the enriched and typed fields of all three schemas, and event time and date.

    Typed events are partitioned by date, so events without a valid timestamp are also rejected.
    """
    typed = to_columns(
        _screened(records, FULL_SCHEMA), FULL_SCHEMA, _value_transforms(country_names)
    )
    time_reject_reason = when(has_valid_event_time(), None).otherwise(TIME_OUT_OF_RANGE)
    return with_event_time(typed).withColumn(
        "reason", coalesce("reason", time_reject_reason)
    )


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Add the reject ``reason``, which is null for records that can be enriched."""
    return _screened(records, _ENRICHMENT_FIELDS).drop("event")


def parse_failure_reason() -> Column:
    """Return the reject reason for a ``payload`` that has already failed to parse as an event."""
    is_json = js.is_json(js.mark_payload(col("payload")))
    return when(is_json, NOT_AN_OBJECT).otherwise(MALFORMED_JSON)


def enriched_values(records: DataFrame) -> DataFrame:
    """Return each payload as text with its four enrichment values, or null for non-string values.

    The root and both post-match objects are parsed in a single pass. Only payloads with a
    different structure fall back to parsing one level at a time.
    """
    payload = col("payload")
    nested_event = col("whole")
    root_fields = (COUNTRY, PLATFORM)
    nested_keys = {field.key: [PLATFORM.key] for field in POSTMATCH_FIELDS}
    parse_expr = js.parse_nested_fields(
        js.mark_payload(payload), [field.key for field in root_fields], nested_keys
    )
    first_pass = records.withColumns(
        {"text": payload.cast("string"), "whole": parse_expr}
    )
    parsed = with_event_struct(
        first_pass.withColumn("payload", when(nested_event.isNull(), payload)),
        _ENRICHMENT_FIELDS,
    )

    values = {
        field.column: coalesce(nested_event[js.marked(field.key)], marked_value(field))
        for field in root_fields
    }
    for seat, field in zip("ab", POSTMATCH_FIELDS):
        fallback_info = js.as_fields(marked_value(field), [PLATFORM.key])
        info = coalesce(nested_event[js.marked(field.key)], fallback_info)
        values[f"platform_{seat}"] = info[js.marked(PLATFORM.key)]
    string_columns = (js.as_string(col(name)).alias(name) for name in values)
    return parsed.withColumns(values).select(
        "record_id", col("text").alias("payload"), *string_columns
    )


def upper_case_platforms(events: DataFrame) -> DataFrame:
    """Upper-case the top-level and post-match platform fields of typed events, where present."""
    updates = {"platform": upper_case(col("platform"))}
    for field in POSTMATCH_FIELDS:
        info = col(field.column)
        updates[field.column] = info.withField("platform", upper_case(info["platform"]))
    return events.withColumns(
        {name: updates[name] for name in events.columns if name in updates}
    )


def join_country_names(events: DataFrame, country_names: DataFrame) -> DataFrame:
    """Replace ``country`` with its name from a (``country_code``, ``country_name``) lookup table.

    No broadcast hint is used: Spark broadcasts the lookup table automatically based on its size.
    """
    joined = events.join(country_names, col("country") == col("country_code"), "left")
    return joined.withColumn("country", coalesce("country_name", "country")).select(
        events.columns
    )


def _screened(records: DataFrame, schema: Schema) -> DataFrame:
    """Parse records using ``with_event_struct`` and add the reject ``reason``.

    A struct cannot distinguish a null value from a missing key, so the few payloads containing a
    null are parsed again as a map.
    """
    payload = col("payload")
    has_null = payload.cast("string").contains("null")
    members = when(has_null, js.parse_members(js.mark_payload(payload)))
    return evaluate_once(
        with_event_struct(records, schema), "reason", _reject_reason(members)
    )


def _reject_reason(members: Column) -> Column:
    country = marked_value(COUNTRY)
    is_invalid_a, is_invalid_b = (
        _is_invalid_postmatch_info(field, members) for field in POSTMATCH_FIELDS
    )
    return (
        when(col("event").isNull(), parse_failure_reason())
        .when(is_invalid_a | is_invalid_b, NESTED_NOT_OBJECT)
        .when(js.is_object(country) | js.is_array(country), COUNTRY_NOT_SCALAR)
    )


def _is_invalid_postmatch_info(field: Field, members: Column) -> Column:
    """Check if the info is a non-string scalar, or a string or array containing the platform key."""
    info = marked_value(field)
    return (
        when(info.isNull(), map_contains_key(members, js.marked(field.key)))
        .when(js.is_string(info), info.contains(PLATFORM.key))
        .when(
            js.is_array(info),
            array_contains(js.as_array(info), js.marked(PLATFORM.key)),
        )
        .otherwise(~js.is_object(info))
    )


def _prepare_for_rewrite(records: DataFrame, payload: Column) -> DataFrame:
    """Add the columns ``_rewrite`` needs: ``event``, a map of all members, and ``has_escapes``."""
    members = js.parse_members(
        bind_once(js.mark_payload(payload), js.hide_lone_surrogates)
    )
    parsed = evaluate_once(records, "event", members)
    has_escapes = js.may_contain_ascii_escapes(
        payload
    ) | js.may_contain_surrogate_escapes(payload.cast("string"))
    return parsed.withColumn("has_escapes", has_escapes)


def _to_payload(marked_json: Column) -> Column:
    return js.unmark_json(js.restore_lone_surrogates(marked_json)).cast("binary")


def _rewrite(members: Column, transforms: Mapping[str, ColumnTransform]) -> Column:
    """Apply ``transforms`` to an object's values by key, and serialise it as marked JSON text."""

    def apply_transforms(key: Column, value: Column) -> Column:
        result = value
        for name, transform in transforms.items():
            result = when(key == js.marked(name), transform(value)).otherwise(result)
        return result

    return js.serialize_object(
        transform_values(members, apply_transforms), col("has_escapes")
    )


def _value_transforms(country_names: Mapping[str, str]) -> dict[str, ColumnTransform]:
    marked_names = {
        js.marked(code): js.marked(name) for code, name in country_names.items()
    }
    return {
        PLATFORM.key: _upper_if_string,
        COUNTRY.key: lambda value: country_name(value, marked_names),
    }


def _upper_if_string(value: Column) -> Column:
    return when(js.is_string(value), upper_case(value)).otherwise(value)

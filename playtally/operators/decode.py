"""Decode JSON payloads into typed columns in batch or streaming DataFrames.

An event is a payload containing a single UTF-8 JSON object. Keys are case-sensitive, duplicate keys
resolve to the last value, and an unquoted NaN is a number. A value that does not match its field's
type produces null in that column only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct, when

from playtally.functions import json_values as js
from playtally.functions import times
from playtally.functions.binding import bind_once
from playtally.schemas import (
    COUNTRY,
    INIT,
    INIT_SCHEMA,
    MATCH,
    MATCH_SCHEMA,
    PURCHASE,
    PURCHASE_SCHEMA,
    UNIFIED_SCHEMA,
    Field,
    Kind,
    Schema,
)

ColumnTransform = Callable[[Column], Column]

_DECODERS = {Kind.INTEGER: js.as_integer, Kind.NUMBER: js.as_number}
_HISTORY_COLUMNS = ("record_id", "arrived_at", "event_time", "user_id", "country")


def decode_events(records: DataFrame, schema: Schema = UNIFIED_SCHEMA) -> DataFrame:
    """Add ``is_event`` and one column per schema field to every record."""
    parsed = with_event_struct(records, schema).withColumn(
        "is_event", col("event").isNotNull()
    )
    return to_columns(parsed, schema)


def decode_events_of_type(
    records: DataFrame,
    event_types: str | Sequence[str],
    schema: Schema = UNIFIED_SCHEMA,
) -> DataFrame:
    """Decode events of one or more of the declared types.

    A matching payload contains the type name either literally or with escaped characters, so a
    substring pre-filter avoids parsing most other payloads.
    """
    type_names = [event_types] if isinstance(event_types, str) else list(event_types)
    text = col("payload").cast("string")
    contains_type_name = reduce(or_, (text.contains(f'{name}"') for name in type_names))
    candidates = records.filter(contains_type_name | js.may_contain_ascii_escapes(text))
    return decode_events(candidates, schema).filter(col("event_type").isin(type_names))


def unified_events(records: DataFrame, *event_types: str) -> DataFrame:
    """Return unified events, optionally filtered by type. Skip parsing if already decoded."""
    if all(field.column in records.columns for field in UNIFIED_SCHEMA):
        return (
            records.filter(col("event_type").isin(*event_types))
            if event_types
            else records
        )
    return (
        decode_events_of_type(records, event_types)
        if event_types
        else decode_events(records)
    )


def typed_inits(records: DataFrame) -> DataFrame:
    """Decode a log's init events to the typed history schema, for use in history reports."""
    inits = with_event_time(decode_events_of_type(records, INIT, INIT_SCHEMA))
    return inits.select(*_HISTORY_COLUMNS, "platform")


def typed_purchases(records: DataFrame) -> DataFrame:
    """Decode a log's purchase events to the typed history schema, for use in history reports."""
    purchases = with_event_time(
        decode_events_of_type(records, PURCHASE, (*PURCHASE_SCHEMA, COUNTRY))
    )
    return purchases.select(*_HISTORY_COLUMNS, "product_id", "purchase_value")


def typed_matches(records: DataFrame) -> DataFrame:
    """Decode a log's match events to the typed history schema, for use in history reports."""
    matches = with_event_time(
        decode_events_of_type(records, MATCH, (*MATCH_SCHEMA, COUNTRY))
    )
    _, _, *match_columns = (field.column for field in MATCH_SCHEMA)
    return matches.select(
        "record_id", "arrived_at", "event_time", "country", *match_columns
    )


def with_event_struct(records: DataFrame, schema: Schema) -> DataFrame:
    """Add ``event``, a struct of the marked values of the schema's keys; null for non-events."""
    text = js.mark_payload(col("payload"))
    return evaluate_once(records, "event", js.parse_fields(text, _keys(schema)))


def with_event_map(records: DataFrame) -> DataFrame:
    """Add ``event``, a map of all marked keys and values; null for non-events."""
    return evaluate_once(
        records, "event", js.parse_members(js.mark_payload(col("payload")))
    )


def marked_value(field: Field) -> Column:
    """Return a top-level field of ``event``, which may be a struct or a map."""
    return col("event")[js.marked(field.key)]


def to_columns(
    parsed: DataFrame,
    schema: Schema,
    transforms: Mapping[str, ColumnTransform] | None = None,
) -> DataFrame:
    """Expand ``event`` into typed columns, first applying ``transforms`` to marked values by key."""
    transforms = transforms or {}

    def decode_fields(parent: Column, fields: Schema) -> list[Column]:
        return [
            decode_value(parent[js.marked(field.key)], field).alias(field.column)
            for field in fields
        ]

    def decode_value(value: Column, field: Field) -> Column:
        if field.key in transforms:
            value = transforms[field.key](value)
        if field.kind is not Kind.OBJECT:
            return _DECODERS.get(field.kind, js.as_text)(value)
        nested = js.as_fields(value, _keys(field.children))
        children = bind_once(
            nested, lambda parent: struct(*decode_fields(parent, field.children))
        )
        return when(js.is_object(value), children)

    return parsed.select("*", *decode_fields(col("event"), schema)).drop("event")


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``event_date``; both are null outside the years 1 to 9999."""
    timestamped = events.withColumn(
        "event_time", times.from_unix_seconds(col("time_seconds"))
    )
    return timestamped.withColumn("event_date", times.day_of(col("event_time")))


def has_valid_event_time() -> Column:
    """Check that the event time is valid for windowing: not before 1970 or in milliseconds."""
    return col("time_seconds").between(0, times.MAX_UNIX_SECONDS)


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from recomputing it.

    Catalyst's predicate pushdown inlines projected expressions into filters, which would parse
    each payload once per predicate. Generator output cannot be inlined in this way.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def _keys(schema: Schema) -> list[str]:
    return [field.key for field in schema]

"""Detect schema drift by profiling the keys and JSON types in client payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    explode_outer,
    map_contains_key,
    map_entries,
    map_filter,
    posexplode_outer,
    when,
    zeroifnull,
)

from playtally.functions import json_values as js
from playtally.operators.decode import marked_value, with_event_map
from playtally.operators.history import drop_nulls
from playtally.operators.joins import null_safe_join
from playtally.schemas import EVENT_TYPE
from playtally.storage.scratch import materialize


def schema_drift(records: DataFrame) -> DataFrame:
    """Return the event count and first and last arrival per event type, field and JSON type.

    A field is a top-level key, or parent.child for a key nested one level deep. A low ``share`` or
    a late ``first_arrival`` points to a new field, a misspelling or a type change.
    """
    field_counts = materialize(
        _explode_fields(records)
        .groupBy("event_type", "key", js.type_name(col("value")).alias("json_type"))
        .agg(
            count("*").alias("event_count"),
            count_if("is_first").alias("first_fields"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    event_totals = field_counts.groupBy("event_type").agg(
        F.sum("first_fields").alias("events")
    )
    return null_safe_join(
        drop_nulls(field_counts, "key"), event_totals, ["event_type"], "inner"
    ).select(
        "event_type",
        js.as_string(col("key")).alias("field"),
        "json_type",
        "event_count",
        (col("event_count") / col("events")).alias("share"),
        "first_arrival",
        "last_arrival",
    )


def _explode_fields(records: DataFrame) -> DataFrame:
    """Explode each event into one row per field, with its marked ``key`` and ``value``.

    ``is_first`` is true for exactly one row per event. An empty event yields a row with a null key.
    """
    event = col("event")
    key = col("key")
    child = col("child")
    root_fields = (
        drop_nulls(with_event_map(records), "event")
        .withColumn("event_type", js.as_string(marked_value(EVENT_TYPE)))
        .withColumn("dotted", map_filter(event, lambda name, _: name.contains(".")))
        .select("*", posexplode_outer(event))
        .withColumn("children", map_entries(js.as_members(col("value"))))
    )
    # Append a null child so that the explode also emits a row for the parent field.
    is_root = child.isNull()
    nested_key = js.child_key(key, child["key"])
    fields = root_fields.withColumn(
        "child", explode_outer(array_append("children", None))
    )
    # A dotted top-level key can collide with a nested path. Count it once if the types match.
    is_same_type = js.type_name(col("dotted")[nested_key]) == js.type_name(
        child["value"]
    )
    return fields.filter(
        is_root | ~(map_contains_key("dotted", nested_key) & is_same_type)
    ).select(
        "event_type",
        "arrived_at",
        when(is_root, key).otherwise(nested_key).alias("key"),
        when(is_root, col("value")).otherwise(child["value"]).alias("value"),
        (is_root & (zeroifnull("pos") == 0)).alias("is_first"),
    )

"""Validate events against their declared schemas.

Each event is exploded into one row per field and joined to two rule tables, with one row per
declared object and per declared field. Both tables are broadcast to avoid a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_union,
    broadcast,
    col,
    count,
    create_map,
    explode,
    explode_outer,
    get,
    length,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    posexplode,
    size,
    when,
)

from playtally.functions import json_values as js
from playtally.functions.constants import constant_table
from playtally.operators.decode import evaluate_once, marked_value, with_event_map
from playtally.operators.history import drop_nulls
from playtally.schemas import (
    CONTRACT_PROFILES,
    DOCUMENTED_CONTRACT,
    EVENT_TYPE,
    Contract,
    Field,
    Kind,
    Schema,
)

_ROOT = ""
_OBJECT_RULE_SCHEMA = "object_no int, profile string, event_type string, parent string, required array<string>"
_FIELD_RULE_SCHEMA = (
    "object_no int, key string, minimum double, max_length int, takes_string boolean,"
    " takes_integer boolean, takes_number boolean, takes_object boolean, takes_any boolean"
)


def find_violations(
    records: DataFrame, contract: Contract = DOCUMENTED_CONTRACT
) -> DataFrame:
    """Return one row per event and invalid ``field``, with the violated ``rule``.

    Nested fields are reported as parent.child. The rules are ``missing``, ``type`` (including
    nulls), ``range``, ``length`` and ``extra``. An event of unknown type violates only ``enum``.
    Payloads that cannot be parsed as events are skipped, since the quarantine handles them.
    """
    return _find_violations_by_profile(records, {"only": contract}).drop("profile")


def violation_counts(
    records: DataFrame, profiles: Mapping[str, Contract] = CONTRACT_PROFILES
) -> DataFrame:
    """Count violations per profile, event type, field and rule in one pass over the records."""
    grouped = _find_violations_by_profile(records, profiles).groupBy(
        "profile", "event_type", "field", "rule"
    )
    return grouped.agg(count("*").alias("violations"))


def _find_violations_by_profile(
    records: DataFrame, profiles: Mapping[str, Contract]
) -> DataFrame:
    object_rules, field_rules = _build_rule_tables(records.sparkSession, profiles)
    parent, key = col("parent"), col("key")
    is_root = parent == _ROOT
    has_schema = col("object_no").isNotNull()

    # The union lists the object's own keys first, so any later position is a missing required key.
    keys = array_union(map_keys("members"), "required")
    keys_to_validate = when(has_schema, keys).otherwise(
        lit([js.marked(EVENT_TYPE.key)])
    )
    fields = (
        _explode_objects(records, profiles)
        .withColumn("profile", explode(lit(list(profiles))))
        .join(broadcast(object_rules), ["profile", "event_type", "parent"], "left")
        .filter(is_root | has_schema)
        .select("*", posexplode(keys_to_validate).alias("position", "key"))
        .withColumn("value", get(map_values("members"), "position"))
        .join(broadcast(field_rules), ["object_no", "key"], "left")
    )
    rule = when(has_schema, _violated_rule()).otherwise("enum")
    violations = drop_nulls(evaluate_once(fields, "rule", rule), "rule")
    with_field_path = evaluate_once(
        violations, "key", when(is_root, key).otherwise(js.child_key(parent, key))
    )
    # If an extra nested field collides with a dotted top-level key, report only the top-level key.
    is_duplicate = ~is_root & (col("rule") == "extra") & map_contains_key("event", key)
    return with_field_path.filter(~is_duplicate).select(
        "profile",
        "record_id",
        when(has_schema, col("event_type")).alias("event_type"),
        js.as_string(key).alias("field"),
        "rule",
    )


def _explode_objects(records: DataFrame, profiles: Mapping[str, Contract]) -> DataFrame:
    """Explode each event into a ``members`` row for the root and each declared nested object."""
    event = col("event")
    parents = sorted(
        {parent for _, _, parent, _ in _declared_objects(profiles)} - {_ROOT}
    )
    members_by_parent = {_ROOT: event} | {
        parent: js.as_members(event[parent]) for parent in parents
    }
    objects = create_map(
        *(
            item
            for name, members in members_by_parent.items()
            for item in (lit(name), members)
        )
    )
    events = drop_nulls(with_event_map(records), "event").select(
        "record_id",
        event,
        js.as_string(marked_value(EVENT_TYPE)).alias("event_type"),
        objects.alias("objects"),
    )
    exploded = events.select("*", explode_outer("objects").alias("parent", "members"))
    return drop_nulls(exploded, "members")


def _violated_rule() -> Column:
    """Return the rule that a field's ``value`` violates, or null if it is valid."""
    value = col("value")
    allows_any = col("takes_any")
    number = js.as_number(value)
    matches_numeric_type = when(col("takes_integer"), js.is_integer(value)).when(
        col("takes_number"), number.isNotNull()
    )
    has_invalid_length = ~length(js.as_string(value)).between(1, col("max_length"))
    return (
        when(col("position") >= size("members"), "missing")
        .when(allows_any.isNull(), "extra")
        .when(
            col("takes_string") & js.is_string(value),
            when(has_invalid_length, "length"),
        )
        .when(matches_numeric_type, when(number < col("minimum"), "range"))
        .when(allows_any | (col("takes_object") & js.is_object(value)), None)
        .otherwise("type")
    )


def _build_rule_tables(
    spark: SparkSession, profiles: Mapping[str, Contract]
) -> tuple[DataFrame, DataFrame]:
    object_rows, field_rows = [], []
    for object_id, (profile, event_type, parent, schema) in enumerate(
        _declared_objects(profiles)
    ):
        required_keys = [js.marked(field.key) for field in schema if field.required]
        object_rows.append((object_id, profile, event_type, parent, required_keys))
        field_rows += [(object_id, *_field_rule(field)) for field in schema]
    return (
        constant_table(spark, object_rows, _OBJECT_RULE_SCHEMA),
        constant_table(spark, field_rows, _FIELD_RULE_SCHEMA),
    )


def _field_rule(field: Field) -> tuple:
    return (
        js.marked(field.key),
        field.minimum,
        field.max_length,
        field.kind in (Kind.STRING, Kind.STRING_OR_INTEGER),
        field.kind in (Kind.INTEGER, Kind.STRING_OR_INTEGER),
        field.kind is Kind.NUMBER,
        field.kind is Kind.OBJECT,
        field.kind is Kind.ANY,
    )


def _declared_objects(
    profiles: Mapping[str, Contract],
) -> Iterator[tuple[str, str, str, Schema]]:
    """Yield (profile, event type, marked parent key, schema) for every root and nested object."""
    for profile, contract in profiles.items():
        for event_type, schema in contract.items():
            yield profile, event_type, _ROOT, schema
            for field in schema:
                if field.kind is Kind.OBJECT:
                    yield profile, event_type, js.marked(field.key), field.children

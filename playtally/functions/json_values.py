"""Type-preserving JSON parsing with Spark's built-in JSON reader.

With a numeric schema, ``from_json`` accepts the string ``"NaN"`` and keeps the earlier value of a
duplicate key when the later one does not match the type. With a variant schema, it rejects
duplicate keys and converts ``5.0`` to ``5``. With a string schema it accepts every value, but does
not distinguish ``7`` from ``"7"``.

To resolve that ambiguity, a space is inserted after every double quote before parsing. After a
closing quote the space is insignificant; after an opening quote it *marks* the string. The first
character of a value parsed as a string then identifies its JSON type:

    space     a string, followed by its content
    { or [    an object or array, as compact JSON that is still marked
    t or f    a boolean
    "         NaN or an infinity, which Spark serializes in quotes
    other     a finite number, with a fraction unless it was written as an integer

JSON null maps to SQL null. The expressions in this module use marked values and run in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    concat,
    from_json,
    get,
    ifnull,
    is_valid_utf8,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    transform_values,
    when,
)

from playtally.functions.binding import bind_once

_STRING_MARKER = " "
_MEMBERS_SCHEMA = "map<string,string>"
_END_SENTINEL = '{"end":""}'
_UNLIMITED_NUMBER_OPTIONS = {"maxNumLen": str(2**31 - 1)}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **_UNLIMITED_NUMBER_OPTIONS,
}

# Spark's reader also accepts +INF, -INF and +Infinity. Match them outside string literals.
_NONSTANDARD_INFINITY_PATTERN = (
    r"""(?s)^(?:[^"I+]++|"(?:[^"\\]++|\\.)*+"|I(?!NF)|\+(?!I))*+[I+]"""
)
_HIGH, _LOW = (
    rf"[dD][{second_digit}][0-9a-fA-F]{{2}}" for second_digit in ("89abAB", "c-fC-F")
)
_LONE_SURROGATE_PATTERN = rf"\\u({_HIGH}(?!\\u{_LOW})|(?<!\\u{_HIGH}\\u){_LOW})"


def marked(string: str) -> str:
    """Return the marked form of a key or string value, for lookups and comparisons."""
    return _STRING_MARKER + string.replace('"', '"' + _STRING_MARKER)


def mark_payload(payload: Column) -> Column:
    """Convert payload bytes to marked JSON; null for invalid UTF-8 or a nonstandard infinity."""
    text = payload.cast("string")
    # A quote written as a Unicode escape also needs a marker. Rewrite escaped backslashes
    # first so they are not mistaken for the start of such an escape.
    requoted = _replace(_replace(text, "\\\\", "\\u005c"), "\\u0022", '\\"')
    normalized = when(text.contains("\\u0022"), requoted).otherwise(text)
    has_nonstandard_inf = (text.contains("INF") | text.contains("+I")) & text.rlike(
        _NONSTANDARD_INFINITY_PATTERN
    )
    return when(
        is_valid_utf8(text) & ~has_nonstandard_inf,
        _replace(normalized, '"', '"' + _STRING_MARKER),
    )


def may_contain_surrogate_escapes(text: Column) -> Column:
    return text.contains("\\ud") | text.contains("\\uD")


def hide_lone_surrogates(text: Column) -> Column:
    """Replace lone surrogate escapes in marked JSON with placeholders that survive UTF-8 encoding.

    A placeholder is an unmarked quote, which cannot otherwise occur, then # and the four hex digits.
    """
    masked = regexp_replace(
        _replace(text, "\\\\", "\\u005c"), _LONE_SURROGATE_PATTERN, r'\\"#$1'
    )
    return when(may_contain_surrogate_escapes(text), masked).otherwise(text)


def restore_lone_surrogates(text: Column) -> Column:
    """Undo ``hide_lone_surrogates`` in marked JSON text."""
    return _replace(text, '\\"#', "\\u")


def may_contain_ascii_escapes(payload: Column) -> Column:
    """Check whether a payload may contain backslash-escaped ASCII characters.

    If not, its keys and tokens can be found with a byte search, and its strings can be
    serialized without escaping.
    """
    text = payload.cast("string")
    return text.contains("\\") & text.rlike(r"\\([^u]|u00[0-7])")


def unmark_json(text: Column) -> Column:
    """Convert compact marked JSON back to plain JSON."""
    with_unquoted_numbers = regexp_replace(text, '"(NaN|-?Infinity)"', "$1")
    return _replace(with_unquoted_numbers, '"' + _STRING_MARKER, '"')


def parse_fields(text: Column, keys: Iterable[str]) -> Column:
    """Parse ``keys`` into a struct indexed by ``marked(key)``; null unless text is one object."""
    document = _parse_with_sentinel(
        text, _string_struct_schema([*map(marked, keys), "end"])
    )
    return bind_once(document, _extract_complete_object)


def parse_nested_fields(
    text: Column, keys: Iterable[str], nested_keys: Mapping[str, Iterable[str]]
) -> Column:
    """Parse like ``parse_fields``, also extracting ``nested_keys`` as ``as_fields`` would.

    Also returns null if an expected nested object is neither an object nor null.
    """
    field_types = dict.fromkeys([*map(marked, keys), "end"], "string")
    field_types |= {
        marked(key): _string_struct_schema(map(marked, subkeys))
        for key, subkeys in nested_keys.items()
    }
    fields_ddl = ",".join(
        f"`{name}`:{data_type}" for name, data_type in field_types.items()
    )
    return bind_once(
        _parse_with_sentinel(text, f"struct<{fields_ddl}>"), _extract_complete_object
    )


def parse_members(text: Column) -> Column:
    """Parse all marked keys and values into a map; null unless the text is a single object."""
    members = bind_once(
        _parse_with_sentinel(text, _MEMBERS_SCHEMA), _extract_complete_object
    )
    return bind_once(members, _deduplicate_keys)


def is_json(text: Column) -> Column:
    """Check whether marked text is exactly one JSON value of any type."""
    document = _parse_with_sentinel(text, "string")
    return document["corrupt"].isNull() & get(document["items"], 1).eqNullSafe(
        _END_SENTINEL
    )


def as_fields(value: Column, keys: Iterable[str]) -> Column:
    """Parse a nested object into a struct like ``parse_fields``; null for other values."""
    return from_json(
        when(is_object(value), value),
        _string_struct_schema(map(marked, keys)),
        _UNLIMITED_NUMBER_OPTIONS,
    )


def as_members(value: Column) -> Column:
    """Parse a nested object into a map like ``parse_members``; null for other values."""
    members = from_json(value, _MEMBERS_SCHEMA, _UNLIMITED_NUMBER_OPTIONS)
    return when(is_object(value), bind_once(members, _deduplicate_keys))


def serialize_object(members: Column, needs_escaping: Column) -> Column:
    """Serialize a map of members to compact marked JSON.

    Escaping a string costs far more than copying it, so it is done only for the rows that need it.
    """
    quote = lit('"')

    def serialize_member(key: Column, value: Column) -> Column:
        raw_value = ifnull(value, lit("null"))
        escaped = when(is_string(value), _escape_json_string(value)).otherwise(
            raw_value
        )
        return (
            when(needs_escaping, concat(_escape_json_string(key), lit(":"), escaped))
            .when(is_string(value), concat(quote, key, lit('":"'), value, quote))
            .otherwise(concat(quote, key, lit('":'), raw_value))
        )

    serialized = array_join(
        map_values(transform_values(members, serialize_member)), ","
    )
    return concat(lit("{"), serialized, lit("}"))


def child_key(parent: Column, child: Column) -> Column:
    """Combine two marked keys into the marked path ``parent.child``."""
    return concat(parent, lit("."), substr(child, lit(2)))


def is_string(value: Column) -> Column:
    return value.startswith(_STRING_MARKER)


def is_object(value: Column) -> Column:
    return value.startswith("{")


def is_array(value: Column) -> Column:
    return value.startswith("[")


def is_integer(value: Column) -> Column:
    """Check whether the value is an integer literal of any size, with no fraction or exponent."""
    return value.rlike("^-?[0-9]+$")


def type_name(value: Column) -> Column:
    """Return the JSON type name: null, string, object, array, boolean or number."""
    return (
        when(value.isNull(), "null")
        .when(is_string(value), "string")
        .when(is_object(value), "object")
        .when(is_array(value), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    """Return the unmarked content of a string or key; null for other values."""
    return when(
        is_string(value), _replace(substr(value, lit(2)), '"' + _STRING_MARKER, '"')
    )


def as_text(value: Column) -> Column:
    """Return the content of a string, or the compact JSON of any other non-null value."""
    return as_string(value).otherwise(unmark_json(value))


def as_integer(value: Column) -> Column:
    """Cast an integer to bigint; null on overflow or for other values, including numeric strings."""
    return when(~is_string(value), value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a number to double, including NaN and infinities; null for other values."""
    return when(~is_string(value), _replace(value, '"', "").try_cast("double"))


def as_array(value: Column) -> Column:
    """Parse an array into its marked elements; null for other values."""
    return from_json(
        when(is_array(value), value), "array<string>", _UNLIMITED_NUMBER_OPTIONS
    )


def _parse_with_sentinel(text: Column, item_type: str) -> Column:
    """Parse text as the first element of an array whose second element is a sentinel.

    Spark stops after the first value and ignores trailing content, so the text is valid only if
    the sentinel comes second. A payload cannot spoof the sentinel because its key is unmarked.
    """
    wrapped = concat(lit('{"items":['), text, lit(f",{_END_SENTINEL}]}}"))
    return from_json(
        wrapped, f"items array<{item_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )


def _extract_complete_object(document: Column) -> Column:
    items = document["items"]
    is_complete = document["corrupt"].isNull() & get(items, 1)["end"].isNotNull()
    return when(is_complete, get(items, 0))


def _deduplicate_keys(members: Column) -> Column:
    """Keep the last entry per key, sorting by key and position to compare only adjacent entries."""
    entries = map_entries(members)
    keys = map_keys(members)

    def get_last_positions(sorted_keys: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~get(sorted_keys, index + 1)["key"].eqNullSafe(entry["key"])

        return sort_array(F.filter(sorted_keys, is_last_occurrence)["place"])

    indexed_keys = transform(
        keys, lambda key, pos: struct(key.alias("key"), pos.alias("place"))
    )
    positions = bind_once(sort_array(indexed_keys), get_last_positions)
    last_entries = bind_once(
        entries, lambda items: transform(positions, lambda pos: items[pos])
    )
    has_duplicates = size(array_distinct(keys)) < size(members)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(members)


def _string_struct_schema(field_names: Iterable[str]) -> str:
    return "struct<" + ",".join(f"`{name}`:string" for name in field_names) + ">"


def _escape_json_string(string: Column) -> Column:
    return btrim(to_json(array(string)), lit("[]"))


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))

"""Decode the push envelopes from the request and notice topics.

A request stores its fields as a base64-encoded JSON object in ``message.data``, and a notice stores them in the
``message.attributes`` object. Both decoders add ``fields``, a map in which non-string JSON values are
null, and ``defect``, the reason the fields could not be decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    map_from_entries,
    octet_length,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    unbase64,
    when,
)

from countyworks.functions.expressions import let
from countyworks.functions.text import decode_utf8
from countyworks.operators.frames import evaluate_once

REQUEST = "request"
NOTICE = "notice"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Parsing a JSON object as a string map allows duplicate keys and leaves nested values as JSON. To distinguish "7" from
# 7 and "{}" from {} after parsing, every string is first prefixed with a marker that no other value can start with.
_JSON_MAP_TYPE = "map<string,string>"
_STRING_MARKER = "$"
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.?)*+"?)'


def decode_request_envelopes(messages: DataFrame) -> DataFrame:
    """Decode requests. Defects are ``no_message``, ``no_data`` and ``bad_payload`` (invalid base64, UTF-8 or JSON)."""
    data = col("_data")
    is_base64 = data.rlike(r"\A[A-Za-z0-9+/]*={0,2}\z") & (octet_length(data) % 4 == 0)
    payload = _parse_strict_json_object(when(is_base64, decode_utf8(unbase64(data))))
    defect = (
        when(col("_message").isNull(), "no_message")
        .when(~map_contains_key("_message", f"{_STRING_MARKER}data"), "no_data")
        .when(col("fields").isNull(), "bad_payload")
    )
    parsed_envelopes = _open(messages).withColumn(
        "_data", _as_text(_get_member(col("_message"), "data"))
    )
    return (
        _with_fields(parsed_envelopes, payload)
        .withColumn("defect", defect)
        .drop("_message", "_data")
    )


def decode_notice_envelopes(messages: DataFrame) -> DataFrame:
    """Decode notices. Defects are ``no_message`` and ``no_attributes``."""
    attributes = _as_object(_get_member(col("_message"), "attributes"))
    defect = when(col("_message").isNull(), "no_message").when(
        col("fields").isNull(), "no_attributes"
    )
    return (
        _with_fields(_open(messages), attributes)
        .withColumn("defect", defect)
        .drop("_message")
    )


def _open(messages: DataFrame) -> DataFrame:
    return evaluate_once(
        messages,
        _message=let(
            _get_member(_parse_strict_json_object(col("envelope")), "message"),
            _as_object,
        ),
    )


def _parse_strict_json_object(text: Column) -> Column:
    """Parse ``text`` into a map with marker-prefixed strings, or return null if it is not exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array whose
    second element must be a sentinel. The sentinel's key has no marker, so it cannot come from the input.
    """
    marked_json = regexp_replace(text, _JSON_STRING_PATTERN, rf'"\{_STRING_MARKER}$1')
    elements = from_json(
        concat(lit("["), marked_json, lit(',{"end":0}]')),
        f"array<{_JSON_MAP_TYPE}>",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        elements,
        lambda parsed: when(map_contains_key(get(parsed, 1), "end"), parsed[0]),
    )


def _get_member(members: Column, key: str) -> Column:
    """Return the value for ``key``, using the last occurrence if the key is duplicated."""
    return try_element_at(
        F.filter(
            map_entries(members), lambda entry: entry["key"] == _STRING_MARKER + key
        ),
        lit(-1),
    )["value"]


def _as_object(value: Column) -> Column:
    return from_json(when(value.startswith("{"), value), _JSON_MAP_TYPE)


def _as_text(value: Column) -> Column:
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def _with_fields(messages: DataFrame, members: Column) -> DataFrame:
    """Add the members of a JSON object as a ``fields`` map, keeping the last value for duplicate keys."""

    def build_fields_map(entries: Column) -> Column:
        has_unique_keys = size(array_distinct(entries["key"])) == size(entries)
        deduplicated = F.filter(
            entries,
            lambda entry, index: array_position(entries["key"], entry["key"])
            == index + 1,
        )
        unique_entries = when(has_unique_keys, entries).otherwise(deduplicated)
        string_entries = transform(
            unique_entries,
            lambda entry: struct(_as_text(entry["key"]), _as_text(entry["value"])),
        )
        return map_from_entries(string_entries)

    return evaluate_once(
        messages, fields=let(reverse(map_entries(members)), build_fields_map)
    )

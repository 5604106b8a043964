"""Parse CSV lines and JSON documents without a predefined schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    length,
    lit,
    map_keys,
    regexp_extract_all,
    replace,
    size,
    substr,
    substring,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers avoid a backtracking stack on
# long fields.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

# Spark accepts these two non-standard JSON extensions by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*+"


def strip_bom(text: Column) -> Column:
    return when(
        text.startswith("\N{ZERO WIDTH NO-BREAK SPACE}"), substr(text, lit(2))
    ).otherwise(text)


def split_csv_line(line: Column | str) -> Column:
    """Split a CSV line into fields, preserving quotes. Unlike ``from_csv``, this exposes the field count."""
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape doubled inner quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def is_blank_json(text: Column) -> Column:
    return text.rlike(r"\A\s*+\z")


def parse_json_items(text: Column, item_type: str) -> Column:
    """Parse a JSON array, treating a single object as a one-element array. Return null for any other input.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the input is
    wrapped as the first of two nested arrays. The second holds a sentinel that the input cannot contain,
    which appears in the expected position only if the input is exactly one JSON value.
    """
    is_array = text.rlike(rf"\A{_JSON_WHITESPACE_PATTERN}\[")
    is_object = text.rlike(rf"\A{_JSON_WHITESPACE_PATTERN}\{{")
    array_json = when(is_array, text).when(is_object, concat(lit("["), text, lit("]")))
    sentinel = F.hex(xxhash64(text))
    wrapped = concat(lit("["), array_json, lit(',[{"end":"'), sentinel, lit('"}]]'))

    def validate(arrays: Column) -> Column:
        items = get(arrays, 0)
        ends_with_sentinel = (size(arrays) == 2) & get(arrays, 1).cast(
            "string"
        ).contains(sentinel)
        return when(ends_with_sentinel & (is_array | (size(items) == 1)), items)

    # Bind the parsed value to a lambda variable so the JSON is parsed once rather than once per reference.
    return transform(
        array(from_json(wrapped, f"array<array<{item_type}>>", _STRICT_JSON_OPTIONS)),
        validate,
    )[0]


def parse_json_records(text: Column) -> Column:
    """Parse a JSON document into an array of string maps. Return null unless every item is an object or null."""
    return parse_json_items(text, "map<string,string>")


def extract_json_keys(text: Column) -> Column:
    """Return the top-level keys of a document's objects, including duplicates, or null for invalid JSON."""
    fallback_objects = transform(
        parse_json_items(text, "variant"),
        lambda item: try_variant_get(item, "$", "map<string,string>"),
    )
    objects = array_compact(coalesce(parse_json_records(text), fallback_objects))
    return flatten(transform(objects, map_keys))

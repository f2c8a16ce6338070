"""Strict, type-aware JSON handling built on Spark's VARIANT.

`from_json` and `get_json_object` are too permissive here: they coerce "12" to a number and 12 to a string,
and ignore trailing content after the first value. These rules return null on a type mismatch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from telemill.functions.rule import sql_lambda, let, quote, rule

_NUMBER_TYPES = quote(r"\A(?:BIGINT|DOUBLE|DECIMAL)")
_SCALAR_TYPES = quote(r"\A(?:BIGINT|DOUBLE|DECIMAL|STRING|BOOLEAN)")
# Integers that overflow BIGINT are stored as decimals of 19 to 38 digits.
_INTEGER_TYPES = quote(r"\A(?:BIGINT|DECIMAL\((?:19|[23][0-9]),0\))")
# Random, so that a client-supplied string cannot be mistaken for an encoded number.
_NUMBER_MARKER = uuid.uuid4().hex
# Delimits a Base64-encoded JSON fragment that is nested too deeply for Spark's parser.
DEEP_JSON_MARKER = uuid.uuid4().hex
_NEXT_NUMBER = quote(r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)')


def _parse_complete_json(text: str, opening_bracket: str) -> str:
    # Spark stops parsing after the first value. To detect trailing content, append the text's hash as a
    # second array element: it is only found at that index if the whole text is exactly one value.
    def parse(source: str) -> str:
        start_pattern = quote(rf"\A[ \t\r\n]*+\{opening_bracket}")
        value_and_hash = f"try_parse_json(concat('[', {source}, ',', string(xxhash64({source})), ']'))"
        value = let(
            value_and_hash,
            lambda parsed: f"""IF(try_variant_get({parsed}, '$[1]', 'bigint') = xxhash64({source}),
                variant_get({parsed}, '$[0]'), NULL)""",
        )
        return f"IF({source} RLIKE {start_pattern}, {value}, NULL)"

    return let(text, parse)


@rule
def parse_object(text: str) -> str:
    """Parse the text as a variant, or return null unless it is exactly one JSON object."""
    return _parse_complete_json(text, "{")


@rule
def parse_array(text: str) -> str:
    """Parse the text as a variant, or return null unless it is exactly one JSON array."""
    return _parse_complete_json(text, "[")


@rule
def object_text(text: str) -> str:
    """Return the original text if it is exactly one JSON object, otherwise null."""
    return let(
        text,
        lambda source: f"IF({parse_object.sql(source)} IS NULL, NULL, {restore_depth.sql(source)})",
    )


@rule
def restore_depth(json_text: str) -> str:
    """Restore the fragments encoded by `limit_json_depth` to their exact original text."""

    def restore(text: str) -> str:
        chunks = f"""split({text}, '"{DEEP_JSON_MARKER}|{DEEP_JSON_MARKER}"')"""
        decoded = f"transform({chunks}, (_piece, _n) -> IF(_n % 2 = 0, _piece, string(unbase64(_piece))))"
        return f"IF(contains({text}, '{DEEP_JSON_MARKER}'), array_join({decoded}, ''), {text})"

    return let(json_text, restore)


@rule
def json_line(value: str) -> str:
    """Serialise a value as single-line JSON, restoring any deeply nested fragments."""
    return rf"replace(replace({restore_depth.sql(f'to_json({value})')}, '\r', ' '), '\n', ' ')"


@rule
def shield_numbers(json_text: str) -> str:
    """Encode the numbers in valid JSON as marked strings, so that parsing cannot round them or overflow to infinity."""
    return f"""regexp_replace({json_text}, {_NEXT_NUMBER}, '$1"{_NUMBER_MARKER}$2"')"""


@rule
def restore_numbers(json_text: str) -> str:
    """Restore the numbers encoded by `shield_numbers` to their exact original text."""
    return f"""regexp_replace({json_text}, '"{_NUMBER_MARKER}([^"]*)"', '$1')"""


@rule
def member(value: str, *, key: str) -> str:
    """Extract the variant at a top-level key of an object."""
    path = f"$['{key}']"
    return f"variant_get({value}, {quote(path)})"


@rule
def members(value: str) -> str:
    """Cast a JSON object to a map from keys to variants."""
    return f"try_cast({value} AS MAP<STRING, VARIANT>)"


@rule
def elements(value: str) -> str:
    """Cast a JSON array to an array of variants."""
    return f"try_cast({value} AS ARRAY<VARIANT>)"


def _record_type(fields: Iterable[str]) -> str:
    return "STRUCT<" + ", ".join(f"`{name}`: VARIANT" for name in fields) + ">"


@rule
def record(value: str, *, fields: Iterable[str]) -> str:
    """Cast a JSON object to a struct with one variant per declared field."""
    return f"try_cast({value} AS {_record_type(fields)})"


@rule
def object_elements(value: str) -> str:
    """Cast a JSON array to an array of variants, or return null unless every element is an object."""
    is_object = sql_lambda(lambda item: f"{record.sql(item, fields=['_'])} IS NOT NULL")
    return let(
        elements.sql(value),
        lambda items: f"IF(forall({items}, {is_object}), {items}, NULL)",
    )


def _cast_if(value: str, type_predicate: str, target_type: str) -> str:
    return let(
        value,
        lambda item: f"IF(schema_of_variant({item}) {type_predicate}, try_cast({item} AS {target_type}), NULL)",
    )


@rule
def as_string(value: str) -> str:
    """Extract a JSON string. Any other type gives null."""
    return _cast_if(value, "= 'STRING'", "STRING")


@rule
def as_number(value: str) -> str:
    """Extract a JSON number as a double. Quoted numbers are strings and give null."""
    return _cast_if(value, f"RLIKE {_NUMBER_TYPES}", "DOUBLE")


@rule
def as_integer(value: str) -> str:
    """Extract a JSON number with no fraction or exponent as a decimal of up to 38 digits."""
    return _cast_if(value, f"RLIKE {_INTEGER_TYPES}", "DECIMAL(38, 0)")


@rule
def as_object_text(value: str) -> str:
    """Serialise a JSON object as a compact string. Any other type gives null."""
    return let(
        json_line.sql(value), lambda text: f"IF(startswith({text}, '{{'), {text}, NULL)"
    )


@rule
def is_plain(value: str) -> str:
    """Check whether the variant is a scalar: a string, number or boolean."""
    return f"coalesce(schema_of_variant({value}) RLIKE {_SCALAR_TYPES}, false)"


@rule
def or_json_null(value: str) -> str:
    """Make `to_json` write a missing value as JSON null instead of omitting the key."""
    return f"coalesce(CAST({value} AS VARIANT), parse_json('null'))"


@rule
def with_member(document: str, json_text: str, *, key: str) -> str:
    """Insert valid JSON text, unless null, under `key` in a non-empty JSON object. Only its line breaks are replaced."""
    entry = rf"""concat('"{key}":', replace(replace({json_text}, '\r', ' '), '\n', ' '), ',')"""
    return f"concat('{{', coalesce({entry}, ''), substr({document}, 2))"

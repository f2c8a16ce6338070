"""PII redaction for schemaless JSON.

Spark expressions cannot recurse to an arbitrary depth, so a small Arrow UDF splits each document into
syntax and string values. The strings are then redacted in the JVM by the same rule as any other text.
"""

import functools
import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, when
from pyspark.sql.pandas.types import from_arrow_type

from telemill.functions.deep_json import decode_deep, limit_json_depth
from telemill.functions.json_values import parse_object
from telemill.functions.pii import REDACTED_VALUE, SENSITIVE_KEY_PARTS, scrub_text
from telemill.functions.rule import bind, sql_lambda, let, rule

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_PARTS_TYPE = pa.struct(
    [
        ("syntax", pa.list_(pa.string())),
        ("strings", pa.list_(pa.string())),
        ("redacted_keys", pa.int32()),
    ]
)
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


def _reject_constant(constant):
    raise ValueError(f"{constant} is not JSON")


def _describe_key(key):
    normalized_key = re.sub("[^a-z0-9]", "", key.lower())
    return f"{json.dumps(key)}:".encode(), any(
        part in normalized_key for part in SENSITIVE_KEY_PARTS
    )


def _split_document(document, describe_key):
    """Split a parsed document into its string values and the syntax around them.

    Bytes represent already serialised syntax. This includes numbers, which therefore keep their exact formatting.
    """
    syntax = [bytearray()]
    strings = []
    redacted_keys = 0
    stack = [document]
    while stack:
        node = stack.pop()
        if isinstance(node, bytes):
            syntax[-1] += node
        elif isinstance(node, str):
            strings.append(
                node
                if node.isascii()
                else _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", node)
            )
            syntax.append(bytearray())
        elif isinstance(node, dict):
            children = []
            for key, value in node.items():
                encoded_key, is_sensitive = describe_key(key)
                redacted_keys += is_sensitive
                children += [
                    b",",
                    encoded_key,
                    REDACTED_VALUE if is_sensitive else value,
                ]
            stack += reversed([b"{", *children[1:], b"}"])
        elif isinstance(node, list):
            children = [token for value in node for token in (b",", value)]
            stack += reversed([b"[", *children[1:], b"]"])
        else:
            syntax[-1] += json.dumps(node).encode()
    return [chunk.decode() for chunk in syntax], strings, redacted_keys


def _split_documents(texts: pa.Array) -> pa.Array:
    decode = json.JSONDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=_reject_constant
    ).decode
    describe_key = functools.cache(_describe_key)

    def decode_any_depth(text):
        try:
            return decode(text)
        except RecursionError:
            return decode_deep(text)

    def parse_and_split(text):
        try:
            document = decode_any_depth(text)
        except ValueError:
            return None
        return (
            _split_document(document, describe_key)
            if isinstance(document, (dict, list))
            else None
        )

    encoded = texts.dictionary_encode()
    return pa.array(
        [parse_and_split(text) for text in encoded.dictionary.to_pylist()],
        _JSON_PARTS_TYPE,
    ).take(encoded.indices)


@rule
def _scrub_and_reassemble(parts: str) -> str:
    def assemble(strings: str) -> str:
        json_literal = let(
            "to_json(array(_value))",
            lambda array_json: f"substr({array_json}, 2, length({array_json}) - 2)",
        )
        return f"""IF({strings} IS NULL, NULL, struct(
            array_join(zip_with({parts}.syntax, {strings},
                (_syntax, _value) -> IF(_value IS NULL, _syntax, concat(_syntax, {json_literal}))), '') AS json,
            {parts}.redacted_keys AS redacted_keys,
            {strings} AS strings))"""

    return let(f"transform({parts}.strings, {sql_lambda(scrub_text.sql)})", assemble)


def scrub_json(text: Column | str) -> Column:
    """Redact entire values under sensitive keys at any depth, and redact PII in all other string values.

    Returns a struct of the redacted `json`, the number of `redacted_keys` and the resulting `strings`.
    The result is null unless the text is exactly one JSON object or array, so nothing passes through unredacted.
    """
    return _scrub_and_reassemble(
        arrow_udf(_split_documents, from_arrow_type(_JSON_PARTS_TYPE))(text)
    )


def scrub_object(text: Column | str) -> Column:
    """Return the redacted text of a JSON object, or null for any other input."""
    return bind(
        scrub_json(text),
        lambda result: f"IF(startswith({result}.json, '{{'), {result}.json, NULL)",
    )


def object_or_empty(text: str, scrub_condition: str) -> Column:
    """Return the JSON object in column `text`, redacted where `scrub_condition` is true, or '{}' for any other input."""
    is_raw_object = parse_object(
        limit_json_depth(f"IF({scrub_condition}, NULL, {text})")
    ).isNotNull()
    scrubbed = scrub_object(when(expr(scrub_condition), col(text)))
    return coalesce(scrubbed, when(is_raw_object, col(text)), lit("{}"))

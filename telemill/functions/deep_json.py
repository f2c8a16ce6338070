"""Support for JSON nested too deeply for the recursive parsers in Spark and Python."""

import base64
import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, expr

from telemill.functions.json_values import DEEP_JSON_MARKER
from telemill.functions.rule import let, quote, rule

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's parser has a depth limit of 1,000, which a text with fewer opening brackets cannot reach.
SAFE_BRACKET_COUNT = 900

_WRAP_DEPTH = 100
_OPENING_BRACKET = quote(r"[\[{]")
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]')
_BRACKET_OR_CONTENT = quote(r'[\[\]{}]|(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")++')


def _decode_level(text, containers=()):
    """Decode one nesting level, replacing each NaN placeholder with the next of `containers`. Numbers stay as bytes."""
    container_iter = iter(containers)

    def next_container(constant):
        for container in container_iter:
            return container
        raise ValueError(f"{constant} is not JSON")

    return json.loads(
        text,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=next_container,
    )


def decode_deep(text):
    """Decode strict JSON of any depth iteratively, innermost container first. Raise ValueError if it is invalid."""
    stack, offset = [([], [])], 0
    for match in _STRING_OR_BRACKET.finditer(text):
        if match[0] in "[{":
            stack[-1][0].append(f"{text[offset : match.start()]} NaN ")
            stack.append(([], []))
            offset = match.start()
        elif match[0] in "]}" and len(stack) > 1:
            chunks, containers = stack.pop()
            stack[-1][1].append(
                _decode_level(
                    "".join([*chunks, text[offset : match.end()]]), containers
                )
            )
            offset = match.end()
    if len(stack) > 1:
        raise ValueError("A bracket is never closed.")
    chunks, containers = stack.pop()
    return _decode_level("".join([*chunks, text[offset:]]), containers)


def _stringify_deep_containers(text):
    """Encode each container at `_WRAP_DEPTH` as a marked Base64 string. Return None unless the text is strict JSON."""
    try:
        decode_deep(text)
    except ValueError:
        return None
    chunks, offset, depth = [], 0, 0
    for match in _STRING_OR_BRACKET.finditer(text):
        if match[0] in "[{" and (depth := depth + 1) == _WRAP_DEPTH:
            chunks.append(text[offset : match.start()])
            offset = match.start()
        elif match[0] in "]}" and (depth := depth - 1) == _WRAP_DEPTH - 1:
            chunks.append(
                f'"{DEEP_JSON_MARKER}{base64.b64encode(text[offset : match.end()].encode()).decode()}{DEEP_JSON_MARKER}"'
            )
            offset = match.end()
    return "".join([*chunks, text[offset:]])


def _exceeds_parser_depth(text: str) -> str:
    # The two extra levels leave room for the array that the strict parser wraps around its input.
    return f"""octet_length({text}) >= {SAFE_BRACKET_COUNT} AND regexp_count({text}, {_OPENING_BRACKET}) >= {SAFE_BRACKET_COUNT}
        AND try_parse_json(concat('[[', {text}, ']]')) IS NULL"""


@rule
def parsable_top_level(text: str) -> str:
    """Make the top level of valid JSON parsable by Spark, emptying nested containers if it is too deep.

    This avoids the Python UDF in `limit_json_depth` for callers that only read top-level scalars.
    """
    outer_depth = "_state.depth - int(_token IN (']', '}'))"
    merge_fn = f"""(_state, _token) -> struct({outer_depth} + int(_token IN ('[', '{{')) AS depth,
        IF({outer_depth} <= 1, concat(_state.kept, _token), _state.kept) AS kept)"""

    def prune_nested(json_text: str) -> str:
        tokens = f"regexp_extract_all({json_text}, {_BRACKET_OR_CONTENT}, 0)"
        top_level = (
            f"aggregate({tokens}, struct(0 AS depth, '' AS kept), {merge_fn}).kept"
        )
        return f"IF({_exceeds_parser_depth(json_text)}, {top_level}, {json_text})"

    return let(text, prune_nested)


def limit_json_depth(text: str) -> Column:
    """Limit the nesting depth of the JSON in the SQL expression `text` so that Spark can parse it.

    Containers nested too deeply are encoded as strings, which `restore_depth` decodes. Only texts that
    have many brackets and fail Spark's parser are sent to the Python UDF.
    """

    @arrow_udf("STRING")
    def limit_depth_udf(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return texts
        return pa.array(
            [text and _stringify_deep_containers(text) for text in texts.to_pylist()],
            pa.string(),
        )

    return coalesce(
        limit_depth_udf(expr(f"IF({_exceeds_parser_depth(text)}, {text}, NULL)")),
        expr(text),
    )

"""Expose the privacy rules as SQL functions for analysts using Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from telemill.functions.fingerprints import (
    hash_shape,
    message_fingerprint,
    normalize_message,
)
from telemill.functions.pii import is_sensitive_key, scrub_text
from telemill.functions.pseudonyms import pseudonym
from telemill.functions.routes import route_name, strict_path, strict_url
from telemill.functions.statements import mask_sql

# Maps each rule to its STRING parameter names. Rules are registered under their Python names.
SQL_FUNCTIONS = {
    scrub_text: ("text",),
    is_sensitive_key: ("field_name",),
    normalize_message: ("message",),
    hash_shape: ("shape",),
    message_fingerprint: ("message",),
    pseudonym: ("user_id", "user_key"),
    route_name: ("name",),
    strict_path: ("path",),
    strict_url: ("url",),
    mask_sql: ("statement", "db_system"),
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register the rules as temporary SQL functions. Spark inlines them, so no Python runs per row."""
    for function, parameters in SQL_FUNCTIONS.items():
        signature = ", ".join(f"{name} STRING" for name in parameters)
        body = function.sql(*parameters)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {function.__name__}({signature}) RETURN {body}"
        )

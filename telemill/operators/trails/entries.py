"""Convert breadcrumb rows into trail entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from telemill.functions.events import DEFAULT_CATEGORY, DEFAULT_SEVERITY
from telemill.functions.pii import scrub_texts
from telemill.functions.pii_json import object_or_empty
from telemill.functions.rule import let, rule
from telemill.plans.columns import with_columns_no_pushdown

TRAIL_LENGTH = 30


@rule
def after_last_clear(crumbs: str) -> str:
    """Return the elements of an ordered breadcrumb array that follow the last one with `is_clear` set."""

    def slice_tail(rows: str) -> str:
        position_from_end = (
            f"int(array_position(array_append(reverse({rows}.is_clear), true), true))"
        )
        return f"slice({rows}, size({rows}) + 2 - {position_from_end}, size({rows}))"

    return let(crumbs, slice_tail)


def trail_entries(breadcrumbs: DataFrame) -> DataFrame:
    """Add each breadcrumb's `entry` in event payload format, applying defaults and scrubbing PII if `scrub_pii` is set.

    Data that is not a JSON object is replaced with an empty object.
    """
    texts_expr = f"array(coalesce(category, '{DEFAULT_CATEGORY}'), message, coalesce(severity, '{DEFAULT_SEVERITY}'))"
    cleaned = with_columns_no_pushdown(
        breadcrumbs,
        texts=expr(f"IF(scrub_pii, {scrub_texts.sql(texts_expr)}, {texts_expr})"),
        data=object_or_empty("data_json", "scrub_pii"),
    )
    entry_expr = "struct(texts[0] AS category, texts[1] AS message, texts[2] AS level, recorded_at AS timestamp, data)"
    return cleaned.selectExpr(*breadcrumbs.columns, f"{entry_expr} AS entry")

"""Message template mining, which merges issues that differ only in unquoted names or codes.

Fingerprints detect variable values only by pattern. Here a word also counts as a variable if, within
its exception class, many distinct words appear between the same neighbours. Variants are counted over
distinct normalized messages, so a noisy issue cannot bias the result. No pairwise comparison is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.fingerprints import hash_shape, message_shape
from telemill.functions.pii import LABELS
from telemill.functions.rule import quote, rule
from telemill.functions.text import Replacement, apply_replacements
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.session import materialize
from telemill.sources.inputs import read_input

WILDCARD = "<*>"

# Values detectable by pattern: placeholders, redaction markers and any word containing a digit.
_VALUE_REPLACEMENTS = (
    Replacement(
        rf"\[(?:{'|'.join(LABELS)}) FILTERED\]|<(?:n|str|uuid|email)>", WILDCARD
    ),
    Replacement(r"(?U)\b(?=[^\W\d]*+\d)\w++", WILDCARD),
)
# Collapse lists and compound values of any length into a single wildcard.
_WILDCARD_RUN_REPLACEMENTS = (
    Replacement(r"(?U)<\*>(?:[\s,.:/_+-]*+<\*>)++", WILDCARD),
)
_WORD_PATTERN = quote(r"(?U)\S+")
# Offsets of the neighbours that form a word's context. The wider pairs skip over an adjacent value.
_CONTEXT_OFFSETS = ((-1, 1), (-1, 2), (-2, 1))


def _slots(issues: DataFrame) -> DataFrame:
    """Return one row per issue, word and context, for contexts with at least one non-wildcard word."""

    def context_hash_sql(left_offset: int, right_offset: int) -> str:
        left, right = (
            f"coalesce(get(words, position + {offset}), '')"
            for offset in (left_offset, right_offset)
        )
        has_fixed_word = (
            f"{left} NOT IN ('', '{WILDCARD}') OR {right} NOT IN ('', '{WILDCARD}')"
        )
        return f"IF({has_fixed_word}, xxhash64(exception_class, {left_offset}, {left}, {right_offset}, {right}), NULL)"

    contexts = ", ".join(context_hash_sql(*offsets) for offsets in _CONTEXT_OFFSETS)
    word_structs = f"""transform(words,
        (word, position) -> struct(position, xxhash64(word) AS word, array({contexts}) AS contexts))"""
    return (
        issues.selectExpr("exception_class", "fingerprint", f"inline({word_structs})")
        .selectExpr(
            "exception_class",
            "fingerprint",
            "position",
            "word",
            "explode(contexts) AS context",
        )
        .where("context IS NOT NULL")
    )


def _tokenize_issue_messages(captures: DataFrame) -> DataFrame:
    """Return one row per issue with its message's `words`, after masking pattern-matched values as wildcards."""
    issue_key = ["project_id", "exception_class", "normalized"]
    normalized = captures.withColumn("normalized", message_shape("message"))
    masked_message = apply_replacements(
        "normalized", _VALUE_REPLACEMENTS + _WILDCARD_RUN_REPLACEMENTS
    )
    return aggregate(
        normalized, issue_key, "count(DISTINCT capture_id) AS event_count"
    ).selectExpr(
        "*",
        f"{hash_shape.sql('normalized')} AS fingerprint",
        f"regexp_extract_all({masked_message}, {_WORD_PATTERN}, 0) AS words",
    )


@rule
def _template(words: str, positions: str, *, min_fixed_share: float) -> str:
    fixed_positions = (
        f"array_except(transform({words}, (_word, _at) -> _at), {positions})"
    )
    masked_words = f"""sort_array(concat(transform({fixed_positions}, _at -> struct(_at AS position, {words}[_at] AS word)),
        transform({positions}, _at -> struct(_at AS position, '{WILDCARD}' AS word)))).word"""
    template_words = f"IF(array_size({positions}) <= size({words}) * {1 - min_fixed_share}, {masked_words}, {words})"
    return apply_replacements(
        f"array_join({template_words}, ' ')", _WILDCARD_RUN_REPLACEMENTS
    )


def mine_templates(
    captures: DataFrame, min_variants: int = 4, min_fixed_share: float = 0.4
) -> DataFrame:
    """Return one row per issue with its `template` and the project's issue and event counts for that template.

    A word becomes a wildcard if at least `min_variants` distinct words appear in one of its contexts.
    A message that would keep less than `min_fixed_share` of its words keeps them all instead.
    """
    fingerprint_key = ["exception_class", "fingerprint"]
    issues = materialize(_tokenize_issue_messages(captures))
    word_contexts = _slots(issues)
    variable_contexts = aggregate(
        word_contexts, ["context"], "count(DISTINCT word) AS variants"
    ).where(f"variants >= {min_variants}")
    wildcard_positions = aggregate(
        lookup_join(word_contexts, variable_contexts, ["context"], "left_semi"),
        fingerprint_key,
        "collect_set(position) AS positions",
    )
    template = _template("words", "positions", min_fixed_share=min_fixed_share)
    templated_issues = materialize(
        lookup_join(issues, wildcard_positions, fingerprint_key)
        .select(
            "project_id",
            *fingerprint_key,
            "normalized",
            "event_count",
            template.alias("template"),
        )
        .withColumn("template_id", hash_shape("template"))
    )
    template_key = ["project_id", "exception_class", "template_id"]
    totals = aggregate(
        templated_issues,
        template_key,
        "count(*) AS template_issues",
        "sum(event_count) AS template_events",
    )
    return lookup_join(templated_issues, totals, template_key)


def message_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine message templates to merge issues whose fingerprints differ only because of names or codes."""
    return mine_templates(read_input(spark, data_dir, "error_captures", spread=True))

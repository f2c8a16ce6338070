"""Extract SQL statements from telemetry, mask their literals and list the objects they reference."""

from __future__ import annotations

from telemill.functions.json_values import as_string, member, parse_object
from telemill.functions.rule import sql_lambda, let, quote, quote_all, rule
from telemill.functions.text import is_blank, trim_space

MAX_STATEMENT_LENGTH = 4000
MAX_NAMES = 10
MAX_NAME_LENGTH = 200
MAX_CAUSES = 4

# Span data keys that describe a database call.
SYSTEM_KEY = "db.system"
STATEMENT_KEY = "db.statement"
# Database systems where double quotes delimit string literals rather than identifiers.
DOUBLE_QUOTE_SYSTEMS = ("mysql", "mariadb")
# Leading keywords that are reported as a statement's operation.
OPERATIONS = (
    "SELECT",
    "INSERT",
    "UPDATE",
    "DELETE",
    "MERGE",
    "WITH",
    "CALL",
    "EXEC",
    "EXECUTE",
    "CREATE",
    "ALTER",
    "DROP",
    "TRUNCATE",
)
# Keywords that can appear in place of a table name.
NON_OBJECT_KEYWORDS = (
    "select",
    "set",
    "values",
    "where",
    "lateral",
    "only",
    "unnest",
    "generate_series",
)
# Functions in `SELECT f(...)` that should not be reported as stored procedures.
BUILT_IN_FUNCTIONS = (
    "count",
    "sum",
    "min",
    "max",
    "avg",
    "now",
    "coalesce",
    "nullif",
    "lower",
    "upper",
    "length",
    "concat",
    "cast",
    "date_trunc",
    "current_timestamp",
    "current_date",
    "row_number",
    "rank",
    "json_build_object",
    "json_agg",
    "array_agg",
)


def _quoted_pattern(delimiter: str) -> str:
    # Without possessive quantifiers, Java's regex engine recurses per character and overflows on long literals.
    return (
        rf"{delimiter}(?:[^{delimiter}\\]++|\\.?+|{delimiter}{delimiter})*+{delimiter}?"
    )


# Patterns for each literal type. An unterminated literal extends to the end of the statement.
_STRING = r"(?:(?<![\w$])(?:[EXNBexnb]|[Uu]&))?" + _quoted_pattern("'")
_DOUBLE_QUOTED = _quoted_pattern('"')
_DOLLAR_QUOTED = r"(\$[A-Za-z_]*\$).*?(?:\1|\z)"
_NUMBER = (
    r"(?<![\w$.])(?i:0x\p{XDigit}+|0b[01]+|(?:\d+(?:\.\d+)?|\.\d+)(?:e[+-]?\d+)?)(?!\w)"
)
# This lookahead rejects most positions early, which halves the search time.
_LITERAL_START = r"""(?s)(?=['"$.0123456789]|.['&])"""


def _literal_pattern(*extra_patterns: str) -> str:
    return quote(
        f"{_LITERAL_START}(?:{'|'.join((_STRING, _DOLLAR_QUOTED, _NUMBER, *extra_patterns))})"
    )


_NAME_PART = r'(?:[\w$#@]++|"[^"]++"|\[[^\]]++\]|`[^`]++`)'
_NAME = rf"{_NAME_PART}(?:\.{_NAME_PART})*+"
_FULL_NAME_PATTERN = quote(rf"(?U)\A{_NAME}\z")
_FUNCTIONS_WITH_FROM = quote(r"(?iU)\b(?:EXTRACT|SUBSTRING|TRIM|OVERLAY)\s*\([^()]*\)")
_PROCEDURE_CALL = quote(
    rf"(?iU)\b(?:CALL|EXEC(?:UTE)?|PERFORM)\s+(?!(?:IMMEDIATE|FUNCTION|PROCEDURE)\b)({_NAME})"
)
# Groups: 1 a table function, 2 a table or view.
_TABLE_SOURCES = quote(
    rf"(?iU)\b(?:(?:FROM|JOIN)\s+({_NAME})\s*\(|(?:FROM|JOIN|INTO|UPDATE|TABLE)\s+({_NAME}))"
)
_SELECTED_FUNCTION = quote(rf"(?isU)\A(?=\s*SELECT\s+({_NAME})\s*\()(?!.*\bFROM\b)")
_LEADING_WORD = quote(r"(?U)\A\s*(\w+)")

# Formats that database libraries use to embed the failing statement in an error message.
_WHILE_EXECUTING = quote("(?s)while executing `(.*)`")
_WHILE_COMPILING = quote("(?s)while compiling:(.*)")


@rule
def mask_sql(statement: str, system: str = "''") -> str:
    """Replace string and numeric literals with '?' and truncate for storage. Return null if blank."""

    def mask_literals(text: str) -> str:
        masked = f"""IF(lower({system}) IN ({quote_all(DOUBLE_QUOTE_SYSTEMS)}),
            regexp_replace({text}, {_literal_pattern(_DOUBLE_QUOTED)}, '?'),
            regexp_replace({text}, {_literal_pattern()}, '?'))"""
        return f"IF({is_blank.sql(text)}, NULL, {let(masked, truncate)})"

    def truncate(text: str) -> str:
        limit = MAX_STATEMENT_LENGTH
        return f"IF(length({text}) > {limit}, concat(substr({text}, 1, {limit}), '...'), {text})"

    return let(statement, mask_literals)


@rule
def database_call(system: str, statement: str, data_json: str) -> str:
    """Return a database span's `system` and `masked` statement from its columns, falling back to its JSON data."""

    def build_struct(data: str) -> str:
        def coalesce_with_data(column: str, key: str) -> str:
            return f"coalesce({column}, {as_string.sql(member.sql(data, key=key))})"

        return let(
            f"lower({trim_space.sql(coalesce_with_data(system, SYSTEM_KEY))})",
            lambda system_name: f"""struct(IF({system_name} = '', NULL, {system_name}) AS system,
                {mask_sql.sql(coalesce_with_data(statement, STATEMENT_KEY), system_name)} AS masked)""",
        )

    return let(
        f"IF({system} IS NULL OR {statement} IS NULL, {parse_object.sql(data_json)}, NULL)",
        build_struct,
    )


def _extract_names_except(
    text: str, pattern: str, group: int, excluded: tuple[str, ...]
) -> str:
    predicate = sql_lambda(
        lambda name: f"{name} != '' AND lower({name}) NOT IN ({quote_all(excluded)})"
    )
    return f"filter(regexp_extract_all({text}, {pattern}, {group}), {predicate})"


def _limit_distinct_names(names: str) -> str:
    truncated = f"transform({names}, {sql_lambda(lambda name: f'substr({name}, 1, {MAX_NAME_LENGTH})')})"
    valid_names = f"filter({truncated}, {sql_lambda(lambda name: f'{name} RLIKE {_FULL_NAME_PATTERN}')})"
    return f"slice(array_distinct({valid_names}), 1, {MAX_NAMES})"


@rule
def sql_objects(masked: str) -> str:
    """Extract the `operation`, `procedures` and `relations` of a statement.

    The statement must already be masked, so that keywords inside string literals are not parsed as SQL.
    """

    def build_struct(text: str) -> str:
        operation = let(
            f"upper(regexp_extract({text}, {_LEADING_WORD}, 1))",
            lambda word: f"IF({word} IN ({quote_all(OPERATIONS)}), {word}, NULL)",
        )
        procedures = f"""concat(regexp_extract_all({text}, {_PROCEDURE_CALL}, 1),
            {_extract_names_except(text, _TABLE_SOURCES, 1, NON_OBJECT_KEYWORDS)},
            {_extract_names_except(text, _SELECTED_FUNCTION, 1, BUILT_IN_FUNCTIONS)})"""
        relations = _extract_names_except(text, _TABLE_SOURCES, 2, NON_OBJECT_KEYWORDS)
        return f"""IF({text} IS NULL, NULL, struct({operation} AS operation,
            {_limit_distinct_names(procedures)} AS procedures, {_limit_distinct_names(relations)} AS relations))"""

    return let(f"regexp_replace({masked}, {_FUNCTIONS_WITH_FROM}, ' ')", build_struct)


@rule
def failing_statement(sql_text: str, message: str, causes: str) -> str:
    """Return the SQL that caused an error as `statement`, `depth` and `found_in`, or null if none is found.

    The error is searched first, then its causes from outermost to innermost. At each level, the
    statement property takes precedence over the message.
    """
    sources = {
        "property": "_link.sql_text",
        "executing": f"regexp_extract(_link.message, {_WHILE_EXECUTING}, 1)",
        "compiling": trim_space.sql(
            f"regexp_extract(_link.message, {_WHILE_COMPILING}, 1)"
        ),
    }
    candidates = ", ".join(
        f"struct({expr} AS statement, _depth AS depth, '{source}' AS found_in)"
        for source, expr in sources.items()
    )
    chain = f"concat(array(struct({sql_text} AS sql_text, {message} AS message)), slice({causes}, 1, {MAX_CAUSES}))"
    has_statement = sql_lambda(
        lambda candidate: f"NOT {is_blank.sql(f'{candidate}.statement')}"
    )
    return f"get(filter(flatten(transform({chain}, (_link, _depth) -> array({candidates}))), {has_statement}), 0)"

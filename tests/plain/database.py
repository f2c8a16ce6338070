"""Reference logic for extracting SQL statements from errors and spans."""

from __future__ import annotations

from tests.plain import rules
from tests.plain.rules import groups, mask


def parse_database_call(span) -> tuple[str | None, str | None]:
    fields = rules.parse_json(span.data_json) or {}
    system = (
        rules.string(fields.get("db.system"))
        if span.db_system is None
        else span.db_system
    )
    statement = (
        rules.string(fields.get("db.statement"))
        if span.db_statement is None
        else span.db_statement
    )
    system = rules.strip(system).lower() or None
    return system, mask(statement, system)


def extract_statement(error) -> tuple:
    """Return (statement, depth, source) for the first SQL in the exception chain, or (None, None, None)."""
    candidates = []
    for depth, exception in enumerate([vars(error), *error.causes[:4]]):
        message = (exception or {}).get("message") or ""
        candidates += [
            ((exception or {}).get("sql_text"), depth, "property"),
            (
                message.partition("while executing `")[2].rpartition("`")[0],
                depth,
                "executing",
            ),
            (rules.strip(message.partition("while compiling:")[2]), depth, "compiling"),
        ]
    return next(
        (candidate for candidate in candidates if rules.strip(candidate[0])),
        (None, None, None),
    )

"""Define reusable Spark SQL expressions that work in both the DataFrame API and SQL queries."""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr, struct

_IDENTIFIER_PATTERN = re.compile(r"[\w.]+")
_NOOP_MERGE = "(_kept, _none) -> _kept"
_variable_counter = itertools.count()


class SqlTemplate:
    """A SQL expression template. Call it to get a Column, or use `sql` to embed it in other SQL.

    Positional arguments are columns, column names or SQL expressions. Keyword arguments are
    Python constants that configure the generated expression.
    """

    def __init__(self, template: Callable[..., str]):
        self._template = template
        functools.update_wrapper(self, template)

    def sql(self, *args: str, **options) -> str:
        operands = [
            arg if _IDENTIFIER_PATTERN.fullmatch(arg) else f"({arg})" for arg in args
        ]
        return f"({self._template(*operands, **options)})"

    def __call__(self, *args: Column | str, **options) -> Column:
        if all(isinstance(arg, str) for arg in args):
            return expr(self.sql(*args, **options))
        columns = [expr(arg) if isinstance(arg, str) else arg for arg in args]
        args_struct = struct(
            *(column.alias(f"_{index}") for index, column in enumerate(columns))
        )
        return bind(
            args_struct,
            lambda row: self.sql(
                *(f"{row}._{index}" for index in range(len(columns))), **options
            ),
        )


def rule(template: Callable[..., str]) -> SqlTemplate:
    """Decorate a function that builds a SQL expression from SQL operands, making it a `SqlTemplate`."""
    return SqlTemplate(template)


def sql_lambda(body: Callable[[str], str]) -> str:
    """Build a SQL lambda with a unique variable name to avoid shadowing columns or other lambda variables."""
    variable = f"_v{next(_variable_counter)}"
    return f"{variable} -> {body(variable)}"


def let(value: str, body: Callable[[str], str]) -> str:
    """Bind `value` to a variable so it is evaluated once, however often `body` references it."""
    if _IDENTIFIER_PATTERN.fullmatch(value):
        return body(value)
    # Aggregating an empty array passes the initial value straight to the finish function: Spark's cheapest binding.
    return f"aggregate(array(), {value}, {_NOOP_MERGE}, {sql_lambda(body)})"


def bind(value: Column, body: Callable[[str], str]) -> Column:
    """Column equivalent of `let`."""
    return call_function(
        "aggregate", array(), value, expr(_NOOP_MERGE), expr(sql_lambda(body))
    )


def quote(text: str) -> str:
    """Quote a constant as a SQL string literal. Use `lit` for data, because Spark substitutes ${...} in SQL text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_all(values: Iterable[str]) -> str:
    """Quote `values` as comma-separated literals for an IN list or an array."""
    return ", ".join(map(quote, values))

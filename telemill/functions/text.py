"""String helpers. Whitespace means Unicode whitespace, and lengths are in code points."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from telemill.functions.rule import quote, quote_all, rule

_NON_WHITESPACE = quote(r"(?U)\S")
_SURROUNDING_WHITESPACE = quote(r"(?U)\A\s++|(?<!\s)\s++\z")


def word_bounded(first_char: str, rest: str) -> str:
    """Build a regex matching `first_char` then `rest`, with no adjacent ASCII letter, digit or '_'.

    Placing the lookbehind after the first character makes the search several times faster.
    """
    return rf"{first_char}(?<!\w.){rest}(?!\w)"


@rule
def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only whitespace."""
    return f"NOT coalesce({text} RLIKE {_NON_WHITESPACE}, false)"


@rule
def trim_space(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({text}, {_SURROUNDING_WHITESPACE}, '')"


@rule
def known_or_other(text: str, *, known: Iterable[str]) -> str:
    """Return the text if it exactly matches a value in `known`, otherwise 'other'."""
    return f"IF({text} IN ({quote_all(known)}), {text}, 'other')"


@dataclass(frozen=True)
class Replacement:
    """A regex substitution that replaces every match of `pattern`.

    `by` is a replacement string, or a function that maps a match to a SQL expression. `only_if` is a
    cheap SQL prefilter on the input `{0}` that lets most rows skip the regex. It must be true for
    every input that the pattern matches.
    """

    pattern: str
    by: str | Callable[[str], str]
    only_if: str | None = None

    def applies_to(self, text: str) -> str:
        return self.only_if.format(text) if self.only_if else "true"

    def apply(self, text: str) -> str:
        regex = quote(self.pattern)
        if isinstance(self.by, str):
            return f"regexp_replace({text}, {regex}, {quote(self.by)})"
        parts = f"""zip_with(split({text}, {regex}, -1), regexp_extract_all({text}, {regex}, 0),
            (_gap, _match) -> IF(_match IS NULL, _gap, concat(_gap, {self.by("_match")})))"""
        return f"IF({text} RLIKE {regex}, array_join({parts}, ''), {text})"


def contains_prefilter(*substrings: str) -> str:
    """Build an `only_if` prefilter that requires all of `substrings`."""
    return " AND ".join(
        f"contains({{0}}, {quote(substring)})" for substring in substrings
    )


def regex_prefilter(pattern: str, substring: str) -> str:
    """Build an `only_if` prefilter that requires `substring` and a match of the cheaper regex `pattern`."""
    return f"{contains_prefilter(substring)} AND {{0}} RLIKE " + quote(pattern).replace(
        "{", "{{"
    ).replace("}", "}}")


def apply_replacements(text: str, replacements: Sequence[Replacement]) -> str:
    """Build SQL that applies the replacements in order, each to the whole text."""
    when_clauses = " ".join(
        f"WHEN _pass = {index} AND {replacement.applies_to('_text')} THEN {replacement.apply('_text')}"
        for index, replacement in enumerate(replacements)
    )
    return f"aggregate(sequence(0, {len(replacements) - 1}), {text}, (_text, _pass) -> CASE {when_clauses} ELSE _text END)"

"""Normalize texts into templates: lowercase tokens with typed placeholders for numbers, names and units."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from telemill.llm.arrays import to_list_array
from telemill.llm.hashing import mix64, slice_hashes, window_hashes
from telemill.llm.texts import (
    DIGIT,
    IDEOGRAPH,
    LETTER,
    MARK,
    OTHER,
    UNIT_SIGN,
    CharacterTable,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
# Units of length, mass, volume, time, speed, currency and proportion. Unit names also match with a plural "s".
UNIT_SYMBOLS = "mm cm m km ft feet inches mi mg g kg lb lbs oz ml l sec min hr hrs mph kph usd eur gbp yen".split()
UNIT_NAMES = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile gram
    kilogram ton tonne ounce pound liter litre gallon pint second minute hour day week month year dollar euro cent
    rupee percent degree""".split()
# Words that often start a sentence, so capitalization does not mark them as names.
SENTENCE_START_WORDS = """a after all an and are as at before but by calculate can compute determine did do does each
    every find for from given he her his how if in is it its let no of on or she so solve suppose that the their then
    there these they this to we what when where which while who why will with you""".split()


@dataclass(frozen=True)
class TokenBatch:
    """Flattened tokens of a batch of texts: each token's hash and role, plus text and line offsets.

    `continues` marks the non-initial words of a multi-word name or number, such as "Mary Ann" or "twenty-five".
    """

    values: np.ndarray
    roles: np.ndarray
    continues: np.ndarray
    offsets: np.ndarray
    lines: np.ndarray

    def with_whole_values(self) -> TokenBatch:
        """Return a batch with each multi-word name or number merged into a single token."""
        starts = np.flatnonzero(~self.continues)
        values = self.values[starts]
        ends = np.append(starts, len(self.values))[1:]
        multi_word = np.flatnonzero(ends - starts > 1)
        values[multi_word] = slice_hashes(
            self.values, starts[multi_word], ends[multi_word]
        )
        offsets = np.searchsorted(starts, self.offsets)
        lines = np.searchsorted(starts, self.lines)
        return TokenBatch(
            values, self.roles[starts], self.continues[starts], offsets, lines
        )

    def window_keys(self, width: int, verbatim: bool) -> np.ndarray:
        """Hash each sliding window of `width` tokens, using the tokens if `verbatim` and their template otherwise."""
        symbols = (
            self.values
            if verbatim
            else np.where(self.roles == LITERAL, self.values, self.roles)
        )
        return mix64(window_hashes(symbols, width) + verbatim)

    def slots(self, positions: np.ndarray, width: int) -> pa.ListArray:
        """Return the hashes of each window's placeholder values. The lowest bit is set only for names."""
        window_indices = positions[:, None] + np.arange(width)
        is_slot = self.roles[window_indices] != LITERAL
        slot_indices = window_indices[is_slot]
        return to_list_array(
            self.values[slot_indices].view(np.int64) & ~1
            | (self.roles[slot_indices] == NAME),
            is_slot.sum(axis=1),
        )


class CanonicalTokenizer:
    """Splits texts into words, numbers, ideographs and unit signs next to numbers. Everything else is dropped.

    A word is a name if only the first of its first two letters is uppercase and it is in none of the word lists.
    """

    def __init__(self, char_table: CharacterTable):
        self._alphabet = char_table
        self._kind = np.where(
            char_table.kind == MARK, np.uint8(LETTER), char_table.kind
        )
        units = [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]
        words_by_role = {
            LITERAL: SENTENCE_START_WORDS,
            NUMBER: NUMBER_WORDS,
            UNIT: units,
        }
        role_by_word = {
            word: role for role, words in words_by_role.items() for word in words
        }
        code_points, offsets = char_table.code_points(pa.array(list(role_by_word)))
        word_hashes = slice_hashes(
            char_table.lower[code_points], offsets[:-1] + 1, offsets[1:] - 1
        )
        order = np.argsort(word_hashes)
        self._listed = word_hashes[order]
        self._listed_roles = np.array(list(role_by_word.values()), np.uint8)[order]

    def tokens(self, texts: pa.Array) -> TokenBatch:
        code_points, text_offsets = self._alphabet.code_points(texts)
        kind = self._kinds(code_points)
        lower = self._alphabet.lower[code_points]
        boundaries = (
            np.flatnonzero((kind[1:] != kind[:-1]) | (kind[1:] >= IDEOGRAPH)) + 1
        )
        is_token = kind[boundaries[:-1]] != OTHER
        starts = boundaries[:-1][is_token]
        ends = boundaries[1:][is_token]
        hashes = slice_hashes(lower, starts, ends)

        roles = np.full(len(starts), LITERAL, np.uint8)
        is_upper = code_points != lower
        roles[is_upper[starts] & ~is_upper[starts + 1] & (ends - starts > 1)] = NAME
        roles[kind[starts] == DIGIT] = NUMBER
        roles[kind[starts] == UNIT_SIGN] = UNIT
        lookup_indices = np.searchsorted(self._listed[:-1], hashes)
        is_listed = self._listed[lookup_indices] == hashes
        roles[is_listed] = self._listed_roles[lookup_indices[is_listed]]

        # Consecutive texts are separated by two spaces, so a multi-word value never spans texts.
        is_adjacent = (starts == np.roll(ends, 1) + 1) & np.isin(
            code_points[starts - 1], (ord(" "), ord("-"))
        )
        continues = (
            is_adjacent
            & (roles == np.roll(roles, 1))
            & ((roles == NAME) | (roles == NUMBER) & is_listed)
        )
        line_breaks = np.append(
            text_offsets, np.flatnonzero((lower == ord("\n")) | (lower == ord("\r")))
        )
        return TokenBatch(
            hashes,
            roles,
            continues,
            np.searchsorted(starts, text_offsets),
            np.searchsorted(starts, line_breaks),
        )

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        """Classify characters in context.

        A period or comma between digits is part of the number. A unit sign only counts within two
        characters of a digit.
        """
        kind = self._kind[code_points]
        is_digit = np.pad(kind == DIGIT, 2)
        between_digits = np.flatnonzero(is_digit[1:-3] & is_digit[3:-1])
        kind[
            between_digits[np.isin(code_points[between_digits], (ord("."), ord(",")))]
        ] = DIGIT
        kind[
            (kind == UNIT_SIGN)
            & ~(is_digit[:-4] | is_digit[1:-3] | is_digit[3:-1] | is_digit[4:])
        ] = OTHER
        return kind

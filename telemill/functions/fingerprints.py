"""Message normalisation and one-way fingerprints, used to group errors without revealing their text."""

from __future__ import annotations

from collections.abc import Sequence

from telemill.functions.pii import EMAIL, scrub_text
from telemill.functions.rule import let, quote, rule
from telemill.functions.text import (
    Replacement,
    contains_prefilter,
    apply_replacements,
    word_bounded,
)

# Values that vary between messages of the same issue and their placeholders, in replacement order.
FREE_TEXT_REPLACEMENTS = (
    Replacement(EMAIL, "<email>", contains_prefilter("@")),
    Replacement(r'"[^"\r\n]*+"', "<str>", contains_prefilter('"')),
    Replacement(word_bounded("'", r"[^'\r\n]*+'"), "<str>", contains_prefilter("'")),
)
ID_AND_NUMBER_REPLACEMENTS = (
    Replacement(r"0x\p{XDigit}{4,}", "0x", contains_prefilter("0x")),
    Replacement(
        word_bounded(
            r"\p{XDigit}", r"\p{XDigit}{7}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
        ),
        "<uuid>",
        contains_prefilter("-"),
    ),
    Replacement(word_bounded(r"\d", r"\d*+"), "<n>"),
)

_FINGERPRINT_PATTERN = quote(r"\A[0-9a-fA-F]{32}\z")


@rule
def normalize_message(
    message: str,
    *,
    values: Sequence[Replacement] = FREE_TEXT_REPLACEMENTS + ID_AND_NUMBER_REPLACEMENTS,
) -> str:
    """Replace the variable values in a message with placeholders. Null is treated as an empty string."""
    return apply_replacements(f"coalesce({message}, '')", values)


@rule
def hash_shape(shape: str) -> str:
    """Return the fingerprint of a normalised message: the first 32 hex digits of its SHA-256."""
    return f"substr(sha2({shape}, 256), 1, 32)"


@rule
def message_shape(message: str) -> str:
    """Redact PII from a raw message, then normalise it."""
    return normalize_message.sql(scrub_text.sql(message))


@rule
def message_fingerprint(message: str) -> str:
    """Compute the fingerprint of a raw message by redacting, normalising and hashing it."""
    return hash_shape.sql(message_shape.sql(message))


@rule
def keep_or_make_fingerprint(fingerprint: str, message: str) -> str:
    """Return the event's fingerprint, lowercased, if well formed. Otherwise compute one without redacting the message."""
    computed = hash_shape.sql(normalize_message.sql(message))
    return let(
        fingerprint,
        lambda existing: f"IF({existing} RLIKE {_FINGERPRINT_PATTERN}, lower({existing}), {computed})",
    )

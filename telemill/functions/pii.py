"""Redaction of PII and secrets in free text, and detection of sensitive field names.

Projects cannot add custom patterns, because one badly written regex would stall every job.
"""

from __future__ import annotations

from telemill.functions.rule import sql_lambda, let, quote, rule
from telemill.functions.text import (
    Replacement,
    contains_prefilter,
    regex_prefilter,
    apply_replacements,
    word_bounded,
)

# Placeholder for the value of a sensitive field.
REDACTED_VALUE = "[FILTERED]"

# Substrings of field names whose values are always redacted.
SENSITIVE_KEY_PARTS = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "apikey",
    "authorization",
    "bearer",
    "creditcard",
    "cardnum",
    "cvv",
    "cvc",
    "iban",
    "accountnumber",
    "routingnumber",
    "bankaccount",
    "ssn",
    "socialsecurity",
    "privatekey",
)

# Issuer identification number (IIN) prefixes of the card networks.
CARD_PREFIXES = (
    "4",
    "51-55",
    "2221-2720",
    "34",
    "36",
    "37",
    "300-305",
    "3528-3589",
    "6011",
    "62",
    "644-649",
    "65",
)

# Anchor each match to the end of the previous one or the start of a word. This keeps matching
# linear on long words that have no '@'.
EMAIL = r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# If no JWT starts at the first 'ey' in a run of token characters, none starts at a later one. Each run
# is therefore tried only once, and the capture group preserves the prefix before that 'ey'.
_JWT = r"(?<![\w-])(?>([\w-]*?)(?U:\b)ey)[\w-]{10,}+\.[\w-]{10,}+\.[\w-]{10,}(?U:\b)"

# The alternatives match every IBAN, SSN and card number respectively, with few false positives.
_NUMBER_PREFILTER = quote(
    r"\p{Nd}(?:(?<=(?<!\w)[A-Z]{2}\d)\d|-\p{Nd}{2}-\p{Nd}{4}|(?:[ -]?\p{Nd}){12})"
)

# Values detected by regex alone, as (label, pattern, prefilter) in replacement order.
# Numeric patterns have no prefilter of their own: they share `_NUMBER_PREFILTER`.
PII_PATTERNS = (
    ("EMAIL", EMAIL, contains_prefilter("@")),
    ("SSN", r"(?U)\b\d{3}-\d{2}-\d{4}\b", None),
    ("CREDIT CARD", r"(?U)\b(?:\d{4}[ -]){3}\d{1,4}\b", None),
    (
        "BEARER TOKEN",
        r"(?iU)\bBearer\s+[A-Za-z0-9._~+/-]+=*",
        "contains(lower({0}), 'bearer')",
    ),
    ("JWT", _JWT, regex_prefilter(r"\.[\w-]{10,}+\.[\w-]{10}", "ey")),
    ("AWS KEY", r"(?U)\bAKIA[0-9A-Z]{16}\b", contains_prefilter("AKIA")),
    (
        "STRIPE KEY",
        r"(?U)\b[sr]k_(?:live|test)_[A-Za-z0-9]{10,}\b",
        regex_prefilter("k_(?:live|test)_", "k_"),
    ),
    (
        "GITHUB TOKEN",
        r"(?U)\bgh[pousr]_[A-Za-z0-9]{20,}\b",
        regex_prefilter("gh[pousr]_", "gh"),
    ),
)
LABELS = ("IBAN", *(label for label, _, _ in PII_PATTERNS))

_IBAN_PATTERN = word_bounded(
    "[A-Z]", r"[A-Z]\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,4})?)"
)
# Runs of digit groups long enough for a card number. Possessive quantifiers avoid stack overflow on long input.
_DIGIT_GROUPS = word_bounded(r"\d", r"(?=(?:[ -]?\d){12})\d*+(?:[ -]\d++(?!\w))*+")
# At the start of each group in such a run, captures the longest sequence of groups with a valid card length.
_CARD_CANDIDATES = quote(r"(?<!\d)(?=(\d(?:[ -]?\d){12,18}(?!\d))|)\d")
# 13 to 19 digits, with up to 18 separators among them.
_TAGGED_CARD = quote(
    "<(?:"
    + "|".join(rf"{length}>(?:(?:<\d+>)?.){{{length}}}" for length in range(13, 38))
    + ")"
)


def marker(label: str) -> str:
    """Return the placeholder that replaces a redacted value of this type."""
    return f"[{label} FILTERED]"


@rule
def is_sensitive_key(key: str) -> str:
    """Check whether a field name indicates a sensitive value, ignoring case and punctuation."""
    return f"regexp_replace(lower({key}), '[^a-z0-9]', '') RLIKE {quote('|'.join(SENSITIVE_KEY_PARTS))}"


@rule
def is_iban(text: str) -> str:
    """Check whether a string of uppercase letters, digits and spaces is an IBAN with a valid mod-97 checksum."""

    def validate(iban: str) -> str:
        rotated_chars = f"split(concat(substr({iban}, 5), substr({iban}, 1, 4)), '')"
        # Digits keep their value, and letters map to A = 10, B = 11 and so on.
        merge_fn = "(_rest, _sign) -> (IF(_sign > '9', _rest * 100 - 55, _rest * 10 - 48) + ascii(_sign)) % 97"
        return f"{iban} RLIKE '^.{{15,34}}$' AND aggregate({rotated_chars}, 0, {merge_fn}) = 1"

    return let(f"replace({text}, ' ', '')", validate)


@rule
def is_card_number(text: str) -> str:
    """Check whether digits, optionally grouped, have a valid card length and prefix and pass the Luhn check."""
    # Lexicographically, every number with a given prefix sorts before that prefix followed by a letter.
    ranges = ", ".join(
        f"array('{bounds[0]}', '{bounds[-1]}z')"
        for bounds in (prefix.split("-") for prefix in CARD_PREFIXES)
    )
    return let(
        f"replace(replace({text}, ' ', ''), '-', '')",
        lambda digits: f"""{digits} RLIKE '^.{{13,19}}$' AND luhn_check({digits})
            AND exists(array({ranges}), _range -> {digits} >= _range[0] AND {digits} < _range[1])""",
    )


def _card_tag(stretch: str) -> str:
    """Build SQL for the tag '<n>', where n is the length of the longest card number that starts `stretch`.

    The card number must end on a group boundary. The tag is empty if there is none.
    """
    is_card = is_card_number.sql(f"substr({stretch}, 1, _length)")
    return f"""IF({stretch} = '', '', aggregate(sequence(13, length({stretch})), '', (_best, _length) ->
        IF(substr({stretch}, _length + 1, 1) IN ('', ' ', '-') AND {is_card}, concat('<', _length, '>'), _best)))"""


def _redact_cards(run: str) -> str:
    """Build SQL that redacts the card numbers in a run of digit groups.

    Each group that starts a card number is tagged first. A single left-to-right pass then replaces
    the tagged numbers, consuming the tags of any overlapping matches.
    """
    tags = f"transform(regexp_extract_all({run}, {_CARD_CANDIDATES}, 1), {sql_lambda(_card_tag)})"
    tagged_groups = f"zip_with({tags}, regexp_extract_all({run}, '[0-9]+.?', 0), (_tag, _group) -> concat(_tag, _group))"
    return f"regexp_replace(array_join({tagged_groups}, ''), {_TAGGED_CARD}, {quote(marker('CREDIT CARD'))})"


def _redact_iban(match: str) -> str:
    return f"IF({is_iban.sql(match)}, {quote(marker('IBAN'))}, {match})"


# Redact IBANs first because their middle groups can look like a card number.
_REDACTION_PASSES = (
    Replacement(_IBAN_PATTERN, _redact_iban),
    *(
        Replacement(
            pattern, ("$1" if pattern is _JWT else "") + marker(label), prefilter
        )
        for label, pattern, prefilter in PII_PATTERNS
    ),
    Replacement(_DIGIT_GROUPS, _redact_cards),
)


def _may_contain_pii(text: str) -> str:
    """Build a SQL prefilter that is true whenever a redaction pass would change the text, or any newline-joined part."""
    return " OR ".join(
        [
            *(step.applies_to(text) for step in _REDACTION_PASSES if step.only_if),
            f"{text} RLIKE {_NUMBER_PREFILTER}",
        ]
    )


@rule
def scrub_text(text: str) -> str:
    """Replace personal data and secrets by markers like [EMAIL FILTERED]; null stays null.

    Account and card numbers must pass their check digits, so that harmless long ids stay readable.
    """
    return let(
        text,
        lambda source: f"IF({_may_contain_pii(source)}, {apply_replacements(source, _REDACTION_PASSES)}, {source})",
    )


@rule
def scrub_texts(texts: str) -> str:
    """Apply `scrub_text` to each array element. Most arrays have no PII, so prefilter the joined text once first."""

    def scrub(source: str) -> str:
        may_contain_pii = let(rf"array_join({source}, '\n')", _may_contain_pii)
        return f"IF({may_contain_pii}, transform({source}, {sql_lambda(scrub_text.sql)}), {source})"

    return let(texts, scrub)

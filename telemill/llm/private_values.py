"""Detection patterns, validation and format-preserving pseudonymisers for each PII type.

Each pseudonymiser takes the matched text and returns its pseudonym, or None if it fails validation.
"""

from __future__ import annotations

import datetime
import re
import string
from collections.abc import Callable

from telemill.llm.feistel import Feistel

FIRST_DATE = datetime.date(1900, 1, 1)
LAST_DATE = datetime.date(2099, 12, 31)
MONTHS = "January February March April May June July August September October November December".split()
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}
# Calling codes with fixed-length phone numbers, keyed by digit count (including the calling code).
CALLING_CODES = {
    10: "45 47 65",
    11: "7 27 31 33 34 41 48 61",
    12: "30 44 52 90 91 351 420",
}

_MONTH_NUMBERS = {
    name[:length]: number
    for number, name in enumerate(MONTHS, 1)
    for length in (3, None)
}
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


def _cycle_walk(value, permute: Callable, classify: Callable):
    """Apply `permute` until the result is in the same class as the input, giving a permutation of each class."""
    original_class = classify(value)
    while classify(value := permute(value)) != original_class:
        pass
    return value


def _extract_digits(written: str) -> str:
    return re.sub("[^0-9]", "", written)


def _restore_format(written: str, characters: str) -> str:
    """Replace the alphanumeric characters of `written` with `characters`, preserving separators."""
    replacements = iter(characters)
    return "".join(
        next(replacements) if character.isalnum() else character
        for character in written
    )


def _alphabet(character: str, letters: str = string.ascii_lowercase) -> str:
    """Return a character's substitution alphabet: digits, letters of the same case and script, or just itself."""
    for alphabet in (string.digits, letters, letters.upper()):
        if character in alphabet:
            return alphabet
    if not character.isalpha():
        return character
    unicode_block = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    return "".join(
        other
        for other in unicode_block
        if other.isalpha() and other.isupper() == character.isupper()
    )


def _encrypt_characters(
    cipher: Feistel, text: str, tweak: str, letters: str = string.ascii_lowercase
) -> str:
    return "".join(
        cipher.symbols(
            text, [_alphabet(character, letters) for character in text], tweak
        )
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(product // 10 + product % 10 for product in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(character, 36)) for character in account + country + '00')) % 97:02}"


def readings(kind: str, written: str) -> list[str]:
    """Return the prefixes of a match that may be the actual value, most likely first.

    A match on a grouped number can include a trailing short word or number, so the country's
    expected length is used to find where the value ends.
    """
    if kind not in ("iban", "phone"):
        return [written]
    codes_by_length = IBAN_COUNTRIES if kind == "iban" else CALLING_CODES
    expected_lengths = [
        length
        for length, codes in codes_by_length.items()
        if written.lstrip("+").startswith(tuple(codes.split()))
    ]
    prefixes = [written[: group.end()] for group in re.finditer(r"\w+", written)][::-1]
    matching_prefixes = [
        prefix
        for prefix in prefixes
        if sum(map(str.isalnum, prefix)) in expected_lengths
    ]
    if kind == "iban":
        return matching_prefixes if expected_lengths else prefixes
    return matching_prefixes or [written]


def card(written: str, cipher: Feistel) -> str | None:
    """Pseudonymise a card number, preserving the two-digit network prefix and recomputing the Luhn check digit."""
    digits = _extract_digits(written)
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    payload = digits[:2] + _encrypt_characters(
        cipher, digits[2:-1], f"card|{digits[:2]}"
    )
    return _restore_format(written, payload + _luhn_check_digit(payload))


def iban(written: str, cipher: Feistel) -> str | None:
    """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""
    compact = written.replace(" ", "")
    country, account = compact[:2], compact[4:]
    if not 15 <= len(compact) <= 34 or compact[2:4] != _iban_check_digits(
        country, account
    ):
        return None
    account = _encrypt_characters(cipher, account, f"iban|{country}")
    return _restore_format(
        written, country + _iban_check_digits(country, account) + account
    )


def social_security_number(written: str, cipher: Feistel) -> str | None:
    """Pseudonymise an SSN, keeping the result within the issuable ranges."""

    def is_valid_ssn(digits: str) -> bool:
        return bool(re.fullmatch("(?!000|666|9)...(?!00)..(?!0000)....", digits))

    if not is_valid_ssn(digits := _extract_digits(written)):
        return None
    return _restore_format(
        written,
        _cycle_walk(
            digits,
            lambda value: _encrypt_characters(cipher, value, "ssn"),
            is_valid_ssn,
        ),
    )


def phone(written: str, cipher: Feistel) -> str | None:
    """Pseudonymise a phone number, preserving the country code.

    Ten-digit numbers without a leading plus or parenthesis must fit the North American Numbering Plan (NANP).
    """

    def is_valid_nanp(number: str) -> bool:
        return number[0] > "1" and number[3] > "1"

    digits = _extract_digits(written)
    if written[0] == "+" and digits[0] != "1":
        return _restore_format(
            written,
            digits[:3] + _encrypt_characters(cipher, digits[3:], f"phone|{digits[:3]}"),
        )
    if written[0] not in "+(" and not is_valid_nanp(digits[-10:]):
        return None
    number = _cycle_walk(
        digits[-10:],
        lambda value: _encrypt_characters(cipher, value, "phone"),
        is_valid_nanp,
    )
    return _restore_format(written, digits[:-10] + number)


def ip_address(written: str, cipher: Feistel) -> str | None:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = written.split(".")
    values = list(map(int, octets))
    alphabets = [_OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    if any(value not in alphabet for value, alphabet in zip(values, alphabets)):
        return None
    return ".".join(map(str, cipher.symbols(values, alphabets, "ip")))


def date(written: str, cipher: Feistel) -> str | None:
    """Pseudonymise a date, preserving its format. Ambiguous dates with slashes or dashes are parsed month-first."""
    fields = re.findall(r"\w+", written)
    has_ambiguous_order = "/" in written or "-" in written
    numbers = [
        _MONTH_NUMBERS[field] if field.isalpha() else int(field) for field in fields
    ]
    if fields[0].isdigit() and len(fields[0]) == 4:
        field_order = ("year", "month", "day")
    elif fields[0].isalpha() or (has_ambiguous_order and numbers[0] <= 12):
        field_order = ("month", "day", "year")
    else:
        field_order = ("day", "month", "year")
    try:
        date_value = datetime.date(**dict(zip(field_order, numbers)))
    except ValueError:
        return None

    def encrypt_date(value: datetime.date) -> datetime.date:
        days = cipher.number(
            (value - FIRST_DATE).days, (LAST_DATE - FIRST_DATE).days + 1, "date"
        )
        return FIRST_DATE + datetime.timedelta(days)

    def format_field(field: str, number: int) -> str:
        if field.isalpha():
            return MONTHS[number - 1][: None if field in MONTHS else 3]
        return str(number).zfill(
            1 if " " in written and field[0] != "0" else len(field)
        )

    date_value = (
        _cycle_walk(date_value, encrypt_date, lambda value: value.day > 12)
        if has_ambiguous_order and field_order[0] == "day"
        else encrypt_date(date_value)
    )
    formatted_fields = map(
        format_field, fields, (getattr(date_value, part) for part in field_order)
    )
    return re.sub(r"\w+", lambda _: next(formatted_fields), written)


def email(written: str, cipher: Feistel) -> str:
    """Pseudonymise an email address, preserving the domain and the character classes of the local part."""
    local_part, _, domain = written.partition("@")
    return (
        f"{_encrypt_characters(cipher, local_part, f'email|{domain.lower()}')}@{domain}"
    )


def secret(written: str, cipher: Feistel) -> str | None:
    """Pseudonymise a secret, preserving character classes and whether it is hexadecimal. It must contain a digit."""

    def is_hexadecimal(value: str) -> bool:
        return not re.search("[g-zG-Z]", value)

    if not _extract_digits(written):
        return None
    letters = "abcdef" if is_hexadecimal(written) else string.ascii_lowercase
    return _cycle_walk(
        written,
        lambda value: _encrypt_characters(cipher, value, "secret", letters),
        is_hexadecimal,
    )


_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = f"(?:{'|'.join(_MONTH_NUMBERS)})"
_NUMBER_END = r"(?![0-9A-Za-z]|[.-][0-9])"
# Each PII group is named after its pseudonymiser. All quantifiers are bounded or possessive to limit backtracking.
PII_CANDIDATE_PATTERN = re.compile(
    rf"""(?<![0-9A-Za-z])(?:
        (?<!\w)(?P<email> \w[\w.%+-]{{0,63}}+ @ (?:[\w-]{{1,63}}+\.){{1,8}} [^\W\d_]{{2,24}} )
      | (?i: token | secret | password | passwd | (?:api|access|private)[_-]?key )
        ["']? [ ]{{0,3}} [=:] [ ]{{0,3}} ["']? (?P<secret> [0-9A-Za-z_+/-]{{16,}}+ )
      | (?P<iban> [A-Z]{{2}}[0-9]{{2}} (?: [0-9A-Z]{{11,30}} | (?:[ ][0-9A-Z]{{4}}){{2,7}} (?:[ ][0-9A-Z]{{1,3}})? ) )
        {_NUMBER_END}
      | (?=[0-9+(A-S]) (?<![0-9][.-]) (?:
            (?P<date> {_YEAR} (?P<dash>[-/]) [0-9]{{2}} (?P=dash) [0-9]{{2}}
              | [0-9]{{1,2}} (?P<dot>[./-]) [0-9]{{1,2}} (?P=dot) {_YEAR}
              | {_MONTH} [ ] [0-9]{{1,2}} ,?[ ] {_YEAR} | [0-9]{{1,2}} [ ] {_MONTH} [ ] {_YEAR} )
            (?: (?=T[0-9]) | {_NUMBER_END} )
          | (?P<card> [2-6][0-9]{{3}} (?: [0-9]{{9,15}} | (?P<gap>[ -])
                (?: [0-9]{{4}} (?P=gap) [0-9]{{4}} (?P=gap) [0-9]{{4}} | [0-9]{{6}} (?P=gap) [0-9]{{4,5}} ) ) )
            (?: (?=-[01]?[0-9]/[0-9]{{2}}) | {_NUMBER_END} )
          | (?: (?P<social_security_number> [0-9]{{3}} - [0-9]{{2}} - [0-9]{{4}} )
              | (?P<phone> (?:\+1[ .-]? | 1[.-])? (?: \([0-9]{{3}}\)[ ]? | [0-9]{{3}}[ .-] ) [0-9]{{3}} [ .-] [0-9]{{4}}
                  | \+1[0-9]{{10}} | \+[2-9] (?:[ -]?[0-9]){{8,14}} )
              | (?P<ip_address> [0-9]{{1,3}} (?:\.[0-9]{{1,3}}){{3}} )
            ) {_NUMBER_END} ) )""",
    re.VERBOSE,
)
PSEUDONYMISERS = {
    func.__name__: func
    for func in (
        email,
        secret,
        iban,
        date,
        card,
        social_security_number,
        phone,
        ip_address,
    )
}

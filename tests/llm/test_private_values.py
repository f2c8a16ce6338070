"""Test PII detection and pseudonymisation against a brute-force substring scanner. All numbers are synthetic."""

import datetime
import ipaddress
import random
import re
from collections import Counter

from telemill.llm.feistel import Feistel
from telemill.llm.pseudonyms import pseudonymise_text

CIPHER = Feistel(b"a key for tests")
# Each # is a placeholder for any digit.
LAYOUTS = {
    "card": ["4###############", "5### #### #### ####", "3###-######-#####"],
    "iban": [
        "DE####################",
        "BE## #### #### ####",
        "AT## #### #### #### ####",
    ],
    "social_security_number": ["###-0#-####"],
    "phone": ["###-###-####", "1-###-###-####", "(###) ###-####", "+44 ## #### ####"],
    "ip_address": ["1##.#.##.2##"],
    "date": ["19##-0#-2#", "3#.0#.20##", "1#/1#/20##", "1#-0#-19##"],
}
FILLER_TEXTS = [
    " BIC ",
    " EUR ",
    " 24 hours ",
    " 1500 EUR ",
    ", or ",
    ".\n",
    "; née ",
    "x ",
]


def shape(text):
    return re.sub("[0-9]", "#", text)


KIND_BY_SHAPE = {
    shape(layout): kind for kind, layouts in LAYOUTS.items() for layout in layouts
}


def can_parse(parser, *args):
    try:
        parser(*args)
    except ValueError:
        return False
    return True


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
        return digits[0] in "23456" and sum(map(int, doubled + digits[::-2])) % 10 == 0
    if kind == "iban":
        rotated = (value[4:] + value[:4]).replace(" ", "")
        return (
            "02" <= value[2:4] <= "98"
            and int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
        )
    if kind == "social_security_number":
        area, group, serial = map(int, value.split("-"))
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0
    if kind == "phone":
        return value[0] in "+(" or min(digits[-10], digits[-7]) >= "2"
    if kind == "ip_address":
        return can_parse(ipaddress.IPv4Address, value)
    date_formats = (
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%m-%d-%Y",
        "%d-%m-%Y",
    )
    return any(
        can_parse(datetime.datetime.strptime, value, date_format)
        for date_format in date_formats
    )


def scan(text):
    """Yield (kind, start, end) for the leftmost-longest valid values with no adjacent alphanumeric character."""
    last_match_end = 0
    for start in range(len(text)):
        for end in range(min(len(text), start + 30), start, -1):
            kind = KIND_BY_SHAPE.get(shape(text[start:end]))
            is_delimited = (
                not text[start - 1 : start].isalnum()
                and not text[end : end + 1].isalnum()
            )
            if (
                kind
                and start >= last_match_end
                and is_delimited
                and is_valid(kind, text[start:end])
            ):
                yield kind, start, end
                last_match_end = end


def random_candidate_value(rng):
    kind = rng.choice(list(LAYOUTS))
    layout = rng.choice(LAYOUTS[kind])
    must_be_valid = rng.random() < 0.5
    while True:
        value = re.sub("#", lambda _: str(rng.randrange(10)), layout)
        if not must_be_valid or is_valid(kind, value):
            return value


def test_replaces_exactly_the_valid_values_with_context_independent_pseudonyms():
    rng, counts_by_kind = random.Random(0), Counter()
    for _ in range(300):
        text = "".join(
            random_candidate_value(rng) + rng.choice(FILLER_TEXTS) for _ in range(6)
        )
        spans, expected = list(scan(text)), text
        for kind, start, end in spans:
            pseudonym = pseudonymise_text(text[start:end], CIPHER)[0]
            assert is_valid(kind, pseudonym) and shape(pseudonym) == shape(
                text[start:end]
            )
            expected = expected[:start] + pseudonym + expected[end:]
            counts_by_kind[kind] += 1
        assert pseudonymise_text(text, CIPHER) == (expected, spans)
    assert min(counts_by_kind[kind] for kind in LAYOUTS) > 100

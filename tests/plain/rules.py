"""Reference implementations of the scalar transformations, and helpers for grouping rows."""

from __future__ import annotations

import functools
import hashlib
import hmac
import json
import math
from collections import defaultdict
from operator import attrgetter

import regex

BEFORE = "(?<![A-Za-z0-9_])"
AFTER = "(?![A-Za-z0-9_])"
EMAIL = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*://"
BUCKET_BOUNDS = [50, 100, 250, 500, 1000, 2500, 5000, 10000]
BUCKET_LABELS = [*map(str, BUCKET_BOUNDS), "inf"]
SPAN_KINDS = ["controller", "service", "database", "redis", "http", "job", "other"]
# Patterns for PII and secrets, in the order they are redacted.
SENSITIVE_VALUE_PATTERNS = {
    "EMAIL": EMAIL,
    "SSN": r"\b\d{3}-\d{2}-\d{4}\b",
    "CREDIT CARD": r"\b(?:\d{4}[ -]){3}\d{1,4}\b",
    "BEARER TOKEN": r"(?i)\bBearer\s+[A-Za-z0-9._~+/-]+=*",
    "JWT": r"\bey[A-Za-z0-9_-]{10,}(?:\.[A-Za-z0-9_-]{10,}){2}\b",
    "AWS KEY": r"\bAKIA[0-9A-Z]{16}\b",
    "STRIPE KEY": r"\b[sr]k_(?:live|test)_[A-Za-z0-9]{10,}\b",
    "GITHUB TOKEN": r"\bgh[pousr]_[A-Za-z0-9]{20,}\b",
}
# Issuer (IIN) prefixes of payment card numbers.
CARD_PREFIXES = tuple(
    str(prefix)
    for prefix in (
        4,
        *range(51, 56),
        *range(2221, 2721),
        34,
        36,
        37,
        *range(300, 306),
        *range(3528, 3590),
        6011,
        62,
        *range(644, 650),
        65,
    )
)
# Substrings that mark a field name as sensitive.
SENSITIVE_KEY_PARTS = """password passwd pwd secret token apikey authorization bearer creditcard cardnum cvv cvc iban
    accountnumber routingnumber bankaccount ssn socialsecurity privatekey""".split()
# SQL operations, keywords that are not object names, and built-in functions.
SQL_OPERATIONS = "SELECT INSERT UPDATE DELETE MERGE WITH CALL EXEC EXECUTE CREATE ALTER DROP TRUNCATE".split()
SQL_KEYWORDS = "select set values where lateral only unnest generate_series".split()
SQL_BUILT_INS = """count sum min max avg now coalesce nullif lower upper length concat cast date_trunc current_timestamp
    current_date row_number rank json_build_object json_agg array_agg""".split()


def by(fields: str):
    return attrgetter(*fields.split())


def groups(rows, key) -> dict:
    """Group rows by a key function or by space-separated field names."""
    key = by(key) if isinstance(key, str) else key
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[key(row)].append(row)
    return rows_by_key


def first_per_group(rows, key, order_by: str) -> list:
    return [min(group, key=by(order_by)) for group in groups(rows, key).values()]


def distinct(rows, field: str) -> int:
    return len({getattr(row, field) for row in rows})


def finite_ms(rows) -> list[float]:
    return [row.duration_ms for row in rows if math.isfinite(row.duration_ms)]


def total_and_max(values: list[float]) -> tuple:
    return (sum(values), max(values)) if values else (None, None)


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def strip(text: str | None) -> str:
    match = regex.search(r"(?s)\S(?:.*\S)?", text or "")
    return match[0] if match else ""


def _reject_json_constant(name):
    raise ValueError(name)


def parse_json(text: str | None, expected_type=dict):
    try:
        value = json.loads(text or "", parse_constant=_reject_json_constant)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def string(value) -> str | None:
    return value if isinstance(value, str) else None


def is_number(value) -> bool:
    return type(value) in (int, float)


def is_object_list(value) -> bool:
    return isinstance(value, list) and all(isinstance(item, dict) for item in value)


def is_trace_id(value) -> bool:
    return (
        bool(regex.fullmatch("[0-9a-f]{32}", string(value) or ""))
        and int(value, 16) > 0
    )


def bucket(duration: float) -> str:
    return next((str(bound) for bound in BUCKET_BOUNDS if duration <= bound), "inf")


def _redact_iban(match) -> str:
    iban = match[0].replace(" ", "")
    number = int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4]))
    return "[IBAN FILTERED]" if 15 <= len(iban) <= 34 and number % 97 == 1 else match[0]


def _is_card(text: str) -> bool:
    digits = regex.sub("[ -]", "", text)
    checksum = sum(map(int, digits[::-2])) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]
    )
    return (
        13 <= len(digits) <= 19
        and checksum % 10 == 0
        and digits.startswith(CARD_PREFIXES)
    )


def _redact_cards(match) -> str:
    text, redacted, position = match[0], "", 0
    spans = [group.span() for group in regex.finditer("[0-9]+", text)]
    for index, (start, _) in enumerate(spans):
        ends = [
            end for _, end in spans[index : index + 19] if _is_card(text[start:end])
        ]
        if ends and start >= position:
            redacted = redacted + text[position:start] + "[CREDIT CARD FILTERED]"
            position = max(ends)
    return redacted + text[position:]


@functools.cache
def scrub(text: str | None) -> str | None:
    if text is None:
        return None
    iban_pattern = (
        "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,4})?)"
    )
    text = regex.sub(BEFORE + iban_pattern + AFTER, _redact_iban, text)
    for label, pattern in SENSITIVE_VALUE_PATTERNS.items():
        text = regex.sub(pattern, f"[{label} FILTERED]", text)
    return regex.sub(BEFORE + "[0-9]+(?:[ -][0-9]+)*" + AFTER, _redact_cards, text)


def is_sensitive(key: str) -> bool:
    return any(
        part in regex.sub("[^a-z0-9]", "", key.lower()) for part in SENSITIVE_KEY_PARTS
    )


def scrub_value(value):
    match value:
        case dict():
            return {
                key: "[FILTERED]" if is_sensitive(key) else scrub_value(child)
                for key, child in value.items()
            }
        case list():
            return list(map(scrub_value, value))
        case str():
            return scrub(value)
    return value


def normalize(text: str | None, skip: int = 0) -> str:
    replacements = [
        (EMAIL, "<email>"),
        (r'"[^"\r\n]*"', "<str>"),
        (BEFORE + r"'[^'\r\n]*'" + AFTER, "<str>"),
        ("0x[0-9a-fA-F]{4,}", "0x"),
        (
            BEFORE + "-".join(f"[0-9a-fA-F]{{{n}}}" for n in (8, 4, 4, 4, 12)) + AFTER,
            "<uuid>",
        ),
        (BEFORE + "[0-9]+" + AFTER, "<n>"),
    ]
    return functools.reduce(
        lambda acc, replacement: regex.sub(*replacement, acc),
        replacements[skip:],
        text or "",
    )


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:32]


@functools.cache
def fingerprint(message: str | None) -> str:
    return digest(normalize(scrub(message)))


def pseudonym(user_id: str | None, key: str | None) -> str | None:
    if not key or not strip(user_id):
        return None
    if regex.fullmatch("h1:[0-9a-f]{32}", user_id):
        return user_id
    return "h1:" + hmac.new(key.encode(), user_id.encode(), "sha256").hexdigest()[:32]


def path(text: str) -> str:
    text = regex.split("[?#]", text)[0]
    segments = [segment for segment in text.split("/") if segment]
    if any(
        regex.fullmatch(r"\*.*|:.+|\{.+\}|<.+>|\[.+\]", segment) for segment in segments
    ):
        return text
    normalized = [
        ":id" if regex.search("(?s)[0-9]|.{41}", segment) else segment
        for segment in segments[:1]
    ]
    normalized += [":path"] * (len(segments) > 1)
    return "/" * (text.startswith("/") or not segments) + "/".join(normalized)


def split_url(text: str) -> tuple[str, str, bool, str]:
    """Split a URL into (scheme, host, has_port, remainder)."""
    scheme, authority, remainder = regex.fullmatch(
        f"(?s)({SCHEME_PATTERN})?([^/?#]*)(.*)", text
    ).groups("")
    host, port_count = regex.subn(r":[0-9]+\Z", "", authority.rpartition("@")[2])
    return scheme, host, port_count > 0, remainder


def url_host(url: str | None) -> str | None:
    scheme, host, _, _ = split_url(url or "")
    return host if scheme and host else None


def strict_url(url: str) -> str:
    scheme, host, _, remainder = split_url(url)
    return scheme + host + path(remainder) if scheme else path(url)


@functools.cache
def route(name: str | None) -> str | None:
    match = regex.match(
        r"(?ai)(GET|POST|PUT|PATCH|DELETE|HEAD|OPTIONS)\s+(\S+)", name or ""
    )
    if not match:
        return path(name) if name and name[0] == "/" else name
    scheme, host, has_port, _ = split_url(match[2])
    is_host = host and (
        scheme or has_port or "." in host or host.lower() == "localhost"
    )
    return f"{match[1].upper()} {host if is_host else path(match[2])}"


@functools.cache
def mask(statement: str | None, system: str | None = None) -> str | None:
    if not strip(statement):
        return None
    quoted_template = r"Q(?:QQ|\\.?|[^Q\\])*Q?"
    literal_patterns = [
        "(?:(?<![A-Za-z0-9_$])(?i:[EXNB]|U&))?" + quoted_template.replace("Q", "'"),
        quoted_template.replace("Q", '"') if system in ("mysql", "mariadb") else "(?!)",
        r"(?P<tag>\$[A-Za-z_]*\$).*?(?:(?P=tag)|\Z)",
        r"(?<![A-Za-z0-9_$.])(?:0[xX][0-9A-Fa-f]+|0[bB][01]+|(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
        + AFTER,
    ]
    masked = regex.sub("(?s)" + "|".join(literal_patterns), "?", statement)
    return masked[:4000] + "..." * (len(masked) > 4000)


@functools.cache
def objects(masked: str) -> tuple[str | None, list[str], list[str]]:
    """Extract (operation, procedures, relations) from a masked SQL statement."""
    identifier = r'(?:[\w$#@]+|"[^"]+"|\[[^\]]+\]|`[^`]+`)'
    name_pattern = rf"{identifier}(?:\.{identifier})*"
    text = regex.sub(
        r"(?i)\b(?:EXTRACT|SUBSTRING|TRIM|OVERLAY)\s*\([^()]*\)", " ", masked
    )
    sources = [
        (name, bool(paren) and keyword.upper() in ("FROM", "JOIN"))
        for keyword, name, paren in regex.findall(
            rf"(?i)\b(FROM|JOIN|INTO|UPDATE|TABLE)\s+({name_pattern})(\s*\()?", text
        )
        if name.lower() not in SQL_KEYWORDS
    ]
    selected_functions = (
        []
        if regex.search(r"(?i)\bFROM\b", text)
        else regex.findall(rf"(?i)\A\s*SELECT\s+({name_pattern})\s*\(", text)
    )
    procedures = (
        regex.findall(
            rf"(?i)\b(?:CALL|EXEC(?:UTE)?|PERFORM)\s+(?!(?:IMMEDIATE|FUNCTION|PROCEDURE)\b)({name_pattern})",
            text,
        )
        + [name for name, is_call in sources if is_call]
        + [name for name in selected_functions if name.lower() not in SQL_BUILT_INS]
    )

    def deduplicate_and_limit(names):
        return list(
            dict.fromkeys(
                name[:200]
                for name in names
                if regex.fullmatch(name_pattern, name[:200])
            )
        )[:10]

    operation = regex.match(r"\s*(\w*)", text)[1].upper()
    return (
        operation if operation in SQL_OPERATIONS else None,
        deduplicate_and_limit(procedures),
        deduplicate_and_limit(name for name, is_call in sources if not is_call),
    )


def frames(lines) -> list[tuple[str, str]]:
    pattern = regex.compile(r"^\s*\d+\s+(\S+)\s+0x[0-9a-fA-F]+\s+(.+?)\s+\+\s+\d+\s*$")
    return [match.groups() for line in lines if (match := pattern.match(line or ""))][
        :500
    ]


def outcome(status: int) -> str:
    if status in range(200, 300):
        return "delivered"
    return (
        "rejected"
        if status in range(400, 500) and status not in (408, 429)
        else "failed"
    )

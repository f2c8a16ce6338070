"""Reference logic for jobs that store several telemetry types: outbox, daily loads and streaming privacy filter."""

from __future__ import annotations

import math

import regex
from tests.plain import changes, errors, privacy, rules
from tests.plain.rules import by, groups, parse_json, string

REQUIRED_KEYS = set(
    "exception_class message backtrace occurred_at environment release server_name context tags".split()
)
WIRE_TIME_FORMAT = "%Y-%m-%dT%H:%M:%SZ"


def _metric_value(row) -> float | None:
    text = "1" if row.value_text is None else row.value_text
    is_number = regex.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", text)
    return float(text) if is_number and math.isfinite(float(text)) else None


def _document_keys(
    project, user: dict, context: dict | None, **optional_keys: bool
) -> list[str]:
    keys = REQUIRED_KEYS | {
        name for name, is_present in optional_keys.items() if is_present
    }
    if not project.strict_privacy:
        return sorted(keys | {"user"} if set(user.values()) - {None} else keys)
    strict_fields = {
        "message_fingerprint": True,
        "context": privacy.filter_allowed_fields(context, project),
        "user": rules.pseudonym(user.get("id"), project.privacy_user_key),
    }
    return sorted(
        keys - {"message", "breadcrumbs", "context", "tags"}
        | {name for name in strict_fields if strict_fields[name]}
    )

"""Reference logic for PII scrubbing, pseudonymization and publishing in strict privacy mode."""

from __future__ import annotations

import json

import regex
from tests.plain.rules import groups, parse_json, scrub, string


def _is_scalar(value) -> bool:
    return isinstance(value, (str, int, float))


def filter_allowed_fields(fields, project) -> dict:
    items = fields.items() if isinstance(fields, dict) else []
    return {
        key: value
        for key, value in items
        if key in project.privacy_allowed_fields and _is_scalar(value)
    }

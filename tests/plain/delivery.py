"""Reference logic for delivery attempts and request bodies."""

from __future__ import annotations

import math
from datetime import datetime

import regex

from tests.plain import rules
from tests.plain.rules import by, groups, is_number, string

ITEM_KEYS = {
    "performance_samples": "samples",
    "custom_metrics": "metrics",
    "infrastructure_metrics": "metrics",
    "spans": "spans",
}


def parse_items(request) -> list[dict] | None:
    items = (rules.parse_json(request.body_text) or {}).get(
        ITEM_KEYS.get(request.endpoint)
    )
    return items if rules.is_object_list(items) else None


def _is_storable(endpoint: str, item: dict) -> bool:
    is_sample = endpoint == "performance_samples"
    name_key, value_key = (
        ("transaction_name", "request_count") if is_sample else ("metric_name", "value")
    )
    has_host = endpoint != "infrastructure_metrics" or bool(
        string(item.get("hostname"))
    )
    return (
        endpoint == "spans"
        or isinstance(item.get(name_key), str)
        and is_number(item.get(value_key))
        and has_host
    )


def _classify_request(request) -> str:
    if request.endpoint not in ITEM_KEYS:
        return "unknown_endpoint"
    if parse_items(request) is None:
        return "malformed"
    has_valid_kinds = all(
        item.get("kind") in rules.SPAN_KINDS for item in parse_items(request)
    )
    is_valid_trace = has_valid_kinds and rules.is_trace_id(
        rules.parse_json(request.body_text).get("trace_id")
    )
    return "accepted" if request.endpoint != "spans" or is_valid_trace else "rejected"


def _parse_timestamp(text):
    try:
        return (
            datetime.fromisoformat(text)
            if regex.fullmatch(r"....-..-..T..:..:..Z", string(text) or "")
            else None
        )
    except ValueError:
        return None

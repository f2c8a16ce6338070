"""Reference logic for spans and traces."""

from __future__ import annotations

import itertools
import math
from datetime import timedelta

import regex

from tests.plain import rules
from tests.plain.rules import by, first_per_group, groups
from tests.support.data import START


def resolve_span_name(span) -> str:
    method = "GET" if span.http_method is None else span.http_method
    return (
        f"{method} {rules.url_host(span.url) or 'unknown host'}"
        if span.span_name is None
        else span.span_name
    )


def _start_micros(span) -> int:
    return (span.started_at - START) // timedelta(microseconds=1)


def _filter_finite_durations(spans) -> list:
    return [span for span in spans if math.isfinite(span.duration_ms)]


def _rule_matches_host(rule: dict | None, host: str) -> bool:
    kind = (rule or {}).get("kind")
    target = (rule or {}).get("target")
    if kind == "host" and (domain := (target or "").lower().removeprefix(".")):
        return host == domain or host.endswith("." + domain)
    try:
        return (
            kind == "pattern"
            and target is not None
            and bool(regex.search(target, host))
        )
    except regex.error:
        return False

"""Reference logic that builds breadcrumb trails by replaying each install's breadcrumbs."""

from __future__ import annotations

from collections import deque
from datetime import date

import regex

from tests.plain.rules import by, groups, scrub


def _replay_trail(breadcrumbs) -> list:
    trail = deque(maxlen=30)
    for breadcrumb in breadcrumbs:
        if breadcrumb.is_clear:
            trail.clear()
        else:
            trail.append(breadcrumb)
    return list(trail)


def crumb_text_fields(breadcrumb) -> tuple:
    """Return (category, severity, message), using defaults for a null category or severity."""
    category = "custom" if breadcrumb.category is None else breadcrumb.category
    return (
        category,
        "info" if breadcrumb.severity is None else breadcrumb.severity,
        breadcrumb.message,
    )

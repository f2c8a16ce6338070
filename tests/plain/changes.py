"""Reference logic for change events and the errors that occur around them."""

from __future__ import annotations

import math
from datetime import timedelta

from tests.plain import rules
from tests.plain.rules import by, groups, strip

HOUR = timedelta(hours=1)
ENVIRONMENT_KEY = "project_id environment"


def _deduplicate_changes(records, order_by: str) -> list:
    titled_records = [record for record in records if strip(record.title)]
    return rules.first_per_group(
        titled_records,
        lambda record: (record.project_id, record.idempotency_key or record.change_id),
        order_by,
    )


def _kind(change) -> str:
    known_kinds = (
        "feature_flag",
        "config",
        "migration",
        "dependency",
        "infrastructure",
    )
    return change.kind if change.kind in known_kinds else "other"

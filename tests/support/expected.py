"""Sources of expected output for entry points with exact results: SQL statements or reference implementations."""

from __future__ import annotations

from telemill.catalog import get_entry_points, get_sql_statements
from tests.plain import (
    changes,
    database,
    delivery,
    errors,
    latency,
    privacy,
    reports,
    stores,
    traces,
    trails,
    users,
)

JOBS = get_entry_points()
STATEMENTS = get_sql_statements()
REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (
        changes,
        database,
        delivery,
        errors,
        latency,
        privacy,
        reports,
        stores,
        traces,
        trails,
        users,
    )
    for name, function in vars(module).items()
    if name in JOBS
}
EXACT_MATCH_JOBS = sorted({*STATEMENTS, *REFERENCE_IMPLEMENTATIONS})

"""Helpers for building test input tables and reading them as Python rows."""

from __future__ import annotations

import functools
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from telemill.sources.schemas import INPUT_SCHEMAS

START = datetime(2026, 3, 2, tzinfo=UTC)

# Default values for non-nullable columns that a test omits.
DEFAULTS = {
    "project_id": 1,
    "install_id": 1,
    "environment": "production",
    "project_name": "shop",
    "platform": "app",
    "enabled_environments": ["production"],
    "privacy_allowed_fields": [],
    "exception_class": "Fault",
    "call_stack": [],
    "causes": [],
    "transaction_name": "load",
    "metric_name": "cpu",
    "duration_ms": 1.0,
    "kind": "service",
    **dict.fromkeys(("strict_privacy", "is_clear", "is_root"), False),
    **dict.fromkeys(
        (
            "scrub_pii",
            "capture_sql_objects",
            "capture_sql_statement",
            "propagate_traces",
        ),
        True,
    ),
    **dict.fromkeys(("track_breadcrumbs", "track_performance", "track_tracing"), True),
    **dict.fromkeys(
        ("occurred_at", "received_at", "recorded_at", "switched_at"), START
    ),
    **dict.fromkeys(("launched_at", "started_at", "attempted_at"), START),
}


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


@functools.cache
def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def frame(spark, ddl: str, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def input_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        [DEFAULTS | row for row in rows], arrow_schema(INPUT_SCHEMAS[name])
    )


class InputDataset:
    """A directory of Parquet input tables, each exposed as an attribute that holds its rows as plain objects."""

    def __init__(self, folder: Path | str):
        self.folder = str(folder)

    @classmethod
    def build(cls, folder: Path, **tables: list[dict]) -> InputDataset:
        """Write the given tables, and an empty table for every other input."""
        folder.mkdir(parents=True, exist_ok=True)
        for name in INPUT_SCHEMAS:
            pq.write_table(
                input_table(name, tables.get(name, [])), folder / f"{name}.parquet"
            )
        return cls(folder)

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.folder}/{name}.parquet")

    def __getattr__(self, name: str) -> list[SimpleNamespace]:
        if name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        setattr(
            self, name, [SimpleNamespace(**row) for row in self.arrow(name).to_pylist()]
        )
        return getattr(self, name)

    @functools.cached_property
    def project(self) -> dict[int, SimpleNamespace]:
        return {row.project_id: row for row in self.projects}

    @functools.cached_property
    def errors(self) -> list[SimpleNamespace]:
        """Error captures deduplicated by `capture_id`."""
        return list({row.capture_id: row for row in self.error_captures}.values())

    @functools.cached_property
    def crumbs(self) -> list[SimpleNamespace]:
        """Breadcrumbs deduplicated by `crumb_id`."""
        return list({row.crumb_id: row for row in self.breadcrumbs}.values())

    @functools.cached_property
    def requests(self) -> list[SimpleNamespace]:
        """Request bodies deduplicated by `request_id`."""
        return list({row.request_id: row for row in self.request_bodies}.values())

    def is_enabled(self, row: SimpleNamespace) -> bool:
        return (
            row.project_id in self.project
            and row.environment in self.project[row.project_id].enabled_environments
        )

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for name in INPUT_SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
                )
            return pa.table(connection.sql(statement))

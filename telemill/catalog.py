"""Registry of jobs and reports by name, used by the CLI and by schedulers."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from telemill import operators, streaming


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in `operators` and `streaming` that take `(spark, data_dir)`."""
    entry_points = {}
    for package in (operators, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    entry_points[name] = function
    return entry_points


def get_sql_statements() -> dict[str, str]:
    """Return the equivalent DuckDB query over the input tables for each entry point that has one."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }

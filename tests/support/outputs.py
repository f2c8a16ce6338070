"""Helpers for reading job output and injecting commit failures."""

from __future__ import annotations

import json
from collections import defaultdict
from contextlib import contextmanager

import pytest

from telemill.sources.files import StoragePath
from telemill.sources.tables import Table, read_table


def read_output_rows(spark, output_dir: str, name: str) -> list[dict]:
    return (
        read_table(spark, f"{output_dir}/{name}")
        .toArrow()
        .to_pylist(maps_as_pydicts="strict")
    )


def documents(spark, output_dir: str, name: str) -> list:
    return reassemble_documents(read_output_rows(spark, output_dir, name))


def reassemble_documents(rows: list[dict]) -> list:
    """Parse the JSON documents in `value`, concatenating multipart documents in `part` order."""
    texts = defaultdict(str)
    for index, row in enumerate(sorted(rows, key=lambda row: row.get("part", 0))):
        batch_key = tuple(
            value for name, value in row.items() if name not in ("part", "value")
        )
        texts[batch_key if "part" in row else index] += row["value"]
    return [json.loads(text, parse_constant=pytest.fail) for text in texts.values()]


def read_last_write(spark, output_dir: str, name: str) -> list:
    """Return the rows in the data files of the table's latest write."""
    write_dir = (
        Table(spark, f"{output_dir}/{name}").last_commit().folders[-1].partition("/")[0]
    )
    return spark.read.parquet(f"{output_dir}/{name}/{write_dir}").collect()


@contextmanager
def stopped_before_commit(name: str, after: int = 0):
    """Inject a commit failure on the named table once `after` commits have passed, and expect the block to raise."""
    original_create_text = StoragePath.create_text
    commit_attempts = []

    def create_text_or_fail(path: StoragePath, text: str) -> None:
        if f"/{name}/_commits/" in str(path):
            commit_attempts.append(path)
            if len(commit_attempts) > after:
                raise OSError("stopped by the test")
        original_create_text(path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(StoragePath, "create_text", create_text_or_fail)
        yield

from __future__ import annotations

import itertools
import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from telemill import create_session
from tests.support.data import InputDataset, input_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A fractional UTC offset with daylight saving exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test, and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample() -> InputDataset:
    return InputDataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> InputDataset:
    return InputDataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> InputDataset:
    return InputDataset.build(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def build(spark, tmp_path_factory):
    """Build input tables from the given rows. `projects` defaults to one project with default settings."""
    return lambda **tables: InputDataset.build(
        tmp_path_factory.mktemp("input"), **{"projects": [{}], **tables}
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def arrive(landing):
    """Write a new Parquet file to an input table's landing directory."""
    file_counter = itertools.count()

    def write_file(table_name, rows):
        file_index = next(file_counter)
        path = landing / f"{table_name}.parquet" / f"{file_index}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            input_table(table_name, rows) if isinstance(rows, list) else rows, path
        )
        os.utime(path, (time.time(), time.time() + file_index))

    return write_file

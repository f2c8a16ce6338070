"""Tests that erasure deletes a user's rows from the store's files and leaves all other rows unchanged."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from telemill.operators.privacy.erasure import (
    PERSONAL_TABLES,
    IncompleteErasureError,
    PersonalDataStore,
    user_data_erasure,
)
from telemill.sources.inputs import read_input
from tests.support.compare import assert_same_rows
from tests.support.data import at, frame
from tests.support.outputs import stopped_before_commit, read_output_rows


def list_parquet_files(directory: str) -> list[Path]:
    return sorted(Path(directory).rglob("*.parquet"))


def make_users_df(spark, *user_ids: str | None):
    return frame(
        spark,
        "project_id BIGINT, user_id STRING",
        [(1, user_id) for user_id in user_ids],
    )


def stored_crumb_ids(spark, output_dir: str) -> list[int]:
    return sorted(
        row["crumb_id"]
        for row in read_output_rows(spark, output_dir, "personal/breadcrumbs")
    )


@pytest.fixture
def shared_device(build):
    # Two synthetic users share one install, which switches from the first to the second.
    return build(
        user_switches=[
            {
                "switch_id": hour,
                "switched_at": at(hours=hour),
                "new_user": {"id": user_id},
            }
            for hour, user_id in enumerate(["ann", "bo"])
        ],
        breadcrumbs=[
            {"crumb_id": hour, "recorded_at": at(hours=hour)} for hour in (0, 0, 1, 1)
        ],
    )


def test_erasure_is_idempotent_and_does_not_reattribute_rows_to_previous_user(
    spark, shared_device, out
):
    first_run_df = user_data_erasure(
        spark,
        shared_device.folder,
        out,
        make_users_df(spark, "bo", "bo", "nobody", " ", None),
    )
    assert_same_rows(first_run_df, [(1, "bo", 1, 0, 1, 0), (1, "nobody", 0, 0, 0, 0)])
    files = list_parquet_files(out)
    assert_same_rows(
        user_data_erasure(spark, shared_device.folder, out, make_users_df(spark, "bo")),
        [(1, "bo", 0, 0, 0, 0)],
    )
    assert list_parquet_files(out) == files
    assert stored_crumb_ids(spark, out) == [0, 0]
    assert [
        row["switch_id"]
        for row in read_output_rows(spark, out, "personal/user_switches")
        if not row["new_user"]
    ] == [1]


def test_requests_table_accepts_numeric_user_ids(spark, build, tmp_path):
    frame(spark, "project_id INT, user_id INT", [(1, 7)]).write.parquet(
        str(tmp_path / "requests")
    )
    report_files = [
        {
            "file_id": file_id,
            "file_path": "pending/a.json",
            "file_text": f'{{"user": {{"id": {user_id}}}}}',
        }
        for file_id, user_id in enumerate(["7", '"7"', '"07"', '"ann"'])
    ]
    result_df = user_data_erasure(
        spark,
        build(report_files=report_files).folder,
        requests=str(tmp_path / "requests"),
    )
    assert_same_rows(result_df, [(1, "7", 0, 0, 0, 2)])


@pytest.mark.parametrize("stop_at", ["breadcrumbs", "user_switches"])
def test_retry_after_interruption_erases_rows_but_fails_until_stale_directories_are_deleted(
    spark, shared_device, out, stop_at
):
    with stopped_before_commit(f"personal/{stop_at}", after=1):
        user_data_erasure(spark, shared_device.folder, out, make_users_df(spark, "bo"))
    assert stored_crumb_ids(spark, out)[:2] == [0, 0]
    with pytest.raises(
        IncompleteErasureError, match=f"incomplete until .*/{stop_at}/"
    ) as exc_info:
        user_data_erasure(spark, shared_device.folder, out, make_users_df(spark, "bo"))
    assert stored_crumb_ids(spark, out) == [0, 0]
    stale_dirs = [
        row["folder"]
        for row in read_output_rows(spark, out, "personal/folders_to_delete")
    ]
    assert sorted(stale_dirs) == sorted(exc_info.value.folders)
    for directory in stale_dirs:
        shutil.rmtree(directory)
    user_data_erasure(spark, shared_device.folder, out, make_users_df(spark, "bo"))
    assert read_output_rows(
        spark, out, "personal/folders_to_delete"
    ) == [] and stored_crumb_ids(spark, out) == [0, 0]
    assert not any(
        "'bo'" in str(pq.ParquetFile(file).read().to_pylist())
        for file in list_parquet_files(out)
    )


def test_erasure_rewrites_only_the_affected_bucket(spark, build, out, settings):
    # One synthetic user per install.
    dataset = build(
        user_switches=[
            {"switch_id": n, "install_id": n, "new_user": {"id": f"user {n}"}}
            for n in range(60)
        ],
        breadcrumbs=[{"crumb_id": n, "install_id": n} for n in range(60)],
    )
    tables = {name: read_input(spark, dataset.folder, name) for name in PERSONAL_TABLES}
    PersonalDataStore(spark, f"{out}/personal").add(tables)
    files_before = set(list_parquet_files(f"{out}/personal/breadcrumbs"))
    settings({"spark.sql.shuffle.partitions": 3})
    with pytest.raises(IncompleteErasureError) as exc_info:
        PersonalDataStore(spark, f"{out}/personal").erase(
            make_users_df(spark, "user 7")
        )
    (rewritten_bucket,) = {
        file.parent.name
        for file in set(list_parquet_files(f"{out}/personal/breadcrumbs"))
        - files_before
    }
    assert len({file.parent for file in files_before}) == 8
    assert [Path(directory).name for directory in exc_info.value.folders] == [
        rewritten_bucket
    ] * 2
    assert stored_crumb_ids(spark, out) == [n for n in range(60) if n != 7]

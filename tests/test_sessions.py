"""Tests for sessionization boundaries."""

from telemill.operators.errors.sessions import install_sessions
from telemill.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.data import at


def test_session_ends_only_when_inactivity_gap_exceeds_thirty_minutes(
    spark, build, out
):
    overnight_timings = [
        {"recorded_at": at(minutes=30 * step)} for step in range(1, 51)
    ]
    tied_timings = [{"release_version": version} for version in ("4.9.0", "4.10.0")]
    crashed_at = at(hours=25, minutes=30, microseconds=1)
    duplicate_reports = [
        {
            "file_id": file_id,
            "file_path": "pending/signal-6-1.txt",
            "written_at": written_at,
        }
        for file_id, written_at in enumerate([None, crashed_at, at(days=3)])
    ]
    install_sessions(
        spark,
        build(
            timings=tied_timings + overnight_timings, report_files=duplicate_reports
        ).folder,
        out,
    )
    expected = [
        (1, 1, at(), at(hours=25), "4.9.0", 52, 0, 0),
        (1, 1, crashed_at, crashed_at, None, 1, 0, 1),
    ]
    assert_same_rows(read_table(spark, f"{out}/sessions"), expected)

"""Tests that daily affected-user summaries do not depend on how the input is split across incremental loads."""

from telemill.operators.errors.users import approx_affected_users
from tests.support.data import at
from tests.support.outputs import (
    read_last_write,
    stopped_before_commit,
    read_output_rows,
)


def sign_in(switch_id: int, install_id: int, days: float, user_id: str | None) -> dict:
    return {
        "switch_id": switch_id,
        "install_id": install_id,
        "switched_at": at(days=days),
        "new_user": {"id": user_id},
    }


def capture(capture_id: int, install_id: int, days: float, **overrides) -> dict:
    return {
        "capture_id": capture_id,
        "install_id": install_id,
        "occurred_at": at(days=days),
        **overrides,
    }


def test_sign_ins_persist_across_loads_and_late_arrivals_update_only_later_days(
    spark, build, out
):
    def run_load(**tables) -> list[tuple]:
        result = approx_affected_users(spark, build(**tables).folder, out)
        return [
            (row.event_count, row.users_day, row.users_7d)
            for row in sorted(result.collect())
        ]

    # The users are synthetic.
    initial_captures = [
        capture(1, 1, 0.5),
        capture(2, 2, 0.5),
        capture(3, 2, 1.5),
        capture(4, 1, 1.5, explicit_user={"id": None}),
    ]
    assert run_load(
        user_switches=[sign_in(1, 1, 0, "ada")], error_captures=initial_captures
    ) == [(2, 1, 1), (2, 0, 1)]

    second_batch = {
        "user_switches": [sign_in(2, 2, 1, "grace")],
        "error_captures": [capture(5, 1, 2.5), capture(6, 2, 2.5)],
    }
    with stopped_before_commit("journals/affected_sign_ins"):
        run_load(**second_batch)
    assert run_load(**second_batch) == [(2, 1, 1), (2, 1, 2), (2, 2, 2)]
    assert {
        row.day for row in read_last_write(spark, out, "affected_user_summaries")
    } == {at(days=n).date() for n in (1, 2)}
    assert "grace" not in str(
        read_output_rows(spark, out, "journals/affected_sign_ins")
    )

"""Command-line interface: `python -m telemill JOB --data DIR [--out DIR]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from telemill.catalog import get_entry_points
from telemill.session import create_session
from telemill.sources.tables import Table
from telemill.streaming.folders import take_in_files

_NON_CONFIG_ARGS = ("job", "data", "out", "master")


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_entry_points() | {"take_in_files": take_in_files}
    parser = argparse.ArgumentParser(
        prog="telemill", description="Run a telemetry job or report on Spark."
    )
    parser.add_argument(
        "job",
        nargs="?",
        choices=sorted(jobs),
        metavar="JOB",
        help="leave out to list the jobs",
    )
    parser.add_argument("--data", help="folder with the input tables")
    parser.add_argument(
        "--out",
        help="folder for the job's tables and its result; without it the result is shown",
    )
    parser.add_argument(
        "--run-name", help="for telemetry_daily_run: the run to start or resume"
    )
    parser.add_argument(
        "--source", help="who sent the input: equal rows of different sources all count"
    )
    parser.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="UTC days that the input holds whole",
    )
    parser.add_argument(
        "--through", type=date.fromisoformat, help="the last complete day of arrival"
    )
    parser.add_argument(
        "--flush-seconds", type=int, help="the period of samples and metric batches"
    )
    parser.add_argument(
        "--threshold-ms", type=float, help="the duration from which a trace is slow"
    )
    parser.add_argument(
        "--trail-length", type=int, help="the most breadcrumbs in a trail"
    )
    parser.add_argument(
        "--requests",
        help="for user_data_erasure: a Parquet table of project_id and user_id",
    )
    parser.add_argument(
        "--timeout-seconds",
        type=float,
        help="the silence after which a live flow is let go",
    )
    parser.add_argument(
        "--stages", nargs="+", help="for metric_funnel: the metric names, in order"
    )
    parser.add_argument(
        "--reports",
        help="for take_in_files: a folder of report files to take in as well",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; under spark-submit, leave it out",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        print(
            "\n".join(
                f"{name:<30}{inspect.getdoc(jobs[name]).splitlines()[0]}"
                for name in sorted(jobs)
            )
        )
        return
    if args.data is None:
        parser.error("--data is required to run a job")

    job = jobs[args.job]
    parameters = inspect.signature(job).parameters
    config_args = {
        name: getattr(args, name) for name in vars(args).keys() - set(_NON_CONFIG_ARGS)
    }
    job_kwargs = {
        name: value for name, value in config_args.items() if value is not None
    }
    if unsupported_args := sorted(job_kwargs.keys() - parameters):
        parser.error(f"{args.job} takes no --{unsupported_args[0].replace('_', '-')}")

    spark = create_session(args.master)
    result_df = job(
        spark,
        args.data,
        **job_kwargs,
        **({"out_dir": args.out} if "out_dir" in parameters else {}),
    )
    if args.out:
        Table(spark, f"{args.out}/results/{args.job}").write(result_df)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()

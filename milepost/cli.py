"""Command-line interface: ``milepost list`` and ``milepost run JOB``."""

from __future__ import annotations

import argparse
import logging
import signal
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import date, datetime
from itertools import groupby

from pyspark.sql import SparkSession

from milepost.catalog import Job, discover_jobs
from milepost.functions.road import Destination
from milepost.session import build_session
from milepost.settings import DeploymentConfig
from milepost.streaming.progress import logging_progress
from milepost.topics import TOPICS

_EXIT_INTERRUPTED = 130

# Options passed to the job parameter of the same name.
_JOB_OPTIONS = (
    "target",
    "table",
    "destination",
    "start",
    "end",
    "through",
    "cutoff",
    "evidence_s",
    "train_before",
    "hold_back_s",
)
# Options that override the DeploymentConfig field of the same name.
_STREAM_OPTIONS = ("lake", "trigger", "batch_limit", "max_lateness")


def main(argv: Sequence[str] | None = None) -> int:
    jobs, parser = discover_jobs(), _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(_format_job_list(jobs))
        return 0

    job = jobs.get(options.job) or parser.error(
        f"there is no job {options.job}; see 'milepost list'"
    )
    for name in _find_unsupported_options(options, job):
        parser.error(f"{options.job} takes no --{name.replace('_', '-')}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    spark = build_session(f"milepost {options.job}", dict(options.conf))
    # PySpark's SIGINT handler calls into the JVM, which breaks the blocking call awaiting the streaming queries.
    signal.signal(signal.SIGINT, signal.default_int_handler)
    try:
        _run(spark, job, options)
    except KeyboardInterrupt:
        return _EXIT_INTERRUPTED
    return 0


def _run(spark: SparkSession, job: Job, options: argparse.Namespace) -> None:
    deployment = replace(
        DeploymentConfig.of(spark), **_get_provided_options(options, _STREAM_OPTIONS)
    )
    run = (
        replace(deployment.run(spark), look_only=bool(options.look_only))
        if "run" in job.parameters
        else None
    )
    kwargs = {
        "run": run,
        "deployment": deployment,
        "topics": deployment.topics,
        **_get_provided_options(options, _JOB_OPTIONS),
    }
    with logging_progress(spark, run) if run else nullcontext():
        result_df = job.function(
            spark,
            options.data,
            **{name: kwargs[name] for name in kwargs.keys() & job.parameters},
        )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=40)


def _find_unsupported_options(options: argparse.Namespace, job: Job) -> list[str]:
    """Return the provided options that the job does not accept."""
    streaming_only = () if "run" in job.parameters else (*_STREAM_OPTIONS, "look_only")
    return [
        name
        for name in _get_provided_options(options, _JOB_OPTIONS + streaming_only)
        if name not in job.parameters
    ]


def _get_provided_options(options: argparse.Namespace, names: Sequence[str]) -> dict:
    return {
        name: getattr(options, name)
        for name in names
        if getattr(options, name) is not None
    }


def _format_job_list(jobs: dict[str, Job]) -> str:
    width, lines = max(map(len, jobs)), []
    for subject, names in groupby(jobs, lambda name: jobs[name].subject):
        lines += [
            subject,
            *(f"  {name:{width}}  {jobs[name].summary}" for name in sorted(names)),
        ]
    return "\n".join(lines)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="milepost", description="Road telemetry jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs and say what each does")

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data",
        default=".",
        metavar="FOLDER",
        help="holds the input tables, as <name>.parquet",
    )
    run_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )
    run_parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )

    stream_group = run_parser.add_argument_group("streaming jobs")
    stream_group.add_argument(
        "--lake",
        metavar="FOLDER",
        help="root of outputs and checkpoints; the same one resumes",
    )
    stream_group.add_argument(
        "--trigger",
        metavar="INTERVAL",
        help="keep running, with a batch every '30 seconds', say",
    )
    stream_group.add_argument(
        "--batch-limit",
        type=int,
        metavar="N",
        help="the most messages, or files, in one batch",
    )
    stream_group.add_argument(
        "--max-lateness",
        metavar="INTERVAL",
        help="drop later rows, and forget older state",
    )
    stream_group.add_argument(
        "--look-only",
        action="store_true",
        default=None,
        help="only read the result so far",
    )

    job_group = run_parser.add_argument_group("some jobs")
    job_group.add_argument(
        "--target",
        metavar="FOLDER",
        help="the stored table or outbox that the job writes",
    )
    job_group.add_argument(
        "--table",
        choices=[topic.table for topic in TOPICS],
        help="the record table to work on",
    )
    job_group.add_argument(
        "--destination",
        type=corner,
        metavar="LAT,LON",
        help="journeys end north-west of this point",
    )
    job_group.add_argument(
        "--start",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="first time of a range, in UTC",
    )
    job_group.add_argument(
        "--end",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="first time after the range",
    )
    job_group.add_argument(
        "--through",
        type=date.fromisoformat,
        metavar="DATE",
        help="the last day of loads to merge",
    )
    job_group.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="records sent earlier expire",
    )
    job_group.add_argument(
        "--evidence-s",
        type=float,
        metavar="SECONDS",
        help="what stays before and after an incident",
    )
    job_group.add_argument(
        "--hold-back-s",
        type=float,
        metavar="SECONDS",
        help="how long ticks wait before they are sent",
    )
    job_group.add_argument(
        "--train-before",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="where training data ends",
    )
    return parser


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def corner(text: str) -> Destination:
    latitude, longitude = text.split(",")
    return Destination(float(latitude), float(longitude))

"""Command-line interface: ``python -m tasteloom JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tasteloom.plans import (
    baselines,
    cold_start,
    errors,
    evaluation,
    fast_search,
    ingest,
    maps,
    matrices,
    profiles,
    refresh,
    reports,
    scoring,
    splits,
    study,
    training,
    tuning,
)
from tasteloom.session import build_session, temporary_steps
from tasteloom.sources.sinks import stage_parquet
from tasteloom.sources.tables import HELDOUT_FOLDERS, SCHEMAS, Data, table_path
from tasteloom.streaming import activity, monitors
from tasteloom.streaming import ingest as stream_ingest

JOB_MODULES = (
    *(
        ingest,
        profiles,
        splits,
        matrices,
        baselines,
        training,
        tuning,
        scoring,
        refresh,
    ),
    *(fast_search, evaluation, errors, reports, maps, cold_start, study),
    *(stream_ingest, activity, monitors),
)


def _is_job(func: Callable) -> bool:
    leading_params = list(inspect.signature(func).parameters)[:2]
    return leading_params in (["spark", "data"], ["spark", "csv_path"])


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that take a session and an input, by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_") and _is_job(member)
    }


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _setting(text: str) -> tuple[str, object]:
    name, value = _assignment(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    job_lines = (
        f"  {name:29}{inspect.getdoc(jobs[name]).splitlines()[0]}" for name in jobs
    )
    parser = argparse.ArgumentParser(
        prog="tasteloom",
        description="Build, tune, evaluate and monitor recommenders on Spark.",
        epilog="jobs:\n" + "\n".join(job_lines),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    repeatable = {"action": "append", "default": []}
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--data", help="folder of <table>.parquet inputs, or of CSV files"
    )
    parser.add_argument(
        "--table",
        type=_assignment,
        metavar="NAME=PATH",
        help="path of one input table",
        **repeatable,
    )
    parser.add_argument(
        "--output", help="folder for the job's tables; reuse it to resume"
    )
    parser.add_argument(
        "--set",
        type=_setting,
        metavar="NAME=VALUE",
        help="a job setting, as JSON",
        **repeatable,
    )
    parser.add_argument(
        "--conf",
        type=_assignment,
        metavar="NAME=VALUE",
        help="a Spark setting",
        **repeatable,
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    return parser


def parse_args(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> argparse.Namespace:
    """Parse and validate the arguments, so bad input fails before a Spark session starts."""
    parser = _build_parser(discover_jobs(modules))
    args = parser.parse_args(argv)
    args.function = discover_jobs(modules)[args.job]
    if not args.data and not args.table:
        parser.error("give --data or --table")
    for name, _ in args.table:
        if name not in SCHEMAS:
            parser.error(f"unknown table {name}; choose from {', '.join(SCHEMAS)}")
    try:
        inspect.signature(args.function).bind(None, None, **dict(args.set))
    except TypeError as exc:
        parser.error(f"{args.job} {exc}")
    return args


def _resolve_inputs(args: argparse.Namespace) -> Data:
    if not args.table:
        return args.data
    default_tables = SCHEMAS.keys() - HELDOUT_FOLDERS.values()
    default_paths = {
        name: table_path(args.data, name) for name in default_tables if args.data
    }
    return default_paths | dict(args.table)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job and return its result.

    If the job has no ``output_dir`` and ``--output`` is set, write the result under the job's name.
    """
    job, settings = args.function, dict(args.set)
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, _resolve_inputs(args), args.output, **settings)
    result_df = job(spark, _resolve_inputs(args), **settings)
    return stage_parquet(result_df, args.output, args.job) if args.output else result_df


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job in its own Spark session and print the first rows of the result."""
    args = parse_args(argv, modules)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tasteloom").setLevel(logging.INFO)
    spark = build_session(f"tasteloom {args.job}", dict(args.conf))
    with spark, temporary_steps(spark):
        run(spark, args).show(args.show, truncate=40)

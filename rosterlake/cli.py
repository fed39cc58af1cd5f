"""Command-line interface for listing jobs, running a job and landing fetched files."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from rosterlake.functions.dates import DayRange
from rosterlake.jobs import AREAS, JOBS, Job
from rosterlake.session import build_session
from rosterlake.sources.landing import PAYLOAD_SOURCES, land_payloads

_COMMON_PARAMETERS = ("spark", "data_dir", "lake_dir", "days")


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rosterlake").setLevel(logging.INFO)
    if args.command == "list":
        _list_jobs()
        return
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "land":
        land_payloads(spark, args.inbox, args.data_dir, args.source)
    else:
        _run_job(spark, JOBS[args.job], args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterlake")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    land_parser = subparsers.add_parser(
        "land", help="append fetched JSON or CSV files to a source"
    )
    land_parser.add_argument("source", choices=PAYLOAD_SOURCES)
    land_parser.add_argument("--inbox", required=True, help="folder of fetched files")
    land_parser.add_argument(
        "--data-dir", required=True, help="folder of the source tables"
    )

    run_parser = subparsers.add_parser("run", help="run a job")
    job_parsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_arguments(
            job_parsers.add_parser(name, description=inspect.getdoc(job)), job
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument("--data-dir", required=True, help="folder of the source tables")
    if "lake_dir" in parameters:
        # Jobs that only read from the lake take lake_dir as an optional keyword-only argument.
        writes_lake = parameters["lake_dir"].kind is not inspect.Parameter.KEYWORD_ONLY
        help_suffix = (
            "that the job writes to"
            if writes_lake
            else "whose refreshed sources the job reads"
        )
        parser.add_argument(
            "--lake-dir", required=writes_lake, help=f"folder {help_suffix}"
        )
    if "days" in parameters:
        parser.add_argument(
            "--first-day", type=date.fromisoformat, help="default: no limit"
        )
        parser.add_argument(
            "--last-day", type=date.fromisoformat, help="default: no limit"
        )
    for name, parameter in parameters.items():
        if name not in _COMMON_PARAMETERS:
            arg_type = (
                int if parameter.annotation in (int, int | None) else date.fromisoformat
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", type=arg_type, default=parameter.default
            )
    parser.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )


def _list_jobs() -> None:
    for area, jobs in AREAS.items():
        print(area)
        for job in jobs:
            print(f"  {job.__name__:<30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(spark: SparkSession, job: Job, args: argparse.Namespace) -> None:
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "days" in parameters:
        job_kwargs["days"] = DayRange(args.first_day, args.last_day)
    result_df = job(spark, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()

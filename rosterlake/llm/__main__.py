"""Command-line interface for running a corpus job and writing its result to Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rosterlake.llm.jobs import JOBS
from rosterlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rosterlake.llm")
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        for param_name in list(inspect.signature(job).parameters)[1:]:
            job_parser.add_argument(f"--{param_name.replace('_', '-')}", required=True)
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = vars(parser.parse_args(argv))
    job = JOBS[args.pop("job")]
    output_dir = args.pop("output")
    job(SparkSession.getActiveSession() or build_session(), **args).write.parquet(
        output_dir
    )


if __name__ == "__main__":
    main()

"""Command-line interface for the corpus preparation jobs."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from adstitch.llm import queries
from adstitch.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m adstitch.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if (
            job.__module__ == queries.__name__
            and inspect.signature(job).return_annotation is DataFrame
        ):
            job_parser = subparsers.add_parser(
                name, help=inspect.getdoc(job).splitlines()[0]
            )
            job_parser.add_argument("data_dir", help="the folder of the input tables")
            job_parser.add_argument("result", help="a new folder for the result")
            job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(get_session(f"adstitch {args.job.__name__}"), args.data_dir).write.parquet(
        args.result
    )


if __name__ == "__main__":
    main()

"""Command-line interface with one subcommand per job, plus `serve` for the long-running services."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from pathlib import Path

from adstitch.plans.catalog import discover_jobs
from adstitch.services import Services
from adstitch.session import get_session

_OUTPUT_HELP = (
    "the folder for the job's tables; default: a new one under spark.checkpoint.dir"
)


def build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adstitch", description="Click attribution on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    serve_parser = subparsers.add_parser(
        "serve", help="Run the intake, attribution or both on live sources."
    )
    serve_parser.add_argument(
        "settings", type=Path, help="a TOML file like services.example.toml"
    )
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        job_parser.add_argument("data_dir", help="the folder of the input tables")
        job_parser.add_argument(
            "--result",
            help="a new folder for the result; without it the first rows are shown",
        )
        _add_job_arguments(job_parser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each keyword-only parameter of the job."""
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        type_hint = parameter.annotation
        if type_hint is bool:
            arg_options = {"action": "store_true"}
        else:
            is_list = typing.get_origin(type_hint) is Sequence
            arg_options = {
                "type": (typing.get_args(type_hint) or [type_hint])[0],
                "nargs": "+" if is_list else None,
            }
        flag = f"--{parameter.name.replace('_', '-')}"
        help_text = (
            _OUTPUT_HELP if parameter.name == "output" else "default: %(default)s"
        )
        parser.add_argument(
            flag, default=parameter.default, help=help_text, **arg_options
        )


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_arg_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("adstitch").setLevel(logging.INFO)
    command = args.pop("command")
    if command == "serve":
        services = Services.from_toml(args["settings"].read_text(encoding="utf-8"))
        services.run(get_session("adstitch services"))
        return
    data_dir = args.pop("data_dir")
    result_path = args.pop("result")
    result_df = discover_jobs()[command](
        get_session(f"adstitch {command}"), data_dir, **args
    )
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()

"""Run a job from the command line: ``python -m tabwright TASK JOB INPUT OUTPUT [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tabwright import streaming
from tabwright.plans import (
    bank,
    digits,
    houses,
    matrices,
    molecules,
    passengers,
    sequences,
    shelter,
)
from tabwright.runtime import build_session
from tabwright.sources.output import JobOutput

TASKS = (
    bank,
    houses,
    shelter,
    passengers,
    digits,
    molecules,
    sequences,
    matrices,
    streaming,
)
_ARG_CONVERTERS = {int: int, float: float, str: str, date: date.fromisoformat}


def _get_help_text(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("%", "%%")


def _add_option(parser: argparse.ArgumentParser, name: str, type_hint: object) -> None:
    """Add a CLI option for a job parameter, skipping types that cannot be parsed from a string."""
    flag = f"--{name.replace('_', '-')}"
    arg_type = (get_args(type_hint) or [type_hint])[0]
    if arg_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction)
    elif arg_type in _ARG_CONVERTERS:
        nargs = "+" if get_origin(type_hint) is Sequence else None
        parser.add_argument(flag, type=_ARG_CONVERTERS[arg_type], nargs=nargs)


def _add_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "output_dir"):
            continue
        if parameter.default is parameter.empty:
            parser.add_argument(name)
        else:
            _add_option(parser, name, type_hints[name])
    parser.add_argument(
        "output_dir", help="receives result/ and whatever else the job writes"
    )
    parser.set_defaults(job=job)


def add_job_subcommands(
    parser: argparse.ArgumentParser, task: ModuleType
) -> argparse.ArgumentParser:
    """Add a subcommand for each job in ``task``, with the job's parameters as arguments."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (getattr(task, name) for name in task.__all__):
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_help_text(job),
            description=inspect.getdoc(job),
            argument_default=argparse.SUPPRESS,
        )
        _add_arguments(job_parser, job)
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser with a subcommand per task and a nested subcommand per job."""
    parser = argparse.ArgumentParser(prog="tabwright")
    subparsers = parser.add_subparsers(required=True, metavar="TASK")
    for task in TASKS:
        add_job_subcommands(
            subparsers.add_parser(
                task.__name__.rpartition(".")[2], help=_get_help_text(task)
            ),
            task,
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and write the DataFrame it returns to ``result/``."""
    options = dict(vars(args))
    job = options.pop("job")
    output = JobOutput(spark, options["output_dir"])
    if "output_dir" not in inspect.signature(job).parameters:
        del options["output_dir"]
    output.table("result", job(spark, **options))


def main(parser: argparse.ArgumentParser | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    args = (parser or build_parser()).parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    with build_session(f"tabwright {args.job.__name__}") as spark:
        run(spark, args)

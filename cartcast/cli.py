"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs import JOBS
from cartcast.session import build_session
from cartcast.sources.stored import publish_table

_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}
_COMMON_JOB_PARAMS = ("spark", "data_dir", "output_dir")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in its own Spark session and show the first rows of the result."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"cartcast {args.job}", args.master, dict(args.conf))
    try:
        run_job(spark, args).show(truncate=60)
    finally:
        spark.stop()


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by ``args`` and write its result to ``results/<job>`` in the output directory."""
    job, arg_values = JOBS[args.job], vars(args)
    job_kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if dataclasses.is_dataclass(parameter.default):
            overrides = {
                field.name: arg_values[field.name]
                for field in dataclasses.fields(parameter.default)
            }
            job_kwargs[name] = dataclasses.replace(parameter.default, **overrides)
        elif name in arg_values:
            job_kwargs[name] = arg_values[name]
    return publish_table(
        job(spark, **job_kwargs), f"{args.output_dir}/results/{args.job}"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="cartcast", description="Predict what each customer buys next."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "output_dir", help="the folder to write to; on a cluster, in shared storage"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )
        _add_job_options(command, job)
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                _add_option(
                    command,
                    field.name,
                    field.type,
                    getattr(parameter.default, field.name),
                )
        elif name not in _COMMON_JOB_PARAMS:
            _add_option(command, name, parameter.annotation, parameter.default)


def _add_option(
    command: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    """Add an option using the first type in the annotation. Skip it if that type cannot be parsed from a string."""
    flag = f"--{name.replace('_', '-')}"
    common_kwargs = {"default": default, "help": "default: %(default)s"}
    value_type = annotation
    while typing.get_args(value_type):
        value_type = typing.get_args(value_type)[0]
    if value_type is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif value_type in _PARSERS:
        nargs = "+" if typing.get_origin(annotation) is Sequence else None
        command.add_argument(
            flag, type=_PARSERS[value_type], nargs=nargs, **common_kwargs
        )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value

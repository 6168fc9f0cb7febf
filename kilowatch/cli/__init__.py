"""Command-line interface with one subcommand per job and options for its paths and limits."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import fields
from datetime import datetime, timedelta
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from kilowatch.cli import batch_jobs, stream_jobs
from kilowatch.cli.stream_jobs import Run
from kilowatch.errors import KilowatchError
from kilowatch.session import build_session


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=None) - (timestamp.utcoffset() or timedelta(0))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter annotated with its type and help text."""
    value_type, help_text = get_args(parameter.annotation)
    kwargs = {"help": help_text, "required": parameter.default is parameter.empty}
    if value_type is bool:
        kwargs["action"] = "store_true"
    elif get_origin(value_type) is Literal:
        kwargs["choices"] = get_args(value_type)
    else:
        base_type = (get_args(value_type) or [value_type])[0]
        kwargs["type"] = _utc_time if base_type is datetime else base_type
    if not kwargs["required"] and parameter.default:
        kwargs |= {
            "default": parameter.default,
            "help": f"{help_text} (default: %(default)s)",
        }
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def _get_job_parameters(job: Callable) -> Iterator[inspect.Parameter]:
    """Yield a job's parameters, skipping the session and expanding `Run` fields."""
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.annotation is Run:
            yield from inspect.signature(Run).parameters.values()
        else:
            yield parameter


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed namespace holds the selected `job` and its arguments."""
    parser = argparse.ArgumentParser(
        "kilowatch", description="Electric-load analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*batch_jobs.JOBS, *stream_jobs.JOBS):
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, conf=[])
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--conf",
            action="append",
            type=_setting,
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    session_factory: Callable[[str, Mapping[str, str]], SparkSession] = build_session,
) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    spark_conf = dict(options.pop("conf"))
    if job in stream_jobs.JOBS:
        options["run"] = Run(*(options.pop(field.name) for field in fields(Run)))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("kilowatch").setLevel(logging.INFO)
    try:
        job(session_factory(f"kilowatch {job.__name__}", spark_conf), **options)
    except KilowatchError as error:
        print(f"kilowatch: {error}", file=sys.stderr)
        return 1
    return 0

"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import dataclasses
import importlib
import inspect
import json
import pkgutil
import re
import typing
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial
from pathlib import Path
from types import UnionType

from pyspark.sql import DataFrame, SparkSession

from tripline import plans, streaming
from tripline.session import tune
from tripline.streaming.job import StreamOptions

Job = Callable[..., DataFrame]

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def find_jobs() -> dict[str, Job]:
    """Find public functions in the job packages that take a SparkSession and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _is_job(function: Callable) -> bool:
    hints = function.__annotations__
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and hints.get("spark") is SparkSession
        and hints.get("return") is DataFrame
    )


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``5m``, ``1h`` or ``2d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(f"Not a duration: {text}")
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def moment(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _read_records(kind: type, path: str) -> list:
    """Load a JSON file's array of objects as dataclass instances, such as alert rules."""
    hints = typing.get_type_hints(kind)

    def parse_field(name: str, value: object) -> object:
        return duration(value) if hints.get(name) is timedelta else value

    entries = json.loads(Path(path).read_text("utf-8"))
    return [
        kind(**{name: parse_field(name, entry[name]) for name in entry})
        for entry in entries
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type, kwargs = parameter.annotation, {}
    if param_type is StreamOptions:
        for stream_param in inspect.signature(StreamOptions).parameters.values():
            _add_option(parser, stream_param)
        return
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        kwargs["action"] = "store_true"
    elif param_type == Sequence[str]:
        kwargs["nargs"] = "+"
    elif typing.get_origin(param_type) is Sequence:
        kwargs.update(
            type=partial(_read_records, typing.get_args(param_type)[0]),
            metavar="JSON_FILE",
        )
    else:
        kwargs["type"] = {timedelta: duration, datetime: moment}.get(
            param_type, param_type
        )
    if isinstance(parameter.default, (str, int, float, timedelta, datetime)):
        kwargs["help"] = "default: %(default)s"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=parameter.default,
        required=parameter.default is parameter.empty,
        **kwargs,
    )


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "tripline", description="Security telemetry jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir", help="a new folder for the result; else it is shown"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then write its result to Parquet or print it."""
    jobs = find_jobs()
    arguments = vars(build_parser(jobs).parse_args(argv))
    name = arguments.pop("job")
    result_dir = arguments.pop("result_dir")
    if "options" in inspect.signature(jobs[name]).parameters:
        option_names = [field.name for field in dataclasses.fields(StreamOptions)]
        arguments["options"] = StreamOptions(
            **{key: arguments.pop(key) for key in option_names}
        )
    spark = tune(SparkSession.builder.appName(f"tripline {name}").getOrCreate())
    result_df = jobs[name](spark, **arguments)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()

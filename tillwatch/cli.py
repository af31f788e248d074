"""Command-line interface: ``tillwatch JOB DATA_DIR [options]``. Options are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

import tillwatch
from tillwatch.plans.catalog import discover_commands, discover_jobs
from tillwatch.session import build_session
from tillwatch.sources.kafka import KafkaTopic


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job in its own Spark session."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(tillwatch.__name__).setLevel(logging.INFO)
    with build_session(options.master, dict(options.conf)) as spark:
        run_job(spark, options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tillwatch", description=tillwatch.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (discover_jobs() | discover_commands()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        dir_contents = (
            "a deployment" if name in discover_commands() else "the input tables"
        )
        subparser.add_argument("data_dir", help=f"the folder that holds {dir_contents}")
        _add_options(subparser, job)
        common_group = subparser.add_argument_group("result and session")
        common_group.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print rows, which may hold personal data",
        )
        common_group.add_argument(
            "--output", metavar="PATH", help="write the result to a new folder"
        )
        common_group.add_argument(
            "--format", choices=("parquet", "orc", "json", "csv"), default="parquet"
        )
        common_group.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        common_group.add_argument(
            "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
        )
    return parser


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the job specified in ``options`` and write, show or count its result."""
    job = (discover_jobs() | discover_commands())[options.job]
    now = spark.range(1).select(F.localtimestamp()).first()[0]
    provided_options = {
        name: value for name, value in vars(options).items() if value is not None
    }
    result_df = job(
        spark,
        options.data_dir,
        **_build_kwargs(job, _current_time_defaults(now) | provided_options),
    )
    if options.output:
        result_df.write.format(options.format).option("header", "true").save(
            options.output
        )
    if options.show:
        result_df.show(options.show, truncate=False)
    elif not options.output:
        print(f"{options.job}: {result_df.count()} rows")


def _current_time_defaults(now: datetime | None) -> dict[str, Any]:
    """Return the options that default to the current time. All other date and time options are required."""
    return {"as_of": now, "run_times": [now]}


def _get_optional_parameters(func: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(func).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    converters = {
        datetime: (_zoneless_time, "TIME"),
        date: (date.fromisoformat, "DATE"),
        bytes: (lambda path: Path(path).read_bytes(), "FILE"),
        KafkaTopic: (KafkaTopic.from_file, "FILE"),
    }
    for parameter in _get_optional_parameters(func):
        flag = "--" + parameter.name.replace("_", "-")
        param_type = parameter.annotation
        is_list = get_origin(param_type) is Sequence
        if is_list or isinstance(param_type, UnionType):
            param_type = get_args(param_type)[0]
        if is_dataclass(parameter.default):
            parser.epilog = inspect.getdoc(param_type)
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(
                flag,
                action=argparse.BooleanOptionalAction,
                help=f"default: {parameter.default}",
            )
        else:
            converter, metavar = converters.get(param_type, (param_type, None))
            defaults_to_now = parameter.name in _current_time_defaults(None)
            is_required = param_type in (datetime, date) and not defaults_to_now
            parser.add_argument(
                flag,
                type=converter,
                metavar=metavar,
                nargs="+" if is_list else None,
                required=is_required,
                help=(
                    None
                    if is_required
                    else f"default: {'now' if defaults_to_now else parameter.default}"
                ),
            )


def _build_kwargs(func: Callable, option_values: dict[str, Any]) -> dict[str, Any]:
    """Build keyword arguments for ``func`` from ``option_values``, constructing dataclass parameters from their fields."""
    kwargs = {}
    for parameter in _get_optional_parameters(func):
        if is_dataclass(parameter.default):
            kwargs[parameter.name] = parameter.annotation(
                **_build_kwargs(parameter.annotation, option_values)
            )
        elif parameter.name in option_values:
            kwargs[parameter.name] = option_values[parameter.name]
    return kwargs


def _zoneless_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise argparse.ArgumentTypeError(
            "give the time without a zone, as the tables do"
        )
    return timestamp


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value

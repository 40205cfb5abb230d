"""Command-line interface: ``parcelyard run JOB``, ``parcelyard report NAME`` and ``parcelyard table ACTION``.

Each command's options are generated from its function's signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from pkgutil import resolve_name
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from parcelyard import catalog
from parcelyard.clock import to_local_time
from parcelyard.scratch import temporary_scratch
from parcelyard.session import build_session
from parcelyard.sinks.table import Table

_PREVIEW_ROWS = 20


def read_table_rows(spark: SparkSession, path: str) -> DataFrame:
    """Show a stored table, or export its current rows as plain Parquet for other tools."""
    return Table(spark, path).read()


def compact_table(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Compact a stored table into evenly sized files, sorted by its job's upsert keys."""
    Table(spark, path).compact(keys)


def print_unused_files(spark: SparkSession, path: str) -> None:
    """List the files that a stored table no longer uses."""
    for file in Table(spark, path).unused_files():
        print(file)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "parcelyard", description="PySpark jobs for a parcel carrier's data warehouse."
    )
    subparsers = parser.add_subparsers(required=True)
    jobs = {name.removeprefix("run_"): job for name, job in catalog.jobs().items()}
    actions = {
        "read": read_table_rows,
        "compact": compact_table,
        "unused_files": print_unused_files,
    }
    _add_commands(
        subparsers.add_parser("run", help="run a job that writes its results"), jobs
    )
    _add_commands(
        subparsers.add_parser("report", help="compute a report from a warehouse"),
        catalog.reports(),
    )
    _add_commands(
        subparsers.add_parser("table", help="read or tidy a stored table"), actions
    )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    kwargs = {
        parameter.name: _resolve_argument(
            spark, parameter, getattr(args, parameter.name)
        )
        for parameter in _get_cli_parameters(args.function)
    }
    with temporary_scratch(spark):
        result = args.function(spark, **kwargs)
        if result is None:
            return
        if args.save_to:
            result.write.parquet(args.save_to)
        else:
            result.show(_PREVIEW_ROWS)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("parcelyard").setLevel(logging.INFO)
    with build_session(f"parcelyard {args.function.__name__}") as spark:
        execute(spark, args)


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime. Input without an offset is assumed to be UTC."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def carrier_time(text: str) -> datetime:
    """Parse an ISO timestamp into the carrier's local time. Input without an offset is assumed to be local."""
    parsed = datetime.fromisoformat(text)
    return to_local_time(utc_time(text)) if parsed.tzinfo else parsed


def _add_commands(
    parser: argparse.ArgumentParser, functions: Mapping[str, Callable]
) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in sorted(functions.items()):
        description = inspect.getdoc(function).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(function=function)
        for parameter in _get_cli_parameters(function):
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argparse_options(parameter),
            )
        if inspect.signature(function).return_annotation is DataFrame:
            command.add_argument(
                "--save-to",
                metavar="FOLDER",
                help="write the rows to a new Parquet folder",
            )


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(function).parameters.values()
        if parameter.name != "spark"
    ]


def _get_argparse_options(parameter: inspect.Parameter) -> dict:
    """Build a parameter's argparse options. Objects, such as a connection or an encoder, are passed by import path."""
    options = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        return {**options, "action": argparse.BooleanOptionalAction}
    if get_origin(param_type) in (Sequence, tuple):
        options["nargs"] = (
            "+" if get_origin(param_type) is Sequence else len(get_args(param_type))
        )
        param_type = get_args(param_type)[0]
    elif isinstance(parameter.default, str | int | float | date):
        options["help"] = "default: %(default)s"
    converter, metavar = {
        str: (str, None),
        int: (int, "N"),
        float: (float, "X"),
        date: (date.fromisoformat, "YYYY-MM-DD"),
        datetime: (
            utc_time if parameter.name == "run_time" else carrier_time,
            "YYYY-MM-DDTHH:MM",
        ),
        DataFrame: (str, "PARQUET"),
    }.get(param_type, (resolve_name, "MODULE:NAME"))
    return {**options, "type": converter, "metavar": metavar}


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, value: object
) -> object:
    return spark.read.parquet(value) if parameter.annotation is DataFrame else value

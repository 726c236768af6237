"""Command-line interface. Each command is a function taking a SparkSession; its other parameters become options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.cli import files, messages, models, tables
from millrace.session import start_session
from millrace.sources import paths
from millrace.workspace import store

COMMANDS = (*files.COMMANDS, *messages.COMMANDS, *tables.COMMANDS, *models.COMMANDS)

# Marks an option as an input path. The --save path must not equal it, contain it or be nested under it.
InputPath = typing.NewType("InputPath", str)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the library's ``COMMANDS``."""
    run_command(
        build_parser(
            "millrace", "Load, check and enrich lakehouse tables on Spark.", COMMANDS
        ),
        argv,
    )


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> None:
    """Run a command. Show and optionally save a DataFrame result, or wait for a streaming query to terminate."""
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("save", None)
    num_rows = options.pop("show", 0)
    spark = start_session()
    for name, annotation in inspect.get_annotations(command).items():
        if output_path and annotation is InputPath:
            paths.require_no_overlap(spark, options[name], output_path)
    result = command(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        if output_path:
            paths.require_no_input_files(result, output_path)
            result = store(result, output_path)
        result.show(num_rows, truncate=60)
    elif result is not None:
        print(result)


def build_parser(
    program: str, program_description: str, commands: Sequence[Callable]
) -> argparse.ArgumentParser:
    """Build an argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog=program, description=program_description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        summary = description.partition("\n")[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    signature = inspect.signature(command)
    for parameter in list(signature.parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if typing.get_origin(parameter.annotation) is typing.Literal:
            parser.add_argument(
                flag, choices=typing.get_args(parameter.annotation), required=True
            )
        elif value_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=value_type, required=True)
        else:
            help_text = "default: %(default)s" if parameter.default else None
            parser.add_argument(
                flag, type=value_type, default=parameter.default, help=help_text
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result there as Parquet, replacing it",
        )
        parser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )

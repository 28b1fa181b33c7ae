"""Shared argument parsing and helpers for CLI commands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartera.functions.formats import thousands_separator
from cartera.plans.single_report import PARAMETERS
from cartera.rentals.reports import parse_cutoff
from cartera.storage.warehouse import Warehouse, identifier

# Exit code for a rejected load. Python uses 1 for uncaught errors and argparse 2 for usage errors.
EXIT_LOAD_REJECTED = 3

Command = Callable[[SparkSession, Namespace], int | None]


class CommandRegistry:
    """Registry of subcommands that uses each handler's docstring as its help text."""

    def __init__(self, parser: ArgumentParser):
        self._subparsers = parser.add_subparsers(dest="command", required=True)

    def add(
        self,
        name: str,
        handler: Command,
        namespace: str | None = None,
        *,
        reads_input: bool = True,
    ) -> ArgumentParser:
        """Register a subcommand. Pass a default ``namespace`` if it writes to a warehouse."""
        parser = self._subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(run=handler, refuse=parser.error)
        if reads_input:
            parser.add_argument(
                "--input", required=True, help="folder of the input tables"
            )
        if namespace:
            parser.add_argument("--namespace", type=identifier, default=namespace)
            parser.add_argument(
                "--output", help="folder of the tables (default: the namespace's)"
            )
        return parser


def warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.namespace, options.output)


def show(df: DataFrame) -> None:
    df.show(truncate=False)


def local_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is not None:
        raise ArgumentTypeError("give the time without a zone")
    return timestamp


def day_month_year(text: str) -> str:
    parse_cutoff(text)
    return text


def add_report_parameters(parser: ArgumentParser) -> None:
    """Add a command-line option for every known report parameter."""
    converters = {
        "as_of": local_time,
        "cutoff": day_month_year,
        "separator": thousands_separator,
    }
    for name, param_type in PARAMETERS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", type=converters.get(name, param_type)
        )


def get_supplied_parameters(options: Namespace) -> dict[str, object]:
    return {
        name: value
        for name in PARAMETERS
        if (value := getattr(options, name)) is not None
    }

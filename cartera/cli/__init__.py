"""Command-line interface for scheduled jobs, table loads, streaming feeds and named queries."""

import argparse
import logging
from collections.abc import Sequence

from cartera.cli import loads, runs
from cartera.cli.options import CommandRegistry
from cartera.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Arguments are parsed before Spark starts."""
    parser = argparse.ArgumentParser(prog="cartera", description=__doc__)
    commands = CommandRegistry(parser)
    runs.register(commands)
    loads.register_commands(commands)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return options.run(build_session(f"cartera {options.command}"), options) or 0

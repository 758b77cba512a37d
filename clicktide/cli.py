"""Command-line interface. Each command in :mod:`clicktide.commands` becomes a subcommand with the same parameters."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from clicktide.commands import COMMANDS
from clicktide.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="clicktide", description="Clickstream jobs on Apache Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        _add_parameters(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid arguments, exit with a usage message before starting Spark."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clicktide").setLevel(logging.INFO)
    command = args.pop("command")
    command(
        SparkSession.getActiveSession()
        or build_session(f"clicktide {command.__name__}"),
        **args,
    )


def _add_parameters(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add a CLI argument for each parameter after the session: an option if keyword-only, otherwise positional."""
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        kwargs = {"type": datetime.fromisoformat if arg_type is datetime else arg_type}
        if arg_type is bool:
            kwargs = {"action": "store_true"}
        elif typing.get_origin(parameter.annotation) is Sequence:
            kwargs["nargs"] = "+"
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = f"--{parameter.name.replace('_', '-')}"
            help_text = "default: %(default)s" if parameter.default else None
            parser.add_argument(
                flag, default=parameter.default, help=help_text, **kwargs
            )
        else:
            parser.add_argument(parameter.name, **kwargs)

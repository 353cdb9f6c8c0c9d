"""Build CLIs from function signatures: the function name becomes the subcommand and its parameters the options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from namebridge.session import build_session

# Takes the SparkSession and the parsed options, and returns the metrics to print.
Command = Callable[..., Mapping]


class CommandLine:
    """A program's subcommand registry. ``option_help`` maps option names to help text shared by all commands."""

    def __init__(
        self, program: str, description: str, option_help: Mapping[str, str]
    ) -> None:
        self._parser = argparse.ArgumentParser(prog=program, description=description)
        self._subparsers = self._parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )
        self._option_help = option_help
        self.commands: dict[str, Command] = {}

    def add(self, function: Command) -> Command:
        """Register a function as a subcommand. Parameters without a default become required options."""
        name = function.__name__.replace("_", "-")
        parser = self._subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            option = f"--{parameter.name.replace('_', '-')}"
            kwargs = _get_argparse_kwargs(parameter.annotation) | {
                "help": self._option_help.get(parameter.name)
            }
            parser.add_argument(
                option, required=required, default=parameter.default, **kwargs
            )
        self.commands[name] = function
        return function

    def run(self, argv: Sequence[str] | None = None) -> None:
        """Run the selected command and print its metrics as JSON."""
        options = vars(self._parser.parse_args(argv))
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("namebridge").setLevel(logging.INFO)
        name = options.pop("command")
        spark = SparkSession.getActiveSession() or build_session(
            f"{self._parser.prog} {name}"
        )
        print(json.dumps(self.commands[name](spark, **options)))


def _get_argparse_kwargs(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for a parameter's type annotation."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is Sequence:
        return {"nargs": "+"}
    if origin is Literal:
        return {"choices": type_args}
    return {
        "type": (
            next(arg for arg in type_args if arg is not NoneType)
            if origin is UnionType
            else annotation
        )
    }

"""CLI that exposes each function in `COMMANDS` as a subcommand, with keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from thinfile.commands import COMMANDS

PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result as JSON or a DataFrame preview."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    result = command(_get_spark_session(), **options)
    if isinstance(result, DataFrame):
        result.show(PREVIEW_ROWS, truncate=40)
    elif result is not None:
        print(json.dumps(result, indent=2))


def _get_spark_session() -> SparkSession:
    """Get or create a session; the cluster config sets the master, resources and shared directory."""
    builder = SparkSession.builder.appName("thinfile")
    # Streaming jobs checkpoint in every micro-batch, so have Spark delete unreferenced checkpoints.
    return builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="thinfile", description="Credit-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., Any]) -> None:
    hints = get_type_hints(command)
    for name, parameter in inspect.signature(command).parameters.items():
        if hints[name] is bool:
            flag_action = argparse.BooleanOptionalAction
            parser.add_argument(
                f"--{_to_kebab_case(name)}",
                action=flag_action,
                default=parameter.default,
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{_to_kebab_case(name)}",
                required=required,
                default=None if required else parameter.default,
                type=int if hints[name] is int else str,
                choices=(
                    get_args(hints[name])
                    if get_origin(hints[name]) is Literal
                    else None
                ),
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")

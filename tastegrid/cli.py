"""CLI that exposes each query, job and stream as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import ModuleType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from tastegrid import jobs, plans, streaming
from tastegrid.session import build_session
from tastegrid.sources.jdbc import Database
from tastegrid.streaming.runner import Pace
from tastegrid.workspace import scratch_scope

Command = Callable[..., DataFrame]

_HELP = {
    "source": "folder of Parquet tables, or for batch commands a JDBC URL",
    "output": "folder for the stored tables; give the same one again to build on them",
    "database": "JDBC URL",
    "tuned": "output folder of publish_tuned_models, to train with its settings",
    "published": "output folder of publish_tuned_models, to score with its menu model",
    "publish_to": "JDBC URL of a database that also gets the computed rows",
}


def discover_commands(module: ModuleType) -> dict[str, Command]:
    """Return the module's public `(spark, source, ...) -> DataFrame` functions, keyed by name."""
    commands = {}
    for name, member in vars(module).items():
        if inspect.isfunction(member) and not name.startswith("_"):
            hints = get_type_hints(member)
            if list(hints)[:2] == ["spark", "source"] and hints["return"] is DataFrame:
                commands[name] = member
    return commands


def get_all_commands() -> dict[str, Command]:
    """Return all recommender queries, jobs and streams, keyed by name."""
    commands = {}
    for package in (jobs, plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            commands |= discover_commands(importlib.import_module(module_info.name))
    return commands


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: Any
) -> None:
    if hint is Pace:
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
        parser.add_argument(
            "--interval", help='keep running, with a batch every e.g. "1 minute"'
        )
        return
    flag = f"--{parameter.name.replace('_', '-')}"
    if hint is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    required = parameter.name in ("source", "output")
    hint = next((arg for arg in get_args(hint) if get_origin(arg) is Sequence), hint)
    parser.add_argument(
        flag,
        type=next((arg for arg in (hint, *get_args(hint)) if arg in (int, float)), str),
        nargs="+" if get_origin(hint) is Sequence else None,
        required=required,
        default=None if required else parameter.default,
        help=_HELP.get(parameter.name, "default: %(default)s"),
    )


def build_parser(offered: Mapping[str, Command]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in `offered`."""
    parser = argparse.ArgumentParser(prog="tastegrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in offered.items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        hints = get_type_hints(command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter, hints[parameter.name])
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--jdbc-properties",
            type=Path,
            help="JSON file with the user, password and the like",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Command] | None = None
) -> None:
    """Run a command and show the first result rows, or write the result if `--save` is set."""
    args = vars(build_parser(offered or get_all_commands()).parse_args(argv))
    command, save_path, properties_path = (
        args.pop(key) for key in ("command", "save", "jdbc_properties")
    )
    properties = json.loads(properties_path.read_text()) if properties_path else {}
    for name, value in args.items():
        if isinstance(value, str) and value.startswith("jdbc:"):
            args[name] = Database(value, properties)
    if "interval" in args:
        args["pace"] = Pace(args.pop("files_per_batch"), args.pop("interval"))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tastegrid").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result = command(spark, **args)
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show()

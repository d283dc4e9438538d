"""Command-line interface: ``python -m rxsettle <job> --tables <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rxsettle import plans, streaming
from rxsettle.run import Run
from rxsettle.session import build_session, scratch_scope
from rxsettle.sources.landing import read_claim_files, read_text_files
from rxsettle.sources.tables import Source, Tables
from rxsettle.workspace import Workspace

FEEDS = ("claim", "price", "feedback")

_OPTION_TYPES = {
    "int": int,
    "float": float,
    "str": str,
    "date": date.fromisoformat,
    "Mapping[str, str]": json.loads,
}


def commands() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs and reports: functions whose first parameters are ``spark`` and ``source``."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "source",
                ]:
                    registry[name] = function
    return dict(sorted(registry.items()))


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rxsettle").setLevel(logging.INFO)
    with scratch_scope():
        _execute_command(SparkSession.getActiveSession() or build_session(), args)


def _execute_command(spark: SparkSession, args: argparse.Namespace) -> None:
    params = inspect.signature(args.function).parameters
    source = _source(spark, args)
    if args.output and "output" not in params:
        source = Workspace(spark, source, args.output)
    arg_values = {
        **vars(args),
        "spark": spark,
        "source": source,
        "run": _build_run(args),
    }
    result = args.function(
        **{name: arg_values[name] for name in params if name in arg_values}
    )

    if args.save:
        result.write.parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    if not (args.save or args.show or "output" in params):
        print(f"{result.count()} rows; use --show or --save to see them")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rxsettle", description="Pharmacy claim settlement."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, function in commands().items():
        description = inspect.getdoc(function).replace("%", "%%").replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function, claim_files=None, text_files=[])
        _add_arguments(subparser, function)
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    add = parser.add_argument
    _, source, *options = inspect.signature(function).parameters.values()
    is_job = any(option.name == "output" for option in options)
    add("--tables", required=True, help="folder that holds <table>.parquet")
    add(
        "--output",
        required=is_job,
        help="workspace folder; a report reads the state kept in it",
    )
    add(
        "--environment",
        default="prod",
        help="goes into file names; default: %(default)s",
    )
    add(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time, New York unless it has an offset; default: now",
    )
    add("--save", metavar="FOLDER", help="write the returned rows here, as Parquet")
    add(
        "--show",
        metavar="N",
        type=int,
        help="print N returned rows, which may be personal data",
    )
    if source.annotation != "str":
        add(
            "--claim-files",
            metavar="FOLDER",
            help="Parquet files to read as claim_landing",
        )
        add(
            "--text-files",
            nargs=2,
            action="append",
            metavar=("FEED", "FOLDER"),
            help=f"text files to read as landed_lines; FEED is one of {', '.join(FEEDS)}",
        )
    for option in options:
        flag = f"--{option.name.replace('_', '-')}"
        type_name = option.annotation.removesuffix(" | None")
        if type_name == "bool":
            add(flag, action="store_true")
        elif type_name in _OPTION_TYPES and option.name != "output":
            if option.default is option.empty:
                add(flag, type=_OPTION_TYPES[type_name], required=True)
            else:
                add(
                    flag,
                    type=_OPTION_TYPES[type_name],
                    default=option.default,
                    help="default: %(default)s",
                )


def _source(spark: SparkSession, args: argparse.Namespace) -> Source:
    landing_tables = {}
    if args.claim_files:
        landing_tables["claim_landing"] = read_claim_files(spark, args.claim_files)
    if args.text_files:
        feed_dfs = (
            read_text_files(spark, folder, feed) for feed, folder in args.text_files
        )
        landing_tables["landed_lines"] = reduce(DataFrame.unionByName, feed_dfs)
    return (
        Tables(spark, args.tables, **landing_tables) if landing_tables else args.tables
    )


def _build_run(args: argparse.Namespace) -> Run:
    run_time = args.run_time or datetime.now(timezone.utc)
    return (Run.at if run_time.tzinfo else Run)(run_time, args.environment)

"""The command line: run the report job from a settings file, or run a ready-made query."""

import argparse
import inspect
import logging
import logging.config
import sys
from collections.abc import Sequence
from datetime import date, datetime
from typing import Any

from pyspark.errors import AnalysisException

from barmill.catalog import PACKAGES, Query, get_all_queries, get_package_queries
from barmill.errors import BarmillError, SettingsError
from barmill.jobs.settings import job_from_settings, load_settings
from barmill.session import get_spark
from barmill.sinks.files import FILE_FORMATS, create_file_writer

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
    float | None: float,
    str: str,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (BarmillError, AnalysisException) as error:
        print(f"barmill: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run the incremental report job once"
    )
    run_parser.add_argument("settings", help="a YAML or JSON settings file")
    run_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="the run's time; default: now"
    )
    run_parser.set_defaults(command=_run_job)

    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query_parser.add_argument("data_dir", help="the folder that holds the tables")
    query_parser.add_argument(
        "--set", action="append", default=[], metavar="KEY=VALUE", dest="settings"
    )
    query_parser.add_argument(
        "--to", help="a new folder for the result; default: show the first rows"
    )
    query_parser.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    query_parser.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list
    )
    return parser


def _run_job(arguments: argparse.Namespace) -> None:
    settings = load_settings(arguments.settings)
    if log_settings := settings.pop("logging", None):
        logging.config.dictConfig({"disable_existing_loggers": False, **log_settings})
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("barmill").setLevel(logging.INFO)
    job_from_settings(get_spark(), settings).run(arguments.now)


def _run_query(arguments: argparse.Namespace) -> None:
    query = get_all_queries()[arguments.name]
    settings = dict(_parse_setting(query, setting) for setting in arguments.settings)
    result = query(get_spark(), arguments.data_dir, **settings)
    if arguments.to:
        create_file_writer(result, arguments.format).save(arguments.to)
    else:
        result.show(truncate=False)


def _parse_setting(query: Query, setting: str) -> tuple[str, Any]:
    key, _, raw_value = setting.partition("=")
    parsers = {
        parameter.name: _PARSERS[parameter.annotation]
        for parameter in inspect.signature(query).parameters.values()
        if parameter.default is not parameter.empty and parameter.annotation in _PARSERS
    }
    if key not in parsers:
        raise SettingsError(
            f"{query.__name__} has no setting {key!r}; it has {list(parsers)}"
        )
    try:
        return key, parsers[key](raw_value)
    except ValueError as error:
        raise SettingsError(f"{key}: {error}") from error


def _list(arguments: argparse.Namespace) -> None:
    for package in PACKAGES:
        print(package)
        for name, query in get_package_queries(package).items():
            print(f"  {name:<31}{query.__doc__.splitlines()[0]}")

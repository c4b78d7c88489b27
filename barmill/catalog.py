"""Discovery of built-in queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "jobs",
    "report",
    "sources",
    "sinks",
    "plans",
    "quality",
    "revisions",
    "analytics",
    "models",
    "streaming",
)

Query = Callable[..., DataFrame]


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions of a package's ``queries`` module, in definition order."""
    module = import_module(f"barmill.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries. Each takes a session, a data directory and optional settings."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }

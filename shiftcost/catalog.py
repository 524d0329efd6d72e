"""Query registry, built from the public functions of each package's ``queries`` module.

A query takes a session and a folder of input tables, and returns a DataFrame. Any further
parameters have defaults.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "reports", "audits", "streaming", "models", "operators", "sources")


def discover_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    module = import_module(f"shiftcost.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def discover_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }

"""Registry of built-in queries. Each takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "streaming", "monitoring", "governance", "insurance", "pharma")


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module`, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    modules = (import_module(f"lakewarden.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }

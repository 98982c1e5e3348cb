"""Discover named queries, which are the public functions of each area's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "insights",
    "listings",
    "quality",
    "warehouse",
    "merchandising",
    "history",
    "plans",
    "streaming",
    "models",
)


def get_named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name and ordered by area."""
    modules = [import_module(f"shelfline.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

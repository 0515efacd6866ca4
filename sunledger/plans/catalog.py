"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "reports",
    "live",
    "ingest",
    "cleaning",
    "exposure",
    "stations",
    "health",
    "feed",
    "models",
    "steps",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions defined in an area's ``queries`` module."""
    module = import_module(f"sunledger.plans.{area}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }

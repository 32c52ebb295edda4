"""Catalog for looking up the predefined queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from cohortwise.plans import (
    ads,
    clusters,
    landing,
    logs,
    review_lines,
    review_model,
    reviews,
    segments,
    user_model,
    words,
)

MODULES = (
    ads,
    logs,
    landing,
    user_model,
    segments,
    review_lines,
    reviews,
    review_model,
    clusters,
    words,
)


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's queries (the public functions it defines), keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name, in ``MODULES`` order."""
    return {
        name: query
        for module in MODULES
        for name, query in get_module_queries(module).items()
    }

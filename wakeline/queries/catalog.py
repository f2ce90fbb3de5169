"""Catalog of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wakeline.queries import (
    definitions,
    dispatch,
    estimates,
    execution,
    listing,
    payloads,
    queues,
    steps,
    streams,
    trees,
    upkeep,
)

TOPIC_MODULES = (
    listing,
    trees,
    dispatch,
    definitions,
    queues,
    execution,
    steps,
    payloads,
    upkeep,
    streams,
    estimates,
)


def build_catalog(
    modules: Sequence[ModuleType] = TOPIC_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name and in definition order."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }

"""All named queries by name, for the command line and for scheduling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import (audience, decoding, estimates, history, items, matrix, ranking, routes,
                            search, streams)

MODULES = [decoding, routes, ranking, matrix, history, audience, estimates, search, items, streams]


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public query function ``(spark, tables_dir)`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "")
                    == module.__name__ and list(fn.__code__.co_varnames[:2])
                    == ["spark", "tables_dir"]):
                found[name] = fn
    return found

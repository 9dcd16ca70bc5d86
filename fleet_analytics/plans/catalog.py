"""Every named query and job, by name, as functions of ``(spark, folder)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleet_analytics.plans import audit, customers, estimates, fleet, history, loading, quality, reports, rules, search, streams

_MODULES = (reports, search, fleet, customers, history, rules, audit, loading, quality, estimates, streams)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of the plan modules whose parameters are ``(spark, folder)``."""
    out = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                out[name] = fn
    return out

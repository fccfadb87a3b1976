"""Discovers the built-in queries: the ``(spark, data_dir)`` functions in ``queries`` modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "collection",
    "sentiment",
    "cleaning",
    "features",
    "analysis",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions keyed by name, in package order."""
    modules = [import_module(f"reelscope.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Registry of named queries for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sigwatch.plans import (
    corrections,
    deliveries,
    detectors,
    features,
    inputs,
    modelling,
    profiles,
    quality,
    tracking,
    trials,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    features,
    quality,
    deliveries,
    corrections,
    inputs,
    trials,
    detectors,
    tracking,
    profiles,
    modelling,
)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions that are annotated to return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation == "DataFrame"
    }

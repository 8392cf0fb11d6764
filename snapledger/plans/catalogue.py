"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snapledger.plans import (
    changes,
    customers,
    evolution,
    files,
    learning,
    loads,
    merges,
    profiles,
    streams,
    validation,
    versions,
)

_MODULES = (
    loads,
    files,
    evolution,
    changes,
    merges,
    versions,
    customers,
    profiles,
    learning,
    validation,
    streams,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

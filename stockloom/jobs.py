"""Registry of jobs that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("stockloom.plans", "stockloom.streaming")
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, source, ...)`` as a CLI job of the same name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name, sorted by defining module."""
    for name in _PACKAGES:
        package = importlib.import_module(name)
        for module in pkgutil.walk_packages(package.__path__, f"{name}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items(), key=lambda entry: entry[1].__module__))

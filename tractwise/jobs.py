"""Registry of the jobs available from the CLI."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job[F: Job](function: F) -> F:
    """Register a function taking ``(spark, data_dir)`` as a job under its own name, and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    for package in map(
        importlib.import_module, ("tractwise.plans", "tractwise.streaming")
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))

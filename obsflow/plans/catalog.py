"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from obsflow.plans import (
    audits,
    backfills,
    climate,
    ingestion,
    payloads,
    quality,
    recovery,
    serving,
)

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


JOBS = discover_jobs(
    ingestion, backfills, payloads, quality, recovery, serving, audits, climate
)

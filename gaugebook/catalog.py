"""Job registry, keyed by name. A job is a public function in a job module that takes ``(spark, data_dir, ...)``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from gaugebook.plans import (
    archive_updates,
    backlog,
    climate,
    exports,
    file_statistics,
    inventory,
    learning,
    least_squares,
    loading,
    network,
    previews,
    quality,
    summaries,
    word_counts,
)
from gaugebook.streaming import feed, files

JOB_MODULES = (
    file_statistics,
    word_counts,
    inventory,
    backlog,
    loading,
    archive_updates,
    summaries,
    exports,
    quality,
    climate,
    network,
    least_squares,
    learning,
    previews,
    files,
    feed,
)


def collect_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = collect_jobs(*JOB_MODULES)

"""Discovery of the built-in jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from statloom import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every job registered in ``JOBS`` by a module of this package, keyed and sorted by name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    jobs = (
        job
        for name in module_names
        for job in getattr(importlib.import_module(name), "JOBS", ())
    )
    return dict(sorted((job.__name__, job) for job in jobs))


def get_job_summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]

"""Discover jobs: public functions in `plans` and `streaming` that take `(spark, source)`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from starmart import plans, streaming

Job = Callable[..., DataFrame]


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs[name] = function
    return jobs


def _is_job(function: Callable) -> bool:
    sig = inspect.signature(function)
    required = [
        name for name, param in sig.parameters.items() if param.default is param.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required == ["spark", "source"]
        and sig.return_annotation == "DataFrame"
    )

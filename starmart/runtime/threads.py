"""Submit independent Spark jobs concurrently so small tables do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def for_each_table(
    spark: SparkSession, names: Iterable[str], func: Callable[[str], Result]
) -> dict[str, Result]:
    """Run `func` concurrently for each table. All calls finish before the first error is raised."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each call separately, because each thread needs its own copy of the job properties.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}

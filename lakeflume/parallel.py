"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_per_table(
    spark: SparkSession, tables: Collection[str], job: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``job`` for all tables concurrently to use cores that would otherwise be idle.

    A failure is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(max(len(tables), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in tables
        }
    return {name: future.result() for name, future in futures.items()}

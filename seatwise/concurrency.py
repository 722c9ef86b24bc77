"""Submit small, independent Spark jobs concurrently so the cluster does not idle between them."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_WORKERS = 6

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_WORKERS,
) -> list[Result]:
    """Apply `func` to each item using up to `at_once` threads.

    Raises the first failure in input order. Threads inherit the caller's job group and scheduler pool.
    """
    if at_once == 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(at_once) as pool:
        # Wrap once per item so each thread gets its own copy of the Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]

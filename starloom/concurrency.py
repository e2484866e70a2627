"""Run independent Spark jobs concurrently so that small tables are not blocked by large ones."""

import uuid
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, tasks: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run all tasks to completion and return their results by name, or raise the first error in submission order.

    The tasks inherit the caller's job group, tags and scheduler pool, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
    return {name: future.result() for name, future in futures.items()}


def run_until_failure(
    spark: SparkSession,
    tasks: Mapping[Name, Callable[[], Result]],
    has_failed: Callable[[Result], bool],
) -> dict[Name, Result]:
    """Run tasks concurrently and, when one fails, cancel the Spark jobs of all tasks submitted after it.

    This is a variant of `run_concurrently` for tasks that report failure through their return value.
    """
    tags = {name: uuid.uuid4().hex for name in tasks}

    def run_tagged(name: Name) -> Result:
        spark.sparkContext.addJobTag(tags[name])
        try:
            return tasks[name]()
        finally:
            spark.sparkContext.removeJobTag(tags[name])

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_tagged), name)
            for name in tasks
        }
        running = set(futures.values())
        # Cancel on every poll, because a task that is between Spark jobs would miss a single cancellation.
        while running := wait(
            running, timeout=0.2, return_when=FIRST_COMPLETED
        ).not_done:
            earlier_task_failed = False
            for name, future in futures.items():
                if earlier_task_failed and future in running:
                    spark.sparkContext.cancelJobsWithTag(tags[name])
                earlier_task_failed |= future.done() and has_failed(future.result())
    return {name: future.result() for name, future in futures.items()}

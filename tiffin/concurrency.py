"""Helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def start(spark: SparkSession, job: Callable[[], Result]) -> Future[Result]:
    """Run a job in a new thread that inherits the caller's job group and scheduler pool."""
    executor = ThreadPoolExecutor(max_workers=1)
    future = executor.submit(inheritable_thread_target(spark)(job))
    executor.shutdown(wait=False)
    return future


def wait_for_jobs(futures: Mapping[str, Future[Result]]) -> dict[str, Result]:
    """Wait for all jobs and return their results by name. Raise an ExceptionGroup if any fail."""
    failures = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    if failures:
        raise ExceptionGroup(
            f"failed: {', '.join(failures)}", list(set(failures.values()))
        )
    return {name: future.result() for name, future in futures.items()}


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the named jobs concurrently. A failed job does not cancel the others."""
    return wait_for_jobs({name: start(spark, job) for name, job in jobs.items()})

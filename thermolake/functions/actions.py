"""Running Spark actions side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_together(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run actions that do not need each other at the same time; returns their results once all have ended.

    Small actions mostly wait for planning and file commits, so together they take as long as the slowest.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(action)) for action in actions]
    return [r.result() for r in running]

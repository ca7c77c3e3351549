"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

_MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run actions in a thread pool so that small jobs do not leave the cluster idle.

    Returns results in input order. Actions inherit the caller's job group, tags and scheduler pool.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

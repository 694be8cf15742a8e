"""Helpers for shipping code to executors and running Spark actions concurrently."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


def register_modules_by_value(*module_names: str) -> None:
    """Pickle these modules' functions by value, so executors do not need the library installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that none waits on another's straggler tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

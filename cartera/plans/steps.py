"""Run the independent steps of a plan concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run all steps concurrently so that one job's straggler tasks do not leave the cluster idle.

    Returns the results in submission order. Exceptions are raised only after all steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

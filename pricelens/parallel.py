"""Parallelism helpers: concurrent job submission and repartitioning."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently in the caller's job group and context, and wait for all results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` across all cores if it would use fewer than half; otherwise return it unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *keys)
        if 0 < df.rdd.getNumPartitions() < cores / 2
        else df
    )

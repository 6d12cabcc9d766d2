"""Helpers for repartitioning, concurrent job submission and caching."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def ensure_parallelism(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a file scan across all cores before expensive per-row work.

    Shuffles only input that would leave at least half the cores idle, such as a file with a single row
    group. Larger tables are returned unchanged. For a stream, pass an equivalent batch scan as ``like``.
    """
    scan_df = rows if like is None else like
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    partition_ids_df = scan_df.select(F.spark_partition_id())
    n_partitions = partition_ids_df.rdd.getNumPartitions()
    if n_cores // 2 < n_partitions <= n_cores:
        # Count only non-empty partitions: a file split is empty unless it contains a row group's midpoint.
        n_partitions = partition_ids_df.distinct().count()
    return rows if n_partitions > n_cores // 2 else rows.repartition(n_cores)


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``func`` to independent items in a thread pool, so the cluster isn't idle between one job's stages."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent zero-argument callables concurrently using ``parallel_map``."""
    return parallel_map(spark, lambda step: step(), steps)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

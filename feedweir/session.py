"""Spark session defaults and helpers for parallelism and skew handling."""

import re
import warnings
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Above this many shuffle partitions, Spark averages shuffle block sizes and can miss skewed keys,
# unless it was started with the setting below.
_EXACT_SIZE_PARTITIONS = 2000
_SKEWED_BLOCKS_SETTING = "spark.shuffle.accurateBlockSkewedFactor"

DEFAULT_SETTINGS = {
    _SKEWED_BLOCKS_SETTING: "5",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A streaming query reuses the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    name: str = "feedweir",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(name).config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local or local-cluster mode."""
    return bool(re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use when input size doesn't reflect processing cost.

    A cluster may scale up during the job, so its current core count is only a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return cores if is_local(spark) else max(cores, shuffle_partitions)


def enable_skew_splitting(spark: SparkSession) -> None:
    """Force AQE to split skewed join partitions, even if that adds a shuffle."""
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if partitions > _EXACT_SIZE_PARTITIONS and not spark.conf.get(
        _SKEWED_BLOCKS_SETTING, None
    ):
        warnings.warn(
            f"Hot keys may go unsplit: start Spark with {_SKEWED_BLOCKS_SETTING}=5"
        )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent actions concurrently, so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]

"""Intermediate results, persisted to the cluster's shared storage to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from feedweir.session import is_local
from feedweir.sources.folders import Folder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_scoped_scratch_folder: ContextVar[Folder | None] = ContextVar(
    "short_lived_scratch", default=None
)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedweir-"))
    return sc.getCheckpointDir()


@cache
def _get_process_folder(shared: Folder) -> Folder:
    return shared.subfolder_until_exit("feedweir")


def _get_scratch_folder(spark: SparkSession) -> Folder:
    return _scoped_scratch_folder.get() or _get_process_folder(
        Folder(spark, _get_shared_folder(spark))
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's scratch folder, which is deleted on JVM exit."""
    return (_get_scratch_folder(spark) / f"{label}-{uuid4().hex[:12]}").path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running jobs don't accumulate them."""
    with _get_scratch_folder(spark).subfolder_until_done("step") as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage, prevents later actions from repeating side effects, and gives the
    planner accurate size statistics for choosing between a broadcast and a shuffle.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and also return the aggregate ``metric``, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")), label)
    return materialized_df, observation.get["value"]

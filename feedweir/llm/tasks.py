"""Helpers for running Python on Arrow batches of text in Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

Batches = Iterator[pa.RecordBatch]

# A batch's intermediate arrays use tens of times more memory than its text.
_BATCH_BYTES = 4 << 20


def _limit_batch_size(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory, which reused workers would otherwise hold across jobs."""
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` on batches of a few megabytes, regardless of row size."""
    _limit_batch_size(df.sparkSession)

    def process_batches(batches: Batches) -> Batches:
        for result in func(batches):
            _release_memory()
            yield result
        _release_memory()

    return df.mapInArrow(process_batches, schema)


def batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to batches of a few megabytes."""
    _limit_batch_size(spark)

    def process_batch(values: pa.Array) -> pa.Array:
        result = func(values)
        _release_memory()
        return result

    return arrow_udf(process_batch, return_type)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for tasks that calls ``factory`` once per Python worker, caching the result.

    ``factory`` is broadcast with all the state it captures, so that state must have a fixed size
    (e.g. a vocabulary).
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        cache = broadcast_state.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's concatenated bytes, and the string offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into a binary array that shares the underlying buffer."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_slices(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into a list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

"""A directory of shards written directly by tasks, with a Parquet manifest of committed files.

Each task attempt uses unique file names, and Spark commits the manifest rows of only one attempt.
Orphaned files from a lost executor are therefore never read, and no file is ever overwritten.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from feedweir.llm.tasks import Batches
from feedweir.session import task_count
from feedweir.sources.file_systems import open_uri, resolve_shared_uri


@dataclass(frozen=True)
class ShardFolder:
    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "ShardFolder":
        return cls(resolve_shared_uri(spark, path))

    @property
    def manifest_path(self) -> str:
        return f"{self.uri}/manifest"

    def files(self, spark: SparkSession) -> DataFrame:
        """Read the manifest and repartition it so that the files are read in parallel."""
        return spark.read.parquet(self.manifest_path).repartition(2 * task_count(spark))

    def create(self, name: str) -> pa.NativeFile:
        fs, path = open_uri(self.uri)
        fs.create_dir(path)
        return fs.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access, memory-mapping it if it is local."""
        fs, path = open_uri(f"{self.uri}/{name}")
        return (
            pa.memory_map(path) if fs.type_name == "local" else fs.open_input_file(path)
        )


def split_into_files(
    batches: Batches, max_bytes: int, suffix: str
) -> Iterator[tuple[str, Batches]]:
    """Group a task's batches into files of about ``max_bytes``.

    Yields ``(file name, batches)`` pairs. Names are unique and sort in batch order.
    """

    def iter_file_batches(first_batch: pa.RecordBatch) -> Batches:
        total_bytes = 0
        for batch in chain([first_batch], batches):
            yield batch
            total_bytes += batch.nbytes
            if total_bytes >= max_bytes:
                return

    partition_id = TaskContext.get().partitionId()
    for file_index, first_batch in enumerate(batches):
        yield f"part-{partition_id:08}-{file_index:06}-{uuid4().hex[:12]}{suffix}", iter_file_batches(
            first_batch
        )

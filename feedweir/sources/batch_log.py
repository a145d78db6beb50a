"""A log of named batches under one folder, with atomic, idempotent writes."""

import re
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedweir.sources.folders import Folder
from feedweir.sources.tables import empty_table, build_isolated_writer


@dataclass(frozen=True)
class BatchLog:
    """An append-only log in which each write attempt creates a new ``<name>@<attempt>`` folder.

    An attempt is committed once a marker file of the same name exists in ``_written``. Attempts are
    numbered sequentially, so a batch can be written or looked up without listing the others.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _written(self) -> Folder:
        return self.folder / "_written"

    def _attempt(self, name: str) -> tuple[Folder, bool]:
        """Return ``(folder, is_committed)`` for the committed attempt, or the first unused one."""
        if not re.fullmatch(r"[^\W_][\w.-]*", name):
            raise ValueError(f"A batch name must be a plain file name, not {name!r}")
        for attempt_number in count():
            attempt = self.folder / f"{name}@{attempt_number}"
            if not attempt.exists():
                return attempt, False
            if (self._written / attempt.name).exists():
                return attempt, True

    def names(self) -> list[str]:
        return sorted(attempt.rpartition("@")[0] for attempt in self._written.names())

    def holds(self, name: str) -> bool:
        """Return whether the batch has been committed."""
        return self._attempt(name)[1]

    def write(self, name: str, df: DataFrame) -> None:
        """Write a batch, unless one with the same name has already been committed."""
        attempt, is_committed = self._attempt(name)
        if not is_committed:
            build_isolated_writer(df).parquet(attempt.path)
            self._written.touch(attempt.name)

    def read_batch(self, name: str) -> DataFrame:
        """Read a single committed batch."""
        return self.spark.read.schema(self.schema).parquet(self._attempt(name)[0].path)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        attempts = {
            attempt.rpartition("@")[0]: attempt for attempt in self._written.names()
        }
        paths = [(self.folder / attempt).path for attempt in attempts.values()]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

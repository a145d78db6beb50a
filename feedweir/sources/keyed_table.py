"""Merge-on-read upserts on plain Parquet: append each batch and keep the latest row per key on read.

The cost of an upsert depends only on its batch size. Rows carry their own version columns, so
batches may arrive out of order. Periodic compaction writes a snapshot that starts a new generation,
and only the latest generation is ever listed or read.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedweir.operators.relational import latest_per_key
from feedweir.sources.batch_log import BatchLog
from feedweir.sources.folders import Folder

_MAX_PUSHED_KEYS = 1000


@dataclass(frozen=True)
class KeyedTable:
    """A table of the latest row per ``keys``, ranked by ``order_by``, with ``totals`` summed.

    With ``count_versions_once``, every version of a key is stored and contributes to the totals
    once, even if it appears in multiple batches.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    order_by: Sequence[str]
    totals: Sequence[str] = ()
    count_versions_once: bool = False
    max_batches: int = 30

    @property
    def _generations(self) -> Folder:
        """Pointer files: file n names generation n's directory. Generation 0 is the table root."""
        return Folder(self.spark, self.path) / "_generations"

    @property
    def _merged(self) -> Folder:
        """Empty marker files, one per compacted batch. This directory is never listed."""
        return Folder(self.spark, self.path) / "_merged"

    def _newest(self) -> tuple[int, BatchLog]:
        number = self._generations.last_number()
        path = (
            f"{self.path}/{self._generations.read_text(str(number))}"
            if number
            else self.path
        )
        return number, BatchLog(self.spark, path, self.schema)

    def _current(self, df: DataFrame) -> DataFrame:
        totals = {name: F.sum(name) for name in self.totals}
        return latest_per_key(df, self.keys, self.order_by, **totals).select(
            *df.columns
        )

    def _reduced(self, df: DataFrame) -> DataFrame:
        """Reduce ``df`` to one row per key, or per key and version with ``count_versions_once``."""
        df = df.select(*StructType.fromDDL(self.schema).names)
        if self.count_versions_once:
            return df.dropDuplicates([*self.keys, *self.order_by])
        return self._current(df)

    def _merge(self, history_df: DataFrame) -> DataFrame:
        return self._current(
            self._reduced(history_df) if self.count_versions_once else history_df
        )

    def upsert(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Insert new keys and replace older rows. Repeating a ``batch_name`` is a no-op."""
        if batch_name and (self._merged / batch_name).exists():
            return
        _, batch_log = self._newest()
        batch_log.write(batch_name or uuid4().hex, self._reduced(df))
        if len(batch_log.names()) >= self.max_batches:
            self.snapshot()

    def holds(self, batch_name: str) -> bool:
        """Return whether an upsert with this batch name has been committed."""
        return (self._merged / batch_name).exists() or self._newest()[1].holds(
            batch_name
        )

    def history(self) -> DataFrame:
        """Return the stored rows unmerged, without a shuffle. A key may have multiple versions."""
        return self._newest()[1].read()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merge(self.history())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys. Small key sets use predicate pushdown."""
        df, first_key = self.history(), self.keys[0]
        key_values = keys_df.select(first_key).distinct().take(_MAX_PUSHED_KEYS + 1)
        if len(key_values) <= _MAX_PUSHED_KEYS:
            df = df.filter(col(first_key).isin([value for (value,) in key_values]))
        return self._merge(
            df.join(keys_df.select(*self.keys), list(self.keys), "left_semi")
        )

    def snapshot(self) -> None:
        """Compact the stored rows into a new generation, sorted by key."""
        number, batch_log = self._newest()
        name = f"generation-{number + 1}-{uuid4().hex[:12]}"
        compacted_df = self._reduced(batch_log.read()).orderBy(*self.keys)
        BatchLog(self.spark, f"{self.path}/{name}", self.schema).write(
            name, compacted_df
        )
        for batch_name in batch_log.names():
            self._merged.touch(batch_name)
        self._generations.write_text(str(number + 1), name)

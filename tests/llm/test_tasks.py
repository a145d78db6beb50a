"""Check that a Python worker releases each batch's working memory before processing the next."""

import mmap
from pathlib import Path

import pyarrow as pa
import pytest

from feedweir.llm.tasks import batch_udf, map_batches


def as_column(rows, function):
    return rows.select(batch_udf(rows.sparkSession, function, "long")("id"))


def as_batches(rows, function):
    def process_batches(batches):
        return (pa.record_batch({"id": function(batch["id"])}) for batch in batches)

    return map_batches(rows, process_batches, "id long")


@pytest.mark.parametrize("apply", [as_column, as_batches])
def test_worker_releases_freed_memory_between_batches(spark, settings, apply):
    def measure_rss(ids):
        buffers = [pa.repeat(1, 1 << 18) for _ in range(64 * (ids[0].as_py() == 0))]
        resident_pages = int(Path("/proc/self/statm").read_text().split()[1])
        buffers.clear()
        return pa.array([resident_pages * mmap.PAGESIZE])

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    (rss_during,), (rss_after,) = apply(
        spark.range(2, numPartitions=1), measure_rss
    ).collect()
    assert rss_during - rss_after > 100 << 20

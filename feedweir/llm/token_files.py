"""Store token ids in Arrow IPC files that a trainer can memory-map for zero-copy reads.

A file is an Arrow stream of fixed-size record batches, followed by a footer that indexes them.
Each row is one sequence, and documents are packed across row boundaries. The schema is:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them;
- ``attention_mask``: a fixed-size list of booleans, false only for padding at the end of a file;
- ``end_mask``: a fixed-size list of booleans, true for the last token of each document;
- ``doc_ids``: the ids of the documents that end in this sequence.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from feedweir.llm.columns import select_doc_texts
from feedweir.llm.shards import ShardFolder, split_into_files
from feedweir.llm.tasks import (
    Batches,
    binary_slices,
    list_slices,
    map_batches,
    lengths_to_offsets,
)
from feedweir.llm.tokens import get_max_token_id, broadcast_encoder


class TokenSequence(NamedTuple):
    """One row of a token file. Every field is a zero-copy view into the file."""

    input_ids: np.ndarray
    attention_mask: pa.BooleanArray
    end_mask: pa.BooleanArray
    doc_ids: pa.Int64Array


class TokenFile:
    """Token file reader with constant-time access to sequences by index."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._reader = pa.ipc.open_file(source)
        self._batch_rows = int(self._reader.schema.metadata[b"batch_sequences"])
        last_batch_idx = self._reader.num_record_batches - 1
        self._rows = last_batch_idx * self._batch_rows + len(
            self._reader.get_batch(last_batch_idx)
        )

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> TokenSequence:
        batch_idx, row_idx = divmod(range(self._rows)[index], self._batch_rows)
        ids, *rest = (
            col[row_idx].values for col in self._reader.get_batch(batch_idx).columns
        )
        return TokenSequence(ids.to_numpy(zero_copy_only=True), *rest)

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of complete documents as (doc ids, token ids, token offsets)."""
        pending: list[np.ndarray] = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            is_end = batch["end_mask"].flatten().to_numpy(zero_copy_only=False)
            end_offsets = np.flatnonzero(is_end) + 1 + sum(map(len, pending))
            pending.append(batch["input_ids"].flatten().to_numpy())
            if len(end_offsets):
                ids = np.concatenate(pending)
                yield batch["doc_ids"].flatten(), ids[: end_offsets[-1]], np.append(
                    0, end_offsets
                )
                pending = [ids[end_offsets[-1] :]]


class _SequenceWriter:
    """Buffers document token ids and writes them out in full batches of sequences."""

    def __init__(
        self, sink: pa.NativeFile, id_type: type, length: int, batch_rows: int
    ) -> None:
        mask = pa.list_(pa.bool_(), length)
        types = [
            pa.list_(pa.from_numpy_dtype(id_type), length),
            mask,
            mask,
            pa.list_(pa.int64()),
        ]
        self._schema = pa.schema(
            zip(TokenSequence._fields, types), {"batch_sequences": str(batch_rows)}
        )
        self._file = pa.ipc.new_file(sink, self._schema)
        self._length = length
        self._batch_ids = length * batch_rows
        self._ids = np.empty(0, id_type)
        self._is_end = np.empty(0, bool)
        self._doc_ids = pa.array([], pa.int64())
        self.totals = {"n_documents": 0, "n_tokens": 0, "n_sequences": 0}

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        is_end = np.zeros(len(ids), bool)
        is_end[offsets[1:] - 1] = True
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
        self._is_end = np.concatenate([self._is_end, is_end])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        while len(self._ids) >= self._batch_ids:
            self._write(self._batch_ids)

    def finish(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._file.close()

    def _write(self, n_tokens: int) -> None:
        ids, attention_mask, end_mask = (
            np.pad(values, (0, -n_tokens % self._length))
            for values in (
                self._ids[:n_tokens],
                np.ones(n_tokens, bool),
                self._is_end[:n_tokens],
            )
        )
        offsets = lengths_to_offsets(
            np.count_nonzero(end_mask.reshape(-1, self._length), axis=1)
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self._length)
            for values in (ids, attention_mask, end_mask)
        ]
        doc_ids, self._doc_ids = (
            self._doc_ids[: offsets[-1]],
            self._doc_ids[offsets[-1] :],
        )
        self._ids, self._is_end = self._ids[n_tokens:], self._is_end[n_tokens:]
        self._file.write(
            pa.record_batch([*columns, list_slices(doc_ids, offsets)], self._schema)
        )
        self.totals["n_documents"] += len(doc_ids)
        self.totals["n_tokens"] += n_tokens
        self.totals["n_sequences"] += len(offsets) - 1


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    batch_sequences: int = 512,
    text_bytes_per_file: int = 512 << 20,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    Returns the manifest: one row per ``file`` with its counts and ``start``, its global token
    offset. Fails if the output folder already has a manifest.

    Null or empty text produces only the end id. A long text spans multiple sequences within one
    file. Null doc ids sort first. Rows with duplicate ids are all written, ordered by text hash.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = ShardFolder.at(spark, path)
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    id_type = (
        np.uint16
        if max(get_max_token_id(tokenizer_path), end_id) < 1 << 16
        else np.uint32
    )

    def write_partition(batches: Batches) -> Batches:
        for file_name, file_batches in split_into_files(
            batches, text_bytes_per_file, ".arrow"
        ):
            with folder.create(file_name) as sink:
                writer = _SequenceWriter(
                    sink, id_type, sequence_length, batch_sequences
                )
                for batch in file_batches:
                    writer.add(
                        batch["doc_id"], *get_encoder().encode(batch["text"], end_id)
                    )
                writer.finish()
            yield pa.RecordBatch.from_pylist([{"file": file_name, **writer.totals}])

    # The last key exists only so that range partitioning can split a long run of identical rows.
    tie_keys = {"text_hash": xxhash64("text"), "row": monotonically_increasing_id()}
    ordered = (
        select_doc_texts(docs)
        .withColumns(tie_keys)
        .repartitionByRange("doc_id", *tie_keys)
    )
    ordered = ordered.sortWithinPartitions("doc_id", "text_hash").select(
        "doc_id", "text"
    )
    schema = "file string, n_documents long, n_tokens long, n_sequences long"
    # An unpartitioned window is safe here because there is only one small row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest = map_batches(ordered, write_partition, schema).withColumn(
        "start", start_offset
    )
    manifest.write.parquet(folder.manifest_path)
    return spark.read.schema(manifest.schema).parquet(folder.manifest_path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values. Padding is excluded from ids, counts and offsets.
    """
    folder = ShardFolder.at(spark, path)

    def read_file(file: str, start: int) -> Batches:
        with folder.open(file) as source:
            for doc_ids, ids, offsets in TokenFile(source).documents():
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_slices(ids.astype("<u4"), offsets).cast(
                            pa.binary()
                        ),
                    }
                )
                start += len(ids)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(**entry)

    files = folder.files(spark).select("file", "start")
    return map_batches(
        files, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )

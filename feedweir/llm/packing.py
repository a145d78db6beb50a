"""Best-fit packing of documents into training sequences, splitting only oversized documents."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from feedweir.llm.bin_completion import pack_with_bin_completion
from feedweir.llm.columns import select_doc_texts, unique_column_name
from feedweir.llm.tasks import Batches, binary_slices, map_batches, lengths_to_offsets
from feedweir.llm.tokens import broadcast_encoder
from feedweir.scratch import materialize_with_metric


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text yields only the end id. Duplicate rows
    and null ids are processed like any other row; other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Batches) -> Batches:
        for batch in batches:
            token_ids, offsets = encoder().encode(batch["text"], end_id)
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_index = np.repeat(np.arange(len(batch)), piece_counts)
            piece_index = (
                np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
            )
            boundaries = np.append(
                offsets[doc_index] + piece_index * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * capacity,
                    "length": np.diff(boundaries),
                    "ids": binary_slices(token_ids.astype("<u4"), boundaries).cast(
                        pa.binary()
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_doc_texts(docs), chunk_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    group_size: int = 8192,
    max_steps: int = 500_000,
) -> DataFrame:
    """Bin-pack rows into sequences, assigning each a ``sequence_id`` and an ``offset``.

    Rows are hashed into groups of about ``group_size``, so each group reflects the corpus's length
    distribution regardless of skew. Each group is packed by bin completion, which is optimal if
    the search finishes within ``max_steps`` and never worse than best fit. Only the lengths are
    sent to the search, and full pieces are never shuffled.

    Every row is placed once, including duplicates, and rows of equal length are interchangeable.
    Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved. Rows
    whose ``length`` is null or outside 1 to ``capacity`` get nulls in both columns. Empty input
    returns an empty result.
    """
    length = col("length")
    is_partial = coalesce(length.between(1, capacity - 1), lit(False))
    is_valid_length = length.between(1, capacity)
    # Each piece starts in its own sequence. Materializing keeps these ids stable across retries.
    initial_columns = {
        "sequence_id": when(is_valid_length, monotonically_increasing_id()),
        "offset": when(is_valid_length, lit(0).cast("long")),
    }
    pieces, partial_count = materialize_with_metric(
        pieces.withColumns(initial_columns), "pieces", count_if(is_partial)
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("sequence_id")
        first_row, offset = _assign_sequences(
            group["length"].to_pylist(), capacity, max_steps
        )
        piece_ids = group["sequence_id"]
        return pa.table(
            {"own": piece_ids, "shared": piece_ids.take(first_row), "offset": offset}
        )

    partial = pieces.filter(is_partial)
    temp_col = unique_column_name(pieces, "place")
    group_key = pmod(xxhash64("sequence_id"), lit(partial_count // group_size + 1))
    groups = partial.select("sequence_id", "length").groupBy(group_key)
    assignments = groups.applyInArrow(
        pack_group, "own long, shared long, offset long"
    ).select(
        col("own").alias("sequence_id"), struct("shared", "offset").alias(temp_col)
    )
    packed_columns = {
        "sequence_id": col(temp_col)["shared"],
        "offset": col(temp_col)["offset"],
    }
    packed = (
        partial.join(assignments, "sequence_id")
        .withColumns(packed_columns)
        .drop(temp_col)
    )
    return pieces.filter(~is_partial).unionByName(packed)


def _assign_sequences(
    lengths: list[int], capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the first row of its sequence and its offset in that sequence."""
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    first_row, offset = np.zeros((2, len(lengths)), np.int64)
    for sequence in pack_with_bin_completion(lengths, capacity, max_steps):
        rows = [rows_by_length[length].pop() for length in sequence]
        first_row[rows], offset[rows] = rows[0], lengths_to_offsets(sequence)[:-1]
    return first_row, offset


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces into one row per sequence with ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id")
    return sequences.agg(sorted_pieces.alias("pieces")).select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )

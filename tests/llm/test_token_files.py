from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from feedweir.llm.token_files import TokenFile, read_token_files, write_token_files
from feedweir.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_text
from tests.llm.test_tokens import reference_token_ids

VOCABULARY = "byte_bpe_50k.json"


def write(spark, rows, output_dir, **options):
    docs = documents(spark, rows)
    return write_token_files(
        docs, str(output_dir), resolve_tokenizer_path(VOCABULARY), 0, **options
    ).collect()


def test_documents_round_trip_in_order_across_multiple_files(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rows = [
        *make_edge_case_rows(),
        *((99 - n, generate_text(n, n) + "!") for n in range(100)),
    ]
    files = write(
        spark,
        rows,
        tmp_path,
        sequence_length=16,
        batch_sequences=8,
        text_bytes_per_file=2000,
    )
    stored = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    assert len(files) > 8
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row.start + row.n_tokens for row in stored] == [
        *accumulate(r.n_tokens for r in stored)
    ]
    assert to_multiset((row.doc_id, row.ids) for row in stored) == to_multiset(
        (n, np.array([*reference_token_ids(VOCABULARY, text), 0], "<u4").tobytes())
        for n, text in rows
    )


def test_sequences_and_masks_support_zero_copy_random_access(spark, tmp_path):
    ids = [*reference_token_ids(VOCABULARY, generate_text(1, 200)), 0]
    (entry,) = write(
        spark,
        [(5, generate_text(1, 200))],
        tmp_path,
        sequence_length=48,
        batch_sequences=3,
    )
    source = pa.memory_map(str(tmp_path / entry.file))
    mmap_buffer = source.read_buffer()
    sequences = TokenFile(source)
    unpadded_len = len(ids) % 48

    assert len(sequences) == entry.n_sequences == len(ids) // 48 + 1
    assert sequences[7].input_ids.tolist() == ids[7 * 48 : 8 * 48]
    assert sequences[-1].attention_mask.to_pylist() == [True] * unpadded_len + [
        False
    ] * (48 - unpadded_len)
    assert sequences[-1].end_mask.to_pylist() == [
        pos == unpadded_len - 1 for pos in range(48)
    ]
    assert sequences[-1].doc_ids.to_pylist() == [5]
    for address in (
        sequences[7].input_ids.ctypes.data,
        sequences[7].end_mask.buffers()[1].address,
    ):
        assert mmap_buffer.address <= address < mmap_buffer.address + mmap_buffer.size


def test_ignores_orphaned_files_and_refuses_to_overwrite_committed_output(
    spark, tmp_path
):
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "part-00000000-000000-dead.arrow").write_bytes(b"ARROW1")
    write(spark, [(1, "kept")], tmp_path)
    with pytest.raises(AnalysisException):
        write(spark, [(2, "refused")], tmp_path)
    assert [row.doc_id for row in read_token_files(spark, str(tmp_path)).collect()] == [
        1
    ]


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert write(spark, [], tmp_path) == []
    assert read_token_files(spark, str(tmp_path)).isEmpty()

"""The toxic word and the password in these tests are synthetic."""

import zlib

import numpy as np
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_text
from tests.llm.test_packing import VOCABULARY, collect_validated_sequences
from tests.llm.test_tokens import reference_token_ids


def write_tables(spark, data_dir, rows, labels):
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    labelled_rows = [
        (n, generate_text(n) + " grobnik" * (n % 5 == 0)) for n in range(200)
    ]
    clean_rows = [row for row in labelled_rows if row[0] % 5]
    toxic_row = (300, generate_text(300) + " grobnik")
    duplicate_row = (301, generate_text(1).upper())
    secret_row = (302, "a passwd=hunter22")
    labels = [(n, None if n % 9 == 0 else 1, int(n % 5 == 0)) for n in range(200)]
    write_tables(
        spark,
        tmp_path,
        [*labelled_rows, toxic_row, duplicate_row, secret_row, *make_edge_case_rows()],
        labels,
    )

    results = [spark.read.parquet(str(tmp_path / "documents.parquet"))]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], str(tmp_path)).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    docs_df, non_toxic_df, deduplicated_df, redacted_df, packed_df = results

    assert (
        non_toxic_df.dtypes
        == deduplicated_df.dtypes
        == redacted_df.dtypes
        == docs_df.dtypes
    )
    expected = to_multiset(
        [*clean_rows, duplicate_row, secret_row, *make_edge_case_rows()]
    )
    assert to_multiset(non_toxic_df.select("doc_id", "text")) == expected
    expected -= to_multiset(
        [duplicate_row, (1001, ""), (1002, " \t\n "), (1050, generate_text(9001))]
    )
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == expected
    expected = (
        expected - to_multiset([secret_row]) + to_multiset([(302, "a [REDACTED]")])
    )
    assert to_multiset(redacted_df.select("doc_id", "text")) == expected
    assert redacted_df.filter(~length("text").eqNullSafe(col("n_chars"))).isEmpty()
    collect_validated_sequences(packed_df.collect(), 4096)
    first_pieces = {
        row: [*reference_token_ids(VOCABULARY, row[1]), 1][:4096] for row in expected
    }
    assert to_multiset(
        packed_df.filter("piece = 0").select("doc_id", "ids_crc32")
    ) == to_multiset(
        (doc_id, zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, _), ids in first_pieces.items()
    )


def test_toxicity_labels_apply_to_stored_corpus_not_input_documents(spark, tmp_path):
    labelled_rows = [
        (n, generate_text(n) + " grobnik" * (n % 5 == 0)) for n in range(200)
    ]
    write_tables(
        spark, tmp_path, labelled_rows, [(n, 1, int(n % 5 == 0)) for n in range(200)]
    )
    input_rows = [
        (n, generate_text(500 + n) + " grobnik" * (n % 5 == 1)) for n in range(20)
    ]
    non_toxic_df = corpus_pipeline.toxicity(
        spark, documents(spark, input_rows), str(tmp_path)
    )
    assert to_multiset(non_toxic_df.select("doc_id")) == to_multiset(
        (n,) for n in range(20) if n % 5 != 1
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

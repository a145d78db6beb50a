"""Pipeline from raw documents to packed training sequences, materializing each stage as Parquet.

Each stage consumes the full output of the previous one. Null text is treated as empty, duplicate
rows count as near-duplicates, extra columns pass through until packing, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from feedweir.llm.columns import unique_column_name
from feedweir.llm.packing import pack_pieces
from feedweir.llm.queries import checksummed_pieces, read_corpus_table, toxicity_chain
from feedweir.llm.secret_scan import (
    build_training_samples,
    redact_secrets,
    train_scanner,
)
from feedweir.llm.simhash import drop_near_duplicates
from feedweir.llm.toxicity import drop_toxic
from feedweir.scratch import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fitted on the labelled data in ``sf_dir``.

    ``docs`` does not need labels. Each row is scored on its full text, with null treated as empty.
    Rows with a probability of exactly 0.5 are kept, so nothing is dropped without training labels.
    """
    return drop_toxic(docs, toxicity_chain(spark, sf_dir), rejected=["toxic"])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the lowest ID in each connected component.

    Null, empty and blank texts form a single component. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` where the text changed.

    All rows are preserved, including duplicates, and null text stays null.
    """
    original_col = unique_column_name(docs, "original")
    scanner = train_scanner(build_training_samples(docs))
    redacted_df = redact_secrets(docs.withColumn(original_col, col("text")), scanner)
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_col)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks, with their token ``ids``, into sequences of 4,096 tokens.

    Null or empty text yields only the end token, long text is split into chunks, and duplicate
    rows are each packed.
    """
    return pack_pieces(checksummed_pieces(docs), capacity=4096)


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", near_duplicates),
    ("secret_scan", secrets),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

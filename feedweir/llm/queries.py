"""Queries that run the corpus operators on a data directory. Each takes ``(spark, data_dir)``.

Large outputs are reported as digests so that two runs can be compared row by row.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
    when,
)

from feedweir.llm import personal_data, secret_scan
from feedweir.llm.columns import select_doc_texts
from feedweir.llm.neighbours import nearest_neighbours
from feedweir.llm.packing import tokenize_and_chunk, pack_pieces
from feedweir.llm.sentence_pieces import decode_pieces, encode_pieces
from feedweir.llm.simhash import simhash_components
from feedweir.llm.spotsigs import near_duplicate_classes
from feedweir.llm.token_files import read_token_files, write_token_files
from feedweir.llm.tokens import resolve_tokenizer_path
from feedweir.llm.toxicity import ClassifierChain, score_toxicity, train_chain
from feedweir.llm.warc import read_warc, write_warc
from feedweir.operators.relational import join_aggregate
from feedweir.scratch import materialize, scratch_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the labelled documents: ``low_quality``, then ``toxic``."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    labels = labels.withColumn("low_quality", 1 - col("quality"))
    return train_chain(docs, labels, ["low_quality", "toxic"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's categories and flag toxicity probabilities above 0.5."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, toxicity_chain(spark, data_dir))
    return scores.withColumn("toxic", col("toxic_probability") > 0.5)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and component id at a max Hamming distance of 3."""
    groups = simhash_components(read_corpus_table(spark, data_dir, "documents"), 3, 3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into chunks of at most 4,096 word-level BPE ids and checksum each chunk."""
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position."""
    chunks = checksummed_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(chunks.drop("ids"), capacity=4096)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back and return each document's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = scratch_path(spark, "tokens")
    write_token_files(docs, path, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def _summarise_spans(df: DataFrame, rule_kinds: Collection[str]) -> DataFrame:
    """Return span counts per rule, a digest of the rule matches and all ``spans`` as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans of personal data, or of terms that would reveal it, in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _summarise_spans(personal_data.sanitise(docs), personal_data.RULES)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in each document using regex rules and models trained on the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanner = secret_scan.train_scanner(secret_scan.build_training_samples(docs))
    return _summarise_spans(secret_scan.scan_secrets(docs, scanner), secret_scan.RULES)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for embeddings whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate class at a SpotSigs similarity threshold of 0.8."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"), 0.8)


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the input text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = resolve_tokenizer_path("piece_bpe_32k.model")
    return decode_pieces(
        encode_pieces(select_doc_texts(docs), model), model, "decoded"
    ).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == col("text")).alias("round_trip"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC and return payload sizes and digests, resolving revisits."""
    path = scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), path)
    payload_stats = read_warc(spark, path).select(
        "page_id",
        "record_type",
        coalesce("refers_to_record", "record_id").alias("holder"),
        length("payload").cast("long").alias("bytes"),
        sha2("payload", 256).alias("digest"),
    )
    records = materialize(payload_stats, "records")
    is_revisit = col("record_type") == "revisit"
    response = F.min(struct("page_id", "bytes", "digest")).alias("response")
    responses = records.filter(~is_revisit).groupBy("holder").agg(response)
    return join_aggregate(records, responses, ["holder"], "left").select(
        "page_id",
        col("response.bytes").alias("payload_bytes"),
        col("response.digest").alias("payload_digest"),
        "record_type",
        when(is_revisit, col("response.page_id")).alias("refers_to"),
    )

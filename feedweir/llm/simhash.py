"""SimHash near-duplicate detection using covering locality-sensitive hashing (no false negatives).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016).
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from feedweir.llm.columns import select_doc_texts, unique_column_name, clean_text
from feedweir.llm.tasks import Batches, batch_udf, map_batches, lengths_to_offsets
from feedweir.operators.components import connected_components, merge_roots
from feedweir.operators.relational import (
    dispatch_by_group_size,
    join_aggregate,
    join_skewed,
)
from feedweir.scratch import materialize
from feedweir.session import task_count

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a 64-bit SimHash by per-bit majority vote over the XXH64 hashes of word shingles.

    Lowercasing and whitespace splitting are ASCII-only. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def _fingerprint(spark: SparkSession, text: Column, shingle_words: int) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes = [simhash(text, shingle_words) for text in texts.to_pylist()]
        return pa.array(np.array(hashes, np.uint64).view(np.int64))

    return batch_udf(spark, hash_batch, "long")(text.cast("binary")).alias(
        "fingerprint"
    )


def covering_masks(radius: int, base_mask: int = 0) -> np.ndarray:
    """Build masks extending ``base_mask`` so that any ``radius`` other bits are unset in some mask.

    Each free bit is assigned a binary vector of length ``radius + 1``, and each non-zero vector
    selects the bits with which its inner product is odd. No ``radius`` vectors can span that
    space, so some selector is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    # Unit vectors come first so that every mask gains a bit; shuffle the rest to balance the masks.
    np.random.default_rng(_SEED).shuffle(
        shuffled := np.array(vectors[radius + 1 :], np.int64)
    )
    bit_vectors = np.resize(np.append(vectors[: radius + 1], shuffled), len(free_bits))
    selected = np.bitwise_count(np.array(vectors)[:, None] & bit_vectors) & 1
    return (
        np.bitwise_or.reduce(selected.astype(np.int64) << np.array(free_bits), axis=1)
        | base_mask
    )


def _explode_by_mask(buckets: DataFrame, radius: int) -> DataFrame:
    """Emit each ``fingerprint`` with its bucket once per covering mask extending its ``mask``."""

    def expand_masks(batches: Batches) -> Batches:
        for batch in batches:
            parent_masks, parent_index = np.unique(
                batch["mask"].to_numpy(), return_inverse=True
            )
            masks = np.array(
                [covering_masks(radius, mask) for mask in parent_masks.tolist()]
            )
            for table_masks in masks.T:
                yield pa.record_batch(
                    {
                        "fingerprint": batch["fingerprint"],
                        "mask": table_masks[parent_index],
                    }
                )

    # This narrow input fans out, so size-based partitioning would give it too few tasks.
    repartitioned = buckets.select("fingerprint", "mask").repartition(
        task_count(buckets.sparkSession)
    )
    hash_tables = map_batches(
        repartitioned, expand_masks, "fingerprint long, mask long"
    )
    return hash_tables.withColumn("bucket", col("fingerprint").bitwiseAND(col("mask")))


def _spanning_edges(radius: int, batches: Batches) -> Batches:
    """Compare the members of each bucket pairwise and yield at most one edge per member."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten().to_numpy()
        bucket_end = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
        fingerprints, node_ids = np.unique(members, return_inverse=True)
        roots = np.arange(len(fingerprints))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_end[left]]
            diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            matched = left[np.bitwise_count(diff_bits) <= radius]
            merge_roots(roots, node_ids[matched], node_ids[matched + offset])
        is_child = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {"one": fingerprints[is_child], "other": fingerprints[roots[is_child]]}
        )


def _find_similarity_edges(
    buckets: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Find edges that transitively connect same-bucket fingerprints within the Hamming radius."""

    def compare_within_buckets(hash_tables: DataFrame) -> DataFrame:
        members = hash_tables.groupBy("mask", "bucket").agg(
            collect_list("fingerprint").alias("members")
        )
        candidates = members.select("members").filter(size("members") > 1)
        return map_batches(
            candidates, partial(_spanning_edges, radius), "one long, other long"
        )

    def split_oversized_buckets(hash_tables: DataFrame) -> DataFrame:
        oversized = materialize(
            hash_tables.select("fingerprint", "mask").distinct(), "crowded-buckets"
        )
        return _find_similarity_edges(oversized, radius, max_bucket_size)

    hash_tables = _explode_by_mask(buckets, radius)
    return dispatch_by_group_size(
        hash_tables,
        ["mask", "bucket"],
        compare_within_buckets,
        split_oversized_buckets,
        max_bucket_size,
    )


def group_fingerprints(
    df: DataFrame, max_distance: int = 3, bucket_limit: int = 2048
) -> DataFrame:
    """Add ``root``, the minimum ``fingerprint`` in each row's connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected. Each distinct fingerprint
    is searched once, in ``2 ** (max_distance + 1) - 1`` hash tables. Instead of being compared
    pairwise, buckets larger than ``bucket_limit`` are split recursively on the bits outside their
    mask. This loses no matches and roughly halves the free bits at each level.
    """
    if not 0 <= max_distance < bucket_limit.bit_length() - 1:
        raise ValueError(
            "max_distance must be at least 0, and 2 ** (it + 1) at most bucket_limit"
        )
    fingerprints = (
        df.select("fingerprint").distinct().withColumn("mask", lit(0).cast("long"))
    )
    edges = _find_similarity_edges(fingerprints, max_distance, bucket_limit)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = join_skewed(df.drop("root"), roots, ["fingerprint"], "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (minimum connected id).

    Null, empty and blank texts have fingerprint zero, which is matched like any other. Duplicate
    rows each get a result. Rows with a null id still connect other rows but never supply the
    component id, which is null if all ids in the component are null. Other columns are ignored,
    and empty input returns an empty result.
    """
    fingerprint = _fingerprint(docs.sparkSession, col("text"), shingle_words)
    hashed = materialize(
        select_doc_texts(docs).select("doc_id", fingerprint), "simhashes"
    )
    with_roots = group_fingerprints(hashed, max_distance)
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_aggregate(with_roots, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``simhash_components``.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by a hash of the
    text, then arbitrarily if the text is also identical.
    """
    key_col = unique_column_name(docs, "identity")
    # Cast to the exact type the key has when read back, so the join reuses the preceding shuffle.
    dedup_key = struct(isnull("doc_id"), "doc_id", xxhash64(clean_text())).cast(
        "struct<unnamed: boolean, doc_id: long, text_hash: long>"
    )
    fingerprint = _fingerprint(docs.sparkSession, clean_text(), shingle_words)
    hashed = materialize(
        docs.select(dedup_key.alias(key_col), fingerprint), "simhashes"
    )
    canonical_keys = (
        group_fingerprints(hashed, max_distance)
        .groupBy("root")
        .agg(F.min(key_col).alias(key_col))
    )
    distinct_docs = docs.withColumn(key_col, dedup_key).dropDuplicates([key_col])
    return distinct_docs.join(
        canonical_keys.select(key_col), key_col, "left_semi"
    ).drop(key_col)

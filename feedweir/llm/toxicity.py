"""Multi-label toxicity classification using a chain of linear classifiers.

Follows Read et al., "Classifier Chains for Multi-label Classification" (2009): each category's
model uses the word features plus the predicted probabilities of all preceding categories.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    row_number,
    size,
    xxhash64,
)
from xxhash import xxh32_intdigest

from feedweir.llm.columns import WORD_CHARACTERS, select_doc_texts, clean_text
from feedweir.llm.logistic import LinearModel, WordCounts, fit_logistic, sum_by
from feedweir.llm.sampling import sample_training_rows
from feedweir.llm.tasks import (
    batch_udf,
    flatten_to_bytes,
    list_slices,
    lengths_to_offsets,
)
from feedweir.scratch import materialize
from feedweir.session import task_count

_HASH_BITS = 22
_STEM_LENGTHS = range(3, 9)
_TEXT_BATCH_SIZE = 200
# One pseudorandom code per (position, byte value) pair. Positions wrap around for longer words.
_BYTE_POSITIONS = 32
_BYTE_CODES = np.array(
    [xxh32_intdigest(n.to_bytes(2)) for n in range(_BYTE_POSITIONS << 8)], np.uint32
)


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in prediction order."""

    models: dict[str, LinearModel]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        vocabulary = np.concatenate(
            [model.vocabulary for model in self.models.values()]
        )
        counts = count_words(texts, vocabulary)
        dense = _length_features(counts)
        for model in self.models.values():
            dense = np.column_stack([dense, model.probabilities(counts, dense)])
        return pa.StructArray.from_arrays(
            list(dense.T[-len(self.models) :]), list(self.models)
        )

    def probabilities(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of per-category probabilities. ``text`` must not be null."""
        fields = ", ".join(f"`{category}`: double" for category in self.models)
        return batch_udf(spark, self.predict, f"struct<{fields}>")(text)


def count_words(texts: pa.Array, vocabulary: np.ndarray | None = None) -> WordCounts:
    """Count lowercased words and stems per text, limited to the hashes in ``vocabulary`` if given.

    Stems are prefixes of a longer word, which let its rare inflections share weights.
    """
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), f"[^{WORD_CHARACTERS} ]+", " "
    )
    tokens = pc.ascii_split_whitespace(normalised)
    words = tokens.flatten().dictionary_encode()
    row = pc.list_parent_indices(tokens).to_numpy()
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()
    hashes = _word_and_stem_hashes(words.dictionary, word_lengths)
    mask = word_lengths[:, None] > [0, *_STEM_LENGTHS]
    if vocabulary is not None:
        mask &= np.isin(hashes, vocabulary, kind="table")
    features = list_slices(hashes[mask], lengths_to_offsets(mask.sum(axis=1))).take(
        words.indices
    )
    keys = (
        row.repeat(features.value_lengths()) << _HASH_BITS
        | features.flatten().to_numpy()
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    doc_lengths = np.bincount(
        row[word_lengths[words.indices.to_numpy()] > 0], minlength=len(texts)
    )
    fields = (*divmod(unique_keys, 1 << _HASH_BITS), counts, doc_lengths)
    return WordCounts(*(field.astype(np.int32) for field in fields))


def _word_and_stem_hashes(words: pa.Array, word_lengths: np.ndarray) -> np.ndarray:
    """Return one row of hashes per word: the full word's hash, followed by its stem hashes.

    ``word_lengths`` is in code points. A hash is the sum of its byte codes, so a single cumulative
    sum yields the hashes of all prefixes.
    """
    data, offsets = flatten_to_bytes(words)
    positions = (
        np.arange(len(data)) - offsets[:-1].repeat(np.diff(offsets))
    ) % _BYTE_POSITIONS
    sums = np.cumsum(
        np.insert(_BYTE_CODES[positions << 8 | data], 0, 0), dtype=np.uint32
    )
    char_sums = sums[np.append(data & 0xC0 != 0x80, True)]
    word_starts = lengths_to_offsets(word_lengths)[:-1, None]
    stems = (
        char_sums.take(word_starts + _STEM_LENGTHS, mode="clip")
        - char_sums[word_starts]
    )
    # Invert the stem hashes so that a stem does not collide with an identically spelled word.
    return (np.column_stack([np.diff(sums[offsets]), ~stems]) >> 32 - _HASH_BITS).view(
        np.int32
    )


def _length_features(counts: WordCounts) -> np.ndarray:
    """Return intercept and log-length features, since a single word matters less in a long text.

    The length is scaled down so that regularisation limits it to a correction to the word features.
    """
    return np.column_stack(
        [np.ones(len(counts.lengths)), (np.log1p(counts.lengths) - 5) / 10]
    )


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    max_cells: int,
) -> tuple[WordCounts, np.ndarray]:
    """Sample labelled documents and return their word counts and one row of labels per category."""

    def count_batch(texts: pa.Array) -> pa.Array:
        counts = count_words(texts)
        cells = pa.StructArray.from_arrays(
            [counts.word, counts.count], ["word", "count"]
        )
        cells = list_slices(
            cells, np.searchsorted(counts.row, np.arange(len(texts) + 1))
        )
        return pa.StructArray.from_arrays([counts.lengths, cells], ["length", "cells"])

    def count_in_batches(texts: pa.Array) -> pa.Array:
        starts = range(0, max(len(texts), 1), _TEXT_BATCH_SIZE)
        return pa.concat_arrays(
            [count_batch(texts.slice(i, _TEXT_BATCH_SIZE)) for i in starts]
        )

    max_labels = array(
        *(F.max(F.col(c).cast("boolean").cast("double")) for c in categories)
    )
    doc_labels = (
        labels.dropna(subset="doc_id").groupBy("doc_id").agg(max_labels.alias("marks"))
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(sample_training_rows(matched_labels, max_rows, "doc_id"))
    counts_type = "struct<length: int, cells: array<struct<word: int, count: int>>>"
    count_udf = batch_udf(docs.sparkSession, count_in_batches, counts_type)
    grouped = (
        select_doc_texts(docs).join(sampled_labels, "doc_id").groupBy("doc_id", "marks")
    )
    # Shuffle before counting, because the texts are much smaller than their word counts.
    deduped = grouped.agg(F.min("text").alias("text")).repartition(
        task_count(docs.sparkSession)
    )
    deduped = deduped.select("doc_id", "marks", count_udf("text").alias("counts"))
    deduped = materialize(
        deduped.select("doc_id", "marks", "counts.*"), "labelled-sample"
    )
    # A single partition is safe: one small row per sampled document, bounded by ``max_rows``.
    sizes = deduped.select("doc_id", "marks", size("cells").alias("size")).repartition(
        1
    )
    stratum_rank = row_number().over(
        Window.partitionBy("marks").orderBy(xxhash64("doc_id"))
    )
    round_robin = Window.orderBy("turn", "doc_id")
    ranked = sizes.select("doc_id", "size", stratum_rank.alias("turn")).withColumns(
        {
            "row": row_number().over(round_robin) - 1,
            "held": F.sum("size").over(round_robin),
        }
    )
    sample = deduped.join(
        broadcast(ranked.filter(F.col("held") <= max_cells)), "doc_id"
    ).toArrow()
    row = sample["row"].to_numpy()
    columns = pc.list_flatten(sample["cells"]).flatten()
    lengths = sample["length"].to_numpy()[row.argsort()]
    counts = WordCounts(
        row.repeat(sample["size"]), *(col.to_numpy() for col in columns), lengths
    )
    targets = pc.list_flatten(sample["marks"]).to_numpy().reshape(-1, len(categories))
    return counts, targets[row.argsort()].T


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 20_000,
    max_cells: int = 8_000_000,
    folds: int = 5,
    penalty: float = 1.0,
    min_evidence: float = 6.0,
    min_lift: float = 7.0,
    balance: float = 0.3,
) -> ClassifierChain:
    """Fit a classifier chain on at most ``max_rows`` documents that have a row in ``labels``.

    If the documents' distinct words and stems would total more than ``max_cells``, fewer documents
    are sampled; none is truncated. Only those counts, at eight bytes each, are collected to the
    driver. The budget is filled round-robin across label combinations, so rare combinations lose
    the fewest documents.

    See ``fit_logistic`` for feature selection. A higher ``balance``, up to 1, improves recall on
    rare categories at the cost of more false positives.

    ``labels`` has ``doc_id`` and a 0/1 column per category. Later models train on the out-of-fold
    probabilities of earlier ones, so their weights reflect performance on unseen text.

    A null label excludes the document from that category only. Conflicting labels resolve to
    positive, and documents are deduplicated by id. A category with no labels predicts 0.5.
    """
    counts, targets = _sample_labelled_docs(
        docs, labels, categories, max_rows, max_cells
    )
    pa.default_memory_pool().release_unused()
    dense = _length_features(counts)

    def fit(target: np.ndarray) -> LinearModel:
        return fit_logistic(
            counts, dense, target, penalty, min_evidence, min_lift, balance
        )

    # Assign duplicate texts to the same fold to prevent label leakage.
    fold_ids = sum_by(counts.row, counts.word, len(dense)) % folds
    models = {}
    for category, target in zip(categories, targets):
        models[category] = fit(target)
        if len(models) == len(categories):
            break
        out_of_fold_probs = np.zeros(len(dense))
        for held_out in (fold_ids == fold for fold in range(folds)):
            model = fit(np.where(held_out, np.nan, target))
            out_of_fold_probs[held_out] = model.probabilities(counts, dense)[held_out]
        dense = np.column_stack([dense, out_of_fold_probs])
    return ClassifierChain(models)


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return each row's ``doc_id`` and ``<category>_probability`` columns, without a shuffle.

    Texts are never truncated, and null text is treated as empty. Duplicate rows and rows with null
    ids are scored normally. Other columns are ignored, and empty input produces empty output.
    """
    scores = chain.probabilities(docs.sparkSession, F.col("text")).alias("scores")
    score_cols = (
        F.col("scores")[name].alias(f"{name}_probability") for name in chain.models
    )
    return select_doc_texts(docs).select("doc_id", scores).select("doc_id", *score_cols)


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    rejected: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows where any ``rejected`` category scores above ``threshold``, keeping all columns."""
    scores = chain.probabilities(docs.sparkSession, clean_text())
    return docs.filter(
        array_max(array(*(scores[name] for name in rejected))) <= threshold
    )

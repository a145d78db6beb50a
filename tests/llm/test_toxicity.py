import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnan

from feedweir.llm.logistic import fit_logistic
from feedweir.llm.queries import read_corpus_table
from feedweir.llm.sampling import sample_training_rows
from feedweir.llm.toxicity import count_words, drop_toxic, score_toxicity, train_chain
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_text
from tests.support import sample_dir

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def example(number: int) -> tuple[tuple, tuple]:
    """Return a document row and its label row, using made-up offensive words."""
    insult = int(number % 7 == 0)
    threat = int(number % 11 == 0)
    text = generate_text(number, 40) + " Grobnik!" * insult + " (smashulate)" * threat
    return (number, text), (number, insult, threat, insult | threat)


@pytest.fixture(scope="module")
def chain(spark):
    rows, labels = map(list, zip(*map(example, range(500))))
    labels += [
        (None, 1, 1, 1),
        (1, None, None, None),
        (7, 0, 0, 0),
        (1000, 0, None, 0),
        (9999, 1, 1, 1),
    ]
    docs = documents(spark, [*rows, *rows[:20], *make_edge_case_rows()])
    return train_chain(docs, spark.createDataFrame(labels, LABELS_SCHEMA), CATEGORIES)


def test_predicts_all_categories_for_unseen_documents(spark, chain):
    rows, labels = zip(*map(example, range(2000, 2200)))
    scores = score_toxicity(documents(spark, rows), chain).collect()
    assert to_multiset((row[0], *map(round, row[1:])) for row in scores) == to_multiset(
        labels
    )


def test_later_models_use_earlier_probabilities_as_features(chain):
    assert [len(model.dense_weights) for model in chain.models.values()] == [2, 3, 4]
    assert (chain.models["toxic"].dense_weights[2:] > 1).all()


def test_chained_training_predictions_do_not_leak_labels(spark):
    rng = random.Random(3)
    random_labels = np.array([rng.randint(0, 1) for _ in range(300)])
    labels = spark.createDataFrame(
        [(n, y, y, y) for n, y in enumerate(random_labels.tolist())], LABELS_SCHEMA
    )
    docs = documents(spark, [(n, generate_text(n, 60)) for n in range(300)])
    with mock.patch(
        "feedweir.llm.toxicity.fit_logistic", wraps=fit_logistic
    ) as fit_spy:
        overfit_chain = train_chain(
            docs, labels, CATEGORIES[:2], min_evidence=0, min_lift=0
        )
    train_scores = score_toxicity(docs, overfit_chain).collect()
    assert all(
        round(row.insult_probability) == random_labels[row.doc_id]
        for row in train_scores
    )
    _, dense_features, targets, *_ = fit_spy.call_args.args
    assert (dense_features[:, -1].round() == targets).mean() < 0.6


def test_generalizes_to_unseen_inflections_from_few_examples(spark):
    # The offensive stem is made up for the test. Every suffix is unique.
    def make_text(number: int) -> str:
        return (
            generate_text(number, 60)
            + f" grobnik{number}" * (number % 20 == 0)
            + f" grobnal{number}"
        )

    labels = [(n, 0, 0, int(n % 20 == 0)) for n in range(200)]
    docs = documents(spark, [(n, make_text(n)) for n in range(400)])
    trained_chain = train_chain(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), ["toxic"]
    )
    filtered_df = drop_toxic(docs, trained_chain, ["toxic"]).select("doc_id")
    assert to_multiset(filtered_df) == to_multiset((n,) for n in range(400) if n % 20)


def test_downsampling_preserves_minority_class(spark):
    labels = spark.createDataFrame(
        [(n, 0, 0, int(n < 10)) for n in range(400)], LABELS_SCHEMA
    )
    docs = documents(spark, [(n, generate_text(n, 40)) for n in range(400)])
    with mock.patch(
        "feedweir.llm.toxicity.fit_logistic", wraps=fit_logistic
    ) as fit_spy:
        train_chain(docs, labels, ["toxic"], max_cells=5000)
    word_counts, _, targets, *_ = fit_spy.call_args.args
    assert len(word_counts.word) <= 5000 and len(targets) < 100 and targets.sum() == 10


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, chain):
    toxic_suffix_row = (5, generate_text(5, 5000) + " grobnik" * 30)
    docs = documents(
        spark, [*make_edge_case_rows(), toxic_suffix_row, (None, "GROBNIK")]
    )
    assert (
        score_toxicity(docs, chain).filter(~isnan("toxic_probability")).count()
        == docs.count()
    )
    filtered_df = drop_toxic(docs, chain, ["threat", "toxic"])
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        make_edge_case_rows()
    )


def test_untrained_chain_drops_no_documents(spark):
    untrained_chain = train_chain(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA), CATEGORIES
    )
    docs = documents(spark, [(1, "anything")])
    assert to_multiset(score_toxicity(docs, untrained_chain)) == to_multiset(
        [(1, 0.5, 0.5, 0.5)]
    )
    assert drop_toxic(docs, untrained_chain, CATEGORIES).count() == 1
    assert score_toxicity(documents(spark, []), untrained_chain).isEmpty()


def test_words_share_hashes_only_for_common_stems():
    texts = ["", "éléphant", "!", "ÉLÉPHANTS", "élégant", "élé", "x" * 99, "élé élé"]
    word_counts = count_words(pa.array(texts))
    row_hashes = [
        set(word_counts.word[word_counts.row == row]) for row in range(len(texts))
    ]
    assert [len(hashes) for hashes in row_hashes] == [0, 6, 0, 7, 5, 1, 7, 1]
    assert [len(row_hashes[1] & hashes) for hashes in row_hashes[3:6]] == [5, 1, 0]
    assert (
        word_counts.lengths.tolist() == [0, 1, 0, 1, 1, 1, 1, 2]
        and word_counts.count[-1] == 2
    )
    assert (
        set(count_words(pa.array(texts), np.array([*row_hashes[4]])).word)
        == row_hashes[4]
    )


def test_logistic_fit_converges_to_observed_positive_rates():
    word_counts = count_words(pa.array(["yes"] * 100 + [""] * 100))
    labels = np.array([1.0] * 80 + [0.0] * 110 + [1.0] * 10)
    model = fit_logistic(word_counts, np.ones((200, 1)), labels, 1e-6, 10)
    assert model.probabilities(word_counts, np.ones((200, 1)))[
        [0, -1]
    ] == pytest.approx([0.8, 0.1], 1e-3)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn("rank", col("id") % 1000)
    sample = to_multiset(sample_training_rows(df, 50, "rank"))
    assert len({rank for _, rank in sample}) == sample.total() == 50
    assert sample == to_multiset(sample_training_rows(df.repartition(7), 50, "rank"))


def test_held_out_accuracy_on_the_sample_corpus(spark):
    docs, labels = (
        read_corpus_table(spark, sample_dir("sf0.1"), n)
        for n in ("documents", "labels")
    )
    trained_chain = train_chain(
        docs, labels.filter("doc_id % 4 > 0"), ["quality", "toxic"]
    )
    holdout_df = score_toxicity(docs, trained_chain).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    rejection_rates = dict(
        holdout_df.groupBy("toxic").agg(avg(F.round("toxic_probability"))).collect()
    )
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01

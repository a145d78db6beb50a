"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba co di fe gu ha jo ka le mi no pa qui ro su ta ve wi xo zu".split()
_STOP_WORDS = "the of and a to is".split()
# Names that the operators use for their own columns.
_CONFLICTING_COLUMNS = (
    "fingerprint root mask bucket identity ids length piece start offset sequence_id row rank spans"
    " text_key term kind scores signatures set_id count digest payload first record id vector shard"
).split()


def generate_text(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return " ".join(generate_word() for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "One",
    "Two  Words",
    "İstanbul ÉCOLE Straße ΟΔΟΣ, 東京　　駅 \U0001f600 é.",
    "it's\xa0  here,'s  \n\n we'll  \x85 <|endoftext|> 12,345.6!? \x00\x1c x",
]


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return edge-case and very long texts, a duplicate row, an ID with two texts, and a null ID."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(-1, 40_000), "x" * 30_000], first_id)
    )
    duplicate_row = (first_id + 50, generate_text(9001))
    shared_id = first_id + 51
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (shared_id, generate_text(9002)),
        (shared_id, generate_text(9003)),
        (None, generate_text(9004)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in _CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns likely to cause name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return with_conflicting_columns(df.coalesce(3))


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def brute_force_component_ids(ids: list, is_linked) -> list:
    """Return the minimum non-null ID in each node's connected component by checking all pairs."""
    labels = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and is_linked(i, j):
                old_label = labels[i]
                labels = [labels[j] if c == old_label else c for c in labels]
    labelled_ids = [
        (node_id, c) for node_id, c in zip(ids, labels) if node_id is not None
    ]
    return [
        min((node_id for node_id, c in labelled_ids if c == label), default=None)
        for label in labels
    ]

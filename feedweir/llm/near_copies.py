"""Families of texts that are edited copies of each other, using only SQL functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from feedweir.llm.columns import WORD, let
from feedweir.operators.components import connected_components
from feedweir.operators.relational import join_aggregate, join_skewed
from feedweir.scratch import materialize

_SHINGLE_WORDS = 3
# Unrelated short texts can share this many shingles through one set phrase.
_PHRASE_SHINGLES = 3
_PROBES = 32


def _shingles(text: Column) -> Column:
    def of_words(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - _SHINGLE_WORDS + 1, lit(1)))
        return transform(
            starts, lambda start: xxhash64(F.slice(words, start, _SHINGLE_WORDS))
        )

    words = regexp_extract_all(lower(text), lit(WORD), 0)
    return sort_array(array_distinct(let(words, of_words)))


def cluster_near_duplicates(texts: DataFrame) -> DataFrame:
    """For rows with a unique ``text_key`` and a ``text``: each key, and its ``family``'s least.

    Two texts are linked if they share half the word triples of the longer one and three more, or
    all of them. Each of a text's 32 least hashes names one other text to compare it with, so a
    crowd of copies takes linear time. A link may rarely be missed, but none is made up.
    """
    sets = materialize(
        texts.select("text_key", _shingles(col("text")).alias("set")), "shingles"
    )
    probes = sets.select("text_key", explode(F.slice("set", 1, _PROBES)).alias("probe"))
    pivots = probes.groupBy("probe").agg(F.min("text_key").alias("pivot"))
    met = join_aggregate(probes, pivots, ["probe"]).filter(
        col("text_key") != col("pivot")
    )
    pairs = met.select("text_key", "pivot").distinct().join(sets, "text_key")
    pairs = join_skewed(pairs, sets.toDF("pivot", "pivot_set"), ["pivot"])
    longer = greatest(size("set"), size("pivot_set"))
    needed = least(longer, longer / 2 + _PHRASE_SHINGLES)
    links = pairs.filter(size(array_intersect("set", "pivot_set")) >= needed)
    roots = connected_components(links.select("text_key", "pivot"), edges_at_once=0)
    rooted = sets.select("text_key").join(
        roots.toDF("text_key", "root"), "text_key", "left"
    )
    return rooted.select("text_key", coalesce("root", "text_key").alias("family"))

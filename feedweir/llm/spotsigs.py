"""Document fingerprints from spot signatures, and their comparison, using only SQL functions.

Follows Theobald et al., "SpotSigs: Robust and Efficient Near Duplicate Detection in Large Web
Collections" (2008). Common words abound in prose but not in menus and tables, so signatures that
start at them describe a page's own text.
"""

import math
from collections.abc import Collection
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log,
    lower,
    lpad,
    min_by,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from feedweir.llm.columns import WORD, let, select_doc_texts
from feedweir.operators.components import connected_components
from feedweir.operators.relational import join_aggregate, join_skewed
from feedweir.scratch import materialize, materialize_with_metric

# Articles, and the commonest linking words and verbs, of English, German, French and Spanish.
ANCHORS = frozenset("""
    a an the and of to in that is are was be
    der die das den dem des ein eine und von zu ist
    le la les un une de du et en que est
    el los las una del y es
    """.split())
# Prose hardly ever runs for this many words without an anchor.
_LONG_STRETCH = 32
# Keeps rounding from pruning a pair that lies exactly on the threshold.
_SLACK = 1e-9
# The columns that name one list of the index.
_LIST = ["spot", "partition"]
# The lists of one crowd agree on about this many pivots in a pass.
_PIVOTS = 4
# Pivots are tried while there are more pairs than this per entry, and each pass removes this share.
_PAIRS_PER_ENTRY = 8
_LEAST_GAIN = 0.2


def spot_signatures(
    text: Column,
    anchors: Collection[str] = ANCHORS,
    chain_length: int = 4,
    spot_distance: int = 1,
) -> Column:
    """The sorted set of a text's signatures, each as a 64-bit hash.

    A signature is an anchor and a chain of the content words after it: the next one, and then every
    ``spot_distance``-th, until there are ``chain_length`` or the text ends. The start of the text
    is an anchor too. If no anchor leads to a content word, as in a list or an unknown language,
    every word starts a chain. So does every word of a stretch without anchors that has at least 32
    words or most of the text's. Case and punctuation don't count; no words give the empty set.
    """

    def of_words(words: Column) -> Column:
        places = transform(
            words, lambda word, place: when(~word.isin(*sorted(anchors)), place)
        )
        return let(array_compact(places), lambda content: of_content(words, content))

    def of_content(words: Column, content: Column) -> Column:
        steps = range(0, chain_length * spot_distance, spot_distance)

        def anchored(place: Column, number: Column) -> Column:
            chain = (get(words, get(content, number + step)) for step in steps)
            follows_anchor = ~get(content, number - 1).eqNullSafe(place - 1)
            return when(follows_anchor, xxhash64(get(words, place - 1), *chain))

        def unanchored(word: Column, place: Column) -> Column:
            return xxhash64(word, *(get(words, place + 1 + step) for step in steps))

        def of_stretch(before: Column, after: Column) -> Column:
            length = after - before - 1
            places = sequence(before + 1, after - 1)
            chains = transform(
                places, lambda place: unanchored(get(words, place), place)
            )
            return when((length >= _LONG_STRETCH) | (2 * length > size(words)), chains)

        def between(stops: Column) -> Column:
            bounds = concat(array(lit(-1)), stops), concat(stops, array(size(words)))
            return flatten(array_compact(zip_with(*bounds, of_stretch)))

        anchor_places = array_except(transform(words, lambda _, place: place), content)
        has_anchor = try_element_at(content, lit(-1)) >= size(content)
        spots = array_compact(transform(content, anchored))
        spots = concat(spots, let(anchor_places, between))
        return when(has_anchor, spots).otherwise(transform(words, unanchored))

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD), 0)
    return sort_array(array_distinct(let(words, of_words)))


def signatures_to_hex(signatures: Column) -> Column:
    """A set of signatures as one string, with 16 hex digits for each."""
    return array_join(
        transform(signatures, lambda spot: lpad(F.hex(spot), 16, "0")), ""
    )


def jaccard_similarity(one: Column, other: Column, threshold: float = 0.0) -> Column:
    """The Jaccard similarity of two sets of signatures, which is 1 for two empty ones.

    Where their lengths alone show that it is below ``threshold``, it is 0 and isn't computed.
    """
    sizes = size(one), size(other)
    shared = size(array_intersect(one, other))
    return (
        when(greatest(*sizes) == 0, 1.0)
        .when(F.least(*sizes) / greatest(*sizes) < threshold, 0.0)
        .otherwise(let(shared, lambda both: both / (sizes[0] + sizes[1] - both)))
    )


def compute_fingerprints(docs: DataFrame, **chain_settings) -> DataFrame:
    """Each row's ``doc_id`` and its ``signatures``, made by ``spot_signatures`` with no shuffle.

    Whole texts are read, however long, and a null one is empty. Equal texts get equal signatures,
    as do repeated rows. Null ids are kept, other columns are ignored, and no rows give none.
    """
    signatures = spot_signatures(col("text"), **chain_settings)
    return select_doc_texts(docs).select("doc_id", signatures.alias("signatures"))


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Each set under those of its rarest signatures of which a similar set must share one.

    ``remaining`` counts the signatures from that one on, and so bounds the overlap. Sets are
    partitioned by length so that similar ones lie in the same partition or in neighbouring ones.
    Each starts as the ``root`` of a class of its own.
    """
    held = sets.select(
        "set_id", size("signatures").alias("size"), explode("signatures").alias("spot")
    )
    shared = held.groupBy("spot").count().filter(col("count") > 1)
    commonest_first = Window.partitionBy("set_id").orderBy(desc("count"), "spot")
    ranked = join_aggregate(held, shared, ["spot"]).withColumns(
        {
            "remaining": row_number().over(commonest_first),
            "partition": floor(log("size") / (_SLACK - math.log(threshold))),
        }
    )
    entries = ranked.filter(col("remaining") + _SLACK >= threshold * col("size"))
    return entries.drop("count").withColumn("root", col("set_id"))


def _split_join_sides(
    entries: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Each entry in the lists where it can be the ``shorter`` set of a pair, and the ``longer``."""
    entry = struct("size", "set_id", "remaining", "root")
    least_overlap = 2 * threshold / (1 + threshold) * col("size")
    shorter = entries.filter(col("remaining") + _SLACK >= least_overlap)
    reached = explode(array(col("partition") - 1, "partition")).alias("partition")
    return (
        shorter.select(*_LIST, entry.alias("shorter")),
        entries.select("spot", reached, entry.alias("longer")),
    )


def _count_cross_class_pairs(shorter: DataFrame, longer: DataFrame) -> float:
    """How many pairs of different classes share a list, without making any of them."""
    both = shorter.unionByName(longer, allowMissingColumns=True)
    classes = both.groupBy(*_LIST, coalesce("shorter.root", "longer.root")).agg(
        *(F.count(side).cast("double").alias(side) for side in ("shorter", "longer"))
    )
    apart = F.sum("shorter") * F.sum("longer") - F.sum(col("shorter") * col("longer"))
    return (
        classes.groupBy(*_LIST).agg(apart.alias("pairs")).agg(F.sum("pairs")).first()[0]
        or 0
    )


def _pivot_pairs(shorter: DataFrame, longer: DataFrame, seed: int) -> DataFrame:
    """Each entry with just one other of its list, which the seed picks."""
    lot = xxhash64("shorter.set_id", pmod("spot", lit(_PIVOTS)), lit(seed))
    pivots = shorter.groupBy(*_LIST).agg(min_by("shorter", lot).alias("shorter"))
    pairs = join_aggregate(longer, pivots, _LIST)
    return pairs.filter(col("shorter.root") != col("longer.root"))


def _cross_class_pairs(
    shorter: DataFrame, longer: DataFrame, threshold: float
) -> DataFrame:
    """The pairs of a list that could overlap enough. Those within a class are never made."""
    shorter = shorter.withColumn("class", col("shorter.root"))
    met = join_skewed(longer, shorter.drop("shorter").distinct(), _LIST)
    foreign = met.filter(col("longer.root") != col("class"))
    needed = threshold / (1 + threshold) * (col("shorter.size") + col("longer.size"))
    possible = F.least("shorter.remaining", "longer.remaining") + _SLACK >= needed
    pairs = join_skewed(foreign, shorter, [*_LIST, "class"])
    return pairs.filter(possible & (col("shorter") < col("longer")))


def _united(
    entries: DataFrame, pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """The entries, with one ``root`` for the classes that the similar ones of ``pairs`` link."""
    pairs = pairs.select(
        "shorter.set_id", "longer.set_id", "shorter.root", "longer.root"
    )
    pairs = pairs.toDF("one", "other", "one_root", "other_root").distinct()
    for side in ("one", "other"):
        pairs = join_skewed(pairs, sets.toDF(side, f"{side}_set"), [side])
    similar = (
        jaccard_similarity(col("one_set"), col("other_set"), threshold) >= threshold
    )
    links = pairs.filter(similar).select("one_root", "other_root")
    moves = connected_components(links, edges_at_once=0).toDF("root", "new_root")
    moved = join_skewed(entries, moves, ["root"], "left")
    return moved.withColumn("root", coalesce("new_root", "root")).drop("new_root")


def _cluster_signature_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Each ``set_id`` that steps of that likeness lead to a lesser one, with the least as ``root``.

    Where the index lists would give many pairs, each set is first compared with a few pivots only,
    and with new ones for as long as that pays. This unites a crowd of near copies in linear time.
    All sets that are still apart are then compared, so the pivots never change the result.
    """
    entries = _build_prefix_index(sets, threshold)
    entries, held = materialize_with_metric(entries, "spot-index", F.count("*"))
    before = math.inf
    for seed in count():
        sides = _split_join_sides(entries, threshold)
        pairs = _count_cross_class_pairs(*sides)
        if not _PAIRS_PER_ENTRY * held < pairs <= (1 - _LEAST_GAIN) * before:
            break
        united = _united(entries, _pivot_pairs(*sides, seed), sets, threshold)
        entries = materialize(united, "spot-index")
        before = pairs
    classes = entries.select("set_id", "root").distinct()
    classes = _united(classes, _cross_class_pairs(*sides, threshold), sets, threshold)
    return materialize(classes.filter(col("root") != col("set_id")), "spot-classes")


def near_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, **chain_settings
) -> DataFrame:
    """Each row's ``doc_id`` and ``class_id``, the least id that steps of that likeness reach.

    No link is missed. Odd rows are treated as in ``fingerprints``, so all texts without words form
    one class. A row without an id names no class, which is null if it has only such rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    set_id = unhex(substring(sha2(signatures_to_hex(col("signatures")), 256), 1, 24))
    rows = materialize(
        compute_fingerprints(docs, **chain_settings).withColumn("set_id", set_id),
        "spots",
    )
    sets = materialize(
        rows.select("set_id", "signatures").dropDuplicates(["set_id"]), "spot-sets"
    )
    classes = _cluster_signature_sets(sets, threshold)
    members = join_skewed(rows.select("doc_id", "set_id"), classes, ["set_id"], "left")
    members = members.withColumn("root", coalesce("root", "set_id"))
    least = members.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return join_aggregate(members, least, ["root"]).select("doc_id", "class_id")

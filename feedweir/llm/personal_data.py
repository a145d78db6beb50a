"""Redact personal data (PII) and the terms that disclose it, using only Spark SQL functions.

Follows the C-sanitised model of Sanchez and Batet (2016). An entity c has information content
IC(c) = -log p(c), and a term t discloses PMI(c; t) = log p(c | t) - log p(c) of it, with both
probabilities estimated over all documents. Any rare word would appear to disclose the entities in
its text, so p(c | t) is smoothed towards p(c), more strongly when co-occurrence evidence is weak.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_sort,
    bit_or,
    bit_xor,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    decode,
    encode,
    explode,
    expr,
    flatten,
    forall,
    format_string,
    inline,
    inline_outer,
    length,
    lit,
    log,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    sha2,
    shiftright,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from feedweir.llm.columns import WORD, WORD_CHARACTERS, let, select_doc_texts
from feedweir.llm.near_copies import cluster_near_duplicates
from feedweir.operators.relational import join_aggregate, join_skewed, with_computed
from feedweir.scratch import materialize

_BLOOM_SLOT_BITS = 18
# A co-occurrence is one unit of evidence, or this many if the term is a name near the mention.
_NAME_EVIDENCE = 3
_CONTEXT_WINDOW_CHARS = 40
# A rare word often co-occurs with an entity once by chance, but rarely twice. So the odds of a real
# association are even between one and two units of evidence, and each unit multiplies them.
_EVEN_ODDS_EVIDENCE = 1.5
_ODDS_RATIO_PER_EVIDENCE = 1000.0


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octet_pattern = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return forall(split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card_number(value: Column) -> Column:
    def luhn_weight(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    weights = transform(split(reverse(_extract_digits(value)), ""), luhn_weight)
    checksum = aggregate(weights, lit(0), lambda total, weight: total + weight)
    return length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


# Regex and optional validator for each entity kind. Lookbehinds and possessive quantifiers don't
# change the matches, but avoid quadratic time and stack overflows on long alphanumeric runs.
RULES: dict[str, tuple[str, Callable[[Column], Column] | None]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": (r"[0-9](?:[ -]?[0-9]){15,}+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
}
KINDS = (*RULES, "protected", "term")


def _with_text_key(docs: DataFrame) -> DataFrame:
    """Add a content hash, ``text_key``, so identical texts are searched and rewritten only once."""
    return with_computed(select_doc_texts(docs), "text_key", unhex(sha2("text", 256)))


def _bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df`` before a shuffle, keeping all matches.

    The broadcast Bloom filter has at most 2^18 rows of 64 bits, regardless of the number of keys.
    """
    slot = shiftright(xxhash64(key), 64 - _BLOOM_SLOT_BITS)
    bits = expr(f"shiftleft(1L, hash({key}) & 63) | shiftleft(1L, hash({key}, 1) & 63)")
    bloom = keys_df.groupBy(slot.alias("slot")).agg(bit_or(bits).alias("bits"))
    might_contain = (slot == col("slot")) & (bits.bitwiseAND(bitwise_not("bits")) == 0)
    return df.join(broadcast(bloom), might_contain, "left_semi")


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` on ``text_key``, prefiltering and deduplicating texts to reduce the shuffle."""
    filtered_texts = _bloom_prefilter(texts.select("text_key", "text"), df, "text_key")
    return filtered_texts.distinct().join(df, "text_key")


def _with_gaps(values: Column, gaps: Column) -> Column:
    pairs = zip_with(
        values,
        gaps,
        lambda value, gap: struct(value.alias("value"), length(gap).alias("gap")),
    )
    return F.filter(pairs, lambda pair: pair["value"].isNotNull())


def _find_matches(pattern: str) -> Column:
    """Return each leftmost match in ``text`` as ``value``, with the ``gap`` since the last one."""
    return _with_gaps(
        regexp_extract_all("text", lit(pattern), 0), split("text", pattern)
    )


def _matches_to_spans(matches: DataFrame) -> DataFrame:
    """Explode the ``matches`` of each text and kind into rows with ``start`` and ``end``."""
    # With an inner explode, Spark would recompute the matches just to check that there are any.
    exploded = matches.select("*", posexplode_outer("matches")).dropna(subset="pos")
    window = Window.partitionBy("text_key", "kind").orderBy("pos")
    value = col("col.value")
    end = F.sum(col("col.gap") + length(value)).over(window)
    spans = exploded.withColumns(
        {"start": end - length(value), "end": end, "value": value}
    )
    return spans.drop("matches", "pos", "col")


def _extract_terms() -> Column:
    words = regexp_extract_all("text", lit(WORD), 0)
    return array_distinct(transform(words, lambda word: lower(word)))


def _explode_distinct_terms() -> Column:
    return explode(_extract_terms()).alias("term")


def _find_entity_spans(texts: DataFrame, protected: Sequence[str]) -> DataFrame:
    """Find rule and protected-phrase spans in each distinct text, with its ``copies`` count."""
    patterns = {kind: pattern for kind, (pattern, _) in RULES.items()}
    if phrases := sorted(filter(None, protected), key=len, reverse=True):
        escaped = "|".join(
            "".join(rf"\x{{{ord(c):x}}}" for c in phrase) for phrase in phrases
        )
        patterns["protected"] = (
            f"(?iu)(?<![{WORD_CHARACTERS}])(?:{escaped})(?![{WORD_CHARACTERS}])"
        )
    prefilters = {
        kind: col("text").rlike(pattern) for kind, pattern in patterns.items()
    }
    prefilters["email"] = col("text").contains("@")
    by_kind = [
        when(
            prefilters[kind],
            struct(lit(kind).alias("kind"), _find_matches(pattern).alias("matches")),
        )
        for kind, pattern in patterns.items()
    ]
    matches = texts.select("text_key", inline(array(*by_kind))).dropna(subset="kind")
    deduplicated = matches.groupBy("text_key", "kind", "matches").agg(
        count("*").alias("copies")
    )
    is_valid = lit(True)
    for kind, (_, validator) in RULES.items():
        if validator:
            is_valid = when(col("kind") == kind, validator(col("value"))).otherwise(
                is_valid
            )
    return materialize(_matches_to_spans(deduplicated).filter(is_valid), "entity-spans")


def _find_texts_with_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Pair each term with every distinct text containing it and its near-duplicate ``family``."""
    candidates = _bloom_prefilter(
        texts.select("text_key", _explode_distinct_terms()), terms, "term"
    )
    matches = materialize(
        join_skewed(candidates, terms, ["term"], "left_semi").distinct(), "term-uses"
    )
    clusters = cluster_near_duplicates(
        _join_texts(matches.select("text_key").distinct(), texts)
    )
    return materialize(join_skewed(matches, clusters, ["text_key"]), "term-holders")


def _extract_nearby_names(spans: Column) -> Column:
    """Return the words within ``spans`` and nearby capitalised or caseless words, lowercased."""
    # One extra character on each side shows whether the outermost words are truncated.
    padding = _CONTEXT_WINDOW_CHARS + 1
    word_char = f"[{WORD_CHARACTERS}]"
    separator = f"[^{WORD_CHARACTERS}]"
    name_pattern = (
        rf"(?<={separator})[\p{{Lu}}\p{{Lt}}\p{{Lo}}]{word_char}*+(?={separator})"
    )
    word_pattern = rf"(?<!{word_char})\p{{L}}{word_char}*+"

    def extract(utf32: Column, span: Column) -> Column:
        width = span["end"] - span["start"] + 2 * padding
        context = decode(utf32.substr(4 * span["start"] + 1, 4 * width), "UTF-32")
        return concat(
            regexp_extract_all(context, lit(name_pattern), 0),
            regexp_extract_all(span["value"], lit(word_pattern), 0),
        )

    padded = encode(concat(lit(" " * padding), "text", lit(" " * padding)), "UTF-32")
    names = let(
        padded, lambda utf32: flatten(transform(spans, lambda s: extract(utf32, s)))
    )
    return transform(names, lambda word: lower(word))


def _entity_term_cooccurrences(texts: DataFrame, entity_spans: DataFrame) -> DataFrame:
    """Return the entity-term co-occurrences in each distinct text, with their evidence weights."""
    is_number = col("kind").isin("card", "phone")
    entity = (
        when(is_number, _extract_digits(col("value")))
        .otherwise(lower("value"))
        .alias("entity")
    )
    mentions = entity_spans.groupBy("text_key", "copies", entity).agg(
        collect_list(struct("start", "end", "value")).alias("spans")
    )
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        bit_xor(xxhash64("text_key")).alias("text_set"),
    )
    # Entities that occur in exactly the same texts (e.g. a mirrored directory) are disclosed by the
    # same terms. Score them as one group to avoid joining such a text once per entity.
    keys = ["text_key", "copies", "text_set", "with_entity"]
    groups = join_aggregate(mentions, entities, ["entity"]).groupBy(*keys)
    groups = materialize(
        groups.agg(flatten(collect_list("spans")).alias("spans")), "mentions"
    )

    def weight_terms(terms: Column, names: Column) -> Column:
        tiers = (_NAME_EVIDENCE, array_intersect(terms, names)), (
            1,
            array_except(terms, names),
        )
        return array(
            *(
                struct(lit(n).alias("evidence"), tier.alias("terms"))
                for n, tier in tiers
            )
        )

    nearby_names = _extract_nearby_names(col("spans"))
    tiers = let(
        _extract_terms(),
        lambda terms: let(nearby_names, lambda names: weight_terms(terms, names)),
    )
    joined = _join_texts(groups, texts).select(*keys, inline_outer(tiers))
    return materialize(
        joined.select(*keys, "evidence", explode("terms").alias("term")), "meetings"
    )


def _find_disclosing_terms(
    texts: DataFrame, entity_spans: DataFrame, max_disclosure: float
) -> DataFrame:
    """Find, per ``text_key``, terms that disclose more than ``max_disclosure`` of any entity."""
    prior = col("with_entity") / max(texts.count(), 1)

    def discloses(cond_prob: Column, evidence: Column) -> Column:
        confidence = 1 / (
            1 + F.pow(lit(_ODDS_RATIO_PER_EVIDENCE), _EVEN_ODDS_EVIDENCE - evidence)
        )
        smoothed = prior + confidence * (cond_prob - prior)
        return log(smoothed / prior) > -max_disclosure * log(prior)

    cooccurrences = _entity_term_cooccurrences(texts, entity_spans)
    pairs = cooccurrences.groupBy("text_set", "with_entity", "term").agg(
        F.sum("copies").alias("with_both"), F.sum("evidence").alias("at_most")
    )
    # Both filters prune on upper bounds of the score. They don't change the result, but leave few
    # texts for near-duplicate clustering.
    pruned = pairs.filter(discloses(lit(1.0), col("at_most")))
    doc_freqs = (
        texts.select(_explode_distinct_terms())
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    cond_prob = col("with_both") / col("with_term")
    candidates = join_aggregate(pruned, doc_freqs, ["term"]).filter(
        discloses(cond_prob, col("at_most"))
    )
    candidates = materialize(candidates, "suspects")

    term_texts = _find_texts_with_terms(texts, candidates.select("term").distinct())
    joined = join_skewed(cooccurrences, term_texts, ["text_key", "term"])
    per_cluster = joined.groupBy("text_set", "term", "family").agg(
        F.max("evidence").alias("evidence")
    )
    pair_evidence = per_cluster.groupBy("text_set", "term").agg(
        F.sum("evidence").alias("evidence"), count("*").alias("shared_families")
    )
    cluster_counts = term_texts.groupBy("term").agg(
        count_distinct("family").alias("families")
    )
    stats = join_aggregate(
        candidates.join(pair_evidence, ["text_set", "term"]), cluster_counts, ["term"]
    )
    # A heavily duplicated text must not outweigh unrelated texts with the term but not the entity.
    evidence = col("evidence") * col("shared_families") / col("families")
    disclosing_terms = (
        stats.filter(discloses(cond_prob, evidence)).select("term").distinct()
    )
    occurrences = join_skewed(
        term_texts.drop("family"), disclosing_terms, ["term"], "left_semi"
    )
    return materialize(occurrences, "revealing-uses")


def _find_term_matches(terms: Column) -> Column:
    """Find the words of ``text`` that are in ``terms``, in the format of ``_find_matches``."""
    # Hash the n terms into about sqrt(n) buckets, so each word is compared against only one bucket.
    num_buckets = ceil(sqrt(size(terms))).cast("int")
    buckets = transform(
        sequence(lit(0), num_buckets - 1),
        lambda index: F.filter(
            terms, lambda term: pmod(F.hash(term), num_buckets) == index
        ),
    )

    def flag_match(lookup: Column, word: Column) -> Column:
        term = lower(word["value"])
        return word.withField(
            "hit", array_contains(lookup[pmod(F.hash(term), num_buckets)], term)
        )

    def filter_matches(words: Column) -> Column:
        def mask_match(word: Column) -> Column:
            masked = when(word["hit"], "|").otherwise(word["value"])
            return concat(repeat(lit(" "), word["gap"]), masked)

        gaps = split(array_join(transform(words, mask_match), ""), r"\|")
        return _with_gaps(F.filter(words, lambda word: word["hit"])["value"], gaps)

    words = let(
        buckets,
        lambda lookup: transform(
            _find_matches(WORD), lambda word: flag_match(lookup, word)
        ),
    )
    return let(words, filter_matches)


def _find_term_spans(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Find the span of every occurrence of a disclosing term in each distinct text."""
    by_text = occurrences.groupBy("text_key")
    text_terms = materialize(
        by_text.agg(collect_set("term").alias("terms")), "revealing-texts"
    )
    matches = _join_texts(text_terms, texts).select(
        "text_key",
        lit("term").alias("kind"),
        _find_term_matches(col("terms")).alias("matches"),
    )
    return _matches_to_spans(matches).withColumn("term", lower("value"))


def _generalise_terms(
    spans: DataFrame, broader: DataFrame, unsafe: DataFrame
) -> DataFrame:
    """Set each span's ``replacement`` to its lexicographically first safe broader term, if any."""
    candidates = broader.select(lower("term").alias("narrow"), "broader").dropna()
    words = candidates.withColumn("text", col("broader")).select(
        "narrow", "broader", _explode_distinct_terms()
    )
    flagged = join_skewed(
        words, unsafe.withColumn("unsafe", lit(True)), ["term"], "left"
    )
    unsafe_counts = flagged.groupBy("narrow", "broader").agg(
        count("unsafe").alias("unsafe")
    )
    safe = unsafe_counts.filter(col("unsafe") == 0).groupBy(col("narrow").alias("term"))
    return join_aggregate(
        spans, safe.agg(F.min("broader").alias("replacement")), ["term"], "left"
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply sorted edits. UTF-32 is fixed-width, so each slice costs only its own length."""

    def apply(utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(utf32.substr(4 * start + 1, 4 * (end - start)), "UTF-32")

        def render_edit(edit: Column) -> Column:
            prefix = slice_text(edit["covered"], edit["start"])
            return when(
                edit["start"] >= edit["covered"], concat(prefix, edit["replacement"])
            )

        suffix = slice_text(array_max(edits["end"]), length(text))
        return concat(array_join(transform(edits, render_edit), ""), suffix)

    return when(edits.isNull(), text).otherwise(let(encode(text, "UTF-32"), apply))


def sanitise(
    docs: DataFrame,
    protected: Sequence[str] = (),
    broader: DataFrame | None = None,
    max_disclosure: float = 0.95,
    *,
    everywhere: bool = True,
) -> DataFrame:
    """Redact PII, returning each row's ``doc_id``, ``spans`` in code points and ``sanitised`` text.

    Entities are matches of ``RULES`` and case-insensitive matches of the ``protected`` phrases.
    Each is replaced with a placeholder for its kind, such as ``[EMAIL]``. A term that discloses
    more than ``max_disclosure`` of an entity's information would allow re-identification, so it is
    redacted in every text, or only in texts with an entity if ``everywhere`` is false. It is
    replaced with a safe generalisation from the ``broader`` table (columns ``term`` and
    ``broader``) if one exists, and with ``[TERM]`` otherwise.

    Every entity is scored against every term in its texts, and weak evidence is down-weighted. A
    name in or near a single mention is strong evidence, as is co-occurrence in two texts. An
    ordinary word that co-occurs in one text is weak evidence, regardless of how many exact or near
    duplicates that text has.

    Spans are sorted in ``KINDS`` order, then by start. Overlapping entities are replaced as one.
    Texts are never truncated, and null text is treated as empty. Duplicate rows and rows with null
    ids are all counted and returned. Other columns are ignored, and empty input returns an empty
    result.
    """
    texts = _with_text_key(docs)
    entities = _find_entity_spans(texts, protected)
    disclosing = _find_disclosing_terms(texts, entities, max_disclosure)
    to_redact = (
        disclosing if everywhere else disclosing.join(entities, "text_key", "left_semi")
    )
    terms = _find_term_spans(texts, to_redact).withColumn(
        "replacement", lit(None).cast("string")
    )
    if broader is not None:
        unsafe = (
            disclosing.select("term").union(entities.select(lower("value"))).distinct()
        )
        terms = _generalise_terms(terms.drop("replacement"), broader, unsafe)
    spans = entities.unionByName(terms, allowMissingColumns=True)

    rank = array_position(lit(list(KINDS)), col("kind")).alias("rank")
    window = Window.partitionBy("text_key").orderBy("start", rank)
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumns(
        {
            "covered": coalesce(max_previous_end, lit(0)),
            "replacement": coalesce(
                "replacement", format_string("[%s]", upper("kind"))
            ),
        }
    ).filter((col("kind") != "term") | (col("end") > col("covered")))
    ranked = array_sort(
        collect_list(struct(rank, struct("kind", "start", "end").alias("span")))
    )
    edits = array_sort(
        collect_list(struct("start", rank, "end", "covered", "replacement"))
    )
    by_text = spans.groupBy("text_key").agg(
        ranked["span"].alias("spans"), edits.alias("edits")
    )
    return join_skewed(
        texts, materialize(by_text, "spans"), ["text_key"], "left"
    ).select(
        "doc_id",
        coalesce("spans", array()).alias("spans"),
        _apply_edits(col("text"), col("edits")).alias("sanitised"),
    )

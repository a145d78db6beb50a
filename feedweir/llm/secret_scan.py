"""Secret detection using regex rules and character-level Markov models of keys and identifiers."""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_insert,
    array_join,
    col,
    concat,
    explode,
    initcap,
    isnotnull,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from feedweir.llm.columns import let, select_doc_texts, clean_text
from feedweir.llm.sampling import sample_training_rows
from feedweir.llm.tasks import Batches, batch_udf, flatten_to_bytes, map_batches
from feedweir.scratch import materialize
from feedweir.session import task_count

# Each rule's pattern and the minimum length of its capture group, which holds the secret.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*RULES, "random")

# Characters allowed in keys and identifiers, and the alphabets used to generate synthetic keys.
_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
_CHARACTER = f"[{_CHARACTERS}]"
_KEY_ALPHABETS = (
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    "0123456789abcdef",
    "0123456789ABCDEF",
)
# Symbol 0 represents a string boundary or any character outside the alphabet.
_SYMBOLS = len(_CHARACTERS) + 1
_BYTE_TO_SYMBOL = np.array([_CHARACTERS.find(chr(byte)) + 1 for byte in range(256)])
_FLOOR = 0.05
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class SecretScanner:
    """Flags rule matches and strings that are far more likely to be keys than identifiers.

    ``log_ratio`` holds the log-likelihood ratio (keys over identifiers) of each character given
    the previous two. A run of at least ``min_length`` key characters is flagged as ``random`` if
    the sum of its ratios reaches ``threshold``.
    """

    log_ratio: np.ndarray
    min_length: int = 16
    threshold: float = 20.0

    def scores(self, strings: pa.Array) -> np.ndarray:
        """Return each string's log-likelihood ratio, counting repeated transitions only once."""
        row_ids, transitions = _encode_transitions(strings)
        row_ids, transitions = divmod(
            np.unique(row_ids * _SYMBOLS**3 + transitions), _SYMBOLS**3
        )
        return np.bincount(row_ids, self.log_ratio[transitions], len(strings))

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return each text's ``(kind, start, end)`` spans, with offsets in code points.

        Spans are sorted by start offset, then by ``KINDS`` order.
        """
        row_spans = [[] for _ in range(len(texts))]
        for kind, (pattern, min_secret_length) in RULES.items():
            for row, match in _find_matches(texts, pattern):
                if len(match[1]) >= min_secret_length:
                    row_spans[row].append((kind, *match.span()))
        candidates = list(_find_matches(texts, f"{_CHARACTER}{{{self.min_length},}}"))
        scores = self.scores(
            pa.array([match[0] for _, match in candidates], pa.large_string())
        )
        for index in np.flatnonzero(scores >= self.threshold):
            row_spans[candidates[index][0]].append(
                ("random", *candidates[index][1].span())
            )
        return [list(_deduplicate_spans(spans)) for spans in row_spans]

    def redact(self, texts: pa.Array, placeholder: str) -> pa.Array:
        """Replace detected spans with ``placeholder``, merging spans that overlap."""
        redacted = []
        for text, spans in zip(texts.to_pylist(), self.spans(texts)):
            segments, cursor = [], 0
            for _, start, end in spans:
                if start >= cursor:
                    segments.append(text[cursor:start])
                cursor = max(cursor, end)
            redacted.append(
                placeholder.join([*segments, text[cursor:]]) if spans else text
            )
        return pa.array(redacted, texts.type)


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)`` pairs, pre-filtering texts with Arrow's much faster regex engine."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _deduplicate_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    """Yield spans by start offset, dropping ``random`` spans contained in a rule match."""
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind in RULES or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _encode_transitions(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's row index and the integer id of the symbol trigram ending at it."""
    data, offsets = flatten_to_bytes(strings)
    row_ids = np.repeat(np.arange(len(strings)), np.diff(offsets))
    pos = np.arange(len(data)) + 2 * (row_ids + 1)
    padded = np.zeros(len(data) + 2 * len(strings), np.int64)
    padded[pos] = _BYTE_TO_SYMBOL[data]
    return (
        row_ids,
        (padded[pos - 2] * _SYMBOLS + padded[pos - 1]) * _SYMBOLS + padded[pos],
    )


def _log_probabilities(counts: np.ndarray, prior_weight: float) -> np.ndarray:
    """Convert trigram counts to log probabilities, smoothed towards the lower-order models."""
    trigrams = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    probability = 1 / _SYMBOLS
    for ngram_counts in (trigrams.sum(axis=(0, 1)), trigrams.sum(axis=0), trigrams):
        total = ngram_counts.sum(axis=-1, keepdims=True)
        probability = (ngram_counts + prior_weight * probability) / (
            total + prior_weight
        )
    # The floor stops one rare character (e.g. in a foreign word) from dominating the score.
    return np.log((1 - _FLOOR) * probability + _FLOOR / _SYMBOLS).ravel()


def train_scanner(samples: DataFrame, prior_weight: float = 20.0) -> SecretScanner:
    """Fit both second-order Markov models on rows with non-null ``string`` and ``is_secret``.

    Only the transition count table, whose size is bounded by the alphabet, is collected. A class
    with no samples gets a uniform model, so empty input produces a rules-only scanner.
    """

    def count_transitions(batches: Batches) -> Batches:
        totals = np.zeros(2 * _SYMBOLS**3, np.int64)
        for batch in batches:
            row_ids, transitions = _encode_transitions(batch["string"])
            is_secret = batch["is_secret"].to_numpy(zero_copy_only=False)[row_ids]
            totals += np.bincount(2 * transitions + is_secret, minlength=len(totals))
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    labelled = samples.select("string", col("is_secret").cast("boolean")).dropna()
    cells = (
        map_batches(labelled, count_transitions, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    counts = np.bincount(
        *(column.to_numpy() for column in cells.toArrow()), 2 * _SYMBOLS**3
    )
    identifier_logp, key_logp = (
        _log_probabilities(counts[label::2], prior_weight) for label in (0, 1)
    )
    return SecretScanner((key_logp - identifier_logp).astype(np.float16))


def _seeded_choice(choices: list[Column], *seed: Column | str) -> Column:
    return array(*choices)[pmod(F.hash(*seed), lit(len(choices)))]


def _generate_identifier(words: Column) -> Column:
    """Join words into a synthetic identifier or path using a common naming convention."""
    number = pmod(xxhash64(words), lit(2100)).cast("string")
    parts = when(F.hash(words) % 5 == 0, array_insert(words, 3, number)).otherwise(
        words
    )
    phrase = array_join(parts, " ")
    styles = [(lower, "_"), (lower, "-"), (lower, "/"), (upper, "_"), (initcap, "")]
    return _seeded_choice(
        [translate(case_fn(phrase), " ", sep) for case_fn, sep in styles], phrase
    )


def _generate_key(seed: Column) -> Column:
    def build_key(alphabet: Column) -> Column:
        def pick_char(pos: Column) -> Column:
            return alphabet.substr(
                pmod(F.hash(seed, pos), length(alphabet)) + 1, lit(1)
            )

        return array_join(transform(sequence(lit(1), lit(32)), pick_char), "")

    return let(
        _seeded_choice([lit(alphabet) for alphabet in _KEY_ALPHABETS], seed), build_key
    )


def build_training_samples(docs: DataFrame, max_documents: int = 2000) -> DataFrame:
    """Build auto-labelled samples for ``train_scanner`` from at most ``max_documents`` documents.

    Positives are rule matches and random strings drawn from common key alphabets. Negatives are
    the remaining words, both individually and joined into three-word identifiers.
    """
    sample = sample_training_rows(
        select_doc_texts(docs), max_documents, "doc_id"
    ).select("text")
    texts = materialize(sample, "scanner-sample").repartition(
        task_count(docs.sparkSession)
    )
    rule_matches = [
        F.filter(
            regexp_extract_all("text", lit(pattern)), lambda key: length(key) >= 16
        )
        for pattern, _ in RULES.values()
    ]
    prose = regexp_replace(
        "text", "|".join(pattern for pattern, _ in RULES.values()), " "
    )
    words = array_distinct(regexp_extract_all(prose, lit("[A-Z]?[a-z]{3,}"), 0))
    phrases = regexp_extract_all(prose, lit(r"\b[a-z]{2,}+ [a-z]{2,}+ [a-z]{2,}+"), 0)
    phrases = array_distinct(phrases)
    negatives = concat(
        words,
        transform(phrases, lambda phrase: _generate_identifier(split(phrase, " "))),
    )
    positives = concat(*rule_matches, transform(phrases, _generate_key))
    labelled = [
        texts.select(
            explode(strings).alias("string"), lit(is_secret).alias("is_secret")
        )
        for strings, is_secret in ((negatives, False), (positives, True))
    ]
    return DataFrame.union(*labelled).distinct()


def scan_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``) without a shuffle.

    Texts are scanned in full regardless of length; null or empty texts have no spans. Spans of
    different kinds may overlap or share a start offset. Duplicate rows and null ids are scanned
    normally, other columns are ignored, and empty input returns an empty result.
    """
    spans_udf = batch_udf(
        docs.sparkSession,
        lambda texts: pa.array(scanner.spans(texts), pa.list_(_SPAN)),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return select_doc_texts(docs).select("doc_id", spans_udf("text").alias("spans"))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Redact the spans that ``scan_secrets`` finds, preserving all rows, columns and null texts."""
    redact_udf = batch_udf(
        docs.sparkSession, lambda texts: scanner.redact(texts, placeholder), "string"
    )
    return docs.withColumn("text", redact_udf(when(isnotnull("text"), clean_text())))

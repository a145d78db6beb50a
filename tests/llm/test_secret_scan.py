"""All keys and passwords in these tests are synthetic."""

import base64
import hashlib
import random
import re

import pyarrow as pa
import pytest

from feedweir.llm.queries import read_corpus_table, secret_spans
from feedweir.llm.secret_scan import (
    build_training_samples,
    redact_secrets,
    scan_secrets,
    train_scanner,
)
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows
from tests.support import sample_dir

BARE_KEY = "q8Zr4XvT0mLw7KpB2nYs9JdC5hGf"
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *"password PassWd secret TOKEN api_key apikey ſecret toKen AKIA ABCD1234 0123456789ab".split(),
    *" =:\"'\né\U0001f600._",
    "hunter",
]


@pytest.fixture(scope="module")
def scanner(spark):
    docs_df = read_corpus_table(spark, sample_dir("sf0.001"), "documents")
    return train_scanner(build_training_samples(docs_df))


def test_rule_spans_match_reference_regex_scan(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=300))) for n in range(300)
    ] + make_edge_case_rows()
    rows += [
        (7000, "token=abc secret=token=abcdef AKIA" + "Z" * 15 + " AKIA" + "7" * 30)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_RULES
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        digest = hashlib.sha256(
            ",".join(span for *_, span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(s[1] == rule_index for s in spans) for rule_index in range(3)),
                digest,
            )
        )
    assert to_multiset(secret_spans(spark, str(tmp_path)).drop("spans")) == to_multiset(
        expected
    )


def test_models_distinguish_unseen_keys_from_identifiers(scanner):
    rng = random.Random(5)
    encoders = [
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ]
    keys = [encode(rng.randbytes(30))[:24].decode() for encode in encoders * 200]
    words = "get set user name file path read write max buffer size http request index config"
    phrases = [rng.sample(words.split(), 4) for _ in range(200)]
    styles = [("_", str.lower), ("_", str.upper), ("", str.title), ("/", str.lower)]
    identifiers = [
        separator.join(map(convert_case, phrase))
        for phrase in phrases
        for separator, convert_case in styles
    ]
    assert (scanner.scores(pa.array(keys)) >= scanner.threshold).mean() > 0.97
    assert (scanner.scores(pa.array(identifiers)) >= scanner.threshold).mean() < 0.01


def test_models_have_no_false_positives_on_unseen_prose(spark, scanner):
    docs_df = read_corpus_table(spark, sample_dir("sf0.01"), "documents")
    assert (
        scan_secrets(docs_df, scanner)
        .filter("array_contains(spans.kind, 'random')")
        .isEmpty()
    )


def test_detects_bare_keys_without_duplicating_rule_matches(spark, scanner):
    docs_df = documents(spark, [(1, f"\U0001f600 {BARE_KEY} token={BARE_KEY}")])
    spans = scan_secrets(docs_df, scanner).first().spans
    assert to_multiset(spans) == to_multiset([("random", 2, 30), ("assign", 31, 65)])


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, scanner):
    docs_df = documents(
        spark, [*make_edge_case_rows(), (1, f'é token = "{"0a" * 20}" and {BARE_KEY}')]
    )
    redacted_df = redact_secrets(docs_df, scanner)
    assert redacted_df.columns == docs_df.columns
    expected = [*make_edge_case_rows(), (1, 'é [REDACTED]" and [REDACTED]')]
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(expected)


def test_untrained_scanner_applies_only_rules(spark):
    untrained_scanner = train_scanner(build_training_samples(documents(spark, [])))
    assert untrained_scanner.spans(pa.array([f"{BARE_KEY} passwd:123456"])) == [
        [("assign", 29, 42)]
    ]
    assert scan_secrets(documents(spark, []), untrained_scanner).isEmpty()

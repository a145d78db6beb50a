"""Compare each query with a single-process reference implementation over the same tables."""

import re
import zlib
from collections import defaultdict
from hashlib import sha256
from itertools import accumulate, batched

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

from feedweir.llm import queries
from feedweir.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import to_multiset, brute_force_component_ids
from tests.llm.test_packing import VOCABULARY, collect_validated_sequences
from tests.llm.test_tokens import reference_token_ids
from tests.support import sample_dir


@pytest.fixture(scope="module")
def folder():
    return sample_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        doc_id: text or ""
        for doc_id, text in read_column_by_key(
            folder, "documents", "doc_id", "text"
        ).items()
    }


def read_column_by_key(
    folder: str, table_name: str, key_col: str, value_col: str
) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet").sort_by(key_col)
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_valid_card_number(value: str) -> bool:
    weighted = (
        digit * (1 + position % 2)
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        16 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(w, 10)) for w in weighted) % 10 == 0
    )


def assert_spans_match_rules(rules: dict, report_df, texts: dict, order_spans) -> None:
    rows = report_df.collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in rules.items()
            for match in re.finditer(pattern, texts[row.doc_id], re.ASCII)
            if is_valid(match)
        ]
        formatted_spans = ["{}:{}:{}".format(*span) for span in order_spans(spans)]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans) for kind in rules
        )


def test_simhash_groups(spark, folder, texts):
    def compute_simhash(text: str) -> int:
        words = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
        shingle_starts = range(max(len(words) - 2, bool(words)))
        hashes = [
            xxh64_intdigest(b" ".join(words[n : n + 3]), 42) for n in shingle_starts
        ]
        return sum(
            1 << b
            for b in range(64)
            if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
        )

    fingerprints = list(map(compute_simhash, texts.values()))
    component_ids = brute_force_component_ids(
        list(texts), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    expected = zip(texts, map("{:016x}".format, fingerprints), component_ids)
    assert to_multiset(queries.simhash_groups(spark, folder)) == to_multiset(expected)


def test_packed_pieces(spark, folder, texts):
    packed_df = queries.packed_pieces(spark, folder)
    collect_validated_sequences(packed_df.collect(), 4096)
    assert to_multiset(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32")
    ) == to_multiset(
        (doc_id, piece_index, 4096 * piece_index, len(ids), checksum(ids))
        for doc_id, text in texts.items()
        for piece_index, ids in enumerate(
            batched([*reference_token_ids(VOCABULARY, text), 1], 4096)
        )
    )


def test_token_file_round_trip(spark, folder, texts):
    encoded = [
        [*reference_token_ids("byte_bpe_50k.json", text), 0] for text in texts.values()
    ]
    lengths = list(map(len, encoded))
    expected = zip(
        texts, accumulate(lengths, initial=0), lengths, map(checksum, encoded)
    )
    assert to_multiset(queries.token_file_round_trip(spark, folder)) == to_multiset(
        expected
    )


def test_personal_data_spans(spark, folder, texts):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", lambda match: is_valid_card_number(match[0])),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match[0])) <= 15,
        ),
    }
    assert_spans_match_rules(
        rules, queries.personal_data_spans(spark, folder), texts, list
    )


def test_secret_spans(spark, folder, texts):
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, lambda match: len(match[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
    }
    report_df = queries.secret_spans(spark, folder)
    assert_spans_match_rules(
        rules, report_df, texts, lambda spans: sorted(spans, key=lambda s: s[1])
    )


def test_embedding_neighbours(spark, folder):
    embeddings = read_column_by_key(folder, "embeddings", "vec_id", "embedding")
    vectors = {
        vec_id: np.array(vector or [], float) for vec_id, vector in embeddings.items()
    }
    vectors = {
        vec_id: v for vec_id, v in vectors.items() if v.any() and np.isfinite(v).all()
    }
    neighbours_by_query = defaultdict(set)
    for row in queries.embedding_neighbours(spark, folder).collect():
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], 1e-12
        )
        neighbours_by_query[row.query_id].add(row.vec_id)

    def find_exact_neighbours(query_id: int) -> list[int]:
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        return sorted(
            candidate_ids, key=lambda vec_id: -vectors[vec_id] @ vectors[query_id]
        )[:20]

    assert set(neighbours_by_query) == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }
    assert (
        np.mean(
            [
                vec_id in hits
                for query_id, hits in neighbours_by_query.items()
                for vec_id in find_exact_neighbours(query_id)
            ]
        )
        > 0.95
    )


def test_sentence_piece_round_trip(spark, folder, texts):
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    rows = queries.sentence_piece_round_trip(spark, folder).collect()
    expected = [(doc_id, model.encode(text)) for doc_id, text in texts.items()]
    assert sorted((row.doc_id, row.ids) for row in rows) == expected
    assert all(
        row.round_trip == (model.decode(row.ids) == texts[row.doc_id]) for row in rows
    )


def test_warc_round_trip(spark, folder):
    expected, first_id_by_payload = [], {}
    for page_id, html in read_column_by_key(folder, "pages", "page_id", "html").items():
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *record_fields)
        )
    assert to_multiset(queries.warc_round_trip(spark, folder)) == to_multiset(expected)

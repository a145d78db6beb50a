import json
import tracemalloc
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedweir.llm.tokens import WordwiseEncoder, build_encoder, resolve_tokenizer_path

FRAGMENTS = [*" \t\n\r\x0b\x1c\x85\xa0  　.,'!?aZséΣİ1́", "'s", "ll", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map(
    "".join
)


@cache
def library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@cache
def encoder(name: str) -> WordwiseEncoder:
    return build_encoder(Path(resolve_tokenizer_path(name)).read_text())


def encoded(word_encoder: WordwiseEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = word_encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_wordwise_encoding_matches_reference_tokenizer(name, texts):
    assert encoded(encoder(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_unsupported_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two\nthree"
    reference = Tokenizer.from_str(json.dumps(config))
    assert encoded(build_encoder(json.dumps(config)), [text]) == [
        reference.encode(text).ids
    ]


@pytest.mark.parametrize(
    "memory_bytes, expected", [(1 << 20, ["a", " bb"]), (1, ["a", " bb"] * 2)]
)
def test_words_are_encoded_once_until_cache_is_full(memory_bytes, expected):
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words)
        return pa.array([[len(word)] for word in words], pa.list_(pa.int32()))

    length_encoder = WordwiseEncoder(
        lambda data: data[1:] == ord(" "), encode_as_lengths, memory_bytes
    )
    assert (
        encoded(length_encoder, ["a bb bb"])
        == encoded(length_encoder, ["a bb bb"])
        == [[1, 3, 3]]
    )
    assert cache_misses == expected


def test_cache_has_low_memory_overhead_per_word():
    miss_counts = []

    def encode_as_ints(words):
        miss_counts.append(len(words))
        return pa.array([[int(word)] for word in words], pa.list_(pa.int32()))

    def assert_round_trip(numbers):
        assert encoded(int_encoder, ["".join(f" {n}" for n in numbers)]) == [
            list(numbers)
        ]

    int_encoder = WordwiseEncoder(lambda data: data[1:] == ord(" "), encode_as_ints)
    assert_round_trip(range(10))
    arrow_baseline = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for numbers in (range(0, 50_000, 2), range(50_000), range(50_000)[::-1]):
            assert_round_trip(numbers)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_baseline
        )
    finally:
        tracemalloc.stop()
    assert miss_counts == [10, 24_995, 24_995]
    assert retained_bytes < 40 * 50_000

"""Tokenize full texts with a word-level cache, encoding each distinct word once per worker."""

import json
import os
from collections.abc import Callable
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedweir.llm.tasks import (
    binary_slices,
    flatten_to_bytes,
    list_slices,
    lengths_to_offsets,
    cache_per_worker,
)

# Pre-tokenizer regex for vocabularies that use end-of-word markers and discard whitespace.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalisers whose output for a word does not depend on the surrounding text.
_WORDWISE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordwiseEncoder:
    """Splits texts into words at boundaries no token can cross, and caches each word's token ids.

    ``find_boundaries`` returns a mask marking which adjacent bytes have a boundary between them.
    ``encode_words`` returns a list of token ids per word. The cache is stored in two Arrow arrays
    because Python objects would use several times more memory. Appending copies the arrays, so the
    cache is cleared once twice its size exceeds ``memory_bytes``.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], pa.ListArray],
        memory_bytes: int = 128 << 20,
    ) -> None:
        self._find_cuts = find_boundaries
        self._encode_words = encode_words
        self._memory_bytes = memory_bytes
        self._forget()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and text offsets. ``end_id``, if given, ends each text."""
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._find_cuts(data)
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = binary_slices(data, bounds).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(bounds, text_offsets)
        ].astype(np.int64)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if 2 * (self._words.nbytes + self._ids.nbytes) > self._memory_bytes:
            self._forget()
        # Look up the cached words in the batch so that the cache itself needs no index.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            new_words = words.take(misses)
            new_ids = self._encode_words(new_words.cast(pa.large_string()).to_pylist())
            cache_indices[misses] = len(self._ids) + np.arange(len(misses))
            self._ids = pa.concat_arrays([self._ids, new_ids])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a uint16, with the first as the high byte."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark boundaries before a run of whitespace and between an ASCII letter and punctuation."""
    lookup = np.zeros((256, 256), bool)
    lookup[ord("!") :, list(b" \t\r\n")] = True
    lookup[
        np.ix_([code for code in range(128) if chr(code).isalpha()], list(b".,;:!?"))
    ] = True
    # Unlike ``take``, indexing avoids a 64-bit copy of the byte pairs.
    is_boundary = lookup.ravel()[byte_pairs(data)]
    # These are the UTF-8 lead bytes of non-ASCII whitespace. Whitespace runs must not be split.
    is_boundary[1:] &= data[:-2] != 0xC2
    is_boundary[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_boundary


def _no_boundaries(data: np.ndarray) -> np.ndarray:
    return np.zeros(len(data[1:]), bool)


def _splits_on_word_boundaries(definition: dict) -> bool:
    """Return whether the tokenizer is known to split everywhere ``_find_word_boundaries`` does."""

    def get_steps(key: str, list_key: str) -> list[dict]:
        return (
            definition[key].get(list_key, [definition[key]])
            if definition.get(key)
            else []
        )

    splitters = get_steps("pre_tokenizer", "pretokenizers")
    regex_steps = [
        s for s in splitters if s.get("pattern") == {"Regex": _WORD_END_PATTERN}
    ]
    byte_steps = [
        s for s in splitters if s["type"] == "ByteLevel" and not s["add_prefix_space"]
    ]
    return (
        len(regex_steps) + len(byte_steps) == len(splitters)
        and any(step.get("use_regex") or step.get("invert") for step in splitters)
        and all(
            step in _WORDWISE_NORMALISERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(token["special"] for token in definition["added_tokens"])
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    ids, lengths = [], []
    for batch in batched(words, 512):
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoded.ids, np.int32))
        lengths.append(
            np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
        )
    return list_slices(np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths)))


def build_encoder(definition: str) -> WordwiseEncoder:
    """Build an encoder from a tokenizer JSON string, matching the tokenizers library's ids exactly.

    No special tokens are added, and special token strings in the input are encoded as plain text.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    find_boundaries = (
        _find_word_boundaries
        if _splits_on_word_boundaries(json.loads(definition))
        else _no_boundaries
    )
    return WordwiseEncoder(find_boundaries, partial(_encode_words, tokenizer))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], WordwiseEncoder]:
    """Return a getter for a per-worker encoder. Only the driver needs the tokenizer file."""
    return cache_per_worker(
        spark, partial(build_encoder, Path(tokenizer_path).read_text("utf-8"))
    )


def get_max_token_id(tokenizer_path: str) -> int:
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values())

"""SentencePiece encoding and decoding. Encoding reuses Viterbi states across common prefixes.

Sorting words gives a depth-first traversal of their trie. A stack holds one forward state per
character on the current path, so each trie node is scored once for all words with that prefix.

For a unigram model, the best path maximizes the sum of scores. BPE scores are merge ranks, so their
sum is meaningless. However, the BPE encoding is the only path where every pair of adjacent pieces
is the BPE encoding of its own text, so the same search finds it by allowing only such transitions.
"""

from collections.abc import Callable
from functools import partial
from itertools import chain
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as formats

from feedweir.llm.columns import clean_text
from feedweir.llm.tasks import (
    batch_udf,
    binary_slices,
    flatten_to_bytes,
    list_slices,
    lengths_to_offsets,
    cache_per_worker,
)
from feedweir.llm.tokens import WordwiseEncoder, byte_pairs

# SentencePiece's whitespace marker (a plain space internally) and its unknown-character penalty.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_STEPS = 300_000

# The score of the best path to a trie node, and the last piece on that path.
State = tuple[float, str]


class PieceModel:
    """Encoder and decoder for a serialized SentencePiece unigram or BPE model."""

    def __init__(self, serialized: bytes) -> None:
        model = formats.ModelProto.FromString(serialized)
        kind = formats.ModelProto.SentencePiece
        self._is_bpe = model.trainer_spec.model_type == formats.TrainerSpec.BPE
        if (
            not self._is_bpe
            and model.trainer_spec.model_type != formats.TrainerSpec.UNIGRAM
        ):
            raise ValueError("Only unigram and BPE models are supported")
        if any(
            entry.type in (kind.USER_DEFINED, kind.UNUSED) for entry in model.pieces
        ):
            raise ValueError("User-defined and unused pieces are not supported")
        self._normalize = SentencePieceProcessor(model_proto=serialized).normalize
        self._dummy_prefix = _SPACE_MARKER * model.normalizer_spec.add_dummy_prefix
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id, entry in enumerate(model.pieces):
            piece, surface = entry.piece.replace(_SPACE_MARKER, " "), b""
            if entry.type == kind.NORMAL:
                self._ids[piece], self._scores[piece] = piece_id, entry.score
                surface = entry.piece.encode()
            elif entry.type == kind.BYTE:
                surface = bytes.fromhex(piece[3:5])
                self._byte_ids[ord(surface)] = piece_id
            elif entry.type == kind.UNKNOWN:
                self._unknown_id = piece_id
                surface = model.trainer_spec.unk_surface.encode()
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._endings = {
            piece[start:] for piece in self._ids for start in range(len(piece))
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._allowed_steps: dict[tuple[str, str], bool] = {}
        # Text can be split at any character boundary whose byte pair occurs in no piece.
        self._is_cut = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
        vocab_bytes = b"\xff".join(map(str.encode, self._ids))
        self._is_cut[byte_pairs(np.frombuffer(vocab_bytes, np.uint8))] = False
        self._words = WordwiseEncoder(self._find_cuts, self.encode_words, 64 << 20)
        self.nodes_scored = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._normalize(text).replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        return list_slices(*self._words.encode(pa.array(normalized, pa.large_string())))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id
        )
        data, offsets = flatten_to_bytes(self._surfaces.take(valid_ids))
        joined = binary_slices(
            data, offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0))]
        )
        texts = (text.decode(errors="replace") for text in joined.to_pylist())
        decoded = [
            text.removeprefix(self._dummy_prefix).replace(_SPACE_MARKER, " ")
            for text in texts
        ]
        return pa.array(decoded, pa.string())

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode normalized words to token ids in a single depth-first pass over their trie."""
        next_state = self._next_merged if self._is_bpe else self._next_likeliest
        encoded: list[list[int]] = [[]] * len(words)
        prev_word, states = "", [(0.0, "")]
        for index in sorted(range(len(words)), key=words.__getitem__):
            word = words[index]
            prefix_length = len(commonprefix((prev_word, word)))
            del states[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                states.append(next_state(states, self._pieces_ending(word, end)))
            self.nodes_scored += len(word) - prefix_length
            prev_word, encoded[index] = word, self._trace_back(states)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return list_slices(ids, lengths_to_offsets(list(map(len, encoded))))

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        split_mask = self._is_cut.take(byte_pairs(data))
        # Without byte fallback, a run of unknown characters is one token, so split only at spaces.
        return split_mask if self._byte_ids else split_mask & (data[1:] == ord(" "))

    def _pieces_ending(self, word: str, end: int) -> list[str]:
        """Return the pieces ending at ``end``, including the last character even if unknown."""
        pieces = [word[end - 1]]
        for start in range(end - 2, -1, -1):
            suffix = word[start:end]
            if suffix in self._ids:
                pieces.append(suffix)
            elif suffix not in self._endings:
                break
        return pieces

    def _next_likeliest(self, states: list[State], pieces: list[str]) -> State:
        candidates = (
            (
                states[-len(piece)][0] + self._scores.get(piece, self._unknown_score),
                piece,
            )
            for piece in reversed(pieces)
        )
        return max(candidates, key=lambda state: state[0])

    def _next_merged(self, states: list[State], pieces: list[str]) -> State:
        for piece in pieces[:0:-1]:
            transition = states[-len(piece)][1], piece
            allowed = self._allowed_steps.get(transition)
            if allowed is None:
                if len(self._allowed_steps) >= _MAX_CACHED_STEPS:
                    self._allowed_steps.clear()
                allowed = self._allowed_steps[transition] = self._merges_into(
                    *transition
                )
            if allowed:
                return 0.0, piece
        return 0.0, pieces[0]

    def _merges_into(self, left: str, right: str) -> bool:
        """Check whether applying BPE merges to ``left + right`` yields exactly these pieces."""
        parts = list(left + right)
        while len(parts) > 1:
            scores = [
                self._scores.get(first + second, -np.inf)
                for first, second in zip(parts, parts[1:])
            ]
            best_index = scores.index(max(scores))
            if scores[best_index] == -np.inf:
                break
            parts[best_index : best_index + 2] = [
                parts[best_index] + parts[best_index + 1]
            ]
        return parts == ([left, right] if left else [right])

    def _trace_back(self, states: list[State]) -> list[int]:
        ids, end = [], len(states) - 1
        while end:
            piece = states[end][1]
            end -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return ids[::-1]


def _broadcast_model(df: DataFrame, model_path: str) -> Callable[[], PieceModel]:
    return cache_per_worker(
        df.sparkSession, partial(PieceModel, Path(model_path).read_bytes())
    )


def encode_pieces(
    docs: DataFrame, model_path: str, output_col: str = "ids"
) -> DataFrame:
    """Add token ids for each full ``text``, matching the SentencePiece library, without a shuffle.

    Each worker encodes only distinct, uncached words. Null or empty texts produce no ids. Ties
    between unigram paths go to the longer last piece. All rows (including duplicates) and columns
    are preserved, except that an existing ``output_col`` is overwritten.
    """
    get_model = _broadcast_model(docs, model_path)
    encode_udf = batch_udf(
        docs.sparkSession, lambda texts: get_model().encode(texts), "array<int>"
    )
    return docs.withColumn(output_col, encode_udf(clean_text()))


def decode_pieces(
    df: DataFrame, model_path: str, output_col: str = "text"
) -> DataFrame:
    """Decode ``ids`` into ``output_col``, preserving all rows and other columns.

    Null lists are treated as empty, and null or out-of-range ids as the unknown piece. Control
    pieces are dropped, and invalid byte sequences become U+FFFD. A literal whitespace marker in
    the original text decodes to a space.
    """
    get_model = _broadcast_model(df, model_path)
    decode_udf = batch_udf(
        df.sparkSession, lambda ids: get_model().decode(ids), "string"
    )
    return df.withColumn(output_col, decode_udf(col("ids")))

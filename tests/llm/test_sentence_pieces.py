import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from feedweir.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from feedweir.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_text

FRAGMENTS = [
    *" \n\t.-=aé▁ก\U0001f9a9",
    "    ",
    "the",
    "ing",
    "inter",
    "nation",
    "...",
    "<s>",
    "при",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
    "".join
)


def model_path() -> str:
    return resolve_tokenizer_path("piece_bpe_32k.model")


@cache
def models(kind: str) -> tuple[PieceModel, SentencePieceProcessor]:
    """Return our model and the reference. Unigram reuses the BPE pieces with synthetic scores."""
    model_proto = ModelProto.FromString(Path(model_path()).read_bytes())
    if kind == "unigram":
        model_proto.trainer_spec.model_type, model_proto.trainer_spec.byte_fallback = (
            TrainerSpec.UNIGRAM,
            False,
        )
        del model_proto.pieces[3:259]
        rng = random.Random(12)
        for piece in model_proto.pieces[3:]:
            piece.score = -rng.randint(2048, 12288) / 1024
    serialized = model_proto.SerializeToString()
    return PieceModel(serialized), SentencePieceProcessor(model_proto=serialized)


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_encoding_and_decoding_match_sentencepiece(kind, texts):
    model, reference = models(kind)
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_shared_prefix_is_scored_once():
    model = models("bpe")[0]
    words = [" internet", " in", " international", " interval", " out"]
    initial_count = model.nodes_scored
    model.encode_words(words)
    prefixes = {word[: end + 1] for word in words for end in range(len(word))}
    assert model.nodes_scored - initial_count == len(prefixes)


def test_edge_case_rows_round_trip_and_preserve_columns(spark):
    rows = [*((n, generate_text(n)) for n in range(30)), *make_edge_case_rows()]
    reference = models("bpe")[1]
    docs_df = documents(spark, rows)
    decoded_df = decode_pieces(encode_pieces(docs_df, model_path()), model_path())
    assert decoded_df.columns == docs_df.columns
    assert to_multiset(
        (row.doc_id, row.text, *row.ids) for row in decoded_df.collect()
    ) == to_multiset(
        (doc_id, text or "", *reference.encode(text or "")) for doc_id, text in rows
    )
    assert encode_pieces(documents(spark, []), model_path()).collect() == []


def test_decoding_handles_empty_special_and_invalid_ids(spark):
    utf8_lead_byte_id = 3 + 0xC3
    id_lists = [None, [], [1, 2], [None], [-5], [10**6], [utf8_lead_byte_id]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = [row.text for row in decode_pieces(ids_df, model_path()).collect()]
    assert decoded == ["", "", "", *[" ⁇ "] * 3, "�"]

import random
from collections import defaultdict
from functools import cache
from itertools import accumulate, chain

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from feedweir.llm.bin_completion import (
    best_fit_decreasing,
    pack_with_bin_completion,
    bin_count_lower_bound,
)
from feedweir.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from feedweir.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_text
from tests.llm.test_tokens import reference_token_ids

VOCABULARY = "word_bpe_49k.json"


def brute_force_min_bins(sizes: list[int], capacity: int) -> int:
    @cache
    def solve(packed_mask: int) -> tuple[int, int]:
        candidates = []
        for index, size in enumerate(sizes):
            if packed_mask >> index & 1:
                num_bins, load = solve(packed_mask ^ 1 << index)
                candidates.append(
                    (num_bins, load + size)
                    if load + size <= capacity
                    else (num_bins + 1, size)
                )
        return min(candidates, default=(0, capacity))

    return solve((1 << len(sizes)) - 1)[0]


def collect_validated_sequences(rows, capacity: int) -> dict:
    """Group rows by sequence, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and end <= capacity
    return sequences


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.integers(5, 16), max_size=11)
    | st.lists(st.integers(1, 30), max_size=11)
)
def test_bin_completion_finds_optimal_packing(sizes):
    bins = pack_with_bin_completion(sizes, 30, 10**7)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(items) <= 30 for items in bins
    )
    assert (
        bin_count_lower_bound(sizes, 30) <= len(bins) == brute_force_min_bins(sizes, 30)
    )


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert (
        len(best_fit_decreasing(sizes, 100))
        == len(pack_with_bin_completion(sizes, 100, 5))
        == 110
    )
    assert len(pack_with_bin_completion(sizes, 100, 10**5)) == 90


def test_pieces_preserve_token_ids_and_assemble_in_offset_order(spark):
    rows = [
        *((n, generate_text(n, 5 * n)) for n in range(60)),
        *make_edge_case_rows(),
        (7000, "the " * 511),
    ]
    pieces_df = tokenize_and_chunk(
        documents(spark, rows), resolve_tokenizer_path(VOCABULARY), 1, 512
    )
    packed_df = pack_pieces(pieces_df, 512)
    expected = [
        (doc_id, start // 512, start, len(chunk), chunk.tobytes())
        for doc_id, text in rows
        for ids in [np.array([*reference_token_ids(VOCABULARY, text), 1], "<u4")]
        for start in range(0, len(ids), 512)
        for chunk in [ids[start : start + 512]]
    ]
    packed_rows = packed_df.collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected)
    sequences = collect_validated_sequences(packed_rows, 512)
    assert len(sequences) == bin_count_lower_bound(
        [row.length for row in packed_rows], 512
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(piece.ids for piece in pieces)
        for sequence_id, pieces in sequences.items()
    }


def test_grouped_packing_stays_efficient_with_skewed_lengths(spark):
    rng = random.Random(1)
    lengths = [700] * 1000 + [rng.randint(1, 600) for _ in range(2000)]
    pieces_df = spark.createDataFrame(
        [(n, "old", "old") for n in lengths],
        "length long, offset string, sequence_id string",
    )
    packed_rows = pack_pieces(pieces_df, 1000, group_size=700).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert len(collect_validated_sequences(packed_rows, 1000)) <= 1.03 * len(
        best_fit_decreasing(lengths, 1000)
    )


def test_invalid_lengths_are_unassigned_and_empty_input_returns_no_rows(spark):
    invalid_df = spark.createDataFrame([(None,), (0,), (11,)], "length int")
    assert to_multiset(pack_pieces(invalid_df, 10)) == to_multiset(
        [(None, None, None), (0, None, None), (11, None, None)]
    )
    empty_df = tokenize_and_chunk(
        documents(spark, []), resolve_tokenizer_path(VOCABULARY), 1
    )
    assert assemble_sequences(pack_pieces(empty_df)).isEmpty()

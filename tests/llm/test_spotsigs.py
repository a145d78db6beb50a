import random
from itertools import groupby
from unittest import mock

import pytest
import regex
from pyspark.sql.functions import array, col, lit, size, sort_array, xxhash64

from feedweir.llm import spotsigs
from feedweir.llm.spotsigs import (
    ANCHORS,
    compute_fingerprints,
    jaccard_similarity,
    near_duplicate_classes,
    spot_signatures,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    brute_force_component_ids,
    make_edge_case_rows,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("without_python")


def reference_signatures(
    text: str | None, length: int = 4, distance: int = 1
) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    content_positions = [pos for pos, word in enumerate(words) if word not in ANCHORS]
    span = length * distance
    chains = [
        (word, *words[n + 1 : n + 1 + span : distance]) for n, word in enumerate(words)
    ]
    if not any(pos and words[pos - 1] in ANCHORS for pos in content_positions):
        return set(chains)
    runs = groupby(range(len(words)), lambda pos: words[pos] in ANCHORS)
    content_runs = [list(positions) for is_anchor, positions in runs if not is_anchor]
    long_runs = [
        positions
        for positions in content_runs
        if len(positions) >= 32 or 2 * len(positions) > len(words)
    ]
    return {chains[pos] for positions in long_runs for pos in positions} | {
        (
            *words[pos - 1 : pos],
            *(
                words[chain_pos]
                for chain_pos in content_positions[n : n + span : distance]
            ),
        )
        for n, pos in enumerate(content_positions)
        if not pos or words[pos - 1] in ANCHORS
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left | right else 1.0


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 8)] = [f"new{rng.randrange(5)}"]
    return " ".join(words)


def test_signature_is_anchor_followed_by_content_words(spark):
    signatures = spot_signatures(
        lit("Near the Mill, a dog of the miller barks."), {"the", "a", "of"}, 2
    )
    chains = ["near mill", "the mill dog", "a dog miller", "the miller barks"]
    expected = sort_array(
        array(*(xxhash64(*map(lit, chain.split())) for chain in chains))
    )
    assert spark.range(1).select(signatures == expected).first()[0]


@pytest.mark.parametrize("length, distance", [(4, 1), (2, 3)])
def test_jaccard_similarity_matches_reference(spark, length, distance):
    rng = random.Random(10)
    pairs = [
        (generate_text(n), apply_random_edits(generate_text(n), rng, n % 6))
        for n in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "the of the",
        "red | green | blue | pink",
        "red green blue the",
    ]
    pairs += [(left, right) for left in texts for right in texts]
    signature_cols = [
        spot_signatures(col(col_name), ANCHORS, length, distance)
        for col_name in ("one", "other")
    ]
    similarity_df = spark.createDataFrame(pairs, "one string, other string").select(
        jaccard_similarity(*signature_cols)
    )
    expected = [
        jaccard(*(reference_signatures(t, length, distance) for t in pair))
        for pair in pairs
    ]
    assert [row[0] for row in similarity_df.collect()] == expected


def test_long_content_runs_around_isolated_anchors_produce_signatures(spark):
    def format_items(start: int, end: int) -> str:
        return " | ".join(f"item{n}" for n in range(start, end))

    pairs = [
        (
            format_items(0, 200),
            f"{format_items(0, 60)} the {format_items(60, 130)} of {format_items(130, 200)}",
        ),
        (format_items(0, 28), f"{format_items(0, 26)} the end"),
        (
            f"the {format_items(0, 200)}",
            f"the {format_items(0, 4)} {format_items(300, 496)}",
        ),
    ]
    signature_cols = [spot_signatures(col(col_name)) for col_name in ("one", "other")]
    similarity_df = spark.createDataFrame(pairs, "one string, other string").select(
        jaccard_similarity(*signature_cols)
    )
    inserted_anchors_score, changed_suffix_score, shared_prefix_score = (
        row[0] for row in similarity_df.collect()
    )
    assert inserted_anchors_score > 0.9
    assert changed_suffix_score > 0.6
    assert shared_prefix_score < 0.01


def test_length_filter_prunes_pairs_below_threshold(spark):
    signature_cols = array(lit(1)), array(lit(1), lit(2))
    assert tuple(
        spark.range(1)
        .select(
            jaccard_similarity(*signature_cols, 0.5),
            jaccard_similarity(*signature_cols, 0.6),
        )
        .first()
    ) == (0.5, 0)


def test_computes_signatures_for_edge_case_rows(spark):
    sizes_df = compute_fingerprints(documents(spark, make_edge_case_rows())).select(
        "doc_id", size("signatures")
    )
    assert to_multiset(sizes_df) == to_multiset(
        (n, len(reference_signatures(text))) for n, text in make_edge_case_rows()
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_near_duplicate_classes_match_brute_force(spark, threshold):
    rng = random.Random(11)
    originals = [generate_text(1, 300)] * 100 + [
        generate_text(2, 60) + generate_text(n, 20 * n) for n in range(3, 23)
    ] * 10
    rows = [
        (n, apply_random_edits(text, rng, rng.randint(0, 9)))
        for n, text in enumerate(originals)
    ]
    rows += make_edge_case_rows()
    ids = [n for n, _ in rows]
    signature_sets = [reference_signatures(text) for _, text in rows]
    component_ids = brute_force_component_ids(
        ids, lambda a, b: jaccard(signature_sets[a], signature_sets[b]) >= threshold
    )
    assert 20 < len(set(component_ids)) < 200
    assert to_multiset(
        near_duplicate_classes(documents(spark, rows), threshold)
    ) == to_multiset(zip(ids, component_ids))


def test_clusters_loosely_connected_near_duplicates_without_comparing_all_pairs(spark):
    rng = random.Random(12)
    rows = [(n, apply_random_edits(generate_text(1, 400), rng, 3)) for n in range(600)]
    signature_sets = [reference_signatures(text) for _, text in rows]
    component_ids = brute_force_component_ids(
        list(range(600)),
        lambda a, b: jaccard(signature_sets[a], signature_sets[b]) >= 0.8,
    )
    with mock.patch.object(spotsigs, "_united", wraps=spotsigs._united) as merge_spy:
        assert to_multiset(
            near_duplicate_classes(documents(spark, rows))
        ) == to_multiset(enumerate(component_ids))
    candidate_dfs = (
        call.args[1].select("shorter.set_id", "longer.set_id")
        for call in merge_spy.mock_calls
    )
    assert sum(df.distinct().count() for df in candidate_dfs) < 25 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()

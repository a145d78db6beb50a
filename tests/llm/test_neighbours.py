import math
from collections import defaultdict

import numpy as np
import pytest

from feedweir.llm.neighbours import CollisionIndex, LshConfig, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def group_by_query(neighbours_df) -> dict:
    neighbours_by_query = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


@pytest.mark.parametrize("norm_spread", [0.0, 0.7])
def test_recall_against_brute_force_over_many_shards(spark, norm_spread):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((4000, 32)) * rng.lognormal(0, norm_spread, (4000, 1))
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    neighbours_by_query = group_by_query(
        nearest_neighbours(
            vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20, LshConfig(), 1500, 80
        )
    )

    assert sorted(neighbours_by_query) == list(range(0, 4000, 20))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        exact_scores, (ids, actual_scores) = vectors @ vectors[query_id], map(
            list, zip(*neighbours)
        )
        exact_scores[query_id] = -math.inf
        assert (
            actual_scores == pytest.approx(exact_scores[ids], 1e-12)
            and actual_scores == sorted(actual_scores)[::-1]
        )
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:20]))
    assert hits / (20 * len(neighbours_by_query)) >= 0.95


def test_search_verifies_only_small_fraction_of_shard():
    vectors = np.random.default_rng(9).standard_normal((16_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(len(vectors)), vectors, LshConfig())
    index.search(np.arange(30), vectors[:30], 20)
    assert index.verified < 0.1 * 30 * len(vectors)


def test_breaks_ties_between_identical_vectors_by_id(spark):
    vectors_df = table(
        spark,
        [
            (n, [0.1, 0.7, 0.3] if n % 3 == 0 else [-1.0, 0.0, n / 1e4])
            for n in range(900)
        ],
    )
    neighbours_by_query = group_by_query(
        nearest_neighbours(
            vectors_df.filter("vec_id = 6"), vectors_df, 4, shard_size=200
        )
    )
    assert [neighbour_id for neighbour_id, _ in neighbours_by_query[6]] == [0, 3, 9, 12]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [0.5, 1.0]),
        (3, [0.0, 1.0]),
    ]
    vectors_df = table(
        spark,
        [*enumerate(invalid_vectors, 10), *valid_rows, (None, [9.0, 9.0]), (4, [1.0])],
    )
    assert group_by_query(nearest_neighbours(vectors_df, vectors_df, 20)) == {
        1: [(3, 0.5), (2, -2.0)],
        2: [(3, -1.0), (1, -2.0)],
        3: [(1, 0.5), (2, -1.0)],
    }
    assert nearest_neighbours(vectors_df, table(spark, []), 20).isEmpty()
    assert nearest_neighbours(table(spark, []), vectors_df, 20).isEmpty()

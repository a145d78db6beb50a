"""Approximate maximum inner product search (MIPS) using LSH collision counting.

Follows Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor
Search" (2015). An extra coordinate maps a shard's vectors onto the unit sphere, where maximising
the inner product is equivalent to minimising the distance.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from feedweir.scratch import materialize_with_metric
from feedweir.session import task_count

# Each sorted array is split into this many pages, so that a page number fits in a byte.
_PAGES = 255
_QUERY_BATCH_SIZE = 32
_INITIAL_RADIUS = 0.25


@dataclass(frozen=True)
class LshConfig:
    """Parameters for hashing vectors and selecting candidates for exact scoring.

    At radius R, a vector collides on a projection if it falls within ``half_width`` times R of the
    query. The candidate threshold is ``margin`` standard deviations below the expected collision
    count at distance R. R grows by at least ``ratio`` until enough verified vectors lie within it.
    """

    projections: int = 128
    half_width: float = 1.5
    margin: float = 1.5
    ratio: float = 1.15
    seed: int = 0

    @property
    def threshold(self) -> int:
        collision_prob = math.erf(self.half_width / math.sqrt(2))
        expected = self.projections * collision_prob
        return math.ceil(
            expected - self.margin * math.sqrt(expected * (1 - collision_prob))
        )

    def likely_distance(self, collisions: int, radius: float) -> float:
        """Estimate a vector's distance from its collision count at the given radius."""
        collision_prob = (collisions + 0.5) / (self.projections + 1)
        return self.half_width * radius / NormalDist().inv_cdf((1 + collision_prob) / 2)

    def lines(self, dimensions: int) -> np.ndarray:
        """Generate random projection directions, scaled to match Gaussian vectors.

        Orthogonal blocks reduce the variance of the collision counts.
        """
        rng = np.random.default_rng(self.seed)
        width = min(dimensions, self.projections)
        blocks = rng.standard_normal((-(-self.projections // width), dimensions, width))
        return np.hstack(np.linalg.qr(blocks).Q)[:, : self.projections] * math.sqrt(
            dimensions
        )


class CollisionIndex:
    """An LSH index over one shard's vectors, with one sorted array per projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LshConfig) -> None:
        self._ids = ids
        self._vectors = vectors
        self._hashing = config
        norms = np.linalg.norm(vectors, axis=1)
        self._scale = norms.max()
        unit_vectors = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._lines = config.lines(unit_vectors.shape[1])
        projected = self._lines.T @ unit_vectors.T
        order = projected.argsort(axis=1, kind="stable")
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._page_size = -(-len(ids) // _PAGES)
        self._pages = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            self._pages, order, np.arange(len(ids)) // self._page_size, axis=1
        )
        self.verified = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, ...]]:
        """Return each query's approximate top-``k`` ids and exact scores, excluding its own id."""
        config = self._hashing
        norms = np.linalg.norm(queries, axis=1)
        centres = self._lines[:-1].T @ (queries.T / norms)
        seen = ids[:, None] == self._ids
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(ids)
        radius = np.full(len(ids), _INITIAL_RADIUS)
        active = list(range(len(ids)))
        while active:
            collisions = self._collisions(centres[:, active], radius[active])
            next_active = []
            for query, counts in zip(active, collisions):
                candidates = np.flatnonzero((counts >= config.threshold) & ~seen[query])
                seen[query, candidates] = True
                _, scores = top_k[query] = self._verify(
                    candidates, queries[query], *top_k[query], k
                )
                cosine = (
                    scores[-1] / norms[query] / self._scale
                    if len(scores) == k
                    else -math.inf
                )
                kth_distance = math.sqrt(max(0, 2 - 2 * cosine))
                if kth_distance > radius[query] and not seen[query].all():
                    # Use the k-th highest count to skip radii that would yield too few candidates.
                    kth_count = int(np.sort(counts, kind="stable")[-k - 1 :][0])
                    estimate = config.likely_distance(kth_count, radius[query])
                    radius[query] = min(
                        kth_distance, max(config.ratio * radius[query], estimate)
                    )
                    next_active.append(query)
            active = next_active
        return top_k

    def _collisions(self, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Count the projections on which each vector's page overlaps each query's window."""
        half_window = self._hashing.half_width * radius
        counts = np.zeros(
            (len(radius), len(self._ids)), np.min_scalar_type(len(centres))
        )
        page_offsets = np.empty(counts.shape, np.uint8)
        for values, pages, centre in zip(self._sorted, self._pages, centres):
            first = values.searchsorted(centre - half_window) // self._page_size
            width = (
                -(
                    -values.searchsorted(centre + half_window, "right")
                    // self._page_size
                )
                - first
            )
            # Pages before the window underflow in uint8, so one comparison checks both bounds.
            np.subtract(pages, first.astype(np.uint8)[:, None], out=page_offsets)
            counts += (page_offsets < width.astype(np.uint8)[:, None]).view(np.uint8)
        return counts

    def _verify(
        self,
        candidates: np.ndarray,
        query: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        self.verified += len(candidates)
        # Unlike matmul, this rounds identical vectors the same way regardless of row position.
        scores = np.append(scores, (self._vectors[candidates] * query).sum(axis=1))
        ids = np.append(ids, self._ids[candidates])
        top_indices = np.lexsort((ids, -scores))[:k]
        return ids[top_indices], scores[top_indices]


def _get_valid_vectors(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id, and their count."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    valid = df.filter(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    )
    by_id = valid.groupBy(col("vec_id").cast("long").alias("id"))
    return materialize_with_metric(
        by_id.agg(F.max(vector).alias("vector")), label, count("*")
    )


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["id"].to_numpy(), values.reshape(len(table), -1)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: LshConfig = LshConfig(),
    shard_size: int = 16_384,
    block_size: int = 2048,
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product, or all if fewer exist.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and the exact ``score``, with ties broken by the smaller id. Each vector is indexed
    in one shard, and a task searches one shard for one block of queries. Both inputs are
    hash-partitioned by id, so duplicate vectors don't cause skew.

    A query never matches its own id or vectors of a different dimension. Rows are dropped if their
    id is null, or their vector is null, zero, or has a null or non-finite component. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored, and empty input
    returns an empty result.
    """
    vectors, vector_count = _get_valid_vectors(vectors, "vectors")
    queries, query_count = _get_valid_vectors(queries, "query-vectors")
    num_shards = vector_count // shard_size + 1
    num_blocks = query_count // block_size + 1
    num_tasks = min(num_shards * num_blocks, 64 * task_count(vectors.sparkSession))

    def hash_to_bucket(num_buckets: int) -> Column:
        return pmod(F.hash("id"), lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    def group_rows(df: DataFrame, shard: Column, block: Column):
        keys = {"shard": shard, "block": block, "dimensions": size("vector")}
        return df.withColumns(keys).repartition(2 * num_tasks, *keys).groupBy(*keys)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(block) and len(shard):
            index, (ids, query_vecs) = CollisionIndex(
                *_as_matrix(shard), config
            ), _as_matrix(block)
            for start in range(0, len(ids), _QUERY_BATCH_SIZE):
                batch = slice(start, start + _QUERY_BATCH_SIZE)
                top_k = index.search(ids[batch], query_vecs[batch], k)
                for query_id, (hit_ids, scores) in zip(ids[batch], top_k):
                    results.append((np.full(len(hit_ids), query_id), hit_ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    grouped = group_rows(
        queries, explode_buckets(num_shards), hash_to_bucket(num_blocks)
    ).cogroup(
        group_rows(vectors, hash_to_bucket(num_shards), explode_buckets(num_blocks))
    )
    hits = grouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )

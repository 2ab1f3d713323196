"""Approximate nearest neighbour search by collision counting (Huang et al., "Query-Aware LSH", 2015).

Vectors are projected onto many random lines, each stored as a sorted array. A query scans a window around
its own projection on each line, and vectors that fall in enough windows are verified by exact distance.
If the neighbours found lie outside the current search radius, the windows are widened without rebuilding
the index (virtual rehashing).

Vectors are hash-partitioned into shards of bounded size, regardless of their distribution, and queries are
replicated to every shard in blocks of bounded size.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from examlake.llm.columns import explode_range

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CollisionCounting:
    """Parameters for collision-counting LSH.

    Each true neighbour is found with probability at least ``recall``. More ``lines`` mean fewer candidates to verify.
    """

    lines: int = 128
    recall: float = 0.95
    # Window half-width, as a multiple of the search radius.
    window: float = 1.4
    seed: int = 0

    @cached_property
    def threshold(self) -> int:
        """The highest collision count that a vector within the radius reaches with probability at least ``recall``."""
        p = math.erf(self.window / math.sqrt(2))
        binomial_pmf = [
            math.comb(self.lines, n) * p**n * (1 - p) ** (self.lines - n)
            for n in range(self.lines)
        ]
        return max(sum(cdf <= 1 - self.recall for cdf in accumulate(binomial_pmf)), 1)


class CollisionIndex:
    """An index of sorted random projections for one shard."""

    def __init__(self, config: CollisionCounting, ids: np.ndarray, vectors: np.ndarray):
        self.method = config
        self.ids = ids
        self.vectors = vectors
        self.directions = np.random.default_rng(config.seed).standard_normal(
            (config.lines, vectors.shape[1])
        )
        projections = self.directions @ vectors.T
        order = np.argsort(projections, axis=1)
        self.rows = order.ravel().astype(np.min_scalar_type(len(ids)))
        # Complex numbers sort by their real part (the line index) first, so one binary search covers all lines.
        self.places = self._on_lines(
            np.take_along_axis(projections, order, axis=1)
        ).ravel()
        self.n_verified = 0

    def _on_lines(self, values: np.ndarray) -> np.ndarray:
        sort_keys = np.empty(values.shape, np.complex128)
        sort_keys.real, sort_keys.imag = np.arange(self.method.lines)[:, None], values
        return sort_keys

    def _first_radius(self, centre: np.ndarray, positions: np.ndarray) -> float:
        """Estimate an initial radius whose typical window covers a small fraction of the shard, at any data scale."""
        step = 1 + len(self.ids) // 64
        line_starts = np.arange(len(positions)) * len(self.ids)
        probe_indices = np.clip(
            positions + np.array([[-step], [step]]),
            line_starts,
            line_starts + len(self.ids) - 1,
        )
        probe_distances = np.abs(self.places.imag[probe_indices] - centre).min(axis=0)
        return max(
            np.median(probe_distances),
            1e-9 * np.abs(centre).max(),
            np.finfo(float).tiny,
        )

    def _gained(self, windows: np.ndarray, expanded: np.ndarray) -> np.ndarray:
        """Count new collisions per vector as ``windows`` grow to ``expanded``. Both are ``[starts, ends]`` arrays."""
        ranges = zip(
            np.append(expanded[0], windows[1]).tolist(),
            np.append(windows[0], expanded[1]).tolist(),
            strict=True,
        )
        return np.bincount(
            np.concatenate([self.rows[start:end] for start, end in ranges]),
            minlength=len(self.ids),
        )

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the approximate ``k`` nearest neighbours, sorted by distance, then id."""
        centre = self.directions @ query
        query_positions = np.searchsorted(
            self.places, self._on_lines(centre[:, None])
        ).ravel()
        windows = np.stack([query_positions, query_positions])
        radius = self._first_radius(centre, query_positions)
        threshold = self.method.threshold
        collisions = np.zeros(len(self.ids), np.int64)
        is_pending = self.ids != excluded_id
        nearest_ids = np.empty(0, np.int64)
        distances = np.empty(0)
        while is_pending.any():
            bounds = centre[:, None] + np.array([-radius, radius]) * self.method.window
            expanded = np.searchsorted(self.places, self._on_lines(bounds)).T
            collisions = collisions + self._gained(windows, expanded)
            windows = expanded

            candidates = np.flatnonzero(is_pending & (collisions >= threshold))
            is_pending[candidates] = False
            self.n_verified += len(candidates)
            nearest_ids = np.append(nearest_ids, self.ids[candidates])
            distances = np.append(
                distances,
                np.sqrt(np.square(self.vectors[candidates] - query).sum(axis=1)),
            )
            top_k = np.lexsort((nearest_ids, distances))[:k]
            nearest_ids = nearest_ids[top_k]
            distances = distances[top_k]
            kth_distance = distances[-1] if len(nearest_ids) == k else np.inf
            if kth_distance <= radius:
                break
            # Collisions grow at most linearly with the radius, so this step barely overshoots the threshold.
            kth_collision_count = np.sort(collisions)[-k - 1 :][0]
            radius = min(
                radius * np.clip(threshold / (kth_collision_count + 1), 1.25, 8),
                kth_distance,
            )
        return nearest_ids, distances


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    config: CollisionCounting = CollisionCounting(),
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Find each query's ``k`` nearest vectors by Euclidean distance. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact distance in double precision.
    Ties are broken by the smaller id. If there are fewer than ``k`` candidates, all are returned.

    Rows are dropped if the id is null or the vector is null, empty, all zeros or has a null or non-finite value.
    Only vectors of the same dimension are compared. Rows are deduplicated by id and vector, and different query
    vectors with the same id share one top-``k`` result. Other columns are ignored.
    """
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    n_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    row_hash = xxhash64("vec_id", "embedding")
    vectors = vectors.distinct().withColumn("shard", pmod(row_hash, lit(n_shards)))
    queries = queries.distinct().withColumn("block", pmod(row_hash, lit(n_blocks)))
    tile_keys = ["shard", "block", "length"]
    candidates = (
        queries.withColumn("shard", explode_range(n_shards))
        .groupBy(*tile_keys)
        .cogroup(
            vectors.withColumn("block", explode_range(n_blocks)).groupBy(*tile_keys)
        )
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k, skip_own_id, config),
            from_arrow_schema(_NEIGHBOUR_SCHEMA),
        )
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return df.where(is_valid).select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").alias("embedding"),
        size("embedding").alias("length"),
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _search_tile(
    block: pa.Table,
    shard: pa.Table,
    k: int,
    skip_own_id: bool,
    config: CollisionCounting,
) -> pa.Table:
    if not len(block) or not len(shard):
        return _NEIGHBOUR_SCHEMA.empty_table()
    index = CollisionIndex(
        config, shard["vec_id"].to_numpy(), _to_embedding_matrix(shard)
    )
    query_ids = block["vec_id"].to_numpy()
    queries = zip(query_ids, _to_embedding_matrix(block), strict=True)
    ids, distances = zip(
        *(
            index.search(query, k, query_id if skip_own_id else None)
            for query_id, query in queries
        ),
        strict=True
    )
    columns = [
        np.repeat(query_ids, [len(hits) for hits in ids]),
        np.concatenate(ids),
        np.concatenate(distances),
    ]
    return pa.table(columns, schema=_NEIGHBOUR_SCHEMA)

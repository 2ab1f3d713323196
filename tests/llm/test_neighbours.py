"""Tests collision-counting nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from examlake.llm import queries
from examlake.llm.neighbours import (
    CollisionCounting,
    CollisionIndex,
    find_nearest_neighbours,
)
from tests.comparing import assert_rows
from tests.llm.building import plan_uses_operator, with_conflicting_columns


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def recall(result_df, vectors: np.ndarray, query_ids: range) -> float:
    """Validate ranks and distances, then return recall@10 against the exact nearest neighbours."""
    neighbours = result_df.toPandas().sort_values(["query_id", "rank"])
    hits = 0
    assert list(neighbours.query_id.unique()) == list(query_ids)
    for query_id, rows in neighbours.groupby("query_id"):
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        distances[query_id] = np.inf
        assert list(rows["rank"]) == list(range(1, 11))
        assert (
            list(rows.score)
            == sorted(rows.score)
            == pytest.approx(distances[rows.vec_id], rel=1e-12)
        )
        hits += len(set(rows.vec_id) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = data_root / "sf0.1"
    embeddings = pq.read_table(data_dir / "embeddings.parquet").sort_by("vec_id")
    result_df = queries.nearest_vectors(spark, str(data_dir))
    assert not plan_uses_operator(result_df, "Cartesian", "NestedLoop", "Broadcast")
    assert (
        recall(
            result_df,
            np.array(embeddings["embedding"].to_pylist()),
            range(0, len(embeddings), 100),
        )
        >= 0.95
    )


def test_recall_across_shards_with_multiscale_clusters_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    clusters = [
        rng.normal(size=16) * 100 + rng.normal(size=(400, 16)) * scale
        for scale in (1e-6, 1e-2, 1, 1e5)
    ]
    vectors = rng.permutation(np.concatenate([*clusters, np.ones((800, 16))]))
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    result_df = find_nearest_neighbours(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, shard_rows=500, block_rows=50
    )
    assert recall(result_df, vectors, range(0, len(vectors), 20)) >= 0.95


def test_verifies_only_candidates_with_high_collision_counts():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 32)), 50, axis=0) + 0.2 * rng.normal(
        size=(5000, 32)
    )
    index = CollisionIndex(CollisionCounting(), np.arange(5000), vectors)
    for query_id in range(0, 5000, 250):
        assert {
            vec_id // 50 for vec_id in index.search(vectors[query_id], 10, query_id)[0]
        } == {query_id // 50}
    assert index.n_verified <= 20 * 50


def test_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (5, [1.0, 1.0]),
        (3, [1.0, 2.0]),
        (3, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (4, [4.0, 5.0]),
    ]
    rows += [(None, [1.0, 1.0]), (6, [1.0, 1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(
        table(spark, rows), "shard block length score rank"
    )
    expected = [(0, 1, 5, 0.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0), (0, 4, 4, 5.0)]
    assert_rows(
        find_nearest_neighbours(
            vectors_df.where("vec_id = 0 OR vec_id > 5"), vectors_df
        ),
        expected,
    )
    assert_rows(
        find_nearest_neighbours(
            vectors_df.where("vec_id = 4"), vectors_df, k=1, skip_own_id=False
        ),
        [(4, 1, 4, 0.0)],
    )
    assert_rows(find_nearest_neighbours(vectors_df, vectors_df.limit(0)), [])
    assert_rows(find_nearest_neighbours(vectors_df.limit(0), vectors_df), [])

import math

import numpy as np
import pytest

from riskloom.llm.neighbours import (
    VectorIndex,
    build_index,
    find_nearest_neighbours,
    recall,
    tune_factor,
)
from riskloom.llm.vantage_tree import Router, VantageTree, projection_lower_bounds
from tests.llm.made_up import with_colliding_columns


def table(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def find_exact_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    def dot_product(left: list[float], right: list[float]) -> float:
        return float(np.cumsum([a * b for a, b in zip(left, right)])[-1])

    neighbours = []
    for query_id in query_ids:
        ranked = sorted(
            (-dot_product(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors.keys() - {query_id}
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def make_clustered_vectors(rng, count: int, dim: int) -> np.ndarray:
    centres = rng.normal(size=(20, dim))
    return (
        centres[rng.integers(20, size=count)] + 0.4 * rng.normal(size=(count, dim))
    ) * rng.uniform(0.7, 1.4, (count, 1))


@pytest.mark.parametrize("width", [3, 16, 64])
def test_factor_one_is_exact_and_larger_factors_reduce_recall(width):
    vectors = make_clustered_vectors(np.random.default_rng(width), 6000, width)
    tree, _ = VantageTree.build(vectors, 32)
    queries = vectors[:200]
    top_k = np.argsort(-queries @ tree.vectors.T, axis=1)[:, :20]
    exact = {(query, row) for query, rows in enumerate(top_k) for row in rows}

    def recall_at(factor: float) -> float:
        return len(
            exact & set(zip(*tree.search(queries, 20, factor, np.ones(6000, bool))))
        ) / len(exact)

    assert 1 == recall_at(1) >= recall_at(2) > recall_at(1000)


@pytest.mark.parametrize("width", [3, 64])
def test_tuned_factor_meets_target_recall_on_full_query_set(spark, width):
    matrix = make_clustered_vectors(np.random.default_rng(width), 3000, width)
    vectors_df = table(spark, list(enumerate(matrix.tolist())))
    index = build_index(vectors_df, leaf_rows=16)
    queries_df = vectors_df.where("vec_id < 300")
    factor = tune_factor(index, queries_df, sample_queries=50)
    actual = {
        (row.query_id, row.vec_id)
        for row in find_nearest_neighbours(index, queries_df, factor=factor).collect()
    }
    scores = matrix[:300] @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    exact = {
        (query, row)
        for query, rows in enumerate(np.argsort(-scores, axis=1)[:, :20])
        for row in rows
    }
    assert len(actual & exact) >= 0.9 * len(exact)
    assert factor > 1 or width == 3


def test_exact_search_across_shards_and_blocks_handles_edge_cases(spark):
    rng = np.random.default_rng(0)
    valid_vectors = dict(enumerate(make_clustered_vectors(rng, 240, 6).tolist()))
    valid_vectors |= {vec_id: valid_vectors[0] for vec_id in range(0, 240, 3)} | {
        300: [9.0, 1.0],
        310: [1e-200] * 7,
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (10, valid_vectors[10]),
        (300, [9.0, 2.0]),
        (None, [5.0]),
        *enumerate(invalid_vectors, 400),
    ]
    vectors_df = table(spark, rows)
    index = build_index(vectors_df, shard_rows=100, leaf_rows=4)
    result = find_nearest_neighbours(
        index, vectors_df.where("vec_id % 10 = 0"), k=7, factor=1, block_rows=10
    )
    expected = find_exact_neighbours(
        valid_vectors,
        [vec_id for vec_id in sorted(valid_vectors) if vec_id % 10 == 0],
        7,
    )
    assert sorted(map(tuple, result.collect())) == expected
    assert recall(result.where("rank < 7"), result) == pytest.approx(6 / 7)


def test_search_with_fewer_than_k_candidates(spark):
    vectors_df = table(spark, [(1, [1.0]), (2, [-2.0])])
    index = build_index(vectors_df)
    assert sorted(map(tuple, find_nearest_neighbours(index, vectors_df).collect())) == [
        (1, 1, 2, -2),
        (2, 1, 1, -2),
    ]
    assert find_nearest_neighbours(index, vectors_df, exclude_own=False).count() == 4
    assert find_nearest_neighbours(index, vectors_df.limit(0)).collect() == []


def test_empty_index_returns_no_neighbours(spark):
    assert (
        find_nearest_neighbours(
            build_index(table(spark, [])), table(spark, [(1, [1.0])])
        ).collect()
        == []
    )


def test_router_prunes_most_regions_without_missing_neighbours():
    vectors = make_clustered_vectors(np.random.default_rng(1), 20_000, 4)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    router = Router.fit(vectors[:4000], 1.0, 6)
    queries = vectors[-300:]
    query_indices = np.arange(300)
    regions = router.regions(vectors)
    top_k = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    probe_mask = router.in_reach(
        queries,
        np.ones(300),
        projection_lower_bounds(queries, vectors, query_indices, top_k[:, -1]),
    )
    assert probe_mask[query_indices[:, None], regions[top_k]].all()
    assert probe_mask.mean() < 0.15
    assert np.bincount(regions).max() < 2 * len(vectors) / 64


def test_reloaded_multi_region_index_supports_exact_search_and_tuning(spark, tmp_path):
    vectors = dict(
        enumerate(
            make_clustered_vectors(np.random.default_rng(2), 1000, 5).round(1).tolist()
        )
    )
    vectors_df = table(spark, list(vectors.items()))
    build_index(vectors_df, shard_rows=40, leaf_rows=8, sample_rows=64).save(
        f"{tmp_path}/index"
    )
    index = VectorIndex.load(spark, f"{tmp_path}/index")
    queries_df = vectors_df.where("vec_id % 20 = 0")
    exact = find_nearest_neighbours(index, queries_df)
    assert index.router.depth == 5
    assert sorted(map(tuple, exact.collect())) == find_exact_neighbours(
        vectors, list(range(0, 1000, 20)), 20
    )
    assert (
        recall(
            find_nearest_neighbours(
                index, queries_df, factor=tune_factor(index, queries_df)
            ),
            exact,
        )
        >= 0.97
    )


def test_sharding_avoids_skew_from_duplicates_and_isolates_oversized_vectors(spark):
    vectors = dict(
        enumerate(make_clustered_vectors(np.random.default_rng(3), 900, 4).tolist())
    )
    vectors |= {vec_id: vectors[0] for vec_id in range(0, 900, 3)} | {
        1: [0.5] * 50_000,
        2: [0.0] * 9 + [1.0],
    }
    vectors_df = table(spark, list(vectors.items()))
    index = build_index(vectors_df, shard_rows=60, leaf_rows=8)
    shard_sizes = dict(index.entries.groupBy("shard").count().collect())
    assert sum(shard_sizes.values()) == 900 and max(shard_sizes.values()) < 100
    assert shard_sizes[index.entries.where("id = 1").first().shard] == 1
    result = find_nearest_neighbours(index, vectors_df.where("vec_id < 6"), k=5)
    assert sorted(map(tuple, result.collect())) == find_exact_neighbours(
        vectors, list(range(6)), 5
    )

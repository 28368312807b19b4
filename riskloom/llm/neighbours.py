"""Nearest neighbour search by inner product, using one vantage-point tree per shard.

The top levels of a tree fitted on a sample partition all vectors into *regions*. A region that is too
large for one shard is hash-partitioned by id across several, so heavily duplicated vectors cause no skew.

A query first searches its home region. Its k-th best result there sets a lower bound (*floor*). It then
searches only the other regions that the triangle inequality cannot prune, and returns only candidates
that compete with that bound. Each pass shuffles and loads a shard once, regardless of the query count.

Vectors that are null, empty or zero, contain a null or non-finite value, or have no id are dropped.
Duplicate ids are deduplicated by keeping the smallest valid vector. Vectors of different dimensions are
compared as if the shorter were zero-padded; unusually high-dimensional ones get separate, smaller shards.
Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import map_column_chunks, stored
from riskloom.llm.ragged import RaggedArray, sizes_to_offsets, to_list_array, ranges
from riskloom.llm.vantage_tree import Router, VantageTree, projection_lower_bounds
from riskloom.workspace import discard, scratch_steps

SHARD_ROWS = 16_384
LEAF_ROWS = 128
BLOCK_ROWS = 4096

# The router is fitted on at most SAMPLE_ROWS vectors and has at most 2 ** MAX_DEPTH regions.
SAMPLE_ROWS, MAX_DEPTH = 16_384, 10

# Candidate pruning factors, and the number of queries to evaluate them on.
FACTORS = (4.0, 2.0, 1.4, 1.15)
TUNING_QUERIES = 500

_ENTRY_SCHEMA = "shard long, slot long, id long, vector array<double>, copy long, vantage long, radius double"
_ROUTER_SCHEMA = "width int, scale double, vantages array<double>, radii array<double>"
_RESULT_SCHEMA = "query_id long, factor double, vec_id long, score double, floor double"

# The key includes the factor because a query can be searched with several factors at once.
_SEARCH_KEY = ["query_id", "factor"]


class VectorIndex(NamedTuple):
    """A sharded index: the ``entries`` of all trees, the ``router``, and the median dimension, ``width``.

    ``cells`` maps each ``region`` and dimension ``band`` to its ``first`` shard and its number of
    ``shards``. It is broadcast: with at most 32 bands, it has at most ``32 * 2 ** MAX_DEPTH`` rows.
    """

    entries: DataFrame
    cells: DataFrame
    router: Router
    width: int

    def save(self, path: str) -> None:
        """Write the index to a new directory. The router is written last, so a partial index cannot be loaded."""
        self.entries.write.parquet(f"{path}/entries")
        self.cells.write.parquet(f"{path}/cells")
        scale, vantages, radii = self.router
        router_rows = [(self.width, scale, vantages.ravel().tolist(), radii.tolist())]
        self.entries.sparkSession.createDataFrame(
            router_rows, _ROUTER_SCHEMA
        ).write.parquet(f"{path}/router")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        entries_df, cells_df, router_df = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("entries", "cells", "router")
        )
        width, scale, vantages, radii = router_df.first()
        router = Router(scale, np.reshape(vantages, (-1, width + 2)), np.array(radii))
        return cls(entries_df, cells_df, router, width)


def build_index(
    vectors_df: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    leaf_rows: int = LEAF_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> VectorIndex:
    """Index all valid vectors, fitting the region boundaries on at most ``sample_rows`` of them."""
    with scratch_steps(stored) as materialize:
        valid_df = materialize(_get_valid_vectors(vectors_df, vec_id, embedding))
        router, width = _fit_router(valid_df, shard_rows, sample_rows)
        band = F.greatest(F.ceil(F.log2(F.size("vector") / width)), F.lit(0))
        routed_df = valid_df.withColumns(
            {"region": _route_vectors(router.regions, width), "band": band}
        )
        cells_df = _allocate_shards(routed_df, shard_rows)
        shard_id = F.col("first") + F.pmod(F.xxhash64("id"), "shards")
        sharded_df = routed_df.join(
            F.broadcast(cells_df), ["region", "band"]
        ).withColumn("shard", shard_id)
        shard_groups = sharded_df.select("shard", "id", "vector").groupBy("shard")
        entries_df = shard_groups.applyInArrow(
            lambda shard: _build_shard_tree(shard, leaf_rows), _ENTRY_SCHEMA
        )
        return VectorIndex(stored(entries_df), cells_df, router, width)


def find_nearest_neighbours(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int = 20,
    factor: float = 1.0,
    exclude_own: bool = True,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the double-precision inner product, with ties broken by the smaller id. A ``factor`` of
    1 gives an exact search; larger values prune more, and :func:`tune_factor` finds a safe one. With
    ``exclude_own``, the vector with the same id as the query is excluded.
    """
    results_df = _search(
        index,
        _get_valid_vectors(queries_df, vec_id, embedding),
        k,
        [factor],
        exclude_own,
        block_rows,
    )
    return results_df.select("query_id", "rank", "vec_id", "score")


def tune_factor(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int = 20,
    min_recall: float = 0.97,
    sample_queries: int = TUNING_QUERIES,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> float:
    """Return the largest of ``FACTORS`` that reaches ``min_recall``, or 1 if none does.

    The recall lost to pruning depends on the data, so it is measured against an exact search of the full
    index, using at most ``sample_queries`` queries sampled by id hash. All factors are evaluated
    in a single search.
    """
    sample_df = (
        _get_valid_vectors(queries_df, vec_id, embedding)
        .orderBy(F.xxhash64("id"))
        .limit(sample_queries)
    )
    results_df = _search(
        index, sample_df, k, [1.0, *FACTORS], exclude_own=True, block_rows=BLOCK_ROWS
    )
    true_positives_df = results_df.join(
        results_df.where(F.col("factor") == 1), ["query_id", "vec_id"], "semi"
    )
    hits = dict(true_positives_df.groupBy("factor").count().collect())
    discard(results_df)
    return max(
        (factor for factor, count in hits.items() if count >= min_recall * hits[1]),
        default=1.0,
    )


def recall(results_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of neighbours in ``exact_df`` that appear in ``results_df``, or 1 if ``exact_df`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(*join_keys).join(
        results_df.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    hits, total = joined_df.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _get_valid_vectors(vectors_df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    typed_df = vectors_df.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(embedding).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above every other number, so the upper bound check also rejects NaN.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    has_no_nulls = F.size(F.array_compact("vector")) == F.size("vector")
    valid_df = typed_df.where(
        F.col("id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _fit_router(
    valid_df: DataFrame, shard_rows: int, sample_rows: int
) -> tuple[Router, int]:
    """Fit a router with about one shard per region, and return it with the median vector dimension."""
    norm = F.least(
        F.aggregate("vector", F.lit(0.0), F.hypot), F.lit(sys.float_info.max)
    )
    count, scale, width = valid_df.agg(
        F.count("*"), F.max(norm), F.percentile_approx(F.size("vector"), 0.5)
    ).first()
    if not count:
        return Router.fit(np.zeros((0, 2)), 1.0, 0), 1
    sample_key = F.pmod(F.xxhash64("id"), F.lit(count))
    sample_df = (
        valid_df.where(sample_key < 2 * sample_rows)
        .orderBy(sample_key, "id")
        .limit(sample_rows)
    )
    sample = _to_matrix(
        sample_df.select(F.slice("vector", 1, width)).toArrow()[0], width
    )
    depth = min(
        math.ceil(math.log2(count / shard_rows)),
        len(sample).bit_length() - 1,
        MAX_DEPTH,
    )
    return Router.fit(sample, scale, max(depth, 0)), width


def _route_vectors(route: Callable[[np.ndarray], np.ndarray], width: int) -> Column:
    return map_column_chunks(
        lambda vectors: pa.array(route(_to_matrix(vectors, width))),
        F.col("vector"),
        "long",
    )


def _allocate_shards(routed_df: DataFrame, shard_rows: int) -> DataFrame:
    """Allocate shards per region and band. Each band doubles the maximum dimension, halving the rows per shard."""
    required_shards = F.ceil(F.col("count") * F.pow(F.lit(2), "band") / shard_rows)
    counts_df = routed_df.groupBy("region", "band").count()
    cells = counts_df.select(
        "region", "band", F.least(required_shards, "count").alias("shards")
    ).toArrow()
    first_shard_ids = pa.array(
        sizes_to_offsets(cells["shards"].to_numpy())[:-1], pa.int64()
    )
    return routed_df.sparkSession.createDataFrame(
        cells.append_column("first", first_shard_ids)
    )


def _build_shard_tree(shard: pa.Table, leaf_rows: int) -> pa.Table:
    shard = shard.sort_by("id")
    matrix = _to_matrix(shard["vector"])
    tree, order = VantageTree.build(matrix, leaf_rows)
    duplicate_groups = np.unique(
        matrix.view(f"V{matrix[0].nbytes}").ravel(), return_inverse=True
    )[1]
    duplicate_ranks = _rank_within_groups(duplicate_groups, shard["id"].to_numpy())
    rows = shard.take(order)
    position_cols = {"shard": rows["shard"], "slot": np.arange(len(rows))}
    entry_cols = {
        "id": rows["id"],
        "vector": rows["vector"],
        "copy": duplicate_ranks[order],
    }
    return pa.table(
        {**position_cols, **entry_cols, "vantage": tree.vantages, "radius": tree.radii}
    )


def _search(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int,
    factors: Sequence[float],
    exclude_own: bool,
    block_rows: int,
) -> DataFrame:
    """Return the materialized top ``k`` results for each query and factor."""
    if k < 1 or min(factors) < 1:
        raise ValueError("k and factor must be at least 1")
    wanted = k + exclude_own
    default_floor = F.lit(-math.inf)
    search_regions = partial(_search_regions, index, wanted, block_rows)
    home_region = _route_vectors(index.router.homes, index.width).alias("region")
    factor_col = F.explode(F.lit([float(factor) for factor in factors]))
    with scratch_steps(stored) as materialize:
        routed_df = materialize(
            queries_df.select(F.col("id").alias("query_id"), "vector", home_region)
        )
        routed_df = routed_df.withColumn("factor", factor_col)
        results_df = search_regions(routed_df.withColumn("floor", default_floor))
        if index.router.depth:
            results_df = materialize(_top_k(results_df, wanted))
            floors_df = results_df.where(F.col("rank") == wanted).select(
                *_SEARCH_KEY, "floor"
            )
            routed_df = routed_df.join(floors_df, _SEARCH_KEY, "left").withColumn(
                "floor", F.coalesce("floor", default_floor)
            )
            results_df = results_df.drop("rank").unionByName(
                search_regions(_route_to_other_regions(index, routed_df))
            )
        if exclude_own:
            results_df = results_df.where(F.col("query_id") != F.col("vec_id"))
        return stored(_top_k(results_df.drop("floor"), k))


def _top_k(results_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_SEARCH_KEY).orderBy(F.desc("score"), "vec_id")
    )
    return results_df.withColumn("rank", rank).where(F.col("rank") <= k)


def _route_to_other_regions(index: VectorIndex, queries_df: DataFrame) -> DataFrame:
    """Explode each query into one row per unpruned ``region``, excluding its home region."""
    router, width = index.router, index.width

    def find_candidate_regions(queries: pa.StructArray) -> pa.Array:
        factor, floor, home_region = (
            queries.field(name).to_numpy() for name in ("factor", "floor", "region")
        )
        is_candidate = router.in_reach(
            _to_matrix(queries.field("vector"), width), factor, floor
        )
        is_candidate[np.arange(len(queries)), home_region] = False
        return to_list_array(
            np.nonzero(is_candidate)[1], sizes_to_offsets(is_candidate.sum(axis=1))
        )

    regions = map_column_chunks(
        find_candidate_regions,
        F.struct("vector", "factor", "floor", "region"),
        "array<long>",
    )
    return (
        queries_df.withColumn("regions", regions)
        .withColumn("region", F.explode("regions"))
        .drop("regions")
    )


def _search_regions(
    index: VectorIndex, wanted: int, block_rows: int, queries_df: DataFrame
) -> DataFrame:
    """Return the top ``wanted`` results from every shard in each query's ``region``."""
    shard_id = F.explode(
        F.sequence("first", F.col("first") + F.col("shards") - 1)
    ).alias("shard")
    shard_queries_df = queries_df.join(F.broadcast(index.cells), "region").select(
        *_SEARCH_KEY, "vector", "floor", shard_id
    )
    sort_key = 2 * F.col("shard") + F.col("query_id").isNotNull().cast("long")
    combined_df = index.entries.unionByName(
        shard_queries_df, allowMissingColumns=True
    ).repartition("shard")
    sorted_df = combined_df.withColumn("turn", sort_key).sortWithinPartitions(
        "turn", "slot"
    )
    return sorted_df.mapInArrow(
        partial(_search_shards, wanted, block_rows), _RESULT_SCHEMA
    )


def _search_shards(
    wanted: int, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each shard in a partition, holding its entries in memory and streaming its queries.

    A shard's entries have an even sort key (``turn``), and its queries have the next odd one.
    """
    loaded_key = None
    for sort_key, blocks in groupby(
        _iter_blocks(batches, block_rows), lambda block: block["turn"][0].as_py()
    ):
        if sort_key % 2 == 0:
            loaded_key, shard = sort_key, pa.Table.from_batches(list(blocks))
            splits = shard["vantage"].to_numpy(), shard["radius"].to_numpy()
            tree = VantageTree(_to_matrix(shard["vector"]), *splits)
        elif loaded_key == sort_key - 1:
            yield from (_search_block(shard, tree, block, wanted) for block in blocks)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``block_rows`` consecutive rows with the same ``turn`` value."""
    for batch in batches:
        boundaries = np.flatnonzero(
            np.diff(batch["turn"].to_numpy(), prepend=-1, append=-1)
        )
        for start, end in pairwise(
            np.union1d(boundaries, np.arange(0, len(batch), block_rows))
        ):
            yield batch[start:end]


def _search_block(
    shard: pa.Table, tree: VantageTree, block: pa.RecordBatch, wanted: int
) -> pa.RecordBatch:
    query_ids, factor, floor = (
        block[name].to_numpy() for name in (*_SEARCH_KEY, "floor")
    )
    queries = _to_matrix(block["vector"], tree.vectors.shape[1] - 1)
    # Duplicate vectors tie for every query, so only those with the smallest ids can be in the top k.
    query_idx, entry_idx = tree.search(
        queries, wanted, factor, shard["copy"].to_numpy() < wanted, floor
    )
    # Sum in component order so that scores are deterministic across shards and blocks.
    scores = sum(
        query_col[query_idx] * entry_col[entry_idx]
        for query_col, entry_col in zip(queries.T, tree.vectors.T)
    )
    ids = shard["id"].to_numpy()[entry_idx]
    lower_bounds = projection_lower_bounds(queries, tree.vectors, query_idx, entry_idx)
    key_cols = {"query_id": query_ids[query_idx], "factor": factor[query_idx]}
    results = pa.record_batch(
        {**key_cols, "vec_id": ids, "score": scores, "floor": lower_bounds}
    )
    return results.filter(_rank_within_groups(query_idx, -scores, ids) < wanted)


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Build a matrix of each vector's first ``width`` components (all by default) and the norm of the rest.

    This preserves norms and never increases distances, so pruning remains valid for the full vectors.
    """
    ragged = RaggedArray.of_lists(vectors)
    width = width or ragged.sizes.max()
    matrix = np.zeros((len(vectors), width + 1))
    in_prefix = ranges(0, ragged.sizes) < width
    matrix[:, :width][np.arange(width) < ragged.sizes[:, None]] = ragged.data[in_prefix]
    np.hypot.at(
        matrix[:, width],
        ragged.row_at(np.flatnonzero(~in_prefix)),
        ragged.data[~in_prefix],
    )
    return matrix


def _rank_within_groups(groups: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return each row's 0-based rank within its group, ordered by ``keys``."""
    order = np.lexsort((*reversed(keys), groups))
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
    return ranks

"""Exact Jaccard similarity join of documents on word shingles, using PartEnum signatures.

1. *Prefilter.* Emit each document's highest-weight signatures. Documents sharing too few cannot match.
2. *Bucketing.* Deduplicate the candidates' shingle sets, count their signatures, and bucket each set
   by its rarest ones, so a widely quoted passage does not generate candidate pairs.
3. *Star clustering.* Compare each set with the most central set in its buckets. This resolves a group
   of near-duplicates of any size with one comparison per member.
4. *Tiling.* Compare buckets that still contain multiple stars in tiles of bounded size, skipping
   pairs within their main star. This finds all remaining edges.

No step caps or samples candidates. Similarity is computed on 64-bit hashes of the shingles.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    CHUNK_BYTES,
    KEY,
    NULL_ID,
    broadcast_if_small,
    map_column_chunks,
    document_key,
    join_results,
    release_unused_memory,
    map_row_chunks,
    stored,
    sanitize_text,
)
from riskloom.llm.partenum import (
    MAX_RANK,
    Signatures,
    is_similar,
    shingle_sets,
    find_verified_edges,
)
from riskloom.llm.ragged import RaggedArray, to_list_array, mix64, to_struct_array
from riskloom.llm.signature_screen import screen_candidates
from riskloom.operators.graph import to_undirected_graph, connected_components
from riskloom.workspace import Store, discard, scratch_steps

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Target and minimum shingles per block; each tile holds two blocks. Blocks may shrink to the minimum
# so that a large group is spread across all tasks.
BLOCK_SHINGLES = 500_000
_MIN_BLOCK_SHINGLES = 16_000


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    text_col: str = "text",
    id_col: str = "doc_id",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    Text is split on ASCII whitespace, and A-Z are lowercased. Shingles are sequences of ``width``
    consecutive words; a shorter document forms a single shingle. Two documents are connected if the
    Jaccard similarity of their shingle sets is at least ``threshold``.

    All rows are returned, and empty input gives empty output. Null and blank texts match nothing.
    Matching uses only the text, so duplicate rows share a component, but a shared id connects nothing.
    A component whose ids are all null has a null id. The shingle set of a task's longest text must fit
    in memory. Other columns are preserved unless they share a name with an output column.
    """
    key = document_key(id_col, sanitize_text(text_col))
    texts = docs.select(sanitize_text(text_col).alias("text"), *key)
    ratio = _validate_params(threshold, width)
    with scratch_steps(stored) as store:
        candidates, sizes = screen_candidates(texts, ratio, width, store)
        component_keys = _assign_component_keys(
            texts, candidates, ratio, width, block_shingles, store
        )
        results = stored(sizes.dropDuplicates(KEY).join(component_keys, KEY, "left"))
    joined, result_col = join_results(docs, key, results)
    component = F.coalesce(_key_to_id(F.col(result_col)["first"]), F.col(id_col)).cast(
        docs.schema[id_col].dataType
    )
    return joined.withColumns(
        {"n_shingles": F.col(result_col)["size"], "component_id": component}
    ).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, unchanged.

    Ties are broken by text hash. Rows with the same id and text are deduplicated, even if the text is blank.
    Texts are shuffled only if there are duplicate ids or too many dropped keys to broadcast.
    """
    key = document_key(id_col, sanitize_text(text_col))
    texts = docs.select(sanitize_text(text_col).alias("text"), *key)
    ratio = _validate_params(threshold, width)
    with scratch_steps(stored) as store:
        candidates = screen_candidates(texts, ratio, width, store).passed
        component_keys = _assign_component_keys(
            texts, candidates, ratio, width, BLOCK_SHINGLES, store
        )
        drop_keys = stored(
            component_keys.where(F.struct(*KEY) != F.col("first")).select(*KEY)
        )
    duplicate_ids = docs.select(*key).groupBy("doc").count().where(F.col("count") > 1)
    joined, result_col = join_results(
        docs, key, broadcast_if_small(drop_keys), once_each=not duplicate_ids.isEmpty()
    )
    return joined.where(F.col(result_col).isNull()).drop(result_col)


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    text_col: str = "text",
    id_col: str = "doc_id",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the edges of :func:`find_near_duplicate_groups` as ``left_id``, ``right_id`` and ``similarity``.

    Documents with identical shingle sets are represented by the one with the smallest id, and the rest
    are paired only with it. All similar pairs of representatives are returned, smaller id on the left.
    The output is quadratic in the size of a near-duplicate group and is not needed for deduplication.
    """
    ratio = _validate_params(threshold, width)
    texts = docs.select(
        sanitize_text(text_col).alias("text"),
        *document_key(id_col, sanitize_text(text_col)),
    )
    with scratch_steps(stored) as store:
        members, sets = _fingerprint_candidates(
            texts, screen_candidates(texts, ratio, width, store).passed, width, store
        )
        singleton_stars = _build_buckets(sets, ratio, store).withColumn(
            "star", F.col("node")
        )
        edges = _find_tile_edges(
            singleton_stars, sets, ratio, block_shingles, store, spanning=False
        ).distinct()
        for end in ("node", "neighbour"):
            edges = edges.join(
                sets.select(
                    F.col("node").alias(end), F.col("first").alias(f"{end}_key")
                ),
                end,
            )
        edges = edges.select("node_key", "neighbour_key", "similarity")
        duplicates = members.join(sets, "fingerprint").where(
            F.struct(*KEY) != F.col("first")
        )
        pairs = stored(
            edges.union(duplicates.select("first", F.struct(*KEY), F.lit(1.0)))
        )
    return pairs.select(
        _key_to_id(F.least("node_key", "neighbour_key")).alias("left_id"),
        _key_to_id(F.greatest("node_key", "neighbour_key")).alias("right_id"),
        "similarity",
    )


def _validate_params(threshold: float, width: int) -> Fraction:
    if not 0.1 <= threshold <= 1 or width < 1:
        raise ValueError("threshold must be between 0.1 and 1, and width at least 1")
    return Fraction(threshold).limit_denominator(10_000)


def _key_to_id(key: Column) -> Column:
    return F.nullif(key["doc"], F.lit(NULL_ID))


def _assign_component_keys(
    texts: DataFrame,
    candidates: DataFrame,
    threshold: Fraction,
    width: int,
    block_shingles: int,
    store: Store,
) -> DataFrame:
    """Map each candidate document's key to ``first``, the smallest key in its connected component."""
    members, sets = _fingerprint_candidates(texts, candidates, width, store)
    buckets = _build_buckets(sets, threshold, store)
    star_edges = store(_find_star_edges(buckets, sets, threshold, store))
    clustered = buckets.join(broadcast_if_small(star_edges), "node", "left")
    clustered = store(clustered.withColumn("star", F.coalesce("star", "node")))
    tile_edges = _find_tile_edges(
        clustered, sets, threshold, block_shingles, store, spanning=True
    ).drop("similarity")
    components = connected_components(to_undirected_graph(tile_edges.union(star_edges)))
    labelled_sets = store(
        sets.join(components, "node", "left").select(
            "fingerprint", "first", F.coalesce("component", "node").alias("component")
        )
    )
    min_keys = store(
        labelled_sets.groupBy("component").agg(F.min("first").alias("first"))
    )
    return members.join(
        labelled_sets.drop("first").join(min_keys, "component"), "fingerprint"
    ).select(*KEY, "first")


def _fingerprint_candidates(
    texts: DataFrame, candidates: DataFrame, width: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate keys with their shingle set's ``fingerprint``, and the distinct shingle sets."""
    candidate_texts = texts.join(broadcast_if_small(candidates), "doc", "semi")
    set_col = map_column_chunks(
        partial(_shingle_and_fingerprint, width),
        F.col("text"),
        "fingerprint binary, shingles array<long>",
    )
    members = candidate_texts.select(*KEY, set_col.alias("set")).select(*KEY, "set.*")
    members = stored(members.where(F.size("shingles") > 0))
    sets = members.groupBy("fingerprint").agg(
        F.min(F.struct(*KEY)).alias("first"), F.any_value("shingles").alias("shingles")
    )
    sets_with_ids = sets.withColumns(
        {"node": F.monotonically_increasing_id(), "size": F.size("shingles")}
    )
    results = store(members.select(*KEY, "fingerprint").distinct()), store(
        sets_with_ids
    )
    discard(members)
    return results


def _build_buckets(sets: DataFrame, threshold: Fraction, store: Store) -> DataFrame:
    """Return each set's rarest signatures and its ``centrality``, excluding signatures unique to one set."""
    schema = "signature long, node long, place int"
    signatures = map_row_chunks(
        partial(_all_signatures, threshold), sets.select("shingles", "node"), schema
    )
    shared = stored(signatures.groupBy("signature").count().where(F.col("count") > 1))
    counts = (
        signatures.join(shared, "signature")
        .groupBy("node")
        .agg(F.collect_list(F.struct("place", "count")).alias("counts"))
    )
    # Keep sets that share no counted signature, since they may still share an empty (featureless) one.
    counts_or_empty = F.coalesce("counts", F.array()).alias("counts")
    sets_with_counts = sets.join(counts, "node", "left").select(
        "shingles", "node", counts_or_empty
    )
    schema = "signature long, node long, centrality double"
    buckets = store(
        map_row_chunks(partial(_rarest_signatures, threshold), sets_with_counts, schema)
    )
    discard(shared)
    return buckets


def _find_star_edges(
    buckets: DataFrame, sets: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Return an edge from each ``node`` to ``star``, the most central set in its buckets, if they are similar."""
    centres = buckets.groupBy("signature").agg(
        F.max_by("node", "centrality").alias("star"), F.max("centrality").alias("pull")
    )
    candidates = buckets.join(store(centres), "signature").where(
        F.col("node") != F.col("star")
    )
    best_centres = candidates.groupBy("node").agg(
        F.max_by("star", "pull").alias("star")
    )
    centre_sets = sets.select(
        F.col("node").alias("star"), F.col("shingles").alias("theirs")
    )
    overlap = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    pairs = best_centres.join(sets, "node").join(centre_sets, "star")
    is_match = is_similar(overlap, F.col("size") + F.size("theirs"), threshold)
    return pairs.where(is_match).select("node", "star")


def _find_tile_edges(
    buckets: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
    store: Store,
    spanning: bool,
) -> DataFrame:
    """Find edges between sets in the same bucket but different stars; if ``spanning``, enough to connect them.

    Buckets are grouped by their most central star (``home``) to avoid shuffling a set once per
    signature. Each group is split into blocks of external sets (``guests``) and blocks of that star's
    own members (``hosts``). A tile pairs an external block with another block.
    """
    bucket_stars = buckets.groupBy("signature").agg(
        F.max_by("star", "centrality").alias("home"),
        (F.min("star") < F.max("star")).alias("is_mixed"),
    )
    candidates = store(
        buckets.join(store(bucket_stars.where("is_mixed")), "signature")
        .groupBy("home", "node", "star")
        .agg(F.collect_list("signature").alias("signatures"))
        .join(sets.select("node", "size"), "node")
    )

    def n_shingles(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("size")).otherwise(0))

    def n_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(n_shingles(condition) / block_size), F.count_if(condition)
        )

    is_external = F.col("star") != F.col("home")
    node_hash = F.xxhash64("node")
    n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    balanced_size = F.sqrt(n_shingles(is_external) / n_partitions * F.sum("size"))
    block_size = F.least(
        F.greatest(balanced_size, F.lit(_MIN_BLOCK_SHINGLES)), F.lit(block_shingles)
    )
    counts = candidates.groupBy("home").agg(
        n_blocks(is_external).alias("guests"), n_blocks(~is_external).alias("hosts")
    )
    n_external = F.col("guests")
    n_internal = F.col("hosts")
    block = F.when(is_external, F.pmod(node_hash, n_external)).otherwise(
        n_external + F.pmod(node_hash, n_internal)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_external, n_external + n_internal).otherwise(n_external) - 1
    )
    tiles = (
        candidates.join(store(counts), "home")
        .join(sets.select("node", "shingles"), "node")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.array_remove(paired_blocks, F.col("block"))))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("home", "low", "high", "node", "star", "signatures", "shingles")
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        edges = _compare_tile(tile, threshold, spanning)
        if tile.nbytes > CHUNK_BYTES:
            release_unused_memory()
        return edges

    schema = "node long, neighbour long, similarity double"
    return tiles.groupBy("home", "low", "high").applyInArrow(find_edges, schema)


def _shingle_and_fingerprint(width: int, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, width)
    fingerprints = [
        xxhash.xxh3_128_digest(sets.row(row).tobytes()) for row in range(len(texts))
    ]
    return to_struct_array(
        fingerprint=pa.array(fingerprints), shingles=to_list_array(*sets)
    )


def _all_signatures(threshold: Fraction, sets: pa.RecordBatch) -> dict:
    signatures = Signatures(RaggedArray.of_lists(sets["shingles"]), threshold)
    non_empty = np.flatnonzero(signatures.weights)
    rows = signatures.owners[non_empty]
    offsets = np.searchsorted(signatures.owners, np.arange(len(sets)))
    nodes = sets["node"].take(rows)
    return {
        "signature": signatures.hashes[non_empty],
        "node": nodes,
        "place": non_empty - offsets[rows],
    }


def _rarest_signatures(threshold: Fraction, sets: pa.RecordBatch) -> dict:
    signatures = Signatures(RaggedArray.of_lists(sets["shingles"]), threshold)
    nodes = sets["node"].to_numpy()
    offsets = np.searchsorted(signatures.owners, np.arange(len(sets) + 1))
    shared = sets["counts"].flatten()
    row_starts = np.repeat(offsets[:-1], sets["counts"].value_lengths().to_numpy())
    log_counts = np.zeros(offsets[-1], np.int64)
    log_counts[row_starts + shared.field("place").to_numpy()] = 256 * np.log2(
        shared.field("count").to_numpy()
    )

    # Empty signatures carry no information about a set, so they are not counted and rank last.
    ranks = np.where(signatures.weights > 0, log_counts, MAX_RANK)
    selected = signatures.leading(ranks) & (ranks > 0)
    tie_break = mix64(nodes.view(np.uint64)) / 2.0**80
    centrality = RaggedArray(log_counts, offsets).sums() / np.diff(offsets) + tie_break
    rows = signatures.owners[selected]
    return {
        "signature": signatures.hashes[selected],
        "node": nodes[rows],
        "centrality": centrality[rows],
    }


def _compare_tile(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    # Sort external sets first, so the central star's members have no later rows to compare against.
    tile = tile.take(np.argsort(tile["star"].to_numpy() == tile["home"].to_numpy()))
    sets = RaggedArray.of_lists(tile["shingles"])
    signatures = RaggedArray.of_lists(tile["signatures"])
    edge_batches = [np.zeros((3, 0), np.int64)]
    for row, matches, overlaps in find_verified_edges(
        sets, signatures, tile["star"].to_numpy(), threshold, spanning
    ):
        edge_batches.append(np.stack((np.full_like(matches, row), matches, overlaps)))
    edges = np.concatenate(edge_batches, axis=1)
    nodes = tile["node"].to_numpy()[edges[:2]]
    union_sizes = sets.sizes[edges[:2]].sum(axis=0) - edges[2]
    return pa.table(
        {
            "node": nodes.max(axis=0),
            "neighbour": nodes.min(axis=0),
            "similarity": edges[2] / union_sizes,
        }
    )

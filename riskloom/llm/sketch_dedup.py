"""Near-duplicate document detection using SetSketch LSH banding with exact Jaccard verification.

1. *Sketching.* Compute each text's SetSketch registers in one pass. Documents with identical shingle
   sets collapse into one node.
2. *Banding.* Similar nodes match in several bands, so each can skip its largest buckets without losing
   candidates (prefix filtering). This limits the candidate pairs generated by widely quoted passages.
3. *Star edges.* Compare each node with the most central node in its buckets. This connects a cluster
   of near-duplicates of any size with one comparison per member.
4. *Remaining edges.* Compare nodes that are not linked to their bucket's centre with the other nodes
   in that bucket, in tiles of bounded size.

Each comparison estimates similarity from the sketches, then intersects the full sets only for pairs
that pass this filter. There are no false positives, barring 64-bit shingle hash collisions. Buckets
are never capped or sampled, and the false negative rate at the threshold is about one in a million.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    KEY,
    NULL_ID,
    broadcast_if_small,
    map_column_chunks,
    document_key,
    join_results,
    stored,
    sanitize_text,
)
from riskloom.llm.partenum import shingle_sets
from riskloom.llm.ragged import RaggedArray, to_struct_array
from riskloom.llm.set_sketch import REGISTER_TYPE, NUM_REGISTERS, Banding, sketch
from riskloom.operators.graph import to_undirected_graph, connected_components
from riskloom.operators.skew import look_up
from riskloom.workspace import Store, scratch_steps

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Minimum and maximum block size. A tile holds two blocks of texts and sketches, sized so every task gets a tile.
BLOCK_BYTES = (1 << 17, 1 << 22)

_SKETCH_BYTES = NUM_REGISTERS * REGISTER_TYPE.itemsize


def find_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    text: str = "text",
    doc_id: str = "doc_id",
    block_bytes: tuple[int, int] = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``kept`` (true if the two ids are equal).

    Texts are split on ASCII whitespace, and only A-Z are lowercased. Each document becomes a set of
    ``width``-word shingles, or a single shingle if it has fewer words. Documents are linked if their Jaccard
    similarity is at least ``threshold``, and ``component_id`` is the smallest id in the connected component.

    Null and blank texts are never linked. Links depend only on the text, so duplicate rows get the same
    result and sharing an id does not link rows. ``component_id`` is null if all ids in the component are.
    Other columns are ignored, and empty input gives empty output. Task memory scales with the longest text.
    """
    with scratch_steps(stored) as store:
        labelled = _assign_component_keys(
            docs, text, doc_id, _SketchComparator(threshold, width), block_bytes, store
        )
        component_id = F.coalesce(F.nullif(F.col("leader.doc"), F.lit(NULL_ID)), "id")
        return stored(
            labelled.select(
                F.col("id").alias(doc_id),
                F.col("size").alias("n_shingles"),
                component_id.cast(labelled.schema["id"].dataType).alias("component_id"),
                component_id.eqNullSafe(F.col("id")).alias("kept"),
            )
        )


def deduplicate(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_duplicate_groups`, with all columns.

    Ties are broken by text hash. Rows with the same id and text are reduced to one, even if the text is blank.
    """
    with scratch_steps(stored) as store:
        labelled = _assign_component_keys(
            docs, text, doc_id, _SketchComparator(threshold, width), BLOCK_BYTES, store
        )
        duplicate_keys = stored(
            labelled.where(F.struct(*KEY) != F.col("leader")).select(*KEY).distinct()
        )
        has_repeated_keys = (
            not labelled.groupBy(*KEY).count().where(F.col("count") > 1).isEmpty()
        )
    key = document_key(doc_id, sanitize_text(text))
    joined, match_col = join_results(
        docs, key, broadcast_if_small(duplicate_keys), once_each=has_repeated_keys
    )
    return joined.where(F.col(match_col).isNull()).drop(match_col)


class _SketchComparator:
    """Executor-side logic for sketching texts and comparing them in pairs or tiles."""

    def __init__(self, threshold: float, width: int):
        if width < 1:
            raise ValueError("width must be at least 1")
        self.banding = Banding.for_threshold(threshold)
        self._width = width

    def describe(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self._width)
        fingerprints = [
            xxhash.xxh3_128_digest(sets.row(row).tobytes()) for row in range(len(texts))
        ]
        sketches = RaggedArray(
            sketch(sets).view(np.uint8).ravel(),
            np.arange(len(texts) + 1) * _SKETCH_BYTES,
        )
        return to_struct_array(
            size=sets.sizes,
            fingerprint=pa.array(fingerprints),
            sketch=sketches.to_binaries(),
        )

    def link_pairs(self, pairs: pa.StructArray) -> pa.Array:
        text, sketches, size, other_text, other_sketches, other_size = pairs.flatten()
        sizes = size.to_numpy(), other_size.to_numpy()
        registers = _decode_registers(sketches), _decode_registers(other_sketches)
        candidates = np.flatnonzero(self.banding.are_candidates(*registers, *sizes))
        overlaps = np.zeros(len(pairs), np.int64)
        if len(candidates):
            left, right = (
                shingle_sets(texts.take(candidates), self._width)
                for texts in (text, other_text)
            )
            overlaps[candidates] = [
                len(np.intersect1d(left.row(i), right.row(i), True))
                for i in range(len(candidates))
            ]
        return pa.array(self.banding.is_reached(overlaps, *sizes))

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Compare probe rows (``asks``) with target rows (``answers``), skipping pairs already connected."""
        sets = shingle_sets(tile["text"].combine_chunks(), self._width)
        registers = _decode_registers(tile["sketch"])
        nodes, groups, is_target = (
            tile[name].to_numpy().copy() for name in ("node", "centre", "answers")
        )
        _, shingle_ids, counts = np.unique(
            sets.data, return_inverse=True, return_counts=True
        )
        shared = RaggedArray(shingle_ids, sets.bounds).where(counts[shingle_ids] > 1)
        sizes = sets.sizes
        shared_sizes = shared.sizes
        in_probe = np.zeros(len(counts), bool)
        edges = []
        for row in np.flatnonzero(tile["asks"].to_numpy()):
            is_target[row] = False
            can_match = self.banding.is_reached(
                np.minimum(shared_sizes, shared_sizes[row]), sizes, sizes[row]
            )
            if not len(
                candidates := np.flatnonzero(
                    is_target & can_match & (groups != groups[row])
                )
            ):
                continue
            sketch_args = (
                registers[row],
                registers[candidates],
                sizes[row],
                sizes[candidates],
            )
            candidates = candidates[self.banding.are_candidates(*sketch_args)]
            candidate_sets = shared.take(candidates)
            in_probe[shared.row(row)] = True
            overlaps = RaggedArray(
                in_probe[candidate_sets.data], candidate_sets.bounds
            ).sums()
            in_probe[shared.row(row)] = False
            candidates = candidates[
                self.banding.is_reached(overlaps, sizes[candidates], sizes[row])
            ]
            matched_groups, first_indices = np.unique(
                groups[candidates], return_index=True
            )
            groups[np.isin(groups, matched_groups)] = groups[row]
            edges += [(row, other) for other in candidates[first_indices]]
        endpoints = nodes[np.array(edges, np.int64).reshape(-1, 2)]
        return pa.table({"node": endpoints[:, 0], "partner": endpoints[:, 1]})


def _decode_registers(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        sketches.combine_chunks() if isinstance(sketches, pa.ChunkedArray) else sketches
    )
    return (
        RaggedArray.of_bytes(combined)
        .data.view(REGISTER_TYPE)
        .reshape(-1, NUM_REGISTERS)
    )


def _assign_component_keys(
    docs: DataFrame,
    text: str,
    doc_id: str,
    comparator: _SketchComparator,
    block_bytes: tuple[int, int],
    store: Store,
) -> DataFrame:
    """Return each row's ``id``, key, ``size`` and ``leader`` (its component's smallest key, null for singletons)."""
    clean_text = sanitize_text(text)
    texts = docs.select(
        F.col(doc_id).alias("id"),
        *document_key(doc_id, clean_text),
        clean_text.alias("text"),
    )
    signature = map_column_chunks(
        comparator.describe,
        F.col("text"),
        "size long, fingerprint binary, sketch binary",
    )
    sketched = store(
        texts.select("id", *KEY, signature.alias("set")).select("id", *KEY, "set.*")
    )
    nodes = store(
        sketched.where(F.col("size") > 0)
        .groupBy("fingerprint", "size")
        .agg(
            F.min(F.struct(*KEY)).alias("first"),
            F.count("*").alias("copies"),
            F.any_value("sketch").alias("sketch"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    bucketed = store(_assign_buckets(nodes, comparator.banding, store))
    candidates = store(
        nodes.join(bucketed, "node", "semi").select("first.*", "node", "sketch", "size")
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select(*KEY)), KEY, "semi"
    ).dropDuplicates(KEY)
    payloads = store(
        candidate_texts.join(candidates, KEY).select("node", "text", "sketch", "size")
    )

    star_edges = store(_find_star_edges(bucketed, payloads, comparator, store))
    stars = bucketed.join(star_edges, "node", "left").withColumn(
        "centre", F.coalesce("centre", "node")
    )
    tiles = _build_tiles(
        _assign_bucket_groups(store(stars), payloads, store),
        payloads,
        block_bytes,
        store,
    ).groupBy("tile")
    tile_edges = tiles.applyInArrow(
        lambda tile: comparator.link_tile(tile), "node long, partner long"
    )

    components = connected_components(to_undirected_graph(star_edges.union(tile_edges)))
    clustered = nodes.join(components, "node", "left").where(
        "component IS NOT NULL OR copies > 1"
    )
    clustered = store(
        clustered.select(
            "fingerprint", "first", F.coalesce("component", "node").alias("component")
        )
    )
    component_keys = store(
        clustered.groupBy("component").agg(F.min("first").alias("leader"))
    )
    representatives = store(
        clustered.join(component_keys, "component").select("fingerprint", "leader")
    )
    return sketched.join(representatives, "fingerprint", "left")


def _assign_buckets(nodes: DataFrame, banding: Banding, store: Store) -> DataFrame:
    """Return the LSH ``buckets`` and ``centrality`` of each node that shares enough bands to be a candidate.

    Uses prefix filtering, with bands sorted globally by frequency. The first matching band of a candidate
    pair is followed by ``matches - 1`` more in both nodes, so each node can drop that many trailing bands.
    """
    band_starts = F.explode(
        F.sequence(F.lit(1), F.lit(_SKETCH_BYTES), F.lit(banding.band_bytes))
    )
    bucket = F.xxhash64("start", F.substring("sketch", "start", banding.band_bytes))
    bands = nodes.withColumn("start", band_starts).select(
        "node", bucket.alias("bucket")
    )
    shared_buckets = store(bands.groupBy("bucket").count().where(F.col("count") > 1))
    sorted_bands = F.sort_array(F.collect_list(F.struct("count", "bucket"))).alias(
        "bands"
    )
    prefixes = (
        bands.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(sorted_bands)
        .where(F.size("bands") >= banding.matches)
        .withColumn("bands", F.slice("bands", 1, F.size("bands") - banding.matches + 1))
    )
    # A group's original document is in more of its large buckets than any copy. Ties are broken by hash.
    log_size_sum = F.aggregate(
        "bands.count", F.lit(0.0), lambda acc, count: acc + F.log2(count)
    )
    centrality = F.shiftleft(F.floor(64 * log_size_sum), 40) + F.shiftrightunsigned(
        F.xxhash64("node"), 24
    )
    return prefixes.select(
        "node", centrality.alias("centrality"), F.col("bands.bucket").alias("buckets")
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _find_star_edges(
    nodes: DataFrame, payloads: DataFrame, comparator: _SketchComparator, store: Store
) -> DataFrame:
    """Link each ``node`` to the most central node in its buckets (``centre``) if the two are similar."""
    members = _explode_buckets(nodes)
    centres = members.groupBy("bucket").agg(
        F.max_by("node", "centrality").alias("centre"),
        F.max("centrality").alias("pull"),
    )
    candidate_centres = members.join(store(centres), "bucket")
    best_centres = candidate_centres.groupBy("node").agg(
        F.max_by("centre", "pull").alias("centre")
    )
    member_payloads = store(
        best_centres.where(F.col("node") != F.col("centre")).join(payloads, "node")
    )
    centre_payloads = payloads.select(
        F.col("node").alias("centre"), F.struct("*").alias("other")
    )
    pairs = look_up(
        member_payloads, centre_payloads, "centre", "inner", spread_by="node"
    )
    fields = ("text", "sketch", "size")
    pair = F.struct(
        *fields, *(F.col("other")[field].alias(f"other_{field}") for field in fields)
    )
    return pairs.where(
        map_column_chunks(comparator.link_pairs, pair, "boolean")
    ).select("node", "centre")


def _assign_bucket_groups(
    stars: DataFrame, payloads: DataFrame, store: Store
) -> DataFrame:
    """Return the nodes of multi-group buckets, once per ``home`` (the group of the bucket's most central node)."""
    members = _explode_buckets(stars)
    bucket_groups = members.groupBy("bucket").agg(
        F.max_by("centre", "centrality").alias("home"),
        (F.min("centre") < F.max("centre")).alias("is_mixed"),
    )
    mixed_buckets = store(bucket_groups.where("is_mixed"))
    assignments = (
        members.join(mixed_buckets, "bucket")
        .select("home", "node", "centre")
        .distinct()
    )
    payload_sizes = payloads.select(
        "node", (F.octet_length("text") + _SKETCH_BYTES).alias("bytes")
    )
    return store(
        assignments.join(payload_sizes, "node").withColumn(
            "is_stray", F.col("centre") != F.col("home")
        )
    )


def _build_tiles(
    assignments: DataFrame,
    payloads: DataFrame,
    block_bytes: tuple[int, int],
    store: Store,
) -> DataFrame:
    """Split each ``home`` into blocks, unmatched first, and pair each unmatched block with every later block.

    Unmatched nodes (``is_stray``) are those outside the ``home`` group. Unmatched nodes in the same block
    are compared with each other in the tile that pairs their block with the first matched block.
    """
    is_unmatched = F.col("is_stray")
    n_unmatched = F.col("strays")
    n_matched = F.col("residents")
    num_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    unmatched_bytes = F.sum(F.when(is_unmatched, F.col("bytes")))
    total_bytes = F.sum("bytes")
    target_size = F.sqrt(unmatched_bytes / num_partitions * total_bytes)
    block_size = F.least(
        F.greatest(target_size, F.lit(block_bytes[0])), F.lit(block_bytes[1])
    )

    def count_blocks(size: Column, condition: Column) -> Column:
        return F.least(F.ceil(size / block_size), F.count_if(condition))

    block_counts = assignments.groupBy("home").agg(
        count_blocks(unmatched_bytes, is_unmatched).alias("strays"),
        count_blocks(total_bytes - unmatched_bytes, ~is_unmatched).alias("residents"),
    )
    hash_mod = partial(F.pmod, F.xxhash64("node"))
    block = F.col("block")
    other_block = F.col("partner")
    other_blocks = F.sequence(
        F.lit(0),
        F.when(is_unmatched, n_unmatched + n_matched).otherwise(n_unmatched) - 1,
    )
    return (
        assignments.join(store(block_counts), "home")
        .join(payloads, "node")
        .withColumn(
            "block",
            F.when(is_unmatched, hash_mod(n_unmatched)).otherwise(
                n_unmatched + hash_mod(n_matched)
            ),
        )
        .withColumn("partner", F.explode(F.array_remove(other_blocks, block)))
        .select(
            F.concat_ws(
                "/", "home", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            "node",
            "centre",
            "text",
            "sketch",
            (block < other_block).alias("asks"),
            ((block > other_block) | (other_block == n_unmatched)).alias("answers"),
        )
    )

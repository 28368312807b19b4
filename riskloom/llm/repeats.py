"""Exact substring deduplication using longest-previous-factor arrays.

A *window* is a substring of ``min_length`` bytes. Building one suffix array for the whole corpus would
shuffle many times the corpus size, so suffixes are sharded by content:

1. A window's *anchor* is its minimizer, the smallest hash of its byte n-grams, so equal windows have
   equal anchors. Consecutive windows with the same anchor form a *segment*. Only segment hashes are
   shuffled.
2. A segment whose anchor occurs only once contains no repeat. Identical segments are deduplicated to
   their first occurrence, so a passage that appears in a third of all documents is sorted once.
3. The remaining segments are fetched and partitioned by anchor. Each shard gets a suffix array, whose
   previous and next smaller values give every suffix its longest earlier match.

A skewed anchor has more distinct segments than a shard should hold, e.g. at the edges of a common
passage. Its segments are split again using longer n-grams, which cover more bytes of each window,
and go through steps 2 and 3 again. Splitting stops once an n-gram is as long as a window.
Nothing is sampled or capped. Strings are treated as identical if 128 hash bits match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    KEY,
    map_column_chunks,
    document_key,
    join_results,
    map_row_chunks,
    stored,
    with_struct_fields,
)
from riskloom.llm.ragged import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sizes_to_offsets,
    covered,
    sliding_uint64,
    slice_by_size,
    ranges,
    to_struct_array,
)
from riskloom.llm.suffix_arrays import longest_previous_factors
from riskloom.workspace import Store, discard, scratch_steps

MIN_LENGTH = 200

# Each suffix array covers fewer than twice this many segments.
SEGMENTS_PER_SHARD = 512

# Windows per batch when computing anchors, sized to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15

# Each re-split reduces the number of candidate n-grams per window by this factor.
_NARROWING = 6

_LOCATION_COLUMNS = [*KEY, "start", "end"]
_LOCATION_SCHEMA = "doc long, digest long, start int, end int"
_SPAN_SCHEMA = f"{_LOCATION_SCHEMA}, is_later boolean"

# `uses` is 2 if the anchor recurs within the segment, since the segment may then match itself.
_SEGMENT_SCHEMA = f"{_LOCATION_SCHEMA}, anchor long, content long, uses byte"
_REMOVAL_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    keep_first: bool = True,
    text: str = "text",
    doc_id: str = "doc_id",
    shard_pieces: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_length`` bytes that also occurs earlier.

    Documents are ordered by id, nulls last. If ``keep_first`` is false, the first occurrence is removed
    too. Matches may overlap or fall within one document, but never cross document boundaries, and are
    all computed on the original input. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (byte offsets,
    end exclusive), ``kept_bytes`` and ``kept_text``, in which a partially removed character is U+FFFD.

    All input rows are returned. Null text is treated as empty, and empty input gives empty output.
    Different texts with the same id are ordered by a hash. Rows with the same id and text are duplicates
    of each other, but neither counts as earlier. A task needs memory for a few times its longest text.
    Other columns are preserved unless their name collides with an output column.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    text_bytes = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    key = document_key(doc_id, text_bytes)
    with scratch_steps(stored) as store:
        repeats = _find_repeated_spans(
            docs.select(text_bytes.alias("text"), *key), min_length, shard_pieces, store
        )
        to_remove = repeats.where("is_later") if keep_first else repeats
        spans = stored(
            to_remove.groupBy(*KEY).agg(
                F.collect_set(F.struct("start", "end")).alias("spans")
            )
        )
    joined, result_col = join_results(docs, key, spans)
    doc_spans = F.coalesce(F.col(result_col)["spans"], F.array()).alias("spans")
    removal_result = map_column_chunks(
        _remove_spans, F.struct(text_bytes.alias("text"), doc_spans), _REMOVAL_SCHEMA
    )
    kept_text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return (
        with_struct_fields(joined, removal_result)
        .drop(result_col)
        .withColumn("kept_text", kept_text)
    )


def _find_repeated_spans(
    texts: DataFrame, min_length: int, shard_pieces: int, store: Store
) -> DataFrame:
    """Return overlapping spans covering all repeated windows; ``is_later`` is false for a match's source."""
    # Start with n-grams just long enough that chance matches are rare.
    width = max(8, 1 << (min_length // 3).bit_length() - 1)
    full_texts = texts.withColumn("start", F.lit(0))
    segments = map_row_chunks(
        partial(_split_segments, min_length, width), full_texts, _SEGMENT_SCHEMA
    )
    spans, candidates = _deduplicate_segments(segments, store)
    segment_info = F.struct("start", "end", "anchor", "total")
    segments_by_doc = candidates.groupBy(*KEY).agg(
        F.collect_list(segment_info).alias("pieces")
    )
    candidate_docs = (
        texts.join(segments_by_doc, KEY)
        .dropDuplicates(KEY)
        .select("text", *KEY, "pieces")
    )
    candidates = map_row_chunks(
        _extract_segment_texts,
        candidate_docs,
        f"text binary, {_LOCATION_SCHEMA}, anchor long, total long",
    )

    match = partial(_match_shards, min_length, shard_pieces)
    while True:
        candidates = store(candidates)
        is_skewed = (F.col("total") > shard_pieces) & F.lit(width < min_length)
        shards = (
            candidates.where(~is_skewed)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        spans = spans.unionByName(store(shards.mapInArrow(match, _SPAN_SCHEMA)))
        skewed = candidates.where(is_skewed).select("text", *_LOCATION_COLUMNS)
        if skewed.isEmpty():
            return spans
        width = min_length - (min_length - width) // _NARROWING
        segments = map_row_chunks(
            partial(_split_segments, min_length, width),
            skewed,
            f"text binary, {_SEGMENT_SCHEMA}",
        )
        duplicate_spans, candidates = _deduplicate_segments(segments, store, "text")
        spans = spans.unionByName(duplicate_spans)


def _deduplicate_segments(
    segments: DataFrame, store: Store, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicated segments, and the first occurrence of each segment that may match another.

    First occurrences include ``extra_cols`` and ``total``, the uses of their anchor across distinct segments.
    """
    segments = stored(segments)
    repeated_anchors = stored(_find_repeated_anchors(segments))
    candidates = store(segments.join(repeated_anchors, "anchor", "semi"))
    discard(segments, repeated_anchors)
    location = F.struct(*_LOCATION_COLUMNS)
    dedup_key = ["anchor", "content", "uses"]
    groups = candidates.groupBy(*dedup_key, *extra_cols).agg(
        F.count("*").alias("copies"), F.min(location).alias("first")
    )
    groups = store(groups)
    duplicates = candidates.join(groups.where(F.col("copies") > 1), dedup_key)
    is_later = (location != F.col("first")).alias("is_later")
    first_occurrences = groups.join(store(_find_repeated_anchors(groups)), "anchor")
    return duplicates.select(*_LOCATION_COLUMNS, is_later), first_occurrences.select(
        *extra_cols, "first.*", "anchor", "total"
    )


def _find_repeated_anchors(segments: DataFrame) -> DataFrame:
    return (
        segments.groupBy("anchor")
        .agg(F.sum("uses").alias("total"))
        .where(F.col("total") > 1)
    )


def _split_segments(min_length: int, width: int, docs: pa.RecordBatch) -> dict:
    """Split texts into segments. The input ``start`` column is each text's offset within its document."""
    texts = RaggedArray.of_bytes(docs["text"])
    changes, anchors, anchor_hits = _find_anchor_changes(texts.data, min_length, width)
    window_ends = np.maximum(texts.bounds[1:] - min_length + 1, texts.bounds[:-1])
    split_points = np.union1d(changes, np.concatenate((texts.bounds, window_ends)))
    in_bounds = split_points[:-1] < window_ends[texts.row_at(split_points[:-1])]
    run_starts = split_points[:-1][in_bounds]
    ends = split_points[1:][in_bounds]

    # The anchor never changes in periodic text, so split long runs as well.
    n_parts = -((run_starts - ends) // min_length)
    starts = np.repeat(run_starts, n_parts) + ranges(0, n_parts) * min_length
    ends = np.minimum(starts + min_length, np.repeat(ends, n_parts)) + min_length - 1
    segment_texts = _slice_bytes(texts.data, starts, ends)
    anchor_recurs = np.searchsorted(anchor_hits, starts + 1) < np.searchsorted(
        anchor_hits, ends - min_length + 1
    )
    return {
        **_to_document_locations(docs, texts, starts, ends),
        "text": pa.array(segment_texts, pa.binary()),
        "anchor": anchors[np.searchsorted(changes, starts, "right") - 1].view(np.int64),
        "content": np.frombuffer(
            b"".join(map(xxhash.xxh3_64_digest, segment_texts)), np.int64
        ),
        "uses": 1 + anchor_recurs,
    }


def _find_anchor_changes(
    data: np.ndarray, min_length: int, width: int
) -> Iterator[np.ndarray]:
    """Return the offsets where the anchor changes, the new anchors, and the offsets of windows ending in their anchor."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    prev_anchor = None
    for offset in range(0, len(data) - min_length + 1, _WINDOW_BATCH_SIZE):
        min_hashes, last_hashes = _window_hashes(
            data[offset : offset + _WINDOW_BATCH_SIZE + min_length - 1],
            min_length,
            width,
        )
        changes = np.flatnonzero(
            np.append(min_hashes[0] != prev_anchor, min_hashes[1:] != min_hashes[:-1])
        )
        results.append(
            (
                offset + changes,
                min_hashes[changes],
                offset + np.flatnonzero(min_hashes == last_hashes),
            )
        )
        prev_anchor = min_hashes[-1]
    return map(np.concatenate, zip(*results))


def _window_hashes(
    data: np.ndarray, min_length: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and the last hash of the ``width``-byte n-grams in each window."""
    hashes = sliding_uint64(data)[:-7] * GOLDEN_RATIO_64
    n_hashed = 8
    while step := min(n_hashed, width - n_hashed):
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 29)) * GOLDEN_RATIO_64 + hashes[
            step:
        ]
        n_hashed += step
    min_hashes = hashes
    n_compared = 1
    ngrams_per_window = min_length - width + 1
    while step := min(n_compared, ngrams_per_window - n_compared):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_compared += step
    return min_hashes, hashes[ngrams_per_window - 1 :]


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return list(
        map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))
    )


def _extract_segment_texts(docs: pa.RecordBatch) -> dict:
    texts = RaggedArray.of_bytes(docs["text"])
    segments = docs["pieces"].flatten()
    rows, starts, ends = _to_buffer_ranges(texts, docs["pieces"])
    return {
        "text": pa.array(_slice_bytes(texts.data, starts, ends), pa.binary()),
        **{name: docs[name].take(rows) for name in KEY},
        **{field.name: segments.field(field.name) for field in segments.type},
    }


def _match_shards(
    min_length: int, shard_pieces: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _shard_by_anchor(batches, shard_pieces):
        shard = shard.sort_by([(name, "ascending") for name in _LOCATION_COLUMNS])
        texts = RaggedArray.of_bytes(shard["text"])
        repeat_starts, source_starts, lengths = longest_previous_factors(
            texts, min_length
        )
        for starts, is_later in ((repeat_starts, True), (source_starts, False)):
            runs = texts.runs(covered(len(texts.data), starts, starts + lengths))
            locations = _to_document_locations(shard, texts, runs.starts, runs.ends)
            yield pa.record_batch(
                {**locations, "is_later": np.full(len(runs.starts), is_later)}
            )


def _shard_by_anchor(
    batches: Iterator[pa.RecordBatch], shard_pieces: int
) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by anchor into shards, keeping each anchor within a single shard."""
    pending = []
    for batch in batches:
        segments = pa.concat_batches([*pending, batch])
        counts = np.unique(segments["anchor"].to_numpy(), return_counts=True)[1]
        bounds = sizes_to_offsets(counts)
        shards = [
            segments[bounds[part.start] : bounds[part.stop]]
            for part in slice_by_size(counts, shard_pieces)
        ]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _to_document_locations(
    segments: pa.RecordBatch, texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert ranges in the segments' buffer to document keys and document-relative offsets."""
    rows = texts.row_at(starts)
    shift = segments["start"].to_numpy()[rows] - texts.bounds[rows]
    keys = {name: segments[name].take(rows) for name in KEY}
    return {
        **keys,
        "start": (starts + shift).astype(np.int32),
        "end": (ends + shift).astype(np.int32),
    }


def _to_buffer_ranges(
    texts: RaggedArray, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-text span lists into row indices and start and end offsets in the buffer."""
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        spans.flatten().field(name).to_numpy() + texts.bounds[rows]
        for name in ("start", "end")
    )
    return rows, starts, ends


def _remove_spans(docs: pa.StructArray) -> pa.Array:
    texts = RaggedArray.of_bytes(docs.field("text"))
    _, starts, ends = _to_buffer_ranges(texts, docs.field("spans"))
    is_removed = covered(len(texts.data), starts, ends)
    runs = texts.runs(is_removed)
    n_removed = RaggedArray(runs.ends - runs.starts, runs.bounds).sums()
    return to_struct_array(
        n_bytes=texts.sizes,
        n_removed=n_removed,
        removed_spans=texts.spans(is_removed),
        kept_bytes=RaggedArray(
            texts.data[~is_removed], sizes_to_offsets(texts.sizes - n_removed)
        ).to_binaries(),
    )

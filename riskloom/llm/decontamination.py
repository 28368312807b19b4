"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and looks up
every benchmark suffix by binary search. Hits for consecutive suffixes are merged into exact matches
of any length. The corpus is scanned once per benchmark block and is never rewritten.

Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    ROW_BYTES,
    map_column_chunks,
    stored,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)
from riskloom.llm.ragged import (
    RaggedArray,
    sizes_to_offsets,
    covered,
    to_list_array,
    slice_by_size,
    ranges,
    to_struct_array,
)
from riskloom.llm.suffix_arrays import SuffixArray
from riskloom.workspace import scratch_steps

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20

# Maximum amount of benchmark text to broadcast at once. Each extra block costs another corpus scan.
BLOCK_BYTES = 8 << 20

# Translation table that lowercases word bytes and maps all other bytes to zero.
_WORD_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

_FINDINGS_SCHEMA = (
    "n_words long, hit_spans array<struct<start: long, end: long>>, "
    "matches array<struct<item_id: string, n_words: long, doc_word: long, item_word: long>>"
)
_ARRAY_FIELDS = ("hit_spans", "matches")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a DataFrame of ``item_id`` and ``text``.

    A match is ``window`` or more consecutive words of an item, or all words of a shorter item.
    Positions are zero-based word offsets. The added columns are:

    - ``n_words``: the document's word count
    - ``n_hit``: the number of words covered by any match
    - ``contaminated``: whether the document has any match
    - ``matches``: the longest match for each matching item, with its ``n_words``, ``doc_word`` and
      ``item_word``, sorted by ``item_id`` (as a string). Ties go to the earliest match.

    Null and empty texts have no words, in either input. Rows are evaluated independently, so duplicate
    rows get identical results. Items with a shared or null id are matched separately; duplicate items
    count once. An empty benchmark produces no matches, and an empty corpus produces no rows. Input
    columns are preserved unless an output column has the same name.
    """
    annotated_df, findings_col = _with_findings(
        docs, benchmark, window, text_col, block_bytes
    )
    findings = F.col(findings_col)
    results = F.struct(
        findings["n_words"].alias("n_words"),
        _count_covered_words(findings["hit_spans"]).alias("n_hit"),
        (F.size(findings["matches"]) > 0).alias("contaminated"),
        F.sort_array(findings["matches"]).alias("matches"),
    )
    return with_struct_fields(annotated_df, results).drop(findings_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, leaving the rest unchanged."""
    annotated_df, findings_col = _with_findings(
        docs, benchmark, window, text_col, BLOCK_BYTES
    )
    return annotated_df.where(F.size(F.col(findings_col)["matches"]) == 0).drop(
        findings_col
    )


def find_longest_matches(findings_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return each leaked item's ``n_documents`` and longest match from :func:`find_contamination` output.

    Ties go to the smallest document id.
    """
    matches_df = findings_df.select(F.col(id_col).alias("doc_id"), "matches").select(
        "doc_id", F.inline("matches")
    )
    sort_key = F.struct(
        (-F.col("n_words")).alias("order"), "n_words", "doc_id", "doc_word", "item_word"
    )
    per_item_df = matches_df.groupBy("item_id").agg(
        F.count("*").alias("n_documents"), F.min(sort_key).alias("best")
    )
    return per_item_df.select("item_id", "n_documents", "best.*").drop("order")


class _BenchmarkBlock(NamedTuple):
    """A block of benchmark items, with words encoded as one-based indices into ``vocabulary``."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: RaggedArray


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, window: int, text_col: str, block_bytes: int
) -> tuple[DataFrame, str]:
    """Add a ``_FINDINGS_SCHEMA`` struct column to ``docs``, and return the DataFrame and the column name."""
    if window < 1:
        raise ValueError("window must be at least 1")
    findings_col = unique_column_name(docs)
    extra_col = unique_column_name(docs, "_addition")
    first_block, *remaining_blocks = _split_benchmark(benchmark, block_bytes)
    annotated_df = docs.withColumn(
        findings_col, _findings_column(first_block, window, text_col)
    )
    if not remaining_blocks:
        return annotated_df, findings_col
    extra_df = _search_remaining_blocks(
        docs, remaining_blocks, window, text_col
    ).select(F.struct("*").alias(extra_col))
    merged = F.col(findings_col)
    extra = F.col(extra_col)
    for field in _ARRAY_FIELDS:
        merged = merged.withField(
            field,
            F.concat(F.col(findings_col)[field], F.coalesce(extra[field], F.array())),
        )
    joined_df = annotated_df.join(
        extra_df, _digest(text_col) == extra["digest"], "left"
    )
    return joined_df.withColumn(findings_col, merged).drop(extra_col), findings_col


def _search_remaining_blocks(
    docs: DataFrame, blocks: list[DataFrame], window: int, text_col: str
) -> DataFrame:
    """Return findings keyed by text ``digest``. Each block scans the corpus but materializes only its hits."""

    def find_hits(block: DataFrame) -> DataFrame:
        df = docs.select(
            _digest(text_col).alias("digest"),
            _findings_column(block, window, text_col).alias("found"),
        )
        return (
            df.select("digest", "found.*")
            .where(F.size("matches") > 0)
            .dropDuplicates(["digest"])
        )

    with scratch_steps(stored) as store:
        hits_df = reduce(DataFrame.union, (store(find_hits(block)) for block in blocks))
        aggregations = (
            F.flatten(F.collect_list(field)).alias(field) for field in _ARRAY_FIELDS
        )
        return stored(hits_df.groupBy("digest").agg(*aggregations))


def _digest(text_col: str) -> Column:
    return F.sha2(sanitize_text(text_col), 256)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition distinct items into blocks of at most ``block_bytes``, not counting a block's largest item."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    item_bytes, n_blocks = F.octet_length("text") + ROW_BYTES, 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        sizes_df = items_df.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        largest_block_bytes = sizes_df.agg(F.max("bytes")).first()[0] or 0
        if largest_block_bytes <= block_bytes:
            return [items_df.where(block_id == i) for i in range(n_blocks)]
        n_blocks = math.ceil(n_blocks * largest_block_bytes / block_bytes)


def _findings_column(block: DataFrame, window: int, text_col: str) -> Column:
    table = block.toArrow()
    words, offsets = _split_words(table["text"].combine_chunks())
    vocabulary = words.unique()
    items = _BenchmarkBlock(
        table["item_id"].combine_chunks(),
        vocabulary,
        _symbols(words, offsets, vocabulary),
    )
    broadcast_block = block.sparkSession.sparkContext.broadcast(
        (items.ids, items.vocabulary, *items.symbols)
    )

    def search(shard: pa.Array) -> pa.Array:
        ids, block_vocabulary, *symbols = broadcast_block.value
        return _search_shard(
            shard, _BenchmarkBlock(ids, block_vocabulary, RaggedArray(*symbols)), window
        )

    return map_column_chunks(
        search, sanitize_text(text_col), _FINDINGS_SCHEMA, SHARD_BYTES
    )


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        start, end = (
            F.greatest(acc["reach"], span[field]) for field in ("start", "end")
        )
        return F.struct((acc["words"] + end - start).alias("words"), end.alias("reach"))

    initial_value = F.struct(
        *(F.lit(0).cast("long").alias(field) for field in ("words", "reach"))
    )
    return F.aggregate(F.sort_array(spans), initial_value, merge_span)["words"]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, and return the words with each text's offset into them."""
    normalized = RaggedArray.of_bytes(texts).translate(_WORD_BYTE_TABLE)
    in_word = normalized.data != 0
    starts, ends, offsets = normalized.runs(in_word)
    return (
        RaggedArray(
            normalized.data[in_word], sizes_to_offsets(ends - starts)
        ).to_binaries(),
        offsets,
    )


def _symbols(words: pa.Array, offsets: np.ndarray, vocabulary: pa.Array) -> RaggedArray:
    """Encode words as integer ids. Zero marks out-of-vocabulary words and terminates each text."""
    word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1
    return RaggedArray(
        np.insert(word_ids, offsets[1:], 0), offsets + np.arange(len(offsets))
    )


def _search_shard(texts: pa.Array, items: _BenchmarkBlock, window: int) -> pa.Array:
    shard = _symbols(*_split_words(texts), items.vocabulary)
    match_ends = np.zeros(len(shard.data), np.int64)
    longest_matches = [np.zeros((5, 0), np.int64)]
    for item, starts, item_starts, lengths in _find_maximal_matches(
        shard, items, window
    ):
        np.maximum.at(match_ends, starts, starts + lengths)
        doc_indices = shard.row_at(starts)
        order = np.lexsort((item_starts, starts, -lengths, doc_indices))
        best = order[np.diff(doc_indices[order], prepend=-1) > 0]
        offsets = (
            starts - shard.bounds[doc_indices],
            item_starts - items.symbols.bounds[item],
        )
        longest_matches.append(
            np.stack((doc_indices, np.full_like(doc_indices, item), lengths, *offsets))[
                :, best
            ]
        )
    matches = np.concatenate(longest_matches, axis=1)
    doc_indices, item_indices, lengths, doc_offsets, item_offsets = matches[
        :, np.argsort(matches[0])
    ]
    item_ids = items.ids.take(item_indices)
    match_starts = np.flatnonzero(match_ends)
    match_structs = to_struct_array(
        item_id=item_ids, n_words=lengths, doc_word=doc_offsets, item_word=item_offsets
    )
    return to_struct_array(
        n_words=shard.sizes - 1,
        hit_spans=shard.spans(
            covered(len(match_ends), match_starts, match_ends[match_starts])
        ),
        matches=to_list_array(
            match_structs, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        ),
    )


def _find_maximal_matches(
    shard: RaggedArray, items: _BenchmarkBlock, window: int
) -> Iterator[tuple]:
    """Yield each matching item's index, match starts in the shard and the benchmark, and match lengths."""
    index = SuffixArray(shard.data, len(items.vocabulary), window)
    benchmark = items.symbols
    for item, width, suffixes, low, counts in _find_matching_suffixes(
        index, benchmark, window
    ):
        first_windows, last_windows = [], []
        for chunk in slice_by_size(counts, len(shard.data)):
            pairs = np.stack(
                (
                    index.positions[ranges(low[chunk], counts[chunk])],
                    np.repeat(suffixes[chunk], counts[chunk]),
                )
            )
            for ends, step in ((first_windows, -1), (last_windows, width)):
                adjacent_ids = benchmark.data[pairs[1] + step]
                ends.append(
                    pairs[
                        :,
                        (adjacent_ids == 0)
                        | (adjacent_ids != shard.data[pairs[0] + step]),
                    ]
                )
        # For a given alignment of the two texts, the first and last windows of matches alternate.
        first, last = (
            _sort_by_alignment(np.concatenate(ends, axis=1))
            for ends in (first_windows, last_windows)
        )
        yield item, first[0], first[1], last[0] - first[0] + width


def _find_matching_suffixes(
    index: SuffixArray, benchmark: RaggedArray, window: int
) -> Iterator[tuple]:
    """Yield each matching item's index, window width, and matched suffixes with their suffix array ranges."""
    n_words = benchmark.sizes - 1
    widths = np.minimum(n_words, window)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    windows = sliding_window_view(
        np.append(benchmark.data, np.zeros(window, benchmark.data.dtype)), window
    )
    for chunk in slice_by_size(counts, SHARD_BYTES // (4 * window)):
        suffixes = ranges(benchmark.bounds[chunk], counts[chunk])
        item_indices = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        low, high = index.find(
            windows[suffixes] * (np.arange(window) < widths[item_indices, None])
        )
        hits = np.flatnonzero(low < high)
        for item_hits in np.split(
            hits, np.flatnonzero(np.diff(item_indices[hits], prepend=-1))
        )[1:]:
            item = item_indices[item_hits[0]]
            yield item, widths[item], suffixes[item_hits], low[item_hits], high[
                item_hits
            ] - low[item_hits]


def _sort_by_alignment(pairs: np.ndarray) -> np.ndarray:
    return pairs[:, np.lexsort((pairs[0], pairs[0] - pairs[1]))]

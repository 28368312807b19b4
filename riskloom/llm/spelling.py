"""Group spelling variants in a corpus using reduced-alphabet neighbourhood generation.

Based on Boytsov, "Indexing Methods for Approximate Dictionary Searching", 2011. Enumerating all strings
within one edit of a word takes two strings per position and alphabet letter, so letters are first hashed
to a small alphabet. One edit to a word is at most one edit to its reduced form. The full neighbourhood
of each reduced word is joined with the reduced vocabulary, and the resulting candidate pairs are
verified on their original spelling.

Many words can have the same reduced form. These oversized buckets are never collected or expanded into
pairs. Their words are deferred to another pass, with a different hash and about twice as many symbols.
"""

from __future__ import annotations

from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import map_column_chunks, map_row_chunks, stored, sanitize_text
from riskloom.llm.ragged import GOLDEN_RATIO_64, RaggedArray, ranges
from riskloom.operators.skew import look_up
from riskloom.workspace import Store, scratch_steps

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT = 7, 2

# A word is a variant of a neighbour that is at least this many times as frequent.
DOMINANCE_RATIO = 10

NUM_SYMBOLS = 8

# A bucket is oversized if more than this many words share its reduced form.
MAX_BUCKET_WORDS = 64

# A fixed-size 8 MiB bitmap filters out most neighbours absent from the reduced vocabulary before the shuffle.
_BITMAP_BITS = 26

# Spark's edit distance takes quadratic time, so longer words are first trimmed to the part that differs.
_LONG_WORD_BYTES = 256

_NEIGHBOUR_BATCH_SIZE = 1 << 17
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def extract_words(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    letters: str = LETTERS,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return the id and ``word`` for each maximal run of at least ``min_length`` ``letters``, lowercasing A-Z.

    Texts are never truncated. Null and empty texts yield no words, duplicate rows yield duplicate words,
    and other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        sanitize_text(text), F.lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    token = F.col("run")
    # `lower` is many times faster than `translate`, but would also change non-ASCII letters.
    lowercased = F.when(
        F.octet_length(token) == F.length(token), F.lower(token)
    ).otherwise(F.translate(token, ascii_uppercase, ascii_lowercase))
    exploded = docs.select(F.col(doc_id).alias("id"), F.explode(tokens).alias("run"))
    return exploded.select(F.col("id").alias(doc_id), lowercased.alias("word"))


def vocabulary(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` with at least ``min_length`` code points and a count ``n`` of at least ``min_count``."""
    counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.where(F.col("n") >= min_count)


def find_similar_words(
    words: DataFrame, symbols: int = NUM_SYMBOLS, bucket_words: int = MAX_BUCKET_WORDS
) -> DataFrame:
    """Return ``word``, ``n``, ``near`` and ``near_n`` for all pairs one edit apart. See :func:`group_variants`."""
    with scratch_steps(stored) as store:
        return stored(
            _find_similar_pairs(
                store(_sum_word_counts(words)), symbols, bucket_words, store
            )
        )


def group_variants(
    words: DataFrame,
    dominance: int = DOMINANCE_RATIO,
    symbols: int = NUM_SYMBOLS,
    bucket_words: int = MAX_BUCKET_WORDS,
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each ``word`` in a :func:`vocabulary`.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. ``form`` is
    the word's most frequent neighbour (the smallest on ties) if that is at least ``dominance`` times as
    frequent as the word, and null otherwise. ``root`` is the end of the chain of forms and identifies the group.

    Counts of duplicate words are summed. Rows without a word or a positive count are dropped, other
    columns are ignored, and empty input gives empty output. Cost is linear in word length.
    ``symbols`` and ``bucket_words`` affect only performance: every pair of neighbours is always found.
    """
    if dominance < 2:
        raise ValueError(
            "dominance must be at least 2, so that forms cannot go in circles"
        )
    is_dominant = F.call_function("div", F.col("near_n"), F.lit(dominance)) >= F.col(
        "n"
    )
    best = F.min(
        F.when(is_dominant, F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    )
    with scratch_steps(stored) as store:
        words = store(_sum_word_counts(words))
        forms = store(
            _find_similar_pairs(words, symbols, bucket_words, store)
            .groupBy("word")
            .agg(
                F.count("*").alias("n_near"),
                best["near"].alias("form"),
                (-best["minus_n"]).alias("form_n"),
            )
        )
        grouped = words.join(forms, "word", "left").join(
            _resolve_roots(forms, store), "word", "left"
        )
        filled = grouped.withColumn("root", F.coalesce("root", "word")).fillna(
            {"n_near": 0}
        )
        return stored(filled.select("word", "form", "root", "n", "n_near", "form_n"))


def _sum_word_counts(words: DataFrame) -> DataFrame:
    valid_words = words.where(F.col("word").isNotNull() & (F.col("n") > 0))
    return valid_words.groupBy(sanitize_text("word").alias("word")).agg(
        F.sum("n").alias("n")
    )


def _find_similar_pairs(
    words: DataFrame, symbols: int, bucket_words: int, store: Store
) -> DataFrame:
    """Find each ordered pair of neighbours once, in the first pass where the target's bucket is not oversized."""
    if symbols < 1 or bucket_words < 1:
        raise ValueError("symbols and bucket_words must be positive")
    queries, targets, pass_results = words, words, []
    while True:
        code = map_column_chunks(
            partial(_hash_reduced_words, symbols), F.col("word"), "long"
        )
        queries = store(queries.withColumn("code", code))
        targets = store(targets.withColumn("code", code)) if pass_results else queries
        oversized = store(
            targets.groupBy("code")
            .count()
            .where(F.col("count") > bucket_words)
            .select("code")
        )
        entry = F.struct(F.col("word").alias("near"), F.col("n").alias("near_n"))
        buckets = (
            targets.join(oversized, "code", "anti")
            .groupBy("code")
            .agg(F.collect_list(entry))
        )
        neighbours = map_row_chunks(
            partial(
                _generate_neighbour_codes, symbols, _broadcast_code_bitmap(targets)
            ),
            queries.dropDuplicates(["code"]).select("word", "code"),
            "code long, neighbour long",
        )
        matches = neighbours.join(
            buckets.toDF("neighbour", "entries"), "neighbour"
        ).drop("neighbour")
        candidates = look_up(queries, matches, "code", "inner", "word").select(
            "word", "n", F.inline("entries")
        )
        pass_results.append(
            candidates.where(_is_one_edit(F.col("word"), F.col("near")))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, pass_results)
        queries = queries.join(
            neighbours.join(oversized.toDF("neighbour"), "neighbour"), "code", "semi"
        )
        # Consecutive alphabet sizes are coprime, so letters that collided are unlikely to collide again.
        targets = targets.join(oversized, "code", "semi")
        symbols = 2 * symbols + 1


def _is_one_edit(word: Column, other: Column) -> Column:
    def strip_common_half(pair: Column, _: Column) -> Column:
        """Strip the matching half, or return null if neither half matches (at least two edits)."""
        half = F.shiftright(F.least(F.length(pair[0]), F.length(pair[1])), 1)
        suffixes = F.transform(pair, lambda s: F.substr(s, half + 1))
        prefixes = F.transform(pair, lambda s: F.left(s, F.length(s) - half))
        same_prefix, same_suffix = (
            take(pair[0], half) == take(pair[1], half) for take in (F.left, F.right)
        )
        return F.when(same_prefix, suffixes).when(same_suffix, prefixes)

    steps = F.sequence(F.lit(0), F.floor(F.log2(F.length(word))))
    trimmed_distance = F.aggregate(
        steps,
        F.array(word, other),
        strip_common_half,
        lambda pair: F.levenshtein(pair[0], pair[1], 1),
    )
    is_long = F.octet_length(word) > _LONG_WORD_BYTES
    return (
        F.when(is_long, trimmed_distance).otherwise(F.levenshtein(word, other, 1)) == 1
    )


def _resolve_roots(forms: DataFrame, store: Store) -> DataFrame:
    """Find the ``root`` of each word that has a form by pointer jumping, doubling the hops on each pass."""
    links = forms.where(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined = store(
            look_up(links, links.toDF("root", "further"), "root", spread_by="word")
        )
        if joined.where(F.col("further").isNotNull()).isEmpty():
            return links
        links = joined.select("word", F.coalesce("further", "root").alias("root"))


def _broadcast_code_bitmap(hashed_words: DataFrame) -> Broadcast:
    """Broadcast a membership bitmap indexed by the leading bits of each word's hash code."""
    slot = F.shiftrightunsigned("code", 64 - _BITMAP_BITS).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot % 64)
    masks = hashed_words.groupBy(F.shiftright(slot, 6)).agg(F.bit_or(bit)).toArrow()
    bitmap = np.zeros(1 << (_BITMAP_BITS - 6), "<i8")
    bitmap[masks.column(0).to_numpy()] = masks.column(1).to_numpy()
    return hashed_words.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


class _ReducedWords:
    """Polynomial hash codes of reduced words, which can be updated in constant time per edit.

    Each word has an extra trailing position, so edits at the end need no special handling.
    A hash collision only costs an extra comparison.
    """

    def __init__(self, words: pa.Array, symbols: int):
        letters, bounds = RaggedArray.of_characters(words)
        values = np.insert(letters % symbols + 1, bounds[1:], 0).astype(np.uint64)
        padded = RaggedArray(values, bounds + np.arange(len(bounds)))
        self.owners = padded.owners()
        self._symbols = np.arange(1, symbols + 1, dtype=np.uint64)
        self._weights = np.cumprod(
            np.full(padded.sizes.max(initial=0), GOLDEN_RATIO_64)
        )[ranges(0, padded.sizes)]
        self._terms = values * self._weights
        self.codes = RaggedArray(self._terms, padded.bounds).sums()
        prefix_sums = np.cumsum(self._terms) - self._terms
        self._heads = prefix_sums - prefix_sums[padded.bounds[:-1]][self.owners]

    def edited(self, positions: slice) -> np.ndarray:
        """Return the hash codes of every deletion, substitution and insertion at each position."""
        head = self._heads[positions, None]
        term = self._terms[positions, None]
        tail = self.codes[self.owners[positions], None] - head - term
        extended = head + self._weights[positions, None] * self._symbols
        return np.hstack(
            (
                head + tail * _GOLDEN_INVERSE,
                extended + tail,
                extended + (term + tail) * GOLDEN_RATIO_64,
            )
        )


def _hash_reduced_words(symbols: int, words: pa.Array) -> pa.Array:
    return pa.array(_ReducedWords(words, symbols).codes.view(np.int64))


def _generate_neighbour_codes(
    symbols: int, bitmap: Broadcast, words: pa.RecordBatch
) -> dict:
    """Pair each word's code with the distinct codes within one edit (including itself) that pass the bitmap filter."""
    reduced = _ReducedWords(words["word"], symbols)
    pair_batches = []
    step = max(1, _NEIGHBOUR_BATCH_SIZE // (2 * symbols + 1))
    for start in range(0, len(reduced.owners), step):
        codes = reduced.edited(slice(start, start + step))
        slots = (codes >> (64 - _BITMAP_BITS)).view(np.int64)
        positions, edits = np.nonzero((bitmap.value[slots >> 3] >> (slots & 7)) & 1)
        pair_batches.append(
            np.stack(
                (
                    reduced.codes[reduced.owners[start + positions]],
                    codes[positions, edits],
                )
            )
        )
    code, neighbour = np.concatenate(pair_batches, axis=1).view(np.int64)
    order = np.lexsort((neighbour, code))
    is_first = np.append(
        True, (np.diff(code[order]) != 0) | (np.diff(neighbour[order]) != 0)
    )
    return {"code": code[order[is_first]], "neighbour": neighbour[order[is_first]]}

"""Language identification with error-correcting output codes.

Each language is assigned a codeword, and each bit has a linear binary classifier over character
1- to 3-gram frequencies. The predicted language is the one whose codeword has the lowest loss, with
bits weighted by their accuracy for that language (Escalera, Pujol and Radeva, "On the Decoding Process
in Ternary Error-Correcting Output Codes", 2010). Redundancy in the code corrects misclassified bits.

Spark aggregates the n-gram counts of all labelled documents into one profile per bit, contrasting the
bit's positive and negative languages. A bit's n-gram weights are a linear combination of the profiles,
fitted by logistic regression on a bounded sample. The number of n-gram weights is therefore bounded by
the code length, regardless of the number of languages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.values import large_literal
from riskloom.llm.frames import (
    map_column_chunks,
    iter_chunks,
    stored,
    sanitize_text,
    with_struct_fields,
)
from riskloom.llm.ragged import (
    GOLDEN_RATIO_64,
    RaggedArray,
    to_list_array,
    mix64,
    to_struct_array,
)
from riskloom.workspace import scratch_steps

UNDETERMINED = "und"

# These limits cap a model at 2 ** 24 n-gram weights, which are collected to the driver and broadcast.
MAX_BITS, BUCKETS = 255, 1 << 16

SAMPLE_PER_LANGUAGE = 500
MIN_MARGIN = 0.1

_ORDERS = 3
_MAX_BUFFERED_LABELS = 256
_HASH_FACTOR = np.uint32(0x9E3779B1)
_BACKGROUND_SHARE = 0.01
_PENALTY = 1e-3
_NEWTON_STEPS = 15
_FLAT_SLOPE = 1e-7

# Pseudocount of neutral n-grams added to each text, so very short texts get low confidence.
_SMOOTHING_NGRAMS = 12


class LanguageModel(NamedTuple):
    """Codewords (a languages-by-bits matrix of +1 and -1), per-bit classifier weights and loss weights."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    gram_weights: np.ndarray
    loss_weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        sample_per_language: int = SAMPLE_PER_LANGUAGE,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> LanguageModel:
        """Train on labelled rows that contain a letter. If there are none, the model has no languages.

        N-grams are counted over all such rows, including duplicates. The classifiers are fitted on at
        most ``sample_per_language`` distinct, untruncated texts per language, sampled by hash.
        """
        train_df = docs.select(
            sanitize_text(text_col).alias("text"),
            F.col(lang_col).cast("string").alias("lang"),
        )
        train_df = train_df.where(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        n_texts = dict(
            train_df.groupBy("lang").agg(F.approx_count_distinct("text")).collect()
        )
        languages = tuple(sorted(n_texts))
        codebook = codewords(len(languages))
        if len(languages) < 2:
            return cls(
                languages, codebook, np.zeros((BUCKETS, 0), np.float32), codebook
            )

        label_index = (
            F.array_position(
                large_literal(list(languages), "array<string>"), F.col("lang")
            )
            - 1
        )
        train_df = train_df.select("text", label_index.alias("label"))
        profiles = _build_profiles(train_df, codebook)
        sample_df = _sample_per_label(
            train_df, [n_texts[language] for language in languages], sample_per_language
        )
        features, labels = _score_profiles(sample_df, profiles)
        coefficients = _fit_bit_classifiers(features, labels, codebook)
        is_correct = (features @ coefficients) * codebook[labels] > 0
        n_correct = np.stack(
            [
                is_correct[labels == label].sum(axis=0) + 1
                for label in range(len(languages))
            ]
        )
        loss_weights = n_correct / n_correct.sum(axis=1, keepdims=True)
        return cls(
            languages,
            codebook,
            (profiles @ coefficients).astype(np.float32),
            loss_weights,
        )

    def identify(
        self, docs: DataFrame, min_margin: float = MIN_MARGIN, text_col: str = "text"
    ) -> DataFrame:
        """Add ``lang_pred``, its ``score`` from 0 to 1, its ``margin`` over the runner-up, and ``ambiguous``.

        A text is ambiguous if its margin is below ``min_margin``; ties go to the first language in
        sorted order. Null texts and texts without letters are labelled ``und`` and ambiguous, with score
        0, as are all texts if the model has no languages. Each prediction depends only on the row's full
        text, so duplicate rows get identical results. No shuffle is needed, and empty input produces empty
        output. Input columns are preserved unless an output column has the same name.
        """
        return with_struct_fields(
            docs, self._verdict(docs.sparkSession, min_margin, text_col)
        )

    def keep_identified(
        self, docs: DataFrame, min_margin: float = MIN_MARGIN, text_col: str = "text"
    ) -> DataFrame:
        """Drop ambiguous rows, leaving the rest unchanged. A model with no languages keeps every row."""
        if not self.languages:
            return docs
        return docs.where(
            ~self._verdict(docs.sparkSession, min_margin, text_col)["ambiguous"]
        )

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert each row of per-bit log odds into language scores that sum to 1."""
        return _decode_probabilities(logits, self.codewords, self.loss_weights)

    def _verdict(self, spark: SparkSession, min_margin: float, text_col: str) -> Column:
        broadcast_model = spark.sparkContext.broadcast(tuple(self))

        def predict(texts: pa.Array) -> pa.Array:
            # Use a plain tuple, since referencing the class would ship its training code to the workers.
            languages, codebook, gram_weights, loss_weights = broadcast_model.value
            logits, has_letter = _mean_weights(texts, gram_weights)
            # Prepend two zeros so argmax picks UNDETERMINED if all scores are 0, and a runner-up always exists.
            scores = np.pad(
                _decode_probabilities(logits, codebook, loss_weights)
                * has_letter[:, None],
                ((0, 0), (2, 0)),
            )
            runner_up, best = np.sort(scores, axis=1)[:, -2:].T
            label_names = pa.array([UNDETERMINED, UNDETERMINED, *languages])
            return to_struct_array(
                lang_pred=label_names.take(scores.argmax(axis=1)),
                score=best,
                margin=best - runner_up,
                ambiguous=(best - runner_up < min_margin) | (best == 0),
            )

        schema = "lang_pred string, score double, margin double, ambiguous boolean"
        return map_column_chunks(predict, sanitize_text(text_col), schema)


def codewords(n_languages: int) -> np.ndarray:
    """Return one Hadamard codeword per language. Any two differ in just over half their bits.

    For up to six languages the code is exhaustive, covering every binary split. Once the rows of the
    longest code run out, they are reused with pseudo-random masks, so about half the bits still differ.
    """
    order = max(
        0,
        min(
            n_languages - 1,
            max(5, (n_languages - 1).bit_length()),
            MAX_BITS.bit_length(),
        ),
    )
    rows = sorted(range(1 << order), key=int.bit_count)
    bits = np.arange(1, 1 << order, dtype=np.uint64)
    parities = np.array(
        [[(row & int(bit)).bit_count() % 2 for bit in bits] for row in rows], np.uint64
    )
    reuse_counts, row_indices = np.divmod(np.arange(n_languages), len(rows))
    masks = (
        mix64(mix64(reuse_counts.astype(np.uint64))[:, None] * GOLDEN_RATIO_64 * bits)
        >> 63
    )
    return 1.0 - 2 * (parities[row_indices] ^ masks)


def _decode_probabilities(
    logits: np.ndarray, codebook: np.ndarray, loss_weights: np.ndarray
) -> np.ndarray:
    weights = {sign: loss_weights * (codebook == sign) for sign in (1, -1)}
    losses = sum(np.logaddexp(0, -sign * logits) @ weights[sign].T for sign in weights)
    # Two codewords differ in half their bits, so the log odds between them is twice the loss difference.
    odds = np.exp(2 * (losses.min(axis=1, keepdims=True, initial=np.inf) - losses))
    return odds / odds.sum(axis=1, keepdims=True)


def _hash_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hash each text's n-grams into buckets, after lowercasing and collapsing non-letter runs to one separator."""
    letters, offsets = RaggedArray.of_characters(texts).map_characters(
        _lowercase_code_point, np.uint32
    )
    terminated = RaggedArray(
        np.insert(letters, offsets[1:], 0), offsets + np.arange(len(offsets))
    )
    is_letter = terminated.data != 0
    terminated = terminated.where(is_letter | np.roll(is_letter, 1))
    # Left-pad each text with separators so its n-grams do not overlap the previous text.
    symbols = np.insert(
        terminated.data, np.repeat(terminated.bounds[:-1], _ORDERS - 1), 0
    )
    buckets = np.empty((len(symbols), _ORDERS), np.uint16)
    rolling_hash = np.zeros_like(symbols)
    for order in range(_ORDERS):
        rolling_hash = (
            np.roll(rolling_hash ^ (rolling_hash >> 15), 1) + symbols + 1
        ) * _HASH_FACTOR
        buckets[:, order] = rolling_hash >> 16
    starts = terminated.bounds[:-1] + (_ORDERS - 1) * np.arange(1, len(texts) + 1)
    return (
        buckets[start : start + size].ravel()
        for start, size in zip(starts, terminated.sizes)
    )


def _lowercase_code_point(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else 0


def _mean_weights(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed mean of ``weights`` over each text's n-grams, and whether it has any n-grams."""
    means = np.zeros((len(texts), weights.shape[1]))
    has_letter = np.zeros(len(texts), bool)
    ones = np.ones(BUCKETS, np.float32)
    for row, ngrams in enumerate(_hash_ngrams(texts)):
        chunks = (
            ngrams[start : start + BUCKETS] for start in range(0, len(ngrams), BUCKETS)
        )
        total = sum(
            ones[: len(chunk)] @ weights.take(chunk, axis=0) for chunk in chunks
        )
        means[row], has_letter[row] = (
            total / (len(ngrams) + _SMOOTHING_NGRAMS),
            len(ngrams) > 0,
        )
    return means, has_letter


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_label = defaultdict(lambda: np.zeros(BUCKETS, np.int64))

    def flush_counts(label: int) -> pa.RecordBatch:
        buckets = np.flatnonzero(counts := counts_by_label.pop(label))
        return pa.record_batch(
            {
                "label": np.full(len(buckets), label),
                "bucket": buckets,
                "uses": counts[buckets],
            }
        )

    for chunk in iter_chunks(batches):
        for label, ngrams in zip(
            chunk["label"].to_pylist(), _hash_ngrams(chunk["text"])
        ):
            np.add.at(counts_by_label[label], ngrams, 1)
            if len(counts_by_label) > _MAX_BUFFERED_LABELS:
                yield flush_counts(next(iter(counts_by_label)))
    yield from map(flush_counts, list(counts_by_label))


def _build_profiles(train_df: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """For each bucket and bit, sum the languages' mean-centered log frequencies, signed by that bit."""
    signs = train_df.sparkSession.sparkContext.broadcast(
        codebook - codebook.mean(axis=0)
    )

    def compute_contrasts(buckets: pa.StructArray) -> pa.Array:
        labels, frequencies = map(RaggedArray.of_lists, buckets.flatten())
        contrasts = np.empty((len(buckets), signs.value.shape[1]), np.float32)
        for row in range(len(buckets)):
            background = _BACKGROUND_SHARE * (
                frequencies.row(row).sum() / len(signs.value) + 1 / BUCKETS
            )
            contrasts[row] = (
                np.log1p(frequencies.row(row) / background)
                @ signs.value[labels.row(row)]
            )
        return to_list_array(
            contrasts.ravel(), np.arange(len(buckets) + 1) * contrasts.shape[1]
        )

    with scratch_steps(stored) as store:
        partial_counts_df = train_df.mapInArrow(
            _count_ngrams, "label long, bucket long, uses long"
        )
        counts_df = store(
            partial_counts_df.groupBy("label", "bucket").agg(
                F.sum("uses").alias("uses")
            )
        )
        totals_df = store(counts_df.groupBy("label").agg(F.sum("uses").alias("total")))
        frequency = (F.col("uses") / F.col("total")).alias("share")
        entries = F.sort_array(F.collect_list(F.struct("label", frequency)))
        buckets_df = (
            counts_df.join(totals_df, "label")
            .groupBy("bucket")
            .agg(entries.alias("entries"))
        )
        weights = map_column_chunks(
            compute_contrasts,
            F.struct("entries.label", "entries.share"),
            "array<float>",
        )
        table = buckets_df.select("bucket", weights).toArrow()
    profiles = np.zeros((BUCKETS, codebook.shape[1]), np.float32)
    profiles[table.column(0).to_numpy()] = RaggedArray.of_lists(
        table.column(1)
    ).data.reshape(-1, codebook.shape[1])
    return profiles


def _sample_per_label(
    train_df: DataFrame, n_texts: list[int], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per label, choosing those with the smallest hashes.

    A pre-filter limits the shuffle to about twice that many texts.
    """
    fractions = large_literal(
        [2 * sample_size / count for count in n_texts], "array<double>"
    )
    hashed_df = train_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    candidates_df = hashed_df.where(
        F.col("draw") <= fractions[F.col("label")]
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return candidates_df.withColumn("place", row_number).where(
        F.col("place") <= sample_size
    )


def _score_profiles(
    sample_df: DataFrame, profiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Score each sampled text against every profile, and return the score matrix and the labels."""
    broadcast_profiles = sample_df.sparkSession.sparkContext.broadcast(profiles)

    def score_texts(texts: pa.Array) -> pa.Array:
        means, _ = _mean_weights(texts, broadcast_profiles.value)
        return to_list_array(means.ravel(), np.arange(len(texts) + 1) * means.shape[1])

    scores = map_column_chunks(score_texts, F.col("text"), "array<double>").alias(
        "fits"
    )
    table = sample_df.select("label", "draw", scores).toArrow()
    table = table.sort_by([("label", "ascending"), ("draw", "ascending")])
    return (
        RaggedArray.of_lists(table["fits"]).data.reshape(len(table), -1),
        table["label"].to_numpy(),
    )


def _fit_bit_classifiers(
    features: np.ndarray, labels: np.ndarray, codebook: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression for each bit using Newton's method, with balanced class weights.

    There is no intercept, so a text in an unknown script gets a neutral prediction for every bit.
    """
    scale = (
        np.sqrt(
            np.square(features).sum(axis=1).mean() / min(len(codebook), MAX_BITS + 1)
        )
        or 1.0
    )
    inputs = features / scale
    sample_weights = 1 / (np.bincount(labels)[labels] * len(codebook))
    ridge = _PENALTY * np.eye(inputs.shape[1])
    coefficients = np.zeros((codebook.shape[1], inputs.shape[1]))
    for weights, targets in zip(coefficients, codebook[labels].T > 0):
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(inputs @ weights / 2)) / 2
            gradient = inputs.T @ (sample_weights * (probs - targets)) + ridge @ weights
            if np.abs(gradient).max() < _FLAT_SLOPE:
                break
            weights -= np.linalg.solve(
                (inputs.T * (sample_weights * probs * (1 - probs))) @ inputs + ridge,
                gradient,
            )
    return coefficients.T / scale

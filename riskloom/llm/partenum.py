"""Shingle sets and their PartEnum signatures, computed for one chunk of documents within a task.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006. Sets are grouped into
size bands. Within a band, similar sets differ in few features. The feature domain is split into partitions
of three cells, and each pair of cells gives a signature: a hash of the set's features in those cells.
It takes two differing features to change all three signatures of a partition, and there are too many
partitions for this to happen in all of them. Similar sets therefore always share a signature.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from riskloom.llm.ragged import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sizes_to_offsets,
    hash_runs,
    mix64,
    slice_by_size,
    ranges,
)

CELLS = 3

# Upper bound on ranks. Signatures are ordered by rank, then by slot within the set's band.
MAX_RANK = (1 << 14) - 1
_RANK_BITS, _SLOT_BITS = 14, 30

# A set gets one spare signature per this many features in which a similar set of its size may differ.
_DIFFERENCES_PER_SPARE = 4

# Maps ASCII letters to lowercase and whitespace to a space.
_NORMALIZATION_TABLE = bytes(
    0x20 if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()

# Approximate number of candidate features compared against a set per batch.
_FEATURE_BATCH_SIZE = 1 << 16


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    normalized = RaggedArray.of_bytes(texts).translate(_NORMALIZATION_TABLE)
    words = hash_runs(normalized.data, normalized.runs(normalized.data != 0x20))
    padded_offsets = words.bounds + np.arange(len(words.bounds)) * (width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[ranges(padded_offsets[:-1], words.sizes)] = words.data
    rolling_hashes = padded[:-width]
    for step in range(1, width):
        rolling_hashes = rolling_hashes * GOLDEN_RATIO_64 + padded[step : step - width]

    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    shingles = RaggedArray(
        mix64(rolling_hashes[ranges(padded_offsets[:-1], counts)]).view(np.int64),
        sizes_to_offsets(counts),
    )
    for row in range(len(counts)):
        shingles.row(row).sort()
    is_first_occurrence = np.ones(len(shingles.data) + 1, bool)
    is_first_occurrence[1:-1] = shingles.data[1:] != shingles.data[:-1]
    is_first_occurrence[shingles.bounds] = True
    return shingles.where(is_first_occurrence[:-1])


class Signatures:
    """All signatures for a batch of sets: ``hashes``, ``owners`` (row indices) and ``weights`` (feature counts).

    Band ``b`` covers the sizes below ``2 ** b`` that no lower band covers. A pair is matched in the band of
    its larger set, so each set has signatures for its own band and any higher band a similar set can be in.
    """

    def __init__(self, sets: RaggedArray, threshold: Fraction):
        sizes = sets.sizes
        max_match_sizes = sizes * threshold.denominator // threshold.numerator
        first_bands = np.frexp(sizes)[1]
        last_bands = np.frexp(max_match_sizes)[1]
        n_bands = np.where(sizes > 0, last_bands - first_bands + 1, 0)
        rows = np.repeat(np.arange(len(sizes)), n_bands)
        bands = ranges(first_bands, n_bands)
        band_max_sizes = (1 << bands) - 1
        band_match_sizes = np.minimum(max_match_sizes[rows], band_max_sizes)
        self._differences = _max_hamming_distance(
            sizes[rows] + band_match_sizes, threshold
        )

        # Use twice the required number of partitions so that a set can drop its less selective signatures.
        self._partitions = _max_hamming_distance(2 * band_max_sizes, threshold) + 1
        n_slots = self._partitions * CELLS
        features = sets.take(rows)
        slot_offsets = sizes_to_offsets(n_slots)
        cells = (
            (features.data & 0xFFFFFFFF) * np.repeat(n_slots, features.sizes)
        ) >> 32
        cells += np.repeat(slot_offsets[:-1], features.sizes)
        cell_hashes = np.zeros(slot_offsets[-1], np.uint64)
        np.add.at(cell_hashes, cells, features.data.view(np.uint64))

        self._slots = ranges(0, n_slots)
        salts = (np.repeat(bands << _SLOT_BITS, n_slots) | self._slots).view(np.uint64)
        self.hashes = (_leave_one_out_sums(cell_hashes) + salts * GOLDEN_RATIO_64).view(
            np.int64
        )
        self.weights = _leave_one_out_sums(
            np.bincount(cells, minlength=len(cell_hashes))
        )
        self.owners = np.repeat(rows, n_slots)
        self._spares = _spares(sizes[rows], threshold)
        self._partner_spares = _spares(
            sizes * threshold.numerator // threshold.denominator, threshold
        )

    def leading(self, ranks: np.ndarray, spares: np.ndarray | int = 0) -> np.ndarray:
        """Return a prefix filter mask: enough of each set's lowest-ranked signatures to match any similar set.

        Two sets differ in every signature before their first shared one, and each differing feature has a
        bounded effect: one changes up to two signatures of a partition, and a second changes the third.
        If ``ranks`` depend only on the signature, similar sets therefore share a prefix signature, plus
        one more for each of the ``spares`` that both have.
        """
        set_band_keys = np.arange(len(self._partitions)) << _RANK_BITS
        keys = (
            (np.repeat(set_band_keys, self._partitions * CELLS) | ranks) << _SLOT_BITS
        ) | self._slots
        first, second, third = keys.reshape(-1, CELLS).T
        min_max_keys = np.concatenate(
            [op(op(first, second), third) for op in (np.minimum, np.maximum)]
        )
        min_max_keys.sort()
        cutoffs = min_max_keys[
            sizes_to_offsets(2 * self._partitions)[:-1] + self._differences + spares
        ]
        return keys <= np.repeat(cutoffs, self._partitions * CELLS)

    def heaviest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the :meth:`leading` mask by descending weight, with spares, and each set's minimum overlap.

        The minimum overlap is the number of selected signatures a set must share with any similar set.
        Signatures with more features are less likely to match by chance or because of quoted text.
        """
        prefix_mask = self.leading(
            MAX_RANK - np.minimum(self.weights, MAX_RANK), self._spares
        )
        return prefix_mask, self._partner_spares + 1


def is_similar(overlap, total_size, threshold: Fraction):
    """Check whether Jaccard similarity reaches the threshold, given the ``overlap`` and the sum of the set sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def find_verified_edges(
    sets: RaggedArray,
    signatures: RaggedArray,
    groups: np.ndarray,
    threshold: Fraction,
    spanning: bool,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(row, matches, overlaps)``, where matches are similar later rows in other ``groups``.

    Only rows that share a signature are compared. With ``spanning``, linked groups are merged
    immediately, so there are fewer edges than groups.
    """
    sizes, groups = sets.sizes, groups.copy()
    features = _encode_shared_elements(sets)
    buckets = _encode_shared_elements(signatures)
    inverted_index = RaggedArray(
        buckets.owners()[np.argsort(buckets.data)],
        sizes_to_offsets(np.bincount(buckets.data)),
    )
    max_overlaps = features.sizes
    in_current_set = np.zeros(len(sets.data), bool)
    for row in np.flatnonzero(buckets.sizes):
        is_eligible = groups != groups[row]
        is_eligible[:row] = False
        is_eligible &= is_similar(
            np.minimum(max_overlaps, max_overlaps[row]), sizes + sizes[row], threshold
        )
        if not is_eligible.any():
            continue
        bucket_rows = inverted_index.take(buckets.row(row)).data
        candidates = np.flatnonzero(np.bincount(bucket_rows[is_eligible[bucket_rows]]))
        overlaps = np.zeros(len(candidates), np.int64)
        in_current_set[features.row(row)] = True
        for batch in slice_by_size(max_overlaps[candidates], _FEATURE_BATCH_SIZE):
            candidate_features = features.take(candidates[batch])
            overlaps[batch] = RaggedArray(
                in_current_set[candidate_features.data], candidate_features.bounds
            ).sums()
        in_current_set[features.row(row)] = False
        match_idx = np.flatnonzero(
            is_similar(overlaps, sizes[candidates] + sizes[row], threshold)
        )
        if spanning:
            matched_groups, first_idx = np.unique(
                groups[candidates[match_idx]], return_index=True
            )
            groups[np.isin(groups, matched_groups)] = groups[row]
            match_idx = match_idx[first_idx]
        yield row, candidates[match_idx], overlaps[match_idx]


def _max_hamming_distance(total_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum symmetric difference size of two similar sets whose sizes sum to ``total_size``."""
    ratio = (1 - threshold) / (1 + threshold)
    return total_size * ratio.numerator // ratio.denominator


def _spares(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return _max_hamming_distance(2 * sizes, threshold) // _DIFFERENCES_PER_SPARE


def _leave_one_out_sums(cells: np.ndarray) -> np.ndarray:
    """For each cell, sum the other cells in its partition."""
    return np.repeat(sum(cells.reshape(-1, CELLS).T), CELLS) - cells


def _encode_shared_elements(rows: RaggedArray) -> RaggedArray:
    """Dictionary-encode the elements, keeping only those that occur in more than one row."""
    # Near-duplicates have few distinct elements, so a hash table uses far less memory than a sort.
    codes = pa.array(rows.data).dictionary_encode().indices.to_numpy()
    return RaggedArray(codes, rows.bounds).where((np.bincount(codes) > 1)[codes])

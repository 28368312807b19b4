"""Per-shard suffix arrays, built within a task for pattern search and repeated substring detection."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.ragged import RaggedArray, ranges

# Pads short suffixes. This byte never occurs in UTF-8.
_PADDING_BYTE = 0xFF
_COMPARISON_BATCH_SIZE = 4096


class SuffixArray:
    """The suffixes of ``text``, sorted by their first ``depth`` symbols.

    Symbols range from 1 to ``alphabet_size``. Zero is a sentinel that never matches or starts a suffix.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, depth: int):
        self._alphabet = alphabet_size
        self._bits = max(1, alphabet_size.bit_length())
        self._packed = min(depth, 63 // self._bits)
        self._suffixes = sliding_window_view(
            np.append(text, np.zeros(depth, text.dtype)), depth
        )
        starts = np.flatnonzero(text)
        prefixes = self._head(self._suffixes)[starts]
        order = np.argsort(prefixes)
        self.positions = starts[order]
        self._heads = prefixes[order]

        same_prefix = np.diff(self._heads, prepend=-1, append=-1) == 0
        tied = np.flatnonzero(same_prefix[:-1] | same_prefix[1:])
        tails = self._suffixes[self.positions[tied], self._packed :]
        sort_keys = [
            self._head(tails[:, offset:])
            for offset in range(0, tails.shape[1], self._packed)
        ]
        self.positions[tied] = self.positions[tied][
            np.lexsort((*reversed(sort_keys), self._heads[tied]))
        ]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``positions`` matching each row of ``patterns``, using binary search.

        Patterns shorter than ``depth`` must be right-padded with zeros.
        """
        upper_bounds = np.where(patterns == 0, self._alphabet, patterns)
        low = np.searchsorted(self._heads, self._head(patterns), "left")
        high = np.searchsorted(self._heads, self._head(upper_bounds), "right")
        return self._bisect(patterns, low, high, np.less), self._bisect(
            upper_bounds, low, high, np.less_equal
        )

    def _head(self, rows: np.ndarray) -> np.ndarray:
        """Bit-pack as many leading symbols of each row as fit into an int64."""
        prefix = np.zeros(len(rows), np.int64)
        for symbols in rows.T[: self._packed]:
            prefix <<= self._bits
            prefix |= symbols
        return prefix

    def _bisect(
        self, patterns: np.ndarray, low: np.ndarray, high: np.ndarray, compare: np.ufunc
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            suffixes = self._suffixes[self.positions[middle]]
            targets = patterns[active]
            first_mismatch = np.arange(len(active)), (suffixes != targets).argmax(
                axis=1
            )
            go_right = compare(suffixes[first_mismatch], targets[first_mismatch])
            low[active[go_right]], high[active[~go_right]] = (
                middle[go_right] + 1,
                middle[~go_right],
            )
            active = active[low[active] < high[active]]
        return low


def longest_previous_factors(
    texts: RaggedArray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions, earlier source positions and lengths of repeats of at least ``min_length`` bytes.

    The earlier suffix with the longest common prefix (LCP) is the nearest one in suffix order, on
    either side, that has a smaller position (Crochemore and Ilie, "Computing Longest Previous Factor
    in linear time and applications", 2008). Matches never span text boundaries.
    Texts must be short, because suffixes are padded to the longest text's length for sorting.
    """
    positions, lcp = _build_suffix_and_lcp_arrays(texts, min_length)
    left_sources, left_lcp = _find_previous_smaller(positions, lcp, min_length)
    right_sources, right_lcp = _find_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    sources = np.where(left_lcp >= right_lcp[::-1], left_sources, right_sources[::-1])
    lengths = np.maximum(left_lcp, right_lcp[::-1])
    is_long = lengths >= min_length
    return positions[is_long], sources[is_long], lengths[is_long]


def _build_suffix_and_lcp_arrays(
    texts: RaggedArray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for suffixes of at least ``min_length`` bytes."""
    sizes = texts.sizes
    counts = np.maximum(sizes - min_length + 1, 0)
    width = int(sizes.max(initial=1))
    padded = np.full((len(sizes), 2 * width), _PADDING_BYTE, np.uint8)
    padded[np.arange(2 * width) < sizes[:, None]] = texts.data
    rows = np.repeat(np.arange(len(sizes)), counts)
    offsets = ranges(0, counts)
    suffixes = sliding_window_view(padded, width, axis=1)[rows, offsets]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")

    lcp = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _COMPARISON_BATCH_SIZE):
        batch = suffixes[order[start - 1 : start + _COMPARISON_BATCH_SIZE]]
        differs = batch[1:] != batch[:-1]
        lcp[start : start + _COMPARISON_BATCH_SIZE] = np.where(
            differs.any(axis=1), differs.argmax(axis=1), width
        )
    lengths = (sizes[rows] - offsets)[order]
    return (texts.bounds[rows] + offsets)[order], np.minimum(
        lcp, np.minimum(lengths, np.roll(lengths, 1))
    )


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's previous smaller position and their LCP length, using pointer jumping.

    The search for a suffix stops early once its LCP falls below ``min_length``.
    """
    pointers = np.arange(len(positions)) - 1
    lcp = lcp.copy()
    active = np.arange(len(positions))
    while len(
        active := active[
            (lcp[active] >= min_length)
            & (positions[pointers[active]] > positions[active])
        ]
    ):
        skipped = pointers[active]
        lcp[active], pointers[active] = (
            np.minimum(lcp[active], lcp[skipped]),
            pointers[skipped],
        )
    return positions[pointers], lcp

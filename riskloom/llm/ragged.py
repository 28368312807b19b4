"""NumPy views of Arrow columns for vectorized text processing within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Runs(NamedTuple):
    """Buffer ranges ``starts[k]:ends[k]``; the runs of row ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat buffer: row ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build rows of bytes from a string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_characters(cls, texts: pa.Array) -> RaggedArray:
        """Build rows of code points from a string array. Nulls become empty rows."""
        utf32 = cls.of_bytes(texts).data.tobytes().decode().encode("utf-32-le")
        return cls(
            np.frombuffer(utf32, "<u4"),
            sizes_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy()),
        )

    @classmethod
    def of_lists(cls, rows: pa.Array | pa.ChunkedArray, null: int = 0) -> RaggedArray:
        """Build rows from numeric lists. Null lists become empty rows; null elements are filled with ``null``."""
        sizes = pc.list_value_length(rows).fill_null(0).to_numpy()
        return cls(
            pc.list_flatten(rows).fill_null(null).to_numpy(), sizes_to_offsets(sizes)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.data[self.bounds[index] : self.bounds[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each element."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.bounds[rows]
        sizes = self.bounds[rows + 1] - starts
        return RaggedArray(self.data[ranges(starts, sizes)], sizes_to_offsets(sizes))

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter elements by a boolean mask, preserving every row."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.data[indices], np.searchsorted(indices, self.bounds))

    def sums(self) -> np.ndarray:
        """Sum each row of integers. Unsigned sums wrap around on overflow."""
        return np.diff(np.insert(np.cumsum(self.data), 0, 0)[self.bounds])

    def translate(self, table: bytes) -> RaggedArray:
        """Replace each byte by its entry in ``table``."""
        return RaggedArray(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.bounds
        )

    def map_characters(self, convert: Callable[[str], int], dtype: type) -> RaggedArray:
        """Map each code point through ``convert``, calling it once per distinct character."""
        counts = np.bincount(self.data)
        table = np.zeros(len(counts), dtype)
        code_points = np.flatnonzero(counts)
        table[code_points] = [convert(chr(code_point)) for code_point in code_points]
        return RaggedArray(table.take(self.data), self.bounds)

    def runs(self, mask: np.ndarray) -> Runs:
        """Return the maximal runs of true values in ``mask``, split at row boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        last_indices = np.flatnonzero(mask & ~continues_run[1:])
        return Runs(starts, last_indices + 1, np.searchsorted(starts, self.bounds))

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return :meth:`runs` as a list of row-relative ``(start, end)`` offsets for each row."""
        starts, ends, bounds = self.runs(mask)
        row_starts = np.repeat(self.bounds[:-1], np.diff(bounds))
        return to_list_array(
            to_struct_array(start=starts - row_starts, end=ends - row_starts), bounds
        )

    def to_binaries(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` for each start and size."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true within the ranges ``starts:ends``, which may overlap."""
    order = np.argsort(starts)
    max_ends = np.maximum.accumulate(np.concatenate(([0], ends[order])))
    edges = np.column_stack(
        (max_ends, np.maximum(np.append(starts[order], size), max_ends))
    ).ravel()
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices that each total less than ``target_size``, excluding their last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )


def hash_runs(data: np.ndarray, runs: Runs) -> RaggedArray:
    """Compute a 64-bit hash of the bytes of each run."""
    lengths = runs.ends - runs.starts
    n_lanes = (lengths + 7) >> 3
    lane_offsets = ranges(0, n_lanes) << 3
    remaining = (np.repeat(lengths, n_lanes) - lane_offsets).view(np.uint64)
    values = sliding_uint64(data)[np.repeat(runs.starts, n_lanes) + lane_offsets] << (
        64 - (np.minimum(remaining, 8) << 3)
    )
    return RaggedArray(
        RaggedArray(
            mix64(values ^ (remaining * GOLDEN_RATIO_64)), sizes_to_offsets(n_lanes)
        ).sums(),
        runs.bounds,
    )

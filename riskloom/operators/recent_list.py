"""Per-account list of recent payments in arrival order, the only scoring step that requires Python.

Before a payment is scored, entries older than its timestamp minus the retention period are
permanently evicted. The payment is then appended, and the oldest entry is evicted if the list
exceeds its limit. With out-of-order timestamps, an entry can outlive any number of later entries,
so this cannot be expressed as a window frame.

An entry's eviction depends only on subsequent rows. The scan is therefore vectorized, advancing all
entries one row per step, and a segment of rows can be summarized independently of earlier rows.

This module runs in Python workers. It is pickled by value and imports nothing else from the
package, so the library does not need to be installed on executors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_TYPE = pa.struct([("timestamp_ms", pa.int64()), ("amount", pa.float64())])

ENTRIES_TYPE = "array<struct<timestamp_ms:bigint,amount:double>>"
SCAN_OUTPUT_SCHEMA = (
    f"recent_count int, micro_count int, _held int, _closing {ENTRIES_TYPE}"
)
INITIAL_STATE_SCHEMA = (
    f"account_id string, _slice int, _carried {ENTRIES_TYPE}, _is_last_slice boolean"
)


class ScanResult(NamedTuple):
    """Per-row counts of prior list entries, and whether each row is in its segment's final state."""

    held: np.ndarray
    recent: np.ndarray
    micro: np.ndarray
    kept: np.ndarray


class RecentList(NamedTuple):
    """Configuration and vectorized evaluation of the recent-payments list."""

    limit: int
    velocity_window_ms: int
    micro_window_ms: int
    micro_amount: float

    def sweep(
        self,
        timestamps: np.ndarray,
        amounts: np.ndarray,
        is_segment_end: np.ndarray,
        is_reset: np.ndarray,
    ) -> ScanResult:
        """Scan concatenated segments of rows, tracking each entry until eviction or the segment's end.

        ``is_segment_end`` marks the last row of each segment, including the final input row.
        ``is_reset`` marks rows before which the list is cleared.
        """
        recent_cutoff = _saturating_subtract(timestamps, self.velocity_window_ms)
        micro_cutoff = _saturating_subtract(timestamps, self.micro_window_ms)
        retention_cutoff = np.minimum(recent_cutoff, micro_cutoff)
        is_micro = amounts < self.micro_amount
        list_sizes, recent_counts, micro_counts = np.zeros(
            (3, len(timestamps)), np.int32
        )
        is_retained = np.zeros(len(timestamps), bool)

        entry_idx = row_idx = np.arange(len(timestamps))
        while entry_idx.size:
            at_end = is_segment_end[row_idx]
            is_retained[entry_idx[at_end]] = True
            entry_idx = entry_idx[~at_end]
            row_idx = row_idx[~at_end] + 1
            is_live = (timestamps[entry_idx] >= retention_cutoff[row_idx]) & ~is_reset[
                row_idx
            ]
            entry_idx = entry_idx[is_live]
            row_idx = row_idx[is_live]
            list_sizes[row_idx] += 1
            recent_counts[row_idx] += timestamps[entry_idx] >= recent_cutoff[row_idx]
            micro_counts[row_idx] += is_micro[entry_idx] & (
                timestamps[entry_idx] >= micro_cutoff[row_idx]
            )
            # Newer entries were counted in earlier steps, so `list_sizes` is this entry's rank from the end.
            within_limit = list_sizes[row_idx] < self.limit
            entry_idx = entry_idx[within_limit]
            row_idx = row_idx[within_limit]
        return ScanResult(list_sizes, recent_counts, micro_counts, is_retained)

    def sweep_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Scan a sorted partition in ``mapInArrow``, replacing ``_opening`` with ``SCAN_OUTPUT_SCHEMA``.

        A segment's initial state is the ``_opening`` list on its first row, if any. Its last row, marked
        by ``_closes``, gets the final state as ``_closing``. Only one batch is in memory at a time.
        """
        pending_entries = pa.array([], _ENTRY_TYPE)
        for batch in batches:
            if batch.num_rows:
                output_batch, pending_entries = self._sweep_batch(
                    batch, pending_entries
                )
                yield output_batch

    def open_slices(self, summaries: pa.Table) -> pa.Table:
        """Compute the initial state of each slice of one account, for use with ``applyInArrow``.

        Each summary describes a slice scanned in isolation: its final state (``_closing``), its
        maximum timestamp (``latest``), whether it resets the list (``clears``), and the maximum
        timestamp seen by the time the list reached each length (``growth``).
        """
        summaries = summaries.sort_by("_slice")
        initial_states, entries = [], []
        for summary in summaries.to_pylist():
            initial_states.append(entries)
            entries = self._outlasting(entries, summary) + summary["_closing"]
        return pa.table(
            {
                "account_id": summaries["account_id"],
                "_slice": summaries["_slice"],
                "_carried": pa.array(initial_states, pa.list_(_ENTRY_TYPE)),
                "_is_last_slice": np.arange(len(initial_states))
                == len(initial_states) - 1,
            }
        )

    def _sweep_batch(
        self, batch: pa.RecordBatch, pending_entries: pa.Array
    ) -> tuple[pa.RecordBatch, pa.Array]:
        # Restore each segment's initial state by replaying its entries as rows before the segment.
        initial_states = batch["_opening"]
        replayed = pa.concat_arrays(
            [pending_entries, initial_states.flatten().cast(_ENTRY_TYPE)]
        )
        lengths = (
            initial_states.value_lengths()
            .fill_null(0)
            .to_numpy(writable=True, zero_copy_only=False)
        )
        lengths[0] += len(pending_entries)
        insert_idx = np.repeat(np.arange(batch.num_rows), lengths)

        def with_replayed(name: str, values: np.ndarray | bool) -> np.ndarray:
            return np.insert(
                batch[name].to_numpy(zero_copy_only=False), insert_idx, values
            )

        timestamps = with_replayed(
            "timestamp_ms", replayed.field("timestamp_ms").to_numpy()
        )
        amounts = with_replayed("amount", replayed.field("amount").to_numpy())
        is_segment_end = with_replayed("_closes", False)
        input_idx = np.arange(batch.num_rows) + np.cumsum(lengths)
        is_boundary = np.append(is_segment_end[:-1], True)
        scan = self.sweep(
            timestamps, amounts, is_boundary, with_replayed("after_expiry", False)
        )

        retained = pa.StructArray.from_arrays(
            [timestamps[scan.kept], amounts[scan.kept]], fields=_ENTRY_TYPE
        )
        end_offsets = np.maximum.accumulate(
            np.where(is_segment_end, np.cumsum(scan.kept), 0)
        )[input_idx]
        final_states = pa.ListArray.from_arrays(
            np.insert(end_offsets, 0, 0).astype(np.int32), retained
        )
        output_batch = (
            batch.drop_columns(["_opening"])
            .append_column("recent_count", pa.array(scan.recent[input_idx]))
            .append_column("micro_count", pa.array(scan.micro[input_idx]))
            .append_column("_held", pa.array(scan.held[input_idx]))
            .append_column("_closing", final_states)
        )
        return output_batch, retained[end_offsets[-1] :]

    def _outlasting(self, entries: list[dict], summary: dict) -> list[dict]:
        """Return the incoming entries that the slice does not evict by reset, expiry or size limit."""
        if summary["clears"] or not entries:
            return []
        retention_ms = max(self.velocity_window_ms, self.micro_window_ms)
        timestamps = np.array([entry["timestamp_ms"] for entry in entries])
        max_timestamps = np.array([*summary["growth"], summary["latest"]])
        is_live = timestamps[:, None] >= _saturating_subtract(
            max_timestamps, retention_ms
        )
        rank_from_end = np.cumsum(is_live[::-1, :-1], axis=0)[::-1] + np.arange(
            1, len(max_timestamps)
        )
        is_retained = is_live[:, -1] & (rank_from_end <= self.limit).all(axis=1)
        return [entry for entry, keep in zip(entries, is_retained) if keep]


def _saturating_subtract(timestamps: np.ndarray, duration_ms: int) -> np.ndarray:
    """Return ``timestamps - duration_ms``, clamped to the int64 minimum to avoid wraparound."""
    return np.maximum(timestamps, np.iinfo(np.int64).min + duration_ms) - duration_ms

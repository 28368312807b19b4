"""Compare the vectorised recent list with a row-by-row reference for arbitrary slices and batch sizes."""

from itertools import accumulate, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.operators.recent_list import RecentList
from tests.brute_force import filter_within_window

ENTRIES_TYPE = pa.list_(
    pa.struct([("timestamp_ms", pa.int64()), ("amount", pa.float64())])
)

payments = st.lists(
    st.fixed_dictionaries(
        {
            "timestamp_ms": st.integers(0, 25),
            "amount": st.sampled_from([1.0, 2.0]),
            "after_expiry": st.sampled_from([False] * 19 + [True]),
        }
    ),
    min_size=1,
    max_size=40,
)
recent_list_strategy = st.builds(
    RecentList, st.integers(1, 5), st.integers(1, 20), st.integers(1, 20), st.just(2.0)
)


def compute_row_by_row(recent_list, rows):
    entries, counts = [], []
    for row in rows:
        entries = [] if row["after_expiry"] else entries
        micro_txns = [
            e
            for e in filter_within_window(entries, row, recent_list.micro_window_ms)
            if e["amount"] < 2
        ]
        counts.append(
            (
                len(filter_within_window(entries, row, recent_list.velocity_window_ms)),
                len(micro_txns),
            )
        )
        entries = filter_within_window(
            entries,
            row,
            max(recent_list.velocity_window_ms, recent_list.micro_window_ms),
        )
        entries.append({"timestamp_ms": row["timestamp_ms"], "amount": row["amount"]})
        del entries[: -recent_list.limit]
    return counts, entries


def sweep(recent_list, slices, initial_states, batch_rows):
    """Concatenate the slices and process them as one partition in batches of ``batch_rows``."""
    rows = [
        {**row, "_closes": n == len(chunk)}
        for chunk in slices
        for n, row in enumerate(chunk, 1)
    ]
    states = [
        state if n == 0 else None
        for chunk, state in zip(slices, initial_states)
        for n in range(len(chunk))
    ]
    table = pa.Table.from_pylist(rows).append_column(
        "_opening", pa.array(states, ENTRIES_TYPE)
    )
    return pa.Table.from_batches(
        recent_list.sweep_batches(table.to_batches(batch_rows))
    ).to_pylist()


def summarise_slice(recent_list, slice_id, rows):
    result = sweep(recent_list, [rows], [None], len(rows))
    running_max_ms = list(accumulate((row["timestamp_ms"] for row in rows), max))
    retained_counts = [row["_held"] for row in result]
    return {
        "account_id": "a",
        "_slice": slice_id,
        "growth": [
            running_max_ms[retained_counts.index(size)]
            for size in range(max(retained_counts) + 1)
        ],
        "latest": running_max_ms[-1],
        "clears": any(row["after_expiry"] for row in rows),
        "_closing": result[-1]["_closing"],
    }


@settings(max_examples=500, deadline=None, database=None)
@given(recent_list_strategy, payments, st.sets(st.integers(1, 39)), st.integers(1, 12))
def test_results_are_independent_of_slicing_and_batch_size(
    recent_list, rows, split_points, batch_rows
):
    bounds = sorted(
        {0, len(rows), *(point for point in split_points if point < len(rows))}
    )
    slices = [rows[start:end] for start, end in pairwise(bounds)]
    summaries = [
        summarise_slice(recent_list, slice_id, chunk)
        for slice_id, chunk in enumerate(slices)
    ]
    initial_states = recent_list.open_slices(pa.Table.from_pylist(summaries[::-1]))[
        "_carried"
    ].to_pylist()

    result = sweep(recent_list, slices, initial_states, batch_rows)

    expected_counts, expected_state = compute_row_by_row(recent_list, rows)
    assert initial_states == [
        compute_row_by_row(recent_list, rows[:start])[1] for start in bounds[:-1]
    ]
    assert [
        (row["recent_count"], row["micro_count"]) for row in result
    ] == expected_counts
    assert result[-1]["_closing"] == expected_state


def test_future_dated_entry_is_retained_while_others_expire():
    timestamps = [10**9, *range(0, 100_000, 100)]
    rows = [
        {"timestamp_ms": timestamp, "amount": 5.0, "after_expiry": False}
        for timestamp in timestamps
    ]
    result = sweep(RecentList(3, 10, 10, 2.0), [rows], [None], batch_rows=64)
    assert [entry["timestamp_ms"] for entry in result[-1]["_closing"]] == [
        10**9,
        99_900,
    ]

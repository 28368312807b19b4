"""A minimal acyclic finite-state transducer that maps words to their token ids.

Based on Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers", 2000. Ids
are emitted as soon as they are common to all words reachable through an arc. States that map the same
suffixes to the same ids are then merged, so words share both prefixes and suffixes.
"""

from __future__ import annotations

from bisect import bisect_right
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from riskloom.llm.ragged import RaggedArray, sizes_to_offsets

# An arc label is either a byte or the end-of-word marker.
_END, _LABELS = 256, 257


class Lexicon(NamedTuple):
    """The transducer as flat arrays, usable directly from a memory-mapped file.

    ``arcs`` holds ``state * 257 + label`` in ascending order. Arc ``i`` leads to ``targets[i]`` and emits
    ``outputs[output_bounds[i]:output_bounds[i + 1]]``. The highest-numbered state is the start state.
    """

    arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    output_bounds: np.ndarray

    @classmethod
    def compile(cls, entries: dict[bytes, tuple[int, ...]]) -> Lexicon:
        words = sorted(entries)
        ids = [entries[word] for word in words]
        states: dict[tuple, int] = {(): 0}

        def build_state(low: int, high: int, depth: int, n_emitted: int) -> int:
            """Return the state id for ``words[low:high]`` after ``depth`` shared bytes and ``n_emitted`` ids."""
            arcs, final_arcs = [], []
            if low < high and len(words[low]) == depth:
                final_arcs = [(_END, 0, ids[low][n_emitted:])]
                low = low + 1
            while low < high:
                byte = words[low][depth]
                end = low + 1
                prefix_length = len(ids[low])
                if end < high and words[end][depth] == byte:
                    end = bisect_right(words, byte, low, high, key=itemgetter(depth))
                    prefix_length = _common_prefix_length(
                        min(ids[low:end]), max(ids[low:end])
                    )
                arcs.append(
                    (
                        byte,
                        build_state(low, end, depth + 1, prefix_length),
                        ids[low][n_emitted:prefix_length],
                    )
                )
                low = end
            return states.setdefault((*arcs, *final_arcs), len(states))

        build_state(0, len(words), 0, 0)
        arcs = [
            (state_id * _LABELS + arc[0], *arc[1:])
            for state, state_id in states.items()
            for arc in state
        ]
        return cls(
            np.array([key for key, _, _ in arcs], np.int64),
            np.array([target for _, target, _ in arcs], np.int32),
            np.array([token for _, _, output in arcs for token in output], np.int32),
            sizes_to_offsets([len(output) for _, _, output in arcs]),
        )

    @property
    def n_states(self) -> int:
        return int(self.arcs[-1]) // _LABELS + 1 if len(self.arcs) else 1

    def look_up(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return a mask of the words in the lexicon, and each word's token ids (empty for unknown words)."""
        sizes = words.sizes
        outputs = RaggedArray(self.outputs, self.output_bounds)
        is_known = np.zeros(len(sizes), bool)
        paths = RaggedArray(
            np.zeros(len(words.data) + len(sizes), np.int64),
            sizes_to_offsets(sizes + 1),
        )
        labels = np.insert(words.data.astype(np.int16), words.bounds[1:], _END)
        active_rows = np.arange(len(sizes) if len(self.arcs) else 0)
        positions = paths.bounds[active_rows]
        states = np.full(len(active_rows), self.n_states - 1)
        while len(active_rows):
            arc_keys = states * _LABELS + labels[positions]
            arc_indices = paths.data[positions] = np.searchsorted(
                self.arcs[:-1], arc_keys
            )
            has_arc = self.arcs[arc_indices] == arc_keys
            is_last = labels[positions] == _END
            is_known[active_rows[has_arc & is_last]] = True
            can_advance = has_arc & ~is_last
            active_rows = active_rows[can_advance]
            positions = positions[can_advance] + 1
            states = self.targets[arc_indices[can_advance]].astype(np.int64)
        accepted_paths = paths.where(np.repeat(is_known, sizes + 1))
        emitted_ids = outputs.take(accepted_paths.data)
        return is_known, RaggedArray(
            emitted_ids.data, emitted_ids.bounds[accepted_paths.bounds]
        )


def _common_prefix_length(smallest: tuple, largest: tuple) -> int:
    return next(
        (i for i, pair in enumerate(zip(smallest, largest)) if pair[0] != pair[1]),
        len(smallest),
    )

"""Byte-level BPE: pre-tokenization of text into words, and merging of each word's bytes into tokens."""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Collection
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.ragged import RaggedArray, sizes_to_offsets

# Words up to this length are merged in a vectorized batch; longer ones individually, using a heap.
MAX_SHORT_WORD_LENGTH = 48

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_MERGE_RANK = np.iinfo(np.int32).max

# Suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Letters and numbers added in Unicode 16.0. Tokenizers recognize them; Python before 3.14 does not.
_NEW_LETTER = re.compile(
    "[Ᲊ-ᲊꟋ-ꟍꟚ-Ƛ\U000105c0-\U000105f3\U00010d4a-\U00010d65\U00010d6f-\U00010d85"
    "\U00010ec2-\U00010ec4\U00011380-\U00011389\U0001138b\U0001138e\U00011390-\U000113b5\U000113b7"
    "\U000113d1\U000113d3\U00011bc0-\U00011be0\U00013460-\U000143fa\U00016100-\U0001611d"
    "\U00016d40-\U00016d6c\U00018cff\U0001e5d0-\U0001e5ed\U0001e5f0]"
)
_NEW_NUMBER = re.compile(
    "[\U00010d40-\U00010d49\U000116d0-\U000116e3\U00011bf0-\U00011bf9\U00016130-\U00016139"
    "\U00016d70-\U00016d79\U0001ccf0-\U0001ccf9\U0001e5f1-\U0001e5fa]"
)


class Vocabulary(NamedTuple):
    """Tokens and merge rules as flat arrays, usable directly from a memory-mapped file.

    ``pairs`` holds ``left << 32 | right`` in ascending order. Pair ``i`` has rank ``ranks[i]`` and
    merges into the token ``merged[ranks[i]]``.
    """

    token_bytes: np.ndarray
    token_bounds: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Return each word's token ids by repeatedly merging its lowest-ranked pair (leftmost on ties)."""
        symbols = RaggedArray(self.byte_ids[words.data], words.bounds)
        sizes = words.sizes
        output = RaggedArray(np.full(len(words.data), -1, np.int32), words.bounds)
        for row in np.flatnonzero(sizes > MAX_SHORT_WORD_LENGTH):
            output.row(row)[:] = self._merge_long(symbols.row(row))

        # Each merge shortens a word by one symbol, so it joins the batch for the next smaller width.
        max_width = min(MAX_SHORT_WORD_LENGTH, sizes.max(initial=0))
        rows, (ids, ranks) = np.zeros(0, np.int64), np.zeros(
            (2, 0, max_width), np.int32
        )
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(sizes == width)
            new_ids = symbols.take(new_rows).data.reshape(-1, width)
            rows = np.concatenate((rows, new_rows))
            ids = np.concatenate((ids, new_ids))
            new_ranks = np.full(new_ids.shape, _NO_MERGE_RANK, np.int32)
            new_ranks[:, :-1] = self._rank(new_ids[:, :-1], new_ids[:, 1:])
            ranks = np.concatenate((ranks, new_ranks))
            is_done = ranks.min(axis=1) == _NO_MERGE_RANK
            output.data[output.bounds[rows[is_done], None] + np.arange(width)] = ids[
                is_done
            ]
            rows, (ids, ranks) = rows[~is_done], self._merge_once(
                ids[~is_done], ranks[~is_done]
            )
        return output.where(output.data >= 0)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs[:-1], pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], _NO_MERGE_RANK
        )

    def _merge_once(
        self, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row. ``ranks`` holds each symbol's merge rank with the next."""
        rows = np.arange(len(ids))
        merge_pos = ranks.argmin(axis=1)
        width = ids.shape[1] - 1
        merged_ids = self.merged[ranks[rows, merge_pos]]
        is_prefix = np.arange(width) < merge_pos[:, None]
        ids, ranks = (
            np.where(is_prefix, matrix[:, :-1], matrix[:, 1:])
            for matrix in (ids, ranks)
        )
        ids[rows, merge_pos] = merged_ids
        for left in (merge_pos - 1, merge_pos):
            in_bounds = (left >= 0) & (left < width - 1)
            row, column = rows[in_bounds], left[in_bounds]
            ranks[row, column] = self._rank(ids[row, column], ids[row, column + 1])
        return ids, ranks

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        """Return the word's token ids, each at the offset of its first byte, with -1 elsewhere."""
        ids = symbols.tolist()
        ranks = [*self._rank(symbols[:-1], symbols[1:]).tolist(), _NO_MERGE_RANK]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE_RANK
        )
        rank_cache: dict[tuple[int, int], int] = {}
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[pos], ranks[right] = (
                int(self.merged[rank]),
                -1,
                _NO_MERGE_RANK,
                _NO_MERGE_RANK,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < len(ids):
                    pair = ids[left], ids[next_pos[left]]
                    if pair not in rank_cache:
                        rank_cache[pair] = int(self._rank(*np.array(pair)))
                    ranks[left] = rank_cache[pair]
                    if ranks[left] != _NO_MERGE_RANK:
                        heapq.heappush(heap, (ranks[left], left))
        return ids


def read_tokenizer(path: str | Path) -> tuple[Vocabulary, dict[bytes, int]]:
    """Read the vocabulary and special tokens from a byte-level BPE file in the ``tokenizers`` format."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        model.get("type") != "BPE"
        or not model.get("merges")
        or any(map(model.get, model_options)),
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("use_regex") is False,
        pre_tokenizer.get("add_prefix_space") or spec.get("normalizer"),
        *(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    token_to_id = model["vocab"]
    byte_to_char = _bytes_to_unicode()
    special_tokens = {token["content"].encode(): token["id"] for token in added_tokens}
    char_to_byte = {ord(character): byte for byte, character in enumerate(byte_to_char)}
    id_to_bytes = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in token_to_id.items()
    }
    id_to_bytes |= {token_id: content for content, token_id in special_tokens.items()}
    tokens = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    pairs = np.array(
        [token_to_id[left] << 32 | token_to_id[right] for left, right in merges]
    )
    vocabulary = Vocabulary(
        token_bytes=np.frombuffer(b"".join(tokens), np.uint8),
        token_bounds=sizes_to_offsets([len(token) for token in tokens]),
        byte_ids=np.array(
            [token_to_id[character] for character in byte_to_char], np.int32
        ),
        pairs=np.sort(pairs),
        ranks=np.argsort(pairs).astype(np.int32),
        merged=np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        ),
    )
    return vocabulary, special_tokens


def pre_tokenize(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words, and return the words with each text's offset into them.

    A word is a special token, a contraction, a run of whitespace, or a run of letters, of numbers or
    of other characters with at most one leading space.
    """
    encoded = RaggedArray.of_bytes(texts)
    characters = RaggedArray.of_characters(texts)
    offsets = np.flatnonzero(np.append(encoded.data & 0xC0 != 0x80, True))
    special_spans = np.searchsorted(
        offsets, _find_special_token_spans(encoded, special_tokens)
    )
    is_boundary = np.zeros(len(offsets), bool)
    is_boundary[characters.bounds] = is_boundary[special_spans] = True

    code_points = characters.data
    char_classes = characters.map_characters(_classify_character, np.uint8).data
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word, and attach it to the word if it is a space.
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + step]]
            matches = matches[code_points[matches + step] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    starts = offsets[is_start]
    return RaggedArray(encoded.data, starts).to_binaries(), np.searchsorted(
        starts, encoded.bounds
    )


def _find_special_token_spans(
    texts: RaggedArray, special_tokens: Collection[bytes]
) -> np.ndarray:
    data = texts.data.tobytes()
    offsets = texts.bounds.tolist()
    spans = []
    if present_tokens := sorted(
        (token for token in special_tokens if token in data), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        spans = [
            match.span()
            for bounds in zip(offsets, offsets[1:])
            for match in pattern.finditer(data, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category == "L" or _NEW_LETTER.match(character):
        return _LETTER
    if category == "N" or _NEW_NUMBER.match(character):
        return _NUMBER
    return _SPACE if category == "Z" or character in "\t\n\v\f\r\x85" else _OTHER


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary file characters: visible bytes to themselves, the rest to U+0100 onward."""
    non_printable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]

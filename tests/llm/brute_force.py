"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def contamination(
    text: str | None, items: list[tuple], window: int = 10
) -> tuple[int, int, list]:
    """Return a document's word count, contaminated word count and longest match per matching item."""

    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words = tokenize(text)
    hit_positions = set()
    matches = []
    word_positions = defaultdict(list)
    for pos, word in enumerate(words):
        word_positions[word].append(pos)
    for item_id, item_text in {
        (item_id, item_text or "") for item_id, item_text in items
    }:
        item_words, candidates = tokenize(item_text), []
        for start, word in enumerate(item_words):
            for pos in word_positions[word]:
                length = 0
                max_length = min(len(item_words) - start, len(words) - pos)
                while (
                    length < max_length
                    and item_words[start + length] == words[pos + length]
                ):
                    length += 1
                if length >= min(window, len(item_words)):
                    hit_positions.update(range(pos, pos + length))
                    candidates.append((-length, pos, start))
        if candidates:
            length, pos, start = min(candidates)
            matches.append(
                (None if item_id is None else str(item_id), -length, pos, start)
            )
    return (
        len(words),
        len(hit_positions),
        sorted(matches, key=lambda match: (match[0] or "", *match[1:])),
    )


def shingles(text: str | None, width: int = 5) -> frozenset[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def links(sets: list[frozenset], threshold: Fraction) -> list[tuple[int, int]]:
    return [
        (left, right)
        for (left, set_a), (right, set_b) in combinations(enumerate(sets), 2)
        if (overlap := len(set_a & set_b))
        and overlap >= threshold * (len(set_a) + len(set_b) - overlap)
    ]


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[set[int]]:
    """Return the members of each node's connected component."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        merged = components[left] | components[right]
        for node in merged:
            components[node] = merged
    return components


def remove_repeated_spans(
    texts: list[str | None], length: int, keep_first: bool
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_positions = defaultdict(list)
    for row, data in enumerate(encoded):
        for offset in range(len(data) - length + 1):
            window_positions[data[offset : offset + length]].append((row, offset))
    masks = [bytearray(len(data)) for data in encoded]
    for occurrences in window_positions.values():
        for row, offset in occurrences[keep_first:] if len(occurrences) > 1 else []:
            masks[row][offset : offset + length] = b"x" * length
    spans = ([run.span() for run in re.finditer(b"x+", mask)] for mask in masks)
    remaining = (
        bytes(byte for byte, masked in zip(*pair) if not masked)
        for pair in zip(encoded, masks)
    )
    return list(zip(spans, remaining))


def find_base_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match: str) -> bool:
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(reversed(get_digits(match)))
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(float, m.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 14 <= len(get_digits(m)) <= 19 and passes_luhn(m),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 10 <= len(get_digits(m)) <= 15,
        ),
    ]
    spans = [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values: object) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(
    leaves: list[tuple], fan_out: int
) -> tuple[str | None, list[tuple[str, list]]]:
    """Return the Merkle root and each leaf's subroot and proof, given (group, id, digest) leaves."""
    proofs = [[] for _ in leaves]
    subroots = {}
    groups = defaultdict(list)

    def reduce_to_root(level: list[tuple[str, list[int]]]) -> tuple[str, list[int]]:
        while len(level) > 1:
            chunks, level = [
                level[i : i + fan_out] for i in range(0, len(level), fan_out)
            ], []
            for chunk in chunks:
                digests = [digest for digest, _ in chunk]
                for position, (_, leaf_rows) in enumerate(chunk):
                    for row in leaf_rows:
                        proofs[row].append(
                            (position, digests[:position] + digests[position + 1 :])
                        )
                level.append(
                    (
                        sha256(*digests),
                        [row for _, leaf_rows in chunk for row in leaf_rows],
                    )
                )
        return level[0]

    for row in sorted(
        range(len(leaves)),
        key=lambda row: [(part is not None, part) for part in leaves[row]],
    ):
        groups[leaves[row][0]].append((leaves[row][2], [row]))
    group_roots = [reduce_to_root(level) for level in groups.values()]
    for digest, leaf_rows in group_roots:
        subroots.update(dict.fromkeys(leaf_rows, digest))
    root = reduce_to_root(group_roots)[0] if group_roots else None
    return root, [(subroots[row], proof) for row, proof in enumerate(proofs)]


def folded(digest: str, proof: list[tuple[int, list[str]]]) -> str:
    for position, siblings in proof:
        digest = sha256(*siblings[:position], digest, *siblings[position:])
    return digest


def find_edit_neighbours(word_counts: dict[str, int]) -> dict[str, set[str]]:
    """Map each word to the words one insertion, deletion or substitution away."""
    neighbours = {word: set() for word in word_counts}
    deletion_index = defaultdict(set)
    for word in word_counts:
        for i in range(len(word)):
            deletion_index[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), substitutions in deletion_index.items():
        deletions = {prefix + suffix} & neighbours.keys()
        for word in substitutions | deletions:
            neighbours[word] |= (substitutions | deletions) - {word}
    return neighbours


def find_spelling_variants(counts: dict[str, int], dominance: int = 10) -> list[tuple]:
    """Return (word, dominant form, root form, count, neighbour count, dominant form count) per word."""
    neighbours = find_edit_neighbours(counts)
    forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if best is not None and counts[best] >= dominance * counts[word]:
            forms[word] = best

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def strip_boilerplate(
    texts: list[str], max_ratio: float = 0.01, min_pages: int = 3
) -> list[str]:
    """Remove boilerplate from texts of the host "site". Assumes no blank or whitespace-padded lines."""
    pages = {tuple(text.split("\n")) for text in texts}

    def is_frequent(count: int) -> bool:
        return count >= min_pages and count / len(pages) > max_ratio

    def byte_size(lines) -> int:
        return len("".join(lines).encode())

    def sort_key(page: tuple) -> tuple:
        return (
            byte_size(page),
            hashlib.md5("\n".join(("+site", *page)).encode()).hexdigest(),
        )

    def get_bigrams(lines) -> set:
        return set().union(*(shingles(line, 2) for line in lines))

    pages_by_line = {
        line: [page for page in pages if line in page]
        for page in pages
        for line in page
    }
    frequent = {
        line: line_pages
        for line, line_pages in pages_by_line.items()
        if is_frequent(len(line_pages))
    }
    content = {page: [line for line in page if line not in frequent] for page in pages}

    def is_near_duplicate(page: tuple, other: tuple) -> bool:
        is_similar_size = max(byte_size(page), byte_size(other)) <= 2 * min(
            byte_size(page), byte_size(other)
        )
        bigrams = get_bigrams(content[page])
        return (
            page != other
            and is_similar_size
            and 2 * len(bigrams & get_bigrams(other)) >= len(bigrams)
        )

    counts, owners = {}, {}
    for line, line_pages in frequent.items():
        exemplar = max(
            line_pages,
            key=lambda p: (byte_size(p) - 2 * byte_size(content[p]), *sort_key(p)),
        )
        if is_frequent(
            count := sum(not is_near_duplicate(page, exemplar) for page in line_pages)
        ):
            counts[line] = count
    for page in sorted(
        (page for page in pages if counts.keys() >= set(page)), key=sort_key
    ):
        rarest_lines = [
            line for line in page if counts[line] <= 2 * min(map(counts.get, page))
        ]
        owners.update(
            dict.fromkeys(rarest_lines * (byte_size(rarest_lines) >= 200), page)
        )
    inputs = (tuple(text.split("\n")) for text in texts)
    cleaned = (
        [line for line in page if line not in counts or owners.get(line) == page]
        for page in inputs
    )
    return ["\n".join(lines) for lines in cleaned]

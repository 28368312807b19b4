import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import repeats
from riskloom.llm.ragged import RaggedArray
from riskloom.llm.repeats import SEGMENTS_PER_SHARD, remove_repeats
from riskloom.llm.suffix_arrays import longest_previous_factors
from tests.llm import brute_force
from tests.llm.made_up import (
    check_and_collect,
    documents,
    edited,
    sort_rows,
    generate_text,
)


def make_corpus() -> list[str | None]:
    rng = random.Random(3)
    passage = generate_text(rng, 60, "fr")
    page = generate_text(rng, 300)
    at_threshold = rng.randbytes(100).hex()
    below_threshold = rng.randbytes(100).hex()[1:]
    split_text = rng.randbytes(150).hex()
    return [
        *(
            f"{generate_text(rng, rng.randint(0, 40))} {passage} {generate_text(rng, rng.randint(0, 40))}"
            for _ in range(25)
        ),
        *(page, page, edited(rng, page, 1), edited(rng, page, 6)),
        *(
            f"<{at_threshold}>",
            f"[{at_threshold}]",
            f"<{below_threshold}>",
            f"[{below_threshold}]",
        ),
        *(split_text[:150], split_text[150:], split_text),
        *("a" * 200, "b" * 201, "xyz" * 400, "\0" * 700, "c" * 230, "c" * 230),
        *(
            (rng.randbytes(half_period).hex() * 101)[: 200 + 2 * half_period]
            for half_period in (1, 7, 30, 60, 99, 150)
        ),
        f"{generate_text(rng, 20_000, 'ru')} {page[500:900]}",
        *(None, "", "short", "short"),
    ]


@settings(deadline=None)
@given(st.lists(st.text("a\0", max_size=16), min_size=1, max_size=5), st.integers(1, 5))
def test_longest_previous_factors_match_brute_force(texts, min_length):
    rows = RaggedArray.of_bytes(pa.array(texts))
    suffixes = [text[pos:] for text in texts for pos in range(len(text))]
    expected_lengths = [
        max(
            (
                len(os.path.commonprefix([suffix, earlier]))
                for earlier in suffixes[:pos]
            ),
            default=0,
        )
        for pos, suffix in enumerate(suffixes)
    ]
    positions, sources, lengths = longest_previous_factors(rows, min_length)
    assert dict(zip(positions, lengths)) == {
        pos: size for pos, size in enumerate(expected_lengths) if size >= min_length
    }
    for pos, source, size in zip(positions, sources, lengths):
        assert source < pos and suffixes[source][:size] == suffixes[pos][:size]


@pytest.mark.parametrize(
    "length, keep_first, shard_pieces",
    [
        (200, True, SEGMENTS_PER_SHARD),
        (200, False, SEGMENTS_PER_SHARD),
        (200, False, 3),
        (24, True, 3),
    ],
)
def test_remove_repeats_matches_brute_force(
    spark, configure, length, keep_first, shard_pieces
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    texts = make_corpus()
    docs = documents(spark, list(enumerate(texts))[::-1])
    result = remove_repeats(docs, length, keep_first, shard_pieces=shard_pieces)
    expected = (
        (
            doc_id,
            len((texts[doc_id] or "").encode()) - len(kept_bytes),
            spans,
            kept_bytes,
        )
        for doc_id, (spans, kept_bytes) in enumerate(
            brute_force.remove_repeated_spans(texts, length, keep_first)
        )
    )
    assert check_and_collect(
        result, "doc_id", "n_removed", "removed_spans", "kept_bytes"
    ) == sort_rows(expected)


def test_suffix_arrays_stay_bounded_for_highly_repeated_passage(spark, monkeypatch):
    rng = random.Random(31)
    match_count = spark.sparkContext.accumulator(0)

    def factors_spy(texts: RaggedArray, min_length: int) -> tuple:
        if len(texts.sizes) >= 2 * SEGMENTS_PER_SHARD:
            raise ValueError("a shard has outgrown its bound")
        factors = longest_previous_factors(texts, min_length)
        match_count.add(len(factors[0]))
        return factors

    monkeypatch.setattr(repeats, "longest_previous_factors", factors_spy)
    passage = generate_text(rng, 35, "fr")
    texts = [
        f"{generate_text(rng, 40)} {passage} {generate_text(rng, 40)}"
        for _ in range(1000)
    ]
    actual = check_and_collect(
        remove_repeats(documents(spark, list(enumerate(texts)))), "doc_id", "kept_bytes"
    )
    assert actual == sort_rows(
        enumerate(
            kept_bytes
            for _, kept_bytes in brute_force.remove_repeated_spans(texts, 200, True)
        )
    )
    assert match_count.value > 0


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_duplicate_rows_and_null_ids(spark, keep_first):
    rng = random.Random(4)
    duplicate_text, shared_text, unique_text = (
        generate_text(rng, 60) for _ in range(3)
    )
    docs = documents(
        spark,
        [
            (1, duplicate_text),
            (1, duplicate_text),
            (None, shared_text),
            (2, shared_text),
            (2, unique_text),
            (None, None),
        ],
    )
    first_occurrences = [(1, duplicate_text), (1, duplicate_text), (2, shared_text)]
    expected = [(doc_id, text * keep_first) for doc_id, text in first_occurrences] + [
        (2, unique_text),
        (None, ""),
        (None, ""),
    ]
    assert check_and_collect(
        remove_repeats(docs, keep_first=keep_first), "doc_id", "kept_text"
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.decontamination import (
    BLOCK_BYTES,
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from riskloom.llm.suffix_arrays import SuffixArray
from tests.llm import brute_force
from tests.llm.made_up import (
    check_and_collect,
    documents,
    sort_rows,
    generate_text,
    with_colliding_columns,
    words,
)

RNG = random.Random(1)
LONG_ITEM = words(RNG, 40)
OTHER_ITEM = words(RNG, 25)
BENCHMARK_ITEMS = [
    (10, " ".join(LONG_ITEM)),
    (10, " ".join(LONG_ITEM)),
    (9, " ".join(LONG_ITEM[20:] + OTHER_ITEM)),
    (2, "Short Ñandú item"),
    (2, "same id, other text"),
    (None, "an item without an id"),
    (3, "0 " * 30),
    (4, None),
    (5, " ?! "),
]
DOCS = [
    (1, f"{generate_text(RNG, 5)} {' '.join(LONG_ITEM)} {generate_text(RNG, 5)}"),
    (2, ", ".join(LONG_ITEM[:10]).upper()),
    (3, " ".join(LONG_ITEM[:9])),
    (4, " ".join(LONG_ITEM[9:18])),
    (5, "SHORT Ñandú ITEM and short ñandú item and short Ñandú item"),
    (5, "SHORT Ñandú ITEM and short ñandú item and short Ñandú item"),
    (None, "An item without an ID; same id - other text."),
    (6, "0," * 75),
    (7, f"{generate_text(RNG, 150_000, 'de')} {' '.join(OTHER_ITEM[-10:])}"),
    (8, None),
    (9, ""),
    (0, " ".join(LONG_ITEM)),
]


@pytest.fixture
def benchmark(spark):
    return with_colliding_columns(
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=60),
    st.lists(st.integers(1, 2), min_size=1, max_size=7),
    st.sampled_from([2, 2**20, 2**30]),
)
def test_binary_search_finds_every_occurrence(text, pattern, alphabet_size):
    index = SuffixArray(np.array(text, np.int32), alphabet_size, 7)
    (low,), (high,) = index.find(np.array([pattern + [0] * (7 - len(pattern))]))
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.positions[low:high]) == expected


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 700], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force(spark, benchmark, block_bytes):
    result = find_contamination(
        documents(spark, DOCS), benchmark, block_bytes=block_bytes
    )
    expected = [
        (doc_id, *brute_force.contamination(text, BENCHMARK_ITEMS))
        for doc_id, text in DOCS
    ]
    columns = "doc_id", "n_words", "n_hit", "matches", "contaminated"
    assert check_and_collect(result, *columns) == sort_rows(
        (*row, row[2] > 0) for row in expected
    )


def test_finds_overlapping_matches_with_small_vocabulary(spark):
    rng = random.Random(2)
    items, docs = (
        [
            (i, " ".join(rng.choices("ab", k=rng.randint(0, max_words))))
            for i in range(40)
        ]
        for max_words in (12, 40)
    )
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = find_contamination(documents(spark, docs), benchmark, window=4)
    expected = (
        (doc_id, *brute_force.contamination(text, items, 4)) for doc_id, text in docs
    )
    assert check_and_collect(
        result, "doc_id", "n_words", "n_hit", "matches"
    ) == sort_rows(expected)


def test_drops_contaminated_documents_and_leaves_others_unchanged(spark, benchmark):
    docs = documents(spark, DOCS).withColumn("contaminated", F.lit("mine"))
    clean_docs = decontaminate(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert check_and_collect(clean_docs, "doc_id", "contaminated") == [
        (doc_id, "mine") for doc_id in (3, 4, 8, 9)
    ]


def test_longest_match_per_item_breaks_ties_by_lowest_doc_id(spark, benchmark):
    longest_matches = find_longest_matches(
        find_contamination(documents(spark, DOCS), benchmark)
    )
    assert tuple(longest_matches.where("item_id = '10'").first()) == (
        "10",
        3,
        40,
        0,
        0,
        0,
    )


def test_handles_empty_corpus_and_empty_benchmark(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert decontaminate(documents(spark, DOCS), benchmark.limit(0)).count() == len(
        DOCS
    )

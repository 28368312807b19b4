"""All words and misspellings in this file are synthetic test data."""

import random
from itertools import product

import pytest

from riskloom.llm.spelling import (
    group_variants,
    find_similar_words,
    vocabulary,
    extract_words,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import documents, with_colliding_columns
from tests.test_lost_executors import lose_executor_data

RNG = random.Random(22)

# The first three characters map to the same reduced-alphabet symbol; the last two sort differently in UTF-16.
WORD_COUNTS = {
    "".join(RNG.choices("aiqbé～\U0001f600", k=RNG.randint(0, 6))): RNG.choice(
        [1, 2, 10, 19, 20, 200, 5000]
    )
    for _ in range(2500)
}


def make_word_counts_df(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(list(rows), "word string, n long")
    )


def is_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def test_similar_words_match_all_pairs_comparison(spark):
    word_counts = list(WORD_COUNTS.items())[:600]
    expected = [
        (*left, *right)
        for left, right in product(word_counts, word_counts)
        if is_one_edit(left[0], right[0])
    ]
    assert_same_rows(
        find_similar_words(make_word_counts_df(spark, word_counts)).collect(), expected
    )


@pytest.mark.parametrize(
    "symbols, bucket_words", [(8, 64), (3, 6)], ids=["default", "crowded"]
)
def test_variant_groups_match_brute_force(spark, symbols, bucket_words):
    grouped = group_variants(
        make_word_counts_df(spark, WORD_COUNTS.items()),
        symbols=symbols,
        bucket_words=bucket_words,
    )
    lose_executor_data(spark)
    assert_same_rows(grouped.collect(), brute_force.find_spelling_variants(WORD_COUNTS))


def test_handles_skew_when_a_third_of_words_share_a_reduced_form(spark, small_slices):
    word_counts = dict(list(WORD_COUNTS.items())[:480]) | {
        "".join(word): 3 for word in product("aiq", repeat=5)
    }
    grouped = group_variants(make_word_counts_df(spark, word_counts.items()))
    assert_same_rows(grouped.collect(), brute_force.find_spelling_variants(word_counts))


def test_handles_chains_ties_duplicates_nulls_and_very_long_words(spark):
    chain = [("z" * (size + 1), 10**size) for size in range(19)]
    long_word = "".join(RNG.choices("abcdefgh", k=200_000))
    typo = long_word[:100_000] + long_word[100_001:]
    edge_cases = [("cat", 1), ("cat", 1), ("cut", 20), ("bat", 20), ("cap", 19)]
    edge_cases += [(None, 5), ("car", None), ("can", 0)]
    grouped = group_variants(
        make_word_counts_df(spark, [*chain, *edge_cases, (long_word, 10), (typo, 1)])
    )
    actual = {row.word: tuple(row[1:]) for row in grouped.collect()}
    assert {actual.pop(word)[1] for word, _ in chain} == {"z" * 19}
    assert actual == {
        "cat": ("bat", "bat", 2, 3, 20),
        "cut": (None, "cut", 20, 1, None),
        "bat": (None, "bat", 20, 1, None),
        "cap": (None, "cap", 19, 1, None),
        long_word: (None, long_word, 10, 1, None),
        typo: (long_word, long_word, 1, 1, 10),
    }


def test_extracts_whole_letter_runs_and_lowercases_only_ascii(spark):
    long_word = "Ab" * 300_000
    rows = [
        (1, "SPELLING, spelling9short ÉCOLIERS"),
        (2, None),
        (3, ""),
        *[(None, f"Écoliers {long_word}")] * 2,
    ]
    result = vocabulary(
        extract_words(documents(spark, [*rows, (4, "écoliers seventh")]))
    )
    assert dict(result.collect()) == {
        "spelling": 2,
        "Écoliers": 3,
        long_word.lower(): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        group_variants(vocabulary(extract_words(documents(spark, [])))).collect() == []
    )


def test_dominance_must_be_greater_than_one(spark):
    with pytest.raises(ValueError, match="dominance"):
        group_variants(make_word_counts_df(spark, []), dominance=1)

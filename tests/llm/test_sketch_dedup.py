import random
from fractions import Fraction

import numpy as np
import pytest

from riskloom.llm.ragged import RaggedArray, sizes_to_offsets
from riskloom.llm.set_sketch import BASE, RATE, Banding, JointEstimate, sketch
from riskloom.llm.sketch_dedup import BLOCK_BYTES, deduplicate, find_duplicate_groups
from tests.llm import brute_force
from tests.llm.made_up import (
    check_and_collect,
    documents,
    edited,
    sort_rows,
    generate_text,
)
from tests.test_lost_executors import lose_executor_data


def build_sketches(sets, **options) -> np.ndarray:
    return sketch(
        RaggedArray(
            np.concatenate(sets), sizes_to_offsets([len(elements) for elements in sets])
        ),
        **options,
    )


def make_overlapping_sketches(
    n_pairs: int, n_left_only: int, n_shared: int, n_right_only: int
) -> tuple:
    """Return the sketches and cardinalities of `n_pairs` pairs of random sets with the given overlap."""
    elements = np.random.default_rng(23).integers(
        -(2**63), 2**63, (n_pairs, n_left_only + n_shared + n_right_only)
    )
    sizes = np.full(n_pairs, n_left_only + n_shared), np.full(
        n_pairs, n_shared + n_right_only
    )
    return (
        build_sketches(elements[:, : n_left_only + n_shared]),
        build_sketches(elements[:, n_left_only:]),
        *sizes,
    )


def make_overlapping_texts() -> list[str]:
    """Generate near-duplicate groups with and without originals, an edit chain, and texts sharing a passage."""
    rng, texts = random.Random(24), []
    for n_words, has_original in [(120, True), (60, False), (200, False)]:
        original = generate_text(rng, n_words)
        texts += [original] * 5 * has_original + [
            edited(rng, original, rng.randint(1, 5)) for _ in range(50)
        ]
    texts.append(generate_text(rng, 100))
    for _ in range(30):
        texts.append(edited(rng, texts[-1], 2))
    passage = generate_text(rng, 60)  # Shared by about a third of the texts.
    texts += [f"{passage} {generate_text(rng, rng.randint(3, 40))}" for _ in range(120)]
    texts += [generate_text(rng, rng.randint(1, 50)) for _ in range(50)]
    return rng.sample(texts, len(texts))


def test_union_sketch_is_elementwise_max_of_subset_sketches():
    elements = np.random.default_rng(25).integers(-(2**63), 2**63, 5000)
    union, empty, *subsets = build_sketches(
        [elements, elements[:0], elements[:1], elements[1:3000], elements[2000:]]
    )
    assert (np.max(subsets, axis=0) == union).all() and not empty.any()
    assert (
        build_sketches([elements[::-1], elements[:1]], part_elements=70)
        == [union, subsets[0]]
    ).all()


@pytest.mark.parametrize("size", [1, 30, 20_000])
def test_registers_are_truncated_exponential_minima(size):
    registers, *_ = make_overlapping_sketches(40, size, 0, 1)
    assert np.mean(BASE ** -registers.astype(float)) * RATE * size == pytest.approx(
        1, abs=0.04
    )


@pytest.mark.parametrize("parts", [(20, 160, 20), (0, 4, 1), (300, 100, 0), (50, 0, 9)])
def test_estimate_maximizes_likelihood_and_approximates_true_jaccard(parts):
    estimate = JointEstimate(*make_overlapping_sketches(300, *parts))
    sizes = sorted((parts[0] + parts[1], parts[1] + parts[2]))
    log_likelihoods = [
        estimate.log_likelihood(np.full(300, j))
        for j in np.linspace(0, sizes[0] / sizes[1], 200)
    ]
    assert (
        estimate.log_likelihood(estimate.similarity)
        >= np.max(log_likelihoods, axis=0) - 1e-6
    ).all()
    assert estimate.similarity.mean() == pytest.approx(parts[1] / sum(parts), abs=0.006)
    assert estimate.similarity.std() < 0.03


@pytest.mark.parametrize(
    "parts, passing", [((20, 160, 20), 3000), ((0, 4, 1), 3000), ((50, 100, 50), 0)]
)
def test_banding_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs(
    parts, passing
):
    assert (
        Banding.for_threshold(0.8)
        .are_candidates(*make_overlapping_sketches(3000, *parts))
        .sum()
        == passing
    )


@pytest.mark.parametrize(
    "threshold, width, block_bytes",
    [("0.8", 4, BLOCK_BYTES), ("0.8", 5, (6000, 6000)), ("0.5", 3, BLOCK_BYTES)],
    ids=["four words", "tiny tiles", "narrow bands"],
)
def test_duplicate_groups_match_brute_force(
    spark, small_slices, threshold, width, block_bytes
):
    texts = make_overlapping_texts()
    shingle_sets = [brute_force.shingles(text, width) for text in texts]
    groups = brute_force.find_connected_components(
        len(shingle_sets), brute_force.links(shingle_sets, Fraction(threshold))
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in enumerate(groups)
    ]
    docs = documents(spark, list(enumerate(texts)))
    result = find_duplicate_groups(
        docs, float(threshold), width, block_bytes=block_bytes
    )
    lose_executor_data(spark)
    assert sorted(result.collect()) == expected


def test_deduplication_handles_edge_cases(spark):
    rng = random.Random(26)
    long_text = " ".join(f"w{number}" for number in range(150_000))
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \t\n", 0, 3),
        *[(4, "Two  WORDS", 1, 4)] * 2,
        (5, "two\nwords", 1, 4),
        (5, "É alone", 1, 5),
        (6, "é alone", 1, 6),
        (None, "two words", 1, 4),
        (None, "without any id", 1, None),
        (7, "a b c d e f g h", 4, 7),
        (8, "a b c d e f g h i", 5, 7),
        (9, long_text, 149_996, -9),
        (-9, edited(rng, long_text, 500), 149_996, -9),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    expected = [
        (doc_id, n_shingles, group_id, doc_id == group_id)
        for doc_id, _, n_shingles, group_id in cases
    ]
    assert sort_rows(map(tuple, find_duplicate_groups(docs).collect())) == sort_rows(
        expected
    )
    canonical_docs = {
        (doc_id, text) for doc_id, text, _, group_id in cases if doc_id == group_id
    }
    assert check_and_collect(deduplicate(docs), "doc_id", "text") == sort_rows(
        canonical_docs
    )


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_banding(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_duplicate_groups(documents(spark, []), threshold=0.01)

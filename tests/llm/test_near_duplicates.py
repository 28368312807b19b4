import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import frames, signature_screen
from riskloom.llm.near_duplicates import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from riskloom.llm.partenum import MAX_RANK, Signatures, shingle_sets
from riskloom.llm.ragged import RaggedArray
from riskloom.sources.files import SharedPath
from riskloom.workspace import shared_root
from tests.llm import brute_force
from tests.llm.made_up import (
    check_and_collect,
    documents,
    edited,
    sort_rows,
    generate_text,
    words,
)


def make_corpus() -> list[tuple]:
    rng = random.Random(5)
    page = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 30_000)
    sliding_words = words(rng, 400)
    boundary_words = [f"w{i}" for i in range(104)]
    texts = [
        *(edited(rng, page, rng.randint(1, 5)) for _ in range(60)),
        *(f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(30)),
        *(
            " ".join(sliding_words[start : start + 120 + start // 10])
            for start in range(0, 200, 10)
        ),
        *(
            " ".join(boundary_words),
            " ".join(boundary_words[:84]),
            " ".join(boundary_words[21:]),
        ),
        *(long_text, edited(rng, long_text, 300)),
        *(
            "Few  WORDS\there",
            "few words here",
            "few words",
            "É",
            "é",
            "la " * 50,
            "la " * 6,
        ),
        *(None, None, "", " \n", ""),
    ]
    rng.shuffle(texts)
    dup_text = generate_text(rng, 30)
    null_id_text = generate_text(rng, 30)
    edge_cases = [
        (500, dup_text),
        (500, dup_text),
        (500, generate_text(rng, 30)),
        (None, dup_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    return [*enumerate(texts), *edge_cases, (500, ""), (None, None)]


def expected_cluster_ids(rows: list[tuple], threshold: Fraction) -> list[int | None]:
    edges = brute_force.links(
        [brute_force.shingles(text) for _, text in rows], threshold
    )
    groups = brute_force.find_connected_components(len(rows), edges)
    return [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAb \t\x1c", max_size=25)), st.integers(1, 5))
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts, width):
    hashed = shingle_sets(pa.array(texts, pa.string()), width)
    expected = [brute_force.shingles(text, width) for text in texts]
    assert hashed.sizes.tolist() == [len(shingle_set) for shingle_set in expected]
    assert len(set(hashed.data)) == len(frozenset().union(*expected))


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from(["1/4", "2/3", "4/5", "1"]),
    st.integers(0),
)
def test_sets_at_similarity_threshold_share_enough_prefix_signatures(
    overlap, left_fraction, ratio, seed
):
    threshold = Fraction(ratio)
    rng = np.random.default_rng(seed)
    features = rng.integers(-(2**63), 2**63, int(overlap / threshold))
    num_left_only = int(left_fraction * (len(features) - overlap))
    signatures = Signatures(
        RaggedArray.of_lists(
            pa.array([features[: num_left_only + overlap], features[num_left_only:]])
        ),
        threshold,
    )
    for selected, min_shared in (
        signatures.heaviest(),
        (signatures.leading(signatures.hashes & MAX_RANK), [1]),
    ):
        left, right = (
            set(signatures.hashes[selected & (signatures.owners == row)])
            for row in (0, 1)
        )
        assert len(left & right) >= max(min_shared)


@pytest.mark.parametrize(
    "threshold, block_shingles", [(0.8, BLOCK_SHINGLES), (0.8, 700), (0.6, 700)]
)
def test_components_match_brute_force(
    spark, configure, monkeypatch, threshold, block_shingles
):
    if block_shingles < BLOCK_SHINGLES:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rows = make_corpus()
    groups = find_near_duplicate_groups(
        documents(spark, rows), threshold, block_shingles=block_shingles
    )
    expected = (
        (doc_id, len(brute_force.shingles(text)), component)
        for (doc_id, text), component in zip(
            rows, expected_cluster_ids(rows, Fraction(str(threshold)))
        )
    )
    assert check_and_collect(
        groups, "doc_id", "n_shingles", "component_id"
    ) == sort_rows(expected)


def test_small_sets_match_when_sharing_only_empty_signatures(spark):
    texts = [
        " ".join(f"{i // 2}-{word}" for word in range(8 + i % 2)) for i in range(12_000)
    ]
    groups = find_near_duplicate_groups(documents(spark, list(enumerate(texts))))
    assert groups.where("component_id <> doc_id - doc_id % 2").count() == 0


def test_prefilter_keeps_all_near_duplicates_and_excludes_quote_only_overlap(
    spark, monkeypatch
):
    for name in ("_BYTES_PER_SIGNATURE_RANGE", "_BYTES_PER_DOCUMENT_RANGE"):
        monkeypatch.setattr(signature_screen, name, 30_000)
    rng = random.Random(19)
    texts_with_quote = [
        f"{generate_text(random.Random(0), 30)} {generate_text(rng, 300)}"
        for _ in range(20)
    ]
    texts = texts_with_quote + [text for _, text in make_corpus()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    candidates = {
        row.doc
        for row in signature_screen.screen_candidates(
            docs, Fraction(4, 5), 5
        ).passed.collect()
    }
    edges = brute_force.links(
        [brute_force.shingles(text) for text in texts], Fraction(4, 5)
    )
    assert candidates >= {doc for edge in edges for doc in edge} and min(
        candidates
    ) >= len(texts_with_quote)


def test_similar_pairs_include_every_edge_between_distinct_sets(spark):
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(make_corpus())]
    sets = [brute_force.shingles(text) for _, text in rows]
    expected = [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in brute_force.links(sets, Fraction(4, 5))
        if sets.index(sets[left]) == left and sets.index(sets[right]) in (left, right)
    ]
    pairs = find_similar_pairs(documents(spark, rows), block_shingles=2000)
    assert sorted(map(tuple, pairs.collect())) == expected


def test_keeps_one_document_per_group(spark):
    rng = random.Random(6)
    page = generate_text(rng, 200)
    unrelated = generate_text(rng, 200)
    near_dup = edited(rng, page, 1)
    rows = [
        (3, page),
        (2, near_dup),
        (2, near_dup),
        (None, page),
        (3, unrelated),
        (4, None),
        (5, None),
        (6, ""),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert check_and_collect(deduplicated, "doc_id", "text") == [
        (2, near_dup),
        (3, unrelated),
        (4, None),
        (5, None),
        (6, ""),
    ]


def test_reuses_prefilter_shingle_counts_and_cleans_up_intermediate_data(spark, capsys):
    scratch_dir = SharedPath(spark, shared_root(spark))
    names_before = set(scratch_dir.names())
    groups = find_near_duplicate_groups(
        documents(spark, [(1, "a b c d e f"), (1, "g"), (2, "A b c d e f")])
    )
    groups.explain()
    assert "Python" not in capsys.readouterr().out
    assert len(set(scratch_dir.names()) - names_before) <= 2
    assert check_and_collect(groups, "doc_id", "n_shingles", "component_id") == [
        (1, 1, 1),
        (1, 2, 1),
        (2, 2, 1),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_deduplication_with_unique_ids_avoids_text_shuffle(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    expected = [(1, "one two three"), (3, "four five"), (4, ""), (5, ""), (6, None)]
    result = drop_near_duplicates(
        documents(spark, [*expected, (2, "One  two three"), (None, "four five")])
    )
    result.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert check_and_collect(result, "doc_id", "text") == sort_rows(expected)

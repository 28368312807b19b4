import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm.manifest import Manifest
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    check_and_collect,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.test_lost_executors import lose_executor_data

FIELDS = ("doc_id", "text", "lang")
RNG = random.Random(21)

# Group sizes fall on both sides of power-of-three boundaries. The last two keys would sort in reverse in UTF-16.
GROUP_SIZES = {"en": 82, None: 9, "": 1, "De": 10, "de": 3, "～": 2, "\U0001f600": 4}
LANGS = [lang for lang, size in GROUP_SIZES.items() for _ in range(size)]
ROWS = [
    (doc_id, generate_text(RNG, 5), lang)
    for doc_id, lang in zip(RNG.sample(range(-50, 500), len(LANGS)), LANGS)
]
ROWS += [
    (600, None, "fr"),
    (601, "", "fr"),
    (602, "-", "fr"),
    (603, generate_text(RNG, 200_000, "ru"), "fr"),
]


def build_expected_tree(rows: list[tuple], fan_out: int) -> tuple:
    return brute_force.build_merkle_tree(
        [(row[2], row[0], brute_force.leaf_digest(*row)) for row in rows], fan_out
    )


def build_expected_audit(rows: list[tuple], fan_out: int) -> list[tuple]:
    root, leaf_proofs = build_expected_tree(rows, fan_out)
    return [
        (row[0], brute_force.leaf_digest(*row), subroot, root, proof, root, True)
        for row, (subroot, proof) in zip(rows, leaf_proofs)
    ]


def sort_by_id(rows) -> list:
    return sorted(rows, key=lambda row: row[0])


@pytest.fixture(scope="module")
def manifest(spark) -> Manifest:
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return Manifest.build(documents(session, ROWS), FIELDS, fan_out=3)


def test_roots_and_proofs_match_reference_merkle_tree(spark, manifest):
    audit = manifest.verify(documents(manifest.nodes.sparkSession, ROWS))
    lose_executor_data(spark)
    assert sort_by_id(audit.collect()) == sort_by_id(build_expected_audit(ROWS, 3))


@pytest.mark.parametrize(
    "langs, fan_out",
    [([], 8), (["en"], 8), (["en", "de"], 8), (["en"] * 9, 8), (["en"] * 40, 36)],
    ids=["empty", "one row", "lone leaves", "a last run of one", "letters as digits"],
)
def test_builds_and_verifies_small_trees(spark, langs, fan_out):
    rows = [(doc_id, "text", lang) for doc_id, lang in enumerate(langs)]
    built_manifest = Manifest.build(documents(spark, rows), FIELDS, fan_out=fan_out)
    assert built_manifest.root == build_expected_tree(rows, fan_out)[0]
    assert sort_by_id(
        built_manifest.verify(documents(spark, rows)).collect()
    ) == build_expected_audit(rows, fan_out)


def test_saved_manifest_detects_modified_and_unknown_rows(spark, tmp_path, manifest):
    manifest.save(str(tmp_path))
    (first_id, _, lang), (second_id, text, _), unchanged = ROWS[:3]
    # Simulate tampering with synthetic changes.
    modified = [(first_id, "forged", lang), (second_id, text, "de"), (600, "", "fr")]
    tampered_docs = documents(spark, [*modified, unchanged, (999, "new", "en")])
    audit = Manifest.load(spark, str(tmp_path)).verify(tampered_docs)
    proofs = {
        row[0]: proof for row, (_, proof) in zip(ROWS, build_expected_tree(ROWS, 3)[1])
    }
    leaves = {row[0]: brute_force.leaf_digest(*row) for row in modified}
    expected = [
        (doc_id, brute_force.folded(leaf, proofs[doc_id]), False)
        for doc_id, leaf in leaves.items()
    ]
    expected += [(unchanged[0], manifest.root, True), (999, None, False)]
    assert_same_rows(
        audit.select("doc_id", "folded_root", "verified").collect(), expected
    )


def test_keeps_duplicate_rows_and_ids_as_leaves_and_deduplicates_subtrees(spark):
    rows = [(1, "same", "en")] * 64
    rows += [(2, "one", "en"), (2, "two", "de"), (None, "a", None), (None, "b", None)]
    built_manifest = Manifest.build(documents(spark, rows), FIELDS)
    assert built_manifest.root == build_expected_tree(rows, 8)[0]
    assert built_manifest.nodes.count() == 7
    assert [
        row.verified for row in built_manifest.verify(documents(spark, rows)).collect()
    ] == [True] * len(rows)


def test_proof_requires_only_nodes_on_its_path(manifest):
    first = manifest.entries.orderBy("path").first()
    last = manifest.entries.orderBy(F.desc("path")).first()
    corrupted = manifest._replace(
        nodes=manifest.nodes.where(~F.array_contains("children", first.leaf))
    )
    requests = with_colliding_columns(
        manifest.entries.where(F.col("id").isin(first.id, last.id))
    )
    proofs = {
        row[0]: proof for row, (_, proof) in zip(ROWS, build_expected_tree(ROWS, 3)[1])
    }
    actual = dict(check_and_collect(corrupted.prove(requests), "id", "proof"))
    assert actual == {first.id: None, last.id: proofs[last.id]}


def test_differences_reports_missing_duplicate_modified_and_unknown_rows(spark):
    rows = [
        (1, "kept"),
        (2, "lost"),
        (3, "twice"),
        (4, None),
        (5, "one"),
        (5, "twin"),
        *[(None, "a")] * 2,
    ]
    # Inject synthetic faults into a copy of the rows.
    corrupted = [
        (1, "kept"),
        (3, "twice"),
        (3, "twice"),
        (4, ""),
        (5, "one"),
        (5, "one"),
        (None, "a"),
        (9, "new"),
    ]
    built_manifest = Manifest.build(documents(spark, rows), FIELDS)
    differences = built_manifest.differences(documents(spark, corrupted))
    assert differences.columns == ["doc_id", "n_expected", "n_found", "n_lost"]
    expected = [
        (2, 1, 0, 1),
        (3, 1, 2, 0),
        (4, 1, 1, 1),
        (5, 2, 2, 1),
        (None, 2, 1, 1),
        (9, 0, 1, 0),
    ]
    assert_same_rows(differences.collect(), expected)
    assert built_manifest.differences(documents(spark, rows[::-1])).isEmpty()
    assert sum(
        row.n_lost for row in built_manifest.differences(documents(spark, [])).collect()
    ) == len(rows)


def test_rejects_fan_out_of_one(spark):
    with pytest.raises(ValueError, match="fan-out"):
        Manifest.build(documents(spark, []), FIELDS, fan_out=1)

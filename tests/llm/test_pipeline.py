import random

import pytest

import corpus_pipeline
from riskloom import workspace
from tests.llm.made_up import (
    check_and_collect,
    documents,
    edited,
    sort_rows,
    generate_text,
)
from tests.llm.test_tokenization import expected_ids
from tests.test_lost_executors import lose_executor_data

RNG = random.Random(18)
ITEM = generate_text(RNG, 20)
NOTICE = "the thing and the shed"
CLEAN_DOCS = [
    (doc_id, generate_text(RNG, 80, lang), lang, "site")
    for doc_id, lang in enumerate(["en", "de", "fr"] * 10)
]
CLEAN_DOCS += [
    (None, generate_text(RNG, 80), None, None),
    (0, generate_text(RNG, 80), "en", "site"),
]
CLEAN_DOCS += [(50, generate_text(RNG, 50_000), "en", "other site")]
FLAWED_DOCS_BY_STAGE = {
    "language_id": [
        (100, None),
        (101, ""),
        (102, "12345 !!!"),
        (103, "日本語のテキスト"),
    ],
    "line_dedup": [(110, NOTICE, "en", "site")],
    "near_duplicates": [
        CLEAN_DOCS[10],
        (120, CLEAN_DOCS[0][1]),
        (121, edited(RNG, CLEAN_DOCS[11][1], 1)),
    ],
    "decontamination": [(130, f"{generate_text(RNG, 60)} {ITEM}")],
    "tokenization": [],
}


def write_tables(spark, folder, rows) -> str:
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture
def written(spark, monkeypatch) -> list:
    """Record each stage's output columns and document IDs, simulating executor data loss after every write."""
    write_and_read = workspace.write_and_read
    stage_outputs = []

    def write_with_executor_loss(df, path):
        stored_df = write_and_read(df, path)
        lose_executor_data(spark)
        if "source" in stored_df.columns:
            stage_outputs.append(
                (stored_df.columns, check_and_collect(stored_df, "doc_id"))
            )
        return stored_df

    monkeypatch.setattr(workspace, "write_and_read", write_with_executor_loss)
    return stage_outputs


def test_each_stage_drops_only_expected_documents(spark, tmp_path, written):
    with_notice = [
        (doc_id, f"{text}\n{NOTICE}", *rest) for doc_id, text, *rest in CLEAN_DOCS[:5]
    ]
    rows = (
        with_notice
        + CLEAN_DOCS[5:]
        + [row for flawed_docs in FLAWED_DOCS_BY_STAGE.values() for row in flawed_docs]
    )
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))

    for (stage_name, _), (columns, ids) in zip(
        corpus_pipeline.STAGES, written, strict=True
    ):
        for row in FLAWED_DOCS_BY_STAGE[stage_name]:
            rows.remove(row)
        assert ids == sort_rows(row[:1] for row in rows)
        assert stage_name == "tokenization" or columns == documents(spark, []).columns
    expected = (
        (doc_id, text, len(text), expected_ids(text), True)
        for doc_id, text, *_ in CLEAN_DOCS
    )
    assert check_and_collect(
        result, "doc_id", "text", "n_chars", "token_ids", "round_trips"
    ) == sort_rows(expected)


def test_keeps_one_intact_document_when_duplicates_make_up_a_third_of_a_host(
    spark, tmp_path
):
    rng, rows, expected = random.Random(19), [], []
    for n_lines, n_words, n_edits in [(12, 20, 1), (3, 120, 2), (2, 40, 1)]:
        original = " \n ".join(generate_text(rng, n_words) for _ in range(n_lines))
        duplicates = [original] * 5 + [
            edited(rng, original, n_edits) for _ in range(15)
        ]
        unique_texts = [generate_text(rng, 80) for _ in range(40)]
        host_docs = list(enumerate(duplicates + unique_texts, len(rows)))
        rows += [
            (doc_id, f"{text}\n{NOTICE}", "en", f"site {n_lines}")
            for doc_id, text in host_docs
        ]
        rows += [
            (len(rows) + n, edited(rng, original, n_edits), "en", f"mirror {n_lines}")
            for n in range(8)
        ]
        expected += [host_docs[0], *host_docs[len(duplicates) :]]
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    assert check_and_collect(result, "doc_id", "text") == sort_rows(expected)


def test_short_pages_sharing_a_long_menu_are_not_treated_as_duplicates(spark, tmp_path):
    rng = random.Random(20)
    menu = "\n".join(generate_text(rng, 10) for _ in range(30))
    bodies = list(
        enumerate(generate_text(rng, n_words) for n_words in [10] * 10 + [400] * 3)
    )
    docs = documents(
        spark, [(doc_id, f"{menu}\n{body}", "en", "site") for doc_id, body in bodies]
    )
    result = corpus_pipeline.strip_boilerplate(spark, docs, str(tmp_path))
    assert check_and_collect(result, "doc_id", "text") == sort_rows(bodies)


def test_strips_shared_template_without_dropping_pages(spark, tmp_path):
    rng = random.Random(28)
    menu = "\n".join(generate_text(rng, 10) for _ in range(30))
    bodies = list(
        enumerate(generate_text(rng, n_words) for n_words in [20] * 60 + [80] * 60)
    )
    rows = [
        (doc_id, f"{menu}\n{body}", "en", f"site {doc_id // 60}")
        for doc_id, body in bodies
    ]
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    assert check_and_collect(result, "doc_id", "text") == sort_rows(bodies)


def test_tokenize_overwrites_existing_output_columns(spark, tmp_path):
    docs = documents(spark, [(1, "the thing")])
    columns = ("token_ids", "n_tokens", "round_trips")
    result = corpus_pipeline.tokenize(
        spark, docs.withColumns(dict.fromkeys(columns, docs.text)), str(tmp_path)
    )
    assert check_and_collect(result, *columns) == [
        (ids := expected_ids("the thing"), len(ids), True)
    ]


def test_later_stages_keep_rows_with_null_or_empty_text(spark, tmp_path):
    rows = [(1, None), (2, ""), (None, None)]
    data_dir = write_tables(spark, tmp_path, rows)
    docs = documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert check_and_collect(stage(spark, docs, data_dir), "doc_id", "text") == rows


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []

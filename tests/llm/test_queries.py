import hashlib
import html
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from riskloom.llm import queries, queries_sql
from riskloom.llm.boilerplate import find_boilerplate_lines
from riskloom.llm.tables import read_table
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.test_neighbours import find_exact_neighbours
from tests.llm.test_tokenization import expected_ids


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    """Read a column into a dict keyed by the table's ID (its first column)."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.texts_without_boilerplate, queries_sql.TEXTS_WITHOUT_BOILERPLATE),
        (queries.sketched_duplicate_groups, queries_sql.FOUR_WORD_DUPLICATE_GROUPS),
    ],
    ids=["contamination", "near duplicates", "boilerplate", "sketched duplicates"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.register(name, pq.read_table(f"{sample_dir}/{name}.parquet"))
    result = query(spark, sample_dir)
    expected = connection.execute(statement)
    assert result.columns == [field[0] for field in expected.description]
    assert_same_rows(result.collect(), expected.fetchall())


def test_boilerplate_removal_plans_have_no_python_operators(spark, sample_dir, capsys):
    find_boilerplate_lines(read_table(spark, sample_dir, "documents")).explain()
    queries.texts_without_boilerplate(spark, sample_dir).explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)


def test_embedding_neighbours_meet_target_recall(spark, sample_dir):
    vectors = column(sample_dir, "embeddings", "embedding")
    exact = find_exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    result = queries.embedding_neighbours(spark, sample_dir)
    actual = {(row.query_id, row.vec_id, row.score) for row in result.collect()}
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert len(actual) == len(exact)
    assert sum(
        (query_id, vec_id, score) in actual for query_id, _, vec_id, score in exact
    ) >= 0.9 * len(exact)


def test_token_digests(spark, sample_dir):
    expected = [
        (
            doc_id,
            len(ids := expected_ids(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in column(sample_dir, "documents", "text").items()
    ]
    assert_same_rows(queries.token_round_trip(spark, sample_dir).collect(), expected)


def test_extracted_articles_match_article_tag_text(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        article = re.search("(?s)<article>.*</article>", page)[0]
        return " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())

    texts = {
        page_id: extract_article_text(page)
        for page_id, page in column(sample_dir, "pages", "html").items()
    }
    result = queries.page_articles(spark, sample_dir).drop("url")
    assert_same_rows(
        result.collect(),
        [(page_id, text, len(text)) for page_id, text in texts.items()],
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    labels = column(sample_dir, "documents", "lang")
    rows = queries.document_languages(spark, sample_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.15 < len(held_out) / len(rows) < 0.25
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.ambiguous for row in rows) <= 0.01 * len(rows)


def test_quality_filter_accuracy_on_held_out_documents(spark, sample_dir):
    quality, toxic = (
        column(sample_dir, "labels", name) for name in ("quality", "toxic")
    )
    rows = queries.document_grades(spark, sample_dir).where("held_out").collect()
    is_clean = {doc_id: quality[doc_id] == 1 and toxic[doc_id] == 0 for doc_id in toxic}
    is_correct = [
        row.keep == is_clean[row.doc_id] for row in rows if row.doc_id in is_clean
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_personal_data_digests(spark, sample_dir):
    expected = []
    for doc_id, text in column(sample_dir, "documents", "text").items():
        spans = brute_force.find_base_personal_data(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in queries.BASE_PII_KINDS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    result = queries.personal_data_spans(spark, sample_dir)
    assert_same_rows(result.drop("spans").collect(), expected)
    assert not result.where("spans LIKE '%secret:%'").isEmpty()


def test_repeat_removal_digests(spark, sample_dir):
    texts = column(sample_dir, "documents", "text")
    deduplicated = brute_force.remove_repeated_spans(
        list(texts.values()), 200, keep_first=False
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(texts.items(), deduplicated)
    ]
    assert_same_rows(
        queries.texts_without_repeats(spark, sample_dir).collect(), expected
    )

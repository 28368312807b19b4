import random
from functools import partial

import pytest

from riskloom.llm.boilerplate import find_boilerplate_lines, remove_boilerplate
from riskloom.operators.skew import SALT_COLUMN
from tests.llm import brute_force
from tests.llm.made_up import (
    check_and_collect,
    documents,
    edited,
    sort_rows,
    generate_text,
)

parametrize_join_strategies = pytest.mark.parametrize(
    "remove",
    [remove_boilerplate, partial(remove_boilerplate, broadcast_lines=0)],
    ids=["broadcast", "salted"],
)


def test_line_frequency_is_computed_per_host(spark):
    small_rows = [(i, f"Menu\nsmall {i}", None, "small") for i in range(4)]
    large_rows = [
        (i, "Menu\n" * (i < 15) + f"large {i}", None, "large") for i in range(10, 30)
    ]
    docs = documents(spark, small_rows + large_rows)
    boilerplate = find_boilerplate_lines(docs, max_ratio=0.25).select(
        "host", "pages", "host_pages"
    )
    assert [tuple(row) for row in boilerplate.collect()] == [("small", 4, 4)]
    expected = [(i, f"small {i}", 1) for i in range(4)] + [
        (*row[:2], 0) for row in large_rows
    ]
    cleaned = remove_boilerplate(docs, max_ratio=0.25)
    assert check_and_collect(cleaned, "doc_id", "text", "n_lines_dropped") == sort_rows(
        expected
    )


@parametrize_join_strategies
def test_handles_edge_case_rows(spark, remove):
    unique_text = "\n".join(f"line {i}" for i in range(30_000))
    cases = [
        (1, " Menu\r\n\nkept\nMenu\n", None, "\nkept\n", 5, 2),
        (1, "Menu", None, "", 1, 1),
        (1, "Menu", "other", "Menu", 1, 0),
        (None, "echo\necho\necho\nMenu", None, "echo\necho\necho", 4, 1),
        (2, "Menu\n" * 30_000 + unique_text, None, unique_text, 60_000, 30_000),
        *[(3, "thrice\n", None, "thrice\n", 2, 0)] * 3,
        *[(3, "Menu\n", None, "", 2, 1)] * 3,
        (4, None, None, None, 0, 0),
        (5, "", None, "", 0, 0),
    ]
    docs = documents(
        spark, [(doc_id, text, None, host) for doc_id, text, host, *_ in cases]
    )
    result = check_and_collect(
        remove(docs), "doc_id", "source", "text", "n_lines", "n_lines_dropped"
    )
    assert result == sort_rows((doc_id, *rest) for doc_id, _, *rest in cases)


def test_duplicate_texts_count_as_one_page_per_host(spark):
    duplicates = [
        (i, "Menu\nstory\nend" + " " * (i % 3), None, "site") for i in range(400)
    ]
    unique_rows = [(i, f"Menu\npage {i}", None, "site") for i in (400, 401)]
    docs = documents(spark, duplicates + unique_rows)
    assert [
        (row.pages, row.host_pages) for row in find_boilerplate_lines(docs).collect()
    ] == [(3, 3)]
    expected = (
        (doc_id, text.removeprefix("Menu\n"))
        for doc_id, text, *_ in duplicates + unique_rows
    )
    assert check_and_collect(remove_boilerplate(docs), "doc_id", "text") == sort_rows(
        expected
    )


def test_template_removal_preserves_articles_and_matches_brute_force(spark):
    rng = random.Random(27)

    def make_lines(num_lines: int, num_words: int) -> str:
        return "\n".join(generate_text(rng, num_words) for _ in range(num_lines))

    def edit_random_line(article: str) -> str:
        line = rng.choice(article.split("\n"))
        return article.replace(line, edited(rng, line, rng.choice([1, 1, 1, 2])))

    menu = make_lines(30, 10)
    article = make_lines(12, 20)
    extended = make_lines(10, 12)
    rewritten = make_lines(6, 12)
    bodies = [generate_text(rng, num_words) for num_words in [20] * 60 + [80] * 60]
    near_duplicates = [article] * 3 + [edit_random_line(article) for _ in range(40)]
    texts = [f"{menu}\n{body}" for body in bodies] + near_duplicates
    texts += [extended, f"{extended}\none more", f"{extended}\nand another"]
    texts += [edited(rng, rewritten, rng.randint(1, 12)) for _ in range(40)]
    texts = [f"{text}\nAll rights reserved" for text in texts]
    cleaned = remove_boilerplate(
        documents(spark, [(i, text, None, "site") for i, text in enumerate(texts)])
    )
    actual = [text for _, text in sorted(check_and_collect(cleaned, "doc_id", "text"))]
    assert actual[:-40] == [
        *bodies,
        *near_duplicates,
        extended,
        "one more",
        "and another",
    ]
    assert actual == brute_force.strip_boilerplate(texts)


def test_handles_empty_input(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []


@parametrize_join_strategies
def test_removes_all_boilerplate_lines_for_any_list_length(spark, small_slices, remove):
    rows, expected = [], []
    for length in (1, 2, 3, 4, 7, 8, 9, 64, 20_000):
        menu = "".join(f"entry {i}\n" for i in range(length))
        for page in range(3 if length > 1 else 100):
            rows.append((len(rows), f"{menu}page {page}", None, f"host {length}"))
            expected.append((len(expected), f"page {page}", length))
    assert check_and_collect(
        remove(documents(spark, rows)), "doc_id", "text", "n_lines_dropped"
    ) == sort_rows(expected)


def test_join_avoids_text_shuffle_or_salts_large_hosts(
    spark, small_slices, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = documents(spark, [(i, f"Menu\npage {i}", None, "large") for i in range(200)])
    remove_boilerplate(docs).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    salted = remove_boilerplate(docs, broadcast_lines=0)
    salted.explain()
    assert SALT_COLUMN in capsys.readouterr().out
    assert check_and_collect(salted, "text") == sort_rows(
        (f"page {i}",) for i in range(200)
    )


def test_rejects_zero_max_ratio(spark):
    with pytest.raises(ValueError, match="max_ratio"):
        remove_boilerplate(documents(spark, []), max_ratio=0)

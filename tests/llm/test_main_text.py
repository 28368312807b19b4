"""Tests for main text extraction. All pages are synthetic, including the malformed ones."""

import random
import re

import pytest

from riskloom.llm.main_text import extract_main_text
from tests.llm.made_up import (
    check_and_collect,
    sort_rows,
    generate_text,
    with_colliding_columns,
)

RNG = random.Random(16)
ONE, TWO, THREE, ASIDE = (
    generate_text(RNG, num_words) for num_words in (40, 30, 35, 25)
)
MENU = '<div><a href="/">Home</a> | <a href="/a">About</a> | <a href="/c">Contact</a></div>'
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p><p>End.</p>"
ARTICLE = ["Title", ONE, "Yes.", TWO, "End."]
H2_BODY = BODY.replace("h1", "h2")
SITE = f"<header><h1>Site</h1>{MENU}</header>"

PAGES = {
    "semantic elements": (
        f'<head><title>T</title><script>t="</p>"</script><style>p{{}}</style></head><header>{ASIDE}</header>'
        f"<nav>{ASIDE}</nav><article>{BODY}</article><aside>{ASIDE}</aside><footer>{ASIDE}</footer>",
        ARTICLE,
    ),
    "named furniture": (
        f'<div id="cookieNotice">{ASIDE}</div><div class="has-sidebar"><div class="post">{BODY}</div>'
        f'<div class="side-bar widget"><p>{ASIDE}</p></div></div><form><p>Sign up</p></form>',
        ARTICLE,
    ),
    "nameless containers": (
        f"<body>{MENU}<div>Buy now, at half the price</div><div>{BODY}</div><div><p>{ASIDE}</p></div>"
        "<div>All rights reserved</div></body>",
        ARTICLE,
    ),
    "comments longer than the article": (
        f'<div>{BODY}</div><section id="comments">{f"<article><p>{ASIDE}</p></article>" * 9}</section>',
        ARTICLE,
    ),
    "table layout": (
        f"<table><tr><td>{MENU}<td>{BODY}<td>Weather: fine</table>",
        ARTICLE,
    ),
    "no containers": (f"{MENU}{BODY}", ARTICLE),
    "insets": (
        f'<article><header><h1>Title</h1><p>By Jo</p></header><p>{ONE}</p><div class="ad">{ASIDE}</div>'
        f'<div><ul><li>a<li><a href="b">b</a></ul></div><p hidden>{ASIDE}</p><p>End.</p></article>',
        ["Title", ONE, "a", "b", "End."],
    ),
    "sections": (
        f'{MENU}<div><h1>Title</h1><div class="part"><p>{ONE}</p></div><div class="part"><p>{THREE}</p></div>'
        "</div><div>All rights reserved</div>",
        ["Title", ONE, THREE],
    ),
    "parts of different classes": (
        f"<div class=lead><p>{ONE}</p></div><div class=body><p>{TWO}</p></div>",
        [ONE, TWO],
    ),
    "parts without a class": (
        f"{MENU}<h1>Title</h1><div><p>{TWO}</p></div><div><h2>More</h2></div><div><p>{ONE}</p></div>{MENU}"
        f"<div><div><p>{THREE}</p></div></div><div><p>All rights reserved</p></div>",
        ["Title", TWO, "More", ONE, THREE],
    ),
    "a lead with the title": (
        f"<div class=lead>{BODY}</div><div class=body><p>{THREE}</p></div>",
        [*ARTICLE, THREE],
    ),
    "a part outside all containers": (
        f"<p>{ONE}</p><div><p>{TWO}</p></div>",
        [ONE, TWO],
    ),
    "text beyond a dive": (
        f"<div><p>{ONE}</p></div><div><p>{TWO}</p></div>{MENU * 3}<div><p>{ASIDE}</p></div>",
        [ONE, TWO],
    ),
    "a div for each paragraph": (
        f"<div><div>{ONE}</div><div>Yes.</div><div>{TWO}</div></div>",
        [ONE, "Yes.", TWO],
    ),
    "nameless comments": (
        f"<div>{BODY}</div><div>{f'<p>{ASIDE}</p>' * 30}</div>",
        ARTICLE,
    ),
    "content with the names of furniture": (
        '<article class="tag-social"><h1>Title</h1><h2 id="related-work">Related work</h2>'
        '<pre>x <span class="comment"># why</span></pre><table><tr class="header"><th>Name</table></article>'
        f'<div class="comments">{ASIDE}</div>',
        ["Title", "Related work", "x # why", "Name"],
    ),
    "a wrapper named for its sidebar": (
        f'{SITE}<div class="layout has-sidebar"><article>{H2_BODY}</article><div class=sidebar>{ASIDE}</div>',
        ARTICLE,
    ),
    "a wrapper named as furniture": (
        f'{SITE}<div class="sidebar-left"><div>{H2_BODY}</div><div class=sidebar><p>{ASIDE * 4}</div></div>',
        ARTICLE,
    ),
    "an article with a topic": (
        f'{SITE}<article class="post tag-social-media">{H2_BODY}</article>',
        ARTICLE,
    ),
    "a title before its body": (
        f'{MENU}<h1>Title</h1><div class="entry comments-open"><p>{ONE}<p>{TWO}</div>',
        ["Title", ONE, TWO],
    ),
    "a page in one form": (
        f"<form>{MENU}<div>{H2_BODY}</div><div>All rights reserved</div></form>",
        ARTICLE,
    ),
    "a name within a sentence": (
        '<p>It rose to <span class="share-price">12</span>.',
        ["It rose to 12."],
    ),
    "a lead in the header": (
        f"{SITE}<article><header><h1>Title</h1><p>{THREE}</p></header><p>{ONE}</p></article>",
        ["Title", THREE, ONE],
    ),
    "comments in nested articles": (
        f"<article>{H2_BODY}<section>{f'<article><p>{ASIDE * 5}</p></article>' * 3}</section></article>",
        ARTICLE,
    ),
    "unlisted names after the story": (
        f"<div class=story>{BODY}</div><div class=rail><p>{ASIDE}</p></div><div class=base>{THREE}</div>",
        ARTICLE,
    ),
    "a lone block after untitled paragraphs": (
        f"<div class=x><p>{ONE}<p>{TWO}<p>{THREE}</div><div class=y><p>{ASIDE}</p></div>",
        [ONE, TWO, THREE],
    ),
    "an advert beside an empty article": (
        f"<div class=ad>{ASIDE}</div><article><h1></h1></article>",
        [],
    ),
    "a tiny article": (
        f"<div><p>{ASIDE}</p></div><article><h1>Hi</h1></article>",
        ["Hi"],
    ),
    "references and white space": (
        "<p> a&amp;lt;\n\t<b>b</b>c&nbsp;&#233; 1 < 2<!-- <p>no</p> --><br>d<img alt='>'>e</p>",
        ["a&lt; bc é 1 < 2", "de"],
    ),
    "open and crossed tags": (
        "<P><b>one<br><p>two</b> three</i></div><p>four<script>five",
        ["one", "two three", "four"],
    ),
    "plain text": ("just text", ["just text"]),
    "only furniture": (f"{MENU}<footer>{ASIDE}</footer>", []),
    "very long": (f"<article>{f'<p><b>{ONE}' * 5000}", [ONE] * 5000),
    "very deep": (
        f"{'<div><i>' * 20_000}&#{'9' * 5000};{'</b>' * 20_000}<a href='",
        ["�"],
    ),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    rows = [(name, html) for name, (html, _) in PAGES.items()]
    pages = spark.createDataFrame(rows, "url string, html string")
    return dict(
        check_and_collect(
            extract_main_text(with_colliding_columns(pages)), "url", "text"
        )
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(extracted, name):
    assert extracted[name] == "\n".join(PAGES[name][1])


def test_handles_duplicate_rows_existing_text_column_and_empty_input(spark):
    rows = [(None, "<p>a</p><p>b</p>", "old")] * 2
    rows.append((1, "<div><p>tie</p></div><div><p>eit</p></div>", "old"))
    pages = with_colliding_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    result = check_and_collect(
        extract_main_text(pages, separator=" "), "page_id", "text"
    )
    assert result == sort_rows([(None, "a b"), (None, "a b"), (1, "tie")])
    assert extract_main_text(pages.limit(0)).collect() == []


def extract_by_sliding_window(html: str, window: int, threshold: int) -> str:
    """Return the run of lines with the most text among those where a window reaches ``threshold`` characters.

    Each ``div`` tag counts as a blank line, and link text is ignored.
    """
    lines = [
        re.sub("<a .*?</a>|<.*?>", "", line).strip("| ")
        for line in re.split("</?div>|</p>", html)
    ]
    runs = [[]]
    for i, line in enumerate(lines):
        window_chars = len("".join(lines[i : i + window]))
        if not window_chars:
            runs.append([])
        runs[-1].append((line, window_chars))
    dense_runs = [
        [line for line, _ in run if line]
        for run in runs
        if any(n >= threshold for _, n in run)
    ]
    return max(map("\n".join, dense_runs), key=len)


def test_pages_without_semantic_markup_match_reference_sliding_window(spark):
    rng, pages, articles = random.Random(29), [], []

    def wrap_in_divs(*paragraphs: str) -> str:
        return f"<div><div><div>{''.join(f'<p>{text}</p>' for text in paragraphs)}</div></div></div>"

    for _ in range(200):
        paragraphs = [
            generate_text(rng, rng.choice([2, 8, 60])) for _ in range(rng.randint(0, 9))
        ] + [generate_text(rng, 70)]
        rng.shuffle(paragraphs)
        blocks = [
            wrap_in_divs(*paragraphs),
            MENU,
            *(wrap_in_divs(generate_text(rng, rng.randint(1, 4))) for _ in range(4)),
        ]
        teaser = MENU * 3 + wrap_in_divs(generate_text(rng, 25)) + MENU * 3
        pages.append("".join(rng.sample([*blocks, teaser], len(blocks) + 1)))
        articles.append("\n".join(paragraphs))
    actual = extract_main_text(
        spark.createDataFrame(zip(pages), "html string")
    ).collect()
    assert (
        [row.text for row in actual]
        == [extract_by_sliding_window(page, 3, 80) for page in pages]
        == articles
    )


@pytest.mark.parametrize(
    "window, surge, expected",
    [
        (3, 80, [ONE, TWO]),
        (3, 1, ["Hi", ONE, TWO]),
        (3, 10**9, [ONE]),
        (1, 80, [ONE]),
        (9, 80, None),
    ],
)
def test_window_and_density_threshold_control_extracted_range(
    spark, window, surge, expected
):
    blocks = [f"<div><p>{text}</p></div>" for text in ("Hi", ONE, TWO, ASIDE)]
    pages = spark.createDataFrame(
        [("".join(blocks[:3]) + MENU * 3 + blocks[3],)], "html string"
    )
    actual = extract_main_text(pages, window, surge).first().text
    assert actual.split("\n") == (expected or ["Hi", ONE, TWO, ASIDE])


def test_random_markup_never_fails(spark):
    rng = random.Random(17)
    templates = ("<{}>", "</{}>", "<{} class=ad href=x>", "<{} />")
    tags = "div p article main h1 header head form a li td section script br b".split()
    fragments = [template.format(tag) for tag in tags for template in templates]
    fuzzed_pages = [
        ("".join(rng.choices([*fragments, *["word ", ONE] * 10], k=40)),)
        for _ in range(3000)
    ]
    rows = extract_main_text(
        spark.createDataFrame(fuzzed_pages, "html string")
    ).collect()
    assert not any("<" in row.text for row in rows)

"""Strip the HTML markup from a web page, producing one line per block of visible text.

Pages are often malformed, with unclosed, overlapping or duplicate closing tags. Parsing never fails
and runs in time linear in the page size.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

# HTML tag categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_LIST_AND_TABLE_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_TEXT_BLOCK_TAGS = "address blockquote br caption details dl figcaption figure hr ol p pre summary table ul"
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | _LIST_AND_TABLE_ITEM_TAGS
    | frozenset(_TEXT_BLOCK_TAGS.split())
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer head label menu nav object select svg template video".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# Keywords that indicate article content, and qualifiers that mark a name as a state or topic ("has-sidebar").
_CONTENT_KEYWORDS = frozenset(
    "article body chapter content entry intro lead lede part post story text".split()
)
_QUALIFIERS = frozenset("category closed has no open tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")


class Element:
    """An HTML element that tracks its nearest enclosing ``block``, ``container``, ``article`` and ``suspect``.

    A ``suspect`` looks like boilerplate based on its attributes or position, but may still wrap the article.
    """

    def __init__(self, tag: str, attributes: dict[str, str], parent: Element | None):
        self.tag = tag
        self.parent = parent
        self.style_class = attributes.get("class", "")
        self.depth = parent.depth + 1 if parent else 0
        self.has_blocks = False
        outer_article = parent and parent.article
        is_article = tag in ("article", "main") or attributes.get("role") in (
            "article",
            "main",
        )
        self.block = self if tag in _BLOCK_TAGS or not parent else parent.block
        self.container = (
            self if tag in _CONTAINER_TAGS or not parent else parent.container
        )
        self.article = self if is_article else outer_article
        self.in_link = "href" in attributes or self.block is not self and parent.in_link
        self.is_hidden = (
            tag in _NON_CONTENT_TAGS or bool(attributes) and _is_invisible(attributes)
        )
        self.shows = not self.is_hidden and (not parent or parent.shows)

        # Ignore keywords on headings, where they repeat the text, and in code, where they describe syntax.
        self.in_code = tag in ("pre", "code") or bool(parent) and parent.in_code
        use_keywords = (
            attributes
            and not self.in_code
            and tag not in _HEADING_TAGS
            and tag not in ("html", "body")
        )
        keywords = _attribute_keywords(attributes) if use_keywords else frozenset()
        self.is_story = tag == "section" or not keywords.isdisjoint(_CONTENT_KEYWORDS)
        self.is_header = (
            tag == "header" or tag in _CONTAINER_TAGS and "header" in keywords
        )
        self.in_header = not is_article and (
            self.is_header or bool(parent) and parent.in_header
        )
        is_comment = (
            tag == "article" and bool(outer_article) and outer_article.tag == tag
        )
        is_site_header = self.is_header and not outer_article
        self.is_suspect = (
            tag == "form"
            or is_comment
            or is_site_header
            or bool(keywords & _BOILERPLATE_KEYWORDS)
        )
        self.suspect = self if self.is_suspect else parent and parent.suspect
        self.n_suspects = self.is_suspect + (parent.n_suspects if parent else 0)


class Line(NamedTuple):
    """A block's text, its prose (non-link) character count, and the elements that enclose it."""

    text: str
    n_prose: int
    block: Element
    suspect: Element | None

    @property
    def is_heading(self) -> bool:
        return self.block.tag in _HEADING_TAGS


def extract_visible_lines(page: str) -> list[Line]:
    """Return a page's text lines, excluding scripts, styles, and hidden or non-content elements."""
    lines = []
    for _, group in groupby(_parse_text_nodes(page), itemgetter(0)):
        parts = [(text, element) for _, text, element in group if element.shows]
        if text := " ".join("".join(text for text, _ in parts).split()):
            block = parts[0][1].block
            prose = "".join(
                part
                for part, element in parts
                if block.tag == "h1" or not element.in_link
            )
            is_link_only = any(
                element.in_link for _, element in parts
            ) and not re.search(r"\w", prose)
            suspects = {
                element.suspect for part, element in parts if not part.isspace()
            }
            suspect = suspects.pop() if len(suspects) == 1 else block.suspect
            lines.append(
                Line(
                    text,
                    0 if is_link_only else min(len(text), len(prose)),
                    block,
                    suspect,
                )
            )
    return lines


def _tokenize_html(page: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield (preceding text, tag name, attributes) for each tag. Attributes are None for an end tag."""
    pos = 0
    while match := _MARKUP_PATTERN.search(page, pos):
        text, pos = page[pos : match.start()], match.end()
        is_end_tag, tag, attributes = match.groups("")
        tag = tag.lower()
        is_self_closing = attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        if tag in _RAW_TEXT_TAGS and not is_end_tag and not is_self_closing:
            end_match = re.compile(rf"(?i)</{tag}(?=[\s/>])[^>]*>?").search(page, pos)
            pos = (
                end_match.end()
                if end_match
                else len(page) if tag in ("script", "style") else pos
            )
            tag = ""
        yield text, tag, None if is_end_tag else attributes
        if is_self_closing and not is_end_tag:
            yield "", tag, None
    yield page[pos:], "", None


def _parse_text_nodes(page: str) -> list[tuple[int, str, Element]]:
    """Return (line number, text, parent element) for each text node."""
    current = Element("", {}, None)
    text_nodes, open_elements, line_number = [], defaultdict(list), 0

    def close_element(element: Element) -> None:
        nonlocal current
        while current is not element.parent:
            current = open_elements[current.tag].pop().parent

    for text, tag, attributes in _tokenize_html(page):
        if text:
            text_nodes.append((line_number, _unescape_html(text), current))
        line_number += tag in _BLOCK_TAGS
        if attributes is None:
            if open_elements[tag] and (
                tag in _BLOCK_TAGS or _may_close(open_elements[tag][-1], current)
            ):
                close_element(open_elements[tag][-1])
        elif tag == "br":
            current.block.has_blocks = True
        elif tag and tag not in _VOID_TAGS:
            if tag in _BLOCK_TAGS and open_elements["head"]:
                close_element(open_elements["head"][-1])
            if (
                tag in _BLOCK_TAGS
                and current.block.tag == "p"
                or tag in _LIST_AND_TABLE_ITEM_TAGS
                and current.block.tag == tag
            ):
                close_element(current.block)
            current.block.has_blocks |= tag in _BLOCK_TAGS
            values = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            current = Element(tag, values, current)
            open_elements[tag].append(current)
    return text_nodes


def _may_close(inline: Element, current: Element) -> bool:
    """Check whether an inline end tag applies. Misnested formatting tags must not close nested blocks."""
    return (
        inline.block is current.block
        or inline.is_hidden
        or inline.is_suspect
        or inline.is_header
    )


def _unescape_html(text: str) -> str:
    # Truncate numeric references: Python rejects thousands of digits, and nine is already past any code point.
    return (
        html.unescape(re.sub(r"&#0*([0-9]{1,9})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


def _attribute_keywords(attributes: dict[str, str]) -> frozenset[str]:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    word_sets = (
        frozenset(map(str.lower, _NAME_PART_PATTERN.findall(name))) for name in names
    )
    return frozenset().union(
        *(words for words in word_sets if words.isdisjoint(_QUALIFIERS))
    )


def _is_invisible(attributes: dict[str, str]) -> bool:
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return is_hidden or bool(
        _INVISIBLE_STYLE_PATTERN.search(attributes.get("style", ""))
    )

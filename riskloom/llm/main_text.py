"""Extract the main text of a web page using its line-block distribution.

Based on Chen Xin, "General Web Page Content Extraction Based on Line Block Distribution Function", 2010.
With its markup stripped, a page is a sequence of text lines separated by blank lines. Text density is
the total text length in a sliding window of lines, and each run of non-zero density is a region. An
article starts where the density reaches a threshold and ends where it last drops below a cutoff.

Source line breaks are unreliable because pages are often minified. Instead, each text block is one line,
and container boundaries add the blank lines. Tags and attributes only set gap sizes and line weights.
Density determines the article boundaries, and no boilerplate keyword can remove the main region.
"""

from __future__ import annotations

from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.frames import map_column_chunks, sanitize_text
from riskloom.llm.markup import Element, Line, extract_visible_lines

WINDOW_LINES, SURGE_CHARS = 3, 80

# Number of blank lines added at an ordinary container boundary and at an article boundary.
_NARROW_GAP, _WIDE_GAP = 1, 3

# Text weight is multiplied by this factor for article markup and divided by it for suspected boilerplate.
_MARKED_WEIGHT = 4

# End-of-article cutoff, as a fraction of the peak window's density excluding its longest line.
_DIVE_SHARE = 0.75


def extract_main_text(
    pages: DataFrame,
    window: int = WINDOW_LINES,
    min_chars: int = SURGE_CHARS,
    separator: str = "\n",
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add ``text_col`` with each page's article blocks in page order, joined by ``separator``.

    Character references are decoded, and whitespace within a block is collapsed. The article is the
    highest-scoring region (the first on a tie), from where ``window`` lines contain ``min_chars``
    characters to where the density drops off. A region that never reaches the threshold falls back to its
    peak, so short articles are kept. Ads, forms and comments are removed if their markup identifies them.

    Null, empty and boilerplate-only pages produce an empty string. Each page is parsed in full and
    independently, so duplicate rows get identical results. No shuffle is needed, and empty input gives
    empty output. Other columns are preserved, but an existing ``text_col`` is overwritten.
    """
    if window < 1:
        raise ValueError("window must be at least 1")

    def extract(chunk: pa.Array) -> list[str]:
        articles = (
            _find_article_lines(extract_visible_lines(page), window, min_chars)
            for page in chunk.to_pylist()
        )
        return [separator.join(line.text for line in article) for article in articles]

    return pages.withColumn(
        text_col, map_column_chunks(extract, sanitize_text(html_col), "string")
    )


def _find_article_lines(lines: list[Line], window: int, min_chars: int) -> list[Line]:
    """Find the main region's peak, drop suspected boilerplate that does not enclose it, and return the article."""
    lines = [line for line in lines if not _is_byline(line, min_chars)]
    density = _TextDensity(lines, window, min_chars)
    if not (peak_line := density.main_summit()):
        return []
    wrappers, suspect = {None}, peak_line.suspect
    while suspect:
        wrappers.add(suspect)
        suspect = suspect.parent.suspect
    if len(content := [line for line in lines if line.suspect in wrappers]) < len(
        lines
    ):
        density = _TextDensity(content, window, min_chars)
    return density.from_surge_to_dive(peak_line)


class _TextDensity:
    """Sliding-window text density of a page, where each position is a blank line or a line with prose."""

    def __init__(self, lines: list[Line], window: int, min_chars: int):
        self._lines = lines
        self._surge = min_chars
        self._title = _title(lines)
        self._reach = (window - 1) // 2, window // 2 + 1
        self._lengths, self._numbers = [], {}
        article_container = _find_article_container(lines, self._title, min_chars)
        prev_idx = None
        for idx, line in enumerate(lines):
            if line.n_prose:
                if prev_idx is not None:
                    self._lengths += [0] * _gap_size(
                        lines[prev_idx], line, idx - prev_idx - 1, article_container
                    )
                self._numbers[len(self._lengths)] = prev_idx = idx
                self._lengths.append(
                    line.n_prose * _MARKED_WEIGHT**line.block.container.is_story
                )
        prefix_sums = [0] * (self._reach[0] + 1) + list(
            accumulate(self._lengths + [0] * window)
        )
        self._sums = [
            after - before for before, after in zip(prefix_sums, prefix_sums[window:])
        ]
        runs = groupby(range(len(self._lengths)), lambda pos: self._sums[pos] > 0)
        self._hills = [
            [pos for pos in run if self._lengths[pos]]
            for has_text, run in runs
            if has_text
        ]

    def main_summit(self) -> Line | None:
        """Return the peak-density line of the highest-scoring region, or None if no region qualifies."""
        main_region = max(
            filter(self._may_be_article, self._hills),
            key=self._prominence,
            default=None,
        )
        return main_region and self._line(max(main_region, key=self._sums.__getitem__))

    def from_surge_to_dive(self, peak_line: Line) -> list[Line]:
        """Return the article lines in the region of ``peak_line``, extending both ends to the next blank line."""
        sums, lengths = self._sums, self._lengths
        region = next(
            region
            for region in self._hills
            if any(self._line(pos) is peak_line for pos in region)
        )
        peak = max(region, key=sums.__getitem__)
        max_length = max(lengths[max(peak - self._reach[0], 0) : peak + self._reach[1]])
        end_threshold = max(self._surge, _DIVE_SHARE * (sums[peak] - max_length))
        first = min(
            [
                peak,
                *(
                    pos
                    for pos in region
                    if sums[pos] >= self._surge or self._line(pos) is self._title
                ),
            ]
        )
        last = max([peak, *(pos for pos in region if sums[pos] >= end_threshold)])
        while first - 1 in self._numbers:
            first -= 1
        while last + 1 in self._numbers:
            last += 1

        article_lines = [self._title] if self._follows_title(first) else []
        for pos in filter(self._numbers.__contains__, range(first, last + 1)):
            # Include link-only lines when no blank line separates the surrounding prose lines.
            idx = self._numbers[pos]
            article_lines += self._lines[
                self._numbers.get(pos - 1, idx - 1) + 1 : idx + 1
            ]
        return article_lines

    def _line(self, pos: int) -> Line:
        return self._lines[self._numbers[pos]]

    def _follows_title(self, pos: int) -> bool:
        return (
            self._numbers[pos] > 0
            and self._lines[self._numbers[pos] - 1] is self._title
        )

    def _has_title(self, region: list[int]) -> bool:
        return self._follows_title(region[0]) or any(
            self._line(pos) is self._title for pos in region
        )

    def _mass(self, region: list[int]) -> float:
        lines = map(self._line, region)
        return sum(
            line.n_prose / _MARKED_WEIGHT ** (line.suspect or line.block).n_suspects
            for line in lines
        )

    def _may_be_article(self, region: list[int]) -> bool:
        """Check whether a region qualifies. Suspected boilerplate needs the title, article markup or enough text."""
        has_content = any(
            not line.suspect or line.block.article for line in map(self._line, region)
        )
        return (
            has_content or self._has_title(region) or self._mass(region) >= self._surge
        )

    def _prominence(self, region: list[int]) -> tuple[bool, bool, float]:
        """Score a region: prefer an ``<article>`` with an ``h1``, then long text under an ``h1``, then weight."""
        article = self._line(region[0]).block.article
        has_title = self._has_title(region)
        length = self._mass(region)
        has_h1 = has_title and self._title.block.tag == "h1"
        is_explicit_article = (
            has_h1 and self._title.block.article is article and _is_article(article)
        )
        weight = length * _MARKED_WEIGHT ** (bool(article) + has_title)
        return (
            is_explicit_article,
            has_h1 and length >= _MARKED_WEIGHT * self._surge,
            weight,
        )


def _gap_size(
    above: Line, below: Line, n_link_lines: int, article_container: Element | None
) -> int:
    """Return the number of blank lines to insert between two prose lines."""
    article = above.block.article
    container = above.block.container
    if above.suspect is not below.suspect or article is not below.block.article:
        return _WIDE_GAP
    if _is_article(article):
        return 0
    exited, entered = _crossed_containers(container, below.block.container)
    if not exited and not entered:
        return n_link_lines if container.tag in ("", "body") else 0
    outermost = [path[-1] for path in (exited, entered) if path]
    if article_container in exited + entered and not (
        len(outermost) == 2 and all(el.is_story for el in outermost)
    ):
        return _WIDE_GAP
    return max(
        n_link_lines,
        0 if len(outermost) == 2 and _are_similar_siblings(*outermost) else _NARROW_GAP,
    )


def _is_article(element: Element | None) -> bool:
    return bool(element) and element.tag == "article"


def _crossed_containers(
    above: Element, below: Element
) -> tuple[list[Element], list[Element]]:
    """Return the containers exited and entered between ``above`` and ``below``, outermost last."""
    exited, entered = [], []
    while above is not below:
        if above.depth >= below.depth:
            exited.append(above)
            above = above.parent.container
        else:
            entered.append(below)
            below = below.parent.container
    return exited, entered


def _are_similar_siblings(left: Element, right: Element) -> bool:
    """Check whether siblings are parts of one text: same tag and class, or classless text-only divs."""
    is_text_only = left.tag == "div" and not (left.has_blocks or right.has_blocks)
    same_tag_and_class = (left.tag, left.style_class) == (right.tag, right.style_class)
    return same_tag_and_class and (bool(left.style_class) or is_text_only)


def _title(lines: list[Line]) -> Line | None:
    """Return the best-ranked ``h1`` outside the site header, falling back to ``h2``. The first wins ties."""

    def rank(line: Line) -> tuple:
        return line.block.tag, line.block.n_suspects, not line.block.article

    headings = (line for line in lines if line.block.tag in ("h1", "h2"))
    candidates = (
        line for line in headings if line.block.article or not line.block.in_header
    )
    return min(candidates, key=rank, default=None)


def _find_article_container(
    lines: list[Line], title: Line | None, min_chars: int
) -> Element | None:
    """Return the title's container as an implicit ``<article>`` if it has multiple full paragraphs."""
    container = title and title.block.container
    body_lines = (
        line
        for line in lines
        if line.block.container is container and not line.is_heading
    )
    return (
        container if sum(line.n_prose >= min_chars for line in body_lines) > 1 else None
    )


def _is_byline(line: Line, min_chars: int) -> bool:
    """Check whether a line is a short non-sentence in an article header, rather than its title or lead."""
    is_content = (
        line.is_heading
        or line.n_prose >= min_chars
        or line.text.endswith((".", "!", "?"))
    )
    return bool(line.block.article) and line.block.in_header and not is_content

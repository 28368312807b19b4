"""Line deduplication by site-relative frequency, in built-in functions only.

A menu or a legal notice is on a large share of one site's pages, however small that site is within
the corpus. So a line is measured against the pages of its own host, not against a global count.

Copying a story makes its lines common too. What tells the two apart is the rest of a page: under a
menu it is new text, while in a copy it is only edited lines of the same story. Copies count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    stored,
    unique_column_name,
    with_struct_fields,
)
from riskloom.operators.skew import look_up
from riskloom.workspace import Store, scratch_steps

# Common lines that make up a whole page are a story, and not a mere notice, from this size on.
MIN_ARTICLE_BYTES = 200

_LINE_KEY = ["site", "line"]


def find_boilerplate_lines(
    docs: DataFrame,
    max_ratio: float = 0.01,
    min_pages: int = 3,
    host: str = "source",
    text: str = "text",
) -> DataFrame:
    """Each ``host`` and ``line`` (a hash) of boilerplate, its ``pages``, ``host_pages`` and ``keeper``.

    A line is common if it is on more than ``max_ratio`` of its host's pages, and on at least
    ``min_pages``, which protects small hosts. A host's texts with identical lines are one page.

    It is boilerplate if it stays common without the edited copies of its most typical page. Those have
    half to twice that page's length, and it holds at least half the word pairs of their uncommon lines.

    So that no story vanishes, a page of nothing but boilerplate is the ``keeper`` of its rarest lines,
    if they have ``STORY_BYTES``. Of several such pages the longest is, and a hash breaks all ties.
    """
    if max_ratio <= 0:
        raise ValueError("max_ratio must be positive")
    name, content = F.col("host"), F.col("content")
    texts = docs.select(
        F.col(host).cast("string").alias("host"),
        _non_blank_lines(F.col(text)).alias("content"),
    )
    texts = texts.withColumn("page", _page_hash(name, content))
    sized = F.transform(
        content,
        lambda line: F.struct(
            F.xxhash64(line).alias("line"), F.octet_length(line).alias("size")
        ),
    )
    is_common = (F.col("pages") >= min_pages) & (
        F.col("pages") / F.col("host_pages") > max_ratio
    )
    with scratch_steps(stored) as store:
        pages = store(
            texts.select(
                name, _host_hash(name), "page", sized.alias("lines")
            ).distinct()
        )
        totals = store(
            pages.groupBy(name, "site").agg(F.count("*").alias("host_pages"))
        )
        repeated = store(
            pages.select(
                "site", F.explode(F.array_distinct("lines.line")).alias("line")
            )
            .groupBy(*_LINE_KEY)
            .agg(F.count("*").alias("pages"))
            .where(F.col("pages") >= min_pages)
        )
        common = store(repeated.join(totals, "site").where(is_common))
        holders = store(_find_pages_with_common_lines(pages, common))
        found = store(
            common.join(
                _count_near_duplicates(
                    _pair_with_representative_pages(holders, store), texts, store
                ),
                _LINE_KEY,
                "left",
            )
            .withColumn("pages", F.col("pages") - F.coalesce("copies", F.lit(0)))
            .where(is_common)
        )
        found = found.join(_select_canonical_pages(holders, found), _LINE_KEY, "left")
        return stored(found.select("host", "line", "pages", "host_pages", "keeper"))


def remove_boilerplate(
    docs: DataFrame,
    max_ratio: float = 0.01,
    min_pages: int = 3,
    host: str = "source",
    text: str = "text",
    doc_id: str = "doc_id",
    broadcast_lines: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Take every :func:`boilerplate_lines` out of ``text``, and add ``n_lines`` and ``n_lines_dropped``.

    Lines end at line feeds and are compared without surrounding spaces, tabs and carriage returns.
    Blank lines always stay, and so does a line whose share equals ``max_ratio``. Every row comes
    back, be it repeated, without id or without text. Null and empty texts have no lines and stay
    as they are. Rows without a host form one site. An empty table stays empty. Texts of any length are
    read whole. Other columns stay, unless they have the name of a result.

    Each page meets the sorted hashes of its host's boilerplate. However large a host is, those are fewer
    than the lines of ``1 / max_ratio`` of its average pages. If all hosts together have at most
    ``broadcast_lines``, no text is shuffled. Otherwise texts move once, with large hosts salted.
    """
    # A line that a page keeps is listed a second time, hashed together with that page.
    kept_by = F.when(F.col("keeper").isNotNull(), F.xxhash64("line", "keeper"))
    listed = F.explode(F.array_compact(F.array("line", kept_by))).alias("line")
    frequent = find_boilerplate_lines(docs, max_ratio, min_pages, host, text).select(
        _host_hash(F.col("host")), listed
    )
    per_site = frequent.groupBy("site").agg(
        F.sort_array(F.collect_list("line")).alias("frequent")
    )
    per_site = per_site.withColumn("steps", _binary_search_steps(F.size("frequent")))
    page = F.xxhash64(doc_id, F.col(text).cast("string")).alias("page")
    pages = docs.select(F.struct("*").alias("row"), _host_hash(F.col(host)), page)
    if frequent.count() <= broadcast_lines:
        pages = pages.join(F.broadcast(per_site), "site", "left")
    else:
        pages = look_up(pages, per_site, "site", spread_by="page")

    def is_listed(line_hash: Column) -> Column:
        return _sorted_array_contains(F.col("frequent"), F.col("steps"), line_hash)

    def without(is_dropped: Callable[[Column], Column]) -> Column:
        def unless_dropped(line: Column, line_hash: Column) -> Column:
            return F.when(is_dropped(line_hash), None).otherwise(line)

        return F.array_compact(F.zip_with(lines, _hash_lines(lines), unless_dropped))

    body = F.col("row")[text].cast("string")
    lines = F.col("lines")
    emptied = F.col("emptied")
    is_emptied = ~F.exists(_trim_lines(F.col("kept")), lambda line: line != "")
    spared = without(lambda key: is_listed(key) & ~is_listed(F.xxhash64(key, emptied)))
    pages = (
        pages.withColumn("lines", F.split(body, "\n"))
        .withColumn("kept", without(is_listed))
        .withColumn(
            "emptied",
            F.when(
                is_emptied,
                _page_hash(F.col("row")[host].cast("string"), _non_blank_lines(body)),
            ),
        )
        .withColumn(
            "kept", F.when(emptied.isNotNull(), spared).otherwise(F.col("kept"))
        )
    )
    n_dropped = F.coalesce(F.array_size(lines) - F.array_size("kept"), F.lit(0)).cast(
        "long"
    )
    results = F.struct(
        F.when(n_dropped == 0, body).otherwise(F.array_join("kept", "\n")).alias(text),
        F.when(body != "", F.size(lines)).otherwise(0).cast("long").alias("n_lines"),
        n_dropped.alias("n_lines_dropped"),
    )
    name = unique_column_name(docs)
    return with_struct_fields(
        pages.select("row.*", results.alias(name)), F.col(name)
    ).drop(name)


def _find_pages_with_common_lines(pages: DataFrame, common: DataFrame) -> DataFrame:
    """Each page with common ``lines``, which have their ``place``; its ``length``, and its ``own`` bytes."""
    lines = F.posexplode("lines").alias("place", "entry")
    return (
        pages.select(
            "site", "page", _array_sum(F.col("lines.size")).alias("length"), "lines"
        )
        .select("site", "page", "length", lines)
        .select("*", "entry.*")
        .join(broadcast_if_small(common.select(*_LINE_KEY)), _LINE_KEY)
        .groupBy("site", "page", "length")
        .agg(
            (F.col("length") - F.sum("size")).alias("own"),
            F.collect_list(F.struct("line", "size", "place")).alias("lines"),
        )
    )


def _pair_with_representative_pages(holders: DataFrame, store: Store) -> DataFrame:
    """Each ``page`` with the common ``lines`` for which another of like length is the ``typical`` one.

    Of the pages with a line, that is the one whose common lines outweigh its own the most. ``places``
    are those of all the page's common lines.
    """
    held = holders.withColumn("line", F.explode(F.array_distinct("lines.line"))).drop(
        "lines"
    )
    excess = (F.col("length") - 2 * F.col("own")).alias("excess")
    best = store(
        held.groupBy(*_LINE_KEY).agg(
            F.max(F.struct(excess, "length", "page")).alias("best")
        )
    )
    is_as_long = F.greatest("length", "best.length") <= 2 * F.least(
        "length", "best.length"
    )
    return store(
        held.join(broadcast_if_small(best), _LINE_KEY)
        .where((F.col("page") != F.col("best.page")) & is_as_long)
        .groupBy("site", "page", F.col("best.page").alias("typical"))
        .agg(F.collect_list("line").alias("lines"))
        .join(holders.select("page", F.col("lines.place").alias("places")), "page")
    )


def _count_near_duplicates(
    pairs: DataFrame, texts: DataFrame, store: Store
) -> DataFrame:
    """For each ``site`` and ``line``, how many of its pages are edited ``copies`` of its typical one."""
    wanted = store(pairs.select(F.explode(F.array("page", "typical"))).distinct())
    content = F.col("content")
    fetched = texts.join(
        broadcast_if_small(wanted.toDF("page")), "page"
    ).dropDuplicates(["page"])
    fetched = store(fetched.select("page", content))
    own_places = F.array_except(F.sequence(F.lit(0), F.size(content) - 1), "places")
    own = _bigram_hashes(F.transform(own_places, lambda place: content[place])).alias(
        "own"
    )
    compared = store(
        pairs.join(fetched, "page").select("site", "page", "typical", "lines", own)
    )
    typical = fetched.toDF("typical", "content").join(
        pairs.select("typical").distinct(), "typical"
    )
    typical = store(typical.select("typical", _bigram_hashes(content).alias("known")))
    return (
        look_up(compared, typical, "typical", spread_by="page")
        .where(2 * F.size(F.array_intersect("own", "known")) >= F.size("own"))
        .select("site", F.explode("lines").alias("line"))
        .groupBy(*_LINE_KEY)
        .agg(F.count("*").alias("copies"))
    )


def _select_canonical_pages(holders: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """The ``keeper`` of each line that has one. A page's rarest lines are within a factor of two."""
    return (
        holders.where("own = 0")
        .select("site", "page", "length", F.inline("lines"))
        .join(boilerplate, _LINE_KEY)
        .groupBy("site", "page", "length")
        .agg(
            F.min("pages").alias("fewest"),
            F.collect_list(F.struct("line", "size", "pages")).alias("lines"),
        )
        .where(_array_sum(F.col("lines.size")) == F.col("length"))
        .withColumn(
            "lines",
            F.filter("lines", lambda line: line["pages"] <= 2 * F.col("fewest")),
        )
        .where(_array_sum(F.col("lines.size")) >= MIN_ARTICLE_BYTES)
        .select("site", "length", "page", F.explode("lines.line").alias("line"))
        .groupBy(*_LINE_KEY)
        .agg(F.max(F.struct("length", "page"))["page"].alias("keeper"))
    )


def _page_hash(host: Column, content: Column) -> Column:
    """A number for a host's texts with these lines."""
    digest = F.md5(
        F.concat_ws("\n", F.coalesce(F.concat(F.lit("+"), host), F.lit("-")), content)
    )
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _array_sum(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0).cast("long"), lambda total, size: total + size)


def _bigram_hashes(lines: Column) -> Column:
    """The distinct hashes of each two neighbouring words of a line, or of its only word."""

    def of_line(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1)))
        return F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, 2)))

    split = F.transform(lines, lambda line: F.split(line, "[ \t]+"))
    return F.array_distinct(F.flatten(F.transform(split, of_line)))


def _host_hash(host: Column) -> Column:
    """A number for each host, null included, so that what is broadcast has a known width."""
    return F.xxhash64(host.isNull(), host.cast("string")).alias("site")


def _trim_lines(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r")))


def _hash_lines(lines: Column) -> Column:
    """A hash for each line; null for a blank one."""
    return F.transform(
        _trim_lines(lines), lambda line: F.when(line != "", F.xxhash64(line))
    )


def _non_blank_lines(text: Column) -> Column:
    """The trimmed lines that are not blank."""
    return F.array_remove(
        _trim_lines(F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")), ""
    )


def _binary_search_steps(size: Column) -> Column:
    """The descending powers of two from which any index below ``size`` can be added up."""
    return F.transform(
        F.sequence(F.floor(F.log2(size)), F.lit(0)),
        lambda bit: F.pow(2, bit).cast("int"),
    )


def _sorted_array_contains(ascending: Column, steps: Column, value: Column) -> Column:
    """Whether an array has ``value``, by binary search; a scan would be quadratic on long pages."""

    def advance(at: Column, step: Column) -> Column:
        return F.when(F.get(ascending, at + step) <= value, at + step).otherwise(at)

    return F.get(ascending, F.aggregate(steps, F.lit(0), advance)) == value

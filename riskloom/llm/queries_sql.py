"""Naive DuckDB reference implementations of selected corpus queries."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_CONTAMINATION = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id::VARCHAR AS item, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
               AS phrase
    FROM items WHERE width > 0
), doc_windows AS (
    SELECT doc, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
               AS phrase
    FROM docs, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc, item, unnest(range(place, place + width)) AS word
          FROM doc_windows JOIN item_windows USING (phrase))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""


def _build_shingle_components_sql(width: int) -> str:
    return rf"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           list_distinct([array_to_string(words[i:i + {width - 1}], ' ')
                          FOR i IN range(1, greatest(len(words) - {width - 1}, least(len(words), 1)) + 1)])
               AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), uses AS (
    SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc, other.doc AS partner
    FROM uses one JOIN uses other USING (shingle)
    GROUP BY one.doc, other.doc, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached(doc, doc_id) AS (
    SELECT doc, doc_id FROM sets
    UNION
    SELECT partner, doc_id FROM reached JOIN links USING (doc)
)
SELECT sets.doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc, min(doc_id) AS component_id FROM reached GROUP BY doc) USING (doc)
"""


NEAR_DUPLICATE_COMPONENTS = _build_shingle_components_sql(5)

FOUR_WORD_DUPLICATE_GROUPS = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_build_shingle_components_sql(4)})"
)

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH pages AS MATERIALIZED (
    SELECT doc_id, source, text, string_split(text, e'\n') AS lines, coalesce('+' || source, '-') AS site,
           [trim(line, e' \t\r') FOR line IN coalesce(lines, []) IF trim(line, e' \t\r') <> ''] AS content,
           md5(array_to_string([site] || content, e'\n')) AS page
    FROM documents
), counted AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY site) AS host_pages
    FROM (SELECT DISTINCT site, page, content FROM pages)
), uses AS MATERIALIZED (
    SELECT *, strlen(line) AS size, count(DISTINCT page) OVER (PARTITION BY site, line) AS pages,
           pages >= 3 AND pages / host_pages > 0.01e0 AS is_common,
           regexp_split_to_array(line, '[ \t]+') AS words,
           [concat_ws(' ', w[1], w[2]) FOR w IN list_zip(words, words[2:])][:greatest(len(words) - 1, 1)]
               AS pairs
    FROM (SELECT site, page, host_pages, unnest(content) AS line FROM counted)
), holders AS MATERIALIZED (
    SELECT page, sum(size) AS length, length - 2 * sum(size * (NOT is_common)::INT) AS excess,
           flatten(list(pairs)) AS known, list_distinct(flatten(list(if(is_common, [], pairs)))) AS own
    FROM uses GROUP BY page HAVING bool_or(is_common)
), held AS (
    SELECT DISTINCT site, line, page, host_pages,
           first(page) OVER (PARTITION BY site, line ORDER BY excess DESC, length DESC, page DESC) AS typical
    FROM uses JOIN holders USING (page) WHERE is_common
), boilerplate AS MATERIALIZED (
    SELECT site, line, count(*) FILTER (
               p.page = typical OR greatest(p.length, t.length) > 2 * least(p.length, t.length)
               OR 2 * len(list_intersect(p.own, t.known)) < len(p.own)) AS n
    FROM held JOIN holders p USING (page) JOIN holders t ON t.page = typical
    GROUP BY site, line, host_pages HAVING n >= 3 AND n / host_pages > 0.01e0
), rarest AS (
    SELECT site, line, page, size FROM uses LEFT JOIN boilerplate USING (site, line)
    QUALIFY bool_and(n IS NOT NULL) OVER (PARTITION BY page) AND n <= 2 * min(n) OVER (PARTITION BY page)
), spared AS (
    SELECT line, first(page ORDER BY length DESC, page DESC) AS page
    FROM (FROM rarest QUALIFY sum(size) OVER (PARTITION BY page) >= 200) JOIN holders USING (page)
    GROUP BY site, line
), dropped AS (
    SELECT page, list(line) AS banned
    FROM uses JOIN boilerplate USING (site, line) ANTI JOIN spared USING (page, line) GROUP BY page
), cleaned AS (
    SELECT doc_id, source, text, lines,
           [line FOR line IN lines IF NOT list_contains(coalesce(banned, []), trim(line, e' \t\r'))] AS kept
    FROM pages LEFT JOIN dropped USING (page)
)
SELECT doc_id, source, CASE WHEN text IS NOT NULL THEN coalesce(array_to_string(kept, e'\n'), '') END AS text,
       CASE WHEN text <> '' THEN len(lines) ELSE 0 END AS n_lines,
       coalesce(len(lines) - len(kept), 0) AS n_lines_dropped
FROM cleaned
"""

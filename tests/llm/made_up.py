"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "doc",
    "digest",
    "_doc",
    "_digest",
    "_result",
    "_found",
    "_lines",
    "row",
    "first",
    "a.b",
)

SYLLABLES = {
    "en": "the ing and wh th ly ed ough ea sh".split(),
    "de": "sch ung ein ich keit ü ß ver ge zu".split(),
    "fr": "eau oi é è que ment aux ç ier le".split(),
    "ru": "ни ость по ж ый щ ова ко ль ть".split(),
}


def words(rng: random.Random, num_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, num_words, lang))


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text[, language[, source]]) rows and add ``COLLIDING_COLUMNS``."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return with_colliding_columns(spark.createDataFrame(rows_with_length, DOCUMENT))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in COLLIDING_COLUMNS})


def check_and_collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that ``COLLIDING_COLUMNS`` are unchanged, then return ``columns`` as sorted row tuples."""
    rows = df.collect()
    assert all(df.columns.count(name) == 1 for name in COLLIDING_COLUMNS)
    assert all(row[name] == f"my {name}" for row in rows for name in COLLIDING_COLUMNS)
    return sort_rows(
        tuple(_normalize_value(row[column]) for column in columns) for row in rows
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return [_normalize_value(element) for element in value]
    return tuple(value) if isinstance(value, tuple) else value

"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage consumes the full output of the previous one. All but the last preserve the input columns,
including any extra ones. Every stage returns an empty table for empty input. Texts are never
truncated, so memory usage in each stage is proportional to text length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.boilerplate import remove_boilerplate
from riskloom.llm.decontamination import decontaminate
from riskloom.llm.frames import stored, sanitize_text
from riskloom.llm.language import LanguageModel
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.tables import is_held_out, read_table, read_text_table, tokenizer_path
from riskloom.llm.tokenization import Tokenizer
from riskloom.workspace import discard

# Spark's default limit is 64 MB. The executor and Python worker each hold several off-heap copies of a batch.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or whose language cannot be identified from the text alone.

    The model is trained on the documents' own labels. If none is labelled, all documents are kept.
    Otherwise, null and empty texts are dropped, as are texts tied between two languages. Duplicate rows
    are kept or dropped together, and long texts are classified without truncation.
    """
    _limit_arrow_batch_size(spark)
    return LanguageModel.train(docs.where(~is_held_out())).keep_identified(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source, recompute ``n_chars``, and drop boilerplate-only documents.

    Documents without boilerplate, including null and empty ones, are unchanged. A group of exact and near
    duplicates counts as one page, so its text is left intact for the deduplication stage. A template shared
    by pages with distinct content is removed. Duplicate rows get identical results, a line exactly at the
    ratio threshold is kept, and long texts get no special handling.
    """
    pages_df = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    cleaned_df = remove_boilerplate(pages_df)
    is_changed = F.col("n_lines_dropped") > 0
    row = F.col("row")
    n_chars = F.when(is_changed, F.length("text")).otherwise(row["n_chars"])
    updated_row = row.withField("text", F.col("text")).withField("n_chars", n_chars)
    filtered_df = cleaned_df.where(~is_changed | F.col("text").rlike(r"\S"))
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Null and blank texts are never treated as duplicates. Ties on id are broken by a hash of the text, and
    identical rows are reduced to one. Long texts are compared in full.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ten-word sequence from a benchmark item, or a shorter item in full.

    Null and empty texts are kept, and null or empty items match nothing. Duplicate rows are kept or dropped
    together. A single match anywhere in a text of any length is enough, so no tie-breaking is needed.
    """
    _limit_arrow_batch_size(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode back to the text).

    Existing columns with these names are overwritten. Null is encoded as an empty text, long texts are never
    truncated, and duplicate rows get identical ids. When merges tie, the leftmost is applied first.
    """
    _limit_arrow_batch_size(spark)
    decoded_df = Tokenizer.compile(docs, tokenizer_path()).round_trip(
        docs, decoded="round_trips"
    )
    return decoded_df.withColumns(
        {
            "round_trips": F.col("round_trips") == sanitize_text("text"),
            "n_tokens": F.size("token_ids").cast("long"),
        }
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches near the size a worker processes at once, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage writes its output to shared storage for the next to read."""
    docs = read_text_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
        discard(*materialized_dfs)
        materialized_dfs = [docs]
    return docs

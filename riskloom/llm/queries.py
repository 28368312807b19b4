"""Full-table queries for each corpus operator, with long results reduced to compact digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.boilerplate import remove_boilerplate
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.language import LanguageModel
from riskloom.llm.main_text import extract_main_text
from riskloom.llm.near_duplicates import find_near_duplicate_groups
from riskloom.llm.neighbours import build_index, find_nearest_neighbours, tune_factor
from riskloom.llm.personal_data import find_personal_data
from riskloom.llm.quality import QualityModel
from riskloom.llm.repeats import remove_repeats
from riskloom.llm.sketch_dedup import find_duplicate_groups
from riskloom.llm.tables import is_held_out, read_table, read_text_table, tokenizer_path
from riskloom.llm.tokenization import Tokenizer

# PII types that are detected by pattern alone, without a context keyword.
BASE_PII_KINDS = ("email", "ip", "card", "phone")

# Grades: 0 = low quality and toxic, 1 = low quality, 2 = well-formed but toxic, 3 = clean.
CLEAN_GRADE = 3


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark by matched words and items."""
    docs = read_text_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids = F.array_distinct(F.array_compact("matches.item_id"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        _sha256(F.array_join(item_ids, ",")).alias("items_sha256"),
        "contaminated",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    query_vectors = vectors.where(F.col("vec_id") % 20 == 0)
    return find_nearest_neighbours(
        index, query_vectors, k=20, factor=tune_factor(index, query_vectors, k=20)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_text_table(spark, data_dir, "documents")
    tokenizer = Tokenizer.compile(docs, tokenizer_path())
    return tokenizer.round_trip(docs).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_text_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page as a single line, with its length."""
    articles = extract_main_text(
        read_text_table(spark, data_dir, "pages"), separator=" "
    )
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_text_table(spark, data_dir, "documents")
    predictions = LanguageModel.train(docs.where(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", _held_out_column(), "lang_pred", "score", "margin", "ambiguous"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document that are boilerplate within its source."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_lines_dropped")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and probability of being clean, training without held-out labels."""
    docs = read_text_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    ratings = labels.withColumn("grade", 2 * F.col("quality") + 1 - F.col("toxic"))
    graded = QualityModel.train(docs, ratings).grade(docs, CLEAN_GRADE)
    return graded.select(
        "doc_id", _held_out_column(), "expected_grade", "tail_probability", "keep"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, plus counts and a digest of those in ``BASE_PII_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    return find_personal_data(read_text_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        _sha256(format_spans(filter_spans(*BASE_PII_KINDS))).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every occurrence of any repeated 200-byte substring."""
    return remove_repeats(
        read_text_table(spark, data_dir, "documents"), keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        _sha256(F.col("kept_bytes")).alias("kept_sha256"),
    )


def sketched_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest id in each document's near-duplicate group (4-word shingles) and whether it is kept."""
    return find_duplicate_groups(read_text_table(spark, data_dir, "documents"), width=4)


def _held_out_column() -> Column:
    return F.coalesce(is_held_out(), F.lit(False)).alias("held_out")


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)

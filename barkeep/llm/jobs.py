"""The operators over the tables of a corpus folder, each with a compact result.

Every job takes a session and the folder that holds the tables as Parquet. Long
outputs such as texts are reported by their size and digest; call the operators
themselves for the real ones.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.contamination import benchmark_overlap
from barkeep.llm.exact_copies import exact_copies
from barkeep.llm.language import detect_language, fit_languages
from barkeep.llm.language_model import score_texts
from barkeep.llm.mixing import mix_sources
from barkeep.llm.near_copies import near_copies
from barkeep.llm.page_text import extract_pages
from barkeep.llm.repeats import long_repeats
from barkeep.llm.token_counts import count_tokens

#: A text with more tokens than this does not fit a training sequence.
SEQUENCE_TOKENS = 512

TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """A document's fold from 0 on, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model finds every document, learned from four of five folds."""
    docs = table(spark, folder, "documents")
    scores = score_texts(docs, fold(5) != 1, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return scores.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return near_copies(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeated passages make up, and a digest of what is left."""
    rows = long_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return rows.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = table(spark, folder, "documents")
    found = detect_language(docs, fit_languages(docs, learn=fold(4) != 2))
    return found.select(F.col("row.doc_id").alias("doc_id"), "language", "score").select("doc_id", (fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a training sequence."""
    counts = count_tokens(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return counts.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that benchmark passages cover, and a digest of the items found."""
    found = benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and the document that stays of it."""
    return exact_copies(table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return mix_sources(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(table(spark, folder, "pages")).select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))

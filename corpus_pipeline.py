"""Clean a corpus for training, stage by stage.

Each stage takes a session, the documents its predecessor kept and the folder
with the other tables, and returns the documents that go on, with their columns
unchanged. The last one instead says how often the training mix takes each
document. ``run`` applies all stages to a folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.contamination import drop_contaminated
from barkeep.llm.exact_copies import drop_exact_copies
from barkeep.llm.language import detect_language, fit_languages
from barkeep.llm.mixing import mix_sources
from barkeep.llm.near_copies import drop_near_copies
from barkeep.llm.store import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that have no letters or belong to no language that the labels know."""
    model = fit_languages(docs, learn=F.lit(True))
    return detect_language(docs, model, docs.columns).where("not rejected").select("row.*")


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of texts that share four fifths of their word shingles or more."""
    return drop_near_copies(docs, percent=80, band_slots=5)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that benchmark passages make up a twentieth or more of."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Decide how often the training mix takes each remaining document."""
    return mix_sources(docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("exact copies", keep_one_exact_copy),
    ("near copies", keep_one_near_copy),
    ("benchmark passages", drop_benchmark_copies),
    ("source mix", mix_by_weight),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of a folder's documents after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if i < len(STAGES) - 1:
            docs = written(docs, f"stage-{i + 1}")
    return docs

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the columns of ``docs``, including extra columns of any name. Texts are never truncated, and empty input
produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigwatch.llm import jaccard, language, secret_scan
from sigwatch.llm.frames import checkpoint_step
from sigwatch.llm.queries import packing_layout
from sigwatch.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier and drop texts that are null, contain no letters or match no labelled language.

    Rows with a null ``lang`` are scored but excluded from training. Duplicate rows are kept or dropped together.
    """
    return language.filter_by_language_score(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Duplicate rows collapse to one, and null ids sort last. Null and blank texts never match and are always kept.
    """
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(words=5, percent=80)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped; null text stays null."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a sequence of at most 4,096 tokens.

    Null or empty text yields a single end token. Rows with a null or duplicate id are packed like any other.
    """
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, saving each result to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step(spark, lambda: stage(spark, docs, sf_dir))
    return docs

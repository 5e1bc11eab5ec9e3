"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root), where root holds the tables that a stage
may read besides its documents, and works on all that the stage before it kept.
`run` writes every stage's result below the session's checkpoint folder and
reads it again, so that a stage that fails can be repeated from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staytables.llm import exact_dedup, mixing, packing, quality, similarity_join
from staytables.llm.queries import source_group
from staytables.llm.text import without_texts
from staytables.session import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model accepts; rows without doc_id, which it cannot name, go."""
    scores = quality.score_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return without_texts(docs.where("doc_id is not null"), scores.where("predicted = 0").select("doc_id", "text_hash"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similarity_join.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents at balanced weights: small sources are repeated and large ones trimmed by as much."""
    return mixing.apply_mix(docs, source_group())


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed sequences."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The corpus jobs over a folder of input tables: each takes (spark, root)."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staytables.llm import (
    collocations, exact_dedup, importance, language, licenses, line_dedup, mixing, packing, pii, quality, similarity_join, topk, toxicity,
)

#: What `repeated_lines` returns, in DuckDB's SQL over a view named documents.
REPEATED_LINES_SQL = Path(__file__).with_name("sql") / "repeated_lines.sql"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def source_group() -> Column:
    """Domain of a source: numbered sources are dealt to four groups, others stand alone."""
    number = F.regexp_extract(F.col("source"), "[0-9]+$", 0)
    return F.when(number != "", F.concat(F.lit("group"), F.right(number, F.lit(2)).cast("int") % 4)).otherwise(F.col("source"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices of every document."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Documents, with repeats, that mix all sources to balanced weights at the corpus' size."""
    return mixing.mix_sources(_table(spark, root, "documents"), source_group())


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens in training sequences of up to 4096."""
    return packing.pack_documents(_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    return toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    return language.identify_languages(_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return similarity_join.near_duplicate_groups(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    return topk.top_products(_table(spark, root, "embeddings"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    return quality.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return pii.find_personal_data(_table(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine_collocations(_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines every document loses because others have them too, and a digest of what is left."""
    kept = line_dedup.drop_repeated_lines(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn for being written like the benchmark's texts."""
    return importance.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))

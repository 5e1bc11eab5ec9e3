"""Readers of the input tables, each with its declared schema.

Every reader takes the folder that holds the tables (``{root}/{name}.parquet``)
or a direct path, so the same jobs run on local folders or shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staytables import schema as S

# Vocabulary tables are collected to the driver to generate flag columns;
# more labels than this means the input is not a vocabulary.
MAX_VOCABULARY = 10_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Captured search-result pages with their declared schema."""
    return spark.read.schema(S.PAGES_SCHEMA).parquet(path)


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.LOCATIONS_SCHEMA).parquet(path)


def read_search_filters(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.SEARCH_FILTERS_SCHEMA).parquet(path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.VOCABULARY_SCHEMA).parquet(path)


def read_approved(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.APPROVED_SCHEMA).parquet(path)


def read_snapshot_rows(spark: SparkSession, path: str) -> DataFrame:
    """Raw snapshot rows, every text column read as a string."""
    return spark.read.schema(S.SNAPSHOT_ROWS_SCHEMA).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Stored observation batches; batches may carry different flag sets."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def vocabulary_list(vocabulary: DataFrame) -> list[tuple[str, str]]:
    """(amenity, column_name) pairs in position order, collected once per job.

    The vocabulary is the one small dimension that shapes the schema, so it
    is fixed for the job. Its size is checked before it reaches the driver.
    """
    small = vocabulary.select("position", "amenity", "column_name").limit(MAX_VOCABULARY + 1).collect()
    if len(small) > MAX_VOCABULARY:
        raise ValueError(f"vocabulary has more than {MAX_VOCABULARY} labels")
    return [(r["amenity"], r["column_name"]) for r in sorted(small, key=lambda r: r["position"])]


class Tables:
    """The input tables of one folder, read on demand with their schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def pages(self) -> DataFrame:
        return read_pages(self.spark, self.path("captured_pages"))

    def locations(self) -> DataFrame:
        return read_locations(self.spark, self.path("locations"))

    def search_filters(self) -> DataFrame:
        return read_search_filters(self.spark, self.path("search_filters"))

    def vocabulary(self) -> DataFrame:
        return read_vocabulary(self.spark, self.path("amenity_vocabulary"))

    def approved(self) -> DataFrame:
        return read_approved(self.spark, self.path("approved_amenities"))

    def snapshot_rows(self) -> DataFrame:
        return read_snapshot_rows(self.spark, self.path("snapshot_rows"))

    def daily_snapshots(self) -> DataFrame:
        return read_snapshot_rows(self.spark, self.path("daily_snapshots"))

    def history(self) -> DataFrame:
        return read_history(self.spark, self.path("listing_history"))

    def early_history(self) -> DataFrame:
        return read_history(self.spark, self.path("early_history"))

    def vocabulary_list(self) -> list[tuple[str, str]]:
        return vocabulary_list(self.vocabulary())

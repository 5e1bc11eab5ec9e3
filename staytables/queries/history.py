"""Jobs over the stored observation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytables.operators import observations as O
from staytables.operators import sampling
from staytables.queries.common import history_rows, page_listing_rows
from staytables.session import fresh_dir
from staytables.sources.tables import Tables


def conform_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored history in the declared 56-column schema, flags never null."""
    return history_rows(spark, root, keep_keys=False)


def append_observations(spark: SparkSession, root: str) -> DataFrame:
    """Stored history plus newly built observations, by column name, every row kept."""
    old = history_rows(spark, root, keep_keys=False)
    new = page_listing_rows(spark, root, keep_keys=False)
    return O.append_observations(old, new)


def history_quirk_fix(spark: SparkSession, root: str) -> DataFrame:
    """Stored values re-derived where the old scraper's quirks are visible.

    ``guests`` held the bed count, so it becomes unknown; a half bath was
    stored as 0 and becomes 1.
    """
    rows = history_rows(spark, root, keep_keys=False)
    return rows.select(
        "ds",
        "url",
        F.lit(None).cast("double").alias("guests"),
        F.when(F.col("half_baths") == 0, F.lit(1.0)).otherwise(F.col("half_baths")).alias("half_baths"),
        "location_alias",
    )


def sample_listings(spark: SparkSession, root: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable random sample of ``n`` stored observation rows."""
    rows = Tables(spark, root).history()
    return sampling.sample_rows(rows, n, seed).select("ds", "location_alias", "url", "price")


def slice_rows(spark: SparkSession, root: str, n: int = 5, offset: int = 0, from_end: bool = False) -> DataFrame:
    """First or last ``n`` stored rows by capture time, or the rows at an offset."""
    rows = Tables(spark, root).history().select("ds", "search_filter", "url", "title", "price")
    order = [O.parse_ds(F.col("ds")), F.col("url"), F.col("search_filter")]
    return sampling.slice_rows(rows, order, n, offset, from_end)


def repair_search_labels(spark: SparkSession, root: str) -> DataFrame:
    """Relabel the first scraper's observations with the searches that returned them.

    The relabelled table, all its columns included, is written to a fresh folder.
    """
    path = f"{fresh_dir(spark, 'early-history')}/relabelled"
    O.repair_search_labels(Tables(spark, root).early_history()).write.parquet(path)
    return spark.read.parquet(path).select("ds", "location_alias", "stored_filter", "search_filter", "url", "type", "price")

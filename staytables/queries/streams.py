"""Stream jobs run over the captured-pages table as a file stream.

Each run processes all available page files and stops; it is then run a
second time from the same checkpoint, which must find nothing new. Sinks
and checkpoints live in fresh folders under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staytables.operators import analytics as AN
from staytables.session import fresh_dir
from staytables.sources.tables import Tables
from staytables.streaming import jobs as J


def page_source(root: str) -> str:
    """The captured-pages files of a table folder, as a file-stream glob."""
    return f"{root.rstrip('/')}/captured_pages*.parquet"


def ingest_stream(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Observation rows of every distinct page, ingested by the restartable stream."""
    vocab = Tables(spark, root).vocabulary_list()
    base = fresh_dir(spark, "ingest-stream")
    for _ in range(2):
        J.ingest_stream(spark, source or page_source(root), f"{base}/sink", f"{base}/checkpoint", vocab)
    return J.read_sink(spark, f"{base}/sink", vocab)


def capture_counts_stream(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Pages and cards per location and capture day, from the page stream."""
    base = fresh_dir(spark, "capture-counts")
    for _ in range(2):
        J.capture_counts_stream(spark, source or page_source(root), f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(J.latest_version(spark, f"{base}/table")).select("location_alias", "ds_date", "pages", "cards")


def latest_listings_stream(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Latest state of each listing, upserted from the page stream."""
    vocab = Tables(spark, root).vocabulary_list()
    base = fresh_dir(spark, "latest-stream")
    for _ in range(2):
        J.latest_listings_stream(spark, source or page_source(root), f"{base}/table", f"{base}/checkpoint", vocab)
    return spark.read.parquet(f"{base}/table").select("listing_id", *AN.LATEST_COLUMNS)

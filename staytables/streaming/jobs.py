"""Structured Streaming jobs over captured pages arriving as Parquet files.

Each job reads the page files as a file stream with the declared schema and
keeps its progress in a checkpoint folder, so it can be stopped and
restarted at any point: files already committed are never read again and
micro-batches that did not commit are replayed. ``availableNow`` triggers
process everything present and then stop.

Copies of a page (same ``page_id``) are dropped by streaming deduplication
on ``page_id``, so a page counts once whichever micro-batch its copies
arrive in. This happens after extraction, on one small row per page, so
raw HTML is never shuffled. Late pages need no watermark: nothing is
keyed on event time except the per-day counts, whose state is one row per
location-day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staytables.operators import analytics as AN
from staytables.operators import cards as C
from staytables.operators import observations as O
from staytables.operators.extract import extract_cards, extract_page_facts
from staytables.schema import PAGES_SCHEMA
from staytables.session import checkpoint_root, discard
from staytables.sources import storage


def read_page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured pages as a file stream (a folder or glob of Parquet files)."""
    reader = spark.readStream.schema(PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _unique_pages(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["page_id"])


def ingest_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    vocabulary: list[tuple[str, str]],
    site: str = C.LISTING_SITE,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the page stream into the observation sink until all input is processed.

    The sink is a Parquet file sink (exactly-once through its commit log)
    partitioned like the batch table, in a folder batch jobs never write.
    Card rows are clustered by location-day before the sink, so a
    micro-batch writes one file per location-day rather than one per task.
    """
    pages = read_page_stream(spark, source, max_files_per_trigger)
    rows = O.listing_rows(extract_cards(pages, keep=C.PAGE_COLUMNS), vocabulary, site)
    out = O.conform(rows, O.flag_columns(vocabulary)).repartition(*storage.PARTITION_COLUMNS)
    query = (
        out.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*storage.PARTITION_COLUMNS)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()


def read_sink(spark: SparkSession, sink: str, vocabulary: list[tuple[str, str]]) -> DataFrame:
    """Rows committed to a stream sink (the commit log hides partial writes)."""
    return storage.read_observations(spark, sink, O.flag_columns(vocabulary))


def capture_counts_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Running pages and cards per location and capture day.

    Each page row is reduced to its card count first; copies (equal rows)
    are then dropped on those small rows, so no HTML is shuffled. The
    aggregate keeps one state row per location-day; every micro-batch
    writes the complete result table for its batch id, so a replayed batch
    rewrites the same files.
    """
    pages = read_page_stream(spark, source, max_files_per_trigger)
    facts = _unique_pages(extract_page_facts(pages, keep=["location_alias", "ds"]))
    counts = facts.groupBy("location_alias", F.to_date("ds").alias("ds_date")).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("n_cards").cast("bigint").alias("cards")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id:012d}")

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def committed_versions(spark: SparkSession, table: str, prefix: str = "batch=") -> list[str]:
    """Names of the committed (``_SUCCESS``) version folders of a versioned table, oldest first."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest committed version folder of a versioned table, if any."""
    names = committed_versions(spark, table)
    return f"{table.rstrip('/')}/{names[-1]}" if names else None


#: Parts of the latest-state table.
STATE_PARTS = 64


def _state_part() -> Column:
    return F.pmod(F.xxhash64("listing_id"), F.lit(STATE_PARTS)).cast("int")


def latest_listings_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    vocabulary: list[tuple[str, str]],
    site: str = C.LISTING_SITE,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the latest-state listing table up to date from the page stream.

    The table is partitioned by a hash of listing_id. Each micro-batch merges its
    rows into the parts that they fall into (a later observation wins, see
    :func:`merge_latest`) and overwrites only these, so its cost follows the batch
    and not the table. The merged parts are first written beside the table; a batch
    that is repeated after a failure puts them in place again, so that no part is
    lost half-way. Arrival order does not change the table.
    """
    pages = read_page_stream(spark, source, max_files_per_trigger)
    rows = O.listing_rows(extract_cards(pages, keep=C.PAGE_COLUMNS), vocabulary, site)
    keyed = rows.select("listing_id", *AN.LATEST_COLUMNS, *AN.STATE_KEYS)
    checkpoint_root(spark)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        merged = f"{table.rstrip('/')}_merged/{session.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if f"batch={batch_id:012d}" not in committed_versions(session, merged):
            state = AN.latest_state(batch).withColumn("part", _state_part()).checkpoint()
            # At most one number for each part of the table.
            parts = [r["part"] for r in state.select("part").distinct().collect()]
            if not parts:
                return
            if storage.table_exists(session, table):
                stored = session.read.parquet(table).where(F.col("part").isin(parts))
                state = AN.merge_latest(stored, state).withColumn("part", _state_part())
            state.write.mode("overwrite").parquet(f"{merged}/batch={batch_id:012d}")
        ready = session.read.parquet(f"{merged}/batch={batch_id:012d}").repartition("part")
        ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table)
        discard(session, f"{merged}/batch={batch_id:012d}")

    query = (
        keyed.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

"""Jobs over raw CSV snapshot rows and the amenity vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytables.functions import fields as X
from staytables.operators import snapshots as N
from staytables.operators import vocabulary as V
from staytables.plans.planning import search_plan
from staytables.session import fresh_dir
from staytables.sources.tables import Tables


def read_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows with search alias, location, filter, date and row position from the file name."""
    t = Tables(spark, root)
    rows = t.snapshot_rows().select(
        "file_name",
        F.col("line_no").alias("row_pos"),
        N.file_search_alias(F.col("file_name")).alias("search_alias"),
        N.file_date(F.col("file_name")).alias("snapshot_date"),
    )
    resolved = N.resolve_search_alias(rows, search_plan(t.locations(), t.search_filters()))
    return resolved.select("file_name", "row_pos", "search_alias", "location_alias", "search_filter", "snapshot_date")


def clean_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return N.clean_snapshots(Tables(spark, root).snapshot_rows())


def clean_legacy_ratings(spark: SparkSession, root: str) -> DataFrame:
    rows = Tables(spark, root).snapshot_rows()
    avg, count = X.legacy_rating_parts(F.col("g"))
    return rows.select("file_name", "line_no", avg.alias("avg_rating"), count.alias("n_reviews"))


def clean_legacy_ratings_compat(spark: SparkSession, root: str) -> DataFrame:
    rows = Tables(spark, root).snapshot_rows()
    avg, count = X.legacy_rating_parts(F.col("g"), compat=True)
    return rows.select("file_name", "line_no", avg.alias("avg_rating"), count.alias("n_reviews"))


def decode_list_cells(spark: SparkSession, root: str) -> DataFrame:
    rows = Tables(spark, root).snapshot_rows()
    rows = rows.where(F.col("room_info").isNotNull() | F.col("basic_facilities").isNotNull())
    return rows.select(
        "file_name",
        "line_no",
        X.decode_list(F.col("room_info")).alias("room_info"),
        X.decode_list(F.col("basic_facilities")).alias("basic_facilities"),
    )


def snapshot_sizes(spark: SparkSession, root: str) -> DataFrame:
    return N.snapshot_sizes(Tables(spark, root).snapshot_rows())


def all_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all snapshot files, those of searches captured day by day included."""
    t = Tables(spark, root)
    return t.snapshot_rows().unionByName(t.daily_snapshots())


def default_file_pair(spark: SparkSession, root: str) -> tuple[str, str]:
    """Two files of one search on two days: the first search (by alias) with two
    or more files, and its two earliest files. Only two names reach the driver."""
    rows = all_snapshot_rows(spark, root).select("file_name").distinct()
    files = rows.select(
        "file_name",
        N.file_search_alias(F.col("file_name")).alias("search_alias"),
        N.file_date(F.col("file_name")).alias("snapshot_date"),
    )
    ranked = files.groupBy("search_alias").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("snapshot_date", "file_name"))).alias("files"),
    )
    pick = ranked.where(F.col("n") >= 2).orderBy("search_alias").select(
        F.col("files")[0]["file_name"].alias("f1"), F.col("files")[1]["file_name"].alias("f2")
    ).first()
    if pick is not None:
        return pick["f1"], pick["f2"]
    # No search was captured on two days: compare the first two files.
    names = [r["file_name"] for r in files.orderBy("snapshot_date", "file_name").select("file_name").limit(2).collect()]
    if not names:
        raise ValueError("no snapshot files")
    return names[0], names[-1]


def compare_capture_days(
    spark: SparkSession, root: str, file_1: str | None = None, file_2: str | None = None, counts_path: str | None = None
) -> DataFrame:
    """Cell equality per aligned line of one search's snapshots on two days.

    Both files' row counts and the equal cells per column are written to
    ``counts_path``, by default a fresh folder under the checkpoint root.
    """
    if file_1 is None or file_2 is None:
        file_1, file_2 = default_file_pair(spark, root)
    rows = all_snapshot_rows(spark, root)
    N.match_counts(rows, file_1, file_2).write.parquet(counts_path or f"{fresh_dir(spark, 'comparison')}/match_counts")
    return N.compare_files(rows, file_1, file_2)


def match_counts(spark: SparkSession, root: str, file_1: str | None = None, file_2: str | None = None) -> DataFrame:
    """Equal cells per column between two snapshot files of one search, with both row counts."""
    if file_1 is None or file_2 is None:
        file_1, file_2 = default_file_pair(spark, root)
    return N.match_counts(all_snapshot_rows(spark, root), file_1, file_2)


def amenity_column_names(spark: SparkSession, root: str) -> DataFrame:
    return V.amenity_column_names(Tables(spark, root).vocabulary())


def discover_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.discover_vocabulary(t.snapshot_rows(), t.vocabulary())


def extend_amenity_flags(spark: SparkSession, root: str) -> DataFrame:
    """The vocabulary extended with approved labels; refused approvals carry no position.

    Why approvals were refused is written beside the job's other reports.
    """
    t = Tables(spark, root)
    extended = V.extend_vocabulary(t.vocabulary(), t.approved()).checkpoint()
    extended.where("not accepted").write.mode("overwrite").parquet(f"{fresh_dir(spark, 'vocabulary')}/refused_approvals")
    return extended.select("position", "amenity", "column_name", "accepted")


def listing_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Listings added, removed or changed between a search's consecutive daily snapshots."""
    return N.snapshot_changes(Tables(spark, root).daily_snapshots())

"""Jobs that bring files into the observation table, and out of it again.

The import jobs take the folder of files and the small catalog tables; what they
write goes to a fresh folder under ``spark.checkpoint.dir`` unless a path is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from staytables.operators import observations as O
from staytables.operators import snapshots as N
from staytables.plans.planning import search_plan
from staytables.queries.history import append_observations
from staytables.session import fresh_dir
from staytables.sources import files, storage
from staytables.sources.tables import Tables


def import_saved_pages(spark: SparkSession, folder: str, manifest: DataFrame, report_path: str | None = None) -> DataFrame:
    """Captured pages, ready for ingest, from saved HTML files and their manifest.

    Entries without a file and files without an entry are written to
    ``report_path`` as ``missing_files`` and ``unlisted_files``.
    """
    pages, missing, unlisted = files.read_saved_pages(spark, folder, manifest)
    report_path = report_path or f"{fresh_dir(spark, 'saved-pages')}/run-{uuid.uuid4().hex}"
    missing.write.parquet(f"{report_path}/missing_files")
    unlisted.write.parquet(f"{report_path}/unlisted_files")
    return pages


def import_snapshot_files(spark: SparkSession, folder: str, catalog: Tables, table_path: str | None = None) -> DataFrame:
    """Write the observations of all CSV snapshots in a folder to the observation table, and return the table.

    A file holds its search's whole day, so it replaces that search's rows of the
    day. Importing a file again changes nothing.
    """
    vocabulary = catalog.vocabulary_list()
    flags = O.flag_columns(vocabulary)
    table_path = table_path or f"{fresh_dir(spark, 'observations')}/table"
    plan = search_plan(catalog.locations(), catalog.search_filters())
    rows = N.snapshot_observations(files.read_snapshot_files(spark, folder), plan, vocabulary)
    storage.replace_searches(rows, table_path, flags)
    return storage.read_observations(spark, table_path, flags)


def import_location_files(spark: SparkSession, folder: str, catalog: Tables, table_path: str | None = None) -> DataFrame:
    """Write the rows of all location files in a folder to the observation table, and return the table.

    Every location-day in the files is replaced as a whole, so files can come in any
    order and be imported again.
    """
    vocabulary = catalog.vocabulary_list()
    flags = O.flag_columns(vocabulary)
    table_path = table_path or f"{fresh_dir(spark, 'observations')}/table"
    storage.replace_days(O.conform_history(files.read_location_files(spark, folder, flags), vocabulary), table_path, flags)
    return storage.read_observations(spark, table_path, flags)


def export_location_files(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Publish all observations as one Parquet file per location, in the earlier scraper's format.

    Returns what the files hold, with the location from their names.
    """
    flags = O.flag_columns(Tables(spark, root).vocabulary_list())
    folder = folder or f"{fresh_dir(spark, 'location-files')}/files"
    rows = append_observations(spark, root)
    files.write_location_files(rows.withColumn("ds", O.ds_text(rows["ds"])), folder, flags)
    return files.read_location_files(spark, folder, flags)

"""Files of the earlier scraper and of saved pages: many small files, read and written by name.

* Saved pages: one HTML file per page beside a manifest that says where each came from.
* CSV snapshots: one file per search and day, ``{search_alias}_{yyyy-MM-dd}.csv``, whose
  columns differ from file to file.
* Location files: one Parquet file per location, ``{location_alias}.parquet``, the
  location standing only in the name.

Files whose names begin with ``_`` or ``.`` are hidden to Spark and count as missing.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staytables import schema as S
from staytables.session import discard

#: Rows of a snapshot file that are handed on at once.
BATCH_ROWS = 5000
#: Flags that share a number while rows are sorted: two bits each, below the sign.
FLAGS_PACKED = 31


def _base_name(path: Column) -> Column:
    """File name of a percent-encoded path."""
    return F.url_decode(F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B")))


def _contents(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, content) of all files with content; Spark leaves empty files out."""
    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.substring_index("path", "/", -1).alias("file_name"), "content")


def _names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of all files, empty ones included, from the listing that Spark's driver keeps of a folder."""
    listed = spark.read.format("binaryFile").load(folder).inputFiles()
    return spark.createDataFrame([(path,) for path in listed], "path string").select(_base_name(F.col("path")).alias("file_name"))


def read_saved_pages(spark: SparkSession, folder: str, manifest: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Captured pages from saved HTML files, manifest entries without a file, and files without an entry.

    The manifest has ``file_name`` and every column of a captured page but html; its
    rows each give one page. html is the file's whole text as it stands, read as
    UTF-8 with U+FFFD for bytes that are not; an empty file gives '' and a missing
    one null. Texts are joined to the manifest where it is small enough, so that
    HTML is not shuffled; names alone decide what is missing.
    """
    columns = [c for c in S.PAGES_SCHEMA.fieldNames() if c != "html"]
    entries = manifest.select("file_name", *columns)
    names = _names(spark, folder)
    texts = _contents(spark, folder).select("file_name", F.make_valid_utf8(F.col("content").cast("string")).alias("html"))
    filled = texts.join(entries, "file_name").select(*columns, "html")
    bare = entries.join(texts.select("file_name"), "file_name", "left_anti")
    bare = bare.join(names.withColumn("html", F.lit("")), "file_name", "left").select(*columns, "html")
    pages = filled.unionByName(bare).select(*[F.col(f.name).cast(f.dataType) for f in S.PAGES_SCHEMA.fields])
    return pages, entries.join(names, "file_name", "left_anti"), names.join(entries, "file_name", "left_anti")


def _snapshot_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each CSV file, numbered from 1 in file order, with columns found by their header."""
    schema = pa.schema([(f.name, pa.int32() if isinstance(f.dataType, T.IntegerType) else pa.string()) for f in S.SNAPSHOT_ROWS_SCHEMA.fields])
    names = schema.names[2:]
    csv.field_size_limit(1 << 30)
    for batch in batches:
        for file_name, content in zip(*(batch[c].to_pylist() for c in ("file_name", "content"))):
            # Unquoted empty cells are null, quoted ones are ''.
            lines = csv.reader(io.StringIO(content.decode("utf-8-sig", "replace"), newline=""), quoting=csv.QUOTE_NOTNULL)
            places = {name: i for i, name in enumerate(next(lines, []))}
            rows = []
            for number, line in enumerate((line for line in lines if line), 1):
                cells = [line[places[name]] if places.get(name, len(line)) < len(line) else None for name in names]
                rows.append((file_name, number, *cells))
                if len(rows) == BATCH_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema.names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema.names)


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw snapshot rows of all CSV files in a folder, numbered in file order.

    Columns are found by name in each file; those that a file lacks are null, and
    others are ignored. Text is kept exactly, white space, quotes and line breaks
    included. Files not named ``{search_alias}_{yyyy-MM-dd}.csv`` are read too; their
    rows have no search and no date.
    """
    return _contents(spark, folder).mapInArrow(_snapshot_batches, S.SNAPSHOT_ROWS_SCHEMA)


def stored_schema(flags: list[str]) -> T.StructType:
    """Columns of a location file: the time as text, the base columns and the flags."""
    base = [T.StructField(n, T.StringType() if n == "ds" else t) for n, t in S.BASE_COLUMNS]
    return T.StructType(base + [T.StructField(c, T.BooleanType()) for c in flags])


def read_location_files(spark: SparkSession, folder: str, flags: list[str]) -> DataFrame:
    """Rows of all location files with ``location_alias``, always as text, from the file's name.

    Flags that a file lacks are null.
    """
    rows = spark.read.schema(stored_schema(flags)).option("recursiveFileLookup", "true").parquet(folder)
    alias = F.regexp_replace(_base_name(F.col("_metadata.file_name")), r"\.parquet$", "")
    return rows.select("*", alias.alias("location_alias"))


def pack_flags(flags: list[str]) -> list[Column]:
    """Numbers ``_flags0``, ``_flags1``, ... holding the flags; each has a bit for known and one for true.

    Sorted rows take 8 bytes a column, so flags on their own would fill most of a row.
    """
    packed = []
    for start in range(0, len(flags), FLAGS_PACKED):
        bits = F.lit(0).cast("long")
        for place, flag in enumerate(flags[start:start + FLAGS_PACKED]):
            known = 1 << 2 * place
            bits = bits + F.when(F.col(flag), F.lit(3 * known).cast("long")).when(~F.col(flag), F.lit(known).cast("long")).otherwise(F.lit(0).cast("long"))
        packed.append(bits.alias(f"_flags{start // FLAGS_PACKED}"))
    return packed


def unpack_flags(flags: list[str]) -> list[Column]:
    """The flags held by the numbers of :func:`pack_flags`."""

    def bit(number: int, place: int) -> Column:
        return F.getbit(F.col(f"_flags{number // FLAGS_PACKED}"), F.lit(2 * (number % FLAGS_PACKED) + place)) == 1

    return [F.when(bit(i, 0), bit(i, 1)).alias(flag) for i, flag in enumerate(flags)]


def write_location_files(rows: DataFrame, folder: str, flags: list[str]) -> None:
    """Write one file per location, ordered by capture time, each put in place as a whole.

    ``rows`` has the columns of :func:`stored_schema` and ``location_alias``. Files are
    first written beside the folder and then moved over those of an earlier run, so
    a reader sees the old or the new file. One task writes a location's file, since
    it must be a single sorted file; sorting spills to disk. Files of locations
    without rows stay as they are.
    """
    spark = rows.sparkSession
    staged = f"{folder.rstrip('/')}-{uuid.uuid4().hex}"
    base = [c for c in stored_schema(flags).fieldNames() if c not in flags]
    out = rows.select(F.col("location_alias").alias("_file"), *base, *pack_flags(flags))
    out = out.repartition("_file").sortWithinPartitions("_file", "ds")
    out.select("_file", *base, *unpack_flags(flags)).write.option("maxRecordsPerFile", 0).partitionBy("_file").parquet(staged)

    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs_package = jvm.org.apache.hadoop.fs
    source, target = fs_package.Path(staged), fs_package.Path(folder)
    files = fs_package.FileContext.getFileContext(source.toUri(), conf)
    source.getFileSystem(conf).mkdirs(target)
    replace = spark.sparkContext._gateway.new_array(fs_package.Options.Rename, 1)
    replace[0] = fs_package.Options.Rename.OVERWRITE
    for part in source.getFileSystem(conf).globStatus(fs_package.Path(staged, "_file=*/*.parquet")):
        path = part.getPath()
        alias = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName(path.getParent().getName()[len("_file="):])
        files.rename(path, fs_package.Path(target, f"{alias}.parquet"), replace)
    discard(spark, staged)

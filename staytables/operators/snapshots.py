"""Raw CSV snapshots: file names, typed cleaning, day-to-day comparison and sizes.

A snapshot is one CSV file per search and day named
``{search_alias}_{yyyy-MM-dd}.csv`` whose rows are the raw text columns a..h
(link, title, top row, room text, price, amenities, legacy rating, legacy
reviews) and, in later files, list-literal cells ``room_info`` and
``basic_facilities``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staytables.functions import fields as X
from staytables.functions import rooms as R
from staytables.schema import SNAPSHOT_TEXT_COLUMNS

FILE_PATTERN = r"^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"
ROWS_PER_PAGE = 20


def file_search_alias(file_name: F.Column) -> F.Column:
    return F.when(file_name.rlike(FILE_PATTERN), F.regexp_extract(file_name, FILE_PATTERN, 1))


def file_date(file_name: F.Column) -> F.Column:
    return F.when(file_name.rlike(FILE_PATTERN), F.regexp_extract(file_name, FILE_PATTERN, 2)).try_cast("date")


def dedupe_lines(rows: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); rows sharing both are copies."""
    return rows.dropDuplicates(["file_name", "line_no"])


def resolve_search_alias(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds location_alias and search_filter by matching ``search_alias`` to the search plan.

    When several catalog entries give the same alias, the longest location
    alias wins. The plan is catalog x filters, a small dimension that the
    optimizer broadcasts by its measured size.
    """
    keyed = plan.select(
        F.col("search_alias").alias("_alias"),
        "location_alias",
        "search_filter",
        F.row_number()
        .over(Window.partitionBy("search_alias").orderBy(F.length("location_alias").desc(), "location_alias"))
        .alias("_rank"),
    ).where(F.col("_rank") == 1)
    return rows.join(keyed, rows["search_alias"] == keyed["_alias"], "left").drop("_alias", "_rank")


def amenity_labels() -> F.Column:
    """Amenity labels of a raw snapshot row, from its list cell or else from column f, which has no spaces."""
    from_f = F.when(F.col("f") == "[]", F.array().cast("array<string>")).otherwise(F.array_remove(F.split(F.col("f"), "·"), ""))
    return F.when(F.col("basic_facilities").isNotNull(), X.decode_list(F.col("basic_facilities"))).otherwise(from_f)


def clean_snapshots(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed listing fields of raw snapshot rows, one row per input row; ``keep`` names further columns to carry."""
    room_info = X.decode_list(F.col("room_info"))
    tokens = F.when(F.col("room_info").isNotNull(), room_info).otherwise(R.split_room_text(F.col("d")))
    rooms = R.token_columns(tokens)
    avg, count = X.legacy_rating_parts(F.col("g"))
    return rows.select(
        "file_name",
        "line_no",
        file_search_alias(F.col("file_name")).alias("search_alias"),
        file_date(F.col("file_name")).alias("snapshot_date"),
        F.col("a").alias("url"),
        X.clean_title(F.col("b")).alias("title"),
        *[c.alias(n) for n, c in rooms.items()],
        X.clean_price(F.col("e")).alias("price"),
        avg.alias("avg_rating"),
        count.alias("n_reviews"),
        amenity_labels().alias("amenities"),
        *(keep or []),
    )


def snapshot_observations(rows: DataFrame, plan: DataFrame, vocabulary: list[tuple[str, str]]) -> DataFrame:
    """Typed observations of raw snapshot rows, one per row.

    Location and search come from the file name, and the capture time is the
    start of its day. Labels of rows whose amenity text has lost its spaces are
    compared without spaces. Page and position follow from the line number.
    """
    raw = rows.withColumns({
        "type": X.listing_type(F.col("c")),
        "location": X.listing_location(F.col("c")),
        "_exact": F.col("basic_facilities").isNotNull(),
    })
    typed = clean_snapshots(raw, keep=["type", "location", "_exact"])
    typed = resolve_search_alias(typed, plan).withColumnRenamed("snapshot_date", "ds_date")
    place = F.col("line_no") - 1
    flags = {}
    for label, column in vocabulary:
        wanted = F.when(F.col("_exact"), F.lit(label)).otherwise(F.lit(label.replace(" ", "")))
        flags[column] = F.coalesce(F.array_contains(F.col("amenities"), wanted), F.lit(False))
    return typed.withColumns({
        "ds": F.col("ds_date").cast("timestamp_ntz"),
        "page_no": (F.floor(place / ROWS_PER_PAGE) + 1).cast("int"),
        "card_pos": (place % ROWS_PER_PAGE).cast("int"),
        **flags,
    })


def snapshot_changes(rows: DataFrame) -> DataFrame:
    """Listings added, removed or changed between each file and the same search's previous one.

    Listings are matched by their link, since the order of results is unstable; of
    several rows with one link the first in the file counts. Every row is compared
    with the file after it, so that one grouping by search, day and link brings
    both sides together, however large a search is.
    """
    cells = SNAPSHOT_TEXT_COLUMNS[1:]
    files = rows.select("file_name").distinct().select(
        "file_name", file_search_alias(F.col("file_name")).alias("search_alias"), file_date(F.col("file_name")).alias("day")
    ).where(F.col("day").isNotNull())
    near = Window.partitionBy("search_alias").orderBy("day")
    files = files.withColumns({"before": F.lag("day").over(near), "after": F.lead("day").over(near)})

    first = rows.groupBy("file_name", "a").agg(F.min_by(F.struct(*cells), "line_no").alias("row"))
    none = F.lit(None).cast(first.schema["row"].dataType)
    sides = F.array(
        F.struct(F.col("day").alias("snapshot_date"), F.col("before").alias("previous_date"), F.col("row").alias("new"), none.alias("old")),
        F.struct(F.col("after").alias("snapshot_date"), F.col("day").alias("previous_date"), none.alias("new"), F.col("row").alias("old")),
    )
    dealt = first.join(files, "file_name").select("search_alias", F.col("a").alias("url"), F.explode(sides).alias("s")).select("search_alias", "url", "s.*")
    dealt = dealt.where(F.col("snapshot_date").isNotNull() & F.col("previous_date").isNotNull())
    pairs = dealt.groupBy("search_alias", "snapshot_date", "previous_date", "url").agg(
        F.first("new", ignorenulls=True).alias("new"), F.first("old", ignorenulls=True).alias("old")
    )
    differing = F.array_compact(F.array(*[F.when(~F.col("new")[c].eqNullSafe(F.col("old")[c]), F.lit(c)) for c in cells]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    found = pairs.select("*", change.alias("change"), differing.alias("differing")).where(F.col("change").isNotNull())
    return found.select(
        "search_alias", "snapshot_date", "previous_date", "url", "change", F.when(F.col("change") == "changed", F.col("differing")).alias("changed_columns")
    )


def align_files(rows: DataFrame, file_1: str, file_2: str) -> DataFrame:
    """The two files' rows side by side on line_no (full outer), with presence marks."""
    cols = SNAPSHOT_TEXT_COLUMNS

    def side(name: str, k: int) -> DataFrame:
        one = dedupe_lines(rows.where(F.col("file_name") == name))
        return one.select("line_no", F.lit(True).alias(f"_in_{k}"), *[F.col(c).alias(f"{c}_{k}") for c in cols])

    return side(file_1, 1).join(side(file_2, 2), "line_no", "full_outer")


def _equal(c: str) -> F.Column:
    return F.coalesce(F.col(f"{c}_1") == F.col(f"{c}_2"), F.lit(False))


def compare_files(rows: DataFrame, file_1: str, file_2: str) -> DataFrame:
    """Cell equality of two snapshot files aligned on line_no (full outer).

    One row per column a..h and line number present in either file; a
    cell is equal only when both sides exist, are non-null and are equal.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), _equal(c).alias("equal")) for c in SNAPSHOT_TEXT_COLUMNS])
    aligned = align_files(rows, file_1, file_2)
    return aligned.select("line_no", F.explode(cells).alias("cell")).select("line_no", "cell.column", "cell.equal")


def match_counts(rows: DataFrame, file_1: str, file_2: str) -> DataFrame:
    """Per column a..h: equal cells between the two files, and both files' row counts.

    One aggregate over the aligned rows gives every count at once; it is
    then turned into one row per column.
    """
    aligned = align_files(rows, file_1, file_2)
    totals = aligned.agg(
        F.count_if(F.col("_in_1")).alias("rows_1"),
        F.count_if(F.col("_in_2")).alias("rows_2"),
        *[F.count_if(_equal(c)).alias(f"m_{c}") for c in SNAPSHOT_TEXT_COLUMNS],
    )
    per_column = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m_{c}").alias("matches")) for c in SNAPSHOT_TEXT_COLUMNS])
    return totals.select(F.explode(per_column).alias("m"), "rows_1", "rows_2").select(
        "m.column", "m.matches", "rows_1", "rows_2"
    )


def snapshot_sizes(rows: DataFrame) -> DataFrame:
    """Rows per 20-row page of each file, the running total and the file total.

    Rows are first counted per (file, page); the running sum is a window
    over those per-page counts, so no window ever sees raw rows.
    """
    page = (F.floor((F.col("line_no") - 1) / ROWS_PER_PAGE) + 1).cast("int")
    per_page = rows.groupBy("file_name", page.alias("page")).agg(F.count(F.lit(1)).alias("page_rows"))
    by_file = Window.partitionBy("file_name")
    running = by_file.orderBy("page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_page.select(
        "file_name",
        file_search_alias(F.col("file_name")).alias("search_alias"),
        file_date(F.col("file_name")).alias("snapshot_date"),
        "page",
        "page_rows",
        F.sum("page_rows").over(running).alias("running_rows"),
        F.sum("page_rows").over(by_file).alias("file_rows"),
    )

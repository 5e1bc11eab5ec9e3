"""Ranks over whole tables, found range by range instead of in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staytables.session import checkpoint_root


def numbered(rows: DataFrame, *order: str | Column) -> DataFrame:
    """The rows with their ``rank`` from 1 in the given order, sorted and numbered range by range."""
    checkpoint_root(rows.sparkSession)
    # The id's upper bits number the sorted ranges, the lower 33 the rows of each.
    placed = rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_span", F.shiftright("_at", 33))
    sizes = placed.groupBy("_span").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("_span")) - F.col("n")
    rank = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(sizes.select("_span", before.alias("_before")), "_span").select(*rows.columns, rank.alias("rank"))

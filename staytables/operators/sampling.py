"""Repeatable samples and positional slices of observation tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``min(n, rows)`` rows without replacement, the same for the same seed and input.

    Each row gets a seeded hash of all its values; the ``n`` smallest are
    kept by a distributed top-k (each partition keeps ``n`` candidates). The
    other columns break hash ties, so the choice does not depend on
    partitioning; identical rows are interchangeable.
    """
    cols = [F.col(c) for c in df.columns]
    key = F.xxhash64(F.lit(seed), *cols)
    return df.withColumn("_sample_key", key).orderBy("_sample_key", *cols).limit(n).drop("_sample_key")


def slice_rows(df: DataFrame, order: list[Column], n: int = 5, offset: int = 0, from_end: bool = False) -> DataFrame:
    """Rows ``offset+1 .. offset+n`` of the order (descending when ``from_end``)."""
    keys = [c.desc_nulls_last() if from_end else c.asc_nulls_first() for c in order]
    return df.orderBy(*keys).offset(offset).limit(n)

"""Amenity labels: splitting, flag encoding and flag column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staytables.functions.fields import DOT_SEPARATOR


def split_amenities(amenity_text: Column) -> Column:
    """Labels split on ' · ', in order, empty strings removed; never null."""
    labels = F.array_remove(F.split(amenity_text, DOT_SEPARATOR), "")
    return F.coalesce(labels, F.array().cast("array<string>"))


def amenity_flag(amenities: Column, label: str) -> Column:
    """True iff the exact (case-sensitive, whole) label is in the list; never null."""
    return F.coalesce(F.array_contains(amenities, F.lit(label)), F.lit(False))


def column_name(amenity: Column) -> Column:
    """Flag column of a label: lower-cased, space '-' '/' to '_', apostrophes dropped, '_bool' added."""
    return F.concat(F.translate(F.lower(amenity), " -/'", "___"), F.lit("_bool"))

"""Inputs shared by many jobs: cards, observation rows and their union with history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytables import schema as S
from staytables.operators import observations as O
from staytables.operators.cards import extract_page_cards
from staytables.sources.tables import Tables


def cards(spark: SparkSession, root: str, keep: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Cards of every distinct page; ``keep`` names the page columns and ``fields`` the
    card fields carried along (all by default; the Python stage stops column
    pruning, so jobs name what they need)."""
    return extract_page_cards(Tables(spark, root).pages(), keep=keep, fields=fields)


def _every_row(table: DataFrame) -> DataFrame:
    return table


def page_listing_rows(
    spark: SparkSession,
    root: str,
    keep_keys: bool = True,
    pick: Callable[[DataFrame], DataFrame] = _every_row,
    fields: list[str] | None = None,
) -> DataFrame:
    """Typed observation rows of every card of every distinct page that ``pick`` keeps.

    With ``fields``, only these card fields are extracted, and columns made from
    others are null or false; callers must not read those.
    """
    t = Tables(spark, root)
    vocab = t.vocabulary_list()
    found = extract_page_cards(pick(t.pages()), fields=fields)
    found = found.withColumns({name: F.lit(None).cast("string") for name in S.CARD_FIELDS if name not in found.columns})
    rows = O.listing_rows(found, vocab)
    return O.conform(rows, O.flag_columns(vocab), keep_keys=keep_keys)


def history_rows(spark: SparkSession, root: str, keep_keys: bool = True) -> DataFrame:
    t = Tables(spark, root)
    return O.conform_history(t.history(), t.vocabulary_list(), keep_keys=keep_keys)


def observations(
    spark: SparkSession, root: str, pick: Callable[[DataFrame], DataFrame] = _every_row, fields: list[str] | None = None
) -> DataFrame:
    """Observation rows from pages unioned with the conformed history, keys included.

    ``pick`` narrows both tables before any page is tokenized; it may use the
    columns they share, such as search_filter and location_alias. ``fields`` names
    the card fields that the caller's columns come from.
    """
    t = Tables(spark, root)
    history = O.conform_history(pick(t.history()), t.vocabulary_list(), keep_keys=True)
    return page_listing_rows(spark, root, pick=pick, fields=fields).unionByName(history)


def early_rows(spark: SparkSession, root: str) -> DataFrame:
    """Conformed observations of the first scraper version, labels as stored."""
    t = Tables(spark, root)
    return O.conform_history(t.early_history(), t.vocabulary_list(), keep_keys=True)

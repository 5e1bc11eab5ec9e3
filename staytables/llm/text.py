"""Small helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def fold_of(doc_id: Column, folds: int) -> Column:
    """Stable fold number of a document: CRC-32 of its id as text; 0 without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def without_texts(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents but for the given (doc_id, text_hash), the hash being Spark's xxhash64 of the text."""
    gone = gone.distinct().toDF("gone_id", "gone_hash")
    same = (docs["doc_id"] == gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_hash"])
    return docs.join(gone, same, "left_anti")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, keep: Column, fit_rows: int) -> DataFrame:
    """(text, label) of about `fit_rows` labelled documents, chosen by a hash of the id.

    Labels are small rows, so they are counted and thinned before any text is
    joined. A document labelled in several ways takes its largest label.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & keep)
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    total = known.count()
    if total > fit_rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * fit_rows / total))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(known, "doc_id").select("doc_id", "text", "label")


def chunks(batch: pa.RecordBatch, max_chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that one piece holds about `max_chars` bytes of its text column, or one row."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch["text"]), 0)))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + max_chars, side="right")))
        yield batch.slice(start, end - start)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def texts_of(batches: Iterable[pa.RecordBatch], max_chars: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Pieces of the batches with their texts, null read as empty."""
    for batch in batches:
        for piece in chunks(batch, max_chars):
            yield piece, [t or "" for t in piece["text"].to_pylist()]

"""Draw documents that resemble a target text collection, by importance weights.

Every run of words falls into one of a fixed number of buckets. A bucket's gain is
the logarithm of how much more frequent it is in the target than in the corpus,
and a document weighs the mean gain of its runs. Random noise from the document's
id is added, so that the highest scores are a draw in proportion to the weights.

The lowest score drawn is found without sorting the corpus: each partition names
the median of its remaining scores, and the median of these, weighted by how many
scores remain in each, leaves at least a quarter of all scores on the far side
of the cut. They are dropped, and the next round works on the rest. Only the
documents drawn are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staytables.llm.text import chunks
from staytables.operators.ranking import numbered
from staytables.session import checkpoint_root

#: A-Z to lower case, and every ASCII character that ends a word to a blank.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Below so many remaining scores the cut is read off their sorted list.
FEW_ROWS = 10_000
#: Scores that one task looks at in a round, about.
TASK_ROWS = 1_000_000
KEY = ["score", "doc_id", "row"]


def _runs(text: bytes, run_words: int) -> list[bytes]:
    """All runs of 1 to `run_words` words of a text."""
    words = text.translate(WORD_BYTES).split()
    runs = list(words)
    for size in range(2, run_words + 1):
        runs += [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)]
    return runs


def _buckets(batches: Iterable[pa.RecordBatch], run_words: int, buckets: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Pieces of the batches with the buckets of all their runs and the number of runs of each text."""
    for batch in batches:
        for piece in chunks(batch):
            runs = [_runs(text or b"", run_words) for text in piece["text"].cast(pa.binary()).to_pylist()]
            sizes = np.array([len(r) for r in runs], np.int64)
            found = pa.array([run for text in runs for run in text], pa.binary()).dictionary_encode()
            bucket = np.array([zlib.crc32(run) % buckets for run in found.dictionary.to_pylist()], np.int64)
            yield piece, bucket[found.indices.to_numpy()], sizes


def bucket_counts(texts: DataFrame, run_words: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket; each task sends one row per bucket at most."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, found, _ in _buckets(batches, run_words, buckets):
            total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the corpus, add-one smoothed."""
    size = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a digest of the seed and the document's id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))


def _not_after(cut: tuple, strictly: bool = False) -> Column:
    """Whether a row comes before `cut`, or is it, from the highest score down and then by id and row."""
    score, doc_id, row = (F.col(c) for c in KEY)
    last = row < cut[2] if strictly else row <= cut[2]
    return (score > cut[0]) | ((score == cut[0]) & ((doc_id < cut[1]) | ((doc_id == cut[1]) & last)))


def _medians(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The middle key of one partition and how many keys it has."""
    parts = [[column.to_numpy() for column in batch.columns] for batch in batches if batch.num_rows]
    if parts:
        score, doc_id, row = (np.concatenate(column) for column in zip(*parts))
        middle = np.lexsort((row, doc_id, -score))[(len(score) - 1) // 2]
        values = [score[middle], doc_id[middle], row[middle], len(score)]
        yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in values], [*KEY, "size"])


def cutoff(keys: DataFrame, draws: int) -> tuple[int, int, int]:
    """The last of the `draws` first keys (score down, doc_id, row); there must be so many."""
    rest, left = keys.select(*KEY), draws
    total = rest.count()
    while total > FEW_ROWS:
        medians = rest.mapInArrow(_medians, "score long, doc_id long, row long, size long").collect()
        medians.sort(key=lambda m: (-m["score"], m["doc_id"], m["row"]))
        reached = np.cumsum([m["size"] for m in medians])
        pivot = tuple(medians[int(np.searchsorted(reached, reached[-1] / 2))][c] for c in KEY)
        before = rest.where(_not_after(pivot)).count()
        if before == left:
            return pivot
        if before > left:
            rest, total = rest.where(_not_after(pivot, strictly=True)), before - 1
        else:
            rest, total, left = rest.where(~_not_after(pivot)), total - before, left - before
        rest = rest.coalesce(-(-total // TASK_ROWS)).checkpoint()
    few = [(r["score"], r["doc_id"], r["row"]) for r in rest.collect()]
    return sorted(few, key=lambda k: (-k[0], *k[1:]))[left - 1]


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, run_words: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row; rank, from 1, is null for documents not drawn.

    Draws `percent` of every hundred documents with at least `min_words` words, rounded
    down, by highest score and then smallest doc_id. A null text has no
    words and weighs 0. Repeated rows are documents of their own, each drawn or
    not, and a missing doc_id comes last among equal scores. Other columns are
    ignored. An empty target makes all documents weigh by how rare their words
    are; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, run_words, buckets), bucket_counts(target, run_words, buckets))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, found, sizes in _buckets(batches, run_words, buckets):
            sums = np.concatenate([[0], np.cumsum(gains[found])])
            ends = np.cumsum(sizes)
            weight = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays([piece["id"], pa.array(sizes), pa.array(weight)], ["id", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    weighed = rows.mapInArrow(weigh, "id long, n_features long, weight long").select(
        "id", "n_features", "weight",
        (F.col("weight") + _noise(F.col("id"), seed)).alias("score"),
        F.coalesce("id", F.lit(2**63 - 1)).alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()

    # n words have n runs of one word, n - 1 of two and so on.
    least = sum(max(min_words - size, 0) for size in range(run_words))
    able = weighed.where(F.col("n_features") >= least)
    draws = able.count() * percent // 100
    drawn = _not_after(cutoff(able, draws)) & (F.col("n_features") >= least) if draws else F.lit(False)
    ranked = numbered(weighed.where(drawn), F.desc("score"), "doc_id", "row")
    rest = weighed.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")

"""Exact top-k search by inner product with MaxScore, over shards of vectors.

Each dimension is a term whose posting list holds a weight for every vector.
Within a shard, the largest contribution of a term to a query is known from
the smallest and largest weight in its list. With the k-th best score found so
far as threshold, the terms split into essential ones and the rest, whose
bounds together stay below it. Essential postings are traversed for all
vectors; the others are probed in turn, only for vectors still able to reach
the threshold. The shards' best are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SCALE = 1024
PROBE = 8
RESULT = "query_id long, vec_id long, score long"


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Rows as whole numbers, floor(1024 * x); terms that a vector lacks count as 0."""
    lists = table["vector"].combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False))
    return out


def max_score(query: np.ndarray, weights: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, scores) of the k best rows of a shard, ties to the smaller id."""
    bounds = np.maximum(query * weights.max(axis=0), query * weights.min(axis=0))
    order = np.argsort(-bounds, kind="stable")
    alive = np.flatnonzero(ids != own)
    seeds = alive[:16 * k]
    first = weights[seeds] @ query
    threshold = np.partition(first, -k)[-k] if len(seeds) > k else -np.inf
    rest = np.concatenate([np.cumsum(bounds[order][::-1])[::-1], [0]])
    # Terms from here on cannot lift a vector over the threshold by themselves.
    below = np.flatnonzero(rest <= threshold)
    split = max(1, int(below[0])) if len(below) else len(order)
    scores = weights[np.ix_(alive, order[:split])] @ query[order[:split]]
    while True:
        keep = scores + rest[split] >= threshold
        alive, scores = alive[keep], scores[keep]
        if split == len(order):
            break
        terms = order[split:split + PROBE]
        scores = scores + weights[np.ix_(alive, terms)] @ query[terms]
        split += len(terms)
    best = np.lexsort((ids[alive], -scores))[:k]
    return alive[best], scores[best]


def top_products(vectors: DataFrame, query_every: int = 100, k: int = 10, shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the largest inner product per query.

    Queries are the rows whose vec_id is divisible by `query_every`; candidates
    are all rows with another vec_id. Weights are floor(1024 * x) and scores
    whole numbers; ties go to the smaller vec_id. Vectors that are null or hold
    a null, infinite or NaN component take no part, nor do rows without vec_id.
    A query that occurs twice is asked once; a repeated candidate counts as
    often as it occurs. Vectors of different lengths are filled up with zeros.

    Queries and candidates meet in blocks of bounded size: every block of
    queries is sent to every shard, which is the work that the question asks.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    asked = rows.where(F.col("vec_id") % query_every == 0).dropDuplicates(["vec_id"])
    total, questions = rows.count(), asked.count()
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-questions // block_rows))

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    place = F.monotonically_increasing_id()
    candidates = rows.withColumn("shard", (place % shards).cast("int")).withColumn("block", every(blocks))
    queries = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if left.num_rows and right.num_rows:
            width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (left, right))
            weights, asked_for = _matrix(left, max(width, 1)), _matrix(right, max(width, 1))
            if np.abs(weights).max() * np.abs(asked_for).max() * max(width, 1) >= 2**53:
                weights, asked_for = weights.astype(np.int64), asked_for.astype(np.int64)
            ids = left["vec_id"].to_numpy()
            for query_id, query in zip(right["vec_id"].to_pylist(), asked_for):
                at, scores = max_score(query, weights, ids, query_id, k)
                found += [(query_id, int(i), int(s)) for i, s in zip(ids[at], scores)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    parts = candidates.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(search, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return parts.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

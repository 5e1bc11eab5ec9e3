"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

A text is the set of its runs of five words. Two texts link when they share at
least three quarters of their joint set; a group is what links reach.

How the work is spread:

1. Texts with equal sets collapse into one node before anything is compared.
2. Every node sends the rarest quarter of its shingles to the task of each
   shingle. Nodes that link share one of these, so no link is lost; shingles
   found in one node only are dropped there, which ends the work for most texts.
3. In each shingle's list, the node with the fewest rare shingles before it is
   the hub. Each node is compared with its hubs only, which joins nearly all
   copies of one original without looking at their pairs.
4. What else a list holds, if it is of several groups, is searched with a
   signature tree: its nodes combine the token bitmaps of the texts below with
   OR and know their size range, and two tree nodes are opened together only if
   some pair below could share enough. Surviving pairs are compared exactly.

Whole sets are built again from the texts, for compared texts only, so neither
the corpus nor its shingles are ever shuffled as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytables.llm.text import mix64, texts_of, without_texts
from staytables.operators.graph import connected_groups, settled
from staytables.session import checkpoint_root

WORDS = 5
#: Fewest bits of a bitmap; larger sets have two to four bits a shingle.
BITS = 2048
FANOUT = 8
SAMPLE_ROWS = 5000
#: Most rows of the broadcast table that thins out documents before a join.
SLOTS = 1 << 20
#: A shingle counts as frequent from this share of the sampled texts on.
FREQUENT_SHARE = 0.002
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
FACTORS = np.array([2 * i + 1 for i in mix64(np.arange(1, WORDS + 1)) >> np.uint64(1)], np.uint64)
LETTER_HASHES = mix64(np.arange(1, 64 * 256 + 1)).reshape(64, 256)


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of a text's words, A-Z lower-cased, split at ASCII white space."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    inside = np.concatenate([[False], ~SPACES[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = data[inside[1:-1]]
    if lengths.max() <= len(LETTER_HASHES):
        hashes = LETTER_HASHES[place, letters]
    else:
        hashes = mix64(place.astype(np.uint64) * np.uint64(256) + letters + np.uint64(1))
    return mix64(np.add.reduceat(hashes, first))


def shingle_set(text: str) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer words is one shingle."""
    words = word_hashes(text)
    n = max(1, len(words) - WORDS + 1)
    if not len(words):
        return np.empty(0, np.int64)
    sums = np.full(n, min(len(words), WORDS), np.uint64)
    for k in range(min(WORDS, len(words))):
        sums += words[k:k + n] * FACTORS[k]
    return np.unique(mix64(sums).view(np.int64))


def node_of(shingles: np.ndarray) -> int | None:
    """One number for a whole set; equal sets have equal numbers."""
    return int(mix64(mix64(shingles.view(np.uint64)).sum(keepdims=True)).view(np.int64)[0]) if len(shingles) else None


def prefix_size(n: int) -> int:
    """How many of its first shingles a set must offer so that any set linked with it shares one."""
    return n - -(-3 * n // 4) + 1


def signature(shingles: np.ndarray) -> bytes:
    """Bitmap with a bit for each shingle's hash."""
    width = max(BITS, 1 << (2 * len(shingles) - 1).bit_length()) if len(shingles) else BITS
    bits = np.zeros(width, bool)
    bits[shingles & (width - 1)] = True
    return np.packbits(bits).tobytes()


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted frequent shingles with their counts, from a bounded sample of texts.

    They only set the order in which shingles are offered; any order gives the same groups.
    """
    total = docs.count()
    sample = docs
    if total > SAMPLE_ROWS:
        sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * SAMPLE_ROWS / total))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in texts_of(batches, 1_000_000):
            values, counts = np.unique(np.concatenate([shingle_set(t) for t in texts] or [np.empty(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], ["shingle", "n"])

    counted = sample.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") >= max(3, int(min(total, SAMPLE_ROWS) * FREQUENT_SHARE))).toArrow().sort_by("shingle")
    return rows["shingle"].to_numpy(), rows["n"].to_numpy()


def _profiles(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, node, n, bits, prefix): each text's set number, set size, bitmap and rarest shingles in order."""
    frequent, counts = frequent_shingles(docs)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in texts_of(batches):
            nodes, sizes, bits, prefixes = [], [], [], []
            for text in texts:
                own = shingle_set(text)
                nodes.append(node_of(own))
                sizes.append(len(own))
                bits.append(signature(own))
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
                    own = own[np.argsort(np.where(frequent[at] == own, counts[at], 0), kind="stable")]
                prefixes.append(own[:prefix_size(len(own))] if len(own) else own)
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            values = pa.array(np.concatenate(prefixes) if prefixes else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], piece["text_hash"], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(bits, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), values)],
                ["doc_id", "text_hash", "node", "n", "bits", "prefix"],
            )

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, node long, n int, bits binary, prefix array<long>")


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From entries sorted by shingle and place, those of shared shingles, each with its hub."""
    names = ["shingle", "node", "n", "place"]
    last, hub = None, None
    for batch in batches:
        columns = [batch[c].to_numpy() for c in names]
        if last is not None:
            columns = [np.concatenate([[a], b]) for a, b in zip(last, columns)]
        shingle, rows = columns[0], len(columns[0])
        if not rows:
            continue
        first = np.concatenate([[True], shingle[1:] != shingle[:-1]])
        if last is None and hub is not None and hub[0] == shingle[0]:
            first[0] = False
        start = np.maximum.accumulate(np.where(first, np.arange(rows), -1))
        hubs = [np.where(start >= 0, c[start], h) for c, h in zip(columns[1:], hub[1:] if hub else (0, 0, 0))]
        alone = first & np.concatenate([first[1:], [True]])
        hub = (shingle[-1], *(h[-1] for h in hubs))
        # A list that begins in the last row may go on in the next batch.
        last = [c[-1] for c in columns] if first[-1] else None
        keep = ~alone
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[keep]) for c in columns + hubs], [*names, "hub", "hub_n", "hub_place"]
        )


def _may_link(n: str, place: str, other_n: str, other_place: str) -> F.Column:
    """Whether two sets can share enough if this shingle is their first common one."""
    rest = F.least(F.col(n) - F.col(place), F.col(other_n) - F.col(other_place))
    return 7 * rest >= 3 * (F.col(n) + F.col(other_n))


def _sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(node, shingles) of the documents with the given ids, once per node.

    A table of at most SLOTS hashes of the ids goes to every task first, so
    that few texts are left when the ids themselves are joined.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in texts_of(batches, 1_000_000):
            sets = [s for s in map(shingle_set, texts) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array(map(node_of, sets), pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot")
    slots = ids.select(slot).distinct()
    near = docs.withColumn("slot", slot).join(F.broadcast(slots), "slot", "left_semi")
    return near.join(ids, "doc_id", "left_semi").select("text").mapInArrow(run, "node long, shingles array<long>").dropDuplicates(["node"])


def _links(pairs: DataFrame, docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The pairs of nodes (a, b) whose sets are similar enough, compared exactly. ids: (node, doc_id)."""
    pairs = settled(pairs)
    used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = _sets(docs, ids.join(used, "node", "left_semi").select("doc_id")).checkpoint()
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("left", "right"))
    return settled(both.where(7 * common >= 3 * (F.size("left") + F.size("right"))).select("a", "b"))


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    """A bitmap narrowed to `width` numbers of 64 bits."""
    while len(bits) > width:
        bits = bits[:len(bits) // 2] | bits[len(bits) // 2:]
    return bits


def _possible(pairs: DataFrame, bits: DataFrame) -> DataFrame:
    """The pairs (a, b) whose bitmaps leave room for a link. bits: (node, n, bits)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, left, right in zip(*(batch[c].to_pylist() for c in ("a_n", "b_n", "a_bits", "b_bits"))):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                width = min(len(left), len(right))
                left, right = _folded(left, width), _folded(right, width)
                extra = min(n - int(np.bitwise_count(left).sum()), m - int(np.bitwise_count(right).sum()))
                keep.append(7 * (int(np.bitwise_count(left & right).sum()) + extra) >= 3 * (n + m))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda c: bits.select(F.col("node").alias(c), F.col("n").alias(f"{c}_n"), F.col("bits").alias(f"{c}_bits"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


class SignatureTree:
    """Texts sorted by set size; each node combines up to FANOUT nodes below it."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, groups: np.ndarray):
        extra = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, extra, groups, groups)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, extra, least, most = self.levels[-1]
            cuts = np.arange(0, len(bits), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(bits, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts),
                np.maximum.reduceat(extra, cuts), np.minimum.reduceat(least, cuts), np.maximum.reduceat(most, cuts),
            ))

    def _open(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of nodes may hold a link between two groups."""
        bits, low, high, extra, least, most = self.levels[level]
        keep = (least[a] != most[b]) | (most[a] != least[b])
        keep &= (4 * high[a] >= 3 * low[b]) & (4 * high[b] >= 3 * low[a])
        at = np.flatnonzero(keep)
        common = np.bitwise_count(bits[a[at]] & bits[b[at]]).sum(axis=1, dtype=np.int64)
        # Texts share at most the common bits, and what one of them has beyond one shingle a bit.
        most_shared = common + np.minimum(extra[a[at]], extra[b[at]])
        keep[at] = 7 * most_shared >= 3 * (low[a[at]] + low[b[at]])
        return keep

    def pairs(self, level: int | None = None, a: np.ndarray | None = None, b: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of texts in different groups that may link, from both sides of the tree at once."""
        if level is None:
            level, a, b = len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64)
        for first in range(0, len(a), 4096):
            x, y = a[first:first + 4096], b[first:first + 4096]
            keep = self._open(level, x, y)
            x, y = x[keep], y[keep]
            if level == 0:
                yield x, y
            elif len(x):
                below = np.arange(FANOUT)
                left = np.repeat(x[:, None] * FANOUT + below, FANOUT, axis=1).ravel()
                right = np.tile(y[:, None] * FANOUT + below, (1, FANOUT)).ravel()
                size = len(self.levels[level - 1][0])
                real = (left < size) & (right < size) & ((left < right) if level == 1 else (left <= right))
                yield from self.pairs(level - 1, left[real], right[real])


def _tree_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs (a, b) from lists sorted by shingle and set size."""

    def search(table: pa.Table) -> Iterator[pa.RecordBatch]:
        node, n, place, group = (table[c].to_numpy() for c in ("node", "n", "place", "group"))
        maps = [np.frombuffer(b, np.uint64) for b in table["bits"].to_pylist()]
        widths = np.array([len(m) for m in maps])
        # Sets that may link differ in width by one step at most; the wider map is folded.
        for width in np.unique(widths):
            at = np.flatnonzero((widths == width) | (widths == 2 * width))
            bits = np.stack([_folded(maps[i], width) for i in at])
            for x, y in SignatureTree(bits, n[at].astype(np.int64), group[at]).pairs():
                x, y = at[x], at[y]
                keep = (7 * np.minimum(n[x] - place[x], n[y] - place[y]) >= 3 * (n[x] + n[y])) & ((widths[x] == width) | (widths[y] == width))
                a, b = node[x[keep]], node[y[keep]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        shingle = held["shingle"].to_numpy()
        cuts = [0, *(np.flatnonzero(shingle[1:] != shingle[:-1]) + 1)]
        for start, end in zip(cuts, cuts[1:]):
            yield from search(held.slice(start, end - start))
        held = held.slice(cuts[-1])
    if held is not None and held.num_rows:
        yield from search(held)


def _bits(profiles: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, n, bits) of the given nodes, once each."""
    return profiles.select("node", "n", "bits").join(nodes.distinct(), "node", "left_semi").dropDuplicates(["node"])


def _groups(links: DataFrame) -> DataFrame:
    """(node, group) of every linked node."""
    both = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    both = both.unionByName(links.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    return connected_groups(both.select(F.col("src").alias("vertex")).distinct(), both).withColumnRenamed("vertex", "node")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row.

    Two documents link when their sets of five-word shingles have a Jaccard
    similarity of at least 0.75; component_id is the smallest doc_id that links
    reach. A text without words has 0 shingles and is its own group, as is any
    row alone; a row without doc_id is linked with nothing and has no group.
    Repeated rows are answered as often as they occur; an empty table gives no
    rows. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profiles = _profiles(docs).checkpoint()
    known = profiles.where("doc_id is not null and node is not null")
    nodes = known.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    entries = nodes.select("node", "n", F.posexplode("prefix").alias("place", "shingle")).select("shingle", "node", "n", "place")
    shared = (
        entries.repartition("shingle").sortWithinPartitions("shingle", "place", "node")
        .mapInArrow(_shared, "shingle long, node long, n int, place int, hub long, hub_n int, hub_place int").checkpoint()
    )
    ids = known.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    others = shared.where("node != hub")
    stars = others.where(_may_link("n", "place", "hub_n", "hub_place")).select(F.col("hub").alias("a"), F.col("node").alias("b"))
    stars = settled(stars.distinct())
    links = _links(_possible(stars, _bits(known, stars.select(F.explode(F.array("a", "b")).alias("node")))), docs, ids)
    groups = _groups(links)

    # Hubs are done with. Of the others, a list keeps what may link with its largest or smallest.
    room = 4 * F.col("n") - 7 * F.col("place")
    grouped = others.select("shingle", "node", "n", "place", room.alias("room")).join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )
    mixed = grouped.groupBy("shingle").agg(
        F.min("group").alias("least"), F.max("group").alias("most"), F.max("room").alias("most_room"), F.min("n").alias("least_n")
    ).where("least != most")
    lists = grouped.join(mixed, "shingle").where("most_room >= 3 * n and room >= 3 * least_n").select("shingle", "node", "n", "place", "group")
    pairs = (
        lists.join(_bits(known, lists.select("node")).select("node", "bits"), "node").repartition("shingle").sortWithinPartitions("shingle", "n", "node")
        .mapInArrow(_tree_pairs, "a long, b long").distinct()
    )
    more = _links(pairs, docs, ids)
    if not more.isEmpty():
        groups = _groups(links.unionByName(more))

    # Copies carry their node's group; texts that share no shingle are groups of their node.
    rows = profiles.select("doc_id", "text_hash", "node", "n").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    smallest = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "group", "left").select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group, with all its columns.

    Where a doc_id has several texts, each is kept or dropped for itself.
    """
    gone = near_duplicate_groups(docs).where("component_id != doc_id").select("doc_id", "text_hash")
    return without_texts(docs, gone)

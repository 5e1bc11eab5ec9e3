"""Exact duplicates of documents, found with cuckoo-filter indexes of text digests.

Each text is reduced to the SHA-256 of its normalised form. A cuckoo filter
answers "seen before?" from 16-bit fingerprints; only a hit looks at the full
digests stored in the same bucket. When a newer document takes over a group,
the entry of the older one is deleted and the new one inserted, and a filter
that overflows is rebuilt at twice the size from its stored digests.

Groups are first combined where the documents lie and only then shuffled by
digest, so that a text with a billion copies sends one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytables.llm.text import ascii_lower, chunks
from staytables.session import checkpoint_root

SLOTS = 4
MAX_KICKS = 200
GROUP_SCHEMA = "digest binary, keep_id long, keep_row long, group_size long"
#: Stands for a missing doc_id, which never takes over a group from a real one.
NO_ID = -(2**63)


class CuckooIndex:
    """Live digests with a value each; supports insertion, lookup and deletion."""

    def __init__(self, capacity: int = 1024):
        self.buckets = 1 << max(2, (capacity // SLOTS).bit_length())
        self._clear()

    def _clear(self) -> None:
        self.prints = [0] * (self.buckets * SLOTS)
        self.entries: list[tuple[bytes, tuple] | None] = [None] * (self.buckets * SLOTS)
        self.size = 0

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & (self.buckets - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & (self.buckets - 1))

    def _slot(self, digest: bytes) -> int:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.prints[slot] == mark and self.entries[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes) -> tuple | None:
        slot = self._slot(digest)
        return None if slot < 0 else self.entries[slot][1]

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.prints[slot], self.entries[slot] = 0, None
        self.size -= 1
        return True

    def insert(self, digest: bytes, value: tuple) -> None:
        """Add a digest that is not in the index."""
        homeless = self._place(digest, value)
        while homeless:
            held = [e for e in self.entries if e] + [homeless]
            self.buckets *= 2
            self._clear()
            homeless = None
            for entry in held:
                # A rebuild that overflows again starts over from the same entries.
                if self._place(*entry):
                    self.entries, homeless = held[:-1], held[-1]
                    break

    def _place(self, digest: bytes, value: tuple) -> tuple[bytes, tuple] | None:
        """Put an entry somewhere, moving others; the entry left over when that fails."""
        mark, bucket, second = self._places(digest)
        entry = (digest, value)
        for b in (bucket, second):
            for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                if not self.prints[slot]:
                    self.prints[slot], self.entries[slot] = mark, entry
                    self.size += 1
                    return None
        for kick in range(MAX_KICKS):
            slot = bucket * SLOTS + kick % SLOTS
            mark, self.prints[slot] = self.prints[slot], mark
            entry, self.entries[slot] = self.entries[slot], entry
            bucket = self._other(bucket, mark)
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.prints[slot]:
                    self.prints[slot], self.entries[slot] = mark, entry
                    self.size += 1
                    return None
        return entry

    def items(self) -> Iterator[tuple[bytes, tuple]]:
        return (e for e in self.entries if e)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in chunks(batch):
            text = pc.ascii_lower(pc.fill_null(piece["text"], ""))
            digests = [hashlib.sha256(t).digest() for t in text.cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([piece["doc_id"], piece["row"], pa.array(digests, pa.binary())], ["doc_id", "row", "digest"])


def _combine(max_entries: int | None):
    """Merge partial groups of equal digests; with a bound, the index is emptied when it is reached."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            for digest, keep_id, row, size in zip(*(c.to_pylist() for c in batch.columns)):
                best = (keep_id, row)
                held = index.get(digest)
                if held:
                    best, size = max(best, held[:2]), size + held[2]
                    index.delete(digest)
                index.insert(digest, (*best, size))
            if max_entries and index.size > max_entries:
                yield _groups(index)
                index = CuckooIndex()
        yield _groups(index)

    return run


def _groups(index: CuckooIndex) -> pa.RecordBatch:
    rows = [(d, *v) for d, v in index.items()]
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, [pa.binary(), pa.int64(), pa.int64(), pa.int64()])],
        ["digest", "keep_id", "keep_row", "group_size"],
    )


def exact_duplicates(docs: DataFrame, entries_per_index: int = 200_000) -> DataFrame:
    """Every document with the document that stays for its text.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Of equal texts the row with the largest doc_id stays, and of
    repeated rows one. A null doc_id stays only if its text has no other.
    Returns one row per input row: doc_id, keep_id, group_size, kept and
    text_sha256; an empty table gives none. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), F.col("text").cast("string"))
    digests = rows.mapInArrow(_digests, "doc_id long, row long, digest binary").checkpoint()
    single = digests.select("digest", F.coalesce("doc_id", F.lit(NO_ID)).alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("group_size"))
    parts = single.mapInArrow(_combine(entries_per_index), GROUP_SCHEMA)
    indexes = max(1, -(-digests.count() // entries_per_index))
    groups = parts.repartition(indexes, "digest").mapInArrow(_combine(None), GROUP_SCHEMA)
    return digests.join(groups, "digest").select(
        "doc_id",
        F.when(F.col("keep_id") != NO_ID, F.col("keep_id")).alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; rows with a null doc_id stay too."""
    found = exact_duplicates(docs).where("doc_id is not null")
    ids = found.groupBy("doc_id").agg(F.count_if("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    gone = ids.where("kept = 0").select("doc_id")
    # Ids that occur more than once need a look at their texts.
    repeated = ids.where("kept > 0 and rows > 1").select("doc_id").checkpoint()
    rest = docs.join(gone, "doc_id", "left_anti")
    if repeated.isEmpty():
        return rest.select(docs.columns)
    texts = found.where("kept").join(repeated, "doc_id", "left_semi").select("doc_id", "text_sha256")
    again = rest.join(repeated, "doc_id", "left_semi").withColumn(
        "text_sha256", F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)
    )
    one = again.join(texts, ["doc_id", "text_sha256"], "left_semi").dropDuplicates(["doc_id", "text_sha256"])
    return rest.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(one.select(docs.columns))

"""Mine phrases whose words occur together far more often than apart, per language.

The corpus is dealt to a few shards. A phrase that is frequent in the corpus must
reach its share of the support in at least one of them, so each shard is mined
completely at that lowered support, and the phrases frequent in any shard are the
candidates. A last pass counts exactly these over the whole corpus.

Mining shuffles short hashes instead of phrases. The candidates' hashes then
mark bits in a table of fixed size that every task holds, and only phrases
with a marked bit are spelled out and counted. Phrases that share a bit with a
candidate are counted too and fall below the support, so neither hashes nor the
table's size can change the result; a table filled up costs shuffle, no more.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from staytables.llm.text import mix64
from staytables.session import checkpoint_root

#: Signs that end a piece of text; phrases don't reach across them.
ENDS = b".,;:!?\n\x0b\x0c\r"
#: A-Z to lower case, every end of a piece to a full stop, tabs to blanks.
PIECE_BYTES = bytes(46 if c in ENDS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Bytes of text that are mined at once.
BLOCK = 8_000_000
#: Rows in a batch that a task sends on.
BATCH_ROWS = 500_000
#: Bits of a phrase's hash; fewer make a smaller shuffle and more phrases that are counted in vain.
HASH_BITS = 48
#: Bits of the candidate table, a power of two: 16 MB.
TABLE_BITS = 1 << 27
#: Groups that each language's phrases are ranked in before the last ranking.
RANK_GROUPS = 64


def _segments(text: bytes) -> Iterator[bytes]:
    """A text in segments of about a block, cut at ends of pieces, each piece's end standing alone."""
    start = 0
    while start < len(text):
        cut = text.find(b".", start + BLOCK)
        end = len(text) if cut < 0 else cut
        yield text[start:end].replace(b".", b" . ")
        start = end


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Per language, the distinct words of a block of texts and the text as word numbers; 0 ends a piece."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size = 0

    def flush() -> Iterator[tuple[str, pa.Array, np.ndarray]]:
        for lang, texts in held.items():
            # The text begins with a full stop, so that ends of pieces are number 0.
            text = pa.array([b" . ".join([b".", *texts, b"."])], pa.binary()).cast(pa.large_string())
            words = pc.ascii_split_whitespace(text).values.dictionary_encode()
            yield lang, words.dictionary.cast(pa.binary()), words.indices.to_numpy().astype(np.int64)
        held.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"].cast(pa.binary())):
            for segment in _segments((text.as_py() or b"").translate(PIECE_BYTES)):
                held[lang.as_py()].append(segment)
                size += len(segment)
                if size > BLOCK:
                    yield from flush()
                    size = 0
    yield from flush()


def _hashes(lang: str, words: pa.Array) -> np.ndarray:
    """A hash of each word in its language, of 64 bits until phrases are hashed."""
    digest = hashlib.blake2b(lang.encode(), digest_size=16)

    def one(word: bytes) -> bytes:
        own = digest.copy()
        own.update(word)
        return own.digest()[:8]

    return np.frombuffer(b"".join(map(one, words.to_pylist())), np.uint64)


def _marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit that a hash's first bits point at is set."""
    bit = hashes >> np.uint64(HASH_BITS + 1 - (len(table) * 8).bit_length())
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _phrases(ids: np.ndarray, hashes: np.ndarray, max_words: int, table: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each phrase length with the places where a phrase starts and the phrases' hashes.

    Phrases that the table doesn't mark are left out, and so are longer ones that hold one.
    """
    key = hashes[ids]
    places = np.flatnonzero(ids)
    keys = key[places]
    for size in range(1, max_words + 1):
        if size > 1:
            # A phrase starts where two that are one word shorter start side by side.
            longer = np.flatnonzero(np.diff(places) == 1)
            places, keys = places[longer], mix64(keys[longer] + np.uint64(size)) ^ key[places[longer] + size - 1]
        if table is not None:
            marked = _marked(table, keys >> np.uint64(64 - HASH_BITS))
            places, keys = places[marked], keys[marked]
        yield size, places, keys >> np.uint64(64 - HASH_BITS)


def _sliced(arrays: list, names: list[str]) -> Iterator[pa.RecordBatch]:
    yield from pa.Table.from_arrays(arrays, names).to_batches(BATCH_ROWS)


def _frequent_hashes(texts: DataFrame, min_count: int, max_words: int, shards: int) -> DataFrame:
    """Hashes of all phrases that reach their share of `min_count` in at least one shard."""

    def mine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for lang, words, ids in _blocks(batches):
            for _, _, keys in _phrases(ids, _hashes(lang, words), max_words):
                found, n = np.unique(keys, return_counts=True)
                yield from _sliced([pa.array(found.view(np.int64)), pa.array(n), pa.array(np.full(len(n), shard, np.int32))], ["hash", "n", "shard"])

    # Hashes are counted by block already, so they are dealt out before they are added up.
    counts = texts.mapInArrow(mine, "hash long, n long, shard int").repartition("hash").groupBy("hash", "shard").agg(F.sum("n").alias("n"))
    # Whatever the shards' sizes, a count of min_count leaves min_count / shards or more in one of them.
    return counts.where(F.col("n") >= -(-min_count // shards)).select("hash")


def _bit_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """A table of `bits` bits with one set for the first bits of each hash; collected in rows of 4 KB."""
    place = F.shiftright("hash", HASH_BITS + 1 - bits.bit_length())
    rows = hashes.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("bits"))
    table = np.zeros((bits >> 15, 4096), np.uint8)
    for row in rows.collect():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _phrase_counts(texts: DataFrame, table: np.ndarray, max_words: int) -> DataFrame:
    """(lang, phrase, size, n) of all phrases with a marked bit; size 0 holds each language's number of words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, ids in _blocks(batches):
            yield _counted(lang, pa.nulls(1, pa.binary()), 0, np.array([np.count_nonzero(ids)]))
            for size, places, _ in _phrases(ids, _hashes(lang, words), max_words, table):
                phrase = ids[places]
                for step in range(1, size):
                    if step > 1:  # numbered anew, so that the product stays small
                        phrase = np.unique(phrase, return_inverse=True)[1]
                    phrase = phrase * len(words) + ids[places + step]
                _, first, n = np.unique(phrase, return_index=True, return_counts=True)
                parts = [words.take(pa.array(ids[places[first] + step])) for step in range(size)]
                yield from pa.Table.from_batches([_counted(lang, pc.binary_join_element_wise(*parts, b" "), size, n)]).to_batches(BATCH_ROWS)

    counts = texts.mapInArrow(count, "lang string, phrase string, size int, n long")
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def _counted(lang: str, phrases: pa.Array, size: int, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(n), pa.string()), phrases.cast(pa.string()), pa.array(np.full(len(n), size, np.int32)), pa.array(n, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])


def _words(start: Column, size: Column) -> Column:
    """The phrase of `size` words from the word at `start`, from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def _scored(known: DataFrame) -> DataFrame:
    """Phrases with the cut into two parts whose parts explain them best, and its score in millionths."""
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    cuts = known.where("size > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "cut", _words(F.lit(1), F.col("cut")).alias("first"), _words(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    parts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    parts = parts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    parts = parts.select("*", (exact("a") * exact("a") * 1_000_000).alias("over"), (exact("l") * exact("r")).alias("under"))
    best = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def _covered(known: DataFrame) -> DataFrame:
    """Shorter phrases with the highest count of a longer one that holds them."""
    sizes = F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part_size")
    parts = known.where("size > 2").select("lang", "phrase", "size", "n", sizes)
    parts = parts.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part_size") + 1)))
    return parts.groupBy("lang", _words(F.col("start"), F.col("part_size")).alias("phrase")).agg(F.max("n").alias("longer"))


def mine_collocations(
    docs: DataFrame, min_count: int = 10, max_words: int = 3, top: int = 2000, covered_percent: int = 50, shards: int = 2, table_bits: int = TABLE_BITS
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's `top` phrases of 2 to `max_words` words.

    `a` counts the phrase, `l` and `r` the two parts that explain it best, `n`
    all words of the language; score is a * a / (l * r) in millionths, rounded
    down. Phrases with fewer than `min_count` occurrences don't count, nor do
    those of which a longer phrase accounts for `covered_percent` or more. Ties go
    to the more frequent phrase, then in byte order. A null language reads "und"
    and a null text is empty; repeated rows count again. Other columns are ignored,
    and an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    table = _bit_table(_frequent_hashes(texts, min_count, max_words, shards), table_bits)
    counts = _phrase_counts(texts, table, max_words).where(f"n >= {int(min_count)} or size = 0").checkpoint()
    known = counts.where("size > 0")

    found = _scored(known).join(_covered(known), ["lang", "phrase"], "left")
    found = found.where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First within groups, so that the last ranking of a language sees few phrases of each.
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS)).alias("group")
    near = found.select("*", group).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))).where(F.col("rank") <= top)
    best = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")

"""Pack tokenized documents into training sequences of several context sizes.

Every document is tokenized once, ended with a separator token, and routed to
the smallest context size (tier) that holds it; longer documents first give
away full sequences of the largest tier. Each tier is packed on its own, and
the gap that a document leaves in a long window is filled with documents of
shorter tiers, the last of which may be cut. What is left at the end of a Spark
partition is cut into sequences of powers of two, so nothing is padded. Sequences
are dealt to training steps of equal token counts, each step holding one context
size; those shorter than any tier share a step.

Packing is local to a partition: no text or token is shuffled, a lost task is
redone alone, and memory is bounded by `pool_tokens`, whatever the input size.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytables.llm.text import texts_of

TIERS = (512, 1024, 2048, 4096)
END_OF_DOCUMENT = 2
WORDS_KEPT = 1_000_000
#: ASCII punctuation without the apostrophe, which may begin a token such as 's.
PUNCTUATION = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
#: Up to here, lower-casing a letter needs no context and no normalization follows.
LAST_SIMPLE_LETTER = "\u012f"


def _byte_symbols() -> dict[int, str]:
    """The printable character by which a byte-level vocabulary writes each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_SYMBOLS = _byte_symbols()
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, tier int, step_id long"
)
#: Bits of a sequence or step number left for the number within a partition.
LOCAL_BITS = 33


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit values, remembered per word.

    The tokenizer drops white space and never joins characters across it, so
    the ids of a text are those of its space-separated words, one after another.
    Most new words are letters with some punctuation behind; these two parts
    are tokens of their own, and the letters are looked up without the rest.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.words: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {"": b""}

    def _any(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, letters: str) -> bytes:
        symbols = letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        return np.array([t.id for t in self.tokenizer.model.tokenize(symbols)], "<u4").tobytes()

    def _learn(self, word: str) -> bytes:
        letters = word.rstrip(PUNCTUATION)
        if not letters.isalpha() or max(letters) > LAST_SIMPLE_LETTER:
            return self._any(word)
        rest, letters = word[len(letters):], letters.lower()
        if letters not in self.parts:
            self.parts[letters] = self._letters(letters)
        if rest not in self.parts:
            self.parts[rest] = self._any(rest)
        return self.parts[letters] + self.parts[rest]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) + len(self.parts) > WORDS_KEPT:
            self.words, self.parts = {"": b""}, {"": b""}
        split = [_words(t) for t in texts]
        self.words.update((w, self._learn(w)) for w in set().union(*split).difference(self.words))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


def _words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


class _Packer:
    """Fills windows of one partition from a bounded pool of document remainders."""

    def __init__(self, partition: int, tiers: tuple[int, ...], step_tokens: int):
        self.tiers, self.step_tokens, self.base = tiers, step_tokens, partition << LOCAL_BITS
        self.sequences = self.steps = 0
        self.open_steps: dict[int, list[int]] = {}
        self.rows: list[tuple] = []

    def window(self, tier: int, pieces: list[tuple]) -> None:
        """Write one sequence; pieces are (doc_id, start, ids, document tokens)."""
        group = tier if tier in self.tiers else 0
        step = self.open_steps.get(group)
        if step is None or step[1] + tier > self.step_tokens:
            step = self.open_steps[group] = [self.steps, 0]
            self.steps += 1
        step[1] += tier
        offset = 0
        for doc_id, start, ids, total in pieces:
            n = len(ids) // 4
            self.rows.append((doc_id, start, n, zlib.crc32(ids), total, self.base + self.sequences, offset, tier, self.base + step[0]))
            offset += n
        self.sequences += 1

    def pack(self, pool: list[tuple]) -> list[tuple]:
        """Pack remainders into full windows; what fills no window is returned."""
        order = sorted(pool, key=lambda p: len(p[2]))
        sizes = [len(p[2]) // 4 for p in order]
        while order:
            tier = self.tiers[bisect.bisect_left(self.tiers, sizes[-1])]
            pieces, room = [order.pop()], tier - sizes.pop()
            while room and order:
                at = bisect.bisect_right(sizes, room) - 1
                if at >= 0:
                    room -= sizes.pop(at)
                    pieces.append(order.pop(at))
                    continue
                # Nothing whole fits: cut the shortest document and put its rest back.
                doc_id, start, ids, total = order.pop(0)
                sizes.pop(0)
                pieces.append((doc_id, start, ids[:4 * room], total))
                rest = (doc_id, start + room, ids[4 * room:], total)
                at = bisect.bisect_left(sizes, len(rest[2]) // 4)
                sizes.insert(at, len(rest[2]) // 4)
                order.insert(at, rest)
                room = 0
            if room:
                return pieces
            self.window(tier, pieces)
        return []

    def close(self, left: list[tuple]) -> None:
        """Write what fills no window in sequences of powers of two, the longest first."""
        while left:
            size = need = 1 << (sum(len(p[2]) // 4 for p in left).bit_length() - 1)
            pieces = []
            while need:
                doc_id, start, ids, total = left.pop(0)
                if len(ids) // 4 > need:
                    left.insert(0, (doc_id, start + need, ids[4 * need:], total))
                pieces.append((doc_id, start, ids[:4 * need], total))
                need -= len(pieces[-1][2]) // 4
            self.window(size, pieces)

    def batch(self) -> pa.RecordBatch:
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step_id"]
        types = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
        columns = list(zip(*self.rows)) or [[]] * len(names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of the tokenizer, in `folder` or the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = 16 * 4096,
    pool_tokens: int = 4_000_000,
) -> DataFrame:
    """One row per piece of a document, with its sequence and place in it.

    `start`, `length` and `ids_crc32` name the document's tokens (ids as
    unsigned little-endian 32-bit values), `doc_tokens` counts all of them with
    the final separator, `tier` is the size of the sequence and `step_id` the
    training step it is dealt to. A null or empty text is its separator alone;
    a null doc_id is kept as null; repeated rows are packed as often as they
    occur; an empty table gives no rows. Other columns are ignored.
    """
    with open(tokenizer_path or tokenizer_file(), encoding="utf-8") as file:
        model = file.read()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    largest = max(tiers)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(model)
        packer = _Packer(TaskContext.get().partitionId(), tuple(sorted(tiers)), step_tokens)
        pool: list[tuple] = []
        held = 0
        for piece, texts in texts_of(batches, 1_000_000):
            for doc_id, ids in zip(piece["doc_id"].to_pylist(), tokenizer.encode(texts)):
                ids += end
                total = len(ids) // 4
                whole = total // largest * largest
                for start in range(0, whole, largest):
                    packer.window(largest, [(doc_id, start, ids[4 * start:4 * (start + largest)], total)])
                if total > whole:
                    pool.append((doc_id, whole, ids[4 * whole:], total))
                    held += total - whole
            if held > pool_tokens:
                pool = packer.pack(pool)
                held = sum(len(p[2]) // 4 for p in pool)
            yield packer.batch()
        packer.close(packer.pack(pool))
        yield packer.batch()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECE_SCHEMA)

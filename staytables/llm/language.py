"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound
into one vector by multiplying its letters' vectors, each rotated by its
position; a text is the bundle (sum) of its runs. A language's prototype is the
bundle of its training texts, and a text gets the language whose prototype has
the largest cosine with its own vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staytables.llm.text import fold_of, texts_of

DIMENSIONS = 1024
LETTERS = 4096
RUN = 3
SPACE = 0
UNKNOWN = "und"
PROTOTYPE_ROWS = 1000


def _letter_vectors(seed: int) -> np.ndarray:
    """vectors[position][letter]: random signs, rotated by the position in the run."""
    signs = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    return np.stack([np.roll(signs, shift, axis=1) for shift in range(RUN)])


def _letter_numbers() -> np.ndarray:
    """Number of each character below U+10000: 0 for what is no letter, else its vector."""
    return np.array([1 + c % (LETTERS - 1) if chr(c).isalpha() else SPACE for c in range(0x10000)], np.int64)


class TextVectors:
    """Turns texts into hypervectors of unit length."""

    def __init__(self, seed: int = 7):
        self.vectors, self.numbers = _letter_vectors(seed), _letter_numbers()

    def runs(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct letter runs of a text as numbers, with their counts."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
        letters = np.where(codes < 0x10000, self.numbers[np.minimum(codes, 0xFFFF)], 1 + codes % (LETTERS - 1))
        letters = np.concatenate([[SPACE], letters[(letters != SPACE) | (np.roll(letters, 1) != SPACE)], [SPACE]])
        if not letters.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        packed = (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]
        return np.unique(packed, return_counts=True)

    def of(self, texts: list[str]) -> np.ndarray:
        found = [self.runs(t) for t in texts]
        out = np.zeros((len(texts), DIMENSIONS), np.float32)
        everything = np.unique(np.concatenate([r for r, _ in found])) if found else np.empty(0, np.int64)
        for first in range(0, len(everything), 4096):
            part = everything[first:first + 4096]
            bound = self.vectors[0][part // LETTERS**2] * self.vectors[1][part // LETTERS % LETTERS] * self.vectors[2][part % LETTERS]
            counts = np.zeros((len(texts), len(part)), np.float32)
            for i, (runs, n) in enumerate(found):
                low, high = np.searchsorted(runs, (part[0], part[-1] + 1))
                counts[i, np.searchsorted(part, runs[low:high])] = n[low:high]
            out += counts @ bound.astype(np.float32)
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def language_prototypes(docs: DataFrame, train: Column, fit_rows: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Language names and unit prototypes, learned from rows that `train` selects.

    Each language gives about `fit_rows` texts at most, chosen by a hash of
    the text; a smaller one gives all. Each task bundles its own texts, so only
    one vector per task and language is shuffled.
    """
    known = docs.where(train & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((0, DIMENSIONS), np.float32)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, fit_rows / n))])
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = TextVectors(), {}
        for piece, texts in texts_of(batches, PROTOTYPE_ROWS * 1000):
            vectors = encoder.of(texts)
            langs = np.array(piece["lang"].to_pylist(), object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(vector)], ["lang", "place", "value"])

    rows = sample.mapInArrow(bundle, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value")).collect()
    names = sorted({r["lang"] for r in rows})
    prototypes = np.zeros((len(names), DIMENSIONS))
    at = {name: i for i, name in enumerate(names)}
    for r in rows:
        prototypes[at[r["lang"]], r["place"]] = r["value"]
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    return names, prototypes.astype(np.float32)


def identify_languages(docs: DataFrame, folds: int = 3, held_fold: int = 1, fit_rows: int = 20_000) -> DataFrame:
    """Predicted language of every document.

    Learns from the text and lang of documents outside `held_fold` and never
    reads lang for a prediction. `score` is the cosine with the prototype,
    from 0 to 1. A null text, or one without letters, is `und` with score 0, and so is
    every text when nothing could be learned. Repeated rows are each answered;
    an empty table gives no rows.
    """
    held = fold_of(F.col("doc_id"), folds) == held_fold
    names, prototypes = language_prototypes(docs, ~held, fit_rows)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextVectors()
        for piece, texts in texts_of(batches, 1_000_000):
            cosines = encoder.of(texts) @ prototypes.T if names else np.zeros((len(texts), 1))
            best = cosines.argmax(axis=1)
            known = [bool(names) and any(map(str.isalpha, t)) for t in texts]
            langs = [names[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores = np.clip(cosines.max(axis=1), 0, 1).astype(float) * known
            yield pa.RecordBatch.from_arrays([piece["doc_id"], piece["held_out"], pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "held_out", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), held.alias("held_out"), F.col("text").cast("string"))
    return rows.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")

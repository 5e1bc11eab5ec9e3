"""Quality scores from a regularised quadratic discriminant over text statistics.

Each text becomes a dozen transformed statistics (shares of letters, capitals,
symbols; repetition; word lengths). Each class is a normal distribution over
them, with a covariance shrunk towards that of both classes and towards a
multiple of the identity. The score compares the two log densities, computed
from Mahalanobis distances with the Cholesky factors cached in the model.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytables.llm.text import fold_of, labelled_sample, texts_of

#: Kinds of ASCII bytes; bytes of 128 and more count as letters.
LOWER, UPPER, DIGIT, SPACE, STOP, SYMBOL = range(6)
KINDS = np.array([
    LOWER if b >= 128 or chr(b).islower() else UPPER if chr(b).isupper() else DIGIT if chr(b).isdigit()
    else SPACE if chr(b).isspace() else STOP if chr(b) in ".,;:'-" else SYMBOL for b in range(256)
])
STATISTICS = 12


def statistics(text: str) -> list[float]:
    """Transformed statistics of a whole text; an empty text has those of no words."""
    data = text.encode()
    size = len(data) + 1
    count = np.bincount(KINDS[np.frombuffer(data, np.uint8)], minlength=6)
    words = data.split()
    distinct = len(set(words))
    lines = data.split(b"\n")
    n = len(words) + 1
    same = sum(map(bytes.__eq__, words, words[1:]))
    root = lambda part, whole: float(np.sqrt(part / whole))
    return [
        float(np.log1p(len(words))),
        root(count[LOWER], size), root(count[UPPER], size), root(count[DIGIT], size),
        root(count[STOP], size), root(count[SYMBOL], size), root(count[SPACE], size),
        float(np.log((distinct + 1) / n)), root(same, n), float(np.log(size / n)),
        root(len(lines) - len(set(lines)), len(lines)),
        float(np.log((len(zlib.compress(data, 1)) + 20) / (size + 20))),
    ]


@dataclass
class Discriminant:
    """Two shrunk normal densities; `factors` are inverted Cholesky factors."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray
    temperature: float = 1.0

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, with the classes' shares."""
        scaled = (values - self.centre) / self.scale
        logs = [o - 0.5 * np.square((scaled - m) @ f.T).sum(axis=1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return logs[1] - logs[0]

    def scores(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(values) / self.temperature, -50, 50)))


def fit(values: np.ndarray, classes: np.ndarray, to_pooled: float = 0.1, to_identity: float = 0.02) -> Discriminant | None:
    """Fit the densities; None unless both classes have rows."""
    if len(set(classes.tolist())) < 2:
        return None
    centre, scale = values.mean(axis=0), values.std(axis=0) + 1e-6
    scaled = (values - centre) / scale
    groups = [scaled[classes == c] for c in (0, 1)]
    means = np.stack([g.mean(axis=0) for g in groups])
    own = [(g - m).T @ (g - m) / len(g) for g, m in zip(groups, means)]
    pooled = sum(len(g) * c for g, c in zip(groups, own)) / len(scaled)
    factors, offsets = [], []
    for group, covariance in zip(groups, own):
        mixed = (1 - to_pooled) * covariance + to_pooled * pooled
        mixed = (1 - to_identity) * mixed + to_identity * max(np.trace(mixed) / len(mixed), 1e-3) * np.eye(len(mixed))
        cholesky = np.linalg.cholesky(mixed)
        factors.append(np.linalg.inv(cholesky))
        offsets.append(np.log(len(group) / len(scaled)) - np.log(np.diag(cholesky)).sum())
    model = Discriminant(centre, scale, means, np.stack(factors), np.array(offsets))
    # Statistics are not truly normal, so margins are too wide; the best divisor is taken.
    margins = model.margins(values)
    losses = {t: np.logaddexp(0, np.where(classes == 1, -margins, margins) / t).sum() for t in (1, 2, 4, 8, 16)}
    model.temperature = float(min(losses, key=losses.get))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_fold: int = 0, threshold: float = 0.3, fit_rows: int = 20_000) -> DataFrame:
    """(doc_id, held_out, score, predicted, text_hash) of every document.

    The model learns from about `fit_rows` labelled documents outside
    `held_fold` and reads nothing but text. A null text counts as empty and is
    scored like any other. Without labels of both classes every score is the
    labels' mean, or 1 without labels. Repeated rows are each scored; an empty
    table gives no rows.
    """
    held = fold_of(F.col("doc_id"), folds) == held_fold

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in texts_of(batches):
            yield pa.RecordBatch.from_arrays([piece["label"], pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))], ["label", "values"])

    sample = labelled_sample(docs, labels, "quality", ~held, fit_rows).mapInArrow(measure, "label int, values array<double>").toArrow()
    classes = sample["label"].to_numpy()
    model = fit(np.array(sample["values"].to_pylist()).reshape(-1, STATISTICS), classes)
    default = float(classes.mean()) if len(classes) else 1.0

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in texts_of(batches):
            values = np.array([statistics(t) for t in texts]).reshape(-1, STATISTICS)
            scores = model.scores(values) if model else np.full(len(texts), default)
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], piece["held_out"], pa.array(scores), pa.array((scores >= threshold).astype(np.int32)), piece["text_hash"]],
                ["doc_id", "held_out", "score", "predicted", "text_hash"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), held.alias("held_out"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int, text_hash long")

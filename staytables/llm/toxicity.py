"""Toxicity scores from two Kneser-Ney models, one per class.

The models spell words letter by letter: each gives the chance of the next
letter after the `ORDER - 1` letters before it, counted over all labelled texts
that hold such a word. Both classes discount their counts and back off to the
same shorter contexts, whose chances follow continuation counts: after how many
different letters a letter group occurs, in either class. A rare expression is
therefore judged alike by both models, and forms never seen in training are
judged by the letters that they share with known ones.

A text's score compares its likelihood under both models: the log-likelihood
ratio (toxic to ordinary) of all its words, normalised by its length. Few rude words
in a long text hardly move that mean, so what single words have above `STRONG`,
which ordinary differences of topic and language rarely reach, counts once more.

Words are spelled where texts are read, in a table of the commonest letter contexts.
A language has few of these, so they usually all fit. Where they do not, words that
hold another context are joined to the models, which may therefore grow with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staytables.llm.text import fold_of, mix64, texts_of
from staytables.session import fresh_dir

WORD = re.compile(r"[^\W\d_]+")
#: Letters of the longest groups counted, and the marks around a word.
ORDER = 6
START, END = "^", "$"
#: Taken off each count of texts, and off each continuation count.
DISCOUNT, SHARED_DISCOUNT = 3.0, 0.75
#: What a word's log ratio has above this counts once more.
STRONG = 2.0
#: Words whose ratios a task remembers; common ones soon fill most of a text.
COMMON_WORDS = 200_000
#: Contexts that are looked up in place; words with others are joined.
COMMON_CONTEXTS = 500_000
#: Up to so many labels are brought to the texts; with more, texts are shuffled to their labels.
LABELS_SENT = 2_000_000
WORDS_KEPT = 500_000


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ordinary, toxic): how many texts of each class hold a word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[int]] = {}
        for piece, texts in texts_of(batches, 1_000_000):
            for text, label in zip(texts, piece["label"].to_pylist()):
                for word in set(WORD.findall(text.lower())):
                    counts.setdefault(word, [0, 0])[label] += 1
            if len(counts) > WORDS_KEPT:
                yield batch(counts)
                counts = {}
        yield batch(counts)

    def batch(counts: dict[str, list[int]]) -> pa.RecordBatch:
        numbers = np.array(list(counts.values()), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), *map(pa.array, numbers.T)], ["word", "ordinary", "toxic"])

    found = texts.select("text", "label").mapInArrow(run, "word string, ordinary long, toxic long")
    return found.groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def letter_groups(word: Column) -> Column:
    """All groups of ORDER letters of a marked word; each predicts its last letter."""
    marked = F.concat(F.lit(START * (ORDER - 1)), word, F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda at: F.substring(marked, at, F.lit(ORDER)))


def context(group: Column) -> Column:
    """A letter group without the letter that it predicts."""
    return F.substring(group, F.lit(1), F.length(group) - 1)


def shorter(group: Column) -> Column:
    """A letter group without its first letter."""
    return F.substring(group, F.lit(2), F.length(group))


def shared_chances(groups: DataFrame) -> DataFrame:
    """(group, chance) of all groups one letter shorter than the given ones, by continuation counts."""
    levels = [groups.groupBy(shorter(F.col("group")).alias("group")).agg(F.count("*").alias("before"))]
    for _ in range(ORDER - 2):
        levels.append(levels[-1].groupBy(shorter(F.col("group")).alias("group")).agg(F.count("*").alias("before")))
    chances = None
    for level in reversed(levels):
        same = Window.partitionBy(context(F.col("group")))
        level = level.select("group", "before", F.sum("before").over(same).alias("all"), F.count("*").over(same).alias("kinds"))
        if chances is None:
            chances = level.select("group", (F.col("before") / F.col("all")).alias("chance"))
            continue
        level = level.join(chances.toDF("rest", "backoff"), shorter(F.col("group")) == F.col("rest"))
        kept = F.col("before") - SHARED_DISCOUNT + SHARED_DISCOUNT * F.col("kinds") * F.col("backoff")
        chances = level.select("group", (kept / F.col("all")).alias("chance"))
    return chances


def count_groups(counts: DataFrame) -> DataFrame:
    """(group, ordinary, toxic): the counts of all words that hold a letter group."""
    exploded = counts.select(F.explode(letter_groups(F.col("word"))).alias("group"), "ordinary", "toxic")
    return exploded.groupBy("group").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def letter_ratios(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log-likelihood ratios, toxic to ordinary, of the last letters of groups.

    The first table (group, step) has the groups that a class counted more than
    DISCOUNT times. The second (context, texts, other) has the ratio of any other
    letter after the same context, for which the shared chance cancels out, and how
    often the context was counted. A class that never saw a context has the shared
    chances there; where all counts are discounted whole, both classes have them, so
    that the ratio is 0 and the context is left out.
    """
    classes = ("ordinary", "toxic")
    contexts = groups.groupBy(context(F.col("group")).alias("context")).agg(
        *[F.sum(c).alias(f"{c}_all") for c in classes],
        *[F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_freed") for c in classes],
    )
    contexts = contexts.where((F.col("ordinary_freed") < F.col("ordinary_all")) | (F.col("toxic_freed") < F.col("toxic_all")))
    known = groups.where(F.greatest(*classes) > DISCOUNT).join(contexts, context(F.col("group")) == F.col("context"))
    known = known.join(shared_chances(groups).toDF("rest", "chance"), shorter(F.col("group")) == F.col("rest"))

    def chance(c: str, kept: Column) -> Column:
        """Chance in a class, in units of the shared one."""
        return F.when(F.col(f"{c}_all") > 0, (kept + F.col(f"{c}_freed")) / F.col(f"{c}_all")).otherwise(1.0)

    seen = [chance(c, F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.col("chance")) for c in classes]
    unseen = [chance(c, F.lit(0.0)) for c in classes]
    steps = known.select("group", F.log(seen[1] / seen[0]).alias("step"))
    counted = F.col("ordinary_all") + F.col("toxic_all")
    return steps, contexts.select("context", counted.alias("texts"), F.log(unseen[1] / unseen[0]).alias("other"))


def word_ratios(words: DataFrame, steps: DataFrame, others: DataFrame) -> DataFrame:
    """(word, ratio): log-likelihood ratio, toxic to ordinary, of each of the given words."""
    letters = words.select("word", F.explode(letter_groups(F.col("word"))).alias("group"))
    letters = letters.join(steps, "group", "left").join(others, context(F.col("group")) == F.col("context"), "left")
    return letters.groupBy("word").agg(F.sum(F.coalesce("step", "other", F.lit(0.0))).alias("ratio"))


def letter_keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """A 64-bit key of each row of letters, given as one array of code points for each place."""
    keys = np.uint64(0)
    for column in columns:
        keys = mix64(keys + column)
    return keys


class Ratios(NamedTuple):
    """Log ratios by the keys of their letters, in order of the keys."""

    keys: np.ndarray
    ratios: np.ndarray

    @classmethod
    def of(cls, letters: list[str], ratios: np.ndarray, size: int) -> Ratios:
        """The ratios of strings of `size` letters; a last key of no string ends them."""
        points = np.frombuffer("".join(letters).encode("utf-32-le"), np.uint32).reshape(-1, size)
        keys = np.append(letter_keys(points.T), np.uint64(2**64 - 1))
        order = np.argsort(keys)
        return cls(keys[order], np.append(ratios, 0.0)[order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is known, and its ratio if so."""
        at = np.searchsorted(self.keys, keys)
        return self.keys[at] == keys, self.ratios[at]


class Speller(NamedTuple):
    """The models' ratios after the commonest contexts; `complete` if there are no others."""

    steps: Ratios
    others: Ratios
    complete: bool

    def word_ratios(self, words: list[str]) -> list[float | None]:
        """What the joined tables give for each word, or None where it holds a context that is left out."""
        if not words:
            return []
        marked = "".join(f"{START * (ORDER - 1)}{word}{END}" for word in words)
        points = np.frombuffer(marked.encode("utf-32-le"), np.uint32)
        sizes = np.array([len(word) + 1 for word in words])
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(np.arange(len(words)) * (ORDER - 1), sizes)
        contexts = letter_keys(points[at + k] for k in range(ORDER - 1))
        known, other = self.others.find(contexts)
        counted, step = self.steps.find(mix64(contexts + points[at + ORDER - 1]))
        ratios = np.add.reduceat(np.where(counted, step, np.where(known, other, 0.0)), starts).tolist()
        if self.complete:
            return ratios
        return [r if whole else None for r, whole in zip(ratios, np.logical_and.reduceat(known, starts))]


def common_speller(steps: DataFrame, others: DataFrame) -> Speller:
    """The COMMON_CONTEXTS contexts counted most often, with all letters after them."""
    complete = others.count() <= COMMON_CONTEXTS
    if not complete:
        others = others.orderBy(F.desc("texts"), "context").limit(COMMON_CONTEXTS)
        steps = steps.join(others.select("context"), context(F.col("group")) == F.col("context"), "left_semi")
    after, rest = steps.select("group", "step").toArrow(), others.select("context", "other").toArrow()
    return Speller(
        Ratios.of(after["group"].to_pylist(), after["step"].to_numpy(), ORDER),
        Ratios.of(rest["context"].to_pylist(), rest["other"].to_numpy(), ORDER - 1),
        complete,
    )


def compare_words(docs: DataFrame, speller: Speller) -> DataFrame:
    """(doc_id, held_out, n, ratio, excess, others) of every row.

    n is its number of words, ratio the sum of the log ratios of those that `speller`
    knows, excess the sum of what these have above STRONG, and others all remaining words.
    """
    kept = COMMON_WORDS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio_of: dict[str, float | None] = {}
        for piece, texts in texts_of(batches, 1_000_000):
            split = [WORD.findall(text.lower()) for text in texts]
            if len(ratio_of) > kept:
                ratio_of = {}
            new = list(set().union(*split) - ratio_of.keys())
            ratio_of.update(zip(new, speller.word_ratios(new)))
            sizes, ratios, excesses, others = [], [], [], []
            for words in split:
                found = [ratio_of[w] for w in words]
                known = [r for r in found if r is not None]
                sizes.append(len(words))
                ratios.append(sum(known))
                excesses.append(sum(r - STRONG for r in known if r > STRONG))
                others.append([w for w, r in zip(words, found) if r is None] if len(known) < len(words) else [])
            columns = [pa.array(sizes, pa.int64()), pa.array(ratios, pa.float64()), pa.array(excesses, pa.float64()), pa.array(others, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([piece["doc_id"], piece["held_out"], *columns], ["doc_id", "held_out", "n", "ratio", "excess", "others"])

    return docs.mapInArrow(run, "doc_id long, held_out boolean, n long, ratio double, excess double, others array<string>")


def logistic_weights(inputs: np.ndarray, labels: np.ndarray, rows: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights of a logistic curve by Newton's method, lightly regularised; `rows` counts equal rows."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        gradient = inputs.T @ (rows * (labels - chance)) - ridge * weights
        curve = (inputs * (rows * chance * (1 - chance))[:, None]).T @ inputs + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, gradient)
        weights = weights + step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_fold: int = 0, threshold: float = 0.5) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    The models learn from all labelled documents outside `held_fold`, three
    quarters of them for the letters and the rest for the curve from evidence to
    score, and read nothing but text. A document labelled in several ways takes
    its largest label. A text that is null, empty or without words gets the
    score of no evidence; without labels every score is 0.5. Repeated rows are
    each scored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "toxicity")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    held = fold_of(F.col("doc_id"), folds) == held_fold
    part = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4))
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held)
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))

    texts = docs.select(F.col("doc_id").cast("long"), held.alias("held_out"), F.col("text").cast("string"))
    taught = known.where(part > 0)
    if taught.count() <= LABELS_SENT:
        taught = F.broadcast(taught)
    counts = stored(count_words(texts.join(taught, "doc_id")), "words")
    groups = stored(count_groups(counts), "groups")
    steps, others = (stored(table, name) for table, name in zip(letter_ratios(groups), ("steps", "others")))
    rows = stored(compare_words(texts, common_speller(steps, others)).withColumn("row", F.monotonically_increasing_id()), "rows")

    words = word_ratios(rows.select(F.explode("others").alias("word")).distinct(), steps, others)
    keys = ["row", "doc_id", "held_out", "n", "ratio", "excess"]
    joined = rows.where(F.size("others") > 0).select(*keys, F.explode("others").alias("word")).join(words.toDF("word", "more"), "word")
    sums = joined.groupBy(keys).agg(F.sum("more").alias("more"), F.sum(F.greatest(F.col("more") - STRONG, F.lit(0.0))).alias("above"))
    sums = sums.withColumns({"ratio": F.col("ratio") + F.col("more"), "excess": F.col("excess") + F.col("above")}).select(keys)
    sums = sums.unionByName(rows.where(F.size("others") == 0).select(keys))
    length = F.greatest("n", F.lit(1))
    evidence = stored(sums.select(
        "doc_id", "held_out",
        F.round(F.col("ratio") / length, 2).alias("mean"),
        F.round(F.sqrt(10 * F.col("excess") / length), 2).alias("strong"),
    ), "evidence")

    seen = evidence.join(known.where(part == 0), "doc_id").groupBy("mean", "strong", "label").count().toArrow()
    inputs = np.column_stack([seen["mean"].to_numpy(), seen["strong"].to_numpy(), np.ones(seen.num_rows)])
    by_mean, by_strong, base = logistic_weights(inputs, seen["label"].to_numpy(), seen["count"].to_numpy()).tolist()
    score = 1 / (1 + F.exp(-(by_mean * F.col("mean") + by_strong * F.col("strong") + base)))
    return evidence.select("doc_id", "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))

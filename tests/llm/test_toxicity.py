"""The toxicity models against a plain version, and what they learn from."""

import math
import random
from collections import Counter

import pytest

from staytables.llm import toxicity

#: Made-up words with the number of ordinary and toxic texts that hold them.
COUNTS = [("banana", 9, 1), ("banal", 4, 0), ("bandit", 0, 8), ("bandits", 0, 5), ("ox", 3, 3), ("é", 1, 0), ("cabana", 2, 6)]


def plain_ratio(word: str) -> float:
    """The ratio of a word by loops over all letter groups."""

    def groups(w):
        marked = "^" * 5 + w + "$"
        return [marked[i:i + 6] for i in range(len(w) + 1)]

    counts = [Counter(), Counter()]
    for w, *texts in COUNTS:
        for group in groups(w):
            for c in (0, 1):
                counts[c][group] += texts[c]
    seen = set(counts[0]) | set(counts[1])
    shorter = {5: Counter(g[1:] for g in seen)}
    for k in (4, 3, 2, 1):
        shorter[k] = Counter(g[1:] for g in shorter[k + 1])

    def shared(group):
        same = [n for g, n in shorter[len(group)].items() if g[:-1] == group[:-1]]
        count = shorter[len(group)][group]
        if len(group) == 1:
            return count / sum(same)
        return (count - 0.75 + 0.75 * len(same) * shared(group[1:])) / sum(same)

    def chance(c, group):
        same = [n for g, n in counts[c].items() if g[:-1] == group[:-1]]
        backoff = shared(group[1:]) if group in seen else 1.0
        if not sum(same):
            return backoff
        return (max(counts[c][group] - 3, 0) + sum(min(n, 3) for n in same) * backoff) / sum(same)

    return sum(math.log(chance(1, g) / chance(0, g)) for g in groups(word))


def test_word_ratios_equal_a_plain_version(spark):
    counts = spark.createDataFrame(COUNTS, "word string, ordinary long, toxic long")
    words = spark.createDataFrame([(w,) for w, *_ in COUNTS] + [("bandito",), ("zebra",), ("ban",)], "word string")
    steps, others = toxicity.letter_ratios(toxicity.count_groups(counts))
    found = dict(toxicity.word_ratios(words, steps, others).collect())
    assert len(found) == 10
    for word, ratio in found.items():
        assert ratio == pytest.approx(plain_ratio(word)), word


@pytest.mark.parametrize("contexts", [500_000, 5])
def test_words_are_spelled_in_place_where_all_contexts_fit(spark, monkeypatch, contexts):
    monkeypatch.setattr(toxicity, "COMMON_CONTEXTS", contexts)
    counts = spark.createDataFrame(COUNTS, "word string, ordinary long, toxic long")
    speller = toxicity.common_speller(*toxicity.letter_ratios(toxicity.count_groups(counts)))
    words = [w for w, *_ in COUNTS] + ["bandito", "zebra", "ban"]
    texts = [(1, False, " ".join(words)), (2, True, None)]
    rows = toxicity.compare_words(spark.createDataFrame(texts, "doc_id long, held_out boolean, text string"), speller).collect()
    joined = rows[0].others
    assert rows[0].n == len(words) and (rows[1].n, rows[1].others) == (0, [])
    assert rows[0].ratio == pytest.approx(sum(plain_ratio(w) for w in words if w not in joined))
    assert joined == [] if contexts > 5 else 0 < len(joined)


def test_endings_of_long_words_are_learned_and_repeated_rows_kept(spark):
    # Made-up texts whose classes differ only after the tenth letter of one word.
    docs = [(i, f"{'kelutadomiranax' if i % 3 == 0 else 'kelutadomisotol'} dora luvi number {i % 7}") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    docs += [docs[3], (3, "dora"), (None, "dora"), (400, None), (401, "kelutadomiranaxes dora")]
    rows = toxicity.score_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), labels).collect()
    assert len(rows) == len(docs)
    assert all(r.predicted == (r.doc_id % 3 == 0) for r in rows if r.doc_id is not None and r.doc_id < 300 and r.doc_id != 3)
    assert sorted(r.predicted for r in rows if r.doc_id == 3) == [0, 1, 1]
    assert {r.doc_id: r.predicted for r in rows if r.doc_id is None or r.doc_id >= 400} == {None: 0, 400: 0, 401: 1}


def test_all_words_of_a_text_count_wherever_their_ratios_come_from(spark, monkeypatch):
    # Made-up texts: the classes prefer other words, but none is strong evidence by itself.
    draw = random.Random(5)
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu"]
    words = [[a + b + end for a, b in zip(syllables, syllables[3:] + syllables[:3])] for end in ("x", "q")]
    docs = [(i, " ".join(draw.choice(words[(i % 2) ^ (draw.random() < 0.25)]) for _ in range(12))) for i in range(600)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(table, labels).collect()}
    assert sum(r.predicted == i % 2 for i, r in found.items() if r.held_out) > 0.85 * sum(r.held_out for r in found.values())
    monkeypatch.setattr(toxicity, "COMMON_WORDS", 7)
    again = {r.doc_id: r.score for r in toxicity.score_toxicity(table, labels).collect()}
    assert again == pytest.approx({i: r.score for i, r in found.items()}, abs=0.02)
    monkeypatch.setattr(toxicity, "COMMON_CONTEXTS", 7)
    monkeypatch.setattr(toxicity, "LABELS_SENT", 0)
    joined = {r.doc_id: r.score for r in toxicity.score_toxicity(table, labels).collect()}
    assert joined == pytest.approx(again, abs=0.02)

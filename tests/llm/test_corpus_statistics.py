"""Phrases, repeated lines and importance draws against plain Python on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest

from staytables.llm import collocations, importance, line_dedup
from staytables.llm.queries import REPEATED_LINES_SQL

DOCS = "doc_id long, text string, lang string, docs int, row int, line string, n int, rank int, score double"
LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: few words often repeated, shared lines, nulls, empty and long texts, ties."""
    rng = random.Random(8)
    words = ["Ab", "ca", "dé", "e f", "GH", "i'j", "kl", "m-n"]
    lines = [f"  A shared line of some length {i % 9}\t" for i in range(9)] + ["short", "", " a line that begins with a hard space", "x" * 19, "X" * 20]
    rows = [(1, None, "en"), (2, "", None), (3, " \n\n", "en"), (4, "One. word", ""), (5, "a b " * 3000, "de")]
    for i in range(6, 130):
        body = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "\r"]) for _ in range(rng.randrange(90)))
        rows.append((i, "\n".join([body, *rng.choices(lines, k=rng.randrange(5))]), rng.choice(["en", "en", "de", None])))
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*t, 0, 0, "", 0, 0, 0.0) for t in texts], DOCS).repartition(7)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def plain_collocations(texts, min_count, max_words, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LETTERS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or ("und" if lang is None else "")] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts["und" if lang is None else lang][tuple(words[i:i + size])] += 1
    rows = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in frequent.items():
            inside = (b for q, b in frequent.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))))
            if any(100 * b >= 50 * a for b in inside):
                continue
            score, _, l, r = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return rows


@pytest.mark.parametrize("max_words, top, bits", [(3, 2000, 1 << 27), (4, 20, 1 << 15)])
def test_collocations_match_plain_counts(docs, texts, nothing, monkeypatch, max_words, top, bits):
    monkeypatch.setattr(collocations, "BLOCK", 2000)
    found = [tuple(r) for r in collocations.mine_collocations(docs, max_words=max_words, top=top, table_bits=bits).collect()]
    expected = plain_collocations(texts, 10, max_words, top)
    assert len(expected) > 20 and sorted(found) == sorted(expected)
    assert collocations.mine_collocations(nothing).count() == 0


def test_scores_of_large_counts_are_exact(spark):
    a, l, r = 10**12 + 1, 10**12 + 7, 10**12 + 9
    known = spark.createDataFrame([("en", "a b", 2, a), ("en", "a", 1, l), ("en", "b", 1, r)], "lang string, phrase string, size int, n long")
    assert collocations._scored(known).first()["score"] == 10**6 * a * a // (l * r)


def test_repeated_lines_match_sql(docs, texts, nothing):
    import pandas as pd

    found = line_dedup.drop_repeated_lines(docs).collect()
    rows = sorted((r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest()) for r in found)
    con = duckdb.connect()
    con.register("documents", pd.DataFrame(texts, columns=["doc_id", "text", "lang"]))
    assert rows == sorted(con.execute(REPEATED_LINES_SQL.read_text()).fetchall())
    assert sum(r.n_dropped for r in found) > 20 and sum(r.n_dropped == r.n_lines - 1 for r in found) > 0
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_repeated_lines_of_rows_without_an_id_of_their_own(spark):
    line = "A line that three of the rows share"
    rows = [(None, line), (None, f"{line}\n{line}"), (7, f"a\n{line}"), (7, f"{line}\nb"), (7, f"{line}\nb"), (4, f"x\n{line} \n{line}\ny"), (4, "x")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id or 0, r.text, r.n_dropped) for r in found)
    assert kept == sorted([(0, "", 1), (0, "", 2), (4, "x", 0), (4, "x\ny", 2), (7, f"a\n{line}", 0), (7, f"{line}\nb", 0), (7, f"{line}\nb", 0)])


def plain_draw(texts, target, percent=10, min_words=20, buckets=10_000):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LETTERS))
    bucket = lambda word: zlib.crc32(word.encode()) % buckets
    s, t = (Counter(bucket(w) for text in side for w in words(text)) for side in ([x[1] for x in texts], target))
    size, wanted = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (size + buckets) / ((s[b] + 1) * (wanted + buckets))))
    rows = []
    for doc_id, text, *_ in texts:
        found = words(text)
        weight = sum(gain(bucket(w)) for w in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[:len(able) * percent // 100])}
    return sorted((*r, rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("few_rows", [10_000, 3])
def test_draw_matches_a_full_sort(docs, texts, nothing, spark, monkeypatch, few_rows):
    monkeypatch.setattr(importance, "FEW_ROWS", few_rows)
    target = ["ca dé kl GH", None, "A shared thing, ab"]
    like = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(docs, like, percent=30)
    assert sorted(map(tuple, found.collect())) == plain_draw(texts, target, percent=30)
    assert importance.resample(nothing, like).count() == 0
    assert importance.resample(docs, nothing).where("rank is not null").count() > 0


def test_cut_among_ties_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(importance, "FEW_ROWS", 1)
    keys = [(s % 3, d % 5, row) for row, (s, d) in enumerate((i, i // 7) for i in range(60))]
    order = sorted(keys, key=lambda k: (-k[0], *k[1:]))
    frame = spark.createDataFrame(keys, "score long, doc_id long, row long").repartition(5)
    for place in (1, 17, 30, 60):
        assert importance.cutoff(frame, place) == order[place - 1]

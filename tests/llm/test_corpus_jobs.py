"""Corpus jobs on small made-up rows, held against brute force or exact round trips."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from staytables.llm import exact_dedup, language, licenses, mixing, packing, pii, quality, similarity_join, topk, toxicity

DOCS = "doc_id long, text string, lang string, source string, extra int"
WORDS = [a + b for a in ("ba", "do", "ke", "lu", "mi") for b in ("ra", "sen", "tol", "vi", "zu")]
LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: nulls, empty texts, copies, near copies, a long text and repeated rows."""
    base = prose(1, 120)
    near = base.replace(" ", "  ", 3) + " extra end"
    rows = [
        (1, None, None, None), (2, "", "en", "s1"), (3, " \n", "en", "s1"), (4, base, "en", "s1"), (5, base.upper(), "en", "s2"),
        (6, near, "de", "s2"), (7, near + " more words", None, "s3"), (8, "two words", "en", "s3"), (9, "Two Words", "en", "s3"),
        (10, prose(2, 6000), "fr", "s1"), (11, prose(3, 80), "fr", "s1"), (11, prose(3, 80), "fr", "s1"), (None, base, "en", "s1"),
        (12, "Released under the MIT License. General Public License, version 3; mit licensed é", "en", "s4"),
        (13, "write a.b@mail.example.com or +1 (017) 555-7713, 4111 1111 1111 1111, 10.0.0.256, 10.0.0.25 " + "9" * 5000, "en", "s4"),
    ]
    return [(*r, 0) for r in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_licenses_match_a_plain_word_search(docs, texts, nothing):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for doc_id, text, *_ in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LETTERS))
        starts = [i for phrase in licenses.BASE_PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        row = found[doc_id]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(starts), min(starts, default=None), max(starts, default=None))
    assert found[12].base_labels == "gpl,mit" and found[12].labels == "gpl,gpl-3.0,mit"
    assert licenses.scan_licenses(nothing).count() == 0


def wordings(pattern: str) -> list[str]:
    """Every text that a license name's pattern matches, from classes only the first and last sign."""
    part = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    choices = part and part[1].split("|")
    if not part:
        part = re.search(r"\[(.)[^]]*(.)\](\??)", pattern) or re.search(r"(.)()(\?)", pattern)
        choices = part and [c for c in part.groups()[:2] if c]
    if not part:
        return [pattern]
    choices += [""] if part.groups()[-1] else []
    return [text for c in choices for text in wordings(pattern[:part.start()] + c + pattern[part.end():])]


def test_every_license_rule_fires_on_its_phrase_alone(spark):
    cases = [(label, text) for label, _, words in licenses.LICENSES + licenses.TEXTS for text in wordings(words)]
    cases += [
        ("cc-by-sa", "Released under Creative Commons Attribution-ShareAlike 4.0"), ("apache-2.0", "Available under Apache-2.0"),
        ("mit-0", "MIT No Attribution"), ("0bsd", "0BSD"), ("public-domain", "Released into the public\ndomain"),
    ]
    rows = licenses.scan_licenses(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")).collect()
    assert len(rows) == len(cases)
    assert [(*cases[r.doc_id], r.labels) for r in rows if cases[r.doc_id][0] not in r.labels.split(",") or r.score == 0] == []


def test_personal_data_matches_plain_patterns(docs, nothing):
    rows = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert (rows[13].n_email, rows[13].n_ip, rows[13].n_card, rows[13].n_phone) == (1, 1, 1, 1)
    assert rows[13].spans.startswith("email:6:26,phone:30:47,card:49:68,ip:82:91")
    assert rows[1].base_sha256 == hashlib.sha256(b"").hexdigest() and rows[1].spans == ""
    assert pii.find_personal_data(nothing).count() == 0


def plain_spans(text: str) -> list[tuple]:
    """Spans of the four strict formats, by start and then kind."""
    found = [(m.start(), 0, m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    for order, kind, pattern in ((2, "card", r"[0-9]([\x20-]?[0-9])+"), (3, "phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            check = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if 9 <= len(digits) <= 15 if kind == "phone" else 12 <= len(digits) <= 19 and check % 10 == 0:
                found.append((m.start(), order, m.end(), kind))
    return sorted(found)


def test_strict_personal_data_matches_plain_patterns_on_random_texts(spark):
    """Random signs, made up for the test, that often form addresses and numbers."""
    rng = random.Random(6)
    parts = ["a", "B.c", "@", "@x.yz", ".", "+", "+1", "0", "7", "42", "255", "256", "10.0.0.1", "4111 1111 1111 1111", " ", "-", "(", ")", "é", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
    rows = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert (listed, row.base_sha256) == (listed, hashlib.sha256(listed.encode()).hexdigest())
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[1] == k for s in spans) for k in range(4)]


def test_secrets_are_found_where_a_name_announces_them(spark):
    """All secrets are made up for the test; plain identifiers of the same form are left alone."""
    rng = random.Random(5)
    word = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    rows = [(i, f"{prose(i, 8)} {'token = ' if i % 2 else 'commit '}\"{word(40)}\" {prose(i + 1, 5)} +1 (017) 555-{1000 + i} 2024-01-{10 + i % 20}") for i in range(400)]
    found = {r.doc_id: r.spans for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert np.mean(["secret:" in found[i] for i in range(1, 400, 2)]) > 0.9
    assert np.mean(["secret:" in found[i] for i in range(0, 400, 2)]) < 0.05


def test_personal_data_beyond_the_strict_formats(spark):
    """All numbers and addresses are made up for the test; some ordinary numbers pass as cards."""
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choices("123456789", k=n))
    rows = []
    for i in range(400):
        ip = ".".join(str(rng.randrange(1, 255)) for _ in range(4))
        strict = [f"+1 ({digits(3)}) {digits(3)}-{digits(4)}", ip, f"{digits(5)}@mail.example.com", "4111 1111 1111 1111"][i % 4]
        rows.append((i, f"{prose(i, 9)} {strict} {prose(i + 1, 5)} {digits(8 + i % 9)} {prose(i + 2, 4)} x{digits(9)}f"))
    groups = lambda n, size: ":".join("".join(rng.choices("0123456789abcdef", k=size)) for _ in range(n))
    hidden = lambda: [f"1 ({digits(3)}) {digits(3)}-{digits(4)}", groups(6, 2), groups(8, 4), f"account {digits(11)}"]
    rows += [(1000 + i, f"{prose(i, 9)} {hidden()[i % 4]} {prose(i + 1, 5)}") for i in range(80)]
    found = {r.doc_id: r.spans for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for kind in range(4):
        assert np.mean([found[1000 + i] != "" for i in range(kind, 80, 4)]) > 0.9
    assert np.mean([bool(re.search("contact|number|address", found[i])) for i in range(400)]) < 0.05


def test_packing_holds_every_token_once(docs, texts, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_file(os.environ["TOKENIZER_DIR"]))
    pieces = packing.pack_documents(docs.coalesce(1)).collect()
    for doc_id, text, *_ in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted({(p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == doc_id and p.doc_tokens == len(ids)})
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n, _ in own] == [c for *_, c in own]
        if doc_id != 11:
            assert sum(n for _, n, _ in own) == len(ids)
    places = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert places.get(p.sequence_id, 0) == p.offset
        places[p.sequence_id] = p.offset + p.length
        assert places[p.sequence_id] <= p.tier
    # Nothing is padded, however few documents a partition holds.
    spread = packing.pack_documents(docs.repartition(7)).groupBy("sequence_id", "tier").agg(F.sum("length").alias("size")).collect()
    assert all(s.size == s.tier and s.tier & (s.tier - 1) == 0 for s in spread)
    assert packing.pack_documents(nothing).count() == 0


def test_cuckoo_index_inserts_deletes_and_grows():
    index, digests = exact_dedup.CuckooIndex(8), [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, digest in enumerate(digests):
        index.insert(digest, (i,))
    assert all(index.get(d) == (i,) for i, d in enumerate(digests)) and index.size == 3000
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    assert [index.get(d) is None for d in digests[:4]] == [True, False, True, False] and len(list(index.items())) == 1500


def test_exact_duplicates(docs, texts, nothing):
    rows = exact_dedup.exact_duplicates(docs).collect()
    groups = {}
    for doc_id, text, *_ in texts:
        groups.setdefault((text or "").translate(LETTERS), []).append(doc_id)
    for text, ids in groups.items():
        own = [r for r in rows if r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()]
        assert len(own) == len(ids) and sum(r.kept for r in own) == 1
        assert {(r.keep_id, r.group_size) for r in own} == {(max(i for i in ids if i is not None), len(ids))}
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [2, 3, 5, 6, 7, 9, 10, 11, 12, 13]
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, texts, nothing):
    chain = [(100 + i, " ".join(prose(50, 90).split()[i * 4:] + prose(60, i * 4 + 1).split())) for i in range(12)]
    rows = [(i, t) for i, t, *_ in texts] + chain
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets if i is not None}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    found = similarity_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group.get(r.doc_id)) for r in found)
    assert similarity_join.near_duplicate_groups(nothing).count() == 0


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(size=6).astype("f4") for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(500, None), (501, [float("nan")] * 6), (600, [1.0, None, 1.0, 1.0, 1.0, 1.0])]
    found = topk.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), shard_rows=90, block_rows=2).collect()
    whole = {i: np.floor(1024 * v.astype("f8")).astype(int) for i, v in vectors.items()}
    for query in (0, 100, 200, 300):
        want = sorted((-int(whole[i] @ whole[query]), i) for i in whole if i != query)[:10]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == want
    assert len(found) == 40


def test_shortages_go_to_siblings_first(spark):
    rows = [(i, "x" * 400, "en", "small") for i in range(10)] + [(100 + i, "x" * 400, "en", "large") for i in range(400)]
    rows += [(1000 + i, "x" * 400, "de", "other") for i in range(400)]

    docs = spark.createDataFrame([(*r, 0) for r in rows], DOCS)
    weights = {("web", "en"): 1, ("web", "de"): 1, ("web", "en", "small"): 1, ("web", "en", "large"): 1}
    mix = mixing.mix_sources(docs, F.lit("web"), budget_share=0.5, max_epochs=2, weights=weights)
    uses = {r.source: (r.n, r.ids) for r in mix.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()}
    assert uses["small"] == (20, 10)
    assert uses["large"] == (182, 182) and uses["other"] == (202, 202)


def labelled(spark):
    """Made-up prose: odd ids are bad (signs behind words) and every fifth is rude; two languages."""
    docs, labels = [], []
    for i in range(400):
        words = prose(i, 60).split()
        if i % 5 == 0:
            words[::9] = ["grumblehead"] * len(words[::9])
        text = "%% ".join(words) if i % 2 else " ".join(words)
        text = text.replace("a", "y").replace("o", "w") if i % 3 == 0 else text
        docs.append((i, text, "b" if i % 3 == 0 else "a", "s", 0))
        labels.append((i, 1 - i % 2, int(i % 5 == 0)))
    docs += [(900, None, None, "s", 0), (901, "12 34", "a", "s", 0)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_models_are_right_on_held_out_texts(spark, nothing):
    docs, labels = labelled(spark)
    for job, column in ((quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")):
        rows = job(docs, labels).join(labels, "doc_id").where("held_out").collect()
        assert len(rows) > 40 and np.mean([r.predicted == r[column] for r in rows]) > 0.95
        assert job(docs, labels).count() == 402 and job(nothing, labels).count() == 0
        assert job(docs, labels.limit(0)).count() == 402
    found = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    held = [r for i, r in found.items() if r.held_out and i < 900]
    assert np.mean([r.lang_pred == ("b" if r.doc_id % 3 == 0 else "a") for r in held]) > 0.95
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert language.identify_languages(nothing).count() == 0

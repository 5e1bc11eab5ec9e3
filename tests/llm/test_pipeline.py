"""The pipeline's stages on made-up documents: what each keeps, and that nothing is lost between them."""

import tempfile
from collections import Counter

import pytest
from test_corpus_jobs import prose

import corpus_pipeline


@pytest.fixture(scope="module")
def root(spark) -> str:
    """Made-up documents of one large and one small source, with copies, near copies and junk, and their labels."""
    rows = []
    for i in range(600):
        junk = i % 5 == 4
        text = "!!! $$$ 11 %% " * (20 + i % 40) + str(i) if junk else prose(i, 60 + i % 90) + "."
        rows.append((i, text, "en", "small" if i % 20 == 0 else "large", len(text)))
    rows += [(1000 + i, rows[i][1].upper(), "en", "large", rows[i][4]) for i in range(0, 40, 5)]
    rows += [(2000 + i, rows[i][1] + " one more", "en", "large", rows[i][4] + 9) for i in range(1, 41, 5)]
    folder = tempfile.mkdtemp(prefix="staytables-test-")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int("$$$" not in r[1]), 0) for r in rows if r[0] % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_takes_effect_and_keeps_the_rest(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    first = {r.doc_id: r for r in docs.collect()}
    kept = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(Counter(r.doc_id for r in docs.collect()))
    good = {i for i, r in first.items() if "$$$" not in r.text}
    assert set(kept[0]) == good
    assert set(kept[0]) - set(kept[1]) == {i - 1000 for i in good if 1000 <= i < 2000}
    assert set(kept[1]) - set(kept[2]) == {i for i in good if i >= 2000}
    # The small source is repeated three to four times, and the large one gives up as many tokens.
    small = {i for i in kept[2] if first[i].source == "small"}
    assert all(kept[3][i] in (3, 4) for i in small) and max(kept[3][i] for i in set(kept[2]) - small) <= 1
    size = lambda uses: sum(n * first[i].n_chars for i, n in uses.items())
    assert 0.97 * size(kept[2]) < size(kept[3]) <= 1.01 * size(kept[2])


def test_one_source_is_used_whole(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").where("source = 'large'")
    assert corpus_pipeline.mix(spark, docs, root).count() == docs.count()


def test_texts_that_share_an_id_are_judged_for_themselves(spark, root):
    text, other, junk = prose(7, 100) + ".", prose(8, 100) + ".", "!!! $$$ 11 %% " * 30
    docs = spark.createDataFrame([(3, text), (5, text + " one more"), (5, other)], "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.drop_near_copies(spark, docs, root).collect())) == [(3, text), (5, other)]
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(5000, junk), (5000, other)], docs.schema))
    assert [r.text for r in corpus_pipeline.keep_good(spark, docs, root).where("doc_id = 5000").collect()] == [other]

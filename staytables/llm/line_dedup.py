"""Drop lines that many documents share, such as menus and notices.

A line is compared by its key: white space at both ends removed and A-Z
lower-cased. Keys found in enough documents lose their lines everywhere but in
the document with the largest id. Only digests of keys and line numbers are
shuffled to find them; each text moves once, to meet the numbers of the lines
that it loses. A line held by a large part of all documents is counted where the
documents lie before its counts are added up, and its places are dealt to
several tasks.

Everything is column expressions; no Python runs on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staytables.llm.text import ascii_lower
from staytables.session import checkpoint_root

#: Removed at both ends of a line before it is compared.
BLANKS = " \t\n\x0b\x0c\r"
#: Stands for a missing doc_id, which comes before every real one.
NO_ID = -(2**63)
#: A line is dealt to one more task for each such part of all repeated lines that it makes up.
PARTS = 1000


def _digests(text: Column, min_chars: int) -> Column:
    """Digest of each line's key, in order; null where the key is too short to count."""

    def digest(line: Column) -> Column:
        # A one-element array binds the key, so that it is computed once.
        key = F.array(ascii_lower(F.btrim(line, F.lit(BLANKS))))
        return F.transform(key, lambda k: F.when(F.char_length(k) >= min_chars, F.md5(k)))[0]

    return F.transform(F.split(text, "\n", -1), digest)


def _without(text: Column, gone: Column) -> Column:
    """The text without the lines whose numbers, from 0 and ascending, are in `gone`."""
    starts = F.concat(F.array(F.lit(0)), F.transform(gone, lambda i: i + 1))

    def kept(lines: Column) -> Column:
        ends = F.concat(gone, F.array(F.size(lines)))
        runs = F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start))
        return F.array_join(F.flatten(runs), "\n")

    # The lines are bound as one element, so that the text is split once and not for each run.
    return F.transform(F.array(F.split(text, "\n", -1)), kept)[0]


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) of every row: its text without repeated lines.

    Lines whose key has at least `min_chars` characters and occurs in at least
    `min_docs` documents stay only in the largest doc_id that holds the key,
    there as often as they occur. A null text counts as one empty line, and
    `n_lines` is counted before lines are dropped. Every row is a document of its
    own, repeated rows too; rows that share the largest doc_id all keep the line.
    A missing doc_id comes before every real one. Other columns are ignored, and
    an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    own = F.coalesce("doc_id", F.lit(NO_ID)).alias("own")
    digests = _digests(F.col("text"), min_chars)

    held = rows.select(own, F.explode(F.array_distinct(digests)).alias("digest")).where("digest is not null")
    repeated = held.groupBy(F.unhex("digest").alias("line")).agg(F.count(F.lit(1)).alias("docs"), F.max("own").alias("keeper"))
    repeated = repeated.where(F.col("docs") >= min_docs).checkpoint()
    parts = F.greatest(F.ceil(F.col("docs") * PARTS / F.lit(repeated.agg(F.sum("docs")).first()[0] or 1)), F.lit(1))
    repeated = repeated.select("line", "keeper", parts.alias("parts"))
    # Fewer than PARTS lines can make up more than one part each.
    common = F.broadcast(repeated.where("parts > 1").select("line", "parts"))

    # Rows may share an id, so the text's hash goes along to tell them apart.
    mark = F.xxhash64("text").alias("mark")
    lines = rows.select(own, mark, F.posexplode(digests).alias("number", "digest")).where("digest is not null")
    lines = lines.select("own", "mark", "number", F.unhex("digest").alias("line"))
    dealt = lines.join(common, "line", "left").withColumn("part", F.pmod(F.xxhash64("own"), F.coalesce("parts", F.lit(1)))).drop("parts")
    keepers = repeated.select("line", "keeper", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    gone = dealt.join(keepers, ["line", "part"]).where("own < keeper").groupBy("own", "mark").agg(F.sort_array(F.collect_set("number")).alias("gone"))

    found = rows.select("*", own, mark).join(gone, ["own", "mark"], "left")
    return found.select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("gone"))).alias("text"),
        F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"),
    )

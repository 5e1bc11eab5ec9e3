"""Personal data in texts: strict formats first, boosted trees for what they miss.

E-mail addresses, IP addresses, card and phone numbers in their strict formats
are always reported. Loose generators then propose further spans, which may
overlap. Boosted trees judge those that no strict span covers, by their format
and their surroundings. They learn from the corpus itself: strict spans, written
so that the strict formats miss them, and secrets that a name announces stand
against its ordinary numbers and words. A span
that the trees hold likely enough, by a threshold calibrated on documents not
used for the trees, is reported.

Everything is column expressions, the fitted trees included; no Python runs on
the data.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staytables.session import checkpoint_root

#: Strict formats in the order in which they are listed. Each pattern starts at
#: the beginning of a run or where the last match ended, so that long runs
#: without a match are read once; loops do not give back what they took.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose formats: anything written like an address, a number in groups, a hardware
#: or network address, or a long word of letters and digits such as an access key.
LOOSE = {
    "contact": r"(?:\G|(?<![^\s<>()\[\]|,;\x22]))[^\s<>()\[\]|,;\x22@]++@[^\s<>()\[\]|,;\x22@]++",
    "number": r"(?<![\p{L}0-9])[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+(?![\p{L}0-9])",
    "address": r"(?:\G|(?<![0-9A-Fa-f:-]))[0-9A-Fa-f]{1,4}+(?:[:-][0-9A-Fa-f]{1,4}+){3,7}+",
    "secret": r"(?<![\p{L}0-9_+/-])(?=[A-Za-z_+/-]{0,60}[0-9])(?=[0-9_+/-]{0,60}[A-Za-z])[A-Za-z0-9_+/-]{16,}+",
}
#: A text must match this before a format is searched.
GATES = {"email": "@", "contact": "@", "phone": r"\+", "ip": r"[0-9]\.[0-9]", "address": r"[0-9A-Fa-f][:-][0-9A-Fa-f]", "secret": r"[0-9][A-Za-z_+/-]|[A-Za-z_+/-][0-9]"}
#: What announces a secret; such words are the ones that the trees learn as secrets.
SECRET_NAME = r"(?i)(?:token|secret|key|passw(?:or)?d|pwd|credentials?)[\x22']?\s?[:=]\s?[\x22']?$"
CONTEXT = r"(?i)(?:mail|phone|tel|call|fax|mobile|card|visa|account|iban|ssn|passport|address|ip|contact|id)\W{0,3}$"
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
AROUND = 16
BLOCK = 512
MAX_TREES, DEPTH = 8, 3
#: Fewest candidates in a leaf, so that single odd ones do not shape the trees.
LEAF_ROWS = 20
SPAN = "struct<start:bigint,order:int,end:bigint,kind:string,match:string>"


def running_sums(steps: Column) -> Column:
    """Sums of an array up to and including each element; in blocks, so that long arrays stay quick."""
    empty = F.array().cast("array<bigint>")

    def within(part: Column, start: Column) -> Column:
        return F.aggregate(part, empty, lambda sums, x: F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), start) + x)))

    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK)), lambda b: F.slice(steps, (b * BLOCK + 1).cast("int"), BLOCK))
    totals = F.transform(parts, lambda p: F.aggregate(p, F.lit(0).cast("bigint"), lambda a, x: a + x))
    starts = F.aggregate(totals, F.array(F.lit(0).cast("bigint")), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))
    return F.when(F.size(steps) == 0, empty).otherwise(F.flatten(F.zip_with(parts, F.slice(starts, 1, F.size(parts)), within)))


def spans_of(text: Column, kind: str, pattern: str, order: int) -> Column:
    """Leftmost matches that do not overlap, with their places in characters, the end exclusive."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
    ends = running_sums(F.zip_with(gaps, matches, lambda g, m: (F.length(g) + F.length(m)).cast("bigint")))
    found = F.zip_with(matches, ends, lambda m, e: F.struct(
        (e - F.length(m)).alias("start"), F.lit(order).alias("order"), e.alias("end"), F.lit(kind).alias("kind"), m.alias("match")
    ))
    gate = text.rlike(GATES.get(kind, "[0-9]"))
    return F.when(gate, found).otherwise(F.array()).cast(f"array<{SPAN}>")


def luhn(digits: Column) -> Column:
    """Whether a short string of digits has a valid check digit."""
    places = F.sequence(F.lit(1), F.length(digits))

    def value(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, x: a + x) % 10 == 0


def is_valid(span: Column) -> Column:
    """Whether a match of a strict format is what it looks like."""
    digits = F.regexp_replace(span["match"], "[^0-9]", "")
    return (
        F.when(span["kind"] == "ip", span["match"].rlike(IP_PARTS))
        .when(span["kind"] == "card", F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False))
        .when(span["kind"] == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def text_before(span: Column, text: Column) -> Column:
    """The few characters before a span."""
    return F.substring(text, F.greatest(span["start"] - AROUND + 1, F.lit(1)).cast("int"), F.least(span["start"], F.lit(AROUND)).cast("int"))


def format_features(span: Column, text: Column) -> Column:
    """Numbers that describe a candidate's format and surroundings."""
    match, before = span["match"], text_before(span, text)
    after = F.substring(text, (span["end"] + 1).cast("int"), F.lit(1))
    count = lambda pattern: F.length(match) - F.length(F.regexp_replace(match, pattern, ""))
    return F.array(*[x.cast("double") for x in (
        F.length(match), count("[0-9]"), count(r"\p{L}"), count(r"[ ()/-]"), count(r"\."), count(":"),
        F.length(F.regexp_extract(match, "@(.*)$", 1)), F.length(F.regexp_extract(match, "^[0-9]+", 0)),
        F.length(F.regexp_extract(match, r"\.([A-Za-z]+)$", 1)), before.rlike(r"[\p{L}0-9]$"), before.rlike(r"\+$"),
        after.rlike(r"^[\p{L}0-9]"), before.rlike(CONTEXT),
        span["kind"] == "secret", before.rlike(SECRET_NAME),
    )])


def _covered(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def with_candidates(rows: DataFrame) -> DataFrame:
    """Add `base` (valid strict spans) and `free` (other proposals, outside of these) to rows with a text."""
    strict = F.concat(*[spans_of(F.col("text"), k, p, i) for i, (k, p) in enumerate(STRICT.items())])
    loose = F.concat(*[spans_of(F.col("text"), k, p, len(STRICT) + i) for i, (k, p) in enumerate(LOOSE.items())])
    rows = rows.withColumn("strict", strict).withColumn("base", F.array_sort(F.filter("strict", is_valid))).withColumn("loose", loose)
    return rows.withColumn("free", F.filter("loose", lambda s: ~_covered(s, F.col("base"))))


def disguise(span: Column) -> Column:
    """A strict span's data in a form that the strict formats miss.

    Phone numbers lose their plus sign or become bare digits that a word
    announces, cards get other separators, IP addresses turn into hardware or
    IPv6 addresses, and mail hosts lose their dots.
    """
    match, even = span["match"], span["start"] % 2 == 0
    digits = F.regexp_replace(match, "[^0-9]", "")
    parts = F.transform(F.split(match, r"\."), lambda p: F.lpad(F.lower(F.hex(p.cast("int"))), 2, "0"))
    pairs = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.concat(F.get(parts, i % 4), F.get(parts, (i + 1) % 4)))
    return (
        F.when(span["kind"] == "phone", F.when(even, F.substring(match, 2, 1000)).otherwise(F.concat(F.lit(" account "), digits)))
        .when(span["kind"] == "card", F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", "$1."))
        .when(span["kind"] == "ip", F.array_join(F.when(even, F.concat(parts, F.slice(parts, 1, 2))).otherwise(pairs), ":"))
        .otherwise(F.concat(F.regexp_extract(match, "^[^@]*@", 0), F.regexp_replace(F.regexp_extract(match, "@(.*)$", 1), r"\.", "")))
    )


def disguised_candidates(sample: DataFrame) -> DataFrame:
    """(part, text, span) of the proposals that hold a disguised strict span."""
    span, text = F.col("span"), F.col("text")
    near = F.least(span["start"], F.lit(AROUND)).cast("int")
    rows = sample.select("part", "text", F.explode("base").alias("span")).select(
        "part", F.substring(text, (span["start"] - near + 1).cast("int"), near).alias("before"),
        disguise(span).alias("hidden"), F.substring(text, (span["end"] + 1).cast("int"), F.lit(AROUND)).alias("after"),
    )
    place = F.struct(F.length("before").alias("start"), (F.length("before") + F.length("hidden")).alias("end"))
    rows = with_candidates(rows.select("part", F.concat("before", "hidden", "after").alias("text"), F.array(place).alias("place")).checkpoint())
    return rows.select("part", "text", F.explode(F.filter("free", lambda s: _covered(s, F.col("place")))).alias("span"))


class BoostedTrees:
    """Fitted trees as a column expression, with the threshold from which a span is reported."""

    def __init__(self, trees: list[tuple[float, object]], threshold: float):
        self.trees, self.threshold = trees, threshold

    def score(self, features: Column) -> Column:
        total = F.lit(0.0)
        for weight, root in self.trees:
            total = total + weight * self._value(root, features)
        return 1 / (1 + F.exp(-2 * total))

    def _value(self, node: object, features: Column) -> Column:
        if not isinstance(node, tuple):
            return F.lit(node)
        feature, limit, left, right = node
        return F.when(features[feature] <= limit, self._value(left, features)).otherwise(self._value(right, features))


def _node(node: object) -> object:
    """A fitted tree node as (feature, limit, left, right), or a leaf's prediction."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    return node.split().featureIndex(), float(node.split().threshold()), _node(node.leftChild()), _node(node.rightChild())


def _learn(rows: DataFrame) -> BoostedTrees:
    learner = GBTClassifier(maxIter=MAX_TREES, maxDepth=DEPTH, minInstancesPerNode=LEAF_ROWS, seed=3, labelCol="label", featuresCol="features")
    model = learner.fit(rows.select("label", array_to_vector("values").alias("features")))
    return BoostedTrees(list(zip(model.treeWeights, [_node(tree._java_obj.rootNode()) for tree in model.trees])), 2.0)


def fit_trees(docs: DataFrame, fit_rows: int, precision: float) -> BoostedTrees | None:
    """Learn from the candidates of about `fit_rows` documents; None if personal data and ordinary numbers can't be told apart.

    Candidates outside the strict spans may be personal data too. Those that
    first trees cannot tell from disguised spans are therefore left out, and the
    rest are the ordinary numbers from which the final trees learn.
    """
    checkpoint_root(docs.sparkSession)
    total = docs.count()
    share = min(1_000_000, int(1_000_000 * fit_rows / max(total, 1)))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    # Written first, so that spans are searched in the sampled texts only.
    sample = with_candidates(docs.where((part < share) & F.col("text").rlike("[0-9@]")).checkpoint())
    sample = sample.select((part % 2).alias("part"), "text", "base", "free").checkpoint()
    values = format_features(F.col("span"), F.col("text")).alias("values")
    named = (F.col("span.kind") == "secret") & text_before(F.col("span"), F.col("text")).rlike(SECRET_NAME)
    found = sample.select("part", "text", F.explode("free").alias("span")).select("part", values, named.cast("double").alias("label"))
    rows = disguised_candidates(sample).select("part", values, F.lit(1.0).alias("label")).union(found).persist()
    both = lambda some: some.where("part = 0").select("label").distinct().count() == 2
    try:
        if not both(rows):
            return None
        trees = _learn(rows.where("part = 0"))
        score = trees.score(F.col("values"))
        alike = rows.where("label = 1").agg(F.percentile(score, F.lit(1 - precision))).first()[0]
        rest = rows.where((F.col("label") == 1) | (score < alike))
        if not both(rest):
            return None
        trees = _learn(rest.where("part = 0"))
        scored = rest.where("part = 1").select(F.round(trees.score(F.col("values")), 2).alias("score"), "label")
        levels = scored.groupBy("score").agg(F.sum("label").alias("right"), F.count("label").alias("all")).orderBy(F.desc("score")).collect()
        right = found = 0
        for level in levels:
            right, found = right + level["right"], found + level["all"]
            if right >= precision * found:
                trees.threshold = level["score"] - 0.005
        return trees
    finally:
        rows.unpersist()


def find_personal_data(docs: DataFrame, fit_rows: int = 5000, precision: float = 0.95) -> DataFrame:
    """One row per document with its personal data.

    n_email, n_ip, n_card and n_phone count the strict spans, base_sha256 is the
    digest of their list, and `spans` lists these and the spans that the trees
    added, each as kind:start:end by start, in characters. Null and empty texts
    have none. Repeated rows are each answered; an empty table gives no rows;
    other columns are ignored. The trees learn from about `fit_rows` documents.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    trees = fit_trees(rows, fit_rows, precision)
    found = with_candidates(rows)
    if trees is None:
        found = found.withColumn("added", F.filter("free", lambda s: F.lit(False)))
    else:
        likely = lambda s: trees.score(format_features(s, F.col("text"))) >= trees.threshold
        found = found.withColumn("added", F.filter("free", likely))
    count_of = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[count_of(kind).alias(f"n_{kind}") for kind in STRICT],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )

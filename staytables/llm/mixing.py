"""Mix text sources to target weights, by a tree of domains, languages and sources.

The token budget flows down the tree by weight. A node that has fewer tokens
than its share gives the rest to its siblings first, in proportion to their
weights; only what all of them cannot use goes to the siblings of their parent.
Each source then fills its budget from shuffled epochs: whole ones first, and
of the last one the documents up to the budget, in an order set by the seed.

Everything is a DataFrame: shares are solved with windows over the nodes of the
tree. The cut within a source, however large, is found from sums over small
ranges of its shuffled order, so that only documents of one range are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staytables.session import checkpoint_root

LEVELS = ("domain", "lang", "source")
#: Documents in one range of a source's shuffled order, about.
RANGE_ROWS = 1000


def token_estimate(text: Column) -> Column:
    """About four bytes to a token; an empty text is one token."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4), F.lit(1)).cast("long")


def _weight(level: int, weights: dict[tuple[str, ...], float], smoothing: float) -> Column:
    """Given weight of a node, else its tokens to the power of `smoothing`."""
    path = F.concat_ws("/", *LEVELS[:level + 1])
    weight = F.pow(F.col("tokens").cast("double"), F.lit(smoothing))
    for names, value in weights.items():
        if len(names) == level + 1:
            weight = F.when(path == "/".join(names), F.lit(float(value))).otherwise(weight)
    return F.greatest(weight, F.lit(1e-9))


def leaf_budgets(leaves: DataFrame, budget_share: float, max_epochs: int, weights: dict[tuple[str, ...], float], smoothing: float) -> DataFrame:
    """Leaves with their `budget` in tokens; `leaves` has the levels, tokens and rows of each."""
    nodes = None
    for level in range(len(LEVELS)):
        own, parent = list(LEVELS[:level + 1]), list(LEVELS[:level])
        grouped = leaves.groupBy(*own).agg(F.sum("tokens").alias("tokens"), F.sum("rows").alias("rows"))
        grouped = grouped.withColumn("weight", _weight(level, weights, smoothing)).withColumn("supply", F.col("tokens") * F.lit(float(max_epochs)))
        if nodes is None:
            grouped = grouped.withColumn("above", F.sum("tokens").over(Window.partitionBy()) * F.lit(float(budget_share)))
        else:
            grouped = grouped.join(nodes.select(*parent, F.col("budget").alias("above")), parent)
        # Siblings in order of how soon they run dry: those before the first that does not are used up.
        order = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), *own)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        left = F.col("above") - F.coalesce(F.sum("supply").over(before), F.lit(0.0))
        rate = F.greatest(left, F.lit(0.0)) / F.sum("weight").over(after)
        grouped = grouped.withColumn("rate", rate).withColumn("dry", F.col("supply") <= F.col("rate") * F.col("weight"))
        shared = F.min(F.when(~F.col("dry"), F.struct(F.col("supply") / F.col("weight"), "rate"))).over(Window.partitionBy(*parent))
        nodes = grouped.withColumn("budget", F.when(F.col("dry"), F.col("supply")).otherwise(shared["rate"] * F.col("weight")))
    return nodes.select(*LEVELS, "tokens", "rows", "budget")


def mix_sources(
    docs: DataFrame,
    domain: Column,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    weights: dict[tuple[str, ...], float] | None = None,
    smoothing: float = 0.5,
    seed: int = 17,
) -> DataFrame:
    """(doc_id, domain, lang, source, tokens, epoch) of every chosen use of a document.

    The budget is `budget_share` of all tokens; no document is used more than
    `max_epochs` times. `weights` gives weights of nodes by path, such as
    ("web",) or ("web", "en"); other nodes weigh their tokens to the power of
    `smoothing`. Missing names form a source of their own, "unknown". Rows
    without doc_id cannot be chosen. Repeated rows are documents of their own.
    A null text is one token; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    name = lambda c: F.coalesce(c.cast("string"), F.lit("unknown"))
    rows = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), name(domain).alias("domain"), name(F.col("lang")).alias("lang"), name(F.col("source")).alias("source"),
        token_estimate(F.col("text")).alias("tokens"),
    ).checkpoint()
    leaves = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")).checkpoint()
    budgets = leaf_budgets(leaves, budget_share, max_epochs, weights or {}, smoothing)
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    budgets = budgets.select(
        *LEVELS, whole.cast("int").alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest"),
        F.ceil(F.col("rows") / RANGE_ROWS).alias("ranges"),
    ).checkpoint()
    ranked = rows.join(budgets, list(LEVELS)).withColumn("order", F.xxhash64(F.lit(seed), "whole", "doc_id"))
    ranked = ranked.withColumn("range", F.pmod(F.shiftright("order", 20), F.col("ranges")))

    sums = ranked.groupBy(*LEVELS, "range").agg(F.sum("tokens").alias("inside"), F.first("rest").alias("rest"))
    before = F.sum("inside").over(Window.partitionBy(*LEVELS).orderBy("range")) - F.col("inside")
    sums = sums.withColumn("room", F.col("rest") - before)
    cuts = sums.where("room > 0 and room < inside").select(*LEVELS, "range", "room")
    full = sums.where("room >= inside").groupBy(*LEVELS).agg(F.max("range").alias("last"))

    placed = ranked.join(full, list(LEVELS), "left")
    sure = placed.withColumn("uses", F.col("whole") + F.coalesce((F.col("range") <= F.col("last")).cast("int"), F.lit(0)))
    chosen = sure.where("uses > 0").select("doc_id", *LEVELS, "tokens", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)).alias("epoch"))
    upto = F.sum("tokens").over(Window.partitionBy(*LEVELS, "range").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    last = ranked.join(cuts, [*LEVELS, "range"]).withColumn("upto", upto).where("upto <= room")
    return chosen.unionByName(last.select("doc_id", *LEVELS, "tokens", F.col("whole").alias("epoch")))


def apply_mix(docs: DataFrame, domain: Column, weights: dict[tuple[str, ...], float] | None = None) -> DataFrame:
    """The documents as the mix uses them, with all their columns: as many tokens as came in, at the target weights.

    Small sources are repeated, up to four times, and large ones give up as much. A
    document comes once for each epoch that uses it; rows that share a doc_id come
    together. Rows without doc_id go.
    """
    uses = mix_sources(docs, domain, weights=weights).select(F.col("doc_id").alias("_used"), F.col("epoch").alias("_epoch")).distinct()
    return docs.join(uses, docs["doc_id"] == uses["_used"]).select(*[docs[c] for c in docs.columns])

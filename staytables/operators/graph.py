"""Connected groups of a graph, and of locations that share listings.

Two locations are linked when some listing was observed under both. Links
are built as a star per listing (its smallest location to each other one),
never as all pairs. Groups are found by passing the smallest label along
the links and then letting every vertex take the label of its label, which
halves long chains in each round. Each round's labels are checkpointed to the
shared checkpoint folder, so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytables.session import checkpoint_root


def location_links(obs: DataFrame) -> DataFrame:
    """Undirected links (src, dst) between locations sharing a listing."""
    pairs = obs.where(F.col("listing_id").isNotNull()).select("listing_id", "location_alias").distinct()
    hub = pairs.groupBy("listing_id").agg(F.min("location_alias").alias("hub"))
    star = pairs.join(hub, "listing_id").where(F.col("location_alias") != F.col("hub"))
    one_way = star.select(F.col("hub").alias("src"), F.col("location_alias").alias("dst")).distinct()
    return one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def settled(rows: DataFrame, rows_per_part: int = 200_000) -> DataFrame:
    """The rows checkpointed, in as few partitions as their number needs."""
    rows = rows.checkpoint()
    return rows.coalesce(max(1, -(-rows.count() // rows_per_part)))


def connected_groups(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """(vertex, group) where group is the smallest vertex of its connected component.

    Links must be given in both directions. Rounds go on until no label changes.
    """
    checkpoint_root(vertices.sparkSession)
    links = settled(links.where(F.col("src") != F.col("dst")))
    offers = links.groupBy(F.col("src").alias("vertex")).agg(F.min("dst").alias("offer"))
    labels = vertices.join(offers, "vertex", "left").select("vertex", F.least("vertex", "offer").alias("group"))
    labels = settled(labels)
    while True:
        known = labels.select(F.col("vertex").alias("src"), "group")
        offers = links.join(known, "src").groupBy(F.col("dst").alias("vertex")).agg(F.min("group").alias("offer"))
        near = labels.join(offers, "vertex", "left").select("vertex", F.col("group").alias("old"), F.least("group", "offer").alias("group"))
        above = labels.select(F.col("vertex").alias("group"), F.col("group").alias("above"))
        labels = settled(near.join(above, "group", "left").select("vertex", "old", F.least("group", "above").alias("group")))
        if labels.where(F.col("group") != F.col("old")).isEmpty():
            return labels.select("vertex", "group")
        labels = labels.select("vertex", "group")


def location_overlap_groups(locations: DataFrame, obs: DataFrame) -> DataFrame:
    """Every catalog location with its group (smallest alias in its component) and group size."""
    vertices = locations.select(F.col("location_alias").alias("vertex")).distinct()
    links = location_links(obs)
    known = links.join(vertices.withColumnRenamed("vertex", "src"), "src", "left_semi").join(
        vertices.withColumnRenamed("vertex", "dst"), "dst", "left_semi"
    )
    groups = connected_groups(vertices, known)
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group").select(
        F.col("vertex").alias("location_alias"), F.col("group").alias("group_alias"), "group_size"
    )

"""Connected components of a graph, in a number of rounds that grows with the logarithm of its size.

Alternating star operations (Kiveris et al., 2014): every node links its larger neighbours to the
smallest node it knows, then its smaller neighbours likewise. Chains halve with every round, and
the loop ends when a round changes nothing: then every node is linked to its component's smallest
node alone. Each round is written to the shared checkpoint folder, so a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.session import checkpoint_root


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``.

    Rows with a NULL end are ignored; a row that links a node to itself only makes it exist.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    pairs = ends.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct().checkpoint()
    stars, before = pairs.where("high > low"), None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        # A round that moves nothing keeps the number of links and the sum of their hashes.
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    alone = pairs.select(F.col("low").alias("node")).union(pairs.select("high")).distinct()
    return alone.join(stars.select(F.col("high").alias("node"), "low"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    return (links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least.select("high", "least")).distinct())


def connected_groups(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Labels each node with the smallest node of its group and the group's size.

    ``edges`` holds (node, link) rows, nodes of one link value belonging together. Rows with a NULL
    node are ignored, rows with a NULL link only make the node exist. Returns ``node``,
    ``group_key``, ``group_size``.
    """
    rows = edges.where(F.col(node).isNotNull()).select(F.col(node).alias("n"), F.col(link).alias("l")).distinct()
    least = rows.where("l is not null").groupBy("l").agg(F.min("n").alias("least"))
    groups = components(rows.join(least, "l", "left").select("n", F.coalesce("least", "n").alias("least")), "n", "least")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias(node), F.col("component").alias("group_key"), F.col("group_size").cast("bigint"))

"""Connected components of a graph that may hold billions of links.

Each round moves every node closer to the smallest node it can reach. First
all larger neighbours of a node are linked to its smallest neighbour (large
star), then the node and its smaller neighbours are (small star). The links
end as one star per component, after a number of rounds that grows with the
logarithm of the longest chain.

A round is two aggregates and two joins on the node. The minimum per node is
aggregated before the shuffle, and the join of a node with very many links can
be split by adaptive execution, so a component may hold a large share of all
nodes. Rounds are stored in the session's shared folder: no lineage builds up,
and a lost executor costs at most the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(``node``, ``component``) for every node of a link, where ``component`` is the smallest node it reaches.

    Direction, repeats, self-links and links with a null end do not matter; a
    node that appears only in such a null link has no row.
    """
    pairs = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    nodes = F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))
    stars = stored(pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.where("u > v").select(F.inline(nodes))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        down = _with_least(large.distinct())
        small = down.select(F.inline(F.array(
            F.struct("u", F.col("least").alias("v")),
            F.struct(F.greatest("v", "least").alias("u"), F.col("least").alias("v")),
        )))
        loops = stars.where("u = v")
        stars = stored(small.where("u > v").union(loops).distinct(), "links")
    roots = stars.select(F.col("v").alias("u"), "v")
    return stars.union(roots).distinct().select(F.col("u").alias("node"), F.col("v").alias("component")).groupBy(
        "node").agg(F.min("component").alias("component"))


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest of u and all its neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("w"))
    return links.join(least, "u").select("u", "v", F.least("u", "w").alias("least"))


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

"""Connected components of a graph that no single machine holds.

Alternates two steps until nothing changes: every node points its larger
neighbours to its smallest one, then every node and its smaller neighbours
point to the smallest of them.  Each round is written to the shared checkpoint
folder, so a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize


def smallest_neighbours(edges: DataFrame) -> DataFrame:
    """Edges with the smallest ``dst`` of their ``src`` beside them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    return edges.join(least, "src").withColumn("least", F.least("src", "least"))


def state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst") % (1 << 40))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``src``, ``dst``, both 64-bit numbers).

    A component is named by its smallest node.  Null ends are ignored, loops and
    repeated edges do no harm, and a table without edges gives no rows.
    """
    larger = F.greatest("src", "dst").alias("src")
    edges = materialize(edges.dropna(subset=["src", "dst"]).where("src != dst").select(larger, F.least("src", "dst").alias("dst")))
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        outward = smallest_neighbours(both).where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()
        inward = smallest_neighbours(outward)
        edges = materialize(
            inward.select("src", F.col("least").alias("dst"))
            .unionByName(inward.where("dst != least").select(F.col("dst").alias("src"), F.col("least").alias("dst")))
            .distinct()
        )
    roots = edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)

"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import stash


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them.

    A small star looks at the neighbours below a node and links the node
    too; a large star relinks only the neighbours above it.
    """
    if small:
        around = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        around = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(edges.select("b", "a"))
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    near = around.join(least, "u")
    moved = near.where(F.col("v") != F.col("m")) if small else near.where(F.col("v") > F.col("u"))
    moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if small:
        moved = moved.unionAll(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of ``edges``; the root is the component's least node.

    The number of rounds grows with the logarithm of the longest path.
    Each round is stored in the shared checkpoint folder, so lineage stays
    short; nothing but the round's checksum reaches the driver.  Edges
    with a null end and edges from a node to itself link nothing.
    """
    now = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()
    now, before = stash(now, "links"), None
    while True:
        # Equal sums over two rounds mean that no link has moved.
        sums = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == before or not sums[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                now.select(F.col("b"), F.col("b"))
            ).distinct()
        before = sums
        now = stash(_star(_star(now, small=False), small=True), "links")

"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (two long columns ``a``, ``b``).

    ``root`` is the smallest node of the component. Rounds of two steps turn
    the graph into stars: each node's larger neighbours, then its smaller ones,
    are linked to the smallest of them. The number of rounds grows with the
    logarithm of the graph, and no component is ever gathered in one place.
    Links with a NULL end or with equal ends are passed over.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        stars = stars.checkpoint()
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct()
            )
        before = state
        both = stars.union(stars.select("b", "a"))
        larger = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        oriented = larger.where("a <> b").distinct()
        smaller = _with_smallest(oriented).select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")
        )
        stars = smaller.select("link.*").where("a <> b").distinct()


def _with_smallest(links: DataFrame) -> DataFrame:
    """Each link with the smallest of ``a`` and all its neighbours as ``least``.

    A join, unlike a window, lets a node with very many links be split.
    """
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(smallest, "a").withColumn("least", F.least("a", "least"))

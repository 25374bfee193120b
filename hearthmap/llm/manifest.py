"""A Merkle manifest of a table: digests that prove every single row.

Each row has a digest, its leaf. The leaves of a source, in order of
``doc_id``, are hashed in runs of three, the digests of the runs again, and so
on up to one digest, the source's subroot. The subroots are hashed into the
root in the same way. A row is proven by the digests beside its path to the
root: whoever knows only the root can check the row with them.

Only every fourth level is written, which makes the manifest about as small as
its leaves. The levels between are computed when proofs are asked for: every
stored node stands on a block of at most 81 stored nodes, so a block's levels
are rebuilt in one row, give the proofs of its nodes and are dropped again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.operators.ranking import with_positions

#: Nodes hashed into one.
RUN = 3

#: Every how many levels the nodes are stored.
STRIDE = 4


def leaf(*columns: str) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if NULL."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def write_manifest(rows: DataFrame, folder: str) -> None:
    """Write the manifest of ``rows`` to a new ``folder``.

    ``rows`` has ``source``, ``doc_id`` and ``leaf``; its other columns are kept
    beside the leaves. Rows without a source form a source of their own, the
    first one; rows without ``doc_id`` come first in their source, and those of
    one ``doc_id`` in order of their leaves. Repeated rows each have a leaf.
    """
    spark = rows.sparkSession
    rows.select(F.struct("*").alias("row")).write.parquet(f"{folder}/rows")
    order = [F.col(f"row.{c}").asc_nulls_first() for c in ("source", "doc_id", "leaf")]
    placed = with_positions(spark.read.parquet(f"{folder}/rows"), order, "place", kind="bigint")
    sources = placed.groupBy("row.source").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    sources = with_positions(sources, [F.col("source").asc_nulls_first()], "tree", kind="bigint")
    leaves = placed.join(sources, F.col("row.source").eqNullSafe(F.col("source"))).select(
        "tree", _height(F.col("n")).alias("height"), (F.col("place") - F.col("first")).alias("pos"), F.col("row.leaf").alias("node"), "row"
    )
    subroots = _grow(leaves, f"{folder}/sources")
    n = F.lit(subroots.count())
    _grow(subroots.select(F.lit(0).cast("bigint").alias("tree"), _height(n).alias("height"), (F.col("tree") - 1).alias("pos"), "node"), f"{folder}/root")


def proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of a manifest with its ``subroot``, the ``root`` and its ``proof``.

    The row's own columns are in the struct ``row``. The proof has, for each
    level from the leaf up, the digests ``before`` and ``after`` the node on the
    row's path in its run, each joined to one text.
    """
    steps = F.lit(None).cast("array<struct<before:string,after:string>>")
    root = _levels(spark, f"{folder}/root")[-1].select("tree", "pos", F.col("node").alias("root"), F.coalesce(steps, F.array()).alias("proof"))
    subroots = _prove(spark, f"{folder}/root", root).select(
        (F.col("pos") + 1).alias("tree"), F.lit(0).cast("bigint").alias("pos"), F.col("node").alias("subroot"), "root", "proof"
    )
    return _prove(spark, f"{folder}/sources", subroots).select("row", "subroot", "root", "proof")


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all digests in a proof, in their order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _height(leaves: Column) -> Column:
    """Levels above the leaves of a tree: the powers of ``RUN`` below their number."""
    return F.size(F.filter(F.array(*[F.lit(RUN**k) for k in range(39)]), lambda power: power < leaves))


def _grow(leaves: DataFrame, folder: str) -> DataFrame:
    """Store the leaves of trees and every ``STRIDE``-th level above; return the trees' top nodes."""
    spark = leaves.sparkSession
    leaves.write.parquet(f"{folder}/level=0")
    height = spark.read.parquet(f"{folder}/level=0").agg(F.max("height")).first()[0] or 0
    for level in range(0, max(height, 1), STRIDE):
        blocks = _blocks(spark.read.parquet(f"{folder}/level={level}"), level)
        top = F.element_at(F.element_at("levels", -1), 1)
        blocks.select("tree", "height", F.col("block").alias("pos"), top.alias("node")).write.parquet(f"{folder}/level={level + STRIDE}")
    return _levels(spark, folder)[-1]


def _levels(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The stored levels of trees, leaves first."""
    height = spark.read.parquet(f"{folder}/level=0").agg(F.max("height")).first()[0] or 0
    return [spark.read.parquet(f"{folder}/level={level}") for level in range(0, max(height, 1) + STRIDE, STRIDE)]


def _blocks(nodes: DataFrame, level: int) -> DataFrame:
    """The stored nodes below each node of the next stored level, with all levels between.

    ``levels`` starts with the block's own nodes. Trees that end below the next
    stored level stop at their top.
    """
    members = F.collect_list(F.struct(*[c for c in nodes.columns if c not in ("tree", "height")]))
    blocks = nodes.groupBy("tree", "height", F.expr(f"pos div {RUN**STRIDE}").alias("block")).agg(
        F.array_sort(members, lambda a, b: (a["pos"] - b["pos"]).cast("int")).alias("members")
    )

    def with_parents(levels: Column, _: Column) -> Column:
        below = F.element_at(levels, -1)
        runs = F.sequence(F.lit(1), F.size(below), F.lit(RUN))
        return F.concat(levels, F.array(F.transform(runs, lambda k: F.sha2(F.array_join(F.slice(below, k, RUN), ""), 256))))

    climbs = F.array_repeat(F.lit(0), F.greatest(F.lit(0), F.least(F.lit(STRIDE), F.col("height") - level)))
    return blocks.withColumn("levels", F.aggregate(climbs, F.array(F.col("members.node")), with_parents))


def _prove(spark: SparkSession, folder: str, above: DataFrame) -> DataFrame:
    """The leaves of trees with their proofs, given those of the top nodes."""
    stored = _levels(spark, folder)
    kept = [c for c in above.columns if c not in ("tree", "pos", "proof")]

    def step(nodes: Column, level: Column) -> Column:
        """The digests beside a member's ancestor among ``nodes``."""
        at = F.floor(F.col("place") / F.pow(F.lit(RUN), level)).cast("int")
        first = at - at % RUN
        return F.struct(
            F.array_join(F.slice(nodes, first + 1, at - first), "").alias("before"),
            F.array_join(F.slice(nodes, at + 2, first + RUN - 1 - at), "").alias("after"),
        )

    for number in reversed(range(len(stored) - 1)):
        blocks = _blocks(stored[number], number * STRIDE)
        members = blocks.join(above.withColumnRenamed("pos", "block"), ["tree", "block"]).select(
            "tree", "levels", "proof", *kept, F.posexplode("members").alias("place", "member")
        )
        steps = F.transform(F.slice("levels", 1, F.size("levels") - 1), step)
        above = members.select("tree", "member.*", *kept, F.concat(steps, "proof").alias("proof"))
        if number:
            above = above.drop("node")
    return above

"""Explicit 1-based positions over a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task.
Here the rows are range-partitioned and sorted by the order keys (a
distributed sort), each row takes its index inside its partition from
``monotonically_increasing_id`` (which counts rows in output order inside a
partition), and a tiny table of per-partition counts gives each partition's
starting offset. The sorted rows are checkpointed to the shared folder first,
so the counts and the positions are read from the same materialised order.
The offsets table has one row per partition and group, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmap.session import materialize


def with_positions(
    df: DataFrame, order: list[Column], out: str = "position", partition_by: list[str] | None = None, kind: str = "int"
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order``.

    With ``partition_by``, positions restart at 1 in every group; the groups
    share one sort (group keys first), so ranking many small groups costs one
    pass. ``order`` must be a total order within a group (break ties with a
    unique key) for the positions to be reproducible. ``kind`` is the type of
    the positions; tables of more than two billion rows need ``bigint``.
    """
    groups = partition_by or []
    sorted_rows = materialize(
        df.orderBy(*[F.col(g).asc() for g in groups], *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    counts = sorted_rows.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        "_pid", *groups, "_offset", "_first"
    )
    keys = ["_pid", *groups]
    return (
        sorted_rows.join(F.broadcast(offsets), on=keys)
        .withColumn(out, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast(kind))
        .drop("_pid", "_mono", "_offset", "_first")
    )

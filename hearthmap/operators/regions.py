"""The outline of a region that is given as overlapping and touching parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmap.operators.ranking import with_positions
from hearthmap.operators.spatial import STEP_DEG, ZoneIndex, with_union_membership, zone_edges
from hearthmap.session import materialize

# Edges are compared if they meet in a square cell of this many degrees (about 220 m).
CELL_DEG = 0.002


def dissolve_zones(flood_zones: DataFrame, idx: ZoneIndex, periods: list[int]) -> DataFrame:
    """Each scenario's parts merged into one region: its closed rings, one row per corner.

    Rings are numbered by ``ring_no`` and their corners by ``corner_no``, from 1.
    The region lies to the left of each ring, so outer rings run anticlockwise
    and holes (``is_hole``) clockwise. A point is inside the region if it is
    inside an odd number of its rings.
    """
    return _rings(outline(flood_zones, idx, periods), ["scenario", "period"])


def _rings(pieces: DataFrame, region: list[str]) -> DataFrame:
    """Directed pieces of closed outlines as numbered corners of their rings.

    At a corner, a piece goes on in the first piece to its left, across the
    region. A ring's length is unknown, so in each round every piece learns
    what lies twice as far ahead: the smallest piece number there and the steps
    to it. Once nobody learns of a smaller one, that number names the ring. This
    takes as many rounds as the logarithm of the longest ring.
    """
    ends = ["from_lon", "from_lat", "to_lon", "to_lat"]
    pieces = materialize(with_positions(pieces, [F.col(c) for c in [*region, *ends]], "piece", kind="bigint"))
    back = F.atan2(F.col("from_lat") - F.col("to_lat"), F.col("from_lon") - F.col("to_lon"))
    ahead = F.atan2(F.col("to_lat") - F.col("from_lat"), F.col("to_lon") - F.col("from_lon"))
    none = F.lit(None).cast("bigint")
    arriving = pieces.select(*region, F.col("to_lon").alias("x"), F.col("to_lat").alias("y"), back.alias("angle"), F.col("piece"), none.alias("leaves"))
    leaving = pieces.select(*region, F.col("from_lon").alias("x"), F.col("from_lat").alias("y"), ahead.alias("angle"), none.alias("piece"), F.col("piece").alias("leaves"))
    corner = Window.partitionBy(*region, "x", "y")
    around = corner.orderBy("angle", F.col("leaves").isNull())
    clockwise = F.coalesce(F.last("leaves", ignorenulls=True).over(around), F.max_by("leaves", F.when(F.col("leaves").isNotNull(), F.col("angle"))).over(corner))
    links = arriving.union(leaving).withColumn("next", clockwise).where("piece is not null")

    known = materialize(links.select("piece", "next", F.col("piece").alias("least"), F.lit(0).cast("bigint").alias("steps"), F.lit(1).cast("bigint").alias("reach")))
    while True:
        further = known.select(F.col("piece").alias("next"), F.col("next").alias("then"), F.col("least").alias("other"), F.col("steps").alias("more"))
        smaller = F.col("other") < F.col("least")
        known = materialize(
            known.join(further, "next").select(
                "piece",
                F.col("then").alias("next"),
                F.least("least", "other").alias("least"),
                F.when(smaller, F.col("reach") + F.col("more")).otherwise(F.col("steps")).alias("steps"),
                (F.col("reach") * 2).alias("reach"),
                smaller.alias("learned"),
            )
        )
        if known.where("learned").isEmpty():
            break
    placed = pieces.join(known.select("piece", "least", "steps"), "piece")
    # the sum over a ring is its area, which is negative for one that runs clockwise
    area = F.sum((F.col("from_lon") - F.col("to_lon")) * (F.col("from_lat") + F.col("to_lat")))
    rings = with_positions(placed.groupBy(*region, "least").agg(F.count("*").alias("corners"), (area < 0).alias("is_hole")), [F.col("least")], "ring_no", region)
    corner_no = F.when(F.col("steps") == 0, 1).otherwise(F.col("corners") - F.col("steps") + 1).cast("int")
    return placed.join(rings.drop(*region), "least").select(
        *region, "ring_no", "is_hole", corner_no.alias("corner_no"), F.col("from_lon").alias("lon"), F.col("from_lat").alias("lat")
    )


def outline(flood_zones: DataFrame, idx: ZoneIndex, periods: list[int]) -> DataFrame:
    """The merged outline of each scenario's parts, one row per straight piece, with the region to its left.

    Every edge is cut where edges of other parts cross, touch or leave it. A
    piece belongs to the outline if the region lies on exactly one side of it.
    Pieces are rows, so no region is ever gathered into one value. ``idx`` is
    the zone index of ``flood_zones``.
    """
    edges = zone_edges(flood_zones, ["scenario", "period"]).drop("part_no").distinct()
    pieces = _cut(edges, ["scenario", "period"])
    length = F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))
    for name, sign in (("left", 1), ("right", -1)):
        x = (F.col("ax") + F.col("bx")) / 2 - sign * STEP_DEG * (F.col("by") - F.col("ay")) / length
        y = (F.col("ay") + F.col("by")) / 2 + sign * STEP_DEG * (F.col("bx") - F.col("ax")) / length
        pieces = with_union_membership(pieces.withColumns({"_x": x, "_y": y}), idx, "_x", "_y", "period", periods, f"_{name}_")
    one_side = [(F.col("period") == k) & (F.col(f"_left_{k}") != F.col(f"_right_{k}")) for k in periods]
    on_left = F.greatest(*[(F.col("period") == k) & F.col(f"_left_{k}") for k in periods])
    ends = [
        F.round(F.when(on_left, F.col(start)).otherwise(F.col(end)), 9).alias(name)
        for start, end, name in (("ax", "bx", "from_lon"), ("ay", "by", "from_lat"), ("bx", "ax", "to_lon"), ("by", "ay", "to_lat"))
    ]
    return pieces.where(F.greatest(*one_side)).select("scenario", "period", *ends).distinct()


def _cut(edges: DataFrame, region: list[str]) -> DataFrame:
    """``edges`` cut at every point where another edge of the same region meets them."""
    ends = ["ax", "ay", "bx", "by"]

    def cells(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(F.floor(low / CELL_DEG), F.floor(high / CELL_DEG)))

    placed = edges.withColumn("cy", cells(F.col("ay"), F.col("by")))
    # within a row of cells an edge only reaches the columns between where it enters and leaves
    slope = F.coalesce(F.try_divide(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")), F.lit(0.0))
    enters = F.col("ax") + slope * (F.greatest("ay", F.col("cy") * CELL_DEG) - F.col("ay"))
    leaves = F.when(F.col("ay") == F.col("by"), F.col("bx")).otherwise(
        F.col("ax") + slope * (F.least("by", (F.col("cy") + 1) * CELL_DEG) - F.col("ay"))
    )
    spare = 10 * STEP_DEG
    placed = placed.withColumn("cx", cells(F.least(enters, leaves) - spare, F.greatest(enters, leaves) + spare))
    other = placed.select(*region, "cx", "cy", *[F.col(c).alias(f"o{c}") for c in ends])
    met = placed.join(other, [*region, "cx", "cy"])

    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    ox, oy = F.col("obx") - F.col("oax"), F.col("oby") - F.col("oay")
    gap_x, gap_y = F.col("oax") - F.col("ax"), F.col("oay") - F.col("ay")
    turn = dx * oy - dy * ox
    along, along_other = F.try_divide(gap_x * oy - gap_y * ox, turn), F.try_divide(gap_x * dy - gap_y * dx, turn)
    crossing = F.when(along_other.between(0, 1), along)

    def foot(x: Column, y: Column) -> Column:
        """Where an end of the other edge lies on this one."""
        off = F.abs(dx * (y - F.col("ay")) - dy * (x - F.col("ax"))) / F.hypot(dx, dy)
        return F.when(off <= STEP_DEG, (dx * (x - F.col("ax")) + dy * (y - F.col("ay"))) / (dx * dx + dy * dy))

    at = F.explode(F.array(crossing, foot(F.col("oax"), F.col("oay")), foot(F.col("obx"), F.col("oby"))))
    # an edge meets itself in its own cells, so each has its two ends among the cuts
    cuts = met.where("ax <> bx or ay <> by").select(*region, *ends, at.alias("at")).where("at between 0 and 1")
    cut = cuts.groupBy(*region, *ends).agg(F.array_sort(F.collect_set(F.round("at", 12))).alias("at"))
    starts, stops = F.slice("at", 1, F.size("at") - 1), F.slice("at", 2, F.size("at") - 1)
    spans = F.zip_with(starts, stops, lambda s, t: F.struct(s.alias("s"), t.alias("t")))
    pieces = cut.select(*region, *ends, F.explode(spans).alias("span"))

    def point(share: str) -> list[Column]:
        return [F.col("ax") + F.col(share) * dx, F.col("ay") + F.col(share) * dy]

    return pieces.select(*region, *[c.alias(n) for c, n in zip(point("span.s") + point("span.t"), ends, strict=True)]).where(
        F.hypot(dx, dy) > 10 * STEP_DEG
    )

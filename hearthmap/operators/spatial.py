"""Distributed spatial joins: point in zone and flood class.

Catalyst has no spatial index, so the joins are rewritten as equi-joins on
grid keys. Zones are cut into latitude bands. A ray cast east from a point only
meets edges whose latitude span holds the point, and those edges all lie in the
point's band, so each band row carries just the edges of each zone part that
cross it. A point finds its band with one equi-join and tests only those edges.
Bands can also be split into longitude cells (each cell keeps the band edges
reaching it from the west or inside it) when an index is too large to
broadcast, so the shuffle join has many keys instead of few.

Every lookup keeps the point row whole and adds columns, so enriching a
listing table costs no shuffle of the listings when the index is broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmap.session import materialize
from hearthmap.functions.geo import (
    on_segment,
    ring_edges,
    strictly_inside,
)

# Height of a latitude band, in degrees (about 220 m).
DEFAULT_BAND_DEG = 0.002
# Largest index, in estimated bytes, that is broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Bytes per stored edge in an index row, for the size estimate.
_EDGE_BYTES = 48
# Length of a step off an edge, in degrees (about 0.1 mm), to see what lies beside it.
STEP_DEG = 1e-9
# Directions are whole numbers of this fraction of a turn, so that those of one line are equal.
_FULL_TURN = 10_000_000


@dataclass
class ZoneIndex:
    """Band (and cell) rows of zone edges, ready for a point lookup."""

    table: DataFrame  # band, cell, cands: array<struct<key, minx, maxx, edges>>
    band_deg: float
    cell_deg: float | None
    broadcast: bool


def zone_edges(zones: DataFrame, key_cols: list[str]) -> DataFrame:
    """One row per polygon edge: key columns, part_no, ax, ay, bx, by."""
    parts = zones.select(*key_cols, F.posexplode("parts").alias("part_no", "rings"))
    rings = parts.select(*key_cols, "part_no", F.explode("rings").alias("ring"))
    return rings.select(*key_cols, "part_no", F.explode(ring_edges(F.col("ring"))).alias("e")).select(
        *key_cols, "part_no", "e.ax", "e.ay", "e.bx", "e.by"
    )


def build_zone_index(
    edges: DataFrame,
    key_cols: list[str],
    band_deg: float = DEFAULT_BAND_DEG,
    cell_deg: float | None = None,
) -> DataFrame:
    """Group edges by (band, cell) into candidate part lists."""
    edge = F.struct("ax", "ay", "bx", "by")
    per_part = _banded(edges, band_deg).groupBy(*key_cols, "part_no", "band").agg(
        F.min(F.least("ax", "bx")).alias("minx"),
        F.max(F.greatest("ax", "bx")).alias("maxx"),
        F.collect_list(edge).alias("edges"),
    )
    if cell_deg is None:
        per_cell = per_part.withColumn("cell", F.lit(0).cast("bigint"))
    else:
        lo = F.floor(F.col("minx") / cell_deg)
        hi = F.floor(F.col("maxx") / cell_deg)
        per_cell = per_part.withColumn("cell", F.explode(F.sequence(lo, hi))).withColumn(
            "edges",
            F.filter("edges", lambda e: F.floor(F.greatest(e["ax"], e["bx"]) / cell_deg) >= F.col("cell")),
        )
    cand = F.struct(F.struct(*key_cols).alias("key"), "part_no", "minx", "maxx", "edges")
    return per_cell.groupBy("band", "cell").agg(F.collect_list(cand).alias("cands"))


def _banded(edges: DataFrame, band_deg: float) -> DataFrame:
    """Each edge once for every band that it crosses."""
    return edges.withColumn("band", F.explode(F.sequence(F.floor(F.col("ay") / band_deg), F.floor(F.col("by") / band_deg))))


def _index_bytes(edges: DataFrame, key_cols: list[str], band_deg: float) -> int:
    """Size of the band index over ``edges``, from counts alone."""
    per_part = _banded(edges, band_deg).groupBy(*key_cols, "part_no", "band").agg(F.count("*").alias("n"))
    return (per_part.agg(F.sum(F.col("n") + 4)).first()[0] or 0) * _EDGE_BYTES


def zone_index(
    zones: DataFrame,
    key_cols: list[str],
    band_deg: float = DEFAULT_BAND_DEG,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> ZoneIndex:
    """Build the band index, broadcasting it only when its size allows.

    The size is counted before any edges are gathered. Beyond the limit the
    bands are split into longitude cells, so that no row holds a whole band and
    the shuffle join spreads over many keys; adaptive execution splits hot cells.
    """
    edges = materialize(zone_edges(zones, key_cols))
    small = _index_bytes(edges, key_cols, band_deg) <= broadcast_bytes
    cell_deg = None if small else band_deg * 4
    return ZoneIndex(materialize(build_zone_index(edges, key_cols, band_deg, cell_deg)), band_deg, cell_deg, small)


def _lookup(points: DataFrame, idx: ZoneIndex, lon: str, lat: str, out: str) -> DataFrame:
    band = F.floor(F.col(lat) / idx.band_deg)
    cell = F.lit(0).cast("bigint") if idx.cell_deg is None else F.floor(F.col(lon) / idx.cell_deg)
    keyed = points.withColumn("_band", band).withColumn("_cell", cell)
    table = idx.table.withColumnRenamed("band", "_band").withColumnRenamed("cell", "_cell").withColumnRenamed(
        "cands", out
    )
    if idx.broadcast:
        table = F.broadcast(table)
    return keyed.join(table, on=["_band", "_cell"], how="left").drop("_band", "_cell")


def _near(cands: Column, px: Column, py: Column) -> Column:
    return F.filter(F.coalesce(cands, F.array()), lambda c: (c["minx"] <= px) & (px <= c["maxx"]))


def with_zones_containing(points: DataFrame, idx: ZoneIndex, lon: str, lat: str, out: str) -> DataFrame:
    """Add ``out``: distinct keys of the zones that strictly contain the point.

    A NULL point gets an empty array.
    """
    looked = _lookup(points, idx, lon, lat, "_cands")
    px, py = F.col(lon), F.col(lat)
    hits = F.filter(_near(F.col("_cands"), px, py), lambda c: strictly_inside(c["edges"], px, py))
    keys = F.array_distinct(F.transform(hits, lambda c: c["key"]))
    return looked.withColumn(out, F.when(px.isNotNull() & py.isNotNull(), keys).otherwise(F.array())).drop(
        "_cands"
    )


def with_union_membership(
    points: DataFrame, idx: ZoneIndex, lon: str, lat: str, key_field: str, keys: list, out_prefix: str
) -> DataFrame:
    """Add one boolean column per region key: the point is inside the union of
    that region's parts.

    A point on the edge of a part is inside if the parts around it leave no gap.
    The edges that meet at the point cut its surroundings into sectors, and a
    step into each sector must end strictly inside some part.
    """
    looked = _lookup(points, idx, lon, lat, "_cands").withColumn("_cands", _near(F.col("_cands"), F.col(lon), F.col(lat)))
    px, py = F.col(lon), F.col(lat)

    def direction(x: Column, y: Column) -> Column:
        turns = F.round(F.atan2(y - py, x - px) / (2 * math.pi) * _FULL_TURN).cast("long")
        return F.when((x != px) | (y != py), F.pmod(turns, F.lit(_FULL_TURN)))

    def directions(part: Column) -> Column:
        met = F.filter(part["edges"], lambda e: on_segment(e, px, py))
        return F.flatten(F.transform(met, lambda e: F.array(direction(e["ax"], e["ay"]), direction(e["bx"], e["by"]))))

    def beside(rays: Column) -> Column:
        """The points to test: one in each sector, or the point itself if no edge meets it."""
        following = F.concat(F.slice(rays, 2, F.greatest(F.size(rays), F.lit(1))), F.array(F.get(rays, F.lit(0)) + _FULL_TURN))
        middles = F.zip_with(rays, following, lambda a, b: (a + b) * (math.pi / _FULL_TURN))
        steps = F.transform(middles, lambda m: F.struct((px + STEP_DEG * F.cos(m)).alias("x"), (py + STEP_DEG * F.sin(m)).alias("y")))
        return F.when(F.size(rays) > 0, steps).otherwise(F.array(F.struct(px.alias("x"), py.alias("y"))))

    def covered(parts: str, at: Column) -> Column:
        return F.exists(parts, lambda c: strictly_inside(c["edges"], at["x"], at["y"]))

    def of_region(k) -> Column:
        return F.filter("_cands", lambda c: c["key"][key_field] == F.lit(k))

    def rays(parts: str) -> Column:
        return F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.transform(parts, directions)))))

    def inside(n: int) -> Column:
        everywhere = F.forall(beside(F.col(f"_rays{n}")), lambda at: covered(f"_parts{n}", at))
        return F.coalesce(everywhere, F.lit(False)) & px.isNotNull() & py.isNotNull()

    numbered = list(enumerate(keys))
    looked = looked.withColumns({f"_parts{n}": of_region(k) for n, k in numbered})
    looked = looked.withColumns({f"_rays{n}": rays(f"_parts{n}") for n, _ in numbered})
    looked = looked.withColumns({f"{out_prefix}{k}": inside(n) for n, k in numbered})
    return looked.drop("_cands", *[f"{name}{n}" for n, _ in numbered for name in ("_parts", "_rays")])

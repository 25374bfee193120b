"""Geometry as column expressions: GeoJSON parsing, containment, distance.

Polygons are stored as ``array<array<array<array<double>>>>`` (part, ring,
vertex, ``[lon, lat]``), the shape GeoJSON itself uses, with a bounding box
beside them. All predicates are planar in degrees, like the geometry type the
listing layers were drawn in; distances are great-circle on a sphere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthmap.functions.parsing import whole_json

# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371008.7714

_POLYGON = "array<array<array<double>>>"
_MULTIPOLYGON = "array<array<array<array<double>>>>"


def geojson_parts(text: Column) -> Column:
    """GeoJSON Polygon or MultiPolygon text as (part, ring, vertex, xy) arrays.

    A Polygon becomes one part. Text that is not one of the two types, or whose
    coordinates do not parse, gives NULL.
    """
    head = F.from_json(whole_json(text), "struct<type:string,coordinates:string>")
    coords = head["coordinates"]
    parts = (
        F.when(head["type"] == "MultiPolygon", F.from_json(coords, _MULTIPOLYGON))
        .when(head["type"] == "Polygon", F.array(F.from_json(coords, _POLYGON)))
    )
    well_formed = (
        (F.size(parts) > 0)
        & F.forall(parts, lambda part: F.size(part) > 0)
        & F.forall(
            F.flatten(F.flatten(parts)),
            lambda v: (F.size(v) >= 2) & v[0].isNotNull() & v[1].isNotNull(),
        )
    )
    return F.when(F.coalesce(well_formed, F.lit(False)), parts)


def parts_bbox(parts: Column) -> list[Column]:
    """min_lon, max_lon, min_lat, max_lat over every vertex of ``parts``."""
    verts = F.flatten(F.flatten(parts))
    xs = F.transform(verts, lambda v: v[0])
    ys = F.transform(verts, lambda v: v[1])
    return [
        F.array_min(xs).alias("min_lon"),
        F.array_max(xs).alias("max_lon"),
        F.array_min(ys).alias("min_lat"),
        F.array_max(ys).alias("max_lat"),
    ]


def ring_edges(ring: Column) -> Column:
    """Edges of a ring as structs (ax, ay, bx, by), closing it if needed.

    Each edge is stored with its lower endpoint first (by latitude, then
    longitude), so every later test is independent of ring direction.
    """
    closed = F.when(
        F.size(ring) >= 1,
        F.when(F.element_at(ring, 1) == F.element_at(ring, -1), ring).otherwise(
            F.concat(ring, F.array(F.element_at(ring, 1)))
        ),
    )
    idx = F.when(F.size(closed) >= 2, F.sequence(F.lit(0), F.size(closed) - 2)).otherwise(
        F.array().cast("array<int>")
    )

    def edge(i: Column) -> Column:
        p, q = closed[i], closed[i + 1]
        swap = (p[1] > q[1]) | ((p[1] == q[1]) & (p[0] > q[0]))
        lo = F.when(swap, q).otherwise(p)
        hi = F.when(swap, p).otherwise(q)
        return F.struct(lo[0].alias("ax"), lo[1].alias("ay"), hi[0].alias("bx"), hi[1].alias("by"))

    return F.transform(idx, edge)


def on_segment(e: Column, px: Column, py: Column) -> Column:
    """The point lies on the closed segment ``e`` (exact collinearity)."""
    cross = (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])
    return (
        (cross == 0)
        & (px >= F.least(e["ax"], e["bx"]))
        & (px <= F.greatest(e["ax"], e["bx"]))
        & (py >= e["ay"])
        & (py <= e["by"])
    )


def crosses_east_ray(e: Column, px: Column, py: Column) -> Column:
    """The ray from the point towards +longitude crosses edge ``e``.

    Half-open in latitude, so a ray through a vertex counts once.
    """
    spans = (e["ay"] <= py) & (py < e["by"])
    x_at = e["ax"] + F.try_divide((py - e["ay"]) * (e["bx"] - e["ax"]), e["by"] - e["ay"])
    return spans & (px < x_at)


def strictly_inside(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd containment over all rings of one part; boundary is outside."""
    crossings = F.aggregate(
        edges, F.lit(0), lambda acc, e: acc + F.when(crosses_east_ray(e, px, py), 1).otherwise(0)
    )
    touching = F.exists(edges, lambda e: on_segment(e, px, py))
    return (crossings % 2 == 1) & ~touching


def sphere_distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres (haversine)."""
    r = math.pi / 180.0
    dlat = (lat2 - lat1) * r
    dlon = (lon2 - lon1) * r
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1 * r) * F.cos(lat2 * r) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))

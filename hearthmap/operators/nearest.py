"""The nearest store of every point, at any distance and anywhere on the globe.

Stores are sorted along a curve that keeps neighbours together and cut into
leaves of at most ``FAN_OUT`` stores. Every ``FAN_OUT`` leaves form a node of
the next level, and so on up to a single root, so no row ever holds more than
``FAN_OUT`` entries, however crowded a place is. Each node knows the box around
its stores.

A search starts at the root and follows only the boxes that may hold the
nearest store: those that begin no farther away than another box is sure to
have a store. Boxes lie in space, around points of the unit sphere, so neither
the poles nor the 180th meridian need a special case.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmap.functions.geo import sphere_distance_m
from hearthmap.operators.ranking import with_positions
from hearthmap.session import materialize

#: Stores of a leaf and children of a node, at most.
FAN_OUT = 32
#: Largest level, in stores or nodes, that is sent to every executor (about 10 MB).
BROADCAST_ENTRIES = 150_000
#: Spare distance on the unit sphere (about 6 micrometres), so that rounding loses no equally near store.
SPARE = 1e-12

_AXES = ("x", "y", "z")


@dataclass
class StoreIndex:
    levels: list[DataFrame]  # from the root (node, nodes) down to the leaves (node, stores)
    sizes: list[int]  # entries of each level


def store_index(stores: DataFrame, fan_out: int = FAN_OUT) -> StoreIndex:
    """The search tree over ``stores`` (``name``, ``latitude``, ``longitude``).

    Stores without a point are left out, and of those at one spot only the
    smallest name is kept, as no other can be an answer.
    """
    spots = (
        stores.where("latitude is not null and longitude is not null")
        .groupBy(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
        .agg(F.min("name").alias("name"))
    )
    placed = with_positions(spots, [_along_curve("lon", "lat"), F.col("lat"), F.col("lon")], "at", kind="bigint")
    entries = placed.select(
        (F.col("at") - 1).alias("at"),
        F.struct("lat", "lon", "name").alias("entry"),
        *[c.alias(f"{side}_{a}") for a, c in zip(_AXES, _on_sphere(F.col("lon"), F.col("lat")), strict=True) for side in ("low", "high")],
    )
    levels, sizes, held = [], [], "stores"
    size = entries.count()
    while True:
        level = materialize(
            entries.groupBy(F.floor(F.col("at") / fan_out).alias("node")).agg(
                F.collect_list("entry").alias(held),
                *[F.min(f"low_{a}").alias(f"low_{a}") for a in _AXES],
                *[F.max(f"high_{a}").alias(f"high_{a}") for a in _AXES],
            )
        )
        levels.insert(0, level.select("node", held))
        sizes.insert(0, size)
        if size <= fan_out:
            return StoreIndex(levels, sizes)
        size = -(-size // fan_out)
        box = [f"{side}_{a}" for side in ("low", "high") for a in _AXES]
        entries = level.select(F.col("node").alias("at"), F.struct("node", *box).alias("entry"), *box)
        held = "nodes"


def with_nearest_store(points: DataFrame, idx: StoreIndex, lon: str, lat: str, name_out: str, dist_out: str) -> DataFrame:
    """Add the nearest store's name and great-circle distance in metres.

    Equal distances go to the smaller name; a NULL point, or an index without
    stores, gives NULLs. Each spot is searched for once, however many rows lie
    there. ``points`` is read twice: once for its spots and once for its rows.
    """
    px, py = F.col("_lon"), F.col("_lat")
    spots = points.select(F.col(lon).alias("_lon"), F.col(lat).alias("_lat")).dropna().distinct()
    reached = spots.select("_lon", "_lat", F.lit(0).cast("bigint").alias("node"), F.lit(math.inf).alias("_bound"))
    for level, size in zip(idx.levels[:-1], idx.sizes[:-1], strict=True):
        at = _on_sphere(px, py)
        boxes = F.transform("nodes", lambda n: F.struct(n["node"].alias("node"), *_reach(n, at)))
        looked = reached.join(_sent(level, size), "node").select("_lon", "_lat", "_bound", boxes.alias("boxes"))
        bound = F.least("_bound", F.array_min(F.transform("boxes", lambda b: b["sure"])))
        looked = looked.withColumn("_bound", bound)
        near = F.filter("boxes", lambda b: b["begins"] <= F.col("_bound") + SPARE)
        reached = looked.select("_lon", "_lat", "_bound", F.explode(near).alias("b")).select("_lon", "_lat", "b.node", "_bound")
    measured = F.transform(
        "stores", lambda s: F.struct(sphere_distance_m(py, px, s["lat"], s["lon"]).alias("d"), s["name"].alias("name"))
    )
    found = (
        reached.join(_sent(idx.levels[-1], idx.sizes[-1]), "node")
        .select("_lon", "_lat", F.array_min(measured).alias("best"))
        .groupBy("_lon", "_lat")
        .agg(F.min("best").alias("best"))
        .select("_lon", "_lat", F.col("best.name").alias(name_out), F.col("best.d").alias(dist_out))
    )
    same_spot = (F.col(lon) == px) & (F.col(lat) == py)
    return points.drop(name_out, dist_out).join(found, same_spot, "left").drop("_lon", "_lat")


def _sent(level: DataFrame, size: int) -> DataFrame:
    return F.broadcast(level) if size <= BROADCAST_ENTRIES else level


def _on_sphere(lon: Column, lat: Column) -> list[Column]:
    """The point in space, on a sphere of radius 1."""
    around = F.cos(F.radians(lat))
    return [around * F.cos(F.radians(lon)), around * F.sin(F.radians(lon)), F.sin(F.radians(lat))]


def _reach(box: Column, at: list[Column]) -> list[Column]:
    """How far from the point ``at`` the box begins, and within which distance it is sure to have a store.

    Every face of the box touches a store. The one on the nearer face of an axis
    is at most as far away as that face's farthest corner.
    """
    zero = F.lit(0.0)
    low = [p - box[f"low_{a}"] for a, p in zip(_AXES, at, strict=True)]
    high = [box[f"high_{a}"] - p for a, p in zip(_AXES, at, strict=True)]
    outside = [F.greatest(-a, -b, zero) for a, b in zip(low, high, strict=True)]
    nearer = [F.least(F.abs(a), F.abs(b)) for a, b in zip(low, high, strict=True)]
    farther = [F.greatest(F.abs(a), F.abs(b)) for a, b in zip(low, high, strict=True)]

    def length(sides: list[Column]) -> Column:
        return F.sqrt(reduce(Column.__add__, [s * s for s in sides]))

    corners = [length([nearer[k] if k == axis else farther[k] for k in range(3)]) for axis in range(3)]
    return [length(outside).alias("begins"), F.least(*corners).alias("sure")]


def _along_curve(lon: str, lat: str) -> Column:
    """Place on a Z-shaped curve through the map: the bits of both coordinates in turn."""
    steps = 1 << 26
    cells = [F.floor((F.col(lon) + 180) / 360 * steps), F.floor((F.col(lat) + 90) / 180 * steps)]
    digits = [F.lpad(F.bin(F.greatest(F.lit(0), F.least(c, F.lit(steps - 1)))), 26, "0") for c in cells]
    return F.concat(*[F.substring(d, n + 1, 1) for n in range(26) for d in digits])

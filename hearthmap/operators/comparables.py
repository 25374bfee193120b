"""Prices of similar homes nearby.

Listings are compared with all others of their type within a radius. They are
filed under grid cells as large as the radius, so that all listings in reach lie
in the 3 x 3 cells around one. A row of cells is divided evenly around the globe,
which keeps the grid whole at 180 degrees. Crowded cells are dealt into parts,
each compared by another task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmap.functions.geo import EARTH_RADIUS_M, sphere_distance_m

#: Homes of a cell that are compared in one part, about.
PART_HOMES = 2000


def _columns_of(row: Column, radius_m: float) -> Column:
    """Cells in a row of the grid: each spans the radius at all latitudes that look into the row."""
    angle = radius_m / EARTH_RADIUS_M
    height = math.degrees(angle)
    # the latitude next to a pole, of the row and those beside it
    top = F.least(F.greatest(F.abs((row - 1) * height), F.abs((row + 2) * height)), F.lit(90.0))
    half_width = F.asin(F.least(F.lit(1.0), math.sin(min(angle, math.pi) / 2) / F.greatest(F.cos(F.radians(top)), F.lit(1e-12))))
    return F.greatest(F.lit(1), F.floor(math.pi / half_width)).cast("bigint")


def price_comparables(current: DataFrame, radius_m: float = 2000.0) -> DataFrame:
    """How each listing's price per square foot compares with similar homes nearby.

    ``comparables`` counts the other listings of the same type within
    ``radius_m`` that have a price per square foot; ``median_per_sqft`` is their
    exact median and ``price_ratio`` the listing's own price over it. Listings
    without a point, or at 0, 0 after a failed geocode, have no comparables and
    are none. ``current`` has one row for each ``mls_id``.
    """
    if radius_m <= 0:
        raise ValueError("the radius must be positive")
    per_sqft = F.when((F.col("price") > 0) & (F.col("sq_feet_in") > 0), F.col("price") / F.col("sq_feet_in"))
    homes = current.select("mls_id", "listing_type", "lat", "lon", per_sqft.alias("price_per_sqft"))
    placed = homes.where("listing_type is not null and lat is not null and lon is not null and not (lat = 0 and lon = 0)")

    # a little more than the radius, so that rounding never puts a home in reach one cell further
    reach = radius_m * (1 + 1e-9) + 1e-3
    row = F.floor(F.col("lat") / math.degrees(reach / EARTH_RADIUS_M))

    def column(count: Column) -> Column:
        return F.floor(F.pmod((F.col("lon") + 180) / 360, F.lit(1.0)) * count)

    cells = ["listing_type", "row", "column"]
    offered = placed.where("price_per_sqft is not null").withColumn("row", row).withColumn("column", column(_columns_of(F.col("row"), reach)))
    parts = offered.groupBy(*cells).agg(F.ceil(F.count("*") / PART_HOMES).alias("parts"))
    offered = offered.join(parts, cells).select(
        *cells, F.pmod(F.xxhash64("mls_id"), F.col("parts")).alias("part"), F.struct("mls_id", "lat", "lon", "price_per_sqft").alias("other")
    )
    around = placed.withColumn("row", F.explode(F.sequence(row - 1, row + 1))).withColumn("count", _columns_of(F.col("row"), reach))
    beside = F.transform(F.sequence(F.lit(-1), F.lit(1)), lambda d: F.pmod(column(F.col("count")) + d, F.col("count")))
    around = around.withColumn("column", F.explode(F.array_distinct(beside))).join(parts, cells)
    around = around.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))

    pairs = around.join(offered, [*cells, "part"]).where(F.col("mls_id") != F.col("other.mls_id"))
    near = pairs.where(sphere_distance_m(F.col("lat"), F.col("lon"), F.col("other.lat"), F.col("other.lon")) <= radius_m)
    found = near.groupBy("mls_id").agg(F.count("*").alias("comparables"), F.median("other.price_per_sqft").alias("median_per_sqft"))
    return homes.join(found, "mls_id", "left").select(
        "mls_id",
        "price_per_sqft",
        F.coalesce("comparables", F.lit(0)).cast("bigint").alias("comparables"),
        "median_per_sqft",
        (F.col("price_per_sqft") / F.col("median_per_sqft")).alias("price_ratio"),
    )

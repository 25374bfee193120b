"""Enrichment: commute flags and bands, nearest store and flood class.

:class:`Layers` holds the indexes built once from the location layers. A
listing table is enriched by lookups that add columns to each row, so the wide
table keeps exactly one row per listing and needs no join back on the listing id.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.operators import commute as C
from hearthmap.operators import nearest as N
from hearthmap.operators import spatial as SP
from hearthmap.sources import layers as L

FLOOD_PERIODS = [20, 100]
OUTSIDE_FLOOD = "Outside flood map"


@dataclass
class Layers:
    """Indexes over the loaded layers, each read and built on first use.

    The fields give the zone table, flood parts, store points and places.
    """

    read_zones: Callable[[], DataFrame]
    read_flood: Callable[[], DataFrame]
    read_stores: Callable[[], DataFrame]
    read_places: Callable[[], DataFrame]

    @cached_property
    def zones(self) -> SP.ZoneIndex:
        return zone_lookup(self.read_zones())

    @cached_property
    def flood(self) -> SP.ZoneIndex:
        return flood_lookup(self.read_flood())

    @cached_property
    def stores(self) -> N.StoreIndex:
        return N.store_index(self.read_stores())

    @cached_property
    def places(self) -> list[str]:
        return C.place_names(self.read_places())


def zone_lookup(zones: DataFrame) -> SP.ZoneIndex:
    return SP.zone_index(zones, L.ZONE_KEY)


def flood_lookup(flood: DataFrame) -> SP.ZoneIndex:
    return SP.zone_index(flood, ["period", "feature_no"])


def with_inside_zones(points: DataFrame, idx: SP.ZoneIndex, lon: str = "lon", lat: str = "lat") -> DataFrame:
    return SP.with_zones_containing(points, idx, lon, lat, "_inside")


def with_flood_risk(points: DataFrame, idx: SP.ZoneIndex, lon: str = "lon", lat: str = "lat") -> DataFrame:
    marked = SP.with_union_membership(points, idx, lon, lat, "period", FLOOD_PERIODS, "_flood_")
    risk = (
        F.when(F.col("_flood_20"), F.lit("1 in 20 flood risk"))
        .when(F.col("_flood_100"), F.lit("1 in 100 flood risk"))
        .otherwise(F.lit(OUTSIDE_FLOOD))
    )
    return marked.withColumn("flood_risk", risk).drop("_flood_20", "_flood_100")


def with_nearest_store(points: DataFrame, idx: N.StoreIndex, lon: str = "lon", lat: str = "lat") -> DataFrame:
    return N.with_nearest_store(points, idx, lon, lat, "grocery_store_name", "m_to_grocery")


def enrich(current: DataFrame, layers: Layers) -> DataFrame:
    """The wide table: every current row with flags, bands, store and flood class.

    ``current`` is read twice, so one that is costly to compute should be stored first.
    """
    cols = current.columns
    z = with_nearest_store(current, layers.stores)
    z = with_inside_zones(z, layers.zones)
    z = z.withColumn("flags", C.flags_map(F.col("_inside"), layers.places)).withColumn(
        "bands", C.bands_map(F.col("_inside"), layers.places)
    ).drop("_inside")
    z = with_flood_risk(z, layers.flood)
    return z.select(*cols, "flags", "bands", "grocery_store_name", "m_to_grocery", "flood_risk")

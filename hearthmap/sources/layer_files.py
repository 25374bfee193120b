"""Location layers from the files that other tools leave.

A folder holds ``places.json`` (an object from each place's name to its
coordinate, time and weekday), ``isochrones.json`` (an array of travel-time areas)
and one GeoJSON feature collection ``flood_1_in_PERIOD.json`` for each flood map.
Everything is read with an explicit schema; shapes stay text until the loaders of
:mod:`hearthmap.sources.layers` judge them, so a bad shape costs one row only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.sources import layers as L
from hearthmap.sources import versioned as V

PLACE = "struct<coordinate:array<double>,time:string,weekday:boolean>"


def read_places(spark: SparkSession, folder: str) -> DataFrame:
    """The places of ``places.json``, one row each."""
    text = spark.read.text(f"{folder}/places.json", wholetext=True)
    return text.select(F.explode(F.from_json("value", f"map<string,{PLACE}>")).alias("place_name", "place")).select("place_name", "place.*")


def read_isochrones(spark: SparkSession, folder: str) -> DataFrame:
    """The travel-time areas of ``isochrones.json``, shapes as JSON text."""
    schema = "place_name string, mode string, cutoff_time int, shape string"
    return spark.read.schema(schema).json(f"{folder}/isochrones.json", multiLine=True)


def read_flood_maps(spark: SparkSession, folder: str) -> DataFrame:
    """The features of all flood maps, numbered in the order of their files."""
    schema = "features array<struct<geometry:string,properties:string>>"
    maps = spark.read.schema(schema).json(f"{folder}/flood_1_in_*.json", multiLine=True)
    period = F.regexp_extract("_metadata.file_name", r"flood_1_in_([0-9]+)\.json$", 1).try_cast("int")
    return maps.select(period.alias("period"), F.posexplode("features").alias("feature_no", "feature")).select("period", "feature_no", "feature.*")


def load_layer_files(spark: SparkSession, folder: str, work_root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load the files in ``folder`` and replace the stored places, zones and flood maps.

    Returns the stored tables by layer, and the refused areas and features with
    their reasons, which are stored too.
    """
    zones, bad_zones = L.isochrone_zones_with_rejects(read_isochrones(spark, folder))
    flood, bad_flood = L.flood_zones_with_rejects(read_flood_maps(spark, folder))
    layers = {"places": L.places_load(read_places(spark, folder)), "zones": zones, "flood": flood}
    stored = {name: V.write_version(table, f"{work_root}/{name}") for name, table in layers.items()}
    return stored, V.write_version(bad_zones.unionByName(bad_flood), f"{work_root}/refused_layer_rows")


def loaded_rows(stored: dict[str, DataFrame]) -> DataFrame:
    """One row for each row loaded: its name, how much it is made of, and its bounds."""
    box = ["min_lon", "max_lon", "min_lat", "max_lat"]
    vertices = F.aggregate(F.flatten("parts"), F.lit(0).cast("bigint"), lambda n, ring: n + F.size(ring))
    shaped = [F.size("parts").alias("polygons"), vertices.alias("vertices"), *box]

    def row(layer: str, name: str, mode: Column, cutoff: Column, rest: list) -> DataFrame:
        return stored[layer].select(F.lit(layer).alias("layer"), F.col(name).alias("name"), mode.alias("commute_mode"), cutoff.alias("cutoff_time"), *rest)

    no_mode, no_number = F.lit(None).cast("string"), F.lit(None).cast("int")
    point = [F.col(c).alias(b) for c, b in zip(("longitude", "longitude", "latitude", "latitude"), box, strict=True)]
    places = row("places", "place_name", no_mode, no_number, [no_number.alias("polygons"), no_number.cast("bigint").alias("vertices"), *point])
    zones = row("zones", "place_name", F.col("commute_mode"), F.col("cutoff_time"), shaped)
    return places.unionByName(zones).unionByName(row("flood", "scenario", no_mode, no_number, shaped))

"""Location layers: travel-time areas, flood maps, store searches, places.

Each loader returns the validated layer and, where rows can be refused, the
refused rows with a reason, so bad input is visible instead of silently
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.functions.geo import geojson_parts, parts_bbox
from hearthmap.functions.parsing import whole_json

ZONE_KEY = ["place_name", "commute_mode", "cutoff_time"]
REJECT_COLUMNS = ["layer", "source_key", "reason"]


def _zone_candidates(isochrones: DataFrame) -> DataFrame:
    return isochrones.select(
        "place_name",
        F.col("mode").alias("commute_mode"),
        "cutoff_time",
        "shape",
        geojson_parts(F.col("shape")).alias("parts"),
    )


def isochrone_zones_with_rejects(isochrones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Travel-time areas as one polygon set per (place, mode, cutoff).

    Exact repeats count once; a key that still carries two different shapes is
    left out and reported, since choosing one would be a guess. One
    aggregation per key settles both, and only the kept shape is parsed again
    for the zone table.
    """
    cand = _zone_candidates(isochrones)
    key_text = F.concat_ws("|", "place_name", "commute_mode", F.col("cutoff_time").cast("string"))
    bad = cand.where(F.col("parts").isNull()).select(
        F.lit("zones").alias("layer"),
        key_text.alias("source_key"),
        F.when(F.col("shape").isNull(), "null_shape").otherwise("bad_shape").alias("reason"),
    )
    ok = cand.where(F.col("parts").isNotNull()).select(*ZONE_KEY, "shape")
    per_key = ok.groupBy(*ZONE_KEY).agg(F.countDistinct("shape").alias("variants"), F.min("shape").alias("shape"))
    conflicts = (
        ok.join(per_key.where(F.col("variants") > 1).select(*ZONE_KEY), ZONE_KEY, "left_semi")
        .dropDuplicates([*ZONE_KEY, "shape"])
        .select(F.lit("zones").alias("layer"), key_text.alias("source_key"), F.lit("conflicting_key").alias("reason"))
    )
    zones = (
        per_key.where(F.col("variants") == 1)
        .select(*ZONE_KEY, geojson_parts(F.col("shape")).alias("parts"))
        .select(*ZONE_KEY, "parts", *parts_bbox(F.col("parts")))
    )
    return zones, bad.unionByName(conflicts)


def isochrone_zones(isochrones: DataFrame) -> DataFrame:
    return isochrone_zones_with_rejects(isochrones)[0]


def select_zones(zones: DataFrame, keys: DataFrame) -> DataFrame:
    """Zones named by a selection table of (place_name, commute_mode, cutoff_time).

    A semi-join: repeated selection entries never repeat zones.
    """
    return zones.join(keys.select(*ZONE_KEY), on=ZONE_KEY, how="left_semi")


def flood_scenario_label(period: F.Column) -> F.Column:
    return F.format_string("1 in %d chance flood", period)


def flood_zones_with_rejects(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flood map parts labelled by scenario, one row per parseable feature.

    The 1-in-20 scenario is appended to the 1-in-100 one so both land in one
    table; parts stay separate so bounding boxes keep pruning work.
    """
    parsed = features.select(
        "period", "feature_no", "geometry", geojson_parts(F.col("geometry")).alias("parts")
    )
    good = parsed.where(F.col("parts").isNotNull())
    by_period = good.where(F.col("period") == 100).unionByName(good.where(F.col("period") != 100))
    zones = by_period.select(
        flood_scenario_label(F.col("period")).alias("scenario"),
        "period",
        "feature_no",
        "parts",
        *parts_bbox(F.col("parts")),
    )
    rejects = parsed.where(F.col("parts").isNull()).select(
        F.lit("flood").alias("layer"),
        F.concat_ws("|", F.col("period").cast("string"), F.col("feature_no").cast("string")).alias("source_key"),
        F.when(F.col("geometry").isNull(), "null_shape").otherwise("bad_shape").alias("reason"),
    )
    return zones, rejects


def flood_zones(features: DataFrame) -> DataFrame:
    return flood_zones_with_rejects(features)[0]


_SEARCH_BODY = (
    "struct<results:array<struct<name:string,"
    "geocodes:struct<main:struct<latitude:double,longitude:double>>>>>"
)


def store_points_with_rejects(search: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store points from place-search responses, repeats kept."""
    body = F.from_json(whole_json(F.col("body")), _SEARCH_BODY)
    parsed = search.select("tile_no", "body", body["results"].alias("results"))
    points = parsed.where(F.col("results").isNotNull()).select(
        "tile_no", F.posexplode("results").alias("result_no", "r")
    ).select(
        "tile_no",
        F.col("result_no").cast("int").alias("result_no"),
        F.col("r.name").alias("name"),
        F.col("r.geocodes.main.latitude").alias("latitude"),
        F.col("r.geocodes.main.longitude").alias("longitude"),
    )
    rejects = parsed.where(F.col("results").isNull()).select(
        F.lit("stores").alias("layer"),
        F.col("tile_no").cast("string").alias("source_key"),
        F.when(F.col("body").isNull(), "null_body").otherwise("bad_body").alias("reason"),
    )
    return points, rejects


def store_points(search: DataFrame) -> DataFrame:
    return store_points_with_rejects(search)[0]


def places_load(places: DataFrame) -> DataFrame:
    """Commute destinations as rows; the source writes [latitude, longitude]."""
    full = F.size("coordinate") >= 2
    return places.select(
        "place_name",
        F.when(full, F.col("coordinate")[0]).alias("latitude"),
        F.when(full, F.col("coordinate")[1]).alias("longitude"),
        F.col("time").alias("clock_time"),
        "weekday",
    )


def layer_rejects(isochrones: DataFrame, features: DataFrame, search: DataFrame) -> DataFrame:
    return (
        isochrone_zones_with_rejects(isochrones)[1]
        .unionByName(flood_zones_with_rejects(features)[1])
        .unionByName(store_points_with_rejects(search)[1])
    )


# DuckDB SQL stating the places as rows (the source writes latitude first).
PLACES_LOAD_SQL = """
SELECT place_name,
       CASE WHEN len(coordinate) >= 2 THEN coordinate[1] END AS latitude,
       CASE WHEN len(coordinate) >= 2 THEN coordinate[2] END AS longitude,
       "time" AS clock_time, weekday
FROM places
"""

# DuckDB SQL stating one store point per search result, repeats kept.
STORE_POINTS_SQL = """
WITH b AS (
  SELECT tile_no, body FROM store_search
  WHERE json_valid(body) AND json_type(json_extract(body, '$.results')) = 'ARRAY'
), e AS (
  SELECT tile_no, body, unnest(range(CAST(json_array_length(json_extract(body, '$.results')) AS BIGINT))) AS i FROM b
)
SELECT tile_no, CAST(i AS INTEGER) AS result_no,
       json_extract_string(body, '$.results[' || i || '].name') AS name,
       CAST(json_extract(body, '$.results[' || i || '].geocodes.main.latitude') AS DOUBLE) AS latitude,
       CAST(json_extract(body, '$.results[' || i || '].geocodes.main.longitude') AS DOUBLE) AS longitude
FROM e
"""

"""Operations over the location layers: search tiles, street clipping,
and travel-time requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.functions.geo import EARTH_RADIUS_M, geojson_parts
from hearthmap.functions.parsing import clock_ts, whole_json
from hearthmap.operators.commute import CUTOFFS, REQUEST_MODES

# Place searches cap each response at this many results.
SEARCH_RESULT_CAP = 50


def grid_tiles(spark: SparkSession, west: float, east: float, south: float, north: float, steps: int = 20) -> DataFrame:
    """(steps - 1)^2 equal tiles, numbered north to south, then east to west."""
    n = steps - 1
    dlat = (north - south) / n
    dlon = (east - west) / n
    rows = spark.range(0, n * n).select(
        F.col("id").cast("int").alias("tile_no"),
        (F.col("id") / n).cast("int").alias("row_no"),
        (F.col("id") % n).cast("int").alias("col_no"),
    )
    return rows.select(
        "tile_no",
        "row_no",
        "col_no",
        (F.lit(north) - F.col("row_no") * F.lit(dlat)).alias("north"),
        (F.lit(north) - (F.col("row_no") + 1) * F.lit(dlat)).alias("south"),
        (F.lit(east) - F.col("col_no") * F.lit(dlon)).alias("east"),
        (F.lit(east) - (F.col("col_no") + 1) * F.lit(dlon)).alias("west"),
    )


def assign_tiles(points: DataFrame, lon: str, lat: str, west: float, east: float, south: float, north: float, steps: int = 20) -> DataFrame:
    """Add ``tile_no`` of the grid tile holding each point (NULL outside the box).

    Tiles are numbered as in :func:`grid_tiles`; a point on an inner edge
    belongs to the tile south or west of it.
    """
    n = steps - 1

    def place(top: float, size: float, at: Column) -> Column:
        guess = F.floor((F.lit(top) - at) / F.lit(size))
        # division may round across an edge, so compare with the edges as the tiles state them
        guess = guess + F.when(at <= F.lit(top) - (guess + 1) * F.lit(size), 1).when(at > F.lit(top) - guess * F.lit(size), -1).otherwise(0)
        return F.greatest(F.lit(0), F.least(guess, F.lit(n - 1)))

    row = place(north, (north - south) / n, F.col(lat))
    col = place(east, (east - west) / n, F.col(lon))
    inside = F.col(lon).between(west, east) & F.col(lat).between(south, north)
    return points.withColumn("tile_no", F.when(inside, (row * n + col).cast("int")))


def store_grid_tiles(
    spark: SparkSession, search: DataFrame, west: float, east: float, south: float, north: float, steps: int = 20
) -> DataFrame:
    """Grid tiles with ``searched``: a stored search exists for the tile."""
    tiles = grid_tiles(spark, west, east, south, north, steps)
    done = search.select("tile_no").distinct().withColumn("searched", F.lit(True))
    return tiles.join(done, "tile_no", "left").withColumn("searched", F.coalesce("searched", F.lit(False)))


def saturated_tiles(search: DataFrame) -> DataFrame:
    """Largest result count per tile; tiles at the cap may have lost results."""
    results = F.from_json(whole_json(F.col("body")), "struct<results:array<string>>")["results"]
    n = F.coalesce(F.size(results), F.lit(0))
    n = F.when(n < 0, F.lit(0)).otherwise(n)
    return (
        search.groupBy("tile_no")
        .agg(F.max(n).cast("int").alias("n_results"))
        .withColumn("saturated", F.col("n_results") >= SEARCH_RESULT_CAP)
    )


def store_density_by_tile(
    search: DataFrame, stores: DataFrame, west: float, east: float, south: float, north: float, steps: int = 20
) -> DataFrame:
    """Different stores located in each search tile, per square kilometre.

    ``stores`` are the store points with the tile whose search returned them.
    ``unlisted`` counts a tile's stores that only other tiles' searches
    returned: they show what the cap on results hides. A tile that was never
    searched has no results and is not saturated.
    """
    box = (west, east, south, north, steps)
    known = stores.where("latitude is not null and longitude is not null").withColumnRenamed("tile_no", "searched_tile")
    located = assign_tiles(known, "longitude", "latitude", *box).where("tile_no is not null")
    per_store = located.groupBy("tile_no", "name", "latitude", "longitude").agg(
        F.max(F.col("searched_tile").eqNullSafe(F.col("tile_no"))).alias("listed")
    )
    per_tile = per_store.groupBy("tile_no").agg(F.count("*").alias("stores"), F.count_if(~F.col("listed")).alias("unlisted"))
    height = F.sin(F.radians("north")) - F.sin(F.radians("south"))
    area = F.lit((EARTH_RADIUS_M / 1000) ** 2) * height * F.radians(F.col("east") - F.col("west"))
    return (
        grid_tiles(search.sparkSession, *box)
        .withColumn("area_km2", area)
        .join(per_tile, "tile_no", "left")
        .join(saturated_tiles(search), "tile_no", "left")
        .na.fill({"stores": 0, "unlisted": 0, "n_results": 0, "saturated": False})
        .select("tile_no", "area_km2", "stores", (F.col("stores") / F.col("area_km2")).alias("stores_per_km2"), "unlisted", "n_results", "saturated")
    )


def clip_complete_ways(nodes: DataFrame, ways: DataFrame, west: float, east: float, south: float, north: float) -> DataFrame:
    """Ways with a node inside the box, each with all its nodes in order.

    The box filter runs on the node table (pushed to its scan); inside nodes
    meet way positions in a semi-join on node id, which picks the kept ways;
    kept positions then take coordinates from a left join, so node ids
    absent from the node table keep NULL coordinates.
    """
    inside = nodes.where(F.col("lon").between(west, east) & F.col("lat").between(south, north)).select("node_id")
    positions = ways.select("way_id", F.posexplode("node_ids").alias("seq", "node_id"))
    kept_ways = positions.join(inside, "node_id", "left_semi").select("way_id").distinct()
    kept = positions.join(kept_ways, "way_id", "left_semi")
    return kept.join(nodes, "node_id", "left").select(
        "way_id", F.col("seq").cast("int").alias("seq"), "node_id", "lon", "lat"
    )


def travel_requests(places: DataFrame, run_date: dt.date, tz: str, modes: list[str] | None = None) -> DataFrame:
    """Travel-time areas to request: place x mode x cutoff, with departure time.

    Departure is a week after the run, moved to the next Monday when a
    weekday trip falls on a weekend, or to the next Saturday when a weekend
    trip falls on a weekday, at the place's clock time in ``tz``. Without a
    weekday flag the date is not moved and no departure time is given.
    """
    base = F.date_add(F.lit(run_date), 7)
    dow = F.dayofweek(base)  # 1 = Sunday .. 7 = Saturday
    weekend = dow.isin(1, 7)
    depart = (
        F.when(F.col("weekday") & weekend, F.next_day(base, "Mon"))
        .when(~F.col("weekday") & ~weekend, F.next_day(base, "Sat"))
        .otherwise(base)
    )
    clock = F.upper(F.regexp_replace(F.col("time"), r"\s+", ""))
    local_ntz = clock_ts(F.col("depart_date").cast("string"), clock)
    modes = F.array(*[F.lit(m) for m in (REQUEST_MODES if modes is None else modes)]).cast("array<string>")
    cutoffs = F.array(*[F.lit(c) for c in CUTOFFS])
    out = (
        places.select("place_name", "time", "weekday")
        .withColumn("mode", F.explode(modes))
        .withColumn("cutoff_time", F.explode(cutoffs))
        .withColumn("depart_date", depart)
        .withColumn("depart_local", F.when(F.col("weekday").isNotNull(), local_ntz))
    )
    return out.select(
        "place_name",
        "mode",
        "cutoff_time",
        (F.col("cutoff_time") * 60).cast("int").alias("budget_seconds"),
        "depart_date",
        "depart_local",
        F.convert_timezone(F.lit(tz), F.lit("UTC"), F.col("depart_local")).alias("depart_utc"),
    )


def travel_area_gaps(places: DataFrame, isochrones: DataFrame, run_date: dt.date, tz: str, modes: list[str]) -> DataFrame:
    """The travel-time areas to request that are not stored in usable form, and why.

    An area is usable if all its readable shapes are the same. ``reason`` is
    ``absent`` without a stored row, ``bad_shape`` if no row has a readable
    shape, else ``conflicting_key``.
    """
    readable = F.when(geojson_parts(F.col("shape")).isNotNull(), F.col("shape"))
    stored = isochrones.groupBy("place_name", "mode", "cutoff_time").agg(F.countDistinct(readable).alias("shapes"))
    wanted = travel_requests(places, run_date, tz, modes)
    reason = F.when(F.col("shapes").isNull(), "absent").when(F.col("shapes") == 0, "bad_shape").otherwise("conflicting_key")
    return (
        wanted.join(stored, ["place_name", "mode", "cutoff_time"], "left")
        .where("shapes is null or shapes <> 1")
        .withColumn("reason", reason)
        .select("place_name", "mode", "cutoff_time", "reason", "budget_seconds", "depart_date", "depart_local", "depart_utc")
    )


# DuckDB SQL stating the default 19 x 19 search tiles over the city box.
STORE_GRID_TILES_SQL = """
WITH t AS (SELECT n, n // 19 AS i, n % 19 AS j FROM range(361) r(n))
SELECT CAST(n AS INTEGER) AS tile_no, CAST(i AS INTEGER) AS row_no, CAST(j AS INTEGER) AS col_no,
       CAST(44.43 AS DOUBLE) - i * ((CAST(44.43 AS DOUBLE) - CAST(44.11 AS DOUBLE)) / 19) AS north,
       CAST(44.43 AS DOUBLE) - (i + 1) * ((CAST(44.43 AS DOUBLE) - CAST(44.11 AS DOUBLE)) / 19) AS south,
       CAST(-96.96 AS DOUBLE) - j * ((CAST(-96.96 AS DOUBLE) - CAST(-97.42 AS DOUBLE)) / 19) AS east,
       CAST(-96.96 AS DOUBLE) - (j + 1) * ((CAST(-96.96 AS DOUBLE) - CAST(-97.42 AS DOUBLE)) / 19) AS west,
       n IN (SELECT tile_no FROM store_search) AS searched
FROM t
"""

# DuckDB SQL stating the largest result count per tile and the cap flag.
SATURATED_TILES_SQL = """
SELECT tile_no, CAST(max(n) AS INTEGER) AS n_results, max(n) >= 50 AS saturated
FROM (
  SELECT tile_no,
         CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.results')) = 'ARRAY'
              THEN json_array_length(json_extract(body, '$.results')) ELSE 0 END AS n
  FROM store_search
)
GROUP BY tile_no
"""

# DuckDB SQL stating the ways clipped to the city box, with all their nodes.
CLIP_COMPLETE_WAYS_SQL = """
WITH pos AS (
  SELECT way_id, CAST(generate_subscripts(node_ids, 1) - 1 AS INTEGER) AS seq, unnest(node_ids) AS node_id
  FROM street_ways
), inside AS (
  SELECT node_id FROM street_nodes
  WHERE lon BETWEEN -97.42 AND -96.96 AND lat BETWEEN 44.11 AND 44.43
), kept AS (
  SELECT DISTINCT way_id FROM pos WHERE node_id IN (SELECT node_id FROM inside)
)
SELECT p.way_id, p.seq, p.node_id, n.lon, n.lat
FROM pos p JOIN kept k ON p.way_id = k.way_id LEFT JOIN street_nodes n ON p.node_id = n.node_id
"""

"""Current tables: one load day's listings, one row per id, with points.

A day's snapshot can hold several distinct rows for one id (a listing seen
on two pages at different prices). Exactly one is kept, chosen
deterministically as the smallest row by value, and the others are
quarantined. The choice is a single hash aggregate on the id, so partial
aggregation runs map-side and the shuffle carries one row per id and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALE_CURRENT_COLUMNS = [
    "mls_id",
    "mls_number",
    "price",
    "listing_description",
    "sq_feet_in",
    "stories",
    "bedrooms",
    "bedrooms_above",
    "bedrooms_below",
    "bathrooms",
    "parking_spaces",
    "listing_type",
    "property_type",
    "ownership_type",
    "parking",
    "listing_address",
    "postal_code",
    "lot_size",
    "amenities",
    "link",
    "price_change_dt",
    "mls_insert_dt",
    "scrape_dt",
    "lon",
    "lat",
]

RENTAL_CURRENT_COLUMNS = [
    "rfaster_id",
    "price",
    "listing_description",
    "sq_feet_in",
    "avdate",
    "link",
    "rented",
    "smoking",
    "lease_term",
    "garage_size",
    "bedrooms",
    "den",
    "bathrooms",
    "cats",
    "dogs",
    "electricity",
    "water",
    "heat",
    "internet",
    "cable",
    "util_check_listing",
    "scrape_dt",
    "first_seen_dt",
    "lon",
    "lat",
]


def latest_day(df: DataFrame, col: str):
    """The largest value of a date column (one small aggregate)."""
    return df.select(F.max(col).alias("d")).first()["d"]


def one_row_per_id(day_rows: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Keep one row per id; return (kept rows, quarantined extra rows)."""
    others = [c for c in day_rows.columns if c != id_col]
    row = F.struct(*others)
    picked = day_rows.groupBy(id_col).agg(F.min(row).alias("_keep"), F.count(F.lit(1)).alias("_n"))
    kept = picked.select(id_col, "_keep.*")
    repeated = picked.where(F.col("_n") > 1).select(id_col, "_keep")
    extra = (
        day_rows.join(repeated, on=id_col, how="inner")
        .where(~row.eqNullSafe(F.col("_keep")))
        .drop("_keep")
        .withColumn("reason", F.lit("repeated_id"))
    )
    return kept, extra


def one_row_per_id_per_day(rows: DataFrame, id_col: str, day_col: str) -> tuple[DataFrame, DataFrame]:
    """:func:`one_row_per_id` for several days at once: one row per (id, day)."""
    others = [c for c in rows.columns if c not in (id_col, day_col)]
    row = F.struct(*others)
    picked = rows.groupBy(id_col, day_col).agg(F.min(row).alias("_keep"), F.count(F.lit(1)).alias("_n"))
    kept = picked.select(id_col, day_col, "_keep.*").select(*rows.columns)
    repeated = picked.where(F.col("_n") > 1).select(id_col, day_col, "_keep")
    extra = (
        rows.join(repeated, on=[id_col, day_col], how="inner")
        .where(~row.eqNullSafe(F.col("_keep")))
        .drop("_keep")
        .withColumn("reason", F.lit("repeated_id"))
    )
    return kept, extra


def carry_first_seen_over_loads(kept: DataFrame, previous: DataFrame | None, loads: list) -> DataFrame:
    """First-seen dates for rows of consecutive ``loads`` (in order), carried
    from ``previous``, the current table of the load just before them.

    The previous table is load 0; a unit's run of consecutive loads that
    reaches back to load 0 keeps the carried date, any other run starts at
    its first load. ``loads`` is a short list of days, numbered in place.
    """
    order = F.array(*[F.lit(d) for d in loads])
    cur = kept.withColumn("_load", F.array_position(order, F.col("scrape_dt")).cast("int")).withColumn(
        "_seed", F.lit(None).cast("date")
    )
    marks = cur.select("rfaster_id", "_load", "_seed")
    if previous is not None:
        marks = marks.unionByName(
            previous.select("rfaster_id", F.lit(0).alias("_load"), F.col("first_seen_dt").alias("_seed"))
        )
    by_unit = Window.partitionBy("rfaster_id").orderBy("_load")
    runs = marks.withColumn("_run", F.col("_load") - F.row_number().over(by_unit))
    in_run = Window.partitionBy("rfaster_id", "_run")
    runs = runs.withColumn("_carried", F.max("_seed").over(in_run)).withColumn(
        "_start", F.min("_load").over(in_run)
    ).where(F.col("_load") > 0)
    start_day = F.get(order, F.col("_start") - 1)
    dated = runs.select(
        "rfaster_id",
        "_load",
        F.when(F.col("_start") == 0, F.col("_carried")).otherwise(start_day).alias("_first"),
    )
    return (
        cur.join(dated, ["rfaster_id", "_load"], "left")
        .withColumn("first_seen_dt", F.col("_first"))
        .drop("_load", "_seed", "_first")
    )


def assert_unique(df: DataFrame, key: str) -> None:
    """Raise when ``key`` repeats in ``df`` (one small aggregate job)."""
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{key} {dup[0][key]!r} occurs {dup[0]['n']} times; refusing to publish")


def point_columns(lon: Column, lat: Column) -> list[Column]:
    both = lon.isNotNull() & lat.isNotNull()
    return [F.when(both, lon).alias("lon"), F.when(both, lat).alias("lat")]


def sale_conform(kept: DataFrame) -> DataFrame:
    return kept.select(
        *[
            F.round("stories").cast("int").alias("stories")
            if c == "stories"
            else F.round("bathrooms").cast("int").alias("bathrooms")
            if c == "bathrooms"
            else F.col(c)
            for c in SALE_CURRENT_COLUMNS
            if c not in ("lon", "lat")
        ],
        *point_columns(F.col("longitude"), F.col("latitude")),
    )


def sale_current(snapshots: DataFrame, load_day) -> tuple[DataFrame, DataFrame]:
    """Conformed current for-sale table for ``load_day`` and its quarantine."""
    day = snapshots.where(F.col("scrape_dt") == F.lit(load_day))
    kept, extra = one_row_per_id(day, "mls_id")
    return sale_conform(kept), extra


def first_seen_history(snapshots: DataFrame) -> DataFrame:
    """First-seen date per (unit, load) when loads are applied in order.

    Loads are the distinct snapshot days. A unit's first-seen date is the
    first load of its unbroken run of loads; a load without the unit breaks
    the run, a day without any load does not. Gaps and islands: number the
    loads, subtract a per-unit row number, and the difference is constant
    along a run. The load numbering is a tiny table (one row per day) that
    is broadcast; the windows share one shuffle on the unit id.
    """
    presence = snapshots.select("rfaster_id", "scrape_dt").distinct()
    loads = snapshots.select("scrape_dt").distinct()
    numbered = loads.withColumn("load_no", F.row_number().over(Window.orderBy("scrape_dt")))
    p = presence.join(F.broadcast(numbered), on="scrape_dt")
    by_unit = Window.partitionBy("rfaster_id").orderBy("load_no")
    p = p.withColumn("run", F.col("load_no") - F.row_number().over(by_unit))
    run = Window.partitionBy("rfaster_id", "run")
    return p.select(
        "rfaster_id", "scrape_dt", F.min("scrape_dt").over(run).alias("first_seen_dt"), "load_no"
    )


def first_seen_resets(history: DataFrame) -> DataFrame:
    """Units whose first-seen date restarted after missing one or more loads."""
    by_unit = Window.partitionBy("rfaster_id").orderBy("load_no")
    h = history.withColumn("prev_day", F.lag("scrape_dt").over(by_unit)).withColumn(
        "prev_no", F.lag("load_no").over(by_unit)
    )
    return h.where((F.col("first_seen_dt") == F.col("scrape_dt")) & F.col("prev_day").isNotNull()).select(
        "rfaster_id",
        "scrape_dt",
        F.col("prev_day").alias("previous_load"),
        (F.col("load_no") - F.col("prev_no") - 1).cast("bigint").alias("missed_loads"),
    )


def carry_first_seen(today: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Carry first-seen dates from the previous load's current table.

    A unit present in the previous load keeps its first-seen date; any other
    unit starts today. ``previous`` must be the current table of the load just
    before today's.
    """
    if previous is None:
        return today
    prev = previous.select("rfaster_id", F.col("first_seen_dt").alias("_prev_first"))
    return today.join(prev, on="rfaster_id", how="left").withColumn(
        "first_seen_dt", F.least(F.col("_prev_first"), F.col("first_seen_dt"))
    ).drop("_prev_first")


def rental_conform(kept: DataFrame) -> DataFrame:
    return kept.select(
        "rfaster_id",
        "price",
        F.col("title").alias("listing_description"),
        F.col("sq_feet").cast("double").alias("sq_feet_in"),
        "avdate",
        "link",
        "rented",
        "smoking",
        "lease_term",
        "garage_size",
        "bedrooms",
        "den",
        F.bround("baths").cast("int").alias("bathrooms"),
        "cats",
        "dogs",
        "electricity",
        "water",
        "heat",
        "internet",
        "cable",
        "util_check_listing",
        "scrape_dt",
        "first_seen_dt",
        *point_columns(F.col("longitude"), F.col("latitude")),
    )


def rental_current(snapshots: DataFrame, load_day, history: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Current rental table for ``load_day`` with first-seen dates, and its quarantine.

    With ``history`` (from :func:`first_seen_history` over snapshots up to
    the load day) first-seen comes from it; without, it is the load day.
    """
    day = snapshots.where(F.col("scrape_dt") == F.lit(load_day))
    kept, extra = one_row_per_id(day, "rfaster_id")
    if history is not None:
        fs = history.where(F.col("scrape_dt") == F.lit(load_day)).select(
            "rfaster_id", F.col("first_seen_dt").alias("_fs")
        )
        kept = kept.join(fs, on="rfaster_id", how="left").withColumn(
            "first_seen_dt", F.coalesce("_fs", "first_seen_dt")
        ).drop("_fs")
    return rental_conform(kept), extra


# DuckDB SQL stating first-seen dates without numbering runs: a unit's
# first-seen date on a load is its earliest presence after the latest earlier
# load that lacked it.
FIRST_SEEN_HISTORY_SQL = r"""
WITH kept AS (
  SELECT * FROM rental_feed
  WHERE coalesce("type" NOT IN ('Office Space', 'Parking Spot', 'Storage', 'Shared'), true)
    AND avdate IS DISTINCT FROM 'No Vacancy'
), valid AS (
  SELECT *, regexp_extract(link, '([^/]*)$', 1) AS seg FROM kept
  WHERE id IS NOT NULL AND link IS NOT NULL
    AND regexp_full_match(regexp_extract(link, '([^/]*)$', 1), '[0-9_]*')
    AND length(regexp_extract(link, '([^/]*)$', 1)) - length(replace(regexp_extract(link, '([^/]*)$', 1), '_', '')) <= 1
    AND (price IS NULL OR regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (baths IS NULL OR baths = 'none' OR regexp_full_match(baths, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (bedrooms IS NULL OR regexp_full_match(
         CASE WHEN replace(bedrooms, ' + Den', '') IN ('bachelor', 'none') THEN '0' ELSE replace(bedrooms, ' + Den', '') END,
         '[+-]?[0-9]+'))
    AND (longitude IS NULL OR regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (latitude IS NULL OR regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
), p AS (
  SELECT DISTINCT
    CASE WHEN length(seg) - length(replace(seg, '_', '')) = 1 THEN seg ELSE CAST(id AS VARCHAR) || '_0' END AS rfaster_id,
    scrape_day AS scrape_dt
  FROM valid
), loads AS (SELECT DISTINCT scrape_dt FROM p),
gaps AS (
  SELECT p.rfaster_id, p.scrape_dt,
         (SELECT max(l.scrape_dt) FROM loads l
           WHERE l.scrape_dt < p.scrape_dt
             AND NOT EXISTS (SELECT 1 FROM p q WHERE q.rfaster_id = p.rfaster_id AND q.scrape_dt = l.scrape_dt)) AS last_gap
  FROM p
)
SELECT g.rfaster_id, g.scrape_dt,
       (SELECT min(q.scrape_dt) FROM p q
         WHERE q.rfaster_id = g.rfaster_id AND q.scrape_dt <= g.scrape_dt
           AND (g.last_gap IS NULL OR q.scrape_dt > g.last_gap)) AS first_seen_dt
FROM gaps g
"""

"""Operational reports over the feeds, snapshots and features.

All are single aggregations keyed by day, page, id, zone or store; partial
aggregation runs map-side, so each shuffle carries one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmap.functions import parsing as P
from hearthmap.operators.rental_clean import RENTAL_DAILY_SNAPSHOTS_SQL
from hearthmap.operators.sale_clean import SALE_DAILY_SNAPSHOTS_SQL, SALE_REJECTS_SQL, VACANT_LAND


def scrape_days(sale_feed: DataFrame, rental_feed: DataFrame) -> DataFrame:
    """Per feed and scrape day: distinct pages and records (repeats included)."""
    sale = sale_feed.groupBy("scrape_day").agg(
        F.countDistinct("page_key").alias("pages"), F.count(F.lit(1)).alias("records")
    ).select(F.lit("sale").alias("feed"), "scrape_day", "pages", "records")
    rental = rental_feed.groupBy("scrape_day").agg(
        F.countDistinct("page_no").alias("pages"), F.count(F.lit(1)).alias("records")
    ).select(F.lit("rental").alias("feed"), "scrape_day", "pages", "records")
    return sale.unionByName(rental)


def page_price_ceiling(sale_feed: DataFrame) -> DataFrame:
    """Highest parseable price per landed page and the next page's floor.

    The floor is the ceiling rounded half-to-even, minus one: the next
    request asks for prices up to just below the current page's top.
    """
    price = P.to_double(F.col("Property.PriceUnformattedValue"))
    g = sale_feed.groupBy("scrape_day", "page_key").agg(
        F.count(F.lit(1)).alias("records"), F.max(price).alias("ceiling")
    )
    return g.withColumn("next_floor", (F.bround("ceiling", 0) - 1).cast("bigint"))


def listing_lifetimes(snapshots: DataFrame, feed: str, id_col: str) -> DataFrame:
    """When each listing of a feed came and went, and its first and last price.

    Loads are the distinct days of ``snapshots``. A listing's price on a day is
    the lowest of its rows that day. Days are settled first, so a listing with
    many repeated rows is reduced before it is shuffled.
    """
    days = snapshots.groupBy(F.col(id_col).cast("string").alias("listing_id"), "scrape_dt").agg(F.min("price").cast("double").alias("price"))
    priced = F.when(F.col("price").isNotNull(), F.col("scrape_dt"))
    lives = days.groupBy("listing_id").agg(
        F.min("scrape_dt").alias("first_day"),
        F.max("scrape_dt").alias("last_day"),
        F.count("*").alias("days_seen"),
        F.min_by("price", priced).alias("first_price"),
        F.max_by("price", priced).alias("last_price"),
    )
    # one row per day, so a window over all of them is small
    loads = snapshots.select("scrape_dt").distinct().select(
        "scrape_dt",
        F.row_number().over(Window.orderBy("scrape_dt")).alias("no"),
        F.max("scrape_dt").over(Window.partitionBy()).alias("latest"),
    )
    first = loads.select(F.col("scrape_dt").alias("first_day"), F.col("no").alias("first_no"))
    last = loads.select(F.col("scrape_dt").alias("last_day"), F.col("no").alias("last_no"), "latest")
    return lives.join(first, "first_day").join(last, "last_day").select(
        F.lit(feed).alias("feed"),
        "listing_id",
        "first_day",
        "last_day",
        "days_seen",
        (F.col("last_no") - F.col("first_no") + 1 - F.col("days_seen")).alias("missed_loads"),
        (F.col("last_day") < F.col("latest")).alias("gone"),
        "first_price",
        "last_price",
    )


def late_pages(sale_feed: DataFrame, rental_feed: DataFrame, run_time: str) -> DataFrame:
    """Pages with rows landed after their day's scheduled cleaning run.

    ``run_time`` is a time of day such as ``"02:00:00"``.
    """

    def late(feed: DataFrame, name: str, page) -> DataFrame:
        instant = F.to_timestamp_ntz(F.concat(F.col("scrape_day").cast("string"), F.lit(" " + run_time)))
        return (
            feed.where(F.col("landed_at") > instant)
            .groupBy("scrape_day", page.alias("page"))
            .agg(F.count(F.lit(1)).alias("late_rows"), F.min("landed_at").alias("first_late"))
            .select(F.lit(name).alias("feed"), "scrape_day", "page", "late_rows", "first_late")
        )

    return late(sale_feed, "sale", F.col("page_key")).unionByName(
        late(rental_feed, "rental", F.col("page_no").cast("string"))
    )


def repeated_listing_ids(sale_snapshots: DataFrame, rental_snapshots: DataFrame) -> DataFrame:
    """Ids with two or more cleaned rows on a day, and how many distinct rows."""

    def repeated(snap: DataFrame, feed: str, id_col: str) -> DataFrame:
        row = F.struct(*[c for c in snap.columns])
        g = snap.groupBy("scrape_dt", F.col(id_col).cast("string").alias("listing_id")).agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct(row).alias("variants")
        )
        return g.where(F.col("rows") >= 2).select(F.lit(feed).alias("feed"), "scrape_dt", "listing_id", "rows", "variants")

    return repeated(sale_snapshots, "sale", "mls_id").unionByName(repeated(rental_snapshots, "rental", "rfaster_id"))


def sale_duplicate_counts(sale_feed: DataFrame, rejects: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per scrape day: raw rows, vacant land, rejects and rows kept after repeats collapse."""
    raw = sale_feed.groupBy("scrape_day").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.col("Property.Type") == VACANT_LAND, 1)).alias("vacant"),
    )
    rej = rejects.groupBy("scrape_day").agg(F.count(F.lit(1)).alias("rejected"))
    kept = snapshots.groupBy(F.col("scrape_dt").alias("scrape_day")).agg(F.count(F.lit(1)).alias("kept"))
    return (
        raw.join(rej, "scrape_day", "left")
        .join(kept, "scrape_day", "left")
        .select(
            "scrape_day",
            "raw_rows",
            "vacant",
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
            F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
        )
    )


def zone_listing_counts(zones: DataFrame, pairs: DataFrame, current: DataFrame) -> DataFrame:
    """Listings inside each zone and their mean price; empty zones included."""
    key = ["place_name", "commute_mode", "cutoff_time"]
    priced = pairs.join(current.select("mls_id", "price"), "mls_id", "left")
    agg = priced.groupBy(*key).agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price"))
    return zones.select(*key).join(agg, key, "left").select(
        *key, F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"), "avg_price"
    )


def store_catchment(nearest: DataFrame) -> DataFrame:
    """Per store name: listings that have it nearest, mean and largest distance."""
    return (
        nearest.where(F.col("grocery_store_name").isNotNull())
        .groupBy("grocery_store_name")
        .agg(F.count(F.lit(1)).alias("listings"), F.avg("m_to_grocery").alias("avg_m"), F.max("m_to_grocery").alias("max_m"))
    )


def bbox_filter(
    current: DataFrame,
    west: float,
    east: float,
    south: float,
    north: float,
    price_min: float | None = None,
    price_max: float | None = None,
    listing_types: list[str] | None = None,
) -> DataFrame:
    """Listings inside a lon/lat box, optionally by price range and type.

    Plain column predicates, so they reach the Parquet scan of a stored
    current table as pushed filters.
    """
    cond = F.col("lon").between(west, east) & F.col("lat").between(south, north)
    if price_min is not None:
        cond = cond & (F.col("price") >= price_min)
    if price_max is not None:
        cond = cond & (F.col("price") <= price_max)
    if listing_types is not None:
        cond = cond & F.col("listing_type").isin(*listing_types)
    return current.where(cond).select("mls_id", "price", "listing_type", "lon", "lat")


def price_drops(snapshots: DataFrame) -> DataFrame:
    """For-sale price cuts between consecutive days a listing was seen.

    A listing's price on a day is the lowest price it was seen at that day
    (days without a price are skipped). One row per listing and day whose
    price is below the listing's price on its previous priced day. The window
    is partitioned by listing, which holds at most one row per day after the
    per-day aggregation.
    """
    daily = snapshots.groupBy("mls_id", "scrape_dt").agg(F.min("price").alias("price"))
    by_listing = Window.partitionBy("mls_id").orderBy("scrape_dt")
    seen = daily.where(F.col("price").isNotNull()).select(
        "mls_id",
        "scrape_dt",
        "price",
        F.lag("scrape_dt").over(by_listing).alias("previous_day"),
        F.lag("price").over(by_listing).alias("previous_price"),
    )
    return seen.where(F.col("price") < F.col("previous_price")).select(
        "mls_id",
        "scrape_dt",
        "previous_day",
        "previous_price",
        "price",
        (F.col("previous_price") - F.col("price")).alias("drop"),
        F.round((F.col("previous_price") - F.col("price")) / F.col("previous_price") * 100, 2).alias("drop_pct"),
    )


def rental_supply(day_snapshot: DataFrame, current: DataFrame, recent_days: int = 7) -> DataFrame:
    """Rental supply per neighbourhood on a load day.

    Units come from the current rental table; their neighbourhood from the
    day's snapshot (a unit listed under several neighbourhoods that day counts
    under the smallest name). Per neighbourhood: units, the approximate
    median price (a mergeable quantile sketch, so a neighbourhood holding most
    units never gathers its prices in one task), and the share of units first
    seen within the last ``recent_days`` days.
    """
    hood = day_snapshot.groupBy("rfaster_id").agg(F.min("neighbourhood").alias("neighbourhood"))
    units = current.join(hood, "rfaster_id", "left")
    recent = F.col("first_seen_dt") > F.date_sub(F.col("scrape_dt"), recent_days)
    return units.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("units"),
        F.percentile_approx("price", 0.5, 10000).alias("median_price_approx"),
        F.round(F.avg(F.when(recent, 1.0).otherwise(0.0)), 4).alias("share_new"),
    )


# DuckDB SQL stating pages and records per feed and scrape day.
SCRAPE_DAYS_SQL = """
SELECT 'sale' AS feed, scrape_day, count(DISTINCT page_key) AS pages, count(*) AS records
FROM sale_feed GROUP BY scrape_day
UNION ALL
SELECT 'rental' AS feed, scrape_day, count(DISTINCT page_no) AS pages, count(*) AS records
FROM rental_feed GROUP BY scrape_day
"""

# DuckDB SQL stating each page's price ceiling and the next page's floor.
PAGE_PRICE_CEILING_SQL = r"""
SELECT scrape_day, page_key, records, ceiling, CAST(round_even(ceiling, 0) - 1 AS BIGINT) AS next_floor
FROM (
  SELECT scrape_day, page_key, count(*) AS records,
         max(CASE WHEN regexp_full_match(Property.PriceUnformattedValue, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                  THEN TRY_CAST(Property.PriceUnformattedValue AS DOUBLE) END) AS ceiling
  FROM sale_feed GROUP BY scrape_day, page_key
)
"""

# DuckDB SQL stating the pages landed after a 02:00 cleaning run.
LATE_PAGES_SQL = """
SELECT 'sale' AS feed, scrape_day, page_key AS page, count(*) AS late_rows, min(landed_at) AS first_late
FROM sale_feed WHERE landed_at > scrape_day + INTERVAL 2 HOUR GROUP BY scrape_day, page_key
UNION ALL
SELECT 'rental' AS feed, scrape_day, CAST(page_no AS VARCHAR) AS page, count(*) AS late_rows, min(landed_at) AS first_late
FROM rental_feed WHERE landed_at > scrape_day + INTERVAL 2 HOUR GROUP BY scrape_day, page_no
"""


# DuckDB SQL stating per-day raw, vacant, rejected and kept for-sale counts.
SALE_DUPLICATE_COUNTS_SQL = (
    "WITH snaps AS ("
    + SALE_DAILY_SNAPSHOTS_SQL
    + "), rej AS ("
    + SALE_REJECTS_SQL
    + """)
SELECT r.scrape_day, r.raw_rows, r.vacant,
       CAST(coalesce(j.n, 0) AS BIGINT) AS rejected, CAST(coalesce(k.n, 0) AS BIGINT) AS kept
FROM (SELECT scrape_day, count(*) AS raw_rows,
             count(*) FILTER (WHERE Property."Type" = 'Vacant Land') AS vacant
      FROM sale_feed GROUP BY scrape_day) r
LEFT JOIN (SELECT scrape_day, count(*) AS n FROM rej GROUP BY scrape_day) j ON j.scrape_day = r.scrape_day
LEFT JOIN (SELECT scrape_dt, count(*) AS n FROM snaps GROUP BY scrape_dt) k ON k.scrape_dt = r.scrape_day
"""
)

# DuckDB SQL stating ids with several cleaned rows on a day, per feed.
REPEATED_LISTING_IDS_SQL = (
    "WITH sale AS ("
    + SALE_DAILY_SNAPSHOTS_SQL
    + "), rental AS ("
    + RENTAL_DAILY_SNAPSHOTS_SQL
    + """), s AS (
  SELECT n.scrape_dt, n.listing_id, n.rows, v.variants FROM
    (SELECT scrape_dt, CAST(mls_id AS VARCHAR) AS listing_id, count(*) AS rows FROM sale GROUP BY ALL) n
    JOIN (SELECT scrape_dt, CAST(mls_id AS VARCHAR) AS listing_id, count(*) AS variants
          FROM (SELECT DISTINCT * FROM sale) GROUP BY ALL) v USING (scrape_dt, listing_id)
), r AS (
  SELECT n.scrape_dt, n.listing_id, n.rows, v.variants FROM
    (SELECT scrape_dt, rfaster_id AS listing_id, count(*) AS rows FROM rental GROUP BY ALL) n
    JOIN (SELECT scrape_dt, rfaster_id AS listing_id, count(*) AS variants
          FROM (SELECT DISTINCT * FROM rental) GROUP BY ALL) v USING (scrape_dt, listing_id)
)
SELECT 'sale' AS feed, scrape_dt, listing_id, rows, variants FROM s WHERE rows >= 2
UNION ALL
SELECT 'rental' AS feed, scrape_dt, listing_id, rows, variants FROM r WHERE rows >= 2
"""
)

# DuckDB SQL stating the lifetime of every listing.
LISTING_LIFETIMES_SQL = (
    "WITH sale AS ("
    + SALE_DAILY_SNAPSHOTS_SQL
    + "), rental AS ("
    + RENTAL_DAILY_SNAPSHOTS_SQL
    + """), d AS (
  SELECT 'sale' AS feed, CAST(mls_id AS VARCHAR) AS listing_id, scrape_dt, CAST(min(price) AS DOUBLE) AS price FROM sale GROUP BY ALL
  UNION ALL
  SELECT 'rental', rfaster_id, scrape_dt, CAST(min(price) AS DOUBLE) FROM rental GROUP BY ALL
), l AS (SELECT DISTINCT feed, scrape_dt FROM d), g AS (
  SELECT feed, listing_id, min(scrape_dt) AS first_day, max(scrape_dt) AS last_day, count(*) AS days_seen,
         arg_min(price, scrape_dt) FILTER (WHERE price IS NOT NULL) AS first_price,
         arg_max(price, scrape_dt) FILTER (WHERE price IS NOT NULL) AS last_price
  FROM d GROUP BY ALL
)
SELECT feed, listing_id, first_day, last_day, days_seen,
       (SELECT count(*) FROM l WHERE l.feed = g.feed AND l.scrape_dt BETWEEN first_day AND last_day) - days_seen AS missed_loads,
       last_day < (SELECT max(scrape_dt) FROM l WHERE l.feed = g.feed) AS gone, first_price, last_price
FROM g
"""
)

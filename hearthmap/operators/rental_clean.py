"""Cleaning the rental feed: keep housing, validate, parse.

Unlike the for-sale feed, rental records are not de-duplicated here: a
listing number can carry several units, and the unit id is only settled from
the link. Repeated unit ids are resolved when the current table is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hearthmap.functions import parsing as P
from hearthmap.operators.refusals import accepted

# Listing types that are not housing.
NON_HOUSING = ["Office Space", "Parking Spot", "Storage", "Shared"]
NO_VACANCY = "No Vacancy"
# Utility words as the source writes them, and the flag each sets.
UTILITIES = [
    ("electricity", "Electricity"),
    ("water", "Water"),
    ("heat", "Heat"),
    ("internet", "Internet"),
    ("cable", "Cable"),
    ("util_check_listing", "See Full Description"),
]

KEEP_COLUMNS = [
    "scrape_day",
    "page_no",
    "id",
    "link",
    "user_id",
    "listing_type",
    "neighbourhood",
    "title",
    "price",
    "sq_feet",
    "avdate",
    "availability",
    "bedrooms",
    "den",
    "baths",
    "utilities_included",
    "rented",
    "cats",
    "dogs",
    "smoking",
    "lease_term",
    "garage_size",
    "longitude",
    "latitude",
]

SNAPSHOT_COLUMNS = [
    "rfaster_id",
    "link",
    "user_id",
    "listing_type",
    "neighbourhood",
    "title",
    "price",
    "sq_feet",
    "raw_sq_feet",
    "availability",
    "avdate",
    "bedrooms",
    "den",
    "baths",
    "electricity",
    "water",
    "heat",
    "internet",
    "cable",
    "util_check_listing",
    "rented",
    "cats",
    "dogs",
    "smoking",
    "lease_term",
    "garage_size",
    "longitude",
    "latitude",
    "scrape_dt",
    "first_seen_dt",
]


def is_housing_with_vacancy() -> Column:
    """Null-safe: a NULL type or availability marker keeps the row."""
    housing = F.coalesce(~F.col("type").isin(*NON_HOUSING), F.lit(True))
    vacant = ~F.col("avdate").eqNullSafe(F.lit(NO_VACANCY))
    return housing & vacant


def rental_keep_housing(feed: DataFrame) -> DataFrame:
    """Housing records with a vacancy, with renamed columns, values unchanged."""
    return (
        feed.where(is_housing_with_vacancy())
        .withColumnsRenamed({"userId": "user_id", "type": "listing_type", "location": "neighbourhood"})
        .select(*KEEP_COLUMNS)
    )


def reject_reason() -> Column:
    c = F.col
    bedrooms = P.rental_bedroom_text(c("bedrooms"))
    checks = [
        ("null_id", c("id").isNull()),
        ("null_link", c("link").isNull()),
        ("bad_link", P.bad_rental_link(c("link"))),
        ("bad_price", c("price").isNotNull() & ~P.is_decimal(c("price"))),
        ("bad_baths", c("baths").isNotNull() & (c("baths") != "none") & ~P.is_decimal(c("baths"))),
        ("bad_bedrooms", bedrooms.isNotNull() & P.to_int(bedrooms).isNull()),
        (
            "bad_point",
            (c("longitude").isNotNull() & ~P.is_decimal(c("longitude")))
            | (c("latitude").isNotNull() & ~P.is_decimal(c("latitude"))),
        ),
    ]
    expr = None
    for reason, cond in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def rental_rejects(feed: DataFrame) -> DataFrame:
    kept = rental_keep_housing(feed)
    return (
        kept.withColumn("reason", reject_reason())
        .where(F.col("reason").isNotNull())
        .select("scrape_day", "page_no", "id", "link", "reason")
    )


def parse_kept(kept: DataFrame, rental_origin: str) -> DataFrame:
    c = F.col
    util = c("utilities_included")
    return kept.select(
        P.rental_unit_id(c("id"), c("link")).alias("rfaster_id"),
        F.concat(F.lit(rental_origin), c("link")).alias("link"),
        "user_id",
        "listing_type",
        "neighbourhood",
        "title",
        P.to_double(c("price")).alias("price"),
        P.rental_area_sqft(c("sq_feet")).alias("sq_feet"),
        c("sq_feet").alias("raw_sq_feet"),
        "availability",
        P.available_date(c("availability"), c("scrape_day")).alias("avdate"),
        P.to_int(P.rental_bedroom_text(c("bedrooms"))).alias("bedrooms"),
        P.rental_den(c("den"), c("bedrooms")).alias("den"),
        P.to_double(P.rental_baths_text(c("baths"))).alias("baths"),
        *[P.contains_flag(util, word).alias(name) for name, word in UTILITIES],
        (~c("rented").eqNullSafe(F.lit("Not-Rented"))).alias("rented"),
        "cats",
        "dogs",
        "smoking",
        "lease_term",
        "garage_size",
        P.to_double(c("longitude")).alias("longitude"),
        P.to_double(c("latitude")).alias("latitude"),
        c("scrape_day").alias("scrape_dt"),
        c("scrape_day").alias("first_seen_dt"),
    )


def rental_clean(
    feed: DataFrame, rental_origin: str, strict: bool = False, counted: Observation | None = None
) -> tuple[DataFrame, DataFrame]:
    """(snapshot rows, quarantined rows); no de-duplication.

    For ``strict`` and ``counted`` see :func:`accepted`; both act on the snapshot rows.
    """
    kept = rental_keep_housing(feed).withColumn("reason", reject_reason())
    snapshot = parse_kept(accepted(kept, strict, counted), rental_origin)
    quarantine = kept.where(F.col("reason").isNotNull()).select("scrape_day", "page_no", "id", "link", "reason")
    return snapshot, quarantine


def rental_daily_snapshots(feed: DataFrame, rental_origin: str) -> DataFrame:
    return rental_clean(feed, rental_origin)[0]


_KEEP_HOUSING_FROM = """
FROM rental_feed
WHERE coalesce("type" NOT IN ('Office Space', 'Parking Spot', 'Storage', 'Shared'), true)
  AND avdate IS DISTINCT FROM 'No Vacancy'
"""

# DuckDB SQL stating the kept housing records, over a view rental_feed.
RENTAL_KEEP_HOUSING_SQL = (
    """
SELECT scrape_day, page_no, id, link, userId AS user_id, "type" AS listing_type,
       location AS neighbourhood, title, price, sq_feet, avdate, availability, bedrooms, den,
       baths, utilities_included, rented, cats, dogs, smoking, lease_term, garage_size,
       longitude, latitude
"""
    + _KEEP_HOUSING_FROM
)

_RENTAL_REASON = r"""
CASE
  WHEN id IS NULL THEN 'null_id'
  WHEN link IS NULL THEN 'null_link'
  WHEN NOT regexp_full_match(regexp_extract(link, '([^/]*)$', 1), '[0-9_]*')
       OR length(regexp_extract(link, '([^/]*)$', 1)) - length(replace(regexp_extract(link, '([^/]*)$', 1), '_', '')) > 1
       THEN 'bad_link'
  WHEN price IS NOT NULL AND NOT regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_price'
  WHEN baths IS NOT NULL AND baths <> 'none' AND NOT regexp_full_match(baths, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_baths'
  WHEN bedrooms IS NOT NULL AND NOT regexp_full_match(
       CASE WHEN replace(bedrooms, ' + Den', '') IN ('bachelor', 'none') THEN '0' ELSE replace(bedrooms, ' + Den', '') END,
       '[+-]?[0-9]+') THEN 'bad_bedrooms'
  WHEN (longitude IS NOT NULL AND NOT regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    OR (latitude IS NOT NULL AND NOT regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) THEN 'bad_point'
END
"""

# DuckDB SQL stating the refused rental records and their first reason.
RENTAL_REJECTS_SQL = (
    "SELECT scrape_day, page_no, id, link, reason FROM (SELECT *, "
    + _RENTAL_REASON
    + " AS reason "
    + _KEEP_HOUSING_FROM
    + ") WHERE reason IS NOT NULL"
)


# DuckDB SQL stating the rental day snapshots with the default site origin:
# kept housing records that pass every check, parsed, with no de-duplication.
RENTAL_DAILY_SNAPSHOTS_SQL = (
    r"""
WITH valid AS (
  SELECT *, regexp_extract(link, '([^/]*)$', 1) AS seg,
         regexp_replace(sq_feet, '[A-Za-z ~.<>,]', '', 'g') AS sq_digits,
         lower(regexp_extract(availability, '^([A-Za-z]+) ([0-9]{1,2})$', 1)) AS av_month,
         TRY_CAST(regexp_extract(availability, '^([A-Za-z]+) ([0-9]{1,2})$', 2) AS INTEGER) AS av_day
  FROM (SELECT *, """
    + _RENTAL_REASON
    + r""" AS reason """
    + _KEEP_HOUSING_FROM
    + r""")
  WHERE reason IS NULL
), dated AS (
  SELECT *,
    list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
                   'september', 'october', 'november', 'december'], av_month) AS av_m
  FROM valid
), typed AS (
  SELECT *,
    CASE WHEN av_m IS NOT NULL AND av_day BETWEEN 1 AND [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][av_m]
         THEN make_date(year(scrape_day), av_m, av_day) END AS av_this
  FROM dated
)
SELECT
  CASE WHEN length(seg) - length(replace(seg, '_', '')) = 1 THEN seg ELSE CAST(id AS VARCHAR) || '_0' END AS rfaster_id,
  'https://www.rentfaster.ca' || link AS link,
  userId AS user_id, "type" AS listing_type, location AS neighbourhood, title,
  CAST(price AS DOUBLE) AS price,
  CASE WHEN NOT contains(lower(sq_feet), 'plus') AND regexp_full_match(sq_digits, '[0-9]+') AND sq_digits <> '0'
       THEN TRY_CAST(sq_digits AS BIGINT) END AS sq_feet,
  sq_feet AS raw_sq_feet,
  availability,
  CASE WHEN availability = 'Immediate' THEN scrape_day
       WHEN av_this IS NULL THEN NULL
       WHEN av_this >= scrape_day THEN av_this
       ELSE make_date(year(scrape_day) + 1, av_m, av_day) END AS avdate,
  CAST(CASE WHEN replace(bedrooms, ' + Den', '') IN ('bachelor', 'none') THEN '0'
            ELSE replace(bedrooms, ' + Den', '') END AS INTEGER) AS bedrooms,
  CASE WHEN contains(bedrooms, ' + Den') THEN true WHEN den = 'Yes' THEN true WHEN den IN ('No', '') THEN false END AS den,
  CASE WHEN baths = 'none' THEN NULL ELSE CAST(baths AS DOUBLE) END AS baths,
  coalesce(contains(utilities_included, 'Electricity'), false) AS electricity,
  coalesce(contains(utilities_included, 'Water'), false) AS water,
  coalesce(contains(utilities_included, 'Heat'), false) AS heat,
  coalesce(contains(utilities_included, 'Internet'), false) AS internet,
  coalesce(contains(utilities_included, 'Cable'), false) AS cable,
  coalesce(contains(utilities_included, 'See Full Description'), false) AS util_check_listing,
  rented IS DISTINCT FROM 'Not-Rented' AS rented,
  cats, dogs, smoking, lease_term, garage_size,
  CAST(longitude AS DOUBLE) AS longitude, CAST(latitude AS DOUBLE) AS latitude,
  scrape_day AS scrape_dt, scrape_day AS first_seen_dt
FROM typed
"""
)

"""Cleaning the for-sale feed: flatten, validate, parse, collapse repeats.

The feed lands one row per record on a result page. Pages overlap (the last
record of a page often opens the next one), so the same record lands more
than once a day. Cleaning is a chain of column expressions followed by one
``dropDuplicates`` per day; it never runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hearthmap.functions import parsing as P
from hearthmap.operators.refusals import accepted

VACANT_LAND = "Vacant Land"

# Flattened name -> raw path, in output order.
FLAT_FIELDS = [
    ("id_text", "Id"),
    ("mls_number", "MlsNumber"),
    ("listing_description", "PublicRemarks"),
    ("postal_code", "PostalCode"),
    ("rel_link", "RelativeDetailsURL"),
    ("price_change_text", "PriceChangeDateUTC"),
    ("insert_ticks", "InsertedDateUTC"),
    ("stories", "Building.StoriesTotal"),
    ("bedrooms_text", "Building.Bedrooms"),
    ("bathrooms", "Building.BathroomTotal"),
    ("size_text", "Building.SizeInterior"),
    ("listing_type", "Building.Type"),
    ("amenities", "Building.Ammenities"),
    ("price", "Property.PriceUnformattedValue"),
    ("property_type", "Property.Type"),
    ("ownership_type", "Property.OwnershipType"),
    ("parking", "Property.ParkingType"),
    ("parking_spaces", "Property.ParkingSpaceTotal"),
    ("listing_address", "Property.Address.AddressText"),
    ("longitude", "Property.Address.Longitude"),
    ("latitude", "Property.Address.Latitude"),
    ("lot_size", "Land.SizeTotal"),
]

SNAPSHOT_COLUMNS = [
    "mls_id",
    "mls_number",
    "listing_description",
    "postal_code",
    "link",
    "price_change_dt",
    "mls_insert_dt",
    "stories",
    "bedrooms_above",
    "bedrooms_below",
    "bedrooms",
    "bathrooms",
    "sq_feet_in",
    "listing_type",
    "amenities",
    "price",
    "property_type",
    "ownership_type",
    "parking",
    "parking_spaces",
    "listing_address",
    "longitude",
    "latitude",
    "lot_size",
    "scrape_dt",
]

REJECT_REASONS = [
    "null_id",
    "bad_id",
    "null_number",
    "bad_price",
    "bad_bathrooms",
    "bad_parking_spaces",
    "bad_longitude",
    "bad_latitude",
    "bad_stories",
    "bad_inserted",
    "bad_size",
    "bad_bedrooms",
]


def not_vacant(feed: DataFrame) -> Column:
    """Null-safe "not vacant land": a NULL property type keeps the row."""
    return ~F.col("Property.Type").eqNullSafe(F.lit(VACANT_LAND))


def _flat_columns() -> list[Column]:
    cols = []
    for name, path in FLAT_FIELDS:
        c = F.col(path)
        if name == "stories":
            c = P.blank_to_null(c)
        cols.append(c.alias(name))
    return cols


def sale_flatten(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Non-vacant raw records as named text columns, values unchanged.

    ``keep`` lists extra raw columns (such as ``page_key``) carried alongside.
    """
    extra = [F.col(k) for k in (keep or [])]
    return feed.where(not_vacant(feed)).select(
        *_flat_columns(), F.col("scrape_day").alias("scrape_dt"), *extra
    )


def reject_reason(flat: DataFrame) -> Column:
    """The first failing validity check of a flattened record, else NULL."""
    c = F.col

    def bad_num(col: Column) -> Column:
        return col.isNotNull() & ~P.is_decimal(col)

    def bad_int(col: Column) -> Column:
        return col.isNotNull() & P.to_int(col).isNull()

    checks = [
        ("null_id", c("id_text").isNull()),
        ("bad_id", P.to_long(c("id_text")).isNull()),
        ("null_number", c("mls_number").isNull()),
        ("bad_price", bad_num(c("price"))),
        ("bad_bathrooms", bad_num(c("bathrooms"))),
        ("bad_parking_spaces", bad_int(c("parking_spaces"))),
        ("bad_longitude", bad_num(c("longitude"))),
        ("bad_latitude", bad_num(c("latitude"))),
        ("bad_stories", bad_num(c("stories"))),
        ("bad_inserted", c("insert_ticks").isNotNull() & (~c("insert_ticks").rlike(r"^[0-9]+\z") | P.to_long(c("insert_ticks")).isNull())),
        ("bad_size", c("size_text").isNotNull() & ~P.is_decimal(P.size_number_text(c("size_text")))),
        ("bad_bedrooms", F.coalesce(P.bad_bedrooms(c("bedrooms_text")), F.lit(False))),
    ]
    expr = None
    for reason, cond in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def sale_rejects(feed: DataFrame) -> DataFrame:
    """Records a clean load must refuse, with the first failing reason."""
    flat = sale_flatten(feed, keep=["page_key"])
    return (
        flat.withColumn("reason", reject_reason(flat))
        .where(F.col("reason").isNotNull())
        .select(F.col("scrape_dt").alias("scrape_day"), "page_key", F.col("id_text").alias("Id"), "reason")
    )


def parse_flat(flat: DataFrame, sale_origin: str) -> DataFrame:
    """Typed listing columns from valid flattened records (before de-duplication)."""
    c = F.col
    above, below, total = P.bedroom_parts(c("bedrooms_text"))
    return flat.select(
        P.to_long(c("id_text")).alias("mls_id"),
        c("mls_number"),
        c("listing_description"),
        c("postal_code"),
        F.concat(F.lit(sale_origin), c("rel_link")).alias("link"),
        P.price_change_ts(c("price_change_text")).alias("price_change_dt"),
        P.ticks_ts(c("insert_ticks")).alias("mls_insert_dt"),
        P.to_double(c("stories")).alias("stories"),
        above.alias("bedrooms_above"),
        below.alias("bedrooms_below"),
        total.alias("bedrooms"),
        P.to_double(c("bathrooms")).alias("bathrooms"),
        P.size_sqft(c("size_text")).alias("sq_feet_in"),
        c("listing_type"),
        c("amenities"),
        P.to_double(c("price")).alias("price"),
        c("property_type"),
        c("ownership_type"),
        c("parking"),
        P.to_int(c("parking_spaces")).alias("parking_spaces"),
        c("listing_address"),
        P.to_double(c("longitude")).alias("longitude"),
        P.to_double(c("latitude")).alias("latitude"),
        c("lot_size"),
        c("scrape_dt"),
    )


def sale_clean(
    feed: DataFrame, sale_origin: str, strict: bool = False, counted: Observation | None = None
) -> tuple[DataFrame, DataFrame]:
    """Clean raw records into (snapshot rows, quarantined rows).

    Snapshot rows are one per distinct cleaned record per day. Duplicates
    are removed with a hash aggregate on all columns; ``scrape_dt`` is part of
    the key, so a day never shares a group with another day and the map-side
    partial aggregation already folds page overlaps before the shuffle. For
    ``strict`` and ``counted`` see :func:`accepted`; both act on the snapshot rows.
    """
    flat = sale_flatten(feed, keep=["page_key"])
    flat = flat.withColumn("reason", reject_reason(flat))
    snapshot = parse_flat(accepted(flat, strict, counted), sale_origin).dropDuplicates()
    quarantine = flat.where(F.col("reason").isNotNull()).select(
        F.col("scrape_dt").alias("scrape_day"), "page_key", F.col("id_text").alias("Id"), "reason"
    )
    return snapshot, quarantine


def sale_daily_snapshots(feed: DataFrame, sale_origin: str) -> DataFrame:
    return sale_clean(feed, sale_origin)[0]


# DuckDB SQL stating the flattened non-vacant records, over a view sale_feed.
SALE_FLATTEN_SQL = """
SELECT Id AS id_text, MlsNumber AS mls_number, PublicRemarks AS listing_description,
       PostalCode AS postal_code, RelativeDetailsURL AS rel_link,
       PriceChangeDateUTC AS price_change_text, InsertedDateUTC AS insert_ticks,
       nullif(Building.StoriesTotal, '') AS stories, Building.Bedrooms AS bedrooms_text,
       Building.BathroomTotal AS bathrooms, Building.SizeInterior AS size_text,
       Building."Type" AS listing_type, Building.Ammenities AS amenities,
       Property.PriceUnformattedValue AS price, Property."Type" AS property_type,
       Property.OwnershipType AS ownership_type, Property.ParkingType AS parking,
       Property.ParkingSpaceTotal AS parking_spaces, Property.Address.AddressText AS listing_address,
       Property.Address.Longitude AS longitude, Property.Address.Latitude AS latitude,
       Land.SizeTotal AS lot_size, scrape_day AS scrape_dt
FROM sale_feed
WHERE Property."Type" IS DISTINCT FROM 'Vacant Land'
"""

# DuckDB SQL stating the refused records and the first failing check.
SALE_REJECTS_SQL = r"""
WITH f AS (
  SELECT scrape_day, page_key, Id AS id_text, MlsNumber AS mls_number,
         Property.PriceUnformattedValue AS price, Building.BathroomTotal AS bathrooms,
         Property.ParkingSpaceTotal AS parking_spaces, Property.Address.Longitude AS longitude,
         Property.Address.Latitude AS latitude, nullif(Building.StoriesTotal, '') AS stories,
         InsertedDateUTC AS insert_ticks, Building.SizeInterior AS size_text, Building.Bedrooms AS bedrooms_text
  FROM sale_feed
  WHERE Property."Type" IS DISTINCT FROM 'Vacant Land'
), r AS (
  SELECT *, CASE
    WHEN id_text IS NULL THEN 'null_id'
    WHEN NOT regexp_full_match(id_text, '[+-]?[0-9]+') OR TRY_CAST(id_text AS BIGINT) IS NULL THEN 'bad_id'
    WHEN mls_number IS NULL THEN 'null_number'
    WHEN price IS NOT NULL AND NOT regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_price'
    WHEN bathrooms IS NOT NULL AND NOT regexp_full_match(bathrooms, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_bathrooms'
    WHEN parking_spaces IS NOT NULL AND NOT regexp_full_match(parking_spaces, '[+-]?[0-9]+') THEN 'bad_parking_spaces'
    WHEN longitude IS NOT NULL AND NOT regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_longitude'
    WHEN latitude IS NOT NULL AND NOT regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_latitude'
    WHEN stories IS NOT NULL AND NOT regexp_full_match(stories, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_stories'
    WHEN insert_ticks IS NOT NULL AND NOT regexp_full_match(insert_ticks, '[0-9]+') THEN 'bad_inserted'
    WHEN size_text IS NOT NULL AND NOT regexp_full_match(
        trim(CASE WHEN contains(size_text, 'm2') THEN replace(size_text, 'm2', '') ELSE replace(size_text, ' sqft', '') END),
        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_size'
    WHEN contains(bedrooms_text, ' + ') AND NOT regexp_full_match(bedrooms_text, '[0-9]+ \+ [0-9]+') THEN 'bad_bedrooms'
  END AS reason
  FROM f
)
SELECT scrape_day, page_key, id_text AS "Id", reason FROM r WHERE reason IS NOT NULL
"""


# DuckDB SQL stating the day snapshots: valid non-vacant records parsed to
# typed columns, one row per distinct record and day, with the default site
# origin of the listing links.
SALE_DAILY_SNAPSHOTS_SQL = r"""
WITH f AS (
  SELECT Id AS id_text, MlsNumber AS mls_number, PublicRemarks AS listing_description,
         PostalCode AS postal_code, RelativeDetailsURL AS rel_link,
         PriceChangeDateUTC AS price_change_text, InsertedDateUTC AS insert_ticks,
         nullif(Building.StoriesTotal, '') AS stories, Building.Bedrooms AS bedrooms_text,
         Building.BathroomTotal AS bathrooms, Building.SizeInterior AS size_text,
         Building."Type" AS listing_type, Building.Ammenities AS amenities,
         Property.PriceUnformattedValue AS price, Property."Type" AS property_type,
         Property.OwnershipType AS ownership_type, Property.ParkingType AS parking,
         Property.ParkingSpaceTotal AS parking_spaces, Property.Address.AddressText AS listing_address,
         Property.Address.Longitude AS longitude, Property.Address.Latitude AS latitude,
         Land.SizeTotal AS lot_size, scrape_day AS scrape_dt
  FROM sale_feed
  WHERE Property."Type" IS DISTINCT FROM 'Vacant Land'
), valid AS (
  SELECT * FROM f
  WHERE id_text IS NOT NULL AND regexp_full_match(id_text, '[+-]?[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL
    AND mls_number IS NOT NULL
    AND (price IS NULL OR regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (bathrooms IS NULL OR regexp_full_match(bathrooms, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (parking_spaces IS NULL OR regexp_full_match(parking_spaces, '[+-]?[0-9]+'))
    AND (longitude IS NULL OR regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (latitude IS NULL OR regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (stories IS NULL OR regexp_full_match(stories, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (insert_ticks IS NULL OR regexp_full_match(insert_ticks, '[0-9]+'))
    AND (size_text IS NULL OR regexp_full_match(
        trim(CASE WHEN contains(size_text, 'm2') THEN replace(size_text, 'm2', '') ELSE replace(size_text, ' sqft', '') END),
        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND NOT coalesce(contains(bedrooms_text, ' + ') AND NOT regexp_full_match(bedrooms_text, '[0-9]+ \+ [0-9]+'), false)
)
SELECT DISTINCT
  CAST(id_text AS BIGINT) AS mls_id, mls_number, listing_description, postal_code,
  'https://www.realtor.ca' || rel_link AS link,
  try_strptime(regexp_replace(price_change_text, '\s*[AaPp][Mm]\s*$', ''), '%Y-%m-%d %-H:%M:%S') AS price_change_dt,
  make_timestamp(CAST(insert_ticks AS BIGINT) // 10 - 62135596800000000) AS mls_insert_dt,
  CAST(stories AS DOUBLE) AS stories,
  CASE WHEN bedrooms_text IS NULL THEN NULL
       WHEN regexp_full_match(bedrooms_text, '[0-9]+ \+ [0-9]+') THEN CAST(split_part(bedrooms_text, ' + ', 1) AS INTEGER)
       WHEN regexp_full_match(bedrooms_text, '[0-9]+') THEN CAST(bedrooms_text AS INTEGER)
       ELSE 0 END AS bedrooms_above,
  CASE WHEN bedrooms_text IS NULL THEN NULL
       WHEN regexp_full_match(bedrooms_text, '[0-9]+ \+ [0-9]+') THEN CAST(split_part(bedrooms_text, ' + ', 2) AS INTEGER)
       ELSE 0 END AS bedrooms_below,
  CASE WHEN bedrooms_text IS NULL THEN NULL
       WHEN regexp_full_match(bedrooms_text, '[0-9]+ \+ [0-9]+')
         THEN CAST(split_part(bedrooms_text, ' + ', 1) AS INTEGER) + CAST(split_part(bedrooms_text, ' + ', 2) AS INTEGER)
       WHEN regexp_full_match(bedrooms_text, '[0-9]+') THEN CAST(bedrooms_text AS INTEGER)
       ELSE 0 END AS bedrooms,
  CAST(bathrooms AS DOUBLE) AS bathrooms,
  CASE WHEN contains(size_text, 'm2') THEN CAST(trim(replace(size_text, 'm2', '')) AS DOUBLE) * 10.7639
       ELSE CAST(trim(replace(size_text, ' sqft', '')) AS DOUBLE) END AS sq_feet_in,
  listing_type, amenities, CAST(price AS DOUBLE) AS price, property_type, ownership_type, parking,
  CAST(parking_spaces AS INTEGER) AS parking_spaces, listing_address,
  CAST(longitude AS DOUBLE) AS longitude, CAST(latitude AS DOUBLE) AS latitude, lot_size, scrape_dt
FROM valid
"""

"""Explicit schemas for every raw input and stored table.

Raw feeds keep every leaf as text: the sources send free-form strings, and
parsing happens in column expressions, never through schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

SALE_BUILDING = T.StructType(
    [
        T.StructField("StoriesTotal", S),
        T.StructField("Bedrooms", S),
        T.StructField("BathroomTotal", S),
        T.StructField("SizeInterior", S),
        T.StructField("Type", S),
        T.StructField("Ammenities", S),
    ]
)

SALE_ADDRESS = T.StructType(
    [
        T.StructField("AddressText", S),
        T.StructField("Longitude", S),
        T.StructField("Latitude", S),
    ]
)

SALE_PROPERTY = T.StructType(
    [
        T.StructField("PriceUnformattedValue", S),
        T.StructField("Type", S),
        T.StructField("OwnershipType", S),
        T.StructField("ParkingType", S),
        T.StructField("ParkingSpaceTotal", S),
        T.StructField("Address", SALE_ADDRESS),
    ]
)

SALE_LAND = T.StructType([T.StructField("SizeTotal", S)])

# One raw for-sale record as the source sends it (every leaf text).
SALE_RECORD = T.StructType(
    [
        T.StructField("Id", S),
        T.StructField("MlsNumber", S),
        T.StructField("PublicRemarks", S),
        T.StructField("PostalCode", S),
        T.StructField("RelativeDetailsURL", S),
        T.StructField("PriceChangeDateUTC", S),
        T.StructField("InsertedDateUTC", S),
        T.StructField("Building", SALE_BUILDING),
        T.StructField("Property", SALE_PROPERTY),
        T.StructField("Land", SALE_LAND),
    ]
)

SALE_FEED = T.StructType(
    [
        T.StructField("scrape_day", T.DateType()),
        T.StructField("page_key", S),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
    + SALE_RECORD.fields
)

# One raw rental record as the source sends it.
RENTAL_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("link", S),
        T.StructField("userId", T.LongType()),
        T.StructField("type", S),
        T.StructField("location", S),
        T.StructField("title", S),
        T.StructField("price", S),
        T.StructField("sq_feet", S),
        T.StructField("avdate", S),
        T.StructField("availability", S),
        T.StructField("bedrooms", S),
        T.StructField("den", S),
        T.StructField("baths", S),
        T.StructField("utilities_included", S),
        T.StructField("rented", S),
        T.StructField("cats", T.BooleanType()),
        T.StructField("dogs", T.BooleanType()),
        T.StructField("smoking", S),
        T.StructField("lease_term", S),
        T.StructField("garage_size", S),
        T.StructField("longitude", S),
        T.StructField("latitude", S),
    ]
)

RENTAL_FEED = T.StructType(
    [
        T.StructField("scrape_day", T.DateType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
    + RENTAL_RECORD.fields
)

PLACES = T.StructType(
    [
        T.StructField("place_name", S),
        T.StructField("coordinate", T.ArrayType(T.DoubleType())),
        T.StructField("time", S),
        T.StructField("weekday", T.BooleanType()),
    ]
)

ISOCHRONES = T.StructType(
    [
        T.StructField("place_name", S),
        T.StructField("mode", S),
        T.StructField("cutoff_time", T.IntegerType()),
        T.StructField("shape", S),
    ]
)

FLOOD_FEATURES = T.StructType(
    [
        T.StructField("period", T.IntegerType()),
        T.StructField("feature_no", T.IntegerType()),
        T.StructField("geometry", S),
        T.StructField("properties", S),
    ]
)

STORE_SEARCH = T.StructType(
    [
        T.StructField("tile_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", S),
    ]
)

STREET_NODES = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)

STREET_WAYS = T.StructType(
    [
        T.StructField("way_id", T.LongType()),
        T.StructField("node_ids", T.ArrayType(T.LongType())),
        T.StructField("highway", S),
    ]
)

# Polygon coordinates as (part, ring, vertex, [lon, lat]).
PARTS = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

STORES_CSV = T.StructType(
    [
        T.StructField("name", S),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

RAW_TABLES = {
    "sale_feed": SALE_FEED,
    "rental_feed": RENTAL_FEED,
    "places": PLACES,
    "isochrones": ISOCHRONES,
    "flood_features": FLOOD_FEATURES,
    "store_search": STORE_SEARCH,
    "street_nodes": STREET_NODES,
    "street_ways": STREET_WAYS,
}

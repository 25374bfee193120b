"""Saved searches over the wide tables, ordered newest first.

A profile is data: a name, the feed it reads, conditions on the listing itself
and on its commute flags, and the columns it returns. Flags and bands are read
from the wide table's maps by name, so a profile can name any place, mode and
cutoff. Conditions on the listing need no location features, so they can be
applied before the listings are located.
Comparisons are three-valued SQL: a NULL in a tested column drops the row.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.operators.ranking import with_positions


def flag(name: str) -> Column:
    return F.col("flags")[name]


def band(name: str) -> Column:
    return F.col("bands")[name]


def covered_parking(parking: Column) -> Column:
    """Case-sensitive: the parking text mentions a garage or underground spot."""
    return parking.contains("Garage") | parking.contains("Underground")


def sale_recency() -> Column:
    """The later of insert and price-change time; NULL only when both are."""
    return F.greatest(F.col("mls_insert_dt"), F.col("price_change_dt"))


def sale_order() -> list[Column]:
    return [sale_recency().desc_nulls_first(), F.col("mls_id").asc()]


def rental_order() -> list[Column]:
    return [F.col("first_seen_dt").desc_nulls_first(), F.col("rfaster_id").asc()]


@dataclass(frozen=True)
class Profile:
    name: str
    feed: str  # "sale" or "rental"
    listed: Callable[[], Column]  # over the columns of the current table
    reachable: Callable[[], Column]  # over the commute flags
    columns: list  # names (str) or (alias, Column builder)

    def select_list(self) -> list[Column]:
        out = []
        for c in self.columns:
            if isinstance(c, str):
                out.append(F.col(c))
            else:
                alias, build = c
                out.append(build().alias(alias))
        return out


def _bands(*names: str) -> list:
    return [(n, (lambda n=n: band(n))) for n in names]


def _near_campus_plant_and_centre() -> Column:
    return flag("north_campus_car_30") & flag("east_plant_car_40") & flag("city_centre_walk_transit_40")


def _near_centre_not_lake() -> Column:
    return (flag("city_centre_car_25") | flag("city_centre_walk_30")) & ~F.coalesce(flag("lake_club_car_10"), F.lit(False))


def _commuter() -> Column:
    return (
        F.col("price").between(300000, 650000)
        & (F.col("bedrooms") >= 3)
        & (F.col("bathrooms") >= 2)
        & covered_parking(F.col("parking"))
        & ~F.col("listing_type").isin("Mobile Home", "Apartment")
    )


def _compact() -> Column:
    t = F.col("listing_type")
    return (
        F.col("price").between(300000, 550000)
        & (F.col("sq_feet_in") >= 1000)
        & (F.col("bathrooms") >= 2)
        & (F.col("bedrooms_above") >= 2)
        & (F.col("bedrooms") <= 3)
        & covered_parking(F.col("parking"))
        & ((t == "Apartment") | ((t != "Apartment") & (F.col("stories") < 3)))
    )


def _large() -> Column:
    t = F.col("listing_type")
    return (
        F.col("price").between(900000, 1500000)
        & (F.col("bedrooms_above") >= 3)
        & (F.col("bathrooms") > 3)
        & (F.col("parking_spaces") >= 2)
        & (F.col("sq_feet_in") >= 2000)
        & ((t == "House") | t.isNull())
    )


def _rental() -> Column:
    return (
        F.col("price").between(1900, 3500)
        & ((F.col("bedrooms") >= 3) | ((F.col("bedrooms") >= 2) & F.col("den")))
        & (F.col("bathrooms") >= 2)
        & (F.col("rented") == F.lit(False))
        & (F.col("dogs") == F.lit(True))
        & (F.col("smoking") == "Non-Smoking")
        & (F.col("garage_size") != "street parking")
    )


_SALE_HEAD = ["mls_id", "link", "price", "mls_insert_dt", "price_change_dt", "scrape_dt", "flood_risk"]

COMMUTER = Profile(
    "commuter",
    "sale",
    _commuter,
    _near_campus_plant_and_centre,
    _SALE_HEAD
    + _bands(
        "city_centre_walk_time",
        "city_centre_walk_transit_time",
        "north_campus_car_time",
        "east_plant_car_time",
        "south_family_car_time",
    )
    + ["grocery_store_name", "m_to_grocery", "sq_feet_in", "listing_description"],
)

COMPACT = Profile(
    "compact",
    "sale",
    _compact,
    lambda: flag("east_plant_car_20"),
    _SALE_HEAD
    + _bands("east_plant_car_time", "city_centre_car_time", "north_campus_car_time")
    + ["grocery_store_name", "m_to_grocery", "listing_description"],
)

LARGE = Profile(
    "large",
    "sale",
    _large,
    _near_centre_not_lake,
    _SALE_HEAD
    + ["mls_number", "listing_description"]
    + _bands(
        "city_centre_walk_time",
        "city_centre_walk_transit_time",
        "city_centre_car_time",
        "south_family_car_time",
        "lake_club_car_time",
    )
    + ["grocery_store_name", "m_to_grocery"],
)

RENTAL = Profile(
    "rental",
    "rental",
    _rental,
    _near_campus_plant_and_centre,
    ["rfaster_id", "link", "price", "first_seen_dt", "scrape_dt", "flood_risk"]
    + _bands(
        "city_centre_walk_time",
        "city_centre_walk_transit_time",
        "north_campus_car_time",
        "east_plant_car_time",
    )
    + ["grocery_store_name", "m_to_grocery", "listing_description"],
)

SALE_PROFILES = [COMMUTER, COMPACT, LARGE]
RENTAL_PROFILES = [RENTAL]


def open_to(current: DataFrame, profiles: list[Profile]) -> DataFrame:
    """The listings that at least one profile can still match once they are located."""
    return current.where(reduce(or_, [F.coalesce(p.listed(), F.lit(False)) for p in profiles]))


def matches(wide: DataFrame, profile: Profile) -> DataFrame:
    """A profile's matching rows with its columns, unordered."""
    order_cols = ["mls_insert_dt", "price_change_dt"] if profile.feed == "sale" else []
    return wide.where(F.coalesce(profile.listed() & profile.reachable(), F.lit(False))).select(
        *profile.select_list(), *[c for c in order_cols if c not in _names(profile)]
    )


def _names(profile: Profile) -> list[str]:
    return [c if isinstance(c, str) else c[0] for c in profile.columns]


def run_profile(wide: DataFrame, profile: Profile) -> DataFrame:
    """Matches with ``position``: newest first, NULL recency first, ties by id."""
    m = matches(wide, profile)
    order = sale_order() if profile.feed == "sale" else rental_order()
    ranked = with_positions(m, order)
    return ranked.select("position", *_names(profile))


def newest(ranked: DataFrame, profile: Profile) -> DataFrame:
    """Rows tied at the profile's latest recency (NULL never qualifies)."""
    if profile.feed == "sale":
        r = ranked.withColumn("recency", sale_recency())
        key = "mls_id"
    else:
        r = ranked.withColumn("recency", F.col("first_seen_dt"))
        key = "rfaster_id"
    top = r.agg(F.max("recency").alias("_top"))
    return r.join(F.broadcast(top), F.col("recency") == F.col("_top")).select(key, "recency")


def view_name(profile: Profile) -> str:
    return f"{profile.name}_candidates"


def save_matches(wide: DataFrame, feed: str, root: str) -> None:
    """Store the matches of a feed's saved searches for a new load.

    The load counts once its record is written, after all its matches; rows of
    a load that was cut short are never read.
    """
    spark = wide.sparkSession
    load = uuid.uuid4().hex
    for p in SALE_PROFILES + RENTAL_PROFILES:
        if p.feed == feed:
            run_profile(wide, p).withColumn("load", F.lit(load)).write.mode("append").parquet(f"{root}/{view_name(p)}")
    record = spark.range(1).select(F.lit(load).alias("load"), F.current_timestamp().alias("saved_at"))
    record.write.mode("append").parquet(f"{root}/loads_{feed}")


def register_profile_views(spark: SparkSession, root: str) -> list[str]:
    """Register every saved search as a temporary view over its stored matches.

    A view such as ``commuter_candidates`` looks for the newest load whenever it
    is read, so it needs no new registration after a load.
    """
    for p in SALE_PROFILES + RENTAL_PROFILES:
        spark.sql(
            f"""CREATE OR REPLACE TEMPORARY VIEW {view_name(p)} AS
            SELECT position, {", ".join(_names(p))} FROM parquet.`{root}/{view_name(p)}`
            WHERE load = (SELECT max_by(load, saved_at) FROM parquet.`{root}/loads_{p.feed}`)"""
        )
    return [view_name(p) for p in SALE_PROFILES + RENTAL_PROFILES]

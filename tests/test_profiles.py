"""Saved searches: one listing that matches, and rows just past each limit. All listings are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearthmap.operators import profiles as PR
from hearthmap.plans import catalog

SALE = (
    "price double, bedrooms int, bedrooms_above int, bathrooms int, parking string, parking_spaces int, "
    "listing_type string, sq_feet_in double, stories double, flags map<string,boolean>"
)
RENTAL = (
    "price double, bedrooms int, den boolean, bathrooms double, rented boolean, dogs boolean, smoking string, "
    "garage_size string, flags map<string,boolean>"
)
NEAR = {"north_campus_car_30": True, "east_plant_car_40": True, "city_centre_walk_transit_40": True}

COMMUTER = {
    "price": 300000.0, "bedrooms": 3, "bedrooms_above": 3, "bathrooms": 2, "parking": "Attached Garage",
    "parking_spaces": 1, "listing_type": "House", "sq_feet_in": 900.0, "stories": 2.0, "flags": NEAR,
}
COMPACT = COMMUTER | {"bedrooms_above": 2, "sq_feet_in": 1000.0, "flags": {"east_plant_car_20": True}}
LARGE = COMMUTER | {
    "price": 900000.0, "bathrooms": 4, "parking_spaces": 2, "sq_feet_in": 2000.0, "flags": {"city_centre_car_25": True, "city_centre_walk_30": False},
}
UNIT = {
    "price": 1900.0, "bedrooms": 2, "den": True, "bathrooms": 2.0, "rented": False, "dogs": True,
    "smoking": "Non-Smoking", "garage_size": "single", "flags": NEAR,
}

CASES = [
    (
        PR.COMMUTER, SALE, COMMUTER,
        [{"price": 650000.0}, {"parking": "Underground"}, {"listing_type": "Row / Townhouse"}],
        [
            {"price": 299999.0}, {"price": 650001.0}, {"price": None}, {"bedrooms": 2}, {"bathrooms": 1}, {"parking": "garage"},
            {"parking": None}, {"listing_type": "Apartment"}, {"listing_type": "Mobile Home"}, {"listing_type": None},
            *({"flags": NEAR | {name: value}} for name in NEAR for value in (False, None)),
        ],
    ),
    (
        PR.COMPACT, SALE, COMPACT,
        [{"price": 550000.0}, {"listing_type": "Apartment", "stories": None}, {"stories": 2.5}],
        [
            {"price": 550001.0}, {"sq_feet_in": 999.0}, {"bathrooms": 1}, {"bedrooms_above": 1}, {"bedrooms": 4}, {"parking": "Stall"},
            {"stories": 3.0}, {"stories": None}, {"listing_type": None}, {"flags": {"east_plant_car_20": False}}, {"flags": {}},
        ],
    ),
    (
        PR.LARGE, SALE, LARGE,
        [
            {"price": 1500000.0}, {"listing_type": None}, {"flags": {"city_centre_walk_30": True}},
            {"flags": {"city_centre_car_25": True, "lake_club_car_10": False}},
        ],
        [
            {"price": 899999.0}, {"price": 1500001.0}, {"bedrooms_above": 2}, {"bathrooms": 3}, {"parking_spaces": 1}, {"sq_feet_in": 1999.0},
            {"listing_type": "Apartment"}, {"flags": {}}, {"flags": {"city_centre_car_25": True, "lake_club_car_10": True}},
        ],
    ),
    (
        PR.RENTAL, RENTAL, UNIT,
        [{"price": 3500.0}, {"bedrooms": 3, "den": False}, {"bedrooms": 3, "den": None}],
        [
            {"price": 1899.0}, {"price": 3501.0}, {"den": False}, {"den": None}, {"bedrooms": 1}, {"bathrooms": 1.5}, {"rented": True},
            {"rented": None}, {"dogs": False}, {"dogs": None}, {"smoking": "Smoking"}, {"garage_size": "street parking"}, {"garage_size": None},
            {"flags": NEAR | {"east_plant_car_40": False}},
        ],
    ),
]


@pytest.mark.parametrize("profile, schema, match, inside, outside", CASES, ids=[c[0].name for c in CASES])
def test_limits_of_each_search(spark, profile, schema, match, inside, outside):
    changes = [{}, *inside, *outside]
    wide = spark.createDataFrame([(n, *(match | change).values()) for n, change in enumerate(changes)], f"n int, {schema}")
    both = F.coalesce(profile.listed() & profile.reachable(), F.lit(False))
    found = {r["n"] for r in wide.where(both).collect()}
    assert [changes[n] for n in sorted(found)] == changes[: 1 + len(inside)]
    # the rows left before locating hold every match, and none that the listing alone rules out
    left = {r["n"] for r in PR.open_to(wide.drop("flags"), [profile]).collect()}
    assert left == found | {n for n, change in enumerate(changes) if "flags" in change}


def test_views_show_the_newest_load(spark, sf0001, tmp_path):
    lay = catalog.layers(spark, sf0001)
    sale = catalog.sale_enriched_wide(spark, sf0001, lay=lay)
    rental = catalog.rental_enriched_wide(spark, sf0001, lay=lay)
    match = sale.limit(1).select([F.lit(COMMUTER.get(c)).cast(sale.schema[c].dataType).alias(c) if c in COMMUTER and c != "flags" else c for c in sale.columns])
    match = match.withColumn("flags", F.create_map(*[F.lit(x) for pair in NEAR.items() for x in pair]))
    PR.save_matches(sale.limit(0), "sale", str(tmp_path))
    PR.save_matches(rental.limit(0), "rental", str(tmp_path))
    names = PR.register_profile_views(spark, str(tmp_path))
    assert names == ["commuter_candidates", "compact_candidates", "large_candidates", "rental_candidates"]
    assert [spark.table(n).count() for n in names] == [0, 0, 0, 0]
    for price in (400000.0, 500000.0):
        PR.save_matches(match.withColumn("price", F.lit(price)), "sale", str(tmp_path))
        assert [r["price"] for r in spark.table("commuter_candidates").collect()] == [price]
    assert spark.table("commuter_candidates").columns == ["position", *PR._names(PR.COMMUTER)]

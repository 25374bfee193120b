"""Reports over search tiles and travel-time areas. All stores, areas and places are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from math import isclose

from hearthmap.operators import layers_ops as LO
from hearthmap.plans import catalog
from hearthmap.sources.layers import store_points

BOX = (0.0, 2.0, 0.0, 2.0, 3)  # four tiles of one degree: 0 and 1 in the north, the east first


def test_store_density(spark):
    def body(*stores):
        return json.dumps({"results": [{"name": n, "geocodes": {"main": {"latitude": y, "longitude": x}}} for n, x, y in stores]})

    a, b, edge, out, lost = ("a", 1.5, 1.5), ("b", 1.6, 1.6), (None, 1.0, 1.0), ("out", 9.0, 9.0), ("lost", None, None)
    rows = [(0, body(a, a, out, lost)), (0, body(a)), (1, body(b, edge)), (2, None), (3, body(a, edge))]
    search = spark.createDataFrame(rows, "tile_no int, body string")
    for stored in (search, search.union(search)):
        got = {r["tile_no"]: r for r in LO.store_density_by_tile(stored, store_points(stored), *BOX).collect()}
        assert {t: (r["stores"], r["unlisted"], r["n_results"], r["saturated"]) for t, r in got.items()} == {
            0: (2, 1, 4, False), 1: (0, 0, 2, False), 2: (0, 0, 0, False), 3: (1, 0, 2, False),
        }
        assert isclose(got[0]["area_km2"], 12360.6, rel_tol=1e-3)
        assert got[0]["stores_per_km2"] == 2 / got[0]["area_km2"]


def test_travel_area_gaps(spark):
    shape = [json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [n, 0], [n, n], [0, 0]]]}) for n in (1, 2)]
    stored = [("CAR", 10, shape[0]), ("CAR", 10, shape[0]), ("CAR", 10, None), ("CAR", 15, None), ("CAR", 15, "x"), ("CAR", 20, shape[0]), ("CAR", 20, shape[1])]
    areas = spark.createDataFrame([("home", *r) for r in stored], "place_name string, mode string, cutoff_time int, shape string")
    places = spark.createDataFrame([("home", "7:30am", True)], "place_name string, time string, weekday boolean")
    gaps = LO.travel_area_gaps(places, areas, dt.date(2026, 6, 29), "UTC", ["CAR"]).collect()
    assert {r["cutoff_time"]: r["reason"] for r in gaps} == {15: "bad_shape", 20: "conflicting_key"} | dict.fromkeys(range(25, 61, 5), "absent")
    assert {(r["depart_date"], r["depart_utc"]) for r in gaps} == {(dt.date(2026, 7, 6), dt.datetime(2026, 7, 6, 7, 30))}


def test_area_scorecard_counts_the_homes_in_the_box(spark, sf0001):
    tiles = catalog.area_scorecard(spark, sf0001).collect()
    homes = [r for r in catalog.bbox_filter(spark, sf0001).collect()]
    assert len(tiles) == 361 and sum(r["listings"] for r in tiles) == len(homes) > 0
    for tile in tiles:
        half = (97.42 - 96.96) / 38, (44.43 - 44.11) / 38
        prices = sorted(
            h["price"] for h in homes if abs(h["lon"] - tile["lon"]) < half[0] and abs(h["lat"] - tile["lat"]) < half[1] and h["price"] is not None
        )
        middle = prices[(len(prices) - 1) // 2 : len(prices) // 2 + 1]
        assert tile["median_price"] == (sum(middle) / len(middle) if middle else None)

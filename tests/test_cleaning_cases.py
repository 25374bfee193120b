"""Case tables for the text parsers and the small rules of the jobs.

Every input here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthmap.functions import parsing as P
from hearthmap.functions.geo import geojson_parts, sphere_distance_m
from hearthmap.operators import current as CUR
from hearthmap.operators.layers_ops import saturated_tiles, travel_requests
from hearthmap.operators.profiles import sale_order, sale_recency
from hearthmap.operators.ranking import with_positions
from hearthmap.sources.layers import store_points_with_rejects


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,want",
    [("3 + 1", (3, 1, 4)), ("2", (2, 0, 2)), ("3+1", (0, 0, 0)), ("n/a", (0, 0, 0)), ("", (0, 0, 0)), (None, (None, None, None))],
)
def test_bedrooms(spark, text, want):
    a, b, t = P.bedroom_parts(F.col("v"))
    row = spark.createDataFrame([(text,)], "v string").select(a, b, t).first()
    assert tuple(row) == want


def test_bedrooms_rejects_bad_sides(spark):
    assert _one(spark, P.bad_bedrooms(F.col("v")), "a + b") is True
    assert _one(spark, P.bad_bedrooms(F.col("v")), "3 + 1") is False


@pytest.mark.parametrize("text,want", [("1200 sqft", 1200.0), ("100 m2", 1076.39), (None, None), ("big", None), ("1,200 sqft", None)])
def test_area(spark, text, want):
    got = _one(spark, P.size_sqft(F.col("v")), text)
    assert got == (pytest.approx(want) if want is not None else None)


def test_price_change_keeps_written_hour(spark):
    assert _one(spark, P.price_change_ts(F.col("v")), "2022-01-05 3:04:05 PM") == dt.datetime(2022, 1, 5, 3, 4, 5)
    assert _one(spark, P.price_change_ts(F.col("v"), twelve_hour=True), "2022-01-05 3:04:05 PM") == dt.datetime(2022, 1, 5, 15, 4, 5)
    assert _one(spark, P.price_change_ts(F.col("v")), None) is None


def test_ticks(spark):
    assert _one(spark, P.ticks_ts(F.col("v")), "637769376000000000") == dt.datetime(2022, 1, 5)


@pytest.mark.parametrize(
    "text,want",
    [
        ("Immediate", dt.date(2022, 3, 10)),
        ("March 10", dt.date(2022, 3, 10)),
        ("april 1", dt.date(2022, 4, 1)),
        ("March 1", dt.date(2023, 3, 1)),
        ("Mar 1", None),
        ("February 29", None),
        ("Negotiable", None),
        ("April 31", None),
        (None, None),
    ],
)
def test_available_date(spark, text, want):
    df = spark.createDataFrame([(text, dt.date(2022, 3, 10))], "v string, d date")
    assert df.select(P.available_date(F.col("v"), F.col("d"))).first()[0] == want


@pytest.mark.parametrize(
    "text,want",
    [
        ("about 750", 750),
        ("~1,200 sq. ft.", 1200),
        ("750.5", 7505),
        ("750 to 900", 750900),
        ("00", 0),
        ("0", None),
        ("", None),
        ("750 - 900", None),
        ("1000+", None),
        ("600 plus loft", None),
        ("864 SQFT Plus storage", None),
    ],
)
def test_rental_area(spark, text, want):
    assert _one(spark, P.rental_area_sqft(F.col("v")), text) == want


@pytest.mark.parametrize(
    "link,want",
    [("/x/77", "77_0"), ("/x/88_2", "88_2"), ("/x/", "77_0")],
)
def test_unit_id(spark, link, want):
    df = spark.createDataFrame([(77, link)], "id bigint, link string")
    assert df.select(P.rental_unit_id(F.col("id"), F.col("link"))).first()[0] == want


@pytest.mark.parametrize("link", ["/x/abc", "/x/1_2_3"])
def test_bad_unit_links(spark, link):
    assert _one(spark, P.bad_rental_link(F.col("v")), link) is True


@pytest.mark.parametrize(
    "bedrooms,den,want",
    [("1 + Den", "No", (1, True)), ("bachelor", "", (0, False)), ("2", None, (2, None)), ("none", "Yes", (0, True))],
)
def test_den_and_rooms(spark, bedrooms, den, want):
    df = spark.createDataFrame([(bedrooms, den)], "b string, d string")
    row = df.select(P.to_int(P.rental_bedroom_text(F.col("b"))), P.rental_den(F.col("d"), F.col("b"))).first()
    assert tuple(row) == want


@pytest.mark.parametrize(
    "text,heat,water,check",
    [
        ('["Heat","Water"]', True, True, False),
        ("Heat, Water", True, True, False),
        ('["See Full Description"]', False, False, True),
        (None, False, False, False),
        ("", False, False, False),
        ("false", False, False, False),
        ("heat, water", False, False, False),
    ],
)
def test_utilities(spark, text, heat, water, check):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(
        P.contains_flag(F.col("v"), "Heat"), P.contains_flag(F.col("v"), "Water"), P.contains_flag(F.col("v"), "See Full Description")
    ).first()
    assert tuple(row) == (heat, water, check)


def test_distance_of_a_hundredth_degree(spark):
    df = spark.createDataFrame([(44.0, -97.0, 44.01, -97.0)], "a double, b double, c double, d double")
    d = df.select(sphere_distance_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert d == pytest.approx(1111.95, abs=0.005)


def test_travel_departure_days(spark):
    places = spark.createDataFrame(
        [("w", [44.0, -97.0], "7:30am", True), ("e", [44.0, -97.0], "11:00am", False), ("n", None, None, None)],
        "place_name string, coordinate array<double>, time string, weekday boolean",
    )
    sat = {r["place_name"]: r for r in travel_requests(places, dt.date(2022, 1, 1), "America/Edmonton").collect()}
    wed = {r["place_name"]: r for r in travel_requests(places, dt.date(2021, 12, 29), "America/Edmonton").collect()}
    assert sat["w"]["depart_date"] == dt.date(2022, 1, 10)
    assert sat["w"]["depart_local"] == dt.datetime(2022, 1, 10, 7, 30)
    assert sat["w"]["depart_utc"] == dt.datetime(2022, 1, 10, 14, 30)
    assert wed["e"]["depart_date"] == dt.date(2022, 1, 8)
    assert sat["n"]["depart_local"] is None and sat["n"]["depart_utc"] is None
    assert travel_requests(places, dt.date(2022, 1, 1), "UTC").count() == 3 * 5 * 11


def test_half_rounding_rules(spark):
    df = spark.createDataFrame([(1.5,), (2.5,), (3.5,)], "v double")
    assert [r[0] for r in df.select(F.bround("v").cast("int")).collect()] == [2, 2, 4]
    assert spark.createDataFrame([(2.5,)], "v double").select(F.round("v").cast("int")).first()[0] == 3


def test_recency_order_and_positions(spark):
    t = dt.datetime
    rows = [
        (1, t(2022, 1, 1), None),
        (2, None, None),
        (3, t(2022, 1, 1), t(2022, 1, 5)),
        (4, t(2022, 1, 5), None),
        (5, None, t(2021, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "mls_id bigint, mls_insert_dt timestamp_ntz, price_change_dt timestamp_ntz")
    ranked = with_positions(df, sale_order()).select("position", "mls_id", sale_recency().alias("r")).orderBy("position")
    assert [r["mls_id"] for r in ranked.collect()] == [2, 3, 4, 1, 5]
    assert [r["position"] for r in ranked.collect()] == [1, 2, 3, 4, 5]


def test_positions_span_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("mls_id")).repartition(13)
    out = with_positions(df, [F.col("mls_id").desc()]).collect()
    assert sorted((r["position"], r["mls_id"]) for r in out) == [(i + 1, 4999 - i) for i in range(5000)]


def test_first_seen_gaps(spark):
    d = [dt.date(2022, 1, i) for i in range(1, 5)]
    snaps = spark.createDataFrame([("u", d[0]), ("u", d[1]), ("u", d[3]), ("v", d[2])], "rfaster_id string, scrape_dt date")
    h = {(r["rfaster_id"], r["scrape_dt"]): r["first_seen_dt"] for r in CUR.first_seen_history(snaps).collect()}
    assert [h[("u", x)] for x in (d[0], d[1], d[3])] == [d[0], d[0], d[3]]
    # if load 3 never happened, the run is unbroken
    snaps2 = spark.createDataFrame([("u", d[0]), ("u", d[1]), ("u", d[3])], "rfaster_id string, scrape_dt date")
    h2 = {(r["rfaster_id"], r["scrape_dt"]): r["first_seen_dt"] for r in CUR.first_seen_history(snaps2).collect()}
    assert [h2[("u", x)] for x in (d[0], d[1], d[3])] == [d[0], d[0], d[0]]
    resets = CUR.first_seen_resets(CUR.first_seen_history(snaps)).collect()
    assert [(r["rfaster_id"], r["scrape_dt"], r["previous_load"], r["missed_loads"]) for r in resets] == [("u", d[3], d[1], 1)]


def test_tile_assignment_matches_tile_corners(spark):
    from hearthmap.operators.layers_ops import assign_tiles, grid_tiles

    box = (-97.42, -96.96, 44.11, 44.43)
    tiles = {r["tile_no"]: r for r in grid_tiles(spark, *box).collect()}
    # made-up points: tile centres, a box corner and a point outside
    pts = [(t, (r["east"] + r["west"]) / 2, (r["north"] + r["south"]) / 2) for t, r in tiles.items()]
    pts += [(1000, -97.42, 44.11), (1001, -90.0, 44.2)]
    # a point on an inner edge belongs to the tile south or west of it
    pts += [(2000 + t, r["east"], r["north"]) for t, r in tiles.items()]
    df = spark.createDataFrame(pts, "id int, lon double, lat double")
    got = {r["id"]: r["tile_no"] for r in assign_tiles(df, "lon", "lat", *box).collect()}
    for t in tiles:
        assert got[t] == got[2000 + t] == t
    assert got[1000] == 360 and got[1001] is None


@pytest.mark.parametrize("after", ["x", " {}", "}", "]", ",", "} x"])
def test_text_after_json_is_refused(spark, after):
    body = '{"results": [{"name": "s", "geocodes": {"main": {"latitude": 1.0, "longitude": 2.0}}}]}'
    search = spark.createDataFrame([(1, body + " \n"), (2, body + after), (3, None), (4, "")], "tile_no int, body string")
    points, rejects = store_points_with_rejects(search)
    assert [r["tile_no"] for r in points.collect()] == [1]
    assert {(r["source_key"], r["reason"]) for r in rejects.collect()} == {("2", "bad_body"), ("3", "null_body"), ("4", "bad_body")}
    assert {r["tile_no"]: r["n_results"] for r in saturated_tiles(search).collect()} == {1: 1, 2: 0, 3: 0, 4: 0}
    shape = '{"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}'
    shapes = spark.createDataFrame([(shape,), (shape + after,)], "shape string")
    assert [r[0] is None for r in shapes.select(geojson_parts(F.col("shape"))).collect()] == [False, True]

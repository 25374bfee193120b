"""Spatial joins against independent brute-force computations.

Containment is checked with a winding-number test written here in plain
Python (a different algorithm from the library's crossing count), nearest
stores with an all-pairs scan, on real tables and on hand-made cases.
"""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthmap.functions.geo import EARTH_RADIUS_M
from hearthmap.operators import enrich as EN
from hearthmap.operators import nearest
from hearthmap.operators import spatial as SP
from hearthmap.operators.nearest import store_index
from hearthmap.operators.regions import dissolve_zones, outline
from hearthmap.plans import catalog
from hearthmap.sources import layers as L


def _on_segment(px, py, ax, ay, bx, by):
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by)


def _winding(px, py, ring):
    w = 0
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if ay <= py:
            if by > py and (bx - ax) * (py - ay) - (by - ay) * (px - ax) > 0:
                w += 1
        elif by <= py and (bx - ax) * (py - ay) - (by - ay) * (px - ax) < 0:
            w -= 1
    return w


def _ring(r):
    pts = [(v[0], v[1]) for v in r]
    if len(pts) > 1 and pts[0] == pts[-1]:
        pts = pts[:-1]
    return pts


def inside_part(px, py, part):
    rings = [_ring(r) for r in part]
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
            if _on_segment(px, py, ax, ay, bx, by):
                return False
    if _winding(px, py, rings[0]) == 0:
        return False
    return all(_winding(px, py, hole) == 0 for hole in rings[1:])


def inside_zone(px, py, parts):
    if px is None or py is None:
        return False
    return any(inside_part(px, py, p) for p in parts)


ZONE_SCHEMA = "place_name string, commute_mode string, cutoff_time int, parts array<array<array<array<double>>>>"


def _pairs(spark, points, zones):
    idx = EN.zone_lookup(zones)
    found = EN.with_inside_zones(points, idx)
    rows = found.selectExpr("id", "explode(_inside) AS z").collect()
    return {(r["id"], r["z"]["place_name"], r["z"]["commute_mode"], r["z"]["cutoff_time"]) for r in rows}


def test_point_in_zone_matches_winding_number(spark, sf001):
    cur = catalog.sale_current_table(spark, sf001).selectExpr("mls_id AS id", "lon", "lat")
    zones = catalog.isochrone_zones(spark, sf001)
    got = _pairs(spark, cur, zones)
    pts = cur.collect()
    zs = zones.collect()
    want = {
        (p["id"], z["place_name"], z["commute_mode"], z["cutoff_time"])
        for p in pts
        for z in zs
        if inside_zone(p["lon"], p["lat"], z["parts"])
    }
    assert got == want
    assert len(want) > 0


SQUARE_WITH_HOLE = [
    [[0.0, 0.0], [10.0, 0.0], [10.0, 10.0], [0.0, 10.0], [0.0, 0.0]],
    [[4.0, 4.0], [6.0, 4.0], [6.0, 6.0], [4.0, 6.0], [4.0, 4.0]],
]
NOTCHED = [[[20.0, 0.0], [30.0, 0.0], [30.0, 10.0], [25.0, 5.0], [20.0, 10.0], [20.0, 0.0]]]
SECOND_PART = [[[40.0, 0.0], [42.0, 0.0], [42.0, 2.0], [40.0, 2.0], [40.0, 0.0]]]

HAND_POINTS = [
    (1, 1.0, 1.0, True),  # interior
    (2, 5.0, 5.0, False),  # inside the hole
    (3, 10.0, 5.0, False),  # on an outer edge
    (4, 0.0, 0.0, False),  # on a vertex
    (5, 4.0, 5.0, False),  # on the hole's edge
    (6, 25.0, 8.0, False),  # in the notch of a concave ring
    (7, 25.0, 2.0, True),  # below the notch
    (8, 41.0, 1.0, True),  # in the second part
    (9, 2.0, 10.0, False),  # on the top edge (horizontal)
    (10, 1.0, 5.0, True),  # ray passes through the hole's vertices' latitude band
    (11, 22.0, 5.0, True),  # ray through the notch vertex (25, 5)
    (12, None, None, False),  # no point
]


def test_hand_cases(spark):
    zones = spark.createDataFrame(
        [("a", "CAR", 10, [SQUARE_WITH_HOLE, NOTCHED, SECOND_PART])], ZONE_SCHEMA
    ).select("*", *__import__("hearthmap.functions.geo", fromlist=["x"]).parts_bbox(__import__("pyspark.sql.functions", fromlist=["x"]).col("parts")))
    pts = spark.createDataFrame([(i, x, y) for i, x, y, _ in HAND_POINTS], "id int, lon double, lat double")
    got = {p[0] for p in _pairs(spark, pts, zones)}
    want = {i for i, _, _, inside in HAND_POINTS if inside}
    assert got == want
    parts = [SQUARE_WITH_HOLE, NOTCHED, SECOND_PART]
    for i, x, y, inside in HAND_POINTS:
        assert inside_zone(x, y, parts) == inside, i


coords = st.integers(min_value=-20, max_value=20).map(lambda v: v / 4)


@settings(max_examples=15, deadline=None)
@given(
    n=st.integers(min_value=3, max_value=9),
    radii=st.lists(st.integers(min_value=1, max_value=8), min_size=9, max_size=9),
    shift=st.integers(min_value=0, max_value=8),
    pts=st.lists(st.tuples(coords, coords), min_size=5, max_size=25),
)
def test_containment_ignores_direction_and_start(spark, n, radii, shift, pts):
    ring = [
        [round(radii[k] * math.cos(2 * math.pi * k / n), 3), round(radii[k] * math.sin(2 * math.pi * k / n), 3)]
        for k in range(n)
    ]
    rotated = ring[shift % n :] + ring[: shift % n]
    variants = [ring, ring[::-1], rotated, rotated[::-1]]
    rows = [("p", "CAR", i, [[v + [v[0]]]]) for i, v in enumerate(variants)]
    from pyspark.sql import functions as F

    from hearthmap.functions.geo import parts_bbox

    zones = spark.createDataFrame(rows, ZONE_SCHEMA).select("*", *parts_bbox(F.col("parts")))
    # vertices themselves are tested too: they must be outside
    test_pts = list(pts) + [(v[0], v[1]) for v in ring]
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(test_pts)], "id int, lon double, lat double")
    got = _pairs(spark, df, zones)
    for i, (x, y) in enumerate(test_pts):
        want = inside_zone(x, y, [[ring + [ring[0]]]])
        for k in range(4):
            assert ((i, "p", "CAR", k) in got) == want, (x, y, k)


def _haversine(lat1, lon1, lat2, lon2):
    r = math.pi / 180
    h = math.sin((lat2 - lat1) * r / 2) ** 2 + math.cos(lat1 * r) * math.cos(lat2 * r) * math.sin((lon2 - lon1) * r / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def _brute_nearest(points, stores):
    out = {}
    for pid, lon, lat in points:
        if lon is None or lat is None or not stores:
            out[pid] = (None, None)
            continue
        best = min((_haversine(lat, lon, s_lat, s_lon), name) for name, s_lat, s_lon in stores)
        out[pid] = (best[1], best[0])
    return out


def _nearest(points_df, stores_df, fan_out=4):
    idx = store_index(stores_df, fan_out)
    res = EN.with_nearest_store(points_df, idx).collect()
    return {r["id"]: (r["grocery_store_name"], r["m_to_grocery"]) for r in res}


def test_nearest_store_matches_all_pairs(spark, sf001):
    cur = catalog.sale_current_table(spark, sf001).selectExpr("mls_id AS id", "lon", "lat")
    stores = catalog.store_points(spark, sf001)
    got = _nearest(cur, stores)
    pts = [(r["id"], r["lon"], r["lat"]) for r in cur.collect()]
    st_rows = [(r["name"], r["latitude"], r["longitude"]) for r in stores.collect() if r["latitude"] is not None and r["longitude"] is not None]
    want = _brute_nearest(pts, st_rows)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        if want[k][1] is None:
            assert got[k][1] is None
        else:
            assert got[k][1] == pytest.approx(want[k][1], rel=1e-9)


def test_nearest_store_far_points_ties_and_nulls(spark):
    # made-up stores: two at the same spot (tie goes to the smaller name) and one far away
    stores = spark.createDataFrame(
        [("b store", 44.2, -97.2), ("a store", 44.2, -97.2), ("far", 10.0, 10.0), ("no point", None, None)],
        "name string, latitude double, longitude double",
    )
    pts = spark.createDataFrame(
        [(1, -97.21, 44.21), (2, 0.0, 0.0), (3, None, 44.0), (4, -97.2, 44.21)], "id int, lon double, lat double"
    )
    got = _nearest(pts, stores)
    assert got[1][0] == "a store"
    assert got[2][0] == "far"
    assert got[3] == (None, None)
    assert got[4][1] == pytest.approx(1111.95, abs=0.01)


def test_nearest_store_without_stores(spark):
    stores = spark.createDataFrame([], "name string, latitude double, longitude double")
    pts = spark.createDataFrame([(1, -97.21, 44.21)], "id int, lon double, lat double")
    assert _nearest(pts, stores) == {1: (None, None)}


def _flood_brute(px, py, parts_by_scenario):
    """Strictly inside a part. No listing of the tables lies on an edge."""
    return {period: px is not None and py is not None and any(inside_part(px, py, part) for _, part in parts) for period, parts in parts_by_scenario.items()}


def _flood_classes(spark, points, flood):
    idx = EN.flood_lookup(flood)
    return {r["id"]: r["flood_risk"] for r in EN.with_flood_risk(points, idx).collect()}


def _label(res):
    if res.get(20):
        return "1 in 20 flood risk"
    if res.get(100):
        return "1 in 100 flood risk"
    return "Outside flood map"


def test_flood_risk_matches_brute_force(spark, sf001):
    cur = catalog.sale_current_table(spark, sf001).selectExpr("mls_id AS id", "lon", "lat")
    flood = catalog.flood_zones(spark, sf001)
    got = _flood_classes(spark, cur, flood)
    by = {}
    for r in flood.collect():
        for k, part in enumerate(r["parts"]):
            by.setdefault(r["period"], []).append(((r["feature_no"], k), part))
    for p in cur.collect():
        assert got[p["id"]] == _label(_flood_brute(p["lon"], p["lat"], by)), p


def test_flood_seams_between_touching_parts(spark):
    # two made-up squares touching along x = 1 in the 1-in-20 map
    rows = [
        (20, 1, [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]]),
        (20, 2, [[[[1.0, 0.0], [2.0, 0.0], [2.0, 1.0], [1.0, 1.0], [1.0, 0.0]]]]),
        (100, 3, [[[[-1.0, -1.0], [3.0, -1.0], [3.0, 3.0], [-1.0, 3.0], [-1.0, -1.0]]]]),
    ]
    from pyspark.sql import functions as F

    from hearthmap.functions.geo import parts_bbox

    flood = spark.createDataFrame(rows, "period int, feature_no int, parts array<array<array<array<double>>>>").select(
        "*", *parts_bbox(F.col("parts"))
    )
    pts = spark.createDataFrame(
        [(1, 1.0, 0.5), (2, 0.0, 0.5), (3, 1.5, 0.5), (4, 2.5, 2.5), (5, 5.0, 5.0), (6, 1.0, 0.0)],
        "id int, lon double, lat double",
    )
    got = _flood_classes(spark, pts, flood)
    assert got[1] == "1 in 20 flood risk"  # on the seam
    assert got[2] == "1 in 100 flood risk"  # on the 1-in-20 outline, inside the 1-in-100 map
    assert got[3] == "1 in 20 flood risk"
    assert got[4] == "1 in 100 flood risk"
    assert got[5] == "Outside flood map"
    assert got[6] == "1 in 100 flood risk"  # seam end on the outline


def test_partly_shared_and_overlapping_edges(spark):
    """Made-up rectangles: in the 1-in-20 map two touch along a part of an edge, one
    is stored twice and one lies in another; in the 1-in-100 map two overlap with a
    common line at the bottom."""
    u = 1 / 128

    def box(west, south, east, north):
        return [[[[x * u, y * u] for x, y in ((west, south), (east, south), (east, north), (west, north), (west, south))]]]

    rows = [
        (20, 1, box(0, 0, 1, 1)), (20, 2, box(1, 0.25, 2, 2)), (20, 3, box(0, 0, 1, 1)), (20, 4, box(0.25, 0.25, 0.5, 0.5)),
        (100, 5, box(4, 0, 5, 1)), (100, 6, box(4.5, 0, 5.5, 1)),
    ]
    flood = spark.createDataFrame(rows, "period int, feature_no int, parts array<array<array<array<double>>>>").withColumn("scenario", F.col("period"))
    where = {
        (1, 0.5): 20, (1, 0.25): None, (1, 0.125): None, (1, 1): None, (0.25, 0.25): 20, (0, 0.5): None, (0.5, 0.5): 20,
        (4.75, 0): None, (4.75, 0.5): 100, (5, 0.5): 100, (5, 1): None, (4.5, 0.5): 100, (5.5, 0.5): None,
    }
    pts = spark.createDataFrame([(n, x * u, y * u) for n, (x, y) in enumerate(where)], "id int, lon double, lat double")
    got = _flood_classes(spark, pts, flood)
    assert {at: got[n] for n, at in enumerate(where)} == {at: _label({period: True}) for at, period in where.items()}

    pieces = outline(flood, EN.flood_lookup(flood), [20, 100]).collect()
    around = {20: 0.0, 100: 0.0}
    for r in pieces:
        around[r["period"]] += math.hypot(r["to_lon"] - r["from_lon"], r["to_lat"] - r["from_lat"]) / u
        on_seam = r["period"] == 20 and r["from_lon"] == r["to_lon"] == round(u, 9)
        assert not (on_seam and 0.25 * u < (r["from_lat"] + r["to_lat"]) / 2 < u)
    assert around == pytest.approx({20: 8.0, 100: 5.0}, abs=1e-4)


def _closed_rings(rows):
    """Corners in order by period and ring number, with what each ring is."""
    rings = {}
    for r in sorted(rows, key=lambda r: r["corner_no"]):
        rings.setdefault((r["period"], r["ring_no"], r["is_hole"]), []).append((r["lon"], r["lat"]))
    assert sum(r["corner_no"] == 1 for r in rows) == len(rings)
    return rings


def test_rings_with_holes_and_touching_corners(spark):
    """Made-up map: a frame of four strips around a hole, and two squares that share only a corner."""
    u = 1 / 128
    boxes = [(0, 0, 3, 1), (0, 2, 3, 3), (0, 0, 1, 3), (2, 0, 3, 3), (5, 0, 6, 1), (6, 1, 7, 2)]
    rows = [
        (20, n, [[[[x * u, y * u] for x, y in ((w, s), (e, s), (e, n_), (w, n_), (w, s))]]]) for n, (w, s, e, n_) in enumerate(boxes)
    ]
    flood = spark.createDataFrame(rows, "period int, feature_no int, parts array<array<array<array<double>>>>").withColumn("scenario", F.col("period"))
    rings = _closed_rings(dissolve_zones(flood, EN.flood_lookup(flood), [20, 100]).collect())
    areas = {}
    for (_, ring_no, is_hole), ring in rings.items():
        area = sum((ax * by - bx * ay) / 2 for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1], strict=True)) / u**2
        assert is_hole == (area < 0)
        areas[ring_no] = round(area, 3)
    assert sorted(areas) == [1, 2, 3, 4] and sorted(areas.values()) == [-1, 1, 1, 9]
    assert dissolve_zones(flood.limit(0), EN.flood_lookup(flood), [20, 100]).count() == 0


def test_rings_hold_the_listings_at_risk(spark, sf001):
    """Inside an odd number of a scenario's rings means inside the region."""
    rings = _closed_rings(catalog.dissolve_zones(spark, sf001).collect())
    risks = {r["mls_id"]: r["flood_risk"] for r in catalog.flood_risk(spark, sf001).collect()}
    for p in catalog.sale_current_table(spark, sf001).select("mls_id", "lon", "lat").collect():
        inside = {}
        if p["lon"] is not None and p["lat"] is not None:
            for (period, *_), ring in rings.items():
                inside[period] = inside.get(period, False) != (_winding(p["lon"], p["lat"], ring) != 0)
        assert risks[p["mls_id"]] == _label(inside)
    assert len(set(risks.values())) > 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flags_and_bands_follow_the_pairs(spark, request, folder):
    """Flags and bands, long and pivoted, are what the containment pairs say."""
    from hearthmap.operators import commute as C

    base = request.getfixturevalue(folder)
    pairs = {tuple(r) for r in catalog.point_in_zone(spark, base).collect()}
    pivot = {r["mls_id"]: r for r in catalog.commute_pivot(spark, base).collect()}
    places = sorted(r["place_name"] for r in catalog.places_load(spark, base).collect())
    flags = catalog.commute_flags(spark, base).collect()
    assert len(flags) == len(pivot) * len(C.flag_keys(places))
    for f in flags:
        key = (f["mls_id"], f["place_name"], f["commute_mode"], f["cutoff_time"])
        assert f["inside"] == (key in pairs)
        assert pivot[f["mls_id"]]["flags"][C.flag_name(*key[1:])] == (key in pairs)
    for b in catalog.commute_band(spark, base).collect():
        cuts = [c for c in C.CUTOFFS if (b["mls_id"], b["place_name"], b["commute_mode"], c) in pairs]
        want = f"up_to_{min(cuts)}_min" if cuts else "over_60_or_unknown"
        assert b["band"] == want
        assert pivot[b["mls_id"]]["bands"][C.band_name(b["place_name"], b["commute_mode"])] == want
    assert any(v for r in pivot.values() for v in r["flags"].values())
    for r in pivot.values():
        assert len(r["flags"]) == 165 and len(r["bands"]) == 15


def test_cell_split_index_equals_broadcast_index(spark, sf001):
    """Beyond the broadcast limit the index is split into longitude cells and
    joined with a shuffle; it must find the same pairs."""
    cur = catalog.sale_current_table(spark, sf001).selectExpr("mls_id AS id", "lon", "lat")
    zones = catalog.isochrone_zones(spark, sf001)
    small = SP.zone_index(zones, L.ZONE_KEY)
    split = SP.zone_index(zones, L.ZONE_KEY, broadcast_bytes=0)
    assert small.broadcast and not split.broadcast and split.cell_deg is not None

    def pairs(idx):
        rows = SP.with_zones_containing(cur, idx, "lon", "lat", "_in").selectExpr("id", "explode(_in) AS z").collect()
        return {(r["id"], tuple(r["z"])) for r in rows}

    assert pairs(split) == pairs(small)
    flood = catalog.flood_zones(spark, sf001)
    f_small = SP.zone_index(flood, ["period", "feature_no"])
    f_split = SP.zone_index(flood, ["period", "feature_no"], broadcast_bytes=0)
    a = {r["id"]: r["flood_risk"] for r in EN.with_flood_risk(cur, f_small).collect()}
    b = {r["id"]: r["flood_risk"] for r in EN.with_flood_risk(cur, f_split).collect()}
    assert a == b


def _same_nearest(got, want):
    assert got.keys() == want.keys()
    for k, (name, d) in want.items():
        assert got[k][0] == name
        assert got[k][1] == (None if d is None else pytest.approx(d, rel=1e-9, abs=1e-6))


@settings(max_examples=8, deadline=None)
@given(
    stores=st.lists(st.tuples(st.sampled_from("abcd"), st.integers(-9, 9), st.integers(-9, 9)), max_size=40),
    pts=st.lists(st.tuples(st.integers(-90, 90), st.integers(-90, 90)), min_size=1, max_size=12, unique=True),
)
def test_nearest_store_equals_all_pairs(spark, stores, pts):
    """Few distinct places give many repeated stores and equal distances."""
    stores = [(n, y / 10, x / 10) for n, x, y in stores]
    points = [(i, x / 10, y / 10) for i, (x, y) in enumerate(pts)]
    got = _nearest(
        spark.createDataFrame(points, "id int, lon double, lat double"),
        spark.createDataFrame(stores, "name string, latitude double, longitude double"),
        fan_out=2,
    )
    _same_nearest(got, _brute_nearest(points, stores))


def test_nearest_store_in_a_crowded_place_and_across_the_date_line(spark, monkeypatch):
    """Made-up stores: 3,000 within a few metres, others around the globe, at 180 degrees and near the poles."""
    rng = random.Random(5)
    stores = [(f"crowd {n}", 44.2 + rng.random() / 10**4, -97.2 + rng.random() / 10**4) for n in range(3000)]
    stores += [(f"far {n}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for n in range(200)]
    stores += [("west", 10.0, 179.9), ("east", 10.0, -179.5), ("pole", 89.9, 0.0)]
    points = [(n, rng.uniform(-180, 180), rng.uniform(-90, 90)) for n in range(150)]
    points += [(150 + n, -97.2 + rng.random() / 10**4, 44.2 + rng.random() / 10**4) for n in range(50)]
    points += [(200, -179.95, 10.0), (201, 180.0, 10.0), (202, 180.0, 89.95), (203, -97.2, 44.2), (204, -97.2, 44.2)]
    points_df = spark.createDataFrame(points, "id int, lon double, lat double")
    stores_df = spark.createDataFrame(stores, "name string, latitude double, longitude double")
    want = _brute_nearest(points, stores)
    assert want[200][0] == "west" and want[202][0] == "pole"

    idx = store_index(stores_df)
    assert len(idx.levels) == 3
    for level in idx.levels:
        assert level.select(F.max(F.size(level.columns[1]))).first()[0] <= nearest.FAN_OUT
    _same_nearest(_nearest(points_df, stores_df, nearest.FAN_OUT), want)
    monkeypatch.setattr(nearest, "BROADCAST_ENTRIES", 0)
    _same_nearest(_nearest(points_df, stores_df, nearest.FAN_OUT), want)

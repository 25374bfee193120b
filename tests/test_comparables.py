"""Prices of similar homes nearby against all pairs."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from hearthmap.operators import comparables
from hearthmap.plans import catalog

SCHEMA = "mls_id long, listing_type string, price double, sq_feet_in double, lat double, lon double"


def distance(a, b):
    (y1, x1), (y2, x2) = ((math.radians(v) for v in p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371008.7714 * math.asin(math.sqrt(min(h, 1)))


def all_pairs(rows, radius):
    expected = {}
    for i, kind, price, size, lat, lon in rows:
        own = price / size if price and size and price > 0 and size > 0 else None
        others = []
        if kind is not None and lat is not None and (lat, lon) != (0, 0):
            others = [
                p / s
                for j, k, p, s, y, x in rows
                if j != i and k == kind and p and s and p > 0 and s > 0 and y is not None and (y, x) != (0, 0) and distance((lat, lon), (y, x)) <= radius
            ]
        middle = statistics.median(others) if others else None
        expected[i] = (own, len(others), middle, own / middle if own and middle else None)
    return expected


def found(df):
    return {r["mls_id"]: tuple(r)[1:] for r in df.collect()}


def assert_equal(got, expected):
    assert got.keys() == expected.keys()
    for i, row in expected.items():
        assert got[i][1] == row[1] and got[i] == pytest.approx(row), i


@pytest.mark.parametrize("part_homes", [2000, 7])
def test_comparables_equal_all_pairs_anywhere(spark, monkeypatch, part_homes):
    """Homes in a town, around 180 degrees and a pole, some at one address."""
    monkeypatch.setattr(comparables, "PART_HOMES", part_homes)
    rng = random.Random(4)
    centres = [(44.2, -97.1)] * 4 + [(-17.0, 179.99), (-17.0, -179.99), (89.99, 10.0), (89.99, -170.0)]
    rows = [(0, "House", 1e5, 1e3, 0.0, 0.0), (1, "House", 1e5, 1e3, None, None), (2, None, 1e5, 1e3, 44.2, -97.1), (3, "House", None, 1e3, 44.2, -97.1)]
    for n in range(4, 350):
        lat, lon = rng.choice(centres)
        if n % 5:
            lat, lon = min(90.0, lat + rng.uniform(-0.03, 0.03)), lon + rng.uniform(-0.03, 0.03)
            lon = (lon + 180) % 360 - 180
        rows.append((n, rng.choice(["House", "Apartment"]), rng.choice([0.0, 2e5, 3.5e5, 9e5]), rng.choice([0.0, 900.0, 1500.0]), lat, lon))
    got = found(comparables.price_comparables(spark.createDataFrame(rows, SCHEMA), 1500.0))
    assert_equal(got, all_pairs(rows, 1500.0))
    assert max(r[1] for r in got.values()) > 20


def test_comparables_of_current_listings(spark, sf001):
    current = catalog.sale_current_table(spark, sf001).select("mls_id", "listing_type", "price", "sq_feet_in", "lat", "lon")
    assert_equal(found(catalog.price_comparables(spark, sf001)), all_pairs([tuple(r) for r in current.collect()], 2000.0))

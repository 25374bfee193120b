"""Laws of the jobs: equivalences, round trips, idempotent reruns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hearthmap.functions import parsing as P
from hearthmap.operators import current as CUR
from hearthmap.operators import rental_clean as RC
from hearthmap.plans import catalog
from hearthmap.plans import jobs as JB
from hearthmap.sources import store_csv as CSV
from hearthmap.sources.tables import read_table
from hearthmap.streaming import jobs as stream_jobs


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_history_equals_repeated_carry(spark, sf0001):
    feed = read_table(spark, sf0001, "rental_feed")
    snaps = RC.rental_daily_snapshots(feed, catalog.RENTAL_ORIGIN).cache()
    history = CUR.first_seen_history(snaps)
    days = sorted(r[0] for r in snaps.select("scrape_dt").distinct().collect())[:12]
    prev = None
    for d in days:
        kept, _ = CUR.one_row_per_id(snaps.where(F.col("scrape_dt") == d), "rfaster_id")
        cur = CUR.rental_conform(CUR.carry_first_seen(kept, prev)).cache()
        want = {r[0]: r[1] for r in history.where(F.col("scrape_dt") == d).select("rfaster_id", "first_seen_dt").collect()}
        got = {r[0]: r[1] for r in cur.select("rfaster_id", "first_seen_dt").collect()}
        assert got == want, d
        prev = cur
    snaps.unpersist()


def test_current_table_one_row_per_id(spark, odd):
    cur = catalog.sale_current_table(spark, odd)
    assert cur.count() == cur.select("mls_id").distinct().count()
    rcur = catalog.rental_current_table(spark, odd)
    assert rcur.count() == rcur.select("rfaster_id").distinct().count()


def test_wide_keeps_row_count(spark, odd):
    assert catalog.sale_enriched_wide(spark, odd).count() == catalog.sale_current_table(spark, odd).count()
    assert catalog.rental_enriched_wide(spark, odd).count() == catalog.rental_current_table(spark, odd).count()


def test_store_csv_round_trip_keeps_odd_text(spark):
    # made-up store names that stress CSV quoting
    rows = [
        ("Smith, Jones & Co", 44.1, -97.1),
        ('The "Best" Market', 44.123456789012345, -97.98765432109876),
        ("  padded  ", None, -97.0),
        ("Épicerie Noël", 44.0, None),
        ("line\nbreak", 1e-12, 123456789.125),
        ("", 0.0, -0.0),
        (None, 44.5, -97.5),
    ]
    df = spark.createDataFrame(rows, "name string, latitude double, longitude double")
    back = CSV.store_csv_roundtrip(df, os.path.join(_fresh(), "stores"))
    assert _bag(back) == _bag(df)


def test_backfill_reruns_change_nothing(spark, sf0001):
    root = _fresh()
    feed = read_table(spark, sf0001, "sale_feed")
    days = feed.agg(F.min("scrape_day"), F.max("scrape_day")).first()
    mid = dt.datetime.combine(days[0] + (days[1] - days[0]) / 2, dt.time(2))
    feeds = {"sale": (feed, catalog.SALE_ORIGIN)}
    first = _bag(JB.snapshot_backfill(spark, feeds, [(mid, False)], root))
    snap1 = _bag(spark.read.parquet(f"{root}/snapshots/sale"))
    again = _bag(JB.snapshot_backfill(spark, feeds, [(mid, False)], root))
    assert first == again
    assert _bag(spark.read.parquet(f"{root}/snapshots/sale")) == snap1
    # each written day equals the batch clean of that day's rows landed by the run
    seen = feed.where(F.col("landed_at") <= F.lit(mid))
    want = catalog.SC.sale_daily_snapshots(seen, catalog.SALE_ORIGIN)
    got = spark.read.parquet(f"{root}/snapshots/sale").select(*catalog.SC.SNAPSHOT_COLUMNS)
    assert _bag(got) == _bag(want)
    # a forced run at the end rewrites every day from all rows
    end = dt.datetime(9999, 1, 1)
    JB.snapshot_backfill(spark, feeds, [(end, True)], root)
    full = catalog.SC.sale_daily_snapshots(feed, catalog.SALE_ORIGIN)
    got = spark.read.parquet(f"{root}/snapshots/sale").select(*catalog.SC.SNAPSHOT_COLUMNS)
    assert _bag(got) == _bag(full)


def test_daily_refresh_is_idempotent(spark, sf0001):
    root = _fresh()
    lay = catalog.layers(spark, sf0001)
    feed = read_table(spark, sf0001, "rental_feed")
    day = CUR.latest_day(feed, "scrape_day")
    a = _bag(JB.daily_refresh(spark, "rental", feed, day, catalog.RENTAL_ORIGIN, root, lay))
    b = _bag(JB.daily_refresh(spark, "rental", feed, day, catalog.RENTAL_ORIGIN, root, lay))
    assert a == b
    want = _bag(catalog.all_profile_matches(spark, sf0001).where(F.col("profile") == "rental"))
    assert a == want


def test_price_drops_match_a_plain_scan(spark, sf001):
    snaps = catalog.sale_daily_snapshots(spark, sf001).select("mls_id", "scrape_dt", "price").collect()
    per_day = {}
    for r in snaps:
        key = (r["mls_id"], r["scrape_dt"])
        if key not in per_day or (r["price"] is not None and (per_day[key] is None or r["price"] < per_day[key])):
            per_day[key] = r["price"] if key not in per_day else min(x for x in (per_day[key], r["price"]) if x is not None)
    want = set()
    by_id = {}
    for (i, d), p in sorted(per_day.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        if p is None:
            continue
        prev = by_id.get(i)
        if prev is not None and p < prev[1]:
            want.add((i, d, prev[0], prev[1], p))
        by_id[i] = (d, p)
    got = {
        (r["mls_id"], r["scrape_dt"], r["previous_day"], r["previous_price"], r["price"])
        for r in catalog.price_drops(spark, sf001).collect()
    }
    assert got == want


def test_rental_supply_counts_every_current_unit(spark, odd):
    cur = catalog.rental_current_table(spark, odd)
    supply = catalog.rental_supply(spark, odd).collect()
    assert sum(r["units"] for r in supply) == cur.count()
    for r in supply:
        assert 0.0 <= r["share_new"] <= 1.0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_all_matches_equal_each_profile(spark, request, folder):
    """The shared ranking of every profile equals ranking each profile alone."""
    from hearthmap.operators import profiles as PR

    base = request.getfixturevalue(folder)
    lay = catalog.layers(spark, base)
    ws = catalog.sale_enriched_wide(spark, base, lay=lay)
    wr = catalog.rental_enriched_wide(spark, base, lay=lay)
    got = _bag(catalog._all_matches(ws, wr))
    want = Counter()
    for p in PR.SALE_PROFILES + PR.RENTAL_PROFILES:
        rows, _ = JB.profile_outputs(ws if p.feed == "sale" else wr, [p])
        want += _bag(rows)
    assert got == want
    assert sum(got.values()) > 0


def test_newest_agrees_with_the_newest_flags(spark, sf001):
    matches = catalog.all_profile_matches(spark, sf001).where("newest").collect()
    sale = {(r["profile"], str(r["mls_id"])) for r in catalog.sale_newest(spark, sf001).collect()}
    rental = {r["rfaster_id"] for r in catalog.rental_newest(spark, sf001).collect()}
    assert sale == {(r["profile"], r["listing_id"]) for r in matches if r["profile"] != "rental"}
    assert rental == {r["listing_id"] for r in matches if r["profile"] == "rental"}


@pytest.mark.parametrize("zone", ["UTC", "America/Edmonton"])
def test_wall_clock_times_ignore_the_session_zone(spark, zone):
    """2:30 on 8 March 2026 does not exist in Edmonton, where clocks skip an hour."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.createDataFrame([("2026-03-08 2:30:00 AM", "2:30am", "639084402001234567")], "c string, t string, n string")
        changed, departs, inserted = row.select(
            P.price_change_ts(F.col("c")), P.clock_ts(F.lit("2026-03-08"), F.col("t")), P.ticks_ts(F.col("n"))
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert changed == departs == dt.datetime(2026, 3, 8, 2, 30)
    assert inserted == dt.datetime(1, 1, 1) + dt.timedelta(microseconds=63908440200123456)


def test_large_days_are_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(200_000).selectExpr("sha2(string(id), 256) text", "date'2026-05-01' scrape_dt", "date'2026-05-01' scrape_day")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        stream_jobs._write_days(rows.drop("scrape_day"), rows.drop("scrape_dt"), str(tmp_path), "sale")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(list((tmp_path / "snapshots/sale/scrape_dt=2026-05-01").glob("*.parquet"))) > 3


def test_store_names_that_look_like_markers_survive_csv(spark, tmp_path):
    names = [None, "", "\\N", "\\\\N", "\\", ' "a", \n b ']
    stores = spark.createDataFrame([(n, 1.0, 2.0) for n in names], "name string, latitude double, longitude double")
    assert {r["name"] for r in CSV.store_csv_roundtrip(stores, str(tmp_path / "stores")).collect()} == set(names)

"""Alerts are sent once, whatever runs are repeated, and tables take several writers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthmap.operators import alerts as AL
from hearthmap.operators.alerts import send_alerts
from hearthmap.plans import catalog
from hearthmap.plans import jobs as JB

MATCHES = "profile string, listing_id string, alert_day date, link string, price double, flood_risk string"


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_alerts_equal_the_first_day_that_matches(spark, sf0001):
    sent = {(r["profile"], r["listing_id"]): r for r in catalog.match_alerts(spark, sf0001).collect()}
    day = max(r["alert_day"] for r in sent.values() if r["profile"] != "rental")
    current = catalog.all_profile_matches(spark, sf0001, day).where("profile <> 'rental'").collect()
    assert current and all(sent[r["profile"], r["listing_id"]]["alert_day"] <= day for r in current)
    new = {k: r for k, r in sent.items() if r["alert_day"] == day and k[0] != "rental"}
    today = {(r["profile"], r["listing_id"]): (r["link"], r["price"], r["flood_risk"]) for r in current}
    assert new and all(today[k] == (r["link"], r["price"], r["flood_risk"]) for k, r in new.items())


def test_homes_are_located_once_for_all_days(spark, sf0001, monkeypatch):
    located, enrich = [], AL.EN.enrich
    monkeypatch.setattr(AL.EN, "enrich", lambda homes, layers: located.append(homes) or enrich(homes, layers))
    AL.daily_matches(catalog.sale_daily_snapshots(spark, sf0001), "sale", catalog.layers(spark, sf0001))
    assert located[0].count() == located[0].select("lon", "lat").distinct().count() > 0


def test_forced_run_without_clean_rows_empties_the_day(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/sale_feed.parquet")
    first, second = sorted(r[0] for r in feed.select("scrape_day").distinct().collect())[:2]
    two = feed.where(F.col("scrape_day") <= F.lit(second))
    end = dt.datetime(9999, 1, 1)
    before = JB.snapshot_backfill(spark, {"sale": (two, "https://x")}, [(end, False)], str(tmp_path)).collect()
    assert len(before) == 2 and all(r["rows"] > 0 for r in before)
    refused = two.withColumn("MlsNumber", F.when(F.col("scrape_day") > F.lit(first), F.col("MlsNumber")))
    after = JB.snapshot_backfill(spark, {"sale": (refused, "https://x")}, [(end, True)], str(tmp_path)).collect()
    assert {r["scrape_dt"]: r["rows"] > 0 for r in after} == {first: False, second: True}
    assert JB.read_snapshots(spark, str(tmp_path), "sale").where(F.col("scrape_dt") == F.lit(first)).count() == 0

"""Alerts: each home is announced once to each saved search that it matches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.operators import current as CUR
from hearthmap.operators import enrich as EN
from hearthmap.operators import profiles as PR
from hearthmap.session import materialize
from hearthmap.sources import versioned as V

ALERT_KEY = ["profile", "listing_id"]


def daily_matches(snapshots: DataFrame, feed: str, layers: EN.Layers) -> DataFrame:
    """The saved searches' matches on each day of ``snapshots``, all days in one pass.

    A day's listings are those of its current table, one row for each id. They
    are located only if a search can still match them.
    """
    key, conform, profiles = {
        "sale": ("mls_id", CUR.sale_conform, PR.SALE_PROFILES),
        "rental": ("rfaster_id", CUR.rental_conform, PR.RENTAL_PROFILES),
    }[feed]
    listed = conform(CUR.one_row_per_id_per_day(snapshots, key, "scrape_dt")[0])
    # a home stays where it is from day to day, so each point is located once
    candidates = materialize(PR.open_to(listed, profiles))
    points = EN.enrich(materialize(candidates.select("lon", "lat").distinct()), layers)
    features = [c for c in points.columns if c not in ("lon", "lat")]
    points = points.select(F.col("lon").alias("_lon"), F.col("lat").alias("_lat"), *features)
    same_point = F.col("lon").eqNullSafe(F.col("_lon")) & F.col("lat").eqNullSafe(F.col("_lat"))
    located = materialize(candidates.join(points, same_point).drop("_lon", "_lat"))
    found = [
        PR.matches(located, p).select(
            F.lit(p.name).alias("profile"), F.col(key).cast("string").alias("listing_id"), F.col("scrape_dt").alias("alert_day"), "link", "price", "flood_risk"
        )
        for p in profiles
    ]
    return reduce(DataFrame.unionByName, found)


def send_alerts(spark: SparkSession, matches: DataFrame, root: str) -> DataFrame:
    """Record the first match of every home that was not announced before; return these alerts.

    The record at ``root`` keeps all alerts ever sent. Alerts count once their
    commit is written, so a run that was cut short adds nothing and can be
    repeated, and a day that runs again, or in two jobs at once, adds its alerts
    only once. ``matches`` may hold one day or many.
    """
    details = [c for c in matches.columns if c not in ALERT_KEY]
    first = matches.groupBy(*ALERT_KEY).agg(F.min(F.struct("alert_day", *[c for c in details if c != "alert_day"])).alias("a"))
    first = first.select(*ALERT_KEY, "a.*")
    return V.add_rows(spark, root, lambda sent: first if sent is None else first.join(sent, ALERT_KEY, "left_anti"))

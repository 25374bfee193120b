"""Jobs that write: layer loads, snapshot backfills and the daily refreshes.

Every job writes under a ``work_root`` folder on shared storage and is safe
to rerun: day snapshots overwrite only their own partitions, tables are
replaced by committing a new version, and a manifest records which run wrote
each day so a restarted run skips finished days.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthmap.operators import current as CUR
from hearthmap.operators import enrich as EN
from hearthmap.operators import profiles as PR
from hearthmap.operators import rental_clean as RC
from hearthmap.operators import report as RP
from hearthmap.operators import sale_clean as SC
from hearthmap.session import materialize
from hearthmap.sources import layers as L
from hearthmap.sources import pages as PG
from hearthmap.sources import store_csv as CSV
from hearthmap.sources import versioned as V

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("scrape_dt", T.DateType()),
        T.StructField("written_for", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)


# --- location layers ------------------------------------------------------------


def location_layers_load(
    spark: SparkSession,
    places: DataFrame,
    isochrones: DataFrame,
    flood_features: DataFrame,
    store_search: DataFrame,
    work_root: str,
) -> DataFrame:
    """Validate and store every location layer; report rows written and refused.

    Stores go through CSV with a header and are read back with a schema
    before the store table is replaced. Each table is replaced by committing
    a new version only after it is complete.
    """
    zones, zone_rej = L.isochrone_zones_with_rejects(isochrones)
    flood, flood_rej = L.flood_zones_with_rejects(flood_features)
    stores, store_rej = L.store_points_with_rejects(store_search)
    rejects = zone_rej.unionByName(flood_rej).unionByName(store_rej)

    csv_path = f"{work_root}/stores_csv/{_stamp()}"
    stores_back = CSV.store_csv_roundtrip(stores, csv_path)

    written = {
        "places": V.write_version(L.places_load(places), f"{work_root}/places"),
        "zones": V.write_version(zones, f"{work_root}/zones"),
        "flood": V.write_version(flood, f"{work_root}/flood"),
        "stores": V.write_version(stores_back, f"{work_root}/stores"),
    }
    rej = V.write_version(rejects, f"{work_root}/layer_rejects")
    rej_counts = rej.groupBy("layer").agg(F.count(F.lit(1)).alias("rows_rejected"))
    out = None
    for layer, df in written.items():
        row = df.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(layer).alias("layer"), "rows_written")
        out = row if out is None else out.unionByName(row)
    return out.join(rej_counts, "layer", "left").select(
        "layer", "rows_written", F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected")
    )


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _stamp() -> str:
    return _now().strftime("%Y%m%dT%H%M%S%f")


# --- snapshots ------------------------------------------------------------------------


def _clean(feed: str, raw: DataFrame, origin: str) -> tuple[DataFrame, DataFrame]:
    return SC.sale_clean(raw, origin) if feed == "sale" else RC.rental_clean(raw, origin)


def _manifest(spark: SparkSession, work_root: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{work_root}/manifest")
    except Exception as exc:  # no manifest before the first written day
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        raise


def write_day_snapshots(
    feed: str, raw: DataFrame, origin: str, work_root: str, run_instant: dt.datetime, force: bool
) -> list[dt.date]:
    """One backfill run for one feed: clean and write the days it owns.

    The run sees raw rows landed at or before ``run_instant``. Without
    ``force`` it writes only days that have no snapshot yet; with it, every
    day with rows. Days are written with dynamic partition overwrite (a
    rerun replaces the same partitions with the same rows) and then recorded
    in the manifest; the latest manifest entry of a day names its run. A day
    without a single clean row is recorded with no rows, and readers pass over
    what an earlier run may have written for it.
    """
    spark = raw.sparkSession
    instant = F.lit(run_instant.isoformat(sep=" ")).cast("timestamp_ntz")  # as text, no time zone is applied
    seen = raw.where(F.col("landed_at") <= instant)
    days = seen.select(F.col("scrape_day").alias("scrape_dt")).distinct()
    if not force:
        done = _manifest(spark, work_root).where(F.col("feed") == feed).select("scrape_dt")
        days = days.join(done, "scrape_dt", "left_anti")
    todo = sorted(r["scrape_dt"] for r in days.collect())
    if not todo:
        return []
    rows = seen.where(F.col("scrape_day").isin(todo))
    snapshot, quarantine = _clean(feed, rows, origin)
    found = Observation()
    (
        snapshot.observe(found, F.collect_set("scrape_dt").alias("days"))
        .hint("rebalance", "scrape_dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("scrape_dt")
        .parquet(f"{work_root}/snapshots/{feed}")
    )
    (
        quarantine.hint("rebalance", "scrape_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("scrape_day")
        .parquet(f"{work_root}/quarantine/{feed}")
    )
    counts = {}
    if days := found.get["days"]:
        written = spark.read.parquet(f"{work_root}/snapshots/{feed}").where(F.col("scrape_dt").isin(days))
        counts = {r["scrape_dt"]: r["count"] for r in written.groupBy("scrape_dt").count().collect()}
    entries = [(feed, day, None, counts.get(day, 0), _now()) for day in todo]
    entries = spark.createDataFrame(entries, MANIFEST_SCHEMA).withColumn("written_for", instant)
    entries.coalesce(1).write.parquet(f"{work_root}/manifest/{uuid.uuid4().hex}")
    return todo


def snapshot_backfill(
    spark: SparkSession,
    feeds: dict[str, tuple[DataFrame, str]],
    runs: list[tuple[dt.datetime, bool]],
    work_root: str,
) -> DataFrame:
    """Apply backfill runs in order; return (feed, scrape_dt, written_for, rows).

    ``feeds`` maps a feed name to its raw rows and site origin. The result
    is the manifest's latest entry per feed and day.
    """
    for instant, force in runs:
        for feed, (raw, origin) in feeds.items():
            write_day_snapshots(feed, raw, origin, work_root, instant, force)
    m = _manifest(spark, work_root)
    latest = m.groupBy("feed", "scrape_dt").agg(F.max(F.struct("recorded_at", "written_for", "rows")).alias("w"))
    return latest.select("feed", "scrape_dt", "w.written_for", "w.rows")


def read_snapshots(spark: SparkSession, work_root: str, feed: str) -> DataFrame:
    """A feed's day snapshots, without days that lost all their rows in a later run."""
    entries = _manifest(spark, work_root).where(F.col("feed") == feed)
    latest = entries.groupBy("scrape_dt").agg(F.max_by("rows", "recorded_at").alias("rows"))
    emptied = [r["scrape_dt"] for r in latest.where("rows = 0").collect()]
    return spark.read.parquet(f"{work_root}/snapshots/{feed}").where(~F.col("scrape_dt").isin(emptied))


def write_repeated_ids(extra: DataFrame, path: str) -> None:
    """Keep the rows that lost to another of their id; a day written again replaces its rows."""
    extra.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("scrape_dt").parquet(path)


def read_snapshot_day(spark: SparkSession, work_root: str, feed: str, day: dt.date) -> DataFrame:
    """One day's snapshot; the day filter prunes to that partition's files."""
    return read_snapshots(spark, work_root, feed).where(F.col("scrape_dt") == F.lit(day))


# --- daily refreshes ----------------------------------------------------------------

# A run instant after every landed row: the daily job cleans all landed rows.
END_OF_TIME = dt.datetime(9999, 12, 31, 23, 59, 59)


def previous_rental_current(spark: SparkSession, work_root: str, load_day: dt.date) -> DataFrame | None:
    """The committed current rental table of the load just before ``load_day``.

    None when there is none, or when the committed version is not of the
    previous load (a load was skipped or replayed); first-seen dates are then
    rebuilt from the snapshot history instead of carried.
    """
    last = V.latest_commit(spark, f"{work_root}/current/rental")
    if last is None:
        return None
    loads = read_snapshots(spark, work_root, "rental").where(F.col("scrape_dt") < F.lit(load_day))
    prev_load = loads.agg(F.max("scrape_dt")).first()[0]
    prev = spark.read.parquet(last["path"])
    prev_day = prev.agg(F.max("scrape_dt")).first()[0]
    if prev_load is None or prev_day != prev_load:
        return None
    return prev


def profile_outputs(wide: DataFrame, profiles: list[PR.Profile]) -> tuple[DataFrame, list]:
    rows, reports = None, []
    for p in profiles:
        ranked = PR.run_profile(wide, p)
        key = "mls_id" if p.feed == "sale" else "rfaster_id"
        extra = ["mls_insert_dt", "price_change_dt"] if p.feed == "sale" else ["first_seen_dt"]
        top = PR.newest(ranked.select(key, *extra), p).select(key, F.lit(True).alias("newest"))
        flagged = ranked.join(top, key, "left").withColumn("newest", F.coalesce("newest", F.lit(False)))
        cols = [c for c in ranked.columns]
        reports.append((p.name, "all", ranked, cols))
        reports.append((p.name, "newest", flagged.where("newest").select(*cols), cols))
        out = flagged.select(
            F.lit(p.name).alias("profile"),
            F.col(key).cast("string").alias("listing_id"),
            "position",
            "link",
            "price",
            "flood_risk",
            "newest",
        )
        rows = out if rows is None else rows.unionByName(out)
    return rows, reports


def refresh_wide(current: DataFrame, lay: EN.Layers, work_root: str, feed: str) -> DataFrame:
    """Recompute the whole wide table and commit it as a new version.

    On failure the previous version stays readable and a stale marker is
    recorded beside it before the error is raised again.
    """
    root = f"{work_root}/wide/{feed}"
    try:
        return V.write_version(EN.enrich(current, lay), root)
    except Exception:
        log.exception("wide %s refresh failed; previous version left in place and marked stale", feed)
        spark = current.sparkSession
        spark.createDataFrame([(feed, _stamp())], "feed string, failed_at string").write.mode("append").parquet(
            f"{root}/_stale"
        )
        raise


def daily_refresh(
    spark: SparkSession,
    feed: str,
    raw_feed: DataFrame,
    load_day: dt.date,
    origin: str,
    work_root: str,
    lay: EN.Layers,
) -> DataFrame:
    """The daily job for one feed and day, end to end; returns its profile rows.

    Steps: land the day's raw pages; read them back and write the day's
    snapshot unless it exists; replace the current table (carrying first-seen
    dates for rentals); refresh the wide table; run the saved searches and
    publish all and newest matches, overwriting the previous report.
    """
    day_raw = raw_feed.where(F.col("scrape_day") == F.lit(load_day))
    PG.land_pages(day_raw, feed, f"{work_root}/landing")
    write_day_snapshots(feed, raw_feed, origin, work_root, END_OF_TIME, force=False)
    day = read_snapshot_day(spark, work_root, feed, load_day)

    if feed == "sale":
        current, extra = CUR.sale_current(day, load_day)
        profiles = PR.SALE_PROFILES
    else:
        kept, extra = CUR.one_row_per_id(day, "rfaster_id")
        prev_df = previous_rental_current(spark, work_root, load_day)
        if prev_df is not None:
            current = CUR.rental_conform(CUR.carry_first_seen(kept, prev_df))
        else:
            snaps = read_snapshots(spark, work_root, "rental").where(F.col("scrape_dt") <= F.lit(load_day))
            history = CUR.first_seen_history(snaps)
            current = CUR.rental_current(snaps, load_day, history)[0]
        profiles = PR.RENTAL_PROFILES

    write_repeated_ids(extra, f"{work_root}/quarantine/{feed}_repeated_ids")
    current = materialize(current)
    CUR.assert_unique(current, "mls_id" if feed == "sale" else "rfaster_id")
    current = V.write_version(current, f"{work_root}/current/{feed}", note=str(load_day))
    wide = refresh_wide(current, lay, work_root, feed)
    rows, reports = profile_outputs(wide, profiles)
    RP.write_reports(reports, f"{work_root}/reports/{feed}")
    return rows

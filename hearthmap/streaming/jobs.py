"""Streaming forms of the daily jobs, built on :mod:`day_loads`.

* :func:`sale_snapshot_stream` writes each completed day's for-sale snapshot
  once, as the batch job would from the same rows.
* :func:`rental_first_seen_stream` writes each completed day's rental
  snapshot and then loads it into the current rental table, carrying
  first-seen dates from the previous load's version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.operators import current as CUR
from hearthmap.operators import rental_clean as RC
from hearthmap.operators import sale_clean as SC
from hearthmap.plans.jobs import write_repeated_ids
from hearthmap.sources import versioned as V
from hearthmap.sources.schemas import RENTAL_FEED, SALE_FEED
from hearthmap.streaming.day_loads import run_day_stream


def _write_days(snapshot: DataFrame, quarantine: DataFrame, root: str, feed: str) -> None:
    (
        snapshot.hint("rebalance", "scrape_dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("scrape_dt")
        .parquet(f"{root}/snapshots/{feed}")
    )
    (
        quarantine.hint("rebalance", "scrape_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("scrape_day")
        .parquet(f"{root}/quarantine/{feed}")
    )


def sale_snapshot_stream(
    spark: SparkSession, source_dir: str, work_root: str, sale_origin: str, files_per_batch: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Run the for-sale snapshot stream; return (all snapshot rows, late rows per day)."""

    def on_complete(rows: DataFrame, days: list[dt.date]) -> None:
        snapshot, quarantine = SC.sale_clean(rows, sale_origin)
        _write_days(snapshot, quarantine, work_root, "sale")

    loader = run_day_stream(spark, source_dir, SALE_FEED, f"{work_root}/stream/sale", on_complete, files_per_batch)
    snaps = spark.read.parquet(f"{work_root}/snapshots/sale").select(*SC.SNAPSHOT_COLUMNS)
    return snaps, loader.late_counts()


def load_rental_days(spark: SparkSession, work_root: str, days: list[dt.date]) -> None:
    """Load consecutive rental days into the current table, one version per day.

    All days of a batch are settled in one distributed pass: one row per unit
    and day is kept, and first-seen dates run over the previous load's table
    (load 0) and the new loads with the gaps-and-islands rule, so a unit
    present since before the batch keeps its carried date. Loading a day again
    replaces what it gave before. A day without any clean row is not a load.
    """
    root = f"{work_root}/current/rental"
    rows = spark.read.parquet(f"{work_root}/snapshots/rental").where(F.col("scrape_dt").isin(days))
    todo = sorted(r["scrape_dt"] for r in rows.select("scrape_dt").distinct().collect())
    if not todo:
        return
    last = V.latest_commit(spark, root)
    before = V.latest_commit(spark, root, F.col("note") < F.lit(str(todo[0])))
    prev = spark.read.parquet(before["path"]) if before is not None else None
    kept, extra = CUR.one_row_per_id_per_day(rows, "rfaster_id", "scrape_dt")
    write_repeated_ids(extra, f"{work_root}/quarantine/rental_repeated_ids")
    dated = CUR.carry_first_seen_over_loads(kept, prev, todo)
    version = int(last["version"]) + 1 if last is not None else 1
    V.write_versions(CUR.rental_conform(dated), root, "scrape_dt", todo, version)


def rental_first_seen_stream(
    spark: SparkSession, source_dir: str, work_root: str, rental_origin: str, files_per_batch: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Run the rental stream; return (current table after the last load, late rows per day)."""

    def on_complete(rows: DataFrame, days: list[dt.date]) -> None:
        snapshot, quarantine = RC.rental_clean(rows, rental_origin)
        _write_days(snapshot, quarantine, work_root, "rental")
        load_rental_days(spark, work_root, days)

    loader = run_day_stream(spark, source_dir, RENTAL_FEED, f"{work_root}/stream/rental", on_complete, files_per_batch)
    current = V.read_current(spark, f"{work_root}/current/rental")
    return current, loader.late_counts()

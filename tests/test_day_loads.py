"""Loading landed days: how the rows of a batch are stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hearthmap.streaming.day_loads import run_day_stream


def test_rows_of_one_landed_file_are_dealt_to_all_tasks(spark, tmp_path):
    day = F.date_add(F.lit(dt.date(2026, 5, 1)), (F.col("id") % 2).cast("int"))
    rows = spark.range(1000).select("id", day.alias("scrape_day"), F.lit(dt.datetime(2026, 5, 3)).alias("landed_at"))
    rows.coalesce(1).write.parquet(f"{tmp_path}/landed")
    loaded = []
    run_day_stream(spark, f"{tmp_path}/landed", rows.schema, f"{tmp_path}/state", lambda of_days, days: loaded.append((days, of_days.count())))
    assert loaded == [([dt.date(2026, 5, 1)], 500), ([dt.date(2026, 5, 2)], 500)]
    stored = spark.read.parquet(f"{tmp_path}/state/arrived/b=0").groupBy(F.input_file_name()).count().collect()
    assert len(stored) == spark.sparkContext.defaultParallelism and max(r["count"] for r in stored) < 200

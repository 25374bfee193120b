"""Rows that a clean load refuses: reported, counted, or a reason to stop."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hearthmap.operators.rental_clean import rental_clean
from hearthmap.operators.sale_clean import sale_clean, sale_rejects


@pytest.mark.parametrize("feed, clean", [("sale_feed", sale_clean), ("rental_feed", rental_clean)])
def test_refused_rows_are_counted_or_stop_the_load(spark, sf001, feed, clean):
    rows = spark.read.parquet(f"{sf001}/{feed}.parquet")
    counted = Observation()
    snapshot, quarantine = clean(rows, "https://x", counted=counted)
    snapshot.collect()
    refused = quarantine.collect()
    assert counted.get["refused"] == len(refused) > 0 and counted.get["checked"] > len(refused)
    with pytest.raises(Exception, match="refused row: (null|bad)_"):
        clean(rows, "https://x", strict=True)[0].collect()


def test_integers_too_large_for_their_column_are_refused(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/sale_feed.parquet")
    sound = rows.join(sale_rejects(rows).select("Id"), "Id", "left_anti").where("Property.Type <> 'Vacant Land'")
    sound = spark.createDataFrame(sound.select(rows.columns).take(1), rows.schema)
    assert sale_clean(sound, "https://x", strict=True)[0].count() == 1
    spaces = sound.withColumn("Property", F.col("Property").withField("ParkingSpaceTotal", F.lit("99999999999")))
    ticks = sound.withColumn("InsertedDateUTC", F.lit("9" * 30))
    assert [r["reason"] for r in sale_rejects(spaces.unionByName(ticks)).collect()] == ["bad_parking_spaces", "bad_inserted"]

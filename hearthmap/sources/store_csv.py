r"""Store points as CSV files with a header, read back with an explicit schema.

Options are set on both sides so text survives exactly: whitespace is kept
(the writer trims by default), quotes are escaped by doubling, NULL is
written as the marker ``\N`` so it stays apart from an empty name (written
as ``""``), and doubles are written in their shortest round-tripping form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.sources.schemas import STORES_CSV

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def write_stores_csv(stores: DataFrame, path: str) -> None:
    # a name that starts with a backslash gets another, so none can look like the NULL marker
    name = F.when(F.col("name").startswith("\\"), F.concat(F.lit("\\"), "name")).otherwise(F.col("name"))
    (
        stores.select(name.alias("name"), "latitude", "longitude")
        .write.mode("errorifexists")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"})
        .option("quoteAll", "false")
        .csv(path)
    )


def read_stores_csv(spark: SparkSession, path: str) -> DataFrame:
    stores = spark.read.schema(STORES_CSV).options(**CSV_OPTIONS).csv(path)
    return stores.withColumn("name", F.regexp_replace("name", r"^\\", ""))


def store_csv_roundtrip(stores: DataFrame, path: str) -> DataFrame:
    """Write stores to ``path`` as CSV and return the rows read back."""
    write_stores_csv(stores, path)
    return read_stores_csv(stores.sparkSession, path)

"""Reading the landed input tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthmap.sources.schemas import RAW_TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table from ``base_dir`` with its declared schema.

    The schema is applied rather than inferred, so a file that drifts from the
    declared types fails loudly instead of silently changing column types.
    """
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def sale_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sale_feed")


def rental_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rental_feed")

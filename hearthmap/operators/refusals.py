"""What a clean load does with the rows that it must refuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def accepted(rows: DataFrame, strict: bool = False, counted: Observation | None = None) -> DataFrame:
    """The rows without a ``reason`` to refuse them.

    With ``strict``, the first row that has one stops the job with an error that
    names the reason, instead of being left out. ``counted`` gets the number of
    rows that were ``checked`` and ``refused`` in the same pass.
    """
    if counted is not None:
        rows = rows.observe(counted, F.count(F.lit(1)).alias("checked"), F.count("reason").alias("refused"))
    good = F.col("reason").isNull()
    if strict:
        good = F.when(good, True).otherwise(F.raise_error(F.concat(F.lit("refused row: "), "reason")).cast("boolean"))
    return rows.where(good)

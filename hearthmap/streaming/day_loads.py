"""Continuous day loads: process each scrape day once it is complete.

Pages land as files. A scrape day is complete when a row of a later scrape
day lands; its load is the day's rows landed by then. When a run ends, the days
still open are loaded with what has landed so far and stay open: the next run
adds their later rows and loads them again, so several runs give the same days
as one. Rows that land after their day completed are not applied; they are
counted per day in a side table.

The stream is a file source read with ``foreachBatch``. Completion is a
global fact (the latest scrape day seen), not a per-key one, so the state
lives in small tables beside the output instead of in keyed operator state:

* ``batches``: one record per finished micro-batch (latest day seen, the
  folder holding rows of days still open);
* ``arrived/b=N``: the rows of batch N, stored once, as a batch gives its rows anew whenever it is read;
* ``pending/b=N``: rows of still-open days after batch N;
* ``written``: days completed, with the batch that completed them;
* ``late``: late rows per day and batch.

Every record carries its batch id and a replayed batch is skipped once its
record exists, so a restart from the stream checkpoint neither repeats nor
loses a day. Inside a batch, rows are ordered by ``landed_at``: a row is late
when a row of a later day landed before it.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("max_day", T.DateType()),
        T.StructField("pending", T.StringType()),
    ]
)
WRITTEN_SCHEMA = T.StructType([T.StructField("scrape_day", T.DateType()), T.StructField("batch_id", T.LongType())])
LATE_SCHEMA = T.StructType(
    [
        T.StructField("scrape_day", T.DateType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("late_rows", T.LongType()),
    ]
)

# Called with (rows of the completed days, the completed days in order).
CompleteDays = Callable[[DataFrame, list[dt.date]], None]


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # the table appears with its first record
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class DayLoader:
    """Turns landed rows into completed day loads; see the module notes."""

    def __init__(self, spark: SparkSession, state_root: str, row_schema: T.StructType, on_complete: CompleteDays):
        self.spark = spark
        self.root = state_root
        self.row_schema = row_schema
        self.on_complete = on_complete

    # -- state tables ---------------------------------------------------------

    def _last_batch(self):
        log = _read(self.spark, f"{self.root}/batches", BATCH_SCHEMA)
        return log.orderBy(F.col("batch_id").desc()).limit(1).first()

    def _pending(self, last) -> DataFrame:
        if last is None or last["pending"] is None:
            return self.spark.createDataFrame([], self.row_schema)
        return self.spark.read.schema(self.row_schema).parquet(last["pending"])

    def _record(self, name: str, df: DataFrame) -> None:
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    # -- one micro-batch ------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        last = self._last_batch()
        if last is not None and batch_id <= last["batch_id"]:
            return
        spark = self.spark
        prev_max = last["max_day"] if last is not None else None
        arrived_path = f"{self.root}/arrived/b={batch_id}"
        # files are read whole, several by one task, so their rows are dealt out evenly
        arrived = batch.select(*[f.name for f in self.row_schema.fields]).repartition(spark.sparkContext.defaultParallelism)
        arrived.write.mode("overwrite").parquet(arrived_path)
        rows = spark.read.schema(self.row_schema).parquet(arrived_path)

        # Within the batch, day d completes when a row of a later day lands. There is one row per day.
        firsts = rows.groupBy("scrape_day").agg(F.min("landed_at").alias("first_landed"))
        later = Window.orderBy(F.col("scrape_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
        completes = firsts.select("scrape_day", F.min("first_landed").over(later).alias("completes_at"))
        seen = completes.collect()
        completes = spark.createDataFrame(seen, completes.schema)
        # a day is loaded only after a later one was seen, so days loaded before are earlier than prev_max
        marked = rows.join(F.broadcast(completes), "scrape_day", "left").withColumn(
            "_late",
            (F.lit(prev_max).isNotNull() & (F.col("scrape_day") < F.lit(prev_max)))
            | F.coalesce(F.col("landed_at") > F.col("completes_at"), F.lit(False)),
        )
        late = marked.where("_late").groupBy("scrape_day").agg(F.count(F.lit(1)).alias("late_rows"))
        on_time = marked.where(~F.col("_late")).select(*rows.columns)

        open_rows = self._pending(last).unionByName(on_time)
        new_max = max((d for d in (prev_max, *(r["scrape_day"] for r in seen)) if d is not None), default=None)
        self._complete(open_rows.where(F.col("scrape_day") < F.lit(new_max)) if new_max else None, batch_id)

        pending_path = f"{self.root}/pending/b={batch_id}"
        keep = open_rows.where(F.col("scrape_day") >= F.lit(new_max)) if new_max else open_rows
        keep.write.mode("overwrite").parquet(pending_path)
        self._record(
            "late", late.select("scrape_day", F.lit(batch_id).cast("bigint").alias("batch_id"), "late_rows")
        )
        self._record("batches", spark.createDataFrame([(batch_id, new_max, pending_path)], BATCH_SCHEMA))

    def _load(self, rows: DataFrame) -> list[dt.date]:
        days = sorted(r["scrape_day"] for r in rows.select("scrape_day").distinct().collect())
        if days:
            self.on_complete(rows, days)
        return days

    def _complete(self, rows: DataFrame | None, batch_id: int) -> None:
        days = self._load(rows) if rows is not None else []
        if days:
            self._record("written", self.spark.createDataFrame([(d, batch_id) for d in days], WRITTEN_SCHEMA))

    def finish(self) -> None:
        """The run ended: load the days still open as they are, and leave them open for the next run."""
        self._load(self._pending(self._last_batch()))

    def late_counts(self) -> DataFrame:
        late = _read(self.spark, f"{self.root}/late", LATE_SCHEMA)
        # a batch that was stopped and ran again has recorded its counts twice
        late = late.groupBy("scrape_day", "batch_id").agg(F.max("late_rows").alias("late_rows"))
        return late.groupBy("scrape_day").agg(F.sum("late_rows").cast("bigint").alias("late_rows"))


def run_day_stream(
    spark: SparkSession,
    source_dir: str,
    row_schema: T.StructType,
    state_root: str,
    on_complete: CompleteDays,
    files_per_batch: int = 10,
    finish: bool = True,
) -> DayLoader:
    """Run the landed-files stream until no files are left, then load the open days too.

    ``source_dir`` holds Parquet files of landed rows; files are taken in
    arrival order. Rerunning with the same ``state_root`` resumes from the
    checkpoint.
    """
    loader = DayLoader(spark, state_root, row_schema, on_complete)
    stream = (
        spark.readStream.schema(row_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(loader.process)
        .option("checkpointLocation", f"{state_root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if finish:
        loader.finish()
    return loader

"""Session settings and the shared work folder.

Jobs that write (snapshots, versions, landed pages, reports) write under the
folder the cluster names in ``spark.checkpoint.dir``: it is shared by all
executors and survives the loss of any one of them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "hearthmap") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in SESSION_DEFAULTS.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when a cluster session names none: a job must not fall back to a
    folder that only one machine can see. A local-mode session runs on one
    machine, so there a fresh scratch folder is named when none is set.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return d.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/hearthmap/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """The context's checkpoint folder, pointed at ``spark.checkpoint.dir`` if
    only the session setting names it.

    When neither names one: a local-mode session gets a fresh scratch folder
    (one machine, so it is shared by every task); a cluster session gets
    None.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="run-")
    if d:
        sc.setCheckpointDir(d)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Writes a reliable checkpoint to the shared folder, so later stages read
    files that survive the loss of an executor instead of recomputing the
    whole plan. The rows are cached while the checkpoint is written so the
    plan runs once. Without a checkpoint folder the rows are persisted instead.
    """
    if ensure_checkpoint_dir(df.sparkSession):
        cached = df.persist()
        done = cached.checkpoint(eager=True)
        cached.unpersist()
        return done
    return df.persist()

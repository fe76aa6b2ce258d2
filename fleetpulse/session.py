"""Session helpers: building a session and cutting lineage safely."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "fleetpulse",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root or None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, for streaming state
    and intermediate tables of one run."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streaming jobs and lineage cuts "
            "need a shared folder")
    return f"{root.rstrip('/')}/fleetpulse/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later uses.

    With a shared checkpoint folder the result is checkpointed, which cuts the
    lineage so a lost executor never forces the whole upstream plan to rerun.
    Without one it is persisted (memory and disk), which Spark recomputes from
    lineage if a block is lost.
    """
    if checkpoint_root(df.sparkSession):
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, computed once, in a compressed Parquet table of the shared folder if the session names one.

    Unlike a checkpoint, later uses read only the columns that they need."""
    spark = rows.sparkSession
    if not checkpoint_root(spark):
        return materialize(rows)
    path = scratch_path(spark, name)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

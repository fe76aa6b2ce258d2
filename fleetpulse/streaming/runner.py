"""Starting file-stream jobs and running them to the end of their input."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream, with the schema of its current files.

    A table stored as a folder is streamed as is; a table stored as one file
    is streamed from its folder, restricted to that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def start_append(df: DataFrame, sink_path: str, checkpoint: str, name: str | None = None,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append ``df`` to a Parquet sink; progress and state live in ``checkpoint``."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")
    return w.start(sink_path)


def run_available(df: DataFrame, sink_path: str, checkpoint: str) -> DataFrame:
    """Process everything available now, wait, and return the sink as a table."""
    start_append(df, sink_path, checkpoint).awaitTermination()
    return df.sparkSession.read.parquet(sink_path)


@contextmanager
def _started_with(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings for the queries started inside the block. A query keeps the settings it was started with."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_versions(df: DataFrame, sink_path: str, checkpoint: str, log_path: str | None = None,
                   log: Callable[[DataFrame], DataFrame] | None = None,
                   processing_time: str | None = None, state_tasks: int | None = None) -> StreamingQuery:
    """Write the rows of ordered work, which may come again corrected, to a change log.

    Every micro-batch has its own folder, written anew if it is retried after a stop,
    so no row is lost or repeated; :func:`latest` reads the table. With ``log_path``,
    ``log`` of each batch's rows is also appended there as CSV, nulls blank.

    The state is kept in ``state_tasks`` parts (default: the session's shuffle partitions). Every
    micro-batch opens and saves all of them, so small batches need few.
    """
    spark = df.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{sink_path}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        if log_path:
            rows = log(batch.sparkSession.read.schema(batch.schema).parquet(path))
            rows.write.mode("overwrite").option("header", True).csv(f"{log_path}/batch={batch_id}")

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    # ordered state needs the state store that keeps maps
    settings = {STATE_STORE: ROCKSDB} | ({SHUFFLE_TASKS: str(state_tasks)} if state_tasks else {})
    with _started_with(spark, settings):
        return writer.start()


def latest(spark: SparkSession, sink_path: str, keys: list[str]) -> DataFrame:
    """The last version of every row in a change log."""
    log = spark.read.parquet(sink_path)
    rest = [name for name in log.columns if name not in (*keys, "batch")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("row"))
    return newest.select(*keys, "row.*")

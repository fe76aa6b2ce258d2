"""Loading the fleet tables and the standard clean view of trip readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.signals import PANEL_SIGNALS, clean_label, clean_signal
from fleetpulse.functions.time import parse_logged_time
from fleetpulse.operators.blocks import BLOCK, BLOCK_ROWS, dealt, in_blocks


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the fleet store, stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def clean_columns(df: DataFrame, signals: list[str] = PANEL_SIGNALS, with_label: bool = True) -> DataFrame:
    """Parsed time ``ts``, NaN-free signals and a clean label, replacing the raw ones."""
    cols = {s: clean_signal(s) for s in signals if s in df.columns}
    if "logged_at" in df.columns:
        cols["ts"] = parse_logged_time("logged_at")
    if with_label and "label" in df.columns:
        cols["label"] = clean_label("label")
    return df.withColumns(cols)


def distinct_readings(df: DataFrame) -> DataFrame:
    """One row per reading id; copies are identical, so any copy will do."""
    return df.dropDuplicates(["reading_id"])


def readings_in_blocks(df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Distinct readings, partitioned by blocks of their file and sorted in file order.

    Copies of a reading are identical, so they sit next to each other in file
    order and a ``lag`` removes them. Later windows over a block reuse this
    shuffle and sort (a ``dropDuplicates`` would hash by ``reading_id`` first).
    """
    prev = F.lag("reading_id").over(Window.partitionBy("file_name", BLOCK).orderBy("line_no", "reading_id"))
    return (dealt(in_blocks(df, "line_no", block_rows), "file_name", df.count()).withColumn("_prev_id", prev)
              .filter(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("reading_id")))
              .drop("_prev_id"))


def clean_readings(spark: SparkSession, tables_dir: str, ordered: bool = False,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Distinct readings with parsed time, cleaned signals and clean labels.

    ``ordered=True`` is for jobs that work in file order: rows come in blocks
    (see :func:`readings_in_blocks`).
    """
    raw = read_table(spark, tables_dir, "readings")
    return clean_columns(readings_in_blocks(raw, block_rows) if ordered else distinct_readings(raw))

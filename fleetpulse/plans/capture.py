"""Jobs on captured device records: serial lines, adapter replies, CAN frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import decode as D
from fleetpulse.sources.tables import read_table


def serial_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct serial lines (copies share device and line counter)."""
    return read_table(spark, tables_dir, "serial_lines").dropDuplicates(["device_id", "seq"])


def decode_serial_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serial text lines decoded into six-signal samples."""
    df = serial_lines(spark, tables_dir).select("device_id", "seq", "received_at", "line")
    return D.decode_lines(df)


def serial_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serial lines that do not decode, with the reason."""
    df = serial_lines(spark, tables_dir).select("device_id", "seq", "received_at", "line")
    return D.line_rejects(df)


def write_serial_rejects(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the quarantine table of rejected serial lines (replacing it)."""
    serial_line_rejects(spark, tables_dir).write.mode("overwrite").parquet(out_path)


def adapter_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "adapter_replies").dropDuplicates(
        ["device_id", "cycle", "command", "attempt"])


def decode_adapter_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adapter reply text parsed in both modes."""
    return D.decode_replies(adapter_replies(spark, tables_dir)).select(
        "device_id", "cycle", "command", "attempt", "reply", "replied_at", "first_value", "last_value")


def assemble_adapter_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide nine-signal row per device and poll cycle."""
    return D.assemble_polls(D.decode_replies(adapter_replies(spark, tables_dir)))


def reply_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and command: replies, failures, retries and failure share."""
    df = D.decode_replies(adapter_replies(spark, tables_dir))
    g = df.groupBy("device_id", "command").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count(F.when(F.col("last_value").isNull(), 1)).alias("n_failed"),
        F.count(F.when(F.col("attempt") > 1, 1)).alias("n_retries"))
    return g.withColumn("fail_rate", F.col("n_failed") / F.col("n_replies"))


def can_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "can_frames").dropDuplicates(["device_id", "seq"])


def decode_can_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CAN responses decoded into (signal, value) pairs."""
    df = can_frames(spark, tables_dir)
    return D.decode_can(df).select("device_id", "seq", "can_id", "captured_at", "pid", "signal", "value")


def can_frame_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CAN frames that do not decode, with the first reason that applies."""
    df = can_frames(spark, tables_dir).select("device_id", "seq", "can_id", "payload", "captured_at")
    return D.can_rejects(df)


def write_can_rejects(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the quarantine table of rejected CAN frames (replacing it)."""
    can_frame_rejects(spark, tables_dir).write.mode("overwrite").parquet(out_path)


def assemble_can_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-signal samples, one at each manifold-pressure frame of a device."""
    return D.assemble_can(D.decode_can(can_frames(spark, tables_dir)))


UNION_COLUMNS = ["source_kind", "source_id", "seq", "ts", "speed", "coolant_temp", "tps", "maf", "map",
                 "rpm", "speed_kmh", "coolant_c", "tps_pct", "fuel_pct", "fuel_rate", "engine_load",
                 "iat_c", "baro_kpa"]


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One telemetry table from trip logs, serial lines, CAN frames and adapter
    polls, unioned by column name (absent columns null, duplicates kept)."""
    from fleetpulse.functions.signals import CORE_SIGNALS, PANEL_SIGNALS
    from fleetpulse.sources.tables import clean_readings
    logs = clean_readings(spark, tables_dir).select(
        F.lit("log").alias("source_kind"), F.col("file_name").alias("source_id"),
        F.col("line_no").alias("seq"), "ts", *PANEL_SIGNALS)
    dev = F.col("device_id").cast("string").alias("source_id")
    serial = decode_serial_lines(spark, tables_dir).select(
        F.lit("serial").alias("source_kind"), dev, "seq", F.col("received_at").alias("ts"), *CORE_SIGNALS)
    can = assemble_can_samples(spark, tables_dir).select(
        F.lit("can").alias("source_kind"), dev, "seq", F.col("captured_at").alias("ts"), *CORE_SIGNALS)
    adapter = assemble_adapter_polls(spark, tables_dir).select(
        F.lit("adapter").alias("source_kind"), dev, F.col("cycle").alias("seq"),
        F.col("polled_at").alias("ts"), *PANEL_SIGNALS)
    out = logs
    for part in (serial, can, adapter):
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(*UNION_COLUMNS)

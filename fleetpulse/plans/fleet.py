"""Fleet jobs: loading, per-file decisions, runs, summaries and dashboards."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import rules as R
from fleetpulse.functions.signals import (PANEL_SIGNALS, POINTWISE_SIGNALS, ROLLING_SIGNALS,
                                          clamp_profile)
from fleetpulse.functions.time import seconds_between, utc_date
from fleetpulse.operators.blocks import BEFORE, BLOCK, carry_forward
from fleetpulse.operators.features import order_by_time
from fleetpulse.operators.quantiles import exact_medians, grouped_exact_quantile
from fleetpulse.session import materialize
from fleetpulse.sources.tables import clean_columns, clean_readings, distinct_readings, read_table

log = logging.getLogger(__name__)

SPEED_FACTOR = 1.60934
SPEED_LIMIT = 260.0


def fix_speed_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the 99th percentile speed rule and its outcome."""
    df = clean_readings(spark, tables_dir).filter(F.col("speed_kmh").isNotNull())
    p99 = grouped_exact_quantile(df, ["file_name"], "speed_kmh", 0.99).withColumnRenamed("quantile", "speed_p99")
    top = df.groupBy("file_name").agg(F.max("speed_kmh").alias("_max"))
    g = p99.withColumnRenamed("n", "n_speed").join(top, "file_name")
    rescaled = F.col("speed_p99") > SPEED_LIMIT
    return g.select("file_name", "n_speed", "speed_p99", rescaled.alias("rescaled"),
                    F.when(rescaled, F.col("_max") * SPEED_FACTOR).otherwise(F.col("_max")).alias("max_after"))


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-file 99th percentile speed, for very long files."""
    df = clean_readings(spark, tables_dir).filter(F.col("speed_kmh").isNotNull())
    g = df.groupBy("file_name").agg(F.count("speed_kmh").alias("n_speed"),
                                    F.percentile_approx("speed_kmh", 0.99, 10000).alias("speed_p99"))
    return g.withColumn("rescaled", F.col("speed_p99") > SPEED_LIMIT)


def standard_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard load: registered files only, distinct readings, parsed
    time, cleaned signals, the speed unit rule per file, ingest clamps, rows
    with no signal dropped, then ``seq`` by time within each file.

    Neither the percentile nor the ordering holds a whole file in one task.
    """
    files = read_table(spark, tables_dir, "log_files").select("file_name").distinct()
    raw = read_table(spark, tables_dir, "readings").join(files, "file_name", "left_semi")
    df = materialize(clean_columns(distinct_readings(raw)))
    p99 = grouped_exact_quantile(df, ["file_name"], "speed_kmh", 0.99).select(
        "file_name", (F.col("quantile") > SPEED_LIMIT).alias("_rescale"))
    df = df.join(p99, "file_name", "left")
    df = df.withColumn("speed_kmh", F.when(F.coalesce("_rescale", F.lit(False)), F.col("speed_kmh") * SPEED_FACTOR)
                       .otherwise(F.col("speed_kmh"))).drop("_rescale")
    df = df.withColumns({s: clamp_profile("ingest", s) for s in PANEL_SIGNALS})
    df = df.dropna(how="all", subset=PANEL_SIGNALS)
    return order_by_time(df).select("vehicle_id", "file_name", "seq", "ts", *PANEL_SIGNALS, "label")


def load_trip_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean fleet telemetry table from the uploaded trip logs."""
    return standard_telemetry(spark, tables_dir)


def files_without_rows(spark: SparkSession, tables_dir: str, loaded: DataFrame) -> DataFrame:
    """Registered files that gave no usable row."""
    files = read_table(spark, tables_dir, "log_files").select("file_name").distinct()
    return files.join(loaded.select("file_name").distinct(), "file_name", "left_anti")


def write_trip_logs(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Run the standard load and write it partitioned by vehicle, replacing
    any earlier output; warns about files with no usable rows."""
    out = standard_telemetry(spark, tables_dir)
    out.write.mode("overwrite").partitionBy("vehicle_id").parquet(out_path)
    written = spark.read.parquet(out_path)
    empty = files_without_rows(spark, tables_dir, written).count()
    if empty:
        log.warning("%d trip files have no usable rows; files_without_rows lists them", empty)
    return written


def impute_signal_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet-wide exact medians of train-clamped signals, with fill counts."""
    df = clean_readings(spark, tables_dir).select(
        *[clamp_profile("train", s).alias(s) for s in POINTWISE_SIGNALS])
    df = materialize(df)
    counts = df.agg(*[F.count(s).alias(f"v_{s}") for s in POINTWISE_SIGNALS],
                    F.count(F.lit(1)).alias("n")).first()
    rows = [(s, median, int(counts[f"v_{s}"]), int(counts["n"] - counts[f"v_{s}"]))
            for s, median in exact_medians(df, POINTWISE_SIGNALS).items()]
    return spark.createDataFrame(rows, "signal string, median double, n_values bigint, n_filled bigint")


def approx_signal_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate fleet-wide medians of train-clamped signals, one pass."""
    df = clean_readings(spark, tables_dir).select(
        *[clamp_profile("train", s).alias(s) for s in POINTWISE_SIGNALS])
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("signal"), F.col(s).alias("v")) for s in POINTWISE_SIGNALS])).alias("_s")
    ).select("_s.*")
    return (stacked.groupBy("signal")
            .agg(F.percentile_approx("v", 0.5, 10000).alias("median"), F.count("v").alias("n_values")))


def align_signal_columns(spark: SparkSession, tables_dir: str, signals: list[str] = ROLLING_SIGNALS,
                         min_present: int = 2) -> DataFrame:
    """Readings projected onto a model's signal list; absent signals as 0.0,
    files with fewer than ``min_present`` usable signals left out."""
    df = clean_readings(spark, tables_dir)
    files = _signals_present(df, signals).filter(F.col("n_present") >= min_present)
    files = files.select("file_name", "n_present", *[F.col(s).alias(f"_p_{s}") for s in signals])
    return df.join(files, "file_name").select(
        "reading_id", "file_name",
        *[F.when(F.col(f"_p_{s}") > 0, F.col(s)).otherwise(F.lit(0.0)).alias(s) for s in signals], "n_present")


def _signals_present(df: DataFrame, signals: list[str]) -> DataFrame:
    """Per file, whether it has any value of each signal (1 or 0), and of how many."""
    files = df.groupBy("file_name").agg(*[(F.count(s) > 0).cast("int").alias(s) for s in signals])
    return files.withColumn("n_present", sum((F.col(s) for s in signals), F.lit(0)).cast("int"))


def files_with_too_few_signals(spark: SparkSession, tables_dir: str, signals: list[str] = ROLLING_SIGNALS,
                               min_present: int = 2) -> DataFrame:
    """Files that :func:`align_signal_columns` leaves out, with their count."""
    files = _signals_present(clean_readings(spark, tables_dir), signals)
    return files.select("file_name", "n_present").filter(F.col("n_present") < min_present)


def daily_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and day, how many readings broke each base rule."""
    df = clean_readings(spark, tables_dir).filter(F.col("ts").isNotNull())
    rules = R.base_rules()
    g = df.groupBy("vehicle_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        *[F.count(F.when(cond, 1)).alias(code) for code, cond in rules])
    stacked = F.explode(F.array(*[F.struct(F.lit(code).alias("code"), F.col(code).alias("n_fired"))
                                  for code, _ in rules]))
    return (g.select("vehicle_id", "day", "n_readings", stacked.alias("_s"))
             .select("vehicle_id", "day", "_s.code", "_s.n_fired", "n_readings")
             .filter(F.col("n_fired") > 0))


def _runs(df: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Names the runs of consecutive rows (file order) where a flag holds by the last row before them where it doesn't."""
    place = F.struct("line_no", "reading_id")
    return carry_forward(df, "file_name", ["line_no", "reading_id"], {run: F.when(~flag, place) for run, flag in flags.items()})


def overheat_episodes(spark: SparkSession, tables_dir: str, above: float = 110.0) -> DataFrame:
    """Runs of consecutive readings of a file with coolant above the limit."""
    hot = F.coalesce(F.col("coolant_c") > above, F.lit(False))
    df = _runs(clean_readings(spark, tables_dir, ordered=True), {"_run": hot}).filter(hot)
    key = F.struct("line_no", "reading_id")
    return df.groupBy("file_name", "_run").agg(
        F.first("vehicle_id").alias("vehicle_id"),
        F.min("line_no").alias("start_line"), F.max("line_no").alias("end_line"),
        F.count(F.lit(1)).alias("n_readings"), F.max("coolant_c").alias("peak_coolant"),
        F.min_by("ts", key).alias("start_ts"), F.max_by("ts", key).alias("end_ts"),
    ).drop("_run")


def sensor_dropout_runs(spark: SparkSession, tables_dir: str, min_len: int = 10) -> DataFrame:
    """Runs of at least ``min_len`` consecutive missing readings of a signal
    that its file otherwise carries."""
    df = _runs(clean_readings(spark, tables_dir, ordered=True), {f"_r_{s}": F.col(s).isNull() for s in PANEL_SIGNALS})
    missing = F.filter(F.array(*[
        F.struct(F.lit(s).alias("signal"), F.col(s).isNull().alias("missing"), F.col(f"_r_{s}").alias("run"))
        for s in PANEL_SIGNALS]), lambda x: x["missing"])
    runs = df.select("file_name", "line_no", F.inline(missing)).groupBy("file_name", "signal", "run").agg(
        F.min("line_no").alias("start_line"), F.max("line_no").alias("end_line"), F.count("*").alias("n_readings"))
    present = _signals_present(clean_readings(spark, tables_dir), PANEL_SIGNALS).select("file_name", F.explode(F.array(*[
        F.when(F.col(s) > 0, F.lit(s)) for s in PANEL_SIGNALS])).alias("signal"))
    return runs.filter(F.col("n_readings") >= min_len).drop("run").join(present, ["file_name", "signal"], "left_semi")


def time_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose time is earlier than a reading above them in the file."""
    df = clean_readings(spark, tables_dir, ordered=True).filter(F.col("ts").isNotNull())
    latest = df.groupBy("file_name", BLOCK).agg(F.max("ts").alias("_max"))
    earlier = Window.partitionBy("file_name").orderBy(BLOCK).rowsBetween(*BEFORE)
    above = Window.partitionBy("file_name", BLOCK).orderBy("line_no", "reading_id").rowsBetween(*BEFORE)
    df = df.join(latest.select("file_name", BLOCK, F.max("_max").over(earlier).alias("_max")), ["file_name", BLOCK])
    df = df.withColumn("_prev_max", F.greatest(F.max("ts").over(above), "_max")).filter(F.col("_prev_max") > F.col("ts"))
    return df.select("reading_id", "file_name", "line_no", "ts",
                     seconds_between(F.col("_prev_max"), F.col("ts")).alias("lag_sec"))


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trip file: time extent, size, peaks, rule rows, upload time."""
    df = clean_readings(spark, tables_dir)
    g = df.groupBy("file_name").agg(
        F.first("vehicle_id").alias("vehicle_id"), F.count(F.lit(1)).alias("n_readings"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max("rpm").alias("max_rpm"), F.max("speed_kmh").alias("max_speed"),
        F.max("coolant_c").alias("max_coolant"),
        F.count(F.when(R.any_rule(), 1)).alias("n_rule_rows"))
    up = (read_table(spark, tables_dir, "log_files").groupBy("file_name")
          .agg(F.min("uploaded_at").alias("uploaded_at")))
    out = g.join(up, "file_name", "left")
    return out.select("file_name", "vehicle_id", "n_readings", "first_ts", "last_ts",
                      seconds_between(F.col("last_ts"), F.col("first_ts")).alias("duration_sec"),
                      "max_rpm", "max_speed", "max_coolant", "n_rule_rows", "uploaded_at")


def late_uploads(spark: SparkSession, tables_dir: str, min_delay_days: float = 3.0) -> DataFrame:
    """Trip files uploaded more than ``min_delay_days`` after their last reading."""
    files = (read_table(spark, tables_dir, "log_files").groupBy("file_id")
             .agg(F.min_by("file_name", "uploaded_at").alias("file_name"),
                  F.min_by("vehicle_id", "uploaded_at").alias("vehicle_id"),
                  F.min("uploaded_at").alias("uploaded_at")))
    from fleetpulse.functions.time import parse_logged_time
    last = (read_table(spark, tables_dir, "readings")
            .groupBy("file_name").agg(F.max(parse_logged_time("logged_at")).alias("last_ts")))
    out = files.join(last, "file_name").filter(F.col("last_ts").isNotNull())
    delay = seconds_between(F.col("uploaded_at"), F.col("last_ts")) / 3600.0
    return (out.withColumn("delay_hours", delay)
               .filter(F.col("delay_hours") > min_delay_days * 24)
               .select("file_id", "file_name", "vehicle_id", "last_ts", "uploaded_at", "delay_hours"))


def fleet_daily_signal_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and day: readings and mean/min/max of rpm, speed and coolant."""
    df = clean_readings(spark, tables_dir).filter(F.col("ts").isNotNull())
    sig = ["rpm", "speed_kmh", "coolant_c"]
    df = df.select("vehicle_id", utc_date("ts").alias("day"), *[clamp_profile("ingest", s).alias(s) for s in sig])
    aggs = [F.count(F.lit(1)).alias("n_readings")]
    for s in sig:
        aggs += [F.avg(s).alias(f"{s}_mean"), F.min(s).alias(f"{s}_min"), F.max(s).alias(f"{s}_max")]
    return df.groupBy("vehicle_id", "day").agg(*aggs)


def stale_signal_share(spark: SparkSession, tables_dir: str, stale_sec: float = 2.0) -> DataFrame:
    """Per vehicle and signal, the share of readings at which it was stale."""
    from fleetpulse.plans.series import freshness_rows
    rows = freshness_rows(spark, tables_dir, stale_sec, keep=("reading_id", "vehicle_id"))
    return rows.groupBy("vehicle_id", "signal").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(~F.col("fresh"), 1)).alias("n_stale"),
        (F.count(F.when(~F.col("fresh"), 1)) / F.count(F.lit(1))).alias("stale_share"),
        F.max("age_sec").alias("max_age_sec"))

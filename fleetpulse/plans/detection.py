"""Jobs that score readings and windows with stored detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import rules as R
from fleetpulse.functions.signals import ROLLING_SIGNALS
from fleetpulse.functions.time import utc_date
from fleetpulse.operators import features as FT
from fleetpulse.operators.blocks import BLOCK_ROWS
from fleetpulse.operators.forest import Forest, score
from fleetpulse.sources.bundles import load_detector
from fleetpulse.sources.tables import clean_readings, read_table

ROLLING_MODEL, POINTWISE_MODEL, WINDOW_MODEL = 1001, 1002, 1003


def rolling_feature_rows(spark: SparkSession, tables_dir: str, signals: list[str] = ROLLING_SIGNALS,
                         window: int = 30, keep: list[str] | None = None,
                         block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Full-window rolling features of distinct readings in file order."""
    keep = keep or ["reading_id", "file_name", "line_no"]
    df = clean_readings(spark, tables_dir, ordered=True, block_rows=block_rows)
    return FT.blocked_rolling_features(df, signals, window, keep=keep)


def rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-row rolling mean and sample std of rpm, speed, coolant and throttle."""
    return rolling_feature_rows(spark, tables_dir, ["rpm", "speed_kmh", "coolant_c", "tps_pct"])


def build_rolling_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling detector training rows: six core signals, full null-free windows."""
    return rolling_feature_rows(spark, tables_dir)


def score_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling feature rows scored with the stored rolling detector."""
    forest = load_detector(spark, tables_dir, ROLLING_MODEL)
    rows = rolling_feature_rows(spark, tables_dir, keep=["reading_id"])
    return score(rows, forest).select("reading_id", "score", "pred", "status")


def diagnose_trip_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch diagnosis report of every full-window reading: detector score,
    status, rule notes and the final status."""
    forest = load_detector(spark, tables_dir, ROLLING_MODEL)
    keep = ["reading_id", "file_name", "line_no", *ROLLING_SIGNALS]
    rows = rolling_feature_rows(spark, tables_dir, keep=keep)
    scored = score(rows, forest)
    notes = R.rule_notes()
    return scored.select(*keep, "score", "pred", "status", notes.alias("rules"),
                         R.final_status(notes, F.col("status")).alias("status_final"))


def detector_hits_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many labelled readings the rolling detector, the base rules and both together catch."""
    forest = load_detector(spark, tables_dir, ROLLING_MODEL)
    rows = rolling_feature_rows(spark, tables_dir, keep=["label", *ROLLING_SIGNALS]).filter("label is not null")
    status = R.final_status(R.rule_notes(), F.col("status"))
    return score(rows, forest).groupBy("label").agg(
        F.count("*").alias("n_readings"), F.count_if(F.col("pred") == -1).alias("n_model"),
        F.count_if(R.any_rule()).alias("n_rules"), F.count_if(status != R.NORMAL).alias("n_final"),
        (F.count_if(status != R.NORMAL) / F.count("*")).alias("final_share"), F.avg("score").alias("mean_score"))


def detector_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and feature, how far the rolling features lie from those the detector was trained on,
    in units of the detector's scale."""
    detector = read_table(spark, tables_dir, "detectors").filter(F.col("model_id") == ROLLING_MODEL).first()
    rows = rolling_feature_rows(spark, tables_dir, keep=["ts"]).filter("ts is not null")
    days = rows.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count("*").alias("n_rows"),
        *[F.struct(F.avg(f).alias("mean"), F.stddev_pop(f).alias("std")).alias(f) for f in detector.features])
    drift = []
    for feature, mean, scale in zip(detector.features, detector.scaler_mean, detector.scaler_scale):
        day = F.col(feature)
        drift.append(F.struct(F.lit(feature).alias("feature"), day["mean"].alias("day_mean"),
                              ((day["mean"] - mean) / (scale or 1.0)).alias("shift"),
                              (day["std"] / (scale or 1.0)).alias("spread")))
    return days.select("day", "n_rows", F.inline(F.array(*drift))).select(
        "day", "feature", "n_rows", "day_mean", "shift", "spread")


# ---------------------------------------------------------------- pointwise

def serving_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard detector input per reading (no nulls, serve ranges)."""
    from fleetpulse.plans.telemetry import serving_inputs
    from fleetpulse.sources.bundles import load_metadata
    features = list(load_metadata(spark, tables_dir, POINTWISE_MODEL)["features"])
    df = clean_readings(spark, tables_dir)
    return serving_inputs(df, features).select("reading_id", *features)


def score_pointwise(df: DataFrame, forest: Forest) -> DataFrame:
    """Rows with pointwise ``score``/``pred``/``status`` next to the original (unfilled) signals."""
    from fleetpulse.plans.telemetry import serving_columns
    inputs = {f"_x_{name}": column for name, column in serving_columns(forest.features).items()}
    return score(df.withColumns(inputs), forest, list(inputs)).drop(*inputs)


def _pointwise_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_pointwise(clean_readings(spark, tables_dir), load_detector(spark, tables_dir, POINTWISE_MODEL))


def pointwise_final_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pointwise detector verdict per reading, overridden by base rules."""
    scored = _pointwise_scored(spark, tables_dir)
    notes = R.rule_notes()
    return scored.select("reading_id", "score", "pred", "status", notes.alias("notes"),
                         R.final_status(notes, F.col("status")).alias("status_final"))


def anomaly_rate_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each vehicle's readings that the pointwise detector flags."""
    scored = _pointwise_scored(spark, tables_dir)
    g = scored.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("pred") == -1, 1)).alias("n_anomalous"),
        F.count(F.when(R.any_rule(), 1)).alias("n_rules"))
    return g.select("vehicle_id", "n_rows", "n_anomalous",
                    (F.col("n_anomalous") / F.col("n_rows")).alias("anomaly_rate"), "n_rules")


def hard_rule_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard gate with and without the pointwise detector."""
    scored = _pointwise_scored(spark, tables_dir)
    hard, critical = R.hard_condition(), R.critical_condition()
    return scored.select(
        "reading_id", hard.alias("hard"), critical.alias("critical"),
        R.gated_status(hard, critical, None).alias("status_no_model"), "pred",
        R.gated_status(hard, critical, F.col("pred")).alias("status"))


def explain_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered findings that explain each dashboard verdict."""
    scored = _pointwise_scored(spark, tables_dir)
    status = R.gated_status(R.hard_condition(), R.critical_condition(), F.col("pred"))
    out = scored.withColumn("status", status).withColumn("findings", R.findings(F.col("status")))
    return out.select("reading_id", "status", "findings",
                      F.array_join("findings", " | ").alias("message"))


# ---------------------------------------------------------------- rolling model parts

def fit_scaler_table(df: DataFrame, features: list[str]) -> DataFrame:
    """Mean and population std (0 becomes 1) per feature, one pass."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"), F.col(f"m_{f}").alias("mean"),
                 F.when(F.col(f"s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{f}")).alias("scale"))
        for i, f in enumerate(features)]))
    return one.select(stacked.alias("_s"), "n_rows").select("_s.*", "n_rows")


def fit_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard scaler of the rolling detector fitted on its training rows."""
    feats = [c for s in ROLLING_SIGNALS for c in (f"{s}_mean", f"{s}_std")]
    rows = rolling_feature_rows(spark, tables_dir)
    return fit_scaler_table(rows, feats).select(
        "feature", F.col("position").cast("int"), "mean", "scale", "n_rows")


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling training rows standardised by detector 1001's stored scaler."""
    from fleetpulse.sources.bundles import load_metadata
    meta = load_metadata(spark, tables_dir, ROLLING_MODEL)
    rows = rolling_feature_rows(spark, tables_dir, keep=["reading_id"])
    missing = [f for f in meta["features"] if f not in rows.columns]
    if missing:
        raise ValueError(f"rows lack features of detector {ROLLING_MODEL}: {missing}")
    z = [((F.col(f) - F.lit(float(meta["scaler_mean"][i]))) / F.lit(float(meta["scaler_scale"][i]))).alias(f)
         for i, f in enumerate(meta["features"])]
    return rows.select("reading_id", *z)


def calibrate_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rolling forest's raw-score offset at its contamination share."""
    from fleetpulse.operators.quantiles import exact_quantile
    from fleetpulse.session import materialize
    forest = load_detector(spark, tables_dir, ROLLING_MODEL)
    rows = rolling_feature_rows(spark, tables_dir, keep=["reading_id"])
    raw = materialize(score(rows, forest, raw_col="raw").select("raw"))
    n = raw.count()
    offset = exact_quantile(raw, "raw", 0.02)
    n_below = raw.filter(F.col("raw") < F.lit(offset)).count() if offset is not None else 0
    return spark.createDataFrame([(forest.model_id, n, offset, n_below)],
                                 "model_id bigint, n_rows bigint, offset double, n_below bigint")


def approx_anomaly_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass approximate calibration offset of the stored rolling forest."""
    forest = load_detector(spark, tables_dir, ROLLING_MODEL)
    rows = rolling_feature_rows(spark, tables_dir, keep=["reading_id"])
    raw = score(rows, forest, raw_col="raw")
    return raw.agg(F.lit(forest.model_id).cast("long").alias("model_id"),
                   F.count(F.lit(1)).alias("n_rows"),
                   F.percentile_approx("raw", 0.02, 10000).alias("offset"))


def validate_detector_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structure checks of every stored detector's forest."""
    from fleetpulse.sources.bundles import validate_bundles
    return validate_bundles(read_table(spark, tables_dir, "detectors"),
                            read_table(spark, tables_dir, "detector_nodes"))


def score_window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 3-second window scored with the stored time-window detector."""
    from fleetpulse.plans.series import build_window_training_set
    forest = load_detector(spark, tables_dir, WINDOW_MODEL)
    rows = build_window_training_set(spark, tables_dir)
    return score(rows, forest).select("file_name", "window_id", "score", "pred", "status")


def write_diagnosis_report(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Run the batch diagnosis and write it as a CSV report, replacing any
    earlier one."""
    from fleetpulse.sources.sinks import write_report
    write_report(diagnose_trip_logs(spark, tables_dir), out_path, ROLLING_SIGNALS)

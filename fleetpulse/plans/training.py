"""Training jobs: the rolling, pointwise, time-window and bench detectors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.signals import POINTWISE_SIGNALS, ROLLING_SIGNALS, clamp_profile, clean_signal
from fleetpulse.operators import features as FT
from fleetpulse.operators.quantiles import exact_medians
from fleetpulse.operators.training import report_share, train_forest
from fleetpulse.session import checkpoint_root, materialize, scratch_path
from fleetpulse.sources.bundles import save_bundle
from fleetpulse.sources.tables import clean_readings, read_table

log = logging.getLogger(__name__)

ROLLING_FEATURES = [c for s in ROLLING_SIGNALS for c in (f"{s}_mean", f"{s}_std")]
CONDITION_SIGNALS = ["engine_rpm", "lub_oil_temp", "fuel_pressure", "coolant_pressure", "coolant_temp"]


def _store(spark: SparkSession, forest, nodes: DataFrame, bundle_path: str | None, name: str) -> None:
    path = bundle_path or (scratch_path(spark, f"bundles/{name}") if checkpoint_root(spark) else None)
    if path is None:
        log.warning("no bundle path and no spark.checkpoint.dir: %s detector not stored", name)
        return
    save_bundle(spark, forest, nodes, path)
    log.info("%s detector stored at %s", name, path)


def rolling_detector(spark: SparkSession, tables_dir: str, bundle_path: str | None = None):
    from fleetpulse.plans.detection import rolling_feature_rows
    rows = rolling_feature_rows(spark, tables_dir, keep=["reading_id", "file_name", "line_no"])
    forest, nodes, scored = train_forest(rows, ROLLING_FEATURES, ["reading_id"], 1001, "rolling",
                                         200, 256, 0.02, 42, window_rows=30)
    _store(spark, forest, nodes, bundle_path, "rolling")
    report_share(scored, "rolling detector")
    return forest, nodes, scored


def train_rolling_detector(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Train the rolling-window detector on fleet logs; training rows scored."""
    _, _, scored = rolling_detector(spark, tables_dir, bundle_path)
    return scored.select("reading_id", "score", "pred")


def fit_isolation_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rolling detector's forest as a node table."""
    _, nodes, _ = rolling_detector(spark, tables_dir)
    return nodes


def build_pointwise_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor-file readings: train clamps, fleet median fill, complete rows."""
    from fleetpulse.plans.headers import vendor_files
    files = vendor_files(spark, tables_dir).select("file_name").distinct()
    df = clean_readings(spark, tables_dir).join(files, "file_name", "left_semi")
    df = materialize(df.select("reading_id", "file_name", "line_no",
                               *[clamp_profile("train", s).alias(s) for s in POINTWISE_SIGNALS]))
    medians = exact_medians(df, POINTWISE_SIGNALS)
    empty = [s for s, m in medians.items() if m is None]
    if empty:
        log.warning("signals dropped for having no values: %s", empty)
    filled = df.withColumns({s: F.coalesce(F.col(s), F.lit(m)) for s, m in medians.items() if m is not None})
    used = [s for s in POINTWISE_SIGNALS if medians[s] is not None]
    return filled.dropna(subset=used) if used else filled


def train_pointwise_detector(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Train the pointwise detector on vendor files; report the anomaly share."""
    rows = build_pointwise_training_set(spark, tables_dir)
    filled = rows.agg(*[F.count(s).alias(s) for s in POINTWISE_SIGNALS]).first()
    feats = [s for s in POINTWISE_SIGNALS if filled[s]]
    forest, nodes, scored = train_forest(rows, feats, ["reading_id"], 1002, "pointwise", 200, 256, 0.02, 42)
    _store(spark, forest, nodes, bundle_path, "pointwise")
    share = report_share(scored, "pointwise detector")
    print(f"pointwise detector training anomaly share: {share:.4f}")
    return scored.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count(F.when(F.col("pred") == -1, 1)).alias("n_anomalous")) \
        .withColumn("anomaly_rate", F.col("n_anomalous") / F.col("n_rows"))


def train_window_detector(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Train the time-window detector on 3 s window features at 10 Hz."""
    from fleetpulse.functions.signals import PANEL_SIGNALS
    from fleetpulse.plans.series import build_window_training_set
    rows = build_window_training_set(spark, tables_dir)
    feats = FT.window_feature_names(PANEL_SIGNALS)
    forest, nodes, scored = train_forest(rows, feats, ["file_name", "window_id"], 1003, "window",
                                         300, 256, 0.02, 42, window_sec=3.0, step_sec=1.0, resample_hz=10.0)
    _store(spark, forest, nodes, bundle_path, "window")
    report_share(scored, "window detector")
    return scored.select("file_name", "window_id", "score", "pred")


def condition_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bench tests per engine in test order with rolling features (30 rows)."""
    df = read_table(spark, tables_dir, "condition_tests").dropDuplicates(["test_id"])
    df = df.withColumns({s: clean_signal(s) for s in CONDITION_SIGNALS})
    df = df.dropna(how="all", subset=CONDITION_SIGNALS)
    return FT.rolling_features(df, CONDITION_SIGNALS, 30, key="engine_id", order=["test_id"],
                               keep=["test_id", "engine_id", "engine_condition", "coolant_temp"])


def condition_detector(spark: SparkSession, tables_dir: str, bundle_path: str | None = None):
    rows = condition_rows(spark, tables_dir)
    feats = [c for s in CONDITION_SIGNALS for c in (f"{s}_mean", f"{s}_std")]
    keyed = rows.select("test_id", *feats)
    forest, nodes, scored = train_forest(keyed, feats, ["test_id"], 2001, "rolling", 256, 256, 0.02, 42,
                                         window_rows=30)
    _store(spark, forest, nodes, bundle_path, "condition")
    report_share(scored, "bench condition detector")
    return forest, rows, scored


def train_condition_detector(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Train the rolling detector on bench engine-condition tests (256 trees)."""
    _, _, scored = condition_detector(spark, tables_dir, bundle_path)
    return scored.select("test_id", "score", "pred")


def diagnose_condition_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report per bench test: detector verdict, overheat rule, final status."""
    _, rows, scored = condition_detector(spark, tables_dir)
    out = scored.select("test_id", "score", "pred", "status").join(
        rows.select("test_id", "engine_condition", "coolant_temp"), "test_id")
    rules = F.when(F.col("coolant_temp") > 110, F.lit("OVERHEAT")).otherwise(F.lit(""))
    return out.select("test_id", "engine_condition", "score", "pred", "status", rules.alias("rules"),
                      F.when(rules != "", F.lit("ANOMALY (rules)")).otherwise(F.col("status")).alias("status_final"))


def write_condition_report(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the bench report as CSV, replacing an earlier one."""
    diagnose_condition_tests(spark, tables_dir).write.mode("overwrite").option("header", True).csv(out_path)

"""Jobs on trip readings: typing, cleaning, clamps and engine rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import rules as R
from fleetpulse.functions.signals import PANEL_SIGNALS, PROFILE_NAMES, clamp_profile
from fleetpulse.sources.tables import clean_readings


def coerce_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings: parsed times, NaN-free signals, clean labels."""
    df = clean_readings(spark, tables_dir)
    return df.select("reading_id", "file_name", "line_no", "ts", *PANEL_SIGNALS, "label")


def rule_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base engine rules that fire on each reading, in rule order."""
    df = clean_readings(spark, tables_dir)
    return df.select("reading_id", R.rule_notes().alias("notes"), R.n_rules_fired().alias("n_rules"))


def live_rule_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status override of the live scorers under both missing-value policies."""
    df = clean_readings(spark, tables_dir)
    return df.select("reading_id",
                     R.last_rule_override(missing="zero").alias("override_zero"),
                     R.last_rule_override(missing="skip").alias("override_skip"))


def clip_signal_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading clamped under each of the five range profiles."""
    df = clean_readings(spark, tables_dir).select("reading_id", *PANEL_SIGNALS)
    per_profile = F.explode(F.array(*[
        F.struct(F.lit(p).alias("profile"),
                 *[clamp_profile(p, s).alias(s) for s in PANEL_SIGNALS])
        for p in PROFILE_NAMES]))
    return df.select("reading_id", per_profile.alias("_p")).select("reading_id", "_p.*")


def drop_empty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with at least one signal, with their signal count and completeness."""
    df = clean_readings(spark, tables_dir)
    n = sum((F.col(s).isNotNull().cast("int") for s in PANEL_SIGNALS), F.lit(0))
    return (df.select("reading_id", "file_name", n.cast("int").alias("n_signals"))
              .filter(F.col("n_signals") > 0)
              .withColumn("complete", F.col("n_signals") == len(PANEL_SIGNALS)))


def sanitize(df: DataFrame) -> DataFrame:
    """Dashboard sanitising: zero pressure is missing, live clamps, then
    readings that contradict engine speed are nulled (tests read the clamped
    values before any is nulled)."""
    df = df.withColumn("baro_kpa", F.when(F.col("baro_kpa") == 0, F.lit(None).cast("double"))
                       .otherwise(F.col("baro_kpa")))
    df = df.withColumns({s: clamp_profile("live", s) for s in PANEL_SIGNALS})
    rpm = F.col("rpm")
    return df.withColumns({
        "coolant_c": F.when((F.col("coolant_c") == 0) & (rpm > 600), F.lit(None).cast("double"))
        .otherwise(F.col("coolant_c")),
        "iat_c": F.when((F.col("iat_c") == 0) & (rpm > 600), F.lit(None).cast("double"))
        .otherwise(F.col("iat_c")),
        "rpm": F.when((F.col("speed_kmh") > 5) & (rpm < 400), F.lit(None).cast("double")).otherwise(rpm),
    })


def sanitize_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings sanitised as the dashboard does before fusing them."""
    df = clean_readings(spark, tables_dir)
    return sanitize(df).select("reading_id", "file_name", "line_no", *PANEL_SIGNALS)


SEA_LEVEL_KPA = 101.3


def serving_columns(features: list[str]) -> dict:
    """Pointwise model input per feature: null or zero pressure as sea level,
    serve clamps, then remaining nulls as 0.0."""
    out = {}
    for s in features:
        v = F.col(s)
        if s == "baro_kpa":
            v = F.when(v.isNull() | (v == 0), F.lit(SEA_LEVEL_KPA)).otherwise(v)
        out[s] = F.coalesce(clamp_profile("serve", s, v), F.lit(0.0))
    return out


def serving_inputs(df: DataFrame, features: list[str]) -> DataFrame:
    """Replace ``features`` by the pointwise model input."""
    return df.withColumns(serving_columns(features))

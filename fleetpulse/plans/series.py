"""Per-file series jobs: ordering, carried values, freshness, display ticks,
warm rolling features and the 10 Hz window features."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.signals import PANEL_SIGNALS, ROLLING_SIGNALS
from fleetpulse.operators import features as FT
from fleetpulse.operators.blocks import BLOCK_ROWS, carry_forward
from fleetpulse.session import stored
from fleetpulse.sources.tables import clean_columns, clean_readings, read_table

TIME_ORDER = ["ts", "line_no", "reading_id"]


def order_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New per-file sequence numbers by parsed time, missing times last."""
    df = clean_readings(spark, tables_dir).select("reading_id", "file_name", "ts", "line_no")
    return FT.order_by_time(df).select("reading_id", "file_name", "seq", "ts", "line_no")


def fuse_frames(spark: SparkSession, tables_dir: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each signal carries its last known value forward within its file.

    Files are scanned in blocks, so that none has to fit one task."""
    fused = carry_forward(clean_readings(spark, tables_dir, ordered=True, block_rows=block_rows), "file_name",
                          ["line_no", "reading_id"], {s: F.col(s) for s in PANEL_SIGNALS})
    return fused.select("reading_id", "file_name", "line_no", "ts", *PANEL_SIGNALS)


def freshness_rows(spark: SparkSession, tables_dir: str, stale_sec: float = 2.0,
                   keep: tuple[str, ...] = ("reading_id",)) -> DataFrame:
    df = clean_readings(spark, tables_dir, ordered=True).filter(F.col("ts").isNotNull())
    df = df.select(*dict.fromkeys(["file_name", "line_no", "reading_id", "ts", *keep]), *PANEL_SIGNALS)
    return FT.signal_freshness(df, PANEL_SIGNALS, stale_sec, order=TIME_ORDER)


def signal_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading and signal: last good value, its age and whether it is fresh."""
    return freshness_rows(spark, tables_dir).select("reading_id", "signal", "last_value", "age_sec", "fresh")


def latest_per_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest usable frame of each 120 ms display tick of a file."""
    df = clean_readings(spark, tables_dir)
    some = F.lit(False)
    for s in PANEL_SIGNALS:
        some = some | F.col(s).isNotNull()
    df = df.filter(F.col("ts").isNotNull() & some)
    return FT.latest_per_tick(df).select("file_name", "tick", "reading_id", "line_no", "ts")


def recent_samples(spark: SparkSession, tables_dir: str, n: int = 600) -> DataFrame:
    """The last ``n`` samples of each file with seconds since the file began."""
    df = clean_readings(spark, tables_dir, ordered=True).filter(F.col("ts").isNotNull())
    df = df.select("file_name", *TIME_ORDER, "rpm", "speed_kmh", "coolant_c", "tps_pct")
    out = FT.recent_samples(df, n, order=TIME_ORDER)
    return out.select("file_name", F.col("rank").cast("int").alias("rank"), "reading_id", "t_rel_sec",
                      "rpm", "speed_kmh", "coolant_c", "tps_pct")


def warm_rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live-style features over each signal's last 30 non-null values."""
    df = clean_readings(spark, tables_dir, ordered=True)
    out = FT.warm_rolling_features(df, ROLLING_SIGNALS, 30)
    return out.select("reading_id", *[c for s in ROLLING_SIGNALS for c in (f"{s}_mean", f"{s}_std")])


# ---------------------------------------------------------------- 10 Hz grid

def grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = clean_columns(read_table(spark, tables_dir, "readings"))
    return FT.resample_grid(df, PANEL_SIGNALS, 10.0, row_id="reading_id")


def resample_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each signal per 100 ms bucket of a file, with the bucket's label."""
    g = grid(spark, tables_dir)
    return g.select("file_name", "bucket", "pos", "slot_ts", *PANEL_SIGNALS, "label", "n_rows")


def filled_slots(spark: SparkSession, tables_dir: str, keep_occupied: bool = False) -> DataFrame:
    g = grid(spark, tables_dir).drop("n_rows")
    return FT.interpolate_gaps(g, PANEL_SIGNALS, 5, keep_occupied=keep_occupied)


def interpolate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 Hz grid with short gaps filled linearly, at most five slots deep."""
    return filled_slots(spark, tables_dir).select("file_name", "pos", "slot_ts", *PANEL_SIGNALS)


@contextmanager
def wide_plans(spark: SparkSession) -> Iterator[None]:
    """For plans with 54 feature columns, which must be computed inside the block.

    Catalyst's constraint propagation grows combinatorially on such plans and can exhaust the driver
    heap. It only infers extra not-null filters, so it is off inside the block and as before after it."""
    name = "spark.sql.constraintPropagation.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def hopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    slots = filled_slots(spark, tables_dir, keep_occupied=True)
    return FT.hopping_windows(slots, PANEL_SIGNALS, 3.0, 1.0, 10.0, label="label")


def windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hopping 3 s windows every 1 s with features and the majority label, stored once."""
    with wide_plans(spark):
        return stored(hopping(spark, tables_dir), "windows")


def window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six statistics per signal over each hopping window of a file's grid."""
    return windows(spark, tables_dir).drop("label", "n_labelled")


def window_majority_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent slot label of each hopping window."""
    return windows(spark, tables_dir).select("file_name", "window_id", "label",
                                            F.col("n_labelled").cast("long"))


def filled_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = FT.window_feature_names(PANEL_SIGNALS) + ["label"]
    with wide_plans(spark):
        return stored(FT.fill_forward_backward(hopping(spark, tables_dir).drop("n_labelled"), cols), "filled_windows")


def fill_window_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window features and labels with gaps filled from neighbouring windows."""
    cols = FT.window_feature_names(PANEL_SIGNALS)
    return filled_windows(spark, tables_dir).select("file_name", "window_id", *cols, "label")


def build_window_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-window training rows: filled window features and labels per file, stored once."""
    cols = FT.window_feature_names(PANEL_SIGNALS)
    return filled_windows(spark, tables_dir).select("file_name", "window_id", "t_start", "t_end", *cols, "label")

"""Small hand-built inputs with nulls, ties and boundaries."""

import datetime as dt

from pyspark.sql import functions as F

from fleetpulse.functions import rules as R
from fleetpulse.functions.signals import PANEL_SIGNALS, ROLLING_SIGNALS, clamp
from fleetpulse.operators import features as FT
from fleetpulse.plans.telemetry import sanitize
from fleetpulse.sources.tables import clean_readings

NULL = None


def series_df(spark, values, name="x"):
    rows = [("f", i, i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"file_name string, line_no long, reading_id long, {name} double")


def test_rolling_needs_full_null_free_window(spark):
    df = series_df(spark, [1, 2, NULL, 4, 5, 6])
    out = FT.rolling_features(df, ["x"], 2, keep=["line_no"]).orderBy("line_no").collect()
    assert [r.line_no for r in out] == [1, 4, 5]
    assert [r.x_mean for r in out] == [1.5, 4.5, 5.5]


def test_warm_rolling_skips_nulls_and_starts_at_zero(spark):
    df = series_df(spark, [NULL, 1, NULL, 3, 5])
    out = FT.warm_rolling_features(df, ["x"], 2).orderBy("line_no").collect()
    assert [r.x_mean for r in out] == [0.0, 1.0, 1.0, 2.0, 4.0]
    assert out[1].x_std == 0.0 and out[0].x_std == 0.0


def grid_df(spark, values, name="x", occupied=None):
    rows = []
    for pos, v in enumerate(values):
        if occupied is None or pos in occupied:
            rows.append(("f", 1000 + pos, pos, dt.datetime(2026, 3, 1), None if v is None else float(v), None))
    return spark.createDataFrame(rows, f"file_name string, bucket long, pos long, slot_ts timestamp, {name} double, label string")


def test_interpolation_fills_five_slots_into_a_gap(spark):
    values = [NULL, 0] + [NULL] * 8 + [9] + [NULL] * 7
    expected = {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 10: 9, 11: 9, 12: 9, 13: 9, 14: 9, 15: 9}
    for occupied in (None, {0, 1, 10, 17}):
        g = grid_df(spark, values, occupied=occupied)
        out = {r.pos: r.x for r in FT.interpolate_gaps(g, ["x"], 5).collect()}
        assert {p: round(v, 9) for p, v in out.items()} == expected


def test_window_counts_fit_the_grid(spark):
    for n, k in [(29, 0), (30, 1), (39, 1), (40, 2)]:
        g = grid_df(spark, [1.0] * n)
        slots = FT.interpolate_gaps(g, ["x"], 5)
        assert FT.hopping_windows(slots, ["x"]).count() == k


def test_window_statistics_and_delta(spark):
    values = [float(i) for i in range(30)]
    values[5] = None
    slots = FT.interpolate_gaps(grid_df(spark, values), ["x"], 5)
    w = FT.hopping_windows(slots, ["x"]).collect()[0]
    assert w.x_min == 0.0 and w.x_max == 29.0 and w.x_delta == 29.0
    assert abs(w.x_mean - 14.5) < 1e-9 and w.x_med == 14.5


def test_majority_label_tie_goes_to_smallest(spark):
    rows = [("f", 1000 + p, p, dt.datetime(2026, 3, 1), 1.0, lab)
            for p, lab in enumerate(["b", "a", "b", "a"] + [None] * 26)]
    g = spark.createDataFrame(rows, "file_name string, bucket long, pos long, slot_ts timestamp, x double, label string")
    slots = FT.interpolate_gaps(g, ["x"], 5, keep_occupied=True)
    w = FT.hopping_windows(slots, ["x"], label="label").collect()[0]
    assert w.label == "a" and w.n_labelled == 4


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(None,), (-5.0,), (500.0,)], "x double")
    assert [r[0] for r in df.select(clamp("x", 0, 100)).collect()] == [None, 0.0, 100.0]


def panel_row(spark, **values):
    from fleetpulse.functions.signals import PANEL_SIGNALS
    row = tuple(values.get(s) for s in PANEL_SIGNALS)
    return spark.createDataFrame([row], ", ".join(f"{s} double" for s in PANEL_SIGNALS))


def test_sanitize_nulls_negative_coolant_at_speed(spark):
    r = sanitize(panel_row(spark, coolant_c=-5.0, rpm=700.0)).first()
    assert r.coolant_c is None and r.rpm == 700.0


def test_base_rules_boundaries_and_order(spark):
    r = panel_row(spark, coolant_c=110.0, rpm=4500.0, speed_kmh=0.0).select(R.rule_notes()).first()[0]
    assert r == ""
    df = panel_row(spark, coolant_c=120.0, rpm=5000.0, speed_kmh=0.0)
    assert df.select(R.rule_notes()).first()[0] == "OVERHEAT; RPM_SPEED_MISMATCH"
    assert df.select(R.last_rule_override()).first()[0] == "ANOMALY: RPM_SPEED_MISMATCH"


def test_override_missing_policies(spark):
    df = panel_row(spark, rpm=5000.0)
    zero, skip = df.select(R.last_rule_override(missing="zero"), R.last_rule_override(missing="skip")).first()
    assert zero == "ANOMALY: RPM_SPEED_MISMATCH" and skip is None


def test_gate(spark):
    df = panel_row(spark, rpm=7800.0, speed_kmh=50.0, coolant_c=90.0)
    hard, crit = R.hard_condition(), R.critical_condition()
    assert df.select(R.gated_status(hard, crit, None)).first()[0] == "NORMAL"
    assert df.select(R.gated_status(hard, crit, F.lit(-1))).first()[0] == "ANOMALY"
    df2 = panel_row(spark, speed_kmh=60.0, tps_pct=15.0)
    assert df2.select(R.gated_status(hard, crit, None)).first()[0] == "ANOMALY"


def test_findings(spark):
    df = panel_row(spark, rpm=7900.0, speed_kmh=3.0, coolant_c=90.0)
    got = df.select(R.findings(F.lit("ANOMALY"))).first()[0]
    assert got == ["REVVING_STOPPED", "REDLINE_STOPPED"]
    assert df.select(R.findings(F.lit("NORMAL"))).first()[0] == ["ALL_NORMAL"]
    assert panel_row(spark, rpm=1000.0).select(R.findings(F.lit("ANOMALY"))).first()[0] == ["COOLANT_ZERO"]
    assert panel_row(spark, rpm=500.0).select(R.findings(F.lit("ANOMALY"))).first()[0] == ["UNEXPLAINED"]


def test_blocked_rolling_equals_per_file_windows(spark, data_root):
    import os

    from fleetpulse.plans.detection import rolling_feature_rows
    tables = os.path.join(data_root, "sf0.001")
    keep = ["reading_id", "file_name", "line_no"]
    whole = FT.rolling_features(clean_readings(spark, tables, ordered=True), ROLLING_SIGNALS, 30, keep=keep).toPandas().sort_values("reading_id")
    for block in (29, 64, 1000):
        blocked = rolling_feature_rows(spark, tables, block_rows=block).toPandas().sort_values("reading_id")
        assert len(blocked) == len(whole) > 0
        assert (blocked.reading_id.to_numpy() == whole.reading_id.to_numpy()).all()
        for c in whole.columns[3:]:
            assert abs(blocked[c].to_numpy() - whole[c].to_numpy()).max() < 1e-9, c


def test_blocked_fuse_equals_per_file_windows(spark, data_root):
    import os

    import pandas as pd

    from fleetpulse.plans.series import fuse_frames
    tables = os.path.join(data_root, "odd")
    whole = FT.fuse_frames(clean_readings(spark, tables, ordered=True), PANEL_SIGNALS).select(
        "reading_id", "file_name", "line_no", "ts", *PANEL_SIGNALS).toPandas().sort_values("reading_id").reset_index(drop=True)
    for block in (7, 500):
        blocked = fuse_frames(spark, tables, block_rows=block).toPandas().sort_values("reading_id")
        pd.testing.assert_frame_equal(blocked.reset_index(drop=True), whole)

"""Raw trip-log CSV files, made up for these tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from fleetpulse.plans import detection

SCHEMA = "file_id bigint, vehicle_id bigint, file_name string, content binary"


def table(spark, *contents, name="trip.csv"):
    return spark.createDataFrame([(i, 7, name, c) for i, c in enumerate(contents, 1)], SCHEMA)


@pytest.fixture
def store(spark, data_root, tmp_path):
    """A store with two invented files, one with times and one without, and the stored detectors."""
    start = dt.datetime(2026, 3, 1)
    timed = "time,rpm,speed\n" + "".join(
        f"{(start + dt.timedelta(milliseconds=100 * i)):%Y-%m-%d %H:%M:%S.%f}"[:23] + f",{800 + i},5\n" for i in range(45))
    bare = "rpm,speed,label\n" + "".join(f"{i},5,{'a' if i < 20 else 'b'}\n" for i in range(45))
    table(spark, timed.encode(), bare.encode()).repartition(2).write.parquet(f"{tmp_path}/trip_csv.parquet")
    for name in ("detectors", "detector_nodes"):
        os.symlink(os.path.join(data_root, "sf0.001", f"{name}.parquet"), f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_label_hits_and_daily_drift_add_up(spark, data_root):
    store = os.path.join(data_root, "sf0.001")
    hits = detection.detector_hits_by_label(spark, store).collect()
    assert all(max(r.n_model, r.n_rules) <= r.n_final <= r.n_model + r.n_rules for r in hits)
    drift = detection.detector_drift_by_day(spark, store)
    timed = detection.rolling_feature_rows(spark, store, keep=["ts"]).filter("ts is not null")
    assert drift.filter("feature = 'rpm_mean'").agg(F.sum("n_rows")).first()[0] == timed.count()
    assert drift.groupBy("day").agg(F.countDistinct("n_rows").alias("n")).filter("n > 1").isEmpty()

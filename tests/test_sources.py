"""CSV trip logs with mixed headers, delimiters and encodings, and written outputs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetpulse.sources.logs import read_log_dir, read_vendor_logs


def _write(folder, name, text, encoding="utf-8"):
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_mixed_headers_are_read_per_layout(spark):
    d = tempfile.mkdtemp(prefix="fleetpulse-logs-")
    # Made-up trip logs for the test: one comma file, one semicolon file with a
    # byte-order mark and reordered columns, and a file of another extension.
    _write(d, "a.csv", "timestamp,rpm,speed,coolant,label\n"
                       "2026-03-01 10:00:00.5,900,20,85, Normal\n2026-03-01 10:00:00,1000,x,86,\n")
    _write(d, "b.TXT", "﻿coolant;engine_rpm;logtime;speed\n90;2000;1772359200;30\n;;;\n")
    _write(d, "c.json", "{}")
    df = read_log_dir(spark, d).orderBy("file_name", "seq").collect()
    assert [(r.file_name, r.seq, r.rpm) for r in df] == [("a.csv", 1, 1000.0), ("a.csv", 2, 900.0),
                                                          ("b.TXT", 1, 2000.0)]
    assert df[0].speed_kmh is None and df[1].label == "normal" and df[2].coolant_c == 90.0
    assert df[2].ts is not None


def test_long_files_are_numbered_over_byte_ranges(spark, caplog):
    """Made-up files: one is read in many ranges, others are empty, blank or a link to nothing."""
    d = tempfile.mkdtemp(prefix="fleetpulse-ranges-")
    rows = [f"{i},{i % 7},\"{i % 5}\"" for i in range(3000)]
    _write(d, "long.csv", "rpm,speed,coolant\r\n" + "\r\n\r\n".join(rows))
    _write(d, "other one+2.csv", "speed;rpm\n5;6\n")
    _write(d, "empty.csv", "")
    _write(d, "blank.csv", " \n\n")
    os.symlink(os.path.join(d, "nowhere"), os.path.join(d, "dead.csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = read_log_dir(spark, d).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    long = [(r.line_no, r.seq, r.rpm, r.coolant_c) for r in found if r.file_name == "long.csv"]
    assert long == [(i + 1, i + 1, i, i % 5) for i in range(3000)]
    assert [(r.line_no, r.rpm, r.speed_kmh) for r in found if r.file_name == "other one+2.csv"] == [(1, 6, 5)]
    assert {"empty.csv", "blank.csv"} <= {message.split()[0] for message in caplog.messages}


def test_empty_folder_gives_full_schema(spark):
    d = tempfile.mkdtemp(prefix="fleetpulse-logs-")
    out = read_log_dir(spark, d)
    assert out.count() == 0 and "baro_kpa" in out.columns


def test_vendor_files_need_the_signature(spark):
    d = tempfile.mkdtemp(prefix="fleetpulse-vendor-")
    deg = "Â°C"
    _write(d, "v1.csv", f"Vehicle Speed Sensor [km/h],Engine RPM [RPM],Engine Coolant Temperature [{deg}]\n"
                        "40,1500,88\n", encoding="latin-1")
    _write(d, "v2.csv", "rpm,speed\n1,2\n", encoding="latin-1")
    out = read_vendor_logs(spark, d).collect()
    assert len(out) == 1 and out[0].rpm == 1500.0 and out[0].speed_kmh == 40.0 and out[0].coolant_c == 88.0
    assert out[0].baro_kpa is None
    e = tempfile.mkdtemp(prefix="fleetpulse-vendor-")
    _write(e, "v2.csv", "rpm,speed\n1,2\n", encoding="latin-1")
    with pytest.raises(ValueError):
        read_vendor_logs(spark, e)


def test_clean_table_rerun_overwrites(spark, data_root):
    from fleetpulse.plans.fleet import standard_telemetry, write_trip_logs
    src = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="fleetpulse-load-"), "telemetry")
    write_trip_logs(spark, src, out)
    again = write_trip_logs(spark, src, out)
    assert again.count() == standard_telemetry(spark, src).count()
    assert again.select("file_name", "seq").distinct().count() == again.count()


def test_report_is_replaced(spark, data_root):
    from fleetpulse.plans.detection import write_diagnosis_report
    src = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="fleetpulse-report-"), "report")
    write_diagnosis_report(spark, src, out)
    write_diagnosis_report(spark, src, out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns[-5:] == ["score", "pred", "status", "rules", "status_final"]
    assert back.count() == back.select("file_name", "line_no").distinct().count()
    assert back.filter(F.col("status_final").isNull()).count() == 0

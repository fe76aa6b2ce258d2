"""Input that once stopped a job or gave wrong columns."""

from pyspark.sql import functions as F

from fleetpulse.functions.time import parse_logged_time, utc_date
from fleetpulse.sources.logs import harmonize_exact, plain_degree


def test_numbers_beyond_the_calendar_are_no_times(spark):
    texts = ["0", "1772359200", "253402300799", "253402300800", "1772359200000000", "9" * 40]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_seconds(parse_logged_time("t"))).collect()
    assert [r[0] for r in rows] == [0, 1772359200, 253402300799, None, None, None]


def test_days_are_utc_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day = spark.range(1).select(utc_date(F.timestamp_seconds(F.lit(1772326800))).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert day == "2026-03-01"


def test_earliest_alias_serves_a_target(spark):
    frame = spark.createDataFrame([("a", 1, "x", "y", "z")], ["file_name", "line_no", "status", "label", "other"])
    out = harmonize_exact(frame, {"label": ["label", "status"]})
    assert out.columns == ["file_name", "line_no", "status", "label", "other"]
    out = harmonize_exact(frame.toDF("file_name", "line_no", "temp", "Coolant", "coolant_c"),
                          {"coolant_c": ["coolant", "temp"]})
    assert out.columns == ["file_name", "line_no", "temp", "coolant_c", "coolant_c_4"]


def test_degree_sign_however_often_encoded():
    names = [b"T [\xc3\x82\xc2\xb0C]".decode("latin-1"), b"T [\xc2\xb0C]".decode("latin-1"), "T [°C]"]
    assert {plain_degree(name) for name in names} == {"T [°C]"}

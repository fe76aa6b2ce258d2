"""Jobs on uploaded log headers: column resolution and layout groups."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import headers as H
from fleetpulse.sources.tables import read_table

log = logging.getLogger(__name__)


def header_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (file_id, position): the raw field as written."""
    files = read_table(spark, tables_dir, "log_files").dropDuplicates(["file_id"])
    h = H.strip_bom(F.col("header"))
    return files.select("file_id", "file_name", F.posexplode(H.split_header(h)).alias("position", "raw_name")) \
        .withColumn("position", F.col("position").cast("int"))


def resolve_log_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header column mapped to the panel scheme by exact alias."""
    f = header_fields(spark, tables_dir)
    return f.select("file_id", "position", "raw_name", H.exact_target(F.col("raw_name")).alias("target"))


def resolve_headers_by_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header column mapped to the core scheme by word patterns."""
    f = header_fields(spark, tables_dir).withColumn("cleaned", H.clean_header_field(F.col("raw_name")))
    return f.select("file_id", "position", "raw_name", "cleaned",
                    H.pattern_target(F.col("cleaned")).alias("target"))


def resolve_targets_by_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the first column that serves each of the six core signals."""
    f = header_fields(spark, tables_dir).withColumn("cleaned", H.clean_header_field(F.col("raw_name")))
    hits = F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col("cleaned").rlike(H.phrase_regex(p)).alias("_hit"))
        for t, p in H.TARGET_PATTERNS.items()]))
    long = f.select("file_id", "position", "raw_name", hits.alias("_t")).select(
        "file_id", "position", "raw_name", "_t.*").filter("_hit")
    g = long.groupBy("file_id", "target").agg(F.min(F.struct("position", "raw_name")).alias("_m"))
    return g.select("file_id", "target", "_m.position", "_m.raw_name")


def select_vendor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor-format files (signature column present) and the vendor columns
    each lacks. Fails when no file qualifies."""
    out = vendor_files(spark, tables_dir)
    if out.limit(1).count() == 0:
        raise ValueError("no uploaded file has the vendor signature column")
    lacking = out.filter(F.size("missing") > 0).count()
    if lacking:
        log.warning("%d vendor files lack columns; see their column missing", lacking)
    return out


def vendor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor-format files with their missing vendor columns (lazy, no checks)."""
    f = header_fields(spark, tables_dir).withColumn("field", F.trim("raw_name"))
    g = f.groupBy("file_id").agg(F.first("file_name").alias("file_name"),
                                 F.collect_set("field").alias("_fields"))
    vendor = F.array(*[F.lit(c) for c in H.VENDOR_COLUMNS])
    g = g.filter(F.array_contains("_fields", H.VENDOR_COLUMNS[0]))
    missing = F.array_sort(F.filter(vendor, lambda c: ~F.array_contains(F.col("_fields"), c)))
    return g.select("file_id", "file_name", missing.alias("missing")) \
        .withColumn("n_present", (F.lit(len(H.VENDOR_COLUMNS)) - F.size("missing")).cast("int"))


def header_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded logs grouped by identical header, one scan per layout."""
    files = read_table(spark, tables_dir, "log_files").withColumn("header", H.strip_bom(F.col("header")))
    g = files.groupBy("header").agg(
        F.countDistinct("file_id").alias("n_files"),
        F.array_sort(F.collect_set("file_name")).alias("files"),
        F.min("uploaded_at").alias("first_uploaded"))
    return g.select("header", H.header_delimiter(F.col("header")).alias("delimiter"), "n_files", "files",
                    "first_uploaded")

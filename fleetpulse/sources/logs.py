"""Reading folders of trip-log CSV files into the telemetry schema.

Files differ in header, delimiter and column order, so all of them are scanned once
as text, in byte ranges, and every wanted value is looked up by the position that
its own file's header gives it. A line's number is its place in its range, after the
file's lines in earlier ranges, so a long file needs no task of its own.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.headers import EXACT_ALIASES, VENDOR_COLUMNS, VENDOR_RENAME, header_delimiter, strip_bom
from fleetpulse.functions.signals import PANEL_SIGNALS, clamp_profile, clean_label
from fleetpulse.functions.time import parse_logged_time
from fleetpulse.operators.features import order_by_time
from fleetpulse.operators.quantiles import grouped_exact_quantile
from fleetpulse.sources.raw_files import alias_positions, number, split_fields

log = logging.getLogger(__name__)

SPEED_FACTOR, SPEED_LIMIT = 1.60934, 260.0
DOUBLY_ENCODED = "[\u00c2\u00c3\u0082]+\u00b0"


def any_case(extensions: tuple[str, ...]) -> str:
    """A file name pattern for any of the extensions, in capitals or not."""
    return "*{" + ",".join("".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in e) for e in extensions) + "}"


def scan_files(spark: SparkSession, path: str, extensions: tuple[str, ...], encoding: str,
               positions: Callable[[], dict[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """The data lines of the files in a folder, and the files.

    Lines have file_name, line_no from 1 and the text of each target that ``positions``
    finds in the ``header`` (null if the file lacks it). Files have file_name, header and
    ``at_<target>``. Lines of white space don't count. Files that can't be read are left out.
    """
    pattern = any_case(extensions)
    text = (spark.read.option("encoding", encoding).option("pathGlobFilter", pattern)
            .option("ignoreCorruptFiles", True).option("ignoreMissingFiles", True).text(path))
    name = F.element_at(F.split("_metadata.file_path", "/"), -1)
    lines = (text.select(F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("file_name"),
                         F.col("_metadata.file_block_start").alias("range"), F.rtrim("value", F.lit("\r")).alias("text"))
             .filter(F.col("text").rlike(r"\S")).withColumn("id", F.monotonically_increasing_id()))
    in_file = Window.partitionBy("file_name").orderBy("range")
    ranges = (lines.groupBy("file_name", "range")
              .agg(F.count("*").alias("n"), F.min("id").alias("first"), F.min_by("text", "id").alias("top"))
              .select("file_name", "range", (F.sum("n").over(in_file) - F.col("n") - F.col("first")).alias("shift"),
                      F.row_number().over(in_file).alias("turn"), strip_bom(F.first("top").over(in_file)).alias("top"))
              .withColumn("delimiter", header_delimiter(F.col("top")))
              .withColumn("header", split_fields(F.col("top"), F.col("delimiter"))))
    targets = positions()
    ranges = ranges.withColumns({f"at_{target}": at.cast("int") for target, at in targets.items()})
    fields = (lines.join(ranges.drop("top", "header", "turn"), ["file_name", "range"])
              .withColumn("line_no", F.col("id") + F.col("shift")).filter("line_no > 0")
              .withColumn("fields", split_fields(F.col("text"), F.col("delimiter"))))
    rows = fields.select("file_name", "line_no", *[F.get("fields", F.col(f"at_{t}") - 1).alias(t) for t in targets])
    return rows, ranges.filter("turn = 1").drop("range", "shift", "turn", "top", "delimiter")


def warn_of_unread(spark: SparkSession, folder: str, extensions: tuple[str, ...], files: DataFrame) -> None:
    """Log every file of the folder that gave no header. Links to nothing aren't listed by Hadoop and so not named."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listing = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatusIterator(place)
    while listing.hasNext():  # Spark's readers pass over files without a byte
        file = listing.next()
        if file.isFile() and not file.getLen() and file.getPath().getName().lower().endswith(extensions):
            log.warning("%s is empty", file.getPath().getName())
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", any_case(extensions))
              .option("ignoreMissingFiles", True).load(folder))
    names = listed.select(F.element_at(F.split("path", "/"), -1).alias("file_name"))
    for file in names.join(files, "file_name", "left_anti").toLocalIterator():
        log.warning("%s has no lines or can't be read", file.file_name)


def harmonize_exact(df: DataFrame, aliases: dict[str, list[str]] = EXACT_ALIASES,
                    keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Rename columns to the panel scheme by trimmed, case-blind alias.

    Of several columns for one target the one with the earliest alias serves it;
    other columns pass through, with their position added to a name that is taken."""
    keys = [c.strip().lower() for c in df.columns]
    serves = {}
    for target, names in aliases.items():
        found = [(names.index(key), i) for i, key in enumerate(keys) if key in names and df.columns[i] not in keep]
        if found:
            serves[min(found)[1]] = target
    taken = {*keep, *serves.values()}
    renamed = []
    for i, c in enumerate(df.columns):
        name = serves.get(i, c)
        if i not in serves and c not in keep and keys[i] in taken:
            name = f"{c.strip()}_{i}"
        renamed.append(name)
    return df.toDF(*renamed)


def standardize(df: DataFrame, speed_factor: float = SPEED_FACTOR, speed_limit: float = SPEED_LIMIT) -> DataFrame:
    """Speed unit rule per file, ingest clamps, rows without a signal dropped."""
    p99 = grouped_exact_quantile(df, ["file_name"], "speed_kmh", 0.99).select("file_name", "quantile")
    df = df.join(p99, "file_name", "left").withColumn(
        "speed_kmh", F.when(F.col("quantile") > speed_limit, F.col("speed_kmh") * speed_factor).otherwise(F.col("speed_kmh")))
    df = df.withColumns({s: clamp_profile("ingest", s) for s in PANEL_SIGNALS}).drop("quantile")
    return df.dropna(how="all", subset=PANEL_SIGNALS)


def read_log_dir(spark: SparkSession, folder: str, exts: tuple[str, ...] = (".csv", ".txt"),
                 encoding: str = "UTF-8") -> DataFrame:
    """Standard load of every log file directly inside ``folder``, each ordered by time (``seq``).

    Warns of files that are empty or can't be read, and goes on without them."""
    lines, files = scan_files(spark, folder, exts, encoding, lambda: alias_positions(EXACT_ALIASES))
    warn_of_unread(spark, folder, exts, files)
    rows = lines.select("file_name", "line_no", parse_logged_time("timestamp").alias("ts"),
                        *[number(s).alias(s) for s in PANEL_SIGNALS], clean_label("label").alias("label"))
    return order_by_time(standardize(rows), ties=["line_no"])


def read_log(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Standard load of one headered trip-log CSV (comma or semicolon)."""
    return read_log_dir(spark, path, ("",), encoding)


def plain_degree(name: str) -> str:
    """A column name with the degree sign that was encoded once or twice too often."""
    return re.sub(DOUBLY_ENCODED, "\u00b0", name)


def read_vendor_logs(spark: SparkSession, folder: str, signature: str = VENDOR_COLUMNS[0],
                     columns: list[str] = VENDOR_COLUMNS, rename: list[str] = VENDOR_RENAME) -> DataFrame:
    """Latin-1 vendor ``.csv`` files that carry the signature column, with the
    vendor columns renamed to panel names; fails when no file qualifies."""

    def positions() -> dict[str, Column]:
        names = F.transform("header", lambda name: F.regexp_replace(F.trim(name), DOUBLY_ENCODED, "\u00b0"))
        wanted = dict(zip(["signature", *rename], [signature, *columns]))
        return {target: F.nullif(F.array_position(names, F.lit(plain_degree(name))), F.lit(0)) for target, name in wanted.items()}

    lines, files = scan_files(spark, folder, (".csv",), "ISO-8859-1", positions)
    files = files.filter("at_signature is not null")
    if files.isEmpty():
        raise ValueError(f"no .csv file in {folder} has the signature column {signature!r}")
    missing = F.array_compact(F.array(*[F.when(F.col(f"at_{t}").isNull(), F.lit(c)) for t, c in zip(rename, columns)]))
    for file in files.select("file_name", missing.alias("missing")).filter(F.size("missing") > 0).toLocalIterator():
        log.warning("%s lacks vendor columns %s", file.file_name, file.missing)
    return lines.join(files.select("file_name"), "file_name", "left_semi").select(
        "file_name", "line_no", *[F.col(name).try_cast("double").alias(name) for name in rename])

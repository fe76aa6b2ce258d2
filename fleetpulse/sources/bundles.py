"""Detector bundles: metadata, scaler and node table stored as Parquet tables.

A bundle is two tables with the shapes of ``detectors`` (one row per model:
kind, ordered feature names, window settings, forest settings, scaler,
threshold) and ``detector_nodes`` (one row per tree node), plus a JSON copy of
the metadata for people and tools that do not read Parquet.
"""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.operators.forest import Forest, forest_from_nodes
from fleetpulse.sources.tables import read_table

DETECTOR_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("window_rows", T.IntegerType()), T.StructField("window_sec", T.DoubleType()),
    T.StructField("step_sec", T.DoubleType()), T.StructField("resample_hz", T.DoubleType()),
    T.StructField("n_trees", T.IntegerType()), T.StructField("sample_size", T.IntegerType()),
    T.StructField("contamination", T.DoubleType()), T.StructField("score_offset", T.DoubleType()),
    T.StructField("scaler_mean", T.ArrayType(T.DoubleType())),
    T.StructField("scaler_scale", T.ArrayType(T.DoubleType())),
    T.StructField("random_state", T.IntegerType()), T.StructField("trained_at", T.TimestampType()),
])


class InvalidBundle(ValueError):
    """A detector bundle whose forest does not match its metadata."""


def validate_bundles(detectors: DataFrame, nodes: DataFrame) -> DataFrame:
    """Structure checks of each detector's forest against its metadata.

    One row per model: trees, nodes, leaves and depth found; whether the leaf
    sizes of every tree sum to the sample size, whether every split has both
    children and a feature index in range, whether the scaler is complete and
    positive, and overall validity. All of it is aggregation over the node
    table, grouped by model and tree.
    """
    det = detectors.select("model_id", "kind", "features", "n_trees", "sample_size",
                           "scaler_mean", "scaler_scale").dropDuplicates(["model_id"])
    nd = nodes.dropDuplicates(["model_id", "tree", "node"])
    ids = nd.select("model_id", "tree", F.col("node").alias("child"))
    kids = (nd.filter(F.col("feature").isNotNull())
              .select("model_id", "tree", "node", F.col("left_child").alias("l"),
                      F.col("right_child").alias("r")))
    link = (kids.join(ids.withColumnRenamed("child", "l"), ["model_id", "tree", "l"], "left_semi")
                .join(ids.withColumnRenamed("child", "r"), ["model_id", "tree", "r"], "left_semi")
                .groupBy("model_id").agg(F.count("*").alias("_linked")))
    per_tree = (nd.groupBy("model_id", "tree")
                  .agg(F.sum(F.when(F.col("feature").isNull(), F.col("n_rows"))).alias("leaf_rows")))
    per_model_tree = (per_tree.join(det.select("model_id", "sample_size"), "model_id")
                      .groupBy("model_id")
                      .agg(F.min((F.col("leaf_rows") == F.col("sample_size")).cast("int")).alias("_leaves")))
    per_model = (nd.join(det.select("model_id", F.size("features").alias("_k")), "model_id")
                   .groupBy("model_id")
                   .agg(F.countDistinct("tree").alias("n_trees_found"),
                        F.count("*").alias("n_nodes"),
                        F.count(F.when(F.col("feature").isNull(), 1)).alias("n_leaves"),
                        F.max("depth").alias("max_depth"),
                        F.count(F.col("feature")).alias("_splits"),
                        F.min(F.when(F.col("feature").isNotNull(),
                                     ((F.col("feature") >= 0) & (F.col("feature") < F.col("_k"))).cast("int")))
                        .alias("_feat_ok")))
    out = (det.join(per_model, "model_id", "left").join(per_model_tree, "model_id", "left")
              .join(link, "model_id", "left"))
    has_nodes = F.coalesce(F.col("n_nodes"), F.lit(0)) > 0
    links_ok = has_nodes & (F.coalesce(F.col("_linked"), F.lit(0)) == F.col("_splits")) & \
        (F.coalesce(F.col("_feat_ok"), F.lit(1)) == 1)
    scaler_ok = (has_nodes & (F.size("scaler_mean") == F.size("features"))
                 & (F.size("scaler_scale") == F.size("features"))
                 & F.coalesce(F.forall("scaler_scale", lambda s: s > 0), F.lit(False)))
    leaves_ok = has_nodes & (F.coalesce(F.col("_leaves"), F.lit(0)) == 1)
    return out.select(
        "model_id", "kind",
        F.coalesce("n_trees_found", F.lit(0)).cast("long").alias("n_trees_found"),
        F.coalesce("n_nodes", F.lit(0)).cast("long").alias("n_nodes"),
        F.coalesce("n_leaves", F.lit(0)).cast("long").alias("n_leaves"),
        F.col("max_depth").cast("int").alias("max_depth"),
        leaves_ok.alias("leaves_ok"), links_ok.alias("links_ok"), scaler_ok.alias("scaler_ok"),
        (leaves_ok & links_ok & scaler_ok
         & (F.coalesce("n_trees_found", F.lit(0)) == F.col("n_trees"))).alias("valid"))


def _check_forest(forest: Forest, nodes_pdf) -> None:
    problems = []
    if nodes_pdf["tree"].nunique() != forest.n_trees:
        problems.append(f"{nodes_pdf['tree'].nunique()} trees found, {forest.n_trees} expected")
    leaves = nodes_pdf[nodes_pdf["feature"].isna()]
    sums = leaves.groupby("tree")["n_rows"].sum()
    if (sums != forest.sample_size).any():
        problems.append("leaf sizes do not sum to the sample size")
    k = len(forest.features)
    splits = nodes_pdf[nodes_pdf["feature"].notna()]
    if ((splits["feature"] < 0) | (splits["feature"] >= k)).any():
        problems.append("feature index out of range")
    present = set(zip(nodes_pdf["tree"], nodes_pdf["node"]))
    for t, lc, rc in zip(splits["tree"], splits["left_child"], splits["right_child"]):
        if (t, lc) not in present or (t, rc) not in present:
            problems.append("a split lacks a child")
            break
    if len(forest.scaler_mean) != k or len(forest.scaler_scale) != k or not (forest.scaler_scale > 0).all():
        problems.append("scaler incomplete or not positive")
    if problems:
        raise InvalidBundle(f"detector {forest.model_id}: " + "; ".join(problems))


def load_bundle(detectors: DataFrame, nodes: DataFrame, model_id: int) -> Forest:
    """Collect one detector (bounded by its settings), check it and build it."""
    rows = detectors.filter(F.col("model_id") == model_id).limit(1).collect()
    if not rows:
        raise InvalidBundle(f"no detector {model_id}")
    meta = rows[0].asDict()
    bound = int(meta["n_trees"]) * (2 * int(meta["sample_size"]) - 1)
    mine = nodes.filter(F.col("model_id") == model_id).dropDuplicates(["tree", "node"])
    n_nodes = mine.count()
    if n_nodes > bound:
        raise InvalidBundle(f"detector {model_id} has {n_nodes} nodes, more than {bound}")
    pdf = mine.select("tree", "node", "depth", "feature", "threshold", "left_child",
                      "right_child", "n_rows").toPandas()
    forest = forest_from_nodes(meta, pdf)
    _check_forest(forest, pdf)
    return forest


def load_metadata(spark: SparkSession, tables_dir: str, model_id: int) -> dict:
    """A detector's metadata row (features, scaler, settings) without its
    forest, for jobs that only prepare or scale features."""
    rows = read_table(spark, tables_dir, "detectors").filter(F.col("model_id") == model_id).limit(1).collect()
    if not rows:
        raise InvalidBundle(f"no detector {model_id}")
    meta = rows[0].asDict()
    k = len(meta["features"] or [])
    if len(meta["scaler_mean"] or []) != k or len(meta["scaler_scale"] or []) != k \
            or not all(v > 0 for v in meta["scaler_scale"]):
        raise InvalidBundle(f"detector {model_id}: scaler incomplete or not positive")
    return meta


def load_detector(spark: SparkSession, tables_dir: str, model_id: int) -> Forest:
    """Load and check a stored detector from the ``detectors`` and
    ``detector_nodes`` tables of a fleet store."""
    return load_bundle(read_table(spark, tables_dir, "detectors"),
                       read_table(spark, tables_dir, "detector_nodes"), model_id)


def bundle_frames(spark: SparkSession, forest: Forest, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two bundle tables of a newly trained forest."""
    meta = [(forest.model_id, forest.kind, list(forest.features), forest.window_rows,
             forest.window_sec, forest.step_sec, forest.resample_hz, forest.n_trees,
             forest.sample_size, forest.contamination, float(forest.score_offset),
             [float(v) for v in forest.scaler_mean], [float(v) for v in forest.scaler_scale],
             forest.random_state, dt.datetime.now(dt.timezone.utc))]
    det = spark.createDataFrame(meta, DETECTOR_SCHEMA)
    nd = nodes.select(F.lit(forest.model_id).cast("long").alias("model_id"), "*")
    return det, nd


def save_bundle(spark: SparkSession, forest: Forest, nodes: DataFrame, path: str) -> None:
    """Write a bundle to ``path``: ``detectors/`` and ``detector_nodes/`` as
    Parquet, and ``metadata.json``. Rewriting a bundle replaces it."""
    det, nd = bundle_frames(spark, forest, nodes)
    det.coalesce(1).write.mode("overwrite").parquet(f"{path}/detectors")
    nd.coalesce(1).write.mode("overwrite").parquet(f"{path}/detector_nodes")
    meta = {"model_id": forest.model_id, "kind": forest.kind, "features": forest.features,
            "n_trees": forest.n_trees, "sample_size": forest.sample_size,
            "contamination": forest.contamination, "score_offset": float(forest.score_offset),
            "scaler_mean": [float(v) for v in np.asarray(forest.scaler_mean)],
            "scaler_scale": [float(v) for v in np.asarray(forest.scaler_scale)],
            "random_state": forest.random_state, "window_rows": forest.window_rows,
            "window_sec": forest.window_sec, "step_sec": forest.step_sec,
            "resample_hz": forest.resample_hz}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/metadata.json")


def read_bundle(spark: SparkSession, path: str, model_id: int | None = None) -> Forest:
    """Load a bundle written by :func:`save_bundle`."""
    det = spark.read.parquet(f"{path}/detectors")
    nd = spark.read.parquet(f"{path}/detector_nodes")
    if model_id is None:
        model_id = det.select("model_id").first()[0]
    return load_bundle(det, nd, model_id)


def load_first(spark: SparkSession, paths: list[str], model_id: int | None = None) -> Forest:
    """The first of several bundle locations that loads and passes the checks."""
    errors = []
    for p in paths:
        try:
            return read_bundle(spark, p, model_id)
        except Exception as exc:
            errors.append(f"{p}: {exc}")
    raise InvalidBundle("no usable bundle: " + " | ".join(errors))

"""Isolation forests: growing, scoring and threshold calibration.

A forest is small and fixed by its settings (at most ``n_trees * (2 * sample_size
- 1)`` nodes), so it is collected once, checked against that bound and
broadcast. Rows are scored in Arrow batches by a pandas UDF that walks all
trees level by level with numpy; the data itself never leaves the executors.

Trees are grown in parallel, one ``applyInPandas`` group per tree, from a
sample that depends only on the seed and the row keys, so the node table is
the same whatever the partitioning.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER_GAMMA = 0.5772156649

# Largest tree sample size accepted when broadcasting a forest.
MAX_SAMPLE_SIZE = 1 << 16

#: Rows that walk the trees together.
ROWS_AT_ONCE = 256

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()), T.StructField("node", T.IntegerType()),
    T.StructField("depth", T.IntegerType()), T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("left_child", T.IntegerType()),
    T.StructField("right_child", T.IntegerType()), T.StructField("n_rows", T.IntegerType()),
])


def average_path_length(m: float) -> float:
    """c(m): expected path length of an unsuccessful search in a BST of m rows."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


def _c_vec(m: np.ndarray) -> np.ndarray:
    m = m.astype(np.float64)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


@dataclass
class Forest:
    """A detector bundle: scaler, trees and threshold, plus its settings."""

    model_id: int
    kind: str
    features: list[str]
    n_trees: int
    sample_size: int
    contamination: float
    score_offset: float
    scaler_mean: np.ndarray
    scaler_scale: np.ndarray
    random_state: int = 42
    window_rows: int | None = None
    window_sec: float | None = None
    step_sec: float | None = None
    resample_hz: float | None = None
    # Dense per-tree node arrays, shape (n_trees, max_nodes).
    feature: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.int32))
    threshold: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    left: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.int32))
    right: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.int32))
    leaf_h: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    max_depth: int = 0

    def arrays(self) -> dict:
        return {"mean": self.scaler_mean, "scale": self.scaler_scale, "feature": self.feature,
                "threshold": self.threshold, "left": self.left, "right": self.right,
                "leaf_h": self.leaf_h, "max_depth": self.max_depth,
                "c_psi": average_path_length(self.sample_size)}


def forest_from_nodes(meta: dict, nodes: pd.DataFrame) -> Forest:
    """Build dense arrays from a node table (columns of :data:`NODE_SCHEMA`)."""
    n_trees = int(meta["n_trees"])
    psi = int(meta["sample_size"])
    if psi < 1 or psi > MAX_SAMPLE_SIZE:
        raise ValueError(f"sample_size {psi} outside 1..{MAX_SAMPLE_SIZE}")
    bound = n_trees * (2 * psi - 1)
    if len(nodes) > bound:
        raise ValueError(f"{len(nodes)} nodes exceed the bound {bound} of the forest settings")
    width = int(nodes["node"].max()) + 1 if len(nodes) else 1
    feat = np.full((n_trees, width), -1, np.int32)
    thr = np.zeros((n_trees, width))
    left = np.zeros((n_trees, width), np.int32)
    right = np.zeros((n_trees, width), np.int32)
    leaf_h = np.zeros((n_trees, width))
    t = nodes["tree"].to_numpy(np.int64)
    n = nodes["node"].to_numpy(np.int64)
    f = nodes["feature"].astype("float64").to_numpy()
    is_split = ~np.isnan(f)
    feat[t[is_split], n[is_split]] = f[is_split].astype(np.int32)
    thr[t, n] = nodes["threshold"].astype("float64").fillna(0.0).to_numpy()
    left[t[is_split], n[is_split]] = nodes["left_child"].to_numpy()[is_split].astype(np.int32)
    right[t[is_split], n[is_split]] = nodes["right_child"].to_numpy()[is_split].astype(np.int32)
    depth = nodes["depth"].to_numpy(np.float64)
    size = nodes["n_rows"].to_numpy(np.float64)
    leaf_h[t[~is_split], n[~is_split]] = depth[~is_split] + _c_vec(size[~is_split])
    return Forest(
        model_id=int(meta["model_id"]), kind=str(meta.get("kind") or ""),
        features=list(meta["features"]), n_trees=n_trees, sample_size=psi,
        contamination=float(meta["contamination"]), score_offset=float(meta["score_offset"]),
        scaler_mean=np.asarray(meta["scaler_mean"], np.float64),
        scaler_scale=np.asarray(meta["scaler_scale"], np.float64),
        random_state=int(meta.get("random_state") or 42),
        window_rows=meta.get("window_rows"), window_sec=meta.get("window_sec"),
        step_sec=meta.get("step_sec"), resample_hz=meta.get("resample_hz"),
        feature=feat, threshold=thr, left=left, right=right, leaf_h=leaf_h,
        max_depth=int(depth.max()) if len(depth) else 0)


def raw_scores(arr: dict, x: np.ndarray) -> np.ndarray:
    """-2^(-mean path length / c(psi)) for each row of the unscaled matrix ``x``.

    All trees are walked together, some rows at a time so that their places stay in the
    processor's cache. A leaf leads to itself, so that no row has to be looked at apart.
    """
    z = (x - arr["mean"]) / arr["scale"]
    n_trees, width = arr["feature"].shape
    own = np.arange(n_trees * width).reshape(n_trees, width)
    split = arr["feature"] >= 0
    feature = np.where(split, arr["feature"], 0).ravel().astype(np.intp)
    threshold = arr["threshold"].ravel()
    first = own[:, :1]
    ways = np.stack([np.where(split, first + arr[side], own) for side in ("right", "left")], -1).ravel().astype(np.intp)
    leaf_h, mean_h = arr["leaf_h"].ravel(), np.empty(len(z))
    for start in range(0, len(z), ROWS_AT_ONCE):
        part = z[start: start + ROWS_AT_ONCE]
        values, rows = part.ravel(), np.arange(len(part)) * part.shape[1]
        node = np.repeat(first, len(part), axis=1)
        for _ in range(arr["max_depth"]):
            value = values.take(feature.take(node) + rows)
            node = ways.take(2 * node + (value <= threshold.take(node)))
        mean_h[start: start + ROWS_AT_ONCE] = leaf_h.take(node).mean(axis=0)
    c_psi = arr["c_psi"] if arr["c_psi"] > 0 else 1.0
    return -np.power(2.0, -mean_h / c_psi)


def raw_score_column(forest: Forest, cols: list[Column | str], spark=None) -> Column:
    """Column of raw scores; null when any input is null."""
    from pyspark.sql import SparkSession

    spark = spark or SparkSession.getActiveSession()
    bc = spark.sparkContext.broadcast(forest.arrays())
    names = [f"f{i}" for i in range(len(cols))]

    @F.pandas_udf("double")
    def _raw(batch: pd.DataFrame) -> pd.Series:
        x = batch.to_numpy(dtype=np.float64, na_value=np.nan)
        out = np.full(x.shape[0], np.nan)
        ok = ~np.isnan(x).any(axis=1)
        if ok.any():
            out[ok] = raw_scores(bc.value, x[ok])
        return pd.Series(out)

    struct = F.struct(*[(F.col(c) if isinstance(c, str) else c).cast("double").alias(n)
                        for c, n in zip(cols, names)])
    return F.nanvl(_raw(struct), F.lit(None).cast("double"))


def score(df: DataFrame, forest: Forest, cols: list[str] | None = None,
          offset: float | None = None, raw_col: str | None = None) -> DataFrame:
    """Add ``score`` (raw minus offset), ``pred`` (-1 when score < 0) and ``status``.

    ``cols`` are the feature columns in the forest's order (default: its
    feature names, which must all be present).
    """
    cols = cols or forest.features
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"rows lack features of detector {forest.model_id}: {missing}")
    off = forest.score_offset if offset is None else offset
    raw = raw_score_column(forest, cols, df.sparkSession)
    out = df.withColumn("_raw", raw)
    out = out.withColumn("score", F.col("_raw") - F.lit(off))
    out = out.withColumn("pred", F.when(F.col("score").isNull(), F.lit(None).cast("int"))
                         .when(F.col("score") < 0, F.lit(-1)).otherwise(F.lit(1)))
    out = out.withColumn("status", F.when(F.col("pred") == -1, F.lit("ANOMALY"))
                         .when(F.col("pred") == 1, F.lit("NORMAL")))
    if raw_col:
        return out.withColumnRenamed("_raw", raw_col)
    return out.drop("_raw")


# ---------------------------------------------------------------- growing

def _unit(seed: int, tree: int, node: int, k: int) -> float:
    """A uniform number in [0, 1) from an MD5 of (seed, tree, node, k)."""
    digest = hashlib.md5(f"{seed}|{tree}|{node}|{k}".encode()).digest()
    return int.from_bytes(digest[:8], "big") / 2.0 ** 64


def grow_tree(x: np.ndarray, tree: int, seed: int, max_depth: int) -> list[tuple]:
    """Nodes of one isolation tree in preorder: (node, depth, feature, threshold,
    left, right, n_rows). Leaves have feature, threshold and children None."""
    out: list[tuple] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(out)
        out.append(None)
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if depth >= max_depth or len(idx) <= 1 or len(varying) == 0:
            out[node_id] = (node_id, depth, None, None, None, None, len(idx))
            return node_id
        f = int(varying[min(int(_unit(seed, tree, node_id, 0) * len(varying)), len(varying) - 1)])
        thr = float(lo[f] + _unit(seed, tree, node_id, 1) * (hi[f] - lo[f]))
        if not thr < hi[f]:
            thr = float(lo[f])
        go_left = sub[:, f] <= thr
        left_id = build(idx[go_left], depth + 1)
        right_id = build(idx[~go_left], depth + 1)
        out[node_id] = (node_id, depth, f, thr, left_id, right_id, len(idx))
        return node_id

    build(np.arange(x.shape[0]), 0)
    return out


def sample_for_trees(df: DataFrame, key_cols: list[str], n_trees: int, sample_size: int,
                     seed: int) -> tuple[DataFrame, int, int]:
    """Rows for each tree: ``(tree, <row columns>)``, with psi rows per tree.

    The ``m = min(n, n_trees * psi)`` rows with the smallest seeded hash of the
    key are taken (a pre-filter on the hash keeps the ordering step small);
    tree ``t`` gets sample positions ``(t * psi + j) mod m`` for ``j < psi``.
    Returns the per-tree rows, psi and n.
    """
    spark = df.sparkSession
    n = df.count()
    if n == 0:
        raise ValueError("no training rows")
    psi = min(sample_size, n)
    m = min(n, n_trees * psi)
    u = (F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    hashed = df.withColumn("_u", u)
    frac = 1.0
    if m < n:
        frac = min(1.0, 2.0 * m / n + 1e-9)
        while frac < 1.0 and hashed.filter(F.col("_u") < frac).count() < m:
            frac = min(1.0, frac * 2)
    picked = (hashed.filter(F.col("_u") < frac) if frac < 1.0 else hashed)
    picked = picked.orderBy("_u", *key_cols).limit(m)
    order = Window.orderBy("_u", *key_cols)
    picked = picked.withColumn("_pos", (F.row_number().over(order) - 1).cast("long")).drop("_u")
    assign = (spark.range(n_trees * psi)
              .select((F.col("id") / psi).cast("int").alias("tree"),
                      (F.col("id") % F.lit(m)).alias("_pos")))
    per_tree = assign.join(picked, "_pos").drop("_pos")
    return per_tree, psi, n


def fit_isolation_forest(df: DataFrame, feature_cols: list[str], key_cols: list[str],
                         n_trees: int = 200, sample_size: int = 256, seed: int = 42
                         ) -> tuple[DataFrame, int, int]:
    """Grow ``n_trees`` isolation trees on ``feature_cols`` (already scaled).

    Returns the node table (:data:`NODE_SCHEMA`), psi and the number of rows.
    """
    per_tree, psi, n = sample_for_trees(df.select(*key_cols, *feature_cols), key_cols,
                                        n_trees, sample_size, seed)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    feats = list(feature_cols)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(key_cols, kind="mergesort")
        x = pdf[feats].to_numpy(np.float64)
        rows = grow_tree(x, tree, seed, max_depth)
        out = pd.DataFrame(rows, columns=["node", "depth", "feature", "threshold",
                                          "left_child", "right_child", "n_rows"])
        out.insert(0, "tree", tree)
        for c in ["feature", "left_child", "right_child"]:
            out[c] = out[c].astype("Int32")
        out["threshold"] = out["threshold"].astype("float64")
        return out

    nodes = per_tree.groupBy("tree").applyInPandas(grow, NODE_SCHEMA)
    return nodes, psi, n

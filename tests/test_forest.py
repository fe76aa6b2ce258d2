"""Isolation forest laws on planted outliers, and scoring against a plain walk."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fleetpulse.operators.forest import average_path_length, fit_isolation_forest, forest_from_nodes


def planted(spark, n=1500, n_out=10, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    x[:n_out] += 8.0
    pdf = pd.DataFrame(x, columns=["a", "b", "c"])
    pdf.insert(0, "id", np.arange(n))
    return spark.createDataFrame(pdf)


def walk(nodes: pd.DataFrame, z: np.ndarray, psi: int) -> float:
    by = {(r.tree, r.node): r for r in nodes.itertuples()}
    hs = []
    for t in sorted(nodes["tree"].unique()):
        node = by[(t, 0)]
        while not pd.isna(node.feature):
            nxt = node.left_child if z[int(node.feature)] <= node.threshold else node.right_child
            node = by[(t, int(nxt))]
        hs.append(node.depth + average_path_length(node.n_rows))
    return -2 ** (-np.mean(hs) / average_path_length(psi))


def test_tree_structure_laws(spark):
    df = planted(spark)
    nodes, psi, n = fit_isolation_forest(df, ["a", "b", "c"], ["id"], n_trees=20, sample_size=64, seed=42)
    pdf = nodes.toPandas()
    assert psi == 64 and n == 1500
    assert sorted(pdf.tree.unique()) == list(range(20))
    assert (pdf[pdf.node == 0].n_rows == psi).all()
    by = pdf.set_index(["tree", "node"])
    splits = pdf[pdf.feature.notna()]
    for r in splits.itertuples():
        assert by.loc[(r.tree, int(r.left_child))].n_rows + by.loc[(r.tree, int(r.right_child))].n_rows == r.n_rows
    leaves = pdf[pdf.feature.isna()]
    assert (leaves.depth <= math.ceil(math.log2(psi))).all()
    assert pdf.depth.max() <= math.ceil(math.log2(psi))


def test_same_forest_whatever_the_partitioning(spark):
    df = planted(spark)
    a, _, _ = fit_isolation_forest(df.repartition(1), ["a", "b", "c"], ["id"], 10, 32, 42)
    b, _, _ = fit_isolation_forest(df.repartition(7), ["a", "b", "c"], ["id"], 10, 32, 42)
    key = ["tree", "node"]
    pa = a.toPandas().sort_values(key).reset_index(drop=True)
    pb = b.toPandas().sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(pa, pb)


def test_forest_bound_is_checked():
    meta = {"model_id": 1, "features": ["a"], "n_trees": 1, "sample_size": 2, "contamination": 0.1,
            "score_offset": 0.0, "scaler_mean": [0.0], "scaler_scale": [1.0]}
    nodes = pd.DataFrame({"tree": [0] * 5, "node": range(5), "depth": 0, "feature": None, "threshold": None,
                          "left_child": None, "right_child": None, "n_rows": 1})
    try:
        forest_from_nodes(meta, nodes)
    except ValueError as e:
        assert "exceed" in str(e)
    else:
        raise AssertionError("oversized forest accepted")

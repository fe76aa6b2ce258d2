"""The sparse 10 Hz grid, gap filling and hopping windows against a dense
pandas computation of the same definitions, file by file."""

import os

import numpy as np
import pandas as pd

from fleetpulse.functions.signals import PANEL_SIGNALS
from fleetpulse.plans import series

SIG = PANEL_SIGNALS


def dense_windows(grid: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for f, g in grid.groupby("file_name"):
        last = int(g.pos.max())
        dense = pd.DataFrame(index=np.arange(last + 1), columns=SIG, dtype="float64")
        dense.loc[g.pos.to_numpy(), SIG] = g[SIG].to_numpy(dtype="float64")
        filled = dense.copy()
        for s in SIG:
            v = dense[s].to_numpy()
            out = v.copy()
            idx = np.flatnonzero(~np.isnan(v))
            for i in range(len(v)):
                if not np.isnan(v[i]):
                    continue
                before = idx[idx < i]
                after = idx[idx > i]
                if len(before) == 0 or i - before[-1] > 5:
                    continue
                p = before[-1]
                if len(after) == 0:
                    out[i] = v[p]
                else:
                    n = after[0]
                    out[i] = v[p] + (v[n] - v[p]) * (i - p) / (n - p)
            filled[s] = out
        k = 0
        while 10 * k + 29 <= last:
            w = filled.iloc[10 * k:10 * k + 30]
            rec = {"file_name": f, "window_id": k}
            for s in SIG:
                x = w[s].dropna()
                rec[f"{s}_mean"] = x.mean() if len(x) else np.nan
                rec[f"{s}_std"] = x.std(ddof=0) if len(x) else np.nan
                rec[f"{s}_min"] = x.min() if len(x) else np.nan
                rec[f"{s}_max"] = x.max() if len(x) else np.nan
                rec[f"{s}_med"] = x.median() if len(x) else np.nan
                rec[f"{s}_delta"] = w[s].iloc[-1] - w[s].iloc[0]
            feats = [v for key, v in rec.items() if key not in ("file_name", "window_id")]
            if not all(pd.isna(feats)):
                rows.append(rec)
            k += 1
    return pd.DataFrame(rows)


def test_window_features_match_dense_pandas(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    grid = series.resample_grid(spark, tables).toPandas()
    want = dense_windows(grid).sort_values(["file_name", "window_id"]).reset_index(drop=True)
    got = (series.window_features(spark, tables).drop("t_start", "t_end").toPandas()
           .sort_values(["file_name", "window_id"]).reset_index(drop=True))
    assert len(got) == len(want) > 0
    assert list(got.columns) == list(want.columns)
    for c in want.columns[2:]:
        np.testing.assert_allclose(got[c].to_numpy(dtype=float), want[c].to_numpy(dtype=float),
                                   rtol=1e-9, atol=1e-9, equal_nan=True, err_msg=c)
    assert (got.window_id.to_numpy() == want.window_id.to_numpy()).all()


def test_window_labels_match_dense_majority(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    grid = series.resample_grid(spark, tables).toPandas()
    feats = series.window_features(spark, tables).select("file_name", "window_id").toPandas()
    want = {}
    for f, g in grid.groupby("file_name"):
        labs = dict(zip(g.pos.astype(int), g.label))
        for k in feats[feats.file_name == f].window_id:
            seen = [labs.get(p) for p in range(10 * k, 10 * k + 30)]
            seen = [x for x in seen if isinstance(x, str)]
            if seen:
                counts = pd.Series(seen).value_counts()
                top = sorted(counts[counts == counts.max()].index)[0]
            else:
                top = None
            want[(f, int(k))] = (top, len(seen))
    got = {(r.file_name, r.window_id): (r.label, r.n_labelled)
           for r in series.window_majority_label(spark, tables).collect()}
    assert got == want and len(got) > 0

"""Ordered work in tiny blocks gives what one block per source gives, with long runs of nulls and uneven rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import features as FT
from fleetpulse.operators.blocks import numbered

ORDER = ["line_no", "reading_id"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    frames = []
    for name, n in (("a", 160), ("b", 3), ("c", 41)):
        x, y = rng.normal(size=n), rng.normal(size=n)
        x[rng.random(n) < 0.5] = np.nan
        x[30:110] = np.nan
        frames.append(pd.DataFrame({"file_name": name, "line_no": np.arange(n) * 2 // 3 + 1, "reading_id": np.arange(n),
                                    "x": x, "y": y, "bucket": np.cumsum(rng.integers(1, 9, n)) + 100}))
    pdf = pd.concat(frames)
    df = spark.createDataFrame(pdf).withColumns({s: F.nanvl(s, F.lit(None).cast("double")) for s in ("x", "y")})
    seconds = F.when(F.col("reading_id") % 11 > 0, F.col("reading_id") * 7 % 50)
    return df.withColumn("ts", F.timestamp_seconds(seconds + 1_000_000)).repartition(4)


def same(found, expected, keys):
    one, other = (df.toPandas().sort_values(keys, ignore_index=True) for df in (found, expected))
    assert len(one) > 0
    pd.testing.assert_frame_equal(one[list(other.columns)], other, rtol=1e-12)


@pytest.mark.parametrize("block", [1, 7, 50])
def test_rolling_features(rows, block):
    expected = FT.rolling_features(rows, ["y"], 12)
    same(FT.blocked_rolling_features(rows, ["y"], 12, block_rows=block), expected, ["file_name", "reading_id"])


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_warm_features_skip_long_gaps(rows, block):
    found = FT.warm_rolling_features(rows, ["x", "y"], 5, block_rows=block).toPandas().sort_values(["file_name", "reading_id"])
    assert len(found) == 204
    for _, source in found.groupby("file_name"):
        for i in range(len(source)):
            for s in ("x", "y"):
                last = source[s].iloc[: i + 1].dropna().iloc[-5:]
                row = source.iloc[i]
                assert row[f"{s}_mean"] == pytest.approx(last.mean() if len(last) else 0)
                assert row[f"{s}_std"] == pytest.approx(last.std() if len(last) > 1 else 0)
                assert min(row[f"_n_{s}"], 5) == len(last)


@pytest.mark.parametrize("block", [3, 40])
def test_gaps_are_filled_across_blocks(rows, block):
    first = rows.groupBy("file_name").agg(F.min("bucket").alias("first"))
    grid = rows.join(first, "file_name").select("file_name", "bucket", (F.col("bucket") - F.col("first")).alias("pos"), "x", "y")
    keys = ["file_name", "pos"]
    same(FT.interpolate_gaps(grid, ["x", "y"], block_rows=block), FT.interpolate_gaps(grid, ["x", "y"]), keys)
    found = FT.fill_forward_backward(grid, ["x", "y"], order=["pos"], block_rows=block).toPandas().sort_values(keys)
    plain = grid.toPandas().sort_values(keys)
    expected = plain.groupby("file_name")[["x", "y"]].transform(lambda s: s.ffill().bfill())
    np.testing.assert_array_equal(found[["x", "y"]], expected)


def test_rows_are_numbered_by_time(rows):
    found = FT.order_by_time(rows).toPandas().sort_values(["file_name", "seq"])
    expected = rows.toPandas().sort_values(["file_name", "ts", *ORDER], na_position="last")
    assert found.reading_id.tolist() == expected.reading_id.tolist()
    assert found.groupby("file_name").seq.apply(list).to_dict() == {
        name: list(range(1, n + 1)) for name, n in (("a", 160), ("b", 3), ("c", 41))}


def test_a_long_source_is_numbered_in_several_tasks(spark):
    rows = spark.range(50_000).select(F.lit("a").alias("file_name"), (F.col("id") * 7919 % 50_000).alias("at"))
    found = numbered(rows, "file_name", [F.col("at").asc()], "seq").withColumn("task", F.spark_partition_id())
    assert found.filter("seq <> at + 1").isEmpty()


def test_recent_samples_come_from_the_last_blocks(rows, monkeypatch):
    monkeypatch.setattr(FT, "BLOCK_SEC", 5)
    timed = rows.filter("ts is not null")
    found = FT.recent_samples(timed, 20).toPandas()
    plain = timed.toPandas().sort_values(["file_name", "ts", *ORDER])
    assert sorted(zip(found.file_name, found.reading_id)) == sorted(
        (r.file_name, r.reading_id) for r in plain.groupby("file_name").tail(20).itertuples())
    first = plain.groupby("file_name").ts.min()
    assert all(r.t_rel_sec == (r.ts - first[r.file_name]).total_seconds() for r in found.itertuples())

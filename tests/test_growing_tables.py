"""What one task holds stays the same when the table grows."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from fleetpulse.operators import blocks
from fleetpulse.operators.forest import raw_scores
from fleetpulse.sources.tables import readings_in_blocks


def test_readings_get_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(blocks, "TASK_ROWS", 100)
    rows = spark.range(4_000).select(F.col("id").alias("reading_id"), (F.col("id") % 50).cast("string").alias("file_name"),
                                     F.col("id").alias("line_no"))
    dealt = readings_in_blocks(rows, 20)
    assert dealt.count() == 4_000
    assert dealt.rdd.getNumPartitions() > 40


def test_scoring_memory_is_bounded():
    """A hundred trees of one split each; many rows must not be walked all at once."""
    trees = 100
    split = {"feature": [0, -1, -1], "threshold": [0.5, 0, 0], "left": [1, 0, 0], "right": [2, 0, 0], "leaf_h": [0, 1, 2]}
    forest = {name: np.tile(np.array(values, float if name in ("threshold", "leaf_h") else np.int32), (trees, 1))
              for name, values in split.items()}
    forest |= {"mean": np.zeros(1), "scale": np.ones(1), "max_depth": 1, "c_psi": 1.0}
    x = np.linspace(0, 1, 20_000)[:, None]
    tracemalloc.start()
    found = raw_scores(forest, x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(found, np.where(x[:, 0] <= 0.5, -0.5, -0.25))
    assert peak < 5_000_000

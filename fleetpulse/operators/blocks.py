"""Work along ordered sources (trip files, devices) without putting a source in one task.

Rows are cut into blocks by their first order column, a number. Windows run inside
a block; what a block needs from the others comes from a summary with one row per block.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.session import materialize

BLOCK = "_block"
BLOCK_ROWS = 1 << 16
BEFORE = (Window.unboundedPreceding, -1)
SO_FAR = (Window.unboundedPreceding, 0)

#: Rows that a task of ordered work gets, on average.
TASK_ROWS = 1 << 18


def in_blocks(df: DataFrame, lead: str | Column, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` with its block; rows that have one keep it, and their shuffle by it."""
    lead = F.col(lead) if isinstance(lead, str) else lead
    return df if BLOCK in df.columns else df.withColumn(BLOCK, F.floor(lead / F.lit(block_rows)).cast("long"))


def dealt(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, with each block of a source in one task.

    There are as many tasks as the rows need, so that what a task sorts stays the same however large the table."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(2 * cores, rows // TASK_ROWS + 1), key, BLOCK)


def carry_forward(df: DataFrame, key: str, order: str | list[str], cols: dict[str, Column],
                  block_size: int = BLOCK_ROWS, backward: bool = False) -> DataFrame:
    """For each row, the latest non-null value of each expression in ``cols`` at or before it within
    ``key``, in ``order`` (its first column numeric). ``backward`` takes the earliest one at or after it.

    A block begins with the last values of the blocks before it.
    """
    order = [order] if isinstance(order, str) else list(order)
    d = in_blocks(df, order[0], block_size).withColumns({f"_e_{n}": c for n, c in cols.items()})
    nearest = F.min_by if backward else F.max_by

    def directed(names: list[str]) -> list[Column]:
        return [F.col(c).desc() if backward else F.col(c).asc() for c in names]

    summary = d.groupBy(key, BLOCK).agg(*[
        nearest(F.col(f"_e_{n}"), F.when(F.col(f"_e_{n}").isNotNull(), F.struct(*order))).alias(f"_s_{n}") for n in cols])
    before = Window.partitionBy(key).orderBy(*directed([BLOCK])).rowsBetween(*BEFORE)
    carry = summary.select(key, BLOCK, *[F.last(f"_s_{n}", True).over(before).alias(f"_c_{n}") for n in cols])
    run = Window.partitionBy(key, BLOCK).orderBy(*directed(order)).rowsBetween(*SO_FAR)
    out = d.join(carry, [key, BLOCK], "left").withColumns(
        {n: F.coalesce(F.last(f"_e_{n}", True).over(run), F.col(f"_c_{n}")) for n in cols})
    return out.drop(*({BLOCK} - set(df.columns)), *[f"_e_{n}" for n in cols], *[f"_c_{n}" for n in cols])


def with_recent_values(df: DataFrame, key: str, order: list[str], signals: list[str], n: int,
                       rows: bool = False) -> DataFrame:
    """Rows in blocks, each block begun by rows with the last ``n`` non-null values of every signal before it.

    Those rows have a ``_place`` below 0 and no other columns; windows over a block in order of ``_place``
    and ``order`` are then complete. With ``rows``, the values are those of the last ``n`` rows, nulls included.
    """
    values = {s: F.coalesce(s, F.lit(float("nan"))) if rows else F.col(s) for s in signals}
    last = Window.partitionBy(key, BLOCK).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(*SO_FAR)
    counted = df.select(key, BLOCK, *[F.struct(F.count(v).over(last).alias("back"), v.alias("v")).alias(s) for s, v in values.items()])
    ends = counted.groupBy(key, BLOCK).agg(*[
        F.sort_array(F.collect_list(F.when((F.col(s)["back"] <= n) & F.col(s)["v"].isNotNull(), F.col(s))), False).alias(s)
        for s in signals])
    ends = ends.select(key, BLOCK, *[F.transform(s, lambda x: x["v"]).alias(s) for s in signals])
    schema = T.StructType([ends.schema[key], ends.schema[BLOCK], *[T.StructField(s, T.ArrayType(T.DoubleType())) for s in signals]])

    def merged(blocks: pd.DataFrame) -> pd.DataFrame:
        """One row per block, with what the blocks before it end in."""
        blocks = blocks.sort_values(BLOCK)
        for s in signals:
            recent, before = [], []
            for own in blocks[s]:
                before.append(recent)
                recent = [*recent, *own][-n:]
            blocks[s] = before
        return blocks

    before = ends.groupBy(key).applyInPandas(merged, schema)
    known = F.array_max(F.array(*map(F.size, signals)))
    places = before.select("*", F.explode(F.when(known > 0, F.sequence(-known, F.lit(-1)))).alias("_place")).select(
        key, BLOCK, "_place", *[F.nanvl(F.get(s, F.size(s) + F.col("_place")), F.lit(None).cast("double")).alias(s) for s in signals])
    return dealt(df.withColumn("_place", F.lit(0)).unionByName(places, allowMissingColumns=True), key, df.count())


def numbered(df: DataFrame, key: str, order: list[Column], name: str) -> DataFrame:
    """``df`` with each row's number in its source by ``order``, from 1.

    All sources are sorted together by ranges that Spark samples, so that a long one
    spreads over many tasks. A row's number is its place in its range, after the
    source's rows in earlier ranges.
    """
    placed = materialize(df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
                         .withColumn("_at", F.monotonically_increasing_id()).withColumn("_range", F.spark_partition_id()))
    ranges = placed.groupBy(key, "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(*BEFORE)
    starts = ranges.select(key, "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_start"))
    return placed.join(starts, [key, "_range"]).withColumn(name, F.col("_at") + F.col("_start")).drop("_at", "_range", "_start")

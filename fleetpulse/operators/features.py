"""Time-series features per source: rolling windows, carried values, the
10 Hz grid, gap interpolation and hopping windows.

Every operator is keyed by a source column (a trip file, a device) and works
inside it; nothing crosses sources. Ordered work runs in blocks of a source
(see ``blocks``), so no task has to sort a whole one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.time import seconds_between
from fleetpulse.operators.blocks import (BEFORE, BLOCK, BLOCK_ROWS, SO_FAR, carry_forward, dealt, in_blocks, numbered,
                                         with_recent_values)
from fleetpulse.session import materialize, stored

#: Seconds of a source in a block where its rows are ordered by time.
BLOCK_SEC = 3600

#: Windows of a source in a block.
BLOCK_WINDOWS = 3600


def timed_blocks(df: DataFrame, ts: str) -> DataFrame:
    return in_blocks(df.drop(BLOCK), F.unix_seconds(ts), BLOCK_SEC)


def _order(key: str, order: list[str]) -> Window:
    return Window.partitionBy(key).orderBy(*order)


# ---------------------------------------------------------------- rolling

def rolling_features(df: DataFrame, signals: list[str], window: int = 30, key: str = "file_name",
                     order: list[str] = ("line_no", "reading_id"), keep: list[str] | None = None
                     ) -> DataFrame:
    """Mean and sample std of each signal over the current and ``window - 1``
    previous rows of its source. A row is kept only when the frame holds
    ``window`` rows and every signal is non-null in all of them."""
    w = _order(key, list(order)).rowsBetween(-(window - 1), 0)
    cols: dict[str, Column] = {"_n": F.count(F.lit(1)).over(w)}
    full = F.col("_n") == window
    for s in signals:
        cols[f"{s}_mean"] = F.avg(s).over(w)
        cols[f"{s}_std"] = F.stddev_samp(s).over(w)
        cols[f"_c_{s}"] = F.count(s).over(w)
        full = full & (F.col(f"_c_{s}") == window)
    out = df.withColumns(cols).filter(full)
    feats = [c for s in signals for c in (f"{s}_mean", f"{s}_std")]
    keep = list(keep) if keep is not None else [c for c in df.columns]
    return out.select(*keep, *feats)


def warm_rolling_features(df: DataFrame, signals: list[str], window: int = 30, key: str = "file_name",
                          order: list[str] = ("line_no", "reading_id"), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Live-style features over each signal's last ``window`` non-null values.

    ``n`` counts a signal's non-null values so far; the frame of a row is the
    rows whose ``n`` lies in ``[n - window + 1, n]``, which holds exactly the
    last ``window`` non-null values (nulls in between are skipped by the
    aggregates). One value gives std 0; no value gives mean 0 and std 0. Adds
    ``{s}_mean``, ``{s}_std`` and ``_n_{s}``, the values seen so far, which is only
    exact below ``window``: a block knows no more of those before it.
    """
    order = list(order)
    rows = with_recent_values(in_blocks(df, order[0], block_rows), key, order, signals, window)
    run = Window.partitionBy(key, BLOCK).orderBy("_place", *order).rowsBetween(*SO_FAR)
    out = rows.withColumns({f"_n_{s}": F.count(s).over(run) for s in signals})
    for s in signals:
        w = Window.partitionBy(key, BLOCK).orderBy(f"_n_{s}").rangeBetween(-(window - 1), 0)
        out = out.withColumns({
            f"{s}_mean": F.coalesce(F.avg(s).over(w), F.lit(0.0)),
            f"{s}_std": F.coalesce(F.stddev_samp(s).over(w), F.lit(0.0)),
        })
    return out.filter("_place = 0").drop("_place", *({BLOCK} - set(df.columns)))


def fuse_frames(df: DataFrame, signals: list[str], key: str = "file_name",
                order: list[str] = ("line_no", "reading_id")) -> DataFrame:
    """Each signal carries its last non-null value forward, with no expiry."""
    run = _order(key, list(order)).rowsBetween(*SO_FAR)
    return df.withColumns({s: F.last(s, ignorenulls=True).over(run) for s in signals})


def signal_freshness(df: DataFrame, signals: list[str], stale_sec: float = 2.0, key: str = "file_name",
                     order: list[str] = ("ts", "line_no", "reading_id"), ts: str = "ts") -> DataFrame:
    """Per row and signal: last good value, its age in event time and whether
    it is fresh (age <= ``stale_sec``). Long format: one row per row and signal."""
    good = {f"_{s}": F.when(F.col(s).isNotNull(), F.struct(F.col(s).alias("v"), F.col(ts).alias("t"))) for s in signals}
    wide = carry_forward(timed_blocks(materialize(df), ts), key, list(order), good)
    stack = F.explode(F.array(*[
        F.struct(F.lit(s).alias("signal"), F.col(f"_{s}")["v"].alias("last_value"),
                 seconds_between(F.col(ts), F.col(f"_{s}")["t"]).alias("age_sec"))
        for s in signals]))
    base = [c for c in df.columns if c not in (*signals, BLOCK)]
    long = wide.select(*base, stack.alias("_s")).select(*base, "_s.*")
    return long.withColumn("fresh", F.coalesce(F.col("age_sec") <= F.lit(stale_sec), F.lit(False)))


def latest_per_tick(df: DataFrame, tick_ms: int = 120, key: str = "file_name", ts: str = "ts",
                    newest: list[str] = ("line_no", "reading_id")) -> DataFrame:
    """Keep only the newest row of each display tick (``floor(ms / tick_ms)``)."""
    tick = F.floor(F.unix_millis(ts) / F.lit(tick_ms)).cast("long")
    w = Window.partitionBy(key, "tick").orderBy(*[F.col(c).desc() for c in newest])
    return (df.withColumn("tick", tick).withColumn("_r", F.row_number().over(w))
              .filter(F.col("_r") == 1).drop("_r"))


def recent_samples(df: DataFrame, n: int = 600, key: str = "file_name",
                   order: list[str] = ("ts", "line_no", "reading_id"), ts: str = "ts") -> DataFrame:
    """The last ``n`` rows of each source (rank 1 is the last) with seconds
    since the source began."""
    rows = timed_blocks(materialize(df), ts)
    blocks = rows.groupBy(key, BLOCK).agg(F.count("*").alias("_rows"), F.min(ts).alias("_first"))
    later = Window.partitionBy(key).orderBy(F.col(BLOCK).desc()).rowsBetween(*BEFORE)
    blocks = blocks.withColumns({"_later": F.coalesce(F.sum("_rows").over(later), F.lit(0)),
                                 "_first": F.min("_first").over(Window.partitionBy(key))})
    # only the blocks that hold the last rows are ranked
    ends = rows.join(blocks.filter(F.col("_later") < n), [key, BLOCK])
    desc = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return (ends.withColumn("rank", F.row_number().over(desc))
                .withColumn("t_rel_sec", seconds_between(F.col(ts), F.col("_first")))
                .filter(F.col("rank") <= n).drop("_rows", "_first", "_later", BLOCK))


def order_by_time(df: DataFrame, key: str = "file_name", ts: str = "ts",
                  ties: list[str] = ("line_no", "reading_id")) -> DataFrame:
    """New ``seq`` from 1 by time, missing times last, file order breaking ties."""
    return numbered(df, key, [F.col(ts).asc_nulls_last(), *map(F.col, ties)], "seq")


# ---------------------------------------------------------------- 10 Hz grid

def resample_grid(df: DataFrame, signals: list[str], hz: float = 10.0, key: str = "file_name",
                  ts: str = "ts", label: str | None = "label", row_id: str | None = None) -> DataFrame:
    """Mean of each signal per ``1000 / hz`` ms bucket of a source; the bucket's
    most frequent label (ties to the smallest). Rows without time are dropped.
    Rows that are equal in ``row_id`` are copies and count once.
    Adds ``pos`` (bucket minus the source's first bucket) and ``slot_ts``."""
    period = int(1000 / hz)
    bucket = F.floor(F.unix_millis(ts) / F.lit(period)).cast("long")
    names = [*([row_id] if row_id else []), *signals, *([label] if label else [])]
    rows = in_blocks(df.filter(F.col(ts).isNotNull()).select(key, bucket.alias("bucket"), *names), "bucket")
    schema = T.StructType([rows.schema[key], rows.schema[BLOCK], T.StructField("bucket", T.LongType()),
                           *[T.StructField(s, T.DoubleType()) for s in signals],
                           *([T.StructField(label, T.StringType())] if label else []), T.StructField("n_rows", T.LongType())])

    def work(block: pa.Table) -> pa.Table:
        if row_id:
            block = block.take(np.unique(block[row_id].to_pandas().to_numpy(), return_index=True)[1])
        buckets, at, n_rows = np.unique(block["bucket"].to_numpy(), return_inverse=True, return_counts=True)
        columns = {name: pa.repeat(block[name][0], len(buckets)) for name in (key, BLOCK)} | {"bucket": buckets, "n_rows": n_rows}
        for signal in signals:
            values = block[signal].to_numpy().astype(np.float64)
            there = ~np.isnan(values)
            n = np.bincount(at[there], minlength=len(buckets))
            columns[signal] = pa.array(np.bincount(at[there], values[there], len(buckets)) / np.maximum(n, 1), mask=n == 0)
        if label:
            codes, known = pd.factorize(block[label].to_pandas(), sort=True)
            columns[label] = most_frequent(at, codes, known, len(buckets))
        return pa.table({name: columns[name] for name in schema.names})

    grid = stored(dealt(rows, key, df.count()).groupBy(key, BLOCK).applyInArrow(work, schema), "grid")
    first = grid.groupBy(key).agg(F.min("bucket").alias("_first"))
    return (grid.join(first, key).withColumn("pos", F.col("bucket") - F.col("_first")).drop("_first")
                .withColumn("slot_ts", F.timestamp_millis(F.col("bucket") * F.lit(period))))


def most_frequent(groups: np.ndarray, codes: np.ndarray, names: np.ndarray, size: int) -> pa.Array:
    """The most frequent of the sorted ``names`` in each of ``size`` groups, ties to the smallest; code -1 is null."""
    there, width = codes >= 0, max(len(names), 1)
    pairs, times = np.unique(groups[there] * width + codes[there], return_counts=True)
    group, code = np.divmod(pairs, width)
    best = np.lexsort((code, -times, group))
    group, first = np.unique(group[best], return_index=True)
    most = np.full(size, -1)
    most[group] = code[best][first]
    return pa.array(np.append(np.asarray(names, object), None)[most], pa.string())


def interpolate_gaps(grid: DataFrame, signals: list[str], limit: int = 5, key: str = "file_name",
                     hz: float = 10.0, keep_occupied: bool = False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Linear fill of the first ``limit`` slots of each gap in a source's grid.

    Only occupied slots and the ``limit`` slots after each one can hold a
    value, so the dense grid is never built: each occupied slot emits itself
    and the empty slots up to the next occupied one (at most ``limit``); the
    grid ends at the source's last occupied slot. The nearest non-null value
    before a slot is carried forward over the blocks, the nearest after it backward.

    ``keep_occupied`` also keeps occupied slots whose signals are all null
    after filling (their labels still count for window labels).
    """
    period = int(1000 / hz)
    grid = in_blocks(grid, "pos", block_rows)
    valid = {s: F.when(F.col(s).isNotNull(), F.struct("pos", s)) for s in signals}
    earlier = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(*BEFORE)
    later = Window.partitionBy(key).orderBy(F.col(BLOCK).desc()).rowsBetween(*BEFORE)
    ends = (grid.groupBy(key, BLOCK)
            .agg(F.min("pos").alias("_start"), *[f(v).alias(f"_{f.__name__}_{s}") for s, v in valid.items() for f in (F.min, F.max)])
            .select(F.col(key).alias(key), F.col(BLOCK).alias(BLOCK), F.min("_start").over(later).alias("_start"),
                    *[F.max(f"_max_{s}").over(earlier).alias(f"_before_{s}") for s in signals],
                    *[F.min(f"_min_{s}").over(later).alias(f"_after_{s}") for s in signals]))
    extra = [c for c in grid.columns if c not in signals + [key, "pos", "bucket", "slot_ts", BLOCK]]
    types = {"pos": T.LongType(), "_first": T.LongType(), "occupied": T.BooleanType(), **{s: T.DoubleType() for s in signals}}
    schema = T.StructType([grid.schema[key], *[T.StructField(*x) for x in types.items()], *[grid.schema[c] for c in extra]])

    def work(block: pa.Table, around: pa.Table) -> pa.Table:
        columns = filled_block(block.sort_by("pos"), around.to_pylist()[0], signals, extra, limit, keep_occupied)
        columns[key] = pa.repeat(block[key][0], len(columns["pos"]))
        return pa.table({name: columns[name] for name in schema.names})

    rows = grid.drop("slot_ts").withColumn("_first", F.col("bucket") - F.col("pos"))
    out = dealt(rows, key, grid.count()).groupBy(key, BLOCK).cogroup(ends.groupBy(key, BLOCK)).applyInArrow(work, schema)
    slot_ts = F.timestamp_millis((F.col("_first") + F.col("pos")) * F.lit(period))
    return out.select(key, "pos", slot_ts.alias("slot_ts"), "_first", "occupied", *signals, *extra)


def filled_block(block: pa.Table, around: dict, signals: list[str], extra: list[str], limit: int,
                 keep_occupied: bool) -> dict[str, pa.Array]:
    """Occupied and filled slots of a block of a grid. ``around`` has each signal's nearest values in
    other blocks, and the next occupied slot after the block."""
    pos = block["pos"].to_numpy()
    # The grid ends at the last occupied slot, so the last one emits only itself.
    following = np.append(pos[1:], pos[-1] + 1 if around["_start"] is None else around["_start"])
    reach = np.minimum(following - pos, limit + 1)
    origin = np.repeat(np.arange(len(pos)), reach)
    after = np.arange(len(origin)) - np.repeat(np.cumsum(reach) - reach, reach)
    places, own = pos[origin] + after, after == 0
    out, some = {}, own & keep_occupied
    for signal in signals:
        values = block[signal].to_numpy().astype(np.float64)
        there = ~np.isnan(values)
        known = [[at["pos"], at[signal]] for at in (around[f"_before_{signal}"], around[f"_after_{signal}"]) if at]
        split = 1 if around[f"_before_{signal}"] else 0
        at = np.concatenate([[p for p, _ in known[:split]], pos[there], [p for p, _ in known[split:]], [np.inf]])
        value = np.concatenate([[v for _, v in known[:split]], values[there], [v for _, v in known[split:]], [np.nan]])
        last = np.searchsorted(at, places, "right") - 1
        gap, following_value = places - at[last], value[np.minimum(last + 1, len(at) - 1)]
        with np.errstate(invalid="ignore"):
            slope = (following_value - value[last]) * gap / (at[np.minimum(last + 1, len(at) - 1)] - at[last])
        filled = value[last] + np.where((gap == 0) | np.isnan(following_value), 0.0, slope)
        empty = (last < 0) | (gap > limit)
        out[signal] = pa.array(filled, mask=empty)
        some |= ~empty
    out |= {"pos": pa.array(places), "occupied": pa.array(own), "_first": pa.repeat(block["_first"][0], len(places))}
    out |= {c: block[c].combine_chunks().take(pa.array(origin, mask=~own)) for c in extra}
    return {name: column.filter(pa.array(some)) for name, column in out.items()}


STATS = ["mean", "std", "min", "max", "med", "delta"]


def window_feature_names(signals: list[str]) -> list[str]:
    return [f"{s}_{st}" for s in signals for st in STATS]


def hopping_windows(slots: DataFrame, signals: list[str], window_sec: float = 3.0, step_sec: float = 1.0,
                    hz: float = 10.0, key: str = "file_name", label: str | None = None) -> DataFrame:
    """Windows ``k`` covering slots ``k*step .. k*step + win - 1`` of a filled
    grid, each existing only if it fits before the source's last slot.

    A source is cut into blocks of windows; slots at the start of a block also go to
    the block before, whose last windows reach into it. Each window has mean, population
    std, min, max, exact median, and ``delta`` = value at the last slot minus
    value at the first. Windows with every feature null are dropped. With
    ``label``, adds the most frequent non-null label of occupied slots
    (ties to the smallest) and ``n_labelled``.
    """
    win, step = int(window_sec * hz), int(step_sec * hz)
    period, size = int(1000 / hz), step * BLOCK_WINDOWS
    slots = stored(slots.select(key, "pos", "_first", *signals, *([label] if label else [])), "slots")
    blocks = F.array_distinct(F.array(*[F.floor((F.col("pos") - F.lit(back)) / F.lit(size)) for back in (0, win - 1)]))
    rows = slots.join(slots.groupBy(key).agg(F.max("pos").alias("_last")), key).withColumn(BLOCK, F.explode(blocks))
    feats = window_feature_names(signals)
    tail = [label, "n_labelled"] if label else []
    schema = T.StructType([slots.schema[key], T.StructField("window_id", T.LongType()), T.StructField("_first", T.LongType()),
                           *[T.StructField(f, T.DoubleType()) for f in feats],
                           *([T.StructField(label, T.StringType()), T.StructField("n_labelled", T.LongType())] if label else [])])

    def work(block: pa.Table) -> pa.Table:
        columns = window_statistics(block, signals, win, step, size, label)
        source = {name: pa.repeat(block[name][0], len(columns["window_id"])) for name in (key, "_first")}
        return pa.table({name: (source | columns)[name] for name in schema.names})

    out = dealt(rows.filter(F.col(BLOCK) >= 0), key, slots.count()).groupBy(key, BLOCK).applyInArrow(work, schema)
    start = F.col("_first") + F.col("window_id") * F.lit(step)
    out = out.withColumns({"t_start": F.timestamp_millis(start * F.lit(period)),
                           "t_end": F.timestamp_millis((start + F.lit(win - 1)) * F.lit(period))})
    return out.select(key, "window_id", "t_start", "t_end", *feats, *tail)


def window_statistics(block: pa.Table, signals: list[str], win: int, step: int, size: int,
                      label: str | None) -> dict[str, np.ndarray | pa.Array]:
    """The features of the windows that begin in a block of one source's slots."""
    block = block.sort_by("pos")
    pos, last, number = block["pos"].to_numpy(), block["_last"][0].as_py(), block[BLOCK][0].as_py()
    k = np.unique(np.concatenate([pos // step - back for back in range(-(-win // step))]))
    k = k[(k * step >= number * size) & (k >= 0) & (k * step < (number + 1) * size) & (k * step + win - 1 <= last)]
    places = k[:, None] * step + np.arange(win)
    at = np.minimum(np.searchsorted(pos, places), len(pos) - 1)
    at[pos[at] != places] = len(pos)  # an empty slot
    own, out, some = np.arange(len(k)), {}, np.zeros(len(k), bool)
    with np.errstate(invalid="ignore", divide="ignore"):
        for signal in signals:
            values = np.append(block[signal].to_numpy().astype(np.float64), np.nan)[at]
            ranked, n = np.sort(values, axis=1), (~np.isnan(values)).sum(1)
            low, high = ranked[:, 0], ranked[own, np.maximum(n - 1, 0)]
            away = values - low[:, None]  # equal values then have no deviation at all
            away -= (np.nansum(away, axis=1) / n)[:, None]
            std = np.where(np.isfinite(high - low), np.sqrt(np.nansum(away ** 2, axis=1) / n), np.nan)
            middle = (ranked[own, np.maximum(n - 1, 0) // 2] + ranked[own, np.minimum(n // 2, win - 1)]) / 2
            empty, ends = n == 0, np.isnan(values[:, 0]) | np.isnan(values[:, -1])
            total = np.nancumsum(values, axis=1)[:, -1]  # in the order of the slots
            for stat, value in zip(STATS, (total / n, std, low, high, middle, values[:, -1] - values[:, 0])):
                out[f"{signal}_{stat}"] = pa.array(value, mask=ends if stat == "delta" else empty)
            some |= ~empty
    if label:
        codes, names = pd.factorize(block[label].to_pandas(), sort=True)
        found = np.append(codes, -1)[at]
        out[label] = most_frequent(np.repeat(own, win), found.ravel(), names, len(k))
        out["n_labelled"] = pa.array((found >= 0).sum(1))
    return {name: column.filter(pa.array(some)) for name, column in (out | {"window_id": pa.array(k)}).items()}


def fill_forward_backward(df: DataFrame, cols: list[str], key: str = "file_name",
                          order: list[str] = ("window_id",), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """A null takes the latest earlier non-null value of its column in the
    source; leading nulls take the earliest later one.

    Where a source has several blocks, each is worked on between a row with the last values
    before it and a row with the first ones after it."""
    order, place = list(order), T.StructField("_place", T.IntegerType())
    df = stored(df, "unfilled")
    names, rows = df.columns, in_blocks(df, order[0], block_rows)
    several = rows.groupBy(key).agg(F.min(BLOCK).alias("_low"), F.max(BLOCK).alias("_high")).filter("_low < _high").select(key)
    filled = [rows.schema[c] for c in cols]

    def edges(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(order)
        last, first = block.ffill().iloc[[-1]], block.bfill().iloc[[0]]
        return pd.concat([last.assign(_place=-1), first.assign(_place=1)])[[key, BLOCK, "_place", *cols]]

    def fill(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["_place", *order])
        block[cols] = block[cols].ffill().bfill()
        return block[block["_place"] == 0][names]

    ends = stored(rows.join(several, key, "left_semi").groupBy(key, BLOCK).applyInPandas(
        edges, T.StructType([rows.schema[key], rows.schema[BLOCK], place, *filled])), "block_ends")
    around = [ends.filter(F.col("_place") == side).select(key, BLOCK, "_place", *[
        F.last(c, True).over(Window.partitionBy(key).orderBy(towards).rowsBetween(*BEFORE)).alias(c) for c in cols])
        for side, towards in ((-1, F.col(BLOCK).asc()), (1, F.col(BLOCK).desc()))]
    rows = rows.withColumn("_place", F.lit(0))
    for side in around:
        rows = rows.unionByName(side, allowMissingColumns=True)
    return dealt(rows, key, df.count()).groupBy(key, BLOCK).applyInPandas(fill, df.schema)


def blocked_rolling_features(df: DataFrame, signals: list[str], window: int = 30, key: str = "file_name",
                             order: list[str] = ("line_no", "reading_id"), keep: list[str] | None = None,
                             block_rows: int = BLOCK_ROWS) -> DataFrame:
    """:func:`rolling_features` for sources too long for one task: every block begins
    with the last ``window - 1`` rows before it, so every frame is complete."""
    order = list(order)
    rows = with_recent_values(in_blocks(df, order[0], block_rows), key, order, signals, window - 1, rows=True)
    w = Window.partitionBy(key, BLOCK).orderBy("_place", *order).rowsBetween(-(window - 1), 0)
    cols: dict[str, Column] = {"_n": F.count("*").over(w)}
    full = (F.col("_n") == window) & (F.col("_place") == 0)
    for s in signals:
        cols[f"{s}_mean"] = F.avg(s).over(w)
        cols[f"{s}_std"] = F.stddev_samp(s).over(w)
        cols[f"_c_{s}"] = F.count(s).over(w)
        full = full & (F.col(f"_c_{s}") == window)
    feats = [c for s in signals for c in (f"{s}_mean", f"{s}_std")]
    return rows.withColumns(cols).filter(full).select(*(df.columns if keep is None else keep), *feats)

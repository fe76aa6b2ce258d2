"""Exact nearest vectors by inner product, with cover trees over queries and candidates.

A node covers its vectors with a ball: no query in a ball of radius r around c and no
candidate in one of radius s around d score more than c.d + |c|s + |d|r + rs. A pair
of nodes whose bound is below the worst k-th score of the node's queries is skipped.
Spark deals candidates and queries out in groups; each pair of groups is searched
apart, and the best of each query are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a group of candidates and of queries: bounds the memory of a task.
CANDIDATES, QUERIES = 100_000, 10_000
LEAF, FAN_OUT, CHUNK = 128, 8, 4_096
#: Share of a bound by which its rounding can be off.
ROUNDING = 1e-9
NOBODY, NOTHING = np.iinfo(np.int64).max, np.iinfo(np.int64).min


class Node(NamedTuple):
    """A ball around `center` that covers the vectors at `members`."""

    members: np.ndarray
    center: np.ndarray
    length: float
    radius: float
    children: tuple[Node, ...]


def cover(points: np.ndarray, members: np.ndarray, center: int) -> Node:
    """Children are centred far apart, until they reach half the radius or are `FAN_OUT`."""
    own = points[members]
    away = np.linalg.norm(own - points[center], axis=1)
    radius, children = float(away.max()), ()
    if len(members) > LEAF and 0 < radius < np.inf:
        centers, nearest = [center], np.zeros(len(members), int)
        while away.max() > radius / 2 and len(centers) < FAN_OUT:
            centers.append(int(members[away.argmax()]))
            distance = np.linalg.norm(own - points[centers[-1]], axis=1)
            nearest[distance < away] = len(centers) - 1
            away = np.minimum(away, distance)
        children = tuple(cover(points, members[nearest == i], c) for i, c in enumerate(centers))
    return Node(members, points[center], float(np.linalg.norm(points[center])), radius, children)


class Best:
    """The k best of each query so far: higher scores first, then smaller ids."""

    def __init__(self, n: int, k: int):
        self.scores, self.ids = np.full((n, k), NOTHING), np.full((n, k), NOBODY)

    def take(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        scores = np.concatenate([self.scores[queries], scores], 1)
        ids = np.concatenate([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))], 1)
        ids = np.where(scores == NOTHING, NOBODY, ids)
        order = np.lexsort((ids, ~scores))[:, :k]
        self.scores[queries] = np.take_along_axis(scores, order, 1)
        self.ids[queries] = np.take_along_axis(ids, order, 1)


def products(queries: np.ndarray, points: np.ndarray, most: float) -> np.ndarray:
    """Exact inner products of whole numbers, none of them above `most`; those beyond 64 bits count as the largest there."""
    if most < 2.0 ** 53:
        return (queries @ points.T).astype(np.int64)
    if most < 2.0 ** 63:
        return queries.astype(np.int64) @ points.T.astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(queries) @ whole(points.T), NOTHING + 1, NOBODY).astype(np.int64)


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """The k best candidates of every query, except one with the query's own id."""
    best = Best(len(queries), k)
    pairs = [(np.inf, cover(queries, np.arange(len(queries)), 0), cover(points, np.arange(len(points)), 0))]
    while pairs:
        bound, wanted, found = pairs.pop()
        # no wanted vector is longer than the one, no found one than the other
        most = (wanted.length + wanted.radius) * (found.length + found.radius)
        if max(bound + ROUNDING * most, NOTHING) < best.scores[wanted.members, -1].min():
            continue
        if not wanted.children and not found.children:
            for start in range(0, len(found.members), CHUNK):
                part = found.members[start: start + CHUNK]
                scores = products(queries[wanted.members], points[part], most * (1 + ROUNDING))
                scores[query_ids[wanted.members][:, None] == ids[part]] = NOTHING
                best.take(wanted.members, scores, ids[part])
            continue
        split_queries = wanted.children and (not found.children or wanted.radius > found.radius)
        nodes = [(node, found) for node in wanted.children] if split_queries else [(wanted, node) for node in found.children]
        # the most promising pair is searched first
        pairs += sorted(((float(q.center @ c.center) + q.length * c.radius + c.length * q.radius + q.radius * c.radius, q, c)
                         for q, c in nodes), key=lambda pair: pair[0])
    return best


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and floor(256 x) of every component, as bytes, without vectors that lack a finite component."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(vec_id, np.floor(256 * np.array(vector, float)).tobytes()) for vec_id, vector in
                    zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist())
                    if vec_id is not None and vector is not None and None not in vector and np.isfinite(vector).all()]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())],
                                             ["vec_id", "vector"])

    return vectors.select("vec_id", "embedding").mapInArrow(scaled, "vec_id long, vector binary")


def top_products(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the k best candidates of each query.

    Queries are the rows of `vectors` (vec_id, embedding) whose id `every` divides;
    candidates are all rows but the query's own. The score is the inner product of the
    components as whole 256ths; ties go to the smaller vec_id, and a query with fewer
    candidates gets them all. Scores are exact whole numbers, and those beyond a long
    count as its largest. Vectors that are null or have a null or non-finite
    component take no part; shorter ones end in zeros.
    """
    points = whole_vectors(vectors)
    n = points.count()
    groups = max(1, min(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), n // 2_000), n // CANDIDATES)
    query_groups = 1 + n // every // QUERIES
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    query_group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_groups))
    is_query = F.pmod("vec_id", F.lit(every)) == 0

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    candidates = points.withColumn("candidates", group).withColumn("queries", everywhere(query_groups))
    queries = points.filter(is_query).withColumn("queries", query_group).withColumn("candidates", everywhere(groups))

    def matrix(rows: pd.DataFrame, width: int) -> np.ndarray:
        out = np.zeros((len(rows), width))
        for row, vector in zip(out, rows["vector"]):
            row[: len(vector) // 8] = np.frombuffer(vector)
        return out

    def searched(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(given):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        width = max(asked["vector"].str.len().max(), given["vector"].str.len().max()) // 8
        given = given.sort_values("vec_id")
        best = search(matrix(asked, width), asked["vec_id"].to_numpy(), matrix(given, width), given["vec_id"].to_numpy(), k)
        found = best.ids != NOBODY
        return pd.DataFrame({"query_id": np.repeat(asked["vec_id"].to_numpy(), found.sum(1)), "vec_id": best.ids[found],
                             "score": best.scores[found]})

    keys = ["queries", "candidates"]
    best = queries.groupBy(keys).cogroup(candidates.groupBy(keys)).applyInPandas(searched, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Quality classifier: cumulative-link regression on graded ratings.

One weight vector over hashed words and beginnings of words gives every text a
score; ordered thresholds cut the scores into grades:
P(grade >= k) = sigmoid(score - threshold[k]). What a word tells is judged within its
language, so that a language with few texts has telling words as well.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.jaccard import shingle_sets
from fleetpulse.llm.samples import even_sample
from fleetpulse.llm.words import portions, split_words

BUCKETS = 1 << 20
#: The first buckets hold the styles of words.
STYLES = 1024
#: Frequencies are logarithms of one more than the times in so many words.
PER = 200
#: Characters at the beginning of a word that have a weight of their own, which its rare forms share.
BEGINNINGS = (4, 6)
#: About the most rated texts that the model is fitted on, dealt evenly among languages.
SAMPLE_ROWS = 12_000
#: Least probability of the best grade for a text to be kept.
LEAST_TAIL = 0.5
#: Least evidence that a feature tells of reaching some grade, in standard errors. It
#: keeps out words that only happen to occur in bad texts.
LEAST_EVIDENCE = 7.0
STEPS, RATE = 300, 0.3


class OrdinalModel(NamedTuple):
    """Weights of the listed buckets; others have none. thresholds[k - 1] is passed by grade k and above."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


class Features(NamedTuple):
    """Non-zero features of texts: row numbers, buckets and values."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    n_rows: int


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> Features:
    """Frequency of each word and each beginning of words, case ignored, of words by last
    character and shouting, and of words that repeat the one before; of `wanted` buckets only if given."""
    words = split_words(texts)
    sizes = np.diff(words.starts)
    rows = np.repeat(np.arange(len(texts)), sizes)
    lower = [w.lower() for w in words.different]
    named = [(zlib.crc32(w.encode()) for w in lower),
             *((zlib.crc32(w[:n].encode(), n) if len(w) > n else -1 for w in lower) for n in BEGINNINGS)]
    style = np.fromiter(((ord(w[-1:] or " ") % (STYLES // 2 - 1)) * 2 + w.isupper() for w in words.different), np.int64,
                        len(words.different))
    again = np.flatnonzero((words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])) + 1
    parts = [(rows, style[words.codes]), (rows[again], np.full(len(again), STYLES - 1))]
    for hashes in named:
        hashes = np.fromiter(hashes, np.int64, len(lower))
        there = (hashes >= 0)[words.codes]
        parts.append((rows[there], (hashes % (BUCKETS - STYLES) + STYLES)[words.codes[there]]))
    keys, times = np.unique(np.concatenate([
        of * BUCKETS + buckets if wanted is None else (of * BUCKETS + buckets)[wanted[buckets]]
        for of, buckets in parts]), return_counts=True)
    return Features(keys // BUCKETS, keys % BUCKETS, np.log1p(PER * times / sizes[keys // BUCKETS]), len(texts))


def signs(texts: pa.Array) -> np.ndarray:
    """Lowest hash of four neighbouring words of each text, which near copies mostly share."""
    return np.array([found[0] if len(found) else 0 for found in shingle_sets(texts, 4)], np.uint64).view(np.int64)


def singly(signed: np.ndarray) -> np.ndarray:
    """Weights of the texts with which those of the same sign count as one."""
    _, group, size = np.unique(signed, return_inverse=True, return_counts=True)
    return 1 / size[group]


def importance(single: np.ndarray, grades: np.ndarray, n_grades: int) -> np.ndarray:
    """Weights of the texts, summing to 1: rare grades count half way to alike."""
    weight = single / np.sqrt(np.maximum(np.bincount(grades, single, n_grades), 1e-9))[grades]
    return weight / weight.sum()


def telling(found: Features, grades: np.ndarray, n_grades: int, single: np.ndarray, langs: np.ndarray) -> np.ndarray:
    """Which buckets say something about reaching some grade within some language.

    The likelihood ratio of the counts is compared; unlike a correlation it also holds
    for words that few texts have.
    """
    told = np.zeros(BUCKETS, bool)
    for lang in np.unique(langs):
        own = langs == lang
        # as many texts of weight 1 as tell equally much
        counts = single * (single[own].sum() / (single[own] ** 2).sum())
        inside = own[found.rows]
        rows, (buckets, at) = found.rows[inside], np.unique(found.buckets[inside], return_inverse=True)
        total, having = counts[own].sum(), np.bincount(at, counts[rows], len(buckets))
        for k in range(1, n_grades):
            reached = counts * (grades >= k)
            passed, both = reached[own].sum(), np.bincount(at, reached[rows], len(buckets))
            evidence = np.zeros(len(buckets))
            for seen, with_word, of_grade in (
                    (both, having, passed), (having - both, having, total - passed),
                    (passed - both, total - having, passed), (total - having - passed + both, total - having, total - passed)):
                seen = np.maximum(seen, 1e-9)
                evidence += 2 * seen * np.log(seen * total / np.maximum(with_word * of_grade, 1e-9))
            told[buckets[evidence > LEAST_EVIDENCE ** 2]] = True
    return told


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit(found: Features, grades: np.ndarray, n_grades: int, langs: np.ndarray, single: np.ndarray,
        steps: int = STEPS) -> OrdinalModel:
    """Adaptive gradient steps on the likelihood of the grades."""
    thresholds = np.arange(n_grades - 1) - (n_grades - 2) / 2
    weight = importance(single, grades, n_grades)
    used = telling(found, grades, n_grades, single, langs)[found.buckets]
    names, columns = np.unique(found.buckets[used], return_inverse=True)
    rows, values = found.rows[used], found.values[used]
    slopes, past, past_t = np.zeros(len(names)), np.full(len(names), 1e-12), np.full(n_grades - 1, 1e-12)
    here, each = np.arange(n_grades - 1), np.arange(found.n_rows)
    for _ in range(steps):
        scores = np.bincount(rows, values * slopes[columns], found.n_rows)
        p = sigmoid(scores[:, None] - thresholds)
        edges = np.pad(p, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        upper, lower = edges[each, grades], edges[each, grades + 1]
        # a text of grade k has the likelihood P(>= k) - P(>= k + 1)
        gradient = np.bincount(columns, values * (weight * (1 - upper - lower))[rows], len(names))
        steep = weight[:, None] * p * (1 - p) / np.maximum(upper - lower, 1e-9)[:, None]
        gradient_t = (steep * ((here == grades[:, None]) * 1.0 - (here == grades[:, None] - 1))).sum(0)
        past, past_t = past + gradient ** 2, past_t + gradient_t ** 2
        slopes += RATE * gradient / np.sqrt(past)
        thresholds = np.sort(thresholds + RATE * gradient_t / np.sqrt(past_t))
    return OrdinalModel(names, slopes, thresholds)


def fit_ratings(docs: DataFrame, ratings: DataFrame, n_grades: int) -> OrdinalModel:
    """The model of a bounded sample of rated texts.

    `docs` has doc_id, text and lang; `ratings` has doc_id and an integer grade from 0
    to `n_grades` - 1. A null lang counts as a language of its own. Rows with null or
    other grades, and texts that are null or missing, are left out.
    Without any rated text the model gives every text the same grade.
    """
    known = ratings.filter(F.col("grade").between(0, n_grades - 1)).select("doc_id", F.col("grade").cast("int"))
    chosen = even_sample(known.join(docs.select("doc_id", "lang").distinct(), "doc_id"), most=SAMPLE_ROWS)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found, signed = features(batch["text"]), signs(batch["text"])
            ends = np.searchsorted(found.rows, np.arange(found.n_rows + 1))
            parts = list(zip(ends, ends[1:]))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].cast(pa.int64()), batch["grade"], batch["lang"], pa.array(signed),
                pa.array([found.buckets[a:b].astype("<i4").tobytes() for a, b in parts], pa.binary()),
                pa.array([found.values[a:b].astype("<f4").tobytes() for a, b in parts], pa.binary())],
                ["doc_id", "grade", "lang", "sign", "buckets", "values"])

    def fitted(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["doc_id", "grade"])
        sizes = sample["buckets"].str.len() // 4
        found = Features(np.repeat(np.arange(len(sample)), sizes),
                         np.frombuffer(b"".join(sample["buckets"]), "<i4").astype(np.int64),
                         np.frombuffer(b"".join(sample["values"]), "<f4").astype(np.float64), len(sample))
        model = fit(found, sample["grade"].to_numpy(), n_grades, pd.factorize(sample["lang"])[0],
                    singly(sample["sign"].to_numpy()))
        return pd.DataFrame({"part": range(3), "numbers": [part.astype(float) for part in model]})

    rated = (docs.select("doc_id", "text").filter("text is not null")
             .join(F.broadcast(chosen.select("doc_id", "grade", "lang")), "doc_id"))
    sample = rated.mapInArrow(described, "doc_id long, grade int, lang string, sign long, buckets binary, values binary")
    parts = {row.part: np.array(row.numbers) for row in
             sample.groupBy().applyInPandas(fitted, "part int, numbers array<double>").collect()}
    if not parts:
        return OrdinalModel(np.array([], int), np.array([]), np.arange(n_grades - 1) - (n_grades - 2) / 2)
    return OrdinalModel(parts[0].astype(int), parts[1], parts[2])


class Grader:
    """Probabilities of passing each grade, with the weights spread out once per task."""

    def __init__(self, model: OrdinalModel):
        self.thresholds = model.thresholds
        self.weights, self.wanted = np.zeros(BUCKETS), np.zeros(BUCKETS, bool)
        self.weights[model.buckets], self.wanted[model.buckets] = model.weights, True

    def passing(self, texts: pa.Array) -> np.ndarray:
        """P(grade >= k) for each text and k = 1, 2, ..."""
        found = features(texts, self.wanted)
        scores = np.bincount(found.rows, found.values * self.weights[found.buckets], found.n_rows)
        return sigmoid(scores[:, None] - self.thresholds)


def grade(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """doc_id, expected_grade, tail_probability (of the best grade) and kept for every row of `docs`.

    Other columns are ignored. A null or empty text has no features: it gets the
    grade that the thresholds alone give. Repeated rows are graded each time.
    """

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grader = Grader(model)
        for batch in portions(batches):
            p = grader.passing(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(p.sum(1)), pa.array(p[:, -1]), pa.array(p[:, -1] >= LEAST_TAIL)],
                ["doc_id", "expected_grade", "tail_probability", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        graded, f"doc_id {kind}, expected_grade double, tail_probability double, kept boolean")


def keep_good(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """The rows of `docs` that are likely of the best grade, with all their columns."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grader = Grader(model)
        for batch in portions(batches):
            yield batch.filter(pa.array(grader.passing(batch["text"])[:, -1] >= LEAST_TAIL))

    return docs.mapInArrow(good, docs.schema)

"""Hashed maximum-entropy language model with word classes.

The probability of a word is that of its class given the words before it, times that of
the word within its class. Frequent words are classes of their own; the others are
classed by their ending. Classes are predicted by a softmax over hashed features: the
words one and two places back and the pair of them. Words within a class follow
their counts, of which a share is set aside for words not seen in training.

Counts cover all training texts. Texts are dealt into blocks; a block sends its
different words to their counting tasks and gets their totals back, so that no
task and no broadcast holds the vocabulary.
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

from fleetpulse.llm.words import portions, split_words
from fleetpulse.session import scratch_path

BLOCK_BYTES = 8_000_000
#: Classes of one frequent word each, and classes by word ending.
HEAD, TAIL = 16, 16
CLASSES = HEAD + TAIL
#: Rows of the weight table for each of the features; the last row is the bias.
SLOTS, FEATURES = 4096, 3
ROUNDS, BATCH, RATE = 2, 2_048, 0.1
#: Bytes of hashed words, two a token, that a worker looks at together.
WORD_BYTES = 1_000_000
END = np.uint64(0x5E17D0C5)


class Tokens(NamedTuple):
    """Tokens of some texts: `different[codes[starts[i]:starts[i + 1]]]` are those of text i, its end included."""

    different: np.ndarray
    endings: np.ndarray
    codes: np.ndarray
    starts: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    words = split_words(texts)
    lower = [word.encode().lower() for word in words.different]
    named = np.append(pd.util.hash_array(np.array(lower, dtype=object), categorize=False) if lower else [], END).astype(np.uint64)
    endings = np.fromiter((zlib.crc32(word.decode()[-2:].encode()) % TAIL for word in lower), np.uint8, len(lower))
    different, at, codes = np.unique(named, return_index=True, return_inverse=True)
    all_codes = np.insert(codes[words.codes], words.starts[1:], codes[-1])
    return Tokens(different, np.append(endings, 0).astype(np.uint8)[at], all_codes,
                  words.starts + np.arange(len(words.starts)))


def held_out(doc_ids: list) -> np.ndarray:
    return np.array([zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in doc_ids], bool)


def by_task(tokens: Tokens, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the different tokens by counting task, and the task of each in that order."""
    task = (tokens.different % np.uint64(tasks)).astype(np.int64)
    order = np.argsort(task, kind="stable")
    return order, task[order]


def column(table: pa.Table, name: str) -> pa.Array:
    return table[name].combine_chunks()


def joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def count_words(blocks: DataFrame, tasks: int) -> DataFrame:
    """Totals of each block's different tokens, and summary rows with a negative block.

    A summary row has, by ending, the occurrences, different tokens, and tokens seen
    once and twice; and the most frequent tokens as (token, times, ending).
    """

    def sent(block: pa.Table) -> pa.Table:
        tokens = tokenize(column(block, "text"))
        training = np.repeat(~held_out(block["doc_id"].to_pylist()), np.diff(tokens.starts))
        times = np.bincount(tokens.codes[training], minlength=len(tokens.different)).astype("<i4")
        order, task = by_task(tokens, tasks)
        cuts = np.flatnonzero(np.diff(task)) + 1
        return pa.table({
            "task": task[np.append(0, cuts)], "block": np.full(len(cuts) + 1, block["block"][0].as_py()),
            **{name: [part.tobytes() for part in np.split(values[order], cuts)] for name, values in
               (("tokens", tokens.different), ("times", times), ("endings", tokens.endings))}})

    def counted(rows: pa.Table) -> pa.Table:
        tokens, first, at = np.unique(joined(rows, "tokens", "<u8"), return_index=True, return_inverse=True)
        times = np.bincount(at, joined(rows, "times", "<i4"), len(tokens)).astype("<i8")
        sizes = [len(part) // 8 for part in rows["tokens"].to_pylist()]
        endings = joined(rows, "endings", "u1")[first]
        seen = times > 0
        summary = np.concatenate([np.bincount(endings[which], weight[which], TAIL) for which, weight in (
            (seen, times), (seen, np.ones(len(times))), (times == 1, np.ones(len(times))), (times == 2, np.ones(len(times))))])
        top = np.lexsort((tokens, -times))[:HEAD]
        top = np.stack([tokens[top].astype("<i8"), times[top], endings[top]], 1)[times[top] > 0]
        n = len(sizes)
        return pa.table({
            "block": pa.concat_arrays([column(rows, "block"), pa.array([-1], pa.int64())]),
            "task": pa.array(rows["task"].to_pylist() + rows["task"].to_pylist()[:1], pa.int64()),
            "totals": pa.array([part.tobytes() for part in np.split(times[at], np.cumsum(sizes)[:-1])] + [b""], pa.binary()),
            "summary": pa.array([None] * n + [summary.tolist()], pa.list_(pa.float64())),
            "top": pa.array([None] * n + [top.tolist()], pa.list_(pa.list_(pa.int64())))})

    dealt = blocks.groupBy("block").applyInArrow(sent, "task long, block long, tokens binary, times binary, endings binary")
    return dealt.groupBy("task").applyInArrow(
        counted, "block long, task long, totals binary, summary array<double>, top array<array<long>>")


class Vocabulary(NamedTuple):
    """What the whole corpus says about words: totals, the frequent ones, and each ending's counts."""

    n_tokens: float
    n_different: float
    head: np.ndarray
    times: np.ndarray
    different: np.ndarray
    discount: np.ndarray

    @staticmethod
    def of(counts: DataFrame) -> Vocabulary:
        summaries = counts.filter("block < 0")
        sums = {row.pos: row.total for row in summaries.select(F.posexplode("summary"))
                .groupBy("pos").agg(F.sum("col").alias("total")).collect()}
        times, different, once, twice = np.array([sums.get(i, 0.0) for i in range(4 * TAIL)]).reshape(4, TAIL)
        top = [row.word for row in summaries.select(F.explode("top").alias("word"))
               .orderBy(F.col("word")[1].desc(), F.col("word")[0]).limit(HEAD).collect()]
        totals = times.sum(), different.sum()
        for _, n, ending in top:
            times[ending] -= n
            different[ending] -= 1
            once[ending] -= n == 1
            twice[ending] -= n == 2
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        return Vocabulary(*totals, np.array([word for word, _, _ in top], np.int64).astype(np.uint64), times, different, discount)

    def describe(self, tokens: Tokens, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each different token and the log10 of its probability within the class."""
        ending = tokens.endings.astype(int)
        left, size = self.discount[ending], np.maximum(self.times[ending], 1e-9)
        inside = np.log10(np.where(totals > 0, np.maximum(totals - left, 1e-9), np.maximum(left * self.different[ending], 1e-9)) / size)
        inside[(self.times[ending] < 0.5)] = 0.0  # nothing seen: all of the class is new words
        classes = HEAD + ending
        order = np.argsort(self.head)
        at = np.searchsorted(self.head[order], tokens.different)
        at = np.minimum(at, len(order) - 1)
        frequent = self.head[order][at] == tokens.different if len(order) else np.zeros(len(ending), bool)
        classes[frequent] = order[at[frequent]] if len(order) else 0
        return classes.astype(np.uint8), np.where(frequent, 0.0, inside)


def encode(blocks: DataFrame, counts: DataFrame, vocabulary: Vocabulary, tasks: int) -> DataFrame:
    """Per document its counts, base score, score within classes, and its classes and hashed words in order."""
    unseen = np.log10(vocabulary.n_tokens + 0.1 * (vocabulary.n_different + 1))

    def encoded(block: pa.Table, totals: pa.Table) -> pa.Table:
        tokens = tokenize(column(block, "text"))
        order, _ = by_task(tokens, tasks)
        seen = np.empty(len(order), np.int64)
        seen[order] = joined(totals.sort_by("task"), "totals", "<i8")
        classes, inside = vocabulary.describe(tokens, seen)
        words = (tokens.different >> np.uint64(20)).astype("<u2")
        first = tokens.starts[:-1]
        added = [np.add.reduceat(values[tokens.codes], first) for values in (seen > 0, np.log10(seen + 0.1) - unseen, inside)]
        parts = list(zip(first.tolist(), tokens.starts[1:].tolist()))
        return pa.table({
            "doc_id": column(block, "doc_id"), "held_out": held_out(block["doc_id"].to_pylist()), "n_tokens": np.diff(tokens.starts),
            "n_known": added[0].astype(np.int64), "base_score": added[1], "inside": added[2],
            "classes": pa.array([classes[tokens.codes[a:b]].tobytes() for a, b in parts], pa.binary()),
            "words": pa.array([words[tokens.codes[a:b]].tobytes() for a, b in parts], pa.binary())})

    return blocks.groupBy("block").cogroup(counts.filter("block >= 0").groupBy("block")).applyInArrow(
        encoded, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, inside double, "
                 "classes binary, words binary")


def sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all tokens, their features as rows of the weight table, and where documents begin."""
    parts = batch["words"].to_pylist()
    words = np.frombuffer(b"".join(parts), "<u2").astype(np.int64)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 2
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(words)) - np.repeat(starts, sizes)
    one, two = (np.where(place >= k, np.roll(words, k), 70_000) for k in (1, 2))
    rows = [(value * prime >> 7) % SLOTS + k * SLOTS for k, (value, prime) in enumerate(
        ((one, 40_503), (two, 52_711), (one * 70_001 + two, 48_271)))]
    return np.frombuffer(b"".join(batch["classes"].to_pylist()), np.uint8), np.stack(rows, 1).astype(np.uint16), starts


def class_shares(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probabilities of the classes after each context."""
    scores = weights[rows[:, 0]] + weights[-1]
    for k in range(1, FEATURES):
        scores += weights[rows[:, k]]
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def train(documents: DataFrame) -> np.ndarray:
    """Weights after each worker's gradient steps are averaged, in rounds over different documents.

    A row's average is weighted by how often a worker saw it.
    """
    weights = np.zeros((FEATURES * SLOTS + 1, CLASSES), np.float32)
    for turn in range(ROUNDS):

        def steps(batches: Iterator[pa.RecordBatch], given: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            own, past, times = given.copy(), np.full(len(given), 1e-3, np.float32), np.zeros(len(given), np.float32)
            for batch in portions(batches, "words", WORD_BYTES):
                classes, features, _ = sequences(batch)
                for start in range(0, len(classes), BATCH):
                    rows, right = features[start: start + BATCH], classes[start: start + BATCH]
                    pull = class_shares(own, rows)
                    pull[np.arange(len(right)), right] -= 1
                    flat = rows.ravel()
                    order = np.argsort(flat, kind="stable")
                    firsts = np.flatnonzero(np.append(True, np.diff(flat[order]) != 0))
                    at = np.append(flat[order][firsts], len(own) - 1)
                    gradient = np.concatenate([np.add.reduceat(pull[order // FEATURES], firsts), pull.sum(0, keepdims=True)])
                    times[at] += np.diff(np.append(firsts, [len(flat), len(flat) + len(right)]))
                    past[at] += (gradient ** 2).mean(1)
                    own[at] -= RATE * gradient / np.sqrt(past[at])[:, None]
            if times.any():
                yield pa.RecordBatch.from_pydict({"sums": [(own * times[:, None]).tobytes()], "times": [times.tobytes()]})

        part = documents.filter(~F.col("held_out") & (F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn))
        results = part.select("classes", "words").mapInArrow(steps, "sums binary, times binary").rdd.map(
            lambda row: (np.frombuffer(row.sums, np.float32), np.frombuffer(row.times, np.float32)))
        sums, times = results.treeAggregate(None, add, add) or (weights.ravel() * 0, np.zeros(len(weights), np.float32))
        seen = times > 0
        weights[seen] = sums.reshape(weights.shape)[seen] / times[seen, None]
    return weights


def add(one: tuple | None, two: tuple | None) -> tuple | None:
    if one is None or two is None:
        return one if two is None else two
    return one[0] + two[0], one[1] + two[1]


def score(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every row of `docs`.

    Texts whose id has a checksum that 10 divides are held out of the training. Tokens
    are words, A-Z in lower case, and one end per text; a null text has the end
    alone. base_score is the log10 probability by smoothed counts, score that of the
    model. Repeated rows are counted and scored each time; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(size // BLOCK_BYTES))
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(tasks)))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    counts = stored(count_words(blocks, tasks), "word_counts")
    vocabulary = Vocabulary.of(counts)
    documents = stored(encode(blocks, counts, vocabulary, tasks), "word_classes")
    weights = spark.sparkContext.broadcast(train(documents))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "words", WORD_BYTES):
            classes, features, starts = sequences(batch)
            shares = np.concatenate([
                np.take_along_axis(class_shares(weights.value, features[i: i + BATCH]), classes[i: i + BATCH, None].astype(int), 1)[:, 0]
                for i in range(0, len(classes), BATCH)])
            total = np.add.reduceat(np.log10(np.maximum(shares, 1e-30), dtype=float), starts) + batch["inside"].to_numpy()
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(total, pa.float64())], [*kept, "score"])

    kept = ["doc_id", "held_out", "n_tokens", "n_known", "base_score"]
    return (documents.mapInArrow(scored, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(vocabulary.n_tokens)).cast("long").alias("train_tokens"),
                    "base_score", "score"))

"""Harmonic packing: documents into fixed-length token sequences.

A length belongs to the class k of the reciprocal capacity 1/k that it fits
into, and a sequence of class k always takes k pieces. Workers seat their pieces
by class without looking at others; one small table of counts per worker and
class then joins their seats into full sequences.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tokens import byte_bpe_ids
from fleetpulse.llm.words import portions
from fleetpulse.session import stored

CAPACITY = 1024
#: Share of a sequence that the pieces of a full sequence may leave empty.
SLACK = 1 / 64
#: Sequence ids: the class above this bit, the sequence within the class below it.
CLASS_BIT = 40
#: The vocabulary has fewer entries than this, so ids are kept in 16 bits until a sequence is complete.
MOST_IDS = 1 << 16


def cut(length: int, capacity: int = CAPACITY, slack: float = SLACK) -> list[tuple[int, int, int]]:
    """(start, length, class) of the pieces of a document of `length` tokens.

    A rest stays whole if a full sequence of its class wastes at most `slack`;
    otherwise the largest reciprocal size below it is cut off first.
    """
    pieces = [(start, capacity, 1) for start in range(0, length - capacity + 1, capacity)]
    start = len(pieces) * capacity
    while start < length:
        size = length - start
        per_sequence = capacity // size
        if capacity - per_sequence * size > slack * capacity:
            per_sequence += 1
            size = capacity // per_sequence
        pieces.append((start, size, per_sequence))
        start += size
    return pieces


def tokenized_pieces(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY,
                     slack: float = SLACK, keep_ids: bool = False) -> DataFrame:
    """Pieces of every document with their class and their seat in it on this worker."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, seats = TaskContext.get().partitionId(), defaultdict(int)
        for batch in portions(batches):
            ids, starts = byte_bpe_ids(batch["text"], tokenizer_dir)
            rows = []
            for doc_id, begin, end in zip(batch["doc_id"].to_pylist(), starts.tolist(), starts[1:].tolist()):
                codes = ids[begin:end].tobytes() + bytes(4)
                short = np.frombuffer(codes, "<u4").astype("<u2").view("<i2") if keep_ids else None
                for start, size, per_sequence in cut(end - begin + 1, capacity, slack):
                    part = codes[4 * start: 4 * (start + size)]
                    rows.append((doc_id, start, size, zlib.crc32(part), end - begin + 1, per_sequence, worker,
                                 seats[per_sequence], *([short[start: start + size]] if keep_ids else [])))
                    seats[per_sequence] += 1
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
              "per_sequence long, worker long, seat long" + ", ids array<short>" * keep_ids)
    names = [column.split()[0] for column in schema.split(", ")]
    types = [pa.int64()] * 8 + [pa.list_(pa.int16())] * keep_ids
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def whole_ids(column: str | Column) -> Column:
    """Token ids from their 16 bits, which Spark reads as signed numbers."""
    return F.transform(column, lambda i: i.cast("int").bitwiseAND(MOST_IDS - 1))


def fit_rest(capacity: int):
    """Best fit, longest first, for the pieces that fill no sequence of their class."""

    def fit(rest: pd.DataFrame) -> pd.DataFrame:
        rest = rest.sort_values(["length", "doc_id", "start", "worker", "seat"], ascending=[False] + [True] * 4)
        free: list[int] = []
        places = []
        for length in rest["length"].tolist():
            room = [(left, i) for i, left in enumerate(free) if left >= length]
            i = min(room)[1] if room else len(free)
            if not room:
                free.append(capacity)
            places.append((i, capacity - free[i]))
            free[i] -= length
        rest["sequence_id"], rest["offset"] = zip(*places)
        return rest

    return fit


def placed_pieces(docs: DataFrame, tokenizer_dir: str | None, capacity: int, slack: float,
                  keep_ids: bool) -> tuple[DataFrame, DataFrame]:
    """Pieces in full sequences of their class, and the others.

    At most k - 1 pieces of each class k fill no sequence of their own. Their
    number depends on the capacity alone, and one task fits them together.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_dir, capacity, slack, keep_ids), "pieces")
    by_class = Window.partitionBy("per_sequence")
    seated = (pieces.groupBy("per_sequence", "worker").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(by_class.orderBy("worker")) - F.col("n"))
              .withColumn("total", F.sum("n").over(by_class)).drop("n"))
    # sent to all tasks, so that no ids are shuffled to be counted
    placed = (pieces.join(F.broadcast(seated), ["per_sequence", "worker"])
              .withColumn("place", F.col("seat") + F.col("before"))
              .withColumn("full", F.col("place") < F.col("total") - F.col("total") % F.col("per_sequence"))
              .drop("before", "total"))
    in_sequence = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    full = (placed.filter("full")
            .withColumn("sequence_id", F.shiftleft(F.col("per_sequence"), CLASS_BIT)
                        + F.floor(F.col("place") / F.col("per_sequence")))
            .withColumn("offset", F.coalesce(F.sum("length").over(in_sequence), F.lit(0).cast("long"))))
    rest = placed.filter("not full").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    fitted = rest.groupBy("full").applyInPandas(fit_rest(capacity), rest.schema)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * keep_ids
    return full.select(names), fitted.select(names)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY, slack: float = SLACK,
         keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document with its place: sequence_id and offset.

    `docs` has doc_id and text; other columns are ignored. A null text counts as
    empty; every row gets an end token, so an empty text is one piece of one
    token, and a repeated row is packed each time. An empty table gives no rows.
    """
    full, fitted = placed_pieces(docs, tokenizer_dir, capacity, slack, keep_ids)
    packed = full.unionByName(fitted)
    return packed.withColumn("ids", whole_ids("ids")) if keep_ids else packed


def sequences(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY,
              slack: float = SLACK) -> DataFrame:
    """The training sequences of `docs` (see `pack`): sequence_id, token ids, and the pieces that they are made of."""

    def assembled(placed: DataFrame) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "start", "length", "doc_tokens", "ids")))
        return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
            "sequence_id", whole_ids(F.flatten(F.col("parts.ids"))).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"))

    full, fitted = placed_pieces(docs, tokenizer_dir, capacity, slack, keep_ids=True)
    return assembled(full).unionByName(assembled(fitted))


def contents(packed: DataFrame) -> DataFrame:
    """One row per piece in the given sequences, as `pack` has them, with the checksum of its ids there."""
    fields = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for sequence_id, ids, pieces in zip(batch["sequence_id"].to_pylist(), batch["ids"], batch["pieces"].to_pylist()):
                codes = ids.values.to_numpy().astype("<i4").tobytes()
                rows += [(piece["doc_id"], piece["start"], piece["length"],
                          zlib.crc32(codes[4 * piece["offset"]: 4 * (piece["offset"] + piece["length"])]),
                          piece["doc_tokens"], sequence_id, piece["offset"]) for piece in pieces]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], fields)

    return packed.mapInArrow(described, ", ".join(f"{name} long" for name in fields))

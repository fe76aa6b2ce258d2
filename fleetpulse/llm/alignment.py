"""Alignment of two tokenizers: which tokens cover the same bytes of a text.

Side A is a byte-level BPE, side B a SentencePiece model with byte fallback; both
read the text with one space before it. In a batch of documents, an as-of join
keyed by document finds the token of the other side that covers each token's first
byte. Both directions together are all overlaps. Where tokens of both sides begin
at the same byte, a new group begins.

How often an id of A overlaps one of B is counted over the whole corpus. Tasks
store each document's id pairs packed, and those of a block of documents once. So
counts go back to blocks, not to single documents, and none holds the whole table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tokens import LOOSE_SPACE, WordCodes, byte_bpe, parts_at_spaces, piece_model
from fleetpulse.llm.words import portions, spread
from fleetpulse.session import materialize

#: Spaces that a SentencePiece word can't be cut off at.
SEVERAL_SPACES = r"  | $|\x00"
#: Texts aligned together, and text in a block, in bytes; a longer text stays whole.
BATCH, BLOCK = 2_000_000, 40_000_000


class Side(NamedTuple):
    """A tokenizer: the ids of words with a space before them, and the bytes of every id."""

    words: WordCodes
    loose: str
    bytes_of: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = parts_at_spaces(texts, self.loose)
        return spread(list(map(self.words.__getitem__, words.different)), words)


@lru_cache(maxsize=1)
def sides(folder: str | None) -> tuple[Side, Side]:
    bpe, model = byte_bpe(folder), piece_model(folder)
    tokens = [bpe.decode_single_token_bytes(i) for i in range(bpe.n_vocab)]
    pieces = [bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
              for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    # the model puts the space before a word itself
    return (Side(WordCodes(bpe.encode_ordinary), LOOSE_SPACE, np.array(tokens, object)),
            Side(WordCodes(lambda word: model.encode(word[1:])), SEVERAL_SPACES, np.array(pieces, object)))


class Tokens(NamedTuple):
    """Tokens of a batch: their ids, documents, and the bytes they begin at in all texts joined."""

    ids: np.ndarray
    docs: np.ndarray
    starts: np.ndarray


class Alignment(NamedTuple):
    """Tokens of both sides, whether each begins a group, and the overlaps as places of tokens."""

    a: Tokens
    b: Tokens
    a_first: np.ndarray
    b_first: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray


def tokenize(texts: pa.Array, folder: str | None) -> list[Tokens]:
    """Both sides' tokens. A text that is null or empty, or that a side's tokens don't spell, has none."""
    spaced = [" " + text if text else "" for text in texts.to_pylist()]
    wanted, spelled, found = [text.encode() for text in spaced], np.ones(len(spaced), bool), []
    for side in sides(folder):
        ids, firsts = side.encode(pa.array(spaced, pa.large_string()))
        pieces = side.bytes_of[ids].tolist()
        if b"".join(pieces) != b"".join(wanted):
            bounds = zip(firsts.tolist(), firsts[1:].tolist(), wanted)
            spelled &= np.fromiter((b"".join(pieces[i:j]) == text for i, j, text in bounds), bool, len(texts))
        found.append((ids, np.repeat(np.arange(len(texts)), np.diff(firsts)), np.fromiter(map(len, pieces), np.int64, len(pieces))))
    tokens = []
    for ids, docs, sizes in found:
        kept = spelled[docs]
        tokens.append(Tokens(ids[kept], docs[kept], np.cumsum(sizes[kept]) - sizes[kept]))
    return tokens


def align_texts(texts: pa.Array, folder: str | None = None) -> Alignment:
    a, b = tokenize(texts, folder)
    first, other = (pd.DataFrame({"start": side.starts, "doc": side.docs, "token": np.arange(len(side.ids))}) for side in (a, b))
    covered = pd.merge_asof(first, other, on="start", by="doc")["token_y"].to_numpy(np.int64)
    a_first = b.starts[covered] == a.starts
    b_first = np.zeros(len(b.ids), bool)
    b_first[covered[a_first]] = True
    # tokens that begin together have found each other already
    rest = pd.merge_asof(other[~b_first], first, on="start", by="doc")
    return Alignment(a, b, a_first, b_first, np.concatenate([first["token"], rest["token_y"].to_numpy(np.int64)]),
                     np.concatenate([covered, rest["token_x"].to_numpy(np.int64)]))


def group_texts(found: Alignment, docs: int) -> list[str]:
    """`a1,a2|b1;a3|b2,b3` for every document: the ids of each group, A's before B's."""
    (a, b), (a_group, b_group) = found[:2], (np.cumsum(found.a_first), np.cumsum(found.b_first))
    parts = np.empty(len(a.ids) + len(b.ids), object)
    for side, first, at, end in (
            (a, found.a_first, np.arange(len(a.ids)) + np.searchsorted(b_group, a_group), "|"),
            (b, found.b_first, np.arange(len(b.ids)) + np.searchsorted(a_group, b_group, "right"), ";")):
        last = np.append(first[1:], True)[: len(first)]
        numbers = [str(i) for i in range(int(side.ids.max(initial=0)) + 1)]
        parts[at] = np.array([n + "," for n in numbers] + [n + end for n in numbers], object)[side.ids + last * len(numbers)]
    bounds = np.searchsorted(a.docs, np.arange(docs + 1)) + np.searchsorted(b.docs, np.arange(docs + 1))
    parts = parts.tolist()
    return ["".join(parts[i:j])[:-1] for i, j in zip(bounds.tolist(), bounds[1:].tolist())]


def align(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, a_ids, b_ids and groups of every row: the tokens of both sides, and how many of each make up a group.

    Reads doc_id and text. Null and empty texts, and those that a tokenizer can't
    spell, have no tokens. Repeated rows are aligned each time.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, most=BATCH):
            found = align_texts(batch["text"], tokenizer_dir)
            columns = [batch["doc_id"]]
            for side in found[:2]:
                columns.append(pa.ListArray.from_arrays(bounds_of(side.docs, len(batch)), pa.array(side.ids.astype(np.int32))))
            sizes = [np.diff(np.append(np.flatnonzero(first), len(first))).astype(np.int32) for first in found[2:4]]
            groups = pa.StructArray.from_arrays(list(map(pa.array, sizes)), ["a", "b"])
            columns.append(pa.ListArray.from_arrays(bounds_of(found.a.docs[found.a_first], len(batch)), groups))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "a_ids", "b_ids", "groups"])

    return docs.select("doc_id", "text").mapInArrow(
        aligned, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, a_ids array<int>, b_ids array<int>, groups array<struct<a:int,b:int>>")


def bounds_of(docs: np.ndarray, count: int) -> pa.Array:
    return pa.array(np.searchsorted(docs, np.arange(count + 1)), pa.int32())


def packed(numbers: np.ndarray) -> bytes:
    """Rising numbers in few bytes: steps, their low bytes first."""
    steps = np.diff(numbers, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4)
    return pa.compress(steps.T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, count: int) -> np.ndarray:
    steps = np.frombuffer(pa.decompress(data, 4 * count, codec="zstd", asbytes=True), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(steps.T).view("<u4").ravel().astype(np.int64))


def _measured(tokenizer_dir: str | None, names: list[str]):
    """A row per document, and after each block one with its id pairs."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        pieces = len(sides(tokenizer_dir)[1].bytes_of)
        pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def closing() -> pa.RecordBatch:
            columns = [pa.array([block])] + [pa.nulls(1, kind) for kind in kinds[1:-2]]
            return pa.RecordBatch.from_arrays([*columns, pa.array([pairs]), pa.array([times])], names)

        for batch in portions(batches, most=BATCH):
            found, count = align_texts(batch["text"], tokenizer_dir), len(batch)
            pair = found.a.ids[found.a_linked].astype(np.int64) * pieces + found.b.ids[found.b_linked]
            keys, each = np.unique((found.a.docs[found.a_linked] << 32) + pair, return_counts=True)
            key_pairs = keys & 0xFFFFFFFF
            bounds = np.searchsorted(keys, np.arange(count + 1) << 32)
            ranges = list(zip(bounds.tolist(), bounds[1:].tolist()))
            texts = group_texts(found, count)
            columns = [
                pa.array(np.full(count, block)), batch["doc_id"],
                *(pa.array(np.bincount(docs, minlength=count)) for docs in (
                    found.a.docs, found.b.docs, found.a.docs[found.a_first], found.a.docs[found.a_linked])),
                pa.array([hashlib.sha256(text.encode()).hexdigest() if text else "" for text in texts]),
                pa.array(np.diff(bounds)), pa.array([packed(key_pairs[i:j]) for i, j in ranges], pa.binary()),
                pa.array([packed(np.cumsum(each[i:j])) for i, j in ranges], pa.binary())]
            kinds = [column.type for column in columns] + [pa.list_(pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([*columns, *(pa.nulls(count, kind) for kind in kinds[-2:])], names)
            new, at = np.unique(np.concatenate([pairs, key_pairs]), return_inverse=True)
            times = np.bincount(at, np.concatenate([times, each]), len(new)).astype(np.int64)
            pairs, size = new, size + batch["text"].nbytes
            if size >= BLOCK:
                yield closing()
                block, size, pairs, times = block + 1, 0, pairs[:0], times[:0]
        if size:
            yield closing()

    return measured


def _summed(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums of the counts over the links of each document of a block."""
    order = np.argsort(counts["pair"].to_numpy())
    pairs, count, best = (counts[name].to_numpy()[order] for name in ("pair", "count", "best"))
    n_best, total = [], []
    for size, data, times in zip(*(docs[name].to_pylist() for name in ("n_pairs", "pairs", "times"))):
        at = np.searchsorted(pairs, unpacked(data, size))
        each = np.diff(unpacked(times, size), prepend=0)
        n_best.append(int(each[best[at]].sum()))
        total.append(int((each * count[at]).sum()))
    columns = [docs[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    return pa.table([*columns, pa.array(n_best, pa.int64()), pa.array(total, pa.int64()), docs["groups_sha256"]],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def agreement(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How well the tokenizers agree on every row, by what they do in the whole corpus.

    n_a and n_b tokens overlap in n_links places and make up n_groups groups, whose
    ids groups_sha256 sums up. An id pair counts how often it overlaps in all `docs`:
    count_sum adds this up over the row's links, and n_best of them have the highest
    count of their B id. Reads doc_id and text; rows without tokens (see `align`)
    have zeros and an empty checksum. Repeated rows count each time.
    """
    doc_id = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    schema = (f"block long, {doc_id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "n_pairs long, pairs binary, times binary, block_pairs array<long>, block_times array<long>")
    names = [column.split()[0] for column in schema.split(", ")]
    rows = materialize(docs.select("doc_id", "text").mapInArrow(_measured(tokenizer_dir, names), schema))
    blocks = rows.filter("block_pairs is not null").select(
        "block", F.inline(F.arrays_zip(F.col("block_pairs").alias("pair"), F.col("block_times").alias("n"))))
    pieces = piece_model(tokenizer_dir).get_piece_size()
    counts = blocks.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair") % pieces)
    # one row per id of the vocabulary
    highest = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("highest")))
    counts = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    return (rows.filter("block_pairs is null").drop("block_pairs", "block_times").groupBy("block")
            .cogroup(blocks.select(F.col("block").alias("of"), "pair").join(counts, "pair").groupBy("of"))
            .applyInArrow(_summed, f"{doc_id}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                   "count_sum long, groups_sha256 string"))

"""N-gram Jaccard join: classes of documents whose word shingles overlap.

Two sets that are similar enough differ in a bounded number of shingles. Dealing
the shingles into more segments than that leaves at least one segment the same
in both, so documents that share no segment are never compared. Documents that do
are compared in groups by signature trees: a node holds the shingle counts per
bucket of any set below it and their range of sizes, and a pair of nodes is left
out when even the best overlap would not link any sets below them. The result
is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import components
from fleetpulse.llm.words import portions, split_words
from fleetpulse.session import materialize

#: Keys that one task groups, and shingles that one compares (about 50 MB).
KEYS_PER_TASK, SHINGLES_PER_TASK = 3_000_000, 6_000_000
#: Documents, and shingles of them, in a block whose documents are compared with each other at once.
DOCS_PER_BLOCK, SHINGLES_PER_BLOCK = 1_500, 2_000_000
#: The lowest bits of a key tell the size class that it is for.
CLASS_BITS = 12
#: Shingles counted together, how often a common one is seen repeated there in all, and most of them kept.
COUNTED, COMMON_TIMES, MOST_COMMON = 2_000_000, 8, 1_000_000
#: Slots of the table that tells which documents are surely not needed for comparing.
SLOTS = 1 << 20
#: Buckets of a signature, and sets below a leaf of the tree.
SIGNATURE, LEAF = 512, 16
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the different n-word shingles of each text.

    Letters A-Z are lower-cased. A text of fewer words has one shingle of all its
    words; a null text and one without words have none.
    """
    words = split_words(texts)
    # lower() changes only A-Z in bytes
    lower = np.array([word.encode().lower() for word in words.different], dtype=object)
    named = pd.util.hash_array(lower, categorize=False)[words.codes]
    size = max(len(named) - n + 1, 0)
    joined = np.zeros(size, np.uint64)
    for i in range(n):
        joined = mixed(joined * ODD + named[i: i + size])
    for start, end in zip(words.starts.tolist(), words.starts[1:].tolist()):
        if end - start >= n:
            yield np.unique(joined[start: end - n + 1])
        else:
            short = np.full(int(end > start), end - start, np.uint64)
            for word in named[start:end]:
                short = mixed(short * ODD + word)
            yield short


class SizeClasses:
    """Classes of set sizes such that linked sets are in the same or the next class,
    and the number of segments that leaves one alike in any linked pair."""

    def __init__(self, percent: int):
        self.percent, self.starts = percent, [1, 2]

    def of(self, size: int) -> int:
        while self.starts[-1] <= size:
            last = self.starts[-1]
            self.starts.append(max(last + 1, 100 * (last - 1) // self.percent + 1))
        return int(np.searchsorted(self.starts, size, "right")) - 1

    def segments(self, size_class: int) -> tuple[int, int]:
        """(segments, most that differ) for pairs whose larger set is in the class."""
        while len(self.starts) < size_class + 2:
            self.of(self.starts[-1])
        largest = self.starts[size_class + 1] - 1
        differ = (100 - self.percent) * 2 * largest // (100 + self.percent)
        return (differ + 4 + differ // 4 if differ else 1), differ

    def tasks(self, sizes: dict[int, int]) -> np.ndarray:
        """First task of each class, and the end, where `sizes` tells how many sets have each size.

        Linked sets have most keys in common, and each task that gets some of them finds
        the same link. With tasks for each class, the keys of a set reach only a few.
        """
        keys = np.zeros(1 << CLASS_BITS, np.int64)
        for size, times in sizes.items():
            for size_class in (self.of(size), self.of(size) + 1):
                keys[size_class % len(keys)] += times * (self.segments(size_class)[1] + 1)
        return np.concatenate(([0], np.cumsum(1 + keys // KEYS_PER_TASK)))


def segment_keys(found: np.ndarray, classes: SizeClasses, common: np.ndarray) -> np.ndarray:
    """Keys of which any linked set has at least one in common.

    Of the segments, only as many as can differ and one more are used, those with most
    shingles. The largest of those alike is among them in both sets, and texts that
    share a few shingles by chance rarely have such a segment in common.

    Segments that are alike stay so without `common` shingles, and then two texts
    that only share a passage with many others rarely have a key in common. If so
    many segments are empty that all those alike could be, the whole set is dealt
    as well, and at last the empty segments themselves.
    """
    keys = []
    own = classes.of(len(found))
    at = np.minimum(np.searchsorted(common, found), len(common) - 1)
    rare = found[common[at] != found] if len(common) else found
    for size_class in (own, own + 1):
        segments, differ = classes.segments(size_class)
        for kind, chosen in enumerate((rare, found)):
            at = ((chosen >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
            firsts = np.flatnonzero(np.concatenate((np.ones(min(len(at), 1), bool), at[1:] != at[:-1])))
            place, content = at[firsts], np.add.reduceat(mixed(chosen), firsts) if len(firsts) else firsts.astype(np.uint64)
            enough = len(firsts) > differ
            if enough:
                held = np.diff(firsts, append=len(at)).astype(np.uint64)
                used = np.argpartition((held << np.uint64(40)) | (content >> np.uint64(24)), len(firsts) - differ - 1)[-differ - 1:]
                place, content = place[used], content[used]
            elif kind:
                empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), place)
                place, content = np.concatenate([place, empty]), np.concatenate([content, np.zeros_like(empty)])
            key = mixed(content + ODD * (place * np.uint64(8192) + np.uint64(2 * size_class + kind + 1)))
            keys.append((key << np.uint64(CLASS_BITS)) | np.uint64(size_class % (1 << CLASS_BITS)))
            if enough:
                break
    return np.concatenate(keys)


def linked_to_first(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of an id and the first id with the same key, and where each key comes first."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    ranked = keys[order]
    np.not_equal(ranked[1:], ranked[:-1], out=new[1:])
    del ranked
    firsts = order[new]
    again = np.flatnonzero(~new)
    # of each repeat, the first place with its key
    first_of = firsts[np.searchsorted(np.flatnonzero(new), again) - 1]
    pairs = np.stack([ids[order[again]], ids[first_of]], 1)
    pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
    return pairs[:, 0], pairs[:, 1], firsts


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links as one from every id to the smallest that they lead to."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    first = np.arange(len(ids))
    while len(a):
        np.minimum.at(first, np.maximum(first[a], first[b]), np.minimum(first[a], first[b]))
        while not np.array_equal(first, first[first]):
            first = first[first]
        apart = first[a] != first[b]
        a, b = a[apart], b[apart]
    moved = first != np.arange(len(ids))
    return ids[moved], ids[first[moved]]


def common_shingles(docs: DataFrame, n: int) -> np.ndarray:
    """Sorted hashes of shingles that many texts have.

    All texts are counted, some thousand at a time; only shingles that occur twice
    among those are passed on. One that f texts have is thereby seen in about f * f
    divided by the number of such portions, so that the least f found grows with
    the square root of the table. They only save work: results are the same with
    any choice.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            shingles, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(shingles[times > 1].view(np.int64)), pa.array(times[times > 1])],
                                              ["shingle", "times"])

        held, size = [], 0
        for batch in portions(batches):
            for found in shingle_sets(batch["text"], n):
                held.append(found)
                size += len(found)
                if size >= COUNTED:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    found = (docs.select("text").mapInArrow(repeated, "shingle long, times long")
             .groupBy("shingle").agg(F.sum("times").alias("times")).filter(F.col("times") >= COMMON_TIMES)
             .orderBy(F.desc("times"), "shingle").limit(MOST_COMMON).select("shingle").toPandas())
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def candidate_links(docs: DataFrame, n: int, percent: int, sizes: dict[int, int], common: np.ndarray) -> DataFrame:
    """(a, b): documents that share a segment, as links to one of them. `sizes`: how many have each number of shingles.

    Workers link what they hold themselves and pass each key on once, so that a key
    of very many copies reaches its task only once per worker.
    """

    tasks = SizeClasses(percent).tasks(sizes)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(percent)
        for batch in portions(batches):
            doc_ids, keys = batch["doc_id"].to_numpy(zero_copy_only=False), []
            for found in shingle_sets(batch["text"], n):
                keys.append(segment_keys(found, classes, common) if len(found) else found)
            ids = np.repeat(doc_ids, [len(k) for k in keys])
            keys = np.concatenate(keys)
            if not len(keys):
                continue
            a, b, firsts = linked_to_first(keys, ids)
            a, b = forest(a, b)
            keys, ids = keys[firsts], ids[firsts]
            size_class = keys & np.uint64((1 << CLASS_BITS) - 1)
            task = tasks[size_class] + (keys >> np.uint64(CLASS_BITS)).astype(np.int64) % np.diff(tasks)[size_class]
            order = np.argsort(task, kind="stable")
            ends = np.flatnonzero(np.concatenate((task[order][1:] != task[order][:-1], [True]))) + 1
            rows = [(int(task[order[start]]), keys[order[start:end]].tobytes(), ids[order[start:end]].tobytes(), b"", b"")
                    for start, end in zip([0, *ends.tolist()], ends.tolist())]
            rows.append((int(task[0]), b"", b"", a.tobytes(), b.tobytes()))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["task", "keys", "ids", "a", "b"]), preserve_index=False)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        parts = {c: np.frombuffer(b"".join(rows[c]), "<u8" if c == "keys" else "<i8") for c in ("keys", "ids", "a", "b")}
        a, b, _ = linked_to_first(parts["keys"], parts["ids"])
        a, b = forest(np.concatenate([a, parts["a"]]), np.concatenate([b, parts["b"]]))
        return pd.DataFrame({"a": a, "b": b})

    dealt_out = docs.mapInArrow(dealt, "task long, keys binary, ids binary, a binary, b binary")
    return dealt_out.groupBy("task").applyInPandas(linked, "a long, b long")


class Node(NamedTuple):
    """Sets from `start` to `end` of a group; counts: most shingles of one set in each bucket."""

    start: int
    end: int
    counts: np.ndarray
    smallest: int
    largest: int
    children: tuple[Node, ...]


def signature_tree(counts: np.ndarray, sizes: np.ndarray, start: int, end: int) -> Node:
    middle = (start + end) // 2
    children = () if end - start <= LEAF else (signature_tree(counts, sizes, start, middle),
                                              signature_tree(counts, sizes, middle, end))
    most = np.maximum(children[0].counts, children[1].counts) if children else counts[start:end].max(0)
    return Node(start, end, most, int(sizes[start:end].min()), int(sizes[start:end].max()), children)


def least_overlap(size: int, other: int, percent: int) -> int:
    """Fewest common shingles of linked sets of these sizes."""
    return -(-percent * (size + other) // (100 + percent))


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set that links connect it with."""
    sizes = np.array([len(s) for s in sets])
    # sets with the same low hashes are next to each other
    order = sorted(range(len(sets)), key=lambda i: (sets[i][0], sizes[i]))
    sets, sizes = [sets[i] for i in order], sizes[order]
    counts = np.stack([np.bincount((s % np.uint64(SIGNATURE)).astype(np.int64), minlength=SIGNATURE) for s in sets])
    group = np.arange(len(sets))

    def compare(one: Node, two: Node) -> None:
        for i in range(one.start, one.end):
            others = np.arange(max(two.start, i + 1) if one is two else two.start, two.end)
            others = others[group[others] != group[i]]
            if not len(others):
                continue
            need = -(-percent * (sizes[others] + sizes[i]) // (100 + percent))
            others = others[np.minimum(counts[others], counts[i]).sum(1) >= need]
            for j in others.tolist():
                if group[i] == group[j]:
                    continue
                at = np.minimum(np.searchsorted(sets[i], sets[j]), sizes[i] - 1)
                if int((sets[i][at] == sets[j]).sum()) >= least_overlap(int(sizes[i]), int(sizes[j]), percent):
                    group[group == group[j]] = group[i]

    root = signature_tree(counts, sizes, 0, len(sets))
    pairs = [(root, root)]
    while pairs:
        one, two = pairs.pop()
        together = group[one.start]
        if (group[one.start:one.end] == together).all() and (group[two.start:two.end] == together).all():
            continue
        if 100 * min(one.largest, two.largest) < percent * max(one.smallest, two.smallest):
            continue
        if one is not two and (np.minimum(one.counts, two.counts).sum()
                               < least_overlap(one.smallest, two.smallest, percent)):
            continue
        if one is two and one.children:
            pairs += [one.children, *((child, child) for child in one.children)]
        elif one.children or two.children:
            wide, other = (one, two) if one.end - one.start >= two.end - two.start else (two, one)
            pairs += [(child, other) for child in wide.children]
        else:
            compare(one, two)
    places = np.array(order)
    first = {}
    for name, place in sorted(zip(group.tolist(), order), key=lambda x: x[1]):
        first.setdefault(name, place)
    out = np.empty(len(sets), int)
    out[places] = [first[name] for name in group.tolist()]
    return out


def verified_links(docs: DataFrame, chosen: DataFrame, n: int, percent: int) -> DataFrame:
    """(a, b): links that connect all similar documents within each group of `chosen` (doc_id, n_shingles, cluster)."""
    # linked sets are in the same or the next class of sizes, so a large group is cut into two classes at a time
    width = math.log(100 / percent) * 1.001 + 0.001
    size_class = F.floor(F.log("n_shingles") / width)
    blocks = F.ceil(F.greatest(F.count("*") / DOCS_PER_BLOCK, F.sum("n_shingles") / SHINGLES_PER_BLOCK)).cast("int")
    large = chosen.groupBy("cluster").agg((blocks > 1).alias("large"))
    parts = F.when(F.col("large"), F.array(size_class, size_class + 1)).otherwise(F.array(F.lit(0).cast("long")))
    chosen = (chosen.join(large, "cluster").withColumn("part", F.explode(parts))
              .select("doc_id", "n_shingles", F.xxhash64("cluster", "part").alias("cluster")))
    sizes = chosen.groupBy("cluster").agg(blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # what is still large is compared block by block; each document goes with every block
    placed = materialize(
        chosen.join(sizes, "cluster").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .filter("blocks = 1 or own <> other")
        .select("doc_id", "n_shingles", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("pair")))
    total = placed.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * total // SHINGLES_PER_TASK)

    # texts that no group needs are left behind before the shuffle
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("slot")
    needed = np.zeros(SLOTS, bool)
    needed[placed.select(slot).distinct().toPandas()["slot"].to_numpy(int)] = True

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(needed[batch["slot"].to_numpy()])).select(["doc_id", "text"])

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        out = [(np.array([], int), np.array([], int))]
        for _, group in rows.sort_values("doc_id").groupby("pair"):
            ids = group["doc_id"].to_numpy()
            first = ids[similar_groups(list(shingle_sets(pa.array(group["text"], pa.large_string()), n)), percent)]
            out.append((ids[ids != first], first[ids != first]))
        return pd.DataFrame({"a": np.concatenate([a for a, _ in out]), "b": np.concatenate([b for _, b in out])})

    # texts take less room in a shuffle than the hashes of their shingles
    return (docs.select("doc_id", "text", slot).mapInArrow(compared, "doc_id long, text string")
            .join(placed.drop("n_shingles"), "doc_id")
            .withColumn("task", F.pmod("pair", F.lit(tasks))).groupBy("task").applyInPandas(linked, "a long, b long"))


def jaccard_classes(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of `docs`.

    Two documents are linked when they have at least `percent` of their n-word
    shingles in common; component_id is the smallest doc_id that links lead to, the
    document's own included. Documents without words are linked with nothing.
    Rows with the same doc_id count as one document; a null doc_id gets a null
    component. Columns other than doc_id and text are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = [(len(s), int(mixed(s).sum(dtype=np.uint64).astype(np.int64))) for s in shingle_sets(batch["text"], n)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in zip(*sets))],
                                             ["doc_id", "n_shingles", "content"])

    found = materialize(docs.mapInArrow(described, "doc_id long, n_shingles long, content long"))
    sizes = {size: times for size, times in found.filter("n_shingles > 0").groupBy("n_shingles").count().collect()}
    named = docs.filter("doc_id is not null")
    clusters = components(candidate_links(named, n, percent, sizes, common_shingles(named, n)))
    # of documents with the same set, one is compared for all
    members = (found.join(clusters.withColumnRenamed("id", "doc_id"), "doc_id")
               .withColumnRenamed("component", "cluster"))
    alike = members.groupBy("cluster", "n_shingles", "content").agg(F.min("doc_id").alias("first"))
    copies = members.join(alike, ["cluster", "n_shingles", "content"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    several = alike.groupBy("cluster").agg(F.count("*").alias("n")).filter("n > 1").select("cluster")
    chosen = materialize(alike.join(several, "cluster", "left_semi").select(F.col("first").alias("doc_id"), "n_shingles", "cluster"))
    links = verified_links(named, chosen, n, percent)
    classes = components(links.union(copies)).withColumnRenamed("id", "doc_id")
    return (found.join(classes, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_first(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row of each class of `docs`, that with the smallest doc_id, with all columns.

    Rows with the same doc_id count as one document, of which one row stays. Rows
    without a doc_id are documents of their own and come after all others.
    """
    own = F.col("doc_id").cast("long")
    largest, unnamed = docs.agg(F.max(own), F.count(F.when(own.isNull(), 1))).first()
    named = docs.withColumn("own_id", own)
    if unnamed:
        named = materialize(docs.withColumn("own_id", F.coalesce(
            own, F.monotonically_increasing_id() + F.lit(max(largest or 0, 0) + 1))))
    classes = jaccard_classes(named.select(F.col("own_id").alias("doc_id"), "text"), n, percent)
    later = classes.filter("component_id < doc_id").select(F.col("doc_id").alias("own_id")).distinct()
    firsts = named.join(later, "own_id", "left_anti")
    repeated = materialize(named.groupBy("own_id").count().filter("count > 1").select("own_id"))
    if repeated.isEmpty():
        return firsts.select(docs.columns)
    # only texts of repeated rows are shuffled
    return (firsts.join(repeated, "own_id", "left_anti").select(docs.columns)
            .unionByName(firsts.join(repeated, "own_id", "left_semi").dropDuplicates(["own_id"]).select(docs.columns)))

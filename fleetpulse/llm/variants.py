"""Spelling variants: words that are one inserted, deleted or replaced character apart.

One difference leaves one half of a word untouched. So words are dealt to tasks by
their halves, and meet the words that could be near. There, a full-text index of the
delimited words is searched from the untouched half outwards: that half must match
exactly, the other with one difference. The index gives the words that hold a string
as one interval of suffix ranks; each further character narrows it. Right halves are
searched in an index of the words, left halves in one of the reversed words: the two
directions of a bidirectional index, each built where it is needed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import materialize

#: Words in an index on average; halves that more words share are dealt on.
WORDS_PER_INDEX = 20_000
#: Words searched together: bounds the memory of a task.
QUERIES = 5_000
LETTERS = "[a-zA-Z\u00C0-\u00FF]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


#: One character less to read.
READ = np.array([[0], [1], [0], [0]])


def sorted_suffixes(codes: np.ndarray) -> np.ndarray:
    """Where the suffixes of a text begin, in order. Delimiters (0) come first and are ordered by place."""
    n, width, ends = len(codes), 1, codes == 0
    rank = np.where(ends, np.cumsum(ends), n + codes)
    while True:
        order = np.argsort(rank, kind="stable")
        steps = np.diff(rank[order]) != 0
        if steps.all():
            return order
        rank[order] = np.append(0, np.cumsum(steps))
        rank = rank * n + np.append(rank[width:], np.zeros(min(width, n), rank.dtype))
        width *= 2


class SuffixIndex:
    """Suffix ranks of different words, each ended by a delimiter. Strings are searched from their end."""

    def __init__(self, words: list[str]):
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        # the delimiter gets code 0, letters are numbered from 1
        self.letters, codes = np.unique(text, return_inverse=True)
        self.n, self.words = np.int64(len(codes)), len(words)
        order = sorted_suffixes(codes)
        self.before = codes[order - 1]
        self.places = np.sort(self.before * self.n + np.arange(self.n))
        numbers = np.arange(len(self.letters))
        self.firsts = np.searchsorted(np.sort(codes), numbers)
        self.smaller = np.searchsorted(self.places, numbers * self.n)
        # words in the order of their ranks as whole suffixes
        self.whole = (np.cumsum(codes == 0) - (codes == 0))[order[self.before == 0]]

    def preceded(self, letter: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """How many suffixes below `rank` have `letter` before them."""
        return np.searchsorted(self.places, letter * self.n + rank) - self.smaller[letter]

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for the letters that may stand before the suffixes of each interval."""
        letters = len(self.letters)
        narrow, wide = np.flatnonzero(high - low <= letters), np.flatnonzero(high - low > letters)
        each = (high - low)[narrow]
        ranks = np.repeat(low[narrow] - np.cumsum(each) + each, each) + np.arange(each.sum())
        pairs = np.concatenate([np.unique(np.repeat(narrow, each) * letters + self.before[ranks]),
                                (wide[:, None] * letters + np.arange(letters)).ravel()])
        return pairs // letters, pairs % letters

    def longer(self, letter: np.ndarray, states: np.ndarray) -> np.ndarray:
        """The states with `letter` put before what they have read, as far as any word has that."""
        real = letter > 0
        letter, (query, left, low, high) = letter[real], states[:, real]
        low, high = (self.firsts[letter] + self.preceded(letter, rank) for rank in (low, high))
        return np.stack([query, left, low, high])[:, low < high]

    def near(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) for words that end in a query's last `exact` characters, with one difference before them."""
        sizes = np.fromiter(map(len, queries), np.int64, len(queries))
        text = np.array(queries).view(np.uint32).reshape(len(queries), -1)
        codes = np.minimum(np.searchsorted(self.letters, text), len(self.letters) - 1)
        codes[self.letters[codes] != text] = -1
        # states: query, its characters left to read, and the interval of suffixes that start with what was read
        clean = np.stack([np.arange(len(queries)), sizes, 0 * sizes, 0 * sizes + self.words])
        changed, found = clean[:, :0], []
        while clean.size or changed.size:
            query, left, low, high = changed[:, changed[1] == 0]
            first, end = self.preceded(0 * low, low), self.preceded(0 * high, high)
            found.append((query * self.words + self.whole[np.minimum(first, self.words - 1)])[first < end])
            changed = changed[:, changed[1] > 0]
            changed = self.longer(codes[changed[0], changed[1] - 1], changed - READ)

            free = clean[:, clean[1] <= (sizes - exact)[clean[0]]]
            clean = clean[:, clean[1] > 0]
            clean = self.longer(codes[clean[0], clean[1] - 1], clean - READ)
            at, letter = self.choices(free[2], free[3])
            inserted = self.longer(letter, free[:, at])
            other = (free[1, at] > 0) & (letter != codes[free[0, at], free[1, at] - 1])
            replaced = self.longer(letter[other], free[:, at[other]] - READ)
            changed = np.concatenate([changed, inserted, replaced, free[:, free[1] > 0] - READ], axis=1)
        pairs = np.unique(np.concatenate(found))
        return pairs // self.words, pairs % self.words


def search_group(group: pd.DataFrame) -> pd.DataFrame:
    """Near words of the group's searched words: how many, and the most frequent one."""
    left = bool(group["reverse"].iloc[0])
    known, asked = group[~group["searched"]], group[group["searched"]]
    results = pd.DataFrame({"word": pd.Series(dtype=str), "n_near": pd.Series(dtype="int64"),
                            "form_n": pd.Series(dtype="int64"), "form": pd.Series(dtype=str)})
    if known.empty or asked.empty:
        return results
    # ties go to the smallest word, and the index keeps their order
    known = known.sort_values(["n", "word"], ascending=[False, True])
    turn = slice(None, None, -1 if left else 1)
    words = known["word"].tolist()
    index = SuffixIndex([word[turn] for word in words])
    parts = [results]
    for start in range(0, len(asked), QUERIES):
        part = asked.iloc[start: start + QUERIES]
        queries, exact = part["word"].tolist(), part["exact"].to_numpy()
        query, word = index.near([text[turn] for text in queries], exact)
        # an index holds halves of several lengths
        same = exact[query] == known["exact"].to_numpy()[word]
        query, word = query[same], word[same]
        if left:  # those that share the right half too were found by it
            new = np.fromiter((not queries[q].endswith(words[w][len(words[w]) // 2:]) for q, w in zip(query, word)), bool, len(query))
            query, word = query[new], word[new]
        each, firsts, counts = np.unique(query, return_index=True, return_counts=True)
        best = known.iloc[word[firsts]]
        parts.append(pd.DataFrame({"word": part["word"].to_numpy()[each], "n_near": counts,
                                   "form_n": best["n"].to_numpy(), "form": best["word"].to_numpy()}))
    return pd.concat(parts)


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, form_n and form of every word with a near one; form is the most frequent of them.

    `words` has different words of two characters or more, and their counts n.
    """
    indexes = words.count() // WORDS_PER_INDEX + 1
    length = F.length("word")

    def halves(size, reverse: bool):
        """Length of the half that a word of `size` characters keeps on a side."""
        return F.floor(size / 2) if reverse else F.ceil(size / 2)

    def sent(reverse: bool, searched: bool):
        """The halves by which a word is indexed, or those by which its near words are."""
        sizes = [length - 1, length, length + 1] if searched else [length]
        return F.transform(F.array_distinct(F.array(*(halves(size, reverse) for size in sizes))), lambda exact: F.struct(
            F.lit(reverse).alias("reverse"), F.lit(searched).alias("searched"), exact.cast("int").alias("exact"),
            (F.left("word", exact) if reverse else F.right("word", exact)).alias("half")))

    rows = words.select("word", "n", F.inline(F.concat(*(sent(r, s) for r in (False, True) for s in (False, True)))))
    # a half that many words share is dealt into parts, and each part meets each; there are few such halves
    crowded = (rows.groupBy("reverse", "half").count().filter(F.col("count") > WORDS_PER_INDEX)
               .select("reverse", "half", F.ceil(F.col("count") / WORDS_PER_INDEX).alias("parts")))
    rows = (rows.join(F.broadcast(crowded), ["reverse", "half"], "left")
            .withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("own", F.pmod(F.xxhash64("word"), F.col("parts")))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("index", F.pmod(F.xxhash64("half"), F.lit(indexes)))
            .withColumn("cell", F.when(F.col("searched"), F.struct(F.col("own").alias("a"), F.col("other").alias("b")))
                        .otherwise(F.struct(F.col("other").alias("a"), F.col("own").alias("b")))))
    found = rows.groupBy("reverse", "index", "cell").applyInPandas(search_group, "word string, n_near long, form_n long, form string")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
            .select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form"))


def words_of(docs: DataFrame) -> DataFrame:
    """doc_id and word for every run of letters in `docs` (doc_id, text), with A to Z in lower case. A null text has none."""
    text = F.translate("text", CAPITALS, CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), 0)).alias("word"))


def group_variants(words: DataFrame, least_chars: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of every different word.

    `words` has a column word with one row per occurrence; others are ignored, and so are
    nulls and words that are too short or too rare. n counts occurrences, n_near near
    words. form is the most frequent near word (of equals the first in code-point order)
    if it is at least `times` as frequent, and root the word that forms lead to in the
    end; a word without a form is its own root. An empty table gives no rows.
    """
    counted = materialize(words.groupBy("word").agg(F.count("word").alias("n"))
                          .filter((F.length("word") >= max(least_chars, 2)) & (F.col("n") >= least_count)))
    plain = F.col("form_n") >= times * F.col("n")
    found = materialize(counted.join(near_words(counted), "word", "left").select(
        "word", F.when(plain, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(plain, F.col("form_n")).alias("form_n")))
    # each round doubles the way followed; forms get more frequent, so ways are short and end
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = followed.select("word", "root")
        if followed.filter("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Operators that need the whole corpus, on small tables made up for the tests, against plain Python."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpulse.llm import alignment, mixing, variants

TEXTS = ["A kettle sings, a kettle sings.", "Grüße aus Łódź \U0001F600 naïve", None, "", " ", "two  spaces ", "x\ty\nz",
         "a▁b is spelled otherwise", "<|endoftext|> is text here", "<s> too </s>", "same same same", "same same same",
         "pneumonoultramicroscopic " * 400, "\x00zero", " odd spaces"]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty, repeated and long texts; one column named like a result."""
    rows = [(i % 13, text, None if i % 4 == 0 else f"s{i % 3}", 7) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(3)


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    return bpe, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum(list(map(len, pieces))).tolist()
    return list(zip([0] + ends, ends))


def overlaps(text, tokenizers):
    """Ids of both sides, and all pairs of tokens whose byte ranges overlap, by trying each with each."""
    a, b = tokenizers[0].encode(" " + text, add_special_tokens=False).ids, tokenizers[1].encode(text)
    sides = alignment.sides(None)
    one, other = ([side.bytes_of[i] for i in ids] for side, ids in zip(sides, (a, b)))
    if not text or {b"".join(one), b"".join(other)} != {(" " + text).encode()}:
        return [], [], []
    return a, b, [(i, j) for i, (s, e) in enumerate(spans(one)) for j, (t, u) in enumerate(spans(other)) if s < u and t < e]


def test_tokenizers_agree_as_all_pairs_say(docs, tokenizers):
    texts = [(row.doc_id, row.text) for row in docs.collect()]
    expected = [(doc_id, *overlaps((text or "")[:2000], tokenizers)) for doc_id, text in texts]
    count = Counter((a[i], b[j]) for _, a, b, links in expected for i, j in links)
    best = defaultdict(int)
    for (a, b), n in count.items():
        best[b] = max(best[b], n)
    rows = alignment.agreement(docs.withColumn("text", F.substring("text", 1, 2000))).collect()
    assert sorted(r[:5][:3] + (r.n_links, r.n_best, r.count_sum) for r in rows) == sorted(
        (doc_id, len(a), len(b), len(links), sum(count[a[i], b[j]] == best[b[j]] for i, j in links),
         sum(count[a[i], b[j]] for i, j in links)) for doc_id, a, b, links in expected)


def test_groups_of_both_sides_spell_the_same(docs):
    one, other = (side.bytes_of for side in alignment.sides(None))
    digests = sorted((r.doc_id, r.n_groups) for r in alignment.agreement(docs).collect())
    rows = alignment.align(docs).collect()
    assert digests == sorted((r.doc_id, len(r.groups)) for r in rows)
    for row in rows:
        a, b = list(row.a_ids), list(row.b_ids)
        for group in row.groups:
            assert b"".join(one[a[:group.a]]) == b"".join(other[b[:group.b]]) != b""
            a, b = a[group.a:], b[group.b:]
        assert a == b == []


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(0, 1 << 31), max_size=50))
def test_packed_numbers_come_back(numbers):
    numbers = np.cumsum(np.array(numbers, np.int64) % 100_000)
    assert alignment.unpacked(alignment.packed(numbers), len(numbers)).tolist() == numbers.tolist()


def apart(one: str, other: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced character."""
    short, long = sorted((one, other), key=len)
    cuts = [long[:i] + long[i + 1:] for i in range(len(long))]
    if len(short) == len(long):
        return one != other and any(cut == short[:i] + short[i + 1:] for i, cut in enumerate(cuts))
    return short in cuts


@settings(deadline=None, max_examples=80)
@given(st.sets(st.text("abé", min_size=2, max_size=7), min_size=1, max_size=40), st.integers(1, 6))
def test_index_finds_every_word_with_one_difference(words, exact):
    words = sorted(words)
    index = variants.SuffixIndex(words)
    queries = [word for word in words + ["zzab", "ab" * 6] if len(word) >= exact]
    if queries:
        found = set(zip(*map(np.ndarray.tolist, index.near(queries, np.full(len(queries), exact)))))
        assert found == {(q, w) for q, query in enumerate(queries) for w, word in enumerate(words)
                         if word.endswith(query[-exact:]) and apart(query[:-exact], word[:-exact])}


@pytest.mark.parametrize("per_index", [20_000, 7])
def test_variants_match_all_pairs(spark, monkeypatch, per_index):
    """A small index size deals crowded halves out over several parts."""
    monkeypatch.setattr(variants, "WORDS_PER_INDEX", per_index)
    rng = np.random.default_rng(4)
    counts = {"".join(rng.choice(list("abñ"), rng.integers(2, 6))): int(rng.choice([1, 2, 5, 30, 200])) for _ in range(90)}
    counts |= {"kitchen": 40, "kitchn": 6, "kitchan": 6, "kitchin": 1}
    words = spark.createDataFrame(list(counts.items()) + [(None, 3)], "word string, n int")
    repeated = words.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("form"))
    known = {word: n for word, n in counts.items() if n >= 2 and len(word) >= 3}
    near = {word: [other for other in known if apart(word, other)] for word in known}
    form = {}
    for word, n in known.items():
        best = min(near[word], key=lambda other: (-known[other], other), default=None)
        form[word] = best if best and known[best] >= 5 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    found = variants.group_variants(repeated, least_chars=3, least_count=2).collect()
    assert {tuple(row) for row in found} == {
        (word, form[word], root(word), n, len(near[word]), known.get(form[word])) for word, n in known.items()}


def test_words_are_runs_of_letters(docs):
    found = Counter(row.word for row in variants.words_of(docs).collect())
    assert found["same"] == 6 and found["grüße"] == 1 and found["a"] == 3 and found["pneumonoultramicroscopic"] == 400


@pytest.mark.parametrize("text, words", [(None, 0), ("", 0), (" \t\n", 0), (" one\x0btwo still\r\n", 2), ("a\x00b c", 2)])
def test_words_are_counted(spark, text, words):
    row = spark.createDataFrame([(text,)], "text string").select(mixing.word_count(F.col("text"))).first()
    assert row[0] == words


def test_each_source_comes_near_its_target(spark):
    rng = np.random.default_rng(3)
    rows = [(i, ["b", "a", None, "c"][min(int(i % 7), 3)], int(rng.integers(0, 300)), True) for i in range(4000)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, source string, size long, target boolean")
    taken = mixing.copies(docs, F.col("size"), [5, 2, 1])
    found = taken.select("row.*", "copies", taken["target"].alias("aim"), "source_size").toPandas()
    assert len(found) == len(rows) + 5 and found["copies"].between(0, 2).all()
    by_source = found.groupby("source", dropna=False)
    sizes, aims = by_source["size"].sum(), by_source["aim"].first()
    # by plain sharing out: what a source can't take goes to the others, again and again
    weights, left, expected = {"a": 5, "b": 2, "c": 1, None: 5}, 1.5 * sizes.sum(), {}
    size_of = {name if isinstance(name, str) else None: size for name, size in sizes.items()}
    while True:
        share = left / sum(weight for name, weight in weights.items() if name not in expected)
        full = [name for name in weights if name not in expected and share * weights[name] > 2 * size_of[name]]
        if not full:
            break
        for name in full:
            expected[name] = 2 * size_of[name]
            left -= expected[name]
    expected |= {name: share * weight for name, weight in weights.items() if name not in expected}
    assert {name if isinstance(name, str) else None: aim for name, aim in aims.items()} == pytest.approx(expected)
    words = (found["size"] * found["copies"]).groupby(found["source"].fillna("")).sum()
    assert all(abs(words[name or ""] - aim) <= 300 for name, aim in expected.items())
    again = mixing.copies(docs.repartition(5), F.col("size"), [5, 2, 1])
    assert again.exceptAll(taken).isEmpty()


def test_mixed_rows_keep_their_columns(docs):
    mixed = mixing.mix(docs, [1])
    assert mixed.columns == docs.columns
    assert 0 < mixed.count() <= 2 * docs.count()
    assert mixed.exceptAll(docs.unionAll(docs)).isEmpty()


def test_empty_tables_give_no_rows(docs):
    none = docs.filter("doc_id < 0")
    assert alignment.agreement(none).isEmpty() and alignment.align(none).isEmpty()
    assert variants.group_variants(variants.words_of(none)).isEmpty()
    assert mixing.mix(none, [1]).isEmpty()

"""Operators on small tables made up for the tests, against plain Python."""

import os
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm import chat, fertility, jaccard, language, maxent, ordinal, packing, pages, pieces, search, tokens

DOCS = "doc_id long, text string, lang string, kept boolean, n_words int"
WORDS = "the quick brown fox jumps over a lazy dog and runs far away from home while rain falls".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty, spaces alone, odd characters, a long text, copies and near copies; columns named like results."""
    base = sentence(1, 200)
    texts = [base, base, base + " end", sentence(2, 200), None, "", " \n\t", "▁ café \U0001F600  <|endoftext|> \\ x",
             sentence(3, 5000), "one", "one", "A b c", "a B c", "same " * 80]
    rows = [(i, text, None if i % 3 else "en", True, 5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_base_measures_match_plain_counts(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in fertility.quality_rules(docs).collect():
        words = texts[row.doc_id].encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(again))
        assert row.word_chars == sum(len(w.decode()) for w in words)
        assert row.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert fertility.keep_good(docs).columns == docs.columns


def test_new_words_are_encoded_together(monkeypatch):
    known, alone = tokens._byte_bpe(None), []
    known.clear()
    encode = known.encode
    monkeypatch.setattr(known, "encode", lambda word: alone.append(word) or encode(word))
    # made up for the test: line ends, repeats, letters of several bytes and a word that is too long to keep
    texts = ["start of it\n\n and more\tof it", "caf\u00e9 \U0001F600 it's 12,5 " + "x" * 60, None, " two  spaces ", ""]
    ids, starts = tokens.byte_bpe_ids(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [
        tokens.byte_bpe(None).encode_ordinary(text or "") for text in texts]
    alone.clear()
    known.clear()
    tokens.byte_bpe_ids(pa.array(["start of it\n\n and more\tof it"]))
    assert alone == ["start"]


def test_packed_pieces_hold_every_id_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.pack(docs, keep_ids=True).toPandas()
    for row in docs.collect():
        own = found[found.doc_id == row.doc_id].sort_values("start")
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert np.concatenate(own.ids.tolist()).tolist() == ids
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
        assert all(zlib.crc32(np.array(part, "<u4").tobytes()) == crc for part, crc in zip(own.ids, own.ids_crc32))
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= packing.CAPACITY


def test_sequences_hold_the_ids_of_their_pieces(docs):
    packed = packing.sequences(docs).cache()
    placed = {(r.doc_id, r.start): r for r in packing.pack(docs, keep_ids=True).collect()}
    rows = packed.collect()
    assert sum(len(r.pieces) for r in rows) == len(placed)
    for row in rows:
        assert row.ids == [i for piece in row.pieces for i in placed[piece.doc_id, piece.start].ids]
    assert {(r.doc_id, r.start): r.ids_crc32 for r in packing.contents(packed).collect()} == {k: r.ids_crc32 for k, r in placed.items()}


@given(st.integers(1, 5000))
def test_cuts_cover_a_document(length):
    at = 0
    for start, size, per_sequence in packing.cut(length):
        assert start == at and size > 0 and packing.CAPACITY * (1 - packing.SLACK) - per_sequence <= size * per_sequence <= packing.CAPACITY
        at += size
    assert at == length


@pytest.mark.parametrize("n, percent", [(4, 85), (2, 60)])
def test_similarity_classes_match_all_pairs(spark, docs, n, percent):
    base = sentence(9, 60).split()
    near = [(100 + i, " ".join(base[:i] + ["new"] + base[i + 1:]), None, None, None) for i in range(0, 60, 4)]
    table = docs.union(spark.createDataFrame(near, DOCS))
    sets = {}
    for row in table.collect():
        words = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()
    parent = {i: i for i in sets}
    for a, b in sorted(combinations(sorted(sets), 2)):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((parent[a], parent[b]))
            parent = {i: low if p == high else p for i, p in parent.items()}
    found = jaccard.jaccard_classes(table, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), parent[i]) for i in sets}


@settings(deadline=None, max_examples=60)
@given(st.integers(1, 400), st.integers(0, 1 << 30), st.sampled_from([60, 80, 85, 95]))
def test_linked_sets_share_a_key(size, seed, percent):
    rng = np.random.default_rng(seed)
    one = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
    other = np.unique(np.append(one[int(len(one) * (100 - percent) / 100 * rng.random()):], rng.integers(0, 1 << 63, 1).astype(np.uint64)))
    common = np.sort(rng.choice(one, len(one) // 2, replace=False))
    both = len(np.intersect1d(one, other))
    if 100 * both >= percent * (len(one) + len(other) - both):
        classes = jaccard.SizeClasses(percent)
        assert np.intersect1d(jaccard.segment_keys(one, classes, common), jaccard.segment_keys(other, classes, common)).size


def test_texts_that_share_few_shingles_rarely_share_a_key():
    rng = np.random.default_rng(1)
    # each passage of 10 shingles is in 6 of 600 sets of 300
    passages = rng.integers(0, 1 << 64, (600, 10), np.uint64)
    places = rng.permutation(np.repeat(np.arange(600), 6)).reshape(600, 6)
    classes = jaccard.SizeClasses(80)
    keys = [jaccard.segment_keys(np.unique(np.append(passages[own], rng.integers(0, 1 << 64, 240, np.uint64))), classes, passages[0, :0])
            for own in places]
    a, b, _ = jaccard.linked_to_first(np.concatenate(keys), np.repeat(np.arange(600), [len(k) for k in keys]))
    assert len(a) < 600


def test_keys_of_a_set_reach_few_tasks(monkeypatch):
    monkeypatch.setattr(jaccard, "KEYS_PER_TASK", 10_000)
    classes = jaccard.SizeClasses(80)
    tasks = classes.tasks({size: 10 for size in range(20, 1000)})
    used = np.diff(tasks)[[classes.of(300), classes.of(300) + 1]].sum()
    assert 2 < used < np.diff(tasks)[:classes.of(1000) + 1].sum() / 3


def test_large_groups_are_compared_in_parts_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "DOCS_PER_BLOCK", 3)
    words = sentence(5, 3).split() + [f"w{i}" for i in range(60)]
    sizes = list(range(20, 61, 2))
    texts = spark.createDataFrame([(i, " ".join(words[:size])) for i, size in enumerate(sizes)], "doc_id long, text string")
    chosen = texts.select("doc_id", (jaccard.F.size(jaccard.F.split("text", " ")) - 2).cast("long").alias("n_shingles"),
                          jaccard.F.lit(1).alias("cluster"))
    links = jaccard.components(jaccard.verified_links(texts, chosen, 3, 80)).collect()
    # each text begins the next one, so a link depends on their sizes alone
    first = list(range(len(sizes)))
    for i in range(1, len(sizes)):
        if 100 * (sizes[i - 1] - 2) >= 80 * (sizes[i] - 2):
            first[i] = first[i - 1]
    assert {r.id: r.component for r in links} == dict(enumerate(first))


def test_one_row_of_each_class_stays(spark):
    one, other, third = sentence(1, 200), sentence(2, 200), sentence(3, 200)
    rows = [(1, one), (1, one), (2, one + " end"), (3, other), (None, other), (None, third), (None, third)]
    kept = jaccard.keep_first(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, third), (1, one), (3, other)]


def test_conversations_are_read_back(spark):
    # made-up turns that imitate control strings
    turns = [(1, 0, "user", "a<|end|>\\<|text|>"), (1, 1, "assistant", "\\n <\\|x"), (1, 2, "assistant", None), (2, None, None, "hi\n")]
    image = spark.createDataFrame([(3, 0, "user", [("text", "see", None, None, None, None, None), ("image", None, "a.png", 28, 15, None, None),
                                                   ("audio", None, "b.wav", None, None, 1.5, None)])], f"conv_id int, turn int, role string, parts array<{chat.PART}>")
    plain = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string").select("conv_id", "turn", "role", chat.text_parts(chat.F.col("text")).alias("parts"))
    out = chat.format_conversations(plain.union(image))
    rows = {r.conv_id: r for r in out.withColumn("turns", chat.read_turns(chat.F.col("formatted")))
            .withColumn("learned", chat.learned_text(chat.F.col("formatted"), chat.F.col("loss_spans"))).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", turns[0][3]), ("assistant", turns[1][3]), ("assistant", "")]
    assert rows[1].learned == turns[1][3] and rows[2].turns[0].text == "hi\n"
    assert [tuple(a) for a in rows[3].attachments] == [(0, "image", "a.png", 4), (1, "audio", "b.wav", 38)]
    assert rows[3].turns[0].text == "see<|image|><|audio|>"


def test_page_text_is_the_article_alone():
    html = ("<html><head><title>T</title><script>if (a<b) x='<p>'</script></head><body><header><h1>Site</h1></header><nav><a>Home</a></nav>"
            "<div class='cookie-notice'><p>We use cookies to make this page a better one for all of you</div>"
            "<div class=text><h1>Head &amp; line</h1><p>A long paragraph with   many\nwords in it, as articles have them.<p>Short.</div>"
            "<div id=comments><p>I liked this article so much that I read it twice and more</div><footer>&copy; me</footer>")
    assert pages.main_text(html) == "Head & line\nA long paragraph with many words in it, as articles have them.\nShort."
    assert pages.main_text(None) == pages.main_text("") == ""


LONG = "A long paragraph with many words in it, as the texts of most pages have them, and some more."


@pytest.mark.parametrize("body, expected", [
    (f"<div><h2>Title</h2><p>Intro</p><section><p>{LONG}<p>{LONG}<p>{LONG}</section></div>", ["Title", "Intro"] + [LONG] * 3),
    (f"<div><p>Intro</p><ul><li>{LONG}<li>{LONG}<li>{LONG}</ul></div>", ["Intro"] + [LONG] * 3),
    (f"<div><section><h1>Title</h1><p>{LONG * 9}</section><section><h2>More</h2><p>{LONG}</section></div>", ["Title", LONG * 9, "More", LONG])])
def test_page_text_without_an_article_element_is_whole(body, expected):
    assert pages.main_text(f"<html><body>{body}</body></html>") == "\n".join(expected)


def test_scores_add_up_to_one_and_counts_are_exact(docs):
    rows = {r.doc_id: r for r in maxent.score(docs).collect()}
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(t for i, words in tokens.items() if zlib.crc32(str(i).encode()) % 10 for t in words)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0


def test_search_finds_what_brute_force_finds(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 8)).round(1)
    vectors[300:420] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1050, [1.0, None]), (1100, [float("nan")])]
    found = search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    whole = np.floor(256 * vectors).astype(int)
    products = whole @ whole.T
    expected = {(i, rank + 1, j, products[i, j]) for i in range(0, 700, 50)
                for rank, j in enumerate([j for j in np.lexsort((np.arange(700), -products[i])) if j != i][:5])}
    assert {tuple(r) for r in found} == expected


@pytest.mark.parametrize("size", [1e6, 1e9])
def test_large_scores_are_exact(spark, size):
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * rng.normal(size=(300, 16)) * size)
    rows = [(i, (vector / 256).tolist()) for i, vector in enumerate(vectors)]
    found = search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    whole = [[int(x) for x in vector] for vector in vectors]
    largest, expected = 2 ** 63 - 1, []
    for query in range(0, 300, 50):
        scores = [(max(-largest, min(largest, sum(a * b for a, b in zip(whole[query], other)))), -i)
                  for i, other in enumerate(whole) if i != query]
        expected += [(query, rank, -i, score) for rank, (score, i) in enumerate(sorted(scores, reverse=True)[:5], 1)]
    assert sorted(map(tuple, found)) == expected


def test_ratings_are_learned(spark, docs):
    texts = [(i, sentence(i, 60) + (" dreadful" * 2 if i % 2 else ""), None, None, None) for i in range(400)]
    table = spark.createDataFrame(texts, DOCS)
    model = ordinal.fit_ratings(table.filter("doc_id < 300"), table.selectExpr("doc_id", "cast(2 - 2 * (doc_id % 2) as int) grade"), 3)
    kept = {r.doc_id: r.kept for r in ordinal.grade(table, model).collect() if r.doc_id >= 300}
    assert np.mean([kept[i] == (i % 2 == 0) for i in kept]) > 0.95
    assert ordinal.grade(docs, model).count() == docs.count()


def test_rare_abuse_in_a_small_language_is_learned(spark):
    # made-up abuse: forms of one stem, each in a few texts of a language with a tenth of the texts
    endings = [a + b for a in "aeiou" for b in "nrst"]
    texts = [(i, sentence(i, 60) + (f" schurk{endings[i // 20 % 20]}" * 2 if i % 20 == 0 else ""), "de" if i % 10 == 0 else "en", None, None)
             for i in range(6000)]
    table = spark.createDataFrame(texts, DOCS)
    model = ordinal.fit_ratings(table.filter("doc_id < 4000"), table.selectExpr("doc_id", "if(doc_id % 20 = 0, 1, 2) grade"), 3)
    kept = {r.doc_id: r.kept for r in ordinal.grade(table, model).collect() if r.doc_id >= 4000}
    assert np.mean([not kept[i] for i in kept if i % 20 == 0]) > 0.95 and np.mean([kept[i] for i in kept if i % 20]) > 0.95


def best_score(word: str, scores: dict) -> float:
    best = [0.0]
    for end in range(1, len(word) + 1):
        best.append(max([best[start] + scores[word[start:end]] for start in range(end) if word[start:end] in scores] + [best[-1] + pieces.BYTE_SCORE]))
    return best[-1]


@settings(deadline=None, max_examples=80)
@given(st.text(max_size=30))
def test_pieces_restore_any_text_with_the_best_score(text):
    known = pieces.pieces(None)
    scores = {piece: score for piece, (_, _, score) in known.automaton.items()}
    ids = known.encode(" " + text)
    assert known.decode(ids) == text
    if "▁" not in text and not set(ids) & set(known.byte_ids.values()):
        own = {i: score for _, (_, i, score) in known.automaton.items()}
        assert sum(own[i] for i in ids) == pytest.approx(best_score((" " + text).replace(" ", "▁"), scores))


def test_texts_are_restored(docs):
    assert all(r.restored for r in pieces.encode(docs).collect())


def test_languages_follow_the_text(spark):
    texts = {"en": "the house is in the street and the dog was there", "de": "das haus ist in der strasse und der hund war dort"}
    model = language.fit_texts(spark.createDataFrame([(i, texts[lang] * 5, lang, None, None) for i, lang in enumerate(["en", "de"] * 10)], DOCS))
    rows = [(i, f"https://a.example.{'de' if i % 2 else 'org'}/x", f"<html lang=en><p>{texts['de' if i % 2 else 'en'] * 3}") for i in range(40)] + [(99, None, None)]
    found = {r.page_id: r.lang for r in language.identify(spark.createDataFrame(rows, "page_id long, url string, html string"), model).collect()}
    assert len(found) == 41 and all(found[i] == ("de" if i % 2 else "en") for i in range(40))


def test_a_rare_language_is_in_the_model(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_ROWS", 20)
    rows = [(i, sentence(i, 9), "da" if i == 700 else "en", None, None) for i in range(2000)]
    assert language.fit_texts(spark.createDataFrame(rows, DOCS)).languages == ["da", "en"]


@pytest.mark.parametrize("operator", [
    fertility.quality_rules, packing.pack, jaccard.jaccard_classes, maxent.score, pieces.encode])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
def test_a_forest_connects_what_the_links_connect(links):
    first = {i: i for link in links for i in link}
    for a, b in links:
        low, high = sorted((first[a], first[b]))
        first = {i: low if p == high else p for i, p in first.items()}
    ends = np.array(links, int).reshape(-1, 2)
    a, b = jaccard.forest(ends[:, 0], ends[:, 1])
    assert dict(zip(a.tolist(), b.tolist())) == {i: p for i, p in first.items() if i != p}


def test_texts_unlike_others_of_their_language_are_rejected(spark):
    many = [one + " " + other for one in WORDS for other in ("table", "green", "seven", "river", "cloud", "paper", "north")]
    many += ["small window", "open letter", "music school", "winter garden", "simple question", "summer evening"] * 20

    def varied(seed):
        return " ".join(np.random.default_rng(seed).choice(many, 100))

    # made-up debris: every third word is a code that takes many tokens
    debris = [" ".join(w if i % 3 else f"x{i * 7919 % 1000}q" for i, w in enumerate(varied(1000 + k).split())) for k in range(5)]
    rows = [(i, varied(i), "en", i) for i in range(300)] + [(300 + i, text, "en", i) for i, text in enumerate(debris)]
    rows += [(None, debris[0], "it", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, measures int").repartition(4)
    found = fertility.quality_rules(table).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert not any(by_id[i].base_failed or by_id[i].kept for i in range(300, 305))
    assert by_id[None].kept  # too few texts of its language to tell what is usual
    assert sum(by_id[i].kept for i in range(300)) >= 0.97 * sum(not by_id[i].base_failed for i in range(300)) > 0
    kept = fertility.keep_good(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted(r.doc_id or -1 for r in found if r.kept)


def test_parts_together_form_no_control_string(spark):
    # made-up turn whose parts would end it if they were joined as they are
    parts = [("text", text, None, None, None, None, None) for text in ("a<", "", "|end|>b", "<|text", "|>")]
    made = chat.format_conversations(spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id int, turn int, role string, parts array<{chat.PART}>"))
    row = made.select(chat.read_turns(made.formatted).alias("turns"), chat.learned_text(made.formatted, made.loss_spans).alias("learned")).first()
    assert [(t.role, t.text) for t in row.turns] == [("assistant", "a<|end|>b<|text|>")]
    assert row.learned == "a<|end|>b<|text|>"


@pytest.mark.parametrize("html", ["<" * 100_000, "<!--" * 20_000, "<html " * 20_000, "<script>" * 20_000, "<b>" * 20_000 + "</i>" * 20_000])
def test_broken_markup_takes_time_in_proportion(html):
    start = time.process_time()
    language.UNSEEN.sub(" ", html)
    language.DECLARED.search(html)
    parser = pages.PageParser()
    if "<b>" in html:
        parser.feed(html)
        parser.close()
    assert time.process_time() - start < 3

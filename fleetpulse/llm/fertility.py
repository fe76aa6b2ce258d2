"""Quality rules on how well a public tokenizer knows a text.

Text that a vocabulary was made for takes few tokens per character, hardly any
single-byte tokens, and a varied choice of tokens. Encoded blobs, symbol runs and
shouting need many tokens; repeated text has few different ones.

What is usual differs by language. Each language's band is taken from the centre
and spread of the measures over all its texts, within fixed limits for its script.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.llm.tokens import piece_words
from fleetpulse.llm.words import portions, split_words, spread
from fleetpulse.session import stored

SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
#: Id of the single byte 0 in the vocabulary; the other bytes follow it.
FIRST_BYTE = 3


class Band(NamedTuple):
    """Accepted range of characters per token, most single-byte tokens, least
    entropy of the tokens in bits."""

    fewest_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


#: How far below the centre a measure may lie, in spreads; a spread is at least this share of the centre.
MOST_SPREADS, LEAST_SPREAD = 3.5, 0.01
#: Fewest texts that make a band of their own, and most bands; other texts have the fixed limits alone.
FEWEST_TEXTS, MOST_BANDS = 200, 10_000
#: Quartiles of a normal distribution are this many standard deviations apart.
QUARTILES_APART = 1.349
#: Fixed limits by language where it is listed, else by script.
BANDS = {
    "en": Band(1.7, 6.5, 0.05, 4.5),
    "fr": Band(1.6, 6.0, 0.05, 4.5),
    "es": Band(1.6, 6.0, 0.05, 4.5),
    "de": Band(1.6, 6.0, 0.05, 4.5),
    "latin": Band(1.5, 6.5, 0.10, 4.5),
    "cyrillic": Band(1.2, 6.0, 0.10, 4.5),
    "other": Band(0.3, 6.5, 0.75, 4.0),
}
CYRILLIC = re.compile("[Ѐ-ԯ]")
LATIN = re.compile("[A-Za-zÀ-ɏ]")
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, chars_per_token double, byte_share double, token_entropy double")
FIELDS = MEASURES + ", kept boolean"
#: What is stored of a text until the bands are known.
MEASURED = MEASURES + ", within boolean, judged_as string"
TYPES = [pa.int64()] * 5 + [pa.bool_()] + [pa.float64()] * 3 + [pa.bool_(), pa.string()]


def repeated_words(codes: np.ndarray, different: int) -> int:
    """Words inside three-word windows that the text has twice or more."""
    if len(codes) < 4:
        return 0
    pairs = codes[:-1].astype(np.int64) * different + codes[1:]
    if different > 2_000_000:  # three codes would not fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * different + codes[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    inside = np.zeros(len(codes), bool)
    for shift in range(3):
        inside[shift: shift + len(again)] |= again
    return int(inside.sum())


def script(text: str) -> str:
    """The script most of a text's letters are in."""
    found = {"latin": len(LATIN.findall(text)), "cyrillic": len(CYRILLIC.findall(text))}
    best = max(found, key=found.get)
    return best if 2 * found[best] >= sum(c.isalpha() for c in text) and found[best] else "other"


def token_entropy(tokens: np.ndarray) -> float:
    ordered = np.sort(tokens)
    shares = np.diff(np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))) / len(tokens)
    return float(-(shares * np.log2(shares)).sum())


def measure(texts: pa.Array, langs: list, tokenizer_dir: str | None, bands: dict[str, Band]) -> list[tuple]:
    """The values of `MEASURED` for each text; within: by the fixed limits."""
    words = split_words(texts)
    known = piece_words(tokenizer_dir)
    tokens, firsts = spread(list(map(known.__getitem__, words.different)), words)
    single = np.concatenate(([0], np.cumsum((tokens >= FIRST_BYTE) & (tokens < FIRST_BYTE + 256))))
    rows = []
    for i, (text, lang) in enumerate(zip(texts.to_pylist(), langs)):
        text = text or ""
        codes = words.codes[words.starts[i]: words.starts[i + 1]]
        repeats = repeated_words(codes, len(words.different))
        word_chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
        lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
        failed = len(codes) < FEWEST_WORDS or 100 * repeats > 50 * len(codes)
        start, end = firsts[i], firsts[i + 1]
        chars = byte_share = entropy = None
        within, judged_as = False, lang
        if end > start:
            chars, byte_share = word_chars / (end - start), (single[end] - single[start]) / (end - start)
            entropy = token_entropy(tokens[start:end])
            judged_as = lang or script(text)
            band = bands.get(judged_as) or bands[script(text)]
            within = bool(band.fewest_chars <= chars <= band.most_chars
                          and byte_share <= band.most_bytes and entropy >= band.least_entropy)
        rows.append((len(codes), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeats,
                     failed, chars, byte_share, entropy, within, judged_as))
    return rows


def measured(docs: DataFrame, columns: list[str], name: str, tokenizer_dir: str | None,
             bands: dict[str, Band] | None) -> DataFrame:
    """These columns of every row of `docs`, and its measures as a struct of the given name."""
    kept = docs.select(*(f"`{column}`" for column in columns)).schema
    schema = StructType(kept.fields).add(name, StructType.fromDDL(MEASURED))
    fields = [field.split()[0] for field in MEASURED.split(", ")]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows = measure(batch["text"], batch["lang"].to_pylist(), tokenizer_dir, bands or BANDS)
            measures = pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), TYPES)], fields)
            yield pa.RecordBatch.from_arrays([*(batch[column] for column in columns), measures], [*columns, name])

    return docs.mapInArrow(described, schema)


def judged(rows: DataFrame, name: str) -> DataFrame:
    """`rows` of `measured` with the field `kept` in their measures.

    A text is kept if it passes the base rules and the fixed limits, and has not far
    fewer characters per token, or a far lower entropy, than is usual in its language.
    """

    def least(measure: str) -> Column:
        low, centre, high = (F.percentile_approx(measure, share, 10_000) for share in (0.25, 0.5, 0.75))
        return (centre - MOST_SPREADS * F.greatest((high - low) / QUARTILES_APART, LEAST_SPREAD * centre)).alias(measure)

    usual = (rows.select(f"{name}.*").filter("not base_failed and within").groupBy("judged_as")
             .agg(F.count("*").alias("texts"), least("chars_per_token"), least("token_entropy"))
             .filter(F.col("texts") >= FEWEST_TEXTS).orderBy(F.desc("texts"), "judged_as").limit(MOST_BANDS)
             .select(F.struct("*").alias(f"{name}_usual")))
    own, band = F.col(name), F.col(f"{name}_usual")
    kept = ~own["base_failed"] & own["within"]
    for measure_name in ("chars_per_token", "token_entropy"):
        kept &= F.coalesce(own[measure_name] >= band[measure_name], F.lit(True))
    return (rows.join(F.broadcast(usual), own["judged_as"] == band["judged_as"], "left")
            .withColumn(name, own.withField("kept", kept)).drop(f"{name}_usual"))


def quality_rules(docs: DataFrame, tokenizer_dir: str | None = None, bands: dict[str, Band] | None = None) -> DataFrame:
    """Measures and verdict of every document: doc_id and `FIELDS`, one row per row of `docs`.

    Reads doc_id, text and lang; other columns are ignored. A null text counts as
    empty. A text without words has null token measures and is not kept. A null
    language is judged by the script of the text, and so are the fixed limits of an
    unlisted one. Repeated rows are measured each time; an empty table gives no rows.
    """
    rows = stored(measured(docs, ["doc_id"], "measures", tokenizer_dir, bands), "measures")
    return judged(rows, "measures").select("doc_id", *(f"measures.{field.split()[0]}" for field in FIELDS.split(", ")))


def keep_good(docs: DataFrame, tokenizer_dir: str | None = None, bands: dict[str, Band] | None = None) -> DataFrame:
    """The rows of `docs` that the quality rules keep, with all their columns.

    Nulls, empty texts and repeated rows are judged as in `quality_rules`.
    """
    name = "measures"
    while any(column.lower().startswith(name) for column in docs.columns):
        name += "_"
    rows = stored(measured(docs, docs.columns, name, tokenizer_dir, bands), "measured_texts")
    return judged(rows, name).filter(f"{name}.kept").select(*(f"`{column}`" for column in docs.columns))

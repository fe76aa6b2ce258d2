"""Language of web pages by Bayesian fusion of evidence.

The posterior of a language is the product of the likelihood of the page's text, of
its declared markup language, of its address suffix, and a prior of its host. The
likelihoods of declarations and suffixes and the priors come from grouped sums of
what the texts alone say over all pages. A host's prior leans on its site's, the
site's on that of the whole web, the more so the fewer pages there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.samples import even_sample
from fleetpulse.llm.words import portions
from fleetpulse.session import materialize

SLOTS = 1 << 16
#: About the most labelled texts of each language that the text model learns from.
SAMPLE_ROWS = 4_000
#: Neighbouring trigrams tell much the same, so each counts for a part only.
TRIGRAM_WEIGHT = 0.2
#: Pages that a prior of a wider scope counts for, and smoothing of the sums.
PRIOR_PAGES, SMOOTHING = 5.0, 1.0
#: What a reader doesn't see. What is never closed ends with the page, so that each character is read about once.
UNSEEN = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>|&#?\w+;", re.S | re.I)
DECLARED = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", re.I)
HOST = re.compile(r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", re.I)


class TextModel(NamedTuple):
    """log P(trigram | language), a row per language."""

    languages: list[str]
    logs: np.ndarray


def trigrams(text: str) -> np.ndarray:
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    return ((data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * 40503 >> 4) % SLOTS if len(data) > 2 else data[:0]


def fit_texts(docs: DataFrame) -> TextModel:
    """Learns from rows with text and lang, a bounded number of every language."""
    texts = even_sample(docs.filter("lang is not null and text is not null").select("doc_id", "lang", "text"), SAMPLE_ROWS)

    def counted(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(SLOTS)
        for text in rows["text"]:
            counts += np.bincount(trigrams(text), minlength=SLOTS)
        return pd.DataFrame({"lang": rows["lang"][:1], "counts": [counts.tobytes()]})

    found = sorted(texts.groupBy("lang").applyInPandas(counted, "lang string, counts binary").collect())
    counts = np.array([np.frombuffer(row.counts) for row in found]).reshape(len(found), SLOTS) + 0.1
    return TextModel([row.lang for row in found], np.log(counts / counts.sum(1, keepdims=True)))


def evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Per page the log likelihood of its text in each language, and what it declares."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "html"):
            rows = []
            for url, html in zip(batch["url"].to_pylist(), batch["html"].to_pylist()):
                declared, host = DECLARED.search(html or ""), HOST.search(url or "")
                host = host[1].lower().rstrip(".") if host else ""
                labels = host.split(".")
                logs = TRIGRAM_WEIGHT * model.logs[:, trigrams(UNSEEN.sub(" ", html or ""))].sum(1)
                tag = declared[1].lower() if declared else ""
                rows.append((host, ".".join(labels[-2:]), labels[-1] if len(labels[-1]) == 2 and labels[-1].isalpha() else "other",
                             tag if tag in model.languages else "other" if tag else "none", (logs - logs.max()).tolist()))
            names = ["host", "site", "suffix", "declared", "logs"]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], *(
                pa.array(c, pa.string() if i < 4 else pa.list_(pa.float64())) for i, c in enumerate(zip(*rows)))], ["page_id", "url", *names])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        found, f"page_id {kind}, url string, host string, site string, suffix string, declared string, logs array<double>")


def identify(pages: DataFrame, model: TextModel) -> DataFrame:
    """page_id, url, declared, text_lang, lang and probability of every row of `pages`.

    text_lang is what the text alone says. A null or empty page is judged by its
    declaration and address; null addresses count as one host. Other columns are
    ignored; repeated rows are judged each time. A model without languages gives null.
    """
    n = len(model.languages)
    if not n:
        return pages.select("page_id", "url", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("declared", "string"), ("text_lang", "string"), ("lang", "string"), ("probability", "double"))))

    def shares(logs: Column) -> Column:
        total = F.aggregate(logs, F.lit(0.0), lambda s, x: s + F.exp(x))
        return F.transform(logs, lambda x: F.exp(x) / total)

    known = materialize(evidence(pages, model).withColumn("shares", shares(F.col("logs"))))

    def sums(by: str, name: str) -> DataFrame:
        """Pages by language, as far as texts tell, for each value of a column."""
        return known.groupBy(by).agg(F.array(*(F.sum(F.col("shares")[i]) for i in range(n))).alias(name))

    web = np.array(known.agg(F.array(*(F.sum(F.col("shares")[i]) for i in range(n)))).first()[0], float)
    web = np.nan_to_num(web) + SMOOTHING
    overall = F.array(*(F.lit(float(share)) for share in web / web.sum()))
    totals = F.array(*(F.lit(float(total)) for total in web))

    def likelihood(counts: str) -> Column:
        return F.zip_with(counts, totals, lambda c, t: F.log((c + SMOOTHING) / (t + 10 * SMOOTHING)))

    def prior(counts: Column, wider: Column) -> Column:
        """The page itself is left out of the counts."""
        others = F.zip_with(counts, "shares", lambda c, own: F.greatest(c - own, F.lit(0.0)))
        size = F.aggregate(others, F.lit(PRIOR_PAGES), lambda s, x: s + x)
        return F.zip_with(others, wider, lambda c, w: (c + PRIOR_PAGES * w) / size)

    def best(values: str) -> Column:
        return F.element_at(F.array(*map(F.lit, model.languages)), F.array_position(values, F.array_max(values)).cast("int"))

    # there are at most 677 suffixes and two more declarations than languages
    return (known.join(F.broadcast(sums("declared", "by_declared")), "declared").join(F.broadcast(sums("suffix", "by_suffix")), "suffix")
            .join(sums("site", "by_site"), "site").join(sums("host", "by_host"), "host")
            .withColumn("prior", prior(F.col("by_host"), prior(F.col("by_site"), overall)))
            .withColumn("said", F.zip_with(likelihood("by_declared"), likelihood("by_suffix"), lambda a, b: a + b))
            .withColumn("total", F.zip_with(F.zip_with("logs", "said", lambda a, b: a + b), "prior", lambda a, p: a + F.log(p)))
            .withColumn("total", F.transform("total", lambda x: x - F.array_max("total")))
            .withColumn("posterior", shares(F.col("total")))
            .select("page_id", "url", "declared", best("shares").alias("text_lang"), best("posterior").alias("lang"),
                    F.array_max("posterior").alias("probability")))

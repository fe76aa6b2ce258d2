"""Bounded samples in which every language has its part."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps of the hash that rows are chosen by.
GRAIN = 1 << 40


def fair_share(sizes: list[int], most: int) -> int:
    """How many to take of each at most, at least one, so that all together are `most`."""
    left = most
    for i, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - i) > left:
            return max(left // (len(sizes) - i), 1)
        left -= size
    return max(sizes, default=1)


def even_sample(rows: DataFrame, each: int | None = None, most: int | None = None) -> DataFrame:
    """About `each` rows of every language, or `most` in all: those with the smallest hashed ids.

    `rows` has doc_id and lang; a null lang counts as a language. A language with
    fewer rows than its part is taken whole.
    """
    lang = F.coalesce("lang", F.lit(""))
    sizes = {row.lang: row["count"] for row in rows.groupBy(lang.alias("lang")).count().collect()}
    each = each or fair_share(list(sizes.values()), most)
    cut = {name: math.ceil(GRAIN * each / size) for name, size in sizes.items() if size > each}
    if not cut:
        return rows
    limits = F.create_map(*(F.lit(x) for pair in cut.items() for x in pair))
    return rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(GRAIN)) < F.coalesce(limits[lang], F.lit(GRAIN)))

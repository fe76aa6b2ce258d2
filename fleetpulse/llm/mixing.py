"""Mixing sources to target weights by systematic sampling.

Every source has a target in words, so each of its documents has the same
expected number of copies. These are summed up over the source's documents, one
random offset is added, and a document is taken once for each whole number that
the sum passes at it. Sums run over documents in order of their size, so long
and short ones are taken in proportion and the words taken come near the target.

Everything runs as DataFrame expressions. A source is summed up in small groups
of similar size, and the groups' totals then give each group its start, so a
source with most of the rows spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Steps of a copy, so that sums are whole numbers and don't depend on their order.
STEPS = 1 << 24
#: Size classes per doubling of the size, and groups that each is dealt into.
CLASSES, DEALS = 8, 64
SPACES = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Maximal runs of anything but ASCII white space; none for a null."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.length(F.regexp_replace(trimmed, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "w")).cast("long")


def repeating_weights(sources: DataFrame, weights: list[int]) -> DataFrame:
    """`sources` with a weight: those given, again and again, in code point order of source, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1))


def targets(sources: DataFrame, growth: float, most: float) -> DataFrame:
    """`sources` (source, source_size, weight) with a target each.

    Targets share `growth` times all sizes by weight. None is above `most` times
    its source's size: what it can't take goes to the others by weight. There is
    one row per source, and one task works them out.
    """
    limit = F.col("source_size") * F.lit(float(most))
    # sources that reach their limit first come first; the rest share what those leave
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(growth)) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    # up to the first source below its limit this rises, and then it falls
    return (sources.withColumn("per_weight", left / F.sum("weight").over(after))
            .withColumn("target", F.least(limit, F.max("per_weight").over(everything) * F.col("weight"))).drop("per_weight"))


def copies(docs: DataFrame, size: Column, weights: list[int], growth: float = 1.5, most: float = 2.0,
           seed: int = 0) -> DataFrame:
    """How often the mix takes every row of `docs`: row, size, source_size, target and copies.

    row is a struct of all columns of `docs`, whatever their names; `docs` has doc_id and
    source, and is read three times. A null source is a source of its own. No row is
    taken more than `most` times, rounded up. Rows of size 0 are taken like others.
    Repeated rows count each time; an empty table gives no rows. The same rows and
    seed always give the same result.
    """
    layer = F.floor(F.log2(F.col("size") + 1) * CLASSES)
    deal = F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), F.lit(DEALS))
    sized = (docs.select(F.struct("*").alias("row"), F.col("source"), size.alias("size"))
             .select("row", "size", F.struct("source", layer.alias("layer"), deal.alias("deal")).alias("group")))
    groups = sized.groupBy("group").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    sources = groups.groupBy(F.col("group.source").alias("source")).agg(F.sum("size").alias("source_size"))
    planned = targets(repeating_weights(sources, weights), growth, most).select(
        F.struct("source").alias("of"), "source_size", "target",
        F.coalesce(F.round(F.try_divide("target", "source_size") * STEPS), F.lit(0)).cast("long").alias("step"),
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(STEPS)).alias("offset"))
    earlier = Window.partitionBy("of").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (groups.withColumn("of", F.struct("group.source"))
              .select("of", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
              .join(planned, "of").drop("of"))
    place = F.row_number().over(Window.partitionBy("group").orderBy("size", F.xxhash64("row.doc_id"), "row.doc_id"))
    end = (F.col("before") + F.col("place")) * F.col("step") + F.col("offset")
    return (sized.withColumn("place", place).join(starts, "group")
            .select("row", "size", "source_size", "target",
                    (F.floor(end / STEPS) - F.floor((end - F.col("step")) / STEPS)).alias("copies")))


def mix(docs: DataFrame, weights: list[int], growth: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of `docs`, each as often as `copies` says, with their columns."""
    taken = copies(docs, word_count(F.col("text")), weights, growth, most, seed)
    return (taken.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))

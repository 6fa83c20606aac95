"""Mixing of sources to target weights by Poisson replication.

A source's weight gives its mean number of repetitions, and every document draws its own
count from the Poisson distribution of that mean.  Means lie in a table with a row for each
source, which is joined to the documents, so there may be as many sources as web sites.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.checkpoints import checkpoint_root

#: Balanced sources have weights in proportion to this power of their sizes.
TEMPER = 0.7
#: Larger means are drawn as sums of several counts, as exp(-mean) must not vanish.
LARGEST_MEAN = 200.0


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source`` and ``size``, its number of characters; rows without a source are one source."""
    return docs.groupBy("source").agg(F.coalesce(F.sum(F.char_length("text")), F.lit(0)).cast("double").alias("size"))


def balanced_means(docs: DataFrame, temper: float = TEMPER, most: float | None = None) -> DataFrame:
    """Mean repetitions that give every source a share in proportion to ``size ** temper``.

    The mixture is just so large that the largest source has a mean of 1.  ``most`` limits
    the mean of small sources, which otherwise grows without bound.  A source without text
    has no size to balance and gets 1.
    """
    sizes = source_sizes(docs)
    ratio = F.col("largest") / F.col("size")
    mean = F.when(F.col("size") > 0, F.pow(ratio, F.lit(1 - temper))).otherwise(1.0)
    found = sizes.crossJoin(F.broadcast(sizes.agg(F.max("size").alias("largest"))))  # one row
    return found.select("source", (mean if most is None else F.least(mean, F.lit(most))).alias("mean"))


def weighted_means(docs: DataFrame, weights: DataFrame, size: float = 1.0) -> DataFrame:
    """Mean repetitions that give each listed source its ``weight`` as share of the mixed characters.

    Sources that are not listed share the rest in proportion to their sizes, and the mixture
    is ``size`` times as large as the input.  The weight of a source without text goes to
    nobody.  Weights below 0, or of more than 1 together, are refused.
    """
    total, least = weights.agg(F.coalesce(F.sum("weight"), F.lit(0.0)), F.coalesce(F.min("weight"), F.lit(0.0))).first()
    if least < 0 or total > 1 + 1e-9:
        raise ValueError("weights must be at least 0 and sum to 1 at most")
    listed = weights.select(F.col("source").alias("listed"), "weight")
    sizes = source_sizes(docs)
    sizes = sizes.join(listed, sizes["source"].eqNullSafe(listed["listed"]), "left").drop("listed")
    whole = sizes.agg(F.sum("size").alias("all"), F.sum(F.when(F.col("weight").isNull(), F.col("size"))).alias("others"))
    share = F.when(F.col("weight").isNull(), F.lit(max(1 - total, 0.0)) / F.col("others")).otherwise(F.col("weight") / F.col("size"))
    mean = F.when(F.col("size") > 0, share * F.col("all") * size).otherwise(F.when(F.col("weight").isNull(), 1.0).otherwise(0.0))
    return sizes.crossJoin(F.broadcast(whole)).select("source", mean.alias("mean"))  # one row


def count_steps(mean: Column) -> Column:
    """Where a uniform draw from [0, 1) passes to the next Poisson count of this mean."""
    start = F.struct(F.exp(-mean).alias("term"), F.exp(-mean).alias("below"), F.array(F.exp(-mean)).alias("steps"))

    def add(seen: Column, k: Column) -> Column:
        term = seen["term"] * mean / k
        below = seen["below"] + term
        return F.struct(term.alias("term"), below.alias("below"), F.concat(seen["steps"], F.array(below)).alias("steps"))

    last = F.ceil(mean + 12 * F.sqrt(mean) + 12).cast("int")
    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda seen: seen["steps"])


def stored(table: DataFrame) -> DataFrame:
    """The table written and read again, so that Spark knows its size and sends it whole if it is small."""
    folder = f"{checkpoint_root(table.sparkSession)}/source-means-{uuid.uuid4().hex}"
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def mix_sources(docs: DataFrame, means: DataFrame, seed: int = 0, keep_all: bool = False) -> DataFrame:
    """``docs`` with every document repeated by its random count, in a globally random order.

    ``means`` has ``source`` and ``mean``; a source that it lacks has a mean of 1.  Counts are
    Poisson distributed, so a document of a source with a mean of 1 is left out in 37 of 100
    cases.  With ``keep_all`` each document stays at least once where the mean is 1 or more,
    and only the copies beyond the first are drawn, with the same mean in all.

    ``copy`` numbers the copies from 1 and replaces a column of that name.  The draw and
    the order hang on the seed, the document id and the copy alone, so a lost task that
    runs again makes the same rows.  Null and empty texts are drawn like others.  Repeated
    rows get equal counts.
    """
    sure = F.when(F.lit(keep_all) & (F.col("mean") >= 1 - 1e-9), 1).otherwise(0)
    drawn = F.greatest(F.col("mean") - sure, F.lit(0.0))
    parts = F.greatest(F.ceil(drawn / LARGEST_MEAN), F.lit(1)).cast("int")
    table = stored(means.select(F.struct("source", sure.alias("sure"), parts.alias("parts"), count_steps(drawn / parts).alias("steps")).alias("mix")))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    known = rows.join(table, F.col("row.source").eqNullSafe(F.col("mix.source")), "left")

    def draw(part: Column) -> Column:
        uniform = F.pmod(F.xxhash64(F.lit(seed), F.lit("count"), F.col("row.doc_id"), part), F.lit(1 << 52)) / float(1 << 52)
        return F.size(F.filter("mix.steps", lambda step: step <= uniform))

    count = F.col("mix.sure") + F.aggregate(F.sequence(F.lit(1), F.col("mix.parts")), F.lit(0), lambda total, part: total + draw(part))
    copies = known.select("row", F.coalesce(count, F.lit(1)).alias("copy")).where("copy > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copy"))).alias("copy"))
    place = F.xxhash64(F.lit(seed), F.lit("place"), "row.doc_id", "copy")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mixed = copies.repartition(partitions, place).sortWithinPartitions(place)
    return mixed.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "copy"), "copy")


def balance_sources(docs: DataFrame, seed: int = 0, keep_all: bool = False, most: float | None = None) -> DataFrame:
    """``docs`` mixed to the balanced weights of their own sources."""
    return mix_sources(docs, balanced_means(docs, most=most), seed, keep_all)

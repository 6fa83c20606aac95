"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.checkpoints import checkpoint_root


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``u``."""
    return links.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    ``links`` has two columns of one ordered type, in any direction and with repeats;
    rows with a null end or with equal ends link nothing.  Alternating star steps
    replace each link by links to the smallest neighbour until every component is a
    star around its smallest node.  A step is two grouped minimums and two joins, so no
    component is held in one task, and the number of steps grows with the logarithm of
    the longest chain.  Each step is cut off by a reliable checkpoint.
    """
    checkpoint_root(links.sparkSession)
    u, v = links.columns
    links = (
        links.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
        .where(F.col(u).isNotNull() & F.col(v).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (
            links.select(F.col("v").alias("u"), F.col("u").alias("v"))
            .join(_nearest(both).withColumn("m", F.least("m", "u")), "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        smallest = _nearest(larger)
        links = (
            larger.join(smallest, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*")
            .where("u != v")
            .distinct()
            .checkpoint()
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct().toDF("node", "component"))
        before = state

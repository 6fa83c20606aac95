"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.numeric import nan_to_null

# HyperLogLog++ relative standard deviation.  At 0.01 the estimator uses 2^14
# registers; a 5% error is more than five standard deviations, and small
# cardinalities are counted almost exactly by its linear-counting range.
DISTINCT_RSD = 0.01


def approx_distinct_products_per_rep(silver: DataFrame, method: str = "pairs", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Distinct non-null product ids per rep_id (NULL rep_id is a group), within 5%.

    ``pairs`` (the default) groups the rows by (rep_id, product_id) and then
    counts the pairs per rep: exact, one scan, and its state grows with the
    distinct pairs.  ``sketch`` uses HyperLogLog++, whose fixed register array
    (about 12 KB per group at 1% error) only pays off for a few groups with very
    many distinct products; with one group per rep it would outweigh the data."""
    if method == "sketch":
        return silver.groupBy("rep_id").agg(
            F.approx_count_distinct("product_id", rsd).cast("long").alias("distinct_products")
        )
    pairs = silver.select("rep_id", "product_id").distinct()
    return pairs.groupBy("rep_id").agg(F.count("product_id").cast("long").alias("distinct_products"))


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
# Rank error of the quantile sketch is 1 / accuracy of the group's row count.
QUANTILE_ACCURACY = 10_000


def deal_size_quantiles(
    silver: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per region: exact row count and sketch quantiles of the non-missing amounts.

    The quantile sketch merges across partitions, so a large region does not
    gather its values in one task.  Each quantile is an amount of the group."""
    amount = nan_to_null("amount")
    rows = silver.filter(amount.isNotNull())
    q = F.percentile_approx("amount", list(quantiles), accuracy)
    names = [f"p{round(x * 100)}" for x in quantiles]
    agg = rows.groupBy("region").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select("region", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


HEAVY_SHARE = 0.01


def approx_heavy_products(silver: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products holding more than ``share`` of the rows with a product id, with exact counts.

    Rows are counted per product before the shuffle, so a heavy product costs one row
    per task.
    """
    counts = silver.where("product_id IS NOT NULL").groupBy("product_id").agg(F.count("*").alias("est_rows"))
    total = counts.agg(F.sum("est_rows").alias("n"))
    return (
        counts.join(F.broadcast(total), F.col("est_rows") > share * F.col("n"))
        .select("product_id", "est_rows", (F.col("est_rows") / F.col("n")).alias("est_share"))
    )


def region_tier_attainment(report: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per stored (region, tier): rep groups and sketch quartiles of attainment in percent.

    Rows with NULL or NaN attainment count in ``reps`` but not in the quartiles,
    which are NULL when no attainment remains.  Used to calibrate quotas: a tier
    whose median attainment sits far above 100% has quotas set too low."""
    qa = nan_to_null("quota_attainment")
    q = F.percentile_approx(qa, [0.25, 0.5, 0.75], accuracy)
    agg = report.groupBy("region", "tier").agg(
        F.count(F.lit(1)).alias("reps"), F.count(qa).alias("with_attainment"), q.alias("_q")
    )
    return agg.select(
        "region", "tier", "reps", "with_attainment",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25_attainment", "median_attainment", "p75_attainment"])],
    )

"""Top rep groups by closed sales, grouped by the rep master's current attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.numeric import nan_to_null, round_half_even, safe_ratio
from quotaflow.functions.ordering import small_positions

TOP_N = 10
FLAT_RATE = 0.06


def _sales_by_master(silver: DataFrame, reps: DataFrame) -> DataFrame:
    """Every rep master row with the total and number of its rep_id's sales.

    Sales are added up before the join, so it takes one row per rep_id however
    many sales a rep has."""
    per_rep = silver.groupBy("rep_id").agg(
        F.sum(nan_to_null("amount")).alias("rep_sales"), F.count("txn_id").alias("rep_transactions")
    )
    return per_rep.join(reps.select("rep_id", F.col("name").alias("rep_name"), "region", "tier", "quota"), "rep_id")


def top_reps(silver: DataFrame, reps: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` (name, region, tier, quota) groups with the largest unrounded sales.

    Different reps with equal attributes merge, unknown and NULL reps drop out.
    Sort plus limit is a distributed top-n; positions are numbered over those n rows."""
    keys = ["rep_name", "region", "tier", "quota"]
    grouped = _sales_by_master(silver, reps).groupBy(*keys).agg(
        F.sum("rep_sales").alias("_sales"), F.sum("rep_transactions").alias("num_transactions")
    )
    order = [F.col("_sales").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]
    top = grouped.orderBy(*order).limit(n)
    return small_positions(top, order).select(
        "position",
        *keys,
        round_half_even("_sales", 2).alias("total_sales"),
        "num_transactions",
        F.round(safe_ratio("_sales", "quota") * F.lit(100.0), 1).alias("quota_attainment_pct"),
    )


def flat_rate_top_reps(silver: DataFrame, reps: DataFrame, rate: float = FLAT_RATE, n: int = TOP_N) -> DataFrame:
    """The ``n`` (name, region) groups by sales, with a flat-rate commission estimate."""
    keys = ["rep_name", "region"]
    grouped = _sales_by_master(silver, reps).groupBy(*keys).agg(
        F.sum("rep_sales").alias("total_sales"),
        F.sum(F.col("rep_sales") * F.lit(float(rate))).alias("estimated_commission"),
        F.sum("rep_transactions").alias("num_transactions"),
    )
    order = [F.col("total_sales").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]
    top = grouped.orderBy(*order).limit(n)
    return small_positions(top, order).select(
        "position", *keys, "total_sales", "estimated_commission", "num_transactions"
    )


# ``top_reps`` as one SQL statement over a Silver view and a rep-master view.
TOP_REPS_QUERY = """
WITH per_rep AS (
    SELECT rep_id, sum(nanvl(amount, NULL)) AS rep_sales, count(txn_id) AS rep_transactions
    FROM {silver}
    GROUP BY rep_id
),
leaders AS (
    SELECT name AS rep_name, region, tier, quota,
           sum(rep_sales) AS sales, sum(rep_transactions) AS num_transactions
    FROM {reps} JOIN per_rep USING (rep_id)
    GROUP BY ALL
    ORDER BY sales DESC NULLS LAST, rep_name NULLS LAST, region NULLS LAST, tier NULLS LAST, quota NULLS LAST
    LIMIT {n}
)
SELECT row_number() OVER (
           ORDER BY sales DESC NULLS LAST, rep_name NULLS LAST, region NULLS LAST, tier NULLS LAST, quota NULLS LAST
       ) AS position,
       rep_name, region, tier, quota,
       rint(sales * 100) / 100 AS total_sales,
       num_transactions,
       round(try_divide(sales, quota) * 100, 1) AS quota_attainment_pct
FROM leaders
"""

"""Unusually high commissions, judged by the recent history of their product category.

The history is kept as one mergeable quantile sketch per category and day.  Days are cut
into blocks as long as the history, and sketches are merged from both ends of each block;
any span of that length is then the end of one block and the beginning of the next.  So a
day costs two merges, not one for each day of its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.checkpoints import checkpoint_root

HISTORY_DAYS, LEAST_SHARE = 90, 0.99
#: Size of the sketches: ranks are off by about 0.0015, and by no more than 0.005 even in unlucky cases.
SKETCH_SIZE = 2_000
#: Shares are told apart in steps of this size.
SHARE_STEP = 0.0005


def daily_sketches(sales: DataFrame) -> DataFrame:
    """Per ``category`` and ``day`` (since 1970): a sketch of the commissions, and their number."""
    return sales.groupBy("category", F.unix_date("date").alias("day")).agg(
        F.kll_sketch_agg_double("commission_amt", F.lit(SKETCH_SIZE)).alias("sketch"), F.count("*").alias("n"))


def sketches_of_history(daily: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Per ``category`` and ``day``: the merged ``history`` of the ``days`` days before it, and ``history_rows``.

    Days without history are left out."""
    ends = F.array(F.struct("day", "sketch", "n"), *(F.struct((F.col("day") - back).alias("day"), F.lit(None).cast("binary").alias("sketch"), F.lit(0).cast("long").alias("n"))
                                                     for back in (1, days)))
    marks = (
        daily.select("category", F.inline(ends)).groupBy("category", "day").agg(F.max("sketch").alias("sketch"), F.max("n").alias("n"))
        .withColumn("block", F.floor(F.col("day") / days))
    )
    block = Window.partitionBy("category", "block")
    merged = marks.select(
        "category", "day", "block",
        *(f(c).over(block.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)).alias(f"{name}_{c}")
          for name, order in (("until", F.asc("day")), ("since", F.desc("day"))) for c, f in (("sketch", F.kll_merge_agg_double), ("n", F.sum))))
    first = merged.select("category", (F.col("day") + days).alias("day"), F.col("block").alias("first_block"), "since_sketch", "since_n")
    last = merged.select("category", (F.col("day") + 1).alias("day"), "block", "until_sketch", "until_n")
    two = F.col("block") > F.col("first_block")
    rows = F.col("since_n") + F.when(two, F.col("until_n")).otherwise(0)
    both = F.when(~two | (F.col("until_n") == 0), F.col("since_sketch")).when(F.col("since_n") == 0, F.col("until_sketch")).otherwise(
        F.kll_sketch_merge_double("since_sketch", "until_sketch"))
    return (
        daily.select("category", "day").join(first, ["category", "day"]).join(last, ["category", "day"])
        .select("category", "day", both.alias("history"), rows.alias("history_rows")).where("history_rows > 0")
    )


def commission_alerts(silver: DataFrame, days: int = HISTORY_DAYS, share: float = LEAST_SHARE) -> DataFrame:
    """Silver rows whose commission exceeds at least ``share`` of their category's last ``days`` days.

    Sales of the same or a later day never count.  Rows are held against the upper
    quantiles of their history, a short list per category and day; ``share_below`` is the
    highest of them that the commission exceeds.
    """
    checkpoint_root(silver.sparkSession)
    sales = (
        silver.select("txn_id", "rep_id", "product_id", "category", "date", "commission_amt")
        .where("date IS NOT NULL AND category IS NOT NULL AND commission_amt IS NOT NULL AND NOT isnan(commission_amt)").checkpoint()
    )
    shares = [share + i * SHARE_STEP for i in range(int((1 - share) / SHARE_STEP))] + [1.0]
    bounds = F.kll_sketch_get_quantile_double("history", F.array(*map(F.lit, shares)))
    history = sketches_of_history(daily_sketches(sales), days).select("category", "day", "history_rows", bounds.alias("bounds")).checkpoint()
    exceeded = F.size(F.filter("bounds", lambda b: b < F.col("commission_amt")))
    return (
        sales.withColumn("day", F.unix_date("date")).join(history, ["category", "day"]).where(F.col("bounds")[0] < F.col("commission_amt"))
        .select("txn_id", "rep_id", "product_id", "category", "date", "commission_amt", "history_rows",
                F.element_at(F.array(*map(F.lit, shares)), exceeded).alias("share_below"))
    )

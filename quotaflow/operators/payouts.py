"""Pacing against quota, the commission ledger by pay month, and the run of payable commissions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.keys import null_safe_on
from quotaflow.functions.numeric import nan_to_null, safe_ratio
from quotaflow.functions.rates import DEFAULT_RATE, TIER_RATES, tier_rate
from quotaflow.operators.enrich import CLOSED
from quotaflow.operators.feed import MICROS_PER_DAY, txn_latest_version
from quotaflow.schemas import GOLD_KEYS

PERIOD_START, PERIOD_MONTHS = dt.date(2023, 1, 1), 24


def monthly_quota_pacing(silver: DataFrame, reps: DataFrame, start: dt.date = PERIOD_START, months: int = PERIOD_MONTHS) -> DataFrame:
    """Per distinct rep row and month: sales to date against a straight-line share of the quota.

    Sales are summed per rep row and month before the join, so the running sum only
    sees ``months`` rows of a rep, however many sales it has.  Undated sales and those
    outside the period never count.
    """
    first = F.lit(start)
    number = F.floor(F.months_between(F.trunc("date", "month"), first)).cast("int")
    sales = (
        silver.withColumn("n", number).where(F.col("n").between(0, months - 1))
        .groupBy(*GOLD_KEYS, "n").agg(F.sum(nan_to_null("amount")).alias("month_sales"))
    )
    grid = reps.select(*GOLD_KEYS).distinct().withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    joined = grid.join(sales, null_safe_on(grid, sales, [*GOLD_KEYS, "n"]), "left").select(*[grid[c] for c in (*GOLD_KEYS, "n")], "month_sales")
    so_far = Window.partitionBy(*GOLD_KEYS).orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *GOLD_KEYS, F.add_months(first, F.col("n")).alias("month"),
        F.coalesce(F.sum("month_sales").over(so_far), F.lit(0.0)).alias("sales_to_date"),
        (F.col("quota") * (F.col("n") + 1) / months).alias("quota_to_date"),
    ).withColumn("pacing", safe_ratio("sales_to_date", "quota_to_date"))


def commission_payout_ledger(txns: DataFrame, reps: DataFrame, products: DataFrame) -> DataFrame:
    """Per rep and pay month: commission earned, corrections, and their sum as the payout.

    The first version of a sale posts its commission in the month of its sale date, or of
    its arrival if that date is missing or later.  Each later version takes back what the
    one before it was worth and posts its own worth, both in the month it arrives.  A
    version is worth its commission under every row of its rep; only closed ones post.
    """
    rates = reps.groupBy("rep_id").agg(F.sum(tier_rate("tier")).alias("rate"))
    versions = txns.where("txn_id IS NOT NULL").select("txn_id", "received_at", "rep_id", "product_id", "amount", "date", "status").distinct()
    priced = (
        versions.join(rates, "rep_id", "left").join(products.select("product_id", "margin_pct"), "product_id", "left")
        .withColumn("worth", F.coalesce(nan_to_null(F.col("amount") * F.coalesce("rate", F.lit(DEFAULT_RATE)) * F.col("margin_pct")), F.lit(0.0)))
        .withColumn("closed", F.coalesce(F.col("status") == CLOSED, F.lit(False)))
    )
    order = Window.partitionBy("txn_id").orderBy("received_at")
    before = F.lag(F.struct("rep_id", "worth", "closed")).over(order)
    arrived = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / MICROS_PER_DAY).cast("int"))  # UTC, whatever the session's time zone
    sold = F.when(F.col("date") <= arrived, F.col("date")).otherwise(arrived)

    def posting(when, rep, day, earned, correction):
        return F.when(when, F.struct(rep.alias("rep_id"), F.trunc(day, "month").alias("pay_month"), earned.alias("earned"), correction.alias("corrections")))

    nothing, own, last = F.lit(0.0), F.col("worth"), F.col("before")
    postings = F.array_compact(F.array(
        posting(F.col("closed") & last.isNull(), F.col("rep_id"), sold, own, nothing),
        posting(F.col("closed") & last.isNotNull(), F.col("rep_id"), arrived, nothing, own),
        posting(last["closed"], last["rep_id"], arrived, nothing, -last["worth"]),
    ))
    return (
        priced.withColumn("before", before).select(F.inline(postings))
        .groupBy("rep_id", "pay_month").agg(F.sum("earned").alias("earned"), F.sum("corrections").alias("corrections"))
        .withColumn("payout", F.col("earned") + F.col("corrections"))
    )


#: Sales above this are checked by hand before they are paid.
LARGEST_AMOUNT = 100_000.0


def trimmed(column: str) -> Column:
    """The text without surrounding white space of any kind."""
    return F.regexp_replace(column, r"(?U)\A\s+|\s+\z", "")


def payable_commissions(txns: DataFrame, reps: DataFrame, products: DataFrame, largest: float = LARGEST_AMOUNT) -> DataFrame:
    """One row per closed sale in its current version: its commission, or why it is held back.

    Ids, tiers and statuses are compared without regard to case and surrounding white
    space.  Both dimensions are reduced to one row per id before the joins, so repeated
    rows never multiply a sale; where they disagree on the rate or margin, the sale is held.
    """
    rate = tier_rate(F.lower(trimmed("tier")), {tier.lower(): r for tier, r in TIER_RATES.items()})
    rates = reps.groupBy(F.upper(trimmed("rep_id")).alias("rep_id")).agg(
        F.min(rate).alias("rate"), (F.min(rate) == F.max(rate)).alias("one_rate"))
    usable = F.coalesce(F.col("margin_pct").between(0, 1), F.lit(False))
    margins = products.groupBy(F.upper(trimmed("product_id")).alias("product_id")).agg(
        F.min("margin_pct").alias("margin"), (F.every(usable) & (F.min("margin_pct") == F.max("margin_pct"))).alias("one_margin"))
    sales = txn_latest_version(txns).where(F.lower(trimmed("status")) == CLOSED).select(
        "txn_id", F.upper(trimmed("rep_id")).alias("rep_id"), F.upper(trimmed("product_id")).alias("product_id"), "amount")
    reason = (
        F.when(F.col("one_rate").isNull(), "rep").when(~F.col("one_rate"), "rate")
        .when(F.col("one_margin").isNull(), "product").when(~F.col("one_margin"), "margin")
        .when(~F.coalesce(F.col("amount").between(0, largest), F.lit(False)), "amount")
    )
    return (
        sales.join(rates, "rep_id", "left").join(margins, "product_id", "left")
        .withColumn("hold_reason", reason)
        .select("txn_id", "rep_id", "product_id", "amount",
                F.when(F.col("hold_reason").isNull(), F.col("amount") * F.col("rate") * F.col("margin")).alias("commission_amt"), "hold_reason")
    )

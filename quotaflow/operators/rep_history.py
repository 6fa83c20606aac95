"""Dated history of rep attributes, and sales priced as of their date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.numeric import nan_to_null
from quotaflow.functions.rates import tier_rate
from quotaflow.operators.enrich import closed_sales, commission_amount
from quotaflow.operators.feed import txn_latest_version

HISTORY_ATTRIBUTES = ["region", "tier", "quota"]


def rep_attribute_history(changes: DataFrame) -> DataFrame:
    """One row per rep and period with equal region, tier and quota.

    Of several records for one rep and day the last entered counts.  Records take their
    place by the day they take effect, so a late one splits a period instead of ending it.
    The grouping leaves one row per rep and day before the window, which bounds what a
    window holds by the calendar.
    """
    records = changes.groupBy("rep_id", "effective_date").agg(F.max_by(F.struct(*HISTORY_ATTRIBUTES), "change_id").alias("now"))
    in_order = Window.partitionBy("rep_id").orderBy("effective_date")
    starts = records.withColumn("before", F.lag("now").over(in_order)).where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    return starts.select(
        "rep_id", F.row_number().over(in_order).cast("long").alias("version"), F.col("effective_date").alias("valid_from"),
        F.date_sub(F.lead("effective_date").over(in_order), 1).alias("valid_to"), "now.*")


def price_as_of_sale(txns: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """Current closed sales with the attributes that their rep had on the sale date, and the commission.

    Attributes and ``valid_from`` are null for a sale without a rep, a date, or a period
    that holds the date.  Periods of a rep never overlap, so no sale is multiplied.
    """
    sales = closed_sales(txn_latest_version(txns)).select("txn_id", "rep_id", "product_id", "amount", "date").alias("s")
    periods = history.select("rep_id", "valid_from", "valid_to", *HISTORY_ATTRIBUTES).alias("h")
    held = (F.col("s.rep_id") == F.col("h.rep_id")) & (F.col("date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("date") <= F.col("valid_to")))
    return (
        sales.join(periods, held, "left").select("s.*", "valid_from", *HISTORY_ATTRIBUTES)
        .join(products.select("product_id", "margin_pct"), "product_id", "left")
        .withColumn("commission_rate", tier_rate("tier"))
        .withColumn("commission_amt", commission_amount())
    )


def dated_commissions(priced: DataFrame) -> DataFrame:
    """Sales, commission and number of sales per rep and period; sales without a period have a row of their own."""
    return priced.groupBy("rep_id", "valid_from", *HISTORY_ATTRIBUTES).agg(
        F.coalesce(F.sum(nan_to_null("amount")), F.lit(0.0)).alias("total_sales"),
        F.coalesce(F.sum(nan_to_null("commission_amt")), F.lit(0.0)).alias("total_commission"),
        F.count("*").alias("num_transactions"))

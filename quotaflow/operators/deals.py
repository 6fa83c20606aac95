"""Deals and orders: sizes per customer, what became of pending deals, products ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.keys import null_safe_on
from quotaflow.functions.numeric import nan_to_null
from quotaflow.functions.scans import grouped_rank
from quotaflow.operators.enrich import closed_sales
from quotaflow.operators.feed import MICROS_PER_DAY, txn_latest_version
from quotaflow.operators.payouts import trimmed


def ordered_sales(txns: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """Current closed sales with the order and customer of each."""
    sales = closed_sales(txn_latest_version(txns)).select("txn_id", "product_id", "amount")
    return sales.join(orders.select("txn_id", "order_id", "customer_id"), "txn_id", how)


def customer_deal_sizes(txns: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: number and sizes of deals, a deal being the customer's sales in one order.

    A sale without an order is a deal of its own.  The median is exact: deals are ranked by
    size within their customer, over as many tasks as a large customer needs, and the
    middle ones are averaged.
    """
    alone = F.when(F.col("order_id").isNull(), F.col("txn_id"))
    deals = (
        ordered_sales(txns, orders, "left").groupBy("customer_id", "order_id", alone.alias("sale"))
        .agg(F.sum(F.coalesce(nan_to_null("amount"), F.lit(0.0))).alias("size"), F.count("*").alias("sales"))
    )
    ranked = grouped_rank(deals, ["customer_id"], [F.col("size"), F.col("order_id"), F.col("sale")])
    totals = ranked.groupBy("customer_id").agg(
        F.count("*").alias("deals"), F.sum("sales").alias("num_sales"), F.sum("size").alias("total_sales"), F.max("size").alias("largest_deal"))
    own = totals.select(F.col("customer_id").alias("customer"), F.col("deals").alias("n"))
    middle = (
        ranked.join(own, null_safe_on(ranked, own, ["customer_id"], ["customer"]))
        .where(F.col("rank").between(F.floor((F.col("n") + 1) / 2), F.ceil((F.col("n") + 1) / 2)))
        .groupBy("customer").agg(F.avg("size").alias("median_deal"))
    )
    return totals.join(middle, null_safe_on(totals, middle, ["customer_id"], ["customer"])).select(
        "customer_id", "deals", "num_sales", "total_sales", (F.col("total_sales") / F.col("deals")).alias("mean_deal"), "median_deal", "largest_deal")


def pending_deal_outcomes(txns: DataFrame) -> DataFrame:
    """Per month (UTC) in which pending deals arrived: how they ended, and the mean days until they closed.

    One grouping per sale keeps its first and last status and its first closing, so
    repeated deliveries change nothing.
    """
    status = F.lower(trimmed("status"))
    deals = (
        txns.where("txn_id IS NOT NULL").withColumn("status", status).groupBy("txn_id")
        .agg(F.min_by(F.struct("status"), "received_at")["status"].alias("first"), F.max_by(F.struct("status"), "received_at")["status"].alias("last"),
             F.min("received_at").alias("received"), F.min(F.when(F.col("status") == "closed", F.col("received_at"))).alias("closing"))
        .where("first = 'pending'")
    )
    day = F.date_from_unix_date(F.floor(F.unix_micros("received") / MICROS_PER_DAY).cast("int"))
    waited = (F.unix_micros("closing") - F.unix_micros("received")) / MICROS_PER_DAY
    closed, cancelled = (F.coalesce(F.col("last") == kind, F.lit(False)) for kind in ("closed", "cancelled"))
    return deals.groupBy(F.trunc(day, "month").alias("month")).agg(
        F.count("*").alias("deals"), F.count_if(closed).alias("closed_deals"), F.count_if(cancelled).alias("cancelled_deals"),
        F.count_if(~closed & ~cancelled).alias("open_deals"), (F.count_if(closed) / F.count("*")).alias("close_rate"),
        F.avg(F.when(closed, waited)).alias("mean_days_to_close"))


def cross_sell_pairs(txns: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs of products in common orders, with how much more often than by chance they meet.

    Orders are joined with themselves on the order, so pairs arise within an order only,
    and are counted where they arise before they are shuffled.
    """
    held = ordered_sales(txns, orders, "inner").where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    sold = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    together = (
        held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    )
    everything = held.agg(F.count_distinct("order_id").alias("n"))
    return (
        together.join(sold.toDF("product_a", "orders_a"), "product_a").join(sold.toDF("product_b", "orders_b"), "product_b")
        .crossJoin(F.broadcast(everything))  # one row
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together") * F.col("n").cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )

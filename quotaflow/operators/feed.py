"""Operators on the raw transaction feed: versions, repeats, lateness, key coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.operators.enrich import CLOSED
from quotaflow.schemas import TXN_COLUMNS

MICROS_PER_DAY = 86_400_000_000
LATE_AFTER_DAYS = 7.0


def txn_latest_version(txns: DataFrame) -> DataFrame:
    """One current row per non-null txn_id: its row with the latest received_at.

    Rows are dealt out by txn_id before anything is grouped, so both groupings below
    run where the rows of an id lie together.  Grouping whole rows ahead of the shuffle
    would sort each input split in memory, and feeds hold few repeats that it could save.
    (txn_id, received_at) identifies a row's content: the first grouping makes one row
    of exact repeats; the second keeps the maximum of a struct led by received_at (the
    latest version) and counts the versions."""
    rest = [c for c in TXN_COLUMNS if c not in ("txn_id", "received_at")]
    per_version = (
        txns.filter(F.col("txn_id").isNotNull())
        .repartition("txn_id")
        .groupBy("txn_id", "received_at")
        .agg(F.max(F.struct(*rest)).alias("_v"))
    )
    latest = per_version.groupBy("txn_id").agg(
        F.max(F.struct("received_at", "_v")).alias("_r"), F.count(F.lit(1)).alias("versions")
    )
    cols = {c: F.col(f"_r._v.{c}") for c in rest}
    cols["txn_id"] = F.col("txn_id")
    cols["received_at"] = F.col("_r.received_at")
    return latest.select(*[cols[c].alias(c) for c in TXN_COLUMNS], "versions")


def duplicate_txn_report(txns: DataFrame) -> DataFrame:
    """Non-null txn_ids held by two or more rows, with copies, versions, arrival span, statuses.

    Rows are grouped per version first (exact repeats collapse map-side), then
    per txn_id, so no distinct aggregate has to expand the rows."""
    per_version = (
        txns.filter(F.col("txn_id").isNotNull())
        .groupBy("txn_id", "received_at")
        .agg(F.count(F.lit(1)).alias("_n"), F.collect_set("status").alias("_s"))
    )
    return (
        per_version.groupBy("txn_id")
        .agg(
            F.sum("_n").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("_s")))).alias("statuses"),
        )
        .filter(F.col("copies") >= 2)
    )


def pending_sales_backlog(txns: DataFrame, status: str = "pending") -> DataFrame:
    """Per rep_id, the sales whose current version is still exactly ``status``."""
    return (
        txn_latest_version(txns)
        .filter(F.col("status") == F.lit(status))
        .groupBy("rep_id")
        .agg(
            F.count(F.lit(1)).alias("open_deals"),
            F.sum("amount").alias("open_amount"),
            F.min("date").alias("oldest_date"),
        )
    )


def lag_days(received_at: str = "received_at", date: str = "date") -> Column:
    """Days from midnight UTC at the start of ``date`` to ``received_at``."""
    start = F.unix_date(F.col(date)).cast("long") * F.lit(MICROS_PER_DAY)
    return (F.unix_micros(F.col(received_at)) - start) / F.lit(float(MICROS_PER_DAY))


def lateness_reason(late_after_days: float = LATE_AFTER_DAYS) -> Column:
    """'invalid_date' (missing, or after the UTC arrival date), 'late', or NULL when on time."""
    arrival_day = F.floor(F.unix_micros("received_at") / F.lit(MICROS_PER_DAY))
    invalid = F.col("date").isNull() | (F.unix_date("date") > arrival_day)
    return F.when(invalid, F.lit("invalid_date")).when(lag_days() > F.lit(late_after_days), F.lit("late"))


def with_lateness(txns: DataFrame, late_after_days: float = LATE_AFTER_DAYS) -> DataFrame:
    return txns.withColumn("lag_days", lag_days()).withColumn("reason", lateness_reason(late_after_days))


def late_txn_quarantine(txns: DataFrame, late_after_days: float = LATE_AFTER_DAYS) -> DataFrame:
    """Rows that arrived more than ``late_after_days`` after their sale date, or whose date is unusable."""
    return (
        with_lateness(txns, late_after_days)
        .filter(F.col("reason").isNotNull())
        .select("txn_id", "date", "received_at", "source_file", "lag_days", "reason")
    )


def on_time_txns(txns: DataFrame, late_after_days: float = LATE_AFTER_DAYS) -> DataFrame:
    """Rows that pass the lateness check, with the feed's columns unchanged."""
    return with_lateness(txns, late_after_days).filter(F.col("reason").isNull()).select(*TXN_COLUMNS)


def _unmatched(txns: DataFrame, key: str, dim_keys: DataFrame, kind: str) -> DataFrame:
    counted = txns.groupBy(key).agg(
        F.count(F.lit(1)).alias("txn_rows"), F.count_if(F.col("status") == F.lit(CLOSED)).alias("closed_rows")
    )
    return counted.join(dim_keys, key, "left_anti").select(
        F.lit(kind).alias("key_kind"), F.col(key).alias("key_value"), "txn_rows", "closed_rows"
    )


def unmatched_keys_report(txns: DataFrame, reps: DataFrame, products: DataFrame) -> DataFrame:
    """Transaction keys with no exactly equal key in the rep or product table.

    The feed is aggregated per key first, so the anti-joins see one row per key."""
    rep_keys = reps.select("rep_id").distinct()
    product_keys = products.select("product_id").distinct()
    return _unmatched(txns, "rep_id", rep_keys, "rep").unionByName(
        _unmatched(txns, "product_id", product_keys, "product")
    )


def reps_without_sales(txns: DataFrame, reps: DataFrame) -> DataFrame:
    """Rep ids of the master table with no exactly matching closed sale, and their row counts."""
    sold = txns.filter(F.col("status") == F.lit(CLOSED)).select("rep_id").distinct()
    versions = reps.groupBy("rep_id").agg(F.count(F.lit(1)).alias("versions"))
    return versions.join(sold, "rep_id", "left_anti")

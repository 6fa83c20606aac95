"""Withdrawal of a landing file that the streaming jobs have already processed.

A faulty delivery is taken out of Bronze, and the sales it had changed return to the
version they would have without it.  Bronze is kept with a partition for each batch of
arrivals (:func:`bronze_by_batch`), so a withdrawal rewrites only the batches that hold
the file.  The same file may be delivered again later; the streams then treat it like
any new drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.operators.enrich import enrich_sales
from quotaflow.schemas import TXN_COLUMNS
from quotaflow.streaming import buckets as bk
from quotaflow.streaming import feed


def bronze_by_batch(stream: DataFrame, bronze_path: str, checkpoint: str) -> None:
    """Keep every arriving row, unchanged, in a partition of its batch."""

    def add(batch: DataFrame, batch_id: int) -> None:
        bk.replace_batch(batch.sparkSession, batch, int(batch_id), bronze_path)

    feed.run_to_end(stream.writeStream.foreachBatch(add), checkpoint)


def largest_file(bronze: DataFrame) -> str | None:
    """The landing file with the most rows; of several, the one whose name comes first."""
    top = bronze.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").first()
    return top["source_file"] if top else None


def withdraw_file(
    spark: SparkSession,
    source_file: str,
    reps: DataFrame,
    products: DataFrame,
    bronze_path: str,
    current_path: str,
    gold_path: str,
    folder: str,
    n_buckets: int = bk.DEFAULT_BUCKETS,
) -> None:
    """Leave Bronze, Silver and Gold as if ``source_file`` had never arrived.

    A sale whose current version came in the file returns to its latest version in the
    other files, or goes if there is none.  These versions take a partition of their own in
    the current table, and only the Gold groups that they change are replaced.  The tables are those of
    :func:`bronze_by_batch` and :func:`~quotaflow.streaming.feed.silver_upsert`, whose
    streams must not run meanwhile.  A file that is not in Bronze changes nothing.

    ``folder`` belongs to this withdrawal alone.  After a crash, a call with the same
    folder finishes it; Bronze is changed last, so that the file is still known until then.
    """
    bronze = bk.read_table(spark, bronze_path)
    current = bk.read_table(spark, current_path)
    if bronze is None or current is None:
        return
    from_file = F.col("source_file") == F.lit(source_file)
    held = bronze.filter(F.col(bk.LIVE) & from_file).select(bk.BUCKET).distinct()
    # Withdrawals take the numbers below those of all batches.
    number = current.agg(F.least(F.min(bk.BUCKET), F.lit(0)).cast("long").alias("lowest")).select(F.coalesce("lowest", F.lit(0)) - 1)
    number = bk.stored_once(number.toDF("number"), f"{folder}/number").first()["number"]
    stale = feed.not_replaced(spark, feed.stored_versions(spark, current_path).filter(from_file), current_path)
    stale = bk.stored_once(stale, f"{folder}/stale")
    if not stale.isEmpty():
        others = bronze.filter(F.col(bk.LIVE) & ~from_file).select(*TXN_COLUMNS)
        others = bk.with_keys_of(others, stale.select("txn_id").distinct(), "txn_id")
        content = enrich_sales(feed.latest_versions(others), reps, products, ingested_at=F.current_timestamp())
        restored = bk.replace_batch(spark, content, number, current_path)
        feed.replace_versions(spark, stale.select("txn_id", feed.HELD_IN).distinct(), number, current_path)
        feed.refresh_gold_groups(spark, restored, stale, gold_path, folder, n_buckets)
    batches = bk.touched_buckets(bk.stored_once(held, f"{folder}/batches"))
    if batches:
        rest = bronze.filter(F.col(bk.BUCKET).isin(batches) & F.col(bk.LIVE) & ~from_file).drop(bk.LIVE)
        bk.replace_buckets(spark, rest, batches, bronze_path, f"{folder}/bronze")

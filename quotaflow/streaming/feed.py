"""Structured Streaming jobs over the transaction landing area.

The landing area receives CSV drops with a header; each drop is one or more
whole landing files.  Streams read it with the declared schema and process
``max_files`` drops per micro-batch in arrival order.  Each job keeps its
progress in a checkpoint folder, so it can be stopped at any time and
restarted without losing or doubling rows:

* Bronze append uses the file sink, which commits each batch exactly once.
* The other jobs write with ``foreachBatch``.  Each batch stores what it is about
  to write in a folder of its own beside the stream's progress, and a replayed
  batch finishes from there, which makes the at-least-once delivery of
  ``foreachBatch`` exact.  Folders of finished batches may be deleted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.keys import null_safe_on
from quotaflow.functions.numeric import nan_to_null, safe_ratio
from quotaflow.operators import commissions as cm
from quotaflow.operators.enrich import CLOSED, enrich_sales
from quotaflow.operators.feed import lateness_reason
from quotaflow.schemas import GOLD_COLUMNS, GOLD_KEYS, TXN_COLUMNS, TXN_SCHEMA
from quotaflow.sources.files import CSV_READ_OPTIONS, from_csv_text
from quotaflow.streaming import buckets as bk

DEFAULT_MAX_FILES = 20


def read_landing(spark: SparkSession, landing: str, max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """The landing area as a stream of transaction rows, oldest drops first."""
    rows = (
        spark.readStream.options(**CSV_READ_OPTIONS)
        .option("maxFilesPerTrigger", str(max_files))
        .option("recursiveFileLookup", "true")
        .schema(TXN_SCHEMA)
        .csv(landing)
    )
    return from_csv_text(rows)


def batch_folder(checkpoint: str, batch_id: int) -> str:
    """Where a batch keeps what a replay needs; it goes with the stream's progress when that is reset."""
    return f"{checkpoint}/batches/{batch_id}"


def run_to_end(writer, checkpoint: str) -> None:
    """Process all that has arrived since the checkpoint, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bronze_append(stream: DataFrame, bronze_path: str, checkpoint: str) -> None:
    """Append every arriving row, unchanged, to the Bronze transactions table."""
    run_to_end(stream.writeStream.format("parquet").option("path", bronze_path).outputMode("append"), checkpoint)


# ---- running commission totals -------------------------------------------------------


def commission_totals(
    stream: DataFrame, reps: DataFrame, products: DataFrame, gold_path: str, checkpoint: str,
    n_buckets: int = bk.DEFAULT_BUCKETS,
) -> None:
    """Keep per rep-group totals current as closed sales arrive.

    Each row is enriched as Silver is (stream-static left joins), the group
    totals live in the stream's state store, and each batch replaces the groups
    it updated in a bucketed Gold table."""
    enriched = enrich_sales(stream.filter(F.col("status") == F.lit(CLOSED)), reps, products,
                            ingested_at=F.current_timestamp())
    totals = enriched.groupBy(*GOLD_KEYS).agg(*cm.sales_totals(), F.avg("margin_pct").alias("avg_margin"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = batch.withColumn("quota_attainment", safe_ratio("total_sales", "quota")).select(*GOLD_COLUMNS)
        updates = updates.withColumn(bk.BUCKET, bk.bucket_of(GOLD_KEYS, n_buckets))
        touched = bk.touched_buckets(updates)
        old = bk.existing_rows(spark, gold_path, touched)
        keep = updates
        if old is not None:
            old = old.drop(bk.LIVE)
            kept = old.join(updates, null_safe_on(old, updates, GOLD_KEYS), "left_anti")
            keep = kept.select(*updates.columns).unionByName(updates)
        bk.replace_buckets(spark, keep, touched, gold_path, f"{batch_folder(checkpoint, batch_id)}/gold")

    run_to_end(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


# ---- Silver upsert and incremental Gold ---------------------------------------------------


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per txn_id: the version with the latest received_at."""
    others = [c for c in TXN_COLUMNS if c not in ("txn_id", "received_at")]
    best = F.max(F.struct("received_at", *others))
    return rows.groupBy("txn_id").agg(best.alias("_r")).select("txn_id", "_r.*").select(*TXN_COLUMNS)


def silver_upsert(
    stream: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    current_path: str,
    checkpoint: str,
    gold_path: str | None = None,
    n_buckets: int = bk.DEFAULT_BUCKETS,
) -> None:
    """Merge each batch into the current enriched version of every sale, by txn_id.

    The table at ``current_path`` holds every sale's latest version, enriched
    as Silver is, whatever its status; Silver is its closed rows (see
    :func:`read_upserted_silver`), so a sale whose newer version is cancelled
    or pending leaves Silver.  It has a partition for each batch, and the versions
    that a batch replaces are listed beside it, so what a merge writes depends on the
    batch and not on the sales before it.  ``ingested_at`` is the time of the batch that
    brought the version.  With ``gold_path``, the Gold groups whose totals
    changed are replaced (see :func:`refresh_gold_groups`)."""
    sales = stream.filter(F.col("txn_id").isNotNull())

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, int(batch_id)
        folder = batch_folder(checkpoint, batch_id)
        enriched = enrich_sales(latest_versions(batch), reps, products, ingested_at=F.current_timestamp())
        arrived = bk.replace_buckets(spark, enriched, [number], current_path, None)
        rivals = bk.stored_once(rival_versions(spark, arrived, number, current_path, folder), f"{folder}/rivals")
        replaced = replace_versions(spark, beaten(rivals), number, current_path)
        if gold_path is not None:
            gone = rivals.join(replaced, ["txn_id", HELD_IN], "left_semi")
            refresh_gold_groups(spark, arrived, gone, gold_path, folder, n_buckets)

    run_to_end(sales.writeStream.foreachBatch(merge), checkpoint)


#: The partition of the current table that holds a version.
HELD_IN = "held_in"


def stored_versions(spark: SparkSession, current_path: str, but: int | None = None) -> DataFrame:
    """All versions in the current table, replaced ones too; optionally without partition ``but``."""
    rows = bk.read_table(spark, current_path).filter(F.col(bk.LIVE)).withColumn(HELD_IN, F.col(bk.BUCKET).cast("long"))
    return (rows if but is None else rows.filter(F.col(bk.BUCKET) != but)).drop(bk.LIVE, bk.BUCKET)


def not_replaced(spark: SparkSession, versions: DataFrame, current_path: str, but: int | None = None) -> DataFrame:
    """The ``versions`` that no batch has replaced; optionally, whatever batch ``but`` has replaced."""
    marks = bk.read_table(spark, f"{current_path}_replaced")
    if marks is None:
        return versions
    marks = marks if but is None else marks.filter(F.col(bk.BUCKET) != but)
    return versions.join(marks.select("txn_id", HELD_IN), ["txn_id", HELD_IN], "left_anti")


def replace_versions(spark: SparkSession, versions: DataFrame, number: int, current_path: str) -> DataFrame:
    """List ``versions`` (``txn_id``, ``held_in``) as replaced by batch ``number``; return the list."""
    return bk.replace_batch(spark, versions.select("txn_id", HELD_IN), number, f"{current_path}_replaced").drop(bk.BUCKET)


def rival_versions(spark: SparkSession, arrived: DataFrame, number: int, current_path: str, folder: str) -> DataFrame:
    """The current and the arriving versions of the sales that batch ``number`` brings again."""
    stored = stored_versions(spark, current_path, but=number)
    known = bk.with_keys_of(stored.select("txn_id"), arrived.select("txn_id"), "txn_id").distinct()
    known = bk.stored_once(known, f"{folder}/known")
    old = not_replaced(spark, bk.with_keys_of(stored, known, "txn_id"), current_path, but=number)
    new = arrived.withColumnRenamed(bk.BUCKET, HELD_IN).join(known, "txn_id", "left_semi")
    return old.unionByName(new)


def beaten(rivals: DataFrame) -> DataFrame:
    """``txn_id`` and ``held_in`` of each version that is not the latest of its sale."""
    order = F.struct("received_at", *[c for c in TXN_COLUMNS if c != "received_at"], HELD_IN)
    sales = rivals.groupBy("txn_id").agg(F.max(order)[HELD_IN].alias("kept"), F.collect_set(HELD_IN).alias("all"))
    return sales.select("txn_id", F.explode("all").alias(HELD_IN), "kept").where(F.col(HELD_IN) != F.col("kept")).drop("kept")


def read_upserted_silver(spark: SparkSession, current_path: str) -> DataFrame:
    """Silver from the upserted table: the closed current versions, enriched."""
    closed = stored_versions(spark, current_path).filter(F.col("status") == F.lit(CLOSED))
    return not_replaced(spark, closed, current_path).drop(HELD_IN)


MEASURES = ["amount", "commission_amt", "margin_pct"]
#: Values of this type add up exactly, so a sale that goes leaves no trace in its group's totals.
EXACT = "decimal(28,18)"


def group_changes(added: DataFrame, gone: DataFrame) -> DataFrame:
    """What added and removed sales change in the totals of each Gold group.

    NaN, infinities and values beyond ``EXACT`` cannot be taken out of a sum again.  They
    are counted by value instead, each in a row of its own (``odd_<measure>``)."""
    columns = [*GOLD_KEYS, *MEASURES]
    both = added.select(*columns, F.lit(1).alias("sign")).unionByName(gone.select(*columns, F.lit(-1).alias("sign")))
    for m in MEASURES:
        exact = F.col(m).try_cast(EXACT)
        both = (
            both.withColumn(f"odd_{m}", F.when(exact.isNull(), F.col(m)))
            .withColumn(f"{m}_count", F.when(F.col(m).isNotNull(), F.col("sign")).otherwise(0))
            .withColumn(f"{m}_sum", F.when(F.col("sign") < 0, -exact).otherwise(exact).cast("decimal(28,18)"))
        )
    return add_up(both.withColumn("sales", F.col("sign")))


def add_up(totals: DataFrame) -> DataFrame:
    """One row for each Gold group and odd value."""
    sums = ["sales", *(f"{m}_{kind}" for m in MEASURES for kind in ("count", "sum"))]
    return totals.groupBy(*GOLD_KEYS, *(f"odd_{m}" for m in MEASURES)).agg(*(F.sum(c).alias(c) for c in sums))


def gold_from_totals(totals: DataFrame) -> DataFrame:
    """Gold groups from their totals."""

    def total(m: str):
        value = F.coalesce(F.col(f"odd_{m}") * F.col(f"{m}_count"), F.col(f"{m}_sum").cast("double"))
        return F.sum(F.when(F.col(f"{m}_count") > 0, value))

    return (
        totals.groupBy(*GOLD_KEYS)
        .agg(
            total("amount").alias("total_sales"),
            total("commission_amt").alias("total_commission"),
            F.sum("sales").alias("num_transactions"),
            safe_ratio(total("margin_pct"), F.sum("margin_pct_count")).alias("avg_margin"),
        )
        .withColumn("quota_attainment", safe_ratio("total_sales", "quota"))
        .select(*GOLD_COLUMNS)
    )


def refresh_gold_groups(spark: SparkSession, added: DataFrame, gone: DataFrame, gold_path: str, folder: str,
                        n_buckets: int = bk.DEFAULT_BUCKETS) -> None:
    """Replace the Gold groups that ``added`` and ``gone`` sales change; groups left without sales go.

    Only closed sales count.  The totals of each group are kept in a table beside Gold,
    ``<gold_path>_parts``, so the other sales are not read again.  ``folder`` is the batch's own."""
    parts_path = f"{gold_path}_parts"
    closed = F.col("status") == F.lit(CLOSED)
    changes = group_changes(added.filter(closed), gone.filter(closed)).withColumn(bk.BUCKET, bk.bucket_of(GOLD_KEYS, n_buckets))
    changes = bk.stored_once(changes, f"{folder}/totals")
    touched = bk.touched_buckets(changes)
    if not touched:
        return
    old = bk.existing_rows(spark, parts_path, touched)
    totals = changes if old is None else changes.unionByName(old.drop(bk.LIVE))
    totals = add_up(totals).filter(F.col("sales") != 0).withColumn(bk.BUCKET, bk.bucket_of(GOLD_KEYS, n_buckets))
    totals = bk.replace_buckets(spark, totals, touched, parts_path, f"{folder}/parts")
    gold = gold_from_totals(totals).withColumn(bk.BUCKET, bk.bucket_of(GOLD_KEYS, n_buckets))
    bk.replace_buckets(spark, gold, touched, gold_path, f"{folder}/gold")


# ---- daily regional totals and per-file quality ----------------------------------------


LATENESS_DAYS = 7.0


def daily_region_sales(
    stream: DataFrame,
    reps: DataFrame,
    out_path: str,
    checkpoint: str,
    late_after_days: float = LATENESS_DAYS,
    closed_path: str | None = None,
) -> None:
    """Daily closed-sales totals per region, counting only rows on time.

    Rows arriving more than ``late_after_days`` after their sale date (or with an
    unusable date) are dropped before aggregation.  A watermark on the sale day
    lets the state of a day go once no on-time row can still arrive for it;
    each batch replaces the days it updated in a table partitioned by date, so
    the table always holds the current totals of every day.

    With ``closed_path``, each day is also emitted there once it closes: when
    the newest sale day seen is more than the lateness limit past it, no
    on-time row can still arrive (the landing area delivers in arrival order),
    so its totals are final."""
    on_time = stream.filter(F.col("status") == F.lit(CLOSED)).filter(lateness_reason(late_after_days).isNull())
    rep_rows = reps.select("rep_id", "region")
    joined = on_time.join(rep_rows, "rep_id", "left")
    day = F.timestamp_seconds(F.unix_date("date").cast("long") * F.lit(86400))
    totals = (
        joined.withColumn("day", day)
        .withWatermark("day", f"{math.ceil(late_after_days) + 1} days")
        .groupBy("day", "date", "region")
        .agg(F.sum("amount").alias("total_sales"), F.count(F.lit(1)).alias("num_transactions"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = batch_folder(checkpoint, batch_id)
        updates = batch.select("date", "region", "total_sales", "num_transactions").withColumn(
            bk.BUCKET, F.unix_date("date").cast("long")
        )
        touched = bk.touched_buckets(updates)
        old = bk.existing_rows(spark, out_path, touched)
        content = updates
        if old is not None:
            old = old.drop(bk.LIVE)
            kept = old.join(updates, null_safe_on(old, updates, ["date", "region"]), "left_anti")
            content = kept.select(*updates.columns).unionByName(updates)
        if touched:
            bk.replace_buckets(spark, content, touched, out_path, f"{folder}/days")
        if closed_path is not None:
            emit_closed_days(spark, out_path, closed_path, late_after_days, folder)

    run_to_end(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def emit_closed_days(spark: SparkSession, totals_path: str, closed_path: str, late_after_days: float,
                     folder: str) -> None:
    """Copy the days that have closed and were not emitted yet to ``closed_path``, by way of the batch's ``folder``."""
    current = bk.read_table(spark, totals_path)
    if current is None:
        return
    current = current.filter(F.col(bk.LIVE))
    newest = current.agg(F.max("date").alias("d")).first()["d"]
    if newest is None:
        return
    horizon = F.date_sub(F.lit(newest), int(late_after_days) + 1)
    closed = current.filter(F.col("date") < horizon).drop(bk.LIVE)
    done = bk.read_table(spark, closed_path)
    if done is not None:
        closed = closed.join(done.select("date").distinct(), "date", "left_anti")
    closed = bk.stored_once(closed, f"{folder}/closed")
    days = bk.touched_buckets(closed)
    if days:
        bk.replace_buckets(spark, closed.select("date", "region", "total_sales", "num_transactions", bk.BUCKET),
                           days, closed_path, f"{folder}/emitted")


def read_daily_region_sales(spark: SparkSession, out_path: str) -> DataFrame:
    return bk.read_live(spark, out_path)


def file_quality_counts(rows: DataFrame, lo: float = 0.0, hi: float = 100000.0) -> DataFrame:
    """Per landing file: rows, missing keys and amounts, out-of-range amounts, repeated ids."""
    amount = nan_to_null("amount")
    per_id = rows.filter(F.col("txn_id").isNotNull()).groupBy("source_file", "txn_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    repeated = per_id.groupBy("source_file").agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("repeated_txn_id")
    )
    counts = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("rep_id").isNull()).alias("null_rep_id"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
        F.count_if(amount.isNull()).alias("null_amount"),
        F.count_if(amount.isNotNull() & ~amount.between(lo, hi)).alias("amount_out_of_range"),
    )
    return counts.join(repeated, "source_file", "left").select(
        "source_file", "rows", "null_rep_id", "null_product_id", "null_amount", "amount_out_of_range",
        F.coalesce("repeated_txn_id", F.lit(0)).cast("long").alias("repeated_txn_id"),
    )


def quality_monitor(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Publish each landing file's rule counts once the file has been read.

    A file lies whole inside one batch, so its counts are final when its batch
    ends.  Each batch writes its own partition, keyed by the batch id; a replay
    of the batch after a restart reads the same files and rewrites the same
    partition, so no file is counted twice and no earlier output is read."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = file_quality_counts(batch).withColumn(bk.BUCKET, F.lit(int(batch_id)).cast("long"))
        bk.replace_buckets(spark, counts, [int(batch_id)], out_path, f"{batch_folder(checkpoint, batch_id)}/counts")

    run_to_end(stream.writeStream.foreachBatch(publish), checkpoint)


def read_live(spark: SparkSession, path: str) -> DataFrame:
    return bk.read_live(spark, path)


__all__ = [
    "bronze_append",
    "commission_totals",
    "daily_region_sales",
    "quality_monitor",
    "read_landing",
    "read_live",
    "read_upserted_silver",
    "silver_upsert",
]

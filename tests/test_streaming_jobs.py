"""Streaming jobs on a small made-up landing area: restarts, corrections, cancellations."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quotaflow.schemas import PRODUCTS_SCHEMA, REPS_SCHEMA, TXN_SCHEMA
from quotaflow.sources.files import write_csv
from quotaflow.streaming import buckets as bk
from quotaflow.streaming import feed as sf
from quotaflow.streaming import recall

T0 = dt.datetime(2024, 5, 1, 9, 0, 0)
DAY = dt.date(2024, 5, 1)


def _row(txn, rep, amount, status, hours, day=DAY):
    return (txn, rep, "P1", amount, day, status, T0 + dt.timedelta(hours=hours), f"incoming/{hours:03d}.csv", None)


# Made-up sales: TXN2 is corrected (pending -> closed, new amount), TXN3 is cancelled later,
# TXN4 arrives twice as an exact copy, and one row has no id.
FIRST = [_row("TXN000000000001", "R1", 100.0, "closed", 1), _row("TXN000000000002", "R1", 50.0, "pending", 1),
         _row("TXN000000000003", "R2", 70.0, "closed", 2)]
SECOND = [_row("TXN000000000002", "R1", 55.0, "closed", 30), _row("TXN000000000003", "R2", 70.0, "cancelled", 31),
          _row("TXN000000000004", "R2", 20.0, "closed", 31), _row("TXN000000000004", "R2", 20.0, "closed", 31),
          _row(None, "R1", 5.0, "closed", 31)]


def _land(spark, landing, rows, name):
    write_csv(spark.createDataFrame(rows, TXN_SCHEMA).coalesce(1), os.path.join(landing, name), mode="overwrite")


def _dims(spark):
    reps = spark.createDataFrame([("R1", "Ana", "NORTE", "Senior", 1000), ("R2", "Bo", "SUR", "Mid", 0)], REPS_SCHEMA)
    products = spark.createDataFrame([("P1", "Alpha", "Software", 0.5)], PRODUCTS_SCHEMA)
    return reps, products


def test_bronze_append_resumes_without_loss_or_duplicates(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    _land(spark, landing, FIRST, "drop1")
    sf.bronze_append(sf.read_landing(spark, landing), f"{root}/bronze", f"{root}/chk")
    sf.bronze_append(sf.read_landing(spark, landing), f"{root}/bronze", f"{root}/chk")
    _land(spark, landing, SECOND, "drop2")
    sf.bronze_append(sf.read_landing(spark, landing), f"{root}/bronze", f"{root}/chk")
    got = spark.read.parquet(f"{root}/bronze")
    want = spark.createDataFrame(FIRST + SECOND, TXN_SCHEMA)
    assert got.count() == len(FIRST + SECOND)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upsert_keeps_latest_closed_versions_and_refreshes_gold(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    reps, products = _dims(spark)
    _land(spark, landing, FIRST, "drop1")
    run = lambda: sf.silver_upsert(sf.read_landing(spark, landing), reps, products, f"{root}/current",
                                   f"{root}/chk", gold_path=f"{root}/gold")
    run()
    gold = {r.rep_id: r for r in sf.read_live(spark, f"{root}/gold").collect()}
    assert gold["R1"].total_sales == 100.0 and gold["R2"].total_sales == 70.0
    _land(spark, landing, SECOND, "drop2")
    run()
    silver = sf.read_upserted_silver(spark, f"{root}/current")
    assert sorted((r.txn_id, r.amount) for r in silver.collect()) == [
        ("TXN000000000001", 100.0), ("TXN000000000002", 55.0), ("TXN000000000004", 20.0)]
    gold = {r.rep_id: r for r in sf.read_live(spark, f"{root}/gold").collect()}
    assert gold["R1"].total_sales == 155.0 and gold["R1"].num_transactions == 2
    assert gold["R1"].total_commission == 155.0 * 0.08 * 0.5
    assert gold["R2"].total_sales == 20.0 and gold["R2"].quota_attainment is None


def test_commission_totals_and_file_monitor(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    reps, products = _dims(spark)
    _land(spark, landing, FIRST, "drop1")
    _land(spark, landing, SECOND, "drop2")
    sf.commission_totals(sf.read_landing(spark, landing, 1), reps, products, f"{root}/gold", f"{root}/chk")
    gold = {r.rep_id: r for r in sf.read_live(spark, f"{root}/gold").collect()}
    assert gold["R1"].total_sales == 160.0 and gold["R1"].num_transactions == 2
    assert gold["R2"].total_sales == 110.0 and gold["R2"].num_transactions == 3
    sf.quality_monitor(sf.read_landing(spark, landing, 1), f"{root}/monitor", f"{root}/chk2")
    monitor = {r.source_file: r for r in sf.read_live(spark, f"{root}/monitor").collect()}
    assert monitor["incoming/031.csv"].repeated_txn_id == 2 and monitor["incoming/031.csv"].rows == 4


def test_range_buckets_follow_the_id_number(spark):
    df = spark.createDataFrame([("TXN000001999999",), ("TXN000002000000",), ("odd-id",)], "txn_id string")
    got = [r.b for r in df.select(bk.id_range_bucket("txn_id").alias("b")).collect()]
    assert got[0] == 1 and got[1] == 2 and got[2] < 0


def test_an_emptied_bucket_is_replaced(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    rows = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "bucket long, k string, v int")
    bk.replace_buckets(spark, rows, [1, 2], path, f"{path}-1")
    bk.replace_buckets(spark, rows.filter(F.col("bucket") == 2).limit(0), [1], path, f"{path}-2")
    assert sorted(r.k for r in bk.read_live(spark, path).collect()) == ["b"]


@pytest.mark.parametrize("crash_at", ["current", "gold_parts", "gold"])
def test_a_crash_while_replacing_buckets_loses_nothing(spark, monkeypatch, crash_at):
    """The second batch dies with a table's files deleted; the restarted job still ends in the right state."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    reps, products = _dims(spark)
    run = lambda: sf.silver_upsert(sf.read_landing(spark, landing), reps, products, f"{root}/current",
                                   f"{root}/chk", gold_path=f"{root}/gold")
    _land(spark, landing, FIRST, "drop1")
    run()
    # Made-up correction that moves the only sale of R1 that stays closed to R2.
    _land(spark, landing, [_row("TXN000000000001", "R2", 100.0, "closed", 40)], "drop2")
    replace = bk.replace_buckets

    def dying(spark, rows, buckets, path, stage):
        if path != f"{root}/{crash_at}":
            return replace(spark, rows, buckets, path, stage)
        replace(spark, rows, buckets, f"{root}/elsewhere", stage)
        for bucket in buckets:
            shutil.rmtree(f"{path}/{bk.BUCKET}={bucket}", ignore_errors=True)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(bk, "replace_buckets", dying)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(bk, "replace_buckets", replace)
    run()
    silver = sf.read_upserted_silver(spark, f"{root}/current")
    assert sorted((r.txn_id, r.rep_id) for r in silver.collect()) == [("TXN000000000001", "R2"), ("TXN000000000003", "R2")]
    gold = sf.read_live(spark, f"{root}/gold").collect()
    assert [(r.rep_id, r.total_sales, r.num_transactions, r.avg_margin) for r in gold] == [("R2", 170.0, 2, 0.5)]


def test_withdrawn_landing_file_leaves_no_trace(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, bronze, current, gold = (f"{root}/{name}" for name in ("landing", "bronze", "current", "gold"))
    reps, products = _dims(spark)
    # Made-up faulty delivery: it raises TXN1, cancels TXN2, brings TXN3 back and holds the only row of TXN5.
    faulty = [("TXN000000000001", 900.0, "closed"), ("TXN000000000002", 55.0, "cancelled"), ("TXN000000000003", 70.0, "closed"),
              ("TXN000000000005", 30.0, "closed"), (None, 1.0, "closed"), ("TXN000000000005", 30.0, "closed")]
    faulty = [_row(txn, "R1", amount, status, 40) for txn, amount, status in faulty]

    def run():
        recall.bronze_by_batch(sf.read_landing(spark, landing), bronze, f"{root}/chk_bronze")
        sf.silver_upsert(sf.read_landing(spark, landing), reps, products, current, f"{root}/chk_silver", gold_path=gold)

    def state():
        silver = sf.read_upserted_silver(spark, current).select("txn_id", "rep_id", "amount", "status", "source_file")
        return [sorted(map(str, df.collect())) for df in (sf.read_live(spark, bronze).select(*TXN_SCHEMA.names), silver, sf.read_live(spark, gold))]

    def withdraw(name, folder):
        recall.withdraw_file(spark, name, reps, products, bronze, current, gold, f"{root}/{folder}")

    _land(spark, landing, FIRST, "drop1")
    _land(spark, landing, SECOND, "drop2")
    run()
    before = state()
    _land(spark, landing, faulty, "drop3")
    run()
    with_faulty = state()
    assert recall.largest_file(sf.read_live(spark, bronze)) == faulty[0][7]
    assert len(with_faulty[0]) == len(before[0]) + len(faulty) and with_faulty[2] != before[2]
    withdraw(faulty[0][7], "first")
    assert state() == before
    withdraw(faulty[0][7], "again")
    withdraw("incoming/absent.csv", "absent")
    assert state() == before
    _land(spark, landing, faulty, "drop4")
    run()
    assert state() == with_faulty


def test_interrupted_withdrawal_is_finished_by_a_second_call(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, bronze, current, gold = (f"{root}/{name}" for name in ("landing", "bronze", "current", "gold"))
    reps, products = _dims(spark)
    _land(spark, landing, FIRST + SECOND, "drop")
    recall.bronze_by_batch(sf.read_landing(spark, landing), bronze, f"{root}/chk_bronze")
    sf.silver_upsert(sf.read_landing(spark, landing), reps, products, current, f"{root}/chk_silver", gold_path=gold)

    def crash(*_):
        raise RuntimeError("stopped before Gold")

    arguments = (spark, SECOND[-1][7], reps, products, bronze, current, gold, f"{root}/recall")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(sf, "refresh_gold_groups", crash)
        recall.withdraw_file(*arguments)
    recall.withdraw_file(*arguments)
    # Without the file, TXN3 is closed again and TXN4 is unknown.
    assert {r["rep_id"]: r["total_sales"] for r in sf.read_live(spark, gold).collect()} == {"R1": 155.0, "R2": 70.0}
    assert sf.read_live(spark, bronze).count() == len(FIRST) + 1


def test_a_merge_leaves_stored_batches_alone_and_values_go_without_a_trace(spark):
    """Made-up corrections of a NaN, an infinite and a huge amount; the files of the first batch stay as they are."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    reps, products = _dims(spark)
    run = lambda: sf.silver_upsert(sf.read_landing(spark, landing), reps, products, f"{root}/current",
                                   f"{root}/chk", gold_path=f"{root}/gold")
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(f"{root}/current") for f in names if f.endswith(".parquet")}
    odd = [float("nan"), float("inf"), 1e300, 0.1]
    _land(spark, landing, [_row(f"TXN{i}", "R1", x, "closed", 1) for i, x in enumerate(odd)] + [_row("TXN9", "R1", 0.2, "closed", 1)], "drop1")
    run()
    assert str(sf.read_live(spark, f"{root}/gold").first().total_sales) == "nan"
    first = files()
    _land(spark, landing, [_row(f"TXN{i}", "R1", 1.0, "cancelled", 9) for i in range(len(odd))], "drop2")
    # An older version that arrives late changes nothing.
    _land(spark, landing, [_row("TXN9", "R2", 7.0, "closed", 0)], "drop3")
    run()
    assert first and first < files()
    assert [(r.rep_id, r.total_sales, r.num_transactions) for r in sf.read_live(spark, f"{root}/gold").collect()] == [("R1", 0.2, 1)]
    assert [r.txn_id for r in sf.read_upserted_silver(spark, f"{root}/current").collect()] == ["TXN9"]


def test_rows_are_found_by_their_keys(spark):
    rows = spark.range(200_000).select(F.concat(F.lit("K"), "id").alias("k"), "id")
    keys = spark.range(0, 400_000, 7).select(F.concat(F.lit("K"), "id").alias("k"))
    found = bk.with_keys_of(rows, keys, "k")
    assert found.columns == ["k", "id"]
    assert found.agg(F.count("*"), F.sum((F.col("id") % 7 != 0).cast("int"))).first() == (28_572, 0)
    assert bk.with_keys_of(rows, keys.limit(0), "k").isEmpty()

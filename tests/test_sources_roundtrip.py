"""Readers and writers keep every value: CSV drops, SQLite row ranges, JDBC, JSON records."""

import os
import sqlite3
import tempfile
import datetime as dt

from pyspark.sql import functions as F

from quotaflow.operators import commissions as cm
from quotaflow.plans import jobs
from quotaflow.schemas import REPS_SCHEMA, TXN_SCHEMA
from quotaflow.sources import files
from quotaflow.sources.sqlite import read_sqlite_table

# Made-up rows with text that breaks naive CSV handling.
TRICKY = [
    ("T1", " R1 ", "", float("nan"), None, "pending", dt.datetime(2024, 1, 2, 3, 4, 5, 678901), "f.csv",
     'a "quoted", line\nbreak ñ\\"'),
    ("T2", None, "P2", -0.0, dt.date(1970, 1, 1), "Closed ", dt.datetime(2024, 1, 2, 3, 4, 5, 1), "f.csv", ""),
    ("T2", None, "P2", -0.0, dt.date(1970, 1, 1), "Closed ", dt.datetime(2024, 1, 2, 3, 4, 5, 1), "f.csv", ""),
    (None, "R3", None, 2.5e6, dt.date(2099, 12, 31), None, dt.datetime(2025, 6, 1), "g.csv", "\\N-like text"),
    ("\\N", "\\\\N", "N", 1.0, None, "\\", dt.datetime(2025, 6, 1), "g.csv", "\\N"),
]


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_drop_round_trip_is_lossless(spark):
    df = spark.createDataFrame(TRICKY, TXN_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "csv")
    files.write_csv(df, path)
    files.write_csv(df, path)
    back = files.read_csv(spark, path)
    _same_multiset(df, back)
    assert back.filter(F.col("note") == "").count() == 2 and back.filter(F.col("note").isNull()).count() == 0


def test_sqlite_ranges_cover_every_row_once(spark):
    db = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "reps.db")
    # Made-up rep rows, including repeats, NULLs, padding and Unicode.
    rows = [(f"R{i}", f"Nombre {i} ñ" if i % 7 else None, " SUR" if i % 5 == 0 else "NORTE",
             "Mid" if i % 3 else None, None if i % 11 == 0 else 50_000 + i) for i in range(1, 101)]
    rows += rows[:3]
    with sqlite3.connect(db) as con:
        con.execute("CREATE TABLE sales_reps (rep_id TEXT, name TEXT, region TEXT, tier TEXT, quota INTEGER)")
        con.executemany("INSERT INTO sales_reps VALUES (?, ?, ?, ?, ?)", rows)
    back = read_sqlite_table(spark, db, num_partitions=6)
    assert back.rdd.getNumPartitions() == 6
    assert back.schema == REPS_SCHEMA
    _same_multiset(back, spark.createDataFrame(rows, REPS_SCHEMA))


def test_json_records_keep_nulls_and_order(spark):
    # Made-up Gold rows with NULL names, a NaN margin and a zero quota.
    gold = spark.createDataFrame(
        [("R1", None, "NORTE", "Mid", 0, 100.0, None, 1, float("nan"), None),
         ("R2", "Bo", None, None, 10, 50.0, 2.5, 2, 0.25, 5.0)],
        "rep_id string, name string, region string, tier string, quota bigint, total_sales double, "
        "total_commission double, num_transactions bigint, avg_margin double, quota_attainment double",
    )
    report = cm.commission_report(gold)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "json")
    jobs.write_json_records(report, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".json"))
    assert '"name":null' in text and '"total_commission":null' in text
    back = jobs.read_json_records(spark, path, report.schema).orderBy("position").collect()
    assert [r.rep_id for r in back] == ["R1", "R2"]
    assert back[0].avg_margin != back[0].avg_margin or back[0].avg_margin is None

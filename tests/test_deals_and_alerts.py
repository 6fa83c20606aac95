import datetime as dt
import math
import os

from pyspark.sql import functions as F

from quotaflow.operators import alerts, deals, forecast, payouts, rep_history
from quotaflow.operators import sql_statements as rs
from quotaflow.plans import queries as q
from quotaflow.sources.tables import read_sources
from sql_check import duck, rows_of


def test_alerts_agree_with_exact_shares(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        exact, found = ([(*r[:5], round(r[5], 6), *r[6:]) for r in rows]
                        for rows in (duck(base).sql(rs.COMMISSION_SHARES_SQL).fetchall(), rows_of(q.commission_alerts(spark, base))))
        told = {r[:6]: r[6:] for r in exact}
        assert {r[:6] for r in exact if r[7] >= 0.995} <= {r[:6] for r in found}
        assert len(found) > 10
        for row in found:
            rows, share = told[row[:6]]
            assert row[6] == rows and share >= 0.985 and abs(row[7] - share) <= 0.005
        assert len(found) >= sum(r[7] >= 0.995 for r in exact)


def test_alerts_only_look_at_the_days_before(spark):
    day = dt.date(2024, 5, 1)
    rows = [("a", day - dt.timedelta(days=n), float(n % 50)) for n in range(0, 95)]
    rows += [("a", day, 1e9), ("a", day + dt.timedelta(days=1), 1e8), ("b", day, 5.0), ("b", None, 5.0), (None, day, 5.0), ("a", day, math.nan), ("a", day, None)]
    silver = spark.createDataFrame([(str(i), "r", "p", *r) for i, r in enumerate(rows)],
                                   "txn_id string, rep_id string, product_id string, category string, date date, commission_amt double")
    got = {r["commission_amt"]: (r["history_rows"], r["share_below"]) for r in alerts.commission_alerts(silver, 7).collect()}
    assert got[1e9] == (7, 1.0) and 1e8 not in got and 5.0 not in got


def test_late_records_split_a_period(spark):
    day = dt.date.fromisoformat
    rows = [(1, "a", day("2023-01-01"), "N", "Mid", 5), (2, "a", day("2023-06-01"), "N", "Mid", 5), (3, "a", day("2023-03-01"), "N", "Senior", 5),
            (4, "a", day("2023-09-01"), "N", "Junior", 5), (5, "a", day("2023-09-01"), None, None, None), (6, "a", day("2023-10-01"), None, None, None)]
    changes = spark.createDataFrame(rows, "change_id long, rep_id string, effective_date date, region string, tier string, quota long")
    got = rep_history.rep_attribute_history(changes).orderBy("version").collect()
    assert [(r["version"], str(r["valid_from"]), str(r["valid_to"]), r["tier"]) for r in got] == [
        (1, "2023-01-01", "2023-02-28", "Mid"), (2, "2023-03-01", "2023-05-31", "Senior"), (3, "2023-06-01", "2023-08-31", "Mid"), (4, "2023-09-01", "None", None)]


def test_median_deal_of_a_large_customer(spark):
    txns = spark.range(2_001).select(
        F.concat(F.lit("t"), "id").alias("txn_id"), F.lit("r").alias("rep_id"), F.lit("p").alias("product_id"), F.col("id").cast("double").alias("amount"),
        F.lit(dt.date(2024, 1, 1)).alias("date"), F.lit("closed").alias("status"), F.lit(dt.datetime(2024, 1, 2)).alias("received_at"),
        F.lit("f").alias("source_file"), F.lit(None).cast("string").alias("note"))
    orders = txns.select("txn_id", F.lit(None).cast("long").alias("order_id"), F.lit(7).cast("long").alias("customer_id")).where("txn_id <> 't0'")
    got = {r["customer_id"]: (r["deals"], r["median_deal"], r["largest_deal"]) for r in deals.customer_deal_sizes(txns, orders).collect()}
    assert got == {7: (2_000, 1_000.5, 2_000.0), None: (1, 0.0, 0.0)}


def test_forecast_beats_the_last_quarter(spark, data_root):
    for folder in ("sf0.01", "odd"):
        silver = q._silver(spark, os.path.join(data_root, folder))
        rows = forecast.commission_forecast(silver).collect()
        recent = {r["rep_id"]: r["m"] / 3 for r in silver.where("date >= '2024-07-01' AND date < '2024-10-01'")
                  .groupBy("rep_id").agg(F.sum(F.nanvl("commission_amt", F.lit(0.0))).alias("m")).collect() if r["m"]}
        assert sum(abs(r["forecast"] - r["actual"]) for r in rows) < sum(abs(recent.get(r["rep_id"], 0.0) - r["actual"]) for r in rows)


def test_pay_months_do_not_hang_on_the_session_time_zone(spark, small_dir):
    s = read_sources(spark, small_dir)
    here = rows_of(payouts.commission_payout_ledger(s.txns, s.reps, s.products))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        there = rows_of(payouts.commission_payout_ledger(s.txns, s.reps, s.products))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    key = lambda r: tuple(map(str, r[:2]))  # one row for each rep and month
    assert [r[:2] for r in sorted(here, key=key)] == [r[:2] for r in sorted(there, key=key)]
    assert all(math.isclose(a[4], b[4], abs_tol=1e-6) for a, b in zip(sorted(here, key=key), sorted(there, key=key)))

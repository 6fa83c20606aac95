"""Hand-worked sales; every name and figure is made up for the test."""

import datetime as dt

import pytest

from quotaflow.operators import payouts, profile
from quotaflow.operators.commissions import gold_changes
from quotaflow.schemas import PRODUCTS_SCHEMA, REPS_SCHEMA, TXN_SCHEMA


def day(m, d=1):
    return dt.date(2023, m, d)


def at(m, d=1):
    return dt.datetime(2023, m, d, 12)


@pytest.fixture
def reps(spark):
    return spark.createDataFrame([("R1", "A", "SUR", "Senior", 2400), ("R2", None, None, "Mid", 0), ("R2", None, None, "Junior", 0)], REPS_SCHEMA)


def test_pacing_counts_sales_to_date(spark, reps):
    rows = [("R1", "A", "SUR", "Senior", 2400, day(1, 31), 50.0), ("R1", "A", "SUR", "Senior", 2400, day(3), 100.0),
            ("R1", "A", "SUR", "Senior", 2400, None, 9.0), ("R1", "A", "SUR", "Senior", 2400, dt.date(2022, 12, 31), 9.0),
            ("R2", None, None, "Mid", 0, day(2), float("nan"))]
    silver = spark.createDataFrame(rows, "rep_id string, name string, region string, tier string, quota long, date date, amount double")
    found = payouts.monthly_quota_pacing(silver, reps).collect()
    assert len(found) == 3 * 24
    one = {r["month"]: (r["sales_to_date"], r["quota_to_date"], r["pacing"]) for r in found if r["rep_id"] == "R1"}
    assert one[day(1)] == (50, 100, 0.5) and one[day(2)] == (50, 200, 0.25) and one[day(3)] == (150, 300, 0.5)
    assert all(r["sales_to_date"] == 0 and r["pacing"] is None for r in found if r["rep_id"] == "R2")


def test_ledger_posts_corrections_when_they_arrive(spark, reps):
    rows = [("T1", at(1, 2), "R1", "P", 1000.0, day(1), "closed"), ("T1", at(1, 2), "R1", "P", 1000.0, day(1), "closed"),
            ("T1", at(3, 5), "R2", "P", 1000.0, day(1), "closed"), ("T1", at(4, 5), "R2", "P", 1000.0, day(1), "cancelled"),
            ("T2", at(2, 2), "R9", "P", 500.0, day(6), "closed"), (None, at(2, 2), "R1", "P", 500.0, day(2), "closed")]
    txns = spark.createDataFrame(rows, "txn_id string, received_at timestamp, rep_id string, product_id string, amount double, date date, status string")
    products = spark.createDataFrame([("P", "x", "Software", 0.5)], PRODUCTS_SCHEMA)
    found = {(r["rep_id"], r["pay_month"]): (r["earned"], r["corrections"], r["payout"]) for r in payouts.commission_payout_ledger(txns, reps, products).collect()}
    assert found == {
        ("R1", day(1)): pytest.approx((40, 0, 40)), ("R1", day(3)): pytest.approx((0, -40, -40)),
        ("R2", day(3)): pytest.approx((0, 50, 50)), ("R2", day(4)): pytest.approx((0, -50, -50)),
        ("R9", day(2)): pytest.approx((10, 0, 10))}


def test_profile_keeps_all_decimals(spark):
    values = spark.createDataFrame([(1.5e-10,), (0.1234567890123,)], "x double")
    row = profile.profile_table("t", values).first()
    assert (row["min_value"], row["max_value"]) == ("0.00000000015", "0.1234567890123")


def test_payable_commissions_price_clean_sales_and_hold_the_rest(spark):
    nan = float("nan")
    reps = spark.createDataFrame([("R1", "A", "SUR", " senior", 1), ("r1 ", "A", None, "Senior", 2), ("R2", "B", None, "Mid", 1),
                                  ("R2", "B", None, "Junior", 1), ("R3", "C", None, None, 1), (None, "D", None, "Mid", 1)], REPS_SCHEMA)
    products = spark.createDataFrame([("P1", "x", None, 0.5), ("p1\t", "y", None, 0.5), ("P2", "x", None, 0.5), ("p2", "x", None, None),
                                      ("P3", "x", None, nan), ("P4", "x", None, 1.0), ("P5", "x", None, None)], PRODUCTS_SCHEMA)
    sales = [("T1", "r1", "P1 ", 100.0, "closed", 1, None), ("T2", "R2", "P9", 1.0, " CLOSED\n", 1, "rate"), ("T3", "R3", "P4", 100_000.0, "closed", 1, None),
             ("T4", None, "P1", 1.0, "closed", 1, "rep"), ("T5", "R8", "P1", 1.0, "closed", 1, "rep"), ("T6", "R1", None, 1.0, "closed", 1, "product"),
             ("T7", "R1", "P2", 1.0, "closed", 1, "margin"), ("T8", "R1", "P3", nan, "closed", 1, "margin"), ("T9", "R1", "P5", 1.0, "closed", 1, "margin"),
             ("T10", "R1", "P1", nan, "closed", 1, "amount"), ("T11", "R1", "P1", -1.0, "closed", 1, "amount"), ("T12", "R1", "P1", None, "closed", 1, "amount")]
    gone = [("T13", "R1", "P1", 1.0, "closed", 1), ("T13", "R1", "P1", 1.0, "cancelled", 2), (None, "R1", "P1", 1.0, "closed", 1)]
    rows = [(t, r, p, a, day(1), s, at(1, d), "f", None) for t, r, p, a, s, d, *_ in sales + gone]
    found = {r["txn_id"]: r for r in payouts.payable_commissions(spark.createDataFrame(rows + rows[:3], TXN_SCHEMA), reps, products).collect()}
    assert {t: r["hold_reason"] for t, r in found.items()} == {s[0]: s[-1] for s in sales}
    assert {t: r["commission_amt"] for t, r in found.items() if r["commission_amt"] is not None} == pytest.approx({"T1": 4.0, "T3": 4000.0})
    assert (found["T1"]["rep_id"], found["T1"]["product_id"]) == ("R1", "P1")


def test_gold_changes_tell_added_removed_and_changed_groups(spark):
    nan = float("nan")
    columns = "rep_id string, name string, region string, tier string, quota long, total_sales double, total_commission double, num_transactions long"
    gold = lambda *rows: spark.createDataFrame([(r, None, None, "Mid", None, s, c, n) for r, s, c, n in rows], columns)
    old = gold((None, 1.0, nan, 1), ("same", 1.0, None, 1), ("gone", 5.0, 1.0, 2), ("nan", 1.0, 1.0, 1), ("count", None, None, 0))
    new = gold((None, 1.0 + 1e-12, nan, 1), ("same", 1.0, None, 1), ("here", 6.0, 1.0, 2), ("nan", nan, 1.0, 1), ("count", None, None, 1))
    found = {r["rep_id"]: (r["change"], r["old_sales"], r["new_sales"], r["old_count"], r["new_count"]) for r in gold_changes(old, new).where("rep_id <> 'nan' OR rep_id IS NULL").collect()}
    assert found == {"gone": ("removed", 5.0, None, 2, None), "here": ("added", None, 6.0, None, 2), "count": ("changed", None, None, 0, 1)}
    assert gold_changes(old, new).where("rep_id = 'nan' AND change = 'changed'").count() == 1
    assert gold_changes(old, old).isEmpty()

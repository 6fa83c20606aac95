"""A small hand-made sales system whose expected results are worked out by hand.

All names, ids and amounts are made up for the tests."""

import datetime as dt

from quotaflow.schemas import PRODUCTS_SCHEMA, REPS_SCHEMA, TXN_SCHEMA

REPS = [
    ("R1", "Ana", "NORTE", "Senior", 1000),
    ("R2", "Bo", "NORTE", "Mid", 2000),
    ("R3", "Cy", "SUR", "Junior", 0),
    ("R4", "Di", "SUR", "Intern", 500),
    ("R5", "Ed", "CENTRO", "Mid", 800),
    ("R6", "Bo", "NORTE", "Mid", 2000),
]

PRODUCTS = [
    ("P1", "Alpha", "Software", 0.25),
    ("P2", "Beta", "Hardware", 0.5),
    ("P3", "Gamma", "Software", None),
]

DAY = dt.date(2024, 3, 1)
AT = dt.datetime(2024, 3, 1, 12, 0, 0)

# txn_id, rep_id, product_id, amount, status
_SALES = [
    ("T1", "R1", "P1", 1000.0, "closed"),
    ("T2", "R1", "P2", 500.0, "closed"),
    ("T3", "R1", "P1", 900.0, "pending"),
    ("T4", "R2", "P2", 2000.0, "closed"),
    ("T5", "R3", "P1", 400.0, "closed"),
    ("T6", "R4", "P2", 100000.0, "closed"),
    ("T7", "R9", "P1", 300.0, "closed"),
    ("T8", "R2", "P9", 700.0, "closed"),
    ("T8", "R6", "P1", 600.0, "closed"),
    ("T9", "R1", "P1", -100.0, "closed"),
    ("T10", None, "P1", 200.0, "closed"),
    ("T11", "R1", "P1", 50.0, "Closed"),
    ("T12", "R1", "P1", None, "closed"),
    (None, "R3", "P3", 100.0, "closed"),
]

TXNS = [
    (t, r, p, a, DAY, s, AT + dt.timedelta(minutes=i), "incoming/2024-03-01/txn_batch_00000.csv", None)
    for i, (t, r, p, a, s) in enumerate(_SALES)
]


def frames(spark):
    return (
        spark.createDataFrame(TXNS, TXN_SCHEMA),
        spark.createDataFrame(REPS, REPS_SCHEMA),
        spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA),
    )

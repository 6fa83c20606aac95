"""Positions, ranks and running sums computed across partitions equal their one-window versions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotaflow.functions.ordering import assign_positions
from quotaflow.functions.scans import grouped_rank, grouped_running_sums


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 10 < 8 else f"g{i % 13}"
        if i % 97 == 0:
            g = None
        value = float(rnd.randint(0, 50)) if i % 53 else None
        rows.append((g, rnd.randint(0, 40), f"k{i % 300:04d}", value))
    return spark.createDataFrame(rows, "g string, day int, k string, v double").repartition(7)


def _nulls_first(t):
    return tuple((v is not None, v if v is not None else 0) for v in t)


def _collect(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_nulls_first)


def test_positions_match_a_global_row_number(skewed):
    order = [F.col("v").desc_nulls_last(), F.col("g").asc_nulls_last(), F.col("day"), F.col("k")]
    distinct = skewed.dropDuplicates(["g", "day", "k", "v"])
    got = assign_positions(distinct, order)
    want = distinct.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    cols = ["g", "day", "k", "v", "position"]
    assert _collect(got, cols) == _collect(want, cols)


def test_grouped_rank_matches_rank_over_a_window(skewed):
    got = grouped_rank(skewed, ["g"], [F.col("v").desc()], "rank")
    want = skewed.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    cols = ["g", "day", "k", "v", "rank"]
    assert _collect(got, cols) == _collect(want, cols)


def test_running_sums_match_a_range_window(skewed):
    order = [F.col("day").asc_nulls_last(), F.col("k").asc_nulls_last()]
    got = grouped_running_sums(skewed, ["g"], order, {"run": "v"}, "line")
    w = Window.partitionBy("g").orderBy(*order)
    want = skewed.withColumn("line", F.rank().over(w)).withColumn(
        "run", F.sum("v").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    )
    cols = ["g", "day", "k", "v", "line"]
    a = sorted(((tuple(r[c] for c in cols), r["run"]) for r in got.collect()), key=lambda x: _nulls_first(x[0]))
    b = sorted(((tuple(r[c] for c in cols), r["run"]) for r in want.collect()), key=lambda x: _nulls_first(x[0]))
    assert [x for x, _ in a] == [x for x, _ in b]
    for (_, x), (_, y) in zip(a, b):
        assert (x is None and y is None) or x == pytest.approx(y)


def test_positions_survive_coalesced_range_partitions(spark, skewed):
    order = [F.col("k").asc(), F.col("day").asc(), F.col("g").asc_nulls_last(), F.col("v").asc_nulls_last()]
    distinct = skewed.dropDuplicates(["g", "day", "k", "v"])
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        got = assign_positions(distinct, order)
        rows = got.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = distinct.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    cols = ["g", "day", "k", "v", "position"]
    assert sorted((tuple(r[c] for c in cols) for r in rows), key=_nulls_first) == _collect(want, cols)
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))

"""Approximate aggregates stay inside their stated error bounds on the dirty tables."""

import os

import pytest
from pyspark.sql import functions as F

from quotaflow.functions.numeric import nan_to_null
from quotaflow.operators import enrich, sketches
from quotaflow.sources.tables import read_sources


@pytest.fixture(scope="module")
def silver(spark, data_root):
    s = read_sources(spark, os.path.join(data_root, "odd"))
    return enrich.build_silver(s.txns, s.reps, s.products)


@pytest.mark.parametrize("method", ["pairs", "sketch"])
def test_distinct_products_within_five_percent(silver, method):
    exact = {r.rep_id: r.n for r in silver.groupBy("rep_id").agg(F.countDistinct("product_id").alias("n")).collect()}
    got = {r.rep_id: r.distinct_products
           for r in sketches.approx_distinct_products_per_rep(silver, method).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n), (k, got[k], n)


def test_quantiles_within_one_percent_of_rank(silver):
    q = sketches.deal_size_quantiles(silver).collect()
    amounts = {}
    for r in silver.select("region", nan_to_null("amount").alias("a")).filter("a IS NOT NULL").collect():
        amounts.setdefault(r.region, []).append(r.a)
    for row in q:
        values = sorted(amounts[row.region])
        n = len(values)
        assert row.rows == n
        prev = float("-inf")
        for qq, name in zip(sketches.QUANTILES, ["p25", "p50", "p75", "p90", "p99"]):
            v = row[name]
            assert v in values and v >= prev
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= qq * n <= hi + 0.01 * n
            prev = v


def test_heavy_products_cover_every_product_above_the_share(silver):
    keyed = silver.filter(F.col("product_id").isNotNull())
    n = keyed.count()
    exact = {r.product_id: r.c for r in keyed.groupBy("product_id").agg(F.count("*").alias("c")).collect()}
    got = {r.product_id: r for r in sketches.approx_heavy_products(silver).collect()}
    for p, c in exact.items():
        if c > 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, r in got.items():
        assert abs(r.est_rows - exact[p]) <= 0.001 * n
        assert r.est_share == pytest.approx(r.est_rows / n)


def test_attainment_quartiles_are_report_values(spark, silver):
    from quotaflow.operators import commissions as cm

    report = cm.format_commissions(cm.build_gold(silver))
    rows = sketches.region_tier_attainment(report).collect()
    values = {}
    for r in report.select("region", "tier", "quota_attainment").collect():
        values.setdefault((r.region, r.tier), []).append(r.quota_attainment)
    assert sum(r.reps for r in rows) == report.count()
    for r in rows:
        present = sorted(v for v in values[(r.region, r.tier)] if v is not None and v == v)
        assert r.with_attainment == len(present)
        if not present:
            assert r.median_attainment is None
            continue
        assert r.p25_attainment <= r.median_attainment <= r.p75_attainment
        n = len(present)
        for q, v in ((0.25, r.p25_attainment), (0.5, r.median_attainment), (0.75, r.p75_attainment)):
            assert v in present
            lo = present.index(v) + 1
            hi = n - present[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1

"""Silver, Gold, reports and quality rules on the hand-made sales system."""

import datetime as dt
import math

import pytest

from fixture_tables import frames
from quotaflow.operators import catalog, commissions as cm, enrich, quality as dq, ranking

STAMP = dt.datetime(2024, 3, 2, 0, 0, 0)


@pytest.fixture(scope="module")
def tables(spark):
    return frames(spark)


@pytest.fixture(scope="module")
def silver(tables):
    txns, reps, products = tables
    return enrich.build_silver(txns, reps, products, ingested_at=STAMP)


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_silver_keeps_exact_closed_rows_and_multiplies_nothing_else(silver):
    rows = silver.collect()
    assert len(rows) == 12
    ids = sorted((r.txn_id or "") for r in rows)
    assert "T3" not in ids and "T11" not in ids
    rates = {(r.txn_id, r.rep_id): (r.commission_rate, r.commission_amt) for r in rows}
    assert rates[("T1", "R1")] == (0.08, pytest.approx(20.0))
    assert rates[("T4", "R2")] == (0.06, pytest.approx(60.0))
    assert rates[("T6", "R4")][0] == 0.04
    assert rates[("T7", "R9")] == (0.04, pytest.approx(3.0))
    assert rates[("T8", "R2")] == (0.06, None)
    assert rates[("T10", None)] == (0.04, pytest.approx(2.0))
    assert rates[("T12", "R1")][1] is None
    assert {r.ingested_at for r in rows} == {STAMP}
    assert silver.columns[:2] == ["product_id", "rep_id"]


def test_gold_groups_and_attainment(silver):
    gold = _by(cm.build_gold(silver).collect(), "rep_id")
    assert set(gold) == {("R1",), ("R2",), ("R3",), ("R4",), ("R6",), ("R9",), (None,)}
    r1 = gold[("R1",)]
    assert (r1.total_sales, r1.num_transactions) == (1400.0, 4)
    assert r1.total_commission == pytest.approx(38.0)
    assert r1.avg_margin == pytest.approx(0.3125)
    assert r1.quota_attainment == pytest.approx(1.4)
    assert gold[("R2",)].total_sales == 2700.0 and gold[("R2",)].avg_margin == pytest.approx(0.5)
    assert gold[("R3",)].quota_attainment is None
    assert gold[("R4",)].quota_attainment == pytest.approx(200.0)
    assert gold[("R9",)].name is None and gold[(None,)].total_sales == 200.0


def test_report_rounding_positions_and_region_summary(silver):
    report = cm.commission_report(cm.build_gold(silver)).collect()
    assert [r.rep_id for r in sorted(report, key=lambda r: r.position)] == ["R4", "R2", "R1", "R6", "R3", "R9", None]
    assert _by(report, "rep_id")[("R2",)].quota_attainment == 135.0
    regions = _by(cm.region_summary(cm.format_commissions(cm.build_gold(silver))).collect(), "region")
    assert set(regions) == {("SUR",), ("NORTE",)}
    sur, norte = regions[("SUR",)], regions[("NORTE",)]
    assert (sur.position, sur.reps, sur.total_sales, sur.total_commission) == (1, 2, 100500.0, 2004.0)
    assert sur.avg_quota_attainment == 20000.0 and sur.avg_margin == 0.375
    assert (norte.reps, norte.total_sales, norte.total_commission, norte.num_transactions) == (3, 4700.0, 107.0, 7)
    assert norte.avg_quota_attainment == 101.7 and norte.avg_margin == 0.3542


def test_top_reps_merge_equal_attributes(silver, tables):
    _, reps, _ = tables
    top = sorted(ranking.top_reps(silver, reps).collect(), key=lambda r: r.position)
    assert [r.rep_name for r in top] == ["Di", "Bo", "Ana", "Cy"]
    assert [r.total_sales for r in top] == [100000.0, 3300.0, 1400.0, 500.0]
    assert [r.num_transactions for r in top] == [1, 3, 4, 1]
    assert [r.quota_attainment_pct for r in top] == [20000.0, 165.0, 140.0, None]
    flat = _by(ranking.flat_rate_top_reps(silver, reps).collect(), "rep_name")
    assert flat[("Di",)].estimated_commission == pytest.approx(6000.0)
    assert flat[("Bo",)].estimated_commission == pytest.approx(198.0)


def test_category_summary(tables):
    _, _, products = tables
    rows = _by(catalog.category_summary(products).collect(), "category")
    assert (rows[("Software",)].products, rows[("Software",)].avg_margin, rows[("Software",)].position) == (2, 0.25, 1)
    assert (rows[("Hardware",)].products, rows[("Hardware",)].avg_margin) == (1, 0.5)


def test_suite_counts(silver):
    res = {r.rule_order: r for r in dq.evaluate(silver, dq.default_suite()).collect()}
    expected = {1: 1, 2: 0, 3: 1, 4: 3, 5: 0, 6: 1, 7: 1, 8: 3, 9: 2, 10: 1}
    assert {k: v.unexpected_count for k, v in res.items()} == expected
    assert all(r.element_count == 12 for r in res.values())
    summary = dq.summarize(dq.evaluate(silver, dq.default_suite())).first()
    assert tuple(summary) == (10, 2, 8, False)
    spread = dq.stdev_result(silver, dq.stdev_between("commission_amt", 0, 5000)).first()
    assert spread.observed_value == pytest.approx(662.1007, abs=1e-4) and spread.success


def test_failing_rows_name_their_rules(silver):
    rows = dq.failing_rows(silver, dq.default_suite()).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault((r.txn_id, r.rep_id), r.failed_rules)
    assert by_id[("T8", "R6")] == ["unique:txn_id"]
    assert by_id[("T8", "R2")] == ["not_null:commission_amt", "pair_greater:amount>commission_amt", "unique:txn_id"]
    assert by_id[("T9", "R1")] == ["between:amount", "between:commission_amt", "pair_greater:amount>commission_amt"]
    assert by_id[("T12", "R1")] == ["not_null:amount", "not_null:commission_amt"]
    assert ("T1", "R1") not in by_id


def test_outliers_need_a_spread(silver, spark):
    out = cm.commission_outliers(silver, k=1.0).collect()
    assert {r.txn_id for r in out} == {"T6"}
    assert all(math.isclose(r.z, (r.commission_amt - r.mean_commission) / r.stddev_commission) for r in out)
    single = silver.filter("txn_id = 'T1'")
    assert cm.commission_outliers(single).count() == 0


def test_publication_rounding_scales_then_rounds_half_to_even(spark):
    from pyspark.sql import functions as F

    from quotaflow.functions.numeric import round_half_even

    df = spark.createDataFrame([(0.125,), (1.005,), (1.015,), (2.345,), (None,), (float("nan"),)], "x double")
    got = [r.y for r in df.select(round_half_even("x", 2).alias("y")).collect()]
    assert got[:5] == [0.12, 1.0, 1.01, 2.35, None] and math.isnan(got[5])
    sql_round = [r.y for r in df.limit(4).select(F.round("x", 2).alias("y")).collect()]
    assert sql_round == [0.13, 1.01, 1.02, 2.35]


def test_tier_rates_match_exact_strings_only(spark):
    from quotaflow.functions.rates import tier_rate

    tiers = ["Senior", "Mid", "Junior", "senior", " Mid", "MID", "Intern", None]
    df = spark.createDataFrame([(t,) for t in tiers], "tier string")
    got = [r.rate for r in df.select(tier_rate("tier").alias("rate")).collect()]
    assert got == [0.08, 0.06, 0.04, 0.04, 0.04, 0.04, 0.04, 0.04]

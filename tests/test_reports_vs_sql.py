"""Batch queries against their plain-SQL statements, on the sample tables and the dirty copy."""

import os

import pytest

from sql_check import check_against_sql
from quotaflow.operators import sql_statements as rs
from quotaflow.plans import queries as q

CASES = {
    "closed_sales": (q.closed_sales, rs.CLOSED_SALES_SQL),
    "tier_commission_rates": (q.tier_commission_rates, rs.TIER_COMMISSION_RATES_SQL),
    "sales_with_reps": (q.sales_with_reps, rs.SALES_WITH_REPS_SQL),
    "sales_with_products": (q.sales_with_products, rs.SALES_WITH_PRODUCTS_SQL),
    "gold_commissions": (q.gold_commissions, rs.GOLD_COMMISSIONS_SQL),
    "commission_report": (q.commission_report, rs.COMMISSION_REPORT_SQL),
    "region_summary": (q.region_summary, rs.REGION_SUMMARY_SQL),
    "attainment_bands": (q.attainment_bands, rs.ATTAINMENT_BANDS_SQL),
    "filtered_report": (q.filtered_report, rs.FILTERED_REPORT_SQL),
    "commission_outliers": (q.commission_outliers, rs.COMMISSION_OUTLIERS_SQL),
    "rep_rank_in_region": (q.rep_rank_in_region, rs.REP_RANK_IN_REGION_SQL),
    "rep_running_commission": (q.rep_running_commission, rs.REP_RUNNING_COMMISSION_SQL),
    "monthly_rep_sales": (q.monthly_rep_sales, rs.MONTHLY_REP_SALES_SQL),
    "product_performance": (q.product_performance, rs.PRODUCT_PERFORMANCE_SQL),
    "region_category_rollup": (q.region_category_rollup, rs.REGION_CATEGORY_ROLLUP_SQL),
    "commission_by_tier": (q.commission_by_tier, rs.COMMISSION_BY_TIER_SQL),
}


CASES["end_to_end_run"] = (q.end_to_end_run, rs.END_TO_END_RUN_SQL)
CASES.update({
    "rep_attribute_history": (q.rep_attribute_history, rs.REP_ATTRIBUTE_HISTORY_SQL),
    "dated_commission_run": (q.dated_commission_run, rs.DATED_COMMISSION_RUN_SQL),
    "customer_deal_sizes": (q.customer_deal_sizes, rs.CUSTOMER_DEAL_SIZES_SQL),
    "pending_deal_outcomes": (q.pending_deal_outcomes, rs.PENDING_DEAL_OUTCOMES_SQL),
    "cross_sell_pairs": (q.cross_sell_pairs, rs.CROSS_SELL_PAIRS_SQL),
    "commission_forecast": (q.commission_forecast, rs.COMMISSION_FORECAST_SQL),
})
CASES["rep_category_mix"] = (q.rep_category_mix, rs.REP_CATEGORY_MIX_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    fn, sql = CASES[name]
    check_against_sql(fn(spark, base), sql, base)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_silver_matches_sql_apart_from_its_audit_time(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    stored = q.silver_sales(spark, base)
    assert stored.select("ingested_at").distinct().count() == 1
    check_against_sql(stored.drop("ingested_at"), rs.SILVER_SALES_SQL, base)

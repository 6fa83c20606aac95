"""Named queries over a folder of source tables.

Each function takes a session and the folder holding ``sales_txns``,
``sales_reps`` and ``products`` and returns a DataFrame.  Queries that write
layer tables or exports do so under a fresh run folder of the session's shared
checkpoint directory (see :mod:`quotaflow.plans.workspace`).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.operators import alerts, catalog, deals, enrich, feed, forecast, payouts, profile, ranking, rep_history, sketches
from quotaflow.operators import commissions as cm
from quotaflow.operators import quality as dq
from quotaflow.operators import reps as reps_ops
from quotaflow.plans import end_to_end, federation, jobs
from quotaflow.plans.workspace import layer_path, new_run_dir
from quotaflow.schemas import SOURCE_SCHEMAS, TXN_SCHEMA
from quotaflow.sources import files
from quotaflow.sources.layers import read_layer, write_layer
from quotaflow.sources.tables import read_sources, read_table


def _silver(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_sources(spark, base_dir)
    return enrich.build_silver(s.txns, s.reps, s.products)


def _gold(spark: SparkSession, base_dir: str) -> DataFrame:
    return cm.build_gold(_silver(spark, base_dir))


def closed_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction rows whose status is exactly 'closed', all columns unchanged."""
    return enrich.closed_sales(read_sources(spark, base_dir).txns)


def tier_commission_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rep row with the commission rate of its exact tier."""
    return enrich.tier_commission_rates(read_sources(spark, base_dir).reps)


def sales_with_reps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction left-joined to each rep row of the same rep_id."""
    s = read_sources(spark, base_dir)
    return enrich.sales_with_reps(s.txns, s.reps)


def sales_with_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction left-joined to its catalog row, name as product_name."""
    s = read_sources(spark, base_dir)
    return enrich.sales_with_products(s.txns, s.products)


def silver_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build Silver, store it as ``silver/sales_enriched`` and return the stored rows."""
    path = layer_path(new_run_dir(spark, "silver"), "silver", "sales_enriched")
    write_layer(_silver(spark, base_dir), path)
    return read_layer(spark, path)


def gold_commissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build Gold from Silver, store it as ``gold/commissions`` and return the stored rows."""
    path = layer_path(new_run_dir(spark, "gold"), "gold", "commissions")
    write_layer(_gold(spark, base_dir), path)
    return read_layer(spark, path)


def commission_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold rounded for publication, attainment in percent, with report positions."""
    return cm.commission_report(_gold(spark, base_dir))


def region_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored region: reps, sales, commission, transactions and mean attainment and margin."""
    return cm.region_summary(cm.format_commissions(_gold(spark, base_dir)))


def attainment_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rep groups and their sales per attainment band; every band appears."""
    return cm.attainment_bands(spark, cm.format_commissions(_gold(spark, base_dir)))


def filtered_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows in the default region and tier sets with attainment in [50, 500] percent."""
    return cm.filtered_report(cm.commission_report(_gold(spark, base_dir)))


def commission_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver sales whose commission is more than three sample deviations from the mean."""
    return cm.commission_outliers(_silver(spark, base_dir))


def rep_rank_in_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each Gold row's sales rank inside its region and its share of the region's sales."""
    return cm.rep_rank_in_region(_gold(spark, base_dir))


def rep_running_commission(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rep's Silver sales in date order with running sales and commission."""
    return cm.rep_running_commission(_silver(spark, base_dir))


def monthly_rep_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed sales, commission and count per rep_id and sale month."""
    return cm.monthly_rep_sales(_silver(spark, base_dir))


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed sales, commission, count and distinct selling reps per product."""
    return cm.product_performance(_silver(spark, base_dir))


def region_category_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals per region and category, per region, and overall."""
    return cm.region_category_rollup(_silver(spark, base_dir))


def commission_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals and effective commission rate per stored tier."""
    return cm.commission_by_tier(_silver(spark, base_dir))


# ---- quality rules on Silver -------------------------------------------------


def _suite_results(spark: SparkSession, base_dir: str, rules) -> DataFrame:
    return dq.evaluate(_silver(spark, base_dir), rules)


def dq_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Not-null rules on Silver's rep_id, product_id, amount and commission_amt."""
    rules = [dq.not_null(c) for c in ("rep_id", "product_id", "amount", "commission_amt")]
    return _suite_results(spark, base_dir, rules).select("column_name", "element_count", "unexpected_count", "success")


def dq_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inclusive range rules on Silver's commission_rate, amount and commission_amt."""
    rules = [
        dq.between("commission_rate", *dq.RATE_RANGE),
        dq.between("amount", *dq.AMOUNT_RANGE),
        dq.between("commission_amt", *dq.COMMISSION_RANGE),
    ]
    bounds = {r.column: (r.min_value, r.max_value) for r in rules}
    res = _suite_results(spark, base_dir, rules)
    lo = F.create_map(*[x for c, (a, _) in bounds.items() for x in (F.lit(c), F.lit(a))])
    hi = F.create_map(*[x for c, (_, b) in bounds.items() for x in (F.lit(c), F.lit(b))])
    return res.select(
        "column_name",
        lo[F.col("column_name")].alias("min_value"),
        hi[F.col("column_name")].alias("max_value"),
        "element_count",
        "unexpected_count",
        "success",
    )


def dq_in_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set rule on Silver's tier: Junior, Mid or Senior."""
    rules = [dq.in_set("tier", dq.KNOWN_TIERS)]
    return _suite_results(spark, base_dir, rules).select("column_name", "element_count", "unexpected_count", "success")


def dq_pair_greater(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair rule on Silver: amount strictly greater than commission_amt."""
    rules = [dq.pair_greater("amount", "commission_amt")]
    return _suite_results(spark, base_dir, rules).select("column_name", "element_count", "unexpected_count", "success")


def dq_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uniqueness rule on Silver's txn_id; every copy of a repeated id is unexpected."""
    rules = [dq.unique("txn_id")]
    return _suite_results(spark, base_dir, rules).select("column_name", "element_count", "unexpected_count", "success")


def dq_stdev(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread rule: the sample deviation of Silver's commission_amt within [0, 5000]."""
    rule = dq.stdev_between("commission_amt", *dq.COMMISSION_STDEV_RANGE)
    return dq.stdev_result(_silver(spark, base_dir), rule)


def quality_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten-rule suite on Silver, one result row per rule."""
    return _suite_results(spark, base_dir, dq.default_suite())


FAILING_COLUMNS = ["txn_id", "rep_id", "product_id", "amount", "commission_rate", "commission_amt", "tier", "failed_rules"]


def dq_failing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver rows breaking a suite rule, written to a quarantine table and read back."""
    failing = dq.failing_rows(_silver(spark, base_dir), dq.default_suite()).select(*FAILING_COLUMNS)
    path = layer_path(new_run_dir(spark, "dq_failing_rows"), "quarantine", "silver_failing_rows")
    write_layer(failing, path)
    return read_layer(spark, path)


def raw_txn_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows checked with the pre-enrichment rules, split into valid and quarantine tables."""
    flagged = dq.with_failed_rules(read_sources(spark, base_dir).txns, dq.raw_suite()).select(
        "txn_id", "received_at", "source_file", (F.size("failed_rules") == 0).alias("valid"), "failed_rules"
    )
    root = new_run_dir(spark, "raw_txn_quarantine")
    jobs.write_split(flagged, F.col("valid"), layer_path(root, "bronze", "transactions_valid"),
                     layer_path(root, "quarantine", "transactions"))
    return read_layer(spark, layer_path(root, "bronze", "transactions_valid")).unionByName(
        read_layer(spark, layer_path(root, "quarantine", "transactions"))
    )


# ---- layer jobs ----------------------------------------------------------------


def bronze_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the three sources as Bronze tables and report their row counts."""
    return jobs.bronze_ingest(spark, jobs.parquet_sources(base_dir), new_run_dir(spark, "bronze_ingest"))


def _landed(spark: SparkSession, base_dir: str, job: str) -> str:
    root = new_run_dir(spark, job)
    jobs.bronze_ingest(spark, jobs.parquet_sources(base_dir), root)
    return root


def layer_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild Silver and Gold from stored Bronze and report every layer's row count."""
    return jobs.layer_refresh(spark, _landed(spark, base_dir, "layer_refresh"))


def gated_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh that publishes Gold only when the suite passes on the stored Silver."""
    return jobs.gated_refresh(spark, _landed(spark, base_dir, "gated_refresh"))


def _refreshed(spark: SparkSession, base_dir: str, job: str) -> str:
    root = _landed(spark, base_dir, job)
    jobs.layer_refresh(spark, root)
    return root


def quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The suite's verdict on stored Silver with summary counts."""
    return jobs.quality_gate(spark, _refreshed(spark, base_dir, "quality_gate"))


def report_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the rep report as JSON records and as the Commissions and By Region tables."""
    return jobs.report_bundle(spark, _refreshed(spark, base_dir, "report_bundle"))


def row_count_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the sources, Silver and Gold, observed while they are written."""
    return jobs.row_count_audit(spark, jobs.parquet_sources(base_dir), new_run_dir(spark, "row_count_audit"))


def commission_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rep report written as JSON records and read back in position order."""
    path = layer_path(new_run_dir(spark, "commission_json_export"), "exports", "commissions_json")
    report = cm.commission_report(_gold(spark, base_dir))
    jobs.write_json_records(report, path)
    return jobs.read_json_records(spark, path, report.schema).orderBy("position")


def commission_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored Gold against totals recomputed from stored Silver, per rep group."""
    root = _refreshed(spark, base_dir, "commission_reconciliation")
    return cm.commission_reconciliation(jobs.read_silver(spark, root), jobs.read_gold(spark, root))


def silver_pruned_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only txn_id, rep_id and amount of the stored Silver; the scan reads those columns."""
    path = layer_path(new_run_dir(spark, "silver_pruned_scan"), "silver", "sales_enriched")
    write_layer(_silver(spark, base_dir), path)
    return read_layer(spark, path).select("txn_id", "rep_id", "amount")


def layer_overwrite_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows written to a layer path, then the closed rows written over them."""
    txns = read_sources(spark, base_dir).txns
    path = layer_path(new_run_dir(spark, "layer_overwrite"), "bronze", "transactions")
    write_layer(txns, path)
    write_layer(enrich.closed_sales(txns), path)
    return read_layer(spark, path)


def txn_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed written as CSV files with a header and read back with the declared schema."""
    path = os.path.join(new_run_dir(spark, "txn_csv"), "landing", "transactions_csv")
    files.write_csv(read_sources(spark, base_dir).txns, path)
    return files.read_csv(spark, path, TXN_SCHEMA)


def products_parquet_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog written as Parquet, replacing earlier files, and read back."""
    path = os.path.join(new_run_dir(spark, "products_parquet"), "landing", "products")
    files.write_parquet(read_sources(spark, base_dir).products, path)
    return files.read_parquet(spark, path)


# ---- catalog, staging and cross-source SQL ------------------------------------


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products and mean margin per stored category, most products first."""
    return catalog.category_summary(read_sources(spark, base_dir).products)


def products_subset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 50 catalog rows in product_id order, name as product_name."""
    return catalog.products_subset(read_sources(spark, base_dir).products)


def typed_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog staged as a typed SQL table, NaN margins as NULL."""
    return federation.typed_staging(spark, read_sources(spark, base_dir).products, new_run_dir(spark, "staging"))


def category_summary_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category summary saved as one nested record with its SQL and staged count."""
    root = new_run_dir(spark, "category_summary_export")
    return federation.category_summary_export(spark, read_sources(spark, base_dir).products, root)


def top_reps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best rep groups by closed sales, grouped by the rep master's attributes."""
    s = read_sources(spark, base_dir)
    return ranking.top_reps(enrich.build_silver(s.txns, s.reps, s.products), s.reps)


def flat_rate_top_reps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best (name, region) groups with a flat 6% commission estimate."""
    s = read_sources(spark, base_dir)
    return ranking.flat_rate_top_reps(enrich.build_silver(s.txns, s.reps, s.products), s.reps)


def top_reps_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top reps over staged typed copies, with the staged row counts."""
    s = read_sources(spark, base_dir)
    silver = enrich.build_silver(s.txns, s.reps, s.products)
    return federation.top_reps_staged(spark, silver, s.reps, new_run_dir(spark, "top_reps_staged"))


def federated_top_reps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top reps across the stored Silver table and the rep master, saved as one record."""
    root = _refreshed(spark, base_dir, "federated_top_reps")
    reps_spec = jobs.parquet_sources(base_dir)[1]
    return federation.federated_top_reps(
        spark, lambda: jobs.read_silver(spark, root), lambda: reps_spec.read(spark), root
    )


# ---- feed, rep dimension, profiles and sketches -------------------------------


def txn_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per txn_id: its latest received version."""
    return feed.txn_latest_version(read_sources(spark, base_dir).txns)


def duplicate_txn_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Txn ids held by several rows, with copies, versions, arrival span and statuses."""
    return feed.duplicate_txn_report(read_sources(spark, base_dir).txns)


def pending_sales_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rep, the sales whose current version is still pending."""
    return feed.pending_sales_backlog(read_sources(spark, base_dir).txns)


def late_txn_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late or undated rows written to a quarantine table (on-time rows pass on) and read back."""
    txns = read_sources(spark, base_dir).txns
    root = new_run_dir(spark, "late_txn_quarantine")
    write_layer(feed.late_txn_quarantine(txns), layer_path(root, "quarantine", "late_transactions"))
    write_layer(feed.on_time_txns(txns), layer_path(root, "bronze", "transactions_on_time"))
    return read_layer(spark, layer_path(root, "quarantine", "late_transactions"))


def unmatched_keys_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction rep and product keys that match no master row."""
    s = read_sources(spark, base_dir)
    return feed.unmatched_keys_report(s.txns, s.reps, s.products)


def reps_without_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master rep ids with no exactly matching closed sale."""
    s = read_sources(spark, base_dir)
    return feed.reps_without_sales(s.txns, s.reps)


def rep_dimension_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The conformed rep dimension with the number of versions per rep_id."""
    return reps_ops.rep_dimension_clean(read_sources(spark, base_dir).reps)


def rep_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rep ids linked by equal attribute sets, grouped into connected clusters."""
    return reps_ops.rep_identity_clusters(read_sources(spark, base_dir).reps)


def tier_region_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reps per region and exact tier, one column per tier."""
    return reps_ops.tier_region_mix(read_sources(spark, base_dir).reps)


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, NULLs, NaN, distinct values, minimum and maximum of every source column."""
    s = read_sources(spark, base_dir)
    return profile.table_profile({"sales_txns": s.txns, "sales_reps": s.reps, "products": s.products})


def source_schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared against stored schemas; Bronze ingest stops when a row is not ok."""
    actual = {name: read_table(spark, base_dir, name).schema for name in SOURCE_SCHEMAS}
    return profile.schema_check(spark, SOURCE_SCHEMAS, actual)


def approx_distinct_products_per_rep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products sold per rep, within 5% (exact pair counts by default)."""
    return sketches.approx_distinct_products_per_rep(_silver(spark, base_dir))


def deal_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch quartiles and 90th and 99th percentiles of closed amounts per region."""
    return sketches.deal_size_quantiles(_silver(spark, base_dir))


def approx_heavy_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products holding more than 1% of Silver rows, from frequent-items summaries."""
    return sketches.approx_heavy_products(_silver(spark, base_dir))


def end_to_end_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stage from the raw sources to the federated top reps, gating off."""
    return end_to_end.run_all(spark, jobs.parquet_sources(base_dir), new_run_dir(spark, "end_to_end"))


def rep_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rep and category: totals and the category's share of the rep's sales."""
    return cm.rep_category_mix(_silver(spark, base_dir))


def region_tier_attainment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attainment quartiles of the rep report per stored region and tier."""
    return sketches.region_tier_attainment(cm.format_commissions(_gold(spark, base_dir)))


def monthly_quota_pacing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rep row and month, sales to date against a straight-line share of quota."""
    return payouts.monthly_quota_pacing(_silver(spark, base_dir), read_sources(spark, base_dir).reps)


def commission_payout_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rep and pay month, commission earned and corrections in the month they arrive."""
    s = read_sources(spark, base_dir)
    return payouts.commission_payout_ledger(s.txns, s.reps, s.products)


def payable_commissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commission of every closed sale on cleaned data; doubtful sales are held back with a reason."""
    s = read_sources(spark, base_dir)
    root = new_run_dir(spark, "payable_commissions")
    paths = layer_path(root, "gold", "payable_sales"), layer_path(root, "quarantine", "held_sales")
    jobs.write_split(payouts.payable_commissions(s.txns, s.reps, s.products), F.col("hold_reason").isNull(), *paths)
    return read_layer(spark, paths[0]).unionByName(read_layer(spark, paths[1]))


LAST_PUBLISHED = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)


def gold_refresh_changes(spark: SparkSession, base_dir: str, last_published: dt.datetime = LAST_PUBLISHED) -> DataFrame:
    """Rep groups whose commission totals have changed since Gold was published at ``last_published``."""
    s = read_sources(spark, base_dir)
    root = new_run_dir(spark, "gold_refresh_changes")
    before = s.txns.where(F.col("received_at") < F.lit(last_published))
    write_layer(cm.build_gold(enrich.build_silver(before, s.reps, s.products)), layer_path(root, "gold", "commissions"))
    return jobs.publish_gold(spark, _gold(spark, base_dir), root)


def rep_attribute_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated periods of each rep's region, tier and quota, from the log of changes."""
    return rep_history.rep_attribute_history(read_table(spark, base_dir, "rep_changes"))


def dated_commission_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commission per rep and period at the tier of the sale date; priced sales and totals are stored."""
    s, root = read_sources(spark, base_dir), new_run_dir(spark, "dated_commission_run")
    priced, totals = layer_path(root, "silver", "priced_sales"), layer_path(root, "gold", "dated_commissions")
    write_layer(rep_history.price_as_of_sale(s.txns, s.products, rep_attribute_history(spark, base_dir)), priced)
    write_layer(rep_history.dated_commissions(read_layer(spark, priced)), totals)
    return read_layer(spark, totals)


def customer_deal_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and sizes of the deals that each customer closed."""
    return deals.customer_deal_sizes(read_sources(spark, base_dir).txns, read_table(spark, base_dir, "sale_orders"))


def pending_deal_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: how many pending deals closed, were cancelled or are open, and how long closing took."""
    return deals.pending_deal_outcomes(read_sources(spark, base_dir).txns)


def cross_sell_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that customers order together, and how much more often than by chance."""
    return deals.cross_sell_pairs(read_sources(spark, base_dir).txns, read_table(spark, base_dir, "sale_orders"))


def commission_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales whose commission is unusually high for the last 90 days of their category."""
    return alerts.commission_alerts(_silver(spark, base_dir))


def commission_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rep's expected commission in the three months of the coming quarter."""
    return forecast.commission_forecast(_silver(spark, base_dir))

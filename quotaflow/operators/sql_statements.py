"""Plain-SQL statements of what the batch queries return.

Each constant is a standalone query over tables named ``sales_txns``, ``sales_reps``,
``products``, ``rep_changes`` and ``sale_orders``, written in portable SQL (DuckDB dialect) so
the Spark plans can be checked against an independent engine.  Run-dependent
columns such as ``ingested_at`` are left out.
"""

from __future__ import annotations


def _nn(c: str) -> str:
    """NaN as NULL."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _re(c: str, digits: int) -> str:
    """Round half to even after scaling, as the reports round."""
    return f"round_even({c} * {10 ** digits}, 0) / {10 ** digits}"


_RATE = (
    "CASE WHEN r.tier = 'Senior' THEN CAST(0.08 AS DOUBLE) "
    "WHEN r.tier = 'Mid' THEN CAST(0.06 AS DOUBLE) ELSE CAST(0.04 AS DOUBLE) END"
)

SILVER_SALES_SQL = f"""
SELECT product_id, rep_id, txn_id, amount, date, status, received_at, source_file, note,
       name, region, tier, quota, product_name, category, margin_pct, commission_rate,
       amount * commission_rate * margin_pct AS commission_amt
FROM (
    SELECT t.product_id, t.rep_id, t.txn_id, t.amount, t.date, t.status, t.received_at,
           t.source_file, t.note, r.name, r.region, r.tier, r.quota,
           p.name AS product_name, p.category, p.margin_pct, {_RATE} AS commission_rate
    FROM sales_txns t
    LEFT JOIN sales_reps r ON t.rep_id = r.rep_id
    LEFT JOIN products p ON t.product_id = p.product_id
    WHERE t.status = 'closed'
) s
"""

_SILVER = f"silver AS ({SILVER_SALES_SQL})"

GOLD_COMMISSIONS_SQL = f"""
WITH {_SILVER}
SELECT rep_id, name, region, tier, quota,
       SUM(amount) AS total_sales,
       SUM(commission_amt) AS total_commission,
       COUNT(txn_id) AS num_transactions,
       AVG(margin_pct) AS avg_margin,
       SUM(amount) / NULLIF(quota, 0) AS quota_attainment
FROM silver
GROUP BY rep_id, name, region, tier, quota
"""

_GOLD = f"gold AS ({GOLD_COMMISSIONS_SQL.replace('WITH ' + _SILVER, '')})"

_FORMATTED = f"""formatted AS (
    SELECT rep_id, name, region, tier, quota,
           {_re('total_sales', 2)} AS total_sales,
           {_re('total_commission', 2)} AS total_commission,
           num_transactions,
           {_re('avg_margin', 4)} AS avg_margin,
           round_even(quota_attainment * 100 * 10, 0) / 10 AS quota_attainment
    FROM gold)"""

_REPORT = """report AS (
    SELECT ROW_NUMBER() OVER (
               ORDER BY CASE WHEN isnan(total_sales) THEN NULL ELSE total_sales END DESC NULLS LAST,
                        rep_id ASC NULLS LAST, name ASC NULLS LAST, region ASC NULLS LAST,
                        tier ASC NULLS LAST, quota ASC NULLS LAST) AS position,
           rep_id, name, region, tier, quota, total_sales, total_commission, num_transactions,
           avg_margin, quota_attainment
    FROM formatted)"""

_REPORT_CTES = f"WITH {_SILVER}, {_GOLD}, {_FORMATTED}, {_REPORT}"

COMMISSION_REPORT_SQL = f"""
{_REPORT_CTES}
SELECT * FROM report
"""

REGION_SUMMARY_SQL = f"""
{_REPORT_CTES},
summed AS (
    SELECT region, COUNT(*) AS reps,
           COALESCE(SUM({_nn('total_sales')}), 0) AS total_sales,
           COALESCE(SUM({_nn('total_commission')}), 0) AS total_commission,
           CAST(COALESCE(SUM(num_transactions), 0) AS BIGINT) AS num_transactions,
           AVG({_nn('quota_attainment')}) AS avg_quota_attainment,
           AVG({_nn('avg_margin')}) AS avg_margin
    FROM report WHERE region IS NOT NULL GROUP BY region),
rounded AS (
    SELECT region, reps, {_re('total_sales', 2)} AS total_sales,
           {_re('total_commission', 2)} AS total_commission, num_transactions,
           {_re('avg_quota_attainment', 1)} AS avg_quota_attainment,
           {_re('avg_margin', 4)} AS avg_margin
    FROM summed)
SELECT ROW_NUMBER() OVER (ORDER BY total_sales DESC NULLS LAST, region ASC) AS position, *
FROM rounded
"""

ATTAINMENT_BANDS_SQL = f"""
{_REPORT_CTES},
bands(band) AS (VALUES ('unknown'), ('below_0'), ('0_50'), ('50_100'), ('100_200'),
                       ('200_1000'), ('from_1000')),
banded AS (
    SELECT CASE WHEN quota_attainment IS NULL OR isnan(quota_attainment) THEN 'unknown'
                WHEN quota_attainment < 0 THEN 'below_0'
                WHEN quota_attainment < 50 THEN '0_50'
                WHEN quota_attainment < 100 THEN '50_100'
                WHEN quota_attainment < 200 THEN '100_200'
                WHEN quota_attainment < 1000 THEN '200_1000'
                ELSE 'from_1000' END AS band,
           total_sales
    FROM report)
SELECT b.band, CAST(COUNT(x.band) AS BIGINT) AS reps,
       CAST(COALESCE(SUM({_nn('x.total_sales')}), 0) AS DOUBLE) AS total_sales
FROM bands b LEFT JOIN banded x ON b.band = x.band
GROUP BY b.band
"""

FILTERED_REPORT_SQL = f"""
{_REPORT_CTES}
SELECT * FROM report
WHERE region IN ('NORTE', 'SUR') AND tier IN ('Senior', 'Mid')
  AND NOT isnan(quota_attainment) AND quota_attainment BETWEEN 50 AND 500
"""

CLOSED_SALES_SQL = """
SELECT * FROM sales_txns WHERE status = 'closed'
"""

TIER_COMMISSION_RATES_SQL = f"""
SELECT r.rep_id, r.name, r.region, r.tier, r.quota, {_RATE} AS commission_rate
FROM sales_reps r
"""

SALES_WITH_REPS_SQL = """
SELECT t.*, r.name, r.region, r.tier, r.quota
FROM sales_txns t LEFT JOIN sales_reps r ON t.rep_id = r.rep_id
"""

SALES_WITH_PRODUCTS_SQL = """
SELECT t.*, p.name AS product_name, p.category, p.margin_pct
FROM sales_txns t LEFT JOIN products p ON t.product_id = p.product_id
"""

COMMISSION_OUTLIERS_SQL = f"""
WITH {_SILVER},
stats AS (
    SELECT AVG({_nn('commission_amt')}) AS m, STDDEV_SAMP({_nn('commission_amt')}) AS s,
           COUNT({_nn('commission_amt')}) AS n
    FROM silver)
SELECT txn_id, rep_id, product_id, amount, commission_amt,
       m AS mean_commission, s AS stddev_commission, (commission_amt - m) / s AS z
FROM silver, stats
WHERE n >= 2 AND s > 0 AND commission_amt IS NOT NULL AND NOT isnan(commission_amt)
  AND abs(commission_amt - m) > 3 * s
"""

REP_RANK_IN_REGION_SQL = f"""
WITH {_SILVER}, {_GOLD},
g AS (SELECT * FROM gold WHERE region IS NOT NULL),
ranked AS (
    SELECT rep_id, name, region, tier, quota, total_sales,
           RANK() OVER (PARTITION BY region ORDER BY total_sales DESC) AS rank,
           total_sales / NULLIF(SUM(total_sales) OVER (PARTITION BY region), 0) AS share
    FROM g WHERE total_sales IS NOT NULL AND NOT isnan(total_sales))
SELECT * FROM ranked
UNION ALL
SELECT rep_id, name, region, tier, quota, total_sales, NULL, NULL
FROM g WHERE total_sales IS NULL OR isnan(total_sales)
"""

REP_RUNNING_COMMISSION_SQL = f"""
WITH {_SILVER}
SELECT rep_id, txn_id, date, received_at, amount, commission_amt,
       RANK() OVER w AS line,
       SUM(amount) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sales,
       SUM(commission_amt) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_commission
FROM silver
WHERE rep_id IS NOT NULL AND date IS NOT NULL
WINDOW w AS (PARTITION BY rep_id
             ORDER BY date ASC NULLS LAST, txn_id ASC NULLS LAST, received_at ASC NULLS LAST)
"""

_TOTALS = """SUM(amount) AS total_sales, SUM(commission_amt) AS total_commission,
       COUNT(txn_id) AS num_transactions"""

MONTHLY_REP_SALES_SQL = f"""
WITH {_SILVER}
SELECT rep_id, CAST(date_trunc('month', date) AS DATE) AS month, {_TOTALS}
FROM silver WHERE date IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH {_SILVER}
SELECT product_id, product_name, category, {_TOTALS}, COUNT(DISTINCT rep_id) AS distinct_reps
FROM silver
GROUP BY product_id, product_name, category
"""

REGION_CATEGORY_ROLLUP_SQL = f"""
WITH {_SILVER}
SELECT CASE GROUPING(region, category) WHEN 0 THEN 'region_category' WHEN 1 THEN 'region'
            ELSE 'total' END AS level,
       region, category, {_TOTALS}
FROM silver
GROUP BY ROLLUP (region, category)
"""

COMMISSION_BY_TIER_SQL = f"""
WITH {_SILVER}
SELECT tier, {_TOTALS}, SUM(commission_amt) / NULLIF(SUM(amount), 0) AS effective_rate
FROM silver
GROUP BY tier
"""

# ---- quality rules -------------------------------------------------------------

_A = _nn("amount")
_C = _nn("commission_amt")


def _rule_row(order: int, rule: str, column: str, unexpected: str) -> str:
    return (
        f"SELECT {order} AS rule_order, '{rule}' AS rule, '{column}' AS column_name, "
        f"COUNT(*) AS element_count, COUNT(*) FILTER (WHERE {unexpected}) AS unexpected_count FROM silver"
    )


_UNIQUE_ROW = """SELECT 9 AS rule_order, 'unique' AS rule, 'txn_id' AS column_name,
       (SELECT COUNT(*) FROM silver) AS element_count,
       CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM silver WHERE txn_id IS NOT NULL
                                          GROUP BY txn_id HAVING COUNT(*) > 1) d), 0) AS BIGINT)
           AS unexpected_count"""

_SUITE_ROWS = " UNION ALL ".join(
    [
        _rule_row(1, "not_null", "rep_id", "rep_id IS NULL"),
        _rule_row(2, "not_null", "product_id", "product_id IS NULL"),
        _rule_row(3, "not_null", "amount", f"{_A} IS NULL"),
        _rule_row(4, "not_null", "commission_amt", f"{_C} IS NULL"),
        _rule_row(5, "between", "commission_rate",
                  f"{_nn('commission_rate')} IS NOT NULL AND NOT ({_nn('commission_rate')} BETWEEN 0.04 AND 0.08)"),
        _rule_row(6, "between", "amount", f"{_A} IS NOT NULL AND NOT ({_A} BETWEEN 0 AND 100000)"),
        _rule_row(7, "in_set", "tier", "tier IS NOT NULL AND tier NOT IN ('Junior', 'Mid', 'Senior')"),
        _rule_row(8, "pair_greater", "amount>commission_amt",
                  f"(({_A}) IS NULL) <> (({_C}) IS NULL) OR ({_A} IS NOT NULL AND {_C} IS NOT NULL AND {_A} <= {_C})"),
        _UNIQUE_ROW,
        _rule_row(10, "between", "commission_amt", f"{_C} IS NOT NULL AND NOT ({_C} BETWEEN 0 AND 10000)"),
    ]
)

QUALITY_SUITE_SQL = f"""
WITH {_SILVER}, suite AS ({_SUITE_ROWS})
SELECT rule_order, rule, column_name, element_count, unexpected_count, unexpected_count = 0 AS success
FROM suite
"""

_SUITE = f"suite AS (SELECT *, unexpected_count = 0 AS success FROM ({_SUITE_ROWS}) r)"

DQ_NOT_NULL_SQL = f"""
WITH {_SILVER}, {_SUITE}
SELECT column_name, element_count, unexpected_count, success FROM suite WHERE rule = 'not_null'
"""

DQ_BETWEEN_SQL = f"""
WITH {_SILVER}, {_SUITE},
bounds(column_name, min_value, max_value) AS (
    VALUES ('commission_rate', CAST(0.04 AS DOUBLE), CAST(0.08 AS DOUBLE)),
           ('amount', CAST(0 AS DOUBLE), CAST(100000 AS DOUBLE)),
           ('commission_amt', CAST(0 AS DOUBLE), CAST(10000 AS DOUBLE)))
SELECT s.column_name, b.min_value, b.max_value, s.element_count, s.unexpected_count, s.success
FROM suite s JOIN bounds b ON s.column_name = b.column_name
WHERE s.rule = 'between'
"""

DQ_IN_SET_SQL = f"""
WITH {_SILVER}, {_SUITE}
SELECT column_name, element_count, unexpected_count, success FROM suite WHERE rule = 'in_set'
"""

DQ_PAIR_GREATER_SQL = f"""
WITH {_SILVER}, {_SUITE}
SELECT column_name, element_count, unexpected_count, success FROM suite WHERE rule = 'pair_greater'
"""

DQ_UNIQUE_SQL = f"""
WITH {_SILVER}, {_SUITE}
SELECT column_name, element_count, unexpected_count, success FROM suite WHERE rule = 'unique'
"""

DQ_STDEV_SQL = f"""
WITH {_SILVER}
SELECT 'commission_amt' AS column_name, observed_value, CAST(0 AS DOUBLE) AS min_value,
       CAST(5000 AS DOUBLE) AS max_value,
       COALESCE(observed_value BETWEEN 0 AND 5000 AND NOT isnan(observed_value), false) AS success
FROM (SELECT STDDEV_SAMP({_C}) AS observed_value FROM silver) s
"""

_LABEL = "CASE WHEN {cond} THEN '{label}' END"


def _labels(pairs: list[tuple[str, str]]) -> str:
    items = ", ".join(_LABEL.format(cond=c, label=lab) for c, lab in pairs)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


DQ_FAILING_ROWS_SQL = f"""
WITH {_SILVER},
dup AS (SELECT txn_id FROM silver WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING COUNT(*) > 1),
flagged AS (
    SELECT s.txn_id, s.rep_id, s.product_id, s.amount, s.commission_rate, s.commission_amt, s.tier,
           {_labels([
               ("s.rep_id IS NULL", "not_null:rep_id"),
               ("s.product_id IS NULL", "not_null:product_id"),
               (f"{_nn('s.amount')} IS NULL", "not_null:amount"),
               (f"{_nn('s.commission_amt')} IS NULL", "not_null:commission_amt"),
               (f"{_nn('s.commission_rate')} IS NOT NULL AND NOT ({_nn('s.commission_rate')} BETWEEN 0.04 AND 0.08)",
                "between:commission_rate"),
               (f"{_nn('s.amount')} IS NOT NULL AND NOT ({_nn('s.amount')} BETWEEN 0 AND 100000)", "between:amount"),
               ("s.tier IS NOT NULL AND s.tier NOT IN ('Junior', 'Mid', 'Senior')", "in_set:tier"),
               (f"(({_nn('s.amount')}) IS NULL) <> (({_nn('s.commission_amt')}) IS NULL) OR "
                f"({_nn('s.amount')} IS NOT NULL AND {_nn('s.commission_amt')} IS NOT NULL AND "
                f"{_nn('s.amount')} <= {_nn('s.commission_amt')})", "pair_greater:amount>commission_amt"),
               ("d.txn_id IS NOT NULL", "unique:txn_id"),
               (f"{_nn('s.commission_amt')} IS NOT NULL AND NOT ({_nn('s.commission_amt')} BETWEEN 0 AND 10000)",
                "between:commission_amt"),
           ])} AS failed_rules
    FROM silver s LEFT JOIN dup d ON s.txn_id = d.txn_id)
SELECT * FROM flagged WHERE len(failed_rules) > 0
"""

RAW_TXN_QUARANTINE_SQL = f"""
WITH dup AS (SELECT txn_id FROM sales_txns WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING COUNT(*) > 1),
flagged AS (
    SELECT t.txn_id, t.received_at, t.source_file,
           {_labels([
               ("t.txn_id IS NULL", "not_null:txn_id"),
               ("t.rep_id IS NULL", "not_null:rep_id"),
               ("t.product_id IS NULL", "not_null:product_id"),
               (f"{_nn('t.amount')} IS NULL", "not_null:amount"),
               (f"{_nn('t.amount')} IS NOT NULL AND NOT ({_nn('t.amount')} BETWEEN 0 AND 100000)", "between:amount"),
               ("d.txn_id IS NOT NULL", "unique:txn_id"),
           ])} AS failed_rules
    FROM sales_txns t LEFT JOIN dup d ON t.txn_id = d.txn_id)
SELECT txn_id, received_at, source_file, len(failed_rules) = 0 AS valid, failed_rules FROM flagged
"""

# ---- layer jobs ------------------------------------------------------------------

_SOURCE_COUNTS = """SELECT '{layer}' AS layer, 'transactions' AS table_name, COUNT(*) AS row_count FROM sales_txns
UNION ALL SELECT '{layer}', 'sales_reps', COUNT(*) FROM sales_reps
UNION ALL SELECT '{layer}', 'products', COUNT(*) FROM products"""

_LAYER_COUNTS = """UNION ALL SELECT 'silver', 'sales_enriched', COUNT(*) FROM silver
UNION ALL SELECT 'gold', 'commissions', COUNT(*) FROM gold"""

BRONZE_INGEST_SQL = _SOURCE_COUNTS.format(layer="bronze")

LAYER_REFRESH_SQL = f"""
WITH {_SILVER}, {_GOLD}
{_SOURCE_COUNTS.format(layer="bronze")}
{_LAYER_COUNTS}
"""

ROW_COUNT_AUDIT_SQL = f"""
WITH {_SILVER}, {_GOLD}
{_SOURCE_COUNTS.format(layer="source")}
{_LAYER_COUNTS}
"""

_VERDICT = """verdict AS (
    SELECT COUNT(*) AS evaluated, COUNT(*) FILTER (WHERE success) AS successful FROM suite)"""

QUALITY_GATE_SQL = f"""
WITH {_SILVER}, {_SUITE}, {_VERDICT}
SELECT evaluated, successful, evaluated - successful AS unsuccessful, evaluated = successful AS success
FROM verdict
"""

GATED_REFRESH_SQL = f"""
WITH {_SILVER}, {_GOLD}, {_SUITE}, {_VERDICT}
SELECT evaluated, successful, evaluated - successful AS unsuccessful, evaluated = successful AS success,
       evaluated = successful AS gold_published,
       (SELECT COUNT(*) FROM silver) AS silver_rows,
       CASE WHEN evaluated = successful THEN (SELECT COUNT(*) FROM gold) END AS gold_rows
FROM verdict
"""

REPORT_BUNDLE_SQL = f"""
{_REPORT_CTES}
SELECT 'commissions_json' AS output, COUNT(*) AS row_count FROM report
UNION ALL SELECT 'Commissions', COUNT(*) FROM report
UNION ALL SELECT 'By Region', COUNT(DISTINCT region) FROM report
"""

COMMISSION_JSON_EXPORT_SQL = COMMISSION_REPORT_SQL

COMMISSION_RECONCILIATION_SQL = f"""
WITH {_SILVER}, {_GOLD}
SELECT rep_id, name, region, tier, quota,
       total_sales AS silver_sales, total_sales AS gold_sales,
       total_commission AS silver_commission, total_commission AS gold_commission,
       num_transactions AS silver_count, num_transactions AS gold_count, true AS matches
FROM gold
"""

SILVER_PRUNED_SCAN_SQL = f"""
WITH {_SILVER}
SELECT txn_id, rep_id, amount FROM silver
"""

LAYER_OVERWRITE_ROUNDTRIP_SQL = CLOSED_SALES_SQL

TXN_CSV_ROUNDTRIP_SQL = "SELECT * FROM sales_txns"

PRODUCTS_PARQUET_ROUNDTRIP_SQL = "SELECT * FROM products"

REPS_ROUNDTRIP_SQL = "SELECT rep_id, name, region, tier, quota FROM sales_reps"

# ---- catalog and top reps ------------------------------------------------------------

CATEGORY_SUMMARY_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, category ASC NULLS LAST) AS position,
       category, COUNT(*) AS products, ROUND(AVG({_nn('margin_pct')}), 4) AS avg_margin
FROM products
GROUP BY category
"""

PRODUCTS_SUBSET_SQL = """
SELECT product_id, name AS product_name, category, margin_pct
FROM products ORDER BY product_id LIMIT 50
"""

TYPED_STAGING_SQL = f"""
SELECT product_id, name AS product_name, category, {_nn('margin_pct')} AS margin_pct FROM products
"""

_TOP_ORDER = ("sales DESC NULLS LAST, rep_name ASC NULLS LAST, region ASC NULLS LAST, "
              "tier ASC NULLS LAST, quota ASC NULLS LAST")

_TOP_REPS = f"""joined AS (
    SELECT t.txn_id, {_nn('t.amount')} AS amount, r.name AS rep_name, r.region, r.tier, r.quota
    FROM silver t JOIN sales_reps r ON t.rep_id = r.rep_id),
grouped AS (
    SELECT rep_name, region, tier, quota, SUM(amount) AS sales, COUNT(txn_id) AS num_transactions
    FROM joined GROUP BY rep_name, region, tier, quota),
top AS (SELECT * FROM grouped ORDER BY {_TOP_ORDER} LIMIT 10),
top_reps AS (
    SELECT ROW_NUMBER() OVER (ORDER BY {_TOP_ORDER}) AS position, rep_name, region, tier, quota,
           {_re('sales', 2)} AS total_sales, num_transactions,
           ROUND(sales / NULLIF(quota, 0) * 100, 1) AS quota_attainment_pct
    FROM top)"""

TOP_REPS_SQL = f"""
WITH {_SILVER}, {_TOP_REPS}
SELECT * FROM top_reps
"""

TOP_REPS_STAGED_SQL = f"""
WITH {_SILVER}, {_TOP_REPS}
SELECT *, (SELECT COUNT(*) FROM silver) AS staged_silver_rows,
       (SELECT COUNT(*) FROM sales_reps) AS staged_rep_rows
FROM top_reps
"""

_FLAT_ORDER = "total_sales DESC NULLS LAST, rep_name ASC NULLS LAST, region ASC NULLS LAST"

FLAT_RATE_TOP_REPS_SQL = f"""
WITH {_SILVER},
joined AS (
    SELECT t.txn_id, {_nn('t.amount')} AS amount, r.name AS rep_name, r.region
    FROM silver t JOIN sales_reps r ON t.rep_id = r.rep_id),
grouped AS (
    SELECT rep_name, region, SUM(amount) AS total_sales,
           SUM(amount * CAST(0.06 AS DOUBLE)) AS estimated_commission,
           COUNT(txn_id) AS num_transactions
    FROM joined GROUP BY rep_name, region),
top AS (SELECT * FROM grouped ORDER BY {_FLAT_ORDER} LIMIT 10)
SELECT ROW_NUMBER() OVER (ORDER BY {_FLAT_ORDER}) AS position, * FROM top
"""

# ---- feed and rep dimension --------------------------------------------------------------

_LATEST = """latest AS (
    SELECT DISTINCT t.*, v.versions
    FROM sales_txns t
    JOIN (SELECT txn_id, COUNT(DISTINCT received_at) AS versions, MAX(received_at) AS last_at
          FROM sales_txns WHERE txn_id IS NOT NULL GROUP BY txn_id) v
      ON t.txn_id = v.txn_id AND t.received_at = v.last_at)"""

TXN_LATEST_VERSION_SQL = f"""
WITH {_LATEST}
SELECT * FROM latest
"""

DUPLICATE_TXN_REPORT_SQL = """
SELECT txn_id, COUNT(*) AS copies, COUNT(DISTINCT received_at) AS versions,
       MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at,
       COALESCE(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS statuses
FROM sales_txns WHERE txn_id IS NOT NULL
GROUP BY txn_id HAVING COUNT(*) >= 2
"""

PENDING_SALES_BACKLOG_SQL = f"""
WITH {_LATEST}
SELECT rep_id, COUNT(*) AS open_deals, SUM(amount) AS open_amount, MIN(date) AS oldest_date
FROM latest WHERE status = 'pending'
GROUP BY rep_id
"""

_LAG = "(epoch_us(received_at) - (date - DATE '1970-01-01') * CAST(86400000000 AS BIGINT)) / 86400000000.0"

LATE_TXN_QUARANTINE_SQL = f"""
SELECT * FROM (
    SELECT txn_id, date, received_at, source_file, {_LAG} AS lag_days,
           CASE WHEN date IS NULL
                  OR (date - DATE '1970-01-01') > floor(epoch_us(received_at) / 86400000000)
                THEN 'invalid_date'
                WHEN {_LAG} > 7 THEN 'late' END AS reason
    FROM sales_txns) x
WHERE reason IS NOT NULL
"""

UNMATCHED_KEYS_REPORT_SQL = """
SELECT 'rep' AS key_kind, t.rep_id AS key_value, COUNT(*) AS txn_rows,
       COUNT(*) FILTER (WHERE t.status = 'closed') AS closed_rows
FROM sales_txns t
WHERE NOT EXISTS (SELECT 1 FROM sales_reps r WHERE r.rep_id = t.rep_id)
GROUP BY t.rep_id
UNION ALL
SELECT 'product', t.product_id, COUNT(*), COUNT(*) FILTER (WHERE t.status = 'closed')
FROM sales_txns t
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = t.product_id)
GROUP BY t.product_id
"""

REPS_WITHOUT_SALES_SQL = """
SELECT rep_id, COUNT(*) AS versions FROM sales_reps r
WHERE NOT EXISTS (SELECT 1 FROM sales_txns t WHERE t.status = 'closed' AND t.rep_id = r.rep_id)
GROUP BY rep_id
"""

REP_DIMENSION_CLEAN_SQL = """
WITH n AS (
    SELECT DISTINCT trim(rep_id) AS rep_id,
           regexp_replace(trim(name), ' {2,}', ' ', 'g') AS name,
           upper(trim(region)) AS region,
           CASE lower(trim(tier)) WHEN 'junior' THEN 'Junior' WHEN 'mid' THEN 'Mid'
                WHEN 'senior' THEN 'Senior' ELSE trim(tier) END AS tier,
           quota
    FROM sales_reps)
SELECT rep_id, name, region, tier, quota, COUNT(*) OVER (PARTITION BY rep_id) AS versions FROM n
"""

TIER_REGION_MIX_SQL = """
SELECT region,
       COUNT(DISTINCT rep_id) FILTER (WHERE tier = 'Junior') AS junior,
       COUNT(DISTINCT rep_id) FILTER (WHERE tier = 'Mid') AS mid,
       COUNT(DISTINCT rep_id) FILTER (WHERE tier = 'Senior') AS senior,
       COUNT(DISTINCT rep_id) FILTER (WHERE tier IS NULL OR tier NOT IN ('Junior', 'Mid', 'Senior')) AS other,
       COUNT(DISTINCT rep_id) AS total
FROM sales_reps
GROUP BY region
"""

END_TO_END_RUN_SQL = f"""
WITH {_SILVER}, {_GOLD}
SELECT 1 AS stage_order, 'bronze_ingest' AS stage, true AS ok,
       (SELECT COUNT(*) FROM sales_txns) + (SELECT COUNT(*) FROM sales_reps)
       + (SELECT COUNT(*) FROM products) AS rows_written
UNION ALL SELECT 2, 'layer_refresh', true, (SELECT COUNT(*) FROM silver) + (SELECT COUNT(*) FROM gold)
UNION ALL SELECT 3, 'quality_gate', true, NULL
UNION ALL SELECT 4, 'report_bundle', true, (SELECT COUNT(*) FROM gold)
UNION ALL SELECT 5, 'category_summary_export', true, 1
UNION ALL SELECT 6, 'federated_top_reps', true, 1
"""

# ---- streaming results -----------------------------------------------------------------

STREAMING_BRONZE_APPEND_SQL = "SELECT * FROM sales_txns"

STREAMING_COMMISSION_TOTALS_SQL = GOLD_COMMISSIONS_SQL

_UPSERTED_SILVER = f"""silver AS (
    SELECT product_id, rep_id, txn_id, amount, date, status, received_at, source_file, note,
           name, region, tier, quota, product_name, category, margin_pct, commission_rate,
           amount * commission_rate * margin_pct AS commission_amt
    FROM (
        SELECT t.product_id, t.rep_id, t.txn_id, t.amount, t.date, t.status, t.received_at,
               t.source_file, t.note, r.name, r.region, r.tier, r.quota,
               p.name AS product_name, p.category, p.margin_pct, {_RATE} AS commission_rate
        FROM latest t
        LEFT JOIN sales_reps r ON t.rep_id = r.rep_id
        LEFT JOIN products p ON t.product_id = p.product_id
        WHERE t.status = 'closed') s)"""

INCREMENTAL_SILVER_UPSERT_SQL = f"""
WITH {_LATEST}, {_UPSERTED_SILVER}
SELECT * FROM silver
"""

INCREMENTAL_GOLD_REFRESH_SQL = f"""
WITH {_LATEST}, {_UPSERTED_SILVER}, {_GOLD}
SELECT * FROM gold
"""

DAILY_REGION_SALES_STREAM_SQL = f"""
WITH timed AS (
    SELECT t.*, {_LAG} AS lag_days,
           date IS NULL OR (date - DATE '1970-01-01') > floor(epoch_us(received_at) / 86400000000) AS invalid
    FROM sales_txns t)
SELECT x.date, r.region, SUM(x.amount) AS total_sales, COUNT(*) AS num_transactions
FROM timed x LEFT JOIN sales_reps r ON x.rep_id = r.rep_id
WHERE x.status = 'closed' AND NOT x.invalid AND x.lag_days <= 7
GROUP BY x.date, r.region
"""

STREAMING_QUALITY_MONITOR_SQL = f"""
WITH per_id AS (
    SELECT source_file, txn_id, COUNT(*) AS n FROM sales_txns WHERE txn_id IS NOT NULL
    GROUP BY source_file, txn_id),
repeated AS (
    SELECT source_file, SUM(CASE WHEN n > 1 THEN n ELSE 0 END) AS repeated_txn_id
    FROM per_id GROUP BY source_file)
SELECT t.source_file, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE rep_id IS NULL) AS null_rep_id,
       COUNT(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
       COUNT(*) FILTER (WHERE {_nn('amount')} IS NULL) AS null_amount,
       COUNT(*) FILTER (WHERE {_nn('amount')} IS NOT NULL AND NOT ({_nn('amount')} BETWEEN 0 AND 100000))
           AS amount_out_of_range,
       CAST(COALESCE(MAX(r.repeated_txn_id), 0) AS BIGINT) AS repeated_txn_id
FROM sales_txns t LEFT JOIN repeated r ON t.source_file = r.source_file
GROUP BY t.source_file
"""

REP_CATEGORY_MIX_SQL = f"""
WITH {_SILVER},
by_cat AS (SELECT rep_id, category, {_TOTALS} FROM silver GROUP BY rep_id, category),
by_rep AS (SELECT rep_id, SUM({_nn('amount')}) AS rep_sales FROM silver GROUP BY rep_id)
SELECT c.rep_id, c.category, c.total_sales, c.total_commission, c.num_transactions,
       {_nn('c.total_sales')} / NULLIF(r.rep_sales, 0) AS sales_share
FROM by_cat c LEFT JOIN by_rep r ON c.rep_id IS NOT DISTINCT FROM r.rep_id
"""

REP_ATTRIBUTE_HISTORY_SQL = """
WITH records AS (
    SELECT * FROM rep_changes
    QUALIFY ROW_NUMBER() OVER (PARTITION BY rep_id, effective_date ORDER BY change_id DESC) = 1
), starts AS (
    SELECT * FROM (
        SELECT *, LAG(change_id) OVER w IS NULL
                  OR LAG(region) OVER w IS DISTINCT FROM region
                  OR LAG(tier) OVER w IS DISTINCT FROM tier
                  OR LAG(quota) OVER w IS DISTINCT FROM quota AS differs
        FROM records WINDOW w AS (PARTITION BY rep_id ORDER BY effective_date)
    ) WHERE differs
)
SELECT rep_id, ROW_NUMBER() OVER w AS version, effective_date AS valid_from,
       CAST(LEAD(effective_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, region, tier, quota
FROM starts WINDOW w AS (PARTITION BY rep_id ORDER BY effective_date)
"""

DATED_COMMISSION_RUN_SQL = f"""
WITH {_LATEST}, history AS ({REP_ATTRIBUTE_HISTORY_SQL}),
priced AS (
    SELECT s.*, h.valid_from, h.region, h.tier, h.quota,
           s.amount * {_RATE.replace("r.tier", "h.tier")} * p.margin_pct AS commission_amt
    FROM latest s
    LEFT JOIN history h ON s.rep_id = h.rep_id AND s.date >= h.valid_from AND (h.valid_to IS NULL OR s.date <= h.valid_to)
    LEFT JOIN products p ON s.product_id = p.product_id
    WHERE s.status = 'closed'
)
SELECT rep_id, valid_from, region, tier, quota, COALESCE(SUM({_nn("amount")}), 0) AS total_sales,
       COALESCE(SUM({_nn("commission_amt")}), 0) AS total_commission, COUNT(*) AS num_transactions
FROM priced GROUP BY rep_id, valid_from, region, tier, quota
"""

CUSTOMER_DEAL_SIZES_SQL = f"""
WITH {_LATEST}, deals AS (
    SELECT customer_id, SUM(COALESCE({_nn("amount")}, 0)) AS size, COUNT(*) AS sales
    FROM latest LEFT JOIN sale_orders USING (txn_id)
    WHERE status = 'closed'
    GROUP BY customer_id, order_id, CASE WHEN order_id IS NULL THEN txn_id END
)
SELECT customer_id, COUNT(*) AS deals, SUM(sales) AS num_sales, SUM(size) AS total_sales,
       SUM(size) / COUNT(*) AS mean_deal, MEDIAN(size) AS median_deal, MAX(size) AS largest_deal
FROM deals GROUP BY customer_id
"""

PENDING_DEAL_OUTCOMES_SQL = """
WITH versions AS (
    SELECT DISTINCT txn_id, received_at, LOWER(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status
    FROM sales_txns WHERE txn_id IS NOT NULL
), sales AS (
    SELECT txn_id, MIN(received_at) AS received,
           (list(status ORDER BY received_at))[1] AS first, (list(status ORDER BY received_at DESC))[1] AS last,
           MIN(received_at) FILTER (WHERE status = 'closed') AS closing
    FROM versions GROUP BY txn_id
)
SELECT CAST(date_trunc('month', received) AS DATE) AS month, COUNT(*) AS deals,
       COUNT(*) FILTER (WHERE last = 'closed') AS closed_deals,
       COUNT(*) FILTER (WHERE last = 'cancelled') AS cancelled_deals,
       COUNT(*) FILTER (WHERE last IS NULL OR last NOT IN ('closed', 'cancelled')) AS open_deals,
       COUNT(*) FILTER (WHERE last = 'closed') / COUNT(*) AS close_rate,
       AVG((epoch_us(closing) - epoch_us(received)) / 86400000000.0) FILTER (WHERE last = 'closed') AS mean_days_to_close
FROM sales WHERE first = 'pending' GROUP BY 1
"""

CROSS_SELL_PAIRS_SQL = f"""
WITH {_LATEST}, held AS (
    SELECT DISTINCT order_id, product_id FROM latest JOIN sale_orders USING (txn_id)
    WHERE status = 'closed' AND product_id IS NOT NULL AND order_id IS NOT NULL
), sold AS (SELECT product_id, COUNT(*) AS orders FROM held GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM held) / (a.orders * b.orders) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
"""

COMMISSION_FORECAST_SQL = f"""
WITH {_SILVER}, monthly AS (
    SELECT rep_id, date_trunc('month', date) AS month, COALESCE(SUM({_nn("commission_amt")}), 0) AS earned
    FROM silver WHERE rep_id IS NOT NULL AND date >= DATE '2023-01-01' AND date < DATE '2025-01-01'
    GROUP BY 1, 2
), known AS (
    SELECT rep_id, MIN(month) AS first FROM monthly GROUP BY rep_id HAVING MIN(month) < DATE '2024-10-01'
), grid AS (
    SELECT rep_id, unnest(generate_series(first, TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS month FROM known
), filled AS (
    SELECT rep_id, CAST(month AS DATE) AS month, COALESCE(earned, 0) AS earned
    FROM grid LEFT JOIN (SELECT rep_id, CAST(month AS TIMESTAMP) AS month, earned FROM monthly) USING (rep_id, month)
), typical AS (SELECT rep_id, MEDIAN(earned) AS forecast FROM filled WHERE month < DATE '2024-10-01' GROUP BY rep_id)
SELECT rep_id, month, forecast, earned AS actual FROM filled JOIN typical USING (rep_id) WHERE month >= DATE '2024-10-01'
"""

COMMISSION_SHARES_SQL = f"""
WITH {_SILVER}, sales AS (
    SELECT txn_id, rep_id, product_id, category, date, commission_amt FROM silver
    WHERE date IS NOT NULL AND category IS NOT NULL AND commission_amt IS NOT NULL AND NOT isnan(commission_amt)
)
SELECT * EXCLUDE (row) FROM (
    SELECT a.*, COUNT(*) AS history_rows, COUNT(*) FILTER (WHERE b.commission_amt < a.commission_amt) / COUNT(*) AS share_below
    FROM (SELECT *, ROW_NUMBER() OVER () AS row FROM sales) a
    JOIN sales b ON a.category = b.category AND b.date BETWEEN a.date - 90 AND a.date - 1
    GROUP BY ALL
)
"""

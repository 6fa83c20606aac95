"""Gold commissions and the reports and analyses built on Silver and Gold."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.numeric import (
    is_missing,
    nan_to_null,
    round_half_even,
    safe_ratio,
    sum_or_zero,
)
from quotaflow.functions.keys import null_safe_on
from quotaflow.functions.ordering import assign_positions, small_positions
from quotaflow.functions.scans import grouped_rank, grouped_running_sums
from quotaflow.schemas import GOLD_COLUMNS, GOLD_KEYS, REPORT_COLUMNS


def sales_totals() -> list:
    """The three measures every sales rollup carries."""
    return [
        F.sum("amount").alias("total_sales"),
        F.sum("commission_amt").alias("total_commission"),
        F.count("txn_id").alias("num_transactions"),
    ]


def build_gold(silver: DataFrame) -> DataFrame:
    """Gold ``commissions``: per rep group totals, mean margin and attainment ratio.

    Groups are (rep_id, name, region, tier, quota) with NULL as a value, so a
    rep_id with two attribute versions forms two groups.  Sums skip NULL and
    propagate NaN; partial aggregation before the shuffle absorbs hot reps.
    """
    return (
        silver.groupBy(*GOLD_KEYS)
        .agg(*sales_totals(), F.avg("margin_pct").alias("avg_margin"))
        .withColumn("quota_attainment", safe_ratio("total_sales", "quota"))
        .select(*GOLD_COLUMNS)
    )


def gold_changes(published: DataFrame, refreshed: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rep groups that were added, removed or given other totals, with old and new figures.

    Sums count as equal within a relative ``tolerance``.  Both versions are grouped
    together by their keys, so NULL keys match without a join."""

    def side(gold: DataFrame, name: str) -> DataFrame:
        return gold.select(*GOLD_KEYS, F.struct("total_sales", "total_commission", "num_transactions").alias(name))

    def same(measure: str):
        a, b = F.col(f"old.{measure}").cast("double"), F.col(f"new.{measure}").cast("double")
        close = ~F.isnan(a) & ~F.isnan(b) & (F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)))
        return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))

    both = side(published, "old").unionByName(side(refreshed, "new"), allowMissingColumns=True)
    groups = both.groupBy(*GOLD_KEYS).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    unchanged = same("total_sales") & same("total_commission") & F.col("old.num_transactions").eqNullSafe(F.col("new.num_transactions"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~unchanged, "changed")
    figures = {"sales": "total_sales", "commission": "total_commission", "count": "num_transactions"}
    return groups.withColumn("change", change).where("change IS NOT NULL").select(
        *GOLD_KEYS, "change", *[F.col(f"{v}.{c}").alias(f"{v}_{name}") for name, c in figures.items() for v in ("old", "new")])


def format_commissions(gold: DataFrame) -> DataFrame:
    """Gold rounded for publication, attainment as a percentage (no position)."""
    return gold.select(
        *GOLD_KEYS,
        round_half_even("total_sales", 2).alias("total_sales"),
        round_half_even("total_commission", 2).alias("total_commission"),
        "num_transactions",
        round_half_even("avg_margin", 4).alias("avg_margin"),
        round_half_even(F.col("quota_attainment") * F.lit(100.0), 1).alias("quota_attainment"),
    )


def report_order() -> list:
    """Sales descending with NULL and NaN last, then the group keys ascending."""
    return [nan_to_null("total_sales").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in GOLD_KEYS]


def commission_report(gold: DataFrame) -> DataFrame:
    """The rep commission report, with its 1-based ``position`` and in that order."""
    return assign_positions(format_commissions(gold), report_order()).select(*REPORT_COLUMNS)


def region_summary(report: DataFrame) -> DataFrame:
    """Per region summary of the rounded rep report, rounded again.

    Rows with NULL region are dropped and region is used as stored.  Sums skip
    NULL and NaN and are 0 when nothing remains; means skip them and are NULL.
    The result has one row per distinct stored region string, a set bounded by
    the region vocabulary, so its positions come from one small window.
    """
    summary = (
        report.filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("reps"),
            sum_or_zero("total_sales").cast("double").alias("total_sales"),
            sum_or_zero("total_commission").cast("double").alias("total_commission"),
            F.coalesce(F.sum("num_transactions"), F.lit(0)).cast("long").alias("num_transactions"),
            F.avg(nan_to_null("quota_attainment")).alias("avg_quota_attainment"),
            F.avg(nan_to_null("avg_margin")).alias("avg_margin"),
        )
        .select(
            "region",
            "reps",
            round_half_even("total_sales", 2).alias("total_sales"),
            round_half_even("total_commission", 2).alias("total_commission"),
            "num_transactions",
            round_half_even("avg_quota_attainment", 1).alias("avg_quota_attainment"),
            round_half_even("avg_margin", 4).alias("avg_margin"),
        )
    )
    order = [F.col("total_sales").desc_nulls_last(), F.col("region").asc_nulls_last()]
    return small_positions(summary, order).select(
        "position",
        "region",
        "reps",
        "total_sales",
        "total_commission",
        "num_transactions",
        "avg_quota_attainment",
        "avg_margin",
    )


# Attainment bands of the report, in percent: (label, lower bound inclusive, upper bound exclusive).
ATTAINMENT_BANDS = [
    ("below_0", None, 0.0),
    ("0_50", 0.0, 50.0),
    ("50_100", 50.0, 100.0),
    ("100_200", 100.0, 200.0),
    ("200_1000", 200.0, 1000.0),
    ("from_1000", 1000.0, None),
]
UNKNOWN_BAND = "unknown"


def attainment_band(c: str = "quota_attainment"):
    expr = F.when(is_missing(c), F.lit(UNKNOWN_BAND))
    for label, lo, hi in ATTAINMENT_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(c) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(c) < F.lit(hi))
        expr = expr.when(cond, F.lit(label))
    return expr


def attainment_bands(spark: SparkSession, report: DataFrame) -> DataFrame:
    """Rep groups and their sales per attainment band; every band appears."""
    labels = [UNKNOWN_BAND] + [b[0] for b in ATTAINMENT_BANDS]
    bands = spark.createDataFrame([(b,) for b in labels], "band string")
    counted = (
        report.withColumn("band", attainment_band())
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("reps"), F.sum(nan_to_null("total_sales")).alias("total_sales"))
    )
    return bands.join(F.broadcast(counted), "band", "left").select(
        "band",
        F.coalesce("reps", F.lit(0)).cast("long").alias("reps"),
        F.coalesce("total_sales", F.lit(0.0)).cast("double").alias("total_sales"),
    )


DEFAULT_REPORT_REGIONS = ("NORTE", "SUR")
DEFAULT_REPORT_TIERS = ("Senior", "Mid")
DEFAULT_ATTAINMENT_RANGE = (50.0, 500.0)


def filtered_report(
    report: DataFrame,
    regions: Iterable[str] = DEFAULT_REPORT_REGIONS,
    tiers: Iterable[str] = DEFAULT_REPORT_TIERS,
    attainment_range: tuple[float, float] = DEFAULT_ATTAINMENT_RANGE,
) -> DataFrame:
    """Report rows in the region and tier sets with attainment in an inclusive range.

    NULL and NaN never match (Spark orders NaN above every number, so it is
    excluded explicitly)."""
    lo, hi = attainment_range
    qa = F.col("quota_attainment")
    return report.filter(
        F.col("region").isin(list(regions))
        & F.col("tier").isin(list(tiers))
        & ~F.isnan(qa)
        & qa.between(float(lo), float(hi))
    )


def _agree(a, b, rel: float):
    both_null = a.isNull() & b.isNull()
    both_nan = F.isnan(a) & F.isnan(b)
    close = (
        a.isNotNull()
        & b.isNotNull()
        & ~F.isnan(a)
        & ~F.isnan(b)
        & (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))
    )
    return F.coalesce(both_null | both_nan | close, F.lit(False))


def commission_reconciliation(silver: DataFrame, gold: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Gold against totals recomputed from Silver, per group, NULL keys matching NULL."""
    fresh = build_gold(silver).select(
        *GOLD_KEYS,
        F.col("total_sales").alias("silver_sales"),
        F.col("total_commission").alias("silver_commission"),
        F.col("num_transactions").alias("silver_count"),
    )
    stored = gold.select(
        *[F.col(k).alias(f"_g_{k}") for k in GOLD_KEYS],
        F.col("total_sales").alias("gold_sales"),
        F.col("total_commission").alias("gold_commission"),
        F.col("num_transactions").alias("gold_count"),
    )
    cond = null_safe_on(fresh, stored, GOLD_KEYS, [f"_g_{k}" for k in GOLD_KEYS])
    joined = fresh.join(stored, cond, "full_outer")
    keys = [F.when(fresh["silver_count"].isNotNull(), F.col(k)).otherwise(F.col(f"_g_{k}")).alias(k) for k in GOLD_KEYS]
    matches = (
        _agree(F.col("silver_sales"), F.col("gold_sales"), rel)
        & _agree(F.col("silver_commission"), F.col("gold_commission"), rel)
        & F.coalesce(F.col("silver_count") == F.col("gold_count"), F.lit(False))
    )
    return joined.select(
        *keys,
        "silver_sales",
        "gold_sales",
        "silver_commission",
        "gold_commission",
        "silver_count",
        "gold_count",
        matches.alias("matches"),
    )


def commission_outliers(silver: DataFrame, k: float = 3.0) -> DataFrame:
    """Silver rows whose commission is more than k sample deviations from the mean.

    The mean and deviation are one global aggregate row, read back as two
    literals; NULL and NaN commissions are never outliers."""
    c = nan_to_null("commission_amt")
    stats = silver.agg(F.avg(c).alias("m"), F.stddev_samp(c).alias("s"), F.count(c).alias("n")).first()
    cols = ["txn_id", "rep_id", "product_id", "amount", "commission_amt"]
    out_schema = "txn_id string, rep_id string, product_id string, amount double, commission_amt double, " \
        "mean_commission double, stddev_commission double, z double"
    if stats is None or stats["n"] < 2 or stats["s"] is None or stats["s"] == 0 or stats["s"] != stats["s"]:
        return silver.sparkSession.createDataFrame([], out_schema)
    mean, std = float(stats["m"]), float(stats["s"])
    return (
        silver.filter(c.isNotNull() & (F.abs(c - F.lit(mean)) > F.lit(k * std)))
        .select(
            *cols,
            F.lit(mean).alias("mean_commission"),
            F.lit(std).alias("stddev_commission"),
            ((F.col("commission_amt") - F.lit(mean)) / F.lit(std)).alias("z"),
        )
    )


def rep_rank_in_region(gold: DataFrame) -> DataFrame:
    """Rank of each Gold row inside its region by sales, with its share of the region.

    Ranks come from a range-partitioned scan, so one large region does not sort
    in one task.  Rows with NULL or NaN sales sort last, so they precede no other
    row, and then take a NULL rank and share.  Region totals are aggregated
    from the ranked rows, so Gold is computed once."""
    present = gold.filter(F.col("region").isNotNull()).select(*GOLD_KEYS, "total_sales")
    ranked = grouped_rank(present, ["region"], [nan_to_null("total_sales").desc_nulls_last()], "_rank")
    valid = ~is_missing("total_sales")
    totals = ranked.filter(valid).groupBy("region").agg(F.sum("total_sales").alias("_region_sales"))
    return ranked.join(totals, "region", "left").select(
        *GOLD_KEYS,
        "total_sales",
        F.when(valid, F.col("_rank")).cast("long").alias("rank"),
        F.when(valid, safe_ratio("total_sales", "_region_sales")).alias("share"),
    )


def rep_running_commission(silver: DataFrame) -> DataFrame:
    """Each rep's Silver sales in (date, txn_id, received_at) order with running totals."""
    rows = silver.filter(F.col("rep_id").isNotNull() & F.col("date").isNotNull()).select(
        "rep_id", "txn_id", "date", "received_at", "amount", "commission_amt"
    )
    order = [
        F.col("date").asc_nulls_last(),
        F.col("txn_id").asc_nulls_last(),
        F.col("received_at").asc_nulls_last(),
    ]
    out = grouped_running_sums(
        rows, ["rep_id"], order, {"running_sales": "amount", "running_commission": "commission_amt"}, "line"
    )
    return out.select(
        "rep_id", "txn_id", "date", "received_at", "amount", "commission_amt", "line",
        "running_sales", "running_commission",
    )


def monthly_rep_sales(silver: DataFrame) -> DataFrame:
    """Closed sales, commission and count per rep_id and first day of the sale month."""
    return (
        silver.filter(F.col("date").isNotNull())
        .withColumn("month", F.trunc("date", "month"))
        .groupBy("rep_id", "month")
        .agg(*sales_totals())
    )


def product_performance(silver: DataFrame) -> DataFrame:
    """Per product: totals and the exact number of distinct selling reps."""
    return silver.groupBy("product_id", "product_name", "category").agg(
        *sales_totals(), F.countDistinct("rep_id").alias("distinct_reps")
    )


def region_category_rollup(silver: DataFrame) -> DataFrame:
    """Totals per (region, category), per region and overall, told apart by ``level``."""
    gid = F.grouping_id("region", "category")
    return (
        silver.rollup("region", "category")
        .agg(*sales_totals(), gid.alias("_gid"))
        .select(
            F.when(F.col("_gid") == 0, "region_category").when(F.col("_gid") == 1, "region").otherwise("total").alias("level"),
            "region",
            "category",
            "total_sales",
            "total_commission",
            "num_transactions",
        )
    )


def commission_by_tier(silver: DataFrame) -> DataFrame:
    """Totals and effective commission rate per stored tier string."""
    return (
        silver.groupBy("tier")
        .agg(*sales_totals())
        .withColumn("effective_rate", safe_ratio("total_commission", "total_sales"))
    )


def rep_category_mix(silver: DataFrame) -> DataFrame:
    """Per rep_id and product category: sales, commission, count and share of the rep's sales.

    Rep totals are rolled up from the per-category rows (one scan of Silver) and
    joined back on rep_id, so no window gathers a hot rep's rows; NULL rep_id and
    NULL category are groups."""
    by_cat = silver.groupBy("rep_id", "category").agg(
        *sales_totals(), F.sum(nan_to_null("amount")).alias("_clean_sales")
    )
    by_rep = by_cat.groupBy("rep_id").agg(F.sum("_clean_sales").alias("_rep_sales"))
    joined = by_cat.join(by_rep, null_safe_on(by_cat, by_rep, ["rep_id"]), "left").drop(by_rep["rep_id"])
    return joined.select(
        "rep_id", "category", "total_sales", "total_commission", "num_transactions",
        safe_ratio(nan_to_null("total_sales"), "_rep_sales").alias("sales_share"),
    )

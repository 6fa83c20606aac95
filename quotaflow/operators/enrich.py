"""Silver enrichment: the closed-sale filter, both dimension joins and the commission."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.rates import DEFAULT_RATE, TIER_RATES, tier_rate
from quotaflow.schemas import ARRIVAL_COLUMNS, REP_ATTRIBUTES, SILVER_COLUMNS, TXN_COLUMNS

CLOSED = "closed"


def closed_sales(txns: DataFrame, status: str = CLOSED) -> DataFrame:
    """Rows whose status equals ``status`` exactly; case, spaces and NULL are not closed."""
    return txns.filter(F.col("status") == F.lit(status))


def tier_commission_rates(reps: DataFrame, rates=TIER_RATES, default: float = DEFAULT_RATE) -> DataFrame:
    """Each rep row with the commission rate of its exact tier string."""
    return reps.withColumn("commission_rate", tier_rate("tier", rates, default))


def products_for_join(products: DataFrame) -> DataFrame:
    """The catalog with ``name`` renamed, so it cannot collide with the rep's name."""
    return products.select("product_id", F.col("name").alias("product_name"), "category", "margin_pct")


def sales_with_reps(txns: DataFrame, reps: DataFrame) -> DataFrame:
    """Every transaction row with each rep row of the same rep_id; unmatched keep NULLs."""
    joined = txns.join(reps.select("rep_id", *REP_ATTRIBUTES), "rep_id", "left")
    return joined.select(*TXN_COLUMNS, *REP_ATTRIBUTES)


def sales_with_products(txns: DataFrame, products: DataFrame) -> DataFrame:
    """Every transaction row with its catalog row; unmatched keep NULLs."""
    joined = txns.join(products_for_join(products), "product_id", "left")
    return joined.select(*TXN_COLUMNS, "product_name", "category", "margin_pct")


def commission_amount(amount: str = "amount", rate: str = "commission_rate", margin: str = "margin_pct") -> Column:
    """Commission on margin, unrounded: amount x rate x margin."""
    return F.col(amount) * F.col(rate) * F.col(margin)


def enrich_sales(
    closed: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    ingested_at: dt.datetime | Column | None = None,
    rates=TIER_RATES,
    default_rate: float = DEFAULT_RATE,
) -> DataFrame:
    """Join already-filtered sales to both dimensions and add rate, commission and audit time.

    Arrival columns that the sales lack are left out."""
    with_reps = closed.join(reps.select("rep_id", *REP_ATTRIBUTES), "rep_id", "left")
    joined = with_reps.join(products_for_join(products), "product_id", "left")
    if ingested_at is None:
        stamp = F.current_timestamp()
    elif isinstance(ingested_at, Column):
        stamp = ingested_at
    else:
        stamp = F.lit(ingested_at).cast("timestamp")
    return (
        joined.withColumn("commission_rate", tier_rate("tier", rates, default_rate))
        .withColumn("commission_amt", commission_amount())
        .withColumn("ingested_at", stamp)
        .select(*[c for c in SILVER_COLUMNS if c in closed.columns or c not in ARRIVAL_COLUMNS])
    )


def build_silver(
    txns: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    ingested_at: dt.datetime | Column | None = None,
    status: str = CLOSED,
    **opts,
) -> DataFrame:
    """Silver ``sales_enriched``: closed sales, left-joined to reps and products.

    Nothing is deduplicated: a repeated rep_id multiplies its sales, and unmatched
    or NULL keys keep the sale with NULL attributes.  The status filter sits below
    both joins, so it reaches the scan of a stored feed.
    """
    return enrich_sales(closed_sales(txns, status), reps, products, ingested_at, **opts)

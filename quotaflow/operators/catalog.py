"""Catalog queries: category summary, the first catalog rows, typed staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.numeric import nan_to_null
from quotaflow.functions.ordering import small_positions


def staged_products(products: DataFrame) -> DataFrame:
    """The catalog as a typed table: ``name`` as ``product_name``, NaN margins as NULL."""
    return products.select(
        F.col("product_id").cast("string").alias("product_id"),
        F.col("name").cast("string").alias("product_name"),
        F.col("category").cast("string").alias("category"),
        nan_to_null(F.col("margin_pct").cast("double")).alias("margin_pct"),
    )


def category_summary(products: DataFrame) -> DataFrame:
    """Products per stored category and their mean margin (4 decimals, half away from zero).

    NULL is a category of its own; NULL and NaN margins are skipped.  The result
    has one row per stored category string, a set bounded by the vocabulary."""
    summary = products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.round(F.avg(nan_to_null("margin_pct")), 4).alias("avg_margin"),
    )
    order = [F.col("products").desc(), F.col("category").asc_nulls_last()]
    return small_positions(summary, order).select("position", "category", "products", "avg_margin")


# Catalog summary over the staged catalog, as run by the export job.
CATEGORY_SUMMARY_QUERY = """
SELECT
    category,
    COUNT(*) AS products,
    ROUND(AVG(margin_pct), 4) AS avg_margin
FROM staged_products
GROUP BY category
ORDER BY products DESC, category ASC NULLS LAST
"""


def products_subset(products: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` rows with the smallest product_id, ``name`` renamed to ``product_name``.

    Sort and limit plan as a per-partition top-n followed by a merge of at most
    n rows per partition, not a full sort."""
    return (
        products.select("product_id", F.col("name").alias("product_name"), "category", "margin_pct")
        .orderBy(F.col("product_id").asc())
        .limit(n)
    )

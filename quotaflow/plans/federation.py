"""SQL across sources: staged typed copies, direct federation and its fallback.

Sources are registered as temporary views and queried with Spark SQL, so a
query joins the stored Silver table and the rep database where they lie.  When
a source cannot be read directly, a typed copy is staged (written once to the
run folder and registered under the same view name) and the same SQL runs over
the copies.  Results are small records and are saved as JSON.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow.functions.numeric import nan_to_null
from quotaflow.operators.catalog import CATEGORY_SUMMARY_QUERY, staged_products
from quotaflow.operators.ranking import TOP_N, TOP_REPS_QUERY
from quotaflow.schemas import REPS_SCHEMA
from quotaflow.sources.layers import read_layer, write_layer_counted
from quotaflow.sources.tables import conform

DIRECT_MODE = "real-connector-federation"
STAGED_MODE = "federation-style-staged-fallback"
FAILED_MODE = "federation-failed"
REAL_DATA_MODE = "real-data"

SILVER_VIEW = "silver_sales_enriched"
REPS_VIEW = "sales_reps"


def collapse_whitespace(sql: str) -> str:
    return " ".join(sql.split())


def stage(spark: SparkSession, df: DataFrame, view: str, path: str) -> tuple[DataFrame, int]:
    """Write a typed copy to ``path``, register it as ``view`` (replacing an earlier
    view of that name) and return the staged table with its row count."""
    rows = write_layer_counted(df, path)
    staged = read_layer(spark, path)
    staged.createOrReplaceTempView(view)
    return spark.table(view), rows


def typed_staging(spark: SparkSession, products: DataFrame, root: str, view: str = "staged_products") -> DataFrame:
    """The catalog staged as a typed SQL table (see :func:`staged_products`)."""
    staged, _ = stage(spark, staged_products(products), view, os.path.join(root, "staging", view))
    return staged


def staged_silver(silver: DataFrame) -> DataFrame:
    return silver.select(
        F.col("txn_id").cast("string"), F.col("rep_id").cast("string"), nan_to_null(F.col("amount").cast("double")).alias("amount")
    )


def staged_reps(reps: DataFrame) -> DataFrame:
    return conform(reps, REPS_SCHEMA)


def top_reps_sql(n: int = TOP_N) -> str:
    return TOP_REPS_QUERY.format(silver=SILVER_VIEW, reps=REPS_VIEW, n=n)


def top_reps_staged(spark: SparkSession, silver: DataFrame, reps: DataFrame, root: str) -> DataFrame:
    """Top reps over staged copies, each row carrying the staged row counts."""
    _, n_silver = stage(spark, staged_silver(silver), SILVER_VIEW, os.path.join(root, "staging", SILVER_VIEW))
    _, n_reps = stage(spark, staged_reps(reps), REPS_VIEW, os.path.join(root, "staging", REPS_VIEW))
    return spark.sql(top_reps_sql()).select(
        "*", F.lit(n_silver).cast("long").alias("staged_silver_rows"), F.lit(n_reps).cast("long").alias("staged_rep_rows")
    )


FEDERATED_ROW = (
    "struct<rep_name:string,region:string,tier:string,quota:bigint,total_sales:double,"
    "num_transactions:bigint,quota_attainment_pct:double>"
)
FEDERATED_SCHEMA = (
    "success boolean, mode string, fallback_used boolean, staged_silver_rows bigint, "
    f"staged_rep_rows bigint, query string, rows array<{FEDERATED_ROW}>"
)


def _nest_rows(result: DataFrame, fields: list[str]) -> DataFrame:
    """One row holding the (bounded) result rows as an array in position order."""
    ordered = F.array_sort(F.collect_list(F.struct("position", *fields)))
    return result.agg(ordered.alias("_rows")).select(
        F.transform("_rows", lambda r: F.struct(*[r[f].alias(f) for f in fields])).alias("rows")
    )


def save_record(record: DataFrame, path: str) -> DataFrame:
    """Save a one-row record as JSON and return it; its query runs once."""
    record = record.sparkSession.createDataFrame(record.collect(), record.schema)
    record.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return record


def federated_top_reps(
    spark: SparkSession,
    silver_reader: Callable[[], DataFrame],
    reps_reader: Callable[[], DataFrame],
    root: str,
) -> DataFrame:
    """Top reps across Silver and the rep database, direct or over staged copies.

    The direct path registers views over both readers.  If that fails, typed
    copies are staged and the same SQL runs over them.  If both fail the record
    says so and carries both errors.  The record is saved as JSON either way."""
    fields = ["rep_name", "region", "tier", "quota", "total_sales", "num_transactions", "quota_attainment_pct"]
    out = os.path.join(root, "exports", "federated_top_reps")
    query = collapse_whitespace(top_reps_sql())
    try:
        silver_reader().createOrReplaceTempView(SILVER_VIEW)
        conform(reps_reader(), REPS_SCHEMA).createOrReplaceTempView(REPS_VIEW)
        result = spark.sql(top_reps_sql())
        nested = _nest_rows(result, fields)
        record = nested.select(
            F.lit(True).alias("success"),
            F.lit(DIRECT_MODE).alias("mode"),
            F.lit(False).alias("fallback_used"),
            F.lit(None).cast("long").alias("staged_silver_rows"),
            F.lit(None).cast("long").alias("staged_rep_rows"),
            F.lit(query).alias("query"),
            "rows",
        )
        return save_record(record, out)
    except Exception as direct_error:
        try:
            staged = top_reps_staged(spark, silver_reader(), reps_reader(), root)
            counts = staged.select("staged_silver_rows", "staged_rep_rows").first()
            nested = _nest_rows(staged, fields)
            record = nested.select(
                F.lit(True).alias("success"),
                F.lit(STAGED_MODE).alias("mode"),
                F.lit(True).alias("fallback_used"),
                F.lit(counts[0] if counts else None).cast("long").alias("staged_silver_rows"),
                F.lit(counts[1] if counts else None).cast("long").alias("staged_rep_rows"),
                F.lit(query).alias("query"),
                "rows",
            )
            return save_record(record, out)
        except Exception as staged_error:
            record = spark.createDataFrame(
                [(False, FAILED_MODE, False, None, None, query, [])], FEDERATED_SCHEMA
            ).withColumn("error", F.lit(str(staged_error))).withColumn("direct_error", F.lit(str(direct_error)))
            return save_record(record, out).drop("error", "direct_error")


def category_summary_export(spark: SparkSession, products: DataFrame, root: str) -> DataFrame:
    """Stage the catalog, run the category summary SQL, save one nested record."""
    view = "staged_products"
    _, n = stage(spark, staged_products(products), view, os.path.join(root, "staging", view))
    result = spark.sql(CATEGORY_SUMMARY_QUERY).withColumn(
        "position", F.row_number().over(_summary_order()).cast("long")
    )
    nested = _nest_rows(result, ["category", "products", "avg_margin"])
    record = nested.select(
        F.lit(True).alias("success"),
        F.lit(REAL_DATA_MODE).alias("mode"),
        F.lit(n).cast("long").alias("staged_records"),
        F.lit(collapse_whitespace(CATEGORY_SUMMARY_QUERY)).alias("query"),
        "rows",
    )
    return save_record(record, os.path.join(root, "exports", "category_summary"))


def _summary_order():
    return Window.orderBy(F.col("products").desc(), F.col("category").asc_nulls_last())

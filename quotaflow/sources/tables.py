"""Read the three raw sources from a folder of Parquet tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotaflow.schemas import PRODUCTS_SCHEMA, REPS_SCHEMA, TXN_SCHEMA


@dataclass(frozen=True)
class Sources:
    """The raw transaction feed, rep master and product catalog."""

    txns: DataFrame
    reps: DataFrame
    products: DataFrame


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order with declared types.

    A cast to the type a column already has is removed by the optimizer, so this
    costs nothing on well-typed input and keeps column pruning intact.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return conform(df, schema) if schema is not None else df


def read_sources(spark: SparkSession, base_dir: str) -> Sources:
    """The three sources stored as ``sales_txns``, ``sales_reps`` and ``products`` under ``base_dir``."""
    return Sources(
        txns=read_table(spark, base_dir, "sales_txns", TXN_SCHEMA),
        reps=read_table(spark, base_dir, "sales_reps", REPS_SCHEMA),
        products=read_table(spark, base_dir, "products", PRODUCTS_SCHEMA),
    )

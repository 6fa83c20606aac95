"""Declared schemas of the three raw sources and the column order of each layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TXN_SCHEMA = StructType(
    [
        StructField("txn_id", StringType()),
        StructField("rep_id", StringType()),
        StructField("product_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("date", DateType()),
        StructField("status", StringType()),
        StructField("received_at", TimestampType()),
        StructField("source_file", StringType()),
        StructField("note", StringType()),
    ]
)

REPS_SCHEMA = StructType(
    [
        StructField("rep_id", StringType()),
        StructField("name", StringType()),
        StructField("region", StringType()),
        StructField("tier", StringType()),
        StructField("quota", LongType()),
    ]
)

PRODUCTS_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("name", StringType()),
        StructField("category", StringType()),
        StructField("margin_pct", DoubleType()),
    ]
)

# Source name -> declared schema, in ingest order.
SOURCE_SCHEMAS = {
    "sales_txns": TXN_SCHEMA,
    "sales_reps": REPS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
}

TXN_COLUMNS = [f.name for f in TXN_SCHEMA.fields]
# What the landing area adds to a sale; a feed straight from the sales system lacks these.
ARRIVAL_COLUMNS = ["received_at", "source_file", "note"]
REP_ATTRIBUTES = ["name", "region", "tier", "quota"]
PRODUCT_ATTRIBUTES = ["product_name", "category", "margin_pct"]

# Silver starts with the two join keys, then the sale, then both dimensions.
SILVER_COLUMNS = (
    ["product_id", "rep_id"]
    + [c for c in TXN_COLUMNS if c not in ("product_id", "rep_id")]
    + REP_ATTRIBUTES
    + PRODUCT_ATTRIBUTES
    + ["commission_rate", "commission_amt", "ingested_at"]
)

# A Gold group is a rep row as it appears in Silver; nulls are group values.
GOLD_KEYS = ["rep_id", "name", "region", "tier", "quota"]
GOLD_COLUMNS = GOLD_KEYS + [
    "total_sales",
    "total_commission",
    "num_transactions",
    "avg_margin",
    "quota_attainment",
]
REPORT_COLUMNS = ["position"] + GOLD_COLUMNS


def delivered_schema(schema: StructType, columns: Sequence[str]) -> StructType:
    """``schema`` without the arrival columns that are not among ``columns``."""
    return StructType([f for f in schema.fields if f.name in columns or f.name not in ARRIVAL_COLUMNS])

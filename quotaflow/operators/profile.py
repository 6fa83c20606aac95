"""Table profiles and schema checks of the raw sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    StringType,
    StructType,
    TimestampType,
)

def _as_text(c: Column, dtype) -> Column:
    """A value rendered as text: ISO dates and timestamps, plain decimal numbers."""
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        exact = c.cast("string").try_cast("decimal(38,18)")
        text = F.when(exact.cast(dtype) == c, exact.cast("string"))
        plain = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
        return F.coalesce(F.when((exact == 0) & (c == 0), F.lit("0")), plain, c.cast("string"))
    return c.cast("string")


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, NaN (floating columns only), exact distinct
    values (NaN counting as one), and the smallest and largest non-NaN values.

    Counts, minima and maxima of all columns come from one aggregate pass.
    Distinct values are counted column by column, each from a scan of that column
    alone, so a task holds the distinct values of one column at a time."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        floating = isinstance(f.dataType, (DoubleType, FloatType))
        value = F.nanvl(c, F.lit(None).cast(f.dataType)) if floating else c
        aggs += [
            F.count_if(c.isNull()).alias(f"_n{i}"),
            (F.count_if(F.isnan(c)) if floating else F.lit(None).cast("long")).alias(f"_x{i}"),
            F.min(value).alias(f"_lo{i}"),
            F.max(value).alias(f"_hi{i}"),
        ]
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).alias("_i"),
            F.lit(name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.col("_rows").cast("long").alias("rows"),
            F.col(f"_n{i}").cast("long").alias("nulls"),
            F.col(f"_x{i}").cast("long").alias("nans"),
            _as_text(F.col(f"_lo{i}"), f.dataType).alias("min_value"),
            _as_text(F.col(f"_hi{i}"), f.dataType).alias("max_value"),
        )
        for i, f in enumerate(fields)
    ]
    per_column = stats.select(F.inline(F.array(*rows)))
    distinct = reduce(DataFrame.unionByName, [
        df.select(F.col(f.name).alias("_v")).distinct().agg(F.lit(i).alias("_i"), F.count("_v").alias("distinct_values"))
        for i, f in enumerate(fields)
    ])
    return per_column.join(F.broadcast(distinct), "_i", "left").select(
        "table_name", "column_name", "rows", "nulls", "nans",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        "min_value", "max_value",
    )


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        p = profile_table(name, df)
        out = p if out is None else out.unionByName(p)
    return out


CHECK_SCHEMA = "table_name string, column_name string, expected_type string, actual_type string, ok boolean"


def schema_check(spark: SparkSession, declared: Mapping[str, StructType], actual: Mapping[str, StructType]) -> DataFrame:
    """Per (table, column) in either schema: declared and actual types, and whether they agree."""
    rows = []
    for table, want in declared.items():
        have = actual.get(table, StructType([]))
        want_types = {f.name: f.dataType.simpleString() for f in want.fields}
        have_types = {f.name: f.dataType.simpleString() for f in have.fields}
        names = list(want_types) + [n for n in have_types if n not in want_types]
        for col in names:
            e, a = want_types.get(col), have_types.get(col)
            rows.append((table, col, e, a, e is not None and a is not None and e == a))
    return spark.createDataFrame(rows, CHECK_SCHEMA)


class SchemaMismatchError(RuntimeError):
    pass


def require_schemas(check: DataFrame) -> None:
    """Stop an ingest when any column is missing, extra or mistyped."""
    bad = check.filter(~F.col("ok")).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name} ({r.expected_type} vs {r.actual_type})" for r in bad)
        raise SchemaMismatchError(f"source schemas differ from the declared ones: {detail}")

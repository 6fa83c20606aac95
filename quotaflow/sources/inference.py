"""CSV files whose schema nobody declared: each column gets the narrowest type that loses nothing.

All values are read as text first, and one scan counts for every column how many of them
each type reads in full.  So a late row of another kind widens the type instead of becoming
null, and the types do not hang on how the feed is cut into files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.sources.files import CSV_READ_OPTIONS

_DATE = r"\d{4}-\d{2}-\d{2}"
#: Types in the order in which they are tried, with the texts that they read in full.
TYPE_FORMS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity",
    "date": _DATE,
    "timestamp": _DATE + r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?",
    "boolean": "(?i:true|false)",
}


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header, every column as text; empty fields are null and spaces are kept."""
    rows = spark.read.options(**CSV_READ_OPTIONS | {"nullValue": "", "inferSchema": "false"}).csv(path)
    return rows.select([F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def _reads(value: Column, kind: str) -> Column:
    return value.rlike(rf"\A(?:{TYPE_FORMS[kind]})\z") & value.try_cast(kind).isNotNull()


def infer_types(rows: DataFrame) -> dict[str, str]:
    """The first type that reads every value of a column; ``string`` if none does or there are no values."""
    counts = {f"{i}_{kind}": F.count_if(_reads(F.col(f"`{c}`"), kind)) for i, c in enumerate(rows.columns) for kind in TYPE_FORMS}
    counts |= {f"{i}": F.count(f"`{c}`") for i, c in enumerate(rows.columns)}
    found = rows.agg(*(n.alias(name) for name, n in counts.items())).first()
    return {c: next((kind for kind in TYPE_FORMS if 0 < found[str(i)] == found[f"{i}_{kind}"]), "string") for i, c in enumerate(rows.columns)}


def read_undeclared_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header, each column in the type that its values call for."""
    rows = read_text_csv(spark, path)
    return rows.select([F.col(f"`{c}`").cast(kind).alias(c) for c, kind in infer_types(rows).items()])

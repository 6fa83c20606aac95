"""CSV and Parquet readers and writers for the raw sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quotaflow.schemas import TXN_SCHEMA

# Options that make a CSV drop lossless: NULL is written as the conventional
# \N marker (a text that looks like it gets one more backslash, see
# :func:`to_csv_text`) and an empty string as a quoted empty field, spaces are kept, quotes
# are doubled, text may span lines, and timestamps keep microseconds and their
# UTC offset.
NULL_MARKER = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "nanValue": "NaN",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": ""}


def _map_text(df: DataFrame, change) -> DataFrame:
    return df.select([
        change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def to_csv_text(df: DataFrame) -> DataFrame:
    """Texts of backslashes and a final N get one more backslash, so none equals the null marker."""

    def guard(c: Column) -> Column:
        return F.when(c.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c)

    return _map_text(df, guard)


def from_csv_text(df: DataFrame) -> DataFrame:
    """Undo :func:`to_csv_text` on rows read from CSV."""

    def unguard(c: Column) -> Column:
        return F.when(c.rlike(r"\A\\{2,}N\z"), F.substring(c, 2, 2**31 - 1)).otherwise(c)

    return _map_text(df, unguard)


#: Texts may span lines, so a CSV file is read by one task; this bounds what that task gets.
CSV_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = CSV_ROWS_PER_FILE) -> None:
    """Write CSV files with a header row and at most ``rows_per_file`` rows, replacing earlier files at ``path``."""
    to_csv_text(df).write.mode(mode).option("maxRecordsPerFile", rows_per_file).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType = TXN_SCHEMA) -> DataFrame:
    """Read CSV files with a header using the declared schema (no inference)."""
    return from_csv_text(spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)

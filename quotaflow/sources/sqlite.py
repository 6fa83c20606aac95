"""Parallel scan of a table in a single-file SQLite database.

The reader is a Python data source: the driver reads only the table's rowid
range and splits it into disjoint ranges; each task opens the file read-only
and reads its own range with the standard ``sqlite3`` module.  The file must be
reachable from every executor (a shared mount), as any single-file store.  Comparisons
of a query's filter go into the statement, so rows that it drops never leave the database.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.types import StructType

from quotaflow.runtime import ship_package
from quotaflow.schemas import REPS_SCHEMA

FORMAT_NAME = "quotaflow_sqlite"
COMPARISONS = {EqualTo: "=", GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<="}


class RowRange(InputPartition):
    def __init__(self, lo: int, hi: int):
        self.lo = lo
        self.hi = hi


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def condition(f: Filter) -> tuple[str, list] | None:
    """A filter as an SQL condition with its values; None for those that only Spark can evaluate."""
    if isinstance(f, (IsNull, IsNotNull)) and len(f.attribute) == 1:
        return f"{_quote(f.attribute[0])} IS {'NOT ' * isinstance(f, IsNotNull)}NULL", []
    if type(f) in COMPARISONS and len(f.attribute) == 1 and isinstance(f.value, (str, int, float)):
        return f"{_quote(f.attribute[0])} {COMPARISONS[type(f)]} ?", [f.value]
    if isinstance(f, In) and len(f.attribute) == 1 and all(isinstance(v, (str, int, float)) for v in f.value):
        return f"{_quote(f.attribute[0])} IN ({', '.join('?' * len(f.value))})", list(f.value)
    return None


class SqliteTableReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.path = options["path"]
        self.table = options["table"]
        self.parts = int(options.get("numPartitions", "4"))
        self.conditions: list[tuple[str, list]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Filter in the database as far as it can; Spark still checks the rows that come back."""
        self.conditions = [c for c in map(condition, filters) if c]
        return filters

    def statement(self, partition: RowRange) -> tuple[str, list]:
        cols = ", ".join(_quote(f.name) for f in self.schema.fields)
        wanted = " AND ".join(["rowid BETWEEN ? AND ?", *(sql for sql, _ in self.conditions)])
        values = [partition.lo, partition.hi, *(v for _, some in self.conditions for v in some)]
        return f"SELECT {cols} FROM {_quote(self.table)} WHERE {wanted} ORDER BY rowid", values

    def partitions(self) -> Sequence[InputPartition]:
        with _connect(self.path) as con:
            lo, hi = con.execute(f"SELECT MIN(rowid), MAX(rowid) FROM {_quote(self.table)}").fetchone()
        if lo is None:
            return [RowRange(1, 0)]
        n = max(1, min(self.parts, hi - lo + 1))
        step = (hi - lo + n) // n
        return [RowRange(lo + i * step, min(hi, lo + (i + 1) * step - 1)) for i in range(n)]

    def read(self, partition: RowRange) -> Iterator[tuple]:
        con = _connect(self.path)
        try:
            yield from con.execute(*self.statement(partition))
        finally:
            con.close()


class SqliteTableSource(DataSource):
    """Options: ``path`` (database file), ``table``, ``numPartitions``; the
    requested schema gives the column list and types."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> StructType:
        return REPS_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return SqliteTableReader(schema, self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to the session, which also has to allow Python sources to filter."""
    ship_package()
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SqliteTableSource)


def read_sqlite_table(
    spark: SparkSession,
    path: str,
    table: str = "sales_reps",
    schema: StructType = REPS_SCHEMA,
    num_partitions: int = 4,
) -> DataFrame:
    """Columns of ``schema`` from ``table``, read in ``num_partitions`` rowid ranges."""
    register(spark)
    return (
        spark.read.format(FORMAT_NAME)
        .schema(schema)
        .option("path", path)
        .option("table", table)
        .option("numPartitions", str(num_partitions))
        .load()
    )
